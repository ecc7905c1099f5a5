"""Check SimHash fingerprints, pigeonring edges and near-duplicate groups against brute force."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tamiz.llm import pigeonring
from tamiz.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tamiz.scratch import materialize
from tests.compare import assert_same_rows, records, sorted_tuples
from tests.llm.corpus import (
    make_document,
    fingerprint,
    make_df,
    edge_case_documents,
    make_text,
)

BASE = make_text("base", 1500)
DOCS = [
    *(make_document(n, make_text(n, n)) for n in range(1, 12)),
    *(make_document(100 + n, f"{BASE} {make_text(n, 3 * n)}") for n in range(12)),
    *(make_document(200 + n, make_text("copied", 40)) for n in range(25)),
    make_document(None, BASE),
    make_document(300, "Mixed CASE É words here"),
    make_document(301, "mixed case É\twords\nhere"),
    make_document(302, "mixed case é words here"),
    *edge_case_documents(),
]


def to_signed_int64(value: int) -> int:
    return int.from_bytes(value.to_bytes(8), signed=True)


def near_pairs(fingerprints) -> list[tuple]:
    return [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]


def connected_components(nodes, edges) -> dict:
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if b not in components[a]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return components


@pytest.fixture(scope="module")
def expected() -> list[dict]:
    fingerprints = [to_signed_int64(fingerprint(doc["text"])) for doc in DOCS]
    components = connected_components(fingerprints, near_pairs(set(fingerprints)))
    rows = [
        {"doc_id": doc["doc_id"], "fingerprint": value}
        for doc, value in zip(DOCS, fingerprints)
    ]
    for row in rows:
        component = components[row["fingerprint"]]
        doc_ids = {
            other["doc_id"] for other in rows if other["fingerprint"] in component
        }
        row |= {"component_id": min(doc_ids - {None}, default=None), "group": component}
    return rows


def test_groups_match_brute_force(spark, as_if_huge, expected):
    actual = records(near_duplicate_groups(make_df(spark, DOCS)))
    assert_same_rows(
        actual, [{name: row[name] for name in actual[0]} for row in expected]
    )
    assert len({row["fingerprint"] for row in actual if row["component_id"] == 100}) > 3


def test_drop_near_duplicates_keeps_one_row_per_group(spark, expected):
    docs_df = make_df(spark, DOCS)
    deduplicated_df = drop_near_duplicates(docs_df)
    min_id_by_group = {row["group"]: row["component_id"] for row in expected}
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert Counter(row["doc_id"] for row in records(deduplicated_df)) == Counter(
        min_id_by_group.values()
    )


@pytest.mark.parametrize("bucket_limit", [32, 4096])
def test_edges_produce_same_components_as_brute_force(spark, bucket_limit):
    rng = random.Random(3)

    def flip_bits(value: int, num_bits: int) -> int:
        return value ^ sum(1 << bit for bit in rng.sample(range(64), num_bits))

    centre = rng.getrandbits(64)
    isolated = [rng.getrandbits(64) for _ in range(150)]
    cluster = [flip_bits(centre, rng.randint(2, 7)) for _ in range(300)]
    neighbours = [
        flip_bits(value, rng.randint(3, 5)) for value in isolated + cluster[:100]
    ]
    fingerprints = sorted(
        {to_signed_int64(value) for value in (*isolated, *cluster, *neighbours)}
    )

    fingerprints_df = materialize(
        spark.createDataFrame(pa.table({"fingerprint": fingerprints}))
    )
    edges = sorted_tuples(
        pigeonring.find_near_duplicate_edges(fingerprints_df, 4, bucket_limit)
    )
    assert connected_components(fingerprints, edges) == connected_components(
        fingerprints, near_pairs(fingerprints)
    )


def test_chains_prune_most_candidates_before_full_distance_check():
    *chains, (_, max_distance) = pigeonring._build_chains(2**64 - 1, 3, 4)
    assert [threshold for _, threshold in chains] == [1, 2, 3] and max_distance == 4
    differences = np.random.default_rng(0).integers(2**64, size=10_000, dtype=np.uint64)
    mask, threshold = chains[0]
    assert np.mean(np.bitwise_count(differences & mask) <= threshold) < 0.01
