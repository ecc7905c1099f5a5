"""K-d tree shards are balanced, disjoint in their metadata and numbered without gaps."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tamiz.llm.sharding import ShardTree, with_slots
from tests.compare import records, sorted_tuples
from tests.llm.corpus import make_document, make_df, edge_case_documents, make_text

rng = random.Random(5)
DOCS = [
    *(
        make_document(n, make_text(n, rng.randint(1, 80)), lang=rng.choice("aaaabcd"))
        for n in range(900)
    ),
    *(make_document(1000 + n, make_text(f"pair {n // 2}", 30)) for n in range(200)),
    *(make_document(2000 + n, make_text("hot", 40)) for n in range(550)),
]


def size(row: dict) -> int:
    return len((row["text"] or "").encode()) + 1


def shard_bytes(rows: list[dict]) -> Counter:
    totals = Counter()
    for row in rows:
        totals[row["shard"]] += size(row)
    return totals


@pytest.fixture(scope="module")
def tree(spark) -> ShardTree:
    target_bytes = sum(map(size, DOCS)) // 6 + 1
    return ShardTree.grow(
        make_df(spark, DOCS), ["n_chars", "lang"], target_bytes=target_bytes
    )


@pytest.fixture(scope="module")
def placed(spark, tree) -> list[dict]:
    return records(with_slots(tree.assign(make_df(spark, DOCS))))


def test_shards_reach_target_size_despite_skew(placed):
    totals = shard_bytes(placed)
    assert sorted(totals) == list(range(6)) and len(placed) == len(DOCS)
    assert all(
        abs(total - totals.total() / 6) <= max(map(size, DOCS))
        for total in totals.values()
    )


def test_root_splits_at_weighted_median(placed):
    left = [row for row in placed if row["shard"] < 3]
    right = [row for row in placed if row["shard"] >= 3]
    assert max(row["n_chars"] for row in left) <= min(row["n_chars"] for row in right)
    assert abs(sum(map(size, left)) - sum(map(size, right))) <= max(map(size, DOCS))


def test_child_node_splits_on_its_widest_dimension(placed):
    languages = [
        [row["lang"] for row in placed if row["shard"] == shard] for shard in range(3)
    ]
    assert max(languages[0] + languages[1]) <= min(languages[2])


def test_small_duplicate_groups_are_colocated(placed):
    shards_by_text = defaultdict(set)
    for row in placed:
        shards_by_text[row["text"]].add(row["shard"])
    assert [text for text in shards_by_text if len(shards_by_text[text]) > 1] == [
        make_text("hot", 40)
    ]


def test_slots_are_contiguous_and_ordered_by_doc_id(placed):
    for shard in range(6):
        slots = sorted(
            (row["doc_id"], row["slot"]) for row in placed if row["shard"] == shard
        )
        assert [slot for _, slot in slots] == list(range(len(slots)))


def test_writes_one_file_per_shard(spark, tree, placed, tmp_path):
    tree.write(make_df(spark, DOCS), str(tmp_path / "shards"))
    assert len(list(tmp_path.glob("shards/shard=*/*.parquet"))) == 6
    written_df = spark.read.parquet(str(tmp_path / "shards")).select("doc_id", "shard")
    assert sorted_tuples(written_df) == sorted(
        (row["doc_id"], row["shard"]) for row in placed
    )


def test_handles_edge_case_rows(spark, as_if_huge):
    score = F.when(F.col("doc_id") % 3 == 0, float("nan")).otherwise(F.col("doc_id"))
    docs_df = make_df(spark, DOCS + edge_case_documents()).withColumn("score", score)
    tree = ShardTree.grow(docs_df, ["score", "source"], shards=2)
    rows = records(with_slots(tree.assign(docs_df)))
    assert len({(row["shard"], row["slot"]) for row in rows}) == len(
        DOCS + edge_case_documents()
    )
    totals = shard_bytes(rows)
    assert abs(totals[0] - totals[1]) <= max(map(size, rows))
    assert {row["row"] for row in rows} == {"mine"}
