"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and pigeonring filtering."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.llm.documents import DOCUMENT_KEY, join_decisions, wrap_with_key, unwrap_rows
from tamiz.llm.pigeonring import find_near_duplicate_edges
from tamiz.operators.components import connected_components
from tamiz.operators.joins import salted_join
from tamiz.scratch import materialize

_SHINGLES_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class SimHashOptions:
    """Options for computing and matching fingerprints."""

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42
    # Larger buckets are split further. The limit bounds per-task work and never affects results.
    bucket_limit: int = 4096


def near_duplicate_groups(
    docs: DataFrame, options: SimHashOptions = SimHashOptions()
) -> DataFrame:
    """Return one row per document: ``doc_id``, ``fingerprint`` (64 bits) and ``component_id``.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. The component id
    is the smallest id in the connected component, including the document's own.

    A-Z are lower-cased, and every shingle of the full text contributes, including duplicates. A
    text shorter than a shingle is one shingle. A null or blank text has fingerprint zero and is
    matched normally. Rows with null ids are matched too, but ``component_id`` is null only if every
    id in the component is null. Duplicate rows are preserved, empty input gives empty output, and
    other columns are ignored.
    """
    members = _assign_components(wrap_with_key(docs), options)
    # Most components are singletons and need no row in this lookup table.
    groups = materialize(
        members.groupBy("component")
        .agg(F.min("doc_id").alias("first_id"), F.count("*").alias("count"))
        .filter(F.col("count") > 1)
    )
    return salted_join(members, groups, ["component"], "left", counted="count").select(
        "doc_id", "fingerprint", F.coalesce("first_id", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, options: SimHashOptions = SimHashOptions()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from ``near_duplicate_groups``.

    The smallest id is kept, with nulls last. A hash breaks ties, including between duplicate rows.
    """
    keyed_df = wrap_with_key(docs)
    min_keys = (
        _assign_components(keyed_df, options)
        .groupBy("component")
        .agg(F.min(F.struct(*DOCUMENT_KEY)).alias("key"))
    )
    canonical_row = F.min_by("row", F.xxhash64(F.col("row").cast("string")))
    deduplicated_df = keyed_df.groupBy(*DOCUMENT_KEY).agg(canonical_row.alias("row"))
    return unwrap_rows(
        join_decisions(deduplicated_df, min_keys.select("key.*"), "semi"), {}
    )


def _assign_components(keyed_df: DataFrame, options: SimHashOptions) -> DataFrame:
    """Return each document's fingerprint and the representative fingerprint of its ``component``.

    Fingerprints are deduplicated before the search, and hot keys are salted when joining back.
    """
    fingerprints = materialize(
        _fingerprint_documents(keyed_df, options.shingle_words, options.seed)
    )
    components = connected_components(
        find_near_duplicate_edges(
            fingerprints, options.max_distance, options.bucket_limit
        )
    )
    labels = components.withColumnRenamed("node", "fingerprint")
    members = materialize(salted_join(fingerprints, labels, ["fingerprint"], "left"))
    return members.withColumn("component", F.coalesce("component", "fingerprint"))


def _fingerprint_documents(
    keyed_df: DataFrame, shingle_words: int, seed: int
) -> DataFrame:
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (text.as_py() or b"" for text in batch["text"])
            fingerprints = b"".join(
                _compute_simhash(text, shingle_words, seed) for text in texts
            )
            column = pa.array(np.frombuffer(fingerprints, "<i8"))
            yield batch.drop_columns("text").append_column("fingerprint", column)

    narrow_df = keyed_df.select(
        *DOCUMENT_KEY,
        F.col("row.doc_id").cast("bigint").alias("doc_id"),
        F.col("row.text").cast("binary").alias("text"),
    )
    return narrow_df.mapInArrow(
        fingerprint_batches, "id long, digest long, doc_id long, fingerprint long"
    )


def _compute_simhash(text: bytes, shingle_words: int, seed: int) -> bytes:
    """Return the SimHash as eight little-endian bytes.

    On bytes, ``lower`` and ``split`` handle ASCII only, which is intentional.
    """
    tokens = text.lower().split()
    width = min(shingle_words, len(tokens))
    shingles = map(
        b" ".join, zip(*(islice(tokens, start, None) for start in range(width)))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8")

    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_PER_BATCH):
        batch = hashes[start : start + _SHINGLES_PER_BATCH].view(np.uint8)
        bit_counts += (
            np.unpackbits(batch, bitorder="little")
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
    return np.packbits(2 * bit_counts > len(hashes), bitorder="little").tobytes()
