"""Link 64-bit fingerprints within a small Hamming distance using the pigeonring principle.

Split the bits into m = d + 1 segments arranged in a ring. If two fingerprints differ in at most
d bits, there is a segment from which every chain of l consecutive segments differs in at most
l * d / m bits (Qin and Xiao, VLDB 2018). The one-segment chain must match exactly, so it serves as
a bucket key. Longer chains prune a bucket's candidate pairs before the full distance is computed.

An oversized bucket is neither truncated nor compared pairwise. Its members match on the key bits,
so the same principle splits it recursively on the remaining bits. No matches are lost.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.llm.workers import slice_by_size
from tamiz.operators.joins import lookup_join, estimate_memory_bytes
from tamiz.scratch import materialize

_BITS = 64
_VALUES_PER_BATCH = 1 << 16
# ``ring`` masks the bits that were split into segments, ``start`` is the segment the members match
# on, ``free`` masks the ring's other bits, and ``shared`` holds the bit values outside ``free``.
_BUCKET_KEY = ["ring", "start", "free", "shared"]


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, bucket_limit: int
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connectivity as all pairs within ``max_distance``.

    ``fingerprint`` values are deduplicated. Each bucket emits fewer edges than it has members, and
    only buckets with at most ``bucket_limit`` members are compared pairwise.
    """
    if not 0 <= max_distance < _BITS or bucket_limit < 2 ** (max_distance + 1):
        raise ValueError("bucket_limit must be at least 2 ** (max_distance + 1)")

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(
                batch["members"].value_lengths().to_numpy(), _VALUES_PER_BATCH
            ):
                yield _build_bucket_edges(batch[chunk], max_distance)

    edge_dfs = []
    rings = [(1 << _BITS) - 1]
    pending_df = fingerprints.select(
        "fingerprint", F.lit(-1).cast("bigint").alias("ring")
    )
    while rings:
        entries = _bucket_entries(
            materialize(pending_df.distinct()), rings, max_distance + 1
        )
        bucket_sizes = entries.groupBy(*_BUCKET_KEY).count()
        oversized_keys = materialize(
            bucket_sizes.filter(F.col("count") > bucket_limit).drop("count")
        )
        size_bytes = estimate_memory_bytes(oversized_keys)
        buckets = (
            lookup_join(entries, oversized_keys, _BUCKET_KEY, "anti", size_bytes)
            .groupBy(*_BUCKET_KEY)
            .agg(F.collect_list("fingerprint").alias("members"))
            .filter(F.size("members") > 1)
        )
        edge_dfs.append(
            buckets.select("ring", "start", "members").mapInArrow(
                build_edges, "a long, b long"
            )
        )

        # The number of distinct rings is bounded by the split depth, not by the row count.
        rings = [
            row.free % (1 << _BITS)
            for row in oversized_keys.select("free").distinct().collect()
        ]
        oversized_entries = lookup_join(
            entries, oversized_keys, _BUCKET_KEY, "semi", size_bytes
        )
        pending_df = oversized_entries.select(
            "fingerprint", F.col("free").alias("ring")
        )
    return reduce(DataFrame.union, edge_dfs)


def _segment_masks(ring: int, count: int) -> list[int]:
    """Split the set bits of ``ring`` into ``count`` masks of nearly equal width."""
    bits = [1 << bit for bit in range(_BITS) if ring >> bit & 1]
    return [
        sum(bits[len(bits) * i // count : len(bits) * (i + 1) // count])
        for i in range(count)
    ]


def _to_signed_long(mask: int) -> int:
    return mask - (mask >> (_BITS - 1) << _BITS)


def _bucket_entries(
    fingerprints: DataFrame, rings: list[int], n_segments: int
) -> DataFrame:
    """Return one row per fingerprint and possible chain start segment in its ring."""
    chain_starts = [
        {
            "ring": _to_signed_long(ring),
            "start": start,
            "free": _to_signed_long(ring ^ segment),
        }
        for ring in rings
        for start, segment in enumerate(_segment_masks(ring, n_segments))
    ]
    layout_df = fingerprints.sparkSession.createDataFrame(
        pa.Table.from_pylist(chain_starts)
    )
    shared_bits = F.col("fingerprint").bitwiseAND(F.bitwise_not("free"))
    return fingerprints.join(F.broadcast(layout_df), "ring").withColumn(
        "shared", shared_bits
    )


def _build_bucket_edges(buckets: pa.RecordBatch, max_distance: int) -> pa.RecordBatch:
    """Build an edge from each non-root bucket member to the root of its connected component."""
    layouts = np.column_stack([buckets["ring"].to_numpy(), buckets["start"].to_numpy()])
    edges = []
    for layout in np.unique(layouts, axis=0):
        members = buckets["members"].filter((layouts == layout).all(axis=1))
        values = members.flatten().to_numpy()
        chains = _build_chains(*layout.tolist(), max_distance)
        roots = _find_component_roots(
            values.view(np.uint64), members.value_lengths().to_numpy(), chains
        )
        is_non_root = roots != np.arange(len(values))
        edges.append((values[is_non_root], values[roots[is_non_root]]))
    a, b = map(np.concatenate, zip(*edges))
    return pa.record_batch({"a": a, "b": b})


def _build_chains(
    ring: int, start: int, max_distance: int
) -> list[tuple[np.uint64, int]]:
    """Return (mask, threshold) per chain of two or more segments; the last is the full check."""
    n_segments = max_distance + 1
    segments = _segment_masks(ring, n_segments)
    rotated = segments[start:] + segments[:start]
    return [
        (np.uint64(sum(rotated[:n])), n * max_distance // n_segments)
        for n in range(2, n_segments + 1)
    ]


def _find_component_roots(
    values: np.ndarray, sizes: np.ndarray, chains: list[tuple]
) -> np.ndarray:
    """Return each value's root in the concatenated buckets: the first index in its component."""
    roots = np.arange(len(values))
    n_following = np.repeat(np.cumsum(sizes), sizes) - roots - 1
    active = roots.copy()
    for offset in range(1, sizes.max()):
        active = left = active[n_following[active] >= offset]
        diff_bits = values[left] ^ values[left + offset]
        for mask, threshold in chains:
            matches = np.flatnonzero(np.bitwise_count(diff_bits & mask) <= threshold)
            left = left[matches]
            diff_bits = diff_bits[matches]
        roots = _union_components(roots, left, left + offset)
    return roots


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while (roots_differ := roots[left] != roots[right]).any():
        left = roots[left[roots_differ]]
        right = roots[right[roots_differ]]
        roots[np.maximum(left, right)] = np.minimum(left, right)
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
