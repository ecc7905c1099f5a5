"""Distributed suffix array construction and repeated substring detection over many sequences.

The input has one row per ``symbol``, at position ``at``. Rows of the same sequence have consecutive
positions and share its ``length`` and ``end`` (the exclusive end position). A suffix runs from a
position to the end of its sequence.

Many suffixes may share a prefix. To avoid skew, they are only combined in aggregations, range sorts
on a unique key, and joins that salt hot keys; no task holds more than one sequence or one block.
"""

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tamiz.operators.joins import salted_join
from tamiz.operators.ordered import running_totals
from tamiz.scratch import materialize

# LCP intervals are scanned in blocks of 2^12 suffixes. Each later pass merges the unresolved
# suffixes of 2^10 blocks into one.
BLOCK_BITS = 12
MERGE_BITS = 10

_SUFFIX_COLUMNS = ("at", "end", "length", "names")
_BLOCK_MATCH_SCHEMA = "rank long, at long, lcp long, match long, open boolean"


def assign_lexicographic_names(df: DataFrame) -> DataFrame:
    """Add an order-preserving numeric ``name`` to distinct rows.

    The ids are nondeterministic, so evaluate the result only once.
    """
    return df.orderBy(*df.columns).withColumn("name", F.monotonically_increasing_id())


def suffix_array(symbols: DataFrame) -> DataFrame:
    """Return each suffix's position ``at``, ``rank`` and ``lcp``.

    ``lcp`` is the length of the longest common prefix with the previous suffix in rank order.
    ``symbols`` must be materialized, as it is read several times.
    """
    ranked = running_totals(
        _run_prefix_doubling(symbols),
        keys=[],
        order=["names", "at"],
        sums={"rank": F.lit(1)},
        previous={"other_at": "at", "other_end": "end", "other_names": "names"},
    )
    return _with_lcp(ranked.withColumn("rank", F.col("rank") - 1), symbols)


def longest_earlier_matches(suffixes: DataFrame, count: int) -> DataFrame:
    """Return the length of the longest earlier ``match`` for each of ``count`` ranked suffixes.

    This is the depth of the deepest LCP interval in which the suffix is not the earliest. Each
    block resolves all its suffixes except the earliest of each interval that crosses a block
    boundary. Only those are carried into the next, larger block. Unmatched suffixes are dropped.
    """
    pending = suffixes.withColumn("match", F.lit(0).cast("bigint"))
    resolved = []
    bits = BLOCK_BITS
    while True:
        blocks = pending.groupBy(F.shiftright("rank", bits).alias("block"))
        matches = materialize(
            blocks.applyInArrow(_match_within_block, _BLOCK_MATCH_SCHEMA)
        )
        if count <= 1 << bits:
            all_matches = reduce(DataFrame.union, resolved, matches)
            return all_matches.filter(F.col("match") > 0).select("at", "match")
        resolved.append(matches.filter(~F.col("open")))
        pending = matches.filter("open")
        bits += MERGE_BITS


def _run_prefix_doubling(symbols: DataFrame) -> DataFrame:
    """Compute the lexicographic ``names`` of each suffix's first 1, 2, 4, ... symbols.

    Sorting by ``names`` gives suffix order. A sequence is excluded from later passes once its names
    cover its full length, so a few long sequences do not add passes for the short ones.
    """
    max_length = symbols.agg(F.max("length")).first()[0] or 0
    suffixes = symbols.withColumn("names", F.array("symbol")).select(*_SUFFIX_COLUMNS)
    sequence_window = Window.partitionBy("end").orderBy("at")
    finished = []
    span = 1
    while span < max_length:
        left = F.element_at("names", -1)
        right = F.lead(left, span, -1).over(sequence_window)
        paired = materialize(suffixes.withColumns({"left": left, "right": right}))
        finished.append(paired.filter(F.col("length") <= span).select(*_SUFFIX_COLUMNS))
        active = paired.filter(F.col("length") > span)
        pairs = materialize(
            assign_lexicographic_names(active.groupBy("left", "right").count())
        )
        suffixes = (
            salted_join(active, pairs, ["left", "right"], counted="count")
            .withColumn("names", F.array_append("names", F.col("name")))
            .select(*_SUFFIX_COLUMNS)
        )
        span *= 2
    return reduce(DataFrame.union, finished, materialize(suffixes))


def _with_lcp(ranked: DataFrame, symbols: DataFrame) -> DataFrame:
    """Compute each suffix's LCP with its predecessor in rank order.

    Their shared names bound the LCP within a factor of two. When consecutive suffixes have
    consecutive predecessors, their matches all end at the same position, so only the last one needs
    to compare symbols. This takes O(n log n) comparisons in total (Kärkkäinen,
    Manzini and Puglisi, CPM 2009).
    """
    at, other_at = F.col("at"), F.col("other_at")
    name_matches = F.zip_with("names", "other_names", lambda left, right: left == right)
    levels = F.coalesce(
        F.array_size(F.filter(name_matches, lambda is_equal: is_equal)), F.lit(0)
    )
    lcp_bound = F.pow(2, levels).cast("bigint")
    shorter_length = F.least(F.col("end") - at, F.col("other_end") - other_at)

    window = Window.partitionBy("end").orderBy("at")
    reducible = (
        (levels > 0)
        & (shorter_length > 1)
        & (F.lead(other_at).over(window) == other_at + 1)
    )
    bounded = materialize(
        ranked.select(
            "rank",
            "at",
            "end",
            "other_at",
            F.least(F.shiftright(lcp_bound, 1), shorter_length).alias("least"),
            F.least(lcp_bound - 1, shorter_length).alias("most"),
            (~reducible.eqNullSafe(True)).alias("compares"),
        )
    )

    offset = F.col("offset")
    mismatches = (
        bounded.filter(F.col("compares") & (F.col("least") < F.col("most")))
        .withColumn("offset", F.explode(F.sequence("least", F.col("most") - 1)))
        .select(
            "at",
            "offset",
            F.explode(F.array(at + offset, other_at + offset)).alias("cell"),
        )
        .join(symbols.select(at.alias("cell"), "symbol"), "cell")
        .groupBy("at", "offset")
        .agg(F.bit_xor("symbol").alias("difference"))
        .filter(F.col("difference") != 0)
        .groupBy("at")
        .agg(F.min("offset").alias("mismatch"))
    )
    computed_end = F.when(F.col("compares"), at + F.coalesce("mismatch", "most"))
    end = F.last(computed_end, ignorenulls=True).over(
        Window.partitionBy("end").orderBy(at.desc())
    )
    return bounded.join(mismatches, "at", "left").select(
        "rank", "at", (end - at).alias("lcp")
    )


def _match_within_block(block: pa.Table) -> pa.Table:
    """Match suffixes within a block, flagging as ``open`` those that other blocks may affect."""
    block = block.sort_by("rank")
    rank, at, lcp, match = (
        block[name].to_numpy() for name in ("rank", "at", "lcp", "match")
    )
    next_lcp = np.append(lcp[1:], np.iinfo(np.int64).max)
    left_matches = _match_nearest_earlier(at, lcp)
    right_matches = _match_nearest_earlier(at[::-1], next_lcp[::-1])[::-1]
    match = np.maximum.reduce([match, left_matches, right_matches])

    prefix_min = np.minimum.accumulate(lcp)
    suffix_min = np.minimum.accumulate(next_lcp[::-1])[::-1]
    is_open = match < np.maximum(prefix_min, suffix_min)
    # Each open suffix carries the minimum LCP since the previous open one. The last suffix is
    # always open, so no interval boundary is lost when the resolved suffixes are dropped.
    merged_lcp = lcp.copy()
    merged_lcp[is_open] = np.minimum.reduceat(
        lcp, np.append(0, np.flatnonzero(is_open)[:-1] + 1)
    )
    return pa.table(
        {"rank": rank, "at": at, "lcp": merged_lcp, "match": match, "open": is_open}
    )


def _match_nearest_earlier(at: np.ndarray, lcp: np.ndarray) -> np.ndarray:
    """Return each suffix's LCP with the nearest preceding entry that has a smaller position."""
    matches, stack = [], []
    for position, min_lcp in zip(at.tolist(), lcp.tolist()):
        while stack and stack[-1][0] > position:
            min_lcp = min(min_lcp, stack.pop()[1])
        matches.append(min_lcp if stack else 0)
        stack.append((position, min_lcp))
    return np.array(matches, dtype=np.int64)
