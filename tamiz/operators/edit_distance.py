"""Fuzzy string matching within a small edit distance, using equi-joins."""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.operators.joins import lookup_join

_SEGMENTS = 5
_SEGMENT_PAIRS = list(combinations(range(_SEGMENTS), 2))


def one_edit_edges(words: DataFrame, column: str) -> DataFrame:
    """Return edges (``a``, ``b``) connecting distinct words that are one edit apart.

    Words that match after deleting the same position differ by one substitution. Each is linked to
    the smallest word in its group, which gives the same connectivity as listing every pair.
    """
    word, position = F.col("a"), F.col("at")
    deletion_variants = (
        words.select(F.col(column).alias("a"))
        .filter(word != "")
        .withColumn("at", F.explode(F.sequence(F.lit(1), F.length(word))))
        .withColumn(
            "rest", F.concat(F.left(word, position - 1), F.substr(word, position + 1))
        )
    )
    representatives = (
        deletion_variants.groupBy("rest", "at")
        .agg(F.min("a").alias("b"), F.count("*").alias("words"))
        .filter(F.col("words") > 1)
    )
    deletion_targets = words.select(
        F.col(column).alias("rest"), F.col(column).alias("b")
    )
    substitutions = deletion_variants.join(representatives, ["rest", "at"]).select(
        "a", "b"
    )
    deletions = deletion_variants.join(deletion_targets, "rest").select("a", "b")
    return substitutions.union(deletions)


def nearest_within_two_edits(
    texts: DataFrame, targets: DataFrame, keys: Sequence[str], column: str
) -> DataFrame:
    """Find the ``nearest`` target with matching keys, and its ``distance``, per distinct string.

    Matching is case-insensitive, ties go to the smallest target, and strings with no target within
    two edits are dropped. Two edits affect at most two of a target's five segments (Li, Deng, Wang
    and Feng, VLDB 2011), so targets are indexed by every combination of three unchanged segments.
    Each string probes all combinations, allowing each edited segment's length to differ by one.
    """
    probes = _signatures(texts, keys, column, growth=(-1, 0, 1))
    index = _signatures(targets, keys, column, growth=(0,)).withColumnRenamed(
        column, "nearest"
    )
    distance = F.levenshtein(F.lower(column), F.lower("nearest"), 2)
    return (
        lookup_join(probes, index, ["_signature", *keys])
        .select(*keys, column, "nearest")
        .distinct()
        .withColumn("distance", distance)
        .filter(F.col("distance") >= 0)
        .groupBy(*keys, column)
        .agg(F.min(F.struct("distance", "nearest")).alias("_best"))
        .select(*keys, column, "_best.nearest", "_best.distance")
    )


def _signatures(
    df: DataFrame, keys: Sequence[str], column: str, growth: Sequence[int]
) -> DataFrame:
    """Hash each string without segments i and j, whose lengths changed by ``gi`` and ``gj``."""
    layouts = ", ".join(
        f"struct({i} AS i, {j} AS j, {gi} AS gi, {gj} AS gj)"
        for (i, j), gi, gj in product(_SEGMENT_PAIRS, growth, growth)
    )
    text, i, j, gi, gj = map(F.col, ("_text", "i", "j", "gi", "gj"))
    target_length = F.length(text) - gi - gj

    def segment_start(segment: Column) -> Column:
        return F.floor(segment * target_length / _SEGMENTS).cast("int")

    prefix = F.left(text, segment_start(i))
    middle = F.substr(
        text, segment_start(i + 1) + gi + 1, segment_start(j) - segment_start(i + 1)
    )
    suffix = F.right(text, target_length - segment_start(j + 1))
    return (
        df.select(*keys, column, F.lower(column).alias("_text"))
        .select("*", F.expr(f"inline(array({layouts}))"))
        .select(
            *keys,
            column,
            F.xxhash64(target_length, i, j, prefix, middle, suffix).alias("_signature"),
        )
    )
