"""Deterministic deduplication."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.operators.bitmaps import split_duplicate_candidates
from tamiz.operators.joins import lookup_join
from tamiz.operators.ordered import running_totals
from tamiz.scratch import materialize


def keep_first(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    aggregations: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the lowest ``order``. Null keys compare equal.

    ``order`` must be unique and non-null. ``aggregations`` are computed over each whole group and
    added as columns, replacing any with the same name.

    Uses an aggregation instead of a window so that hot keys are partially aggregated before the
    shuffle. Spark uses sort-based aggregation for strings; the leading hash lets that sort resolve
    almost every comparison from a single 64-bit prefix.
    """
    aggregations = aggregations or {}
    value_columns = [
        name for name in rows.columns if name not in (*keys, *aggregations)
    ]
    return (
        rows.groupBy(F.xxhash64(*keys).alias("_hash"), *keys)
        .agg(
            F.min_by(F.struct(*value_columns), order).alias("_first"),
            *(expr.alias(name) for name, expr in aggregations.items()),
        )
        .select(*keys, "_first.*", *aggregations)
        .select(*dict.fromkeys([*rows.columns, *aggregations]))
    )


def keep_first_materialized(
    rows: DataFrame, keys: Sequence[str], order: str, sum_columns: Sequence[str] = ()
) -> DataFrame:
    """Apply ``keep_first`` to materialized rows, summing ``sum_columns`` within each group.

    Only possible duplicates are shuffled and materialized again. The remaining rows are read in
    place, so the result is as cheap to reuse as a materialized table.
    """
    candidates, unique_rows = split_duplicate_candidates(rows, keys)
    deduplicated = keep_first(
        candidates, keys, order, {name: F.sum(name) for name in sum_columns}
    )
    return union_deduplicated(unique_rows, deduplicated, keys)


def union_deduplicated(
    unique_rows: DataFrame, deduplicated: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Materialize ``deduplicated`` and union it with the rows that had no duplicates."""
    # Grouping normalizes -0.0 keys to 0.0; adding zero does the same for the ungrouped rows.
    float_keys = [
        name
        for name, dtype in unique_rows.dtypes
        if name in keys and dtype in ("float", "double")
    ]
    unique_rows = unique_rows.withColumns(
        {
            name: F.col(name) + F.lit(0).cast(unique_rows.schema[name].dataType)
            for name in float_keys
        }
    )
    return unique_rows.unionByName(materialize(deduplicated, compact=True))


def subtract_earliest(
    rows: DataFrame, to_remove: DataFrame, keys: Sequence[str], order: str
) -> DataFrame:
    """Remove one row per ``to_remove`` row with matching ``keys``, lowest ``order`` first.

    Unlike ``exceptAll``, this preserves non-key columns. The result is materialized.
    """
    numbered = running_totals(rows, keys, [order], {"_copy": F.lit(1)})
    removal_counts = to_remove.groupBy(*keys).agg(F.count("*").alias("_taken"))
    is_retained = F.col("_copy") > F.coalesce("_taken", F.lit(0))
    joined = lookup_join(numbered, removal_counts, keys, "left", base=rows)
    return materialize(joined.filter(is_retained).select(rows.columns))
