"""Data profiling for the raw feed, before any rows are filtered out."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.numbers import safe_divide
from tamiz.functions.text import null_if_marker, value_pattern
from tamiz.plans.steps import (
    clean_text,
    fill_defaults,
    fix_numbers,
    normalize,
    parse_dates,
)
from tamiz.schema import SALE_FIELDS, SALE_KEY, TEXT_FIELDS

_PATTERN_FIELDS = ["fecha", "cantidad", "precio_unitario", "total", "cliente_id"]
_HEAVY_HITTER_FIELDS = ["cliente_id", "producto", "vendedor"]

# 2^16 registers give a standard error of 0.4%.
_DISTINCT_SKETCH_BITS = 16
# With 10,000 counters, the frequency error is below 0.04% of the row count.
_MAX_TRACKED_ITEMS = 10_000


def null_counts(raw: DataFrame) -> DataFrame:
    """Count nulls per column and overall, before and after parsing dates and numbers."""
    null_flags = {
        f"{name}_missing": null_if_marker(F.col(name)).isNull() for name in SALE_FIELDS
    }
    parsed = fix_numbers(parse_dates(raw.withColumns(null_flags)))
    before = {name: F.count_if(f"{name}_missing") for name in SALE_FIELDS}
    after = {
        name: before[name] if name in TEXT_FIELDS else F.count_if(F.isnull(name))
        for name in SALE_FIELDS
    }
    before["ALL"], after["ALL"] = sum(before.values()), sum(after.values())
    column_stats = [
        _column_stats_struct(
            name, nulls_as_read=before[name], nulls_after_parsing=after[name]
        )
        for name in before
    ]
    return _build_profile(parsed, column_stats).withColumn(
        "has_nulls", F.col("nulls_after_parsing") > 0
    )


def value_patterns(raw: DataFrame) -> DataFrame:
    """Count the format patterns of raw dates, numbers and customer IDs, with an example of each."""
    values = raw.unpivot([], _PATTERN_FIELDS, "column_name", "value").dropna()
    non_null_counts = _build_profile(
        raw,
        [_column_stats_struct(name, filled=F.count(name)) for name in _PATTERN_FIELDS],
    )
    return (
        values.groupBy("column_name", "value")
        .count()
        .groupBy("column_name", value_pattern(F.col("value")).alias("pattern"))
        .agg(F.sum("count").alias("row_count"), F.min("value").alias("example"))
        # Safe to broadcast: one row per profiled column.
        .join(F.broadcast(non_null_counts), "column_name")
        .withColumn("share", safe_divide(F.col("row_count"), F.col("filled")))
        .drop("filled")
    )


def distinct_estimates(raw: DataFrame) -> DataFrame:
    """Estimate the cardinality of each column and of the sale key with HyperLogLog, in one scan."""
    # xxhash64 skips nulls, so also hash the null flags to distinguish which key columns are null.
    key_hash = F.xxhash64(*SALE_KEY, *(F.isnull(name) for name in SALE_KEY))
    hashes = {
        f"{name}_hash": F.when(
            null_if_marker(F.col(name)).isNotNull(), F.xxhash64(name)
        )
        for name in SALE_FIELDS
    }
    hashed = normalize(raw.withColumns(hashes)).withColumn("sale_key_hash", key_hash)

    def build_stats(name: str) -> Column:
        sketch = F.hll_sketch_agg(f"{name}_hash", _DISTINCT_SKETCH_BITS)
        estimate = F.hll_sketch_estimate(sketch)
        return _column_stats_struct(
            name, row_count=F.count(f"{name}_hash"), distinct_estimate=estimate
        )

    return _build_profile(
        hashed, [build_stats(name) for name in (*SALE_FIELDS, "sale_key")]
    )


def heavy_hitters(raw: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find customers, products and sellers in at least ``min_share`` of rows, using top-k sketches.

    The threshold is 75% of ``min_share`` so that estimation error causes no false negatives.
    """
    threshold = 0.75 * min_share
    top_k_args = F.lit(int(1 / threshold) + 1), F.lit(_MAX_TRACKED_ITEMS)
    column_stats = [
        _column_stats_struct(
            name,
            rows=F.count("*"),
            top=F.call_function("approx_top_k", F.col(name), *top_k_args),
        )
        for name in _HEAVY_HITTER_FIELDS
    ]
    return (
        _build_profile(fill_defaults(clean_text(raw)), column_stats)
        .select("column_name", "rows", F.inline("top").alias("valor", "estimated_rows"))
        .filter(
            F.isnotnull("valor")
            & (F.col("estimated_rows") >= F.col("rows") * threshold)
        )
        .drop("rows")
    )


def _column_stats_struct(column_name: str, **aggregates: Column) -> Column:
    metrics = (value.alias(name) for name, value in aggregates.items())
    return F.struct(F.lit(column_name).alias("column_name"), *metrics)


def _build_profile(df: DataFrame, column_stats: list[Column]) -> DataFrame:
    """Compute all stats structs in a single aggregation and return one row per struct."""
    return df.agg(F.array(*column_stats).alias("lines")).select(F.inline("lines"))
