"""Monthly comparisons between an incoming feed and the stored sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions.dates import month_start, year_month
from tamiz.functions.numbers import sum_revenue
from tamiz.operators.joins import lookup_join
from tamiz.operators.names import normalize_names
from tamiz.schema import PERIOD, SALE_FIELDS
from tamiz.scratch import materialize

_DRIFT_FIELDS = ["producto", "categoria", "region", "vendedor"]


def count_refresh_changes(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Count the sales per month that a full refresh would leave unchanged, add and remove."""
    is_incoming = F.col("is_new")
    total = F.col("total")
    old_count, new_count = F.col("old"), F.col("new")
    matched_count = F.least(old_count, new_count)
    return (
        _union_with_source_flag(stored_df, incoming_df, SALE_FIELDS)
        .groupBy(*SALE_FIELDS)
        .agg(
            F.count_if(~is_incoming).alias("old"),
            F.count_if(is_incoming).alias("new"),
            F.sum(F.when(is_incoming, total).otherwise(-total)).alias("change"),
        )
        .groupBy(month_start("fecha").alias(PERIOD))
        .agg(
            F.sum(old_count).alias("stored_rows"),
            F.sum(new_count).alias("incoming_rows"),
            F.sum(matched_count).alias("unchanged"),
            F.sum(new_count - matched_count).alias("added"),
            F.sum(old_count - matched_count).alias("removed"),
            sum_revenue("change").alias("revenue_change"),
        )
        .withColumn(PERIOD, year_month(PERIOD))
    )


def distribution_drift(stored_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
    """Compute the total variation distance per categorical column, for months in both inputs."""
    group_keys = ["month", "column_name"]
    old_count, new_count = F.col("old"), F.col("new")
    raw_counts_df = (
        _union_with_source_flag(stored_df, incoming_df, ["fecha", *_DRIFT_FIELDS])
        .withColumn("month", month_start("fecha"))
        .unpivot(["month", "is_new"], _DRIFT_FIELDS, "column_name", "value")
        .groupBy(*group_keys, "value")
        .agg(
            F.count_if(~F.col("is_new")).alias("old"), F.count_if("is_new").alias("new")
        )
    )
    value_counts_df = materialize(
        normalize_names(raw_counts_df, "value")
        .groupBy(*group_keys, "value")
        .agg(F.sum(old_count).alias("old"), F.sum(new_count).alias("new"))
        .drop("value")
    )
    feed_rows = F.col("feed_rows")
    stored_rows = F.col("stored_rows")
    totals_df = (
        value_counts_df.groupBy(*group_keys)
        .agg(F.sum(new_count).alias("feed_rows"), F.sum(old_count).alias("stored_rows"))
        .filter((feed_rows > 0) & (stored_rows > 0))
    )
    return (
        lookup_join(value_counts_df, totals_df, group_keys)
        .groupBy(
            year_month("month").alias(PERIOD), "column_name", feed_rows, stored_rows
        )
        .agg(
            (F.sum(F.abs(new_count / feed_rows - old_count / stored_rows)) / 2).alias(
                "distance"
            ),
            F.count_if(old_count == 0).alias("new_values"),
        )
    )


def _union_with_source_flag(
    stored_df: DataFrame, incoming_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    flagged_df = stored_df.select(*fields, F.lit(False).alias("is_new"))
    return flagged_df.union(incoming_df.select(*fields, F.lit(True)))
