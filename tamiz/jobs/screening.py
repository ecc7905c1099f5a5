"""Data quality jobs that decide which feed records are published, held or quarantined."""

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions.dates import utc_date
from tamiz.functions.numbers import safe_divide
from tamiz.functions.payload import row_to_json
from tamiz.operators.joins import lookup_join
from tamiz.operators.validation import Lookup, Rules, validate
from tamiz.plans.cleaning import clean, outcome_counts
from tamiz.schema import REASON
from tamiz.scratch import materialize, scratch_scope
from tamiz.warehouse.catalog import Warehouse
from tamiz.warehouse.quarantine import quarantine
from tamiz.warehouse.run_log import Run

PUBLISHED = "ventas_published"
HELD = "ventas_held"
QUALITY_GATE_RESULTS = "gate_verdicts"


def apply_daily_quality_gate(
    warehouse: Warehouse, raw_feed: DataFrame, run: Run, max_reject_percent: int = 20
) -> DataFrame:
    """Publish arrival dates with at most ``max_reject_percent`` invalid records; hold the rest.

    Loadable sales overwrite ``ventas_published`` and ``ventas_held``, and rejects are quarantined.
    Returns the stored quality gate result for each date.
    """
    warehouse.provision()
    dated_feed = raw_feed.withColumn("received_on", utc_date("received_at"))
    with scratch_scope(warehouse.spark):
        cleaned = clean(dated_feed).materialized()
        outcomes = cleaned.rows.groupBy("received_on").agg(*outcome_counts())
        record_count = F.col("records")
        rejected_count = F.col("rejected")
        unique_count = rejected_count + F.col("over_limit") + F.col("loadable")
        gate_results = materialize(
            dated_feed.groupBy("received_on")
            .agg(F.count("*").alias("records"))
            .join(outcomes, "received_on", "left")
            .fillna(0)
            .select(
                "received_on",
                record_count,
                (record_count - unique_count).alias("duplicates"),
                rejected_count,
                "over_limit",
                "loadable",
                safe_divide(rejected_count * 100, record_count).alias("rejection_rate"),
                (rejected_count * 100 > record_count * max_reject_percent).alias(
                    "held"
                ),
            )
        )

        hold_flags = gate_results.select("received_on", "held")
        sales = lookup_join(
            cleaned.loadable("received_on"), hold_flags, ["received_on"]
        )
        quarantine(warehouse, cleaned.rejects(), run, cleaned.reject_blocks())
        warehouse.replace(HELD, sales.filter(F.col("held")).drop("held"))
        warehouse.replace(PUBLISHED, sales.filter(~F.col("held")).drop("held"))

        by_day = warehouse.table(PUBLISHED).groupBy("received_on")
        published_counts = by_day.agg(F.count("*").alias("published"))
        warehouse.replace(
            QUALITY_GATE_RESULTS,
            gate_results.join(published_counts, "received_on", "left").fillna(0),
        )
    return warehouse.table(QUALITY_GATE_RESULTS)


def validate_and_load(
    warehouse: Warehouse,
    table: str,
    df: DataFrame,
    rules: Rules,
    run: Run,
    lookups: Iterable[Lookup] = (),
) -> None:
    """Validate any feed, overwrite ``table`` with valid rows, and quarantine the rest as JSON."""
    warehouse.provision()
    with scratch_scope(warehouse.spark):
        validated = materialize(validate(df, rules, lookups))
        is_valid = F.col(REASON) == ""
        rejects = validated.filter(~is_valid).select(
            row_to_json(df.columns).alias("raw_data"), REASON
        )
        quarantine(warehouse, rejects, run)
        warehouse.replace(table, validated.filter(is_valid).drop(REASON))
