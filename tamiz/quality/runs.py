"""Run outcomes and stage metrics from the ETL run log."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.dates import year_month, utc_date
from tamiz.functions.numbers import safe_divide, sum_counts
from tamiz.operators.ordered import exact_percentile, rank_histogram
from tamiz.schema import PERIOD
from tamiz.warehouse.run_log import COMPLETED, EXTRACT, FAILED, LOAD


def run_outcomes(run_log: DataFrame, rejects: DataFrame) -> DataFrame:
    """Summarize each run's outcome and counts, and reconcile logged and quarantined rejects."""
    state_cols = ("status", "records_processed", "records_rejected")
    time_aggs = [
        F.min("started_at").alias("started_at"),
        F.max("completed_at").alias("completed_at"),
    ]
    stages = run_log.groupBy("execution_id", "stage").agg(
        *(F.max_by(name, "id").alias(name) for name in state_cols), *time_aggs
    )

    is_completed = F.col("status") == COMPLETED

    def get_processed_count(stage: str) -> Column:
        return F.max(
            F.when(is_completed & (F.col("stage") == stage), F.col("records_processed"))
        )

    outcome = (
        F.when(F.bool_or(is_completed & (F.col("stage") == LOAD)), COMPLETED)
        .when(F.bool_or(F.col("status") == FAILED), FAILED)
        .otherwise("UNFINISHED")
    )
    runs = stages.groupBy("execution_id").agg(
        outcome.alias("outcome"),
        get_processed_count(EXTRACT).alias("records_read"),
        get_processed_count(LOAD).alias("records_loaded"),
        F.sum(F.when(is_completed, F.col("records_rejected"))).alias("logged_rejects"),
        *time_aggs,
    )
    quarantine_counts = rejects.groupBy("execution_id").agg(
        F.count("*").alias("stored_rejects")
    )
    return (
        runs.join(quarantine_counts, "execution_id", "full")
        .fillna({"outcome": "UNLOGGED", "logged_rejects": 0, "stored_rejects": 0})
        .select(
            "execution_id",
            "outcome",
            "records_read",
            "records_loaded",
            "logged_rejects",
            "stored_rejects",
            (F.col("logged_rejects") == F.col("stored_rejects")).alias("rejects_agree"),
            "started_at",
            "completed_at",
        )
    )


def stage_timings(run_log: DataFrame) -> DataFrame:
    """Compute attempts, failures, duration percentiles and throughput by stage and month."""
    group_cols = ["stage", PERIOD]
    status = F.col("status")
    duration = F.col("duration_seconds")
    attempts = (
        run_log.filter(F.isnotnull("started_at") & status.isin(COMPLETED, FAILED))
        .drop("id")
        .distinct()
        .withColumn(PERIOD, year_month(utc_date("started_at")))
    )
    counts = attempts.groupBy(*group_cols).agg(
        F.count("*").alias("attempts"), F.count_if(status == FAILED).alias("failures")
    )
    histogram = (
        attempts.filter((status == COMPLETED) & duration.isNotNull())
        .groupBy(*group_cols, duration)
        .agg(
            F.count("*").alias("count"),
            sum_counts("records_processed").alias("records"),
        )
    )
    timings = (
        rank_histogram(histogram, group_cols, "duration_seconds")
        .groupBy(*group_cols)
        .agg(
            exact_percentile("duration_seconds", 50).alias("p50_seconds"),
            exact_percentile("duration_seconds", 95).alias("p95_seconds"),
            safe_divide(F.sum("records"), F.sum(duration * F.col("count"))).alias(
                "rows_per_second"
            ),
        )
    )
    return counts.join(timings, group_cols, "left")
