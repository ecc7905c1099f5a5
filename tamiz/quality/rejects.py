"""Analysis of rejected records in the quarantine table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions.dates import year_month, utc_date
from tamiz.functions.numbers import safe_divide, sum_counts
from tamiz.functions.payload import payload_field, parse_payload
from tamiz.schema import PERIOD, REASON, SALE_FIELDS


def parse_payloads(rejects: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse each payload into typed columns, all null unless it is a single valid JSON object."""
    payload = F.col("payload")
    extra_keys = F.array_except(
        F.json_object_keys("raw_data"), F.lit(list(SALE_FIELDS))
    )
    return rejects.withColumn("payload", parse_payload(F.col("raw_data"))).select(
        "id",
        *passthrough_cols,
        payload.isNotNull().alias("readable"),
        *(payload_field(payload, name).alias(name) for name in SALE_FIELDS),
        F.when(payload.isNotNull(), F.size(extra_keys)).alias("extra_keys"),
    )


def reasons_by_month(rejects: DataFrame) -> DataFrame:
    """Count quarantined rows and distinct runs by month and reason code."""
    month = F.coalesce(year_month(utc_date("rejected_at")), F.lit("unknown")).alias(
        PERIOD
    )
    counts_by_run = rejects.groupBy(month, "execution_id", REASON).count()
    monthly_totals = counts_by_run.groupBy(PERIOD).agg(
        F.sum("count").alias("all_rejects")
    )
    codes = F.array_except(F.split(F.trim(REASON), " *, *"), F.lit([""]))
    return (
        counts_by_run.select(
            "*", F.size(codes).alias("codes"), F.explode(codes).alias("reason")
        )
        .groupBy(PERIOD, "reason")
        .agg(
            F.sum("count").alias("rejects"),
            sum_counts(F.when(F.col("codes") == 1, F.col("count"))).alias(
                "sole_reason"
            ),
            F.count_distinct("execution_id").alias("runs"),
        )
        .join(monthly_totals, PERIOD)
        .withColumn("share", safe_divide(F.col("rejects"), F.col("all_rejects")))
        .drop("all_rejects")
    )


def find_recurring_rejects(rejects: DataFrame) -> DataFrame:
    """Find payloads rejected by two or more runs, which indicate unresolved upstream issues."""
    by_payload = rejects.groupBy(F.xxhash64("raw_data").alias("hash"), "raw_data")
    return (
        by_payload.agg(
            F.min("id").alias("first_id"),
            F.count_distinct("execution_id").alias("runs"),
            F.count("*").alias("copies"),
            F.min("rejected_at").alias("first_rejected_at"),
            F.max("rejected_at").alias("last_rejected_at"),
            F.max_by(REASON, "id").alias(REASON),
        )
        .filter(F.col("runs") > 1)
        .drop("hash", "raw_data")
    )
