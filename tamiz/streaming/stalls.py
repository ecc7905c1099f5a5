"""Alerts for stages that start but do not finish within a timeout."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tamiz.operators.joins import lookup_join
from tamiz.schema import LOG_COLUMNS
from tamiz.scratch import materialize
from tamiz.streaming.inbox import Inbox
from tamiz.warehouse.catalog import (
    Warehouse,
    collect_distinct_days,
    day_partition_filter,
)
from tamiz.warehouse.run_log import COMPLETED, FAILED, STARTED, Run

OPEN_ALERTS = "stalled_stages"
STAGE_ENDS = "stage_ends"

_STAGE_KEY = ["execution_id", "stage"]
_ALERT_COLUMNS = {
    "execution_id": "string",
    "stage": "string",
    "started_at": "timestamp",
    "deadline": "timestamp",
}


def start_stall_alerts(
    warehouse: Warehouse, inbox: Inbox, patience: timedelta = timedelta(minutes=30)
) -> StreamingQuery:
    """Maintain ``stalled_stages``: start events with no end event within the ``patience`` timeout.

    Log rows may arrive out of order, so end events are stored, partitioned by day, to match
    late-arriving starts. A batch reads only the partitions for its own start events; an existing
    alert can only be resolved by an end event in the current batch.
    """

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        events = materialize(batch_df.drop("error_message"), warehouse.spark)
        ends = _ends_by_bucket(events, patience).withColumn(
            "day", _bucket_date(F.col("key.slot"), patience)
        )
        # A retry may append duplicate end events, which do not affect matching.
        warehouse.append(STAGE_ENDS, ends, "day")

        starts = (
            events.filter(F.col("status") == STARTED)
            .select(*_STAGE_KEY, "started_at")
            .dropna()
        )
        days = collect_distinct_days(
            starts, _bucket_date(_time_bucket("started_at", patience), patience)
        )
        ends = ends.unionByName(
            warehouse.table(STAGE_ENDS).filter(day_partition_filter("day", days))
        )
        pending_starts = starts.union(
            warehouse.table(OPEN_ALERTS).drop("deadline")
        ).distinct()
        warehouse.replace(
            OPEN_ALERTS, _unmatched_starts(pending_starts, ends, patience)
        )

    warehouse.provision()
    warehouse.create(OPEN_ALERTS, _ALERT_COLUMNS)
    return inbox.start(
        warehouse, inbox.read_parquet(warehouse.spark, LOG_COLUMNS), process_batch
    )


def _bucket_date(bucket: Column, timeout: timedelta) -> Column:
    return F.date_from_unix_date(
        F.floor(bucket * (timeout / timedelta(days=1))).cast("int")
    )


def _time_bucket(timestamp_col: str, timeout: timedelta) -> Column:
    micros = F.unix_micros(timestamp_col).cast("decimal(20,0)")
    return F.floor(micros / (timeout // timedelta.resolution)).cast("bigint")


def _ends_by_bucket(events: DataFrame, timeout: timedelta) -> DataFrame:
    """Aggregate end events into ``timeout``-wide buckets, keeping two end times for each.

    A start is matched if the latest end in its bucket is at or after it, or if the earliest end in
    the next bucket is at or before its deadline. This avoids a range join between starts and ends.
    """
    bucket = _time_bucket("completed_at", timeout)
    end_time = F.col("completed_at")
    offset = F.col("ahead")
    return (
        events.filter(F.col("status").isin(COMPLETED, FAILED) & end_time.isNotNull())
        .select("*", F.posexplode(F.array(bucket, bucket - 1)).alias("ahead", "slot"))
        .groupBy(F.struct(*_STAGE_KEY, "slot").alias("key"))
        .agg(
            F.max(F.when(offset == 0, end_time)).alias("latest"),
            F.min(F.when(offset == 1, end_time)).alias("earliest_next"),
        )
    )


def _unmatched_starts(
    starts: DataFrame, ends: DataFrame, timeout: timedelta
) -> DataFrame:
    join_key = F.struct(*_STAGE_KEY, _time_bucket("started_at", timeout).alias("slot"))
    deadline = F.timestamp_micros(
        F.unix_micros("started_at") + timeout // timedelta.resolution
    )
    starts = starts.withColumns({"deadline": deadline, "key": join_key})
    candidate_ends = (
        ends.join(starts.select("key").distinct(), "key", "semi")
        .groupBy("key")
        .agg(
            F.max("latest").alias("latest"),
            F.min("earliest_next").alias("earliest_next"),
        )
    )
    is_matched = (F.col("latest") >= F.col("started_at")) | (
        F.col("earliest_next") <= deadline
    )
    return (
        lookup_join(starts, candidate_ends, ["key"], "left")
        .filter(~F.coalesce(is_matched, F.lit(False)))
        .select(*_STAGE_KEY, "started_at", "deadline")
    )
