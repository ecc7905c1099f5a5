"""Queries that replay a snapshot table through a sandboxed streaming job and return its output.

The table is split into several deliveries, and the stream resumes from its checkpoint for each.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tamiz.schema import ROW_ORDER, RUN_LOG, SALE_FIELDS, SALES
from tamiz.scratch import SPLITTABLE_PARQUET, new_scratch_path
from tamiz.session import defaulting
from tamiz.sources.replay import (
    REPLAY_FILE_NUMBERING,
    split_into_batches,
    write_delivered_files,
)
from tamiz.sources.snapshot import read_feed, read_table
from tamiz.streaming import corrections, feed, landing, stalls
from tamiz.streaming.inbox import Inbox
from tamiz.warehouse.sandbox import new_sandbox, sandbox_from_snapshot

NUM_DELIVERIES = 3

_MIN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"


def stream_sales_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the sales loaded from the feed by streaming cleaning, deduplication and validation."""
    warehouse = new_sandbox(spark)
    _replay(
        read_feed(spark, snapshot), ROW_ORDER, partial(feed.start_sales_load, warehouse)
    )
    return warehouse.table(feed.STREAMED_SALES).select(ROW_ORDER, *SALE_FIELDS)


def stream_daily_close(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return daily sales counts and revenue, split into on-time and late arrivals."""
    warehouse = new_sandbox(spark)
    _replay(
        read_feed(spark, snapshot),
        ROW_ORDER,
        partial(feed.start_daily_close, warehouse),
    )
    return warehouse.table(feed.DAILY_CLOSE)


def stream_quality_monitor(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return invalid row counts per sliding arrival-time window, flagging high failure rates."""
    warehouse = new_sandbox(spark)
    _replay(
        read_feed(spark, snapshot),
        ROW_ORDER,
        partial(feed.start_quality_monitor, warehouse),
    )
    return warehouse.table(feed.QUALITY_WINDOWS)


def stream_category_report(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the category report after streaming all corrections and deletes."""
    warehouse = sandbox_from_snapshot(spark, snapshot, SALES)
    changes = read_table(spark, snapshot, "ventas_changes")
    _replay(changes, "change_id", partial(corrections.start_category_report, warehouse))
    return warehouse.table(corrections.LIVE_REPORT)


def stream_stalled_stages(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the stages in the run log that started but did not finish within 30 minutes."""
    warehouse = new_sandbox(spark)
    run_log = read_table(spark, snapshot, RUN_LOG)
    _replay(run_log, "id", partial(stalls.start_stall_alerts, warehouse))
    return warehouse.table(stalls.OPEN_ALERTS)


def stream_csv_landing(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return a drop folder's ledger of ingested, rejected and duplicate files."""
    warehouse = new_sandbox(spark)
    start_query = partial(
        landing.start_csv_landing, warehouse, numbering=REPLAY_FILE_NUMBERING
    )
    _replay(
        read_table(spark, snapshot, "ventas_csv"),
        "file_id",
        start_query,
        write_delivered_files,
    )
    ledger = warehouse.table(landing.LEDGER)
    return ledger.select("file_id", "status", "repeat_of", "records_landed")


def _append_parquet(rows: DataFrame, folder: str) -> None:
    rows.write.mode("append").options(**SPLITTABLE_PARQUET).parquet(folder)


def _replay(
    rows: DataFrame,
    order_col: str,
    start_query: Callable[[Inbox], StreamingQuery],
    write_batch: Callable[[DataFrame, str], object] = _append_parquet,
) -> None:
    spark = rows.sparkSession
    root = new_scratch_path(spark, "stream")
    inbox = Inbox(f"{root}/inbox", f"{root}/checkpoint")
    # A delivery may span only a fraction of the input splits, so create enough to use all cores.
    min_partitions = str(spark.sparkContext.defaultParallelism * NUM_DELIVERIES)
    for batch_df in split_into_batches(rows, order_col, NUM_DELIVERIES):
        with defaulting(spark, _MIN_PARTITIONS_SETTING, min_partitions):
            write_batch(batch_df, inbox.folder)
        start_query(inbox).awaitTermination()
