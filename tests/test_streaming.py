"""Tests that streams recover from mid-batch failures and handle out-of-order input."""

import os
from collections import Counter
from datetime import datetime
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tamiz.jobs.incremental import REJECTED_CHANGES
from tamiz.schema import QUARANTINE, RAW_COLUMNS, RUN_LOG, SALE_FIELDS, SALE_KEY, SALES
from tamiz.scratch import materialize
from tamiz.sources.replay import (
    REPLAY_FILE_NUMBERING,
    split_into_batches,
    write_delivered_files,
)
from tamiz.sources.snapshot import read_table
from tamiz.sources.text_lines import numbered_by
from tamiz.sql_checks import load_check_statements
from tamiz.streaming import corrections, feed, landing, queries, stalls
from tamiz.streaming.inbox import Inbox
from tamiz.warehouse.run_log import RunLog
from tests.brute_force import parse_delivered_files
from tests.compare import assert_same_rows, query_duckdb, records, sorted_tuples
from tests.stored import touching_only
from tests.worked_example import EXAMPLE_CSV, RUN

SQL = load_check_statements()


def append_parquet(rows, folder):
    rows.write.mode("append").parquet(folder)


def split_into_overlapping_batches(df, key):
    """Split rows by key hash into two unordered batches that share about a third of the rows."""
    bucket = F.pmod(F.hash(key), 3)
    return df.filter(bucket > 0), df.filter(bucket < 2)


def build_expected_ledger(snapshot) -> list[tuple]:
    first_id_by_content, ledger = {}, []
    for file_id, file in parse_delivered_files(snapshot).items():
        original_id = first_id_by_content.setdefault(file.text, file_id)
        if file.status == "ok" and original_id != file_id:
            ledger.append((file_id, "repeat", original_id, 0))
        else:
            ledger.append((file_id, file.status, None, len(file.sales)))
    return ledger


@pytest.fixture
def inbox(tmp_path) -> Inbox:
    return Inbox(str(tmp_path / "inbox"), str(tmp_path / "checkpoint"))


@pytest.fixture
def stream_with_crash(inbox, stop_once):
    """Stream two batches, fail the second at the given warehouse call, then restart the stream."""

    def run(start_stream, batches, failure_point, write_batch=append_parquet):
        first_batch, second_batch = batches
        write_batch(first_batch, inbox.folder)
        start_stream(inbox).awaitTermination()
        write_batch(second_batch, inbox.folder)
        stop_once(*failure_point)
        with pytest.raises(StreamingQueryException, match="stopped by the test"):
            start_stream(inbox).awaitTermination()
        start_stream(inbox).awaitTermination()

    return run


def test_sales_load_recovers_from_failure(
    spark, warehouse, odd_snapshot, stream_with_crash
):
    batches = split_into_batches(
        read_table(spark, odd_snapshot, "ventas_raw"), "row_order", 2
    )
    stream_with_crash(
        partial(feed.start_sales_load, warehouse), batches, ("append", QUARANTINE)
    )

    loaded_rows = records(
        warehouse.table(feed.STREAMED_SALES).select("row_order", *SALE_FIELDS)
    )
    assert_same_rows(loaded_rows, query_duckdb(odd_snapshot, SQL["stream_sales_load"]))
    status_counts = Counter(
        row["fate"] for row in query_duckdb(odd_snapshot, SQL["judged_feed"])
    )
    assert (
        warehouse.table(QUARANTINE).count()
        == status_counts["rejected"] + status_counts["over_limit"]
    )


def test_backdated_batch_loads_only_new_sales(spark, warehouse, odd_snapshot, tmp_path):
    inbox = Inbox(str(tmp_path / "inbox"), str(tmp_path / "checkpoint"))
    older_df, newer_df = split_into_batches(
        read_table(spark, odd_snapshot, "ventas_raw"), "row_order", 2
    )
    append_parquet(newer_df, inbox.folder)
    feed.start_sales_load(warehouse, inbox).awaitTermination()
    append_parquet(older_df, inbox.folder)
    for file in (tmp_path / "inbox").iterdir():
        os.utime(file, (1e9, 1e9))
    feed.start_sales_load(warehouse, inbox).awaitTermination()

    expected = query_duckdb(odd_snapshot, SQL["judged_feed"])
    deduplicated_count = sum(row["fate"] != "duplicate" for row in expected)
    stored_counts = (
        warehouse.table(name).count() for name in (feed.STREAMED_SALES, QUARANTINE)
    )
    assert sum(stored_counts) == deduplicated_count


def test_small_batch_prunes_dedup_key_partitions(warehouse, example_feed, inbox):
    raw_df = example_feed.withColumn("received_at", F.lit(RUN.clock)).select(
        *RAW_COLUMNS
    )
    append_parquet(raw_df, inbox.folder)
    query = feed.start_sales_load(warehouse, inbox)
    query.awaitTermination()
    assert not query.lastProgress.stateOperators
    keys_table = f"{feed.STREAMED_SALES}_keys"
    assert set(warehouse.table(keys_table).columns) == {
        *SALE_KEY,
        "day",
        "execution_id",
    }

    duplicate_df = raw_df.filter("fecha = '2024-01-15'").orderBy("row_order").limit(1)
    new_sale_df = duplicate_df.withColumns(
        {"producto": F.lit("Otro"), "row_order": F.lit(99).cast("bigint")}
    )
    append_parquet(duplicate_df.union(new_sale_df), inbox.folder)
    with (
        touching_only(warehouse, keys_table, ["day=2024-01-15"]),
        touching_only(warehouse, feed.STREAMED_SALES, []),
        touching_only(warehouse, QUARANTINE, []),
    ):
        feed.start_sales_load(warehouse, inbox).awaitTermination()
    assert warehouse.table(feed.STREAMED_SALES).count() == 7 + 1


def test_daily_close_recovers_from_failure(
    spark, warehouse, odd_snapshot, stream_with_crash
):
    batches = split_into_batches(
        read_table(spark, odd_snapshot, "ventas_raw"), "row_order", 2
    )
    start_stream = partial(feed.start_daily_close, warehouse)
    stream_with_crash(start_stream, batches, ("promote", feed.DAILY_CLOSE))

    expected = query_duckdb(odd_snapshot, SQL["stream_daily_close"])
    assert_same_rows(records(warehouse.table(feed.DAILY_CLOSE)), expected)
    assert warehouse.table(feed.ADJUSTMENTS).count() == sum(
        row["late_sales"] for row in expected
    )


def test_quality_monitor_recovers_from_failure(
    spark, warehouse, odd_snapshot, stream_with_crash
):
    batches = split_into_batches(
        read_table(spark, odd_snapshot, "ventas_raw"), "received_at", 2
    )
    start_stream = partial(feed.start_quality_monitor, warehouse)
    stream_with_crash(start_stream, batches[::-1], ("promote", feed.QUALITY_WINDOWS))

    expected = query_duckdb(odd_snapshot, SQL["stream_quality_monitor"])
    assert_same_rows(records(warehouse.table(feed.QUALITY_WINDOWS)), expected)


def test_category_report_recovers_from_failure(
    spark, stocked, odd_snapshot, stream_with_crash
):
    batches = split_into_overlapping_batches(
        read_table(spark, odd_snapshot, "ventas_changes"), "change_id"
    )
    start_stream = partial(corrections.start_category_report, stocked)
    stream_with_crash(start_stream, batches, ("_add_days", SALES))

    expected = query_duckdb(odd_snapshot, SQL["stream_category_report"])
    assert_same_rows(records(stocked.table(corrections.LIVE_REPORT)), expected)
    assert_same_rows(
        records(stocked.sales()), query_duckdb(odd_snapshot, SQL["apply_sale_changes"])
    )
    rejected_ids = sorted_tuples(stocked.table(REJECTED_CHANGES).select("change_id"))
    assert len(rejected_ids) == len(set(rejected_ids)) > 0


def test_restoring_deleted_sale_touches_one_partition_and_preserves_created_at(
    stocked, inbox
):
    sale_df = materialize(
        stocked.sales().filter("created_at IS NOT NULL").orderBy("id").limit(1)
    )
    (original_row,) = records(sale_df)

    def stream_change(change_id: int, op: str) -> None:
        change_df = sale_df.selectExpr(
            f"bigint({change_id}) AS change_id",
            "id AS venta_id",
            f"'{op}' AS op",
            f"timestamp_seconds({change_id}) AS changed_at",
            *SALE_FIELDS,
        )
        append_parquet(change_df, inbox.folder)
        corrections.start_category_report(stocked, inbox).awaitTermination()

    stream_change(1, "D")
    with touching_only(stocked, SALES, [f"fecha={original_row['fecha']}"]):
        stream_change(2, "U")
    (restored_row,) = records(stocked.sales().filter(F.col("id") == original_row["id"]))
    assert restored_row == original_row | {"updated_at": datetime(1970, 1, 1, 0, 0, 2)}


def test_stall_alert_stays_open_until_stage_completes(warehouse, inbox):
    def refresh_open_alerts() -> list[tuple]:
        append_parquet(warehouse.table(RUN_LOG), inbox.folder)
        stalls.start_stall_alerts(warehouse, inbox).awaitTermination()
        return sorted_tuples(
            warehouse.table(stalls.OPEN_ALERTS).select("execution_id", "stage")
        )

    with RunLog(warehouse, RUN, log_starts=True).stage("LOAD"):
        assert refresh_open_alerts() == [(RUN.execution_id, "LOAD")]
    assert refresh_open_alerts() == []


def test_stall_alerts_recover_from_failure(
    spark, warehouse, odd_snapshot, stream_with_crash
):
    batches = split_into_overlapping_batches(
        read_table(spark, odd_snapshot, "etl_log"), "id"
    )
    start_stream = partial(stalls.start_stall_alerts, warehouse)
    stream_with_crash(start_stream, batches, ("_rename", f"{stalls.OPEN_ALERTS}__next"))

    expected = query_duckdb(odd_snapshot, SQL["stream_stalled_stages"])
    assert_same_rows(records(warehouse.table(stalls.OPEN_ALERTS)), expected)


def test_csv_landing_recovers_from_failure(
    spark, warehouse, odd_snapshot, stream_with_crash
):
    batches = split_into_batches(
        read_table(spark, odd_snapshot, "ventas_csv"), "file_id", 2
    )
    start_stream = partial(
        landing.start_csv_landing, warehouse, numbering=REPLAY_FILE_NUMBERING
    )
    stream_with_crash(
        start_stream, batches, ("append", landing.LEDGER), write_delivered_files
    )

    expected_ledger = build_expected_ledger(odd_snapshot)
    parsed_files = parse_delivered_files(odd_snapshot)
    assert [
        row[:4] for row in sorted_tuples(warehouse.table(landing.LEDGER))
    ] == expected_ledger
    landing_df = warehouse.table(landing.LANDING).select(
        "file_id", "record_no", *SALE_FIELDS
    )
    assert sorted_tuples(landing_df) == [
        (file_id, record_no, *sale.values())
        for file_id, status, *_ in expected_ledger
        if status == "ok"
        for record_no, sale in enumerate(parsed_files[file_id].sales, start=1)
    ]


def test_landing_ledger_records_empty_and_hidden_files_once(warehouse, inbox):
    Path(inbox.folder).mkdir()
    for batch in ({"1.csv": EXAMPLE_CSV, "2.csv": ""}, {"_3.csv": EXAMPLE_CSV}, {}):
        for name, text in batch.items():
            Path(inbox.folder, name).write_text(text, encoding="utf-8")
        landing.start_csv_landing(
            warehouse, inbox, numbered_by(r"(\d)\.csv")
        ).awaitTermination()
    ledger = sorted_tuples(
        warehouse.table(landing.LEDGER).select("file_id", "status", "records_landed")
    )
    assert ledger == [(1, "ok", 15), (2, "missing_columns", 0), (3, "hidden", 0)]


def test_landing_replay_matches_expected_ledger(spark, small_snapshot):
    ledger_df = queries.stream_csv_landing(spark, small_snapshot)
    assert sorted_tuples(ledger_df) == build_expected_ledger(small_snapshot)


def test_processing_time_trigger_picks_up_new_files(
    spark, warehouse, odd_snapshot, tmp_path
):
    (tmp_path / "inbox").mkdir()
    inbox = Inbox(
        str(tmp_path / "inbox"), str(tmp_path / "checkpoint"), every="100 milliseconds"
    )
    query = feed.start_quality_monitor(warehouse, inbox)
    try:
        append_parquet(read_table(spark, odd_snapshot, "ventas_raw"), inbox.folder)
        query.processAllAvailable()
    finally:
        query.stop()
    assert (
        warehouse.table(feed.QUALITY_WINDOWS).agg(F.sum("records")).first()[0]
        == 4 * 900
    )
