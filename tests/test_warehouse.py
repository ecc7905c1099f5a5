"""Tests for warehouse table crash recovery and job idempotency."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from tamiz import TamizError, VerificationError, clean
from tamiz.jobs.incremental import REJECTED_CHANGES, apply_changes, backfill, merge_feed
from tamiz.jobs.repair import REPAIRED, repair_prices
from tamiz.jobs.retention import (
    archive_expired,
    purge_expired,
    read_archive,
    retention_cutoff,
)
from tamiz.jobs.screening import HELD, PUBLISHED, apply_daily_quality_gate
from tamiz.schema import QUARANTINE, SALES, SALES_COLUMNS, STORED_TYPES
from tamiz.sources.snapshot import read_sales, read_table
from tamiz.sql_checks import load_check_statements
from tamiz.storage import Folder
from tamiz.warehouse.quarantine import quarantine
from tests.compare import query_duckdb, sorted_tuples
from tests.plans import find_file_scans, written_plans
from tests.stored import list_data_files
from tests.worked_example import RUN

TODAY = RUN.clock.date()
RETENTION_PREDICATE = "fecha >= '2024-01-15'"


def test_provision_clears_tables_only_on_reset(stocked):
    stocked.provision()
    assert stocked.sales().count() == 400
    stocked.provision(reset=True)
    assert stocked.table("v_ventas_mensuales").isEmpty()


def test_sales_table_has_expected_schema(warehouse):
    assert dict(warehouse.table(SALES).dtypes) == SALES_COLUMNS
    assert (SALES, "table", 12, 0) in sorted_tuples(warehouse.inventory())


def test_prepare_rejects_row_count_mismatch(stocked):
    with pytest.raises(VerificationError):
        stocked.prepare(SALES, stocked.sales().limit(3), expected_rows=4)


def test_provision_completes_table_swap_interrupted_between_renames(stocked, stop_once):
    stop_once("_rename", "ventas__next")
    with pytest.raises(InterruptedError):
        stocked.replace(SALES, stocked.sales().limit(3))
    stocked.provision()
    assert stocked.sales().count() == 3
    assert stocked.inventory().count() == 6


def test_quarantine_retry_completes_partial_write_in_order(spark, warehouse):
    rejected_df = spark.range(20).selectExpr(
        "id AS row_order", "string(id % 7) AS raw_data", "'why' AS rejection_reason"
    )
    quarantine(warehouse, rejected_df.limit(0), RUN)
    assert not warehouse.table(QUARANTINE).inputFiles()
    for batch_df in (rejected_df.filter("row_order < 3"), rejected_df, rejected_df):
        quarantine(warehouse, batch_df, RUN)
    stored_rows = sorted_tuples(warehouse.table(QUARANTINE).select("id", "raw_data"))
    assert stored_rows == [(i + 1, str(i % 7)) for i in range(20)]


def test_retention_cutoff_handles_leap_day():
    assert retention_cutoff(date(2024, 2, 29)) == date(2022, 2, 28)
    assert retention_cutoff(date(2024, 2, 29), years=4) == date(2020, 2, 29)


def test_purge_deletes_expired_files_without_rewriting_others(stocked):
    files_before = list_data_files(stocked, SALES)
    retained_files = {
        file for file in files_before if file.parent.name >= "fecha=2024-01-15"
    }
    assert "2024-01-15" in purge_expired(stocked, TODAY)
    assert list_data_files(stocked, SALES) == retained_files < files_before


def test_provision_completes_interrupted_partition_swap(stocked, monkeypatch):
    dropped_day, *filtered_days = days = stocked.days()[:9]
    is_retained = (F.col("fecha") != dropped_day) & (
        ~F.col("fecha").isin(filtered_days) | (F.col("id") % 2 == 0)
    )
    expected = sorted_tuples(stocked.sales().filter(is_retained))
    original_move = Folder.move

    def fail_after_first_move(*args):
        original_move(*args)
        monkeypatch.setattr(Folder, "move", original_move)
        raise InterruptedError

    monkeypatch.setattr(Folder, "move", fail_after_first_move)
    with pytest.raises(InterruptedError), written_plans() as plans:
        stocked.replace_days(days, stocked.sales(days).filter(is_retained))
    stocked.provision()
    assert (
        sorted_tuples(stocked.sales()) == expected and dropped_day not in stocked.days()
    )
    assert len(plans) == 1


def test_archives_each_expired_row_exactly_once(spark, stocked, tmp_path, stop_once):
    archive_dir = str(tmp_path / "archive")
    original_rows = sorted_tuples(stocked.sales())
    stop_once("_alter_days", SALES)
    with pytest.raises(InterruptedError):
        archive_expired(stocked, archive_dir, TODAY)
    with written_plans() as plans:
        archive_expired(stocked, archive_dir, TODAY)
    (scan,) = find_file_scans(plans, "FileScan csv")
    assert "PartitionFilters: [periodo" in scan

    archive_expired(stocked, archive_dir, TODAY)
    assert stocked.sales().filter(f"NOT {RETENTION_PREDICATE}").isEmpty()
    assert (
        sorted_tuples(
            read_archive(spark, archive_dir).drop("periodo").union(stocked.sales())
        )
        == original_rows
    )


def test_incomplete_archive_aborts_purge(stocked, tmp_path, monkeypatch):
    def read_incomplete_archive(spark, folder):
        return read_archive(spark, folder).filter("periodo <> '1970-01'")

    monkeypatch.setattr("tamiz.jobs.retention.read_archive", read_incomplete_archive)
    with pytest.raises(VerificationError):
        archive_expired(stocked, str(tmp_path / "archive"), TODAY)
    assert stocked.sales().count() == 400


def test_merge_is_idempotent_after_failure(stocked, example_feed, stop_once):
    stop_once("_add_days", SALES)
    with pytest.raises(InterruptedError):
        merge_feed(stocked, clean(example_feed), RUN)
    stocked.provision()
    files_before = list_data_files(stocked, SALES)
    merge_feed(stocked, clean(example_feed), RUN)
    assert list_data_files(stocked, SALES) == files_before
    # Two of the seven valid sales differ only by time of day, so they share a merge key once stored.
    assert (stocked.sales().count(), stocked.table(QUARANTINE).count()) == (400 + 6, 6)


def test_reapplying_changes_does_not_rewrite_files(spark, stocked, odd_snapshot):
    changes_df = read_table(spark, odd_snapshot, "ventas_changes")
    apply_changes(stocked, changes_df, RUN)
    files_before = list_data_files(stocked, SALES)
    apply_changes(stocked, changes_df, RUN)
    assert list_data_files(stocked, SALES) == files_before

    invalid_changes = query_duckdb(
        odd_snapshot,
        f"FROM ventas_changes EXCEPT ({load_check_statements()['usable_changes']})",
    )
    rejected_ids, reasons = zip(
        *sorted_tuples(stocked.table(REJECTED_CHANGES)["change_id", "rejection_reason"])
    )
    assert list(rejected_ids) == sorted(row["change_id"] for row in invalid_changes)
    assert set(reasons) == {"operacion_desconocida", "valor_nulo:region"}


def test_backfill_overwrites_only_requested_months(stocked, example_feed):
    def get_files_outside_range(files):
        return {
            file
            for file in files
            if not "2023-01" <= file.parent.name[6:13] <= "2024-02"
        }

    files_before = list_data_files(stocked, SALES)
    backfill(stocked, clean(example_feed), "2023-01", "2024-02", RUN)
    first_run_rows = sorted_tuples(stocked.sales())
    backfill(stocked, clean(example_feed), "2023-01", "2024-02", RUN)

    assert sorted_tuples(stocked.sales()) == first_run_rows
    assert len({row[0] for row in first_run_rows}) == len(first_run_rows)
    assert get_files_outside_range(
        list_data_files(stocked, SALES)
    ) == get_files_outside_range(files_before)
    assert not [day for day in stocked.days() if (day.year, day.month) == (2023, 1)]
    assert (
        stocked.sales().filter("fecha BETWEEN '2023-01-01' AND '2024-02-29'").count()
        == 4
    )


def test_backfill_rejects_reversed_month_range(warehouse, example_feed):
    with pytest.raises(TamizError, match="before it starts"):
        backfill(warehouse, clean(example_feed), "2024-02", "2023-01", RUN)


def test_quality_gate_routes_rows_to_expected_tables(warehouse, example_feed):
    offset_seconds = (F.col("row_order") > 6).cast("int") * 86400
    raw_df = example_feed.withColumn("received_at", F.timestamp_seconds(offset_seconds))
    apply_daily_quality_gate(warehouse, raw_df, RUN)
    assert [
        warehouse.table(name).count() for name in (PUBLISHED, HELD, QUARANTINE)
    ] == [4, 3, 6]


def test_repaired_sales_match_sales_table_column_types(spark, warehouse, odd_snapshot):
    rejected_df = read_table(spark, odd_snapshot, QUARANTINE)
    attempts_df = repair_prices(warehouse, rejected_df, read_sales(spark, odd_snapshot))
    repaired_df = warehouse.table(REPAIRED)
    assert repaired_df.count() == attempts_df.filter("repaired").count() > 0
    assert STORED_TYPES.items() <= dict(repaired_df.dtypes).items()
