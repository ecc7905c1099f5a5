"""Tests for the effects and idempotency of compaction, erasure, replay, import and run cleanup."""

import json
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tamiz import TamizError, clean
from tamiz.functions.payload import replace_payload_text
from tamiz.jobs import queries
from tamiz.jobs.erasure import ERASURE_REVIEW, erase_customer_ids
from tamiz.jobs.maintenance import close_abandoned_stages, compact_sales
from tamiz.jobs.replay import OUTCOMES, replay_rejects
from tamiz.schema import QUARANTINE, RUN_LOG, SALES
from tamiz.scratch import materialize
from tamiz.sql_checks import load_check_statements
from tamiz.warehouse.lookups import sales_between
from tamiz.warehouse.quarantine import quarantine
from tamiz.warehouse.run_log import Run, RunLog
from tamiz.warehouse.sales import build_sales_rows
from tests.compare import assert_same_rows, query_duckdb, records, sorted_tuples
from tests.stored import list_data_files, touching_only
from tests.worked_example import RUN

SQL = load_check_statements()


@pytest.fixture(scope="module")
def cleaned(example_feed):
    return clean(example_feed).materialized()


@pytest.fixture(scope="module")
def sales(cleaned):
    return materialize(build_sales_rows(cleaned.loadable(), RUN))


@pytest.fixture
def loaded(warehouse, cleaned, sales):
    warehouse.append(SALES, sales)
    quarantine(warehouse, cleaned.rejects(), RUN, cleaned.reject_blocks())
    return warehouse


def test_compaction_preserves_rows_and_leaves_one_file_per_partition(
    spark, odd_snapshot
):
    result = materialize(queries.compact_sales_table(spark, odd_snapshot))
    expected = query_duckdb(odd_snapshot, "FROM ventas")
    assert_same_rows(records(result.drop("files_before", "files_after")), expected)
    ((files_before, files_after),) = sorted_tuples(
        result.select("files_before", "files_after").distinct()
    )
    assert files_before > files_after == len({row["fecha"] for row in expected})


def test_compaction_is_resumable_and_rewrites_only_fragmented_partitions(
    warehouse, sales, stop_once
):
    warehouse.append(SALES, sales)
    warehouse.append(SALES, sales.filter("id = 1").withColumn("id", F.lit(8)))
    rows = sorted_tuples(warehouse.sales())
    with touching_only(warehouse, SALES, [f"fecha={rows[0][1]}"]):
        stop_once("_add_days", SALES)
        with pytest.raises(InterruptedError):
            compact_sales(warehouse)
        compact_sales(warehouse)
    files = list_data_files(warehouse)
    compact_sales(warehouse)
    assert list_data_files(warehouse) == files and len(files) == len(warehouse.days())
    assert sorted_tuples(warehouse.sales()) == rows


def test_date_range_lookup_prunes_partitions(warehouse, sales):
    warehouse.append(SALES, sales)
    day = date(2024, 1, 15)
    with touching_only(warehouse, SALES, [f"fecha={day}"]):
        assert sorted_tuples(sales_between(warehouse, day, day)) == sorted_tuples(
            sales.filter(sales.fecha == day)
        )
    with pytest.raises(TamizError, match="before it starts"):
        sales_between(warehouse, day, date(2024, 1, 14))


def test_replace_payload_text_changes_only_target_field(spark):
    payload = (
        r'{"nota": "\"cliente_id\": \"C1\"", "cliente\u005fid" : "C1", "total": 1.50E0}'
    )
    rewritten = (
        spark.range(1)
        .select(replace_payload_text(F.lit(payload), "cliente_id", "X"))
        .first()[0]
    )
    assert rewritten == payload.replace(' : "C1"', ' : "X"')


def test_retrying_interrupted_erasure_removes_customer_ids_from_all_files(
    spark, loaded, stop_once
):
    payloads = [
        json.loads(row["raw_data"]) for row in records(loaded.table(QUARANTINE))
    ]
    customer_ids = {row["cliente_id"] for row in payloads + records(loaded.sales())} - {
        "CLI-00000"
    }
    customers = spark.range(1).select(
        F.explode(F.lit(sorted(customer_ids))).alias("cliente_id")
    )
    expected = sorted_tuples(loaded.sales().drop("cliente_id"))
    loaded.prepare(SALES, loaded.sales())

    stop_once("_drop", f"{QUARANTINE}__old")
    with pytest.raises(InterruptedError):
        erase_customer_ids(loaded, customers)
    erase_customer_ids(loaded, customers)

    contents = str(
        [pq.ParquetFile(file).read().to_pylist() for file in list_data_files(loaded)]
    )
    assert not [customer_id for customer_id in customer_ids if customer_id in contents]
    assert sorted_tuples(loaded.sales().drop("cliente_id")) == expected
    assert (
        loaded.table(QUARANTINE).count() == 6 and loaded.table(ERASURE_REVIEW).isEmpty()
    )


def test_replay_is_idempotent_after_interruption(loaded, stop_once):
    def fix_prices(rejects):
        return rejects.withColumns(
            {"precio_unitario": F.lit(7.0), "total": F.col("cantidad") * 7}
        )

    stop_once("append", SALES)
    with pytest.raises(InterruptedError):
        replay_rejects(loaded, fix_prices, RUN)
    states = []
    for _ in range(2):
        replay_rejects(loaded, fix_prices, RUN)
        states.append(
            (sorted_tuples(loaded.sales()), sorted_tuples(loaded.table(OUTCOMES)))
        )

    (stored_sales, outcomes), rerun_state = states
    new_ids = [sale_id for _, outcome, sale_id in outcomes if outcome == "loaded"]
    assert (
        rerun_state == (stored_sales, outcomes)
        and new_ids == [row[0] for row in stored_sales[7:]] != []
    )


def test_close_abandoned_stages_is_idempotent_and_skips_active_runs(warehouse):
    with (
        RunLog(warehouse, Run("dead"), log_starts=True).stage("LOAD"),
        RunLog(warehouse, Run("live"), log_starts=True).stage("LOAD"),
    ):
        for _ in range(2):
            close_abandoned_stages(warehouse, alive=["live"])
        log = sorted_tuples(
            warehouse.table(RUN_LOG).select("id", "execution_id", "status")
        )
    assert log == [
        (1, "dead", "STARTED"),
        (2, "live", "STARTED"),
        (3, "dead", "FAILED"),
    ]
