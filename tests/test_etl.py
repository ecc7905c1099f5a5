"""Tests for the main ETL job's output and failure handling."""

import json
import math
from dataclasses import replace
from uuid import uuid4

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tamiz import SalesDatabase, clean
from tamiz.jobs import queries
from tamiz.schema import QUARANTINE, RAW_COLUMNS, RUN_LOG, SALE_FIELDS, SALES
from tamiz.scratch import materialize
from tamiz.sql_checks import load_check_statements
from tamiz.warehouse.quarantine import quarantine
from tamiz.warehouse.sales import build_sales_rows
from tests.compare import query_duckdb, records, sorted_tuples
from tests.odd_data import write_table
from tests.worked_example import EXAMPLE_CSV, RUN

HEADER = EXAMPLE_CSV.splitlines()[0]
VALIDATED_FEED_SUBQUERY = f"({load_check_statements()['judged_feed']})"


def read_etl_log(warehouse) -> list[tuple]:
    log = warehouse.table(RUN_LOG)
    return sorted_tuples(
        log.select("id", "stage", "status", "records_processed", "records_rejected")
    )


@pytest.fixture
def database() -> SalesDatabase:
    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    return SalesDatabase(url, batch_size=2, connections=1)


def test_quarantined_payloads_match_rejected_rows(spark, snapshot):
    expected = query_duckdb(
        snapshot,
        f"""
        SELECT (SELECT max(id) FROM ventas_rejected) + row_number() OVER (ORDER BY row_order) AS id,
               if(fate = 'rejected', rejection_reason, violations) AS reason,
               epoch_ms(date_trunc('millisecond', fecha_hora)) AS fecha,
               {", ".join(SALE_FIELDS[1:])}
        FROM {VALIDATED_FEED_SUBQUERY} WHERE fate IN ('rejected', 'over_limit') ORDER BY id
        """,
    )
    actual = sorted_tuples(queries.quarantine_rejects(spark, snapshot))
    assert [
        {"id": key, "reason": reason, **json.loads(payload)}
        for key, _, payload, reason, _ in actual
    ] == [
        {
            name: None if value in (math.inf, -math.inf) else value
            for name, value in row.items()
        }
        for row in expected
    ]


@pytest.fixture(scope="module")
def example_sales(example_feed):
    return materialize(
        build_sales_rows(clean(example_feed).materialized().loadable(), RUN)
    )


def test_reload_raises_and_rolls_back_only_failed_batch(
    spark, example_sales, database, caplog
):
    assert database.reload(example_sales) == database.read(spark).count() == 7
    oversized_region = F.when(F.col("id") == 4, "x" * 500).otherwise(F.col("region"))
    with pytest.raises(Py4JJavaError, match="truncation"):
        database.reload(example_sales.withColumn("region", oversized_region))
    assert sorted_tuples(database.read(spark).select("id")) == [(1,), (2,)]
    assert "adding the rest" not in caplog.text


def test_retrying_committed_batch_does_not_duplicate_rows(
    spark, example_sales, database, monkeypatch
):
    original_insert = SalesDatabase._insert

    def insert_with_executor_loss(self, table, batches):
        original_insert(self, table, batches.filter("number < 2"))
        original_insert(self, table, batches)

    monkeypatch.setattr(SalesDatabase, "_insert", insert_with_executor_loss)
    assert replace(database, connections=4).reload(example_sales) == 7
    assert sorted_tuples(database.read(spark)) == sorted_tuples(example_sales)


def test_connection_error_does_not_trigger_table_creation(spark, monkeypatch):
    statements = []
    original_execute = SalesDatabase._execute

    def execute_spy(self, spark, statement):
        statements.append(statement.split()[0])
        original_execute(self, spark, statement)

    monkeypatch.setattr(SalesDatabase, "_execute", execute_spy)
    with pytest.raises(Py4JJavaError, match="not found"):
        SalesDatabase("jdbc:derby:memory:nowhere").create(spark, SALES)
    assert statements == ["SELECT"]


def test_reads_jdbc_user_from_session_config(spark, database, configure):
    # The user is a dummy. Derby stores each user's tables in a separate schema.
    configure({"spark.tamiz.jdbc.user": "clerk"})
    database.create(spark, SALES)
    assert replace(database, names={SALES: "clerk.ventas"}).read(spark).isEmpty()


def test_restart_does_not_duplicate_rejects_in_database(
    spark, warehouse, example_feed, database
):
    quarantine(warehouse, clean(example_feed).materialized().rejects(), RUN)
    rejects, database = warehouse.table(QUARANTINE), replace(database, batch_size=10)
    inserted_counts = [
        database.add_rejects(rejects.filter(f"id <= {n}"), RUN.execution_id)
        for n in (2, 6)
    ]
    assert inserted_counts == [2, 4] and sorted_tuples(
        database.read(spark, QUARANTINE)
    ) == sorted_tuples(rejects)
