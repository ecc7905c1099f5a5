"""The CLI runs jobs and reports their outcome through its exit code."""

import json
from uuid import uuid4

import pytest
from pyspark.sql import functions as F

from tamiz import SalesDatabase
from tamiz.cli import main
from tamiz.schema import SALES
from tamiz.sources.snapshot import read_sales


@pytest.fixture
def tamiz(warehouse, capsys, monkeypatch):
    """Provide a CLI runner that uses the test warehouse and returns (exit code, stdout)."""
    monkeypatch.setattr("tamiz.cli.build_session", lambda *_: warehouse.spark)

    def run_cli(*args: str) -> tuple[int, str]:
        return main(["--database", warehouse.database, *args]), capsys.readouterr().out

    return run_cli


def test_load_purge_and_report(tamiz, warehouse, example_file, tmp_path):
    exit_code, output = tamiz("--run-id", "manual", "load", example_file, "--day-first")
    metrics = json.loads(output)
    assert (exit_code, metrics["execution_id"], metrics["counters"]["loadable"]) == (
        0,
        "manual",
        7,
    )

    _, purge_output = tamiz(
        "purge", "--today", "2026-01-15", "--archive", str(tmp_path / "archive")
    )
    assert "2024-01-15" in purge_output
    assert {(day.year, day.month) for day in warehouse.days()} == {
        (2024, n) for n in (1, 2, 3, 4)
    }
    assert "Costa Norte" in tamiz("report")[1]

    tamiz("backfill", example_file, "2023-1", "2023-12")
    assert "Pantalla" in tamiz("preview")[1]


def test_report_prints_all_rows(tamiz, spark, warehouse, odd_snapshot):
    overrides = {
        "region": F.concat(F.lit("Zona "), "id"),
        "fecha": F.expr("DATE '2024-01-01'"),
    }
    warehouse.append(SALES, read_sales(spark, odd_snapshot).withColumns(overrides))
    assert tamiz("report")[1].count("region\tZona ") == 400


def test_reads_jdbc_properties_from_file(tamiz, spark, example_file, tmp_path):
    # Dummy credentials. Derby stores each user's tables in a separate schema.
    (tmp_path / "login").write_text("# for the test\nuser = clerk\npassword=made=up\n")
    url = f"jdbc:derby:memory:{uuid4().hex};create=true"
    jdbc_args = [
        "--jdbc-url",
        url,
        "--jdbc-table",
        "copia",
        "--jdbc-properties",
        f"{tmp_path}/login",
    ]
    exit_code, output = tamiz("load", example_file, *jdbc_args)
    assert exit_code == 0 and "made=up" not in output
    assert SalesDatabase(url, {SALES: "clerk.copia"}).read(spark).count() == 7


@pytest.mark.parametrize("command", ["load", "merge"])
def test_missing_file_exits_with_code_1(tamiz, tmp_path, command):
    assert tamiz(command, str(tmp_path / "ventas.csv")) == (1, "")
