"""Queries on the delivered files recorded in a snapshot's ``ventas_csv`` table."""

from pyspark.sql import DataFrame, SparkSession

from tamiz.scratch import new_scratch_path
from tamiz.sources.column_types import infer_types
from tamiz.sources.deliveries import Deliveries
from tamiz.sources.replay import REPLAY_FILE_NUMBERING, write_delivered_files
from tamiz.sources.snapshot import read_table


def extract_sales_csv(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the raw records of valid files, numbered in file order, and report rejected files."""
    deliveries = _read_deliveries(spark, snapshot)
    deliveries.report_refusals(new_scratch_path(spark, "refused"))
    return deliveries.numbered_records()


def source_profile(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each file's size, record count, columns, schema drift and validation status."""
    return _read_deliveries(spark, snapshot).profile()


def infer_column_types(spark: SparkSession, snapshot: str) -> DataFrame:
    """Infer each file's column types and count the values that would lose leading zeros."""
    return infer_types(_read_deliveries(spark, snapshot))


def _read_deliveries(spark: SparkSession, snapshot: str) -> Deliveries:
    lines = read_table(spark, snapshot, "ventas_csv")
    replay_dir = write_delivered_files(lines, new_scratch_path(spark, "deliveries"))
    return Deliveries.read(spark, replay_dir, REPLAY_FILE_NUMBERING)
