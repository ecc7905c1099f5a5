"""Readers for snapshots: directories that store each table as ``<name>.parquet``."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

# The default "now" for snapshot queries, fixed so that results are reproducible.
SNAPSHOT_TIME = datetime(2026, 1, 15, tzinfo=UTC)
SNAPSHOT_DATE = SNAPSHOT_TIME.date()


def read_table(spark: SparkSession, snapshot: str, name: str) -> DataFrame:
    """Read a snapshot table by name."""
    return spark.read.parquet(f"{snapshot}/{name}.parquet")


def read_sales(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read a snapshot's sales table."""
    return read_table(spark, snapshot, "ventas")


def read_feed(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read a snapshot's raw feed."""
    return read_table(spark, snapshot, "ventas_raw")


def read_rejects(spark: SparkSession, snapshot: str) -> DataFrame:
    """Read a snapshot's quarantine table."""
    return read_table(spark, snapshot, "ventas_rejected")
