"""Temporary warehouses for dry-running jobs without modifying production data."""

from uuid import uuid4

from pyspark.sql import SparkSession

from tamiz.scratch import new_scratch_path, on_scope_exit
from tamiz.sources.snapshot import read_table
from tamiz.warehouse.catalog import Warehouse


def new_sandbox(spark: SparkSession) -> Warehouse:
    """Provision an empty warehouse in the shared scratch folder. It is dropped on scope exit."""
    database = f"sandbox_{uuid4().hex}"
    warehouse = Warehouse(spark, database, new_scratch_path(spark, "sandbox"))
    warehouse.provision()
    on_scope_exit(lambda: spark.sql(f"DROP DATABASE {database} CASCADE"))
    return warehouse


def sandbox_from_snapshot(
    spark: SparkSession, snapshot: str, *tables: str
) -> Warehouse:
    """Create a sandbox seeded with copies of the given snapshot tables."""
    warehouse = new_sandbox(spark)
    for name in tables:
        warehouse.append(name, read_table(spark, snapshot, name))
    return warehouse
