"""Sandbox queries: each runs a job on a copy of a snapshot and returns the job's stored output.

The run id and the clock are pinned, so that two runs on the same snapshot can be compared.
"""

from contextlib import suppress
from datetime import date
from functools import partial, reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.errors import FeedError
from tamiz.functions.dates import year_month
from tamiz.functions.numbers import not_positive, sum_revenue
from tamiz.jobs.erasure import (
    CHANGES,
    erase_customer_ids,
    find_inactive_customers,
    with_customer_id,
)
from tamiz.jobs.incremental import apply_changes, backfill, merge_feed
from tamiz.jobs.maintenance import close_abandoned_stages, compact_sales
from tamiz.jobs.publish import publish_history, publish_reports
from tamiz.jobs.repair import repair_prices, with_repaired_prices
from tamiz.jobs.replay import OUTCOMES, replay_rejects
from tamiz.jobs.retention import archive_expired, purge_expired, read_archive
from tamiz.jobs.screening import apply_daily_quality_gate, validate_and_load
from tamiz.jobs.star import publish_star_schema, read_star_schema
from tamiz.operators.validation import Lookup
from tamiz.plans.cleaning import clean
from tamiz.quality.rejects import parse_payloads
from tamiz.schema import PERIOD, QUARANTINE, REASON, RUN_LOG, SALE_FIELDS, SALES
from tamiz.scratch import materialize, new_scratch_path, scratch_scope
from tamiz.sources.jdbc import SalesDatabase
from tamiz.sources.replay import (
    REPLAY_FILE_NUMBERING,
    write_delivered_files,
    write_feed_csv,
)
from tamiz.sources.snapshot import (
    SNAPSHOT_TIME,
    read_feed,
    read_rejects,
    read_sales,
    read_table,
)
from tamiz.warehouse.catalog import Warehouse
from tamiz.warehouse.lookups import sales_between, find_sales_by_name
from tamiz.warehouse.quarantine import quarantine
from tamiz.warehouse.run_log import Run
from tamiz.warehouse.sales import build_sales_rows
from tamiz.warehouse.sandbox import new_sandbox, sandbox_from_snapshot

FIRST_RUN = Run("run00001", SNAPSHOT_TIME)
SECOND_RUN = Run("run00002", SNAPSHOT_TIME)

_STATES_TABLE = "rehearsal_states"


def load_sales_database(
    spark: SparkSession, snapshot: str, database: SalesDatabase | None = None
) -> DataFrame:
    """Load the cleaned feed into a database (embedded Derby by default) and read it back."""
    database = database or _create_in_memory_database()
    with scratch_scope(spark):
        loadable = materialize(clean(read_feed(spark, snapshot)).loadable())
        database.reload(build_sales_rows(loadable, FIRST_RUN))
    return database.read(spark).select(*SALE_FIELDS)


def quarantine_rejects(spark: SparkSession, snapshot: str) -> DataFrame:
    """Quarantine the feed's invalid and over-limit sales and return the newly added rows."""
    warehouse = sandbox_from_snapshot(spark, snapshot, QUARANTINE)
    last_id = warehouse.last_id(QUARANTINE)
    with scratch_scope(spark):
        quarantine(
            warehouse,
            materialize(clean(read_feed(spark, snapshot)).rejects()),
            FIRST_RUN,
        )
    return warehouse.table(QUARANTINE).filter(F.col("id") > last_id)


def compact_sales_table(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compact sales written in three appends and return them with before/after file counts."""
    warehouse = new_sandbox(spark)
    sales = read_sales(spark, snapshot)
    for remainder in range(3):
        warehouse.append(SALES, sales.filter(F.pmod("id", F.lit(3)) == remainder))
    file_counts = {"files_before": warehouse.sales_files().count()}
    compact_sales(warehouse)
    file_counts["files_after"] = warehouse.sales_files().count()
    return warehouse.sales().withColumns(
        {name: F.lit(n).cast("long") for name, n in file_counts.items()}
    )


def lookup_sales(spark: SparkSession, snapshot: str) -> DataFrame:
    """Look up sales by date range, customer, category, and the first sale's product and region."""
    warehouse = sandbox_from_snapshot(spark, snapshot, SALES)
    first_sale = (
        warehouse.sales()
        .agg(F.min_by("producto", "id"), F.min_by("region", "id"))
        .first()
    )
    filters = {"cliente_id": "cli-00417", "categoria": "telefonia"}
    by_name = find_sales_by_name(
        warehouse, **filters, producto=first_sale[0], region=first_sale[1]
    )
    by_date = sales_between(warehouse, date(2025, 3, 10), date(2025, 4, 20))
    return by_name.union(by_date.select(F.lit("fecha"), "*"))


def build_star_schema(spark: SparkSession, snapshot: str) -> DataFrame:
    """Publish the star schema and return every sale with its five dimension keys and names."""
    warehouse = new_sandbox(spark)
    publish_star_schema(warehouse, read_sales(spark, snapshot))
    return read_star_schema(warehouse)


def erase_customers(
    spark: SparkSession, snapshot: str, cutoff: date = date(2025, 1, 15)
) -> DataFrame:
    """Erase customers who last bought before ``cutoff`` and return each record's customer id."""
    id_columns = {SALES: "id", CHANGES: "change_id", QUARANTINE: "id"}
    warehouse = sandbox_from_snapshot(spark, snapshot, *id_columns)
    erase_customer_ids(
        warehouse, find_inactive_customers(read_sales(spark, snapshot), cutoff)
    )

    def count_customer_ids(df: DataFrame, table: str) -> DataFrame:
        record_id = F.col(id_columns[table]).alias("record_id")
        return with_customer_id(df).groupBy(record_id, "cliente_id").count()

    def compare_with_snapshot(table: str) -> DataFrame:
        original = count_customer_ids(read_table(spark, snapshot, table), table).toDF(
            "record_id", "given", "_"
        )
        return (
            count_customer_ids(warehouse.table(table), table)
            .join(original, "record_id")
            .select(
                F.lit(table).alias("table_name"),
                "record_id",
                "cliente_id",
                (~F.equal_null("cliente_id", "given")).alias("erased"),
                F.col("count").alias("copies"),
            )
        )

    return reduce(DataFrame.union, map(compare_with_snapshot, id_columns))


def provision_tables(spark: SparkSession, snapshot: str) -> DataFrame:
    """Re-provision a populated warehouse and list its tables and views."""
    warehouse = sandbox_from_snapshot(spark, snapshot, SALES, QUARANTINE, RUN_LOG)
    warehouse.provision()
    return warehouse.inventory()


def retention_purge(
    spark: SparkSession, snapshot: str, run: Run = FIRST_RUN
) -> DataFrame:
    """Delete sales more than two years old and return the remaining sales."""
    warehouse = sandbox_from_snapshot(spark, snapshot, SALES)
    purge_expired(warehouse, run.clock.date())
    return warehouse.sales()


def archive_expired_sales(
    spark: SparkSession, snapshot: str, run: Run = FIRST_RUN
) -> DataFrame:
    """Move expired sales to the CSV archive and return a summary of each archived month."""
    archive_dir = new_scratch_path(spark, "archive")
    archive_expired(
        sandbox_from_snapshot(spark, snapshot, SALES), archive_dir, run.clock.date()
    )
    return (
        read_archive(spark, archive_dir)
        .groupBy(PERIOD)
        .agg(
            F.count("*").alias("archived_rows"),
            F.count_if(F.isnull("cliente_id")).alias("null_customers"),
            F.min("id").alias("min_id"),
            F.max("id").alias("max_id"),
            sum_revenue().alias("total_ventas"),
        )
    )


def feed_to_reports(spark: SparkSession, snapshot: str) -> DataFrame:
    """Clean the raw feed, publish the three reports directly from it, and return their union."""
    return publish_reports(
        new_sandbox(spark), clean(read_feed(spark, snapshot)).loadable()
    )


def merge_feed_into_sales(spark: SparkSession, snapshot: str) -> DataFrame:
    """Upsert the cleaned feed into the sales table and return the result."""
    warehouse = sandbox_from_snapshot(spark, snapshot, SALES)
    merge_feed(warehouse, clean(read_feed(spark, snapshot)), FIRST_RUN)
    return warehouse.sales()


def apply_sale_changes(spark: SparkSession, snapshot: str) -> DataFrame:
    """Apply all corrections and deletions to the sales table and return the result."""
    warehouse = sandbox_from_snapshot(spark, snapshot, SALES)
    apply_changes(warehouse, read_table(spark, snapshot, "ventas_changes"), FIRST_RUN)
    return warehouse.sales()


def sale_version_history(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return every version of every sale with its validity interval."""
    changes = read_table(spark, snapshot, "ventas_changes")
    return publish_history(new_sandbox(spark), read_sales(spark, snapshot), changes)


def backfill_months(
    spark: SparkSession,
    snapshot: str,
    start_month: str = "2025-07",
    end_month: str = "2025-09",
) -> DataFrame:
    """Backfill an inclusive range of months from the feed and return totals for every month."""
    warehouse = sandbox_from_snapshot(spark, snapshot, SALES)
    backfill(
        warehouse, clean(read_feed(spark, snapshot)), start_month, end_month, FIRST_RUN
    )
    return (
        warehouse.sales()
        .withColumn(PERIOD, year_month("fecha"))
        .groupBy(PERIOD)
        .agg(
            F.col(PERIOD).between(start_month, end_month).alias("reloaded"),
            F.count("*").alias("total_transacciones"),
            F.sum("cantidad").alias("unidades_vendidas"),
            sum_revenue().alias("total_ventas"),
        )
    )


def repair_rejected_prices(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return sales rejected only for an invalid price, with their imputed price, if any."""
    rejects = read_table(spark, snapshot, QUARANTINE)
    sales = read_sales(spark, snapshot)
    return repair_prices(new_sandbox(spark), rejects, sales).select(
        "id",
        "fecha",
        "producto",
        "cantidad",
        "price_source_id",
        "precio_unitario",
        "total",
        "repaired",
    )


def replay_quarantine(spark: SparkSession, snapshot: str) -> DataFrame:
    """Replay the quarantine with repaired prices and return the outcome for each reject."""
    warehouse = sandbox_from_snapshot(spark, snapshot, SALES, QUARANTINE)
    repair_inputs = {
        "rejects": read_rejects(spark, snapshot),
        "sales": read_sales(spark, snapshot),
    }
    replay_rejects(warehouse, partial(with_repaired_prices, **repair_inputs), FIRST_RUN)
    totals = warehouse.sales().select(F.col("id").alias("sale_id"), "total")
    outcomes = warehouse.table(OUTCOMES)
    was_loaded = F.isnotnull("sale_id")
    loaded = outcomes.filter(was_loaded).join(totals, "sale_id")
    return outcomes.filter(~was_loaded).unionByName(loaded, allowMissingColumns=True)


def feed_quality_gate(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each arrival date's rejection rate and whether its sales were published or held."""
    return apply_daily_quality_gate(
        new_sandbox(spark), read_feed(spark, snapshot), FIRST_RUN
    )


def validate_with_custom_rules(spark: SparkSession, snapshot: str) -> DataFrame:
    """Validate order lines with custom rules and count the stored lines and orders per result."""
    orders = read_table(spark, snapshot, "orders").select(
        F.col("o_orderkey").alias("l_orderkey"), "o_orderkey", "o_orderdate"
    )
    rules = {
        "cantidad_invalida": not_positive(F.col("l_quantity")),
        "precio_invalido": not_positive(F.col("l_extendedprice")),
        "fecha_nula": F.isnull("l_shipdate"),
        "pedido_desconocido": F.isnull("o_orderkey"),
        "envio_anticipado": F.col("l_shipdate") < F.col("o_orderdate"),
    }
    warehouse = new_sandbox(spark)
    line_items = read_table(spark, snapshot, "lineitem")
    validate_and_load(
        warehouse,
        "lineitem",
        line_items,
        rules,
        FIRST_RUN,
        [Lookup(orders, ["l_orderkey"])],
    )

    valid = warehouse.table("lineitem").select(F.lit("").alias(REASON), "l_orderkey")
    order_key = F.get_json_object("raw_data", "$.l_orderkey").cast("bigint")
    rejected = warehouse.table(QUARANTINE).select(REASON, order_key)
    return (
        valid.union(rejected)
        .groupBy(REASON)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("l_orderkey").alias("order_count"),
        )
    )


class _FailBeforeSwapWarehouse(Warehouse):
    """Simulates a failure after the new sales and rejects are written, before the table swap."""

    def promote(self, name: str) -> None:
        raise InterruptedError(f"stopped before replacing {name}")


class _CrashBeforeSwapWarehouse(_FailBeforeSwapWarehouse):
    """Simulates a process killed before the swap: drops later appends, even the failure log."""

    is_dead = False

    def promote(self, name: str) -> None:
        self.is_dead = True
        super().promote(name)

    def append(self, name: str, rows: DataFrame, partition: str | None = None) -> None:
        if not self.is_dead:
            super().append(name, rows, partition)


def _create_in_memory_database() -> SalesDatabase:
    return SalesDatabase(f"jdbc:derby:memory:{uuid4().hex};create=true")


def _seed_database(
    database: SalesDatabase, spark: SparkSession, snapshot: str, *tables: str
) -> None:
    for table in tables:
        database.create(spark, table)
        database.append(table, read_table(spark, snapshot, table))


def _export_feed_csv(spark: SparkSession, snapshot: str) -> str:
    return write_feed_csv(
        read_table(spark, snapshot, "ventas_raw"), new_scratch_path(spark, "feed")
    )


def _compute_warehouse_metrics(warehouse: Warehouse) -> DataFrame:
    sales_metrics = warehouse.sales().agg(
        F.count("*").alias("table_rows"),
        F.coalesce(F.max("id"), F.lit(0)).alias("max_id"),
        sum_revenue().alias("total_ventas"),
    )
    reject_count = warehouse.table(QUARANTINE).agg(F.count("*"))
    return sales_metrics.withColumn("quarantine_rows", reject_count.scalar())
