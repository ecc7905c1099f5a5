"""Erasure of customer ids from all stored data, preserving sales rows and their revenue."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.errors import VerificationError
from tamiz.functions.payload import payload_field, parse_payload, replace_payload_text
from tamiz.functions.text import name_key
from tamiz.jobs.incremental import REJECTED_CHANGES
from tamiz.operators.joins import lookup_join, estimate_memory_bytes
from tamiz.schema import QUARANTINE, SALES, UNKNOWN_CUSTOMER
from tamiz.scratch import materialize, scratch_scope
from tamiz.warehouse.catalog import Warehouse, collect_distinct_days

CHANGES = "ventas_changes"
ERASURE_REVIEW = "erasure_review"


def erase_customer_ids(
    warehouse: Warehouse,
    customers: DataFrame,
    extra_tables: Sequence[str] = (CHANGES, REJECTED_CHANGES),
) -> None:
    """Replace each ``cliente_id`` listed in ``customers`` with the unknown customer placeholder.

    Ids are matched by ``name_key`` in the sales table, the quarantine payloads and any existing
    ``extra_tables``, which must be unpartitioned. Only partitions and tables with a match are
    rewritten, and no old or partially written copies remain. The ids of rows with malformed
    payloads are written to ``erasure_review``.
    """
    warehouse.provision()
    warehouse.discard_prepared()
    with scratch_scope(warehouse.spark):
        customer_keys = customers.select(
            name_key("cliente_id").alias("_customer")
        ).distinct()
        valid_keys = customer_keys.filter(
            ~F.col("_customer").isin("", UNKNOWN_CUSTOMER.lower())
        )
        keys_to_erase = materialize(valid_keys.withColumn("_listed", F.lit(True)))
        lookup_bytes = estimate_memory_bytes(keys_to_erase)

        def join_erasure_keys(df: DataFrame, how: str) -> DataFrame:
            keyed = with_customer_id(df).withColumn("_customer", name_key("cliente_id"))
            return lookup_join(keyed, keys_to_erase, ["_customer"], how, lookup_bytes)

        def redact_ids(df: DataFrame) -> DataFrame:
            column, replacement = _get_erasure_update(df)
            redacted = F.when(F.col("_listed"), replacement).otherwise(F.col(column))
            return (
                join_erasure_keys(df, "left")
                .withColumn(column, redacted)
                .select(df.columns)
            )

        def has_matches(table: str) -> bool:
            return not join_erasure_keys(warehouse.table(table), "semi").isEmpty()

        days = collect_distinct_days(
            join_erasure_keys(warehouse.sales(), "semi"), "fecha"
        )
        warehouse.replace_days(days, redact_ids(warehouse.sales(days)))
        affected_tables = [
            name
            for name in (QUARANTINE, *extra_tables)
            if warehouse.has(name) and has_matches(name)
        ]
        for table in affected_tables:
            warehouse.replace(table, redact_ids(warehouse.table(table)))

        malformed = warehouse.table(QUARANTINE).filter(
            parse_payload(F.col("raw_data")).isNull()
        )
        warehouse.replace(ERASURE_REVIEW, malformed.select("id"))
        if failed_tables := list(filter(has_matches, (SALES, *affected_tables))):
            raise VerificationError(
                f"listed customers remain in {', '.join(failed_tables)}"
            )


def find_inactive_customers(sales: DataFrame, cutoff_date: date) -> DataFrame:
    """Return one ``cliente_id`` variant per customer whose last sale is before ``cutoff_date``."""
    last_sale_dates = sales.groupBy("cliente_id").agg(F.max("fecha").alias("fecha"))
    return (
        last_sale_dates.groupBy(name_key("cliente_id").alias("customer"))
        .agg(F.min("cliente_id").alias("cliente_id"), F.max("fecha").alias("last_sale"))
        .filter(F.col("last_sale") < cutoff_date)
        .select("cliente_id")
    )


def with_customer_id(df: DataFrame) -> DataFrame:
    """Add ``cliente_id`` from the payload of quarantined rows; return other input unchanged."""
    if "raw_data" not in df.columns:
        return df
    parsed = df.withColumn("_payload", parse_payload(F.col("raw_data")))
    customer_id = payload_field(F.col("_payload"), "cliente_id")
    return parsed.select(*df.columns, customer_id.alias("cliente_id"))


def _get_erasure_update(df: DataFrame) -> tuple[str, Column]:
    if "raw_data" in df.columns:
        return "raw_data", replace_payload_text(
            F.col("raw_data"), "cliente_id", UNKNOWN_CUSTOMER
        )
    return "cliente_id", F.lit(UNKNOWN_CUSTOMER)
