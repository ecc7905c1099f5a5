"""Impute prices for quarantined sales that were rejected only for an invalid price."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions.dates import utc_date
from tamiz.functions.numbers import line_total
from tamiz.functions.text import name_key
from tamiz.operators.joins import as_of_join, lookup_join
from tamiz.operators.validation import failed_codes
from tamiz.plans.rules import limit_rules, stored_value
from tamiz.plans.steps import fill_defaults
from tamiz.quality.rejects import parse_payloads
from tamiz.schema import REASON, SALE_FIELDS
from tamiz.scratch import materialize, scratch_scope
from tamiz.warehouse.catalog import Warehouse

REPAIR_ATTEMPTS = "price_repairs"
REPAIRED = "ventas_repaired"

_REPAIRED_FIELDS = ("precio_unitario", "total")


def price_repairs(rejects: DataFrame, sales: DataFrame) -> DataFrame:
    """Match each distinct price reject to its product's price as of the sale date, if any."""
    by_payload = rejects.filter(F.col(REASON) == "precio_invalido").groupBy("raw_data")
    candidates = (
        parse_payloads(by_payload.agg(F.min("id").alias("id")))
        .filter(
            F.isnotnull("fecha") & (F.col("producto") != "") & (F.col("cantidad") > 0)
        )
        .withColumns({"fecha": utc_date("fecha"), "product": name_key("producto")})
        .drop("precio_unitario", "total")
    )
    latest_daily_prices = (
        sales.filter(F.col("precio_unitario") > 0)
        .groupBy(name_key("producto").alias("product"), "fecha")
        .agg(
            F.max("id").alias("price_source_id"),
            F.max_by("precio_unitario", "id").alias("precio_unitario"),
        )
    )
    price = F.col("precio_unitario")
    return (
        as_of_join(materialize(candidates), latest_daily_prices, ["product"], "fecha")
        .withColumn("total", line_total(F.col("cantidad"), price.cast("double")))
        .select(
            "id", *SALE_FIELDS, "price_source_id", price.isNotNull().alias("repaired")
        )
    )


def repair_prices(
    warehouse: Warehouse, rejects: DataFrame, sales: DataFrame
) -> DataFrame:
    """Store and return ``price_repairs``, and write the repaired sales to ``ventas_repaired``.

    ``ventas_repaired`` uses the sales table's column types, and its rows with empty ``violations``
    can be loaded as is. The quarantine is not modified.
    """
    warehouse.provision()
    with scratch_scope(warehouse.spark):
        warehouse.replace(REPAIR_ATTEMPTS, price_repairs(rejects, sales))
    attempts = warehouse.table(REPAIR_ATTEMPTS)
    repaired = fill_defaults(attempts.filter("repaired")).select(
        F.col("id").alias("reject_id"),
        *(stored_value(name).alias(name) for name in SALE_FIELDS),
        failed_codes(limit_rules()).alias("violations"),
    )
    warehouse.replace(REPAIRED, repaired)
    return attempts


def with_repaired_prices(
    unpacked: DataFrame, rejects: DataFrame, sales: DataFrame
) -> DataFrame:
    """Set the repaired price and total on every row with a repairable payload (a replay fix)."""
    repaired = price_repairs(rejects, sales).filter("repaired")
    repair_lookup = repaired.join(rejects.select("id", "raw_data"), "id").select(
        "raw_data", F.struct(*_REPAIRED_FIELDS).alias("repair")
    )
    updates = {
        name: F.nvl2("repair", f"repair.{name}", name) for name in _REPAIRED_FIELDS
    }
    return (
        lookup_join(unpacked, repair_lookup, ["raw_data"], "left")
        .withColumns(updates)
        .drop("repair")
    )
