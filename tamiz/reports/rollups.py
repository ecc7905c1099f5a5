"""Cube aggregations, computed exactly or estimated from mergeable sketches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions.dates import month_start, year_month
from tamiz.functions.numbers import sum_revenue
from tamiz.operators.names import normalize_names, restore_display_names
from tamiz.schema import PERIOD
from tamiz.scratch import materialize

# 2^14 registers take at most 16 KiB per sketch and give a standard error of 0.8%.
_SKETCH_BITS = 14


def cube(sales: DataFrame) -> DataFrame:
    """Cube sale count, units, revenue and distinct customers by category, region and month.

    Rows are pre-aggregated by customer and dimensions before expanding into eight grouping sets.
    The distinct count also shuffles by customer, so even the grand total is spread over all tasks.
    """
    month = month_start("fecha").alias(PERIOD)
    customer_totals = materialize(
        sales.groupBy("categoria", "region", month, "cliente_id").agg(
            F.count("*").alias("sales"),
            F.sum("cantidad").alias("units"),
            F.sum("total").alias("total"),
        )
    )
    report = (
        normalize_names(customer_totals, "categoria", "region", "cliente_id")
        .cube("categoria", "region", PERIOD)
        .agg(
            F.grouping_id().cast("int").alias("rollup_level"),
            F.sum("sales").alias("total_transacciones"),
            F.sum("units").alias("unidades_vendidas"),
            sum_revenue().alias("total_ventas"),
            F.count_distinct("cliente_id").alias("clientes_unicos"),
        )
        .withColumn(PERIOD, year_month(PERIOD))
    )
    return _label_rollup_totals(
        restore_display_names(report, customer_totals, "categoria", "region")
    )


def customer_sketches(sales: DataFrame) -> DataFrame:
    """Compute the row count and a HyperLogLog sketch of customer IDs per region and month."""
    sketches = (
        normalize_names(sales, "region", "cliente_id")
        .groupBy("region", month_start("fecha").alias(PERIOD))
        .agg(
            F.count("*").alias("total_transacciones"),
            # The sketch ignores empty strings, so add a prefix to count an empty customer ID too.
            F.hll_sketch_agg(F.concat(F.lit("#"), "cliente_id"), _SKETCH_BITS).alias(
                "customers"
            ),
        )
        .withColumn(PERIOD, year_month(PERIOD))
    )
    return restore_display_names(sketches, sales, "region")


def estimate_customers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers over a region and month cube by merging ``customer_sketches``."""
    estimates = sketches.cube("region", PERIOD).agg(
        F.grouping_id().cast("int").alias("rollup_level"),
        F.sum("total_transacciones").alias("total_transacciones"),
        F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("clientes_estimados"),
    )
    return _label_rollup_totals(estimates)


def ticket_quantiles(sales: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate p50, p90 and p99 sale amounts per category, within 1/``accuracy`` rank error."""
    quantiles = F.percentile_approx("total", [0.5, 0.9, 0.99], accuracy)
    report = (
        normalize_names(sales, "categoria")
        .groupBy("categoria")
        .agg(
            F.count("*").alias("total_transacciones"),
            *(quantiles[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])),
        )
    )
    return restore_display_names(report, sales, "categoria")


def _label_rollup_totals(df: DataFrame) -> DataFrame:
    return df.select("rollup_level", *df.drop("rollup_level").columns).fillna("ALL")
