"""Customer reports, excluding null, empty and placeholder customer IDs."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tamiz.functions.dates import month_index, month_start, year_month
from tamiz.functions.numbers import as_revenue, safe_divide, sum_revenue
from tamiz.operators.joins import lookup_join, estimate_memory_bytes
from tamiz.operators.names import (
    normalize_names,
    restore_skewed_display_names,
    restore_display_names,
)
from tamiz.operators.ordered import running_totals
from tamiz.schema import UNKNOWN_CUSTOMER
from tamiz.scratch import materialize

RFM_MEASURES = ("recency_days", "frequency", "monetary")


def customer_sales(sales: DataFrame) -> DataFrame:
    """Return the sales of known customers, with ``cliente_id`` normalized."""
    is_known = ~F.col("cliente_id").isin("", UNKNOWN_CUSTOMER.lower())
    return normalize_names(sales, "cliente_id").filter(is_known)


def build_ledger(sales: DataFrame) -> DataFrame:
    """Number each customer's purchases, with running spend and days since the previous purchase."""
    purchases = customer_sales(sales).select("id", "cliente_id", "fecha", "total")
    ledger = running_totals(
        purchases,
        keys=["cliente_id"],
        order=["fecha", "id"],
        sums={"purchase_no": F.lit(1), "running_total": F.col("total")},
        previous={"previous_fecha": "fecha"},
    )
    return restore_skewed_display_names(ledger, sales, "cliente_id").select(
        "id",
        "cliente_id",
        "fecha",
        "purchase_no",
        as_revenue(F.col("running_total")).alias("running_total"),
        F.datediff("fecha", "previous_fecha").alias("days_since_previous"),
    )


def rfm_measures(sales: DataFrame, today: date) -> DataFrame:
    """Compute each customer's recency in days, distinct purchase days and spend as of ``today``."""
    measures = (
        customer_sales(sales.filter(F.col("fecha") <= today))
        .groupBy("cliente_id")
        .agg(
            F.datediff(F.lit(today), F.max("fecha")).alias("recency_days"),
            F.count_distinct("fecha").alias("frequency"),
            sum_revenue().alias("monetary"),
        )
    )
    return restore_display_names(measures, sales, "cliente_id")


def rfm_scores(sales: DataFrame, today: date) -> DataFrame:
    """Score ``rfm_measures`` by quintile from 1 (worst) to 5 (best); ties share the lower score."""
    customers = materialize(rfm_measures(sales, today))
    sort_keys = {
        "r_score": as_revenue(-F.col("recency_days")),
        "f_score": as_revenue(F.col("frequency")),
        "m_score": F.col("monetary"),
    }
    unpivoted = customers.withColumns(sort_keys).unpivot(
        [], list(sort_keys), "measure", "merit"
    )
    histogram = unpivoted.groupBy("measure", "merit").count()
    ranked = running_totals(
        histogram, ["measure"], ["merit"], {"through": F.col("count")}
    )
    score = F.expr(f"int(1 + 5 * (through - count) div {max(customers.count(), 1)})")
    score_table = materialize(ranked.select("measure", "merit", score.alias("score")))

    scored, lookup_bytes = customers, estimate_memory_bytes(score_table)
    for name, sort_key in sort_keys.items():
        lookup = score_table.filter(F.col("measure") == name).select(
            "merit", F.col("score").alias(name)
        )
        left, base = (df.withColumn("merit", sort_key) for df in (scored, customers))
        scored = lookup_join(left, lookup, ["merit"], size=lookup_bytes, base=base)
    return scored.drop("merit")


def build_cohorts(sales: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue for cohorts defined by first purchase month."""
    first_month = F.min("month").over(Window.partitionBy("cliente_id"))
    active_customers = F.col("active_customers")
    cohort_size = F.col("cohort_size")
    return (
        customer_sales(sales)
        .groupBy("cliente_id", month_start("fecha").alias("month"))
        .agg(F.sum("total").alias("total"))
        .withColumn("cohort", first_month)
        .groupBy(
            "cohort",
            (month_index("month") - month_index("cohort")).alias("months_since"),
        )
        .agg(
            F.count("*").alias("active_customers"), sum_revenue().alias("total_ventas")
        )
        # Every customer is active in the cohort's first month, so the maximum is the cohort size.
        .withColumn(
            "cohort_size", F.max(active_customers).over(Window.partitionBy("cohort"))
        )
        .select(
            year_month("cohort").alias("cohort"),
            "months_since",
            active_customers,
            cohort_size,
            safe_divide(active_customers, cohort_size).alias("retention"),
            "total_ventas",
        )
    )
