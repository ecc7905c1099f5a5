"""Revenue trends. Windows run at daily or monthly grain, so the date range bounds their size."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tamiz.functions.dates import month_index, month_start, year_month
from tamiz.functions.numbers import as_revenue, safe_divide, sum_revenue
from tamiz.functions.text import name_key
from tamiz.operators.names import normalize_names, restore_display_names
from tamiz.plans.changes import is_valid_at
from tamiz.schema import PERIOD, REVENUE_TYPE
from tamiz.scratch import materialize

_CUSTOMER_WINDOW_DAYS = 28


def category_growth(sales: DataFrame) -> DataFrame:
    """Compute monthly revenue, MoM and YoY growth, and year-to-date revenue per category."""
    monthly = (
        sales.groupBy("categoria", month_start("fecha").alias("month"))
        .agg(F.sum("total").alias("total"))
        .groupBy(name_key("categoria").alias("category"), "month")
        .agg(F.min("categoria").alias("categoria"), sum_revenue().alias("total_ventas"))
    )
    revenue = F.col("total_ventas")
    category_window = Window.partitionBy("category")
    ytd_window = Window.partitionBy("category", F.year("month")).orderBy("month")

    def lag_revenue(months: int) -> Column:
        lag_window = category_window.orderBy(month_index("month")).rangeBetween(
            -months, -months
        )
        return as_revenue(F.max(revenue).over(lag_window))

    def compute_growth(baseline_col: str) -> Column:
        return safe_divide(revenue - F.col(baseline_col), F.col(baseline_col))

    return monthly.withColumns(
        {"previous_month": lag_revenue(1), "previous_year": lag_revenue(12)}
    ).select(
        F.min("categoria").over(category_window).alias("categoria"),
        year_month("month").alias(PERIOD),
        revenue,
        "previous_month",
        "previous_year",
        compute_growth("previous_month").alias("month_growth"),
        compute_growth("previous_year").alias("year_growth"),
        as_revenue(F.sum(revenue).over(ytd_window)).alias("year_to_date"),
    )


def restatements(history: DataFrame, reported_at: datetime) -> DataFrame:
    """Compare monthly sale counts and revenue as of ``reported_at`` with their current values."""
    was_reported = is_valid_at(reported_at)
    is_current = F.col("is_current")
    reported, current = (
        sum_revenue(F.when(cond, F.col("total"))) for cond in (was_reported, is_current)
    )
    return (
        history.filter(was_reported | is_current)
        .groupBy(month_start("fecha").alias(PERIOD))
        .agg(
            F.count_if(was_reported).alias("reported_sales"),
            F.count_if(is_current).alias("current_sales"),
            reported.alias("reported_total"),
            current.alias("current_total"),
            as_revenue(current - reported).alias("restatement"),
        )
        .withColumn(PERIOD, year_month(PERIOD))
    )


def rolling_by_region(sales: DataFrame) -> DataFrame:
    """Compute daily and rolling 7- and 28-day revenue, and 28-day distinct customers, by region."""
    revenue = F.sum("total").alias("total")
    customer_totals = materialize(
        sales.groupBy("region", "fecha", "cliente_id").agg(revenue)
    )
    daily_totals = materialize(customer_totals.groupBy("region", "fecha").agg(revenue))
    daily_metrics = (
        normalize_names(daily_totals, "region")
        .unionByName(_active_customer_deltas(customer_totals), allowMissingColumns=True)
        .groupBy("region", "fecha")
        .agg(F.sum("total").alias("total"), F.sum("movement").alias("movement"))
    )
    region_window = Window.partitionBy("region").orderBy(F.unix_date("fecha"))

    def compute_rolling_revenue(days: int) -> Column:
        return as_revenue(F.sum("total").over(region_window.rangeBetween(1 - days, 0)))

    report = daily_metrics.select(
        "region",
        "fecha",
        F.col("total").cast(REVENUE_TYPE).alias("total_ventas"),
        compute_rolling_revenue(7).alias("ventas_7d"),
        compute_rolling_revenue(28).alias("ventas_28d"),
        F.coalesce(F.sum("movement").over(region_window), F.lit(0)).alias(
            "clientes_28d"
        ),
    )
    return restore_display_names(
        report.filter(F.isnotnull("total_ventas")), daily_totals, "region"
    )


def _active_customer_deltas(sales: DataFrame) -> DataFrame:
    """Emit +1 on each day a customer buys in a region, and -1 when that purchase expires.

    A purchase expires after ``_CUSTOMER_WINDOW_DAYS`` days or at the customer's next purchase in
    the region, whichever comes first. The running sum of these deltas is the rolling distinct
    count, using 2 rows per purchase day instead of 28.
    """
    purchases = normalize_names(sales, "region", "cliente_id").select(
        "region", "cliente_id", "fecha"
    )
    next_date = F.lead("fecha").over(
        Window.partitionBy("region", "cliente_id").orderBy("fecha")
    )
    expiry_date = F.least(next_date, F.date_add("fecha", _CUSTOMER_WINDOW_DAYS))
    delta_dates = F.create_map(F.lit(1), "fecha", F.lit(-1), "lapses")
    return (
        purchases.dropna()
        .distinct()
        .withColumn("lapses", expiry_date)
        .select("region", F.explode(delta_dates).alias("movement", "fecha"))
    )
