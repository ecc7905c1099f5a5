"""Products and sellers ranked by revenue."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tamiz.functions.dates import month_index, month_start, year_month
from tamiz.functions.numbers import as_revenue, safe_divide, sum_revenue
from tamiz.functions.text import name_key
from tamiz.operators.names import normalize_names, restore_display_names
from tamiz.operators.ordered import running_totals
from tamiz.schema import PERIOD, UNKNOWN_SELLER
from tamiz.scratch import materialize

# A product gets the first class whose threshold exceeds the revenue % of all higher-ranked products.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def top_products(sales: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by revenue for each region and year, with their revenue share.

    Spark applies the limit per partition before ranking, so no task processes an entire region.
    """
    group_cols = ["region", "anio"]
    subtotals = materialize(
        sales.groupBy("region", F.year("fecha").alias("anio"), "producto").agg(
            F.sum("cantidad").alias("units"), F.sum("total").alias("total")
        )
    )
    products = (
        normalize_names(subtotals, "region", "producto")
        .groupBy(*group_cols, "producto")
        .agg(
            F.sum("units").alias("unidades_vendidas"),
            sum_revenue().alias("total_ventas"),
        )
    )
    region_totals = (
        normalize_names(subtotals, "region")
        .groupBy(*group_cols)
        .agg(sum_revenue().alias("overall"))
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(
        F.desc("total_ventas"), "producto"
    )
    top_ranked = (
        restore_display_names(products, subtotals, "producto")
        .withColumn("sort_order", F.row_number().over(rank_window))
        .filter(F.col("sort_order") <= top_n)
        .join(region_totals, group_cols)
    )
    return restore_display_names(top_ranked, subtotals, "region").select(
        *group_cols,
        "sort_order",
        "producto",
        "unidades_vendidas",
        "total_ventas",
        safe_divide(F.col("total_ventas"), F.col("overall")).alias("share"),
    )


def abc_classes(sales: DataFrame) -> DataFrame:
    """Rank products by revenue and compute their cumulative revenue and ABC class."""
    subtotals = sales.groupBy("producto").agg(F.sum("total").alias("total"))
    products = materialize(
        subtotals.groupBy(name_key("producto").alias("_key")).agg(
            F.min("producto").alias("producto"), sum_revenue().alias("total_ventas")
        )
    )
    revenue = F.col("total_ventas")
    ranked = running_totals(
        products.select("producto", revenue, (-revenue).alias("shortfall")),
        keys=[],
        order=["shortfall", "producto"],
        sums={"sort_order": F.lit(1), "cumulative_ventas": revenue},
    )
    cumulative_revenue = as_revenue(F.col("cumulative_ventas"))
    total_revenue = products.agg(sum_revenue(revenue)).scalar()
    class_exprs = [
        F.when(
            (cumulative_revenue - revenue) * 100 < total_revenue * threshold_pct, name
        )
        for name, threshold_pct in ABC_THRESHOLDS.items()
    ]
    return ranked.select(
        "producto",
        revenue,
        "sort_order",
        cumulative_revenue.alias("cumulative_ventas"),
        F.coalesce(*class_exprs, F.lit("C")).alias("abc_class"),
    )


def seller_ranks(sales: DataFrame) -> DataFrame:
    """Rank known sellers by monthly revenue and include their previous month's rank."""
    subtotals = materialize(
        sales.groupBy("vendedor", month_start("fecha").alias("month")).agg(
            F.count("*").alias("sales"), F.sum("total").alias("total")
        )
    )
    rank_window = Window.partitionBy("month").orderBy(F.desc("total_ventas"))
    seller_window = Window.partitionBy("vendedor").orderBy(month_index("month"))
    previous_month_window = seller_window.rangeBetween(-1, -1)
    ranks = (
        normalize_names(subtotals, "vendedor")
        .filter(~F.col("vendedor").isin("", UNKNOWN_SELLER.lower()))
        .groupBy("month", "vendedor")
        .agg(
            F.sum("sales").alias("total_transacciones"),
            sum_revenue().alias("total_ventas"),
        )
        .withColumn("seller_rank", F.rank().over(rank_window))
        .withColumn("previous_rank", F.max("seller_rank").over(previous_month_window))
        .select(year_month("month").alias(PERIOD), "*")
        .drop("month")
    )
    return restore_display_names(ranks, subtotals, "vendedor")
