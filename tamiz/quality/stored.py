"""Data quality checks on the sales table, for issues that cleaning does not catch."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tamiz.functions.dates import month_start, year_month
from tamiz.functions.numbers import safe_divide, sum_counts, sum_revenue
from tamiz.functions.text import name_key
from tamiz.operators.joins import lookup_join
from tamiz.operators.ordered import exact_median, rank_histogram
from tamiz.schema import NULL_PLACEHOLDER, PERIOD, SALE_KEY, UNKNOWN_CUSTOMER

# Sampling splits each month into 2^16 buckets using the top 16 bits of a 64-bit hash.
_SAMPLE_BUCKET_SHIFT = 48


def count_check_failures(sales: DataFrame, today: date) -> DataFrame:
    """Return the failing row count, affected revenue and failure rate for each of six checks."""
    total = F.col("total")
    names = F.array("producto", "categoria", "region")
    customer_id = F.coalesce("cliente_id", F.lit(""))
    row_checks = {
        "total_mismatch": total != F.col("cantidad") * F.col("precio_unitario"),
        "zero_quantity": F.col("cantidad") <= 0,
        "future_date": F.col("fecha") > today,
        "placeholder_name": F.arrays_overlap(
            names, F.lit(["", NULL_PLACEHOLDER, NULL_PLACEHOLDER.title()])
        ),
        "unknown_customer": customer_id.isin("", NULL_PLACEHOLDER, UNKNOWN_CUSTOMER),
    }

    def build_result(
        name: str, failure_count: Column, amount: Column, row_count: Column
    ) -> Column:
        return F.struct(
            F.lit(name).alias("check_name"),
            failure_count.alias("failing_rows"),
            sum_revenue(amount).alias("total_ventas"),
            safe_divide(failure_count, row_count).alias("share"),
        )

    row_results = [
        build_result(
            name, F.count_if(is_invalid), F.when(is_invalid, total), F.count("*")
        )
        for name, is_invalid in row_checks.items()
    ]
    key_stats = sales.groupBy(*SALE_KEY).agg(
        F.count("*").alias("copies"),
        (F.sum(total) - F.min_by(total, "id")).alias("repeated"),
    )
    copies = F.col("copies")
    duplicate_result = build_result(
        "repeated_sale", sum_counts(copies - 1), F.col("repeated"), F.sum(copies)
    )
    results = sales.agg(F.array(*row_results).alias("lines")).union(
        key_stats.agg(F.array(duplicate_result))
    )
    return results.select(F.inline("lines"))


def find_price_outliers(
    sales: DataFrame, factor: int = 3, min_rows: int = 5
) -> DataFrame:
    """Find sales priced more than ``factor`` times above or below their product's yearly median."""
    group_cols = ["product", "year"]
    price = F.col("precio_unitario")
    median = F.col("median_price")
    priced_sales = sales.filter(price > 0).withColumn("year", F.year("fecha"))
    histogram = (
        priced_sales.groupBy("producto", "year", price)
        .count()
        .groupBy(name_key("producto").alias("product"), "year", price)
        .agg(F.sum("count").alias("count"))
    )
    medians = (
        rank_histogram(histogram, group_cols, "precio_unitario")
        .groupBy(*group_cols)
        .agg(
            exact_median("precio_unitario").cast("decimal(11,3)").alias("median_price"),
            F.sum("count").alias("group_rows"),
        )
        .filter(F.col("group_rows") >= min_rows)
    )
    direction = F.when(price > median * factor, "high").when(
        price * factor < median, "low"
    )
    return (
        lookup_join(
            priced_sales.withColumn("product", name_key("producto")),
            medians,
            group_cols,
        )
        .filter(direction.isNotNull())
        .select(
            "id", "producto", price, median, "group_rows", direction.alias("direction")
        )
    )


def monthly_sample(sales: DataFrame, seed: int, one_in: int = 100) -> DataFrame:
    """Return a deterministic sample of sales, stratified by month, with sampling weights.

    Selects the ``ceil(row_count / one_in)`` sales with the smallest seeded ID hashes per month. A
    histogram of hash prefixes identifies the buckets that contain them, so the shuffle is only
    about the size of the sample.
    """
    id_hash = F.xxhash64(F.lit(seed), "id")
    bucket = F.shiftright(id_hash, _SAMPLE_BUCKET_SHIFT).alias("lot")
    bucketed_sales = sales.select(
        "id", "total", month_start("fecha").alias("month"), bucket
    )
    month_window = Window.partitionBy("month")
    row_count = F.sum("count").over(month_window)
    sample_size = F.ceil(row_count / one_in)
    offset = F.sum("count").over(month_window.orderBy("lot")) - F.col("count")
    selected_buckets = (
        bucketed_sales.groupBy("month", "lot")
        .count()
        .select(
            "month",
            "lot",
            (sample_size - offset).alias("places"),
            (row_count / sample_size).alias("weight"),
        )
        .filter(F.col("places") > 0)
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("month", "lot").orderBy(id_hash, "id")
    )
    return (
        lookup_join(bucketed_sales, selected_buckets, ["month", "lot"])
        .withColumn("place", rank_in_bucket)
        .filter(F.col("place") <= F.col("places"))
        .select("id", year_month("month").alias(PERIOD), "total", "weight")
    )
