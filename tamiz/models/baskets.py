"""Market basket analysis: products that are frequently bought together."""

import math

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.operators.joins import lookup_join
from tamiz.operators.names import normalize_names, restore_display_names
from tamiz.reports.customers import customer_sales
from tamiz.scratch import materialize

_BASKET_KEY = ["cliente_id", "fecha", "vendedor"]


def find_frequent_itemsets(
    sales: DataFrame,
    min_baskets: int = 3,
    support_divisor: int = 1000,
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of 2 to ``max_size`` products, with their support and lift.

    An itemset must appear in at least ``min_baskets`` baskets and have a support of at least
    ``1 / support_divisor``.

    A basket is a known customer's purchases from one seller on one day. Each is mined as a
    single-itemset sequence: unlike FP-growth, PrefixSpan caps the pattern length, which avoids a
    combinatorial explosion on large baskets, and spreads a very frequent product across tasks.
    """
    normalized = normalize_names(customer_sales(sales), "producto", "vendedor")
    line_items = materialize(normalized.select(*_BASKET_KEY, "producto").distinct())
    n_baskets = max(line_items.select(*_BASKET_KEY).distinct().count(), 1)
    min_count = max(min_baskets, math.ceil(n_baskets / support_divisor))

    frequent_products = (
        line_items.groupBy("producto").count().filter(F.col("count") >= min_count)
    )
    items = materialize(
        frequent_products.withColumn("item", F.monotonically_increasing_id())
    )
    baskets = materialize(
        lookup_join(line_items, items, ["producto"])
        .groupBy(*_BASKET_KEY)
        .agg(F.array(F.collect_list("item")).alias("sequence"))
        .filter(F.size(F.col("sequence")[0]) > 1)
    )
    # PrefixSpan rounds minSupport * basket count up; subtracting 0.5 makes that exactly min_count.
    min_support = min((min_count - 0.5) / max(baskets.count(), 1), 1.0)
    prefix_span = PrefixSpan(minSupport=min_support, maxPatternLength=max_size)
    exploded_itemsets = (
        prefix_span.findFrequentSequentialPatterns(baskets)
        .select(F.col("sequence")[0].alias("set"), F.col("freq").alias("tickets"))
        .filter((F.size("set") > 1) & (F.col("tickets") >= min_count))
        .withColumn("item", F.explode("set"))
    )

    support = F.col("tickets") / n_baskets
    return (
        lookup_join(
            exploded_itemsets, restore_display_names(items, sales, "producto"), ["item"]
        )
        .groupBy("set", "tickets")
        .agg(
            F.array_join(F.sort_array(F.collect_list("producto")), " | ").alias(
                "productos"
            ),
            (support / F.product(F.col("count") / n_baskets)).alias("lift"),
        )
        .withColumns({"set_size": F.size("set"), "support": support})
        .select("productos", "set_size", "tickets", "support", "lift")
    )
