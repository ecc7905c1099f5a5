"""Product recommendations based on customer category affinity and product popularity."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tamiz.operators.joins import lookup_join
from tamiz.operators.names import (
    normalize_names,
    restore_skewed_display_names,
    restore_display_names,
)
from tamiz.operators.ordered import running_totals
from tamiz.reports.customers import customer_sales
from tamiz.scratch import materialize

# Pseudocount that smooths each customer's preferences toward overall popularity.
_PRIOR_PURCHASES = 3
_RANKS_PER_CHUNK = 10_000


def recommend(sales: DataFrame, cutoff: date, places: int = 5) -> DataFrame:
    """Return the top ``places`` products that each customer had not purchased by ``cutoff``.

    A product's score is the customer's purchase count in its category times its share of that
    category's buyers, plus a small overall popularity prior. Scores therefore decrease with rank
    within each ``shelf`` (one category, or all products, ranked by buyer count), so only the
    top-ranked products in the groups a customer buys from need to be scored.
    """
    purchases = materialize(
        normalize_names(
            customer_sales(sales.filter(F.col("fecha") <= cutoff)),
            "producto",
            "categoria",
        )
        .groupBy("cliente_id", "producto")
        .agg(F.count("*").alias("times"), F.min("categoria").alias("categoria"))
    )
    product_stats = materialize(_compute_product_stats(purchases))
    rankings = materialize(_rank_products(product_stats))

    affinities = (
        lookup_join(purchases, rankings.select("producto", "shelf"), ["producto"])
        .groupBy("cliente_id", "shelf")
        .agg(F.sum("times").alias("times"), (F.count("*") + places).alias("depth"))
    )
    score = F.col("times") * F.col("shelf_share") + _PRIOR_PURCHASES * F.col(
        "overall_share"
    )
    candidates = lookup_join(
        _explode_candidate_ranks(affinities), rankings, ["shelf", "place"]
    ).select(
        "cliente_id", "producto", score.alias("score"), F.lit(False).alias("owned")
    )
    already_purchased = purchases.select(
        "cliente_id", "producto", F.lit(0.0), F.lit(True)
    )
    rank_window = Window.partitionBy("cliente_id").orderBy(F.desc("score"), "producto")
    recommendations = (
        candidates.union(already_purchased)
        .groupBy("cliente_id", "producto")
        .agg(F.max("score").alias("score"), F.bool_or("owned").alias("owned"))
        .filter(~F.col("owned"))
        .select(
            "cliente_id",
            F.row_number().over(rank_window).alias("sort_order"),
            "producto",
        )
        .filter(F.col("sort_order") <= places)
    )
    return restore_skewed_display_names(
        restore_display_names(recommendations, sales, "cliente_id"), sales, "producto"
    )


def _compute_product_stats(purchases: DataFrame) -> DataFrame:
    """Return each product's buyer count and its most common category among those buyers."""
    return (
        purchases.groupBy("producto", "categoria")
        .count()
        .groupBy("producto")
        .agg(
            F.sum("count").alias("buyers"),
            F.max_by("categoria", F.struct("count", "categoria")).alias("categoria"),
        )
    )


def _rank_products(product_stats: DataFrame) -> DataFrame:
    """Rank products by buyer count (``place``), both per category and overall (null ``shelf``)."""
    buyers = F.col("buyers")
    category_totals = product_stats.groupBy("categoria").agg(
        F.sum(buyers).alias("category_buyers")
    )
    buyer_shares = (
        lookup_join(product_stats, category_totals, ["categoria"])
        .withColumn("shelf", F.explode(F.array("categoria", F.lit(None))))
        .select(
            "shelf",
            "producto",
            (-buyers).alias("rarity"),
            F.nvl2("shelf", buyers / F.col("category_buyers"), F.lit(0.0)).alias(
                "shelf_share"
            ),
            (buyers / product_stats.agg(F.sum(buyers)).scalar()).alias("overall_share"),
        )
    )
    return running_totals(
        buyer_shares, ["shelf"], ["rarity", "producto"], {"place": F.lit(1)}
    )


def _explode_candidate_ranks(affinities: DataFrame) -> DataFrame:
    """Emit one row per ``place`` from 1 to ``depth``, splitting large accounts across tasks."""
    chunk_size = F.lit(_RANKS_PER_CHUNK)
    chunk_end = F.least("depth", F.col("first") + chunk_size - 1)
    return (
        affinities.withColumn(
            "first", F.explode(F.sequence(F.lit(1), "depth", chunk_size))
        )
        .repartition("cliente_id", "shelf", "first")
        .withColumn("place", F.explode(F.sequence("first", chunk_end)))
    )
