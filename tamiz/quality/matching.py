"""Fuzzy matching of near-duplicate sales and names that exact comparison misses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tamiz.operators.components import connected_components
from tamiz.operators.edit_distance import nearest_within_two_edits, one_edit_edges
from tamiz.operators.joins import lookup_join
from tamiz.operators.names import normalize_names
from tamiz.plans.steps import clean_text
from tamiz.reports.customers import customer_sales
from tamiz.schema import SALE_KEY, UNKNOWN_SELLER
from tamiz.scratch import materialize

_CATALOG_FIELDS = ["producto", "categoria", "region", "vendedor"]


def unapproved_names(raw_df: DataFrame, catalog_df: DataFrame) -> DataFrame:
    """Find feed names missing from the catalog and suggest the nearest match within two edits."""
    keys = ["campo", "valor"]
    is_unknown_seller = (F.col("campo") == "vendedor") & (
        F.col("valor") == UNKNOWN_SELLER
    )
    unmatched_df = materialize(
        clean_text(raw_df)
        .unpivot([], _CATALOG_FIELDS, *keys)
        .groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .unionByName(catalog_df.select(*keys), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.every(F.isnotnull("row_count")).alias("new"),
        )
        .filter(F.col("new") & (F.col("valor") != "") & ~is_unknown_seller)
        .drop("new")
    )
    nearest_df = nearest_within_two_edits(unmatched_df, catalog_df, ["campo"], "valor")
    return unmatched_df.join(nearest_df, keys, "left").withColumnRenamed(
        "nearest", "suggestion"
    )


def spelling_clusters(sales_df: DataFrame) -> DataFrame:
    """Cluster product spellings that are transitively linked by an edit distance of one.

    The most frequent spelling in each cluster becomes its ``standard_spelling``.
    """
    spellings_df = materialize(
        sales_df.groupBy("producto")
        .count()
        .groupBy(F.lower(F.trim("producto")).alias("spelling"))
        .agg(F.sum("count").alias("row_count"))
        .filter(F.col("spelling") != "")
    )
    components_df = connected_components(one_edit_edges(spellings_df, "spelling"))
    members_df = materialize(
        spellings_df.join(
            components_df, F.col("spelling") == F.col("node"), "left"
        ).select(
            "spelling",
            "row_count",
            F.coalesce("component", "spelling").alias("component"),
        )
    )
    clusters_df = members_df.groupBy("component").agg(
        F.min_by("spelling", F.struct(-F.col("row_count"), "spelling")).alias(
            "standard_spelling"
        ),
        F.count("*").alias("cluster_size"),
        F.sum("row_count").alias("cluster_rows"),
    )
    return lookup_join(members_df, clusters_df, ["component"]).drop("component")


def find_near_duplicate_sales(sales_df: DataFrame) -> DataFrame:
    """Cluster near-duplicate sales with the same customer and product.

    Two sales are linked if their keys differ only in quantity, only in price, or only by one day.
    Clusters are the connected components of these links.
    """
    sale_keys_df = materialize(
        normalize_names(customer_sales(sales_df), "producto").select("id", *SALE_KEY)
    )
    edges_df = (
        _edges_ignoring_field(sale_keys_df, "cantidad")
        .union(_edges_ignoring_field(sale_keys_df, "precio_unitario"))
        .union(_previous_day_edges(sale_keys_df))
    )
    members_df = materialize(
        connected_components(edges_df).withColumnRenamed("node", "id")
    )
    clusters_df = members_df.groupBy("component").agg(
        F.min("id").alias("cluster_id"), F.count("*").alias("cluster_size")
    )
    return lookup_join(members_df, clusters_df, ["component"]).drop("component")


def _edges_ignoring_field(sales_df: DataFrame, ignored_field: str) -> DataFrame:
    """Build edges between sales that match on every key field except ``ignored_field``.

    Each sale is linked to the lowest id in its group, rather than to every other member.
    """
    keys = [name for name in SALE_KEY if name != ignored_field]
    groups_df = sales_df.groupBy(*keys).agg(
        F.min("id").alias("b"), F.count("*").alias("sales")
    )
    duplicate_groups_df = groups_df.filter(F.col("sales") > 1).drop("sales")
    return lookup_join(sales_df, duplicate_groups_df, keys).select(
        F.col("id").alias("a"), "b"
    )


def _previous_day_edges(sales_df: DataFrame) -> DataFrame:
    window = Window.partitionBy(
        *(name for name in SALE_KEY if name != "fecha")
    ).orderBy("fecha")
    is_next_day = F.datediff("fecha", F.lag("fecha").over(window)) == 1
    return (
        sales_df.groupBy(*SALE_KEY)
        .agg(F.min("id").alias("a"))
        .select("a", F.when(is_next_day, F.lag("a").over(window)).alias("b"))
        .dropna()
    )
