"""Connected components by randomized contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.operators.joins import lookup_join, estimate_memory_bytes
from tamiz.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` linked by edges (``a``, ``b``) with its ``component`` representative.

    Each iteration maps every node to whichever of itself and its neighbours has the lowest
    pseudo-random rank. A new ranking shrinks any graph by a constant factor, so even a long chain
    takes a logarithmic number of iterations. Each ranking is used twice to fully contract stars.
    """
    mappings = []
    edges = _normalize_edges(edges)
    for iteration in count():
        mapping = materialize(_min_rank_neighbours(edges, seed=iteration // 2))
        size_bytes = estimate_memory_bytes(mapping)
        mappings.append((mapping, size_bytes))
        edges = _normalize_edges(
            _relabel_nodes(
                _relabel_nodes(edges, "a", mapping, size_bytes),
                "b",
                mapping,
                size_bytes,
            )
        )
        if edges.isEmpty():
            break

    # Compose the mappings in reverse, so that each is joined only to the smaller, later ones.
    labels, size_bytes = mappings.pop()
    for mapping, mapping_bytes in reversed(mappings):
        labels = _relabel_nodes(mapping, "component", labels, size_bytes)
        size_bytes = mapping_bytes
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    canonical_edges = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return materialize(canonical_edges.filter(F.col("a") != F.col("b")).distinct())


def _min_rank_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def rank_endpoint(column: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), column).alias("rank"), F.col(column).alias("id")
        )

    min_endpoint = F.least(rank_endpoint("a"), rank_endpoint("b"))
    return (
        edges.select(
            F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("first")
        )
        .groupBy("node")
        .agg(F.min_by("first.id", "first.rank").alias("component"))
    )


def _relabel_nodes(
    df: DataFrame, column: str, mapping: DataFrame, size_bytes: int
) -> DataFrame:
    """Relabel the nodes in ``column`` using ``mapping``, leaving unmapped nodes unchanged."""
    targets = mapping.select(
        F.col("node").alias(column), F.col("component").alias("_target")
    )
    joined = lookup_join(df, targets, [column], "left", size_bytes)
    return joined.withColumn(column, F.coalesce("_target", column)).drop("_target")
