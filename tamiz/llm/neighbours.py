"""Approximate nearest neighbour search with balanced posting lists (Chen et al., NeurIPS 2021).

Each vector is assigned to the posting list of its nearest centroid, and boundary vectors are
replicated to a few more. A query traverses an in-memory centroid graph and probes the lists whose
centroid is within a ratio of the nearest centroid's distance. The lists are concatenated and split
into equal-sized pages, so even a heavily skewed list of identical vectors is searched in parallel.

Input rows have ``vec_id`` and ``embedding``, and the metric is Euclidean distance. Rows are dropped
if the id is null, or the vector is null, zero, not of the most common length, or has a null or
non-finite component. Rows are deduplicated, and an id with several vectors is scored by its minimum
distance. A query never matches its own id. Empty input gives empty output; other columns are
ignored.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tamiz.llm.centroids import (
    CentroidGraph,
    as_matrix,
    fit_centroids,
    row_blocks,
    squared_distances,
)
from tamiz.llm.workers import cache_per_worker
from tamiz.operators.joins import lookup_join, estimate_memory_bytes
from tamiz.scratch import materialize

_SEARCH_RESULT_SCHEMA = "query_id long, vec_id long, score double"


@dataclass(frozen=True)
class IndexOptions:
    """Options for the index layout and the size of search tasks."""

    # Vectors per centroid. Increased if needed to respect ``max_lists``, which caps the broadcast.
    cell_size: int = 64
    max_lists: int = 1 << 16
    # Maximum lists per vector. Their centroids must be within this ratio of the nearest distance.
    replicas: int = 3
    replica_ratio: float = 1.1
    # Approximate number of postings, and approximate maximum number of queries, per search step.
    page_size: int = 8192
    query_block: int = 8192
    # Number of vectors sampled to measure recall against a brute-force search.
    calibration_queries: int = 256


@dataclass(frozen=True)
class PostingIndex:
    """An inverted index: the centroid graph, one row per vector with its ``lists``, and list sizes."""

    graph: CentroidGraph
    postings: DataFrame
    list_sizes: np.ndarray
    options: IndexOptions

    @classmethod
    def build(
        cls, embeddings: DataFrame, options: IndexOptions = IndexOptions()
    ) -> "PostingIndex":
        """Build an index over all valid vectors."""
        valid_df = filter_valid_vectors(embeddings)
        length_counts = valid_df.groupBy(F.size("vector").alias("length")).count()
        dimension, count = length_counts.orderBy(F.desc("count"), "length").first() or (
            1,
            0,
        )
        vectors = materialize(valid_df.filter(F.size("vector") == dimension).distinct())

        cell_size = max(options.cell_size, -(-count // options.max_lists))
        centroids = fit_centroids(vectors, dimension, cell_size, options.max_lists)
        postings = materialize(_assign_posting_lists(vectors, centroids, options))
        sizes = np.zeros(len(centroids), np.int64)
        for list_id, size in (
            postings.select(F.explode("lists")).groupBy("col").count().collect()
        ):
            sizes[list_id] = size
        return cls(CentroidGraph.build(centroids), postings, sizes, options)

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        recall: float = 0.97,
        ratio: float | None = None,
    ) -> DataFrame:
        """Return each query's approximate top ``k``: ``query_id``, ``rank``, ``vec_id``, ``score``.

        The score is the exact distance in double precision, and ties go to the smaller id. If no
        pruning ``ratio`` is given, ``calibrate`` picks the smallest one that achieves ``recall``.
        """
        ratio = ratio or self.calibrate(k, recall)
        valid_queries = filter_valid_vectors(queries).filter(
            F.size("vector") == self.graph.centroids.shape[1]
        )
        probes = self._probes(valid_queries.distinct(), k, ratio)

        n_blocks = F.ceil(F.count("*") / self.options.query_block).alias("blocks")
        block_counts = materialize(probes.groupBy("page").agg(n_blocks))
        size_bytes = estimate_memory_bytes(block_counts)
        query_blocks = lookup_join(
            probes, block_counts, ["page"], size=size_bytes
        ).withColumn("block", F.pmod(F.xxhash64("vec_id", "vector"), F.col("blocks")))
        pages = lookup_join(
            self._pages(), block_counts, ["page"], size=size_bytes
        ).withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

        def search_block(block: pa.Table, page: pa.Table) -> pa.Table:
            return _search_page(block, page, k)

        query_blocks, pages = (
            df.drop("blocks").groupBy("page", "block") for df in (query_blocks, pages)
        )
        return _best(
            query_blocks.cogroup(pages).applyInArrow(
                search_block, _SEARCH_RESULT_SCHEMA
            ),
            k,
        )

    def calibrate(self, k: int, recall: float) -> float:
        """Return the smallest pruning ratio that achieves ``recall`` on a sample.

        The sample is ``calibration_queries`` indexed vectors, and one brute-force scan of the whole
        index gives their ground-truth neighbours. Well-clustered data therefore gets a ratio that
        prunes aggressively, while unclustered data gets the wider ratio it needs.
        """
        # Use a different hash from the one that picked the clustering seeds, which are unusually
        # close to their centroids.
        sample_hash = F.xxhash64(F.lit("calibration"), "vec_id", "vector")
        sample = (
            self.postings.orderBy(sample_hash)
            .limit(self.options.calibration_queries)
            .toArrow()
        )
        broadcast_sample = self.postings.sparkSession.sparkContext.broadcast(sample)

        def scan_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield from _find_top_k(
                    broadcast_sample.value, pa.table(batch), k
                ).to_batches()

        ground_truth = _best(
            self.postings.mapInArrow(scan_partition, _SEARCH_RESULT_SCHEMA), k
        )
        lists_by_query = (
            self.postings.join(F.broadcast(ground_truth), "vec_id")
            .groupBy("query_id", "vec_id")
            .agg(F.min("lists").alias("lists"))
            .groupBy("query_id")
            .agg(F.collect_list("lists"))
        )

        vectors_by_id = dict(
            zip(sample["vec_id"].to_pylist(), sample["vector"].to_pylist())
        )
        required_ratios = []
        for query_id, neighbour_lists in lists_by_query.collect():
            distances = np.linalg.norm(
                self.graph.centroids - vectors_by_id[query_id], axis=1
            )
            if distances.min() > 0:
                required_ratios += [
                    distances[list_ids].min() / distances.min()
                    for list_ids in neighbour_lists
                ]
        return float(np.quantile(required_ratios or [1.0], recall, method="higher"))

    def _probes(self, queries: DataFrame, k: int, ratio: float) -> DataFrame:
        """Return one row per query and probed page, with the ``lists`` to probe on that page."""
        graph = self.graph
        sizes = self.list_sizes
        page_size = self.options.page_size
        get_graph = cache_per_worker(
            queries.sparkSession, CentroidGraph, *vars(graph).values()
        )
        ends = np.cumsum(sizes)
        first_pages = (ends - sizes) // page_size
        last_pages = (ends - 1) // page_size
        # Even the smallest lists, full of replicas, must yield k vectors other than the query.
        min_postings = (k + 1) * self.options.replicas
        min_lists = int(np.searchsorted(np.cumsum(np.sort(sizes)), min_postings)) + 1

        def route_query(query: np.ndarray) -> list[tuple[int, list[int]]]:
            lists_by_page = {}
            for list_id in get_graph().within_ratio(query, ratio, min_lists).tolist():
                for page in range(first_pages[list_id], last_pages[list_id] + 1):
                    lists_by_page.setdefault(page, []).append(list_id)
            return list(lists_by_page.items())

        @F.arrow_udf("map<long, array<int>>")
        def select_pages(column: pa.Array) -> pa.Array:
            map_type = pa.map_(pa.int64(), pa.list_(pa.int32()))
            return pa.array(
                [route_query(query) for query in as_matrix(column)], map_type
            )

        routed_df = materialize(queries.withColumn("pages", select_pages("vector")))
        return routed_df.select(
            "vec_id", "vector", F.explode("pages").alias("page", "lists")
        )

    def _pages(self) -> DataFrame:
        """Return one row per posting, assigned to a page by its hashed offset within its list."""
        sizes = self.list_sizes
        list_ids = np.arange(len(sizes), dtype=np.int32)
        layout = pa.table(
            {"list": list_ids, "size": sizes, "start": np.cumsum(sizes) - sizes}
        )
        offset = F.col("start") + F.pmod(F.xxhash64("vec_id", "vector"), F.col("size"))
        return (
            self.postings.withColumn("list", F.explode("lists"))
            .join(
                F.broadcast(self.postings.sparkSession.createDataFrame(layout)), "list"
            )
            .withColumn("page", F.floor(offset / self.options.page_size))
            .select("vec_id", "vector", "list", "page")
        )


def filter_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``vec_id`` and ``vector`` for rows with a non-null id and a finite, non-zero vector."""
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )
    valid_df = embeddings.filter(is_valid)
    return valid_df.select(F.col("vec_id").cast("bigint"), vector.alias("vector"))


def _assign_posting_lists(
    vectors: DataFrame, centroids: np.ndarray, options: IndexOptions
) -> DataFrame:
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)
    replicas = min(options.replicas, len(centroids))
    squared_ratio = options.replica_ratio**2

    @F.arrow_udf("array<int>")
    def select_lists(column: pa.Array) -> pa.Array:
        matrix, assignments = as_matrix(column), []
        for block in row_blocks(len(matrix), len(broadcast_centroids.value)):
            distances = squared_distances(matrix[block], broadcast_centroids.value)
            nearest = np.argpartition(distances, range(replicas))[:, :replicas]
            sorted_distances = np.take_along_axis(distances, nearest, axis=1)
            n_pruned = (sorted_distances > squared_ratio * sorted_distances[:, :1]).sum(
                axis=1
            )
            assignments += [
                row[: replicas - n]
                for row, n in zip(nearest.tolist(), n_pruned.tolist())
            ]
        return pa.array(assignments, pa.list_(pa.int32()))

    return vectors.withColumn("lists", select_lists("vector"))


def _search_page(queries: pa.Table, page: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` on a page, considering only postings in its probed lists."""
    list_ids, list_indexes = np.unique(page["list"].to_numpy(), return_inverse=True)
    probed_lists = queries["lists"].to_pylist()
    return _find_top_k(
        queries, page, k, lambda i: np.isin(list_ids, probed_lists[i])[list_indexes]
    )


def _find_top_k(
    queries: pa.Table,
    candidates: pa.Table,
    k: int,
    candidate_filter: Callable[[int], np.ndarray | bool] = lambda query_index: True,
) -> pa.Table:
    """Shortlist by matrix product, allowing for rounding error, then rerank by exact distance."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(queries) and len(candidates):
        query_ids = queries["vec_id"].to_numpy()
        query_vectors = as_matrix(queries["vector"])
        ids = candidates["vec_id"].to_numpy()
        vectors = as_matrix(candidates["vector"])
        kth = min(len(ids), k * np.unique(ids, return_counts=True)[1].max()) - 1
        tolerance = 1e-12 * (
            np.square(query_vectors).sum(axis=1) + np.square(vectors).sum(axis=1).max()
        )
        for block in row_blocks(len(query_vectors), len(vectors)):
            for i, estimates in enumerate(
                squared_distances(query_vectors[block], vectors), block.start
            ):
                is_eligible = candidate_filter(i) & (ids != query_ids[i])
                cutoff = (
                    np.partition(np.where(is_eligible, estimates, np.inf), kth)[kth]
                    + tolerance[i]
                )
                shortlist = np.flatnonzero(is_eligible & ~(estimates > cutoff))
                scores = np.sqrt(
                    np.square(vectors[shortlist] - query_vectors[i]).cumsum(axis=1)[
                        :, -1
                    ]
                )
                order = np.lexsort((ids[shortlist], scores))
                top_k = order[
                    np.sort(np.unique(ids[shortlist][order], return_index=True)[1])[:k]
                ]
                results.append(
                    (
                        np.full(len(top_k), query_ids[i]),
                        ids[shortlist][top_k],
                        scores[top_k],
                    )
                )
    return pa.table(
        list(map(np.concatenate, zip(*results))), names=["query_id", "vec_id", "score"]
    )


def _best(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        matches.groupBy("query_id", "vec_id")
        .agg(F.min("score").alias("score"))
        .select(
            "query_id",
            F.row_number().over(rank_window).alias("rank"),
            "vec_id",
            "score",
        )
        .filter(F.col("rank") <= k)
    )
