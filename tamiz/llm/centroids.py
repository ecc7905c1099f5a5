"""Centroids for posting lists: balanced clustering on Spark and a graph for centroid search."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.llm.workers import slice_by_size

# A split produces at most FAN_OUT cells and samples about SAMPLE_PER_CELL vectors for each.
FAN_OUT = 64
SAMPLE_PER_CELL = 128

_PASSES = 4
_ITERATIONS = 12
_DISTANCES_PER_BLOCK = 1 << 21


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length vectors to a float64 matrix, one per row."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances with one matrix product; fast but slightly imprecise."""
    norms = np.square(left).sum(axis=1)[:, None] + np.square(right).sum(axis=1)
    return np.maximum(norms - 2 * left @ right.T, 0)


def row_blocks(num_rows: int, num_columns: int) -> Iterator[slice]:
    """Split the rows of a distance matrix into blocks that each fit in a few megabytes."""
    return slice_by_size(np.full(num_rows, num_columns), _DISTANCES_PER_BLOCK)


def fit_centroids(
    vectors: DataFrame, dimension: int, cell_size: int, max_cells: int
) -> np.ndarray:
    """Fit at most ``max_cells`` centroids, each with about ``cell_size`` vectors assigned to it.

    Each pass assigns every vector to its nearest centroid and splits oversized cells. A task
    splits one cell using a hash-based sample of up to about ``FAN_OUT * SAMPLE_PER_CELL`` vectors.
    Dense regions therefore get more centroids, and input vectors are never collected to the driver.
    """
    centroids = np.zeros((1, dimension))
    for _ in range(_PASSES):
        assignments = _assign_cells(vectors, centroids)
        sizes = dict(assignments.groupBy("cell").count().collect())
        if not sizes:
            break
        split_counts = {}
        cell_budget = max_cells - len(sizes)
        for cell in sorted(sizes, key=lambda cell: (-sizes[cell], cell)):
            if sizes[cell] >= 2 * cell_size and cell_budget > 0:
                split_counts[cell] = min(
                    FAN_OUT, sizes[cell] // cell_size, cell_budget + 1
                )
                cell_budget -= split_counts[cell] - 1

        child_centroids = (
            _split_cells(assignments, sizes, split_counts) if split_counts else {}
        )
        centroids = np.vstack(
            [child_centroids.get(cell, centroids[cell]) for cell in sorted(sizes)]
        )
        if len(centroids) == len(sizes):
            break
    return centroids


def _assign_cells(vectors: DataFrame, centroids: np.ndarray) -> DataFrame:
    broadcast_centroids = vectors.sparkSession.sparkContext.broadcast(centroids)

    @F.arrow_udf("long")
    def find_nearest_centroid(column: pa.Array) -> pa.Array:
        points = as_matrix(column)
        centers = broadcast_centroids.value
        blocks = row_blocks(len(points), len(centers))
        return pa.array(
            np.hstack([squared_distances(points[b], centers).argmin(1) for b in blocks])
        )

    return vectors.withColumn(
        "cell", find_nearest_centroid.asNondeterministic()("vector")
    )


def _split_cells(
    assignments: DataFrame, sizes: dict, split_counts: dict
) -> dict[int, np.ndarray]:
    def split_cell(sample: pa.Table) -> pa.Table:
        points = as_matrix(sample.sort_by("lot")["vector"])
        means = _balanced_kmeans(points, sample["ways"][0].as_py())
        return pa.table(
            {"cell": sample["cell"][:1], "means": [means.tobytes()], "n": [len(means)]}
        )

    split_specs = [
        {"cell": cell, "ways": count, "rate": count * SAMPLE_PER_CELL / sizes[cell]}
        for cell, count in split_counts.items()
    ]
    split_plan = assignments.sparkSession.createDataFrame(
        pa.Table.from_pylist(split_specs)
    )
    child_centroids = (
        assignments.join(F.broadcast(split_plan), "cell")
        .withColumn("lot", F.xxhash64("vec_id", "vector") / 2.0**64 + 0.5)
        .filter(F.col("lot") <= F.col("rate"))
        .groupBy("cell")
        .applyInArrow(split_cell, "cell long, means binary, n long")
    )
    return {
        cell: np.frombuffer(means).reshape(n, -1)
        for cell, means, n in child_centroids.collect()
    }


def _balanced_kmeans(points: np.ndarray, num_clusters: int) -> np.ndarray:
    """Run k-means with an assignment penalty that grows while a cluster is above average size."""
    means = np.unique(points[:num_clusters], axis=0)
    penalties = np.zeros(len(means))
    for _ in range(_ITERATIONS):
        distances = squared_distances(points, means)
        membership = np.eye(len(means))[(distances + penalties).argmin(axis=1)]
        sizes = membership.sum(axis=0)
        means[sizes > 0] = (membership.T @ points)[sizes > 0] / sizes[sizes > 0, None]
        median_margin = np.median(np.ptp(np.sort(distances)[:, :2], axis=1))
        penalties += median_margin * np.minimum(sizes / sizes.mean() - 1, 1) / 2
    return means[sizes > 0]


@dataclass(frozen=True)
class CentroidGraph:
    """A navigable small world graph of the centroids (Malkov et al., Information Systems 2014)."""

    centroids: np.ndarray
    neighbours: list[np.ndarray]
    entry: int

    @classmethod
    def build(cls, centroids: np.ndarray, degree: int = 16) -> "CentroidGraph":
        """Insert centroids in random order, linking each to its nearest already inserted nodes.

        Edges are bidirectional, so the graph stays connected. Early insertions create the
        long-range edges that make search fast.
        """
        order = np.random.default_rng(0).permutation(len(centroids))
        shuffled = centroids[order]
        adjacency = [[] for _ in order]
        for block in row_blocks(len(order), len(order)):
            distances = squared_distances(shuffled[block], shuffled[: block.stop])
            for pos, row in enumerate(distances, block.start):
                nearest = (
                    np.argpartition(row[:pos], degree)
                    if pos > degree
                    else np.arange(pos)
                )
                for neighbour in order[nearest[:degree]].tolist():
                    adjacency[order[pos]].append(neighbour)
                    adjacency[neighbour].append(order[pos])
        return cls(
            centroids,
            [np.array(neighbours, np.int32) for neighbours in adjacency],
            int(order[0]),
        )

    def within_ratio(
        self, query: np.ndarray, ratio: float, min_results: int
    ) -> np.ndarray:
        """Return indices of centroids within ``ratio`` times the nearest distance, nearest first.

        A beam search first converges on the query, then widens to cover that radius.
        """
        beam_width = max(min_results, 32)
        nodes, is_widened = np.array([self.entry]), False
        distances = np.linalg.norm(self.centroids[nodes] - query, axis=1)
        expanded = np.zeros(1, bool)
        while True:
            order = np.argsort(distances, kind="stable")
            num_in_radius = np.count_nonzero(distances <= ratio * distances[order[0]])
            frontier = [
                i
                for i in order[: max(beam_width, num_in_radius * is_widened)].tolist()
                if not expanded[i]
            ]
            if not frontier and is_widened:
                return nodes[order[: max(min_results, num_in_radius)]]
            if not frontier:
                is_widened = True
                continue
            expanded[frontier] = True
            neighbours = np.hstack([self.neighbours[node] for node in nodes[frontier]])
            unvisited = np.setdiff1d(neighbours, nodes)
            nodes = np.append(nodes, unvisited)
            distances = np.append(
                distances, np.linalg.norm(self.centroids[unvisited] - query, axis=1)
            )
            expanded = np.append(expanded, np.zeros(len(unvisited), bool))
