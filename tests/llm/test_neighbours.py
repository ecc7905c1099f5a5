"""Test approximate nearest-neighbour search against brute-force search."""

import math
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tamiz.llm.centroids import CentroidGraph
from tamiz.llm.neighbours import IndexOptions, PostingIndex
from tests.compare import sorted_tuples
from tests.llm.corpus import make_df

EMBEDDING = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())})
SMALL_TASK_OPTIONS = IndexOptions(page_size=500, query_block=60)


def embeddings(spark, rows):
    return make_df(spark, (dict(zip(EMBEDDING.names, row)) for row in rows), EMBEDDING)


def shapeless(rng: np.random.Generator) -> np.ndarray:
    vectors = rng.normal(size=(3000, 48))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def clustered(rng: np.random.Generator) -> np.ndarray:
    """Generate 30 clusters, with one duplicated vector making up a third of the rows."""
    vectors = 10 * rng.normal(size=(30, 16))[rng.integers(30, size=3000)]
    vectors += rng.normal(size=vectors.shape)
    vectors[::3] = vectors[0]
    return vectors


@pytest.mark.parametrize(
    ("shape", "most_lists_read"), [(shapeless, 0.8), (clustered, 0.25)]
)
def test_recall_scores_and_pruning(spark, shape, most_lists_read):
    vectors = shape(np.random.default_rng(6)).astype(np.float32).astype(np.float64)
    df = embeddings(spark, enumerate(vectors.tolist()))
    index = PostingIndex.build(df, SMALL_TASK_OPTIONS)
    ratio = index.calibrate(10, 0.97)
    neighbours = defaultdict(list)
    for query_id, *neighbour in sorted_tuples(
        index.search(df.filter("vec_id % 20 = 0"), ratio=ratio)
    ):
        neighbours[query_id].append(neighbour)

    hits = []
    for query_id in range(0, len(vectors), 20):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        distances[query_id] = np.inf
        ranks, ids, scores = map(list, zip(*neighbours[query_id]))
        assert ranks == list(range(1, 11)) and scores == pytest.approx(
            distances[ids], rel=1e-13
        )
        assert list(zip(scores, ids)) == sorted(set(zip(scores, ids)))
        hits += np.isin(ids, np.argsort(distances, kind="stable")[:10]).tolist()
    assert np.mean(hits) >= 0.93

    probe_counts = [
        len(index.graph.within_ratio(vector, ratio, 1)) for vector in vectors[::20]
    ]
    assert np.mean(probe_counts) < most_lists_read * len(index.list_sizes)
    assert index.postings.count() == len(vectors) < index.list_sizes.sum()
    page_sizes = sorted_tuples(index._pages().groupBy("page").count())
    assert max(size for _, size in page_sizes) < 1.2 * SMALL_TASK_OPTIONS.page_size


def test_cells_are_balanced_under_skewed_density(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(4000, 8)) * rng.choice([0.01, 1], size=(4000, 1))
    df = embeddings(spark, enumerate(vectors.tolist()))
    index = PostingIndex.build(df, IndexOptions(replicas=1))
    assert index.list_sizes.max() < 2 * index.options.cell_size


def test_graph_finds_centroids_within_distance_ratio():
    rng = np.random.default_rng(8)
    graph = CentroidGraph.build(rng.normal(size=(2000, 12)))
    for query in rng.normal(size=(30, 12)):
        distances = np.linalg.norm(graph.centroids - query, axis=1)
        expected = np.argsort(distances)[
            : np.count_nonzero(distances <= 1.4 * distances.min())
        ]
        assert graph.within_ratio(query, 1.4, 1).tolist() == expected.tolist()


def test_handles_invalid_and_duplicate_embeddings(spark, as_if_huge):
    invalid_vectors = [
        None,
        [],
        [0, 0],
        [1, None],
        [1, math.nan],
        [math.inf, 1],
        [1, 1, 1],
    ]
    rows = [
        (1, [1, 0]),
        (2, [1, 3]),
        (2, [1, 3]),
        (3, [1, -3]),
        (4, [9, 9]),
        (4, [5, 0]),
    ]
    df = embeddings(spark, [*rows, (None, [1, 0]), *enumerate(invalid_vectors, 10)])
    neighbours = sorted_tuples(PostingIndex.build(df).search(df))
    assert neighbours[:3] == [(1, 1, 2, 3.0), (1, 2, 3, 3.0), (1, 3, 4, 4.0)]
    assert [query_id for query_id, *_ in neighbours] == sorted([1, 2, 3, 4] * 3)
