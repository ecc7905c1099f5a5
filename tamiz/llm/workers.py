"""Helpers for code that runs in Python workers."""

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import SparkSession


def cache_per_worker(spark: SparkSession, factory: Callable, *args) -> Callable:
    """Return a getter that lazily calls ``factory(*args)`` and caches the result per Python worker.

    The arguments are broadcast, so they must be plain values of bounded size.
    """
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create():
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Split rows into slices by size. A slice may exceed ``limit`` by less than its last row."""
    starts = np.cumsum(sizes, dtype=np.int64) - sizes
    boundaries = [
        *np.flatnonzero(np.diff(starts // limit, prepend=-1)).tolist(),
        len(sizes),
    ]
    return map(slice, boundaries, boundaries[1:])
