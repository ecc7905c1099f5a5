"""Intermediate results, persisted to shared storage so that they survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tamiz.errors import TamizError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Cap the row group size: each is read by a single task and by default holds millions of sales.
SPLITTABLE_PARQUET = {"parquet.block.row.count.limit": str(1 << 17)}
_COMPACT_PARQUET = {
    **SPLITTABLE_PARQUET,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
}


class _Scope(NamedTuple):
    folder: str
    cleanup: ExitStack


_active_scope: ContextVar[_Scope | None] = ContextVar("open_scope", default=None)


def shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` directory, which may be unset only in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise TamizError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tamiz-"))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the active ``scratch_scope``, or else the shared directory."""
    scope = _active_scope.get()
    return f"{scope.folder if scope else shared_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(
    rows: DataFrame, reader: SparkSession | None = None, compact: bool = False
) -> DataFrame:
    """Write ``rows`` to Parquet and read them back, using the ``reader`` session if given.

    Unlike a cache, the copy survives executor loss, allows downstream column pruning and gives
    the optimizer accurate size statistics. ``compact`` uses stronger compression, which is worth
    it for a feed, and smaller row groups, so reads parallelize regardless of the writer count.
    """
    spark = reader or rows.sparkSession
    path = new_scratch_path(spark, "stage")
    rows.write.options(**(_COMPACT_PARQUET if compact else {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's materialized data to a dedicated directory, and delete it on exit."""
    scope_dir = new_scratch_path(spark, "job")
    path = spark._jvm.org.apache.hadoop.fs.Path(scope_dir)
    with ExitStack() as cleanup:
        cleanup.callback(
            path.getFileSystem(spark._jsc.hadoopConfiguration()).delete, path, True
        )
        cleanup.callback(
            _active_scope.reset, _active_scope.set(_Scope(scope_dir, cleanup))
        )
        yield


def on_scope_exit(callback: Callable[[], object]) -> None:
    """Register ``callback`` to run before the active ``scratch_scope``, if any, cleans up."""
    if scope := _active_scope.get():
        scope.cleanup.callback(callback)
