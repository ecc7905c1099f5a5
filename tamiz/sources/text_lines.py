"""Read text files in parallel splits and reconstruct their line order."""

import re
from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tamiz.errors import FeedError
from tamiz.functions.text import natural_sort_key
from tamiz.operators.joins import lookup_join, estimate_memory_bytes
from tamiz.scratch import materialize
from tamiz.storage import Folder

# Derives a file id from a path. Paths with the same id are consecutive parts of one file, as
# produced by a chunked upload.
FileNumbering = Callable[[Column], Column]

TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}

# File names that Spark's readers skip, and the subset that are success markers or checksums.
_HIDDEN_NAME = re.compile(r"_[^=]*|\..*|.*\._COPYING_", re.DOTALL)
_MARKER_NAME = re.compile(r"_SUCCESS|\..*\.crc", re.DOTALL)

_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"


def numbered_by(pattern: str) -> FileNumbering:
    """Number files by the first capture group of ``pattern``, which must match every path."""

    def extract_file_id(path: Column) -> Column:
        file_id = F.regexp_extract(path, pattern, 1).try_cast("bigint")
        return F.coalesce(
            file_id, F.raise_error(F.concat(F.lit("no file number in "), path))
        )

    return extract_file_id


def scan_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read tagged lines from a file or directory tree, plus ``skipped_file_placeholders``."""
    try:
        lines = tag_lines(spark.read.options(**TEXT_OPTIONS).text(path))
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        raise FeedError(f"input not found: {path}") from None
    return lines.union(skipped_file_placeholders(spark, path))


def tag_lines(scan: DataFrame) -> DataFrame:
    """Tag each line of a batch or streaming text scan with its input split."""
    return scan.select(
        F.col("_metadata.file_path").alias("path"),
        F.col("_metadata.file_block_start").alias("offset"),
        F.col("_metadata.file_size").alias("part_bytes"),
        F.col("value").alias("text"),
    )


def skipped_file_placeholders(spark: SparkSession, path: str) -> DataFrame:
    """Return one tagged line with null text for each empty or hidden file that Spark skips."""
    rows = [
        {"path": uri, "offset": 0, "part_bytes": size}
        for uri, path_parts, size in Folder(spark, path).walk()
        if (size == 0 or any(map(_HIDDEN_NAME.fullmatch, path_parts)))
        and not _MARKER_NAME.fullmatch(path_parts[-1])
    ]
    columns = {
        "path": "string",
        "offset": "int64",
        "part_bytes": "int64",
        "text": "string",
    }
    return spark.createDataFrame(pa.Table.from_pylist(rows, pa.schema(columns)))


class TextLines:
    """Tagged lines, materialized once and numbered in order without shuffling them.

    Spark preserves line order only within a split, and split boundaries can change between scans.
    The files are therefore read once, and line positions are derived from per-split line counts.

    ``rows`` has each line's ``text`` and ``derived_cols``, with its ``file_id``, its ``line_no``
    in that file and its global ``position``. Without a ``numbering``, files are numbered from 1
    in the natural sort order of their paths.

    ``splits`` has one row per split with the given ``aggregates`` of its lines. The aggregates use
    split-local positions; add the split's ``shift`` to make them global. They are also computed
    before restoring any byte order mark (BOM) that starts a later part of a file. A file's lines
    and splits are ``irregular`` if it has a restored BOM or any split matching ``is_irregular``.
    """

    def __init__(
        self,
        tagged_lines: DataFrame,
        numbering: FileNumbering | None,
        derived_cols: Mapping[str, Column],
        aggregates: Sequence[Column],
        is_irregular: Column,
    ):
        position = F.col("position")
        text = F.col("text")
        has_bom = F.col("restored")
        indexed = tagged_lines.withColumns(
            {**derived_cols, "position": F.monotonically_increasing_id()}
        )
        lines = materialize(indexed, compact=True)
        irregular_count = F.count_if(is_irregular | has_bom).over(
            Window.partitionBy("file_id")
        )
        splits = _summarize_splits(lines, numbering, aggregates)
        self.splits = materialize(splits.withColumn("irregular", irregular_count > 0))
        offsets = self.splits.select(
            "path",
            "offset",
            "file_id",
            "shift",
            "line_shift",
            "first",
            "restored",
            "irregular",
        )
        self.rows = (
            lookup_join(
                lines, offsets, ["path", "offset"], size=estimate_memory_bytes(offsets)
            )
            .withColumn("restored", has_bom & (position == F.col("first")))
            .withColumn(
                "text", F.concat(F.when(has_bom, _BYTE_ORDER_MARK).otherwise(""), text)
            )
            .select(
                "file_id",
                "irregular",
                (position + F.col("line_shift")).alias("line_no"),
                (position + F.col("shift")).alias("position"),
                text,
                *(
                    F.when(has_bom, expr).otherwise(F.col(c)).alias(c)
                    for c, expr in derived_cols.items()
                ),
            )
        )

    def files(self) -> DataFrame:
        """Return each file's ``path`` (of its first part), ``size_bytes`` and ``unread`` parts."""
        parts = self.splits.filter(F.col("offset") == 0).groupBy("file_id")
        return parts.agg(
            F.min("path").alias("path"),
            F.sum("part_bytes").alias("size_bytes"),
            F.sort_array(
                F.collect_list(F.when(F.isnull("bytes"), F.col("path")))
            ).alias("unread"),
            F.bool_or(F.isnull("bytes") & (F.col("part_bytes") > 0)).alias("is_hidden"),
        )

    def digests(self) -> DataFrame:
        """Compute a content ``digest`` for each file that is independent of split boundaries.

        It combines the file size with the XOR of 120 bits of each numbered line's SHA-256 hash.
        """
        numbered_line = F.concat(F.col("line_no").cast("string"), F.lit(":"), "text")
        hash_parts = [
            F.conv(F.substring("sha", pos, 15), 16, 10).cast("bigint")
            for pos in (1, 16)
        ]
        return (
            self.rows.withColumn("sha", F.sha2(numbered_line, 256))
            .groupBy("file_id")
            .agg(
                F.array(*(F.hex(F.bit_xor(part)) for part in hash_parts)).alias("bits")
            )
            .join(self.files(), "file_id")
            .select(
                "file_id", F.concat_ws("-", F.hex("size_bytes"), "bits").alias("digest")
            )
        )


def _summarize_splits(
    lines: DataFrame, numbering: FileNumbering | None, aggregates: Sequence[Column]
) -> DataFrame:
    """Aggregate lines by split and compute each split's file id and line offsets.

    The windows process only one row per split, comparable in size to Spark's own task list.
    """
    path_order = [natural_sort_key(F.col("path")), "path"]
    path_rank = F.dense_rank().over(Window.orderBy(*path_order)).cast("bigint")
    file_window = Window.partitionBy("file_id").orderBy(*path_order, "offset")
    global_window = Window.orderBy("file_id", *path_order, "offset")

    # Spark strips a leading BOM from every part. The lines then total three bytes less than the
    # part size, or two if the last line has no trailing newline.
    byte_diff = F.col("part_bytes") - F.sum("bytes").over(
        Window.partitionBy("file_id", "path")
    )
    starts_later_part = (F.col("offset") == 0) & (F.row_number().over(file_window) > 1)
    return (
        lines.groupBy("path", "offset", "part_bytes")
        .agg(
            F.min("position").alias("first"),
            F.max("position").alias("last"),
            F.count("*").alias("lines"),
            F.sum(F.octet_length("text") + 1).alias("bytes"),
            *aggregates,
        )
        .withColumn("file_id", numbering(F.col("path")) if numbering else path_rank)
        .withColumn("shift", F.sum("lines").over(global_window) - F.col("last"))
        .withColumn("line_shift", F.sum("lines").over(file_window) - F.col("last"))
        .withColumn("restored", starts_later_part & byte_diff.isin(2, 3))
    )
