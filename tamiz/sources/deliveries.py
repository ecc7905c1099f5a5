"""Read, profile and validate delivered sales files."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.errors import FeedError
from tamiz.functions.numbers import sum_counts
from tamiz.functions.text import null_if_marker
from tamiz.operators.joins import lookup_join, estimate_memory_bytes
from tamiz.operators.ordered import running_count
from tamiz.schema import EXTRAS, FEED_FIELDS, ROW_ORDER, SALE_FIELDS
from tamiz.scratch import materialize
from tamiz.sources.csv_records import (
    MAX_RECORD_LINES,
    ends_in_quotes,
    field_count,
    merge_multiline_records,
    parse_fields,
)
from tamiz.sources.text_lines import FileNumbering, TextLines, scan_lines

logger = logging.getLogger(__name__)

OK = "ok"
EMPTY = "empty"
MALFORMED = "malformed"
MISSING_COLUMNS = "missing_columns"
HIDDEN = "hidden"


class Deliveries:
    """A set of UTF-8 CSV files of any size, each with its own header.

    ``files`` has one row per file, with its header, ``status``, record count and any rejection
    ``cause``. A zero-byte file counts as missing all columns. A file that Spark skips because of
    its name is rejected as ``hidden``; only ``_SUCCESS`` and checksum files are ignored.
    """

    def __init__(self, tagged_lines: DataFrame, numbering: FileNumbering | None = None):
        text = F.col("text")
        derived_cols = {"unclosed": ends_in_quotes(text), "width": field_count(text)}
        self.lines = TextLines(
            tagged_lines, numbering, derived_cols, _record_stats(), F.col("unclosed")
        )

        # Most files have one record per line, so their per-split statistics need no recomputation.
        records = self.lines.rows.drop("line_no")
        stats = self.lines.splits.withColumn(
            "first_position", F.expr("first_position + shift")
        )
        if not stats.filter("irregular").isEmpty():
            records = merge_multiline_records(records)
            recomputed = (
                records.filter("irregular").groupBy("file_id").agg(*_record_stats())
            )
            stats = recomputed.union(
                stats.filter("NOT irregular").select(recomputed.columns)
            )
        self._records = records.filter(F.isnotnull("width"))
        self.files = materialize(_classify_files(self.lines.files(), stats))

    @classmethod
    def read(
        cls, spark: SparkSession, path: str, numbering: FileNumbering | None = None
    ) -> "Deliveries":
        """Read the file or directory tree at ``path``. Raise ``FeedError`` if it is missing."""
        return cls(scan_lines(spark, path), numbering)

    def profile(self) -> DataFrame:
        """Return each file's size, columns, schema drift and status."""
        return self.files.select(
            "file_id",
            "size_bytes",
            F.size("header").alias("column_count"),
            F.array_join("header", ",").alias("column_names"),
            "missing_columns",
            F.array_join(F.filter("header", _is_extra_column), ",").alias(
                "extra_columns"
            ),
            "status",
            "record_count",
        )

    def require_records(
        self, skip_rejected: bool = False, allow_empty: bool = False
    ) -> int:
        """Count records in valid files. Raise ``FeedError`` on a rejected file or an empty feed."""
        rejection_message = F.concat("path", F.lit(": "), "cause")
        record_count, rejected_count, example = self.files.agg(
            sum_counts("record_count"), F.count("cause"), F.min(rejection_message)
        ).first()
        if rejected_count and not skip_rejected:
            raise FeedError(f"{rejected_count} unusable file(s), such as {example}")
        if not record_count and not allow_empty:
            raise FeedError("the feed has no records")
        return record_count

    def report_refusals(self, output_dir: str) -> None:
        """Write a report of rejected files and their causes to a new directory; log the count."""
        rejected_files = self.files.filter(F.isnotnull("cause")).select(
            "file_id", "path", "cause"
        )
        if count := rejected_files.count():
            rejected_files.write.parquet(output_dir)
            logger.warning(
                "refused %d file(s); their causes are in %s", count, output_dir
            )

    def feed(self) -> DataFrame:
        """Combine valid files into a raw feed with ``row_order``; other columns go in ``extras``."""
        extra_values = F.transform_values("extra_slots", lambda _, index: _value(index))
        return self._bind(
            self._records,
            F.col("position").alias(ROW_ORDER),
            "file_id",
            extra_values.alias(EXTRAS),
        )

    def numbered_records(self) -> DataFrame:
        """Return the records of valid files, with ``record_no`` starting at 1 in each file."""
        numbered = running_count(
            self._records, ["file_id"], F.col("position"), F.lit(1)
        )
        return self._bind(
            numbered, "file_id", (F.col("through") - 1).alias("record_no")
        )

    def _bind(self, records: DataFrame, *other_cols: Column | str) -> DataFrame:
        """Extract the nine sale fields from each data record by their index in the file header."""
        header = F.col("header")
        extra_names = F.array_distinct(F.filter(header, _is_extra_column))
        extra_indices = F.transform(
            extra_names, lambda name: _header_index(header, name)
        )
        layouts = self.files.filter(F.col("status") == OK).select(
            "file_id",
            "header_position",
            F.map_from_arrays(extra_names, extra_indices).alias("extra_slots"),
            *(_header_index(header, name).alias(name) for name in SALE_FIELDS),
        )
        return (
            lookup_join(
                records, layouts, ["file_id"], size=estimate_memory_bytes(layouts)
            )
            .filter(F.col("position") > F.col("header_position"))
            .withColumn("fields", parse_fields(F.col("text")))
            .select(
                *other_cols, *(_value(F.col(name)).alias(name) for name in SALE_FIELDS)
            )
        )


def _record_stats() -> list[Column]:
    """Return the aggregates over a group of records that are needed to classify their file."""
    position = F.when(F.isnotnull("width"), F.col("position"))
    return [
        F.min(position).alias("first_position"),
        F.min_by("text", position).alias("first_text"),
        F.collect_set("width").alias("widths"),
        F.bool_or("unclosed").alias("unclosed"),
        F.bool_and(F.is_valid_utf8("text")).alias("is_utf8"),
        F.count("width").alias("records"),
    ]


def _classify_files(files: DataFrame, stats: DataFrame) -> DataFrame:
    header = F.coalesce(
        parse_fields(F.min_by("first_text", "first_position")), F.array()
    )
    file_stats = stats.groupBy("file_id").agg(
        header.alias("header"),
        F.min("first_position").alias("header_position"),
        F.max(F.array_max("widths")).alias("widest"),
        F.bool_or("unclosed").alias("unclosed"),
        F.bool_and("is_utf8").alias("is_utf8"),
        (F.sum("records") - 1).alias("record_count"),
    )
    missing_cols = F.array_except(F.lit(list(FEED_FIELDS)), "header")
    has_missing_cols = F.col("missing_columns") != ""
    is_hidden = F.col("is_hidden")
    cause = (
        F.when(
            is_hidden, "its name or folder marks it as hidden or unfinished; rename it"
        )
        .when(
            has_missing_cols,
            F.concat(F.lit("missing required columns: "), "missing_columns"),
        )
        .when(F.size("unread") > 0, "one of its parts is empty")
        .when(~F.col("is_utf8"), "the text is not UTF-8")
        .when(
            F.col("unclosed"),
            f"a quote is not closed within {MAX_RECORD_LINES:,} lines",
        )
        .when(
            F.col("widest") > F.size("header"),
            "a record has more fields than the header",
        )
    )
    status = (
        F.when(is_hidden, HIDDEN)
        .when(has_missing_cols, MISSING_COLUMNS)
        .when(F.isnotnull("cause"), MALFORMED)
        .when(F.col("record_count") == 0, EMPTY)
        .otherwise(OK)
    )
    return (
        files.join(file_stats, "file_id")
        .withColumn("missing_columns", F.array_join(missing_cols, ","))
        .withColumn("cause", cause)
        .withColumn("status", status)
        .withColumn("record_count", F.when(F.isnull("cause"), F.col("record_count")))
        .drop("widest", "unclosed", "is_utf8", "is_hidden")
    )


def _is_extra_column(name: Column) -> Column:
    return ~name.isin(*SALE_FIELDS)


def _header_index(header: Column, name: Column | str) -> Column:
    return (F.array_position(header, name) - 1).cast("int")


def _value(index: Column) -> Column:
    return null_if_marker(F.get("fields", index))
