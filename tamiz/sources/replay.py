"""Replay a snapshot's tables as the files and batches they originally arrived in."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.operators.packing import shuffle_packed
from tamiz.schema import ROW_ORDER, SALE_FIELDS
from tamiz.sources.text_lines import numbered_by

# CSV options that preserve every character of a value.
LOSSLESS_CSV = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

REPLAY_FILE_NUMBERING = numbered_by(r"/file_id=(-?\d+)/[^/]+\z")


def write_feed_csv(raw_df: DataFrame, folder: str) -> str:
    """Write a raw feed to a new directory as CSV, preserving row order within and across files."""
    records = raw_df.select(ROW_ORDER, *SALE_FIELDS)
    sorted_df = shuffle_packed(records, [ROW_ORDER], lambda df: df.orderBy(ROW_ORDER))
    sorted_df.drop(ROW_ORDER).write.options(**LOSSLESS_CSV).csv(folder)
    return folder


def write_delivered_files(lines: DataFrame, folder: str) -> str:
    """Rebuild files from their recorded lines and append them to ``folder``.

    Read them back with ``REPLAY_FILE_NUMBERING``. A large file is written in consecutive parts by
    several tasks.
    """
    sorted_df = lines.orderBy("file_id", "line_id").select("file_id", "line_text")
    sorted_df.write.mode("append").partitionBy("file_id").text(folder, lineSep="\n")
    return folder


def split_into_batches(
    df: DataFrame, order_col: str, num_batches: int
) -> list[DataFrame]:
    """Split rows into roughly equal batches by ascending ``order_col``, which must be non-null.

    Each batch is a range filter on ``order_col``, so a scan can skip other batches' row groups.
    """
    quantiles = [index / num_batches for index in range(1, num_batches)]
    bounds = (
        df.agg(F.percentile_approx(order_col, quantiles)).first()[0]
        if quantiles
        else None
    )
    bounds = sorted(set(bounds or []))
    lower_filters = [F.lit(True), *(F.col(order_col) > bound for bound in bounds)]
    upper_filters = [*(F.col(order_col) <= bound for bound in bounds), F.lit(True)]
    return [
        df.filter(lo & hi) for lo, hi in zip(lower_filters, upper_filters, strict=True)
    ]
