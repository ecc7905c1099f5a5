"""Bitmap-encoded integer sets that can be broadcast even when a list of values is too large.

A block stores the ``bits`` for 64 consecutive values. A page covers 64 consecutive blocks and
stores only the non-empty ones. Joining to pages filters or numbers wide rows without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.operators.joins import broadcast_if_small
from tamiz.scratch import materialize

# Hashes are truncated to this many bits, capping the bitmap at about 16 MB. A denser bitmap yields
# more false positives, which the subsequent exact comparison resolves.
HASH_BITS = 27


def block_index(value: Column | str) -> Column:
    """Return the index of the ``block`` that contains ``value``."""
    return F.shiftright(value, 6).alias("block")


def bit_mask(value: Column) -> Column:
    """Return the bit mask for ``value`` within its block."""
    return _shift_left(1, value)


def build_bitmap_blocks(rows: DataFrame, column: str) -> DataFrame:
    """Group an integer column by ``block``, returning each block's row ``count`` and ``bits``."""
    return rows.groupBy(block_index(column)).agg(
        F.count("*").alias("count"), F.bit_or(bit_mask(F.col(column))).alias("bits")
    )


def build_bitmap_pages(blocks: DataFrame) -> DataFrame:
    """Group blocks by ``_page``, with a ``_used`` occupancy mask and ``_bits`` in block order."""
    return blocks.groupBy(F.shiftright("block", 6).alias("_page")).agg(
        F.bit_or(bit_mask(F.col("block"))).alias("_used"),
        F.sort_array(F.collect_list(F.struct("block", "bits")))["bits"].alias("_bits"),
    )


def page_join_condition(value: Column) -> Column:
    """Return the join condition that matches ``value`` to its bitmap page."""
    return F.shiftright(value, 12) == F.col("_page")


def block_position(value: Column) -> Column:
    """Return the index of the block containing ``value`` in its page's ``_bits`` array."""
    return count_bits_below(F.col("_used"), F.shiftright(value, 6))


def count_bits_below(bits: Column, value: Column) -> Column:
    """Count the set ``bits`` in a block that represent integers less than ``value``."""
    return F.bit_count(bits.bitwiseAND(F.bitwise_not(_shift_left(-1, value))))


def bitmap_anti_join(rows: DataFrame, exclusions: DataFrame, column: str) -> DataFrame:
    """Anti join on an integer column, shuffling ``rows`` only if the bitmap can't be broadcast."""
    pages = broadcast_if_small(
        materialize(build_bitmap_pages(build_bitmap_blocks(exclusions, column)))
    )
    return _split_by_bitmap(rows, F.col(column), pages)[1]


def split_duplicate_candidates(
    rows: DataFrame, keys: Sequence[str], *other_dfs: DataFrame
) -> tuple[DataFrame, ...]:
    """Split materialized rows into possible duplicates on ``keys`` and rows known to be unique.

    Keys in ``other_dfs`` also count toward duplicates and must have the same types. The possible
    duplicates from each of those DataFrames are returned after the first two results.
    """
    key_hash = F.xxhash64(*keys)
    hashes = rows.select(key_hash.alias("_hash"))
    for other_df in other_dfs:
        hashes = hashes.union(other_df.select(key_hash))
    counts = hashes.groupBy("_hash").count()
    pages = _build_hash_bitmap(counts.filter(F.col("count") > 1))
    truncated_hash = _truncate_hash(key_hash)
    return *_split_by_bitmap(rows, truncated_hash, pages), *(
        _split_by_bitmap(other_df, truncated_hash, pages)[0] for other_df in other_dfs
    )


def filter_join_candidates(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Prefilter two materialized tables to rows that may match in a null-safe join on ``keys``."""
    key_hash = F.xxhash64(*(F.col(key).cast(left.schema[key].dataType) for key in keys))
    tagged_hashes = left.select(key_hash.alias("_hash"), F.lit(1).alias("_side")).union(
        right.select(key_hash, F.lit(2))
    )
    sides_by_hash = tagged_hashes.groupBy("_hash").agg(
        F.bit_or("_side").alias("_sides")
    )
    pages = _build_hash_bitmap(sides_by_hash.filter(F.col("_sides") == 3))
    truncated_hash = _truncate_hash(key_hash)
    return (
        _split_by_bitmap(left, truncated_hash, pages)[0],
        _split_by_bitmap(right, truncated_hash, pages)[0],
    )


def _build_hash_bitmap(hashes: DataFrame) -> DataFrame:
    truncated_hashes = hashes.select(_truncate_hash(F.col("_hash")).alias("_hash"))
    return F.broadcast(
        materialize(build_bitmap_pages(build_bitmap_blocks(truncated_hashes, "_hash")))
    )


def _truncate_hash(key_hash: Column) -> Column:
    return F.shiftrightunsigned(key_hash, 64 - HASH_BITS)


def _split_by_bitmap(
    rows: DataFrame, value: Column, pages: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``value`` is in the bitmap and all others."""
    value_col = F.col("_value")
    has_block = F.col("_used").bitwiseAND(bit_mask(F.shiftright(value_col, 6))) != 0
    has_bit = (
        F.get("_bits", block_position(value_col)).bitwiseAND(bit_mask(value_col)) != 0
    )
    in_bitmap = F.coalesce(has_block & has_bit, F.lit(False))
    joined = rows.withColumn("_value", value).join(
        pages, page_join_condition(value_col), "left"
    )
    temp_columns = ("_value", *pages.columns)
    return joined.filter(in_bitmap).drop(*temp_columns), joined.filter(~in_bitmap).drop(
        *temp_columns
    )


def _shift_left(bits: int, value: Column) -> Column:
    bit_offset = value.bitwiseAND(63).cast("int")
    return F.call_function("shiftleft", F.lit(bits).cast("bigint"), bit_offset)
