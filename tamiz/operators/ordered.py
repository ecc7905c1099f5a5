"""Skew-resistant running totals, row numbers and exact quantiles.

A window function sends each group to a single task. These operators instead split the ordered rows
into ranges, apply the window within each range, and add the offset from the preceding ranges.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tamiz.operators.bitmaps import (
    count_bits_below,
    page_join_condition,
    build_bitmap_pages,
    block_position,
)
from tamiz.operators.joins import fits_broadcast
from tamiz.scratch import materialize

# Blocks of 2^14 positions, in groups of 2^25, give at most 2^25 groups for a 64-bit position.
_BIGINT_LEVELS = (14, 25)
# A decimal of up to twelve digits has at most 2^41 values, so one level of blocks is enough.
_DECIMAL_LEVELS = (20,)


def running_count(
    df: DataFrame,
    keys: Sequence[str],
    position: Column,
    weight: Column,
    levels: Sequence[int] = _BIGINT_LEVELS,
    sizes: DataFrame | None = None,
) -> DataFrame:
    """Add each group's inclusive cumulative weight (``through``) and total weight (``overall``).

    ``position`` must be an integer that is unique within a group, and keys must be non-null.
    Uniqueness bounds the number of rows that share the same high bits, so blocks can be assigned
    without sampling and the plan stays lazy. ``levels`` lists the number of low bits dropped at
    each block level. Pass the first-level ``sizes`` as (keys, block, weight) to scan ``df`` once.
    """
    if not levels:
        group_window = Window.partitionBy(*keys)
        return df.withColumns(
            {
                "through": F.sum(weight).over(_cumulative_window(keys, [position])),
                "overall": F.sum(weight).over(group_window),
            }
        )

    block_col = f"_block{len(levels)}"
    blocked_df = df.withColumn(block_col, F.shiftright(position, levels[0]))
    if sizes is None:
        sizes = blocked_df.groupBy(*keys, block_col).agg(F.sum(weight))
    sizes = sizes.toDF(*keys, block_col, "_size")
    offsets_df = running_count(
        sizes, keys, F.col(block_col), F.col("_size"), levels[1:]
    ).select(
        *keys,
        block_col,
        (F.col("through") - F.col("_size")).alias("_offset"),
        "overall",
    )
    block_cumsum = F.sum(weight).over(
        _cumulative_window([*keys, block_col], [position])
    )
    # The join and the window share a single shuffle of the input.
    return (
        blocked_df.join(offsets_df.hint("shuffle_hash"), [*keys, block_col])
        .withColumn("through", F.col("_offset") + block_cumsum)
        .select(*df.columns, "through", "overall")
    )


def add_row_numbers(
    df: DataFrame,
    order: str,
    output_col: str,
    after: int = 0,
    blocks_df: DataFrame | None = None,
) -> DataFrame:
    """Add consecutive row numbers from ``after`` + 1, by the unique integer column ``order``.

    If ``blocks_df`` holds the materialized ``build_bitmap_blocks`` output for that column, ``df``
    is scanned only once. If the blocks are small enough to broadcast, it is not shuffled either.
    """
    position = F.col(order)
    if blocks_df is None:
        counted_df = running_count(df, [], position, F.lit(1))
    elif _can_broadcast_bitmap(nonempty_df := blocks_df.filter(F.col("count") > 0)):
        counted_df = _running_count_by_bitmap(df, position, nonempty_df)
    else:
        sizes = nonempty_df.groupBy(F.shiftright("block", _BIGINT_LEVELS[0] - 6)).agg(
            F.sum("count")
        )
        counted_df = running_count(df, [], position, F.lit(1), sizes=sizes)
    return counted_df.select((F.col("through") + after).alias(output_col), *df.columns)


def rank_histogram(
    histogram_df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add cumulative (``through``) and total (``overall``) counts to a histogram.

    The input must have one ``count`` per group and integer or decimal ``value_col``.
    """
    scale = getattr(histogram_df.schema[value_col].dataType, "scale", 0)
    position = (F.col(value_col) * 10**scale).cast("bigint")
    return running_count(histogram_df, keys, position, F.col("count"), _DECIMAL_LEVELS)


def exact_percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the nearest-rank percentile of ``rank_histogram`` output."""
    return F.min(
        F.when(F.col("through") * 100 >= F.col("overall") * percent, F.col(value_col))
    )


def exact_median(value_col: str) -> Column:
    """Return an aggregate for the median of ``rank_histogram`` output.

    For an even row count, this is the mean of the two middle values.
    """
    upper_median = F.min(
        F.when(F.col("through") * 2 > F.col("overall"), F.col(value_col))
    )
    return (exact_percentile(value_col, 50) + upper_median) / 2


def running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    sums: Mapping[str, Column],
    previous: Mapping[str, str] | None = None,
) -> DataFrame:
    """Add cumulative ``sums`` and lagged ``previous`` values per group, in ascending ``order``.

    The ``order`` columns may be of any type and must together be unique within a group. Rows are
    range-partitioned on both keys and order, which spreads a skewed group over as many partitions
    as it needs. Only a partition's last group can continue into the next one, so the carry-over
    state has one row per partition.
    """
    previous = previous or {}
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    ).withColumn("_group", F.struct(F.lit(0).alias("_any"), *keys))

    window_keys = ["_slice", "_group"]
    window = Window.partitionBy(*window_keys).orderBy(*order)
    outputs = {}
    for name, value in sums.items():
        offset = F.coalesce(f"_carry.{name}", F.lit(0))
        outputs[name] = offset + F.sum(value).over(
            _cumulative_window(window_keys, order)
        )
    for name, column in previous.items():
        is_first_row = F.row_number().over(window) == 1
        lag_value = F.lag(column).over(window)
        outputs[name] = F.when(is_first_row, F.col(f"_carry.{name}")).otherwise(
            lag_value
        )

    carry_df = F.broadcast(_carry(partitioned_df, order, sums, previous))
    return (
        partitioned_df.join(carry_df, window_keys, "left")
        .withColumns(outputs)
        .select(*df.columns, *outputs)
    )


def _can_broadcast_bitmap(blocks_df: DataFrame) -> bool:
    """Check that each row maps to a distinct bit and the bitmap pages fit in a broadcast."""
    size_bytes, is_exact = blocks_df.agg(
        F.count("*") * 16 + F.count_distinct(F.shiftright("block", 6)) * 128,
        F.bool_and(F.equal_null("count", F.bit_count("bits"))),
    ).first()
    return bool(is_exact) and fits_broadcast(blocks_df, size_bytes)


def _running_count_by_bitmap(
    df: DataFrame, position: Column, blocks_df: DataFrame
) -> DataFrame:
    """Add ``through`` by counting set bits in earlier pages, earlier blocks and the row's block."""

    def count_set_bits(bits: Column) -> Column:
        return F.aggregate(bits, F.lit(0), lambda acc, block: acc + F.bit_count(block))

    row_count = count_set_bits(F.col("_bits"))
    pages_df = running_count(
        build_bitmap_pages(blocks_df), [], F.col("_page"), row_count, _BIGINT_LEVELS[1:]
    ).select(
        "_page",
        "_used",
        "_bits",
        (F.col("through") - row_count).alias("_offset"),
        F.transform("_bits", lambda _, i: count_set_bits(F.slice("_bits", 1, i))).alias(
            "_before"
        ),
    )
    index = block_position(position)
    rank_in_page = F.get("_before", index) + count_bits_below(
        F.get("_bits", index), position
    )
    joined_df = df.join(F.broadcast(pages_df), page_join_condition(position))
    return joined_df.withColumn("through", F.col("_offset") + rank_in_page + 1)


def _carry(
    partitioned_df: DataFrame,
    order: Sequence[str],
    sums: Mapping[str, Column],
    previous: Mapping[str, str],
) -> DataFrame:
    """Return each partition's carry-over state from the last group of the preceding partition."""
    last_groups_df = partitioned_df.groupBy("_slice").agg(
        F.max("_group").alias("_group")
    )
    boundary_df = (
        partitioned_df.join(F.broadcast(last_groups_df), ["_slice", "_group"])
        .groupBy("_slice", "_group")
        .agg(
            *(F.sum(value).alias(name) for name, value in sums.items()),
            *(
                F.max_by(column, F.struct(*order)).alias(name)
                for name, column in previous.items()
            ),
        )
    )
    totals = [
        F.sum(name).over(_cumulative_window(["_group"], ["_slice"])).alias(name)
        for name in sums
    ]
    return boundary_df.select(
        F.lead("_slice").over(Window.orderBy("_slice")).alias("_slice"),
        "_group",
        F.struct(*totals, *previous).alias("_carry"),
    )


def _cumulative_window(keys: Sequence[str], order: Sequence[Column | str]):
    window = Window.partitionBy(*keys).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
