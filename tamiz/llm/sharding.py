"""Partition documents by metadata into shards of nearly equal byte size using a k-d tree.

Each shard covers one bounding box of the metadata space. The tree is built from one narrow row per
distinct text. Documents are then assigned to shards by comparison with the tree's pivots, so
assignment does not shuffle the text. Only DataFrame functions are used.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tamiz.llm.documents import MAX_LONG, sortable_id, unwrap_rows
from tamiz.operators.joins import lookup_join, estimate_memory_bytes
from tamiz.operators.ordered import running_totals
from tamiz.scratch import materialize

# Duplicate texts stay in one shard unless their total size exceeds this fraction of a shard.
WHOLE_GROUP_SHARE = 0.1

_GROUP_KEY = ["point", "content"]
_SPLIT_COLUMNS = ("axis", "pivot")


def stored_bytes(text: Column) -> Column:
    """Return the text's UTF-8 byte length (0 if null) plus one byte for the trailing separator."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint") + 1


@dataclass(frozen=True)
class ShardTree:
    """A k-d tree stored as one materialized table of splits per level, with its size in bytes.

    A node is identified by its first ``shard`` and its number of ``leaves``.
    """

    dimensions: Sequence[str]
    shards: int
    levels: Sequence[tuple[DataFrame, int]]

    @classmethod
    def grow(
        cls,
        docs: DataFrame,
        dimensions: Sequence[str],
        target_bytes: int = 1 << 30,
        shards: int | None = None,
    ) -> "ShardTree":
        """Build a tree with leaves of about ``target_bytes``, or with ``shards`` leaves if given.

        Each node is split along its widest dimension at the byte-weighted median, or at the
        corresponding quantile if its leaf count is odd. Width is the range of a numeric column or
        the distinct count of any other column, relative to the whole corpus; ties go to the
        dimension listed first. Equal values are ordered by text hash and then by id, so even
        heavily skewed columns split evenly. Null, NaN and infinite values sort first.
        """
        sized_df = _assign_coordinates(docs, dimensions).withColumn(
            "bytes", stored_bytes(F.col("row.text"))
        )
        metadata_df = materialize(sized_df.drop("row"))
        total_bytes, *corpus_extents = metadata_df.agg(
            F.sum("bytes"), *_extents(len(dimensions))
        ).first()
        shards = shards or max(1, -(-(total_bytes or 0) // target_bytes))

        points_df = _assign_root_node(
            _build_weighted_points(
                metadata_df, WHOLE_GROUP_SHARE * (total_bytes or 0) / shards
            ),
            shards,
        )
        levels = []
        for _ in range((shards - 1).bit_length()):
            points_df = materialize(points_df.filter(F.col("leaves") > 1))
            splits_df = materialize(_compute_splits(points_df, corpus_extents))
            levels.append((splits_df, estimate_memory_bytes(splits_df)))
            points_df = _assign_child_nodes(_join_splits(points_df, *levels[-1]))
        return cls(dimensions, shards, levels)

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add a zero-based ``shard`` column, replacing any existing column of that name.

        Rows with identical text and metadata share a shard unless the group is too large. Rows that
        also have the same id always do. Texts are never split, so one larger than the target
        produces an oversized shard, and some shards may be empty. A null text counts as one byte.
        Empty input returns an empty DataFrame.
        """
        df = _assign_root_node(_assign_coordinates(docs, self.dimensions), self.shards)
        for root_split_df, _ in self.levels[:1]:
            df = _assign_child_nodes(
                df.withColumns(
                    {
                        name: root_split_df.select(name).scalar()
                        for name in _SPLIT_COLUMNS
                    }
                )
            )
        for level in self.levels[1:]:
            df = _assign_child_nodes(_join_splits(df, *level))
        return unwrap_rows(df, {"shard": F.col("shard")})

    def write(self, docs: DataFrame, output_dir: str) -> None:
        """Write one Parquet file per shard, sorted by id. ``output_dir`` must not already exist."""
        # Hash partitioning would give some tasks several shards and leave a third of them empty.
        sharded_df = self.assign(docs).repartitionById(self.shards, "shard")
        sharded_df = sharded_df.sortWithinPartitions(
            "shard", F.asc_nulls_last("doc_id")
        )
        sharded_df.write.partitionBy("shard").parquet(output_dir)


def with_slots(sharded_df: DataFrame) -> DataFrame:
    """Add ``slot``, a consecutive zero-based row number within each shard.

    Rows are ordered by id (nulls last), then by row hash. Each shard is numbered in ranges across
    multiple tasks. Select the columns you need first, since every column goes through the sort.
    """
    keyed_df = sharded_df.select(
        "shard", sortable_id(F.col("doc_id")).alias("id"), F.struct("*").alias("row")
    ).withColumn("tie", F.xxhash64(F.col("row").cast("string")))
    numbered_df = running_totals(
        keyed_df, ["shard"], ["id", "tie"], {"count": F.lit(1)}
    )
    return unwrap_rows(numbered_df, {"slot": F.col("count") - 1})


def _assign_coordinates(docs: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Pair each ``row`` with a ``point`` holding one finite number or label per dimension."""

    def build_coordinate(dimension: str) -> Column:
        number = F.lit(None).cast("double")
        label = F.lit(None).cast("string")
        if isinstance(docs.schema[dimension].dataType, NumericType):
            value = F.col(dimension).cast("double")
            number = F.when(F.abs(value) < float("inf"), value)
        else:
            label = F.col(dimension).cast("string")
        return F.struct(number.alias("number"), label.alias("label"))

    return docs.select(
        F.array(*map(build_coordinate, dimensions)).alias("point"),
        F.xxhash64("text").alias("content"),
        sortable_id(F.col("doc_id")).alias("id"),
        F.struct("*").alias("row"),
    )


def _build_weighted_points(metadata_df: DataFrame, max_group_bytes: float) -> DataFrame:
    """Aggregate each duplicate group into one byte-weighted point that sorts before all its ids.

    Groups larger than ``max_group_bytes`` get one point per id instead.
    """
    groups_df = metadata_df.groupBy(*_GROUP_KEY).agg(
        (F.sum("bytes") > max_group_bytes).alias("heavy")
    )
    return (
        lookup_join(metadata_df, groups_df.filter("heavy"), _GROUP_KEY, "left")
        .withColumn("id", F.when(F.col("heavy"), F.col("id")).otherwise(-MAX_LONG - 1))
        .groupBy(*_GROUP_KEY, "id")
        .agg(F.sum("bytes").alias("bytes"))
    )


def _assign_root_node(df: DataFrame, shards: int) -> DataFrame:
    return df.withColumns({"shard": F.lit(0), "leaves": F.lit(shards)})


def _extents(num_dimensions: int) -> list[Column]:
    def compute_extent(coordinate: Column) -> Column:
        label_extent = F.greatest(
            F.approx_count_distinct(coordinate["label"]) - 1, F.lit(0)
        )
        return F.coalesce(
            F.max(coordinate["number"]) - F.min(coordinate["number"]), label_extent
        )

    return [compute_extent(F.col("point")[axis]) for axis in range(num_dimensions)]


def _axis_sort_key() -> Column:
    return F.struct(F.get("point", "axis").alias("value"), "content", "id")


def _left_leaf_count() -> Column:
    return F.shiftright(F.col("leaves") + 1, 1)


def _compute_splits(points_df: DataFrame, corpus_extents: Sequence[float]) -> DataFrame:
    """Compute the split ``axis`` and ``pivot`` for all nodes in a level at once.

    The pivot is the smallest sort key in the right child.
    """
    extents = _extents(len(corpus_extents))
    widths = F.array(
        *(
            extent / (corpus_extent or 1)
            for extent, corpus_extent in zip(extents, corpus_extents)
        )
    )
    widest_axis = (F.array_position("widths", F.array_max("widths")) - 1).cast("int")
    nodes_df = (
        points_df.groupBy("shard")
        .agg(F.sum("bytes").alias("node_bytes"), widths.alias("widths"))
        .select("shard", "node_bytes", widest_axis.alias("axis"))
    )
    keyed_df = lookup_join(points_df, nodes_df, ["shard"]).select(
        "shard",
        "leaves",
        "axis",
        "bytes",
        "node_bytes",
        _axis_sort_key().alias("position"),
    )
    midpoint_bytes = F.col("through") - F.col("bytes") / 2
    return (
        running_totals(keyed_df, ["shard"], ["position"], {"through": F.col("bytes")})
        .filter(
            midpoint_bytes / F.col("node_bytes") > _left_leaf_count() / F.col("leaves")
        )
        .groupBy("shard", "axis")
        .agg(F.min("position").alias("pivot"))
    )


def _join_splits(df: DataFrame, splits_df: DataFrame, splits_bytes: int) -> DataFrame:
    return lookup_join(df, splits_df, ["shard"], "left", splits_bytes)


def _assign_child_nodes(df: DataFrame) -> DataFrame:
    in_right_child = _axis_sort_key() >= F.col("pivot")
    left_leaves = _left_leaf_count()
    child_columns = {
        "shard": F.when(in_right_child, F.col("shard") + left_leaves).otherwise(
            F.col("shard")
        ),
        "leaves": F.when(in_right_child, F.col("leaves") - left_leaves).otherwise(
            left_leaves
        ),
    }
    return df.withColumns(child_columns).drop(*_SPLIT_COLUMNS)
