"""Jobs avoid unnecessary shuffles and storage. All sales data in these tests is synthetic."""

from unittest.mock import Mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz import clean
from tamiz.jobs import incremental
from tamiz.models import anomalies
from tamiz.operators import bitmaps, dedup
from tamiz.operators.joins import BROADCAST_BYTES_SETTING
from tamiz.operators.ordered import add_row_numbers
from tamiz.schema import SALES
from tamiz.scratch import materialize
from tamiz.sources.deliveries import Deliveries
from tamiz.sources.replay import split_into_batches
from tamiz.streaming import feed as streamed
from tamiz.streaming import queries as rehearsals
from tamiz.streaming.inbox import Inbox
from tamiz.warehouse.sales import build_sales_rows
from tests.compare import sorted_tuples
from tests.plans import get_physical_plan
from tests.worked_example import RUN


def make_raw_sales(spark, start: int, end: int) -> DataFrame:
    """Build a single-day raw feed with a distinct customer for each sale."""
    return spark.range(start, end, numPartitions=2).selectExpr(
        "id AS row_order",
        "timestamp'2024-01-16' AS received_at",
        "'2024-01-15' AS fecha",
        "'Cable' AS producto",
        "'Redes' AS categoria",
        "'1' AS cantidad",
        "'2.50' AS precio_unitario",
        "'2.50' AS total",
        "concat('C', id) AS cliente_id",
        "'Sur' AS region",
        "'Ana' AS vendedor",
    )


def spy_on_row_counts(monkeypatch, module, func_name: str) -> list[int]:
    """Patch a module's function to record the row count of each positional DataFrame argument."""
    counts = []
    original_func = getattr(module, func_name)

    def spy(*args, **kwargs):
        counts.extend(arg.count() for arg in args if isinstance(arg, DataFrame))
        return original_func(*args, **kwargs)

    monkeypatch.setattr(module, func_name, spy)
    return counts


def find_row_order_windows(*plans: str) -> list[str]:
    lines = (line for plan in plans for line in plan.splitlines())
    return [line for line in lines if "Window" in line and "row_order" in line]


def test_deduplication_shuffles_only_duplicate_records(spark, monkeypatch):
    duplicates_df = make_raw_sales(spark, 0, 3).withColumn(
        "row_order", F.col("row_order") + 500
    )
    feed = clean(make_raw_sales(spark, 0, 500).union(duplicates_df))
    shuffled_counts = spy_on_row_counts(monkeypatch, dedup, "keep_first")
    assert feed.materialized().totals["duplicates_removed"] == 3
    assert shuffled_counts == [6]


@pytest.mark.parametrize("hash_bits", [3, bitmaps.HASH_BITS])
def test_materialized_feed_matches_lazy_feed_despite_hash_collisions(
    spark, monkeypatch, hash_bits
):
    monkeypatch.setattr(bitmaps, "HASH_BITS", hash_bits)
    prices = F.lit(["-0", "0", "x", "inf", "1", "99999999.995", "99999999.99"])
    edge_case_columns = {
        "precio_unitario": F.get(prices, F.expr("int(row_order % 7)")),
        "cliente_id": F.when(F.col("row_order") > 20, F.col("cliente_id")),
        "cantidad": F.expr("if(row_order % 2 = 0, '-1', '1')"),
    }
    feed = clean(make_raw_sales(spark, 0, 80).withColumns(edge_case_columns))
    materialized_df = feed.materialized().rows
    assert materialized_df.dtypes == feed.rows.dtypes
    assert repr(sorted_tuples(materialized_df)) == repr(sorted_tuples(feed.rows))


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_row_numbering_avoids_window_when_blocks_are_broadcast(
    spark, configure, broadcast_bytes
):
    configure({BROADCAST_BYTES_SETTING: broadcast_bytes})
    values = sorted({-(2**63), 2**63 - 1, *range(-70, 130), *range(-9000, 40000, 97)})
    df = materialize(spark.range(1).select(F.explode(F.lit(values)).alias("row_order")))
    numbered_df = add_row_numbers(
        df, "row_order", "id", 10, bitmaps.build_bitmap_blocks(df, "row_order")
    )
    assert bool(find_row_order_windows(get_physical_plan(numbered_df))) == (
        broadcast_bytes < 0
    )
    assert sorted_tuples(numbered_df) == list(enumerate(values, start=11))


def test_ids_are_unique_when_row_order_has_ties(spark):
    raw_df = make_raw_sales(spark, 0, 6).withColumn(
        "row_order", F.expr("row_order div 2")
    )
    feed = clean(raw_df).materialized()
    sales_df = build_sales_rows(feed.loadable(), RUN, blocks=feed.loadable_blocks())
    assert sorted_tuples(sales_df.select("id")) == [
        (sale_id,) for sale_id in range(1, 7)
    ]


def test_merge_joins_only_matching_sales(spark, warehouse, monkeypatch):
    warehouse.append(
        SALES,
        build_sales_rows(
            materialize(clean(make_raw_sales(spark, 0, 100)).loadable()), RUN
        ),
    )
    join_input_counts = spy_on_row_counts(monkeypatch, incremental, "lookup_join")
    feed = clean(make_raw_sales(spark, 95, 200).withColumn("vendedor", F.lit("Luis")))
    incremental.merge_feed(warehouse, feed, RUN)
    assert join_input_counts == [5, 5]
    expected = [(n + 1, f"C{n}", "Ana" if n < 95 else "Luis") for n in range(200)]
    assert (
        sorted_tuples(warehouse.sales().select("id", "cliente_id", "vendedor"))
        == expected
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, -1])
def test_bitmap_anti_join_matches_native_anti_join(spark, configure, broadcast_bytes):
    configure({BROADCAST_BYTES_SETTING: broadcast_bytes})
    left_df = spark.range(-5000, 5000).selectExpr("nullif(id, 7) AS id")
    right_df = left_df.filter("id IS NULL OR id % 131 = 0 OR id BETWEEN -70 AND 70")
    unmatched_df = bitmaps.bitmap_anti_join(left_df, right_df, "id")
    assert sorted_tuples(unmatched_df) == sorted_tuples(
        left_df.join(right_df, "id", "anti")
    )


def test_anomaly_scoring_ranks_each_sale_once_without_row_explosion(spark, monkeypatch):
    raw_df = make_raw_sales(spark, 0, 200).withColumn(
        "cantidad", F.col("row_order") + 1
    )
    sales_df = materialize(clean(raw_df.withColumn("cliente_id", F.lit("C1"))).valid())
    join_input_counts = spy_on_row_counts(monkeypatch, anomalies, "lookup_join")
    ranks_df = anomalies.anomaly_scores(sales_df, sales_df).select("anomaly_rank")
    assert sorted_tuples(ranks_df) == [(rank,) for rank in range(1, 201)]
    assert max(join_input_counts) == 200


def test_streaming_load_joins_only_previously_seen_keys(
    spark, warehouse, tmp_path, monkeypatch
):
    inbox = Inbox(str(tmp_path / "inbox"), str(tmp_path / "checkpoint"))
    join_input_counts = spy_on_row_counts(monkeypatch, streamed, "lookup_join")
    second_batch_df = make_raw_sales(spark, 95, 200).withColumn(
        "row_order", F.col("row_order") + 5
    )
    for batch_df in (make_raw_sales(spark, 0, 100), second_batch_df):
        batch_df.write.mode("append").parquet(inbox.folder)
        streamed.start_sales_load(warehouse, inbox).awaitTermination()
    assert join_input_counts == [5, 5]
    loaded = sorted_tuples(warehouse.table(streamed.STREAMED_SALES).select("row_order"))
    assert loaded == [(row_order,) for row_order in (*range(100), *range(105, 205))]


def get_compression_codecs(df: DataFrame, column: str) -> set[str]:
    """Return the compression codecs used for ``column`` in the Parquet files behind ``df``."""
    footers = (pq.read_metadata(urlparse(uri).path) for uri in df.inputFiles())
    row_groups = (
        footer.row_group(n) for footer in footers for n in range(footer.num_row_groups)
    )
    chunks = (group.column(n) for group in row_groups for n in range(group.num_columns))
    return {chunk.compression for chunk in chunks if chunk.path_in_schema == column}


def test_staged_delivery_lines_use_zstd(spark, example_file):
    assert get_compression_codecs(
        Deliveries.read(spark, example_file).lines.rows, "text"
    ) == {"ZSTD"}


def test_sales_table_uses_zstd(stocked):
    assert get_compression_codecs(stocked.sales(), "producto") == {"ZSTD"}


def count_nonempty_partitions(df: DataFrame) -> int:
    return df.select(F.spark_partition_id()).distinct().count()


def test_feed_staged_from_one_partition_is_read_in_parallel(spark, configure):
    configure({"spark.sql.files.openCostInBytes": 1})
    staged_df = materialize(make_raw_sales(spark, 0, 400_000).coalesce(1), compact=True)
    assert staged_df.count() == 400_000
    assert count_nonempty_partitions(staged_df) >= 3


def test_each_delivery_is_written_by_all_cores(spark):
    num_cores = spark.sparkContext.defaultParallelism
    df = materialize(
        spark.range(600_000, numPartitions=num_cores * rehearsals.NUM_DELIVERIES)
    )
    partition_counts = []
    rehearsals._replay(
        df,
        "id",
        Mock(),
        lambda batch_df, _: partition_counts.append(
            count_nonempty_partitions(batch_df)
        ),
    )
    assert (
        len(partition_counts) == rehearsals.NUM_DELIVERIES
        and min(partition_counts) >= num_cores
    )


def test_batch_range_predicates_are_pushed_down(spark):
    df = materialize(spark.range(-50, 250))
    batches = split_into_batches(df, "id", 3)
    assert [
        row for batch_df in batches for row in sorted_tuples(batch_df)
    ] == sorted_tuples(df)
    pushed_filters = get_physical_plan(batches[1]).partition("PushedFilters")[2]
    assert (
        "GreaterThan(id," in pushed_filters and "LessThanOrEqual(id," in pushed_filters
    )
