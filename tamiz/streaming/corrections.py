"""Streaming CDC job that keeps the sales table and the category report up to date."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tamiz.jobs.incremental import build_edits, quarantine_invalid_changes
from tamiz.operators.joins import broadcast_if_small
from tamiz.operators.validation import failed_codes
from tamiz.plans.changes import change_rules, latest_changes, usable_changes
from tamiz.reports.standard import category_subtotals, combine_category_subtotals
from tamiz.schema import CHANGE_COLUMNS
from tamiz.scratch import materialize
from tamiz.streaming.inbox import Inbox
from tamiz.warehouse.catalog import (
    Warehouse,
    collect_distinct_days,
    day_partition_filter,
)
from tamiz.warehouse.run_log import Run
from tamiz.warehouse.sales import plan_edits

LIVE_REPORT = "ventas_por_categoria_live"
SUBTOTALS = "category_subtotals"
SALE_DAYS = "sale_days"

# One partition of ``sale_days`` covers 2^24 consecutive ids.
ID_RANGE_BITS = 24


def start_category_report(warehouse: Warehouse, inbox: Inbox) -> StreamingQuery:
    """Apply changes as they arrive, in any order, and keep ``ventas_por_categoria_live`` current.

    The state store holds each sale's latest change, including deletes, so stale changes are
    ignored. ``sale_days`` indexes the day partitions each id has been stored in, so a batch reads
    and rewrites only the affected partitions. The report is aggregated from daily subtotals, which
    are recomputed for the affected days. No other job may modify the sales table concurrently.
    """

    def publish_report(subtotals: DataFrame) -> None:
        warehouse.replace(SUBTOTALS, subtotals)
        warehouse.replace(
            LIVE_REPORT, combine_category_subtotals(warehouse.table(SUBTOTALS))
        )

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        changes = materialize(batch_df.select(*CHANGE_COLUMNS), warehouse.spark)
        quarantine_invalid_changes(warehouse, changes, run)
        edits = materialize(_build_edits(warehouse, usable_changes(changes)))
        new_or_moved = edits.filter(
            F.isnotnull("fecha") & ~F.equal_null("fecha", "stored_fecha")
        )
        warehouse.append(
            SALE_DAYS, _sale_index_entries(new_or_moved, original=False), "id_range"
        )

        rewrite = plan_edits(warehouse, edits)
        # Publish subtotals first: once the sales are rewritten, a retry finds no edits to apply.
        with warehouse.replacing_days(rewrite.days, rewrite.sales) as staged_sales:
            unaffected = warehouse.table(SUBTOTALS).filter(
                ~day_partition_filter("fecha", rewrite.days)
            )
            publish_report(unaffected.unionByName(category_subtotals(staged_sales)))

    warehouse.provision()
    if not warehouse.has(LIVE_REPORT):
        warehouse.put_partitions(
            SALE_DAYS, _sale_index_entries(warehouse.sales(), True), "id_range"
        )
        publish_report(category_subtotals(warehouse.sales()))
    # Each invalid change gets its own grouping key, so it is emitted without superseding another.
    invalid_change_id = F.when(failed_codes(change_rules()) != "", F.col("change_id"))
    change_stream = inbox.read_parquet(warehouse.spark, CHANGE_COLUMNS)
    latest = latest_changes(
        change_stream.withColumn("unusable", invalid_change_id), "unusable"
    )
    return inbox.start(warehouse, latest, process_batch, "update")


def _id_range() -> Column:
    return F.shiftright("id", ID_RANGE_BITS).alias("id_range")


def _sale_index_entries(sales: DataFrame, original: bool) -> DataFrame:
    return sales.select(
        "id", "fecha", "created_at", F.lit(original).alias("original"), _id_range()
    )


def _build_edits(warehouse: Warehouse, changes: DataFrame) -> DataFrame:
    """Build edits, preserving ``created_at`` for sales in the initial table even after a delete."""
    ids = changes.select(F.col("venta_id").alias("id"))
    id_ranges = [row.id_range for row in ids.select(_id_range()).distinct().collect()]
    pruned_index = warehouse.table(SALE_DAYS).filter(F.col("id_range").isin(id_ranges))
    index_entries = materialize(
        pruned_index.join(broadcast_if_small(ids), "id", "semi")
    )

    originals = index_entries.filter("original").select(
        "id", F.struct("created_at").alias("origin")
    )
    return (
        build_edits(
            warehouse.sales(collect_distinct_days(index_entries, "fecha")), changes
        )
        .join(originals, "id", "left")
        .withColumn("created_at", F.nvl2("origin", "origin.created_at", "updated_at"))
    )
