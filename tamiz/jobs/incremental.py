"""Incremental loads into the sales table: upserts, corrections and backfills.

Only the daily partitions that change are rewritten.
"""

import calendar
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.errors import TamizError
from tamiz.operators.bitmaps import (
    build_bitmap_blocks,
    filter_join_candidates,
    bitmap_anti_join,
)
from tamiz.operators.dedup import keep_first_materialized
from tamiz.operators.joins import broadcast_if_small, lookup_join, estimate_memory_bytes
from tamiz.plans.changes import UPSERT, latest_changes, invalid_changes, usable_changes
from tamiz.plans.cleaning import CleanedFeed
from tamiz.schema import ROW_ORDER, SALE_FIELDS, SALE_KEY, SALES
from tamiz.scratch import materialize, scratch_scope
from tamiz.warehouse.catalog import Warehouse, collect_distinct_days
from tamiz.warehouse.quarantine import quarantine
from tamiz.warehouse.run_log import Run
from tamiz.warehouse.sales import build_sales_rows, plan_edits

REJECTED_CHANGES = "ventas_changes_rejected"

_NON_KEY_FIELDS = [name for name in SALE_FIELDS if name not in SALE_KEY]


def merge_feed(warehouse: Warehouse, feed: CleanedFeed, run: Run) -> None:
    """Upsert a feed's loadable sales by their stored sale key, and quarantine its rejects.

    Every matching row is updated with the incoming sale's category, total, region and seller.
    """
    warehouse.provision()
    with scratch_scope(warehouse.spark):
        feed = feed.materialized()
        loadable = materialize(feed.loadable(), compact=True)
        incoming = keep_first_materialized(loadable, SALE_KEY, ROW_ORDER)
        target_sales = warehouse.sales(collect_distinct_days(loadable, "fecha"))
        existing, candidates = filter_join_candidates(target_sales, incoming, SALE_KEY)

        lookup = candidates.select(
            *SALE_KEY, ROW_ORDER, F.struct(*_NON_KEY_FIELDS).alias("incoming")
        )
        joined = lookup_join(
            existing, lookup, SALE_KEY, size=estimate_memory_bytes(lookup)
        )
        has_changed = F.struct(*_NON_KEY_FIELDS) != F.col("incoming")
        updated_row = F.when(
            has_changed, F.struct("id", *SALE_KEY, "incoming.*", "created_at")
        )
        matches = materialize(
            joined.select(ROW_ORDER, updated_row.alias("updated")), compact=True
        )
        updates = (
            matches.filter(F.isnotnull("updated"))
            .select("updated.*")
            .withColumns(
                {"updated_at": F.lit(run.clock), "stored_fecha": F.col("fecha")}
            )
        )
        unmatched = bitmap_anti_join(incoming, matches, ROW_ORDER)
        blocks = materialize(build_bitmap_blocks(unmatched, ROW_ORDER))
        inserts = build_sales_rows(unmatched, run, warehouse.last_id(SALES), blocks)

        rewrite = plan_edits(
            warehouse, updates.unionByName(inserts, allowMissingColumns=True)
        )
        quarantine(warehouse, feed.rejects(), run, feed.reject_blocks())
        warehouse.replace_days(rewrite.days, rewrite.sales)


def apply_changes(warehouse: Warehouse, changes: DataFrame, run: Run) -> None:
    """Apply each sale's latest valid change; write invalid ones to ``ventas_changes_rejected``."""
    warehouse.provision()
    with scratch_scope(warehouse.spark):
        quarantine_invalid_changes(warehouse, changes, run)
        deduped_changes = latest_changes(usable_changes(changes))
        rewrite = plan_edits(warehouse, build_edits(warehouse.sales(), deduped_changes))
        warehouse.replace_days(rewrite.days, rewrite.sales)


def quarantine_invalid_changes(
    warehouse: Warehouse, changes: DataFrame, run: Run
) -> None:
    """Append invalid changes with their rejection reason, skipping those already quarantined."""
    rejected = invalid_changes(changes).withColumn(
        "execution_id", F.lit(run.execution_id)
    )
    if warehouse.has(REJECTED_CHANGES):
        rejected = rejected.join(warehouse.table(REJECTED_CHANGES), "change_id", "anti")
    warehouse.append(REJECTED_CHANGES, rejected)


def build_edits(sales: DataFrame, deduped_changes: DataFrame) -> DataFrame:
    """Build the ``plan_edits`` input for ``sales`` from at most one change per sale."""
    is_upsert = F.col("op") == UPSERT
    incoming = materialize(deduped_changes).select(
        F.col("venta_id").alias("id"),
        *(F.when(is_upsert, F.col(name)).alias(name) for name in SALE_FIELDS),
        F.when(is_upsert, F.col("changed_at")).alias("updated_at"),
    )
    values = F.when(F.isnotnull("fecha"), F.struct(*SALE_FIELDS, "updated_at"))
    affected_sales = sales.join(broadcast_if_small(incoming.select("id")), "id", "semi")
    existing = affected_sales.select("id", "created_at", values.alias("stored"))
    return (
        incoming.join(existing, "id", "left")
        .filter(~values.eqNullSafe(F.col("stored")))
        .withColumns(
            {
                "created_at": F.nvl2("stored", "created_at", "updated_at"),
                "stored_fecha": F.col("stored.fecha"),
            }
        )
    )


def backfill(
    warehouse: Warehouse, feed: CleanedFeed, first: str, last: str, run: Run
) -> None:
    """Overwrite the months ``first`` to ``last`` (``yyyy-MM``, inclusive) with the feed's sales.

    New ids continue from the maximum id outside the range, which makes the backfill idempotent.
    """
    start, end = _day_range(first, last)
    in_range = F.col("fecha").between(start, end)
    warehouse.provision()
    with scratch_scope(warehouse.spark):
        incoming = materialize(feed.loadable().filter(in_range))
        last_id = warehouse.sales().filter(~in_range).agg(F.max("id")).first()[0] or 0
        existing_days = [day for day in warehouse.days() if start <= day <= end]
        days = {*existing_days, *collect_distinct_days(incoming, "fecha")}
        warehouse.replace_days(days, build_sales_rows(incoming, run, last_id))


def _day_range(first: str, last: str) -> tuple[date, date]:
    start, end = (datetime.strptime(month, "%Y-%m").date() for month in (first, last))
    if end < start:
        raise TamizError(f"the range ends in {last}, before it starts in {first}")
    return start, end.replace(day=calendar.monthrange(end.year, end.month)[1])
