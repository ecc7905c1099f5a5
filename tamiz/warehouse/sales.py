"""Helpers for building new sales rows and planning row-level edits to the sales table."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions.numbers import sum_revenue
from tamiz.operators.bitmaps import bitmap_anti_join
from tamiz.operators.ordered import add_row_numbers
from tamiz.schema import ROW_ORDER, SALES_COLUMNS
from tamiz.scratch import materialize
from tamiz.warehouse.catalog import Warehouse, collect_distinct_days
from tamiz.warehouse.run_log import Run


def build_sales_rows(
    valid_df: DataFrame,
    run: Run,
    id_offset: int = 0,
    blocks: DataFrame | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Assign consecutive ids ordered by ``row_order``, and add the run's audit timestamps."""
    audit_cols = dict.fromkeys(("created_at", "updated_at"), F.lit(run.clock))
    numbered = add_row_numbers(valid_df, ROW_ORDER, "id", id_offset, blocks)
    return numbered.withColumns(audit_cols).select(*SALES_COLUMNS, *keep)


def rows_and_revenue(sales: DataFrame) -> tuple:
    """Return the row count and total revenue, used to reconcile a copy against its source."""
    return tuple(sales.agg(F.count("*"), sum_revenue()).first())


@dataclass(frozen=True)
class Rewrite:
    """The full replacement data for a set of day partitions, for ``Warehouse.replace_days``."""

    days: list[date]
    sales: DataFrame


def plan_edits(warehouse: Warehouse, edits: DataFrame) -> Rewrite:
    """Convert row-level edits into a rewrite of only the affected day partitions.

    ``edits`` has one row per id: the twelve new values, with a null ``fecha`` for a delete, and
    ``stored_fecha``, the date of the row it replaces, which is null for an insert.
    """
    edits = materialize(edits.select(*SALES_COLUMNS, "stored_fecha"), compact=True)
    days = collect_distinct_days(edits, "fecha", "stored_fecha")
    unchanged = bitmap_anti_join(warehouse.sales(days), edits, "id")
    upserts = edits.filter(F.isnotnull("fecha")).drop("stored_fecha")
    return Rewrite(days, unchanged.unionByName(upserts))
