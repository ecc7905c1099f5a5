"""Idempotently load quarantined sales that become valid after a fix."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions.dates import utc_date
from tamiz.operators.dedup import keep_first
from tamiz.operators.joins import lookup_join, estimate_memory_bytes
from tamiz.operators.validation import failed_codes
from tamiz.plans.rules import limit_rules, sale_rules, stored_value
from tamiz.quality.rejects import parse_payloads
from tamiz.schema import QUARANTINE, ROW_ORDER, SALE_FIELDS, SALE_KEY, SALES
from tamiz.scratch import materialize, scratch_scope
from tamiz.warehouse.catalog import Warehouse, collect_distinct_days
from tamiz.warehouse.run_log import Run
from tamiz.warehouse.sales import build_sales_rows

OUTCOMES = "replay_outcomes"
LOADED = "loaded"

# Takes the parsed rejects, including ``raw_data``, and returns them with corrected values.
Fix = Callable[[DataFrame], DataFrame]


def replay_rejects(warehouse: Warehouse, fix: Fix, run: Run) -> None:
    """Apply ``fix`` to the rejects and append the valid ones not already in the sales table.

    ``replay_outcomes`` records each reject as ``unreadable``, ``invalid``, ``over_limit``,
    ``duplicate`` or ``loaded`` (with its ``sale_id``). A repeated or restarted replay detects the
    sales it already inserted and still reports their rejects as ``loaded``.
    """
    warehouse.provision()
    with scratch_scope(warehouse.spark):
        validated = materialize(
            _validate_rejects(
                fix(parse_payloads(warehouse.table(QUARANTINE), "raw_data"))
            )
        )
        deduplicated = materialize(
            keep_first(validated.filter(F.isnull("fault")), SALE_KEY, ROW_ORDER)
        )
        keys = deduplicated.select(*SALE_KEY, ROW_ORDER)
        existing_sales = warehouse.sales(collect_distinct_days(deduplicated, "fecha"))
        matched = lookup_join(
            existing_sales, keys, SALE_KEY, size=estimate_memory_bytes(keys)
        )
        matched = materialize(matched.select(ROW_ORDER, "id"))

        unmatched = materialize(
            deduplicated.join(matched.select(ROW_ORDER).distinct(), ROW_ORDER, "anti")
        )
        new_sales = materialize(
            build_sales_rows(unmatched, run, warehouse.last_id(SALES), keep=[ROW_ORDER])
        )
        loaded = new_sales.select(ROW_ORDER, F.col("id").alias("sale_id"))
        if warehouse.has(OUTCOMES):
            previous_outcomes = warehouse.table(OUTCOMES).select("id", "sale_id")
            loaded = loaded.union(matched.intersect(previous_outcomes))

        # Write the outcomes first: they are the only link from a stored sale back to its reject.
        outcome = F.coalesce(
            "fault", F.nvl2("sale_id", F.lit(LOADED), F.lit("duplicate"))
        )
        outcomes = validated.join(loaded, ROW_ORDER, "left").select(
            ROW_ORDER, outcome, "sale_id"
        )
        warehouse.replace(OUTCOMES, outcomes.toDF("id", "outcome", "sale_id"))
        warehouse.append(SALES, new_sales)


def _validate_rejects(rejects: DataFrame) -> DataFrame:
    failure_reason = (
        F.when(~F.col("readable"), "unreadable")
        .when(failed_codes(sale_rules()) != "", "invalid")
        .when(failed_codes(limit_rules()) != "", "over_limit")
    )
    return rejects.withColumn("fecha", utc_date("fecha")).select(
        F.col("id").alias(ROW_ORDER),
        failure_reason.alias("fault"),
        *(stored_value(name).alias(name) for name in SALE_FIELDS),
    )
