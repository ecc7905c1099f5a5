"""Streaming jobs over the raw feed. Deduplication keeps each sale's first delivered record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tamiz.functions.dates import utc_date
from tamiz.functions.numbers import sum_revenue
from tamiz.operators.bitmaps import split_duplicate_candidates
from tamiz.operators.dedup import (
    keep_first,
    keep_first_materialized,
    union_deduplicated,
)
from tamiz.operators.joins import lookup_join
from tamiz.operators.validation import failed_codes
from tamiz.plans.cleaning import CleanedFeed, clean
from tamiz.plans.rules import sale_rules
from tamiz.plans.steps import CleaningOptions, normalize
from tamiz.schema import RAW_COLUMNS, ROW_ORDER, SALE_KEY
from tamiz.scratch import materialize
from tamiz.streaming.inbox import Inbox, append_batch
from tamiz.warehouse.catalog import (
    Warehouse,
    collect_distinct_days,
    day_partition_filter,
)
from tamiz.warehouse.quarantine import quarantine
from tamiz.warehouse.run_log import Run

STREAMED_SALES = "ventas_streamed"
DAILY_CLOSE = "daily_close"
DAILY_POSTINGS = "daily_postings"
ADJUSTMENTS = "ventas_adjustments"
QUALITY_WINDOWS = "quality_windows"

# Keys without a date are hashed into this many partitions, using sentinel dates no sale can have.
_UNDATED_PARTITIONS = 64


def start_sales_load(
    warehouse: Warehouse, inbox: Inbox, cleaning: CleaningOptions = CleaningOptions()
) -> StreamingQuery:
    """Append new valid sales to ``ventas_streamed`` and quarantine new invalid ones."""

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        cleaned = clean(batch_df.drop("received_at"), cleaning)
        feed = _deduplicate_across_batches(
            warehouse, f"{STREAMED_SALES}_keys", cleaned, run
        )
        append_batch(warehouse, STREAMED_SALES, feed.loadable(), run, "fecha")
        quarantine(warehouse, feed.rejects(), run)

    warehouse.provision()
    return inbox.start(
        warehouse, inbox.read_parquet(warehouse.spark, RAW_COLUMNS), process_batch
    )


def start_daily_close(
    warehouse: Warehouse,
    inbox: Inbox,
    open_days: int = 7,
    cleaning: CleaningOptions = CleaningOptions(),
) -> StreamingQuery:
    """Maintain daily sales counts and revenue in ``daily_close``, split into on-time and late.

    A sale is late if it arrives more than ``open_days`` after its date. Late sales are also
    appended to ``ventas_adjustments``. Each batch is added to the running totals, which record the
    execution id of the last batch applied, so retries are idempotent.
    """
    is_late = F.datediff(utc_date("received_at"), "fecha") > open_days
    agg_exprs = []
    for prefix, condition in {"on_time": ~is_late, "late": is_late}.items():
        agg_exprs.append(F.count_if(condition).alias(f"{prefix}_sales"))
        agg_exprs.append(
            sum_revenue(F.when(condition, F.col("total"))).alias(f"{prefix}_total")
        )

    def process_batch(batch_df: DataFrame, run: Run) -> None:
        feed = _deduplicate_across_batches(
            warehouse, f"{DAILY_CLOSE}_keys", clean(batch_df, cleaning), run
        )
        sales = feed.loadable("received_at")
        append_batch(warehouse, ADJUSTMENTS, sales.filter(is_late), run, "fecha")

        deltas = sales.groupBy("fecha").agg(*agg_exprs)
        warehouse.create(
            DAILY_POSTINGS, {**dict(deltas.dtypes), "execution_id": "string"}
        )
        existing = warehouse.table(DAILY_POSTINGS)
        if existing.filter(F.col("execution_id") == run.execution_id).isEmpty():
            sums = [
                F.sum(name).cast(dtype).alias(name) for name, dtype in deltas.dtypes[1:]
            ]
            totals = (
                deltas.unionByName(existing.drop("execution_id"))
                .groupBy("fecha")
                .agg(*sums)
            )
            execution_id = F.lit(run.execution_id)
            warehouse.replace(
                DAILY_POSTINGS, totals.withColumn("execution_id", execution_id)
            )
        warehouse.replace(
            DAILY_CLOSE, warehouse.table(DAILY_POSTINGS).drop("execution_id")
        )

    warehouse.provision()
    return inbox.start(
        warehouse, inbox.read_parquet(warehouse.spark, RAW_COLUMNS), process_batch
    )


def start_quality_monitor(
    warehouse: Warehouse,
    inbox: Inbox,
    max_percent: int = 20,
    min_records: int = 10,
    cleaning: CleaningOptions = CleaningOptions(),
) -> StreamingQuery:
    """Count rule failures in ``quality_windows``, over 24-hour windows sliding every 6 hours.

    A window is flagged if it has at least ``min_records`` and over ``max_percent`` are invalid.
    """
    rules = {**sale_rules(), **cleaning.extra_rules}
    total = F.col("records")
    invalid = F.col("invalid")
    window_metrics = (
        normalize(inbox.read_parquet(warehouse.spark, RAW_COLUMNS), cleaning)
        .groupBy(
            F.window("received_at", "24 hours", "6 hours")["start"].alias(
                "window_start"
            )
        )
        .agg(
            F.count("*").alias("records"),
            F.count_if(failed_codes(rules) != "").alias("invalid"),
            *(
                F.count_if(is_violated).alias(code)
                for code, is_violated in rules.items()
            ),
        )
        .withColumn(
            "alert", (total >= min_records) & (invalid * 100 > total * max_percent)
        )
    )

    def process_batch(batch_df: DataFrame, _: Run) -> None:
        warehouse.replace(QUALITY_WINDOWS, batch_df)

    warehouse.provision()
    return inbox.start(warehouse, window_metrics, process_batch, "complete")


def _deduplicate_across_batches(
    warehouse: Warehouse, keys_table: str, feed: CleanedFeed, run: Run
) -> CleanedFeed:
    """Return the sales not seen in earlier batches, and append their keys to ``keys_table``.

    The keys table is partitioned by sale date, so a batch reads only the partitions for its dates.
    A single count of key hashes finds duplicate candidates both within and across batches, and full
    keys are compared only where hashes match.
    """
    bucket = F.pmod(F.hash("producto", "cliente_id"), F.lit(_UNDATED_PARTITIONS))
    day = F.coalesce(
        F.to_date("fecha"), F.date_add(F.expr("DATE '9999-01-01'"), bucket)
    )
    records = materialize(feed.uncounted_records(), warehouse.spark, compact=True)

    if warehouse.has(keys_table):
        is_prior_batch = F.col("execution_id") != run.execution_id
        seen_keys = warehouse.table(keys_table).filter(
            day_partition_filter("day", collect_distinct_days(records, day))
            & is_prior_batch
        )
        candidates, unique_rows, seen_keys = split_duplicate_candidates(
            records, SALE_KEY, seen_keys.select(*SALE_KEY)
        )
        first_rows = materialize(
            keep_first(candidates, SALE_KEY, ROW_ORDER), compact=True
        )
        deduped = union_deduplicated(
            unique_rows, lookup_join(first_rows, seen_keys, SALE_KEY, "anti"), SALE_KEY
        )
    else:
        deduped = keep_first_materialized(records, SALE_KEY, ROW_ORDER)
    new_keys = deduped.select(
        *SALE_KEY, day.alias("day"), F.lit(run.execution_id).alias("execution_id")
    )
    warehouse.append(keys_table, new_keys, "day")
    return CleanedFeed(deduped)
