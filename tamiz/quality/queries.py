"""Data quality profiles and audits exposed as snapshot queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tamiz.plans.cleaning import clean
from tamiz.quality import audits, comparison, matching, profiles, rejects, runs, stored
from tamiz.schema import QUARANTINE, RUN_LOG
from tamiz.sources.snapshot import (
    SNAPSHOT_DATE,
    read_feed,
    read_rejects,
    read_sales,
    read_table,
)


def null_profile(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the feed's nulls per column and overall, before and after parsing."""
    return profiles.null_counts(read_feed(spark, snapshot))


def value_pattern_profile(spark: SparkSession, snapshot: str) -> DataFrame:
    """Profile the feed's date, number and customer ID patterns to detect unhandled formats."""
    return profiles.value_patterns(read_table(spark, snapshot, "ventas_raw"))


def approx_feed_profile(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate distinct counts per column and the row count after deduplication."""
    return profiles.distinct_estimates(read_feed(spark, snapshot))


def approx_heavy_hitters(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find customers, products and sellers that each make up about 1% or more of the feed."""
    return profiles.heavy_hitters(read_feed(spark, snapshot))


def duplicate_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """List records dropped by deduplication and how each differs from the retained record."""
    return audits.dropped_duplicates(read_feed(spark, snapshot))


def ambiguous_date_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """List dates with an ambiguous day/month order and the more likely interpretation of each."""
    return audits.ambiguous_dates(read_feed(spark, snapshot))


def date_order_by_region(spark: SparkSession, snapshot: str) -> DataFrame:
    """Infer which regions send day-first dates and therefore need day-first parsing."""
    return audits.infer_date_order(read_feed(spark, snapshot))


def recover_feed_numbers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find quantities and prices unparseable only due to a decimal comma, currency sign or unit."""
    return audits.recoverable_numbers(read_feed(spark, snapshot))


def stated_total_audit(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find valid sales whose source total is missing or differs from the recomputed total."""
    return audits.mismatched_totals(read_feed(spark, snapshot))


def late_arrival_profile(spark: SparkSession, snapshot: str) -> DataFrame:
    """Profile arrival delays for each month's sales, to decide when a month can be closed."""
    return audits.arrival_delays(read_feed(spark, snapshot))


def refresh_diff(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count the sales that a full refresh from the feed would keep, add and remove per month."""
    incoming = clean(read_feed(spark, snapshot)).loadable()
    return comparison.count_refresh_changes(read_sales(spark, snapshot), incoming)


def feed_drift(spark: SparkSession, snapshot: str) -> DataFrame:
    """Measure monthly drift in name distributions between the feed and the stored sales."""
    incoming = clean(read_feed(spark, snapshot)).valid()
    return comparison.distribution_drift(read_sales(spark, snapshot), incoming)


def check_stored_sales(
    spark: SparkSession, snapshot: str, today: date = SNAPSHOT_DATE
) -> DataFrame:
    """Run data quality checks on the sales table and report failures and affected revenue."""
    return stored.count_check_failures(read_sales(spark, snapshot), today)


def price_outliers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find stored sales priced far from their product's yearly median."""
    return stored.find_price_outliers(read_sales(spark, snapshot))


def audit_sample(spark: SparkSession, snapshot: str, seed: int = 42) -> DataFrame:
    """Return a reproducible 1% random sample of each month's sales for manual review."""
    return stored.monthly_sample(read_sales(spark, snapshot), seed)


def match_catalog_names(spark: SparkSession, snapshot: str) -> DataFrame:
    """List unapproved names in the feed with their closest catalog match."""
    catalog = read_table(spark, snapshot, "catalogo")
    return matching.unapproved_names(read_feed(spark, snapshot), catalog)


def product_spelling_clusters(spark: SparkSession, snapshot: str) -> DataFrame:
    """Cluster product names that differ by typos under a canonical spelling."""
    return matching.spelling_clusters(read_sales(spark, snapshot))


def near_duplicate_sales(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find stored sales that are likely duplicates with a data entry error."""
    return matching.find_near_duplicate_sales(read_sales(spark, snapshot))


def unpack_rejects(spark: SparkSession, snapshot: str) -> DataFrame:
    """Parse the quarantine table's JSON payloads into typed columns."""
    return rejects.parse_payloads(read_rejects(spark, snapshot))


def reject_reason_summary(spark: SparkSession, snapshot: str) -> DataFrame:
    """Count quarantined rows by rejection reason and month."""
    return rejects.reasons_by_month(read_table(spark, snapshot, QUARANTINE))


def recurring_rejects(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find records rejected by multiple runs."""
    return rejects.find_recurring_rejects(read_table(spark, snapshot, QUARANTINE))


def run_history(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarize each run's outcome and row counts, flagging missing or duplicated rejects."""
    run_log = read_table(spark, snapshot, RUN_LOG)
    return runs.run_outcomes(run_log, read_table(spark, snapshot, QUARANTINE))


def stage_duration_stats(spark: SparkSession, snapshot: str) -> DataFrame:
    """Summarize failures, durations and throughput by stage and month."""
    return runs.stage_timings(read_table(spark, snapshot, RUN_LOG))
