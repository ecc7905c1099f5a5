"""Queries that run the cleaning stage, or one of its steps, on a snapshot's raw feed."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.functions.dates import utc_instant
from tamiz.functions.free_dates import parse_free_form_time
from tamiz.plans.cleaning import clean
from tamiz.plans.steps import (
    CleaningOptions,
    clean_text,
    fill_defaults,
    fix_numbers,
    parse_dates,
)
from tamiz.schema import NUMBER_FIELDS, REASON, ROW_ORDER, TEXT_FIELDS
from tamiz.sources.snapshot import read_feed


def clean_text_fields(spark: SparkSession, snapshot: str) -> DataFrame:
    """Trim the five text fields, fill defaults and count the changed cells."""
    cleaned_df = fill_defaults(clean_text(read_feed(spark, snapshot)))
    return cleaned_df.select(ROW_ORDER, *TEXT_FIELDS, "cells_changed")


def parse_sale_dates(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each record's sale timestamp, date and parse outcome (missing, parsed or failed)."""
    parsed_df = parse_dates(read_feed(spark, snapshot))
    return parsed_df.select(
        ROW_ORDER, *_timestamp_and_date_columns(), _date_outcome().alias("outcome")
    )


def parse_free_form_dates(spark: SparkSession, snapshot: str) -> DataFrame:
    """Like ``parse_sale_dates``, with outcome ``recovered`` if only free-form parsing succeeds."""
    raw_df = read_feed(spark, snapshot).withColumn("fecha_texto", F.col("fecha"))
    parse_failed = F.col("date_failed")
    fallback_timestamp = F.when(
        parse_failed, parse_free_form_time(F.col("fecha_texto"))
    )
    outcome = F.when(parse_failed & F.isnotnull("fecha"), "recovered").otherwise(
        _date_outcome()
    )
    return (
        parse_dates(raw_df)
        .withColumn("fecha", F.coalesce("fecha", fallback_timestamp))
        .select(
            ROW_ORDER,
            "fecha_texto",
            *_timestamp_and_date_columns(),
            outcome.alias("outcome")
        )
    )


def fix_numeric_values(spark: SparkSession, snapshot: str) -> DataFrame:
    """Parse quantity and price, fix and flag negative quantities, and recompute the total."""
    return fix_numbers(read_feed(spark, snapshot)).select(
        ROW_ORDER, *NUMBER_FIELDS, "was_negative"
    )


def dedup_keep_first(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the first record of each distinct sale with its occurrence count."""
    deduped_df = clean(read_feed(spark, snapshot)).rows
    return deduped_df.select(ROW_ORDER, "categoria", "region", "vendedor", "copies")


def validate_sales(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the validation result for each distinct sale, listing every failed rule."""
    deduped_df = clean(read_feed(spark, snapshot)).rows
    return deduped_df.select(ROW_ORDER, (F.col(REASON) == "").alias("is_valid"), REASON)


def clean_sales(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the feed's valid, deduplicated sales."""
    return clean(read_feed(spark, snapshot)).valid()


def clean_sales_null_as_text(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the feed's valid, deduplicated sales, treating null text as the string ``nan``."""
    return clean(read_feed(spark, snapshot), CleaningOptions(null_as_text=True)).valid()


def enforce_table_limits(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each valid sale's numbers in their storage types, with any constraint violations."""
    rounded_df = clean(read_feed(spark, snapshot)).rounded()
    return rounded_df.select(ROW_ORDER, *NUMBER_FIELDS, "violations")


def cleaning_stats(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return a cleaning run's counters, input and output row counts, and rejection rate."""
    return clean(read_feed(spark, snapshot)).counters().drop("over_limit", "loadable")


def _timestamp_and_date_columns() -> list[Column]:
    timestamp = F.col("fecha")
    return [
        utc_instant(timestamp).alias("fecha_hora"),
        timestamp.cast("date").alias("fecha"),
    ]


def _date_outcome() -> Column:
    unparsed_outcome = F.when(F.col("date_failed"), "failed").when(
        F.isnull("fecha"), "missing"
    )
    return unparsed_outcome.otherwise("parsed")
