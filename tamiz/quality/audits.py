"""Audits of the implicit decisions made during cleaning."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.dates import month_start, parse_sale_time, year_month, utc_date
from tamiz.functions.numbers import (
    null_if_infinite,
    parse_free_form_number,
    parse_number,
    safe_divide,
)
from tamiz.functions.text import name_key
from tamiz.operators.dedup import keep_first
from tamiz.operators.joins import lookup_join, estimate_memory_bytes
from tamiz.operators.ordered import exact_percentile, rank_histogram
from tamiz.operators.validation import failed_codes
from tamiz.plans.cleaning import clean
from tamiz.plans.steps import clean_text, fix_numbers, normalize
from tamiz.schema import NUMBER_FIELDS, PERIOD, ROW_ORDER, SALE_KEY
from tamiz.scratch import materialize

_COMPARED_FIELDS = ("categoria", "region", "vendedor")
_TOTAL_TOLERANCE = 0.005
# Only a date that starts with one or two digits can have its day and month swapped.
_YEAR_LAST_PATTERN = r"\A\D*+(\d\d?)[-/]"


def dropped_duplicates(raw_df: DataFrame) -> DataFrame:
    """List each dropped duplicate, the record retained in its place, and the fields that differ."""
    detail_cols = [ROW_ORDER, "received_at", *_COMPARED_FIELDS]
    records_df = materialize(normalize(raw_df).select(*SALE_KEY, *detail_cols))
    retained_df = (
        keep_first(records_df, SALE_KEY, ROW_ORDER, {"copies": F.count("*")})
        .filter(F.col("copies") > 1)
        .select(*SALE_KEY, F.struct(*detail_cols).alias("kept"))
    )
    differences = {
        name: ~F.equal_null(name, f"kept.{name}") for name in _COMPARED_FIELDS
    }
    retained_order = F.col("kept")[ROW_ORDER]
    return (
        lookup_join(records_df, retained_df, SALE_KEY)
        .filter(F.col(ROW_ORDER) != retained_order)
        .select(
            ROW_ORDER,
            retained_order.alias("kept_row_order"),
            failed_codes(differences).alias("differing_fields"),
            F.datediff(utc_date("received_at"), utc_date("kept.received_at")).alias(
                "days_after"
            ),
        )
    )


def ambiguous_dates(raw_df: DataFrame) -> DataFrame:
    """Find dates with ambiguous day/month order and pick the one closer to ``received_at``."""
    month_first = F.col("month_first")
    day_first = F.col("day_first")
    candidates_df = raw_df.filter(F.col("fecha").rlike(_YEAR_LAST_PATTERN))
    parsed_cols = {
        "month_first": parse_sale_time(F.col("fecha")).cast("date"),
        "day_first": parse_sale_time(F.col("fecha"), day_first=True).cast("date"),
    }
    dates_df = materialize(
        candidates_df.select("fecha").distinct().withColumns(parsed_cols)
    )
    ambiguous_df = dates_df.filter(month_first != day_first)

    def days_from_arrival(parsed_date: Column) -> Column:
        return F.abs(F.datediff(parsed_date, utc_date("received_at")))

    is_misparsed = days_from_arrival(day_first) < days_from_arrival(month_first)
    records_df = lookup_join(
        candidates_df, ambiguous_df, ["fecha"], size=estimate_memory_bytes(ambiguous_df)
    )
    return clean_text(records_df).select(
        ROW_ORDER,
        "region",
        month_first,
        day_first,
        F.when(is_misparsed, day_first).otherwise(month_first).alias("likely_date"),
        is_misparsed.alias("misread"),
    )


def infer_date_order(
    raw_df: DataFrame, min_dates: int = 20, min_percent: int = 95
) -> DataFrame:
    """Infer each region's date order (day-first or month-first) from its unambiguous dates.

    Only year-last dates are considered. Those with a day above 12 are unambiguous, while those
    that parse to a different date when day and month are swapped are ``ambiguous``. A region is
    assigned a convention if at least ``min_percent`` of its unambiguous dates agree, and is
    ``mixed`` otherwise. With fewer than ``min_dates`` unambiguous dates, it is ``unknown``.
    """
    timestamp = F.col("moment")
    leading_number = F.col("leading")
    day = F.day(timestamp)
    day_first_count = F.count_if((day > 12) & (leading_number == day))
    month_first_count = F.count_if((day > 12) & (leading_number != day))
    unambiguous_count = day_first_count + month_first_count
    convention = (
        F.when(unambiguous_count < min_dates, "unknown")
        .when(day_first_count * 100 >= unambiguous_count * min_percent, "day_first")
        .when(month_first_count * 100 >= unambiguous_count * min_percent, "month_first")
        .otherwise("mixed")
    )
    return (
        clean_text(raw_df.filter(F.col("fecha").rlike(_YEAR_LAST_PATTERN)))
        .withColumn("moment", parse_sale_time(F.col("fecha")))
        .withColumn(
            "leading", F.regexp_extract("fecha", _YEAR_LAST_PATTERN, 1).try_cast("int")
        )
        .filter(timestamp.isNotNull())
        .groupBy(name_key("region").alias("key"))
        .agg(
            F.min("region").alias("region"),
            day_first_count.alias("day_first_dates"),
            month_first_count.alias("month_first_dates"),
            F.count_if((day <= 12) & (day != F.month(timestamp))).alias(
                "ambiguous_dates"
            ),
            safe_divide(day_first_count, unambiguous_count).alias("day_first_share"),
            convention.alias("convention"),
        )
        .drop("key")
    )


def recoverable_numbers(raw_df: DataFrame) -> DataFrame:
    """Return records whose quantity or price can be parsed only with ``free_form_numbers``.

    ``confirmed`` is true when the recovered quantity times price matches the stated total.
    """
    parse_failed = F.isnull(
        parse_number(F.col("cantidad")) * parse_number(F.col("precio_unitario"))
    )
    original_cols = {
        "cantidad_texto": F.col("cantidad"),
        "precio_texto": F.col("precio_unitario"),
        "stated_total": F.abs(parse_free_form_number(F.col("total"))),
    }
    totals_match = F.abs(F.col("stated_total") - F.col("total")) <= _TOTAL_TOLERANCE
    return (
        fix_numbers(
            raw_df.filter(parse_failed).withColumns(original_cols), free_form=True
        )
        .filter(F.isnotnull("total"))
        .select(
            ROW_ORDER,
            "cantidad_texto",
            "precio_texto",
            *NUMBER_FIELDS,
            F.coalesce(totals_match, F.lit(False)).alias("confirmed"),
        )
    )


def mismatched_totals(raw_df: DataFrame) -> DataFrame:
    """Return the valid sales whose stated total is missing or differs from the recomputed total."""
    stated_total = F.col("stated_total")
    difference = stated_total - F.col("total")
    finding = (
        F.when(stated_total.isNull(), "missing")
        .when(difference > _TOTAL_TOLERANCE, "overstated")
        .when(difference < -_TOTAL_TOLERANCE, "understated")
    )
    return (
        clean(
            raw_df.withColumn(
                "stated_total", null_if_infinite(parse_number(F.col("total")))
            )
        )
        .valid(stated_total)
        .filter(null_if_infinite(F.col("total")).isNotNull() & finding.isNotNull())
        .select(ROW_ORDER, "vendedor", stated_total, "total", finding.alias("finding"))
    )


def arrival_delays(raw_df: DataFrame) -> DataFrame:
    """Summarize days from sale to arrival for each month's valid sales: buckets, p95 and max."""
    delay, row_count = F.col("delay"), F.col("count")
    buckets = {
        "early": delay < 0,
        "on_time": delay.between(0, 1),
        "within_week": delay.between(2, 7),
        "within_month": delay.between(8, 30),
        "later": delay > 30,
    }
    delay_days = F.datediff(utc_date("received_at"), "fecha")
    histogram_df = (
        clean(raw_df)
        .valid("received_at")
        .groupBy(month_start("fecha").alias("month"), delay_days.alias("delay"))
        .count()
    )
    return (
        rank_histogram(histogram_df, ["month"], "delay")
        .groupBy(year_month("month").alias(PERIOD))
        .agg(
            F.sum(row_count).alias("row_count"),
            *(
                F.sum(cond.cast("int") * row_count).alias(name)
                for name, cond in buckets.items()
            ),
            exact_percentile("delay", 95).alias("p95_delay"),
            F.max(delay).alias("max_delay"),
        )
    )
