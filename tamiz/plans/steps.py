"""Row-level transformations that convert a raw record's nine string fields to typed values."""

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.dates import parse_sale_time
from tamiz.functions.free_dates import parse_free_form_time
from tamiz.functions.numbers import line_total, parse_free_form_number, parse_number
from tamiz.functions.text import null_if_marker, strip, title_case
from tamiz.operators.validation import Rules, require_columns
from tamiz.schema import (
    DEFAULTS,
    FEED_FIELDS,
    NULL_PLACEHOLDER,
    SALE_FIELDS,
    TEXT_FIELDS,
)


@dataclass(frozen=True)
class CleaningOptions:
    """Options for parsing and validating a feed.

    ``null_as_text`` replaces null text with the string ``nan``, to match tables written by legacy
    loads. ``day_first`` parses ``03/04/2024`` as 3 April. ``free_form_dates`` also accepts month
    names, two-digit years, dot separators and time zone offsets. ``free_form_numbers`` also accepts
    decimal commas, currency symbols and units. ``extra_rules`` are applied to the cleaned values
    after the built-in rules.
    """

    null_as_text: bool = False
    day_first: bool = False
    free_form_dates: bool = False
    free_form_numbers: bool = False
    extra_rules: Rules = field(default_factory=dict)


def clean_text(rows: DataFrame, null_as_text: bool = False) -> DataFrame:
    """Convert null markers to null, trim text, title-case the region and add ``cells_changed``."""
    original_cols = {f"_{name}": null_if_marker(F.col(name)) for name in TEXT_FIELDS}
    cleaned_cols = {}
    for name in TEXT_FIELDS:
        value = F.col(f"_{name}")
        cleaned_cols[name] = strip(
            F.coalesce(value, F.lit(NULL_PLACEHOLDER)) if null_as_text else value
        )
    changed_flags = [~F.equal_null(name, f"_{name}") for name in TEXT_FIELDS]
    return (
        rows.withColumns(original_cols)
        .withColumns(cleaned_cols)
        .withColumn("region", title_case(F.col("region")))
        .withColumn("cells_changed", _count_true(changed_flags))
        .drop(*original_cols)
    )


def parse_dates(
    rows: DataFrame, day_first: bool = False, free_form: bool = False
) -> DataFrame:
    """Parse ``fecha`` as a wall-clock timestamp and flag unparseable values in ``date_failed``."""
    raw_date = F.col("fecha")
    timestamp = parse_sale_time(raw_date, day_first)
    if free_form:
        timestamp = F.coalesce(timestamp, parse_free_form_time(raw_date, day_first))
    parsed_df = rows.withColumns({"fecha": timestamp, "_fecha": raw_date})
    parse_failed = F.isnull("fecha") & null_if_marker(F.col("_fecha")).isNotNull()
    return parsed_df.withColumn("date_failed", parse_failed).drop("_fecha")


def fix_numbers(rows: DataFrame, free_form: bool = False) -> DataFrame:
    """Parse quantity and price, and recompute the total.

    Negative quantities are replaced by their absolute value and flagged in ``was_negative``.
    """
    quantity = F.col("cantidad")
    price = F.col("precio_unitario")
    parse = parse_free_form_number if free_form else parse_number
    return (
        rows.withColumns({"cantidad": parse(quantity), "precio_unitario": parse(price)})
        .withColumn("was_negative", F.coalesce(quantity < 0, F.lit(False)))
        .withColumn("cantidad", F.abs(quantity))
        .withColumn("total", line_total(quantity, price))
    )


def fill_defaults(rows: DataFrame) -> DataFrame:
    """Fill null sellers and customers with their default values."""
    return rows.fillna(DEFAULTS)


def normalize(
    raw_df: DataFrame, options: CleaningOptions = CleaningOptions()
) -> DataFrame:
    """Apply all steps in order, adding their flags and ``null_cells`` (counted before defaults)."""
    require_columns(raw_df, FEED_FIELDS)
    return (
        raw_df.withColumns({name: F.col(name).cast("string") for name in FEED_FIELDS})
        .transform(clean_text, options.null_as_text)
        .transform(parse_dates, options.day_first, options.free_form_dates)
        .transform(fix_numbers, options.free_form_numbers)
        .withColumn("null_cells", _count_true([F.isnull(name) for name in SALE_FIELDS]))
        .transform(fill_defaults)
    )


def _count_true(flags: list[Column]) -> Column:
    first, *rest = (flag.cast("int") for flag in flags)
    return sum(rest, first)
