"""Normalize names for grouping and restore a single display name for each group."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.text import name_key
from tamiz.operators.joins import lookup_join
from tamiz.schema import DEFAULTS, NULL_PLACEHOLDER


def normalize_names(df: DataFrame, *columns: str) -> DataFrame:
    """Replace names with normalized keys, so that equality ignores case, accents and padding."""
    return df.withColumns({column: name_key(column) for column in columns})


def known_name(field: str) -> Column:
    """Return a text field's normalized key, or null if it is empty or a missing-value marker."""
    missing_values = ("", NULL_PLACEHOLDER, DEFAULTS.get(field, "").lower())
    return F.when(~name_key(field).isin(*missing_values), name_key(field)).alias(field)


def restore_display_names(
    report: DataFrame, source: DataFrame, *columns: str
) -> DataFrame:
    """Replace each ``normalize_names`` key with the spelling in ``source`` that sorts first."""
    result = report
    for column in columns:
        result = result.join(_display_name_lookup(source, column), column, "left")
        result = result.drop(column).withColumnRenamed("_shown", column)
    return result.select(*report.columns)


def restore_skewed_display_names(
    df: DataFrame, source: DataFrame, column: str
) -> DataFrame:
    """Restore display names with a skew-safe join, as one name may dominate unaggregated rows."""
    joined = lookup_join(df, _display_name_lookup(source, column), [column], "left")
    return joined.withColumn(column, F.col("_shown")).drop("_shown")


def _display_name_lookup(source: DataFrame, column: str) -> DataFrame:
    spellings = source.select(F.col(column).alias("_shown")).distinct()
    return spellings.groupBy(name_key("_shown").alias(column)).agg(
        F.min("_shown").alias("_shown")
    )
