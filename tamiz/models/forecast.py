"""Forecast daily units per category with a multiplicative level, weekday and seasonality model."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.numbers import safe_divide, sum_counts
from tamiz.operators.names import normalize_names, restore_display_names
from tamiz.scratch import materialize

# Exactly 52 weeks, so that year-over-year comparisons use the same weekday.
_SEASONAL_PERIOD_DAYS = 364
# Number of sales at which the category and global seasonal factors are weighted equally.
_SEASONALITY_PRIOR_SALES = 300


def forecast_units(sales: DataFrame, cutoff: date, days: int = 28) -> DataFrame:
    """Return forecast and actual daily units per category for the ``days`` after ``cutoff``.

    Only sales up to ``cutoff`` inform the forecast. The level is the category's daily mean over the
    last year, and weekday factors are pooled across categories. The seasonal factor compares the
    same period last year with the year preceding it, so it also captures growth. Categories with
    few sales are shrunk toward the global seasonal factor.
    """
    aggregations = [F.sum("units").alias("units"), F.sum("sales").alias("sales")]
    daily_by_raw_name = (
        sales.withColumns({"units": F.col("cantidad"), "sales": F.lit(1)})
        .groupBy("categoria", "fecha")
        .agg(*aggregations)
    )
    daily = materialize(
        normalize_names(daily_by_raw_name, "categoria")
        .groupBy("categoria", "fecha")
        .agg(*aggregations)
    )
    age, days_ahead = F.col("age"), F.col("ahead")
    history = daily.withColumn("age", F.datediff(F.lit(cutoff), "fecha")).filter(
        age >= 0
    )

    in_seasonal_window = age.between(
        _SEASONAL_PERIOD_DAYS - days, _SEASONAL_PERIOD_DAYS - 1
    )
    in_baseline_year = age.between(_SEASONAL_PERIOD_DAYS, 2 * _SEASONAL_PERIOD_DAYS - 1)
    seasonal_factor = safe_divide(
        _total("units", in_seasonal_window) / days,
        _total("units", in_baseline_year) / _SEASONAL_PERIOD_DAYS,
    )
    weekday_factors = [
        7 * safe_divide(_total("units", age % 7 == day), F.sum("units"))
        for day in range(7)
    ]
    global_stats = history.filter(age < 2 * _SEASONAL_PERIOD_DAYS).agg(
        F.struct(
            (F.max(age) + 1).alias("span"),
            seasonal_factor.alias("season"),
            F.array(*weekday_factors).alias("weekdays"),
        )
    )
    sample_size = _total("sales", in_seasonal_window)
    category_stats = history.groupBy("categoria").agg(
        _total("units", age < _SEASONAL_PERIOD_DAYS).alias("last_year"),
        F.when(F.max(age) >= 2 * _SEASONAL_PERIOD_DAYS - days, seasonal_factor).alias(
            "own_season"
        ),
        (sample_size / (sample_size + _SEASONALITY_PRIOR_SALES)).alias("trust"),
    )
    forecast = (
        category_stats.withColumn("common", global_stats.scalar())
        .withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(days))))
        .withColumn("fecha", F.date_add(F.lit(cutoff), days_ahead))
        .join(daily, ["categoria", "fecha"], "left")
        .select(
            "categoria",
            "fecha",
            F.coalesce("units", F.lit(0)).alias("actual_units"),
            _expected_units(days).alias("forecast_units"),
        )
    )
    return restore_display_names(forecast, sales, "categoria")


def _expected_units(days: int) -> Column:
    """Build the forecast expression. Seasonality applies only with about two years of history."""
    global_stats = F.col("common")
    level = F.col("last_year") / F.least(
        global_stats["span"], F.lit(_SEASONAL_PERIOD_DAYS)
    )
    weekday_factor = global_stats["weekdays"][F.pmod(-F.col("ahead"), 7)]
    blended_factor = global_stats["season"] + F.col("trust") * (
        F.col("own_season") - global_stats["season"]
    )
    seasonal_factor = F.when(
        global_stats["span"] > 2 * _SEASONAL_PERIOD_DAYS - days,
        F.coalesce(blended_factor, global_stats["season"]),
    )
    return F.greatest(
        level * weekday_factor * F.coalesce(seasonal_factor, F.lit(1.0)), F.lit(0.0)
    )


def _total(column: str, condition: Column) -> Column:
    return sum_counts(F.when(condition, F.col(column)))
