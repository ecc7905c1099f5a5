"""Infer validation rules from stored sales and evaluate them against a new feed."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.numbers import safe_divide, sum_counts
from tamiz.functions.text import value_pattern
from tamiz.operators.joins import lookup_join, estimate_memory_bytes
from tamiz.operators.names import normalize_names
from tamiz.schema import NUMBER_FIELDS, TEXT_FIELDS
from tamiz.scratch import materialize

_RULE_KEY = ["kind", "column_name", "description"]
_RANGED_FIELDS = ("fecha", *NUMBER_FIELDS)
_RANGE_QUANTILES = [0.001, 0.999]
_DEPENDENCIES = [
    ("producto", "categoria"),
    ("vendedor", "region"),
    ("cliente_id", "region"),
    ("cliente_id", "vendedor"),
]

# Minimum count and share of sales that a value needs to be considered common.
_MIN_SALES = 3
_MIN_SHARE = 0.0001


def suggest_rules(
    sales: DataFrame, feed: DataFrame, min_pass_rate: float = 0.95
) -> DataFrame:
    """Infer rules that meet ``min_pass_rate`` on stored sales and evaluate them on the feed.

    Candidates cover completeness, ranges, formats, value sets and functional dependencies. Every
    rule derives a ``value`` from the row, which must be common or, for a dependency, the most
    frequent value for its determinant (``given``). Dependency rules skip rows whose determinant
    has too little support in the stored sales.
    """
    quantiles = (F.percentile_approx(name, _RANGE_QUANTILES) for name in _RANGED_FIELDS)
    row_count, *field_bounds = sales.agg(F.count("*"), *quantiles).first()
    ranges = {
        name: bounds for name, bounds in zip(_RANGED_FIELDS, field_bounds) if bounds
    }

    stored_counts = materialize(_count_observations(sales, ranges))
    expected_values = materialize(
        _infer_expected_values(stored_counts, max(_MIN_SALES, _MIN_SHARE * row_count))
    )
    return (
        _evaluate_rules(stored_counts, expected_values, "stored")
        .filter(F.col("stored_pass_rate") >= min_pass_rate)
        .drop("stored_example")
        .join(
            _evaluate_rules(_count_observations(feed, ranges), expected_values, "feed"),
            _RULE_KEY,
            "left",
        )
    )


def _count_observations(df: DataFrame, ranges: dict[str, list]) -> DataFrame:
    """Count observed values per rule. Text values are aggregated before they are analyzed."""
    null, value = F.lit(None), F.col("value")
    observations = [
        _build_observation("value_set", name, null, F.col(name)) for name in TEXT_FIELDS
    ]
    for name, (low, high) in ranges.items():
        range_status = F.when(F.col(name).between(low, high), "inside")
        observations.append(
            _build_observation(
                "range", name, f"{low} <= {name} <= {high}", range_status
            )
        )
    for determinant, name in _DEPENDENCIES:
        description = f"{determinant} determines {name}"
        observations.append(
            _build_observation(
                "dependency", name, description, F.col(name), F.col(determinant)
            )
        )
    counts = (
        df.select(F.inline(F.array(*observations)))
        .groupBy(*_RULE_KEY, "given", "value")
        .count()
    )

    def build_text_observation(
        kind: str, expectation: str, observed_value: Column
    ) -> Column:
        name = F.col("column_name")
        return _build_observation(
            kind, name, F.concat_ws(" ", name, F.lit(expectation)), observed_value
        )

    text_rules = F.array(
        build_text_observation("value_set", "is a common value", value),
        build_text_observation("format", "has a common shape", value_pattern(value)),
        build_text_observation(
            "complete", "is not blank", F.when(value != "", "filled")
        ),
    )
    other_rule = F.array(F.struct(*_RULE_KEY, "given", "value"))
    rules = F.when(F.col("kind") == "value_set", text_rules).otherwise(other_rule)
    return normalize_names(counts, "given", "value").select(F.inline(rules), "count")


def _build_observation(
    kind: str,
    column_name: Column | str,
    description: Column | str,
    value: Column,
    determinant: Column | None = None,
) -> Column:
    fields = zip(
        [*_RULE_KEY, "given", "value"],
        [kind, column_name, description, determinant, value],
    )
    return F.struct(*(F.lit(field_value).alias(name) for name, field_value in fields))


def _infer_expected_values(observations: DataFrame, min_support: float) -> DataFrame:
    """Infer the ``expected`` value for each rule and lookup key with sufficient support."""
    threshold = F.when(_is_dependency(), _MIN_SALES).otherwise(min_support)
    return (
        observations.groupBy(*_RULE_KEY, _lookup_key(), "value")
        .agg(F.sum("count").alias("count"))
        .dropna()
        .filter(F.col("count") >= threshold)
        .groupBy("description", "subject")
        .agg(F.max_by("value", F.struct("count", "value")).alias("expected"))
    )


def _evaluate_rules(
    observations: DataFrame, expected_values: DataFrame, prefix: str
) -> DataFrame:
    """Return each rule's checked row count, failure count, pass rate and a frequent violation."""
    keyed_observations = observations.select("*", _lookup_key())
    join_keys = ["description", "subject"]
    is_failure = ~F.coalesce(F.col("value") == F.col("expected"), F.lit(False))
    row_count = F.sum("count")
    failure_count = sum_counts(F.when(is_failure, F.col("count")))
    example = F.concat_ws(" -> ", "given", "value")
    example_sort_key = F.when(
        is_failure & F.isnotnull("value"), F.struct("count", example)
    )
    return (
        lookup_join(
            keyed_observations,
            expected_values,
            join_keys,
            "left",
            estimate_memory_bytes(expected_values),
        )
        .filter(~_is_dependency() | F.isnotnull("expected"))
        .groupBy(*_RULE_KEY)
        .agg(
            row_count.alias(f"{prefix}_rows"),
            failure_count.alias(f"{prefix}_failures"),
            safe_divide(row_count - failure_count, row_count).alias(
                f"{prefix}_pass_rate"
            ),
            F.max_by(example, example_sort_key).alias(f"{prefix}_example"),
        )
    )


def _is_dependency() -> Column:
    return F.col("kind") == "dependency"


def _lookup_key() -> Column:
    """Return the lookup key: ``given`` for dependency rules, otherwise ``value``."""
    return (
        F.when(_is_dependency(), F.col("given"))
        .otherwise(F.col("value"))
        .alias("subject")
    )
