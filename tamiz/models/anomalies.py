"""Anomaly scoring for sales, based on their surprisal relative to historical sales."""

import math
import sys

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.operators.joins import lookup_join, estimate_memory_bytes
from tamiz.operators.names import known_name
from tamiz.operators.ordered import running_totals
from tamiz.schema import ROW_ORDER, TEXT_FIELDS
from tamiz.scratch import materialize

# Pseudocount for smoothing conditional frequencies toward the marginal frequency. Also the minimum
# number of sales a product needs before its own deciles are used as the baseline.
_PRIOR_SALES = 5

# Maps each categorical feature to the column it is conditioned on.
_CATEGORICAL_FEATURES = {
    "producto": None,
    "categoria": "producto",
    "region": "cliente_id",
    "vendedor": "region",
}
_OBSERVATION_KEY = ("aspect", "given", "value")
_PRODUCT_KEY = ("producto", "categoria")

# Numeric features are compared on a log2 scale. Their standard deviation is estimated from the
# interdecile range assuming normality, and floored at 0.5 so that discounts are not flagged.
_NUMERIC_FEATURES = ("cantidad", "precio_unitario")
_INTERDECILE_SIGMAS = 2.563
_MIN_SPREAD = 0.5


def anomaly_scores(feed: DataFrame, sales: DataFrame) -> DataFrame:
    """Add ``anomaly_score``, ``main_cause`` and ``anomaly_rank`` to each clean feed row.

    Each feature is scored separately. Product, category given product, region given customer and
    seller given region are scored by their smoothed frequencies in ``sales``. Quantity and price
    are scored by their uncapped distance from the product's median. The anomaly score sums each
    feature's excess surprisal in bits, and the main cause is the largest contributor. Missing
    values do not contribute to the score.
    """
    feed = materialize(feed, compact=True)
    history = materialize(_normalise_features(sales))
    observed = materialize(_normalise_features(feed, ROW_ORDER), compact=True)
    surprisals = {
        feature: F.col(f"{feature}_bits")
        for feature in (*_CATEGORICAL_FEATURES, *_NUMERIC_FEATURES)
    }
    causes = [
        F.when(
            bits.isNotNull(),
            F.struct(bits.alias("bits"), F.lit(feature).alias("aspect")),
        )
        for feature, bits in surprisals.items()
    ]
    total = sum(F.coalesce(bits, F.lit(0)) for bits in surprisals.values())
    scores = _compute_surprisal(observed, history).select(
        ROW_ORDER,
        total.cast("decimal(18,4)").alias("bits"),
        F.greatest(*causes)["aspect"].alias("main_cause"),
    )
    materialized_scores = materialize(scores, compact=True)
    ranked = running_totals(
        materialized_scores.withColumn("normality", -F.col("bits")),
        keys=[],
        order=["normality", ROW_ORDER],
        sums={"anomaly_rank": F.lit(1)},
    )
    score = F.col("bits").cast("double").alias("anomaly_score")
    return feed.join(
        ranked.select(ROW_ORDER, score, "main_cause", "anomaly_rank"), ROW_ORDER
    )


def _normalise_features(rows: DataFrame, *keep: str) -> DataFrame:
    """Normalize text fields to keys, null out placeholders, and log2-transform numeric features."""

    def log_transform(field: str) -> Column:
        amount = F.col(field).cast("double")
        return F.when(
            amount > 0, F.log2(F.least(amount, F.lit(sys.float_info.max)))
        ).alias(field)

    return rows.select(
        *keep, *map(known_name, TEXT_FIELDS), *map(log_transform, _NUMERIC_FEATURES)
    )


def _compute_surprisal(observed: DataFrame, history: DataFrame) -> DataFrame:
    """Add a ``<feature>_bits`` column per feature, null where the feature cannot be scored.

    Each distinct observation is scored once and joined back through three lookups. Unneeded text
    columns are pruned along the way, so each sale stays one narrow row even when the lookups are
    too large to broadcast.
    """
    observations = materialize(
        _explode_categorical_features(observed).distinct(), compact=True
    )
    scores = materialize(_categorical_surprisal(observations, history), compact=True)

    def join_categorical_scores(
        rows: DataFrame, base: DataFrame, *features: str
    ) -> DataFrame:
        for name in features:
            keys = (
                {name: "value", _CATEGORICAL_FEATURES[name]: "given"}
                if _CATEGORICAL_FEATURES[name]
                else {name: "value"}
            )
            lookup = scores.filter(F.col("aspect") == name).select(
                *(F.col(column).alias(key) for key, column in keys.items()),
                F.col("bits").alias(f"{name}_bits"),
            )
            rows = lookup_join(
                rows, lookup, list(keys), "left", estimate_memory_bytes(lookup), base
            )
        return rows

    products = materialize(observed.select(*_PRODUCT_KEY).distinct())
    product_stats = _with_amount_deciles(
        join_categorical_scores(products, products, *_PRODUCT_KEY), products, history
    )
    rows = lookup_join(observed, product_stats, _PRODUCT_KEY, "left")
    for feature in _NUMERIC_FEATURES:
        deciles = F.col(f"usual_{feature}")
        stddev = F.greatest(
            (deciles[2] - deciles[0]) / _INTERDECILE_SIGMAS, F.lit(_MIN_SPREAD)
        )
        z_score = (F.col(feature) - deciles[1]) / stddev
        rows = rows.withColumn(
            f"{feature}_bits", _soft_floor((z_score**2 - 1) / math.log(4))
        )
    return join_categorical_scores(rows, observed, "vendedor", "region")


def _soft_floor(bits: Column) -> Column:
    """Apply a base-2 softplus so that typical features cannot cancel out an anomalous one.

    The result is cast to decimal so that sums do not depend on the order of their terms.
    """
    return (F.greatest(bits, F.lit(0)) + F.log2(1 + F.pow(2, -F.abs(bits)))).cast(
        "decimal(14,4)"
    )


def _with_amount_deciles(
    rows: DataFrame, base: DataFrame, history: DataFrame
) -> DataFrame:
    """Add ``usual_<feature>``: the product's p10, p50 and p90, falling back to global values."""
    unpivoted = history.unpivot("producto", list(_NUMERIC_FEATURES), "aspect", "value")
    amounts = unpivoted.filter(F.isnotnull("value"))
    deciles = F.percentile_approx("value", [0.1, 0.5, 0.9], 1000)
    global_deciles = dict(amounts.groupBy("aspect").agg(deciles).collect())
    product_deciles = amounts.groupBy("aspect", "producto").agg(
        F.when(F.count("producto") >= _PRIOR_SALES, deciles).alias("own")
    )
    by_product = product_deciles.groupBy("producto").agg(
        *(
            F.max(F.when(F.col("aspect") == feature, F.col("own"))).alias(
                f"usual_{feature}"
            )
            for feature in _NUMERIC_FEATURES
        )
    )
    rows = lookup_join(rows, by_product, ["producto"], "left", base=base)
    for feature in _NUMERIC_FEATURES:
        fallback = F.lit(global_deciles.get(feature)).cast("array<double>")
        rows = rows.withColumn(
            f"usual_{feature}", F.coalesce(f"usual_{feature}", fallback)
        )
    return rows


def _categorical_surprisal(observations: DataFrame, history: DataFrame) -> DataFrame:
    frequencies = materialize(
        _explode_categorical_features(history).groupBy(*_OBSERVATION_KEY).count()
    )
    joint_counts = frequencies.filter(F.isnotnull("given"))
    context_counts = joint_counts.groupBy("aspect", "given").agg(
        F.sum("count").alias("with_given")
    )
    value_counts = frequencies.groupBy("aspect", "value").agg(
        F.sum("count").alias("with_value")
    )
    with_counts = observations
    for counts in (joint_counts, context_counts, value_counts):
        keys = [name for name in _OBSERVATION_KEY if name in counts.columns]
        with_counts = lookup_join(with_counts, counts, keys, "left", base=observations)

    def mean_log_count(counts: DataFrame, count_col: str) -> DataFrame:
        """Return the count-weighted mean of log2(count). Entropies are differences of these."""
        mean = F.sum(F.col(count_col) * F.log2(count_col)) / F.sum(count_col)
        return counts.groupBy("aspect").agg(mean.alias(f"log_{count_col}"))

    feature_stats = value_counts.groupBy("aspect").agg(
        F.sum("with_value").alias("sales")
    )
    for counts in (joint_counts, context_counts, value_counts):
        feature_stats = feature_stats.join(
            mean_log_count(counts, counts.columns[-1]), "aspect", "left"
        )

    sales = F.col("sales")
    context_count = F.col("with_given")
    prior = (F.col("with_value") + 0.5) / (sales + 1)
    probability = (F.col("count") + _PRIOR_SALES * prior) / (
        context_count + _PRIOR_SALES
    )
    # Expected surprisal moves from the marginal to the conditional entropy as context count grows.
    expected_bits = (
        context_count * (F.col("log_with_given") - F.col("log_count"))
        + _PRIOR_SALES * (F.log2(sales) - F.col("log_with_value"))
    ) / (context_count + _PRIOR_SALES)
    return (
        with_counts.join(F.broadcast(feature_stats), "aspect")
        .fillna(0)
        .select(
            *_OBSERVATION_KEY,
            _soft_floor(-F.log2(probability) - expected_bits).alias("bits"),
        )
    )


def _explode_categorical_features(rows: DataFrame) -> DataFrame:
    """Return one row per sale and non-null categorical feature."""

    def to_struct(name: str, given: str | None) -> Column:
        fields = (F.lit(name), F.col(given) if given else F.lit(None), F.col(name))
        return F.struct(
            *(
                field.cast("string").alias(alias)
                for field, alias in zip(fields, _OBSERVATION_KEY)
            )
        )

    observations = F.array(
        *(to_struct(name, given) for name, given in _CATEGORICAL_FEATURES.items())
    )
    return rows.select(F.inline(observations)).filter(F.isnotnull("value"))
