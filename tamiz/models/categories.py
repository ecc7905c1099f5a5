"""Predict a sale's category with a decision list (Yarowsky, ACL 1994).

Each rule maps a feature, such as a word in the product name, to its most frequent category.
A sale is assigned the category and confidence of its highest-confidence matching rule.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.numbers import null_if_infinite
from tamiz.functions.text import name_key
from tamiz.operators.joins import lookup_join
from tamiz.operators.names import normalize_names, restore_skewed_display_names
from tamiz.schema import NULL_PLACEHOLDER
from tamiz.scratch import materialize

_ITEM_KEY = ["producto", "price_band"]


def fit_category_model(sales: DataFrame) -> DataFrame:
    """Return the most frequent ``categoria`` and its smoothed confidence per feature (``clue``)."""
    examples = normalize_names(
        _with_price_band(sales).groupBy(*_ITEM_KEY, "categoria").count(), "categoria"
    )
    votes = F.col("votes")
    rules = (
        examples.filter(~F.col("categoria").isin("", NULL_PLACEHOLDER))
        .select(F.explode(_extract_features()).alias("clue"), "categoria", "count")
        .groupBy("clue", "categoria")
        .agg(F.sum("count").alias("votes"))
        .groupBy("clue")
        .agg(
            F.max_by("categoria", F.struct(votes, "categoria")).alias("categoria"),
            (F.max(votes) / (F.sum(votes) + 1)).alias("confidence"),
        )
    )
    return restore_skewed_display_names(rules, sales, "categoria")


def predict_categories(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``predicted_category`` and ``confidence``, using only the product name and price."""
    df = materialize(_with_price_band(df))
    features = (
        df.select(*_ITEM_KEY)
        .distinct()
        .withColumn("clue", F.explode(_extract_features()))
    )
    predictions = (
        lookup_join(features, rules, ["clue"])
        .groupBy(*_ITEM_KEY)
        .agg(
            F.max_by("categoria", F.struct("confidence", "clue")).alias(
                "predicted_category"
            ),
            F.max("confidence").alias("confidence"),
        )
    )
    return lookup_join(df, predictions, _ITEM_KEY, "left").drop("price_band")


def _with_price_band(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "price_band", F.floor(2 * F.log2(null_if_infinite(F.col("precio_unitario"))))
    )


def _extract_features() -> Column:
    """Build the feature array: product name, its words, price band and a catch-all feature.

    Each word also contributes its prefix and suffix, so a typo usually leaves one of them intact.
    """
    name = name_key("producto")
    words = F.regexp_extract_all(name, F.lit(r"[\p{L}\d]+"), 0)

    def extract_word_features(word: Column) -> Column:
        prefix = F.left(word, F.lit(4))
        suffix = F.right(word, F.lit(4))
        return F.array(word, F.concat(prefix, F.lit("-")), F.concat(F.lit("-"), suffix))

    price_band = F.concat_ws("", F.lit("$"), F.col("price_band").cast("string"))
    item_features = F.array(F.concat(F.lit("="), name), price_band, F.lit("*"))
    return F.array_union(
        item_features, F.flatten(F.transform(words, extract_word_features))
    )
