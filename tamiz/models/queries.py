"""Query entry points that fit each model on a snapshot's stored sales."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.models.anomalies import anomaly_scores
from tamiz.models.baskets import find_frequent_itemsets
from tamiz.models.categories import fit_category_model, predict_categories
from tamiz.models.customers import repurchase_chances, segments
from tamiz.models.forecast import forecast_units
from tamiz.models.price_index import price_index
from tamiz.models.recommendations import recommend
from tamiz.models.rule_mining import suggest_rules
from tamiz.plans.cleaning import clean
from tamiz.plans.steps import normalize
from tamiz.schema import ROW_ORDER
from tamiz.sources.snapshot import SNAPSHOT_DATE, read_feed, read_sales


def monthly_price_index(spark: SparkSession, snapshot: str) -> DataFrame:
    """Compute the monthly price index, holding the product mix constant."""
    return price_index(read_sales(spark, snapshot))


def frequent_product_sets(spark: SparkSession, snapshot: str) -> DataFrame:
    """Find sets of products that are frequently bought together, with their lift."""
    return find_frequent_itemsets(read_sales(spark, snapshot))


def predict_category(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the predicted and stated category for each valid feed row."""
    feed = clean(read_feed(spark, snapshot)).valid()
    stated_category = F.col("categoria").alias("stated_category")
    inputs = feed.select(ROW_ORDER, stated_category, "producto", "precio_unitario")
    model = fit_category_model(read_sales(spark, snapshot))
    return predict_categories(inputs, model).drop("producto", "precio_unitario")


def forecast_category_units(
    spark: SparkSession, snapshot: str, cutoff: date = date(2025, 10, 31)
) -> DataFrame:
    """Return forecast and actual daily units per category for the four weeks after ``cutoff``."""
    return forecast_units(read_sales(spark, snapshot), cutoff)


def segment_customers(
    spark: SparkSession, snapshot: str, today: date = SNAPSHOT_DATE
) -> DataFrame:
    """Cluster customers into five segments by recency, frequency and monetary value (RFM)."""
    return segments(read_sales(spark, snapshot), today)


def predict_repurchase(
    spark: SparkSession, snapshot: str, cutoff: date = date(2025, 9, 30)
) -> DataFrame:
    """Predict each customer's probability of repurchasing within 90 days of ``cutoff``."""
    return repurchase_chances(read_sales(spark, snapshot), cutoff)


def recommend_products(
    spark: SparkSession, snapshot: str, cutoff: date = date(2025, 6, 30)
) -> DataFrame:
    """Recommend five products per customer, excluding those they had purchased by ``cutoff``."""
    return recommend(read_sales(spark, snapshot), cutoff)


def score_sale_anomalies(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rank valid feed rows by anomaly score and report each row's top contributing field."""
    feed = clean(read_feed(spark, snapshot)).materialized()
    return anomaly_scores(feed.valid(), read_sales(spark, snapshot))


def suggest_validation_rules(spark: SparkSession, snapshot: str) -> DataFrame:
    """Infer validation rules from stored sales and evaluate them against all feed records."""
    feed = normalize(read_feed(spark, snapshot)).withColumn(
        "fecha", F.col("fecha").cast("date")
    )
    return suggest_rules(read_sales(spark, snapshot), feed)
