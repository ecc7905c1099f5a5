"""Customer segmentation and repurchase prediction with Spark MLlib."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.operators.names import restore_display_names
from tamiz.reports.customers import RFM_MEASURES, customer_sales, rfm_measures
from tamiz.scratch import materialize


def segments(
    sales: DataFrame, today: date, n_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return ``rfm_measures`` with a ``segment`` from k-means on the standardized log measures."""
    customers = materialize(rfm_measures(sales, today))
    log_cols = [
        F.log1p(F.greatest(F.col(name).cast("double"), F.lit(0.0)))
        for name in RFM_MEASURES
    ]
    stats = customers.agg(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in log_cols)
    ).first()
    scaled_cols = [
        (col - mean) / stddev for col, (mean, stddev) in zip(log_cols, stats) if stddev
    ]
    if not scaled_cols:
        return customers.withColumn("segment", F.lit(0))
    features_df = customers.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )
    model = KMeans(
        k=n_segments, seed=seed, maxIter=50, tol=0.01, predictionCol="segment"
    ).fit(features_df)
    return model.transform(features_df).drop("features")


def repurchase_chances(sales: DataFrame, cutoff: date, horizon: int = 90) -> DataFrame:
    """Predict each customer's ``probability`` of buying in the ``horizon`` days after ``cutoff``.

    A logistic regression is trained on earlier snapshots whose labels were known by the cutoff: one
    and two horizons back, and one year back to capture seasonality.
    """
    lookback_days = sorted({0, horizon, 2 * horizon, max(365, horizon)})
    snapshots = materialize(
        _build_customer_features(sales, cutoff, lookback_days, horizon)
    )
    features_df = snapshots.withColumn("features", array_to_vector("features"))
    label = F.col("bought_again").cast("int")
    train_df = features_df.filter(F.col("back") > 0).withColumn("label", label)
    scoring_df = features_df.filter(F.col("back") == 0)

    n_examples, n_positives = train_df.agg(
        F.count("*"), F.count_if("bought_again")
    ).first()
    if 0 < n_positives < n_examples:
        model = LogisticRegression(regParam=0.01, tol=1e-4).fit(train_df)
        scoring_df = model.transform(scoring_df)
        probability = vector_to_array("probability")[1]
    else:
        probability = F.lit((n_positives + 1) / (n_examples + 2))
    predictions = scoring_df.select(
        "cliente_id",
        "recency_days",
        "bought_again",
        F.round(probability, 6).alias("probability"),
    )
    return restore_display_names(predictions, sales, "cliente_id")


def _build_customer_features(
    sales: DataFrame, cutoff: date, lookback_days: list[int], horizon: int
) -> DataFrame:
    """Build each customer's features and repurchase label as of ``back`` days before the cutoff."""
    age = F.col("age")
    past_age = F.when(age >= 0, age)

    def count_visits(days: int) -> Column:
        return F.count_if(past_age < days)

    measures = [
        F.min(past_age),
        F.max(past_age),
        F.count(past_age),
        count_visits(horizon),
        count_visits(365),
    ]
    return (
        customer_sales(sales)
        .select("cliente_id", "fecha")
        .distinct()
        .withColumn("back", F.explode(F.lit(lookback_days)))
        .withColumn("age", F.datediff(F.lit(cutoff), "fecha") - F.col("back"))
        .groupBy("cliente_id", "back")
        .agg(
            F.min(past_age).alias("recency_days"),
            F.bool_or(age.between(-horizon, -1)).alias("bought_again"),
            F.array(*map(F.log1p, measures)).alias("features"),
        )
        .filter(F.isnotnull("recency_days"))
    )
