"""Tests for exact models (against brute force) and predictive models (on held-out sales)."""

import math
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tamiz.models import queries
from tamiz.models.anomalies import anomaly_scores
from tamiz.models.baskets import find_frequent_itemsets
from tamiz.models.customers import repurchase_chances
from tamiz.models.forecast import forecast_units
from tamiz.models.price_index import price_index
from tamiz.models.recommendations import recommend
from tamiz.models.rule_mining import suggest_rules
from tamiz.operators.names import normalize_names
from tamiz.quality.queries import product_spelling_clusters
from tamiz.sources.snapshot import read_sales
from tamiz.sql_checks import load_check_statements
from tests.brute_force import components, edit_distance
from tests.compare import assert_same_rows, query_duckdb, records, sorted_tuples

SQL = load_check_statements()


def named_sales(snapshot: str) -> pd.DataFrame:
    return pd.DataFrame(query_duckdb(snapshot, SQL["named_sales"]))


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_spelling_clusters_match_brute_force(spark, snapshot):
    counts = Counter(
        row["producto"].strip(" ").lower()
        for row in query_duckdb(snapshot, "FROM ventas")
    )
    del counts[""]
    # One edit changes the character set by at most two, so most distance computations can be skipped.
    candidate_pairs = (
        pair
        for pair in combinations(counts, 2)
        if len(set(pair[0]) ^ set(pair[1])) <= 2
    )
    edges = [pair for pair in candidate_pairs if edit_distance(*pair) == 1]
    expected = []
    for cluster in components([*edges, *zip(counts, counts)]):
        canonical = min(cluster, key=lambda spelling: (-counts[spelling], spelling))
        row_count = sum(counts[spelling] for spelling in cluster)
        expected += [
            (name, counts[name], canonical, len(cluster), row_count) for name in cluster
        ]
    assert sorted_tuples(product_spelling_clusters(spark, snapshot)) == sorted(expected)


def test_price_index_matches_dense_least_squares(spark, snapshot):
    sales = named_sales(snapshot).query("precio_unitario > 0")
    month_dummies = pd.get_dummies(sales.periodo)
    design_matrix = np.hstack([month_dummies, pd.get_dummies(sales.producto)]).astype(
        float
    )
    effects = np.linalg.lstsq(
        design_matrix, np.log(sales.precio_unitario.astype(float)), rcond=None
    )[0]
    base_effect = effects[month_dummies.sum().argmax()]
    expected = [
        {
            "periodo": month,
            "row_count": row_count,
            "price_index": 100 * math.exp(effect - base_effect),
        }
        for (month, row_count), effect in zip(month_dummies.sum().items(), effects)
    ]
    assert_same_rows(records(queries.monthly_price_index(spark, snapshot)), expected)


def test_price_index_links_months_transitively_and_skips_disconnected_months(spark):
    sales = spark.sql("""
        SELECT make_date(2024, mes, 1) AS fecha, producto, precio_unitario
        FROM VALUES (1, 'a', 10), (1, 'a', 10), (2, 'A', 20), (2, 'b', 4), (3, 'b', 6), (5, 'c', 1),
                    (6, 'c', 2) t(mes, producto, precio_unitario)
    """)
    indexes = [index for *_, index in sorted_tuples(price_index(sales))]
    assert indexes == pytest.approx([100, 200, 300, None, None])


def test_frequent_itemsets_match_brute_force(spark, snapshot):
    baskets = defaultdict(set)
    for sale in query_duckdb(
        snapshot, f"FROM ({SQL['named_sales']}) WHERE has_customer"
    ):
        baskets[sale["cliente_id"], sale["fecha"], sale["vendedor"]].add(
            sale["producto"]
        )
    counts = Counter()
    for products in baskets.values():
        for size in (1, 2, 3, 4):
            counts.update(combinations(sorted(products), size))
    support = {itemset: count / len(baskets) for itemset, count in counts.items()}
    expected = [
        {
            "productos": " | ".join(itemset),
            "set_size": len(itemset),
            "tickets": count,
            "support": support[itemset],
            "lift": support[itemset]
            / math.prod(support[(product,)] for product in itemset),
        }
        for itemset, count in counts.items()
        if len(itemset) > 1 and count >= max(3, len(baskets) / 1000)
    ]
    assert_same_rows(records(queries.frequent_product_sets(spark, snapshot)), expected)


def test_frequent_itemsets_respect_max_size_on_large_baskets(spark):
    sales = spark.range(3 * 40).selectExpr(
        "string(id % 3) AS cliente_id",
        "string(id div 3) AS producto",
        "date'2024-01-01' AS fecha",
        "string(NULL) AS vendedor",
    )
    assert find_frequent_itemsets(sales, max_size=2).count() == math.comb(40, 2)


def test_predict_category_generalizes_to_unseen_products(spark, medium_snapshot):
    predictions = pd.DataFrame(
        records(queries.predict_category(spark, medium_snapshot))
    )
    sql = f"""
        WITH stored AS (
            SELECT *, rtrim(lower(strip_accents(COLUMNS(['producto', 'categoria'])))) AS '\\0_key'
            FROM ({SQL["named_sales"]}) WHERE categoria NOT IN ('', 'nan'))
        SELECT row_order, shown,
               lower(strip_accents(producto)) NOT IN (SELECT producto_key FROM stored) AS unseen
        FROM ({SQL["clean_sales"]})
        JOIN (SELECT DISTINCT categoria_key, categoria AS shown FROM stored)
          ON categoria_key = lower(strip_accents(categoria))
    """
    labeled_df = pd.DataFrame(query_duckdb(medium_snapshot, sql)).merge(predictions)
    is_correct = labeled_df.shown == labeled_df.predicted_category
    assert is_correct.mean() > 0.95
    assert is_correct[labeled_df.unseen].mean() > 0.85


def test_forecast_beats_seasonal_naive_baseline(spark, medium_snapshot):
    units = named_sales(medium_snapshot).groupby(["categoria", "fecha"]).cantidad.sum()
    forecast = pd.DataFrame(
        records(queries.forecast_category_units(spark, medium_snapshot))
    )
    keys = list(zip(forecast.categoria, forecast.fecha))
    baseline = [
        units.get((category, day - timedelta(weeks=math.ceil(day.day / 7))), 0)
        for category, day in keys
    ]

    assert set(forecast.groupby("categoria").fecha.nunique()) == {28}
    assert list(forecast.actual_units) == [units.get(key, 0) for key in keys]
    error = np.linalg.norm(forecast.actual_units - forecast.forecast_units)
    assert error < np.linalg.norm(forecast.actual_units - baseline)
    assert forecast.forecast_units.sum() == pytest.approx(
        forecast.actual_units.sum(), rel=0.2
    )


@pytest.mark.parametrize("size", ["small_snapshot", "medium_snapshot"])
def test_segments_have_low_within_cluster_variance(spark, request, size):
    snapshot_dir = request.getfixturevalue(size)
    customers = pd.DataFrame(records(queries.segment_customers(spark, snapshot_dir)))
    log_rfm = np.log1p(
        customers[["recency_days", "frequency", "monetary"]].astype(float)
    )
    features = (log_rfm - log_rfm.mean()) / log_rfm.std(ddof=0)
    centroids = features.groupby(customers.segment).mean()
    squared_distances = ((features.values[:, None] - centroids.values) ** 2).sum(axis=2)

    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (squared_distances.argmin(axis=1) == customers.segment).mean() >= 0.95
    assert (
        squared_distances[customers.index, customers.segment].sum()
        <= 0.35 * features.size
    )


def test_repurchase_probabilities_are_competitive_with_baselines(
    spark, medium_snapshot
):
    customers = pd.DataFrame(
        records(queries.predict_repurchase(spark, medium_snapshot))
    )
    probabilities = customers.probability
    labels = customers.bought_again
    recency_auc = area_under_curve(-customers.recency_days, labels)
    assert area_under_curve(probabilities, labels) >= recency_auc - 0.03
    assert ((probabilities - labels) ** 2).mean() < labels.var(ddof=0)


def test_recommendations_beat_popularity_baseline(spark, medium_snapshot):
    sales = named_sales(medium_snapshot).query("has_customer == True")
    is_past = sales.fecha <= date(2025, 6, 30)
    history = sales[is_past].groupby("cliente_id").producto.agg(set)
    holdout = sales[~is_past].groupby("cliente_id").producto.agg(set)
    buyer_counts = sales[is_past].groupby("producto").cliente_id.nunique()
    best_sellers = list(buyer_counts.sort_values(ascending=False, kind="stable").index)
    recommendations = pd.DataFrame(
        records(queries.recommend_products(spark, medium_snapshot))
    )
    recommended = recommendations.groupby("cliente_id").producto.agg(set)

    def count_hits(candidates: dict) -> int:
        return sum(
            not holdout.get(customer, set()).isdisjoint(candidates[customer])
            for customer in history.index
        )

    assert all(
        len(recommended[customer] - purchased) == 5
        for customer, purchased in history.items()
    )
    baseline = {
        customer: [name for name in best_sellers if name not in purchased][:5]
        for customer, purchased in history.items()
    }
    assert count_hits(recommended) > 1.5 * count_hits(baseline)


def test_recommendations_match_brute_force_scoring(spark, snapshot):
    sales = named_sales(snapshot).query("has_customer == True")
    sales = sales[sales.fecha <= date(2025, 6, 30)].assign(
        categoria=sales.producto.str.len() % 3
    )
    purchase_counts = pd.crosstab(sales.cliente_id, sales.producto)
    category = sales.groupby("producto").categoria.first()
    buyers = (purchase_counts > 0).sum()
    affinity = purchase_counts.T.groupby(category).transform("sum").T
    scores = (
        affinity * buyers / buyers.groupby(category).transform("sum")
        + 3 * buyers / buyers.sum()
    )
    scores = scores.where(purchase_counts == 0)

    df = spark.createDataFrame(sales[["cliente_id", "producto", "categoria", "fecha"]])
    recommended_scores = defaultdict(list)
    for customer, _, product in sorted_tuples(recommend(df, date(2025, 6, 30))):
        recommended_scores[customer].append(scores.at[customer, product])
    for customer, row in scores.iterrows():
        assert recommended_scores[customer] == pytest.approx(
            list(row.dropna().nlargest(5))
        )


@pytest.mark.parametrize("model", [forecast_units, repurchase_chances, recommend])
def test_future_sales_do_not_leak_into_predictions(spark, small_snapshot, model):
    cutoff = date(2025, 6, 30)
    sales = normalize_names(
        read_sales(spark, small_snapshot), "cliente_id", "producto", "categoria"
    )
    with_future, without_future = (
        records(model(df, cutoff).drop("actual_units", "bought_again"))
        for df in (sales, sales.where(F.col("fecha") <= cutoff))
    )
    assert_same_rows(with_future, without_future)


def test_injected_anomalies_rank_high_with_correct_cause(spark, medium_snapshot):
    sales = read_sales(spark, medium_snapshot)
    feed = sales.where("id % 10 = 0").withColumnRenamed("id", "row_order")
    # Inject each synthetic fault into every 50th held-out sale. A null region is not an anomaly.
    faults = {
        "precio_unitario": F.col("precio_unitario") * 100,
        "cantidad": F.when(F.col("row_order") < 5000, float("inf")).otherwise(1e6),
        "vendedor": F.lit("Nadie Conocido"),
        "region": F.lit(None),
    }
    faulty_field = F.get(F.lit(list(faults)), F.expr("int(row_order div 10 % 50)"))
    for field, value in faults.items():
        feed = feed.withColumn(
            field, F.when(faulty_field == field, value).otherwise(F.col(field))
        )
    feed = feed.withColumn("planted", F.coalesce(faulty_field, F.lit("nothing")))

    scored_df = pd.DataFrame(records(anomaly_scores(feed, sales.where("id % 10 > 0"))))

    assert scored_df.sort_values("anomaly_rank").anomaly_score.is_monotonic_decreasing
    rows_by_fault = dict(list(scored_df.groupby("planted")))
    for field in ("precio_unitario", "cantidad", "vendedor"):
        eval_df = pd.concat(
            [rows_by_fault[field], rows_by_fault["nothing"]], ignore_index=True
        )
        assert area_under_curve(eval_df.anomaly_score, eval_df.planted == field) > 0.9
        assert (rows_by_fault[field].main_cause == field).mean() > 0.8
    assert (
        rows_by_fault["cantidad"].anomaly_rank.max()
        < rows_by_fault["region"].anomaly_rank.min()
    )
    assert rows_by_fault["region"].anomaly_rank.median() > len(scored_df) / 4


def test_suggested_rules_accept_held_out_sales_and_detect_corrupted_field(
    spark, medium_snapshot
):
    sales = read_sales(spark, medium_snapshot)
    # Synthetic fault: replace the category of every held-out sale with a placeholder.
    feed = sales.where("id % 10 = 0").withColumn("categoria", F.lit("?"))
    rules = records(suggest_rules(sales.where("id % 10 > 0"), feed))

    kinds = {rule["kind"] for rule in rules}
    assert kinds == {"complete", "format", "value_set", "range", "dependency"}
    assert {rule["description"] for rule in rules if rule["feed_pass_rate"] < 0.9} == {
        "categoria has a common shape",
        "categoria is a common value",
        "producto determines categoria",
    }


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize(
    "query, holds",
    [
        (
            queries.predict_category,
            "predicted_category <> 'nan' AND confidence BETWEEN 0 AND 1",
        ),
        (queries.forecast_category_units, "forecast_units BETWEEN 0 AND 1e300"),
        (queries.segment_customers, "segment BETWEEN 0 AND 4"),
        (queries.predict_repurchase, "probability BETWEEN 0 AND 1"),
        (queries.score_sale_anomalies, "anomaly_score > 0 AND main_cause IS NOT NULL"),
        (queries.suggest_validation_rules, "feed_failures <= feed_rows"),
    ],
)
def test_models_handle_edge_case_rows(spark, odd_snapshot, query, holds):
    assert set(sorted_tuples(query(spark, odd_snapshot).selectExpr(holds))) == {(True,)}
