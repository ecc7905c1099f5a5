"""Tests that skew-safe operators match the equivalent plain window, join or brute-force search."""

from decimal import Decimal
from functools import partial
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tamiz.operators.components import connected_components
from tamiz.operators.dedup import keep_first
from tamiz.operators.edit_distance import nearest_within_two_edits, one_edit_edges
from tamiz.operators.joins import lookup_join, salted_join
from tamiz.operators.ordered import (
    exact_median,
    exact_percentile,
    add_row_numbers,
    rank_histogram,
    running_totals,
)
from tests.brute_force import components, edit_distance
from tests.compare import sorted_tuples


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where half the rows share one hot key and some have a null key."""
    key = F.expr(
        "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id % 7 > 0 THEN string(id % 23) END"
    )
    return spark.range(600, numPartitions=6).select(
        "id", key.alias("key"), F.hash("id").alias("n")
    )


def generate_random_words(seed: int, count: int, longest: int) -> list[str]:
    rng = Random(seed)
    words = (
        "".join(rng.choices("abÑ🎁", k=rng.randint(0, longest))) for _ in range(count)
    )
    return sorted(set(words))


def test_keep_first_preserves_nulls_in_first_row(spark):
    rows = [(3, None, "late"), (1, None, None), (2, "k", "only")]
    df = spark.createDataFrame(rows, "n int, key string, note string")
    deduplicated_df = keep_first(df, ["key"], "n", {"copies": F.count("*")})
    assert sorted_tuples(deduplicated_df) == [(1, None, None, 2), (2, "k", "only", 1)]


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, how):
    lookup_df = spark.sql(
        "SELECT * FROM VALUES ('hot', 1), ('hot', 2), (NULL, 3), ('5', 4) t(key, v)"
    )
    expected_df = skewed.join(
        lookup_df, skewed.key.eqNullSafe(lookup_df.key), how
    ).drop(lookup_df.key)
    assert sorted_tuples(lookup_join(skewed, lookup_df, ["key"], how)) == sorted_tuples(
        expected_df
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("join", [lookup_join, partial(salted_join, counted="count")])
def test_join_spreads_hot_key_across_partitions(skewed, join):
    joined_df = join(skewed, skewed.groupBy("key").count(), ["key"])
    key_partitions = sorted_tuples(joined_df.select("key", F.spark_partition_id()))
    assert len(key_partitions) == skewed.count()
    assert (
        len({partition_id for key, partition_id in key_partitions if key == "hot"}) > 1
    )


def test_small_lookup_join_avoids_shuffle(skewed, capsys):
    lookup_join(skewed, skewed.select("key").distinct(), ["key"]).explain()
    assert "hashpartitioning" not in capsys.readouterr().out


def test_row_numbers_follow_sort_order_across_bigint_range(spark):
    rng = Random(1)
    random_values = (
        rng.randint(-(2**bits), 2**bits) for bits in range(3, 63) for _ in range(5)
    )
    values = sorted({-(2**63), 2**63 - 1, *random_values})
    df = spark.createDataFrame([(value,) for value in values], "n bigint").repartition(
        5
    )
    assert sorted_tuples(add_row_numbers(df, "n", "id", after=10)) == list(
        enumerate(values, start=11)
    )


@pytest.mark.usefixtures("as_if_huge")
@pytest.mark.parametrize("keys", [["key"], []])
def test_running_totals_match_window_functions(skewed, configure, keys):
    configure({"spark.sql.shuffle.partitions": 16})
    df = skewed.withColumn("note", F.when(F.col("id") % 3 > 0, F.col("id")))
    window = Window.partitionBy(*keys).orderBy("n", "id")
    expected_df = df.select("*", F.sum("id").over(window), F.lag("note").over(window))
    actual_df = running_totals(
        df, keys, ["n", "id"], {"sum": F.col("id")}, {"before": "note"}
    )
    assert sorted_tuples(actual_df) == sorted_tuples(expected_df)


def test_exact_quantiles(spark):
    counts = {"odd": {"-3.00": 1, "99999999.99": 2}, "even": {"0.01": 2, "0.02": 2}}
    rows = [
        (group, Decimal(value), n)
        for group in counts
        for value, n in counts[group].items()
    ]
    histogram = spark.createDataFrame(rows, "g string, v decimal(10,2), count bigint")
    ranked = rank_histogram(histogram, ["g"], "v").groupBy("g")
    assert sorted_tuples(ranked.agg(exact_median("v"), exact_percentile("v", 33))) == [
        ("even", Decimal("0.015"), Decimal("0.01")),
        ("odd", Decimal("99999999.99"), Decimal("-3.00")),
    ]


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = Random(2)
    chain = [(node, node + 1) for node in range(500)]
    star = [(1000, leaf) for leaf in range(1001, 1400)]
    random_edges = [tuple(rng.sample(range(2000, 2400), 2)) for _ in range(180)]
    edges = chain + star + random_edges + chain[:5]
    labels = sorted_tuples(
        connected_components(spark.createDataFrame(edges, "a bigint, b bigint"))
    )
    assert len(dict(labels)) == len(labels)
    assert len({label for _, label in labels}) == len(components(edges))
    assert components(labels) == components(edges)


def test_connected_components_ignores_self_loops(spark):
    assert connected_components(spark.sql("SELECT 1 AS a, 1 AS b")).isEmpty()


def test_one_edit_edges_yield_same_components_as_brute_force(spark):
    words = generate_random_words(seed=4, count=150, longest=7)
    df = spark.createDataFrame([(word,) for word in words], "word string")
    edges = [(a, b) for a, b in sorted_tuples(one_edit_edges(df, "word")) if a != b]
    assert all(edit_distance(a, b) == 1 for a, b in edges)
    pairs = [pair for pair in combinations(words, 2) if edit_distance(*pair) == 1]
    assert components(edges) == components(pairs)


def test_nearest_within_two_edits_matches_brute_force(spark):
    rng = Random(5)
    targets = generate_random_words(seed=6, count=60, longest=16)

    def apply_random_edit(word: str) -> str:
        pos = rng.randint(0, len(word))
        return word[:pos] + rng.choice(["", "a", "ñ"]) + word[pos + rng.randint(0, 1) :]

    texts = {apply_random_edit(apply_random_edit(word)) for word in targets * 12} | {
        *generate_random_words(7, 200, 9)
    }
    nearest = {
        text: min(
            (edit_distance(text.lower(), target.lower()), target) for target in targets
        )
        for text in texts
    }
    expected = [
        (text, target, distance)
        for text, (distance, target) in nearest.items()
        if distance <= 2
    ]
    dfs = [
        spark.createDataFrame(zip(words), "word string") for words in (texts, targets)
    ]
    assert sorted_tuples(nearest_within_two_edits(*dfs, [], "word")) == sorted(expected)
