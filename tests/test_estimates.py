"""Tests that sketches and samples match exact results within their stated error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from tamiz.quality import queries as quality
from tamiz.quality.stored import monthly_sample
from tamiz.reports import queries as reports
from tamiz.schema import SALE_FIELDS
from tamiz.sources.snapshot import read_sales
from tamiz.sql_checks import load_check_statements
from tests.compare import query_duckdb, sorted_tuples

SQL = load_check_statements()


def test_approx_unique_customers_within_tolerance(spark, snapshot):
    exact = {
        (row["rollup_level"] - 4, row["region"], row["periodo"]): row
        for row in query_duckdb(snapshot, SQL["sales_cube"])
        if row["rollup_level"] >= 4
    }
    estimates = sorted_tuples(reports.approx_unique_customers(spark, snapshot))
    assert [row[:3] for row in estimates] == sorted(exact)
    for *group_key, sale_count, estimate in estimates:
        expected = exact[tuple(group_key)]
        assert sale_count == expected["total_transacciones"]
        assert (
            abs(estimate - expected["clientes_unicos"])
            <= 0.05 * expected["clientes_unicos"]
        )


def test_approx_ticket_quantiles_within_rank_tolerance(spark, snapshot):
    totals = defaultdict(list)
    for sale in query_duckdb(snapshot, f"FROM ({SQL['named_sales']}) ORDER BY total"):
        totals[sale["categoria"]].append(sale["total"])
    estimates = sorted_tuples(reports.approx_ticket_quantiles(spark, snapshot))
    assert [row[:2] for row in estimates] == [
        (name, len(totals[name])) for name in sorted(totals)
    ]
    for name, count, *values in estimates:
        for quantile, value in zip((0.5, 0.9, 0.99), values):
            min_rank = bisect_left(totals[name], value) + 1
            max_rank = bisect_right(totals[name], value)
            tolerance = 0.001 * count + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance


def test_approx_feed_distinct_counts_within_tolerance(spark, snapshot):
    feed = query_duckdb(snapshot, SQL["unmarked_feed"])
    values = {
        name: [row[name] for row in feed if row[name] is not None]
        for name in SALE_FIELDS
    }
    values["sale_key"] = [
        row["kept_row_order"] for row in query_duckdb(snapshot, SQL["judged_feed"])
    ]
    estimates = sorted_tuples(quality.approx_feed_profile(spark, snapshot))
    assert [row[:2] for row in estimates] == [
        (name, len(values[name])) for name in sorted(values)
    ]
    for name, _, estimate in estimates:
        assert math.isclose(estimate, len(set(values[name])), rel_tol=0.03)


def test_approx_heavy_hitters_within_tolerance(spark, snapshot):
    feed = query_duckdb(snapshot, SQL["clean_text_fields"])
    fields = ("cliente_id", "producto", "vendedor")
    counts = Counter(
        (name, row[name]) for row in feed for name in fields if row[name] is not None
    )
    estimates = {
        row[:2]: row[2]
        for row in sorted_tuples(quality.approx_heavy_hitters(spark, snapshot))
    }
    assert {
        value for value, count in counts.items() if count >= 0.01 * len(feed)
    } <= set(estimates)
    for value, estimate in estimates.items():
        assert counts[value] >= 0.005 * len(feed)
        assert abs(estimate - counts[value]) <= 0.0025 * len(feed)


def test_audit_sample_is_uniform_and_stratified_by_month(spark, snapshot):
    sql = f"SELECT periodo, list(id ORDER BY id) AS ids FROM ({SQL['named_sales']}) GROUP BY 1"
    ids = {row["periodo"]: row["ids"] for row in query_duckdb(snapshot, sql)}
    quotas = {month: math.ceil(len(ids[month]) / 100) for month in ids}
    sample = sorted_tuples(quality.audit_sample(spark, snapshot))
    assert Counter(month for _, month, _, _ in sample) == quotas
    assert all(
        weight == len(ids[month]) / quotas[month] for _, month, _, weight in sample
    )
    relative_ranks = [
        (ids[month].index(sale_id) + 0.5) / len(ids[month])
        for sale_id, month, _, _ in sample
    ]
    assert abs(sum(relative_ranks) / len(relative_ranks) - 0.5) <= 1.2 / math.sqrt(
        len(relative_ranks)
    )


def test_sample_depends_on_seed_not_partitioning(spark, odd_snapshot):
    sales = read_sales(spark, odd_snapshot)
    sample = sorted_tuples(monthly_sample(sales, seed=1, one_in=4))
    assert (
        sorted_tuples(monthly_sample(sales.repartition(7), seed=1, one_in=4)) == sample
    )
    assert sorted_tuples(monthly_sample(sales, seed=2, one_in=4)) != sample
