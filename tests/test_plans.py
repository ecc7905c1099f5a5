"""Tests for physical plan properties that determine performance at scale."""

import pytest

from tamiz.jobs.publish import publish_reports
from tamiz.models.queries import recommend_products
from tamiz.operators.joins import lookup_join
from tamiz.reports import queries as reports
from tamiz.schema import SALES
from tamiz.sources.snapshot import read_sales
from tests.plans import (
    CROSS_JOIN_OPERATORS,
    get_physical_plan,
    run_query,
    find_file_scans,
    written_plans,
)


def test_report_prunes_unused_columns(spark, odd_snapshot):
    plan = get_physical_plan(reports.sales_monthly(spark, odd_snapshot))
    assert "ReadSchema: struct<fecha:date,total:decimal(12,2)>" in plan


def test_preview_avoids_global_sort(spark, odd_snapshot):
    assert "TakeOrderedAndProject" in get_physical_plan(
        reports.verify_load(spark, odd_snapshot)
    )


@pytest.mark.parametrize("query", [reports.top_products_by_region, recommend_products])
def test_top_n_applies_partial_limit_before_shuffle(spark, odd_snapshot, query):
    assert ", Partial" in get_physical_plan(query(spark, odd_snapshot))


@pytest.mark.parametrize(
    "query",
    [reports.top_products_by_region, reports.sales_cube, reports.rolling_region_sales],
)
def test_sales_table_is_scanned_once(spark, odd_snapshot, query):
    with written_plans() as plans:
        plans.append(get_physical_plan(query(spark, odd_snapshot)))
    assert len(find_file_scans(plans, "ventas.parquet")) == 1


def test_chained_salted_lookups_add_one_scan_each(spark, odd_snapshot, as_if_huge):
    joined_df = sales_df = read_sales(spark, odd_snapshot)
    join_keys = ["producto", "region", "vendedor"]
    with written_plans() as plans:
        for key in join_keys:
            joined_df = lookup_join(
                joined_df,
                spark.sql(f"SELECT 'x' AS {key}"),
                [key],
                "anti",
                base=sales_df,
            )
    assert len(
        find_file_scans([*plans, get_physical_plan(joined_df)], "ventas.parquet")
    ) == 1 + len(join_keys)


def test_user_date_filter_prunes_partitions(spark, stocked):
    filtered_df = spark.sql(
        f"SELECT * FROM {stocked.qualified(SALES)} WHERE fecha >= '2024-01-15'"
    )
    _, filters = get_physical_plan(filtered_df).split("PartitionFilters")
    assert ">= 2024-01-15" in filters.partition("PushedFilters")[0]


def test_detects_cross_join_inside_job(spark, warehouse, odd_snapshot):
    def run_cross_join_job(spark, snapshot):
        return publish_reports(
            warehouse, read_sales(spark, snapshot).crossJoin(spark.range(2))
        )

    _, unscalable_operators = run_query(run_cross_join_job, spark, odd_snapshot)
    assert unscalable_operators & set(CROSS_JOIN_OPERATORS)
