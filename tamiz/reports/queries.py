"""Sales reports exposed as snapshot queries."""

from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tamiz.plans.changes import version_history
from tamiz.reports import customers, rankings, rollups, standard, trends
from tamiz.sources.snapshot import SNAPSHOT_DATE, SNAPSHOT_TIME, read_sales, read_table
from tamiz.warehouse.sandbox import new_sandbox


def sales_by_category(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report sale count, units, revenue, average sale and date range per category."""
    return standard.by_category(read_sales(spark, snapshot))


def sales_by_region(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report sale count, units, revenue, average sale and distinct customers per region."""
    return standard.by_region(read_sales(spark, snapshot))


def sales_monthly(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report sale count, revenue and average sale per calendar month."""
    return standard.by_month(read_sales(spark, snapshot))


def verify_load(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the first ten stored sales and the table's row count."""
    return standard.load_preview(read_sales(spark, snapshot))


def sales_cube(spark: SparkSession, snapshot: str) -> DataFrame:
    """Build a sales cube over category, region and month, with subtotals and a grand total."""
    return rollups.cube(read_sales(spark, snapshot))


def approx_unique_customers(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate distinct customers by region and month, with all rollups, from a sketch table."""
    warehouse = new_sandbox(spark)
    warehouse.replace(
        "customer_sketches", rollups.customer_sketches(read_sales(spark, snapshot))
    )
    return rollups.estimate_customers(warehouse.table("customer_sketches"))


def approx_ticket_quantiles(spark: SparkSession, snapshot: str) -> DataFrame:
    """Estimate the p50, p90 and p99 sale amounts per category."""
    return rollups.ticket_quantiles(read_sales(spark, snapshot))


def top_products_by_region(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the top ten products by revenue for each region and year."""
    return rankings.top_products(read_sales(spark, snapshot))


def product_abc(spark: SparkSession, snapshot: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return rankings.abc_classes(read_sales(spark, snapshot))


def seller_ranking(spark: SparkSession, snapshot: str) -> DataFrame:
    """Rank sellers by monthly revenue and include their previous month's rank."""
    return rankings.seller_ranks(read_sales(spark, snapshot))


def monthly_growth(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report monthly revenue, growth rates and year-to-date revenue per category."""
    return trends.category_growth(read_sales(spark, snapshot))


def restated_months(
    spark: SparkSession,
    snapshot: str,
    reported_at: datetime = SNAPSHOT_TIME - timedelta(weeks=1),
) -> DataFrame:
    """Compare the monthly report as of ``reported_at`` with the current, corrected totals."""
    changes = read_table(spark, snapshot, "ventas_changes")
    return trends.restatements(
        version_history(read_sales(spark, snapshot), changes), reported_at
    )


def rolling_region_sales(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report rolling 7- and 28-day revenue and 28-day distinct customers per region."""
    return trends.rolling_by_region(read_sales(spark, snapshot))


def customer_ledger(spark: SparkSession, snapshot: str) -> DataFrame:
    """Number each customer's purchases, with running spend and days since the previous purchase."""
    return customers.build_ledger(read_sales(spark, snapshot))


def customer_rfm(
    spark: SparkSession, snapshot: str, today: date = SNAPSHOT_DATE
) -> DataFrame:
    """Score each customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.rfm_scores(read_sales(spark, snapshot), today)


def customer_cohorts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Report monthly retention and revenue for cohorts defined by first purchase month."""
    return customers.build_cohorts(read_sales(spark, snapshot))
