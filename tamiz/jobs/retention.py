"""Delete sales past the retention period, optionally archiving them first."""

import calendar
from datetime import date
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.errors import VerificationError
from tamiz.functions.dates import year_month
from tamiz.schema import PERIOD, SALES_COLUMNS, to_ddl
from tamiz.sources.replay import LOSSLESS_CSV
from tamiz.warehouse.catalog import Warehouse
from tamiz.warehouse.sales import rows_and_revenue

RETENTION_YEARS = 2

# Values may contain line breaks, so archive files are not splittable and must stay small.
_ROWS_PER_ARCHIVE_FILE = 1_000_000
_ARCHIVE_CSV = {
    **LOSSLESS_CSV,
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def retention_cutoff(today: date, years: int = RETENTION_YEARS) -> date:
    """Return the date ``years`` earlier, clamping 29 February to the 28th in non-leap years."""
    year = today.year - years
    return date(
        year, today.month, min(today.day, calendar.monthrange(year, today.month)[1])
    )


def purge_expired(
    warehouse: Warehouse, today: date, years: int = RETENTION_YEARS
) -> str:
    """Delete sales dated before the cutoff and return a message stating the cutoff date.

    Expired partitions are dropped; no data is read or rewritten.
    """
    warehouse.provision()
    cutoff = retention_cutoff(today, years)
    warehouse.drop_days(_list_expired_days(warehouse, cutoff))
    return f"Deleted the sales dated before {cutoff}"


def archive_expired(
    warehouse: Warehouse, archive_dir: str, today: date, years: int = RETENTION_YEARS
) -> str:
    """Append expired sales to a CSV archive partitioned by month, verify it, then purge them.

    Sales already archived by an interrupted run are not written again.
    """
    warehouse.provision()
    spark = warehouse.spark
    cutoff = retention_cutoff(today, years)
    expired_days = _list_expired_days(warehouse, cutoff)
    expired = warehouse.sales(expired_days)
    month_filter = F.col(PERIOD).isin(
        sorted({day.isoformat()[:7] for day in expired_days})
    )

    pending = _join_on_all_columns(
        expired, read_archive(spark, archive_dir).filter(month_filter), "anti"
    )
    monthly = pending.withColumn(PERIOD, year_month("fecha")).hint("rebalance", PERIOD)
    writer = monthly.write.options(
        **_ARCHIVE_CSV, maxRecordsPerFile=_ROWS_PER_ARCHIVE_FILE
    )
    writer.mode("append").partitionBy(PERIOD).csv(archive_dir)

    archived = _join_on_all_columns(
        read_archive(spark, archive_dir).filter(month_filter), expired, "semi"
    )
    actual = rows_and_revenue(archived)
    expected = rows_and_revenue(expired)
    if actual != expected:
        raise VerificationError(
            f"the archive has rows and revenue {actual}, not {expected}"
        )
    return purge_expired(warehouse, today, years)


def read_archive(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Read archived sales with their ``periodo``; empty if the directory does not exist yet."""
    schema = to_ddl({**SALES_COLUMNS, PERIOD: "string"})
    # Spark reads quoted empty strings as null unless nullValue is a value that never occurs.
    options = {
        **_ARCHIVE_CSV,
        "multiLine": "true",
        "mode": "FAILFAST",
        "nullValue": uuid4().hex,
    }
    try:
        return spark.read.schema(schema).options(**options).csv(archive_dir)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema).limit(0)


def _list_expired_days(warehouse: Warehouse, cutoff: date) -> list[date]:
    return [day for day in warehouse.days() if day < cutoff]


def _join_on_all_columns(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
    """Join null-safely on all twelve columns, because ids restart at 1 on every full refresh."""
    return left.join(
        right, [left[name].eqNullSafe(right[name]) for name in SALES_COLUMNS], how
    )
