"""Test data quality audits against a synthetic feed with known results."""

from pyspark.sql import functions as F

from tamiz.quality.audits import infer_date_order
from tests.compare import sorted_tuples


def test_infer_date_order_requires_enough_samples_and_clear_margin(spark):
    cases = {
        "Day": (40, 1, "day_first"),
        "Few": (3, 0, "unknown"),
        "Leaning": (95, 78, "mixed"),
        "Month": (0, 20, "month_first"),
        "Silent": (0, 0, "unknown"),
        "Tied": (15, 15, "mixed"),
    }
    rows = [
        (region, date_str)
        for region, (day_first, month_first, _) in cases.items()
        for date_str in ["25/12/2024"] * day_first
        + ["12/25/2024"] * month_first
        + ["03/04/2024"]
    ]
    placeholder_columns = dict.fromkeys(
        ["producto", "categoria", "cliente_id", "vendedor"], F.lit("x")
    )
    raw_df = spark.createDataFrame(rows, "region string, fecha string").withColumns(
        placeholder_columns
    )
    actual = sorted_tuples(
        infer_date_order(raw_df).select("region", "convention", "day_first_share")
    )
    assert actual == [
        (
            region,
            convention,
            day_first / (day_first + month_first) if day_first + month_first else None,
        )
        for region, (day_first, month_first, convention) in cases.items()
    ]
