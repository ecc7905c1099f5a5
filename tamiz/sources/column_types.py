"""Type inference report for delivered files. The jobs themselves read all columns as strings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.functions.numbers import parse_number
from tamiz.schema import SALE_FIELDS
from tamiz.sources.deliveries import Deliveries


def infer_types(deliveries: Deliveries) -> DataFrame:
    """Infer the type of each sale field in each valid file, and count nulls and leading zeros."""
    value = F.col("value")
    is_integer = (
        value.rlike(r"\A\s*+[+-]?\d++\s*+\z") & value.try_cast("bigint").isNotNull()
    )
    is_float = value.isNull() | parse_number(value).isNotNull()
    numeric_type = F.when(F.bool_and(is_integer), "integer").when(
        F.bool_and(is_float), "float"
    )
    return (
        deliveries.feed()
        .unpivot("file_id", list(SALE_FIELDS), "column_name", "value")
        .groupBy("file_id", "column_name")
        .agg(
            numeric_type.otherwise("text").alias("inferred_type"),
            F.count_if(value.isNull()).alias("null_values"),
            F.count_if(value.rlike(r"\A0\d++\z")).alias("leading_zero_values"),
        )
        .join(deliveries.files.select("file_id", "header"), "file_id")
        .filter(F.array_contains("header", F.col("column_name")))
        .drop("header")
    )
