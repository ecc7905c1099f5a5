"""Sales lookups by date range or by name."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.errors import TamizError
from tamiz.functions.text import name_key
from tamiz.warehouse.catalog import Warehouse


def sales_between(warehouse: Warehouse, start_date: date, end_date: date) -> DataFrame:
    """Return the sales in an inclusive date range, reading only the matching partitions."""
    if end_date < start_date:
        raise TamizError(
            f"the range ends on {end_date}, before it starts on {start_date}"
        )
    return warehouse.sales().filter(F.col("fecha").between(start_date, end_date))


def find_sales_by_name(warehouse: Warehouse, **names: str | None) -> DataFrame:
    """Return sales matching ``names``, one row per matched field, with the field in ``lookup``.

    Matches are on the whole name, ignoring case, accents and trailing spaces; nulls never match.
    All fields are searched in a single scan.
    """
    sales = warehouse.sales()
    search_terms = {
        f"_{field}": F.lit(name).cast("string") for field, name in names.items()
    }
    matches = F.array(
        *(F.when(name_key(field) == name_key(f"_{field}"), field) for field in names)
    )
    exploded = sales.withColumns(search_terms).select(
        F.explode(matches).alias("lookup"), *sales.columns
    )
    return exploded.filter(F.isnotnull("lookup"))
