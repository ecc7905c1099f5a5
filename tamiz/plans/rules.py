"""Validation rules for cleaned sales and constraints of the sales table.

The expressions are cached because they never change and take many JVM calls to build.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from tamiz.functions.numbers import not_positive
from tamiz.operators.validation import Rules
from tamiz.schema import NOT_NULL_FIELDS, SALE_FIELDS, STORED_TYPES, TEXT_LIMITS

# Amounts below this fit every numeric storage type, so they can skip the slow try_cast check.
_SAFE_AMOUNT_LIMIT = 1e7


@cache
def sale_rules() -> Rules:
    """Return rules requiring a date, a positive quantity, a positive price and a product."""
    return {
        "fecha_nula": F.isnull("fecha"),
        "cantidad_invalida": not_positive(F.col("cantidad")),
        "precio_invalido": not_positive(F.col("precio_unitario")),
        "producto_vacio": F.isnull("producto") | (F.col("producto") == ""),
    }


@cache
def stored_value(name: str) -> Column:
    """Cast a cleaned field to its storage type, rounding half up and returning null on overflow."""
    value = F.col(name)
    if name == "cantidad":
        # Casting directly to int would truncate instead of rounding.
        value = value.try_cast("decimal(10,0)")
    return value.try_cast(STORED_TYPES[name])


@cache
def limit_rules() -> Rules:
    """Return the table's not-null, length and range constraints, which Parquet does not enforce."""
    rules = {}
    for name in SALE_FIELDS[1:]:
        if name in TEXT_LIMITS:
            is_violation = F.coalesce(
                F.length(name) > TEXT_LIMITS[name], F.lit(name in NOT_NULL_FIELDS)
            )
        else:
            in_safe_range = F.abs(F.col(name)) < _SAFE_AMOUNT_LIMIT
            is_violation = F.when(in_safe_range, False).otherwise(
                stored_value(name).isNull()
            )
        rules[f"contrato:{name}"] = is_violation
    return rules
