"""Number parsing and arithmetic on monetary amounts."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tamiz.functions.binding import let
from tamiz.schema import REVENUE_TYPE

_NUMBER = (
    r"(?i)\A\s*+[+-]?(?:(?:\d++\.?\d*+|\.\d++)(?:e[+-]?\d++)?|inf(?:inity)?)\s*+\z"
)

# Patterns for currency or unit affixes and for the two thousands/decimal separator conventions.
_CURRENCY_OR_UNIT = (
    r"(?i)\A\s*+(?:[$€£]|s/\.?|usd|eur)?\s*+|\s*+(?:[$€£]|c/u|uds?\.?|unidades)?\s*+\z"
)
_DECIMAL_COMMA = r"\A[+-]?(?:\d+,\d\d?|\d{1,3}(?:\.\d{3})++,\d+)\z"
_DECIMAL_POINT = r"\A[+-]?\d{1,3}(?:,\d{3})++\.\d+\z"


def parse_number(text: Column) -> Column:
    """Parse a string in decimal notation as a double, returning null if it is invalid.

    A plain cast would also accept ``5d``, ``0x1p3`` and ``NaN``, and in Spark NaN > 0 is true.
    """
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))


def parse_free_form_number(text: Column) -> Column:
    """Like ``parse_number``, but also accept ``1.234,50``, ``1,234.50``, ``$5`` and ``3 uds``.

    ``1,234`` returns null because the comma could be either a thousands or a decimal separator.
    """

    def parse_with_separators(number_text: Column) -> Column:
        return parse_number(
            F.when(
                number_text.rlike(_DECIMAL_COMMA), F.translate(number_text, ",.", ".")
            )
            .when(number_text.rlike(_DECIMAL_POINT), F.translate(number_text, ",", ""))
            .otherwise(number_text)
        )

    return F.coalesce(
        parse_number(text),
        let(F.regexp_replace(text, _CURRENCY_OR_UNIT, ""), parse_with_separators),
    )


def line_total(quantity: Column, price: Column) -> Column:
    """Multiply quantity by price as doubles and round half-even to cents; NaN becomes null."""
    return F.nanvl(F.rint(quantity * price * 100) / 100, F.lit(None))


def null_if_infinite(number: Column) -> Column:
    """Replace positive or negative infinity with null."""
    return F.when(F.abs(number) < float("inf"), number)


def not_positive(number: Column) -> Column:
    """Return true for null, NaN, zero and negative values."""
    return F.coalesce(F.isnan(number) | (number <= 0), F.lit(True))


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null when ``denominator`` is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def as_revenue(amount: Column) -> Column:
    """Cast an amount to the revenue type used in reports, replacing null with 0."""
    return F.coalesce(amount, F.lit(0)).cast(REVENUE_TYPE)


def sum_revenue(amount: Column | str = "total") -> Column:
    """Return the exact sum of an amount column, or 0 for empty input."""
    return as_revenue(F.sum(amount))


def sum_counts(count: Column | str) -> Column:
    """Return the sum of a count column, or 0 for empty input."""
    return F.coalesce(F.sum(count), F.lit(0))
