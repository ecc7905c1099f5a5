"""Sale date parsing and calendar helpers, all independent of the session time zone."""

from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from tamiz.functions.text import WHITE_SPACE_CLASS

# Sale dates must fit the nanosecond timestamp range of downstream dataframe libraries.
MIN_SALE_DATE = date(1677, 9, 22)
MAX_SALE_DATE = date(2262, 4, 11)

_MONTH = r"0?[1-9]|1[0-2]"
_TIME = r"(?:[ T](?:[01]?\d|2[0-3]):[0-5]?\d(?::[0-5]?\d(?:\.\d{1,6})?)?)?"

# Supported date formats, as (pattern, replacement) pairs that normalize to year-month-day.
_YEAR_FIRST = (rf"(\d{{4}})([-/])(\d\d?)\2(\d\d?)({_TIME})", "$1-$3-$4$5")
_MONTH_FIRST = (rf"({_MONTH})([-/])(\d\d?)\2(\d{{4}})({_TIME})", "$4-$1-$3$5")
_DAY_FIRST = (rf"(\d\d?)([-/])({_MONTH})\2(\d{{4}})({_TIME})", "$4-$3-$1$5")
_EIGHT_DIGITS = (r"(\d{4})(\d\d)(\d\d)", "$1-$2-$3")


def parse_sale_time(text: Column, day_first: bool = False) -> Column:
    """Parse a feed's date string as ``timestamp_ntz``, returning null if it is invalid.

    ``03/04/2024`` is 4 March unless ``day_first`` is set; ``25/12/2023`` is unambiguous.
    """
    ambiguous_formats = (
        [_DAY_FIRST, _MONTH_FIRST] if day_first else [_MONTH_FIRST, _DAY_FIRST]
    )
    iso = F.when(text.rlike(r"\A\d{4}-\d\d-\d\d\z"), text)
    for pattern, replacement in (*ambiguous_formats, _YEAR_FIRST, _EIGHT_DIGITS):
        anchored = rf"\A{WHITE_SPACE_CLASS}*+{pattern}{WHITE_SPACE_CLASS}*+\z"
        iso = iso.when(
            text.rlike(anchored), F.regexp_replace(text, anchored, replacement)
        )
    return within_sale_dates(iso.try_cast("timestamp_ntz"))


def within_sale_dates(moment: Column) -> Column:
    """Return the timestamp if it is within the supported sale date range, otherwise null."""
    start = F.lit(MIN_SALE_DATE.isoformat()).cast("timestamp_ntz")
    end = F.lit((MAX_SALE_DATE + timedelta(days=1)).isoformat()).cast("timestamp_ntz")
    return F.when((moment >= start) & (moment < end), moment)


def utc_instant(moment: Column) -> Column:
    """Convert a ``timestamp_ntz`` to a ``timestamp``, interpreting it as UTC."""
    return F.concat(moment.cast("string"), F.lit("Z")).cast("timestamp")


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(timestamp) / 86400).cast("int"))


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to its month: cheaper to group by than ``year_month``; allows arithmetic."""
    return F.trunc(date_col, "month")


def year_month(date_col: Column | str) -> Column:
    """Format a date as ``yyyy-MM``."""
    return F.date_format(date_col, "yyyy-MM")


def month_index(date_col: Column | str) -> Column:
    """Return an integer index in which consecutive months differ by 1."""
    return F.year(date_col) * 12 + F.month(date_col)
