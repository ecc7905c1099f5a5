"""Free-form date parsing, so that sales are not rejected because of an unusual date format."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tamiz.functions.binding import let
from tamiz.functions.dates import within_sale_dates
from tamiz.functions.text import strip

# English and Spanish month names in calendar order. Any prefix of three or more letters matches.
_MONTH_NAMES = (
    "january enero",
    "february febrero",
    "march marzo",
    "april abril",
    "may mayo",
    "june junio",
    "july julio",
    "august agosto",
    "september septiembre setiembre",
    "october octubre",
    "november noviembre",
    "december diciembre",
)
_MONTHS = {
    name[:length]: number
    for number, names in enumerate(_MONTH_NAMES, start=1)
    for name in names.split()
    for length in range(3, len(name) + 1)
}

# Two-digit years below this belong to the 21st century, as in POSIX.
_CENTURY_PIVOT = 69

_WEEKDAY = r"\A(?:mon|tue|wed|thu|fri|sat|sun|lun|martes|mi[eé]|jue|vie|s[aá]b|dom)\p{L}*\.?,? *"
_FILLER = r"(?<=\d)(?:st|nd|rd|th|º|°)|\b(?:of|del|de)\b"
_TIME_OF_DAY = (
    r"(?:t|,? +(?:at |a las )?)(\d\d?):(\d\d(?::\d\d(?:\.\d+)?)?) ?(?:([ap])\.? ?m\.?)?"
    r" ?(?:z|utc|gmt)?(?:[+-]\d\d(?::?\d\d)?)?\z"
)
_THREE_PARTS = (
    r"\A(\d+|[a-z]+)[-/., ]*(?:(?<=\D)|(?=\D))(\d++|[a-z]++)[-/., ']*(\d++)\z"
)


def parse_free_form_time(text: Column, day_first: bool = False) -> Column:
    """Parse a free-form date string as ``timestamp_ntz``, returning null if it is invalid.

    Supports month and weekday names, ordinals, two-digit years, dot or space separators, and
    12-hour times. Dot-separated dates are parsed day first. Time zone offsets are ignored,
    because a sale is dated by the shop's local time.
    """
    lowered = F.lower(strip(text))
    date_text = let(
        F.regexp_replace(lowered, f"{_TIME_OF_DAY}|{_WEEKDAY}|{_FILLER}", ""), strip
    )
    parts = F.struct(
        *(
            F.regexp_extract(date_text, _THREE_PARTS, i).alias(f"p{i}")
            for i in (1, 2, 3)
        ),
        (F.lit(day_first) | lowered.rlike(r"\A\d+\.")).alias("day_first"),
        _extract_time(lowered).alias("clock"),
    )
    return let(let(parts, _build_timestamp), within_sale_dates)


def _build_timestamp(parts: Column) -> Column:
    first = parts["p1"]
    second = parts["p2"]
    third = parts["p3"]
    dmy_date = _build_date(third, second, first)
    mdy_date = _build_date(third, first, second)
    parsed_date = (
        F.when(first.rlike(r"\A\d{4}\z"), _build_date(first, second, third))
        .when(parts["day_first"], F.coalesce(dmy_date, mdy_date))
        .otherwise(F.coalesce(mdy_date, dmy_date))
    )
    return F.concat(parsed_date.cast("string"), parts["clock"]).try_cast(
        "timestamp_ntz"
    )


def _build_date(year: Column, month: Column, day: Column) -> Column:
    map_entries = ", ".join(
        f"'{name}', '{month_number}'" for name, month_number in _MONTHS.items()
    )
    month_number = F.coalesce(
        F.try_element_at(F.expr(f"map({map_entries})"), month), month
    )
    century = F.when(year.try_cast("int") < _CENTURY_PIVOT, "20").otherwise("19")
    full_year = F.when(F.length(year) == 2, F.concat(century, year)).otherwise(year)
    return F.concat_ws("-", full_year, month_number, day).try_cast("date")


def _extract_time(lowered: Column) -> Column:
    """Return the time in 24-hour format with a leading space, or an empty string if absent."""
    hour, min_sec, am_pm = (
        F.regexp_extract(lowered, _TIME_OF_DAY, i) for i in (1, 2, 3)
    )
    hour = hour.try_cast("int")
    pm_offset = F.when(am_pm == "p", 12).otherwise(0)
    hour = F.when(am_pm == "", hour).when(hour <= 12, hour % 12 + pm_offset)
    time_text = F.concat(F.lit(" "), hour.cast("string"), F.lit(":"), min_sec)
    return F.when(min_sec == "", "").otherwise(time_text)
