"""Serialization and parsing of the JSON payloads that store rejected rows in quarantine."""

import json
from collections.abc import Iterable
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from tamiz.functions.binding import let
from tamiz.functions.dates import MIN_SALE_DATE, MAX_SALE_DATE, utc_instant
from tamiz.functions.numbers import null_if_infinite
from tamiz.schema import NUMBER_FIELDS, SALE_FIELDS

_EXPLICIT_NULLS = {"ignoreNullFields": "false", "timeZone": "UTC"}
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def row_to_json(columns: Iterable[Column | str]) -> Column:
    """Serialize the columns as a JSON object, including null fields."""
    return F.to_json(F.struct(*columns), _EXPLICIT_NULLS)


def sale_payload(extras: Column | None = None) -> Column:
    """Serialize a cleaned sale as JSON, with its time in epoch milliseconds and infinities as null.

    ``extras`` is a map of additional columns, appended to the object after the nine sale fields.
    """
    values = {name: F.col(name) for name in SALE_FIELDS}
    values["fecha"] = F.unix_millis(utc_instant(values["fecha"]))
    values.update({name: null_if_infinite(values[name]) for name in NUMBER_FIELDS})
    sale_json = row_to_json(value.alias(name) for name, value in values.items())
    if extras is None:
        return sale_json
    extras_json = F.when(
        F.size(extras) > 0, F.regexp_replace(F.to_json(extras), r"\A\{", ",")
    )
    return F.concat(F.rtrim(sale_json, F.lit("}")), F.coalesce(extras_json, F.lit("}")))


def parse_payload(text: Column) -> Column:
    """Parse the nine sale fields as a struct of variants; null unless the text is one JSON object.

    Spark's JSON parser ignores trailing content after the first value. To detect it, the text is
    wrapped in an array whose second element is a sentinel that the text cannot contain (its own
    hash). The sentinel only parses in that position after exactly one complete object.
    """
    fields = ", ".join(f"{name}: variant" for name in SALE_FIELDS)
    sentinel = F.md5(text)
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_seal":"'), sentinel, F.lit('"}]'))
    parsed = F.from_json(
        wrapped, f"array<struct<{fields}, _seal: string>>", _STRICT_JSON
    )
    return let(
        parsed,
        lambda items: F.when(F.get(items, 1)["_seal"] == sentinel, F.get(items, 0)),
    )


def payload_field(payload: Column, name: str) -> Column:
    """Extract a typed field from a ``parse_payload`` result, or null on a JSON type mismatch."""
    value = payload[name]
    value_type = F.schema_of_variant(value)
    if name in NUMBER_FIELDS:
        return F.when(
            value_type.rlike(r"\A(?:BIGINT|DECIMAL|DOUBLE)"), value.try_cast("double")
        )
    if name != "fecha":
        return F.when(value_type == "STRING", value.try_cast("string"))
    millis = value.try_cast("bigint")
    start = _year_start_millis(MIN_SALE_DATE.year)
    end = _year_start_millis(MAX_SALE_DATE.year + 1)
    return F.when(
        (value_type == "BIGINT") & millis.between(start, end - 1),
        F.timestamp_millis(millis),
    )


def replace_payload_text(text: Column, name: str, value: str) -> Column:
    """Replace every string value under the key ``name`` with ``value`` in a valid JSON payload.

    The JSON is split into string and non-string tokens, so all other content is preserved verbatim
    and keys match regardless of how they are escaped.
    """

    def replace_values(tokens: Column) -> Column:
        def replace_token(token: Column, index: Column) -> Column:
            key = F.try_parse_json(F.get(tokens, index - 2)).try_cast("string")
            follows_key = F.get(tokens, index - 1).rlike(r"\A\s*:\s*\z") & (key == name)
            return F.when(follows_key, json.dumps(value)).otherwise(token)

        return F.array_join(F.transform(tokens, replace_token), "")

    return let(
        F.regexp_extract_all(text, F.lit(r'"(?:[^"\\]++|\\.)*+"|[^"]++'), 0),
        replace_values,
    )


def _year_start_millis(year: int) -> int:
    return int(datetime(year, 1, 1, tzinfo=UTC).timestamp()) * 1000
