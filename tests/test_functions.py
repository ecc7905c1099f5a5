"""Unit tests for column expressions. The edge-case strings are synthetic."""

import json
from datetime import datetime

from pyspark.sql import functions as F

from tamiz.functions.dates import parse_sale_time
from tamiz.functions.free_dates import parse_free_form_time
from tamiz.functions.numbers import line_total, parse_free_form_number, parse_number
from tamiz.functions.payload import payload_field, parse_payload
from tamiz.functions.text import (
    name_key,
    natural_sort_key,
    strip,
    title_case,
    value_pattern,
)
from tests.compare import sorted_tuples


def evaluate(spark, column_fn, texts) -> dict:
    df = spark.range(1).select(F.explode(F.lit(list(texts))).alias("text"))
    return dict(sorted_tuples(df.select("text", column_fn(F.col("text")))))


def test_strip_and_title_case_match_python(spark):
    texts = [
        "\u3000a b\xa0\x1c",
        "\u200ba",
        " \t",
        "villa d'ORO-baja",
        "ÑUBLE  3ra",
        "n\u0303u",
    ]
    assert evaluate(spark, strip, texts) == {text: text.strip() for text in texts}
    assert evaluate(spark, title_case, texts) == {text: text.title() for text in texts}


def test_strip_removes_all_leading_and_trailing_whitespace(spark):
    chars = [
        *filter(str.isspace, map(chr, range(0x10000))),
        "",
        "!",
        "~",
        "\x00",
        "\x7f",
        "é",
    ]
    texts = {
        text for char in chars for text in (char, f"{char}a", f"a{char}", f"~{char}")
    }
    assert evaluate(spark, strip, texts) == {text: text.strip() for text in texts}


def test_name_key_ignores_case_accents_and_trailing_spaces(spark):
    expected = {
        "DISEÑO  ": "diseno",
        "Disen\u0303o": "diseno",
        " Pingüino\t": " pinguino\t",
        "VIỆT": "viet",
        "ΟΔΌΣ": "οδοσ",
        "新🎁": "新🎁",
    }
    assert evaluate(spark, lambda _: name_key("text"), expected) == expected


def test_value_pattern(spark):
    expected = {"CLI-0042 ": "a-9999 ", "año 9٩": "a 9٩", "": ""}
    assert evaluate(spark, value_pattern, expected) == expected


def test_natural_sort_key_orders_digits_numerically(spark):
    names = ["day-2", "day-10", "part-99999-x", "part-100000-x"]
    keys = evaluate(spark, natural_sort_key, names)
    assert sorted(keys, key=keys.get) == names


def test_parse_number(spark):
    expected = {" 5.\t": 5.0, ".5": 0.5, "-5E-1": -0.5, "+INFINITY": float("inf")}
    expected |= dict.fromkeys(["NaN", "5d", "0x1p3", "1,5", "$5", ".", "5\xa0", "٥"])
    assert evaluate(spark, parse_number, expected) == expected


def test_parse_free_form_number(spark):
    expected = {
        "1,5": 1.5,
        "1.234,50": 1234.5,
        "1,234.50": 1234.5,
        " $ 5": 5.0,
        "S/. 7.5": 7.5,
    }
    expected |= {"3 uds": 3.0, "-144,90 c/u": -144.9, "1.234": 1.234}
    expected |= dict.fromkeys(["1,234", "1,2,3", "1.0.0", "$", "dos", "5 5"])
    assert evaluate(spark, parse_free_form_number, expected) == expected


def test_line_total_rounds_in_double_arithmetic(spark):
    def compute_totals(quantity, prices):
        return evaluate(
            spark, lambda text: line_total(F.lit(quantity), parse_number(text)), prices
        )

    expected = {"1.015": 1.01, "0.125": 0.12, "0.375": 0.38, "x": None}
    assert compute_totals(1, expected) == expected
    assert compute_totals(0, ["inf"]) == {"inf": None}


def test_day_first_only_changes_ambiguous_dates(spark):
    texts = ["03/04/2024", "25/12/2023", "12-25-2023", "2024/03/04"]
    default_dates = evaluate(spark, parse_sale_time, texts)
    day_first_dates = evaluate(
        spark, lambda text: parse_sale_time(text, day_first=True), texts
    )
    assert default_dates.pop("03/04/2024") == datetime(2024, 3, 4)
    assert day_first_dates.pop("03/04/2024") == datetime(2024, 4, 3)
    assert default_dates == day_first_dates
    assert None not in default_dates.values()


def test_parse_free_form_time(spark):
    fourth_of_march = [
        "March 4, 2024",
        "4 Mar 2024",
        "04-MAR-24",
        "4mar2024",
        "Mar. 4th '24",
        "03/04/24",
        "04.03.2024",
        "2024.3.4",
        "2024 March 4",
        "Monday, 4th of March 2024",
        " 4 de marzo del 2024",
        "lunes 4 de marzo de 2024",
    ]
    expected = dict.fromkeys(fourth_of_march, datetime(2024, 3, 4)) | {
        "2024-03-04T23:25:17-05:00": datetime(2024, 3, 4, 23, 25, 17),
        "2024-03-04T23:25:17.5Z": datetime(2024, 3, 4, 23, 25, 17, 500000),
        "Mon, 04 Mar 2024 09:05:00 +0100": datetime(2024, 3, 4, 9, 5),
        "3/4/24 12:10 AM": datetime(2024, 3, 4, 0, 10),
        "1 de setiembre de 2024 a las 3:10 p. m.": datetime(2024, 9, 1, 15, 10),
        "25/12/99": datetime(1999, 12, 25),
    }
    expected |= dict.fromkeys(
        [
            "pendiente",
            "--/--/----",
            "0000-00-00",
            "2024-02-30",
            "30 Feb 2024",
            "4 Foo 2024",
            "March 2024",
            "1.2.3",
            "20241340",
            "1 Jan 1500",
            "3/4/24 13:00 pm",
            "2024-03-04 24:00",
        ]
    )
    assert evaluate(spark, parse_free_form_time, expected) == expected


def test_parse_payload_requires_well_formed_json_object(spark):
    valid_json = json.dumps({"producto": 'a"}]', "nota": {"x": [1, {}]}, "cantidad": 2})
    texts = [valid_json[:end] for end in range(len(valid_json) + 1)] + [
        valid_json + suffix for suffix in "]},x"
    ]
    products = evaluate(
        spark, lambda text: payload_field(parse_payload(text), "producto"), texts
    )
    assert products == dict.fromkeys(texts) | {valid_json: 'a"}]'}
