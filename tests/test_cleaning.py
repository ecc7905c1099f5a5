"""Test the cleaning stage against hand-computed results for the worked example."""

import json
from datetime import date

import pytest
from pyspark.sql import functions as F

from tamiz import CleaningOptions, FeedError, LimitError, clean
from tamiz.plans import queries
from tamiz.quality.queries import recover_feed_numbers
from tamiz.reports.standard import by_category, by_region
from tamiz.sources.snapshot import read_feed, read_table
from tests.compare import records, sorted_tuples


def collect_as_strings(df) -> list[str]:
    return [" ".join(map(str, row)) for row in sorted_tuples(df)]


@pytest.mark.parametrize(
    "null_as_text, differing",
    [
        (
            False,
            dict(
                strings_cleaned=5, nulls_fixed=11, rejected=5, over_limit=1, loadable=7
            ),
        ),
        (
            True,
            dict(
                strings_cleaned=10, nulls_fixed=6, rejected=4, over_limit=0, loadable=9
            ),
        ),
    ],
)
def test_counters(example_feed, null_as_text, differing):
    assert clean(example_feed, CleaningOptions(null_as_text)).totals == {
        "original_count": 15,
        "dates_fixed": 2,
        "negatives_fixed": 2,
        "duplicates_removed": 2,
        "records_out": 13 - differing["rejected"],
        "rejection_rate": 100 * differing["rejected"] / 15,
        **differing,
    }


def test_loadable_rows(example_feed):
    assert collect_as_strings(clean(example_feed).loadable()) == [
        "2 2024-01-15 Portátil Equipos 2 2500.00 5000.00 CLI-00001 Costa Norte Ana",
        "4 2023-12-25 Pantalla Pantallas 1 799.90 799.90 CLI-00002 Costa-Sur Ana",
        "5 2024-03-04 Ratón Periféricos 3 120.50 361.50 CLI-00003 Selva Luis",
        "6 2024-02-10 Teclado PERIFERICOS 1 300.00 300.00 CLI-00000 Selva Sin asignar",
        "13 2024-01-15 Portátil Equipos 2 2500.00 5000.00 CLI-00001 Costa Norte Ana",
        "14 2024-03-05 Tarjeta Discos 1 1.02 1.01 CLI-00008 Puerto Luis",
        "15 2024-03-06 Tarjeta Discos 3 100.00 250.00 CLI-00008 Puerto Luis",
    ]


def test_rejects_include_reasons_and_cleaned_row(example_feed):
    rejects = sorted_tuples(clean(example_feed).rejects())
    assert [(row_order, reason) for row_order, _, reason in rejects] == [
        (7, "fecha_nula"),
        (9, "cantidad_invalida"),
        (10, "precio_invalido"),
        (11, "fecha_nula, cantidad_invalida, precio_invalido, producto_vacio"),
        (12, "producto_vacio"),
        (16, "contrato:categoria, contrato:region"),
    ]
    assert json.loads(rejects[-1][1]) == {
        "fecha": 1709769600000,
        "producto": "Cámara",
        "categoria": None,
        "cantidad": 1,
        "precio_unitario": 90,
        "total": 90,
        "cliente_id": "CLI-00009",
        "region": None,
        "vendedor": "Luis",
    }


def test_category_and_region_reports(example_feed):
    sales_df = clean(example_feed).loadable()
    assert collect_as_strings(by_category(sales_df)) == [
        "Discos 2 4 251.01 125.505000 2024-03-05 2024-03-06 4",
        "Equipos 2 4 10000.00 5000.000000 2024-01-15 2024-01-15 1",
        "PERIFERICOS 2 4 661.50 330.750000 2024-02-10 2024-03-04 3",
        "Pantallas 1 1 799.90 799.900000 2023-12-25 2023-12-25 2",
    ]
    assert (
        collect_as_strings(by_region(sales_df))[-1] == "Selva 2 4 661.50 330.750000 2 3"
    )


def test_date_options(example_feed):
    free_form_df = example_feed.replace("2024-02-30", "3 de mayo de 2024")
    options = CleaningOptions(day_first=True, free_form_dates=True)
    dates = dict(
        sorted_tuples(clean(free_form_df, options).valid().select("row_order", "fecha"))
    )
    assert (dates[5], dates[7]) == (date(2024, 4, 3), date(2024, 5, 3))


def test_extra_rules_apply_to_deduplicated_records(example_feed):
    options = CleaningOptions(
        extra_rules={"region_cerrada": F.col("region") == "Sierra"}
    )
    reasons = dict(
        sorted_tuples(
            clean(example_feed, options).rows["row_order", "rejection_reason"]
        )
    )
    assert (reasons[2], reasons[7]) == ("", "fecha_nula, region_cerrada")


def test_error_lists_missing_required_columns(example_feed):
    with pytest.raises(FeedError, match="columns: fecha, vendedor$"):
        clean(example_feed.drop("fecha", "total", "vendedor"))


def test_strict_mode(example_feed):
    clean(example_feed.filter("row_order < 16")).require_within_limits()
    with pytest.raises(LimitError, match="contrato:categoria, contrato:region"):
        clean(example_feed).require_within_limits()


def test_cleaning_shuffles_once_and_parses_once(spark, odd_snapshot, capsys):
    clean(read_feed(spark, odd_snapshot)).loadable().explain()
    plan = capsys.readouterr().out
    _, before_shuffle = plan.split("Exchange")
    assert "partial_min" in before_shuffle
    assert "+- Filter" not in before_shuffle
    assert "cells_changed" not in plan


def test_recovered_dates_are_close_to_received_at(spark, medium_snapshot):
    arrivals_df = read_table(spark, medium_snapshot, "ventas_raw").select(
        "row_order", "received_at"
    )
    lenient_df = queries.parse_free_form_dates(spark, medium_snapshot).drop(
        "fecha_texto"
    )
    is_recovered = F.col("outcome") == "recovered"
    recovered = records(lenient_df.filter(is_recovered).join(arrivals_df, "row_order"))
    delays = [(row["received_at"].date() - row["fecha"]).days for row in recovered]
    assert len(delays) > 20
    assert sum(0 <= delay <= 7 for delay in delays) > 0.8 * len(delays)
    strict_df = queries.parse_sale_dates(spark, medium_snapshot)
    assert lenient_df.filter(~is_recovered).exceptAll(strict_df).isEmpty()


def test_most_recovered_numbers_reconcile_with_total(spark, medium_snapshot):
    recovered = records(recover_feed_numbers(spark, medium_snapshot))
    confirmed_flags = [
        row["confirmed"] for row in recovered if "," in row["precio_texto"]
    ]
    assert len(confirmed_flags) > 50
    assert sum(confirmed_flags) > 0.8 * len(confirmed_flags)
