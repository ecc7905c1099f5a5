"""Tests for lossless string packing, which shrinks shuffles. Edge-case and malformed strings are synthetic."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.operators.packing import shuffle_packed
from tamiz.schema import SALE_FIELDS, SALES
from tamiz.scratch import materialize
from tamiz.sources.replay import LOSSLESS_CSV, write_feed_csv
from tests.compare import sorted_tuples
from tests.plans import written_plans

TEXTS = [None, "", " a ", "Ñ🎁", 'a,"b"\r\n', "\x1f", "\x1e", "a\x1e", "a\x1fb", "\x00"]


@pytest.fixture(scope="module")
def odd_feed(spark) -> DataFrame:
    """Return a feed, in descending row order, with each edge-case string in each field and in all at once."""
    invalid_utf8 = F.unhex(F.lit("61FFC3")).cast("string")
    texts = F.array(*map(F.lit, TEXTS), invalid_utf8)
    count = len(TEXTS) + 1
    text = F.get(texts, F.expr(f"int(id % {count})"))
    target_index = F.expr(f"id div {count}")
    fields = (
        F.when(target_index.isin(field_index, len(SALE_FIELDS)), text)
        .otherwise(name)
        .alias(name)
        for field_index, name in enumerate(SALE_FIELDS)
    )
    df = spark.range(count * (len(SALE_FIELDS) + 1))
    return materialize(df.select((-F.col("id")).alias("row_order"), *fields))


def is_shuffle_packed(plan: str, key: str) -> bool:
    """Return whether the plan packs string columns before shuffling by ``key``."""
    return (
        "AS _packed" in re.search(rf"Exchange \w+partitioning\({key}#.*\n(.*)", plan)[1]
    )


def test_packed_shuffle_preserves_strings_byte_for_byte(odd_feed):
    shuffled_df = shuffle_packed(
        odd_feed, ["fecha"], lambda df: df.repartition(3, "fecha")
    )
    assert shuffled_df.dtypes == odd_feed.dtypes
    comparison_columns = ["row_order", *map(F.hex, SALE_FIELDS)]
    assert sorted_tuples(shuffled_df.select(comparison_columns)) == sorted_tuples(
        odd_feed.select(comparison_columns)
    )


def test_packed_sort_writes_same_csv_as_plain_sort(odd_feed, tmp_path):
    def read_part_files(name: str) -> list[bytes]:
        return [
            file.read_bytes() for file in sorted(Path(tmp_path, name).glob("part-*"))
        ]

    expected_df = odd_feed.orderBy("row_order").select(*SALE_FIELDS)
    expected_df.write.options(**LOSSLESS_CSV).csv(str(tmp_path / "plain"))
    with written_plans() as plans:
        write_feed_csv(odd_feed, str(tmp_path / "packed"))
    assert is_shuffle_packed(*plans, "row_order")
    assert read_part_files("packed") == read_part_files("plain") != []


def test_sales_overwrite_uses_packed_shuffle_and_writes_one_file_per_partition(stocked):
    expected = sorted_tuples(stocked.sales())
    with written_plans() as plans:
        stocked.replace(SALES, stocked.sales())
    assert is_shuffle_packed(*plans, "fecha")
    assert sorted_tuples(stocked.sales()) == expected
    assert stocked.sales_files().count() == len(stocked.days())
