"""Tests for CSV ingestion, using Python's CSV reader as the reference."""

import re
from random import Random

import pytest

from tamiz import Deliveries, FeedError
from tamiz.schema import FEED_FIELDS, SALE_FIELDS
from tamiz.scratch import materialize
from tamiz.sources import queries
from tamiz.sources.text_lines import numbered_by
from tests.brute_force import parse_delivered_files, parse_file
from tests.compare import assert_same_rows, records, sorted_tuples
from tests.plans import get_physical_plan

HEADER = ",".join(SALE_FIELDS) + "\n"
NUMBER_PATTERN = re.compile(
    r"\s*[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)\s*", re.A | re.I
)
INTEGER_PATTERN = re.compile(r"\s*[+-]?\d+\s*", re.A)


def test_extracts_valid_files_and_reports_rejected_files(spark, snapshot, caplog):
    files = parse_delivered_files(snapshot)
    expected = [
        {"file_id": file_id, "record_no": record_no, **sale}
        for file_id, file in files.items()
        for record_no, sale in enumerate(file.sales, start=1)
    ]
    assert_same_rows(records(queries.extract_sales_csv(spark, snapshot)), expected)
    rejected_ids = [
        (file_id,)
        for file_id, file in files.items()
        if file.status not in ("ok", "empty")
    ]
    count, report_dir = re.search(r"refused (\d+) file.* in (.+)", caplog.text).groups()
    reported_df = spark.read.parquet(report_dir).filter("cause <> ''").select("file_id")
    assert sorted_tuples(reported_df) == rejected_ids and int(count) == len(
        rejected_ids
    )


def test_source_profile_covers_every_file(spark, snapshot):
    expected = [
        {
            "file_id": file_id,
            "size_bytes": len(file.text.encode()),
            "column_count": len(file.header),
            "column_names": ",".join(file.header),
            "missing_columns": ",".join(
                name for name in FEED_FIELDS if name not in file.header
            ),
            "extra_columns": ",".join(
                name for name in file.header if name not in SALE_FIELDS
            ),
            "status": file.status,
            "record_count": len(file.sales) if file.status in ("ok", "empty") else None,
        }
        for file_id, file in parse_delivered_files(snapshot).items()
    ]
    assert_same_rows(records(queries.source_profile(spark, snapshot)), expected)


def test_infers_column_types(spark, snapshot):
    expected = []
    for file_id, file in parse_delivered_files(snapshot).items():
        for name in set(SALE_FIELDS) & set(file.header if file.sales else []):
            values = [sale[name] for sale in file.sales if sale[name] is not None]
            null_count = len(file.sales) - len(values)
            if not null_count and all(
                INTEGER_PATTERN.fullmatch(value) for value in values
            ):
                inferred_type = "integer"
            else:
                inferred_type = (
                    "float" if all(map(NUMBER_PATTERN.fullmatch, values)) else "text"
                )
            leading_zero_count = sum(
                bool(re.fullmatch("0[0-9]+", value)) for value in values
            )
            expected.append(
                (file_id, name, inferred_type, null_count, leading_zero_count)
            )
    assert sorted_tuples(queries.infer_column_types(spark, snapshot)) == sorted(
        expected
    )


@pytest.mark.usefixtures("as_if_huge")
def test_parses_arbitrary_quoting_across_splits_and_blocks(spark, tmp_path, configure):
    # Synthetic fuzz input of quotes, commas and line breaks.
    rng = Random(3)
    tokens = ['"', '"', '""', ",", ',"', "\n", "\n", "\r\n", "a", "ñ", " "]
    texts = [HEADER + "".join(rng.choices(tokens, k=400)) + "\n" for _ in range(30)]
    for file_id, text in enumerate(texts, start=1):
        (tmp_path / f"day-{file_id}.csv").write_bytes(text.encode())
    configure({"spark.sql.files.maxPartitionBytes": 250})

    deliveries = Deliveries.read(spark, str(tmp_path))

    files = dict(enumerate(map(parse_file, texts), start=1))
    assert deliveries.lines.splits.count() > 2 * len(files)
    assert {file.status for file in files.values()} == {"ok", "malformed"}
    statuses = [(file_id, file.status) for file_id, file in files.items()]
    assert sorted_tuples(deliveries.files.select("file_id", "status")) == statuses
    ordered_df = deliveries.feed().orderBy("row_order").select(*SALE_FIELDS)
    assert records(ordered_df) == [
        sale for file in files.values() for sale in file.sales
    ]


def test_digest_depends_on_bytes_not_part_boundaries(spark, tmp_path):
    parts = {
        "1-a": "a\nb\nc\n",
        "2-a": "a\n",
        "2-b": "b\nc\n",
        "3-a": "a\nc\nb\n",
        "4-a": "\ufeffa\nb\nc\n",
        "5-a": "a\nb\nc",
    }
    for name, text in parts.items():
        (tmp_path / name).write_bytes(text.encode())
    lines = Deliveries.read(spark, str(tmp_path), numbered_by(r"/(\d)-\w$")).lines
    digests = dict(sorted_tuples(lines.digests()))
    assert digests[1] == digests[2]
    assert len(set(digests.values())) == 4


def test_empty_and_hidden_files_are_not_silently_skipped(spark, tmp_path):
    valid_csv = HEADER + "2024-01-15,Cable\n"
    (tmp_path / ".sync").mkdir()
    contents = {
        "a.csv": valid_csv,
        "b.csv": "",
        "_c.csv": valid_csv,
        ".sync/d.csv": valid_csv,
    }
    contents |= {"_SUCCESS": "", "._SUCCESS.crc": "crc"}
    for name, text in contents.items():
        (tmp_path / name).write_text(text)

    deliveries = Deliveries.read(spark, str(tmp_path))

    statuses = sorted_tuples(deliveries.files.select("path", "status"))
    assert {path.rpartition("/")[2]: status for path, status in statuses} == {
        "a.csv": "ok",
        "b.csv": "missing_columns",
        "_c.csv": "hidden",
        "d.csv": "hidden",
    }
    with pytest.raises(FeedError, match="3 unusable file.*rename it"):
        deliveries.require_records()


def test_strips_bom_from_first_part_only(spark, tmp_path):
    parts = [
        f"\ufeff{HEADER}",
        "\ufeffa\n\ufeffb\n",
        "c\n",
        '\ufeff"d\n',
        "\ufeff\n",
        "\ufeffe",
    ]
    for part_no, text in enumerate(parts):
        (tmp_path / f"7-{part_no}").write_bytes(text.encode())
    deliveries = Deliveries.read(spark, str(tmp_path), numbered_by(r"/(\d)-\d$"))
    expected = parse_file("".join(parts) + "\n").sales
    assert (
        records(deliveries.feed().orderBy("row_order").select(*SALE_FIELDS)) == expected
    )
    assert deliveries.require_records() == len(expected) == 6


def test_multiline_record_does_not_shuffle_other_lines(spark, tmp_path, monkeypatch):
    (tmp_path / "a.csv").write_text(HEADER + "x\n" * 500 + '"y\n\nz"\n' + "x\n" * 500)
    materialized_counts = []

    def materialize_spy(df):
        materialized_counts.append(df.count())
        return materialize(df)

    monkeypatch.setattr("tamiz.sources.csv_records.materialize", materialize_spy)
    feed = Deliveries.read(spark, str(tmp_path)).feed()
    assert materialized_counts == [
        1,
        1,
    ] and "hashpartitioning" not in get_physical_plan(feed)
    assert sorted_tuples(feed.groupBy("fecha").count()) == [("x", 1000), ("y\n\nz", 1)]


def test_rejects_file_when_record_exceeds_max_lines(spark, tmp_path, monkeypatch):
    (tmp_path / "a.csv").write_text(HEADER + '"' + "x\n" * 9 + '"\n')
    monkeypatch.setattr("tamiz.sources.csv_records.MAX_RECORD_LINES", 9)
    with pytest.raises(FeedError, match="quote is not closed"):
        Deliveries.read(spark, str(tmp_path)).require_records()


def test_rejects_non_utf8_file(spark, tmp_path):
    (tmp_path / "ventas.csv").write_text(
        HEADER + "2024-01-15,Ratón", encoding="latin-1"
    )
    with pytest.raises(FeedError, match="not UTF-8"):
        Deliveries.read(spark, str(tmp_path)).require_records()


def test_missing_directory_raises(spark, tmp_path):
    with pytest.raises(FeedError, match="not found"):
        Deliveries.read(spark, str(tmp_path / "nowhere"))
