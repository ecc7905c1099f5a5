"""Test quality rules against reference SQL and on synthetic boilerplate."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tamiz.llm.quality_rules import apply_quality_rules
from tamiz.llm.queries import quality_verdicts
from tamiz.sql_checks import load_check_statements
from tests.compare import assert_same_rows, query_duckdb, records
from tests.llm.corpus import (
    DOCUMENT,
    make_document,
    make_df,
    edge_case_documents,
    make_text,
)

MENU = make_text("menu", 25)
ARTICLE = make_text("article", 40)
DOCS = [
    *(
        make_document(n, f"{MENU}\n{make_text(n, 30)}\n  PAGE {n}  of 8", "shop")
        for n in range(8)
    ),
    make_document(10, f"{MENU}\n{make_text(10, 5)}", "shop"),
    make_document(11, f"{MENU}\n{make_text(11, 5)}", "blog"),
    *(
        make_document(20 + n, f"{MENU}\n\n{make_text(20 + n, 30)}", None)
        for n in range(6)
    ),
    make_document(20, f"{MENU}\n\n{make_text(20, 30)}", None),
    *(make_document(100 + n, ARTICLE, "shop") for n in range(30)),
    make_document(200, " ".join([make_text("loop", 8)] * 2 + [make_text("rest", 37)])),
    make_document(201, " ".join([make_text("loop", 8)] * 2 + [make_text("rest", 38)])),
    make_document(202, "a # b\n\n\na # b\n \n \na # b \n" + "ha " * 30),
    *edge_case_documents(),
]


@pytest.fixture(scope="module")
def judged(spark) -> dict:
    rows = records(apply_quality_rules(make_df(spark, DOCS)))
    assert len(rows) == len(DOCS)
    return {row["doc_id"]: row for row in rows}


def test_verdicts_match_sql(spark, medium_snapshot):
    expected = query_duckdb(
        medium_snapshot, load_check_statements()["quality_verdicts"]
    )
    assert_same_rows(records(quality_verdicts(spark, medium_snapshot)), expected)


def test_edge_case_verdicts_match_sql(spark, as_if_huge, tmp_path):
    pq.write_table(pa.Table.from_pylist(DOCS, DOCUMENT), tmp_path / "documents.parquet")
    expected = query_duckdb(str(tmp_path), load_check_statements()["quality_verdicts"])
    assert_same_rows(records(quality_verdicts(spark, str(tmp_path))), expected)


def test_removes_boilerplate_lines_per_host(judged):
    assert judged[3]["text"] == make_text(3, 30)
    assert (judged[3]["n_removed_lines"], judged[3]["n_removed_words"]) == (2, 29)
    assert judged[20]["text"] == f"\n{make_text(20, 30)}" and judged[20]["kept"]


def test_rejects_mostly_boilerplate_document_only_on_affected_host(judged):
    assert (
        judged[10]["depleted"]
        and not judged[10]["kept"]
        and not judged[10]["base_failed"]
    )
    assert judged[11]["kept"] and judged[11]["text"].startswith(MENU)


def test_duplicate_articles_are_not_boilerplate(judged):
    assert judged[100]["kept"] and judged[100]["text"] == ARTICLE


def test_repetition_fails_above_thirty_percent(judged):
    assert [judged[n]["n_repeat_words"] for n in (200, 201)] == [16, 16]
    assert [judged[n]["kept"] for n in (200, 201)] == [False, True]


def test_handles_edge_case_documents(judged):
    assert judged[9001]["text"] is None and judged[9001]["kept"] is False
    assert judged[9007]["n_words"] == 40_000 and judged[9007]["kept"] is True
    assert judged[9007]["id"] == judged[9007]["row"] == judged[9007]["a.b"] == "mine"
