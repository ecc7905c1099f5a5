"""Test each pipeline stage on a corpus seeded with cases that target that stage."""

from collections import Counter

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tamiz.llm.queries import TOKENIZER
from tamiz.llm.tokenization import tokenizer_file
from tamiz.scratch import materialize
from tests.compare import records
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    make_document,
    make_df,
    edge_case_documents,
    make_text,
    split_words,
)

FOOTER = make_text("footer", 6)
PASSAGE = make_text("passage", 60)
STORY = make_text("story", 3000)
DOCS = [
    *(
        make_document(n, f"{make_text(n, 3000)}\n{FOOTER}", "ab"[n % 2])
        for n in range(12)
    ),
    make_document(20, "too short"),
    make_document(21, "buy now " * 40),
    make_document(30, f"{make_text(30, 30)}\n{PASSAGE}"),
    make_document(31, f"{PASSAGE}\n{make_text(31, 30)}"),
    make_document(40, STORY),
    make_document(41, STORY),
    make_document(42, f"{STORY} indeed"),
    *edge_case_documents(),
]


@pytest.fixture(scope="module")
def outputs(spark) -> list[list[dict]]:
    df = input_df = make_df(spark, DOCS)
    results = []
    for _, stage in corpus_pipeline.STAGES:
        assert df.dtypes == input_df.dtypes
        df = materialize(stage(spark, df, "unused"))
        results.append(records(df))
    return results


def ids(rows: list[dict]) -> Counter:
    return Counter(row["doc_id"] for row in rows)


def test_each_filter_drops_only_expected_documents(outputs):
    filtered, line_deduped, deduped, *_ = outputs
    assert ids(DOCS) - ids(filtered) == Counter([20, 21, 9001, 9002, 9003, 9008, None])
    assert ids(filtered) - ids(line_deduped) == Counter([41])
    assert ids(line_deduped) - ids(deduped) == Counter([42, 9006, 9006])


def test_stages_update_text_and_preserve_other_columns(outputs):
    texts = {row["doc_id"]: row["text"] for row in outputs[2]}
    assert (texts[3], texts[31]) == (
        make_text(3, 3000),
        make_text(31, 30),
    ) and PASSAGE in texts[30]
    for row in (row for rows in outputs[:4] for row in rows):
        assert row["n_chars"] == len(row["text"])
        assert {row[name] for name in CONFLICTING_COLUMNS} == {"mine"}


def test_mix_is_upsampled_by_50_percent_then_encoded(outputs):
    *_, deduped, mixed, encoded = outputs
    words_before, words_after = (
        sum(len(split_words(row["text"])) for row in rows) for rows in (deduped, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, abs=2)
    reference = Tokenizer.from_file(tokenizer_file(TOKENIZER))
    expected = sorted(reference.encode(row["text"]).ids for row in mixed)
    assert sorted(row["ids"] for row in encoded) == expected


@pytest.mark.parametrize(("number", "rows"), [(1, 15), (2, 10), (4, 15)])
def test_downstream_stages_accept_unfiltered_input(spark, number, rows):
    _, stage = corpus_pipeline.STAGES[number]
    assert (
        len(records(stage(spark, make_df(spark, edge_case_documents()), "unused")))
        == rows
    )


def test_mix_excludes_null_and_blank_texts(spark):
    mixed = records(
        corpus_pipeline.mix_sources(
            spark, make_df(spark, edge_case_documents()), "unused"
        )
    )
    assert ids(edge_case_documents()).keys() - ids(mixed).keys() == {9001, 9002, 9003}
