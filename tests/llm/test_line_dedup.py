"""Test the suffix array and line deduplication against brute-force implementations."""

import random
from os.path import commonprefix

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tamiz.llm import queries, suffix_array
from tamiz.llm.line_dedup import remove_repeated_runs
from tamiz.scratch import materialize
from tests.compare import records, sorted_tuples
from tests.llm.corpus import make_document, make_df, edge_case_documents, make_text


@pytest.fixture
def tiny_blocks(monkeypatch, as_if_huge) -> None:
    monkeypatch.setattr(suffix_array, "BLOCK_BITS", 3)
    monkeypatch.setattr(suffix_array, "MERGE_BITS", 3)


def brute_force_dedup(texts: list[str], min_lines: int, min_chars: int) -> list[str]:
    seen_suffixes, results = [], []
    for text in texts:
        lines = text.split("\n")
        line_numbers = [i for i, line in enumerate(lines) if line.strip()]
        removed = set()
        for start in range(len(line_numbers)):
            suffix = [lines[i].strip() for i in line_numbers[start:]]
            run = max(
                (commonprefix([suffix, seen]) for seen in seen_suffixes),
                key=len,
                default=[],
            )
            if len(run) >= min_lines or sum(map(len, run)) >= min_chars:
                removed.update(
                    range(line_numbers[start], line_numbers[start + len(run) - 1] + 1)
                )
            seen_suffixes.append(suffix)
        results.append(
            "\n".join(line for i, line in enumerate(lines) if i not in removed)
        )
    return results


def test_suffix_order_lcp_and_longest_matches(spark, tiny_blocks):
    rng = random.Random(1)
    sequences = [
        rng.choices([0, 1, 2], [6, 3, 1], k=rng.randint(1, 14)) for _ in range(40)
    ]
    sequences += [[0] * 15, sequences[3], [*sequences[5], 1], [2, *sequences[5]]]
    rows, suffixes = [], {}
    for i, sequence in enumerate(sequences):
        start = 100 * i
        for offset, symbol in enumerate(sequence):
            bounds = {
                "at": start + offset,
                "end": start + len(sequence),
                "length": len(sequence),
            }
            rows.append(bounds | {"symbol": symbol})
            suffixes[start + offset] = sequence[offset:]

    symbols_df = materialize(spark.createDataFrame(pa.Table.from_pylist(rows)))
    suffix_array_df = materialize(suffix_array.suffix_array(symbols_df))
    ranks, positions, lcp = zip(*sorted_tuples(suffix_array_df))
    ordered = [suffixes[pos] for pos in positions]
    assert list(ranks) == list(range(len(rows)))
    assert ordered == sorted(suffixes.values())
    assert list(lcp) == [
        len(commonprefix(pair)) for pair in zip([[], *ordered], ordered)
    ]

    max_lengths = {
        pos: max(
            len(commonprefix([suffix, suffixes[other]])) * (other < pos)
            for other in suffixes
        )
        for pos, suffix in suffixes.items()
    }
    matches_df = suffix_array.longest_earlier_matches(suffix_array_df, len(rows))
    assert sorted_tuples(matches_df) == [
        (pos, length) for pos, length in max_lengths.items() if length
    ]


def test_removes_later_duplicates(spark, as_if_huge):
    rng = random.Random(2)
    pool = [
        *(make_text(n, 3) for n in range(9)),
        make_text("passage", 55),
        "",
        " ",
        f" {make_text(0, 3)}\r",
    ]

    def sample_line() -> str:
        return rng.choice(pool) if rng.random() < 0.85 else make_text(rng.random(), 4)

    texts = [
        "\n".join(sample_line() for _ in range(rng.randint(1, 8))) for _ in range(50)
    ]
    texts += [texts[7], "echo\n" * 7]
    docs = [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    rng.shuffle(docs)

    result_df = remove_repeated_runs(make_df(spark, docs), min_lines=3, min_chars=200)
    expected = brute_force_dedup(texts, 3, 200)
    assert sorted_tuples(result_df.select("doc_id", "text")) == list(
        enumerate(expected)
    )
    assert 10 < sum(map(str.__ne__, texts, expected)) < 45


def test_removes_maximal_runs_and_preserves_edge_case_documents(spark):
    first = make_text(1, 4)
    second = make_text(2, 4)
    third = make_text(3, 4)
    passage = make_text(4, 51)
    docs = [
        make_document(None, f"{second}\n{third}"),
        make_document(1, f"{first}\n{second}\n{third}\nown\n{passage}"),
        make_document(2, f"new\n{first}\n\n{second}\n{third}\nalso new\n{passage}"),
        make_document(3, f"{first}\nby chance"),
    ]
    rows = records(remove_repeated_runs(make_df(spark, docs + edge_case_documents())))

    changed = {row["doc_id"]: row for row in rows if row["removed_runs"]}
    texts = {doc_id: row["text"] for doc_id, row in changed.items()}
    assert texts == {2: "new\nalso new", 3: "by chance", None: ""}
    assert [tuple(run.values()) for run in changed[3]["removed_runs"]] == [(0, 0)]
    assert [tuple(run.values()) for run in changed[2]["removed_runs"]] == [
        (1, 4),
        (6, 6),
    ]
    assert changed[2]["n_removed_lines"] == 5 and changed[2]["line"] == "mine"
    unchanged = [row["text"] for row in rows if row["n_removed_lines"] == 0]
    expected = [row["text"] for row in (docs[1], *edge_case_documents())]
    assert sorted(unchanged, key=str) == sorted(expected, key=str)


def test_keeps_only_first_occurrence_of_isolated_short_line(spark, tmp_path):
    # Both notices are synthetic test data.
    notices = ["Subscribe to our weekly newsletter"] * 25 + ["Back to top"] * 2
    docs, expected = [], []
    for doc_id, notice in enumerate(notices):
        lines = [
            make_text(f"before {doc_id}", 4),
            notice,
            make_text(f"after {doc_id}", 4),
        ]
        docs.append(make_document(doc_id, "\n".join(lines)))
        expected.append(
            (doc_id, "\n".join(lines[::2] if notice in notices[:doc_id] else lines))
        )
    pq.write_table(pa.Table.from_pylist(docs), tmp_path / "documents.parquet")

    query_df = queries.deduplicated_lines(spark, str(tmp_path))
    pipeline_df = corpus_pipeline.deduplicate_lines(
        spark, make_df(spark, docs), "unused"
    )
    for result_df in (query_df, pipeline_df):
        assert sorted_tuples(result_df.select("doc_id", "text")) == expected
