"""Built-in queries cover every input row, handle empty tables, and produce scalable plans."""

import zlib
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from hashlib import sha256

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tamiz.llm import queries
from tamiz.llm.chat import format_conversations
from tamiz.llm.digests import conversation_digests
from tamiz.llm.tokenization import pack_ids, tokenizer_file
from tamiz.sources.snapshot import read_table
from tests.compare import query_duckdb, records
from tests.llm.corpus import fingerprint
from tests.plans import PYTHON_OPERATORS, run_query

NATIVE_QUERIES = [
    queries.license_scan,
    queries.balanced_shards,
    queries.quality_verdicts,
]
PER_DOCUMENT_QUERIES = [
    *NATIVE_QUERIES,
    queries.source_mix,
    queries.token_files,
    queries.near_duplicates,
    queries.byte_pair_encoding,
    queries.deduplicated_lines,
]
ALL = [corpus_pipeline.run, queries.nearest_neighbours, *PER_DOCUMENT_QUERIES]


@pytest.fixture(scope="module")
def empty_snapshot(small_snapshot, tmp_path_factory) -> str:
    snapshot_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents.parquet", "embeddings.parquet", "conversations.parquet"):
        pq.write_table(
            pq.read_schema(f"{small_snapshot}/{name}").empty_table(),
            snapshot_dir / name,
        )
    return str(snapshot_dir)


@pytest.fixture(scope="module")
def outcomes(spark, small_snapshot, empty_snapshot) -> Iterator[dict[tuple, Future]]:
    """Yield ``run_query`` futures. Queries run concurrently since each waits on tiny Spark jobs."""
    snapshots = {"small": small_snapshot, "empty": empty_snapshot}
    with ThreadPoolExecutor(6) as pool:
        yield {
            (query, name): pool.submit(run_query, query, spark, snapshot_dir)
            for name, snapshot_dir in snapshots.items()
            for query in ALL
        }
        pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def texts(small_snapshot) -> dict[int, str]:
    rows = query_duckdb(
        small_snapshot, "SELECT doc_id, text FROM documents ORDER BY doc_id"
    )
    return {row["doc_id"]: row["text"] for row in rows}


def rows_by_doc_id(outcomes: dict, query) -> dict[int, dict]:
    return {row["doc_id"]: row for row in outcomes[query, "small"].result()[0]}


@pytest.mark.parametrize("query", PER_DOCUMENT_QUERIES)
def test_one_row_per_document(outcomes, texts, query):
    rows, _ = outcomes[query, "small"].result()
    assert sorted(row["doc_id"] for row in rows) == list(texts)


@pytest.mark.parametrize("query", ALL)
def test_empty_input_returns_no_rows(outcomes, query):
    assert outcomes[query, "empty"].result()[0] == []


def test_empty_input_returns_no_conversations(spark, empty_snapshot):
    turns_df = read_table(spark, empty_snapshot, "conversations")
    assert records(conversation_digests(format_conversations(turns_df))) == []


@pytest.mark.parametrize("query", ALL)
def test_plans_have_no_cross_joins_or_unexpected_python_operators(outcomes, query):
    rows, operators = outcomes[query, "small"].result()
    assert rows and operators <= set(
        () if query in NATIVE_QUERIES else PYTHON_OPERATORS
    )


def test_digests_match_reference(outcomes, texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.TOKENIZER))
    bpe_rows = rows_by_doc_id(outcomes, queries.byte_pair_encoding)
    token_file_rows = rows_by_doc_id(outcomes, queries.token_files)
    shard_rows = rows_by_doc_id(outcomes, queries.balanced_shards)
    near_duplicate_rows = rows_by_doc_id(outcomes, queries.near_duplicates)
    offset = 0
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        digests = [sha256(pack_ids(ids)).hexdigest(), sha256(decoded).hexdigest()]
        assert list(bpe_rows[doc_id].values()) == [doc_id, len(ids), *digests]
        ids.append(queries.END_OF_DOCUMENT)
        assert list(token_file_rows[doc_id].values()) == [
            doc_id,
            offset,
            len(ids),
            zlib.crc32(pack_ids(ids)),
        ]
        offset += len(ids)
        assert shard_rows[doc_id]["size"] == len(text.encode()) + 1
        assert shard_rows[doc_id]["text_crc32"] == zlib.crc32(text.encode())
        assert near_duplicate_rows[doc_id]["fingerprint"] == f"{fingerprint(text):016x}"
