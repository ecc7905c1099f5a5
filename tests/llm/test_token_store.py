"""Token store files match the reference tokenizer, and index lookups take constant time."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tamiz import TamizError
from tamiz.llm.perfect_hash import build_table, find_records
from tamiz.llm.token_store import TokenStore
from tamiz.llm.tokenization import tokenizer_file
from tests.compare import records, sorted_tuples
from tests.llm.corpus import make_document, make_df, edge_case_documents, make_text

TOKENIZER = "word_bpe_49k.json"
DOCS = [
    *(make_document(7 * n % 101, make_text(n, n)) for n in range(101)),
    *edge_case_documents(),
]
RECORD = np.dtype([("fingerprint", "<u8"), ("value", "<u4")])


class CountingFile:
    def __init__(self, data: bytes):
        self.data, self.bytes_read = data, 0

    def read_at(self, nbytes: int, offset: int) -> bytes:
        self.bytes_read += nbytes
        return self.data[offset : offset + nbytes]


@pytest.fixture(scope="module")
def expected() -> list[tuple]:
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER))
    return [
        (doc["doc_id"], [*tokenizer.encode(doc["text"] or "").ids, 1]) for doc in DOCS
    ]


@pytest.fixture(scope="module")
def store(spark, huge_settings, tmp_path_factory) -> TokenStore:
    session = spark.newSession()
    for key, value in huge_settings.items():
        session.conf.set(key, value)
    store_dir = str(tmp_path_factory.mktemp("tokens"))
    TokenStore.write(
        make_df(session, DOCS), store_dir, tokenizer_file(TOKENIZER), 1, bucket_keys=3
    )
    return TokenStore.open(store_dir)


@pytest.mark.parametrize("count", [0, 1, 2, 50_000])
def test_hash_is_minimal_perfect_with_bounded_reads(count):
    keys = np.random.default_rng(count).integers(
        2**64, size=count + 1000, dtype=np.uint64
    )
    entries = np.empty(count, RECORD)
    entries["fingerprint"], entries["value"] = keys[:count], np.arange(count)
    file = CountingFile(build_table(entries))
    assert len(file.data) - entries.nbytes < 500 + count

    matched_indices, matches = find_records(file, RECORD, keys)
    assert matched_indices.tolist() == matches["value"].tolist() == list(range(count))
    for i in range(0, len(keys), 97):
        file.bytes_read = 0
        assert len(find_records(file, RECORD, keys[i : i + 1])[0]) == (i < count)
        assert file.bytes_read < 500


def test_documents_round_trip_in_id_order(spark, store, expected):
    rows = sorted(records(store.fetch(store.keys(spark))), key=lambda row: row["start"])
    fetched = [(row["doc_id"], row["ids"]) for row in rows]
    assert sorted(fetched, key=str) == sorted(expected, key=str)
    keys = [(row["doc_id"] is None, row["doc_id"] or 0, row["copy"]) for row in rows]
    assert keys == sorted(set(keys))

    shards = sorted(Path(store.folder).glob("*.ids"))
    token_ids = np.concatenate([np.fromfile(shard, "<u2") for shard in shards]).tolist()
    assert len(shards) > 1 and token_ids == [
        token for row in rows for token in row["ids"]
    ]
    assert all(
        token_ids[row["start"] : row["start"] + len(row["ids"])] == row["ids"]
        for row in rows
    )


def test_point_lookups_work_without_spark(store, expected):
    assert all(store.get(doc_id).tolist() == ids for doc_id, ids in expected[:101])
    assert store.get(9001).tolist() == [1] and store.get(None, 2) is not None
    assert (
        store.get(9006, 2).tolist() == store.get(9006).tolist()
        and store.get(9006, 3) is None
    )
    assert all(store.get(missing_id) is None for missing_id in range(200, 500))


def test_fetch_skips_missing_keys(spark, store):
    keys_df = spark.createDataFrame(
        pa.table({"doc_id": range(99, 400), "copy": [0] * 301})
    )
    assert sorted_tuples(store.fetch(keys_df).select("doc_id")) == [(99,), (100,)]


def test_write_refuses_to_overwrite_existing_store(spark, store):
    with pytest.raises(TamizError, match="not empty"):
        TokenStore.write(make_df(spark, []), store.folder, tokenizer_file(TOKENIZER), 1)
