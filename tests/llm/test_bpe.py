"""Test byte-pair encoding against the tokenizers library and a naive merge loop."""

import json
from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tamiz import TamizError
from tamiz.llm import bpe, tokenization
from tamiz.llm.tokenization import TextEncoder, pack_ids, read_tokenizer, tokenizer_file
from tests.compare import records, sorted_tuples
from tests.llm.corpus import make_df, edge_case_documents, make_text

WORDS = "word_bpe_49k.json"
BYTES = "byte_bpe_50k.json"
FRAGMENTS = [
    "<|endoftext|>",
    "<|ENDOFTEXT|>",
    "'s",
    "'LL",
    "J̌",
    "Σ",
    "İ",
    " ",
    "\n",
    "aaa",
]
TEXTS = st.lists(
    st.sampled_from(FRAGMENTS)
    | st.characters(max_codepoint=255)
    | st.characters(codec="utf-8")
).map("".join)


@cache
def coders(name: str) -> tuple[Tokenizer, bpe.BytePairCodec, TextEncoder]:
    spec_json = read_tokenizer(tokenizer_file(name))
    return (
        Tokenizer.from_str(spec_json),
        bpe.BytePairCodec(spec_json),
        TextEncoder(spec_json),
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2), max_size=40), st.permutations(range(25)))
def test_merges_leftmost_lowest_rank_pair_first(symbols, merge_order):
    ranks = {divmod(pair, 5): rank for rank, pair in enumerate(merge_order[:14])}
    merged_ids = [rank % 5 for rank in range(14)]
    expected = list(symbols)
    while candidates := [
        (ranks[pair], pos)
        for pos, pair in enumerate(zip(expected, expected[1:]))
        if pair in ranks
    ]:
        rank, pos = min(candidates)
        expected[pos : pos + 2] = [merged_ids[rank]]
    shifted_ranks = {pair: rank << 32 for pair, rank in ranks.items()}
    assert bpe.merge_pairs(symbols, shifted_ranks, merged_ids) == expected


@pytest.mark.parametrize("name", [WORDS, BYTES])
@settings(deadline=None, database=None, max_examples=500)
@given(text=TEXTS)
def test_encode_and_decode_match_reference_tokenizer(name, text):
    reference, codec, encoder = coders(name)
    ids = reference.encode(text, add_special_tokens=False).ids
    assert codec.encode(text.encode()) == encoder.encode(text.encode()) == pack_ids(ids)
    assert codec.decode(ids) == reference.decode(ids, skip_special_tokens=False)


def test_all_latin1_pairs_match_reference_tokenizer():
    reference, codec, _ = coders(WORDS)
    for first in map(chr, range(256)):
        text = " ".join(first + chr(second) for second in range(256))
        assert codec.encode(text.encode()) == pack_ids(reference.encode(text).ids)


def test_full_cache_does_not_change_encoding(monkeypatch):
    monkeypatch.setattr(tokenization, "MEMO_ENTRIES", 8)
    encoder = TextEncoder(read_tokenizer(tokenizer_file(WORDS)))
    text = make_text(0, 200).title()
    assert encoder.encode(text.encode()) == pack_ids(coders(WORDS)[0].encode(text).ids)
    assert len(encoder._memo) <= 8


def test_handles_edge_case_documents(spark):
    reference = coders(WORDS)[0]
    df = make_df(spark, edge_case_documents())
    rows = records(
        bpe.encode_and_decode(df, tokenizer_file(WORDS), keep=["text", "ids", "row"])
    )
    assert len(rows) == len(edge_case_documents())
    for row in rows:
        assert (
            row["ids"] == reference.encode(row["text"] or "").ids
            and row["row"] == "mine"
        )
        assert row["decoded"] == reference.decode(row["ids"], skip_special_tokens=False)


@pytest.mark.parametrize("packed", [False, True])
def test_byte_level_round_trip(spark, packed):
    path = tokenizer_file(BYTES)
    encoded_df = bpe.encode(
        make_df(spark, edge_case_documents()), path, ["text"], packed
    )
    pairs = sorted_tuples(bpe.decode(encoded_df, path, ["text"]))
    assert [decoded for _, decoded in pairs] == [text or "" for text, _ in pairs]


def test_decode_skips_null_and_unknown_ids(spark):
    df = spark.range(2).withColumn(
        "ids", F.expr("if(id = 0, NULL, array(0, NULL, 99999))")
    )
    assert sorted_tuples(bpe.decode(df, tokenizer_file(WORDS), ["id"])) == [
        (0, ""),
        (1, "!"),
    ]


def test_rejects_unsupported_models(spark, tmp_path):
    spec = json.loads(read_tokenizer(tokenizer_file(WORDS)))
    spec["model"]["byte_fallback"] = True
    (tmp_path / "other.json").write_text(json.dumps(spec))
    with pytest.raises(TamizError, match="byte_fallback"):
        bpe.encode(make_df(spark, []), str(tmp_path / "other.json"))
