"""Byte-pair encoding (BPE) and decoding of whole texts, using a segment tree to select merges.

All three operators are map-only, with no shuffle. A null text or token id list is treated as empty,
rows are never split or truncated, null ids and duplicate rows pass through, and empty input gives
empty output. Only the columns in ``keep`` are retained, excluding any that share a name with an
output column. With ``packed``, token ids are stored as binary (little-endian unsigned 32-bit
integers) instead of an array.
"""

import json
from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tamiz.errors import TamizError
from tamiz.llm.tokenization import (
    PACKED_ID,
    TextEncoder,
    ids_column,
    ids_type,
    read_tokenizer,
    split_batches,
)
from tamiz.llm.workers import cache_per_worker

_UNSUPPORTED = ("dropout", "unk_token", "continuing_subword_prefix", "byte_fallback")

# Each tree node packs a merge's rank (high bits) and its left symbol's position (low bits).
_POSITION_BITS = 32
_POSITION_MASK = (1 << _POSITION_BITS) - 1
_NO_MERGE = 1 << 59


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    keep: Sequence[str] = ("doc_id",),
    packed: bool = False,
) -> DataFrame:
    """Encode each ``text`` into ``ids`` using the BPE tokenizer file at ``tokenizer_path``."""

    def encode_batch(codec: BytePairCodec, texts: pa.Array) -> list[pa.Array]:
        return [ids_column([codec.encode(text) for text in texts.to_pylist()], packed)]

    output_types = {"ids": ids_type(packed)}
    return _map_with_codec(
        docs,
        tokenizer_path,
        keep,
        F.col("text").cast("binary"),
        encode_batch,
        output_types,
    )


def decode(
    df: DataFrame, tokenizer_path: str, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Decode packed or array ``ids`` into ``decoded``; keep special tokens, drop unknown ids."""

    def decode_batch(codec: BytePairCodec, id_lists: pa.Array) -> list[pa.Array]:
        return [
            pa.array([codec.decode(ids) for ids in id_lists.to_pylist()], pa.string())
        ]

    return _map_with_codec(
        df, tokenizer_path, keep, F.col("ids"), decode_batch, {"decoded": "string"}
    )


def encode_and_decode(
    docs: DataFrame,
    tokenizer_path: str,
    keep: Sequence[str] = ("doc_id",),
    packed: bool = False,
) -> DataFrame:
    """Encode each ``text`` into ``ids`` and decode them back into ``decoded`` in a single pass."""

    def round_trip_batch(codec: BytePairCodec, texts: pa.Array) -> list[pa.Array]:
        encoded = [codec.encode(text) for text in texts.to_pylist()]
        return [
            ids_column(encoded, packed),
            pa.array(map(codec.decode, encoded), pa.string()),
        ]

    output_types = {"ids": ids_type(packed), "decoded": "string"}
    return _map_with_codec(
        docs,
        tokenizer_path,
        keep,
        F.col("text").cast("binary"),
        round_trip_batch,
        output_types,
    )


class BytePairCodec:
    """Executor-side BPE encoder and decoder built from a tokenizer's vocabulary and merges."""

    def __init__(self, source: str):
        spec = json.loads(source)
        model = spec["model"]
        self._vocabulary = vocabulary = model["vocab"]
        self._word_end = model["end_of_word_suffix"] or ""
        self._whole_words_first = model.get("ignore_merges", False)

        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        self._merged = [vocabulary[left + right] for left, right in merges]
        self._ranks = {
            (vocabulary[left], vocabulary[right]): rank << _POSITION_BITS
            for rank, (left, right) in enumerate(merges)
        }
        self._tokens = {token_id: token for token, token_id in vocabulary.items()}
        self._tokens |= {
            token["id"]: token["content"] for token in spec["added_tokens"]
        }
        self._decoder = Tokenizer.from_str(source).decoder if spec["decoder"] else None
        self.encode = TextEncoder(source, self._encode_piece).encode

    def decode(self, ids: bytes | Sequence[int] | None) -> str:
        """Decode ids with the tokenizer's decoder, or join tokens with spaces if it has none."""
        if isinstance(ids, bytes):
            ids = np.frombuffer(ids, PACKED_ID).tolist()
        tokens = list(filter(None, map(self._tokens.get, ids or ())))
        return (
            " ".join(tokens) if self._decoder is None else self._decoder.decode(tokens)
        )

    def _encode_piece(self, piece: str) -> list[int]:
        if self._whole_words_first and piece in self._vocabulary:
            return [self._vocabulary[piece]]
        symbols = map(self._vocabulary.get, (*piece[:-1], piece[-1:] + self._word_end))
        return merge_pairs(
            [s for s in symbols if s is not None], self._ranks, self._merged
        )


def merge_pairs(
    symbols: list[int], ranks: Mapping[tuple[int, int], int], merged_ids: Sequence[int]
) -> list[int]:
    """Repeatedly apply the leftmost lowest-rank merge until none remain, in O(n log n) time.

    Leaf i of a minimum segment tree holds the rank and position of the pair that starts at symbol
    i, so the root identifies the next merge. Each merge updates up to three leaves.
    """
    num_symbols = len(symbols)
    if num_symbols < 2:
        return symbols
    # A sentinel terminates the linked list at both ends, as index ``num_symbols`` and index -1.
    symbols = [*symbols, None]
    prev_pos = list(range(-1, num_symbols))
    next_pos = list(range(1, num_symbols + 2))
    get_rank = ranks.get

    tree = [_NO_MERGE] * num_symbols
    tree += [
        get_rank(pair, _NO_MERGE) | pos
        for pos, pair in enumerate(zip(symbols, symbols[1:]))
    ]
    for node in range(num_symbols - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while (best_merge := tree[1]) < _NO_MERGE:
        left = best_merge & _POSITION_MASK
        right = next_pos[left]
        symbols[left], symbols[right] = merged_ids[best_merge >> _POSITION_BITS], None
        next_pos[left] = next_pos[right]
        prev_pos[next_pos[left]] = left
        for pos in (left, right, prev_pos[left]) if left else (left, right):
            node = num_symbols + pos
            value = get_rank((symbols[pos], symbols[next_pos[pos]]), _NO_MERGE) | pos
            while node and tree[node] != value:
                tree[node] = value
                if tree[node ^ 1] < value:
                    value = tree[node ^ 1]
                node >>= 1
    return [symbol for symbol in symbols if symbol is not None]


def _map_with_codec(
    df: DataFrame,
    tokenizer_path: str,
    keep: Sequence[str],
    input_column: Column,
    batch_fn: Callable[[BytePairCodec, pa.Array], list[pa.Array]],
    output_types: Mapping[str, str],
) -> DataFrame:
    tokenizer_json = read_tokenizer(tokenizer_path)
    model = json.loads(tokenizer_json)["model"]
    if model["type"] != "BPE" or any(model.get(option) for option in _UNSUPPORTED):
        raise TamizError(
            f"{tokenizer_path} is not a BPE model without {', '.join(_UNSUPPORTED)}"
        )
    get_codec = cache_per_worker(df.sparkSession, BytePairCodec, tokenizer_json)

    passthrough_columns = [name for name in keep if name.lower() not in output_types]
    input_alias = next(iter(output_types))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, input_alias):
            columns = [*batch.columns[:-1], *batch_fn(get_codec(), batch[input_alias])]
            yield pa.record_batch(columns, names=[*passthrough_columns, *output_types])

    output_fields = StructType.fromDDL(
        ", ".join(f"{name} {dtype}" for name, dtype in output_types.items())
    )
    schema = StructType([*df.select(passthrough_columns).schema, *output_fields])
    return df.select(*passthrough_columns, input_column.alias(input_alias)).mapInArrow(
        process_batches, schema
    )
