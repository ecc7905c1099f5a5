"""Encode text to token ids with a ``tokenizers`` file, caching the result for each distinct word.

Within tasks, ids are packed into bytes as little-endian unsigned 32-bit integers.
"""

import json
import os
import re
import struct
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from tokenizers import Tokenizer

from tamiz.errors import TamizError
from tamiz.llm.workers import slice_by_size

PACKED_ID = np.dtype("<u4")

# Together, these limits cap each worker's word cache at a few hundred megabytes.
MEMO_ENTRIES = 1_300_000
MAX_CACHE_KEY_BYTES = 32

_BYTES_PER_BATCH = 1 << 21

# Preprocessing for lowercasing tokenizers with end-of-word markers; no token spans whitespace.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_WORD_PRE_TOKENIZERS = [
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
    {
        "type": "ByteLevel",
        "add_prefix_space": False,
        "trim_offsets": True,
        "use_regex": False,
    },
]


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_tokenizer(path: str) -> str:
    """Read and validate a tokenizer's JSON. Tasks receive it, so need no access to ``path``."""
    source = Path(path).read_text(encoding="utf-8")
    for token in json.loads(source)["added_tokens"]:
        if any(
            token[option]
            for option in ("single_word", "lstrip", "rstrip", "normalized")
        ):
            raise TamizError(
                f"{path}: added token {token['content']!r} is not matched literally"
            )
    return source


def pack_ids(ids: Sequence[int]) -> bytes:
    """Serialize token ids as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


def ids_type(packed: bool) -> str:
    """Return the Spark SQL type of a token id column."""
    return "binary" if packed else "array<int>"


def ids_column(rows: Sequence[bytes], packed: bool) -> pa.Array:
    """Convert rows of packed ids to an Arrow array matching ``ids_type(packed)``."""
    if packed:
        return pa.array(rows, pa.binary())
    offsets = np.cumsum([0, *map(len, rows)]) // PACKED_ID.itemsize
    return pa.ListArray.from_arrays(
        offsets.astype(np.int32), np.frombuffer(b"".join(rows), "<i4")
    )


def split_batches(
    batches: Iterator[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches by the value lengths of a binary or list column to bound downstream memory."""
    for batch in batches:
        length = (
            pc.list_value_length
            if pa.types.is_list(batch[column].type)
            else pc.binary_length
        )
        for part in slice_by_size(
            length(batch[column]).fill_null(0).to_numpy(), _BYTES_PER_BATCH
        ):
            yield batch[part]


class TextEncoder:
    """A caching encoder that matches the tokenizer, without special tokens, truncation or padding.

    Added tokens, normalization and pre-tokenization follow the tokenizer file. ``merge`` maps one
    pre-tokenized piece to ids and defaults to the tokenizer's own model.
    """

    def __init__(
        self, source: str, merge: Callable[[str], Sequence[int]] | None = None
    ):
        spec = json.loads(source)
        tokenizer = Tokenizer.from_str(source)
        model = tokenizer.model
        self._merge = merge or (
            lambda piece: [token.id for token in model.tokenize(piece)]
        )
        self._normalizer = tokenizer.normalizer
        self._pre_tokenizer = tokenizer.pre_tokenizer

        self._added = {
            token["content"]: pack_ids([token["id"]]) for token in spec["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        self._by_words = (
            (spec["normalizer"] or {}).get("normalizers") == _WORD_NORMALIZERS
            and (spec["pre_tokenizer"] or {}).get("pretokenizers")
            == _WORD_PRE_TOKENIZERS
            and not any(regex.fullmatch(_WORD_PATTERN, token) for token in self._added)
        )
        self._memo = _BoundedCache(
            self._encode_word if self._by_words else self._encode_piece
        )
        self._latin_pieces = _latin_word_pattern().findall
        self._is_unusual = re.compile(f"[^!-~¡-ÿ]|{self._added_pattern.pattern}").search
        self._byte_symbols = _byte_symbols()

    def encode(self, text: bytes | None) -> bytes:
        """Encode UTF-8 text to packed ids. Null is treated as empty and invalid bytes as U+FFFD."""
        text = text or b""
        if self._by_words:
            return b"".join(map(self._memo.__getitem__, text.split()))
        return self._encode_text(text.decode(errors="replace"), self._memo.__getitem__)

    def _encode_text(self, text: str, encode_piece: Callable[[str], bytes]) -> bytes:
        encoded = []
        for part in self._added_pattern.split(text):
            if part in self._added:
                encoded.append(self._added[part])
            elif part:
                encoded.extend(map(encode_piece, self._pieces(part)))
        return b"".join(encoded)

    def _pieces(self, text: str) -> list[str]:
        if self._normalizer is not None:
            text = self._normalizer.normalize_str(text)
        if self._pre_tokenizer is None:
            return [text]
        return [piece for piece, _ in self._pre_tokenizer.pre_tokenize_str(text)]

    def _encode_piece(self, piece: str) -> bytes:
        return pack_ids(self._merge(piece))

    def _encode_word(self, raw: bytes) -> bytes:
        """Encode one whitespace-delimited word, with a fast path for printable Latin-1.

        Printable Latin-1 is already in NFC form and is stable across Unicode versions. Such words
        are split here, so that ``Word,`` and ``word.`` share the cache entry for ``word``.
        """
        word = raw.decode(errors="replace")
        if self._is_unusual(word):
            return self._encode_text(word, self._encode_piece)
        pieces = self._latin_pieces(word.lower())
        if pieces == [word]:
            return self._encode_piece(
                raw.decode("latin-1").translate(self._byte_symbols)
            )
        return b"".join([self._memo[piece.encode()] for piece in pieces])


class _BoundedCache(dict):
    """A cache that evicts its newest entries when full, as frequent keys tend to appear first."""

    def __init__(self, compute: Callable):
        self._compute = compute

    def __missing__(self, key):
        value = self._compute(key)
        if len(key) <= MAX_CACHE_KEY_BYTES:
            if len(self) >= MEMO_ENTRIES:
                for _ in range(MEMO_ENTRIES // 4):
                    self.popitem()
            self[key] = value
        return value


def _latin_word_pattern() -> re.Pattern:
    """Compile the word pattern for the faster ``re`` engine, expanding its classes for Latin-1."""
    latin1_chars = "".join(map(chr, range(256)))

    def expand_class(character_class: re.Match) -> str:
        return "".join(regex.findall(character_class[0], latin1_chars))

    return re.compile(re.sub(r"\\p\{\w\}", expand_class, _WORD_PATTERN))


def _byte_symbols() -> str:
    """Return the byte-level alphabet: printable bytes map to themselves, others to U+0100 on."""
    unprintable = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
    return "".join(
        chr(0x100 + unprintable.index(b) if b in unprintable else b) for b in range(256)
    )
