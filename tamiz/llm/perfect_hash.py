"""A record file indexed by a minimal perfect hash of 64-bit fingerprints.

The hash is a cascade of bit arrays (Limasset, Rizk, Chikhi and Peterlongo, SEA 2017). A key sets
its bit at the first level where it has no collision, and its slot is that bit's rank: the number of
set bits before it. So n keys fill slots 0 to n - 1, and a lookup reads fewer than two words on
average. A missing key hits either no set bit or a record with a different fingerprint.

Layout, all little-endian: each level's word offset and the total word count (u32 each), the words
(64 bits, then the count of preceding set bits as u32), and the records in slot order.
"""

import numpy as np
import pyarrow as pa

_LEVELS = 63
_BITS_PER_KEY = 2
_LEVEL_START = np.dtype("<u4")
_WORD = np.dtype([("bits", "<u8"), ("before", "<u4")])
_HEADER_BYTES = (_LEVELS + 1) * _LEVEL_START.itemsize


def build_table(records: np.ndarray) -> bytes:
    """Serialise structured ``records`` as a hash table. ``fingerprint`` values must be unique."""
    bit_arrays, records_by_level = [], []
    for level in range(_LEVELS):
        n_words = -(-len(records) * _BITS_PER_KEY // 64)
        positions = _hash_positions(records["fingerprint"], level, n_words)
        has_one_key = np.bincount(positions, minlength=n_words * 64) == 1
        bit_arrays.append(np.packbits(has_one_key, bitorder="little").view("<u8"))
        collision_free = has_one_key[positions]
        records_by_level.append(
            records[collision_free][np.argsort(positions[collision_free])]
        )
        records = records[~collision_free]
    if len(records):
        raise ValueError("two keys have the same fingerprint")

    offsets = np.cumsum([0, *map(len, bit_arrays)]).astype(_LEVEL_START)
    words = np.zeros(offsets[-1], _WORD)
    words["bits"] = np.concatenate(bit_arrays)
    words["before"][1:] = np.cumsum(np.bitwise_count(words["bits"]))[:-1]
    return b"".join(part.tobytes() for part in (offsets, words, *records_by_level))


def find_records(
    file: pa.NativeFile, record_dtype: np.dtype, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indexes of the fingerprints present in the file, and their records.

    Looking up one fingerprint takes a few reads of a few bytes each, regardless of file size.
    """
    offsets = np.frombuffer(file.read_at(_HEADER_BYTES, 0), _LEVEL_START).tolist()
    slots = np.full(len(fingerprints), -1)
    for level, (start, end) in enumerate(zip(offsets, offsets[1:])):
        unresolved = np.flatnonzero(slots < 0)
        if start == end or not len(unresolved):
            break
        positions = _hash_positions(fingerprints[unresolved], level, end - start)
        words = _read_items(file, _HEADER_BYTES, _WORD, start + positions // 64)
        bit = np.uint64(1) << (positions % 64).astype(np.uint64)
        ranks = words["before"] + np.bitwise_count(words["bits"] & (bit - np.uint64(1)))
        slots[unresolved] = np.where(words["bits"] & bit, ranks.astype(np.int64), -1)

    candidates = np.flatnonzero(slots >= 0)
    records = _read_items(
        file,
        _HEADER_BYTES + offsets[-1] * _WORD.itemsize,
        record_dtype,
        slots[candidates],
    )
    is_match = records["fingerprint"] == fingerprints[candidates]
    return candidates[is_match], records[is_match]


def _hash_positions(fingerprints: np.ndarray, level: int, n_words: int) -> np.ndarray:
    """Map fingerprints to bit positions with a different hash per level (SplitMix64 constants)."""
    mixed = fingerprints + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64)
    mixed = (mixed ^ mixed >> 30) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ mixed >> 27) * np.uint64(0x94D049BB133111EB)
    return ((mixed ^ mixed >> 31) % np.uint64(max(1, n_words * 64))).astype(np.int64)


def _read_items(
    file: pa.NativeFile, offset: int, dtype: np.dtype, indexes: np.ndarray
) -> np.ndarray:
    """Read items from the array at byte ``offset``, using one read that spans only their range."""
    if not len(indexes):
        return np.empty(0, dtype)
    first = int(indexes.min())
    last = int(indexes.max())
    data = file.read_at(
        (last - first + 1) * dtype.itemsize, offset + first * dtype.itemsize
    )
    return np.frombuffer(data, dtype)[indexes - first]
