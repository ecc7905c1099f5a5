"""Token ids stored as raw binary shards, with constant-time lookup by document key.

A store is a folder that every executor can access through ``pyarrow.fs``:

- ``shard-N.ids``: raw little-endian token ids, in the narrowest type that fits the vocabulary.
  Documents are sorted by ascending id within and across shards.
- ``index-N.mph``: a minimal perfect hash table for one hash bucket of the keys. Each record holds
  a key's fingerprint, shard, offset and length.
- ``keys``: the keys as Parquet, since the index does not store them.
- ``manifest.json``, written last: the id type, the bucket count and each shard's start offset.

A key consists of ``doc_id`` and ``copy``, a zero-based row number within that id.
"""

import json
import struct
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from itertools import accumulate, chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyarrow.fs import FileSelector, FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tamiz.errors import TamizError
from tamiz.llm.documents import DOCUMENT_KEY, MAX_LONG, wrap_with_key, sortable_id
from tamiz.llm.perfect_hash import build_table, find_records
from tamiz.llm.tokenization import (
    PACKED_ID,
    TextEncoder,
    ids_column,
    ids_type,
    pack_ids,
    read_tokenizer,
    split_batches,
)
from tamiz.llm.workers import cache_per_worker, slice_by_size
from tamiz.operators.ordered import running_totals
from tamiz.scratch import materialize

_LOCATION_FIELDS = ("shard", "offset", "n_tokens")
_INDEX_RECORD = np.dtype(
    {
        "names": ("fingerprint", *_LOCATION_FIELDS),
        "formats": ("<u8", "<u4", "<u8", "<u4"),
    }
)
_KEY_SCHEMA = "doc_id long, copy long"
_IDS_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class Manifest:
    """Metadata required to read a store's shard and index files."""

    id_type: str
    buckets: int
    shard_starts: list[int]


@dataclass(frozen=True)
class TokenStore:
    """A persisted token store, with Spark batch reads (``fetch``) and local lookups (``get``)."""

    folder: str
    manifest: Manifest

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        tokenizer: str,
        eos_id: int,
        bucket_keys: int = 1 << 16,
    ) -> "TokenStore":
        """Encode each text with the tokenizer file, append ``eos_id``, and write a new ``folder``.

        Texts are shuffled once, range-partitioned by id; each task then writes one shard. File
        writes are atomic and task retries are idempotent.

        Null or empty texts are stored as just the EOS id, and texts are never truncated. Null ids
        sort last and are treated as one id. Rows with the same id, including exact duplicates, are
        all stored and distinguished by ``copy``. Empty input produces an empty store. Extra columns
        are ignored.
        """
        fs, path = FileSystem.from_uri(folder)
        if fs.get_file_info(FileSelector(path, allow_not_found=True)):
            raise TamizError(f"{folder} is not empty")
        fs.create_dir(path)

        tokenizer_json = read_tokenizer(tokenizer)
        max_token_id = max(
            eos_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()
        )
        id_type = "<u2" if max_token_id < 1 << 16 else "<u4"
        locations = materialize(
            _write_shards(docs, folder, tokenizer_json, eos_id, id_type)
        )

        shard_stats = (
            locations.groupBy("shard").agg(F.sum("n_tokens"), F.count("*")).collect()
        )
        token_counts = {shard: n_tokens for shard, n_tokens, _ in shard_stats}
        sizes = (
            token_counts.get(shard, 0)
            for shard in range(max(token_counts, default=-1) + 1)
        )
        n_buckets = 1 + sum(n_keys for _, _, n_keys in shard_stats) // bucket_keys
        manifest = Manifest(id_type, n_buckets, [0, *accumulate(sizes)])

        numbered = running_totals(
            locations, ["id"], ["shard", "offset"], {"copy": F.lit(1)}
        )
        entries = materialize(numbered.withColumn("copy", F.col("copy") - 1))
        entries.select("doc_id", "copy").write.parquet(f"{folder}/keys")
        _write_index(entries, folder, n_buckets)
        with _open_atomic_writer(folder, "manifest.json") as file:
            file.write(json.dumps(asdict(manifest)).encode())
        return cls(folder, manifest)

    @classmethod
    def open(cls, folder: str) -> "TokenStore":
        """Open the fully written store in ``folder``."""
        with _open_file(folder, "manifest.json") as file:
            return cls(folder, Manifest(**json.loads(file.read())))

    def keys(self, spark: SparkSession) -> DataFrame:
        """Return the ``doc_id`` and ``copy`` of every stored document."""
        return spark.read.schema(_KEY_SCHEMA).parquet(f"{self.folder}/keys")

    def get(self, doc_id: int | None, copy: int = 0) -> np.ndarray | None:
        """Return a document's token ids, or None if absent, in a constant number of small reads."""
        key = (MAX_LONG if doc_id is None else doc_id, copy)
        bucket = (_xxhash64(*key, 0) >> 1) % self.manifest.buckets
        with _open_file(self.folder, _index_name(bucket)) as index:
            _, records = find_records(
                index, _INDEX_RECORD, np.array([_xxhash64(*key, 1)], np.uint64)
            )
        if not len(records):
            return None
        _, shard, offset, n_tokens = records[0].tolist()
        with _open_file(self.folder, _shard_name(shard)) as shard_file:
            return _read_ids(shard_file, self.manifest.id_type, offset, n_tokens)

    def fetch(self, keys: DataFrame, packed: bool = False) -> DataFrame:
        """Look up (``doc_id``, ``copy``) keys in the index and read their token ``ids``.

        ``start`` is the document's global token offset. Missing keys are dropped. Only keys and
        locations are shuffled: first by bucket, then by shard and offset.
        """
        folder, manifest = self.folder, self.manifest

        def find_locations(requested: pa.Table) -> pa.Table:
            fingerprints = requested["fingerprint"].to_numpy().view(np.uint64)
            with _open_file(
                folder, _index_name(requested["bucket"][0].as_py())
            ) as index:
                found, records = find_records(index, _INDEX_RECORD, fingerprints)
            locations = {
                name: records[name].astype(np.int64) for name in _LOCATION_FIELDS
            }
            return pa.table(
                {name: requested[name].take(found) for name in ("doc_id", "copy")}
                | locations
            )

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                shards = batch["shard"].to_numpy()
                for shard in np.unique(shards).tolist():
                    yield from _read_shard(
                        folder, manifest, batch.filter(shards == shard), packed
                    )

        requested = keys.select(
            F.col("doc_id").cast("bigint"), F.col("copy").cast("bigint")
        )
        return (
            requested.distinct()
            .withColumns(_key_hashes(manifest.buckets))
            .groupBy("bucket")
            .applyInArrow(
                find_locations, f"{_KEY_SCHEMA}, shard long, offset long, n_tokens long"
            )
            .transform(materialize)
            .repartitionByRange(len(manifest.shard_starts), "shard", "offset")
            .sortWithinPartitions("shard", "offset")
            .mapInArrow(
                read_partition, f"{_KEY_SCHEMA}, start long, ids {ids_type(packed)}"
            )
        )


def _write_shards(
    docs: DataFrame, folder: str, tokenizer_json: str, eos_id: int, id_type: str
) -> DataFrame:
    """Return each document's location. Evaluating the result writes the shards as a side effect."""
    get_encoder = cache_per_worker(docs.sparkSession, TextEncoder, tokenizer_json)
    eos = pack_ids([eos_id])

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = split_batches(batches, "text")
        if (first := next(batches, None)) is None:
            return
        shard, offset = TaskContext.get().partitionId(), 0
        with _open_atomic_writer(folder, _shard_name(shard)) as file:
            for batch in chain([first], batches):
                encoded = [
                    get_encoder().encode(text) + eos
                    for text in batch["text"].to_pylist()
                ]
                file.write(
                    np.frombuffer(b"".join(encoded), PACKED_ID)
                    .astype(id_type)
                    .tobytes()
                )
                sizes = (
                    np.array([len(ids) for ids in encoded], np.int64)
                    // PACKED_ID.itemsize
                )
                locations = (
                    np.full_like(sizes, shard),
                    offset + np.cumsum(sizes) - sizes,
                    sizes,
                )
                columns = [batch["id"], batch["doc_id"], *locations]
                yield pa.record_batch(columns, ["id", "doc_id", *_LOCATION_FIELDS])
                offset += sizes.sum()

    return (
        wrap_with_key(docs)
        .select(
            *DOCUMENT_KEY,
            F.col("row.doc_id").cast("bigint").alias("doc_id"),
            F.col("row.text").cast("binary").alias("text"),
        )
        .repartitionByRange(*DOCUMENT_KEY)
        .sortWithinPartitions(*DOCUMENT_KEY)
        .mapInArrow(
            write_partition,
            "id long, doc_id long, shard long, offset long, n_tokens long",
        )
    )


def _write_index(entries: DataFrame, folder: str, n_buckets: int) -> None:
    """Write each bucket's hash table from a task. Keys are unique, so buckets are not skewed."""

    def write_bucket(bucket: pa.Table, bucket_entries: pa.Table) -> pa.Table:
        records = np.empty(len(bucket_entries), _INDEX_RECORD)
        for name in _INDEX_RECORD.names:
            records[name] = bucket_entries[name].to_numpy()
        with _open_atomic_writer(
            folder, _index_name(bucket["bucket"][0].as_py())
        ) as file:
            file.write(build_table(records))
        return bucket

    all_buckets = entries.sparkSession.range(n_buckets).toDF("bucket").groupBy("bucket")
    hashed = entries.withColumns(_key_hashes(n_buckets)).select(
        "bucket", *_INDEX_RECORD.names
    )
    all_buckets.cogroup(hashed.groupBy("bucket")).applyInArrow(
        write_bucket, "bucket long"
    ).count()


def _key_hashes(n_buckets: int) -> dict[str, Column]:
    key = (sortable_id(F.col("doc_id")), F.col("copy"))
    bucket_hash, fingerprint = (
        F.xxhash64(*key, F.lit(salt).cast("bigint")) for salt in (0, 1)
    )
    return {
        "bucket": F.shiftrightunsigned(bucket_hash, 1) % n_buckets,
        "fingerprint": fingerprint,
    }


def _xxhash64(*values: int) -> int:
    """Reproduce Spark's ``xxhash64`` of bigints as an unsigned integer.

    The initial seed is 42, and each hash seeds the next.
    """
    result = 42
    for value in values:
        result = xxhash.xxh64_intdigest(struct.pack("<q", value), result)
    return result


def _read_shard(
    folder: str, manifest: Manifest, locations: pa.RecordBatch, packed: bool
) -> Iterator[pa.RecordBatch]:
    shard = locations["shard"][0].as_py()
    with _open_file(folder, _shard_name(shard)) as file:
        for row_slice in slice_by_size(
            locations["n_tokens"].to_numpy(), _IDS_PER_BATCH
        ):
            chunk = locations[row_slice]
            spans = zip(chunk["offset"].to_pylist(), chunk["n_tokens"].to_pylist())
            documents = (_read_ids(file, manifest.id_type, *span) for span in spans)
            ids = [document.astype(PACKED_ID).tobytes() for document in documents]
            starts = manifest.shard_starts[shard] + chunk["offset"].to_numpy()
            columns = [chunk["doc_id"], chunk["copy"], starts, ids_column(ids, packed)]
            yield pa.record_batch(columns, ["doc_id", "copy", "start", "ids"])


def _read_ids(file: pa.NativeFile, id_type: str, offset: int, count: int) -> np.ndarray:
    itemsize = np.dtype(id_type).itemsize
    return np.frombuffer(
        file.read_at(count * itemsize, offset * itemsize), id_type, count
    )


def _shard_name(shard: int) -> str:
    return f"shard-{shard:06}.ids"


def _index_name(bucket: int) -> str:
    return f"index-{bucket:06}.mph"


def _open_file(folder: str, name: str) -> pa.NativeFile:
    fs, path = FileSystem.from_uri(folder)
    return fs.open_input_file(f"{path}/{name}")


@contextmanager
def _open_atomic_writer(folder: str, name: str) -> Iterator[pa.NativeFile]:
    fs, path = FileSystem.from_uri(folder)
    temp_path = f"{path}/_{name}.{uuid4().hex}"
    with fs.open_output_stream(temp_path) as file:
        yield file
    fs.move(temp_path, f"{path}/{name}")
