"""Compact digests of large outputs, for comparing runs and auditing written data."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import groupby, islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tamiz.llm.chat_template import parse_marked, unescape
from tamiz.llm.tokenization import PACKED_ID, split_batches

_CONVERSATION_DIGEST_SCHEMA = """
    conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
    formatted_chars long, rewrites_history boolean
"""
_ROWS_PER_BATCH = 4096


def conversation_digests(formatted_df: DataFrame) -> DataFrame:
    """Compute per-conversation digests by parsing output formatted with ``render_marked``.

    ``turns_sha256`` covers each turn's role and text, each followed by a line feed. ``loss_chars``
    and ``loss_sha256`` cover the unescaped text selected by the loss mask. Partial SHA-256 hashes
    cannot be merged, so a conversation's parts are hashed incrementally in order, without buffering
    the whole conversation. Unsplit conversations are processed without a shuffle.
    """
    schema = to_arrow_schema(StructType.fromDDL(_CONVERSATION_DIGEST_SCHEMA))

    def digest_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for batch in split_batches(batches, "text")
            for part in batch.to_pylist()
        )
        rows = (
            _digest_conversation(*group)
            for group in groupby(parts, lambda part: part["conv_id"])
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, schema)

    required_cols = ["conv_id", "part", "text", "loss_mask", "rewritten_at"]
    unsplit_df = formatted_df.where(~F.col("is_cut")).select(required_cols)
    split_df = formatted_df.where("is_cut").select(required_cols)
    sorted_df = split_df.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return unsplit_df.mapInArrow(digest_batches, _CONVERSATION_DIGEST_SCHEMA).union(
        sorted_df.mapInArrow(digest_batches, _CONVERSATION_DIGEST_SCHEMA)
    )


def encoding_digests(encoded_df: DataFrame) -> DataFrame:
    """Return each row's token count and SHA-256 hashes of its packed ids and decoded text."""
    return encoded_df.select(
        "doc_id",
        F.floor(F.octet_length("ids") / PACKED_ID.itemsize).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def payload_digests(fetched_df: DataFrame) -> DataFrame:
    """Return the start offset, token count and CRC-32 of packed ids per token store document."""
    return fetched_df.select(
        "doc_id",
        "start",
        F.floor(F.octet_length("ids") / PACKED_ID.itemsize).alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"),
    )


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    row = {
        "n_turns": 0,
        "loss_chars": 0,
        "formatted_chars": 0,
        "rewrites_history": False,
    }
    for part in parts:
        for turn in parse_marked(part["text"]):
            turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
            row["n_turns"] += 1
        for span in part["loss_mask"]:
            loss_text = unescape(part["text"][span["start"] : span["end"]])
            loss_hash.update(loss_text.encode())
            row["loss_chars"] += len(loss_text)
        row["formatted_chars"] += len(part["text"])
        row["rewrites_history"] |= part["rewritten_at"] is not None
    return dict(
        row,
        conv_id=conv_id,
        turns_sha256=turns_hash.hexdigest(),
        loss_sha256=loss_hash.hexdigest(),
    )
