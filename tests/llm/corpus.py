"""Small test corpora. All texts are synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that collide with the operators' intermediate or output columns.
CONFLICTING_COLUMNS = (
    "id",
    "digest",
    "row",
    "size",
    "kept",
    "shard",
    "ids",
    "epoch",
    "line",
    "a.b",
    "Taken",
)


def make_document(
    doc_id: int | None, text: str | None, source="web", lang="en"
) -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_text(seed, n_words: int) -> str:
    """Generate deterministic random words that differ from seed to seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeéfghiklmnoprstu", k=6)) for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def fingerprint(text: str | None) -> int:
    """Compute a reference SimHash directly from its definition."""
    words = split_words("".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def edge_case_documents() -> list[dict]:
    """Return documents with nulls in each column, blank and long texts, duplicate IDs and rows."""
    long_text = "\n".join(make_text(f"long {line}", 50) for line in range(800))
    special_chars = (
        "ΟΔΟΣ İstanbul é a b c\x1c\x00 日本語 🙂 <|endoftext|>it's 3½\r\n\x0b"
    )
    return [
        make_document(9001, None),
        make_document(9002, ""),
        make_document(9003, " \t\n\r\n"),
        make_document(None, make_text("no id", 30)),
        make_document(None, make_text("no id either", 30)),
        make_document(None, None, None, None),
        make_document(9004, make_text("no source", 30), None, None),
        make_document(9005, make_text("one of two", 30)),
        make_document(9005, make_text("two of two", 30)),
        *[make_document(9006, make_text("thrice", 30))] * 3,
        make_document(9007, long_text),
        make_document(9008, "x" * 20_000),
        make_document(-9009, special_chars + make_text("unusual", 20)),
    ]


def make_df(
    spark: SparkSession, rows: Iterable[dict], schema: pa.Schema = DOCUMENT
) -> DataFrame:
    """Build a DataFrame from the rows, with extra columns to test for name collisions."""
    df = spark.createDataFrame(pa.Table.from_pylist(list(rows), schema))
    return df.repartition(3).withColumns(
        {name: F.lit("mine") for name in CONFLICTING_COLUMNS}
    )
