"""Shared helpers for document operators: word and line splitting, and row keys.

A document is a row with an integer ``doc_id`` and a ``text``. Operators compute their decisions on
narrow rows of keys and hashes, then attach them to the documents with a single join.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.binding import let

WHITESPACE = " \t\n\x0b\x0c\r"
WORD = r"[^\x20\x09-\x0D]+"
DOCUMENT_KEY = ["id", "digest"]

MAX_LONG = 2**63 - 1


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text gives an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), 0)


def lines(text: Column) -> Column:
    """Split text on line feeds. Null text gives a single empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the given zero-based lines. A null ``line_numbers`` leaves the text unchanged."""

    def join_remaining(all_lines: Column) -> Column:
        keep_indices = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), line_numbers
        )
        return F.array_join(
            F.transform(keep_indices, lambda index: all_lines[index]), "\n"
        )

    return F.when(line_numbers.isNull(), text).otherwise(
        let(lines(text), join_remaining)
    )


def null_safe_hash(*values: Column) -> Column:
    """Compute a 64-bit hash that, unlike plain ``xxhash64``, depends on which values are null."""
    return F.xxhash64(*values, *(value.isNull() for value in values))


def sortable_id(doc_id: Column) -> Column:
    """Cast an id to a non-null bigint, with null ids sorting last."""
    return F.coalesce(doc_id.cast("bigint"), F.lit(MAX_LONG))


def wrap_with_key(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Wrap each document in a ``row`` struct and add a non-null ``DOCUMENT_KEY`` that sorts by id.

    Rows share a key if they match on id, text and ``extra_cols``, so null or duplicate ids neither
    conflate different texts nor create a hot key. The struct prevents input column names from
    colliding with internal ones.
    """
    identity_cols = [F.col(name) for name in ("doc_id", "text", *extra_cols)]
    return docs.select(
        sortable_id(F.col("doc_id")).alias("id"),
        null_safe_hash(*identity_cols).alias("digest"),
        F.struct("*").alias("row"),
    )


def join_decisions(
    keyed_df: DataFrame, decisions_df: DataFrame, how: str = "left"
) -> DataFrame:
    """Join keyed documents to at most one decision per key. A hash join avoids sorting texts."""
    return keyed_df.join(decisions_df.hint("shuffle_hash"), DOCUMENT_KEY, how)


def unwrap_rows(df: DataFrame, results: Mapping[str, Column]) -> DataFrame:
    """Flatten the ``row`` struct and add ``results``, replacing any fields of the same name."""
    fields = [(name, F.col("row")[name]) for name in df.schema["row"].dataType.names]
    existing_names = {name.lower() for name, _ in fields}
    return df.select(
        *(results.get(name.lower(), field).alias(name) for name, field in fields),
        *(
            value.alias(name)
            for name, value in results.items()
            if name not in existing_names
        ),
    )
