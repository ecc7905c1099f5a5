"""Line deduplication: remove repeated runs of lines across a corpus, keeping the first of each."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tamiz.llm.documents import (
    DOCUMENT_KEY,
    WHITESPACE,
    join_decisions,
    wrap_with_key,
    lines,
    unwrap_rows,
    remove_lines,
)
from tamiz.llm.suffix_array import (
    longest_earlier_matches,
    assign_lexicographic_names,
    suffix_array,
)
from tamiz.operators.joins import salted_join
from tamiz.scratch import materialize

# Two hashes and the length identify a line; one 64-bit hash would collide in a large corpus.
_LINE_KEY = ["hash", "checksum", "chars"]


def remove_repeated_runs(
    docs: DataFrame, min_lines: int = 1, min_chars: int = 200
) -> DataFrame:
    """Remove duplicate runs of consecutive lines from each document's ``text``.

    By default, a single line of any length counts as a run. With a larger ``min_lines``, a run must
    have at least that many lines or ``min_chars`` characters. A run is a duplicate if the same run
    starts earlier in its document or in one with a smaller id, so the first occurrence of each line
    is kept. Lines are trimmed before comparison; blank lines are ignored when matching and removed
    only from inside a duplicate run.

    Adds ``n_removed_lines`` and ``removed_runs``, which lists the maximal, possibly overlapping
    runs by their zero-based ``first_line`` and ``last_line`` in the original text.

    Null and empty texts are unchanged, and a fully duplicated text becomes empty. Null ids sort
    last, and texts sharing an id are ordered by hash. Rows with the same id and text count as one
    document and get the same result. Texts and runs may have any length, empty input gives empty
    output, and the added columns replace input columns of the same name.
    """
    keyed_df = wrap_with_key(docs)
    sequences_df = materialize(_build_line_sequences(keyed_df, min_lines, min_chars))
    matched_df = sequences_df.join(
        longest_earlier_matches(suffix_array(sequences_df), sequences_df.count()), "at"
    )
    removals_df = materialize(
        matched_df.groupBy(*DOCUMENT_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("number", "chars", "match"))).alias(
                "cells"
            )
        )
        .select(
            *DOCUMENT_KEY,
            _maximal_runs(F.col("cells"), min_lines, min_chars).alias("runs"),
        )
        .withColumn("numbers", _line_numbers(F.col("runs")))
    )
    return unwrap_rows(
        join_decisions(keyed_df, removals_df.filter(F.size("runs") > 0)),
        {
            "text": remove_lines(F.col("row.text"), F.col("numbers")),
            "removed_runs": F.coalesce("runs", F.array()),
            "n_removed_lines": F.coalesce(F.array_size("numbers"), F.lit(0)).cast(
                "bigint"
            ),
        },
    )


def _build_line_sequences(
    keyed_df: DataFrame, min_lines: int, min_chars: int
) -> DataFrame:
    """Encode the corpus as sequences of line ids, in corpus order.

    Unique lines cannot be part of a duplicate run, so they only act as sequence boundaries.
    Sequences below both size thresholds cannot contain a qualifying run and are dropped.
    """
    hashed_df = materialize(_hash_lines(keyed_df))
    duplicates_df = hashed_df.groupBy(*_LINE_KEY).count().filter(F.col("count") > 1)
    symbols_df = materialize(assign_lexicographic_names(duplicates_df))

    position = F.col("place")
    document_window = Window.partitionBy(*DOCUMENT_KEY).orderBy("place")
    sequence_window = Window.partitionBy(*DOCUMENT_KEY, "sequence")
    return (
        salted_join(hashed_df, symbols_df, _LINE_KEY, counted="count")
        .select(
            *DOCUMENT_KEY, "place", "number", "chars", F.col("name").alias("symbol")
        )
        .distinct()
        .repartitionByRange(*DOCUMENT_KEY)
        .withColumn("sequence", position - F.row_number().over(document_window))
        .withColumns(
            {
                "length": F.count("*").over(sequence_window),
                "all_chars": F.sum("chars").over(sequence_window),
                "remaining": F.max(position).over(sequence_window) - position + 1,
            }
        )
        .filter((F.col("length") >= min_lines) | (F.col("all_chars") >= min_chars))
        .sortWithinPartitions(*DOCUMENT_KEY, "place")
        .withColumn("at", F.monotonically_increasing_id())
        .withColumn("end", F.col("at") + F.col("remaining"))
        .select(*DOCUMENT_KEY, "number", "chars", "symbol", "at", "end", "length")
    )


def _hash_lines(keyed_df: DataFrame) -> DataFrame:
    """Hash each non-blank line. ``number`` indexes all lines; ``place`` indexes non-blank lines."""

    def to_line_struct(line: Column, index: Column) -> Column:
        return F.struct(
            index.alias("number"), F.btrim(line, F.lit(WHITESPACE)).alias("text")
        )

    numbered = F.transform(lines(F.col("row.text")), to_line_struct)
    non_blank = F.filter(numbered, lambda line: line["text"] != "")
    return keyed_df.select(
        *DOCUMENT_KEY, F.posexplode(non_blank).alias("place", "line")
    ).select(
        *DOCUMENT_KEY,
        "place",
        "line.number",
        F.xxhash64("line.text").alias("hash"),
        F.crc32(F.col("line.text").cast("binary")).alias("checksum"),
        F.length("line.text").alias("chars"),
    )


def _maximal_runs(matches: Column, min_lines: int, min_chars: int) -> Column:
    """Return the matches that meet a size threshold and are not contained in the previous match."""

    def to_run(entry: Column, index: Column) -> Column:
        match_len = entry["match"]
        is_maximal = match_len >= F.coalesce(
            F.get(matches, index - 1)["match"], F.lit(0)
        )
        run_lines = F.slice(matches, index + 1, match_len.cast("int"))
        n_chars = F.aggregate(
            run_lines, F.lit(0), lambda acc, line: acc + line["chars"]
        )
        last_entry = matches[(index + match_len - 1).cast("int")]
        return F.when(
            is_maximal & ((match_len >= min_lines) | (n_chars >= min_chars)),
            F.struct(
                entry["number"].alias("first_line"),
                last_entry["number"].alias("last_line"),
            ),
        )

    return F.array_compact(F.transform(matches, to_run))


def _line_numbers(runs: Column) -> Column:
    """Return the distinct line numbers covered by the runs.

    Maximal runs that start later also end later, so only the previous run is checked for overlap.
    """

    def expand_run(run: Column, index: Column) -> Column:
        start = F.greatest(run["first_line"], F.get(runs, index - 1)["last_line"] + 1)
        return F.sequence(start, run["last_line"])

    return F.flatten(F.transform(runs, expand_run))
