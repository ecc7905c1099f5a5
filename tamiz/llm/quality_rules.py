"""Quality rules: reject short and repetitive texts, and remove per-host boilerplate lines.

Menus, footers and notices are detected by a line's document frequency within its host. Implemented
entirely with DataFrame functions.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.binding import let
from tamiz.llm.documents import (
    DOCUMENT_KEY,
    WORD,
    join_decisions,
    null_safe_hash,
    wrap_with_key,
    lines,
    unwrap_rows,
    remove_lines,
    words,
)
from tamiz.operators.joins import lookup_join
from tamiz.scratch import materialize

SYMBOL = "[#*$%&|<>]"
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class QualityLimits:
    """Thresholds for per-document checks, boilerplate detection and minimum remaining text."""

    min_words: int = 20
    # A text fails if more than this percentage of its words are in repeated n-grams of this size.
    window_words: int = 8
    max_repeat_percent: int = 30
    # A line is removed if it appears in more than this number or fraction of its host's documents.
    max_line_documents: int = 20
    max_line_share: float = 0.05
    # Fractions are unreliable for small hosts, so always keep a line in fewer documents than this.
    min_line_documents: int = 5
    # A document is depleted if removal leaves under ``min_words`` or this fraction of its words.
    min_left_share: float = 0.25


def apply_quality_rules(
    docs: DataFrame, host_col: str = "source", limits: QualityLimits = QualityLimits()
) -> DataFrame:
    """Return all documents with boilerplate lines removed from ``text`` and quality flags added.

    Columns computed from the original text: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` (lines that contain a word and duplicate an earlier line), ``n_repeat_words``
    and ``base_failed``. Columns computed from the corpus: ``n_removed_lines``, ``n_removed_words``
    and ``depleted``. A document is ``kept`` unless it failed or is depleted.

    Line comparison ignores case, whitespace and numeric values. Identical texts count as one
    document, so a widely copied article is left to deduplication and not mistaken for boilerplate.

    A null or empty text has no words, fails and is left unchanged. Null hosts form one group.
    Duplicate rows get identical results, and rows with null ids are processed normally. Texts are
    never truncated, empty input gives empty output, and the added columns overwrite input columns
    of the same name.
    """
    keyed_df = wrap_with_key(docs, host_col)
    text = F.col("row.text")
    # Use a generator so that a filter on the quality flags cannot duplicate this costly expression.
    statistics = F.transform(
        F.array(words(text)),
        lambda tokens: _compute_text_statistics(text, tokens, limits),
    )
    annotated_df = join_decisions(
        keyed_df.select("*", F.inline(statistics)),
        _find_boilerplate_lines(keyed_df, host_col, limits),
    )

    n_words = F.col("n_words")
    too_repetitive = 100 * F.col("n_repeat_words") > limits.max_repeat_percent * n_words
    base_failed = (n_words < limits.min_words) | too_repetitive
    n_removed_words = F.coalesce("lost_words", F.lit(0))
    min_remaining_words = F.greatest(
        F.lit(limits.min_words), limits.min_left_share * n_words
    )
    depleted = (n_removed_words > 0) & (n_words - n_removed_words < min_remaining_words)
    return unwrap_rows(
        annotated_df,
        {
            "text": remove_lines(text, F.col("lost_lines")),
            **{name: F.col(name) for name in STATISTICS},
            "base_failed": base_failed,
            "n_removed_lines": F.coalesce(F.array_size("lost_lines"), F.lit(0)).cast(
                "bigint"
            ),
            "n_removed_words": n_removed_words,
            "depleted": depleted,
            "kept": ~base_failed & ~depleted,
        },
    )


def _compute_text_statistics(
    text: Column, tokens: Column, limits: QualityLimits
) -> Column:
    lines_with_words = F.filter(lines(text), lambda line: line.rlike(WORD))
    values = (
        F.size(tokens),
        F.length(F.array_join(tokens, "")),
        F.regexp_count(F.coalesce(text, F.lit("")), F.lit(SYMBOL)),
        let(lines_with_words, _count_duplicates),
        _words_in_repeated_windows(tokens, limits.window_words),
    )
    return F.struct(
        *(value.cast("bigint").alias(name) for name, value in zip(STATISTICS, values))
    )


def _count_duplicates(items: Column) -> Column:
    return F.size(items) - F.size(F.array_distinct(items))


def _words_in_repeated_windows(tokens: Column, width: int) -> Column:
    """Count words in repeated n-grams. Sorting makes duplicates adjacent: O(n log n), not O(n^2)."""

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            before = F.get(sorted_ngrams, i - 1)
            after = F.get(sorted_ngrams, i + 1)
            return (item["window"] == before["window"]) | (
                item["window"] == after["window"]
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts, lambda s, i: F.least(F.lit(width), s - F.get(starts, i - 1))
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    def count_repeated_words(ngrams: Column) -> Column:
        indexed = F.transform(
            ngrams, lambda x, i: F.struct(x.alias("window"), i.alias("start"))
        )
        starts = let(F.sort_array(indexed), find_duplicate_starts)
        return F.when(
            _count_duplicates(ngrams) > 0, let(starts, count_covered_words)
        ).otherwise(0)

    positions = F.sequence(F.lit(1), F.size(tokens) - width + 1)
    ngrams = F.transform(
        positions, lambda start: F.concat_ws(" ", F.slice(tokens, start, width))
    )
    return F.when(F.size(tokens) > width, let(ngrams, count_repeated_words)).otherwise(
        0
    )


def _find_boilerplate_lines(
    keyed_df: DataFrame, host_col: str, limits: QualityLimits
) -> DataFrame:
    """Return the boilerplate line numbers and their total word count for each affected document."""
    hashed_lines = materialize(_hash_lines(keyed_df, host_col))
    host_counts = hashed_lines.groupBy("host").agg(
        F.count_distinct("content").alias("host_documents")
    )
    line_counts = (
        hashed_lines.groupBy("host", "line")
        .agg(F.count_distinct("content").alias("documents"))
        .filter(F.col("documents") >= limits.min_line_documents)
    )
    host_threshold = limits.max_line_share * F.col("host_documents")
    frequent_lines = (
        lookup_join(line_counts, host_counts, ["host"])
        .filter(
            F.col("documents")
            > F.least(F.lit(limits.max_line_documents), host_threshold)
        )
        .select("host", "line")
    )
    zero = F.lit(0).cast("bigint")
    return (
        lookup_join(hashed_lines, frequent_lines, ["host", "line"], "semi")
        .groupBy(*DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("number", "n_words")).alias("lost"))
        .select(
            *DOCUMENT_KEY,
            F.col("lost.number").alias("lost_lines"),
            F.aggregate("lost.n_words", zero, lambda acc, x: acc + x).alias(
                "lost_words"
            ),
        )
    )


def _hash_lines(keyed_df: DataFrame, host_col: str) -> DataFrame:
    words_by_line = F.transform(lines(F.col("text")), words)
    normalised = F.regexp_replace(F.lower(F.array_join("words", " ")), "[0-9]+", "0")
    return (
        keyed_df.select(
            *DOCUMENT_KEY,
            "row.text",
            null_safe_hash(F.col("row")[host_col]).alias("host"),
        )
        .withColumn("content", F.xxhash64("text"))
        .select("*", F.posexplode(words_by_line).alias("number", "words"))
        .filter(F.size("words") > 0)
        .select(
            *DOCUMENT_KEY,
            "host",
            "content",
            "number",
            F.size("words").alias("n_words"),
            F.xxhash64(normalised).alias("line"),
        )
    )
