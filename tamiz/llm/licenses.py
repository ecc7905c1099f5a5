"""Licence detection by sentence matching (based on German, Manabe and Inoue, ASE 2010).

Legal sentences are mapped to known sentence ids, and ordered rules map sequences of ids to
licences. The scan is a single projection of DataFrame functions, with no shuffle.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.functions.binding import let
from tamiz.llm.documents import unwrap_rows
from tamiz.llm.license_rules import (
    LEGAL_STEMS,
    RULES,
    SENTENCE_PATTERNS,
    TERMS,
    LicenseRule,
)

UNKNOWN = "unknown"

# Split at terminal punctuation followed by whitespace (except the "v." of a version) and at lines
# without words. A single line break is not a boundary, because licence headers are hard-wrapped.
_SENTENCE_END = r"[.!?](?<!\b[vV]\.)\s|\n[\h\r#*/;-]*+\n"


def scan_licenses(
    docs: DataFrame,
    sentence_patterns: Mapping[str, str] = SENTENCE_PATTERNS,
    rules: Sequence[LicenseRule] = RULES,
    legal_stems: str = LEGAL_STEMS,
) -> DataFrame:
    """Add ``license_sentences``, ``licenses`` and ``license_terms`` to each document.

    ``license_sentences`` lists sentence ids in text order, with ``unknown`` for a sentence that
    matches ``legal_stems`` but no known pattern. Such a sentence breaks a rule match, so a licence
    with an added clause is not mistaken for the original; non-legal text is skipped. ``licenses``
    lists distinct licences in text order, using SPDX identifiers where available. ``license_terms``
    is their most restrictive category, ``unknown`` if the legal sentences match no rule, or
    ``none`` if there are no legal sentences.

    Null or empty text has no sentences, and texts are never truncated. Each row is classified by
    its text alone, so null ids and duplicate rows pass through. Empty input gives empty output, and
    the added columns replace input columns of the same name.
    """
    text = F.coalesce("row.text", F.lit(""))

    def apply_rules(sentence_ids: Column) -> Column:
        matched = F.when(F.size(sentence_ids) > 0, _matching_rules(sentence_ids, rules))
        return F.struct(
            sentence_ids.alias("sentences"), matched.otherwise(F.array()).alias("rules")
        )

    # Use a generator so that predicate pushdown cannot duplicate this expensive expression.
    scan = F.inline(
        F.transform(
            F.array(_extract_sentence_ids(text, sentence_patterns, legal_stems)),
            apply_rules,
        )
    )
    scanned_df = docs.select(F.struct("*").alias("row")).select("row", scan)

    license_names = F.lit([rule.license for rule in rules])
    restriction_levels = F.lit([TERMS.index(rule.terms) for rule in rules])
    max_level = F.array_max(
        F.transform("rules", lambda index: restriction_levels[index])
    )
    strictest_terms = F.get(F.lit(list(TERMS)), max_level)
    fallback_terms = F.when(F.size("sentences") > 0, UNKNOWN).otherwise("none")
    return unwrap_rows(
        scanned_df,
        {
            "license_sentences": F.col("sentences"),
            "licenses": F.array_distinct(
                F.transform("rules", lambda index: license_names[index])
            ),
            "license_terms": F.coalesce(strictest_terms, fallback_terms),
        },
    )


def _extract_sentence_ids(
    text: Column, patterns: Mapping[str, str], legal_stems: str
) -> Column:
    """Return the ids of the legal sentences in text order.

    A sentence yields several ids if known sentences run together without terminal punctuation.
    """

    def classify_sentence(normalised: Column) -> Column:
        matches = [
            F.struct(
                F.regexp_instr(normalised, F.lit(f"\\b(?:{pattern})\\b")).alias("at"),
                F.lit(name).alias("name"),
            )
            for name, pattern in patterns.items()
        ]
        known_ids = F.sort_array(
            F.filter(F.array(*matches), lambda match: match["at"] > 0)
        )["name"]
        return let(
            known_ids,
            lambda ids: F.when(F.size(ids) > 0, ids).otherwise(F.lit([UNKNOWN])),
        )

    legal_pattern = f"(?i)\\b(?:{legal_stems})"
    legal_sentences = F.filter(
        F.split(text, _SENTENCE_END), lambda sentence: sentence.rlike(legal_pattern)
    )
    return F.flatten(
        F.transform(
            F.transform(legal_sentences, _normalise_sentence), classify_sentence
        )
    )


def _normalise_sentence(sentence: Column) -> Column:
    cleaned = F.trim(F.regexp_replace(F.lower(sentence), r"[^\p{L}\p{N}]+", " "))
    return F.replace(cleaned, F.lit("licenc"), F.lit("licens"))


def _matching_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return matching rule indices in text order. Each rule replaces its matches with its index."""
    encoded_ids = F.concat(F.lit("<"), F.array_join(sentence_ids, "><"), F.lit(">"))
    rewritten = reduce(
        lambda acc, index: F.regexp_replace(
            acc, _rule_pattern(rules[index]), f"#{index};"
        ),
        range(len(rules)),
        encoded_ids,
    )
    return F.regexp_extract_all(rewritten, F.lit("#([0-9]+);"), 1).cast("array<int>")


def _rule_pattern(rule: LicenseRule) -> str:
    def token_to_regex(token: str) -> str:
        alternatives = "|".join(map(re.escape, token.removesuffix("?").split("|")))
        return f"(?:<(?:{alternatives})>)" + "?" * token.endswith("?")

    return "".join(map(token_to_regex, rule.sentences.split()))
