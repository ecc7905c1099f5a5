"""Row validation by named rules."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.errors import FeedError
from tamiz.operators.joins import lookup_join
from tamiz.schema import REASON

# Maps each reason code to its failure condition, in reporting order.
# A condition that evaluates to null does not fail the row.
Rules = Mapping[str, Column]


@dataclass(frozen=True)
class Lookup:
    """A lookup table that rules can reference. It must have at most one row per join key."""

    table: DataFrame
    keys: Sequence[str]


def failed_codes(rules: Rules) -> Column:
    """Return the codes of all failed rules joined by ``", "``, or an empty string if none fail."""
    return F.concat_ws(
        ", ", *(F.when(condition, code) for code, condition in rules.items())
    )


def validate(df: DataFrame, rules: Rules, lookups: Iterable[Lookup] = ()) -> DataFrame:
    """Add ``rejection_reason`` to every row. Rules see null lookup columns for unmatched rows."""
    joined_df = df
    for lookup in lookups:
        joined_df = lookup_join(joined_df, lookup.table, lookup.keys, "left")
    return joined_df.select(*df.columns, failed_codes(rules).alias(REASON))


def require_columns(df: DataFrame, required_cols: Iterable[str]) -> None:
    """Raise a ``FeedError`` listing any required columns that are missing from ``df``."""
    existing_cols = set(df.columns)
    if missing_cols := [name for name in required_cols if name not in existing_cols]:
        raise FeedError(f"missing required columns: {', '.join(missing_cols)}")
