"""The cleaning stage, which turns raw records into clean rows, rejects and counters."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.errors import LimitError
from tamiz.functions.numbers import safe_divide, sum_counts
from tamiz.functions.payload import sale_payload
from tamiz.operators.bitmaps import bit_mask, block_index
from tamiz.operators.dedup import keep_first, keep_first_materialized
from tamiz.operators.validation import failed_codes, require_columns, validate
from tamiz.plans.rules import limit_rules, sale_rules, stored_value
from tamiz.plans.steps import CleaningOptions, normalize
from tamiz.schema import EXTRAS, FEED_FIELDS, REASON, ROW_ORDER, SALE_FIELDS, SALE_KEY
from tamiz.scratch import materialize

# Maps each counter to the per-row flag it sums over all input rows, including duplicates.
# The names are historical: dates_fixed counts unparseable dates, nulls_fixed all null cells.
_COUNTED_FLAGS = {
    "strings_cleaned": "cells_changed",
    "dates_fixed": "date_failed",
    "negatives_fixed": "was_negative",
    "nulls_fixed": "null_cells",
}
_SUMMED_COLUMNS = ("copies", *_COUNTED_FLAGS.values())


@dataclass(frozen=True)
class CleanedFeed:
    """A feed after cleaning and deduplication.

    ``rows`` holds the first record of each distinct sale, with its occurrence count (``copies``),
    its ``rejection_reason`` and, if that is empty, its table constraint ``violations``. Cleaning
    flags are summed across duplicates. Extra columns in the raw feed are passed through, and most
    methods can select them with ``extra_cols``. Until the feed is materialized, ``records`` holds
    the records before deduplication, with the same columns.
    """

    rows: DataFrame
    records: DataFrame | None = None

    def materialized(self, read_session: SparkSession | None = None) -> "CleanedFeed":
        """Materialize the feed so that jobs with several outputs compute it only once.

        The result is read back in ``read_session``, if provided.
        """
        if self.records is None:
            return CleanedFeed(materialize(self.rows, read_session, compact=True))
        records = materialize(self.records, read_session, compact=True)
        return CleanedFeed(
            keep_first_materialized(records, SALE_KEY, ROW_ORDER, _SUMMED_COLUMNS)
        )

    def uncounted_records(self) -> DataFrame:
        """Return ``records`` without the columns used only for counters."""
        return self.records.drop(*_SUMMED_COLUMNS)

    def valid(self, *extra_cols: Column | str) -> DataFrame:
        """Return the valid sales with ``fecha`` cast to a date and numbers not yet rounded."""
        valid_df = self.rows.filter(_is_valid()).withColumn(
            "fecha", stored_value("fecha")
        )
        return valid_df.select(ROW_ORDER, *SALE_FIELDS, *extra_cols)

    def rounded(self, *extra_cols: Column | str) -> DataFrame:
        """Return the valid sales cast to the table schema, with their ``violations``."""
        cast_cols = [stored_value(name).alias(name) for name in SALE_FIELDS]
        return self.rows.filter(_is_valid()).select(
            ROW_ORDER, *cast_cols, "violations", *extra_cols
        )

    def loadable(self, *extra_cols: Column | str) -> DataFrame:
        """Return the valid sales that satisfy all constraints, cast to the table schema."""
        return self.rounded(*extra_cols).filter(_is_loadable()).drop("violations")

    def rejects(self) -> DataFrame:
        """Return invalid and constraint-violating rows as JSON payloads with rejection reasons."""
        extras = F.col(EXTRAS) if EXTRAS in self.rows.columns else None
        return self.rows.filter(_is_not_loadable()).select(
            ROW_ORDER,
            sale_payload(extras).alias("raw_data"),
            F.coalesce("violations", REASON).alias(REASON),
        )

    def counters(self) -> DataFrame:
        """Return one row with the six cleaning counters, rejection rate and outcome counts."""
        return _summarize_counts(self.rows.agg(*_count_aggregates()))

    @cached_property
    def totals(self) -> dict[str, float | None]:
        """The ``counters`` as a dict keyed by name."""
        return _summarize_counts(self._blocks).first().asDict()

    def loadable_blocks(self) -> DataFrame:
        """Return the bitmap blocks that ``add_row_numbers`` uses to number ``loadable``."""
        return self._blocks.selectExpr(
            "block", "loadable AS count", "loadable_bits AS bits"
        )

    def reject_blocks(self) -> DataFrame:
        """Return the bitmap blocks that ``add_row_numbers`` uses to number ``rejects``."""
        return self._blocks.selectExpr(
            "block", "rejected + over_limit AS count", "refused_bits AS bits"
        )

    @cached_property
    def _blocks(self) -> DataFrame:
        """Per-block counts and bitmaps, computed in one pass for totals and both row numberings."""
        mask = bit_mask(F.col(ROW_ORDER))
        return materialize(
            self.rows.groupBy(block_index(ROW_ORDER)).agg(
                *_count_aggregates(),
                F.bit_or(F.when(_is_loadable(), mask)).alias("loadable_bits"),
                F.bit_or(F.when(_is_not_loadable(), mask)).alias("refused_bits"),
            )
        )

    def require_within_limits(self) -> None:
        """Raise ``LimitError`` if any valid sale violates a table constraint (strict mode)."""
        if count := self.totals["over_limit"]:
            violations_df = self.rows.filter(~_is_loadable())
            first_row, codes = violations_df.agg(
                F.min(ROW_ORDER), F.min_by("violations", ROW_ORDER)
            ).first()
            raise LimitError(
                f"{count} row(s) break a table limit, first row {first_row}: {codes}"
            )


def clean(
    raw_df: DataFrame, options: CleaningOptions = CleaningOptions()
) -> CleanedFeed:
    """Clean, deduplicate and validate a raw feed.

    ``row_order`` must be unique. Deduplication keeps the record with the lowest value.
    """
    require_columns(raw_df, [ROW_ORDER, *FEED_FIELDS])
    # Validate before deduplicating. Otherwise Spark would push filters on the validation result
    # down to the scan and parse everything twice.
    validated_df = validate(
        normalize(raw_df, options), {**sale_rules(), **options.extra_rules}
    )
    flag_sums = {
        flag: F.sum(F.col(flag).cast("int")) for flag in _COUNTED_FLAGS.values()
    }
    deduped_df = keep_first(
        validated_df, SALE_KEY, ROW_ORDER, {"copies": F.count("*"), **flag_sums}
    )
    violations = F.when(_is_valid(), failed_codes(limit_rules()))
    record_cols = {flag: F.col(flag).cast("bigint") for flag in flag_sums}
    record_cols |= {"copies": F.lit(1).cast("bigint"), "violations": violations}
    return CleanedFeed(
        deduped_df.withColumn("violations", violations),
        validated_df.withColumns(record_cols),
    )


def outcome_counts() -> list[Column]:
    """Return aggregates that count the rejected, over-limit and loadable ``CleanedFeed.rows``."""
    return [
        F.count_if(~_is_valid()).alias("rejected"),
        F.count_if(~_is_loadable()).alias("over_limit"),
        F.count_if(_is_loadable()).alias("loadable"),
    ]


def loadable_total() -> Column:
    """Return the stored total for loadable rows of ``CleanedFeed.rows``, and null otherwise."""
    return F.when(_is_loadable(), stored_value("total"))


def _count_aggregates() -> list[Column]:
    return [*(F.sum(name).alias(name) for name in _SUMMED_COLUMNS), *outcome_counts()]


def _summarize_counts(counts_df: DataFrame) -> DataFrame:
    original = sum_counts("copies")
    rejected = sum_counts("rejected")
    over_limit = sum_counts("over_limit")
    loadable = sum_counts("loadable")
    return counts_df.agg(
        original.alias("original_count"),
        *(sum_counts(flag).alias(name) for name, flag in _COUNTED_FLAGS.items()),
        (original - rejected - over_limit - loadable).alias("duplicates_removed"),
        rejected.alias("rejected"),
        (over_limit + loadable).alias("records_out"),
        safe_divide(rejected * 100, original).alias("rejection_rate"),
        over_limit.alias("over_limit"),
        loadable.alias("loadable"),
    )


def _is_valid() -> Column:
    return F.col(REASON) == ""


def _is_loadable() -> Column:
    """Check that a row has no constraint violations. Null for invalid rows, which are skipped."""
    return F.col("violations") == ""


def _is_not_loadable() -> Column:
    return ~_is_valid() | ~_is_loadable()
