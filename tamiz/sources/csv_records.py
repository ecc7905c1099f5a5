"""Parse lines into CSV records and fields while keeping reads splittable.

Spark supports quoted line breaks only by reading a whole file in one task. Instead, each line with
a quote computes its ending quote state for both possible starting states, and a prefix scan over
blocks of lines determines which one applies. The scan does not shuffle any text.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tamiz.functions.text import WHITE_SPACE_CLASS
from tamiz.operators.joins import broadcast_if_small
from tamiz.scratch import materialize

# A block holds at most 2^BLOCK_BITS consecutive lines of one file.
BLOCK_BITS = 16
# Multiline records are looked up in buckets of 2^6 lines.
_BUCKET_BITS = 6
# A record becomes one row in one task, so reject files whose quote stays open beyond this limit.
MAX_RECORD_LINES = 1_000_000

# A quote is special only at the start of a field. Text after the closing quote is kept.
_QUOTED_BODY_PATTERN = r'(?:[^"]++|"")*+'
_FIELD_PATTERN = rf'(?:"{_QUOTED_BODY_PATTERN}"?)?+[^,]*+'
_ENDS_IN_QUOTES_PATTERN = rf'\A(?:{_FIELD_PATTERN},)*+"{_QUOTED_BODY_PATTERN}\z'
_BLANK_LINE_PATTERN = rf"\A{WHITE_SPACE_CLASS}*+\z"


def ends_in_quotes(line: Column) -> Column:
    """Return whether the first line of a record ends inside a quoted field."""
    return line.contains('"') & line.rlike(_ENDS_IN_QUOTES_PATTERN)


def field_count(record: Column) -> Column:
    """Count the fields in a record. Return null for a blank line, which is not a record."""
    matches = F.regexp_count(F.concat(F.lit(","), record), F.lit(f",{_FIELD_PATTERN}"))
    commas = F.octet_length(record) - F.octet_length(F.replace(record, F.lit(",")))
    return F.when(record.contains('"'), matches).when(
        ~record.rlike(_BLANK_LINE_PATTERN), commas + 1
    )


def parse_fields(record: Column) -> Column:
    """Split a record into an array of strings, ignoring a trailing carriage return."""
    fields = F.regexp_extract_all(
        F.concat(F.lit(","), F.regexp_replace(record, r"\r\z", "")),
        F.lit(f",({_FIELD_PATTERN})"),
        1,
    )
    is_plain = ~record.contains('"') & ~record.endswith("\r")
    return F.when(is_plain, F.split(record, ",")).otherwise(
        F.transform(fields, _unquote)
    )


def merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge lines into records, each with the ``position`` of its first line.

    Both input and output hold ``field_count`` in ``width`` and ``ends_in_quotes`` in ``unclosed``.
    Only ``irregular`` files are searched for multiline records, and only the lines of those
    records are aggregated. A record whose quote is never closed keeps only its first line.
    """
    position, span = F.col("position"), F.col("span")
    irregular_lines = lines.filter("irregular")
    bucket_spans = broadcast_if_small(
        materialize(_spans_by_bucket(_mark_records(irregular_lines)))
    )

    def join_spans(df: DataFrame, how: str) -> DataFrame:
        df = df.withColumn("stretch", F.shiftright(position, _BUCKET_BITS))
        enclosing_spans = F.filter(
            "spans", lambda s: position.between(s["start"], s["end"])
        )
        return df.join(bucket_spans, "stretch", how).withColumn(
            "span", F.get(enclosing_spans, 0)
        )

    sorted_texts = F.sort_array(F.collect_list(F.struct(position, "text")))["text"]
    multiline_records = (
        join_spans(irregular_lines, "inner")
        .filter(span.isNotNull())
        .groupBy("file_id", "irregular", span)
        .agg(F.array_join(sorted_texts, "\n").alias("text"))
        .select(
            "file_id",
            "irregular",
            span["start"].alias("position"),
            "text",
            "span.unclosed",
        )
        .withColumn("width", field_count(F.col("text")))
    )
    single_line_records = (
        join_spans(lines, "left").filter(span.isNull()).select(lines.columns)
    )
    return single_line_records.unionByName(materialize(multiline_records))


def _unquote(field: Column) -> Column:
    body = F.replace(
        F.regexp_extract(field, rf'\A"({_QUOTED_BODY_PATTERN})', 1),
        F.lit('""'),
        F.lit('"'),
    )
    suffix = F.regexp_replace(field, rf'\A"{_QUOTED_BODY_PATTERN}"?', "")
    return F.when(field.startswith('"'), F.concat(body, suffix)).otherwise(field)


def _mark_records(lines: DataFrame) -> DataFrame:
    """Compute the start and end quote states and record number of each line containing a quote."""
    transitions = lines.filter(F.col("text").contains('"')).select(
        "file_id",
        F.shiftright("position", BLOCK_BITS).alias("block"),
        "position",
        F.col("unclosed").alias("from_outside"),
        ends_in_quotes(F.concat(F.lit('"'), "text")).alias("from_inside"),
    )
    block_window = Window.partitionBy("file_id", "block").orderBy("position")
    line_states = _accumulate_quote_states(transitions, block_window)

    file_window = Window.partitionBy("file_id").orderBy("block")
    blocks = line_states.groupBy("file_id", "block").agg(
        F.count_if(~F.col("from_outside")).alias("ends_from_outside"),
        F.count_if(~F.col("from_inside")).alias("ends_from_inside"),
        F.max_by("from_outside", "position").alias("from_outside"),
        F.max_by("from_inside", "position").alias("from_inside"),
    )
    starts_quoted = F.col("entered_inside")
    num_ends = F.when(starts_quoted, F.col("ends_from_inside")).otherwise(
        F.col("ends_from_outside")
    )
    block_states = (
        _accumulate_quote_states(blocks, file_window)
        .withColumn("entered_inside", F.lag("from_outside", 1, False).over(file_window))
        .select(
            "file_id",
            "block",
            starts_quoted,
            _before(num_ends, file_window).alias("earlier"),
        )
    )

    ends_quoted = F.when(starts_quoted, F.col("from_inside")).otherwise(
        F.col("from_outside")
    )
    return line_states.join(
        block_states.hint("shuffle_hash"), ["file_id", "block"]
    ).select(
        "file_id",
        "position",
        F.coalesce(F.lag(ends_quoted).over(block_window), starts_quoted).alias(
            "continued"
        ),
        ends_quoted.alias("unclosed"),
        (F.col("earlier") + _before((~ends_quoted).cast("int"), block_window)).alias(
            "record"
        ),
    )


def _accumulate_quote_states(transitions: DataFrame, order: WindowSpec) -> DataFrame:
    """Replace each transition's end states with the cumulative end states over the window.

    A transition preserves the quote state, toggles it, or resets it to a fixed value. The
    cumulative state is therefore that of the last reset, inverted once for each later toggle.
    """
    from_outside = F.col("from_outside")
    from_inside = F.col("from_inside")
    parity = F.col("_flipped")
    reset_state = F.col("_settled")
    return (
        transitions.withColumn(
            "_flipped", F.count_if(from_outside & ~from_inside).over(order) % 2 == 1
        )
        .withColumn(
            "_settled", F.when(from_outside == from_inside, from_outside != parity)
        )
        .withColumn("_settled", F.last(reset_state, ignorenulls=True).over(order))
        .withColumn("from_outside", F.coalesce(reset_state, F.lit(False)) != parity)
        .withColumn("from_inside", F.coalesce(reset_state, F.lit(True)) != parity)
        .drop("_flipped", "_settled")
    )


def _before(count: Column, order: WindowSpec) -> Column:
    return F.sum(count).over(order) - count


def _spans_by_bucket(marked_lines: DataFrame) -> DataFrame:
    """List each multiline record's start and end positions under every bucket it overlaps."""
    start, last = F.min("position"), F.max("position")
    unclosed = F.bool_and("unclosed") | (last - start >= MAX_RECORD_LINES)
    end = F.when(unclosed, start).otherwise(last)
    buckets = F.sequence(
        *(F.shiftright(bound, _BUCKET_BITS) for bound in ("start", "end"))
    )
    return (
        marked_lines.filter(F.col("continued") | F.col("unclosed"))
        .groupBy("file_id", "record")
        .agg(start.alias("start"), end.alias("end"), unclosed.alias("unclosed"))
        .withColumn("stretch", F.explode(buckets))
        .groupBy("stretch")
        .agg(F.collect_list(F.struct("start", "end", "unclosed")).alias("spans"))
    )
