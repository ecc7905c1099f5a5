"""Format conversations with any chat template and locate each turn's span in the output.

The template is treated as an opaque function from turns to a string. Comparing the output for
consecutive prefixes shows what each turn appended, or that the template rewrote earlier output.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tamiz.llm.chat_template import Turn, render_marked
from tamiz.llm.documents import sortable_id
from tamiz.llm.workers import slice_by_size
from tamiz.operators.joins import lookup_join, estimate_memory_bytes
from tamiz.operators.ordered import running_totals
from tamiz.scratch import materialize

Template = Callable[[Sequence[Turn]], str]

_FORMATTED_SCHEMA = """
    conv_id long, part long, text string, rewritten_at int,
    spans array<struct<role: string, start: long, end: long, text_start: long, text_end: long>>
"""
_TURNS_PER_BATCH = 2048
_TURN_SORT_COLUMNS = ["turn", "role", "text"]


def format_conversations(
    turns: DataFrame,
    template: Template = render_marked,
    loss_roles: Sequence[str] = ("assistant",),
    part_turns: int = 64,
    context_turns: int | None = None,
) -> DataFrame:
    """Render rows of ``conv_id``, ``turn``, ``role`` and ``text`` as one ``text`` per conversation.

    ``spans`` holds each turn's ``role``, its ``start`` and ``end`` offsets, and the ``text_start``
    and ``text_end`` of its content, in code points. ``loss_mask`` lists the content spans for
    ``loss_roles``. ``rewritten_at`` is the zero-based index of the first turn that changed earlier
    output, or null. After such a rewrite, spans are located in the final output instead, and each
    turn's span ends with its content.

    A template may number turns or move text between them, so a conversation of any length is
    rendered from its full prefixes, as ``part`` 0. This runs in a single task and is quadratic in
    the conversation length.

    Setting ``context_turns`` declares that rendering a turn depends on at most that many turns on
    either side; for ``render_marked`` it defaults to 0. Only then is a conversation of more than
    ``part_turns`` turns split into ``part`` 0, 1, ..., flagged ``is_cut``, so that it renders in
    parallel and in linear time. Each part is rendered with ``context_turns`` of overlap on either
    side and then trimmed, so the parts concatenate to the full text and rewrites across part
    boundaries are detected. Span offsets are relative to their part, and ``rewritten_at`` is the
    first rewrite detected in that part. Filtering on ``is_cut`` skips rendering the other branch.

    A null role or text is treated as empty, and texts are never truncated. Null turn numbers sort
    last, ties are broken by role and text, and duplicate rows become repeated turns. Rows with a
    null ``conv_id`` form one conversation. Invalid UTF-8 is replaced with U+FFFD, empty input gives
    empty output, and other columns are ignored.
    """
    if context_turns is None and template is render_marked:
        context_turns = 0
    schema = to_arrow_schema(StructType.fromDDL(_FORMATTED_SCHEMA))

    def render_part(sorted_turns: list[Turn], part_start: int) -> dict:
        if context_turns is None:
            return _render_incrementally(template, sorted_turns, part_start)
        overlap = min(part_start, context_turns)
        with_context = _render_incrementally(
            template, sorted_turns, part_start - overlap
        )
        return _slice_rendering(with_context, slice(overlap, overlap + part_turns))

    def render_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_size(
                batch["turns"].value_lengths().to_numpy(), _TURNS_PER_BATCH
            ):
                parts = batch[chunk].to_pylist()
                for part in parts:
                    sorted_turns = [
                        Turn(turn["role"], turn["text"]) for turn in part.pop("turns")
                    ]
                    part.update(render_part(sorted_turns, part["part"] * part_turns))
                yield pa.RecordBatch.from_pylist(parts, schema)

    def to_text_span(span: Column) -> Column:
        return F.struct(
            span["text_start"].alias("start"), span["text_end"].alias("end")
        )

    def format_parts(parts: DataFrame, is_cut: bool) -> DataFrame:
        return parts.mapInArrow(render_batches, _FORMATTED_SCHEMA).withColumn(
            "is_cut", F.lit(is_cut)
        )

    cleaned_df = turns.select(
        F.col("conv_id").cast("bigint"),
        sortable_id(F.col("turn")).alias("turn"),
        *(
            F.make_valid_utf8(F.coalesce(name, F.lit(""))).alias(name)
            for name in ("role", "text")
        ),
    )
    if context_turns is None:
        formatted_df = format_parts(
            _collect_turns(cleaned_df.withColumn("part", F.lit(0))), False
        )
    else:
        unsplit_df, split_df = _parts(cleaned_df, part_turns, context_turns)
        formatted_df = format_parts(unsplit_df, False).union(
            format_parts(split_df, True)
        )
    mask = F.transform(
        F.filter("spans", lambda span: span["role"].isin(*loss_roles)), to_text_span
    )
    return formatted_df.withColumn("loss_mask", mask)


def _parts(
    df: DataFrame, part_turns: int, context_turns: int
) -> tuple[DataFrame, DataFrame]:
    """Return the sorted turns of short conversations, and of overlapping parts of long ones."""
    turn_counts_df = df.groupBy("conv_id").count()
    long_convs_df = materialize(
        turn_counts_df.where(F.col("count") > part_turns).select("conv_id")
    )
    size_bytes = estimate_memory_bytes(long_convs_df)

    unsplit_df = lookup_join(
        df, long_convs_df, ["conv_id"], "anti", size_bytes
    ).withColumn("part", F.lit(0))
    to_split_df = lookup_join(df, long_convs_df, ["conv_id"], "semi", size_bytes)
    numbered_df = running_totals(
        to_split_df, ["conv_id"], _TURN_SORT_COLUMNS, {"through": F.lit(1)}
    )
    first_part, last_part = (
        F.floor(F.greatest(F.col("through") - 1 + offset, F.lit(0)) / part_turns)
        for offset in (-context_turns, context_turns)
    )
    split_df = numbered_df.withColumn(
        "part", F.explode(F.sequence(first_part, last_part))
    )

    # The overlap can create trailing parts that contain only context turns; drop them.
    has_own_turns = F.size("turns") > F.least(
        F.col("part") * part_turns, F.lit(context_turns)
    )
    return _collect_turns(unsplit_df), _collect_turns(split_df).where(has_own_turns)


def _collect_turns(df: DataFrame) -> DataFrame:
    sorted_turns = F.sort_array(F.collect_list(F.struct(*_TURN_SORT_COLUMNS))).alias(
        "turns"
    )
    return df.groupBy("conv_id", "part").agg(sorted_turns)


def _slice_rendering(rendered: dict, turn_slice: slice) -> dict:
    """Trim a rendering to the turns in ``turn_slice`` and rebase their span offsets."""
    spans = rendered["spans"][turn_slice]
    (_, start, *_), (_, _, end, *_) = spans[0], spans[-1]
    shifted = [
        (role, *(offset - start for offset in offsets)) for role, *offsets in spans
    ]
    return rendered | {"text": rendered["text"][start:end], "spans": shifted}


def _render_incrementally(
    template: Template, turns: list[Turn], turn_offset: int
) -> dict:
    text, spans = "", []
    for index, turn in enumerate(turns):
        prefix = turns[: index + 1]
        output = template(prefix)
        if not output.startswith(text):
            return _render_full_conversation(template, turns) | {
                "rewritten_at": turn_offset + index
            }
        text_span = _locate_text(template, prefix, index, output) or (
            len(output),
            len(output),
        )
        spans.append((turn.role, len(text), len(output), *text_span))
        text = output
    return {"text": text, "spans": spans, "rewritten_at": None}


def _render_full_conversation(template: Template, turns: list[Turn]) -> dict:
    text, spans, start = template(turns), [], 0
    for index, turn in enumerate(turns):
        text_span = _locate_text(template, turns, index, text) or (start, start)
        end = len(text) if index == len(turns) - 1 else text_span[1]
        spans.append((turn.role, min(start, text_span[0]), end, *text_span))
        start = end
    return {"text": text, "spans": spans}


def _locate_text(
    template: Template, turns: list[Turn], index: int, rendered: str
) -> tuple[int, int] | None:
    """Return the offsets of a turn's text in ``rendered``, or None if the template omits it.

    Renders the turn with two placeholder texts; the common prefix and suffix delimit the real text.
    """
    before, after = turns[:index], turns[index + 1 :]
    output_a, output_b = (
        template([*before, Turn(turns[index].role, probe), *after]) for probe in "ab"
    )
    if output_a == output_b:
        return None
    start = _common_prefix_length(output_a, output_b, rendered)
    suffix_len = _common_prefix_length(
        *(output[start:][::-1] for output in (output_a, output_b, rendered))
    )
    return start, len(rendered) - suffix_len


def _common_prefix_length(*texts: str) -> int:
    """Return the common prefix length. Binary search is faster than looping over characters."""
    first, last = min(texts), max(texts)
    return bisect_left(
        range(len(first)), True, key=lambda i: not last.startswith(first[: i + 1])
    )
