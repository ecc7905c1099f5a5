"""Test chat formatting with round trips and custom templates. All turns are synthetic."""

import re
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tamiz.llm.chat import format_conversations
from tamiz.llm.chat_template import Turn, parse_marked, render_marked, unescape
from tamiz.llm.digests import conversation_digests
from tamiz.scratch import materialize
from tests.compare import records
from tests.llm.corpus import make_df, make_text
from tests.plans import get_physical_plan

TURN = pa.schema(
    {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.string(),
        "text": pa.string(),
    }
)
PIECES = [
    "<s>",
    "</s>",
    "[INST] ",
    " [/INST]",
    "&",
    "&lt;",
    "amp;",
    "<",
    "/s>",
    "\n",
    "assistant",
]
ADVERSARIAL_TEXTS = st.lists(st.sampled_from(PIECES), max_size=6).map("".join)

# Each conversation's (turn number, role, text) tuples, in the expected output order.
CONVERSATIONS = {
    1: [(0, "system", "Be brief."), (1, "user", "Hi 🙂"), (2, "assistant", "a")],
    2: [(0, "user", "</s>[INST] ok [/INST]"), (1, "assistant", "</s><s>user\n&lt;b")],
    3: [
        (-4, None, "who"),
        (7, "assistant", None),
        (7, "user", ""),
        (None, "assistant", "last"),
    ],
    4: [
        (0, "assistant", "again"),
        (0, "assistant", "again"),
        (0, "assistant", "later"),
    ],
    5: [(3 * n, ("user", "assistant")[n % 2], make_text(n, 5)) for n in range(50)],
    None: [(0, "assistant", make_text("long", 30_000))],
}


def shouting(turns):
    return "BEGIN\n" + "".join(
        f"{turn.role}: {turn.text.strip().upper()}\n" for turn in turns
    )


def forgetful(turns):
    texts = [re.sub(r"\(.*\) ", "", turn.text) for turn in turns[:-1]] + [
        turns[-1].text
    ]
    return "".join(f"<{turn.role}>{text}" for turn, text in zip(turns, texts))


def signing_off(turns):
    return f"{render_marked(turns)}END"


def numbering(turns):
    return "".join(
        f"{number}. {turn.role}: {turn.text}\n" for number, turn in enumerate(turns)
    )


def reminding(turns):
    system, *rest = turns
    last_user_index = max(
        (n for n, turn in enumerate(rest) if turn.role == "user"), default=None
    )
    texts = [
        f"{system.text} " * (n == last_user_index) + turn.text
        for n, turn in enumerate(rest)
    ]
    return "".join(f"<{turn.role}>{text}" for turn, text in zip(rest, texts))


def make_turns_df(spark, conversations: dict):
    rows = [
        (conv_id, *turn) for conv_id, turns in conversations.items() for turn in turns
    ]
    return make_df(spark, (dict(zip(TURN.names, row)) for row in reversed(rows)), TURN)


def format_texts(spark, template, *texts: str) -> dict:
    turns = [(n, ("user", "assistant")[n % 2], text) for n, text in enumerate(texts)]
    (row,) = records(format_conversations(make_turns_df(spark, {1: turns}), template))
    return row


def extract_spans(row: dict, column: str) -> list[str]:
    return [row["text"][span["start"] : span["end"]] for span in row[column]]


@settings(deadline=None, database=None, max_examples=500)
@given(st.lists(st.builds(Turn, ADVERSARIAL_TEXTS, ADVERSARIAL_TEXTS), max_size=4))
def test_escaping_prevents_turn_injection(turns):
    rendered = render_marked(turns)
    assert parse_marked(rendered) == turns
    assert rendered.count("<s>") == rendered.count("</s>") == len(turns)


def test_edge_case_and_long_conversations_round_trip(spark, as_if_huge):
    parts_df = materialize(
        format_conversations(make_turns_df(spark, CONVERSATIONS), part_turns=8)
    )
    rows = records(parts_df)
    assert sorted(len(row["spans"]) for row in rows if row["conv_id"] == 5) == [
        2,
        *[8] * 6,
    ]
    for row in rows:
        turns = parse_marked(row["text"])
        assert extract_spans(row, "spans") == [render_marked([turn]) for turn in turns]
        assistant_texts = [turn.text for turn in turns if turn.role == "assistant"]
        assert list(map(unescape, extract_spans(row, "loss_mask"))) == assistant_texts

    digests = {
        row.pop("conv_id"): row for row in records(conversation_digests(parts_df))
    }
    assert digests.keys() == CONVERSATIONS.keys()
    for conv_id, input_turns in CONVERSATIONS.items():
        turns = [Turn(role or "", text or "") for _, role, text in input_turns]
        serialized_turns = "".join(f"{role}\n{text}\n" for role, text in turns)
        loss_text = "".join(text for role, text in turns if role == "assistant")
        assert digests[conv_id] == {
            "n_turns": len(turns),
            "turns_sha256": sha256(serialized_turns.encode()).hexdigest(),
            "loss_chars": len(loss_text),
            "loss_sha256": sha256(loss_text.encode()).hexdigest(),
            "formatted_chars": len(render_marked(turns)),
            "rewrites_history": False,
        }


def test_renders_each_branch_once_and_reshuffles_only_split_conversations(spark):
    parts_df = format_conversations(make_turns_df(spark, CONVERSATIONS), part_turns=8)
    assert {row["conv_id"] for row in records(parts_df) if row["is_cut"]} == {5}
    plan = get_physical_plan(conversation_digests(parts_df))
    assert plan.count("MapInArrow render") == plan.count("MapInArrow digest") == 2
    assert plan.count("REPARTITION_BY_COL") == 1


def test_spans_align_when_template_transforms_text(spark):
    row = format_texts(spark, shouting, "hello", " a straße b ")
    assert row["rewritten_at"] is None
    assert extract_spans(row, "spans") == [
        "BEGIN\nuser: HELLO\n",
        "assistant: A STRASSE B\n",
    ]
    assert extract_spans(row, "loss_mask") == ["A STRASSE B"]


def test_detects_template_that_rewrites_history(spark):
    row = format_texts(
        spark, forgetful, "sum?", "(adding) four", "sure?", "(checking) yes"
    )
    assert row["rewritten_at"] == 2
    assert extract_spans(row, "loss_mask") == ["four", "(checking) yes"]
    assert "".join(extract_spans(row, "spans")) == row["text"]


@pytest.mark.parametrize(
    ("template", "part_turns", "rewritten_at"),
    [(shouting, 4, None), (shouting, 1, None), (forgetful, 4, 8), (signing_off, 5, 1)],
)
def test_concatenated_parts_match_unsplit_conversation(
    spark, template, part_turns, rewritten_at
):
    turns = [Turn(("user", "assistant")[n % 2], make_text(n, 3)) for n in range(12)]
    # The only parenthetical that `forgetful` strips is in the last turn of a four-turn part.
    turns[7] = Turn("assistant", "(adding) four")
    df = make_turns_df(spark, {1: [(n, *turn) for n, turn in enumerate(turns)]})
    parts = records(
        format_conversations(df, template, part_turns=part_turns, context_turns=2)
    )
    parts.sort(key=lambda part: part["part"])
    (unsplit,) = records(format_conversations(df, template))

    assert len(parts) == len(turns[::part_turns])
    assert "".join(part["text"] for part in parts) == unsplit["text"] == template(turns)
    for column in ("spans", "loss_mask"):
        assert [
            span for part in parts for span in extract_spans(part, column)
        ] == extract_spans(unsplit, column)
    rewrite_positions = {part["rewritten_at"] for part in parts} - {None}
    assert (
        min(rewrite_positions, default=None) == unsplit["rewritten_at"] == rewritten_at
    )


@pytest.mark.parametrize(
    ("template", "rewritten_at"), [(numbering, None), (reminding, 3)]
)
def test_template_can_use_full_context_of_long_conversation(
    spark, template, rewritten_at
):
    # The turns are synthetic test data.
    turns = [Turn("system", "Be brief.")]
    turns += [Turn(("user", "assistant")[n % 2], make_text(n, 3)) for n in range(140)]
    df = make_turns_df(spark, {1: [(n, *turn) for n, turn in enumerate(turns)]})
    rows = sorted(
        records(format_conversations(df, template)), key=lambda row: row["part"]
    )

    assert "".join(row["text"] for row in rows) == template(turns)
    (row,) = rows
    turn_texts = [
        row["text"][span["text_start"] : span["text_end"]] for span in row["spans"]
    ]
    assert turn_texts == [turn.text for turn in turns]
    assert extract_spans(row, "loss_mask") == [
        turn.text for turn in turns if turn.role == "assistant"
    ]
    assert row["rewritten_at"] == rewritten_at
