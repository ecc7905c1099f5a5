"""A chat template that delimits every turn and can be parsed back losslessly."""

import re
from collections.abc import Sequence
from typing import NamedTuple


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


_ESCAPES = {"&": "&amp;", "<": "&lt;", "[": "&#91;", "\n": "&#10;"}
_UNESCAPES = {entity: character for character, entity in _ESCAPES.items()}
_ENTITY = "|".join(_UNESCAPES)
# Matches the first character of a control token, or of text that would parse as an escape sequence.
_UNSAFE = re.compile(rf"(?=</?s>|\[/?INST\]|{_ENTITY}).")
_TURN = re.compile(r"<s>([^\n]*)\n(?:\[INST\] (.*?) \[/INST\]|(.*?))</s>", re.DOTALL)


def render_marked(turns: Sequence[Turn]) -> str:
    """Render each turn between ``<s>`` and ``</s>``, with its role on the first line.

    Non-assistant messages are wrapped in ``[INST]`` and ``[/INST]``. These four control tokens are
    escaped in roles and texts, so a message cannot terminate its turn or inject another.
    """
    return "".join(map(_render_turn, turns))


def parse_marked(rendered: str) -> list[Turn]:
    """Parse the output of ``render_marked`` back into turns."""
    matches = _TURN.findall(rendered)
    return [
        Turn(unescape(role), unescape(prompt or reply))
        for role, prompt, reply in matches
    ]


def escape(text: str) -> str:
    """Escape control tokens and literal escape sequences, leaving other text unchanged."""
    if "<" not in text and "[" not in text and "&" not in text:
        return text
    return _UNSAFE.sub(lambda match: _ESCAPES[match[0]], text)


def unescape(text: str) -> str:
    """Restore the original text from the output of ``escape``."""
    return re.sub(_ENTITY, lambda match: _UNESCAPES[match[0]], text)


def _render_turn(turn: Turn) -> str:
    role = escape(turn.role).replace("\n", _ESCAPES["\n"])
    text = escape(turn.text)
    body = text if turn.role == "assistant" else f"[INST] {text} [/INST]"
    return f"<s>{role}\n{body}</s>"
