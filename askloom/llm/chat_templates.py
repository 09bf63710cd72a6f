"""Chat templates, and utilities that locate turns in rendered output while treating the template as a black box."""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

Turn = tuple[str, str]
Template = Callable[[Sequence[Turn]], str]

_BOS_TOKEN = "<s>"
_ROLE_DELIMITERS = {
    "system": ("[SYS] ", " [/SYS]"),
    "user": ("[INST] ", " [/INST]"),
    "assistant": (" ", "</s>"),
}
_FALLBACK_DELIMITERS = ("[ROLE]", "[/ROLE] ", "</s>")
_AFTER_BRACKET = r"(?<=<)(?=\\*/?s>)|(?<=\[)(?=\\*/?(?:INST|SYS|ROLE)\])"
_ESCAPE_POINT = re.compile(_AFTER_BRACKET)
_ESCAPE = re.compile(rf"(?:{_AFTER_BRACKET})\\")


def escape(text: str) -> str:
    """Insert a backslash after each control token's opening bracket. Already escaped tokens get an extra one."""
    return _ESCAPE_POINT.sub(r"\\", text) if "<" in text or "[" in text else text


def unescape(text: str) -> str:
    """Remove the backslashes inserted by ``escape``."""
    return _ESCAPE.sub("", text) if "\\" in text else text


@dataclass(frozen=True)
class LocalTemplate:
    """Marks a template as safe to render in chunks.

    Each turn must only append to the output. The appended text may depend only on that turn and the two
    preceding turns, not on its index, on the first turn, or on whether it is the last turn.
    """

    render: Template

    def __call__(self, turns: Sequence[Turn]) -> str:
        """Render the turns with the wrapped template."""
        return self.render(turns)


@LocalTemplate
def instruction_template(turns: Sequence[Turn]) -> str:
    """Render turns as ``<s>[SYS] rules [/SYS][INST] question [/INST] answer</s>``. Other roles use ``[ROLE]`` tags."""
    parts = [_BOS_TOKEN]
    for role, text in turns:
        prefix, suffix = _ROLE_DELIMITERS.get(role) or (
            _FALLBACK_DELIMITERS[0] + escape(role) + _FALLBACK_DELIMITERS[1],
            _FALLBACK_DELIMITERS[2],
        )
        parts += prefix, escape(text), suffix
    return "".join(parts)


def parse_instructions(formatted: str) -> list[Turn]:
    """Parse the output of ``instruction_template``, or any substring of complete turns, back into turns."""
    turns, cursor = [], len(_BOS_TOKEN) if formatted.startswith(_BOS_TOKEN) else 0

    def read_delimited(prefix: str, suffix: str) -> str:
        nonlocal cursor
        start = cursor + len(prefix)
        end = formatted.index(suffix, start)
        cursor = end + len(suffix)
        return unescape(formatted[start:end])

    while cursor < len(formatted):
        role = next(
            (
                role
                for role, (prefix, _) in _ROLE_DELIMITERS.items()
                if formatted.startswith(prefix, cursor)
            ),
            None,
        )
        turns.append(
            (role, read_delimited(*_ROLE_DELIMITERS[role]))
            if role
            else (
                read_delimited(*_FALLBACK_DELIMITERS[:2]),
                read_delimited("", _FALLBACK_DELIMITERS[2]),
            )
        )
    return turns


class TurnSpan(NamedTuple):
    """Code point offsets of a turn in the rendered output, with and without the template's delimiters."""

    role: str
    start: int
    end: int
    text_start: int
    text_end: int


class RenderResult(NamedTuple):
    """The rendered text, each turn's span, and whether appending a turn ever changed earlier output."""

    text: str
    spans: list[TurnSpan]
    rewrites_history: bool


def _common_prefix_length(left: str, right: str) -> int:
    """Return the length of the longest common prefix, using binary search."""
    low, high = 0, min(len(left), len(right))
    while low < high:
        mid = (low + high + 1) // 2
        low, high = (
            (mid, high) if left.startswith(right[low:mid], low) else (low, mid - 1)
        )
    return low


def _find_text_span(
    template: Template, turns: Sequence[Turn], turn_index: int, output: str, start: int
) -> tuple[int, int]:
    """Return the span of ``output``, from ``start`` on, that changes when a sentinel replaces one turn's text."""
    role, text = turns[turn_index]
    sentinel = next(
        chr(code_point) for code_point in count(0xE000) if chr(code_point) not in text
    )
    original = output[start:]
    modified = template(
        [*turns[:turn_index], (role, sentinel), *turns[turn_index + 1 :]]
    )[start:]
    if original == modified:
        return start, start
    prefix_length = _common_prefix_length(original, modified)
    return start + prefix_length, len(output) - _common_prefix_length(
        original[prefix_length:][::-1], modified[prefix_length:][::-1]
    )


def render_with_spans(template: Template, turns: Sequence[Turn]) -> RenderResult:
    """Render the turns incrementally, recording the text that each turn appends as its span.

    If a render does not start with the previous one, the template rewrites history and the spans so far are
    invalid. Each turn's text is then located in the final output instead, and dropped text gets an empty span.
    """
    output, spans = "", []
    for turn_index, (role, _) in enumerate(turns):
        previous = output
        output = template(turns[: turn_index + 1])
        if not output.startswith(previous):
            return _render_with_rewritten_history(template, turns)
        text_span = _find_text_span(
            template, turns[: turn_index + 1], turn_index, output, len(previous)
        )
        spans.append(TurnSpan(role, len(previous), len(output), *text_span))
    return RenderResult(output, spans, False)


def _render_with_rewritten_history(
    template: Template, turns: Sequence[Turn]
) -> RenderResult:
    output, spans, start = template(turns), [], 0
    for turn_index, (role, _) in enumerate(turns):
        text_start, text_end = _find_text_span(
            template, turns, turn_index, output, start
        )
        spans.append(
            TurnSpan(
                role,
                start,
                len(output) if turn_index == len(turns) - 1 else text_end,
                text_start,
                text_end,
            )
        )
        start = text_end
    return RenderResult(output, spans, True)
