r"""Chat templates defined as small grammars, so rendered output can be validated by parsing it.

A delimiter inside message text is escaped by inserting a backslash after its first character:
``[INST]`` becomes ``[\INST]``, which tokenizers do not treat as a control token. An existing
``[\INST]`` gets another backslash, which makes escaping reversible. All other text, including
other backslashes, is unchanged.
"""

import re
from collections.abc import Mapping, Sequence
from typing import NamedTuple


class Turn(NamedTuple):
    role: str
    text: str


class ParsedTurn(NamedTuple):
    """A parsed turn and the code point offsets of its content in the rendered text."""

    turn: Turn
    start: int
    end: int


class ChatSyntaxError(ValueError):
    """Raised when text does not match the template's grammar."""


class ChatTemplate:
    """A template that renders a conversation as `opening` followed by its turns.

    `frames` maps each role to its ``(prefix, suffix)`` delimiters. At most one role may have an
    empty prefix. All other roles use the ``(prefix, separator, suffix)`` in `named_frame` and are
    rendered as ``prefix + role + separator + text + suffix``.
    """

    def __init__(
        self,
        opening: str,
        frames: Mapping[str, tuple[str, str]],
        named_frame: tuple[str, str, str],
    ):
        self.opening = opening
        self._frames = dict(frames)
        self._named_frame = named_frame
        self._role_opened_by = {prefix: role for role, (prefix, _) in frames.items()}
        delims = {
            opening,
            *named_frame,
            *(delim for frame in frames.values() for delim in frame),
        }
        delims = sorted(delims - {""}, key=lambda delim: (-len(delim), delim))
        if len(self._role_opened_by) < len(frames) or any(
            len(d) < 2 or "\\" in d for d in delims
        ):
            raise ValueError(
                "Marks must differ, and have two characters or more and no backslash."
            )
        self._mark = re.compile("|".join(map(re.escape, delims)))
        heads_and_tails = [
            (re.escape(delim[0]), re.escape(delim[1:])) for delim in delims
        ]
        self._escapable = re.compile(
            "|".join(rf"{h}(?=\\*{t})" for h, t in heads_and_tails)
        )
        self._escaped = re.compile(
            "|".join(rf"{h}\\(?=\\*{t})" for h, t in heads_and_tails)
        )

    def escape(self, text: str) -> str:
        return self._escapable.sub(lambda match: match[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._escaped.sub(lambda match: match[0][0], text)

    def render(
        self, turns: Sequence[Turn], opens: bool = True
    ) -> tuple[str, list[ParsedTurn], int]:
        """Return the rendered text, its parsed turns and the number of escaped turns.

        The text must parse back to exactly `turns`. The first attempt escapes nothing, the second
        escapes turns that fail to round-trip individually, and the last escapes all turns.
        """
        unescaped = [self._frame(turn) for turn in turns]
        escape_strategies = (
            lambda turn, framed: False,
            lambda turn, framed: self._recover(framed, [turn]) is None,
            lambda turn, framed: True,
        )
        for should_escape in escape_strategies:
            parts = [
                (
                    self._frame(Turn(*map(self.escape, turn)))
                    if should_escape(turn, framed)
                    else framed
                )
                for turn, framed in zip(turns, unescaped)
            ]
            text = self.opening * opens + "".join(parts)
            if (parsed := self._recover(text, turns)) is not None:
                return (
                    text,
                    parsed,
                    sum(part != framed for part, framed in zip(parts, unescaped)),
                )
        raise ValueError(
            "The template is ambiguous: its marks overlap with the text around them."
        )

    def parse(self, text: str) -> list[ParsedTurn]:
        """Parse turns left to right, with one delimiter of lookahead and no backtracking."""
        pos = len(self.opening) * text.startswith(self.opening)
        parsed = []
        while pos < len(text):
            prefix = match[0] if (match := self._mark.match(text, pos)) else ""
            if prefix == self._named_frame[0]:
                role_end = self._reach(text, pos + len(prefix), self._named_frame[1])
                role = self.unescape(text[pos + len(prefix) : role_end])
                start = role_end + len(self._named_frame[1])
                suffix = self._named_frame[2]
            elif (
                role := self._role_opened_by.get(prefix, self._role_opened_by.get(""))
            ) is None:
                raise ChatSyntaxError(f"No turn starts at {pos}.")
            else:
                prefix, suffix = self._frames[role]
                start = pos + len(prefix)
            end = self._reach(text, start, suffix)
            parsed.append(
                ParsedTurn(Turn(role, self.unescape(text[start:end])), start, end)
            )
            pos = end + len(suffix)
        return parsed

    def _frame(self, turn: Turn) -> str:
        if turn.role in self._frames:
            return turn.text.join(self._frames[turn.role])
        prefix, separator, suffix = self._named_frame
        return prefix + turn.role + separator + turn.text + suffix

    def _reach(self, text: str, start: int, expected: str) -> int:
        """Return the position of the next delimiter, raising if it is missing or not `expected`."""
        match = self._mark.search(text, start)
        if not match or match[0] != expected:
            raise ChatSyntaxError(
                f"The text from {start} does not end with {expected}."
            )
        return match.start()

    def _recover(self, text: str, turns: Sequence[Turn]) -> list[ParsedTurn] | None:
        try:
            parsed = self.parse(text)
        except ChatSyntaxError:
            return None
        return (
            parsed
            if [parsed_turn.turn for parsed_turn in parsed] == list(turns)
            else None
        )


INSTRUCT = ChatTemplate(
    opening="<s>",
    frames={
        "system": ("[SYSTEM_PROMPT]", "[/SYSTEM_PROMPT]"),
        "user": ("[INST]", "[/INST]"),
        "assistant": ("", "</s>"),
    },
    named_frame=("[ROLE]", "[/ROLE]", "[/TURN]"),
)
CHATML = ChatTemplate("", {}, ("<|im_start|>", "<|im_sep|>", "<|im_end|>"))
