"""Chat templates that losslessly serialize a conversation to a single string."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property

Turn = tuple[str, str]

_ESCAPE_PATTERN = re.compile(r"\\(.)", re.DOTALL)


@dataclass(frozen=True)
class ChatTemplate:
    r"""Template that renders each turn as ``opening``, role, ``divider``, text, ``closing``.

    These markers and any ``reserved`` strings are *control strings*. Within a role or text, they
    are escaped with a backslash after the first character (``<\/turn>``), and backslashes are
    doubled. This prevents both parsers and tokenizers from mistaking content for a marker.
    """

    opening: str = "<turn>"
    divider: str = "<text>"
    closing: str = "</turn>"
    reserved: Sequence[str] = ()

    def __post_init__(self) -> None:
        if len(set(self.markers)) < len(self.markers):
            raise ValueError("the three markers must differ")
        forbidden_chars = {"\\", *(control[:1] for control in self._controls)}
        for control in self._controls:
            # Prevent the end of a text and the following marker from forming a control string.
            if (
                len(control) < 2
                or control[0] == "\\"
                or forbidden_chars.intersection(control[1:])
            ):
                raise ValueError(
                    f"{control!r} needs two characters or more, no backslash, and a first character"
                    " that stands nowhere else in a control string"
                )

    @property
    def markers(self) -> tuple[str, str, str]:
        return self.opening, self.divider, self.closing

    def render(self, turns: Iterable[Turn]) -> tuple[str, list[tuple[int, int]]]:
        """Return the rendered conversation and the span of each turn's text in code points."""
        parts, spans, offset = [], [], 0
        for role, text in turns:
            header, body = self._head(role), self.escape(text)
            parts += [header, body, self.closing]
            spans.append((offset + len(header), offset + len(header) + len(body)))
            offset += len(header) + len(body) + len(self.closing)
        return "".join(parts), spans

    def prompt(self, turns: Iterable[Turn], role: str = "assistant") -> str:
        """Build a generation prompt: the rendered turns followed by the header for ``role``."""
        return self.render(turns)[0] + self._head(role)

    def parse(self, rendered: str) -> list[Turn]:
        """Parse rendered text into turns. Raises ``ValueError`` on partial or malformed turns."""
        *raw_turns, remainder = rendered.split(self.closing)
        turns = [turn.split(self.divider) for turn in raw_turns]
        if remainder or any(
            len(turn) != 2 or turn[0].rfind(self.opening) for turn in turns
        ):
            raise ValueError(f"not a conversation in this template: {rendered[:80]!r}")
        return [
            (unescape(header[len(self.opening) :]), unescape(body))
            for header, body in turns
        ]

    def escape(self, text: str) -> str:
        """Escape all control strings and backslashes in ``text``."""
        return self._needs_backslash.sub(r"\g<0>\\", text)

    def _head(self, role: str) -> str:
        return self.opening + self.escape(role) + self.divider

    @property
    def _controls(self) -> tuple[str, ...]:
        return *self.markers, *self.reserved

    @cached_property
    def _needs_backslash(self) -> re.Pattern:
        patterns = (
            f"{re.escape(control[0])}(?={re.escape(control[1:])})"
            for control in self._controls
        )
        return re.compile("|".join([r"\\", *patterns]))


def unescape(text: str) -> str:
    """Reverse ``ChatTemplate.escape``. Also works on concatenated escaped strings."""
    return _ESCAPE_PATTERN.sub(r"\1", text)
