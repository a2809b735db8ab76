"""Chat template for rendering conversations as text and parsing them back."""

import re
from collections.abc import Iterator
from dataclasses import dataclass

ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """Formats a turn as ``opening``, role, ``separator``, text, ``closing`` and a line feed.

    Roles and texts are escaped by doubling backslashes and inserting one after the first character of each control
    string. Escaping is lossless and leaves no control string intact, which prevents injection of forged turns.
    """

    opening: str = "<turn>"
    separator: str = "<text>"
    closing: str = "</turn>"

    def __post_init__(self):
        controls = self.controls
        first_chars = {control[:1] for control in controls}
        is_ambiguous = any(
            len(control) < 2 or ESCAPE in control or first_chars & set(control[1:])
            for control in controls
        )
        if is_ambiguous or sum(
            control.startswith(other) for control in controls for other in controls
        ) > len(controls):
            raise ValueError(
                "Control strings need two characters or more, no backslash, and no way to overlap."
            )

    @property
    def controls(self) -> tuple[str, str, str]:
        return self.opening, self.separator, self.closing

    def escape(self, text: str) -> str:
        text = text.replace(ESCAPE, 2 * ESCAPE)
        for control in self.controls:
            text = text.replace(control, control[0] + ESCAPE + control[1:])
        return text

    def unescape(self, text: str) -> str:
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def render(self, role: str, text: str) -> tuple[str, str, str]:
        """Render a turn as (prefix, escaped text, suffix)."""
        return (
            self.opening + self.escape(role) + self.separator,
            self.escape(text),
            self.closing + "\n",
        )

    def parse(self, formatted: str) -> Iterator[tuple[str, str]]:
        """Yield the unescaped (role, text) of each rendered turn."""
        *turns, remainder = formatted.split(self.closing + "\n")
        if remainder or not all(turn.startswith(self.opening) for turn in turns):
            raise ValueError("The text was not rendered with this template.")
        for turn in turns:
            role, text = turn.removeprefix(self.opening).split(self.separator)
            yield self.unescape(role), self.unescape(text)
