"""Chat templates that define turn markers and escape control strings in turn content."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import cached_property
from urllib.parse import quote, unquote

import pyarrow as pa
import pyarrow.compute as pc

_ROLE_PLACEHOLDER = "{role}"


@dataclass(frozen=True)
class ChatTemplate:
    """Defines the markers that delimit turns. Each conversation begins with ``start``.

    ``marks`` maps roles to their header and footer. Other roles fall back to ``header`` and
    ``footer``, with the percent-encoded role name replacing ``{role}`` in the header. ``controls``
    must not appear in turn content, because a parser or tokenizer would interpret them as markers.
    """

    header: str
    footer: str
    controls: Sequence[str]
    start: str = ""
    marks: Mapping[str, tuple[str, str]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for control in self.controls:
            overlaps = any(
                control.endswith(control[:n]) for n in range(1, len(control))
            )
            if len(control) < 2 or "\\" in control or overlaps:
                raise ValueError(
                    f"{control!r} is too short, holds a backslash or overlaps itself"
                )
        for footer in (self.footer, *(footer for _, footer in self.marks.values())):
            if not any(control in footer for control in self.controls):
                raise ValueError(f"A text could contain the footer {footer!r}")
        prefix, _, suffix = self.header.partition(_ROLE_PLACEHOLDER)
        if not re.match(r"[^\w.~%-]", suffix):
            raise ValueError(
                f"The header needs {_ROLE_PLACEHOLDER}, followed by a sign that ends the name"
            )
        prefixes = sorted([prefix, *(header for header, _ in self.marks.values())])
        if any(map(str.startswith, prefixes[1:], prefixes)):
            raise ValueError("No header may begin with another")

    def marks_of(self, role: str) -> tuple[str, str]:
        """Return the header and footer for a role."""
        default_markers = (
            self.header.replace(_ROLE_PLACEHOLDER, quote(role, safe="")),
            self.footer,
        )
        return self.marks.get(role, default_markers)

    def escape(self, texts: pa.Array) -> pa.Array:
        r"""Escape control strings by inserting a backslash after the first character: ``<\/s>``.

        Control strings that already have backslashes in that position get one more, so escaping
        is reversible. All other text, including other backslashes, is unchanged.
        """
        if self._occurs_in(texts):
            for first, rest in self._split_controls:
                texts = pc.replace_substring_regex(
                    texts, rf"({first})(\\*{rest})", r"\1\\\2"
                )
        return texts

    def unescape(self, texts: pa.Array) -> pa.Array:
        """Invert :meth:`escape`."""
        if self._occurs_in(texts):
            for first, rest in reversed(self._split_controls):
                texts = pc.replace_substring_regex(
                    texts, rf"({first})\\(\\*{rest})", r"\1\2"
                )
        return texts

    def split(self, formatted: str, *, has_start: bool = True) -> list[tuple[str, str]]:
        """Parse turns into (role, escaped text) pairs. Raise ValueError if a marker is missing."""
        if has_start and not formatted.startswith(self.start):
            raise ValueError(f"The conversation does not begin with {self.start!r}")
        turns, offset = [], len(self.start) * has_start
        while offset < len(formatted):
            if not (header := self._any_header.match(formatted, offset)):
                raise ValueError(f"No turn begins at character {offset}")
            role = self._roles[header[0]] if header[1] is None else unquote(header[1])
            footer = self.marks[role][1] if header[1] is None else self.footer
            end = formatted.index(footer, header.end())
            turns.append((role, formatted[header.end() : end]))
            offset = end + len(footer)
        return turns

    @cached_property
    def _split_controls(self) -> list[tuple[str, str]]:
        return [
            (re.escape(control[0]), re.escape(control[1:])) for control in self.controls
        ]

    @cached_property
    def _roles(self) -> dict[str, str]:
        return {header: role for role, (header, _) in self.marks.items()}

    @cached_property
    def _any_header(self) -> re.Pattern:
        default_pattern = r"([\w.~%-]*)".join(
            map(re.escape, self.header.split(_ROLE_PLACEHOLDER, 1))
        )
        return re.compile("|".join([default_pattern, *map(re.escape, self._roles)]))

    def _occurs_in(self, texts: pa.Array) -> bool:
        pattern = "|".join(rf"{first}\\*{rest}" for first, rest in self._split_controls)
        return bool(pc.any(pc.match_substring_regex(texts, pattern)).as_py())


# Two common formats: bracketed instruction tags, and ChatML, where each turn starts with its role.
INSTRUCT = ChatTemplate(
    start="<s>",
    marks={
        "system": ("<<SYS>>\n", "\n<</SYS>>\n\n"),
        "user": ("[INST] ", " [/INST]"),
        "assistant": (" ", "</s>"),
    },
    header="[ROLE]{role}\n",
    footer="[/ROLE]",
    controls=(
        "<s>",
        "</s>",
        "<<SYS>>",
        "<</SYS>>",
        "[INST]",
        "[/INST]",
        "[ROLE]",
        "[/ROLE]",
    ),
)
CHATML = ChatTemplate(
    header="<|im_start|>{role}\n",
    footer="<|im_end|>\n",
    controls=("<|im_start|>", "<|im_end|>"),
)
