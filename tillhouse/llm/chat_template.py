"""Lossless serialization of conversation turns to and from a single string."""

import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from functools import cached_property

_ESCAPE = "\\"


@dataclass(frozen=True)
class ChatTemplate:
    """The control strings that delimit a conversation's turns.

    Roles and text are escaped by doubling backslashes and inserting a backslash after the first
    character of any embedded control string, so content can never open or close a turn.

    Attributes:
        start: the beginning-of-sequence marker that precedes the first turn.
        markers: the (prefix, suffix) around the text of each known role.
        other: the (role prefix, text prefix, suffix) used for any other role.
        reserved: additional strings to escape, such as a tokenizer's special tokens.
    """

    start: str = "<s>"
    markers: Mapping[str, tuple[str, str]] = field(
        default_factory=lambda: {
            "system": ("[SYS]", "[/SYS]"),
            "user": ("[INST]", "[/INST]"),
            "assistant": ("[REPLY]", "</s>"),
        }
    )
    other: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/TEXT]")
    reserved: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        prefixes = [
            self.start,
            self.other[0],
            *(prefix for prefix, _ in self.markers.values()),
        ]
        if len(set(prefixes)) < len(prefixes):
            raise ValueError("each kind of turn needs an opening string of its own")
        first_chars = {control[:1] for control in self.controls}
        for control in self.controls:
            is_prefix = sum(other.startswith(control) for other in self.controls) > 1
            if (
                len(control) < 2
                or _ESCAPE in control
                or first_chars & set(control[1:])
                or is_prefix
            ):
                raise ValueError(
                    f"{control!r} cannot be told apart from text or other controls"
                )

    @cached_property
    def controls(self) -> list[str]:
        """All control strings, sorted."""
        return sorted({self.start, *self.other}.union(*self.markers.values()))

    def escape(self, text: str) -> str:
        """Escape backslashes, control strings and reserved strings in ``text``."""
        escaped = text.replace(_ESCAPE, 2 * _ESCAPE)
        return self._forbidden_start.sub(lambda match: match[0] + _ESCAPE, escaped)

    def unescape(self, text: str) -> str:
        """Remove the escaping added by :meth:`escape`."""
        return re.sub(r"(?s)\\(.)", r"\1", text)

    def render(
        self, turns: Iterable[tuple[str, str]], *, opening: bool = True
    ) -> tuple[str, list[tuple[int, int, int]]]:
        """Render (role, text) turns as a string, with (text start, text end, turn end) offsets."""
        segments, spans = [self.start * opening], []
        length = len(segments[0])
        for role, text in turns:
            fallback_markers = (
                self.other[0] + self.escape(role) + self.other[1],
                self.other[2],
            )
            (prefix, suffix), content = self.markers.get(
                role, fallback_markers
            ), self.escape(text)
            start = length + len(prefix)
            length = start + len(content) + len(suffix)
            segments += prefix, content, suffix
            spans.append((start, start + len(content), length))
        return "".join(segments), spans

    def parse(self, rendered: str) -> Iterator[tuple[str, str]]:
        """Parse a string from :meth:`render` back into (role, text) turns."""
        roles = {prefix: role for role, (prefix, _) in self.markers.items()}
        segments = self._any_control.split(rendered.removeprefix(self.start))
        pairs = zip(segments[1::2], map(self.unescape, segments[2::2]))
        for prefix, content in pairs:
            yield (
                (roles[prefix], content)
                if prefix in roles
                else (content, next(pairs)[1])
            )
            next(pairs)

    @cached_property
    def _any_control(self) -> re.Pattern:
        return re.compile(f"({'|'.join(map(re.escape, self.controls))})")

    @cached_property
    def _forbidden_start(self) -> re.Pattern:
        forbidden = sorted({*self.controls, *self.reserved})
        return re.compile(
            "|".join(f"{re.escape(s[0])}(?={re.escape(s[1:])})" for s in forbidden)
        )
