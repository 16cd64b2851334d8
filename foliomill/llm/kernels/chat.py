"""Chat template rendering and parsing, with a round-trip check to decide which turns to escape."""

import hashlib
import re
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby, zip_longest
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa

from foliomill.llm.kernels import arrays

_ROWS_PER_BATCH = 64


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


@dataclass(frozen=True)
class Template:
    """A chat template, defined by the control strings that delimit each turn.

    ``marks`` maps each role to its opening and closing strings, and ``other`` delimits the name and
    text of any other role. One role may have an empty opening string. ``reserved`` strings are not
    delimiters, but must not appear in a text either.

    A control string inside a text is escaped by inserting a backslash after its first character.
    Strings that already look escaped are escaped again, which makes escaping reversible.
    """

    marks: Mapping[str, tuple[str, str]]
    other: tuple[str, str, str]
    reserved: tuple[str, ...] = ()

    def __post_init__(self):
        if min(map(len, self._controls)) < 2:
            raise ValueError("a control string needs two characters at least")

    def escape(self, text: str) -> str:
        """Escape all control strings in ``text``."""
        return self._escapable.sub(lambda match: f"{match[0][0]}\\{match[0][1:]}", text)

    def unescape(self, text: str) -> str:
        """Reverse ``escape``."""
        if "\\" not in text:
            return text
        return self._escapable.sub(lambda match: match[0].replace("\\", "", 1), text)

    def render(self, turn: Turn, should_escape: bool) -> str:
        """Render one turn, wrapped in its control strings."""
        role, text = map(self.escape, turn) if should_escape else turn
        if turn.role in self.marks:
            return text.join(self.marks[turn.role])
        return f"{self.other[0]}{role}{self.other[1]}{text}{self.other[2]}"

    def parse(self, rendered: str) -> Iterator[tuple[Turn, int, int]]:
        """Yield each turn with its text offsets, stopping at the first malformed turn."""
        matches = self._control.finditer(rendered)
        position = 0
        while match := next(matches, None):
            role, start = self._role_of.get(""), position
            if match.start() == position and match[0] in self._role_of:
                role = self._role_of[match[0]]
                start = match.end()
                match = next(matches, None)
            elif match.start() == position and match[0] == self.other[0]:
                separator = next(matches, None)
                if not separator or separator[0] != self.other[1]:
                    return
                role = self.unescape(rendered[match.end() : separator.start()])
                start = separator.end()
                match = next(matches, None)
            if (
                role is None
                or not match
                or match[0] != self.marks.get(role, self.other)[-1]
            ):
                return
            yield Turn(
                role, self.unescape(rendered[start : match.start()])
            ), start, match.start()
            position = match.end()

    def round_trip(
        self, turns: Sequence[Turn]
    ) -> tuple[str, list[tuple[Turn, int, int]], int]:
        """Render and parse repeatedly, escaping the first mismatched turn until all turns match.

        Returns the rendered text, the parsed turns and the number of escaped turns.
        """
        rendered_turns = [self.render(turn, False) for turn in turns]
        escaped = set()
        while True:
            rendered = "".join(rendered_turns)
            parsed = list(self.parse(rendered))
            pairs = enumerate(zip_longest(turns, (turn for turn, _, _ in parsed)))
            mismatch = next(
                (i for i, (expected, actual) in pairs if expected != actual), None
            )
            if mismatch is None:
                return rendered, parsed, len(escaped)
            if mismatch in escaped or mismatch >= len(turns):
                raise ValueError(
                    "the template is ambiguous: escaping does not restore a turn"
                )
            escaped.add(mismatch)
            rendered_turns[mismatch] = self.render(turns[mismatch], True)

    @cached_property
    def _controls(self) -> list[str]:
        marks = {mark for pair in self.marks.values() for mark in pair if mark}
        return sorted(
            {*marks, *self.other, *self.reserved}, key=lambda mark: (-len(mark), mark)
        )

    @cached_property
    def _control(self) -> re.Pattern:
        return re.compile("|".join(map(re.escape, self._controls)))

    @cached_property
    def _escapable(self) -> re.Pattern:
        patterns = (
            rf"{re.escape(mark[0])}\\*{re.escape(mark[1:])}" for mark in self._controls
        )
        return re.compile("|".join(patterns))

    @cached_property
    def _role_of(self) -> dict[str, str]:
        return {opening: role for role, (opening, _) in self.marks.items()}


def format_parts(
    batches: Iterable[pa.RecordBatch],
    output: pa.Schema,
    template: Template,
    loss_roles: Sequence[str],
    part_chars: int,
) -> Iterator[pa.RecordBatch]:
    """Render sorted ``(key, block, has_blocks, role, text)`` rows into parts of ``part_chars``."""

    def iter_parts() -> Iterator[tuple]:
        for (key, block, has_blocks), rows in groupby(
            _batches_to_rows(batches), itemgetter(0, 1, 2)
        ):
            chunks = _chunk_turns((Turn(*row[3:]) for row in rows), part_chars)
            for chunk_index, (turns, is_last) in enumerate(chunks):
                rendered, parsed, n_escaped = template.round_trip(turns)
                spans = [
                    (start, stop)
                    for turn, start, stop in parsed
                    if turn.role in loss_roles
                ]
                is_whole = is_last and not chunk_index and not has_blocks
                yield key, block, chunk_index, is_whole, rendered, spans, len(
                    turns
                ), n_escaped

    return _rows_to_batches(iter_parts(), output)


def digest_parts(
    batches: Iterable[pa.RecordBatch], output: pa.Schema, template: Template
) -> Iterator[pa.RecordBatch]:
    """Stream sorted ``(key, text, loss_spans)`` parts into a row of counts and digests per key."""

    def iter_digests() -> Iterator[tuple]:
        for key, parts in groupby(_batches_to_rows(batches), itemgetter(0)):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            n_turns = loss_chars = n_chars = 0
            for _, rendered, spans in parts:
                n_chars += len(rendered)
                for turn, _, _ in template.parse(rendered):
                    turns_hash.update(f"{turn.role}\n{turn.text}\n".encode())
                    n_turns += 1
                for span in spans:
                    loss_text = template.unescape(
                        rendered[span["start"] : span["stop"]]
                    )
                    loss_hash.update(loss_text.encode())
                    loss_chars += len(loss_text)
            yield key, n_turns, turns_hash.hexdigest(), loss_chars, loss_hash.hexdigest(), n_chars

    return _rows_to_batches(iter_digests(), output)


def _chunk_turns(
    turns: Iterable[Turn], max_chars: int
) -> Iterator[tuple[list[Turn], bool]]:
    """Yield ``(chunk, is_last)`` pairs. A turn longer than ``max_chars`` gets its own chunk."""
    chunk, n_chars = [], 0
    for turn in turns:
        size = len(turn.role) + len(turn.text) + 1
        if chunk and n_chars + size > max_chars:
            yield chunk, False
            chunk, n_chars = [], 0
        chunk.append(turn)
        n_chars += size
    yield chunk, True


def _batches_to_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for rows in arrays.iter_text_slices(batch["text"]):
            yield from zip(*(column.to_pylist() for column in batch[rows].columns))


def _rows_to_batches(
    rows: Iterator[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for _, indexed_rows in groupby(
        enumerate(rows), lambda pair: pair[0] // _ROWS_PER_BATCH
    ):
        columns = zip(*(row for _, row in indexed_rows))
        yield pa.record_batch([list(column) for column in columns], schema)
