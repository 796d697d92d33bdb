"""Conversations as training text: a template marks the turns, a state machine checks their order.

The result is a row for every text segment, in order, with a flag that says
whether a model is trained on it. A conversation streams through its task turn
by turn, so its length does not matter for memory.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT_SCHEMA = "conv_id string, turn_no long, text string, loss boolean, in_order boolean"
DIGEST_SCHEMA = "conv_id string, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long, in_order boolean"


@dataclass(frozen=True)
class Template:
    """Marks round each role's text, the roles to learn from, and which role may follow which.

    A role without marks of its own is written by name between ``named``. In
    texts, a mark gets a backslash after its first character, and one more if
    it already looks escaped, so reading back restores any text.
    """

    marks: dict[str, tuple[str, str]] = field(
        default_factory=lambda: {"system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")}
    )
    named: tuple[str, str, str] = ("[ROLE]", "[TEXT]", "[/ROLE]")
    learned: frozenset[str] = frozenset({"assistant"})
    follows: dict[str, tuple[str, ...]] = field(
        default_factory=lambda: {"": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)}
    )

    def controls(self) -> list[str]:
        return [mark for pair in self.marks.values() for mark in pair] + list(self.named)

    def escape(self, text: str) -> str:
        return self._pattern(r"(\\*)").sub(lambda m: f"{m[0][0]}\\{m[0][1:]}", text)

    def unescape(self, text: str) -> str:
        return self._pattern(r"(\\+)").sub(lambda m: m[0][0] + m[0][2:], text)

    def _pattern(self, slashes: str) -> re.Pattern:
        return re.compile("|".join(re.escape(c[0]) + slashes + re.escape(c[1:]) for c in self.controls()))

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """The turn's pieces of text, each with its loss flag."""
        if role in self.marks:
            before, after = self.marks[role]
        else:
            before, after = self.named[0] + self.escape(role) + self.named[1], self.named[2]
        return [(before, False), (self.escape(text), role in self.learned), (after, False)]

    def read_turn(self, formatted: str) -> tuple[str, str]:
        """Role and text of one formatted turn."""
        for role, (before, after) in self.marks.items():
            if formatted.startswith(before):
                return role, self.unescape(formatted[len(before) : -len(after)])
        role, _, text = formatted[len(self.named[0]) : -len(self.named[2])].partition(self.named[1])
        return self.unescape(role), self.unescape(text)


def format_conversations(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """Segments ``(conv_id, turn_no, text, loss, in_order)`` of all conversations, in order within each partition.

    Turns go by ``turn``, then role and text where that ties or is null. A null
    role or text counts as empty, and rows with a null ``conv_id`` are one
    conversation. ``in_order`` is false from the first turn on whose role may
    not follow the one before; such conversations are formatted all the same.
    """

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, number, in_order = object(), "", 0, True
        for frame in frames:
            rows = []
            for conv_id, role, text in zip(frame["conv_id"], frame["role"], frame["text"]):
                if conv_id != current:
                    current, state, number, in_order = conv_id, "", 0, True
                in_order = in_order and role in template.follows.get(state, ())
                rows += [(conv_id, number, part, loss, in_order) for part, loss in template.segments(role, text)]
                state, number = role, number + 1
            yield pd.DataFrame(rows, columns=["conv_id", "turn_no", "text", "loss", "in_order"])

    return (
        conversations.select(F.col("conv_id").cast("string").alias("conv_id"), "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
        .repartition("conv_id")
        .sortWithinPartitions("conv_id", "turn", "role", "text")
        .mapInPandas(batches, SEGMENT_SCHEMA)
    )


class _Digest:
    """What one conversation's segments say when read back."""

    def __init__(self, conv_id: str | None, template: Template):
        self.conv_id, self.template = conv_id, template
        self.turns, self.learned = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0
        self.turn_no, self.parts, self.in_order = 0, [], True

    def add(self, turn_no: int, text: str, loss: bool, in_order: bool) -> None:
        if turn_no != self.turn_no:
            self._end_turn()
            self.turn_no = turn_no
        self.parts.append(text)
        self.in_order = in_order
        self.formatted_chars += len(text)
        if loss:
            plain = self.template.unescape(text)
            self.loss_chars += len(plain)
            self.learned.update(plain.encode())

    def _end_turn(self) -> None:
        role, text = self.template.read_turn("".join(self.parts))
        self.turns.update(f"{role}\n{text}\n".encode())
        self.n_turns, self.parts = self.n_turns + 1, []

    def row(self) -> tuple:
        self._end_turn()
        return self.conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.learned.hexdigest(), self.formatted_chars, self.in_order


def conversation_digests(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """Format all conversations and read the result back: one row of counts and digests for each."""

    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current: _Digest | None = None
        for frame in frames:
            done = []
            for conv_id, turn_no, text, loss, in_order in frame.itertuples(index=False):
                if current is None or current.conv_id != conv_id:
                    if current:
                        done.append(current.row())
                    current = _Digest(conv_id, template)
                current.add(turn_no, text, loss, in_order)
            yield pd.DataFrame(done, columns=DIGEST_COLUMNS)
        if current:
            yield pd.DataFrame([current.row()], columns=DIGEST_COLUMNS)

    read_back = format_conversations(conversations, template).mapInPandas(batches, DIGEST_SCHEMA)
    return read_back.withColumn("conv_id", F.col("conv_id").cast("long"))


DIGEST_COLUMNS = [part.split()[0] for part in DIGEST_SCHEMA.split(", ")]
