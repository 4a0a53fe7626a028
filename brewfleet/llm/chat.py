"""Formatting conversations for training, with a loss flag for every piece of text.

A template declares the control strings, the roles whose texts are learned, and a
finite-state machine: which role may follow in which state.  Each turn becomes three
segments: its opening, its text, its end.  Only the texts of learned roles carry the
loss flag.  Control strings inside texts are escaped so that they can't end a turn,
and reading the output back restores the texts exactly.

Conversations are processed as sorted streams: a task holds one turn at a time, not
a whole conversation.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENTS = "conv_id long, turn_no long, part string, text string, loss boolean, in_order boolean"
READ_BACK = ("conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, "
             "formatted_chars long, in_order boolean")


@dataclass(frozen=True)
class Template:
    """Control strings, learned roles and permitted turn orders of a chat format."""

    opening: str = "<|im_start|>"
    ending: str = "<|im_end|>"
    learned: frozenset[str] = frozenset({"assistant"})
    start: str = "start"
    #: By state: the roles that may come next, each with the state it leads to.
    moves: dict[str, dict[str, str]] = field(default_factory=lambda: {
        "start": {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    })

    def follow(self, state: str, role: str) -> tuple[str, bool]:
        """The state after a role, and whether it was due; a role out of turn is taken up where it usually stands."""
        if role in self.moves.get(state, {}):
            return self.moves[state][role], True
        usual = [to[role] for to in self.moves.values() if role in to]
        return (usual[0] if usual else state), False

    def escape(self, text: str) -> str:
        """The text with one backslash more inside everything that looks like a control string."""
        return re.sub(r"<(\\*)\|", r"<\1\\|", text)

    def unescape(self, text: str) -> str:
        return re.sub(r"<(\\*)\\\|", r"<\1|", text)

    def escape_role(self, role: str) -> str:
        """A role on one line: backslashes and line ends are spelled out."""
        return self.escape(role.replace("\\", "\\\\").replace("\n", "\\n"))

    def unescape_role(self, role: str) -> str:
        return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], self.unescape(role))


CHAT = Template()


def format_turns(turns: DataFrame, template: Template = CHAT) -> DataFrame:
    """The segments of all conversations, three per turn, in order within each task.

    ``turns`` has conv_id, turn, role and text.  Turns are ordered by ``turn``, then role
    and text; null roles and texts count as empty, and rows without a conv_id are one
    conversation.  Turns that the state machine doesn't expect are kept and marked by
    ``in_order`` = false.  An empty table gives no segments.
    """
    def segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, number = object(), template.start, 0
        for batch in batches:
            out = []
            for key, role, text in zip(batch["conv"], batch["role"], batch["text"], strict=True):
                if key != current:
                    current, state, number = key, template.start, 0
                state, due = template.follow(state, role)
                conv = int(key) if key else None
                out += [(conv, number, "opening", f"{template.opening}{template.escape_role(role)}\n", False, due),
                        (conv, number, "text", template.escape(text), role in template.learned, due),
                        (conv, number, "ending", f"{template.ending}\n", False, due)]
                number += 1
            frame = pd.DataFrame(out, columns=["conv_id", "turn_no", "part", "text", "loss", "in_order"])
            yield frame.astype({"conv_id": "Int64"})

    # Ids travel as text, which keeps null apart from every number.
    ready = turns.select(F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv"), "turn",
                         F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    ordered = ready.repartition("conv").sortWithinPartitions("conv", "turn", "role", "text")
    return ordered.select("conv", "role", "text").mapInPandas(segments, SEGMENTS)


class _Reader:
    """Reads the formatted text of one conversation, given piece by piece."""

    def __init__(self, template: Template):
        self.template, self.rest, self.in_order = template, "", True
        self.turns, self.loss = hashlib.sha256(), hashlib.sha256()
        self.n_turns = self.loss_chars = self.chars = 0

    def take(self, text: str, loss: bool, in_order: bool) -> None:
        t = self.template
        self.chars += len(text)
        self.in_order &= in_order
        if loss:
            learned = t.unescape(text)
            self.loss.update(learned.encode())
            self.loss_chars += len(learned)
        self.rest += text
        if text.endswith(f"{t.ending}\n"):
            opened, _, said = self.rest[:-len(t.ending) - 1].partition("\n")
            role = t.unescape_role(opened.removeprefix(t.opening))
            self.turns.update(f"{role}\n{t.unescape(said)}\n".encode())
            self.n_turns, self.rest = self.n_turns + 1, ""

    def row(self, conv_id) -> tuple:
        return (conv_id, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(),
                self.chars, self.in_order)


def read_back(segments: DataFrame, template: Template = CHAT) -> DataFrame:
    """What the formatted conversations say, read from their segments alone.

    One row per conversation with its number of turns, digests of all turns and of the
    text under the loss flag, and whether every turn was in order.  ``segments`` must
    come straight from ``format_turns``.
    """
    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = [c.split()[0] for c in READ_BACK.split(", ")]

        def frame(rows: list[tuple]) -> pd.DataFrame:
            return pd.DataFrame(rows, columns=columns).astype({"conv_id": "Int64"})

        current, reader = None, None
        for batch in batches:
            done = []
            keys = batch["conv"]
            for key, text, loss, in_order in zip(keys, batch["text"], batch["loss"], batch["in_order"], strict=True):
                if reader is None or key != current:
                    if reader:
                        done.append(reader.row(int(current) if current else None))
                    current, reader = key, _Reader(template)
                reader.take(text, loss, in_order)
            yield frame(done)
        if reader:
            yield frame([reader.row(int(current) if current else None)])

    conv = F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("conv")
    return segments.select(conv, "text", "loss", "in_order").mapInPandas(read, READ_BACK)
