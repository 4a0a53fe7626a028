"""Repairing the structure of conversations with the cheapest edits.

A repaired conversation has an optional system turn, then user and assistant in turn.  A
turn may be kept, given another role or deleted, and an empty turn may be inserted.  The states
of a conversation (how many turns are read, which role came last) and the edits between them
form a lattice.  Two searches run through it, one from each end, always going on with the
cheapest state.  Where they meet, all crossings of equal cost are finished, and the edits that
come first in the alphabet are taken.

A long conversation is cut into blocks that are searched apart, from and to every role, and
chained.  Turns are read as sorted streams, so a task holds a few bytes per turn of one
conversation but never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLES = {"s": "system", "u": "user", "a": "assistant"}
#: The role that came last; a conversation begins with none and ends with none or the assistant.
STATES = ("", "s", "u", "a")
ENDS = ("", "a")
IN_ORDER = {"su", "ua", "au"}
INSERT, DELETE, CHANGE_ROLE, UNFINISHED = 5, 2, 1, 5  # costs; keeping a turn is free
BLANK = " \t\n\x0b\x0c\r"
FINE, CUT_OFF, UNWANTED = range(3)  # a turn that must go is unwanted
TURNS_PER_BLOCK = 256

PLANS = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
         "audit string")
REPAIRED = "conv_id long, place long, edit string, role string, text string"


def due(state: str) -> str:
    """The initial of the role that may always come next."""
    return "a" if state == "u" else "u"


def _code(initial: str, fault: int) -> int:
    return 3 * (STATES.index(initial) if initial in ROLES else 0) + fault


@lru_cache
def _edits(code: int) -> list[tuple[str, int, str, str]]:
    """(state, cost, edit, next state) of everything that may be done with a turn."""
    initial, fault = STATES[code // 3], code % 3
    edits = [(state, DELETE, "D", state) for state in STATES]
    if fault != UNWANTED:
        more = UNFINISHED if fault == CUT_OFF else 0
        edits += [(s, more, "K", initial) for s in STATES if initial and (initial == due(s) or s + initial == "s")]
        edits += [(s, more + CHANGE_ROLE, "R", due(s)) for s in STATES]
    return edits


_INSERTS = [(state, INSERT, "I", due(state)) for state in STATES]


def _next(turns: bytes, at: int, state: str) -> Iterator[tuple[int, str, tuple[int, str]]]:
    yield from ((cost, edit, (at, to)) for here, cost, edit, to in _INSERTS if here == state)
    if at < len(turns):
        yield from ((cost, edit, (at + 1, to)) for here, cost, edit, to in _edits(turns[at]) if here == state)


def _before(turns: bytes, at: int, state: str) -> Iterator[tuple[int, str, tuple[int, str]]]:
    yield from ((cost, edit, (at, here)) for here, cost, edit, to in _INSERTS if to == state)
    if at:
        yield from ((cost, edit, (at - 1, here)) for here, cost, edit, to in _edits(turns[at - 1]) if to == state)


@lru_cache(maxsize=2**14)
def cheapest(turns: bytes, start: str, end: str) -> tuple[int, str] | None:
    """Cost and edits of the cheapest way through some turns between two states, or None.

    Each search takes up states by cost, then by turns passed.  Everything that leads to a
    state at its least cost is thereby known before the state itself, also over free edits.
    """
    labels = ({(0, start): (0, "")}, {(len(turns), end): (0, "")})
    heaps = ([(0, 0, (0, start))], [(0, 0, (len(turns), end))])
    settled: tuple[set, set] = (set(), set())
    best = None
    while heaps[0] or heaps[1]:
        least = [heap[0][0] if heap else float("inf") for heap in heaps]
        if best and sum(least) > best[0]:
            break
        side = int(least[1] < least[0])
        _, passed, node = heappop(heaps[side])
        if node in settled[side]:
            continue
        settled[side].add(node)
        cost, audit = labels[side][node]
        for more, edit, other in (_before if side else _next)(turns, *node):
            found = (cost + more, edit + audit if side else audit + edit)
            if other in settled[1 - side]:
                rest, edits = labels[1 - side][other]
                whole = (found[0] + rest, edits + found[1] if side else found[1] + edits)
                best = min(best or whole, whole)
            if other not in labels[side] or found < labels[side][other]:
                labels[side][other] = found
                heappush(heaps[side], (found[0], passed + (other[0] != node[0]), other))
    return best


def plan_edits(turns: bytes) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a conversation; among equals the first in the alphabet."""
    reached = {"": (0, "")}
    for at in range(0, len(turns), TURNS_PER_BLOCK):
        block = turns[at:at + TURNS_PER_BLOCK]
        ends = ENDS if at + TURNS_PER_BLOCK >= len(turns) else STATES
        ways = {end: [(cost + way[0], audit + way[1]) for state, (cost, audit) in reached.items()
                      if (way := cheapest(block, state, end))] for end in ends}
        reached = {end: min(found) for end, found in ways.items() if found}
    return min(way for end, way in reached.items() if end in ENDS)


class _Examined:
    """What is known of a conversation after some of its turns."""

    def __init__(self):
        self.codes, self.seen = bytearray(), set()
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.last = self.before = None
        self.numbers = self.illegal = 0

    def take(self, turn: int | None, initial: str, ending: str, said: bytes) -> None:
        fault = ("blank" if not ending else "duplicate" if said in self.seen else
                 "truncated" if ending not in ".!?" else None)
        self.seen.add(said)
        if fault:
            self.faults[fault] += 1
        self.codes.append(_code(initial, {None: FINE, "truncated": CUT_OFF}.get(fault, UNWANTED)))
        self.illegal += self.before is not None and self.before + initial not in IN_ORDER
        self.before = initial
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1

    def row(self, conv_id: int | None) -> dict:
        gaps = 0 if self.last is None else self.last - self.first + 1 - self.numbers
        cost, audit = plan_edits(bytes(self.codes))
        return {"conv_id": conv_id, "gaps": gaps, **self.faults, "illegal": self.illegal, "cost": cost, "audit": audit}


class _Editor:
    """Carries out the edits of one conversation, turn by turn."""

    def begin(self, conv_id: int | None, audit: str) -> list[dict]:
        self.conv_id, self.edits, self.place, self.state = conv_id, iter(audit), 0, ""
        self.edit = next(self.edits, None)
        return self._inserted()

    def _turn(self, role: str, text: str) -> dict:
        turn = {"conv_id": self.conv_id, "place": self.place, "edit": self.edit, "role": role, "text": text}
        self.place, self.state, self.edit = self.place + 1, role[:1], next(self.edits, None)
        return turn

    def _inserted(self) -> list[dict]:
        turns = []
        while self.edit == "I":
            turns.append(self._turn(ROLES[due(self.state)], ""))
        return turns

    def take(self, role: str, text: str) -> list[dict]:
        if self.edit == "D":
            self.edit = next(self.edits, None)
            return self._inserted()
        return [self._turn(role if self.edit == "K" else ROLES[due(self.state)], text), *self._inserted()]


def _schema(fields: str) -> pa.Schema:
    types = {"long": pa.int64(), "string": pa.string()}
    return pa.schema([(name, types[kind]) for name, kind in (f.split() for f in fields.split(", "))])


def _turns(turns: DataFrame) -> DataFrame:
    text = lambda name: F.coalesce(F.col(name), F.lit("")).alias(name)
    return turns.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), text("role"), text("text"))


def plan_repairs(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and the cheapest edits that repair it.

    ``turns`` has conv_id, turn, role and text; other columns are ignored.  Turns are taken by
    number, then role and text, those without a number first.  Null roles and texts count as
    empty, and rows without a conv_id are one conversation.  A turn is ``blank`` without any
    visible character, a ``duplicate`` if role and text stood before, ``truncated`` if it
    doesn't end in a full stop, exclamation or question mark; the first of these counts.  The
    first two must be deleted.  ``gaps`` counts missing turn numbers, ``illegal`` neighbours out
    of order.  ``audit`` has one letter per edit: K keep, R change the role, D delete, I insert.
    An empty table gives no rows.
    """
    def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            done = []
            for conv_id, *turn in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if state is None or conv_id != current:
                    if state:
                        done.append(state.row(current))
                    current, state = conv_id, _Examined()
                state.take(*turn)
            yield pa.RecordBatch.from_pylist(done, _schema(PLANS))
        if state:
            yield pa.RecordBatch.from_pylist([state.row(current)], _schema(PLANS))

    ordered = _turns(turns).repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
    said = F.unhex(F.md5(F.concat_ws(":", F.length("role"), "role", "text").cast("binary")))
    ending = F.right(F.rtrim("text", F.lit(BLANK)), F.lit(1))
    return ordered.select("conv_id", "turn", F.left("role", F.lit(1)), ending, said).mapInArrow(examine, PLANS)


def repair_turns(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of the repaired conversations: (conv_id, place, edit, role, text).

    ``plans`` comes from ``plan_repairs`` over the same turns.  ``place`` counts from 0.  Each
    task gives whole conversations one after another, in order.
    """
    def edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        editor = _Editor()
        for batch in batches:
            done = []
            for conv_id, is_turn, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                done += editor.take(role, text) if is_turn else editor.begin(conv_id, text)
            yield pa.RecordBatch.from_pylist(done, _schema(REPAIRED))

    heads = plans.select("conv_id", F.lit(False).alias("is_turn"), F.lit(None).cast("long").alias("turn"),
                         F.lit("").alias("role"), F.col("audit").alias("text"))
    rows = _turns(turns).withColumn("is_turn", F.lit(True)).select(*heads.columns).unionByName(heads)
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", "is_turn", "turn", "role", "text")
    return ordered.select("conv_id", "is_turn", "role", "text").mapInArrow(edit, REPAIRED)


def digest_turns(repaired: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256): a digest of each conversation's lines ``role:text``.

    ``repaired`` must come straight from ``repair_turns``.
    """
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def out(rows: list[tuple]) -> pa.RecordBatch:
            names = ["conv_id", "repaired_sha256"]
            return pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True)) for row in rows],
                                              _schema("conv_id long, repaired_sha256 string"))

        current, lines = None, None
        for batch in batches:
            done = []
            for conv_id, place, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if place == 0:
                    if lines:
                        done.append((current, lines.hexdigest()))
                    current, lines = conv_id, hashlib.sha256()
                lines.update(("\n" * (place > 0) + f"{role}:{text}").encode())
            yield out(done)
        if lines:
            yield out([(current, lines.hexdigest())])

    return repaired.select("conv_id", "place", "role", "text").mapInArrow(digest, "conv_id long, repaired_sha256 string")


def repair_report(turns: DataFrame, conversations: DataFrame, plans: DataFrame) -> DataFrame:
    """Faults, edits and a digest of the result for every row of ``conversations`` (conv_id).

    A conversation that has no turns, or none left, has an empty audit and the digest of no text.
    """
    digests = digest_turns(repair_turns(turns, plans))
    ids = conversations.select(F.col("conv_id").cast("long"))

    def same(other: str) -> Column:
        return F.col("i.conv_id").eqNullSafe(F.col(f"{other}.conv_id"))

    joined = ids.alias("i").join(plans.alias("p"), same("p"), "left").join(digests.alias("d"), same("d"), "left")
    counts = [F.coalesce(f"p.{name}", F.lit(0)).cast("long").alias(name)
              for name in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
    return joined.select("i.conv_id", *counts, F.coalesce("p.audit", F.lit("")).alias("audit"),
                         F.coalesce("d.repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256"))
