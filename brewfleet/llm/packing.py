"""Packing documents into training sequences of several permitted lengths.

Documents are cut into pieces no longer than the longest sequence, and the pieces are
packed longest first.  A piece goes to the open sequence that it fills best.  If none has
room, a new one is opened, of the length that costs least per character expected in it:
a sequence's cost has a fixed part, one that grows with its length and one that grows with
the square, as attention does.  In the end each sequence is cut down to the shortest
permitted length that holds its contents.

Pieces are dealt at random to groups of bounded size that are packed side by side; the few
sequences that a group leaves open are all that packing them together could improve.
"""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewfleet.llm.common import numbered, read_documents, stored, whole_text

LENGTHS = (4096, 8192, 16384)  # characters
PIECES_PER_GROUP = 20_000

PLACED = "pack long, row long, piece int, bin long, bin_length int, bin_start int"


def cost(length: int, longest: int) -> float:
    """Cost of running one sequence, in characters of a long one."""
    return 64 + 0.8 * length + 0.2 * length * length / longest


class _Lengths:
    """A multiset of whole numbers that finds the nearest one above or below quickly."""

    def __init__(self, numbers: Counter[int]):
        self.count, self.bits = numbers, sum(1 << n for n in numbers)

    def add(self, number: int) -> None:
        self.count[number] += 1
        self.bits |= 1 << number

    def remove(self, number: int) -> None:
        self.count[number] -= 1
        if not self.count[number]:
            self.bits &= ~(1 << number)

    def at_least(self, number: int) -> int | None:
        above = self.bits >> number
        return number + (above & -above).bit_length() - 1 if above else None

    def at_most(self, number: int) -> int:
        """The nearest number below, or 0."""
        return max((self.bits & ((2 << number) - 1)).bit_length() - 1, 0)


def pack(pieces: np.ndarray, permitted: tuple[int, ...] = LENGTHS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bin of each piece, its start there, and the length of each bin.

    ``pieces`` are lengths from 1 to the longest permitted one.
    """
    permitted = tuple(sorted(permitted))
    longest = permitted[-1]
    waiting = _Lengths(Counter(pieces.tolist()))
    rooms, by_room = _Lengths(Counter()), {}
    bins, starts = np.empty(len(pieces), np.int64), np.empty(len(pieces), np.int64)
    opened: list[int] = []
    filled: list[int] = []
    for i in np.argsort(-pieces, kind="stable").tolist():
        piece = int(pieces[i])
        waiting.remove(piece)
        room = rooms.at_least(piece)
        if room is None:
            def per_character(length: int, piece: int = piece) -> float:
                inside = piece
                while inside < length and (more := waiting.at_most(length - inside)):
                    inside += more  # what may still come to fill it
                return cost(length, longest) / inside

            room = min((n for n in permitted if n >= piece), key=per_character)
            at = len(opened)
            opened.append(room)
            filled.append(0)
        else:
            at = by_room[room].pop()
            rooms.remove(room)
        bins[i], starts[i] = at, filled[at]
        filled[at] += piece
        if left := room - piece:
            rooms.add(left)
            by_room.setdefault(left, []).append(at)
    lengths = np.array(permitted)[np.searchsorted(permitted, filled)] if filled else np.empty(0, np.int64)
    return bins, starts, lengths


def cut(docs: DataFrame, longest: int) -> DataFrame:
    """(row, piece, start, length) of the pieces of every text; empty texts have none."""
    rows = numbered(docs, "doc_id", "text").select(F.col("_row").alias("row"), "doc_id",
                                 F.length(whole_text("text")).alias("n")).where("n > 0")
    numbers = F.sequence(F.lit(0), F.floor((F.col("n") - 1) / longest).cast("int"))
    start = F.col("piece") * longest
    return rows.withColumn("piece", F.explode(numbers)).select(
        "row", "doc_id", "piece", start.alias("start"), F.least(F.lit(longest), F.col("n") - start).alias("length"))


def plan_sequences(docs: DataFrame, permitted: tuple[int, ...] = LENGTHS) -> DataFrame:
    """Where every piece of every document goes.

    ``docs`` is a stored table with doc_id and text.  Returns (row, doc_id, piece, start, length,
    pack, bin, bin_length, bin_start): characters from ``start`` on stand in sequence
    (pack, bin) from ``bin_start`` on.  Null and empty texts have no pieces; repeated
    rows are packed one by one.
    """
    pieces = stored(cut(docs, max(permitted)), "pieces")
    groups = pieces.count() // PIECES_PER_GROUP + 1
    dealt = pieces.select(F.pmod(F.xxhash64("row", "piece"), F.lit(groups)).alias("pack"), "row", "piece", "length")

    def place(group: pa.Table) -> pa.Table:
        group = group.sort_by([("row", "ascending"), ("piece", "ascending")])  # the same in every attempt
        bins, starts, lengths = pack(group["length"].to_numpy(), permitted)
        return pa.table({"pack": group["pack"], "row": group["row"], "piece": group["piece"], "bin": bins,
                         "bin_length": pa.array(lengths[bins], pa.int32()), "bin_start": pa.array(starts, pa.int32())})

    return pieces.join(dealt.groupBy("pack").applyInArrow(place, PLACED), ["row", "piece"])


def pack_texts(docs: DataFrame, permitted: tuple[int, ...] = LENGTHS) -> DataFrame:
    """The training sequences themselves: (pack, bin, bin_length, doc_ids, starts, text).

    Pieces stand one after another; each one's document is in ``doc_ids``, and the character
    of ``text`` where it begins, counted from 0, in ``starts``.  A sequence holds at most
    the longest permitted length, so building it needs little memory.
    """
    texts = numbered(docs, "text").select(F.col("_row").alias("row"), "text")
    pieces = plan_sequences(docs, permitted).join(texts, "row").select(
        "pack", "bin", "bin_length", F.struct("bin_start", "doc_id", F.substring(
            F.col("text"), F.col("start") + 1, F.col("length")).alias("text")).alias("piece"))
    inside = F.array_sort(F.collect_list("piece"))
    bins = pieces.groupBy("pack", "bin", "bin_length").agg(inside.alias("pieces"))
    return bins.select("pack", "bin", "bin_length", F.col("pieces.doc_id").alias("doc_ids"),
                       F.col("pieces.bin_start").alias("starts"), F.array_join("pieces.text", "").alias("text"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The training sequences that hold the texts of all documents."""
    return pack_texts(read_documents(spark, data_dir))
