"""Exact deduplication against a minimal perfect hash of the texts already seen.

The history keeps one slot per distinct text: its SHA-256 digest, the row that
stands for it and how many rows hold it.  A cascade of bit arrays maps every
known digest to its own slot without collisions or gaps.  Since such a hash also
sends unknown digests to some slot, a lookup counts only when all 32 bytes stored
there match; digests that don't match form new groups of their own.

Digests are dealt to buckets of bounded size and arrivals are summed per digest
before they are looked up, so a text that fills a third of the corpus is one row
per bucket lookup.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf
from pyspark.sql.types import BinaryType

from brewfleet.llm.common import numbered, read_documents, stored, whole_text, without_rows

DIGESTS_PER_BUCKET = 4096
SPREAD = 1.5  # bits per remaining digest and level of the cascade
NO_ID = -(2**63)  # stands for a null id inside the index

GROUPS = "digest binary, winner_id long, winner_row long, group_size long"
INDEX = ("bucket long, levels array<binary>, digests binary, winner_ids binary, "
         "winner_rows binary, sizes binary")


@arrow_udf(BinaryType())
def text_digest(texts: pa.Array) -> pa.Array:
    """SHA-256 of the text in UTF-8 after lower-casing A-Z only."""
    return pa.array([hashlib.sha256(t.as_buffer().to_pybytes().lower()).digest() for t in texts],
                    pa.binary())


def digest_rows(docs: DataFrame) -> DataFrame:
    """(doc_id, row, digest) of every document; ``row`` tells repeated ids apart.

    ``docs`` must be a stored table: its rows are numbered by their place in it.
    """
    return numbered(docs, "doc_id", "text").select("doc_id", F.col("_row").alias("row"),
                                 text_digest(whole_text("text").cast("binary")).alias("digest"))


def _sums(rows: DataFrame, buckets: int) -> DataFrame:
    """Per distinct digest: the row with the largest id, and the number of rows."""
    best = F.max(F.struct(F.coalesce("doc_id", F.lit(NO_ID)).alias("id"), "row"))
    bucket = F.pmod(F.conv(F.hex(F.substring("digest", 1, 6)), 16, 10).cast("long"), F.lit(buckets))
    return (rows.groupBy("digest").agg(best.alias("best"), F.count(F.lit(1)).alias("group_size"))
            .select(bucket.alias("bucket"), "digest", F.col("best.id").alias("winner_id"),
                    F.col("best.row").alias("winner_row"), "group_size"))


def _places(words: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    """Where each digest falls in the bit array of a level."""
    x = words[:, level % 4] ^ (words[:, (level + 1) % 4] * np.uint64(2 * level + 3))
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return ((x ^ (x >> np.uint64(29))) % np.uint64(n_bits)).astype(np.int64)


def perfect_hash(words: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Bit arrays of a minimal perfect hash over distinct digests, and each one's slot.

    At each level a digest alone at its place takes it; the others go on to the
    next level.  Slots count the taken places in order, so they are gapless.
    """
    levels, slots, base = [], np.empty(len(words), np.int64), 0
    left = np.arange(len(words))
    while len(left):
        n_bits = max(8, int(SPREAD * len(left)))
        at = _places(words[left], len(levels), n_bits)
        bits = np.bincount(at, minlength=n_bits) == 1
        alone = bits[at]
        rank = np.cumsum(bits) - 1
        slots[left[alone]] = base + rank[at[alone]]
        base += int(bits.sum())
        levels.append(bits)
        left = left[~alone]
    return levels, slots


def find_slots(levels: list[np.ndarray], words: np.ndarray) -> np.ndarray:
    """The slot that the hash gives each digest, known or not; -1 where it gives none."""
    slots, base = np.full(len(words), -1, np.int64), 0
    left = np.arange(len(words))
    for level, bits in enumerate(levels):
        at = _places(words[left], level, len(bits))
        here = bits[at]
        slots[left[here]] = base + (np.cumsum(bits) - 1)[at[here]]
        base += int(bits.sum())
        left = left[~here]
    return slots


def _words(digests: pa.ChunkedArray | list[bytes]) -> np.ndarray:
    raw = b"".join(digests.to_pylist() if isinstance(digests, pa.ChunkedArray) else digests)
    return np.frombuffer(raw, "<u8").reshape(-1, 4)


def _ints(column: pa.ChunkedArray) -> np.ndarray:
    return column.to_numpy().astype(np.int64)


def build_index(history: DataFrame, buckets: int) -> DataFrame:
    """One row per bucket of the history's digests: bit arrays and slots."""

    def build(table: pa.Table) -> pa.Table:
        words = _words(table["digest"])
        levels, slots = perfect_hash(words)
        order = np.argsort(slots)
        return pa.table({
            "bucket": table["bucket"][:1],
            "levels": pa.array([[np.packbits(b).tobytes() + len(b).to_bytes(8, "little")
                                 for b in levels]], pa.list_(pa.binary())),
            "digests": pa.array([words[order].tobytes()], pa.binary()),
            "winner_ids": pa.array([_ints(table["winner_id"])[order].tobytes()], pa.binary()),
            "winner_rows": pa.array([_ints(table["winner_row"])[order].tobytes()], pa.binary()),
            "sizes": pa.array([_ints(table["group_size"])[order].tobytes()], pa.binary()),
        })

    return _sums(history, buckets).groupBy("bucket").applyInArrow(build, INDEX)


def _group_table(words, ids, rows, sizes) -> pa.Table:
    raw = np.ascontiguousarray(words).tobytes()
    return pa.table({"digest": pa.array([raw[i:i + 32] for i in range(0, len(raw), 32)], pa.binary()),
                     "winner_id": ids, "winner_row": rows, "group_size": sizes})


def look_up(index: DataFrame, arrivals: DataFrame, buckets: int) -> DataFrame:
    """Groups of equal texts over history and arrivals together.

    A known digest adds its arrivals to its slot, and the largest id of both stands
    for the text from then on; unknown digests come out as groups of their own.
    """

    def join(known: pa.Table, new: pa.Table) -> pa.Table:
        words = _words(new["digest"])
        ids, rows, sizes = (_ints(new[c]) for c in ("winner_id", "winner_row", "group_size"))
        if not known.num_rows:
            return _group_table(words, ids, rows, sizes)
        levels = []
        for raw in known["levels"][0].as_py():
            n_bits = int.from_bytes(raw[-8:], "little")
            levels.append(np.unpackbits(np.frombuffer(raw[:-8], np.uint8), count=n_bits).astype(bool))
        slot_words = _words([known["digests"][0].as_py()])
        slot_ids, slot_rows, slot_sizes = (np.frombuffer(known[c][0].as_py(), np.int64).copy()
                                           for c in ("winner_ids", "winner_rows", "sizes"))
        slots = find_slots(levels, words)
        member = (slots >= 0) & (slot_words[slots] == words).all(axis=1)
        at = slots[member]
        slot_sizes[at] += sizes[member]
        later = (ids[member] > slot_ids[at]) | ((ids[member] == slot_ids[at]) & (rows[member] > slot_rows[at]))
        slot_ids[at[later]], slot_rows[at[later]] = ids[member][later], rows[member][later]
        other = ~member
        return _group_table(np.concatenate([slot_words, words[other]]),
                            np.concatenate([slot_ids, ids[other]]),
                            np.concatenate([slot_rows, rows[other]]),
                            np.concatenate([slot_sizes, sizes[other]]))

    return (index.groupBy("bucket").cogroup(_sums(arrivals, buckets).groupBy("bucket"))
            .applyInArrow(join, GROUPS))


def find_copies(docs: DataFrame) -> DataFrame:
    """Which row stays for every document of a stored table with ``doc_id`` and ``text``.

    Returns (doc_id, row, keep_id, group_size, kept, digest), one row per document.
    The lower half of the id range counts as history, the rest as new arrivals.
    Texts are equal when identical after lower-casing A-Z; null counts as empty.
    The row with the largest id stays; of rows that repeat even the id, the last one
    in the table; null ids come before all others.  An empty table gives no rows.
    """
    rows = stored(digest_rows(docs), "text-digests")
    low, high, count = rows.agg(F.min("doc_id"), F.max("doc_id"), F.count(F.lit(1))).first()
    middle = 0 if low is None else (low + high) // 2
    buckets = -(-count // DIGESTS_PER_BUCKET) or 1
    old = F.coalesce(F.col("doc_id") <= middle, F.lit(True))
    groups = look_up(build_index(rows.where(old), buckets), rows.where(~old), buckets)
    kept = F.col("row") == F.col("winner_row")
    return (rows.join(groups, "digest")
            .select("doc_id", "row", F.nullif("winner_id", F.lit(NO_ID)).alias("keep_id"), "group_size",
                    kept.alias("kept"), "digest"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The stored table without its repeated texts; one row of each text stays, unchanged."""
    repeats = find_copies(docs).where(~F.col("kept")).select(F.col("row").alias("_row"))
    return without_rows(docs, repeats)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the id that stays for its text, and the size of its group."""
    found = find_copies(read_documents(spark, data_dir))
    return found.select("doc_id", "keep_id", "group_size", "kept",
                        F.lower(F.hex("digest")).alias("text_sha256"))
