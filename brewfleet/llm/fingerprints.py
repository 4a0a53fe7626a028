"""Document fingerprints by winnowing.

Every run of ``GRAM`` words is hashed; of each ``WINDOW`` successive hashes the
smallest is kept, the rightmost one on ties, together with its position.  Texts
that share a passage of at least ``GRAM + WINDOW - 1`` words therefore share a
kept hash, wherever the passage stands.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from brewfleet.llm.common import whole_text

GRAM = 5
WINDOW = 16
_LOW = 2**32 - 1


def _over(count: Column, make) -> Column:
    """``make(i)`` for i from 0 to count - 1."""
    return F.transform(F.sequence(F.lit(0), count - 1), make)


def gram_marks(text: Column) -> Column:
    """One mark per word run of the text: its hash in the upper half, its position below.

    The position is stored as its distance from the largest, so that the smallest
    mark among equal hashes is the rightmost.  A text with fewer than ``GRAM``
    words is one run; a text without words has none.
    """
    words = F.filter(F.split(text, r"\s+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))

    def marks(h: Column) -> Column:
        def mark(i: Column) -> Column:
            run = F.xxhash64(*[F.get(h, i + k) for k in range(GRAM)])
            return F.shiftleft(run.bitwiseAND(F.lit(2**31 - 1)), 32).bitwiseOR(F.lit(_LOW) - i)

        return F.when(F.size(h) > 0, _over(F.greatest(F.size(h) - GRAM + 1, F.lit(1)), mark)).otherwise(
            F.array().cast("array<bigint>"))

    # A one-element array binds the hashes to a name, so that they are computed once.
    return F.transform(F.array(hashes), marks)[0]


def _fold(marks: Column, step: int) -> Column:
    """The smaller of every two marks ``step`` apart; a list no longer than that becomes its minimum."""
    pairs = _over(F.size(marks) - step, lambda i: F.least(F.get(marks, i), F.get(marks, i + step)))
    least = F.when(F.size(marks) > 0, F.array(F.array_min(marks))).otherwise(marks)
    return F.when(F.size(marks) > step, pairs).otherwise(least)


def winnow(marks: Column) -> Column:
    """The smallest mark of every window; all marks of a shorter list are one window."""
    width, kept = 1, F.array(marks)
    while width < WINDOW:
        step = min(width, WINDOW - width)
        kept = F.transform(kept, lambda m: _fold(m, step))
        width += step
    return F.array_distinct(kept[0])


def fingerprint(text: str | Column) -> Column:
    """The kept marks of a text, in text order; null counts as empty and has none."""
    return winnow(gram_marks(whole_text(text)))


def mark_hashes(marks: Column) -> Column:
    """The distinct hashes of a fingerprint, without their positions."""
    return F.array_distinct(F.transform(marks, lambda m: F.shiftright(m, 32)))


def mark_positions(marks: Column) -> Column:
    """The word positions at which the kept runs of a fingerprint begin."""
    return F.transform(marks, lambda m: F.lit(_LOW) - m.bitwiseAND(F.lit(_LOW)))


def as_string(marks: Column) -> Column:
    """A fingerprint as text: 16 hexadecimal digits per mark."""
    return F.array_join(F.transform(marks, lambda m: F.lpad(F.lower(F.hex(m)), 16, "0")), "")


def likeness(left: Column, right: Column) -> Column:
    """Share of hashes that two lists of distinct hashes have in common, from 0 to 1.

    Twice the shared hashes over all hashes of both; two empty lists are alike (1).
    """
    total = F.size(left) + F.size(right)
    return F.when(total == 0, F.lit(1.0)).otherwise(2.0 * F.size(F.array_intersect(left, right)) / total)
