"""A text-quality classifier with learned subword vectors.

Words, word pairs and character n-grams are hashed to rows of an embedding table.  A document
is the mean of its vectors, and a softmax layer over that mean gives the chance of
good quality.  Vectors and layer are learned together by stochastic gradient
descent.  Since the layer is linear in the mean, a learned model reduces to one
number per hash row, which makes scoring a lookup and a mean over the whole text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf
from pyspark.sql.types import BinaryType, DoubleType

from brewfleet.llm.common import read_documents, whole_text
from brewfleet.sources.tables import read_table

ROWS = 2**17  # of the embedding table
GRAMS = (2, 3, 4)
SIZE = 16
EPOCHS = 4
RATE = 10.0
TRAINING_DOCUMENTS = 3000  # labelled documents to learn from, at most
ACCEPTED = 0.7
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _rows(hashes: np.ndarray) -> np.ndarray:
    mixed = (hashes ^ (hashes >> np.uint64(29))) * _STEP
    return (mixed >> np.uint64(64 - 17)).astype(np.int64)


def hashed_parts(text: str) -> np.ndarray:
    """Embedding rows of all words, word pairs and character n-grams of a text, one per occurrence.

    A word pair is hashed by the difference of its words, so that all repeated words
    share a row and repetition itself can be learned.
    """
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4").astype(np.uint64)
    parts = []
    for n in GRAMS:
        grams = np.full(max(len(codes) - n + 1, 0), n, np.uint64)
        for k in range(n):
            grams = (grams ^ codes[k:k + len(grams)]) * _STEP
        parts.append(_rows(grams))
    inside = codes > 32
    first = inside & ~np.concatenate([[False], inside])[:-1]
    starts = np.flatnonzero(first)
    if len(starts):
        place = np.arange(len(codes)) - starts[np.maximum(np.cumsum(first) - 1, 0)]
        letters = np.where(inside, (codes + np.uint64(7)) * (2 * place + 1).astype(np.uint64) * _STEP, np.uint64(0))
        words = np.add.reduceat(letters ^ (letters >> np.uint64(32)), starts)
        parts += [_rows(words), _rows(words[1:] - words[:-1] + np.uint64(1))]
    return np.concatenate(parts)


@dataclass(frozen=True)
class QualityModel:
    """A weight per hash row and a bias: what is left of the vectors once learned."""

    weights: np.ndarray
    bias: float

    def score(self, text: str) -> float:
        """Chance that a text is of good quality; an empty one gets the bias alone."""
        rows = hashed_parts(text)
        mean = float(self.weights[rows].mean(dtype=np.float64)) if len(rows) else 0.0
        return float(1 / (1 + np.exp(-(mean + self.bias))))


def learn(examples: list[tuple[np.ndarray, np.ndarray, int]], seed: int = 7) -> QualityModel:
    """Learn from (rows, their counts, label) of each example by stochastic gradient descent."""
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1 / SIZE, 1 / SIZE, (ROWS, SIZE)).astype(np.float32)
    layer, bias = np.zeros((SIZE, 2), np.float32), np.zeros(2, np.float32)
    steps, done = max(EPOCHS * len(examples), 1), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(len(examples)):
            rows, counts, label = examples[i]
            rate = RATE * (1 - done / steps)
            done += 1
            share = (counts / max(counts.sum(), 1)).astype(np.float32)
            mean = share @ vectors[rows]
            odds = mean @ layer + bias
            error = np.exp(odds - odds.max())
            error /= error.sum()
            error[label] -= 1
            back = layer @ error
            layer -= rate * np.outer(mean, error)
            bias -= 0.02 * rate * error
            vectors[rows] -= rate * np.outer(share, back)
    return QualityModel(vectors @ (layer[:, 1] - layer[:, 0]), float(bias[1] - bias[0]))


@arrow_udf(BinaryType())
def _counted_parts(texts: pa.Array) -> pa.Array:
    def pack(text: str) -> bytes:
        rows, counts = np.unique(hashed_parts(text), return_counts=True)
        return np.stack([rows, counts]).astype("<u4").tobytes()

    return pa.array([pack(t.as_py()) for t in texts], pa.binary())


def fit(docs: DataFrame, labels: DataFrame, most: int = TRAINING_DOCUMENTS) -> QualityModel:
    """Learn from the labelled documents, or from ``most`` of them chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1); rows with nulls are left out.  The
    bound keeps what is brought to one place small: at most ``most`` rows of part counts.
    Without labels the model gives every text the same score.
    """
    known = labels.select("doc_id", "quality").where("doc_id is not null and quality in (0, 1)")
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(most)
    found = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(
        "doc_id", "quality", _counted_parts(whole_text("text")).alias("parts"))
    # All parts share one buffer, whose memory is given back as a whole once the model is learned.
    parts, places = bytearray(), []
    for row in found.toLocalIterator():
        places.append((row["doc_id"], row["quality"], len(parts), len(row["parts"])))
        parts += row["parts"]
    examples = []
    for _, label, start, size in sorted(places):
        rows, counts = np.frombuffer(parts, "<u4", size // 4, start).reshape(2, -1)
        examples.append((rows, counts, label))
    return learn(examples)


def score_column(model: QualityModel, text: str = "text") -> Column:
    """The score of each whole text; null counts as empty."""
    @arrow_udf(DoubleType())
    def score(texts: pa.Array) -> pa.Array:
        return pa.array([model.score(t.as_py()) for t in texts], pa.float64())

    return score(whole_text(text))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for testing: a quarter of all, by a checksum of the id."""
    checksum = F.crc32(F.col(doc_id).cast("string").cast("binary"))
    return F.coalesce(checksum % 4 == 2, F.lit(False))


def fit_corpus(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """The model learned from all labels but the held-out ones."""
    return fit(docs, labels.where(~held_out()))


def drop_poor(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier accepts, unchanged.

    Null and empty texts get the score of a text without any parts, repeated rows are judged one by
    one, and an empty table stays empty.
    """
    return docs.where(score_column(fit_corpus(docs, labels)) >= ACCEPTED)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality score of every document and whether it is accepted."""
    docs = read_documents(spark, data_dir)
    model = fit_corpus(docs, read_table(spark, data_dir, "labels"))
    scored = docs.select("doc_id", held_out().alias("held_out"), score_column(model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= ACCEPTED).cast("int"))
