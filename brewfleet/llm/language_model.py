"""Scoring documents with a stupid-backoff language model counted on the corpus itself.

The documents are taken in chunks.  Each chunk sends its distinct words and runs of
words, with their counts in the chunk, to the partitions that their hashes belong to.  There
they are summed to the corpus's count tables and joined back: every chunk gets the totals
of what it sent, and sums the scores of its documents.  A run that stands in a third of
all documents is thus one row per chunk, not one per document.

A document's own counts are taken off the totals, so it is scored by the rest of the corpus.
Keys are dealt to partitions by range and sent as distances, which keeps the exchange small.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brewfleet.llm.common import numbered, read_documents, whole_text

BACKOFF = 0.4
ORDER = 3  # words in the longest runs counted
CHUNK_BITS = 12  # 4096 successive documents of a file are one chunk
BYTES_PER_PART = 6 * 2**20  # text per partition of the count tables
_STEP = np.uint64(0x9E3779B97F4A7C15)
_ALL = np.zeros(1, np.uint64)  # the key that counts all words

SENT = "chunk long, part long, keys binary, counts binary"
TOTALS = "chunk long, part long, totals binary"
SCORES = "doc_id long, n_words long, log_score double, backed_off long"


def grams(text: str, order: int) -> list[np.ndarray]:
    """Keys of the words of a text, of its word pairs and so on up to ``order`` words, in text order."""
    split = text.encode("utf-8", "surrogatepass").lower().split()
    words = np.fromiter(map(xxhash.xxh3_64_intdigest, split), np.uint64, len(split)) | np.uint64(1)
    runs = [words]
    for n in range(1, order):
        before = runs[-1][:-1]
        runs.append(((before ^ (before >> np.uint64(31))) * _STEP + words[n:]) | np.uint64(1))
    return runs


def _packed(numbers: np.ndarray) -> bytes:
    """Whole numbers byte by byte: all lowest bytes, then the next ones, as far as any number reaches.

    Each layer is compressed apart, since low bytes are random and high ones are not.
    """
    layers = numbers.astype("<u8").view(np.uint8).reshape(-1, 8).T
    width = max(int(numbers.max()).bit_length() + 7 >> 3, 1) if len(numbers) else 1
    frames = [zstandard.compress(layer.tobytes(), 1) for layer in layers[:width]]
    return b"".join(len(frame).to_bytes(4, "little") + frame for frame in frames)


def _unpacked(raw: bytes) -> np.ndarray:
    layers, at = [], 0
    while at < len(raw):
        end = at + 4 + int.from_bytes(raw[at:at + 4], "little")
        layers.append(np.frombuffer(zstandard.decompress(raw[at + 4:end]), np.uint8))
        at = end
    numbers = np.zeros((len(layers[0]), 8), np.uint8)
    for n, layer in enumerate(layers):
        numbers[:, n] = layer
    return numbers.view("<u8").ravel()


def _packed_keys(keys: np.ndarray) -> bytes:
    """Sorted keys by their distances, which take fewer bytes than the keys."""
    return keys[:1].tobytes() + _packed(np.diff(keys))


def _unpacked_keys(raw: bytes) -> np.ndarray:
    return np.cumsum(np.concatenate([np.frombuffer(raw, "<u8", 1), _unpacked(raw[8:])]), dtype=np.uint64)


def _cuts(keys: np.ndarray, parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The partitions that sorted keys belong to, and where each begins but the first."""
    at = ((keys >> np.uint64(32)) * np.uint64(parts)) >> np.uint64(32)
    present, starts = np.unique(at, return_index=True)
    return present.astype(np.int64), starts[1:]


def _send(docs: DataFrame, parts: int, order: int) -> DataFrame:
    def send(texts: pa.Table) -> pa.Table:
        found = [grams(t, order) for t in texts["text"].to_pylist()]
        n_words = sum(len(runs[0]) for runs in found)
        keys, counts = np.unique(np.concatenate([k for runs in found for k in runs]), return_counts=True)
        keys, counts = np.concatenate([_ALL, keys]), np.concatenate([[n_words], counts])
        present, starts = _cuts(keys, parts)
        pack = lambda packed, values: pa.array([packed(v) for v in np.split(values, starts)], pa.binary())
        return pa.table({"chunk": pa.array(np.full(len(present), texts["chunk"][0].as_py())), "part": pa.array(present),
                         "keys": pack(_packed_keys, keys), "counts": pack(_packed, counts)})

    return docs.groupBy("chunk").applyInArrow(send, SENT)


def _add_up(sent: pa.Table) -> pa.Table:
    """The count table of one partition, joined to what each chunk asked for."""
    keys = [_unpacked_keys(raw) for raw in sent["keys"].to_pylist()]
    counts = np.concatenate([_unpacked(raw) for raw in sent["counts"].to_pylist()])
    distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(place, counts, len(distinct)).astype(np.uint64)[place]
    ends = np.cumsum([len(k) for k in keys])[:-1]
    return pa.table({"chunk": sent["chunk"], "part": sent["part"],
                     "totals": pa.array([_packed(t) for t in np.split(totals, ends)], pa.binary())})


def score_words(counts: list[np.ndarray], all_words: float) -> tuple[int, float, int]:
    """Words of a text, the sum of their log scores, and how many had to back off.

    ``counts`` tells how often each word of the text, each pair and so on occurs in the rest of
    the corpus, which has ``all_words`` words.  A word scores its share among all that follows
    the words before it, as many as are counted.  If the rest of the corpus never has them
    together, its share after one word less counts, times the backoff factor, and so on down to
    its own share; a word that stands nowhere else counts as half an occurrence.
    """
    shorter = counts[0]
    if not len(shorter):
        return 0, 0.0, 0
    scores = np.maximum(shorter, 0.5) / max(all_words, 1.0)
    backed_off = np.zeros(len(shorter), bool)
    for n, together in enumerate(counts[1:len(shorter)], 1):
        seen = together > 0
        scores[n:] = np.where(seen, together / np.maximum(shorter[:-1], 1), BACKOFF * scores[n:])
        backed_off[n:] = ~seen
        shorter = together
    return len(scores), float(np.log(scores).sum()), int(backed_off.sum())


def _scores(texts: list[str], totals: np.ndarray, order: int) -> list[tuple[int, float, int]]:
    """Score the texts of a chunk by the totals of its sorted distinct keys."""
    found = [grams(t, order) for t in texts]
    _, places = np.unique(np.concatenate([k for runs in found for k in runs]), return_inverse=True)
    all_words, totals = float(totals[0]), totals[1:].astype(np.float64)
    own, scored, at = np.zeros(len(totals)), [], 0
    for runs in found:
        ends = at + np.cumsum([0, *map(len, runs)])
        here = places[ends[0]:ends[-1]]
        np.add.at(own, here, 1.0)
        elsewhere = totals[here] - own[here]
        own[here] = 0
        scored.append(score_words(np.split(elsewhere, ends[1:-1] - at), all_words - len(runs[0])))
        at = ends[-1]
    return scored


def score_documents(docs: DataFrame, order: int = ORDER) -> DataFrame:
    """(doc_id, n_words, log_score, backed_off) of every document of a stored table.

    ``log_score`` is the sum of natural logarithms over all words; words are what white space
    separates, after lower-casing A-Z.  Null and empty texts have no words and score 0;
    repeated rows are scored one by one.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // BYTES_PER_PART + 1
    chunk = F.shiftright("_row", CHUNK_BITS).alias("chunk")
    dealt = numbered(docs, "doc_id", "text").select(chunk, F.col("doc_id").cast("long").alias("doc_id"), whole_text("text").alias("text"))
    totals = _send(dealt, parts, order).groupBy("part").applyInArrow(_add_up, TOTALS)

    def score(texts: pa.Table, found: pa.Table) -> pa.Table:
        by_part = sorted(zip(found["part"].to_pylist(), found["totals"].to_pylist(), strict=True))
        sums = np.concatenate([_unpacked(raw) for _, raw in by_part])
        n_words, scores, backed_off = zip(*_scores(texts["text"].to_pylist(), sums, order), strict=True)
        return pa.table({"doc_id": texts["doc_id"], "n_words": pa.array(n_words, pa.int64()),
                         "log_score": pa.array(scores, pa.float64()), "backed_off": pa.array(backed_off, pa.int64())})

    return dealt.groupBy("chunk").cogroup(totals.groupBy("chunk")).applyInArrow(score, SCORES)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well the rest of the corpus predicts each document, in total and per word."""
    scored = score_documents(read_documents(spark, data_dir))
    return scored.withColumn("mean_log_score", F.try_divide("log_score", "n_words"))
