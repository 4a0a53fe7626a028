"""Byte-level BPE encoding and decoding with published merge ranks.

A piece of text is covered from left to right by the longest token that an
Aho-Corasick trie finds at each place.  A token may follow another only if merging
the bytes of both gives back just these two; the answer is remembered per pair.
When no token fits at some place, the one before it is replaced by its next
shorter choice.  Every place is given up at most once, so the work is linear in
the piece's length, and the result is that of merging pairs by rank.
"""

from __future__ import annotations

import base64
import os

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.functions import arrow_udf
from pyspark.sql.types import BinaryType

from brewfleet.llm.common import read_documents, whole_text

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
REMEMBERED = 1_000_000  # pieces and token pairs that a worker remembers before it starts anew

_READY: dict[int, Encoder] = {}


class _Remembered(dict):
    """A dictionary that computes missing entries and is emptied when full."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class Encoder:
    """Turns texts into token ids and back, for one table of ranks."""

    def __init__(self, tokens: list[bytes], pattern: str = PATTERN):
        self.tokens = tokens
        self.ranks = {t: i for i, t in enumerate(tokens)}
        self.split = regex.compile(pattern).findall
        self.fits = _Remembered(lambda pair: self.merge(tokens[pair[0]] + tokens[pair[1]]) == [*pair])
        self.pieces = _Remembered(self._piece)
        self.automaton = ahocorasick.Automaton()
        #: By every beginning of a token: the longest token that it begins with, or -1.
        self.longest = {"": -1}
        for token, i in sorted(self.ranks.items()):  # what begins a token comes before it
            if self.merge(token) == [i]:  # others never come out of merging
                letters = token.decode("latin-1")
                self.automaton.add_word(letters, i)
                for end in range(1, len(letters)):
                    self.longest.setdefault(letters[:end], self.longest[letters[:end - 1]])
                self.longest[letters] = i
        self.shorter = [self.longest.get(t.decode("latin-1")[:-1], -1) for t in tokens]
        self.lengths = [len(t) for t in tokens]
        self.reach = max(self.lengths, default=0)

    def merge(self, word: bytes) -> list[int]:
        """The tokens of a short word, by merging the pair of lowest rank until none is left."""
        parts = [word[i:i + 1] for i in range(len(word))]
        while len(parts) > 1:
            ranked = [(self.ranks.get(a + b, len(self.tokens)), i)
                      for i, (a, b) in enumerate(zip(parts, parts[1:], strict=False))]
            rank, i = min(ranked)
            if rank == len(self.tokens):
                break
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return [self.ranks[p] for p in parts]

    def cover(self, piece: bytes) -> list[int]:
        """The tokens of a piece of any length, by longest matches and backtracking."""
        letters, fits, shorter, lengths = piece.decode("latin-1"), self.fits, self.shorter, self.lengths
        chosen: list[int] = []
        dead: set[int] = set()
        at, token = 0, None
        while at < len(letters):
            if token is None:
                ahead = letters[at:at + self.reach]
                token = self.longest[ahead[:self.automaton.longest_prefix(ahead)]]
            while token >= 0 and (at + lengths[token] in dead or chosen and not fits[chosen[-1], token]):
                token = shorter[token]
            if token >= 0:
                chosen.append(token)
                at, token = at + lengths[token], None
            else:
                dead.add(at)
                at -= lengths[chosen[-1]]
                token = shorter[chosen.pop()]
        return chosen

    def _piece(self, piece: str) -> bytes:
        raw = piece.encode()
        whole = self.ranks.get(raw)
        return np.array(self.cover(raw) if whole is None else [whole], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers."""
        return b"".join(map(self.pieces.__getitem__, self.split(text)))

    def decode(self, ids: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def read_ranks(folder: str | None = None) -> list[bytes]:
    """The tokens in order of rank, from a folder that defaults to TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE), "rb") as lines:
        ranked = [line.split() for line in lines if line.strip()]
    tokens = [b""] * len(ranked)
    for token, rank in ranked:
        tokens[int(rank)] = base64.b64decode(token)
    return tokens


def _encoder(tokens: list[bytes]) -> Encoder:
    """The worker's own encoder for these tokens, made once and kept for later tasks."""
    key = hash(tuple(tokens))
    if key not in _READY:
        _READY[key] = Encoder(tokens)
    return _READY[key]


def encode_column(tokens: list[bytes]):
    """A column function from text to token ids (binary, 4 bytes an id)."""
    @arrow_udf(BinaryType())
    def encode(texts: pa.Array) -> pa.Array:
        encoder = _encoder(tokens)
        return pa.array((encoder.encode(t.as_py() or "") for t in texts), pa.binary())

    return encode


def decode_column(tokens: list[bytes]):
    """A column function from token ids back to the bytes of the text."""
    @arrow_udf(BinaryType())
    def decode(ids: pa.Array) -> pa.Array:
        encoder = _encoder(tokens)
        return pa.array((encoder.decode(i.as_py() or b"") for i in ids), pa.binary())

    return decode


def tokenize(docs: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Add ``token_ids`` to a table with a ``text`` column; null counts as empty, which has no ids."""
    return docs.withColumn("token_ids", encode_column(tokens)(whole_text("text")))


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of tokens, and digests of the ids and of the text decoded from them."""
    tokens = read_ranks()
    ids = tokenize(read_documents(spark, data_dir), tokens).select("doc_id", "token_ids")
    both = ids.withColumn("decoded", decode_column(tokens)("token_ids"))
    return both.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
                       F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
