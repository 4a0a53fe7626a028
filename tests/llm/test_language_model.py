"""Language-model scores against counting every run of words by hand."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from brewfleet.llm import language_model
from brewfleet.llm.language_model import _packed, _packed_keys, _unpacked, _unpacked_keys, score_documents


def brute(texts: list[str | None], order: int) -> list[tuple[int, float, int]]:
    split = [(t or "").lower().split() for t in texts]
    runs = [Counter(tuple(w[i:i + n]) for n in range(1, order + 1) for i in range(len(w) - n + 1)) for w in split]
    total = sum(runs, Counter())
    scored = []
    for words, own in zip(split, runs, strict=True):
        elsewhere = lambda run, own=own: total[run] - own[run]
        log_score, backed_off = 0.0, 0
        for i in range(len(words)):
            longest = min(order - 1, i)
            for n in range(longest, -1, -1):
                run = tuple(words[i - n:i + 1])
                if n and elsewhere(run):
                    score = elsewhere(run) / max(elsewhere(run[:-1]), 1)
                elif not n:
                    score = max(elsewhere(run), 0.5) / max(sum(map(len, split)) - len(words), 1)
                else:
                    continue
                log_score += math.log(score * 0.4 ** (longest - n))
                backed_off += n < longest
                break
        scored.append((len(words), log_score, backed_off))
    return scored


def test_packing_loses_nothing():
    rng = np.random.default_rng(3)
    for numbers in ([], [0], [5, 0, 255], [256, 2**64 - 1], rng.integers(0, 2**63, 1000)):
        numbers = np.array(numbers, np.uint64)
        assert (_unpacked(_packed(numbers)) == numbers).all()
        if len(numbers):
            keys = np.unique(numbers)
            assert (_unpacked_keys(_packed_keys(keys)) == keys).all()


@pytest.mark.parametrize("order", [1, 2, 3, 4])
def test_scores_equal_counting(spark, tmp_path, monkeypatch, order):
    monkeypatch.setattr(language_model, "CHUNK_BITS", 3)
    monkeypatch.setattr(language_model, "BYTES_PER_PART", 500)
    draw = random.Random(order)
    texts = [" ".join(draw.choices("a b c d e f G g".split(), k=draw.randrange(30))) for _ in range(60)]
    texts += [None, "", " \n ", "alone", "a b c", "a b c", "long " * 5000]
    path = str(tmp_path / "docs")
    spark.createDataFrame([(n, t, 0) for n, t in enumerate(texts)], "doc_id long, text string, chunk int").write.parquet(path)
    found = {r["doc_id"]: tuple(r)[1:] for r in score_documents(spark.read.parquet(path), order).collect()}
    for n, expected in enumerate(brute(texts, order)):
        assert found[n] == pytest.approx(expected), texts[n]
    assert score_documents(spark.read.parquet(path).where("doc_id < 0"), order).count() == 0
