"""Mixes of sources: targets against filling in rounds, and laws of the copies taken."""

from __future__ import annotations

from collections import defaultdict

import pytest

from brewfleet.llm import mixing
from brewfleet.llm.mixing import cyclic_weights, mix, targets


def filled(sizes: dict, weights: dict, whole: float) -> dict:
    full = {}
    while True:
        left = {s: w for s, w in weights.items() if s not in full}
        level = (whole - sum(full.values())) / sum(left.values()) if left else 0
        over = {s: 2.0 * sizes[s] for s, w in left.items() if level * w > 2 * sizes[s]}
        if not over:
            return full | {s: level * w for s, w in left.items()}
        full |= over


@pytest.mark.parametrize("sizes", [[10, 10, 10], [1, 1000, 5, 0], [7], [0, 0], [3, 90, 4, 4, 1000, 80, 6]])
def test_targets(spark, sizes):
    rows = [(f"s{n}", size, float((3, 1, 2)[n % 3])) for n, size in enumerate(sizes)]
    found = targets(spark.createDataFrame(rows, "source string, source_size long, weight double")).collect()
    expected = filled({r[0]: r[1] for r in rows}, {r[0]: r[2] for r in rows}, 1.5 * sum(sizes))
    assert {r["source"]: r["target"] for r in found} == pytest.approx(expected)


def test_weights_follow_the_names(spark):
    sources = spark.createDataFrame([("b",), (None,), ("a",), ("é",)], "source string")
    assert {r["source"]: r["weight"] for r in cyclic_weights(sources).collect()} == {"a": 3.0, "b": 1.0, "é": 2.0, None: 3.0}


def test_mix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ROWS_PER_SLICE", 10)  # so that documents of one size are numbered in several slices
    rows = [(n, "hot" if n % 3 else f"s{n % 5}", "word " * (n * n % 41 + 1)) for n in range(600)]
    rows += [(1000 + n, "hot", "same text in many copies") for n in range(300)]
    rows += [(5000, None, None), (5001, None, ""), (5002, None, "x " * 20_000), (None, "s1", "no id"), (3, "hot", "word " * 10)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, source string, text string, size int")
    found = mix(docs).collect()
    assert sorted((str(r["doc_id"]), r["size"]) for r in found) == sorted((str(i), len((t or "").split())) for i, _, t in rows)
    assert {r["copies"] for r in found} <= {0, 1, 2}
    taken, target, largest = defaultdict(int), {}, defaultdict(int)
    for r in found:
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
        largest[r["source"]] = max(largest[r["source"]], r["size"])
    for source, words in target.items():
        assert abs(taken[source] - words) <= max(0.01 * words, largest[source] / 2), source
    assert sorted(map(str, found)) == sorted(map(str, mix(docs.repartition(7)).collect()))
    assert mix(docs.where("doc_id = -1")).count() == 0
