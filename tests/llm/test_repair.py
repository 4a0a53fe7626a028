"""Repair of conversations against a search through all edits."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from brewfleet.llm import repair
from brewfleet.llm.repair import CUT_OFF, STATES, UNWANTED, due, plan_edits, plan_repairs, repair_turns


def all_edits(turns: bytes) -> tuple[int, str]:
    best = (10**9, "")

    def go(at, state, cost, audit):
        nonlocal best
        if cost > best[0] or audit.count("I") > 4:
            return
        if at == len(turns) and state in ("", "a"):
            best = min(best, (cost, audit))
        go(at, due(state), cost + 5, audit + "I")
        if at < len(turns):
            initial, fault = STATES[turns[at] // 3], turns[at] % 3
            go(at + 1, state, cost + 2, audit + "D")
            if fault != UNWANTED:
                more = 5 if fault == CUT_OFF else 0
                if initial and re.fullmatch("s?(ua)*u?", initial if not state else {"s": "s", "u": "u", "a": "ua"}[state] + initial):
                    go(at + 1, initial, cost + more, audit + "K")
                go(at + 1, due(state), cost + more + 1, audit + "R")

    go(0, "", 0, "")
    return best


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(0, 11), min_size=1, max_size=5).map(bytes))
def test_cheapest_edits(turns):
    assert plan_edits(turns) == all_edits(turns)


def test_blocks_change_nothing(monkeypatch):
    turns = bytes((7 * n * n + n // 3) % 12 for n in range(60))
    whole = plan_edits(turns)
    for size in (1, 7, 59):
        monkeypatch.setattr(repair, "TURNS_PER_BLOCK", size)
        assert plan_edits(turns) == whole


# Conversations made up for the test, with nulls, repeats, gaps and roles out of order.
TURNS = [
    (1, 0, "system", "Be brief."), (1, 1, "user", "Hi!"), (1, 2, "assistant", "Yes?"),
    (2, 0, "user", "One."), (2, 3, "user", "Two."), (2, 3, "user", "Two."), (2, 5, "assistant", "no end"),
    (3, None, None, None), (None, 1, "tool", "Found."), (None, 2, "assistant", "x" * 100_000 + "."),
    (4, 0, "user", "Alone."),
]


def test_repaired_turns(spark):
    turns = spark.createDataFrame([(*t, "clash") for t in TURNS],
                                  "conv_id long, turn int, role string, text string, audit string")
    plans = plan_repairs(turns)
    found = {r["conv_id"]: r.asDict() for r in plans.collect()}
    assert set(found) == {1, 2, 3, 4, None}
    assert (found[1]["cost"], found[1]["audit"]) == (0, "KKK")
    assert [found[2][c] for c in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit")] == [
        3, 0, 1, 1, 2, 5, "KRDD"]
    assert (found[3]["blank"], found[3]["audit"], found[None]["audit"], found[4]["audit"]) == (1, "D", "RK", "D")
    by_conv = {}
    for row in sorted(repair_turns(turns, plans).collect(), key=lambda r: r["place"]):
        by_conv.setdefault(row["conv_id"], []).append((row["edit"], row["role"], row["text"]))
    assert by_conv[2] == [("K", "user", "One."), ("R", "assistant", "Two.")]
    assert by_conv[None] == [("R", "user", "Found."), ("K", "assistant", TURNS[-2][3])]
    assert set(by_conv) == {1, 2, None}
    assert plan_repairs(turns.where("conv_id = 99")).count() == 0
    assert repair_turns(turns.where("conv_id = 99"), plans.where("conv_id = 99")).count() == 0


def test_inserted_turn(spark):
    turns = spark.createDataFrame([(1, n, "au"[n % 2].replace("a", "assistant").replace("u", "user"), f"{n}.")
                                   for n in range(9)], "conv_id long, turn int, role string, text string")
    plans = plan_repairs(turns)
    roles = [r["role"][0] for r in sorted(repair_turns(turns, plans).collect(), key=lambda r: r["place"])]
    assert re.fullmatch("(s?(ua)+)?", "".join(roles))
    assert plans.first()["audit"] == "D" + "K" * 8
