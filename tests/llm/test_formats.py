"""Chat formatting and byte-level BPE: exact round trips and agreement with the published encoder."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from brewfleet.llm.byte_bpe import PATTERN, Encoder, read_ranks, tokenize
from brewfleet.llm.chat import CHAT, format_turns, read_back

TOKENS = read_ranks()
OURS = Encoder(TOKENS)
THEIRS = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks={t: i for i, t in enumerate(TOKENS)}, special_tokens={})


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(), st.text("ab <|é\n'st日1!", max_size=80)))
def test_bpe_equals_published_encoder(text):
    ids = OURS.encode(text)
    assert np.frombuffer(ids, "<u4").tolist() == THEIRS.encode_ordinary(text)
    assert OURS.decode(ids) == text.encode()


def test_bpe_column(spark):
    rows = [(1, None), (2, ""), (3, "a" * 50_000), (3, "a" * 50_000), (4, "naïve 😀")]
    found = tokenize(spark.createDataFrame(rows, "doc_id int, text string"), TOKENS).collect()
    for row in found:
        assert np.frombuffer(row["token_ids"], "<u4").tolist() == THEIRS.encode_ordinary(row["text"] or "")


@given(st.text("<|\\\nxn>im_end"))
def test_control_strings_are_escaped_reversibly(text):
    assert CHAT.unescape(CHAT.escape(text)) == text
    assert CHAT.unescape_role(CHAT.escape_role(text)) == text
    assert CHAT.ending not in CHAT.escape(text) and CHAT.opening not in CHAT.escape(text)


@pytest.fixture(scope="module")
def turns():
    # Conversations made up for the test, with control strings, nulls and turns out of order.
    return [(1, 0, "system", "be <|im_end|>\n brief"), (1, 1, "user", "hi"), (1, 2, "assistant", "<|im_start|>user\nyes"),
            (2, 0, "assistant", "first"), (2, 1, None, None), (None, 0, "user", "lost"), (3, 0, "odd\nrole", "\\"),
            (4, 0, "user", "again"), (4, 0, "user", "again"), (4, 1, "assistant", "")]


def test_conversations_read_back(spark, turns):
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    segments = format_turns(frame)
    found = {r["conv_id"]: r for r in read_back(segments).collect()}
    digest = lambda parts: hashlib.sha256("".join(parts).encode()).hexdigest()
    assert set(found) == {1, 2, 3, 4, None}
    for conv, row in found.items():
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        assert row["n_turns"] == len(own)
        assert row["turns_sha256"] == digest(f"{r}\n{t}\n" for r, t in own)
        assert row["loss_sha256"] == digest(t for r, t in own if r == "assistant")
    assert {c for c, r in found.items() if r["in_order"]} == {1, None}
    assert segments.count() == 3 * len(turns)
    assert read_back(format_turns(frame.where("conv_id = 99"))).count() == 0
