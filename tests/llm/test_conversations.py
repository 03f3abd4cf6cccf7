"""The prefix trie against one built in plain Python; all turns are made up for the tests."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import pytest

from tracklake.llm import prefix_trie as trie

TURNS = "conv_id long, turn long, role string, text string, depth long, a string"
ROWS = [
    # conversation, turn, role, text
    (1, 0, "user", "hello there"), (1, 1, "assistant", "good day"), (1, 2, "user", "bye"),
    (2, 0, "user", "hello there"), (2, 1, "assistant", "good day"), (2, 2, "user", "bye"),
    (3, 5, "user", "hello there"), (3, 9000, "assistant", "good day"), (3, 9001, "user", "no, stay"),
    (4, 1, "user", "hello there"), (4, None, "system", "be kind"), (5, 0, "assistant", "hello there"),
    (6, 0, None, None), (6, 1, "user", ""), (7, 0, "", ""), (8, 0, "user", "same"), (8, 0, "user", "same"),
    (9, 0, "user", "x " * 20_000), (-3, 0, "user", "hello there"), (None, 0, "user", "hello there"),
    *[(c, k, "user", f"step {k}") for c in (10, 11) for k in range(40 + c)],
]


def plain_trie(rows: list[tuple], others: list[int]) -> set[tuple]:
    turns = defaultdict(list, {c: [] for c in others})
    for conv, turn, role, text in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    turns = {c: tuple(t[2:] for t in sorted(ts)) for c, ts in turns.items()}
    members = defaultdict(list)
    for conv, seq in turns.items():
        for d in range(len(seq) + 1):
            members[seq[:d]].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for seq in members:
        children[seq[:-1]] += bool(seq)
    for seq, convs in members.items():
        words = len(re.findall("[^\x20\x09-\x0d]+", seq[-1][1])) if seq else 0
        for d in range(len(seq) + 1):
            leaves[seq[:d]] += not children[seq]
            saved[seq[:d]] += (len(convs) - 1) * words
    return {
        (min(convs), len(seq), min(members[seq[:-1]]) if seq else None, len(convs), children[seq], leaves[seq], saved[seq],
         hashlib.sha256(",".join(str(c) for c in sorted(convs) if turns[c] == seq).encode()).hexdigest())
        for seq, convs in members.items()
    }


@pytest.mark.parametrize("band", [2, 16])
def test_trie_equals_plain_python(spark, monkeypatch, band):
    monkeypatch.setattr(trie, "BAND", band)
    monkeypatch.setattr(trie, "ID_RANGE", 4)
    turns = spark.createDataFrame([(*r, 7, "x") for r in ROWS], TURNS).repartition(3)
    others = [3, 20, 21]
    got = trie.prefix_trie(turns, spark.createDataFrame([(c,) for c in others], "conv_id long")).collect()
    want = plain_trie(ROWS, others)
    assert len(got) == len(want) and set(map(tuple, got)) == want


def test_numbering_crosses_segments(spark, monkeypatch):
    monkeypatch.setattr(trie, "SEGMENT", 3)
    rows = [(c, t, "user", f"{t}") for c in (1, 2) for t in range(c, 20, c)]
    got = trie.numbered_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"), ["text"]).collect()
    assert {(r.conv_id, r.turn): r.position for r in got} == {(c, t): k for c in (1, 2) for k, t in enumerate(range(c, 20, c), 1)}


def test_no_conversations(spark):
    assert trie.prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
