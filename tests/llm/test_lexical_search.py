"""Lexical search against scoring every document for every item; all texts are made up for the tests."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tracklake.llm import lexical_search as ls

UPPER = str.maketrans(ls.UPPER, ls.LOWER)


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(UPPER))


def ranked(docs: list[tuple], items: list[tuple], k: int) -> set[tuple]:
    bags = [(i, Counter(terms(t))) for i, t in docs]
    bags = [(i, bag) for i, bag in bags if bag]
    total, held = sum(sum(bag.values()) for _, bag in bags), Counter(t for _, bag in bags for t in bag)
    asked: dict = {}
    for item, text in items:
        asked.setdefault(item, set()).update(terms(text))
    out = set()
    for item, wanted in asked.items():
        found = []
        for i, bag in bags:
            m = 10 + 90 * sum(bag.values()) * len(bags) // total
            score = sum(
                math.floor(1000 * math.log((2 * len(bags) + 2) / (2 * held[t] + 1))) * (1_000_000_000 * bag[t] // (1000 * bag[t] + 8 * m))
                for t in wanted if bag[t]
            )
            found.append((-score, i is None, i))
        best = sorted(x for x in found if x[0] < 0)[:k]
        out |= {(item, rank, i, -score) for rank, (score, _, i) in enumerate(best, 1)}
    return out


@pytest.fixture(scope="module")
def texts() -> list[tuple]:
    rng = random.Random(3)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(40_000)]
    rows = [(k * 3 % 1501, " ".join(rng.choices(words, k=rng.randint(1, 60)))) for k in range(1500)]
    return rows + [(2000, None), (2001, ""), (2002, "?! ..."), (2003, "Straße ÉTÉ 漢字 w1"), (2004, " ".join(words)), (2005, rows[0][1]), (2005, rows[0][1])]


@pytest.mark.parametrize("index_bytes,max_terms", [(20_000, 60), (1 << 24, 500_000)])
def test_search_equals_scoring_everything(spark, texts, monkeypatch, index_bytes, max_terms):
    monkeypatch.setattr(ls, "INDEX_BYTES", index_bytes)
    monkeypatch.setattr(ls, "PIECE_BYTES", 500)
    monkeypatch.setattr(ls, "MAX_TERMS", max_terms)
    items = [(n, texts[n * 7][1]) for n in range(12)] + [(3, "w2 W2 w5000"), (50, "été 漢字 straße"), (51, None), (52, "unheard-of"), (53, "w1"), (54, "--")]
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts], "doc_id long, text string, term string, item_id long").repartition(3)
    rows = ls.search_documents(docs, spark.createDataFrame(items, "item_id long, text string"), 5).collect()
    assert len(rows) == len(set(rows)) and {tuple(r) for r in rows} == ranked(texts, items, 5)


def test_documents_without_id_come_last(spark):
    docs = [(None, "a b"), (2, "a b"), (1, "a b"), (9, "c")]
    rows = ls.search_documents(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame([(0, "b")], "item_id long, text string"))
    assert [r.doc_id for r in sorted(rows.collect(), key=lambda r: r.rank)] == [1, 2, None]


def test_nothing_to_search(spark, no_docs):
    some = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert ls.search_documents(no_docs, some).count() == 0
    assert ls.search_documents(spark.createDataFrame([(1, "a")], "doc_id long, text string"), some.limit(0)).count() == 0
