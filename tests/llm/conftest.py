"""Small corpora whose right answers are easy to work out; all texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, row string, n long"


def sentence(rng: random.Random, words: int) -> str:
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(5)) for _ in range(words))


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Copies, near copies, shared passages, ties, repeated rows, nulls, empty and very long texts."""
    rng = random.Random(5)
    base, passage = sentence(rng, 120), sentence(rng, 60)
    near = base.split()
    near[50] = "changed"
    rows = [
        (5, base), (3, base), (3, base), (9, " ".join(near)), (7, base.upper()), (1, passage + " " + sentence(rng, 100)),
        (2, sentence(rng, 100) + "\n" + passage), (4, passage), (10, passage), (11, None), (12, ""), (13, " \t\n"), (14, "one two"),
        (15, "one  two"), (16, "two one"), (None, "no id has this text but it is long enough to count"), (17, sentence(rng, 30_000)),
        (18, "word " * 500), (19, "\n".join(sentence(rng, 12) for _ in range(5))),
    ]
    return rows


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts with two more columns, whose names operators use themselves."""
    return spark.createDataFrame([(i, t, "en", "x", 1) for i, t in odd_texts], DOCS).repartition(3).cache()


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
