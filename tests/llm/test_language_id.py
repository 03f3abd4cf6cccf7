"""Character models against plain Kneser-Ney sums, and their verdicts on held-out texts."""

from __future__ import annotations

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracklake.llm import language_id as li
from tracklake.llm import queries

D = li.DISCOUNT


def symbols(text: str) -> str:
    return "\0\0\0" + " ".join("".join(c if c.isalpha() else " " for c in text.lower()).split())


def plain_model(texts: list[str]):
    """p(last | first three) by the textbook recursion over sets of n-grams."""
    counts = Counter(s[i - 3:i + 1] for s in map(symbols, texts) for i in range(3, len(s)))
    tables = {4: counts}
    for size in (3, 2, 1):
        tables[size] = Counter(g[1:] for g in tables[size + 1])
    sums = {size: defaultdict(lambda: [0, 0]) for size in tables}
    for size, table in tables.items():
        for gram, n in table.items():
            sums[size][gram[:-1]][0] += n
            sums[size][gram[:-1]][1] += 1

    def p(gram: str) -> float:
        if not gram:
            return 1 / (len(tables[1]) + 1)
        total, kinds = sums[len(gram)][gram[:-1]]
        if not total:
            return p(gram[1:])
        return max(tables[len(gram)][gram] - D, 0) / total + D * kinds / total * p(gram[1:])

    return p


def test_probabilities_equal_plain_sums():
    texts = ["the cat sat on the mat", "The dog, the CAT!", "that is that"]
    grams, _ = li.packed_grams([0, 1, 2], [t.lower() for t in texts])
    found, counts = np.unique(grams, return_counts=True)
    pairs = np.unique(found & np.uint64(0xFFFFFFFF))
    letters, after = np.unique(pairs & np.uint64(0xFFFF), return_counts=True)
    model, p = li.KneserNey(found, counts, letters, after, len(letters) + 1), plain_model(texts)
    other = "the cot that zat"
    asked, _ = li.packed_grams([0], [other])
    s = symbols(other)
    assert np.allclose(model.bits(asked), [-math.log2(p(s[i - 3:i + 1])) for i in range(3, len(s))])


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(2)
    words = {"en": "the cat sat on mat and that was it then".split(), "de": "die katze sass auf der matte und das war es dann".split()}
    rows = [(k, " ".join(rng.choices(words[lang], k=12)), lang) for k in range(150) for lang in words]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(3)


@pytest.mark.parametrize("slice_grams", [20, li.SLICE_GRAMS])
def test_odd_texts_and_slices(spark, corpus, monkeypatch, slice_grams):
    monkeypatch.setattr(li, "SLICE_GRAMS", slice_grams)
    monkeypatch.setattr(li, "PIECE", 1000)
    model = li.train_language_id(corpus)
    assert (len(model.models.cuts) > 2) == (slice_grams == 20)
    rows = [(1, "The mat!"), (2, "Die Matte"), (3, None), (4, ""), (5, "12 + 3 = 15"), (6, "the cat " * 5000), (None, "und das"), (1, "The mat!"), (8, "漢字 ЖЖЖ " * 20)]
    docs = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, n long, bits string")
    got = {r.doc_id: (r.lang_pred, 0 <= r.score <= 1) for r in model.predict(docs).collect()}
    assert {k: v[0] for k, v in got.items() if k != 8} == {1: "en", 2: "de", 3: "und", 4: "und", 5: "und", 6: "en", None: "de"}
    assert all(v[1] for v in got.values()) and got[8][0] in ("en", "de")
    assert {r.doc_id for r in model.predict(docs, reject=True).where("lang_pred = 'und'").collect()} == {3, 4, 5, 8}


def test_every_labelled_text_calibrates(spark, corpus, monkeypatch):
    many = corpus.crossJoin(spark.range(20).select(F.col("id").alias("k"))).select("doc_id", "lang", F.concat_ws(" ", "text", F.lit("cat"), F.expr("repeat('mat ', cast(k as int))")).alias("text"))
    seen, calibrate = [], li.calibrate
    monkeypatch.setattr(li, "calibrate", lambda tried, langs: seen.append(tried.count()) or calibrate(tried, langs))
    model = li.train_language_id(many)
    assert seen == [many.select("text").distinct().count()] and seen[0] > 5000
    assert set(model.usual) == {"de", "en"}


def test_calibration_equals_plain_sums(spark):
    rng = random.Random(3)
    rows = [(lang, 10, [30 + 20 * rng.random() - 9 * (lang == x) for x in ("de", "en")]) for lang in ("de", "en") for _ in range(40)]
    found, usual = li.calibrate(spark.createDataFrame(rows, "lang string, n_symbols long, bits array<double>"), ["de", "en"])

    def fit(sharpness):
        return sum(math.log(1e-9 + 1 / sum(math.exp(-sharpness * (b - bits[lang == "en"]) / n) for b in bits)) for lang, n, bits in rows)

    assert found == max((2.0 ** k for k in range(-2, 7)), key=fit)
    assert usual == {x: max(bits[k] / n for lang, n, bits in rows if lang == x) for k, x in enumerate(("de", "en"))}


def test_nothing_labelled(spark, corpus):
    model = li.train_language_id(corpus.withColumn("lang", F.lit(None).cast("string")))
    assert model.predict(corpus).where("lang_pred = 'und' and score = 0").count() == 300
    assert li.train_language_id(corpus).predict(corpus.limit(0)).count() == 0


def test_held_out_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    docs = spark.read.parquet(f"{base}/documents.parquet").where("lang is not null")
    found = queries.document_languages(spark, base).where("held_out").join(docs, "doc_id")
    assert found.agg(F.avg((F.col("lang_pred") == F.col("lang")).cast("double"))).first()[0] > 0.97
