"""Quality rules against a plain count, classifiers on held-out documents."""

from __future__ import annotations

import math
import os
import random
import re
import time
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracklake.llm import queries
from tracklake.llm.passage_quality import fit, passage_figures, train_passage_quality
from tracklake.llm.quality_rules import gram_ratios, quality_rules
from tracklake.llm.toxicity import LexiconMatcher, _Hits, context_features, toxicity, train_toxicity

LABELS = "doc_id long, quality int, toxic int"


def measured(text: str | None) -> tuple:
    text = text or ""
    words = [w for w in re.split("[\x20\x09-\x0d]+", text) if w]
    windows = Counter(zip(words, words[1:], words[2:]))
    repeated = {i + k for i in range(len(words) - 2) if windows[tuple(words[i:i + 3])] > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if re.search("[^\x20\x09-\x0d]", line)]
    return len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_rules_equal_plain_counts(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(5, 1, 0), (None, 1, 0), (999, 1, 0)], LABELS)
    rows = quality_rules(odd_docs, labels).collect()
    got = sorted((str(r.doc_id), r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in rows)
    assert got == sorted((str(r.doc_id), *measured(r.text)) for r in odd_docs.collect())
    assert all(r.base_failed == (r.n_words < 50 or 2 * r.n_repeat_words > r.n_words) and not (r.kept and r.base_failed) for r in rows)
    assert quality_rules(no_docs, labels).count() == 0
    assert quality_rules(odd_docs, labels.limit(0)).where("kept = base_failed").count() == 0


def test_ratio_equals_plain_sums(spark):
    """Every word and pair of made-up texts has a bucket of its own here, so plain counts give the same ratios."""
    good, odd = "the cat sat on the mat", "mat zzz the on qqq"
    texts = [(1, good), (2, good + " again"), (3, odd)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    grams = {i: [*t.split(), *zip(t.split(), [*t.split()[1:], None])] for i, t in texts}
    every, trusted = Counter(g for x in grams.values() for g in x), Counter(grams[1])
    share = lambda g: 0.9 * (trusted[g] / trusted.total()) / (every[g] / every.total()) + 0.1
    want = {i: np.mean([math.log(share(g)) for g in x]) for i, x in grams.items()}
    rows = quality_rules(docs, spark.createDataFrame([(1, 1, 0)], LABELS), min_words=1).collect()
    assert {r.doc_id: round(r.ratio, 9) for r in rows} == {i: round(x, 9) for i, x in want.items()}


def test_every_trusted_document_counts(spark):
    """Where all documents are trusted, their n-grams are as frequent as in the corpus, and all ratios are 0."""
    docs = spark.range(21_000).selectExpr("id as doc_id", "concat('only', id, ' here ', id % 7) as text")
    rows = quality_rules(docs, docs.selectExpr("doc_id", "1 as quality", "0 as toxic"))
    assert rows.where("abs(ratio) > 1e-9").count() == 0


def test_counting_leaves_texts_in_place(spark):
    """Ids of trusted documents go to the texts; texts are not shuffled to the ids, however large they are."""
    docs = spark.range(300).selectExpr("id as doc_id", "concat('only ', id) as text")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = gram_ratios(docs, docs.select("doc_id").where("doc_id < 200"), 10)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plan and "hashpartitioning(doc_id" not in plan


def test_word_order_counts(spark):
    rng = random.Random(4)
    text = "we read the long report and then wrote a short answer to it because nobody else had time".split()
    rows = [(k, " ".join(text[k % 17:] + text[:k % 17]) + f" {k}") for k in range(40)] + [(99, " ".join(rng.sample(text, 17)) + " 99")]
    labels = spark.createDataFrame([(k, 1, 0) for k in range(0, 40, 2)], LABELS)
    ratio = {r.doc_id: r.ratio for r in quality_rules(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()}
    assert ratio[99] < min(ratio[k] for k in range(40))


def test_filtering_costs_no_second_count(spark):
    docs = spark.createDataFrame([(1, " ".join(f"w{k % 9000}" for k in range(30_000)))], "doc_id long, text string")
    begin = time.monotonic()
    rows = quality_rules(docs, spark.createDataFrame([(1, 1, 0)], LABELS))
    assert rows.where("kept").count() == 0 and rows.where("n_repeat_words > 0").count() == 1
    assert time.monotonic() - begin < 60


def test_rules_separate_held_out_documents(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    docs, labels = (spark.read.parquet(f"{base}/{t}.parquet") for t in ("documents", "labels"))
    judged = quality_rules(docs, labels.where("doc_id % 2 = 0")).where("not base_failed").select("doc_id", "kept")
    judged = judged.join(labels.where("doc_id % 2 = 1"), "doc_id")
    share = {r[0]: r[1] for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("double"))).collect()}
    assert share[1] > 0.99 and share[0] < 0.02


@pytest.mark.parametrize("query,label", [(queries.document_toxicity, "toxic"), (queries.document_quality, "quality")])
def test_held_out_documents(spark, query, label):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    scores = query(spark, base).where("held_out").join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id")
    share = {r[0]: r[1] for r in scores.groupBy(label).agg(F.avg((F.col("predicted") == F.col(label)).cast("double"))).collect()}
    assert share[0] > 0.95 and share[1] > 0.8


def test_a_text_counts_once_for_a_stem(spark):
    """Of these made-up texts, two fifths of the toxic ones have many words that begin alike, a fifth of the others one."""
    alike = lambda k: [12 * (k // 2 % 5 < 2), 1 * (k // 2 % 5 == 0)][k % 2]
    rows = [(k, " ".join([("rascal", "friend")[k % 2], *(f"thsh{chr(97 + (k + j) % 26)}" for j in range(alike(k)))])) for k in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    terms = train_toxicity(docs, docs.selectExpr("doc_id", "1 as quality", "cast(1 - doc_id % 2 as int) as toxic")).terms
    assert "rascal" in terms and "thsh*" not in terms


def test_misspellings_and_quotations():
    matcher = LexiconMatcher({"rascal": 2.0, "knav*": 1.0, "oaf": 3.0})
    assert [matcher(w) for w in ("rascal", "rasccal", "rascl", "rasxal", "rasca")] == [(2.0, 0)] + [(2.0, 1)] * 4
    assert matcher("knavery") == (1.0, 0) and matcher("oaf") == (3.0, 0)
    assert [matcher(w)[0] for w in ("oak", "rxscxl", "", "kna", "xrascalx")] == [0.0] * 5
    hits = _Hits(matcher)
    assert context_features('he wrote "you rascal" once', hits)[3] > 0 == context_features("you rascal", hits)[3]


def test_odd_texts_get_a_score(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(5, 1, 0), (17, 0, 1), (None, 1, 1)], LABELS)
    for scored in (toxicity(odd_docs, labels), train_passage_quality(odd_docs, labels).score(odd_docs)):
        assert scored.where("score between 0 and 1").count() == odd_docs.count()
    assert toxicity(odd_docs, labels.limit(0)).where("score > 0.5").count() == 0
    assert train_passage_quality(no_docs, labels).score(no_docs).count() == 0


def test_attention_gradients():
    x, count = passage_figures([b"a b c " * 50, b"", b"Hello | you", b"x " * 200])
    y = np.array([1.0, 0, 1, 0])
    model = fit(x, count, y, steps=3)
    x = (x - model.mean) / model.scale

    def loss() -> float:
        p = model._forward(x, count)["p"]
        return -np.mean(y * np.log(p) + (1 - y) * np.log(1 - p))

    for name, gradient in model.gradients(x, count, y).items():
        at, weights = np.unravel_index(np.abs(gradient).argmax(), gradient.shape), model.weights[name]
        weights[at] += 1e-5
        above = loss()
        weights[at] -= 2e-5
        assert abs((above - loss()) / 2e-5 - gradient[at]) < 1e-6
        weights[at] += 1e-5
