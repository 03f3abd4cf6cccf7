"""Score texts for toxicity with a misspelling-tolerant lexicon and its context.

A lexicon of words and word stems that mark toxic texts is learned from
labelled documents and held in a trie.  ``LexiconMatcher`` runs Levenshtein
automata over that trie: a state is the set of (trie node, edits so far) that
a word's letters can have reached, and every state is built once, when a word
first leads to it.  Looking up a word then costs one step per letter.

Each hit is judged in a window of neighbouring words: hits between quotation
marks are counted apart from the rest, and hits close together weigh more.  A
logistic model over these few figures gives the score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

QUOTES = frozenset("\"“”„«»‹›")
EDGE = " \t.,;:!?#$%&*|<>()[]{}'‘’_-~/\\" + "".join(QUOTES)
#: Word stems of this many letters join the lexicon beside whole words.
STEMS = (4, 5, 6)
MAX_CACHED_WORDS = 400_000


@dataclass
class LexiconMatcher:
    """Finds the lexicon term nearest to a word.

    ``terms`` maps a term to its weight; a trailing ``*`` makes it a stem that
    any ending may follow.  Terms of ``fuzzy_from`` letters or more, stems
    excepted, also match with one letter wrong, missing or added after the first.
    """

    terms: dict[str, float]
    fuzzy_from: int = 5
    children: list[dict[str, int]] = field(default_factory=lambda: [{}])
    ends: dict[int, tuple[float, bool, bool]] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for term, weight in sorted(self.terms.items()):
            node, stem = 0, term.endswith("*")
            for letter in term.rstrip("*"):
                if letter not in self.children[node]:
                    self.children.append({})
                    self.children[node][letter] = len(self.children) - 1
                node = self.children[node][letter]
            old = self.ends.get(node, (0.0, False, False))
            fuzzy = not stem and len(term) >= self.fuzzy_from
            self.ends[node] = (max(weight, old[0]), old[1] or stem, old[2] or fuzzy)
        self.states: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.steps: list[dict[str, int]] = []
        self.found: list[tuple[tuple[float, int], tuple[float, int]]] = []
        self.start = self._state(frozenset({(0, 0)}))

    def _state(self, nodes: frozenset) -> int:
        if nodes not in self.states:
            self.states[nodes] = len(self.sets)
            self.sets.append(nodes)
            self.steps.append({})
            here = [(self.ends[n], e) for n, e in nodes if n in self.ends]
            best = lambda hits: max(hits, default=(0.0, 0), key=lambda hit: (-hit[1], hit[0]))
            self.found.append((
                best([(w, e) for (w, _, fuzzy), e in here if not e or fuzzy]),
                best([(w, 0) for (w, stem, _), e in here if stem and not e]),
            ))
        return self.states[nodes]

    def _step(self, state: int, letter: str) -> int:
        after = set()
        for node, edits in self.sets[state]:
            if letter in self.children[node]:
                after.add((self.children[node][letter], edits))
            if node and not edits:
                after.add((node, 1))  # an added letter
                for child in self.children[node].values():
                    after.add((child, 1))  # a wrong letter
                    if letter in self.children[child]:
                        after.add((self.children[child][letter], 1))  # a missing letter
        self.steps[state][letter] = self._state(frozenset(after))
        return self.steps[state][letter]

    def __call__(self, word: str) -> tuple[float, int]:
        """Weight and number of edits of the best term; weight 0 if none fits."""
        state, stem = self.start, (0.0, 0)
        for letter in word:
            step = self.steps[state].get(letter)
            state = self._step(state, letter) if step is None else step
            if not self.sets[state]:
                return stem
            stem = max(stem, self.found[state][1])
        whole = self.found[state][0]
        if not whole[0]:  # a missing last letter
            for node, edits in self.sets[state]:
                for child in () if edits or not node else self.children[node].values():
                    if child in self.ends and self.ends[child][2]:
                        whole = max(whole, (self.ends[child][0], 1))
        return stem if stem[0] and (whole[1] or stem[0] > whole[0]) else whole


class _Hits(dict):
    """Words already looked up; a word without a hit is None."""

    def __init__(self, matcher: LexiconMatcher):
        self.matcher = matcher

    def __missing__(self, word: str):
        hit = self.matcher(word.strip(EDGE))
        self[word] = hit if hit[0] > 0 else None
        return self[word]


FEATURES = 6


def context_features(text: str, hits: _Hits, window: int = 8) -> list[float]:
    """Figures about a text's lexicon hits: exact, misspelt and quoted weight, closeness, share of words."""
    words = text.lower().split()
    at = [(i, hit) for i, hit in enumerate(map(hits.__getitem__, words)) if hit]
    if not at:
        return [0.0] * FEATURES
    exact = fuzzy = quoted = close = 0.0
    for k, (i, (weight, edits)) in enumerate(at):
        before = sum(c in QUOTES for w in words[max(0, i - window):i] for c in w) + (words[i][0] in QUOTES)
        after = sum(c in QUOTES for w in words[i + 1:i + 1 + window] for c in w) + (words[i][-1] in QUOTES)
        if before % 2 and after % 2:
            quoted += weight
        elif edits:
            fuzzy += weight
        else:
            exact += weight
            close += bool(k) and i - at[k - 1][0] <= window
    return [np.log1p(exact), float(exact > 0), np.log1p(fuzzy), np.log1p(quoted), np.log1p(close), len(at) / len(words)]


def _learn_terms(examples: DataFrame, min_texts: int, min_evidence: float, max_terms: int) -> dict[str, float]:
    """Terms whose share among toxic texts is far above that among others (a G-test), with their log odds."""
    totals = examples.agg(F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") == 0).alias("c")).first()
    if not totals["t"] or not totals["c"]:
        return {}
    # A text counts once for a stem, however many of its words begin with it.
    words = F.filter(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+")), lambda w: F.length(w) >= 3)
    stems = [F.transform(F.filter("words", lambda w: F.length(w) >= n), lambda w: F.concat(F.substring(w, 1, n), F.lit("*"))) for n in STEMS]
    terms = examples.select("toxic", words.alias("words")).select("toxic", F.array_distinct(F.concat("words", *stems)).alias("terms"))
    counts = (
        terms.select("toxic", F.explode_outer("terms").alias("term"))  # a plain explode would list the terms of every document
        .groupBy("term").agg(F.count_if(F.col("toxic") == 1).alias("t"), F.count_if(F.col("toxic") == 0).alias("c"))
    )
    t, c, T, C = F.col("t") + 0.5, F.col("c") + 0.5, totals["t"] + 1.0, totals["c"] + 1.0
    share = (t + c) / (T + C)
    evidence = 2 * (t * F.log(t / T / share) + c * F.log(c / C / share))
    odds = F.log(t / (T - F.least(t, F.lit(T - 0.5)))) - F.log(c / (C - F.least(c, F.lit(C - 0.5))))
    strong = counts.where(F.col("term").isNotNull() & (F.col("t") >= min_texts)).withColumn("g", evidence).withColumn("w", odds)
    strong = strong.where((F.col("g") >= min_evidence) & (F.col("w") >= 3))
    rows = strong.orderBy(F.desc("g"), "term").limit(max_terms).select("term", "w", "t").collect()
    return _without_needless_stems({r["term"]: (r["w"], r["t"]) for r in rows})


def _without_needless_stems(terms: dict[str, tuple[float, int]]) -> dict[str, float]:
    """Drop stems that owe most of their texts to one longer term: they would only catch harmless words."""
    owed = {}
    for term, (_, texts) in terms.items():
        for n in range(3, len(term.rstrip("*"))):
            stem = term[:n] + "*"
            owed[stem] = max(owed.get(stem, 0), texts)
        if not term.endswith("*"):
            owed[term + "*"] = max(owed.get(term + "*", 0), texts)
    return {t: weight for t, (weight, texts) in terms.items() if not t.endswith("*") or owed.get(t, 0) < 0.7 * texts}


def _fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1e-2, steps: int = 50) -> np.ndarray:
    """Weights by Newton's method, the constant last."""
    x = np.hstack([x, np.ones((len(x), 1))])
    w = np.zeros(x.shape[1])
    ridge = penalty * np.eye(len(w))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + ridge
        change = np.linalg.solve(hessian, x.T @ (y - p) - ridge @ w)
        w += np.clip(change, -5, 5)
        if np.abs(change).max() < 1e-6:
            break
    return w


@dataclass
class ToxicityModel:
    terms: dict[str, float]
    weights: np.ndarray

    def score(self, docs: DataFrame, with_row: bool = False) -> DataFrame:
        """``doc_id`` and ``score`` of every row, each from its whole text; ``with_row`` adds the input row as ``row``."""
        terms, weights = self.terms, self.weights

        def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            hits = _Hits(LexiconMatcher(terms))
            for batch in batches:
                features = []
                for text in batch.column("text"):
                    features.append(context_features(text.as_py() or "", hits))
                    if len(hits) > MAX_CACHED_WORDS:
                        hits.clear()
                z = np.array(features, dtype=float).reshape(-1, FEATURES) @ weights[:-1] + weights[-1]
                score = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
                yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(score)], [*batch.schema.names[:-1], "score"])

        docs = docs.select(*([F.struct("*").alias("row")] if with_row else []), "doc_id", "text")
        return docs.mapInArrow(scores, StructType([*docs.schema.fields[:-1], StructField("score", DoubleType())]))


def train_toxicity(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, max_terms: int = 2_000,
    min_texts: int = 4, min_evidence: float = 30.0,
) -> ToxicityModel:
    """Learn the lexicon and the model from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_examples`` labelled documents are used, chosen by a hash of
    their id; only their texts and labels count.  Without toxic and harmless
    examples the model finds no text toxic.
    """
    chosen = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(F.broadcast(chosen), "doc_id")
    terms = _learn_terms(examples, min_texts, min_evidence, max_terms)
    if not terms:
        return ToxicityModel({}, np.array([0.0] * FEATURES + [-5.0]))

    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hits = _Hits(LexiconMatcher(terms))
        for batch in batches:
            x = [context_features(text.as_py(), hits) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.list_(pa.float64())), batch.column("toxic")], ["x", "toxic"])

    rows = examples.select("text", F.col("toxic").cast("int").alias("toxic")).mapInArrow(figures, "x array<double>, toxic int").collect()
    x = np.array([r["x"] for r in rows]).reshape(-1, FEATURES)
    return ToxicityModel(terms, _fit_logistic(x, np.array([r["toxic"] for r in rows], dtype=float)))


def toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher: more likely toxic) of every row of ``docs``.

    A null or empty text has no hits and gets the lowest score; equal texts
    score alike; other columns have no influence; no documents give no rows.
    """
    return train_toxicity(docs, labels).score(docs)
