"""Score document quality by attention over all passages of a text.

Only whole documents have labels, while junk may fill just a part of one.  A
document is therefore a bag of passages: each is described by a few figures
and encoded, a gated attention layer learns from the documents' labels how
much each passage counts, and the weighted mean of the encodings is scored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.shingles import batches_of, word_hashes

PASSAGE_WORDS = 64
#: Bytes whose share of a passage is a figure of its own.
CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:", b"!?", b"|<>", b"#*$%&", b"\n", b"\"'()[]{}", b"@/\\_=+~^`"]
FIGURES = len(CLASSES) + 6
_CLASS = np.full(256, len(CLASSES), np.uint8)
for _k, _bytes in enumerate(CLASSES):
    _CLASS[list(_bytes)] = _k
_CLASS[128:] = len(CLASSES) + 1


def passage_figures(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Figures of every passage of every text, and how many passages each text has (at least one)."""
    buffer = np.frombuffer(b"\n".join([*texts, b""]), np.uint8)
    ends = np.cumsum([len(t) + 1 for t in texts])
    starts, hashes = word_hashes(buffer)
    doc = np.searchsorted(ends, starts, side="right")
    words = np.bincount(doc, minlength=len(texts))
    count = np.maximum(1, -(-words // PASSAGE_WORDS))
    place = np.arange(len(starts)) - (np.cumsum(words) - words)[doc]
    passage = (np.cumsum(count) - count)[doc] + place // PASSAGE_WORDS
    total = int(count.sum())
    in_passage = np.bincount(passage, minlength=total)

    # A passage's bytes run from its first word to the next passage; texts start at their first byte.
    begin = np.zeros(total, np.int64)
    begin[passage[::-1]] = starts[::-1]
    begin[np.cumsum(count) - count] = ends - [len(t) + 1 for t in texts]
    of_byte = np.repeat(np.arange(total), np.diff(np.append(begin, len(buffer))))
    shares = np.bincount(of_byte * (len(CLASSES) + 2) + _CLASS[buffer], minlength=total * (len(CLASSES) + 2)).reshape(total, -1)
    size = np.maximum(1, shares.sum(axis=1))

    order = np.lexsort((hashes, passage))
    same = (hashes[order][1:] == hashes[order][:-1]) & (passage[order][1:] == passage[order][:-1])
    repeats = np.bincount(passage[order][1:][same], minlength=total)
    stutter = np.bincount(passage[1:][(hashes[1:] == hashes[:-1]) & (passage[1:] == passage[:-1])], minlength=total)
    filled = np.maximum(1, in_passage)
    out = np.column_stack([
        np.sqrt(np.delete(shares, len(CLASSES), axis=1) / size[:, None]), repeats / filled, stutter / filled,
        np.log1p(size / filled), in_passage / PASSAGE_WORDS, np.log1p(np.repeat(words, count)) / 5,
    ])
    return out, count


@dataclass
class PassageModel:
    mean: np.ndarray
    scale: np.ndarray
    weights: dict[str, np.ndarray]

    def _forward(self, x: np.ndarray, count: np.ndarray) -> dict[str, np.ndarray]:
        w, first = self.weights, np.cumsum(count) - count
        h = np.tanh(x @ w["encode"] + w["encode_b"])
        t, g = np.tanh(h @ w["look"]), 1 / (1 + np.exp(-(h @ w["gate"])))
        e = (t * g) @ w["weigh"]
        a = np.exp(e - np.repeat(np.maximum.reduceat(e, first), count))
        a /= np.repeat(np.add.reduceat(a, first), count)
        z = np.add.reduceat(a[:, None] * h, first)
        p = 1 / (1 + np.exp(-np.clip(z @ w["out"] + w["out_b"], -30, 30)))
        return {"h": h, "t": t, "g": g, "a": a, "z": z, "p": p}

    def probabilities(self, x: np.ndarray, count: np.ndarray) -> np.ndarray:
        return self._forward((x - self.mean) / self.scale, count)["p"]

    def gradients(self, x: np.ndarray, count: np.ndarray, y: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss over documents; ``x`` is already scaled."""
        w, f = self.weights, self._forward(x, count)
        error = (f["p"] - y) / len(y)
        dz = np.repeat(error[:, None] * w["out"], count, axis=0)
        pull = (dz * f["h"]).sum(axis=1)
        first = np.cumsum(count) - count
        de = f["a"] * (pull - np.repeat(np.add.reduceat(f["a"] * pull, first), count))
        dtg = de[:, None] * w["weigh"]
        dt, dg = dtg * f["g"] * (1 - f["t"] ** 2), dtg * f["t"] * f["g"] * (1 - f["g"])
        dh = (f["a"][:, None] * dz + dt @ w["look"].T + dg @ w["gate"].T) * (1 - f["h"] ** 2)
        return {
            "encode": x.T @ dh, "encode_b": dh.sum(axis=0), "look": f["h"].T @ dt, "gate": f["h"].T @ dg,
            "weigh": (f["t"] * f["g"]).T @ de, "out": f["z"].T @ error, "out_b": error.sum(keepdims=True),
        }

    def score(self, docs: DataFrame) -> DataFrame:
        """``doc_id`` and ``score`` of every row, each from all its passages."""

        def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for begin, texts in batches_of(batch.column("text")):
                    p = self.probabilities(*passage_figures(texts))
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(begin, len(texts)), pa.array(p)], ["doc_id", "score"])

        docs = docs.select("doc_id", "text")
        return docs.mapInArrow(scores, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, score double")


def fit(x: np.ndarray, count: np.ndarray, y: np.ndarray, hidden: int = 16, steps: int = 600, batch: int = 512) -> PassageModel:
    """Train by Adam on random batches of documents; the seed is fixed."""
    rng = np.random.default_rng(3)
    normal = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
    weights = {
        "encode": normal(FIGURES, hidden), "encode_b": np.zeros(hidden), "look": normal(hidden, 8), "gate": normal(hidden, 8),
        "weigh": normal(8), "out": normal(hidden), "out_b": np.zeros(1),
    }
    model = PassageModel(x.mean(axis=0), x.std(axis=0) + 1e-3, weights)
    x, first = (x - model.mean) / model.scale, np.cumsum(count) - count
    m, v = ({k: np.zeros_like(w) for k, w in weights.items()} for _ in range(2))
    for step in range(1, steps + 1):
        chosen = rng.choice(len(y), min(batch, len(y)), replace=False)
        rows = np.concatenate([np.arange(first[i], first[i] + count[i]) for i in chosen])
        for k, g in model.gradients(x[rows], count[chosen], y[chosen]).items():
            g = g + 1e-4 * weights[k]
            m[k], v[k] = 0.9 * m[k] + 0.1 * g, 0.999 * v[k] + 0.001 * g * g
            weights[k] -= 0.02 * (m[k] / (1 - 0.9 ** step)) / (np.sqrt(v[k] / (1 - 0.999 ** step)) + 1e-8)
    return model


def train_passage_quality(docs: DataFrame, labels: DataFrame, max_examples: int = 8_000) -> PassageModel:
    """Learn from ``labels`` (``doc_id``, ``quality`` 0 or 1).

    At most ``max_examples`` labelled documents are used, chosen by a hash of
    their id; only their texts and labels count.  Without labels every text
    scores about one half.
    """
    chosen = labels.where("quality in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)

    def figures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in batches_of(batch.column("text")):
                x, count = passage_figures(texts)
                bounds = np.concatenate([[0], np.cumsum(count)]) * FIGURES
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(x.ravel()))
                yield pa.RecordBatch.from_arrays([lists, batch.column("quality").slice(begin, len(texts))], ["x", "quality"])

    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "quality")
    rows = rows.mapInArrow(figures, "x array<double>, quality int").toArrow()
    if not len(rows):
        return fit(np.zeros((1, FIGURES)), np.ones(1, int), np.array([0.5]), steps=1)
    x = rows["x"].combine_chunks()
    count = np.diff(x.offsets.to_numpy()) // FIGURES
    return fit(x.flatten().to_numpy().reshape(-1, FIGURES), count, rows["quality"].to_numpy().astype(float))
