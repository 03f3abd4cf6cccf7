"""Tell the language of texts with one character model per language.

Each language has an interpolated Kneser-Ney model of four characters, counted
over every labelled text.  A text goes to the language whose model needs the
fewest bits per character.  How sure that is, and how many bits are usual in a
language, is calibrated on every labelled text: each half of them is scored by
models counted over the other half.

A model is a set of sorted arrays: packed n-grams, found by binary search, with
their probabilities.  Every figure that one character of a text needs depends
on the character before it, so models can be cut by that character.  A task
holds one slice of at most about ``SLICE_GRAMS`` n-grams at a time; where there
are more, texts pass through the slices one after another and their bits add up.
"""

from __future__ import annotations

import sys
import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.tables import keep

ORDER = 4
BITS = 16
SPACE = 32
DISCOUNT = 0.75
#: Characters looked at together; longer texts are read in pieces of this size.
PIECE = 1 << 20
SLICE_GRAMS = 6_000_000
#: Share of a language's texts that need no more than its usual bits a character; the rest may be mislabelled or a few letters long.
USUAL = 0.999
#: A text is unlike its language when it needs so many times the usual bits a character,
UNLIKE = 1.2
#: and so many bits more, which lets short texts be odd.
SPARE_BITS = 50


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is part of a word: a letter or a mark on one."""
    return np.array([unicodedata.category(chr(c))[0] in "LM" for c in range(sys.maxunicode + 1)])


def _runs(texts: list[str | None]) -> Iterator[tuple[list[int], list[str]]]:
    """Pieces of about ``PIECE`` characters together, with the number of the text each comes from."""
    owner, run, size = [], [], 0
    for n, text in enumerate(texts):
        for begin in range(0, len(text or ""), PIECE):
            piece = text[begin:begin + PIECE].lower()
            owner.append(n)
            run.append(piece)
            size += len(piece)
            if size >= PIECE:
                yield owner, run
                owner, run, size = [], [], 0
    if run:
        yield owner, run


def packed_grams(owner: list[int], pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Each character with the three before it, as one number, and the text it belongs to.

    All that is no letter counts as a space, and runs of spaces as one.  Zeros
    stand before a piece's first letter.  Characters beyond 16 bits are folded.
    """
    start = "\0" * (ORDER - 1)
    code = np.frombuffer((start + start.join([*pieces, ""])).encode("utf-32-le", "surrogatepass"), np.uint32)
    text = np.repeat(owner, [len(p) + ORDER - 1 for p in pieces])
    text = np.concatenate([np.zeros(ORDER - 1, np.int64), text])
    symbol = np.where(_letters()[code], code & np.uint32((1 << BITS) - 1), np.where(code == 0, 0, SPACE)).astype(np.uint64)
    after_word = np.concatenate([[False], (symbol[:-1] != SPACE) & (symbol[:-1] != 0)])
    kept = (symbol != SPACE) | after_word
    symbol, text = symbol[kept], text[kept]
    gram = symbol.copy()
    for k in range(1, ORDER):
        gram[k:] |= symbol[:-k] << np.uint64(BITS * k)
    real = symbol != 0
    return gram[real], text[real]


def _gram_counts(docs: DataFrame) -> DataFrame:
    """``lang``, ``gram``, how often it occurs (``n``), and how often in each half of the texts (``first``, ``second``)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs, texts, halves = (batch.column(k).to_pylist() for k in range(3))
            kinds = sorted(set(zip(langs, halves)))
            kind_of = {kind: k for k, kind in enumerate(kinds)}
            kind = np.array([kind_of[x] for x in zip(langs, halves)])
            for owner, pieces in _runs(texts):
                grams, text = packed_grams(owner, pieces)
                of = kind[text]
                for k in np.unique(of):
                    found, n = np.unique(grams[of == k], return_counts=True)
                    lang, half = kinds[k]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(found), pa.string()), pa.array(found.view(np.int64)), pa.array(n), pa.array(n * (half == "first"))],
                        ["lang", "gram", "n", "first"],
                    )

    counted = docs.select("lang", "text", "half").mapInArrow(rows, "lang string, gram long, n long, first long")
    counts = counted.groupBy("lang", "gram").agg(F.sum("n").alias("n"), F.sum("first").alias("first"))
    return counts.withColumn("second", F.col("n") - F.col("first"))


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, default: float) -> np.ndarray:
    if not len(keys):
        return np.full(len(wanted), default)
    at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[at] == wanted, values[at], default)


class KneserNey:
    """One language's probabilities of a character after three others, for the n-grams of one slice.

    ``letters`` and ``letter_counts`` say after how many different characters
    each character occurs, over all slices.
    """

    def __init__(self, grams: np.ndarray, counts: np.ndarray, letters: np.ndarray, letter_counts: np.ndarray, alphabet: int):
        total = max(int(letter_counts.sum()), 1)
        order = np.argsort(letters)
        self.unseen = (DISCOUNT * len(letters) / total if len(letters) else 1.0) / alphabet
        self.letters, self.letter_share = letters[order], (letter_counts[order] - DISCOUNT) / total + self.unseen
        self.levels = []
        order = np.argsort(grams)
        grams, counts = grams[order], counts[order]
        for size in range(ORDER, 1, -1):
            contexts, of = np.unique(grams >> np.uint64(BITS), return_inverse=True)
            sums = np.bincount(of, counts, len(contexts))
            share = (counts - DISCOUNT) / sums[of]
            self.levels.append((size, grams, share, contexts, DISCOUNT * np.bincount(of, minlength=len(contexts)) / sums))
            # Shorter n-grams count by the different characters before them.
            grams, counts = np.unique(grams & np.uint64((1 << BITS * (size - 1)) - 1), return_counts=True)

    def bits(self, grams: np.ndarray) -> np.ndarray:
        p = _find(self.letters, self.letter_share, grams & np.uint64((1 << BITS) - 1), self.unseen)
        for size, known, share, contexts, left in reversed(self.levels):
            gram = grams & np.uint64((1 << BITS * size) - 1) if size < ORDER else grams
            p = _find(known, share, gram, 0.0) + _find(contexts, left, gram >> np.uint64(BITS), 1.0) * p
        return -np.log2(p)


def _before(gram: str) -> F.Column:
    """The character before an n-gram's last."""
    return F.shiftrightunsigned(gram, BITS).bitwiseAND(F.lit((1 << BITS) - 1))


class LanguageModels:
    """Character models of ``langs``, cut into slices."""

    def __init__(self, grams: DataFrame, count: str, langs: list[str]):
        """``grams`` is a written table of ``_gram_counts``; ``count`` names the column to use."""
        self.langs, self.grams, self.count = langs, grams.where(F.col(count) > 0), count
        pairs = self.grams.select("lang", F.col("gram").bitwiseAND(F.lit((1 << 2 * BITS) - 1)).alias("pair")).distinct()
        letters = pairs.groupBy("lang", F.col("pair").bitwiseAND(F.lit((1 << BITS) - 1)).alias("letter")).count().toArrow()
        self.letters = {lang: self._of(letters, lang, "letter", "count") for lang in langs}
        self.alphabet = len(set(letters["letter"].to_pylist())) + 1
        # At most one row for each of the 65,536 characters.
        sizes = self.grams.groupBy(_before("gram").alias("before")).count().orderBy("before").collect()
        self.cuts, size = [0], 0
        for row in sizes:
            if size and size + row["count"] > SLICE_GRAMS:
                self.cuts.append(row["before"])
                size = 0
            size += row["count"]
        self.cuts.append(1 << BITS)

    @staticmethod
    def _of(table: pa.Table, lang: str, key: str, n: str) -> tuple[np.ndarray, np.ndarray]:
        mine = table.filter(pa.compute.equal(table["lang"], lang))
        return mine[key].to_numpy().astype(np.int64).view(np.uint64), mine[n].to_numpy()

    def _slice(self, low: int, high: int) -> list[KneserNey]:
        before = _before("gram")
        table = self.grams.where((before >= low) & (before < high)).select("lang", "gram", F.col(self.count).alias("n")).toArrow()
        return [KneserNey(*self._of(table, lang, "gram", "n"), *self.letters[lang], self.alphabet) for lang in self.langs]

    def bits(self, docs: DataFrame) -> DataFrame:
        """``docs`` with ``n_symbols`` (0 without letters) and ``bits``, what each language's model needs for the whole text, instead of ``text``."""
        context, width = docs.sparkSession.sparkContext, len(self.langs)
        others = [c for c in docs.columns if c != "text"]
        rows = docs.select(*others, F.lit(0).cast("long").alias("n_symbols"), F.lit(None).cast("array<double>").alias("bits"), "text")
        for low, high in zip(self.cuts, self.cuts[1:]):
            models, last = context.broadcast(self._slice(low, high)), high == self.cuts[-1]

            def add(batches: Iterator[pa.RecordBatch], models=models, low=low, high=high, last=last) -> Iterator[pa.RecordBatch]:
                for batch in batches:
                    texts = batch.column("text").to_pylist()
                    bits, n = np.zeros((len(texts), width)), np.zeros(len(texts), np.int64)
                    for owner, pieces in _runs(texts):
                        grams, text = packed_grams(owner, pieces)
                        n += np.bincount(text, minlength=len(texts))
                        before = (grams >> np.uint64(BITS)) & np.uint64((1 << BITS) - 1)
                        mine = (before >= low) & (before < high)
                        found, at = np.unique(grams[mine], return_inverse=True)
                        for k, model in enumerate(models.value):
                            bits[:, k] += np.bincount(text[mine], model.bits(found)[at], len(texts))
                    if low:
                        bits += np.array(batch.column("bits").to_pylist()).reshape(bits.shape)
                    columns = [batch.column(c) for c in others]
                    ends = pa.array(np.arange(len(texts) + 1, dtype=np.int32) * width)
                    columns += [pa.array(n), pa.ListArray.from_arrays(ends, pa.array(bits.ravel()))]
                    names = [*others, "n_symbols", "bits"]
                    yield pa.RecordBatch.from_arrays(columns if last else [*columns, batch.column("text")], names if last else [*names, "text"])

            schema = rows.drop("text").schema if last else rows.schema
            rows = rows.mapInArrow(add, schema)
        return rows


def calibrate(tried: DataFrame, langs: list[str]) -> tuple[float, dict[str, float]]:
    """How sharply scores should fall with further bits, and the usual bits a character of each language.

    ``tried`` has a row for each text: its ``lang``, ``n_symbols``, and the
    ``bits`` that each of ``langs`` needs for it.
    """
    own = F.element_at("bits", F.array_position(F.array(*map(F.lit, langs)), F.col("lang")).cast("int"))
    tried = tried.select("lang", "n_symbols", "bits", own.alias("own"))
    more = F.transform("bits", lambda b: (b - F.col("own")) / F.col("n_symbols"))
    tried = tried.select("lang", (F.col("own") / F.col("n_symbols")).alias("per_char"), more.alias("more"))
    grid = [2.0 ** k for k in range(-2, 7)]
    share = lambda sharpness: 1 / F.aggregate("more", F.lit(0.0), lambda total, b: total + F.exp(-b * sharpness))
    fits = [F.sum(F.log(share(s) + 1e-9)).alias(f"fit_{k}") for k, s in enumerate(grid)]
    found = tried.groupBy("lang").agg(F.percentile_approx("per_char", USUAL).alias("usual"), *fits).collect()
    if not found:
        return 1.0, {}
    best = max(range(len(grid)), key=lambda k: sum(r[f"fit_{k}"] for r in found))
    return grid[best], {r.lang: r.usual for r in found}


class LanguageIdentifier:
    """Trained models with their calibration."""

    def __init__(self, models: LanguageModels, sharpness: float, usual: dict[str, float]):
        self.models, self.sharpness, self.usual = models, sharpness, usual

    def predict(self, docs: DataFrame, reject: bool = False) -> DataFrame:
        """``doc_id``, ``lang_pred``, ``score`` (0 to 1), ``bits_per_char`` and ``unlike`` for every row of ``docs``.

        ``unlike`` marks texts that need far more bits than is usual in their
        language, which then is probably none of those known; with ``reject``
        they are ``und``.  So are, with a score of 0, texts without any letter,
        null and empty ones among them.  Repeated rows get equal results, other
        columns have no influence, and no documents give no rows.
        """
        langs = self.models.langs
        if not langs:
            none = [F.lit("und").alias("lang_pred"), F.lit(0.0).alias("score"), F.lit(None).cast("double").alias("bits_per_char"), F.lit(False).alias("unlike")]
            return docs.select("doc_id", *none)
        rows = self.models.bits(docs.select("doc_id", "text"))
        least = F.array_min("bits")
        per_char = F.transform("bits", lambda b: (b - least) / F.col("n_symbols"))
        total = F.aggregate(per_char, F.lit(0.0), lambda s, b: s + F.exp(-b * self.sharpness))
        names, usual = F.array(*map(F.lit, langs)), F.array(*[F.lit(self.usual.get(x, float("inf"))) for x in langs])
        at, some = F.array_position("bits", least).cast("int"), F.col("n_symbols") > 0
        bits = F.when(some, least / F.col("n_symbols"))
        unlike = some & (least > UNLIKE * F.element_at(usual, at) * F.col("n_symbols") + SPARE_BITS)
        known = some & ~unlike if reject else some
        return rows.select(
            "doc_id", F.when(known, F.element_at(names, at)).otherwise("und").alias("lang_pred"), F.when(known, 1 / total).otherwise(0.0).alias("score"),
            bits.alias("bits_per_char"), unlike.alias("unlike"),
        )


def train_language_id(docs: DataFrame) -> LanguageIdentifier:
    """Models of all languages that the non-null ``lang`` of ``docs`` names, from every such text.

    Every such text is also scored by models that have not counted it, to
    calibrate scores.  Null texts teach nothing.  Without any labelled letter,
    every text is ``und``.
    """
    labelled = docs.where("lang is not null and text is not null").select("lang", "text")
    # Copies of a text share a half, so that no model has seen what it is tried on.
    half = F.when(F.pmod(F.xxhash64("text"), F.lit(2)) == 0, "first").otherwise("second")
    labelled = labelled.withColumn("half", half)
    grams = keep(_gram_counts(labelled), "language_grams")
    langs = [r.lang for r in grams.select("lang").distinct().orderBy("lang").collect()]
    models = LanguageModels(grams, "n", langs)
    if not langs:
        return LanguageIdentifier(models, 1.0, {})

    texts = labelled.select("half", "lang", F.xxhash64("text").alias("key"), "text")
    first, second = (
        LanguageModels(grams, other, langs).bits(texts.where(F.col("half") == half)) for half, other in (("first", "second"), ("second", "first"))
    )
    tried = first.union(second).where("n_symbols > 0")
    tried = tried.groupBy("key").agg(F.min_by(F.struct("lang", "n_symbols", "bits"), "lang").alias("row")).select("row.*")
    return LanguageIdentifier(models, *calibrate(tried, langs))
