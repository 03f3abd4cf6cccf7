"""Rank documents by the words they share with a set of search items.

Documents are searched where they lie: a task indexes some megabytes of text
at a time, answers every item from that index and keeps the best documents so
far, so only ``k`` rows an item leave a task and no text is shuffled.

Within an index an item's terms are split by the length of their lists.  The
short lists are added up first, term at a time.  Their sums then act as one
more list beside the long ones, with the same bounds: blocks of documents are
visited in order, and a block is skipped when the most that all lists can give
in it is below the item's ``k``-th best score.  In blocks that remain, the long
lists are looked up only for documents that can still get there.

All figures are integers, so equal documents have equal scores on any cluster.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tracklake.llm.tables import keep

#: Text indexed at once in a task.
INDEX_BYTES = 1 << 24
#: Text split into terms at once, of which a very long document has many.
PIECE_BYTES = 1 << 20
#: Terms of items searched in one pass over the documents; more items take more passes.
MAX_TERMS = 500_000
#: Documents whose bounds are taken together.
BLOCK = 64
#: Blocks looked at before the bar is raised.
RUN = 16
#: A list is long when it holds more than one in so many documents.
LONG = 32

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: ASCII letters and digits and all other characters beyond ASCII make up terms.
BREAK = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
_TERM_BYTES = bytes(c if c >= 128 or chr(c).isalnum() else 32 for c in range(256)).translate(
    bytes.maketrans(UPPER.encode(), LOWER.encode())
)


def terms_of(text: Column) -> Column:
    """The terms of a text, with repeats; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BREAK), "")


class _TermIds(dict):
    """Number of each known term, -1 for all others."""

    def __missing__(self, term: bytes) -> int:
        return -1


def _term_ids(text: bytes, ids: _TermIds) -> Iterator[np.ndarray]:
    """Numbers of a text's terms, piece by piece."""
    text = text.translate(_TERM_BYTES)
    begin = 0
    while begin < len(text):
        end = text.find(b" ", begin + PIECE_BYTES) if begin + PIECE_BYTES < len(text) else len(text)
        end = len(text) if end < 0 else end
        found = text[begin:end].split()
        yield np.fromiter(map(ids.__getitem__, found), np.int64, len(found))
        begin = end


class _Postings:
    """How often each known term occurs in each of some documents, ordered by term, then document."""

    def __init__(self, texts: list[list[np.ndarray]], n_terms: int):
        self.lengths = [sum(map(len, parts)) for parts in texts]
        doc = np.repeat(np.arange(len(texts)), self.lengths)
        term = np.concatenate([np.empty(0, np.int64), *[part for parts in texts for part in parts]])
        known = term >= 0
        pairs, self.tf = np.unique(term[known] * len(texts) + doc[known], return_counts=True)
        self.term, self.doc = np.divmod(pairs, max(len(texts), 1))
        self.begin = np.searchsorted(self.term, np.arange(n_terms + 1))


def _indexes(batches: Iterator[pa.RecordBatch], ids: _TermIds) -> Iterator[tuple[list, _Postings]]:
    """Runs of about ``INDEX_BYTES`` of text as (document ids, postings)."""
    docs, texts, size = [], [], 0
    for batch in batches:
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").cast(pa.binary())):
            value = text.as_py() or b""
            docs.append(doc)
            texts.append(list(_term_ids(value, ids)))
            size += len(value)
            if size >= INDEX_BYTES:
                yield docs, _Postings(texts, len(ids))
                docs, texts, size = [], [], 0
    if docs:
        yield docs, _Postings(texts, len(ids))


def _corpus_figures(docs: DataFrame, ids: _TermIds) -> tuple[int, int, np.ndarray]:
    """Documents with a term, terms of all documents, and the documents that hold each known term."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(ids) + 2, np.int64)
        for _, postings in _indexes(batches, ids):
            total[:-2] += np.diff(postings.begin)
            total[-2:] += [sum(n > 0 for n in postings.lengths), sum(postings.lengths)]
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "n"])

    found = docs.mapInArrow(rows, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    total = np.zeros(len(ids) + 2, np.int64)
    total[found["term"].to_numpy()] = found["n"].to_numpy()
    return int(total[-2]), int(total[-1]), total[:-2]


class _Best:
    """The ``k`` best documents of one item so far: highest score first, ties by id, documents without id last."""

    def __init__(self, k: int):
        self.k, self.rows, self.bar = k, [], 1

    def add(self, docs: list, at: np.ndarray, scores: np.ndarray) -> None:
        good = np.flatnonzero(scores >= self.bar)
        if len(good) > self.k:  # nothing below the k-th best of these can stay
            good = good[scores[good] >= np.partition(scores[good], -self.k)[-self.k]]
        if len(good):
            self.rows += [(-int(scores[i]), docs[at[i]] is None, docs[at[i]] or 0) for i in good]
            self.rows = sorted(self.rows)[: self.k]
            self.bar = -self.rows[-1][0] if len(self.rows) == self.k else 1


class _Index:
    """Impacts of the known terms in some documents, with their largest values by block."""

    def __init__(self, docs: list, postings: _Postings, weights: np.ndarray, n_docs: int, n_terms: int):
        self.docs, self.doc, self.begin = docs, postings.doc, postings.begin
        length = np.array([10 + 90 * n * n_docs // n_terms for n in postings.lengths], np.int64)
        self.impact = weights[postings.term] * (1_000_000_000 * postings.tf // (1000 * postings.tf + 8 * length[postings.doc]))
        self.long = np.diff(self.begin) > len(docs) / LONG
        self.row = np.cumsum(self.long) - 1
        self.blocks = -(-len(docs) // BLOCK)
        self.top = np.zeros((int(self.long.sum()), self.blocks), np.int64)
        of_long = self.long[postings.term]
        np.maximum.at(self.top, (self.row[postings.term[of_long]], self.doc[of_long] // BLOCK), self.impact[of_long])

    def _look_up(self, term: int, docs: np.ndarray) -> np.ndarray:
        mine = slice(self.begin[term], self.begin[term + 1])
        at = np.minimum(np.searchsorted(self.doc[mine], docs), mine.stop - mine.start - 1)
        return np.where(self.doc[mine][at] == docs, self.impact[mine][at], 0)

    def search(self, terms: np.ndarray, best: _Best) -> None:
        """Add this index's best documents for ``terms`` to ``best``."""
        sums = np.zeros(self.blocks * BLOCK, np.int64)
        for term in terms[~self.long[terms]]:
            mine = slice(self.begin[term], self.begin[term + 1])
            sums[self.doc[mine]] += self.impact[mine]  # a list names each document once
        long = terms[self.long[terms]]
        tops = self.top[self.row[long]]
        rest = tops.sum(axis=0)
        bound = sums.reshape(-1, BLOCK).max(axis=1) + rest
        open_blocks = np.flatnonzero(bound >= best.bar)
        while len(open_blocks):
            run, open_blocks = open_blocks[:RUN], open_blocks[RUN:]
            docs = (run[:, None] * BLOCK + np.arange(BLOCK)).ravel()
            docs = docs[docs < len(self.docs)]
            scores, left = sums[docs], rest[docs // BLOCK]
            for term, top in zip(long, tops):
                able = scores + left >= best.bar
                docs, scores, left = docs[able], scores[able], left[able]
                scores = scores + self._look_up(term, docs)
                left = left - top[docs // BLOCK]
            best.add(self.docs, docs, scores)
            open_blocks = open_blocks[bound[open_blocks] >= best.bar]


def _search(docs: DataFrame, wanted: pa.Table, id_type: str, k: int) -> DataFrame:
    """The ``k`` best documents of each task for the items in ``wanted`` (``item_id``, ``term``)."""
    item_ids = wanted["item_id"].combine_chunks().unique()
    item = {value: n for n, value in enumerate(item_ids.to_pylist())}
    ids = _TermIds()
    pairs = np.array([(item[i], ids.setdefault(term.encode(), len(ids))) for i, term in zip(wanted["item_id"].to_pylist(), wanted["term"].to_pylist())])
    n_docs, n_terms, held = _corpus_figures(docs, ids)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held], np.int64)
    pairs = pairs[held[pairs[:, 1]] > 0]
    terms_by_item = [pairs[pairs[:, 0] == n, 1] for n in range(len(item_ids))]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(k) for _ in terms_by_item]
        for found, postings in _indexes(batches, ids):
            if n_terms:
                index = _Index(found, postings, weights, n_docs, n_terms)
                for terms, b in zip(terms_by_item, best):
                    index.search(terms, b)
        out = [(n, None if no_id else doc, -score) for n, b in enumerate(best) for score, no_id, doc in b.rows]
        at, doc_ids, scores = zip(*out) if out else ((), (), ())
        yield pa.RecordBatch.from_arrays(
            [item_ids.take(pa.array(at, pa.int64())), pa.array(doc_ids, pa.int64()), pa.array(scores, pa.int64())], ["item_id", "doc_id", "score"]
        )

    return docs.mapInArrow(rows, f"item_id {id_type}, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-scoring documents for each item: ``item_id``, ``rank``, ``doc_id``, ``score``.

    Both tables have a ``text``; terms are its runs of letters and digits, with
    A-Z in lower case, and of characters beyond ASCII.  A document's score sums
    over the item's distinct terms a weight, higher for terms that fewer
    documents hold, times a share that grows with the term's occurrences and
    falls with the document's length.  Equal scores rank by ascending
    ``doc_id``, documents without one last.

    Documents without any term are found by nothing and do not count.  Items
    without terms, or whose terms no document holds, have no rows.  Items that
    share an ``item_id`` are searched as one.  Repeated documents are ranked
    each on its own.  Other columns have no influence.

    Items are searched in passes of about ``MAX_TERMS`` terms each, so what
    tasks know of them stays bounded however many there are.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    wanted = keep(items.select("item_id", F.explode(terms_of(F.col("text"))).alias("term")).distinct(), "search_terms")
    id_type = wanted.schema["item_id"].dataType.simpleString()
    passes = -(-wanted.count() // MAX_TERMS)
    found = None
    for n in range(passes):
        block = wanted.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == n).toArrow()
        if len(block):
            part = _search(docs, block, id_type, k)
            found = part if found is None else found.union(part)
    if found is None:
        found = wanted.select("item_id", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score")).limit(0)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")
