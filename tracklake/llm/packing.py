"""Pack tokenized documents into sequences of fixed length.

Documents longer than a sequence are cut; every other piece stays whole.  A
piece goes where the sum, over all residual gaps, of the squared number of
open sequences with that gap becomes smallest.  That rule keeps the gaps
varied, so that later pieces of any length find one that they fill exactly.

Pieces are dealt at random over groups of bounded size, packed side by side.
Each group hands its unfinished sequences, as blocks, to a second pass over
fewer groups, so the loss does not grow with the number of groups.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm.tables import keep

MAX_CACHED_WORDS = 1_000_000


class _WordTokens(dict):
    """Token ids, as little-endian 32-bit integers, of strings without spaces and line breaks.

    Only for tokenizers that drop white space and never join across it: there
    a text's ids are those of its words, one after another.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks already use every core
        self.tokenizer = Tokenizer.from_file(path)

    def text_ids(self, text: str) -> bytes:
        words = text.replace("\n", " ").split(" ")
        if len(self) > MAX_CACHED_WORDS:  # the words met first are the common ones
            for word in list(self)[MAX_CACHED_WORDS // 2:]:
                del self[word]
        new = {word for word in words if word not in self}
        if new:
            split = [(word, *self._split(word)) for word in new]
            self._encode([part for part in {part for _, *parts in split for part in parts} if part not in self])
            for word, core, mark in split:
                self[word] = self[core] + self[mark]
        return b"".join(map(self.__getitem__, words))

    @staticmethod
    def _split(word: str) -> tuple[str, str]:
        """A plain word and the punctuation after it, which the tokenizer always separates; case is dropped."""
        core = word.rstrip(".,!?;:")
        # Lower case may end in a mark of its own (as that of a dotted capital I does), which joins the punctuation.
        if not core or not core.lower()[-1].isalpha():
            return word, ""
        return core.lower() if core.isascii() else core, word[len(core):]

    def _encode(self, words: list[str]) -> None:
        """One text of all words is far quicker than a text each; offsets tell whose a token is."""
        ends = np.cumsum([len(word) + 1 for word in words])
        found = self.tokenizer.encode(" ".join(words), add_special_tokens=False)
        ids = np.array(found.ids, "<u4").tobytes()
        owner = np.searchsorted(ends, np.array([start for start, _ in found.offsets], np.int64), side="right")
        cuts = (4 * np.searchsorted(owner, np.arange(len(words) + 1))).tolist()
        for word, begin, end in zip(words, cuts, cuts[1:]):
            self[word] = ids[begin:end]


@cache
def _word_tokens(path: str) -> _WordTokens:
    """One cache for all tasks that a Python worker runs."""
    return _WordTokens(path)


def token_pieces(docs: DataFrame, tokenizer_file: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """Every document's ids and a closing ``end_id``, cut into pieces of at most ``length``.

    Columns: ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids``
    (little-endian unsigned 32-bit integers).  A null text is an empty one: its
    only piece holds just the closing id.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, end = _word_tokens(tokenizer_file), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            row, piece, ids, size = [], [], [], 0
            for i, text in enumerate(batch.column("text")):
                whole = tokens.text_ids(text.as_py() or "") + end
                for k, at in enumerate(range(0, len(whole), 4 * length)):
                    row.append(i), piece.append(k), ids.append(whole[at:at + 4 * length])
                size += len(whole)
                if size > 1 << 23 or i == batch.num_rows - 1:
                    start = np.array(piece, np.int64) * length
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(row)), pa.array(piece, pa.int32()), pa.array(start),
                         pa.array([len(x) // 4 for x in ids], pa.int64()), pa.array(ids, pa.binary())],
                        ["doc_id", "piece", "start", "length", "ids"],
                    )
                    row, piece, ids, size = [], [], [], 0

    docs = docs.select("doc_id", "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(cut, f"doc_id {id_type}, piece int, start long, length long, ids binary")


def place(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Bin and offset of each item, by the sum-of-squares rule; ties go to the smallest gap."""
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    count = np.zeros(capacity + 1, np.int64)
    bins, offsets, made = np.zeros(len(sizes), np.int64), np.zeros(len(sizes), np.int64), 0
    for i, size in enumerate(sizes.tolist()):
        # Change of the sum, halved, for each gap from ``size`` up; a full sequence counts for nothing.
        change = count[: capacity + 1 - size] - count[size:] + 1
        change[0] = -count[size]
        change[count[size:] == 0] = capacity * len(sizes)
        change[-1] = count[capacity - size] + (size < capacity)  # a new sequence
        gap = int(change.argmin()) + size
        if gap == capacity:
            bins[i], made = made, made + 1
        else:
            bins[i] = open_bins[gap].pop()
            count[gap] -= 1
        offsets[i] = capacity - gap
        if gap > size:
            open_bins[gap - size].append(int(bins[i]))
            count[gap - size] += 1
    return bins, offsets


def _placed(items: DataFrame, capacity: int, group_size: int, total: int) -> DataFrame:
    """``bin`` and ``at`` for each item (``size``), packed in groups of about ``group_size``."""
    groups = max(1, -(-total // group_size))

    def pack(table: pa.Table) -> pa.Table:
        table = table.sort_by([("size", "descending"), ("key", "ascending")])
        bins, offsets = place(table["size"].to_numpy(), capacity)
        bins += table["group"][0].as_py() << 32
        return table.append_column("bin", pa.array(bins)).append_column("at", pa.array(offsets))

    grouped = items.withColumn("group", F.pmod("key", F.lit(groups)))
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in grouped.schema) + ", bin long, at long"
    return grouped.groupBy("group").applyInArrow(pack, schema).drop("group")


def pack_pieces(pieces: DataFrame, capacity: int = 4096, group_size: int = 50_000) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length`` (1 to ``capacity``).

    Sequences are filled without gaps from offset 0.  Repeated rows are packed
    each on their own.  Other columns pass through.  No pieces, no rows.
    """
    whole = F.struct(*pieces.columns).alias("row")
    rows = keep(pieces.select(whole, F.col("length").alias("size"), F.monotonically_increasing_id().alias("row_no")), "pieces")
    # Only sizes go through the groups; rows, which may carry token ids, join their places at the end.
    sizes = rows.select("row_no", F.xxhash64("row_no").alias("key"), "size")
    first = keep(_placed(sizes, capacity, group_size, rows.count()), "packed_pieces")
    fill = first.groupBy("bin").agg(F.sum("size").alias("size"))
    partly = fill.where(F.col("size") < capacity).select(F.col("bin").alias("block"), F.xxhash64("bin").alias("key"), "size")
    partly = keep(partly, "open_sequences")
    second = _placed(partly, capacity, group_size, partly.count())
    moved = second.select(F.col("block").alias("bin"), (-1 - F.col("bin")).alias("joined"), F.col("at").alias("shift"))
    places = first.join(moved, "bin", "left").select(
        "row_no", F.coalesce("joined", "bin").alias("sequence_id"), (F.col("at") + F.coalesce("shift", F.lit(0))).alias("offset")
    )
    return rows.select("row_no", "row").join(places, "row_no").select("row.*", "sequence_id", "offset")
