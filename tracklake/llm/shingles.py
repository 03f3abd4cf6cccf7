"""Hashed word shingles of many texts at once, with numpy.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased.
A word's hash is a difference of running sums over the bytes around it, so
hashing costs a few passes over the bytes and no Python loop over words.  Sums
run over ``PIECE_BYTES`` at a time, cut between words, which bounds the memory
that a very long text takes.  Shingles are 64-bit hashes and the same on every
executor.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 16
BATCH_BYTES = 1 << 20
PIECE_BYTES = 1 << 18
HASH_BITS = 57
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_LETTERS = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LETTERS[65:91] = _LETTERS[97:123]


def _powers(base: int, count: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(count - 1, base, np.uint64)]))


@cache
def _piece_powers() -> tuple[np.ndarray, np.ndarray]:
    return _powers(int(_BASE), 2 * PIECE_BYTES), _powers(int(_INVERSE), 2 * PIECE_BYTES)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def _hashes_of_piece(piece: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    solid = np.concatenate([[False], ~_SPACE[piece], [False]])
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _piece_powers()
    if len(piece) > len(up):  # one word longer than a piece
        up, down = _powers(int(_BASE), len(piece)), _powers(int(_INVERSE), len(piece))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_LETTERS[piece] * up[: len(piece)], dtype=np.uint64)])
    return starts, _mixed((sums[ends] - sums[starts]) * down[starts])


def word_hashes(buffer: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start of each word in ``buffer`` and its hash."""
    starts, hashes, begin = [np.empty(0, np.int64)], [np.empty(0, np.uint64)], 0
    while begin < len(buffer):
        end, step = min(begin + PIECE_BYTES, len(buffer)), PIECE_BYTES
        while end < len(buffer) and not _SPACE[buffer[end]]:
            space = np.flatnonzero(_SPACE[buffer[end:end + step]])
            end, step = (end + int(space[0]), step) if len(space) else (min(end + step, len(buffer)), 2 * step)
        found, values = _hashes_of_piece(buffer[begin:end])
        starts.append(found + begin)
        hashes.append(values)
        begin = end
    return np.concatenate(starts), np.concatenate(hashes)


def shingles(units: list[bytes], size: int, short: bool) -> tuple[np.ndarray, np.ndarray]:
    """Unit number and hash of each distinct shingle of ``size`` words, ordered by both.

    With ``short``, a unit of fewer words has its whole word sequence as its
    one shingle; otherwise, and without words, it has none.
    """
    lengths = np.fromiter(map(len, units), np.int64, len(units)) + 1
    first = np.concatenate([[0], np.cumsum(lengths)])
    starts, words = word_hashes(np.frombuffer(b"\n".join([*units, b""]), np.uint8))
    unit = np.searchsorted(first, starts, side="right") - 1
    count = np.bincount(unit, minlength=len(units))
    hashes = np.zeros(len(words), np.uint64)
    for k in range(min(size, len(words))):
        hashes[: len(words) - k] = hashes[: len(words) - k] * _BASE + words[k:]
    whole = np.zeros(len(words), bool)
    whole[: max(0, len(words) - size + 1)] = unit[: max(0, len(words) - size + 1)] == unit[size - 1:]
    found_unit, found = unit[whole], hashes[whole]
    if short:
        begin = np.cumsum(count) - count
        few = np.flatnonzero((count > 0) & (count < size))
        total = count[few].astype(np.uint64)
        for k in range(size - 1):
            here = k < count[few]
            total[here] = total[here] * _BASE + words[begin[few][here] + k]
        found_unit, found = np.concatenate([found_unit, few]), np.concatenate([found, total])
    found = _mixed(found)
    order = np.lexsort((found, found_unit))
    found_unit, found = found_unit[order], found[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (found_unit[1:] != found_unit[:-1])
    return found_unit[new], found[new]


def batches_of(column: pa.ChunkedArray | pa.Array) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a text column into runs of about ``BATCH_BYTES``; a null is an empty text."""
    begin, run, size = 0, [], 0
    for i, text in enumerate(column.cast(pa.binary())):
        value = text.as_py() or b""
        run.append(value)
        size += len(value)
        if size >= BATCH_BYTES:
            yield begin, run
            begin, run, size = i + 1, [], 0
    if run:
        yield begin, run


def bucket_counts(docs: DataFrame, size: int) -> np.ndarray:
    """How many shingles of all texts fall in each of ``BUCKETS`` hash buckets."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for _, texts in batches_of(batch.column(0)):
                total += np.bincount((shingles(texts, size, True)[1] % np.uint64(BUCKETS)).astype(np.int64), minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some.astype(np.int32)), pa.array(total[some])], ["bucket", "n"])

    rows = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toPandas()
    total = np.zeros(BUCKETS, np.int64)
    total[rows["bucket"].to_numpy(int)] = rows["n"].to_numpy(int)
    return total


def ranks_of(counts: np.ndarray) -> np.ndarray:
    """Binary order of magnitude of each bucket's count: rare shingles sort first."""
    return np.floor(np.log2(counts + 1)).astype(np.uint64)


def ordered(unit: np.ndarray, hashes: np.ndarray, ranks: np.ndarray) -> np.ndarray:
    """Positive sort keys of the shingles, rarest first within each unit."""
    keys = (ranks[hashes % np.uint64(BUCKETS)] << np.uint64(HASH_BITS)) | (hashes >> np.uint64(64 - HASH_BITS))
    return keys[np.lexsort((keys, unit))].astype(np.int64)
