"""Byte-level BPE encoding and decoding from a file of ranked tokens.

A greedy search replaces the usual merging.  An Aho-Corasick automaton finds,
in one pass, the longest token that starts at each byte; bytes are mapped to
the characters of Latin-1, since it works on strings.  The encoder takes the
longest token that may follow the one before, tries shorter ones next, and
steps back where none fits, never to return to a position that failed.

A sequence of tokens is what merging would give exactly if every two
neighbours are: merged alone, they stay as they are.  Those answers are kept,
so each pair is merged once and a text costs time in proportion to its length.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

#: How a text is split before encoding; no token crosses these parts.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_KEPT = 900_000


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


class ByteBPE:
    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        import ahocorasick
        import regex

        self.ranks, self.split = ranks, regex.compile(pattern).findall
        self.token = {rank: token for token, rank in ranks.items()}
        self.size = {rank: len(token) for token, rank in ranks.items()}
        self.shorter = {rank: self._prefix(token) for token, rank in ranks.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in ranks.items():
            self.automaton.add_word(token.decode("latin-1"), (rank, len(token)))
        self.automaton.make_automaton()
        self.fits: dict[int, bool] = {}
        self.parts: dict[str, bytes] = {}

    def _prefix(self, token: bytes) -> int | None:
        """The longest other token that ``token`` starts with."""
        return next((self.ranks[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self.ranks), None)

    def _stay_apart(self, left: int, right: int) -> bool:
        text, border, never = self.token[left] + self.token[right], self.size[left], 1 << 62
        merge = lambda begin, end: self.ranks.get(text[begin:end], never)
        cuts = list(range(len(text) + 1))
        merges = [merge(i, i + 2) for i in range(len(text) - 1)]
        while merges and (lowest := min(merges)) < never:
            i = merges.index(lowest)
            if cuts[i + 1] == border:
                return False
            del cuts[i + 1], merges[i]
            if i < len(merges):
                merges[i] = merge(cuts[i], cuts[i + 2])
            if i:
                merges[i - 1] = merge(cuts[i - 1], cuts[i + 1])
        return len(cuts) == 3

    def encode_part(self, part: bytes) -> list[int]:
        """Token ids of one part of the split."""
        if part in self.ranks:
            return [self.ranks[part]]
        size, shorter, fits = self.size, self.shorter, self.fits
        longest = {}
        for end, (rank, length) in self.automaton.iter(part.decode("latin-1")):
            longest[end + 1 - length] = rank  # later ends are longer matches
        failed, ids, at, token, last = set(), [], 0, longest[0], None
        while at < len(part):
            while token is not None:
                if at + size[token] not in failed:
                    if last is None:
                        break
                    pair = last << 32 | token  # a plain number, which the garbage collector need not visit
                    fit = fits.get(pair)
                    if fit is None:
                        fit = fits[pair] = self._stay_apart(last, token)
                    if fit:
                        break
                token = shorter[token]
            if token is None:
                failed.add(at)
                token = ids.pop()
                at -= size[token]
                last = ids[-1] if ids else None
            else:
                ids.append(token)
                at += size[token]
                token, last = longest.get(at), token
        return ids

    def encode(self, text: str) -> np.ndarray:
        """Token ids of a whole text."""
        parts, known = self.split(text), self.parts
        for part in set(parts):
            if part not in known:
                known[part] = np.array(self.encode_part(part.encode()), np.int32).tobytes()
        ids = np.frombuffer(b"".join(map(known.__getitem__, parts)), np.int32)
        for kept in (known, self.fits):
            if len(kept) > MAX_KEPT:  # what was met first is common
                for key in list(kept)[MAX_KEPT // 2:]:
                    del kept[key]
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.token.__getitem__, ids))


@cache
def _codec(path: str, pattern: str) -> ByteBPE:
    """One codec for all tasks that a Python worker runs."""
    return ByteBPE(read_ranks(path), pattern)


def encode_texts(docs: DataFrame, ranks_file: str, pattern: str = PATTERN) -> DataFrame:
    """``doc_id`` and ``ids`` of every row's whole text; none for a null or empty text."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks_file, pattern)
        for batch in batches:
            begin, run, size = 0, [], 0
            for i, text in enumerate(batch.column("text"), 1):
                run.append(codec.encode(text.as_py() or ""))
                size += len(run[-1])
                if size > 1 << 20 or i == batch.num_rows:
                    ends = pa.array(np.cumsum([0, *map(len, run)]).astype(np.int32))
                    lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(run)))
                    yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(begin, len(run)), lists], ["doc_id", "ids"])
                    begin, run, size = i, [], 0

    docs = docs.select("doc_id", "text")
    return docs.mapInArrow(encode, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_ids(tokens: DataFrame, ranks_file: str, pattern: str = PATTERN) -> DataFrame:
    """Rows of ``doc_id`` and ``ids`` with ``bytes``, the text that the ids stand for; null ids give none."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks_file, pattern)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                texts = [codec.decode(ids.values.tolist() if ids.is_valid else []) for ids in part.column("ids")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.binary())], ["doc_id", "ids", "bytes"])

    tokens = tokens.select("doc_id", "ids")
    return tokens.mapInArrow(decode, f"doc_id {tokens.schema['doc_id'].dataType.simpleString()}, ids array<int>, bytes binary")
