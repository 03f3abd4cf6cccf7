"""Line dedup and the n-gram join against brute force over all pairs."""

from __future__ import annotations

import glob
import re
import subprocess
import sys
import time

import numpy as np

from corpus_pipeline import keep_one_of_each_group
from tracklake.llm import ngram_join
from tracklake.llm.line_dedup import dedup_lines, repeated_lines
from tracklake.llm.ngram_join import near_duplicates
from tracklake.llm.shingles import PIECE_BYTES, word_hashes
from tracklake.llm.tables import keep
from tracklake.session import shared_dir

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_set(text: str | None, n: int, short: bool) -> frozenset:
    words = [w for w in re.split("[\x20\x09-\x0d]+", (text or "").translate(UPPER)) if w]
    found = frozenset(tuple(words[i:i + n]) for i in range(len(words) - n + 1))
    return found or frozenset([tuple(words)] if short and words else [])


def similar(a: frozenset, b: frozenset, percent: int) -> bool:
    return bool(a) and 100 * len(a & b) >= percent * len(a | b)


def test_near_duplicates_equal_brute_force(odd_docs, odd_texts):
    sets = [(i, shingle_set(t, 4, True)) for i, t in odd_texts]
    group = list(range(len(sets)))
    for x, (_, a) in enumerate(sets):
        for y, (_, b) in enumerate(sets[:x]):
            if similar(a, b, 85):
                group = [group[y] if g == group[x] else g for g in group]
    lowest = {g: min((i for (i, _), h in zip(sets, group) if h == g and i is not None), default=None) for g in group}
    want = sorted((str(i), len(s), str(lowest[g])) for (i, s), g in zip(sets, group))
    rows = near_duplicates(odd_docs, 4, 0.85).collect()
    assert sorted((str(r.doc_id), r.n_shingles, str(r.component_id)) for r in rows) == want


def test_one_row_of_each_group_stays(spark):
    a, b, c = ("".join(f"{x}{k} " for k in range(40)) for x in "abc")
    rows = [(1, a), (1, a), (1, a + "end"), (2, a), (None, b), (None, b), (None, c), (3, c), (4, ""), (4, ""), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    kept = [(r.doc_id, (r.text or "")[:1]) for r in keep_one_of_each_group(spark, docs, "").collect()]
    assert sorted(kept, key=str) == [(1, "a"), (3, "c"), (4, ""), (4, ""), (5, ""), (None, "b")]


def test_repeated_lines_equal_brute_force(odd_docs, odd_texts):
    lines = sorted({(i if i is not None else -1, k, line) for i, t in odd_texts if t for k, line in enumerate(t.split("\n"))})
    sets = [(i, k, shingle_set(line, 5, True)) for i, k, line in lines]
    want = {(i, k) for x, (i, k, a) in enumerate(sets) if any(similar(a, b, 80) for *_, b in sets[:x])}
    got = {(r.doc_id if r.doc_id is not None else -1, r.line_no) for r in repeated_lines(odd_docs).collect()}
    assert got == want and want


def test_copies_of_short_lines_go(spark):
    docs = spark.createDataFrame([(1, "All rights reserved.\n\nOne"), (2, "Two\n\nall rights  reserved."), (3, "rights reserved.\nTwo")], "doc_id long, text string")
    assert {r.doc_id: r.text for r in dedup_lines(docs).collect()} == {1: "All rights reserved.\n\nOne", 2: "Two\n", 3: "rights reserved."}


def test_lines_are_compared_without_python_workers(odd_docs, monkeypatch):
    monkeypatch.delattr(type(odd_docs), "mapInArrow")
    monkeypatch.delattr(type(odd_docs), "mapInPandas")
    assert repeated_lines(odd_docs).count() > 0


def test_only_ascii_letters_lose_their_case(spark):
    rows = [(1, "\u00c9t\u00e9 A b"), (2, " \u00c9T\u00e9\ta  B\r"), (3, "\u00e9t\u00e9 a b")]
    found = repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"))
    assert [r.doc_id for r in found.collect()] == [2]


def test_dedup_keeps_rows_and_columns(odd_docs):
    out = dedup_lines(odd_docs)
    assert out.columns == [*odd_docs.columns, "n_removed"] and out.count() == odd_docs.count()
    texts = {r.doc_id: r.text for r in out.collect()}
    assert texts[11] is None and texts[12] == "" and texts[5] == "" and texts[3]


def test_long_texts_take_bounded_memory():
    """A text of 12 MB in a process of its own; its shingles and words take a few hundred megabytes, not a gigabyte."""
    code = (
        "import resource; from tracklake.llm.shingles import shingles; text = b'some words and more of them ' * 430_000; "
        "before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss; assert len(shingles([text], 5, True)[1]) == 6; "
        "print((resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before) // 1024)"
    )
    assert int(subprocess.run([sys.executable, "-c", code], capture_output=True, text=True, check=True).stdout) < 400


def test_words_cut_between_pieces():
    text = b"ab cd " + b"q" * (3 * PIECE_BYTES) + b" ab " + b"x " * PIECE_BYTES + b"cd"
    starts, hashes = word_hashes(np.frombuffer(text, np.uint8))
    assert len(starts) == 5 + PIECE_BYTES and hashes[0] == hashes[3] and hashes[1] == hashes[-1] and len(set(hashes.tolist())) == 4


def test_no_documents(no_docs):
    assert near_duplicates(no_docs).count() == 0
    assert dedup_lines(no_docs).count() == 0


def test_a_kept_table_leaves_no_shuffle_files(spark):
    def shuffles() -> set[str]:
        blocks = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllBlocks()
        return {name for name in blocks.mkString(" ").split() if name.startswith("shuffle_")}

    before = shuffles()
    counts = keep(spark.range(10_000).selectExpr("id % 1000 as k").repartition(7, "k").groupBy("k").count(), "counts")
    end = time.monotonic() + 10
    while shuffles() - before and time.monotonic() < end:
        time.sleep(0.1)
    assert not shuffles() - before and counts.count() == 1000


def test_compared_ngrams_are_deleted_before_the_next(spark, odd_docs, monkeypatch):
    folders = f"{shared_dir(spark).removeprefix('file:')}/tracklake/*_fragments/*"
    found, fragments = [], ngram_join._fragments
    monkeypatch.setattr(ngram_join, "_fragments", lambda *args: found.append(glob.glob(folders)) or fragments(*args))
    near_duplicates(odd_docs, 4, 0.85)
    assert found == [[], [], []]
