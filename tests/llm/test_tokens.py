"""BPE against the reference library, and packing against its own rules."""

from __future__ import annotations

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tracklake.llm.byte_bpe import PATTERN, ByteBPE, decode_ids, encode_texts, read_ranks
from tracklake.llm.packing import pack_pieces, place, token_pieces


@pytest.fixture(scope="module")
def ranks_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def test_bpe_equals_merging(ranks_file):
    import tiktoken

    ranks, rng = read_ranks(ranks_file), random.Random(2)
    ours = ByteBPE(ranks)
    theirs = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    for letters in ("ab  \n\tcé漢字🙂'sST12.,!", "theainroes", "a"):
        for _ in range(100):
            text = "".join(rng.choice(letters) for _ in range(rng.randrange(300)))
            assert ours.encode(text).tolist() == theirs.encode_ordinary(text)


def test_round_trip(odd_docs, no_docs, ranks_file):
    rows = decode_ids(encode_texts(odd_docs, ranks_file), ranks_file).collect()
    got = sorted((str(r.doc_id), bytes(r.bytes).decode()) for r in rows)
    assert got == sorted((str(r.doc_id), r.text or "") for r in odd_docs.collect())
    assert encode_texts(no_docs, ranks_file).count() == 0


def test_marks_join_punctuation(spark):
    """Made-up words whose lower case ends in a combining dot."""
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    text = "a\u0130, b\u0130. \u0130! KAD\u0130, plain, e\u0301. x"
    (row,) = token_pieces(spark.createDataFrame([(1, text)], "doc_id long, text string"), file).collect()
    assert np.frombuffer(bytes(row.ids), "<u4").tolist() == [*Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids, 1]


def test_pieces_equal_whole_text_tokens(odd_docs):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, found = Tokenizer.from_file(file), {}
    for r in token_pieces(odd_docs.where("doc_id != 3"), file).orderBy("doc_id", "piece").collect():
        assert r.start == 4096 * r.piece and r.length == len(r.ids) // 4 <= 4096
        found.setdefault(r.doc_id, []).extend(np.frombuffer(bytes(r.ids), "<u4").tolist())
    for r in odd_docs.where("doc_id != 3").collect():
        assert found[r.doc_id] == [*tokenizer.encode(r.text or "", add_special_tokens=False).ids, 1]


def test_packing_is_gapless_and_tight(spark):
    rng = random.Random(3)
    sizes = [(i, 0, rng.choice([1, 7, 300, 900, 1500, 4096, rng.randrange(1, 4097)])) for i in range(3000)]
    pieces = spark.createDataFrame(sizes, "doc_id long, piece int, length long")
    packed = pack_pieces(pieces, group_size=500)
    used = 0
    for row in packed.groupBy("sequence_id").agg(F.sort_array(F.collect_list(F.struct("offset", "length"))).alias("parts")).collect():
        at = 0
        for part in row.parts:
            assert part.offset == at
            at += part.length
        assert at <= 4096
        used += 1
    assert packed.count() == 3000 and used <= 1.05 * sum(s[2] for s in sizes) / 4096 + 1
    assert pack_pieces(pieces.limit(0)).count() == 0


def test_a_gap_is_filled_exactly():
    bins, offsets = place(np.array([6, 5, 4, 5]), 10)
    assert bins.tolist() == [0, 1, 0, 1] and offsets.tolist() == [0, 0, 6, 5]


def test_packed_pieces_keep_their_columns(spark):
    """Repeated rows, and columns named like those that packing works with."""
    rows = [(k % 40, 0, 1 + 97 * k % 4096, bytes([k % 40]), -k) for k in range(200)]
    pieces = spark.createDataFrame(rows + rows[:7], "doc_id long, piece int, length long, ids binary, size long")
    pieces = pieces.withColumn("row_no", F.lit("x")).withColumn("key", F.lit(None).cast("string"))
    packed = pack_pieces(pieces, group_size=50)
    assert packed.columns == [*pieces.columns, "sequence_id", "offset"]
    assert sorted(map(str, packed.select(pieces.columns).collect())) == sorted(map(str, pieces.collect()))
