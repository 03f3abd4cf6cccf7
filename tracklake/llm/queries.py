"""Ready-to-run corpus queries over a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.byte_bpe import decode_ids, encode_texts
from tracklake.llm.html_wrappers import extract_main_text
from tracklake.llm.language_id import train_language_id
from tracklake.llm.lexical_search import search_documents
from tracklake.llm.line_dedup import dedup_lines
from tracklake.llm.ngram_join import near_duplicates
from tracklake.llm.packing import pack_pieces, token_pieces
from tracklake.llm.passage_quality import train_passage_quality
from tracklake.llm.quality_rules import quality_rules
from tracklake.llm.tables import corpus_table
from tracklake.llm.toxicity import train_toxicity
from tracklake.llm.vector_tree import nearest_neighbours
from tracklake.llm.warc import build_index, find_captures, read_records, write_archives
from tracklake.session import run_dir


def document_quality_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, counting-rule failures and the likelihood-ratio verdict of every document."""
    return quality_rules(corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "labels")).drop("row")


def line_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier line of the corpus."""
    return dedup_lines(corpus_table(spark, base_dir, "documents"))


def _fold(parts: int) -> Column:
    return F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), F.lit(parts))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document; labels of one fold of three are held out."""
    docs, labels = corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "labels")
    scores = train_toxicity(docs, labels.where(_fold(3) != 1)).score(docs)
    return scores.select("doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document with its number of distinct 4-word shingles and its group of near copies."""
    return near_duplicates(corpus_table(spark, base_dir, "documents"), n=4, threshold=0.85).drop("text_key", "group_id")


def packed_documents(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """All documents as token pieces, packed into sequences of 4096."""
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = token_pieces(corpus_table(spark, base_dir, "documents"), file)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """A quality score for every document; labels of one fold of four are held out."""
    docs, labels = corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "labels")
    scores = train_passage_quality(docs, labels.where(_fold(4) != 2)).score(docs)
    return scores.select("doc_id", (_fold(4) == 2).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest of all embeddings for every twentieth one."""
    vectors = corpus_table(spark, base_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def encoded_documents(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to."""
    file = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    rows = decode_ids(encode_texts(corpus_table(spark, base_dir, "documents"), file), file)
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return rows.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(listed, 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive all pages, then find each by its URL in the index and read it back."""
    pages, folder = corpus_table(spark, base_dir, "pages"), run_dir(spark, "archives")
    directory = build_index(write_archives(pages, folder), folder)
    found = read_records(find_captures(pages, directory, folder), folder)
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every page and its length."""
    return extract_main_text(corpus_table(spark, base_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def benchmark_matches(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item."""
    return search_documents(corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "benchmark"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document; labels of one fold of four are held out."""
    docs = corpus_table(spark, base_dir, "documents")
    found = train_language_id(docs.where(_fold(4) != 2)).predict(docs)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score", "bits_per_char", "unlike")
