"""Turn raw documents into packed training sequences, one stage after another.

Each stage takes ``(spark, docs, base_dir)`` and works on all that the stage
before it kept.  All but the last return documents with their columns; ``run``
writes every stage's result and starts the next one from it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tracklake.llm.line_dedup import dedup_lines
from tracklake.llm.ngram_join import near_duplicates
from tracklake.llm.packing import pack_pieces, token_pieces
from tracklake.llm.quality_rules import quality_rules
from tracklake.llm.tables import corpus_table, keep
from tracklake.llm.toxicity import train_toxicity

TOXIC = 0.7


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    return quality_rules(docs, corpus_table(spark, base_dir, "labels")).where("kept").select("row.*")


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is ``TOXIC`` or more."""
    model = train_toxicity(corpus_table(spark, base_dir, "documents"), corpus_table(spark, base_dir, "labels"))
    return model.score(docs, with_row=True).where(F.col("score") < TOXIC).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier line, and documents of which nothing is left."""
    rows = dedup_lines(docs)
    rows = rows.where((F.col("n_removed") == 0) | F.col("text").rlike(r"\S")).drop("n_removed")
    return rows.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one row of each group of near copies, that with the smallest doc_id; texts without words all stay."""
    rows = keep(docs.withColumn("row_no", F.monotonically_increasing_id()), "numbered_documents")
    groups = near_duplicates(rows).where("group_id is not null").select("text_key", "group_id").distinct()
    place = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key", "row_no")
    first = rows.select("doc_id", F.xxhash64("text").alias("text_key"), "row_no").groupBy("text_key").agg(F.min(place).alias("first"))
    first = first.join(groups, "text_key").groupBy("group_id").agg(F.min("first").alias("first"))
    chosen = rows.join(first.select("first.row_no"), "row_no", "left_semi")
    wordless = rows.where(~F.coalesce(F.col("text").rlike("[^\\x20\\x09-\\x0D]"), F.lit(False)))
    return chosen.select(docs.columns).union(wordless.select(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Token ids of all documents, each piece with its place in a sequence of 4096."""
    return pack_pieces(token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))


STAGES = [
    ("quality rules", keep_good_documents),
    ("toxicity", drop_toxic_documents),
    ("line dedup", drop_repeated_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """All stages over ``documents``; the last one's result."""
    docs = corpus_table(spark, base_dir, "documents")
    for k, (_, stage) in enumerate(STAGES[:-1]):
        docs = keep(stage(spark, docs, base_dir), f"corpus_stage_{k}")
    return STAGES[-1][1](spark, docs, base_dir)
