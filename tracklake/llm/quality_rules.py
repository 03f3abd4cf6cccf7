"""Keep or reject documents by counting rules and an n-gram likelihood ratio.

Two multinomials over hashed words and word pairs are counted: one over
documents that are trusted, one over the whole corpus.  A document's score is
the mean, over its n-grams, of ``log p_trusted - log p_corpus``; below
``min_ratio`` it is rejected.  Spam, lists of odd words and words in random
order have n-grams that trusted text lacks.  The decision is a fixed threshold,
so equal texts always share a verdict.

Everything is a DataFrame expression, and every trusted document counts.
Buckets grow with their number, so that each holds about as many n-grams, up to
``MAX_BITS``: every task holds a ratio for each bucket.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Words are separated by these characters only.
SPACE = "[\\x20\\x09-\\x0D]+"
SYMBOL = "[#*$%&|<>]"
#: Hash buckets for each trusted document; with more, most n-grams of good text look new, with fewer, bad ones hide among good ones.
BUCKETS_PER_TRUSTED = 40
#: At most 2 to this power buckets.  Fuller ones still tell good text from bad, since ratios are means over many n-grams.
MAX_BITS = 20
#: Ids of trusted documents go to every executor in lists of about this length, so that each takes little more than its own bytes.
IDS_PER_LIST = 64
#: With more trusted documents, texts are shuffled to the ids instead.
MAX_BROADCAST_IDS = 20_000_000
#: A task counts up to this many parts of the input, since each task hands on a count for nearly every bucket.
PARTS_PER_COUNT = 8
#: Share of the corpus in the trusted multinomial, which bounds what a single n-gram can cost.
CORPUS_SHARE = 0.1


def words_of(text: Column) -> Column:
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def _hashes(words: Column) -> Column:
    return F.transform(words, lambda w: F.xxhash64(w))


def _grams(h: str) -> Column:
    """Hashes of all words and of all pairs of neighbours; the last word's neighbour is the end."""
    return F.concat(F.col(h), F.transform(h, lambda x, i: F.xxhash64(x, F.get(h, i + 1))))


def _bucket(gram: Column, bits: int) -> Column:
    return F.shiftrightunsigned(gram, 64 - bits).cast("int")


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``, from word hashes ``h``: words inside a 3-word window that occurs twice or more.

    Hashed windows are sorted together with their positions, which makes equal
    ones neighbours: n log n for any text, and no work for texts whose windows
    all differ.  Each step is a column of its own so that none is computed twice.
    """
    window = lambda h, i: F.xxhash64(h, F.get("h", i + 1), F.get("h", i + 2))
    whole = F.slice("h", F.lit(1), F.greatest(F.size("h") - 2, F.lit(0)))
    df = df.withColumn("windows", F.transform(whole, window)).drop("h")

    placed = F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    some = F.size(F.array_distinct("windows")) < F.size("windows")
    df = df.withColumn("placed", F.when(some, placed)).drop("windows")

    as_next = F.zip_with("placed", F.slice("placed", F.lit(2), F.size("placed")), lambda a, b: a["h"].eqNullSafe(b["h"]))
    df = df.withColumn("as_next", F.when(F.col("placed").isNotNull(), as_next))
    as_previous = F.concat(F.array(F.lit(False)), F.col("as_next"))
    twice = F.zip_with("as_next", as_previous, lambda a, b: F.coalesce(a, F.lit(False)) | b)
    at = F.zip_with("placed", twice, lambda p, t: F.when(t, p["i"]))
    df = df.withColumn("at", F.when(F.col("placed").isNotNull(), F.sort_array(F.filter(at, lambda i: i.isNotNull()))))
    df = df.drop("placed", "as_next")

    steps = F.zip_with("at", F.slice("at", F.lit(2), F.size("at")), lambda a, b: F.least(F.coalesce(b - a, F.lit(3)), F.lit(3)))
    covered = F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("at")


def _with_trusted(docs: DataFrame, trusted_ids: DataFrame) -> DataFrame:
    """Add ``trusted``: true for documents of ``trusted_ids``, else null."""
    count = trusted_ids.count()
    lists = trusted_ids.groupBy(F.pmod(F.xxhash64("doc_id"), F.lit(count // IDS_PER_LIST + 1)).alias("list"))
    lists = lists.agg(F.collect_set("doc_id").alias("ids"))
    docs = docs.withColumn("list", F.pmod(F.xxhash64("doc_id"), F.lit(count // IDS_PER_LIST + 1)))
    docs = docs.join(F.broadcast(lists) if count <= MAX_BROADCAST_IDS else lists, "list", "left")
    return docs.withColumn("trusted", F.when(F.array_contains("ids", F.col("doc_id")), True)).drop("list", "ids")


def gram_ratios(docs: DataFrame, trusted_ids: DataFrame, bits: int) -> DataFrame:
    """One row with ``ratios``: log p_trusted - log p_corpus for each of ``2 ** bits`` buckets.

    Every document of ``trusted_ids`` counts.  Without any trusted text all ratios are 0.
    """
    cores = docs.sparkSession.sparkContext.defaultParallelism
    parts = docs.coalesce(max(cores, -(-docs.rdd.getNumPartitions() // PARTS_PER_COUNT)))
    hashed = _with_trusted(parts, trusted_ids).select(_hashes(words_of(F.col("text"))).alias("h"), "trusted")
    # Exploding a ready column is compiled, exploding an expression with a lambda is not.  Before a plain
    # explode, Spark would build each array once more, to filter out empty ones.
    grams = hashed.select(_grams("h").alias("grams"), "trusted").select(F.explode_outer("grams").alias("gram"), "trusted")
    counts = grams.groupBy(_bucket(F.col("gram"), bits).alias("bucket")).agg(F.count(F.lit(1)).alias("n"), F.count("trusted").alias("t"))
    every = docs.sparkSession.range(1 << bits).select(F.col("id").cast("int").alias("bucket"))
    both = every.join(counts, "bucket", "left").na.fill(0, ["n", "t"])
    rows = both.agg(
        F.sort_array(F.collect_list(F.struct("bucket", "n", "t"))).alias("rows"),
        F.sum("n").alias("all_n"), F.sum("t").alias("all_t"),
    )
    lift = lambda r: (r["t"] / F.col("all_t")) / (r["n"] / F.col("all_n"))
    ratio = lambda r: F.when((F.col("all_t") > 0) & (r["n"] > 0), F.log((1 - CORPUS_SHARE) * lift(r) + CORPUS_SHARE)).otherwise(0.0)
    return rows.select(F.transform("rows", ratio).alias("ratios"))


def quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    min_words: int = 50,
    max_repeat_percent: int = 50,
    min_ratio: float = -0.15,
) -> DataFrame:
    """Every row of ``docs`` with its measures, ``ratio``, ``base_failed`` and ``kept``; ``row`` is the whole input row.

    ``labels`` names the trusted documents (``quality`` = 1), all of which are
    counted for the trusted multinomial.  Corpus counts cover every document.

    A null text counts as empty, and an empty text fails ``min_words``.  Rows
    that repeat are judged separately and alike.  Columns of ``docs`` besides
    ``doc_id`` and ``text`` have no influence.  No documents, no rows.
    """
    trusted_ids = labels.where("quality = 1 and doc_id is not null").select("doc_id").distinct()
    docs = docs.select(F.struct("*").alias("row"), "doc_id", F.coalesce("text", F.lit("")).alias("text"))
    bits = min(max(10, (BUCKETS_PER_TRUSTED * trusted_ids.count()).bit_length()), MAX_BITS)
    ratios = gram_ratios(docs, trusted_ids, bits)

    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike("[^\\x20\\x09-\\x0D]"))
    df = docs.select(
        "row", "doc_id",
        words_of(F.col("text")).alias("words"),
        F.regexp_count("text", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    )
    df = df.withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")).drop("lines")
    total = F.aggregate("words", F.lit(0).cast("long"), lambda n, w: n + F.length(w))
    df = df.withColumn("word_chars", total).withColumn("h", _hashes(F.col("words"))).drop("words")
    # Taken together with another figure of ``h``, the ratios are read in place; a column of their own would be copied for every row.
    df = df.select("*", F.size("h").cast("long").alias("n_words"), ratios.scalar().alias("ratios"))
    sum_of_ratios = F.aggregate(_grams("h"), F.lit(0.0), lambda s, g: s + F.get("ratios", _bucket(g, bits)))
    df = df.withColumn("ratio", sum_of_ratios / F.greatest(2 * F.size("h"), F.lit(1)))
    df = _with_repeated_words(df.drop("ratios"))
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio"]
    # Spark would move a filter on these below the steps above and take them again for it; it moves none past a row number.
    df = df.select("row", "doc_id", F.struct(*measures, F.monotonically_increasing_id().alias("row_no")).alias("m"))
    df = df.select("row", "doc_id", *[F.col("m")[c].alias(c) for c in measures])
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words"))
    return df.withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("ratio") >= min_ratio))
