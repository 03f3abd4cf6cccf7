"""Near-duplicate documents by an exact Jaccard join on word n-grams.

All n-grams get one global order, rarest first, and that order is cut into
``fragments`` ranges of about equal weight.  A pair's common n-grams are
counted range by range, each count a small task of its own, and the counts are
summed per pair; so no task ever holds two whole documents, however long.

Only pairs that share one of their first, rarest n-grams can be similar
enough.  Documents with equal n-gram sets count as one from the start, and
each is first compared with one representative per shared n-gram.  What that
links is one component; further pairs are formed only across components, so a
group of thousands of near copies is never expanded into its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tracklake.llm import shingles as sh
from tracklake.llm.components import components
from tracklake.llm.tables import keep, settle

#: Two longs a row, so at most some tens of megabytes go to every executor; larger tables are joined by a shuffle.
MAX_BROADCAST_ROWS = 1_000_000


def _cuts(counts: np.ndarray, fragments: int) -> np.ndarray:
    """Sort keys that cut the global order into ranges of about equal weight."""
    ranks = sh.ranks_of(counts).astype(int)
    weight = np.bincount(ranks, weights=counts, minlength=64)
    ends = np.cumsum(weight)
    cuts = []
    for target in np.arange(1, fragments) * ends[-1] / fragments:
        rank = int(np.searchsorted(ends, target))
        inside = (target - (ends[rank] - weight[rank])) / max(weight[rank], 1)
        cuts.append((rank << sh.HASH_BITS) + int(inside * (1 << sh.HASH_BITS)))
    return np.array(cuts, np.int64)


def _split(values: np.ndarray, unit: np.ndarray, n_units: int) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(unit, np.arange(n_units + 1)).astype(np.int32)), pa.array(values))


def _prefixes(docs: DataFrame, n: int, threshold: float, ranks: np.ndarray) -> DataFrame:
    """Per text: number of n-grams, a hash of their set, and the rarest of them."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, texts in sh.batches_of(batch.column("text")):
                unit, hashes = sh.shingles(texts, n, True)
                keys = sh.ordered(unit, hashes, ranks)
                size = np.bincount(unit, minlength=len(texts))
                begins = np.cumsum(size) - size
                sums = np.concatenate([[np.uint64(0)], np.cumsum(hashes, dtype=np.uint64)])
                set_id = (sums[begins + size] - sums[begins]).astype(np.int64)
                first = size - np.ceil(threshold * size - 1e-9).astype(int) + 1
                chosen = np.arange(len(unit)) - begins[unit] < first[unit]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(begin, len(texts)), batch.column(1).slice(begin, len(texts)),
                     pa.array(size), pa.array(set_id), _split(keys[chosen], unit[chosen], len(texts))],
                    ["doc_id", "text_key", "n", "set_id", "prefix"],
                )

    docs = docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(rows, f"doc_id {id_type}, text_key long, n long, set_id long, prefix array<long>")


def _fragments(texts: DataFrame, n: int, ranks: np.ndarray, cuts: np.ndarray) -> DataFrame:
    """``set_id``, ``fragment`` and the n-grams of that range, for texts with a known set."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, run in sh.batches_of(batch.column("text")):
                unit, hashes = sh.shingles(run, n, True)
                keys = sh.ordered(unit, hashes, ranks)
                part = unit * (len(cuts) + 1) + np.searchsorted(cuts, keys, side="right")
                filled, begins = np.unique(part, return_index=True)
                ids = batch.column("set_id").slice(begin, len(run)).to_numpy(zero_copy_only=False)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[filled // (len(cuts) + 1)]), pa.array((filled % (len(cuts) + 1)).astype(np.int32)),
                     pa.ListArray.from_arrays(pa.array(np.append(begins, len(part)).astype(np.int32)), pa.array(keys))],
                    ["set_id", "fragment", "grams"],
                )

    return texts.select("set_id", "text").mapInArrow(rows, "set_id long, fragment int, grams array<long>")


def _similar(pairs: DataFrame, parts: DataFrame, sizes: DataFrame, threshold: float) -> DataFrame:
    """The pairs (``a``, ``b``) that reach ``threshold``: partial overlaps by fragment, summed."""
    left = parts.select(F.col("set_id").alias("a"), "fragment", F.col("grams").alias("x"))
    right = parts.select(F.col("set_id").alias("b"), "fragment", F.col("grams").alias("y"))
    partial = pairs.join(left, "a").join(right, ["b", "fragment"]).select("a", "b", F.size(F.array_intersect("x", "y")).alias("k"))
    common = partial.groupBy("a", "b").agg(F.sum("k").alias("k"))
    na, nb = sizes.select(F.col("set_id").alias("a"), F.col("n").alias("na")), sizes.select(F.col("set_id").alias("b"), F.col("n").alias("nb"))
    enough = F.col("k") >= threshold * (F.col("na") + F.col("nb") - F.col("k")) - 1e-9
    return common.join(na, "a").join(nb, "b").where(enough).select("a", "b")


def _promising(hits: DataFrame, sizes: DataFrame, threshold: float) -> DataFrame:
    """Pairs that may reach ``threshold``, from one row (``a``, ``b``) per shared prefix n-gram.

    Of two prefixes, the one that ends first in the global order has met all
    its common n-grams; beyond it, at most the rest of its set can be common.
    """
    counted = hits.groupBy("a", "b").agg(F.count(F.lit(1)).alias("k"))
    for end in "ab":
        counted = counted.join(sizes.select(F.col("set_id").alias(end), F.struct("last", "n", "first").alias(f"{end}_set")), end)
    shorter = F.least("a_set", "b_set")
    need = threshold / (1 + threshold) * (F.col("a_set.n") + F.col("b_set.n")) - 1e-9
    possible = F.col("k") + shorter["n"] - shorter["first"] >= need
    return counted.where(possible & (F.least("a_set.n", "b_set.n") >= need)).select("a", "b", (F.col("k") / shorter["first"]).alias("share"))


def _closest(pairs: DataFrame, of: str, to: str) -> DataFrame:
    """For each ``of``, the pair whose prefixes have most in common."""
    return pairs.groupBy(of).agg(F.max_by(to, F.struct("share", to)).alias(to)).select("a", "b")


def near_duplicates(docs: DataFrame, n: int = 5, threshold: float = 0.8, fragments: int = 8) -> DataFrame:
    """Group documents whose n-gram sets have a Jaccard similarity of ``threshold`` or more.

    Returns for every row of ``docs``: ``doc_id``, ``text_key`` (a hash of the
    text, to tell apart rows that share an id), ``n_shingles``,
    ``component_id``, the smallest ``doc_id`` that links reach, and
    ``group_id``, which tells groups apart whose ids are null or shared and is
    null for texts without words.  Texts of fewer
    than ``n`` words have their whole word sequence as one n-gram.  Null and
    empty texts, and texts without words, are linked with nothing.  Repeated
    rows are linked.  No documents, no rows.
    """
    return settle(lambda: _groups(docs.select("doc_id", "text"), n, threshold, fragments), "ngram_groups")


def _groups(docs: DataFrame, n: int, threshold: float, fragments: int) -> DataFrame:
    counts = sh.bucket_counts(docs, n)
    ranks, cuts = sh.ranks_of(counts), _cuts(counts, fragments)
    sets = keep(_prefixes(docs, n, threshold, ranks), "ngram_prefixes")
    filled = sets.where("n > 0")
    distinct = filled.groupBy("set_id").agg(F.first("n").alias("n"), F.first("prefix").alias("prefix"))
    tokens = distinct.select("set_id", "n", F.explode("prefix").alias("gram"))
    shared = tokens.groupBy("gram").agg(F.min("set_id").alias("head"), F.max("set_id").alias("last")).where("head != last")
    shared = keep(tokens.join(keep(shared.select("gram", "head"), "ngram_heads"), "gram"), "ngram_shared")

    some = shared.select("set_id").distinct()
    sizes = keep(
        distinct.join(some, "set_id", "left_semi")
        .select("set_id", "n", F.size("prefix").alias("first"), F.element_at("prefix", -1).alias("last")),
        "ngram_sizes",
    )
    keys = filled.groupBy("set_id").agg(F.min("text_key").alias("text_key"))
    keyed_docs = docs.withColumn("text_key", F.xxhash64("text"))

    def linked(pairs: DataFrame, name: str) -> DataFrame:
        """The pairs that are similar; n-grams are listed again for the sets in question only, and deleted after use."""
        return settle(lambda: compared(pairs, name), f"{name}_links")

    def compared(pairs: DataFrame, name: str) -> DataFrame:
        pairs = keep(pairs.select("a", "b").distinct(), f"{name}_pairs")
        asked = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct()
        asked = keep(keys.join(asked, "set_id", "left_semi"), f"{name}_sets")
        few = asked.count() <= MAX_BROADCAST_ROWS
        texts = keyed_docs.join(F.broadcast(asked) if few else asked, "text_key").dropDuplicates(["text_key"])
        parts = keep(_fragments(texts, n, ranks, cuts), f"{name}_fragments")
        return _similar(pairs, parts, sizes, threshold)

    # An n-gram names one representative only, so this may miss links, but the next steps find them.
    to_head = shared.where("set_id != head").select(F.col("head").alias("a"), F.col("set_id").alias("b"))
    links = linked(_closest(_promising(to_head, sizes, threshold), "b", "a"), "ngram_first")

    # Pairs across components only; within one, more links would change nothing.
    known = components(links, "ngram_first").select(F.col("node").alias("set_id"), "component")
    placed = shared.join(known, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    mixed = placed.groupBy("gram").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low != high")
    placed = keep(placed.join(mixed.select("gram"), "gram", "left_semi"), "ngram_across")
    a = placed.select("gram", F.col("set_id").alias("a"), F.col("n").alias("na"), F.col("component").alias("ca"))
    b = placed.select("gram", F.col("set_id").alias("b"), F.col("n").alias("nb"), F.col("component").alias("cb"))
    across = a.join(b, "gram").where(
        (F.col("a") < F.col("b")) & (F.col("ca") != F.col("cb"))
        & (F.col("na") >= threshold * F.col("nb") - 1e-9) & (F.col("nb") >= threshold * F.col("na") - 1e-9)
    )
    pairs = keep(_promising(across.select("a", "b"), sizes, threshold), "ngram_pairs")

    # The closest partners first: copies of one text mostly join at once, and their other pairs need no look.
    links = links.union(linked(_closest(pairs, "a", "b").union(_closest(pairs, "b", "a")), "ngram_closest"))
    known = components(links, "ngram_second")
    for end in "ab":
        label = known.select(F.col("node").alias(end), F.col("component").alias(f"c{end}"))
        pairs = pairs.join(label, end, "left").withColumn(f"c{end}", F.coalesce(f"c{end}", end))
    links = links.union(linked(pairs.where("ca != cb"), "ngram_rest"))
    whole = components(links, "ngram_all").select(F.col("node").alias("set_id"), "component")

    member = filled.select("doc_id", "set_id").join(whole, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    lowest = member.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_set = distinct.select("set_id").join(whole, "set_id", "left").withColumn("component", F.coalesce("component", "set_id")).join(lowest, "component")
    rows = sets.select("doc_id", "text_key", F.col("n").alias("n_shingles"), F.when(F.col("n") > 0, F.col("set_id")).alias("set_id"))
    rows = rows.join(by_set.select("set_id", "component_id", F.col("component").alias("group_id")), "set_id", "left")
    return rows.select("doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"), "group_id")
