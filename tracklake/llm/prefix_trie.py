"""The prefix trie of conversations: which openings many of them share, and what sharing saves.

A node stands for one distinct sequence of first turns, the root for the empty
one.  A sequence is known by two 64-bit hashes that combine one hash per turn
and place, so a conversation's prefixes come from one running fold over it.

Totals over subtrees are rolled up by bands of ``BAND`` depths.  Within a band,
a node hands its values to its ancestors there, at most ``BAND`` of them.  The
tops of the bands form a smaller trie of their own, which is rolled up in the
same way; their completed totals then go to the nodes of the band above.  So a
node never meets all its ancestors, and the rounds grow with the logarithm of
the longest conversation.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tracklake.llm.tables import keep

BAND = 16
#: Turns are numbered in segments of so many turn numbers, so that one endless conversation is no single task.
SEGMENT = 4096
#: Member ids are joined into texts for ranges of so many ids before one text's digest is taken.
ID_RANGE = 1 << 14
#: A parent with more than this share of all nodes as children is looked up by broadcast; there are fewer than 1 / share.
HEAVY_SHARE = 0.001
KEY = ["a", "b"]


def _running(rows: DataFrame, order: list[Column], values: dict[str, Column], fold: Callable, combine: Callable) -> DataFrame:
    """Add running folds of ``values`` along each conversation: within its segments, then with what earlier ones came to."""
    inside = Window.partitionBy("conv_id", "segment").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1)
    whole = rows.groupBy("conv_id", "segment").agg(*[fold(v).alias(n) for n, v in values.items()])
    earlier = whole.select("conv_id", "segment", *[fold(F.col(n)).over(before).alias(f"earlier_{n}") for n in values])
    earlier = earlier.where(F.col(f"earlier_{next(iter(values))}").isNotNull())
    out = rows.select("*", *[fold(v).over(inside).alias(n) for n, v in values.items()]).join(earlier, ["conv_id", "segment"], "left")
    for n in values:
        out = out.withColumn(n, combine(F.col(n), F.coalesce(F.col(f"earlier_{n}"), F.lit(0))))
    return out.drop(*[f"earlier_{n}" for n in values])


def numbered_turns(turns: DataFrame, ties: list[str]) -> DataFrame:
    """``turns`` with ``position``, from 1, in the order of ``turn`` (null first), then ``ties``; rows without conv_id go."""
    segment = F.coalesce(F.floor(F.col("turn") / SEGMENT), F.lit(-(1 << 62))).cast("long")
    rows = turns.where("conv_id is not null").withColumn("segment", segment)
    order = [F.col("turn").asc_nulls_first(), *[F.col(c) for c in ties]]
    return _running(rows, order, {"position": F.lit(1)}, F.sum, lambda x, y: x + y)


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation and depth: the prefix's key (``a``, ``b``), its parent's, and the words of its last text."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.xxhash64(role, text).alias("x"), F.xxhash64(text, F.lit(1), role).alias("y"),
        F.regexp_count(text, F.lit("[^\\x20\\x09-\\x0D]+")).cast("long").alias("words"),
    )
    rows = keep(numbered_turns(keep(rows, "trie_turns"), ["x", "y"]), "trie_positions")
    own = {"a": F.xxhash64("position", "x", "y"), "b": F.xxhash64("y", "position", "x")}
    rows = _running(rows, [F.col("position")], own, F.bit_xor, lambda x, y: x.bitwiseXOR(y))
    above = [F.col(k).bitwiseXOR(own[k]).alias(f"parent_{k}") for k in KEY]
    return rows.select("conv_id", F.col("position").alias("depth"), *KEY, *above, "words")


def _subtree_sums(nodes: DataFrame, prefixes: DataFrame, values: list[str], deepest: int, level: int = 0) -> DataFrame:
    """Sums of ``values`` over each node's subtree, by ``KEY``.

    ``nodes`` has one row per node with ``conv_id`` and ``depth``; ``prefixes``
    has the keys of all prefixes of the conversations that name nodes.
    """
    sums = [F.sum(v).alias(v) for v in values]
    band = F.floor(F.col("depth") / BAND)
    paths = prefixes.groupBy("conv_id", band.alias("band")).agg(F.collect_list(F.struct("depth", *KEY)).alias("path"))

    def handed(rows: DataFrame, to_band: Column) -> DataFrame:
        """``rows`` once for each node of their own conversation in ``to_band`` that is not below them."""
        rows = rows.select("conv_id", to_band.alias("band"), F.col("depth").alias("from"), *values).join(paths, ["conv_id", "band"])
        above = F.filter("path", lambda p: p["depth"] <= F.col("from"))
        return rows.select(F.explode(above).alias("node"), *values).select("node.*", *values)

    inside = handed(nodes, band).groupBy("depth", *KEY).agg(*sums)
    if deepest < BAND:
        return inside.select(*KEY, *values)
    inside = keep(inside, f"trie_band_sums_{level}")
    top = F.col("depth") % BAND == 0
    tops = inside.where(top).join(nodes.select(*KEY, "conv_id"), KEY).withColumn("depth", band)
    fewer = prefixes.where(top).withColumn("depth", band)
    done = keep(_subtree_sums(tops, fewer, values, deepest // BAND, level + 1), f"trie_tops_{level}")
    completed = nodes.where(top & (F.col("depth") > 0)).select("conv_id", "depth", *KEY).join(done, KEY)
    across = handed(completed, band - 1).where(~top)
    others = inside.where(~top).unionByName(across).groupBy(*KEY).agg(*sums)
    return others.unionByName(done)


def _digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined ids of the conversations that end at each node.

    Ids are joined by ranges first, so a node where most conversations end is a
    stream of bounded pieces, of which a task holds one at a time.
    """

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(key: tuple, digest) -> pa.RecordBatch:
            return pa.RecordBatch.from_pylist([{"a": key[0], "b": key[1], "ends_sha256": digest.hexdigest()}])

        current, digest = None, None
        for batch in batches:
            for a, b, ids in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if (a, b) == current:
                    digest.update(b",")
                else:
                    if current:
                        yield row(current, digest)
                    current, digest = (a, b), hashlib.sha256()
                digest.update(ids.encode())
        if current:
            yield row(current, digest)

    part = F.floor(F.col("conv_id") / ID_RANGE).alias("part")
    ids = F.array_join(F.array_sort(F.collect_list("conv_id")), ",").alias("ids")
    pieces = ends.groupBy(*KEY, part).agg(ids).repartition(*KEY).sortWithinPartitions(*KEY, "part")
    return pieces.select(*KEY, "ids").mapInArrow(rows, "a long, b long, ends_sha256 string")


def _with_parents(nodes: DataFrame, children: DataFrame) -> DataFrame:
    """Add ``parent_conv_id``.  Parents of very many nodes are few, and joined apart."""
    above = children.join(nodes.select(*KEY, F.col("conv_id").alias("parent_conv_id")), KEY)
    above = keep(above.withColumnsRenamed({k: f"parent_{k}" for k in KEY}), "trie_parents")
    heavy = F.col("n_children") > HEAVY_SHARE * nodes.count()
    many, few = F.broadcast(above.where(heavy).drop("n_children")), above.where(~heavy).drop("n_children")
    key = [f"parent_{k}" for k in KEY]
    below, root = nodes.where("depth > 0"), nodes.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    out = below.join(many, key).unionByName(below.join(many, key, "left_anti").join(few, key))
    return out.unionByName(root)


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns of the conversations in ``turns``.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; turns are ordered
    by ``turn``, null first, ties by a hash of role and text.  ``conversations``
    may name further ``conv_id`` values, of conversations without any turn.

    Returns ``conv_id`` (the smallest member, a conversation that starts with
    the sequence), ``depth``, ``parent_conv_id`` (null for the root), ``n_convs``
    (members), ``n_children``, ``n_leaves`` (childless nodes in the subtree),
    ``saved_tokens`` (words of turns that need not be stored or computed again
    when members share them, over the subtree) and ``ends_sha256`` (a digest of
    the ids of the members that end here).

    A null role or text is an empty one.  Rows without ``conv_id`` belong to no
    conversation.  Repeated rows are turns of their own.  Other columns have no
    influence.  No conversations, no rows.
    """
    ids = turns.select("conv_id")
    if conversations is not None:
        ids = ids.union(conversations.select("conv_id"))
    ids = ids.where("conv_id is not null").distinct()
    start = {"depth": 0, "a": 0, "b": 0, "parent_a": None, "parent_b": None, "words": 0}
    roots = ids.select("conv_id", *[F.lit(v).cast("long").alias(k) for k, v in start.items()])
    prefixes = keep(_prefixes(turns).unionByName(roots), "trie_prefixes")

    same = [F.first(c).alias(c) for c in ("parent_a", "parent_b", "words")]
    nodes = keep(prefixes.groupBy("depth", *KEY).agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"), *same), "trie_nodes")
    below = nodes.where("depth > 0").groupBy("parent_a", "parent_b").agg(F.count(F.lit(1)).alias("n_children"))
    children = keep(below.select(F.col("parent_a").alias("a"), F.col("parent_b").alias("b"), "n_children"), "trie_children")

    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    leaf = F.col("n_children").isNull().cast("long").alias("n_leaves")
    saved = ((F.col("n_convs") - 1) * F.col("words")).alias("saved_tokens")
    values = nodes.join(children, KEY, "left").select(*KEY, "conv_id", "depth", leaf, saved)
    totals = _subtree_sums(values, prefixes.select("conv_id", "depth", *KEY), ["n_leaves", "saved_tokens"], deepest)

    last = prefixes.groupBy("conv_id").agg(F.max_by(F.struct(*KEY), "depth").alias("end"))
    digests = _digests(last.select("end.*", "conv_id"))
    out = _with_parents(nodes, children).join(children, KEY, "left").join(totals, KEY).join(digests, KEY, "left")
    return out.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).cast("long").alias("n_children"),
        "n_leaves", "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
