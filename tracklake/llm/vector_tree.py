"""Approximate nearest neighbours with a hierarchical k-means tree.

The tree is fitted on a bounded sample and is small enough for every task.
All vectors are filed under its leaves.  A query walks the tree best-first: a
priority queue holds the branches that it has not taken, nearest centre first,
and the search goes on into the next one until it has opened as many leaves as
calibration found necessary.  Calibration widens that number on sample queries
until their recall against a brute-force search over the sample is high enough.

Opened leaves and filed vectors meet in a join.  Leaves are filed in blocks of
bounded size, so a leaf full of equal vectors is many blocks, never one task's
burden, and each block yields at most ``k`` candidates for a query.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tracklake.llm.tables import keep


def _centres(x: np.ndarray, k: int, rng: np.random.Generator, rounds: int = 8) -> np.ndarray:
    """Owner (0 to k - 1) of each row after Lloyd's iterations."""
    centre = x[rng.choice(len(x), k, replace=False)]
    for _ in range(rounds):
        owner = (x @ centre.T - (centre**2).sum(axis=1) / 2).argmax(axis=1)
        for j in range(k):
            if (owner == j).any():
                centre[j] = x[owner == j].mean(axis=0)
    return (x @ centre.T - (centre**2).sum(axis=1) / 2).argmax(axis=1)


@dataclass
class VectorTree:
    """Nodes in one array; ``children[i]`` are a node's children, leaves have none."""

    centre: np.ndarray
    children: list[list[int]]
    leaf_of: dict[int, int]

    @classmethod
    def fit(cls, x: np.ndarray, branches: int = 8, leaf_size: int = 64) -> VectorTree:
        rng = np.random.default_rng(11)
        centres, children, leaf_of, todo = [x.mean(axis=0)], [[]], {}, [(0, x)]
        while todo:
            node, rows = todo.pop()
            owner = _centres(rows, branches, rng) if len(rows) > max(leaf_size, branches) else np.zeros(len(rows), int)
            if len(set(owner.tolist())) < 2:  # small, or all rows equal
                leaf_of[node] = len(leaf_of)
                continue
            for j in np.unique(owner):
                part = rows[owner == j]
                children[node].append(len(centres))
                todo.append((len(centres), part))
                centres.append(part.mean(axis=0))
                children.append([])
        return cls(np.array(centres), children, leaf_of)

    def file(self, x: np.ndarray) -> np.ndarray:
        """Leaf of each row: down the tree to the nearest centre."""
        leaf, todo = np.zeros(len(x), np.int64), [(0, np.arange(len(x)))]
        while todo:
            node, rows = todo.pop()
            if node in self.leaf_of:
                leaf[rows] = self.leaf_of[node]
                continue
            kids = np.array(self.children[node])
            c = self.centre[kids]
            nearest = (x[rows] @ c.T - (c**2).sum(axis=1) / 2).argmax(axis=1)
            todo += [(int(kid), rows[nearest == j]) for j, kid in enumerate(kids) if (nearest == j).any()]
        return leaf

    def search(self, query: np.ndarray, visits: int, held: np.ndarray | None = None, enough: int = 0) -> list[int]:
        """The first ``visits`` leaves in best-first order by inner product with the branches' centres.

        Given how many vectors each leaf has ``held``, it goes on until the leaves hold ``enough``.
        """
        score, leaves, queue, n = self.centre @ query, [], [(0.0, 0)], 0
        while queue and (len(leaves) < visits or (held is not None and n < enough)):
            node = heapq.heappop(queue)[1]
            while node not in self.leaf_of:
                best, *others = sorted(self.children[node], key=lambda kid: -score[kid])
                for kid in others:
                    heapq.heappush(queue, (-score[kid], kid))
                node = best
            leaves.append(self.leaf_of[node])
            n += 0 if held is None else int(held[leaves[-1]])
        return leaves

    def calibrate(self, x: np.ndarray, queries: np.ndarray, k: int, recall: float) -> int:
        """Smallest number of leaves, growing by a quarter, that finds ``recall`` of the true ``k`` nearest rows of ``x``."""
        leaf, want = self.file(x), []
        for q in queries:
            top = np.argsort(-(x @ q), kind="stable")[:k]
            rank = {found: i for i, found in enumerate(self.search(q, len(self.leaf_of)))}
            want += [rank[found] for found in leaf[top]]
        visits = 1
        while visits < len(self.leaf_of) and np.mean(np.array(want) < visits) < recall:
            visits = max(visits + 1, visits * 5 // 4)
        return visits


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``v`` of rows with an id and a vector that is neither empty nor zero, null or infinite anywhere."""
    v = F.col("embedding").cast("array<double>")
    finite = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & finite & F.exists(v, lambda x: x != 0)).select("vec_id", v.alias("v"))


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = 0.97,
    sample: int = 20_000, block: int = 4_096, sample_queries: int = 200,
) -> DataFrame:
    """For each query its ``k`` nearest vectors by inner product, best first.

    Both tables have ``vec_id`` and ``embedding`` of one common length.
    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``, in double
    precision on the original vectors; equal scores are ordered by ``vec_id``.
    A vector is never its own neighbour.  Vectors that are null, zero or hold a
    null or a non-finite number take no part, and repeated rows count once.
    Without vectors or queries there are no rows.

    ``sample`` rows, chosen by a hash of the id, fit the tree; every vector is
    filed and can be found.
    """
    columns = "query_id long, vec_id long, score double"
    spark, found = vectors.sparkSession, usable(vectors).dropDuplicates(["vec_id"])
    fitted = found.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).toArrow()
    if not len(fitted):
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    x = _matrix(fitted["v"].combine_chunks())
    tree = VectorTree.fit(x)
    visits = tree.calibrate(x, x[:sample_queries], k + 1, recall)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaf = tree.file(_matrix(batch.column("v"))) if batch.num_rows else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(leaf), *batch.columns], ["leaf", "vec_id", "v"])

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [tree.search(q, visits, held, k + 1) for q in _matrix(batch.column("v"))] if batch.num_rows else []
            row = np.repeat(np.arange(len(leaves)), [len(x) for x in leaves])
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate([*leaves, []]).astype(np.int64)), *[c.take(pa.array(row)) for c in batch.columns]],
                ["leaf", "query_id", "q"],
            )

    filed = keep(found.mapInArrow(file, "leaf long, vec_id long, v array<double>"), "filed_vectors")
    held = np.zeros(len(tree.leaf_of), np.int64)  # as many figures as the sample has leaves, at any table size
    for leaf, n in filed.groupBy("leaf").count().collect():
        held[leaf] = n
    in_leaf = filed.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
    part = F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int")
    filed = filed.join(in_leaf, "leaf").select("leaf", part.alias("block"), "vec_id", "v")
    asked = usable(queries).dropDuplicates(["vec_id"]).mapInArrow(walk, "leaf long, query_id long, q array<double>")
    asked = asked.join(in_leaf, "leaf").select("leaf", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "query_id", "q")

    def best(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if left.num_rows and right.num_rows:
            ids, v = left["vec_id"].to_numpy(), _matrix(left["v"].combine_chunks())
            order = np.argsort(ids)
            ids, v = ids[order], v[order]
            for query, q in zip(right["query_id"].to_numpy(), _matrix(right["q"].combine_chunks())):
                score = (v * q).sum(axis=1)
                score[ids == query] = -np.inf
                top = np.argsort(-score, kind="stable")[:k]
                out.append((np.full(len(top), query), ids[top], score[top]))
        parts = [np.concatenate(c) for c in zip(*out)] or [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)]
        seen = parts[2] > -np.inf
        return pa.table([pa.array(c[seen]) for c in parts], ["query_id", "vec_id", "score"])

    pairs = filed.groupBy("leaf", "block").cogroup(asked.groupBy("leaf", "block")).applyInArrow(best, columns)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
