"""Nearest neighbours by cosine with one vantage-point tree per shard.

The vectors are dealt into shards by a hash of their id, and each shard gets a
tree: a node picks a vantage point and puts the nearer half of its vectors into
one child, the farther half into the other, remembering the range of distances
in each. On unit vectors the straight-line distance orders neighbours as the
cosine does and obeys the triangle inequality, so a child whose range cannot
hold anything nearer than the neighbours found so far is skipped. A pruning
factor above 1 skips more; at 1 the search is exact.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortlens.llm.common import stored

SHARD_VECTORS = 8192
BLOCK_QUERIES = 512
#: Blocks of queries that one copy of a shard's tree serves.
TREE_BLOCKS = 32
LEAF = 128
PRUNING = 1.1
NONE = np.iinfo(np.int64).max


def _cosines(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Cosines in double precision; equal vectors get equal values wherever they stand."""
    dots = np.einsum("qd,nd->qn", queries, vectors)
    return dots / np.sqrt(np.einsum("qd,qd->q", queries, queries))[:, None] / np.sqrt(np.einsum("nd,nd->n", vectors, vectors))


def _chord(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(0.0, 2.0 - 2.0 * cosines))


@dataclass
class Node:
    """Rows start to end of the shard; an inner node has a vantage row, two children and their distance ranges."""

    start: int
    end: int
    vantage: np.ndarray | None = None
    near: "Node | None" = None
    far: "Node | None" = None
    ranges: tuple[float, float, float, float] = (0.0, 0.0, 0.0, 0.0)


class VantageTree:
    """A searchable shard of vectors of one length."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.vectors = ids, vectors.astype(np.float64)
        self.root = self._build(0, len(ids))

    def _build(self, start: int, end: int) -> Node:
        node = Node(start, end)
        if end - start <= LEAF:
            return node
        part = slice(start, end)
        vantage = self.vectors[start].copy()
        away = _chord(_cosines(vantage[None], self.vectors[part])[0])
        order = np.argsort(away, kind="stable")
        if away[order[0]] == away[order[-1]]:
            return node  # equal vectors: nothing to tell apart
        self.ids[part], self.vectors[part], away = self.ids[part][order], self.vectors[part][order], away[order]
        half = len(order) // 2
        node.vantage = vantage
        node.ranges = away[0], away[half - 1], away[half], away[-1]
        node.near, node.far = self._build(start, start + half), self._build(start + half, end)
        return node

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, pruning: float) -> tuple[np.ndarray, np.ndarray]:
        """Each query's k nearest ids and cosines, best first, without the query's own id; NONE fills up."""
        found = np.full((len(own), k), NONE), np.full((len(own), k), -np.inf)
        queries = queries.astype(np.float64)
        everyone = np.arange(len(own))
        limits = np.full(len(own), -np.inf)
        self._first(self.root, everyone, own, queries, k, limits)
        self._visit(self.root, everyone, own, queries, found, limits, pruning)
        return found

    def _leaf(self, node: Node, active: np.ndarray, own: np.ndarray, queries: np.ndarray) -> np.ndarray:
        cosines = _cosines(queries[active], self.vectors[node.start : node.end])
        cosines[self.ids[node.start : node.end][None] == own[active][:, None]] = -np.inf
        return cosines

    def _first(self, node: Node, active: np.ndarray, own: np.ndarray, queries: np.ndarray, k: int, limits: np.ndarray) -> None:
        """Lead each query to one leaf; its k-th cosine there is a first limit for pruning."""
        if not len(active):
            return
        if node.vantage is None:
            cosines = self._leaf(node, active, own, queries)
            if cosines.shape[1] >= k:
                limits[active] = np.partition(cosines, -k, axis=1)[:, -k]
            return
        away = _chord(_cosines(queries[active], node.vantage[None])[:, 0])
        nearer = away <= (node.ranges[1] + node.ranges[2]) / 2
        self._first(node.near, active[nearer], own, queries, k, limits)
        self._first(node.far, active[~nearer], own, queries, k, limits)

    def _visit(
        self, node: Node, active: np.ndarray, own: np.ndarray, queries: np.ndarray,
        found: tuple[np.ndarray, np.ndarray], limits: np.ndarray, pruning: float,
    ) -> None:
        if not len(active):
            return
        if node.vantage is None:
            cosines = self._leaf(node, active, own, queries)
            better = cosines.max(1) >= np.maximum(found[1][active, -1], limits[active])
            rows = active[better]
            if len(rows):
                ids = np.broadcast_to(self.ids[node.start : node.end], (len(rows), node.end - node.start))
                ids = np.concatenate((found[0][rows], ids), 1)
                scores = np.concatenate((found[1][rows], cosines[better]), 1)
                ids = np.where(scores == -np.inf, NONE, ids)
                order = np.lexsort((ids, -scores))[:, : found[0].shape[1]]
                found[0][rows] = np.take_along_axis(ids, order, 1)
                found[1][rows] = np.take_along_axis(scores, order, 1)
            return
        away = _chord(_cosines(queries[active], node.vantage[None])[:, 0])
        a, b, c, d = node.ranges
        for child, low, high in ((node.near, a, b), (node.far, c, d)):
            gap = np.maximum(low - away, away - high)
            reach = _chord(np.maximum(found[1][active, -1], limits[active]))
            self._visit(child, active[gap * pruning <= reach + 1e-7], own, queries, found, limits, pruning)


def usable(vector: Column) -> Column:
    """Whether a vector takes part: not null, no null or non-finite component, not all zero."""
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vector.isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return flat.flatten().to_numpy(zero_copy_only=False).reshape(len(flat), -1)


def nearest(
    vectors: DataFrame, queries: DataFrame, k: int = 5, pruning: float = PRUNING, shard_vectors: int = SHARD_VECTORS
) -> DataFrame:
    """The k nearest vectors of each query: query_id, rank (from 1), vec_id, score (cosine).

    Both tables have vec_id and embedding. Ties go to the smaller vec_id; a
    query never finds its own id. Unusable vectors take no part, vectors of
    different lengths are not compared, and a query with fewer candidates gets
    them all. An empty table gives an empty result.
    """

    def prepared(df: DataFrame) -> DataFrame:
        known = df.where(F.col("vec_id").isNotNull() & usable(F.col("embedding")))
        return known.select("vec_id", "embedding", F.size("embedding").alias("length"))

    data, asked = prepared(vectors), prepared(queries)
    shards = max(1, -(-data.count() // shard_vectors))
    blocks = max(1, -(-asked.count() // BLOCK_QUERIES))

    def plant(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("vec_id")
        tree = VantageTree(rows["vec_id"].to_numpy().copy(), _matrix(rows["embedding"]))
        return pa.table({"length": rows["length"][:1], "shard": rows["shard"][:1], "tree": [pickle.dumps(tree)]})

    def bundle(rows: pa.Table) -> pa.Table:
        pair = rows["vec_id"].to_numpy(), _matrix(rows["embedding"])
        return pa.table({"length": rows["length"][:1], "block": rows["block"][:1], "queries": [pickle.dumps(pair)]})

    def dealt(df: DataFrame, parts: int, name: str) -> DataFrame:
        return df.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(parts)))

    def numbers(count: int) -> Column:
        return F.sequence(F.lit(0), F.lit(count - 1)).cast("array<bigint>")

    trees = stored(
        dealt(data, shards, "shard").groupBy("length", "shard").applyInArrow(plant, "length int, shard bigint, tree binary"),
        "vantage-trees",
    )
    bundles = dealt(asked, blocks, "block").groupBy("length", "block").applyInArrow(
        bundle, "length int, block bigint, queries binary"
    )

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = None
        for batch in batches:
            for planted, queries in zip(batch.column("tree"), batch.column("queries"), strict=True):
                if planted.is_valid:
                    tree = pickle.loads(planted.as_py())
                    continue
                own, points = pickle.loads(queries.as_py())
                ids, scores = tree.search(own, points, k, pruning)
                there = ids != NONE
                yield pa.RecordBatch.from_pydict(
                    {"query_id": np.repeat(own, there.sum(1)), "vec_id": ids[there], "score": scores[there]}
                )

    # Every block of queries meets every shard once. A tree is sent ahead of up to TREE_BLOCKS
    # blocks, which then stream past it; lanes share out the blocks beyond.
    lanes = -(-blocks // TREE_BLOCKS)
    ahead = trees.select("length", "shard", F.explode(numbers(lanes)).alias("lane"), "tree", F.lit(None).cast("binary").alias("queries"))
    after = bundles.select(
        "length", F.explode(numbers(shards)).alias("shard"), F.pmod("block", F.lit(lanes)).alias("lane"),
        F.lit(None).cast("binary").alias("tree"), "queries",
    )
    # A shard may lack vectors of some length; its blocks have no tree to pass.
    after = after.join(trees.select("length", "shard"), ["length", "shard"], "left_semi").select(*ahead.columns)
    place = ["length", "shard", "lane"]
    found = (
        ahead.unionByName(after).repartition(*place).sortWithinPartitions(*place, F.col("tree").isNull())
        .select("tree", "queries").mapInArrow(search, "query_id bigint, vec_id bigint, score double")
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
