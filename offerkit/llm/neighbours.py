"""Approximate nearest neighbours by a forest of random-projection trees.

The forest is fitted on a bounded sample; every vector is then indexed by its leaf
in each tree. A query walks all trees at once: one priority queue holds the
branches not yet taken, closest to the query first, until the leaves reached hold
enough candidates. Those are ranked by exact distance.

Queries are taken in blocks of bounded size against all indexed vectors. Each task
keeps the best candidates of its own vectors, so pairs never become rows.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerkit.session import saved


@dataclass
class Forest:
    """Splitting planes of all trees; a child below zero is leaf number ``-1 - child``."""

    normals: np.ndarray
    offsets: np.ndarray
    children: np.ndarray
    roots: list[int]
    sizes: np.ndarray

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree."""
        found = np.empty((len(vectors), len(self.roots)), dtype=np.int64)
        for tree, root in enumerate(self.roots):
            at = np.full(len(vectors), root)
            while (inner := np.flatnonzero(at >= 0)).size:
                node = at[inner]
                side = np.einsum("ij,ij->i", vectors[inner], self.normals[node]) > self.offsets[node]
                at[inner] = self.children[node, side.astype(np.int64)]
            found[:, tree] = -1 - at
        return found

    def search(self, vector: np.ndarray, wanted: float) -> list[int]:
        """Leaves in order of promise over all trees, until they hold ``wanted`` sampled vectors."""
        margins = self.normals @ vector - self.offsets if len(self.offsets) else self.offsets
        queue = [(0.0, root) for root in self.roots]
        heapq.heapify(queue)
        reached, held = [], 0.0
        while queue and held < wanted:
            far, node = heapq.heappop(queue)
            while node >= 0:
                margin = margins[node]
                near, other = self.children[node, int(margin > 0)], self.children[node, int(margin <= 0)]
                heapq.heappush(queue, (far + margin**2, other))
                node = near
            reached.append(int(-1 - node))
            held += self.sizes[-1 - node]
        return reached


def fit_forest(sample: np.ndarray, trees: int, leaf: float, seed: int) -> Forest:
    """Trees that split the sample at the middle, across the line between two random members, down to ``leaf`` vectors."""
    rng = np.random.default_rng(seed)
    normals, offsets, children, sizes = [], [], [], []

    def grow(rows: np.ndarray) -> int:
        if len(rows) > max(leaf, 1):
            for _ in range(3):
                a, b = sample[rng.choice(rows, 2, replace=False)]
                if (length := np.linalg.norm(a - b)) > 0:
                    heights = sample[rows] @ ((a - b) / length)
                    middle = float(np.median(heights))
                    above = heights > middle
                    if 0 < above.sum() < len(rows):
                        node = len(normals)
                        normals.append((a - b) / length)
                        offsets.append(middle)
                        children.append([0, 0])
                        children[node] = [grow(rows[~above]), grow(rows[above])]
                        return node
        sizes.append(len(rows))
        return -len(sizes)

    roots = [grow(np.arange(len(sample))) for _ in range(trees)]
    width = sample.shape[1]
    return Forest(np.array(normals).reshape(-1, width), np.array(offsets), np.array(children).reshape(-1, 2), roots, np.array(sizes))


def _usable(vector: Column) -> Column:
    """Not null, nothing null or non-finite in it, and not all zero."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vector.isNotNull() & F.coalesce(finite, F.lit(False)) & F.exists(vector, lambda x: x != 0)


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, width)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, scores))[:k]
    return scores[order], ids[order]


def nearest(
    spark: SparkSession,
    vectors: DataFrame,
    is_query: Column,
    k: int = 10,
    trees: int = 20,
    leaf: int = 100,
    coverage: float = 0.5,
    least_candidates: int = 1000,
    sample_rows: int = 20_000,
    query_block: int = 4096,
    seed: int = 7,
) -> DataFrame:
    """The ``k`` nearest other vectors of every query: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` and ``embedding``; ``is_query`` selects the queries.
    ``score`` is the Euclidean distance in double precision, ties go to the
    smaller ``vec_id``. A query visits leaves until they hold ``coverage`` times as
    many entries as there are vectors, over all trees together, and at least
    ``least_candidates`` for each tree. The trees are fitted on at most
    ``sample_rows`` vectors; all vectors are indexed.

    Vectors that are null, zero, or hold null or non-finite components take no
    part, nor do those of another than the most common size. Of equal vectors only
    the ``k`` + 1 with the smallest ids are indexed: no other can be among
    the ``k`` nearest. Repeated rows of one ``vec_id`` count once.
    """
    usable = vectors.select("vec_id", "embedding", is_query.alias("is_query")).where(_usable(F.col("embedding")))
    common = usable.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return spark.createDataFrame([], schema)
    width = common.width
    usable = usable.where(F.size("embedding") == width).dropDuplicates(["vec_id"])
    copies = Window.partitionBy("embedding").orderBy("vec_id")
    distinct = saved(spark, usable.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1), "vectors")
    total = distinct.count()
    sample = distinct.orderBy(F.xxhash64("vec_id")).limit(sample_rows).select("embedding").toArrow()
    points = _matrix(sample.column(0).combine_chunks(), width)
    share = len(points) / total
    forest = spark.sparkContext.broadcast(fit_forest(points, trees, leaf * share, seed))
    wanted = max(coverage * total, least_candidates * trees) * share

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = forest.value.leaves(_matrix(batch.column(1), width)).tolist()
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int64()))], ["vec_id", "embedding", "leaves"])

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = [forest.value.search(v, wanted) for v in _matrix(batch.column(1), width)]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(leaves, pa.list_(pa.int64()))], ["vec_id", "embedding", "leaves"])

    indexed = saved(spark, distinct.select("vec_id", "embedding").mapInArrow(index, "vec_id long, embedding array<float>, leaves array<long>"), "vectors")
    queries = usable.where("is_query").select("vec_id", "embedding").mapInArrow(reach, indexed.schema)

    def search(block: list):
        asked = spark.sparkContext.broadcast(
            ([q.vec_id for q in block], np.array([q.embedding for q in block], dtype=np.float64), [np.array(q.leaves) for q in block])
        )

        def ranked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            ids, points, reached = asked.value
            best = [(np.zeros(0), np.zeros(0, dtype=np.int64)) for _ in ids]
            for batch in batches:
                own, near = batch.column(0).to_numpy(), _matrix(batch.column(1), width)
                leaves = _matrix(batch.column(2), trees).astype(np.int64)
                for i, query in enumerate(ids):
                    visited = np.zeros(len(forest.value.sizes), dtype=bool)
                    visited[reached[i]] = True
                    rows = np.flatnonzero(visited[leaves].any(axis=1) & (own != query))
                    apart = near[rows] - points[i]
                    scores = np.sqrt(np.einsum("ij,ij->i", apart, apart))
                    best[i] = _best(np.r_[best[i][0], scores], np.r_[best[i][1], own[rows]], k)
            query_ids = np.repeat(np.array(ids, dtype=np.int64), [len(b[1]) for b in best])
            columns = [query_ids, np.concatenate([b[1] for b in best]), np.concatenate([b[0] for b in best])]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

        return indexed.mapInArrow(ranked, "query_id long, vec_id long, score double")

    found = spark.createDataFrame([], "query_id long, vec_id long, score double")
    block = []
    for query in queries.toLocalIterator():
        block.append(query)
        if len(block) == query_block:
            found, block = found.unionByName(saved(spark, search(block), "nearest")), []
    if block:
        found = found.unionByName(search(block))
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
