"""Ranking documents for many query texts at once, by weighted terms.

Documents are scored with matrix products. The items' terms form a compact
vocabulary; a tile of items is a matrix of term weights, a tile of documents a
matrix of term impacts, and their product holds every score. All entries are whole
numbers, and weights are taken in parts small enough that every partial sum of a
product stays below 2^53, so double precision gives exact scores.

Each task keeps the best documents of every item among its own, ties included in
the comparison, so only those leave it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerkit.llm.terms import LETTERS_AND_DIGITS, split_terms, term_table
from offerkit.session import saved

#: Whole numbers below this are exact in double precision.
EXACT = 2**53

#: Impacts are below this: (10^9 f) div (1000 f + 12 m) for a term used f times.
IMPACT_BOUND = 1_000_000

#: Terms of items searched for in one pass over the documents, and sizes of the tiles.
BLOCK_TERMS = 500_000
TILE_ITEMS, TILE_DOCUMENTS = 256, 1024


def term_frequencies(documents: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id``, ``size`` (all terms, with repeats), and number and frequency of each term in ``vocabulary``."""
    table = term_table(LETTERS_AND_DIGITS)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, ends, terms, uses = [], [0], [], []
            for text in batch.column(1):
                words = split_terms(text.as_py(), table)
                found = Counter(filter(vocabulary.__contains__, words))
                sizes.append(len(words))
                terms += map(vocabulary.__getitem__, found)
                uses += found.values()
                ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int32())) for x in (terms, uses)]
            yield pa.RecordBatch.from_arrays([batch.column(0).cast(pa.int64()), pa.array(sizes, pa.int64()), *lists], ["doc_id", "size", "terms", "uses"])

    return documents.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        counted, "doc_id long, size long, terms array<int>, uses array<int>"
    )


def exact_parts(weights: np.ndarray) -> Iterator[np.ndarray]:
    """Matrices that add up to ``weights`` (whole numbers), each with exact products with any impacts."""
    room, left = (EXACT - 1) // IMPACT_BOUND, weights
    while left.any():
        part = np.clip(room - (np.cumsum(left, axis=1) - left), 0, left)
        yield part.astype(np.float64)
        left = left - part


class Best:
    """The ``k`` highest-scoring documents of each item so far; equal scores go by id, rows without one last."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.least = np.ones(items, dtype=np.int64)
        self.rows = tuple(np.zeros(0, dtype=np.int64) for _ in range(4))  # item, negative score, without id, id

    def add(self, first: int, scores: np.ndarray, nameless: np.ndarray, ids: np.ndarray) -> None:
        """Take in ``scores`` of items (rows, from number ``first`` on) and documents (columns)."""
        item, document = np.nonzero(scores >= self.least[first : first + len(scores), None])
        new = (item + first, -scores[item, document], nameless[document].astype(np.int64), ids[document])
        item, minus, nameless, ids = (np.concatenate(pair) for pair in zip(self.rows, new))
        order = np.lexsort((ids, nameless, minus, item))
        item, minus, nameless, ids = (x[order] for x in (item, minus, nameless, ids))
        rank = np.arange(len(item)) - np.searchsorted(item, item)
        last = rank == self.k - 1
        self.least[item[last]] = -minus[last]
        self.rows = tuple(x[rank < self.k] for x in (item, minus, nameless, ids))


def best_of_task(frequencies: DataFrame, items: list[dict[int, int]], scale: int, total: int, k: int) -> DataFrame:
    """The ``k`` best documents of each item (weights by term number) among the rows of each task.

    ``scale`` documents hold ``total`` terms; both set the length norm of impacts.
    """

    def tiles(width: int) -> Iterator[tuple[int, np.ndarray, list[np.ndarray]]]:
        for first in range(0, len(items), TILE_ITEMS):
            some = items[first : first + TILE_ITEMS]
            terms = np.array(sorted(set().union(*some)), dtype=np.int64)
            column = np.full(width, -1)
            column[terms] = np.arange(len(terms))
            weights = np.zeros((len(some), len(terms)), dtype=np.int64)
            for row, weighted in enumerate(some):
                weights[row, column[list(weighted)]] = list(weighted.values())
            yield first, column, list(exact_parts(weights))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(items), k)
        width = 1 + max((t for item in items for t in item), default=0)
        kept = list(tiles(width)) if len(items) <= TILE_ITEMS else None
        for batch in batches:
            ids, nameless = batch.column(0).fill_null(0).to_numpy(), batch.column(0).is_null().to_numpy(zero_copy_only=False)
            norm = 75 + 25 * batch.column(1).to_numpy() * scale // total
            counts = np.diff(batch.column(2).offsets.to_numpy())
            row = np.repeat(np.arange(len(ids)), counts)
            term, uses = batch.column(2).flatten().to_numpy(), batch.column(3).flatten().to_numpy().astype(np.int64)
            impact = 1000 * IMPACT_BOUND * uses // (1000 * uses + 12 * norm[row])
            for first, column, parts in tiles(width) if kept is None else kept:
                if not parts:
                    continue
                inside = column[term] >= 0
                for low in range(0, len(ids), TILE_DOCUMENTS):
                    high = min(low + TILE_DOCUMENTS, len(ids))
                    own = slice(*np.searchsorted(row, (low, high)))
                    held = inside[own]
                    used, place = np.unique(column[term[own][held]], return_inverse=True)
                    impacts = np.zeros((len(used), high - low))
                    impacts[place, row[own][held] - low] = impact[own][held]
                    scores = sum((part[:, used] @ impacts).astype(np.int64) for part in parts)
                    best.add(first, scores, nameless[low:high], ids[low:high])
        item, minus, nameless, ids = best.rows
        columns = [pa.array(item.astype(np.int32)), pa.array(ids, mask=nameless == 1), pa.array(-minus)]
        yield pa.RecordBatch.from_arrays(columns, ["item", "doc_id", "score"])

    return frequencies.mapInArrow(searched, "item int, doc_id long, score long")


def _rank_block(spark: SparkSession, documents: DataFrame, items: list[tuple[int | None, Counter]], k: int) -> DataFrame:
    vocabulary = {t: i for i, t in enumerate(dict.fromkeys(t for _, terms in items for t in terms))}
    frequencies = saved(spark, term_frequencies(documents, vocabulary), "frequencies")
    found = frequencies.agg(F.count_if(F.col("size") > 0).alias("documents"), F.coalesce(F.sum("size"), F.lit(0)).alias("terms")).first()
    # At most one row for each term of the block's items.
    held = dict(frequencies.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = {t: math.floor(1000 * math.log((2 * found.documents + 2) / (2 * held[i] + 1))) for t, i in vocabulary.items() if i in held}
    weighted = [{vocabulary[t]: n * weight[t] for t, n in terms.items() if weight.get(t)} for _, terms in items]
    names = spark.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], "item int, item_id long")
    best = best_of_task(frequencies, weighted, found.documents, max(found.terms, 1), k)
    order = Window.partitionBy("item").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    ranked = best.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def rank_documents(spark: SparkSession, documents: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest-scoring documents of each item: ``item_id``, ``rank`` (from 1), ``doc_id``, ``score``.

    Terms are runs of letters and digits (all characters beyond ASCII count as
    such), with only A-Z lower-cased. A term weighs w = floor(1000 ln((2 N + 2) /
    (2 d + 1))), where d of the N documents with terms hold it. A document of n
    terms has m = 75 + (25 n N) div L, with L terms in all. Its score is the sum of
    w ((10^9 f) div (1000 f + 12 m)) over the item's terms, repeats included, where
    f is how often the document has the term. Only scores above 0 are returned.

    Equal scores rank by ``doc_id``, rows without one last. A null text has no
    terms. Every row of ``documents`` ranks for itself, copies included; rows of
    ``items`` that repeat both id and text count once. Other columns are ignored.
    Items are taken in blocks of bounded size, one pass over the documents each.
    """
    table = term_table(LETTERS_AND_DIGITS)
    ranked = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    block, size = [], 0
    for row in items.select("item_id", F.col("text").cast("binary")).distinct().toLocalIterator():
        terms = Counter(split_terms(row.text, table))
        if terms:
            block.append((row.item_id, terms))
            size += len(terms)
        if size > BLOCK_TERMS:
            ranked, block, size = ranked.unionByName(_rank_block(spark, documents, block, k)), [], 0
    return ranked.unionByName(_rank_block(spark, documents, block, k)) if block else ranked
