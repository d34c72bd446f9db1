"""Near-duplicate documents by SimHash fingerprints within a few bits of each other.

Fingerprints are compared through anchor points: the words of a covering code of
the 64-bit space. The code repeats one bit per block, so a fingerprint's nearest
anchor is the majority bit of each block. Every fingerprint is also copied to
each anchor that a fingerprint within the bit distance could have as its nearest,
all of them within covering radius plus that distance. Any two close fingerprints
therefore meet at an anchor, and only fingerprints at one anchor are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerkit.llm.components import smallest_reachable
from offerkit.session import Scratch, saved, with_row_keys

BITS = 64
SEED = 42

#: Shingles hashed and counted at once; bounds memory for very long texts.
BLOCK = 100_000


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of the word shingles of a text, as an unsigned integer.

    ASCII letters are lower-cased and words end at ASCII white space. Repeated
    shingles count each time; a text shorter than a shingle is one shingle, and
    one without words (or null) has fingerprint zero. A bit is set when it is
    set in more than half of the shingles' 64-bit hashes.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    width = min(shingle, len(words))
    total = len(words) - width + 1
    counts = np.zeros(BITS, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, total, BLOCK):
        part = words[at : min(at + BLOCK, total) + width - 1]
        grams = map(b" ".join, zip(*(part[i:] for i in range(width))))
        hashes = np.array([digest(g, SEED) for g in grams], dtype="<u8")
        counts += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > total, bitorder="little").view("<u8")[0])


def with_fingerprints(documents: DataFrame, shingle: int, ids: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """``ids`` (integers) and ``print``, the fingerprint as a signed 64-bit integer, of each row."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle) for t in batch.column(len(ids))], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([*(c.cast(pa.int64()) for c in batch.columns[:-1]), pa.array(found)], [*ids, "print"])

    return documents.select(*ids, "text").mapInArrow(prints, ", ".join(f"{name} long" for name in (*ids, "print")))


def anchors(prints: np.ndarray, blocks: int, distance: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each fingerprint's nearest anchor, then row number and anchor of every copy to make.

    Copies go to all anchors that are nearest to anything within ``distance``
    bits of the fingerprint: those reached by turning the majority of some
    blocks with at most ``distance`` flipped bits in all.
    """
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    nearest = np.zeros(len(prints), dtype=np.int64)
    flips = np.zeros((len(prints), blocks), dtype=np.int64)
    for i, (low, high) in enumerate(zip(edges, edges[1:])):
        ones = np.bitwise_count(prints & np.uint64((1 << high) - (1 << low))).astype(np.int64)
        half = (high - low) // 2
        nearest |= (ones > half).astype(np.int64) << i
        flips[:, i] = np.where(ones > half, ones - half, half + 1 - ones)
    rows, reached = [np.arange(len(prints))], [nearest]
    for n in range(1, distance + 1):
        for some in combinations(range(blocks), n):
            near = np.flatnonzero(flips[:, list(some)].sum(axis=1) <= distance)
            rows.append(near)
            reached.append(nearest[near] ^ sum(1 << i for i in some))
    return nearest, np.concatenate(rows), np.concatenate(reached)


def close_pairs(scratch: Scratch, prints: DataFrame, distance: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct fingerprints (column ``print``, each once) at most ``distance`` bits apart.

    The number of blocks, and so of anchors, follows the number of fingerprints:
    it changes how the work is dealt, not what is found.
    """
    blocks = min(30, max(4, math.ceil(math.log2(max(prints.count(), 1) + 1)) - 3))

    def dealt(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = batch.column(0).to_numpy()
            nearest, rows, reached = anchors(prints.view(np.uint64), blocks, distance)
            home = np.repeat([True, False], [len(prints), len(rows)])
            columns = [np.concatenate([nearest, reached]), np.concatenate([prints, prints[rows]]), home]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "print", "home"])

    copies = scratch.saved(prints.select("print").mapInArrow(dealt, "anchor long, print long, home boolean"))
    home = copies.where("home").select("anchor", F.col("print").alias("a"))
    copies = copies.where("not home").select("anchor", F.col("print").alias("b"))
    close = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= distance
    return home.join(copies, "anchor").where((F.col("a") < F.col("b")) & close).select("a", "b")


def with_roots(spark: SparkSession, prints: DataFrame, node: str, distance: int) -> DataFrame:
    """``prints`` with ``root``, the smallest ``node`` reachable over links between close fingerprints."""
    classes = saved(spark, prints.groupBy("print").agg(F.min(node).alias("node")), "fingerprints")
    with Scratch(spark, "anchors") as scratch:
        pairs = close_pairs(scratch, classes.select("print"), distance)
        a = classes.select(F.col("print").alias("a"), F.col("node").alias("node_a"))
        b = classes.select(F.col("print").alias("b"), F.col("node").alias("node_b"))
        links = pairs.join(a, "a").join(b, "b").select(F.col("node_a").alias("a"), F.col("node_b").alias("b"))
        roots = smallest_reachable(spark, classes.select("node"), links)
    return prints.join(classes.join(roots, "node", "left").select("print", "root"), "print", "left")


def near_duplicates(spark: SparkSession, documents: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` of each document.

    Documents are linked when their fingerprints differ in at most ``distance``
    bits; ``component_id`` is the smallest ``doc_id`` reachable over links. Null
    and empty texts share fingerprint zero and are linked like any other.
    Repeated rows stay repeated; columns besides ``doc_id`` and ``text`` are
    ignored. Copies are merged before any comparison.
    """
    prints = saved(spark, with_fingerprints(documents, shingle), "fingerprints")
    return with_roots(spark, prints, "doc_id", distance).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("root").alias("component_id")
    )


def one_per_group(spark: SparkSession, documents: DataFrame, shingle: int = 3, distance: int = 2) -> DataFrame:
    """One row of each near-duplicate group of ``documents``: that with the smallest ``doc_id``.

    Rows are told apart by keys of their own, so exactly one stays where several
    share that ``doc_id`` or none has one. Kept rows and their columns stay as they are.
    """
    rows = with_row_keys(spark, documents)
    prints = saved(spark, with_fingerprints(rows.select("key", "row.doc_id", "row.text"), shingle, ("key", "doc_id")), "fingerprints")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key"))["key"]
    kept = with_roots(spark, prints, "key", distance).groupBy("root").agg(first.alias("key")).select("key")
    return rows.join(kept, "key", "left_semi").select("row.*")
