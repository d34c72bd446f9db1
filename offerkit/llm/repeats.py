"""Removal of long byte strings that occur more than once in a corpus.

A suffix array would sort every position of the corpus by the text that follows.
Here only positions in doubt are refined, bucket by bucket:

1. Of the q-grams inside every window of the required length, the one with the
   smallest hash is the window's pivot. Equal windows have equal pivots at equal
   places, so runs of neighbouring windows that share a pivot start in that
   q-gram's bucket.
2. A bucket is refined by identifiers of the text at the offsets around the
   pivot. Runs whose whole text occurs twice are settled as repeated, runs alone in
   their bucket as unique. Both leave; what they settled is not looked at again.
3. What is left (runs across the edge of a repeated passage) is cut into shorter
   runs, whose identifiers reach further, and refined the same way, down to
   single windows.

Identifiers are pairs of 64-bit hashes. Grouping is by identifier alone, so no
group of copies is ever gathered in one place.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerkit.session import Scratch, saved, with_row_keys

#: Bytes hashed at once; longer texts are taken in overlapping pieces.
BLOCK = 1 << 19

#: Longest run of neighbouring windows, per step of refinement.
WIDTHS = (16, 1)

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(2024).integers(0, 2**64, 256, dtype=np.uint64)

RUN_SCHEMA = "key long, first int, last int, pivot int, bucket long, whole long"


def _powers(base: int, n: int) -> np.ndarray:
    powers = np.full(n, base % 2**64, dtype=np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


class _Hasher:
    """Polynomial hashes of substrings of a buffer, and runs of windows by pivot."""

    def __init__(self, length: int, gram: int):
        self.length, self.gram = length, gram
        self.size = 2 * BLOCK + 2 * length
        self.up = _powers(_MULTIPLIER, self.size)
        self.down = _powers(pow(_MULTIPLIER, -1, 2**64), self.size)
        self.place = np.uint64((1 << self.size.bit_length()) - 1)

    def runs(self, buffer: bytes, sizes: list[int]) -> tuple[np.ndarray, ...]:
        """For texts laid end to end in ``buffer``: text number, first and last window start of
        each run, its pivot (all within the buffer), the pivot's hash and the run's own hash."""
        length, gram = self.length, self.gram
        data = np.frombuffer(buffer, dtype=np.uint8)
        n = len(data)
        sums = np.zeros(n + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data] * self.up[:n], out=sums[1:])
        grams = (sums[gram:] - sums[:-gram]) * self.down[: n - gram + 1]
        mixed = (grams ^ (grams >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
        least = (mixed & ~self.place) | np.arange(len(mixed), dtype=np.uint64)  # ties: the leftmost
        window, reach = length - gram + 1, 1
        while 2 * reach <= window:
            least = np.minimum(least[:-reach], least[reach:])
            reach *= 2
        if window > reach:
            least = np.minimum(least[: reach - window], least[window - reach :])
        ends = np.cumsum(sizes)
        text = np.repeat(np.arange(len(sizes)), sizes)[: len(least)]
        starts = np.flatnonzero(np.arange(len(least)) + length <= ends[text])
        pivots, text = (least[starts] & self.place).astype(np.int64), text[starts]
        if not len(starts):
            return (np.zeros(0, dtype=np.int64),) * 6
        cuts = np.flatnonzero((np.diff(pivots) != 0) | (np.diff(text) != 0)) + 1
        head, tail = np.r_[0, cuts], np.r_[cuts - 1, len(starts) - 1]
        first, last, pivot = starts[head], starts[tail], pivots[head]
        whole = (sums[last + length] - sums[first]) * self.down[first]
        return text[head], first, last, pivot, grams[pivot].view(np.int64), whole.view(np.int64)


def _text_pieces(column: pa.Array, length: int) -> Iterator[tuple[int, int, bytes]]:
    """Row number, offset and bytes of pieces that together hold every window of every text."""
    for row, value in enumerate(column):
        text = (value.as_py() or "").encode("utf-8", "surrogatepass")
        for at in range(0, max(len(text) - length + 1, 0), BLOCK):
            yield row, at, text[at : at + BLOCK + length - 1]


def window_runs(documents: DataFrame, length: int, gram: int) -> DataFrame:
    """The runs of neighbouring windows (see `RUN_SCHEMA`) of every text with at least ``length`` bytes."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = _Hasher(length, gram)
        for batch in batches:
            keys = batch.column(0)

            def emit(pieces):
                text, first, last, pivot, bucket, whole = hasher.runs(b"".join(p[2] for p in pieces), [len(p[2]) for p in pieces])
                sizes = np.array([len(p[2]) for p in pieces])
                shift = (np.array([p[1] for p in pieces]) - (np.cumsum(sizes) - sizes))[text]
                rows = np.array([p[0] for p in pieces])[text]
                places = [pa.array((x + shift).astype(np.int32)) for x in (first, last, pivot)]
                columns = [keys.take(pa.array(rows)), *places, pa.array(bucket), pa.array(whole)]
                return pa.RecordBatch.from_arrays(columns, ["key", "first", "last", "pivot", "bucket", "whole"])

            held, size = [], 0
            for piece in _text_pieces(batch.column(1), length):
                held.append(piece)
                size += len(piece[2])
                if size >= BLOCK:
                    yield emit(held)
                    held, size = [], 0
            if held:
                yield emit(held)

    return documents.select("key", "text").mapInArrow(found, RUN_SCHEMA)


def _refine(runs: DataFrame) -> DataFrame:
    """Settle runs by ``bucket`` and ``whole``; adds ``repeated`` and ``open``, drops unique runs.

    A bucket with several different texts stays open: its runs that occur once go
    on, and one run stands for each text that is already settled as repeated.
    """
    own = F.xxhash64("key", "first")
    texts = runs.groupBy("bucket", "whole").agg(F.count("*").alias("n"), F.min(own).alias("chosen"))
    buckets = texts.groupBy("bucket").agg(F.count("*").alias("texts"))
    marks = texts.join(buckets, "bucket").where("n > 1 or texts > 1")
    return runs.join(marks, ["bucket", "whole"]).select(
        *[runs[c] for c in runs.columns if c != "whole"],
        (F.col("n") > 1).alias("repeated"),
        ((F.col("texts") > 1) & ((F.col("n") == 1) | (own == F.col("chosen")))).alias("open"),
    )


def _shorter_runs(contexts: DataFrame, length: int, width: int) -> DataFrame:
    """Cut runs, given with their text, into runs of at most ``width`` windows at fixed distances from the pivot.

    ``bucket`` identifies the part that all windows of a full-width run share,
    ``whole`` the text of the run as it is.
    """
    low, high = F.col("pivot") - F.col("last"), F.col("pivot") - F.col("first")
    cell = F.floor(low / width).cast("int"), F.floor(high / width).cast("int")
    near, far = F.greatest("low", F.col("cell") * width), F.least("high", F.col("cell") * width + width - 1)
    shared = F.substring(F.col("context"), F.col("high") - F.col("cell") * width + 1, F.lit(length - width + 1))
    text = F.substring(F.col("context"), F.col("high") - F.col("far") + 1, F.col("far") - F.col("near") + length)
    return (
        contexts.withColumns({"low": low, "high": high, "cell": F.explode(F.sequence(*cell))})
        .withColumns({"near": near, "far": far})
        .select(
            "key",
            F.col("first").alias("origin"),
            (F.col("pivot") - F.col("far")).alias("first"),
            (F.col("pivot") - F.col("near")).alias("last"),
            "pivot",
            F.xxhash64("bucket", "cell", shared).alias("bucket"),
            F.xxhash64("near", "far", text).alias("whole"),
        )
    )


def repeated_ranges(spark: SparkSession, documents: DataFrame, length: int = 400) -> DataFrame:
    """``key`` and ``ranges`` (first and last start) of every window of ``length`` bytes (at least 16)
    that also occurs elsewhere. ``documents`` has ``text`` and ``key``, a different one for each row."""
    with Scratch(spark, "runs") as scratch:
        # Runs are found twice rather than stored: before refinement they outweigh the texts.
        runs = scratch.saved(_refine(window_runs(documents, length, length // 4)))
        settled = [runs.where("repeated")]
        opened = runs.where("open")
        size = F.col("last") - F.col("first") + length
        text = documents.select("key", F.col("text").cast("binary").alias("bytes"))
        contexts = text.join(opened.hint("shuffle_hash"), "key").select(
            "key", "first", "last", "pivot", "bucket", F.substring("bytes", F.col("first") + 1, size).alias("context")
        )
        contexts = scratch.saved(contexts)
        for width in WIDTHS:
            runs = scratch.saved(_refine(_shorter_runs(contexts, length, width)))
            settled.append(runs.where("repeated"))
            if width > 1:
                rest = runs.where("open").select(
                    "key", F.col("origin").alias("first"), F.col("first").alias("begin"), F.col("last").alias("end"), F.col("bucket").alias("next"),
                )
                part = F.substring("context", F.col("begin") - F.col("first") + 1, F.col("end") - F.col("begin") + length)
                contexts = contexts.join(rest, ["key", "first"]).select(
                    "key", F.col("begin").alias("first"), F.col("end").alias("last"), "pivot", F.col("next").alias("bucket"), part.alias("context")
                )
        ranges = settled[0].select("key", "first", "last")
        for more in settled[1:]:
            ranges = ranges.unionByName(more.select("key", "first", "last"))
        return saved(spark, ranges.groupBy("key").agg(F.collect_set(F.struct("first", "last")).alias("ranges")), "ranges")


def _with_ranges(spark: SparkSession, documents: DataFrame, length: int) -> DataFrame:
    """Each row of ``documents`` as ``row``, with its ``text`` and ``repeats``, the ranges of repeated windows in it."""
    rows = with_row_keys(spark, documents)
    ranges = repeated_ranges(spark, rows.select("key", "row.text"), length).withColumnRenamed("ranges", "repeats")
    return rows.join(ranges.hint("shuffle_hash"), "key", "left").select("row", "row.doc_id", "row.text", "repeats")


def cut(text: bytes, ranges: list[dict] | None, length: int) -> tuple[bytes, int]:
    """What is left of ``text`` without every byte of the given windows, and the number of maximal runs removed."""
    kept, done, spans = [], 0, 0
    for first, last in sorted((r["first"], r["last"]) for r in (() if ranges is None else ranges)):
        if first > done or not spans:
            kept.append(text[done:first])
            spans += 1
        done = max(done, last + length)
    kept.append(text[done:])
    return b"".join(kept), spans


def repeat_report(spark: SparkSession, documents: DataFrame, length: int = 400) -> DataFrame:
    """What removing repeated passages does to each document.

    Texts are taken as UTF-8 bytes (null as empty); a byte goes when any string
    of ``length`` bytes that covers it also starts anywhere else in the corpus,
    the same document included. Matches never cross documents. Returns
    ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (maximal removed runs),
    ``kept_sha256`` (of the bytes left) and ``text``, what these bytes say; a
    character cut in two is dropped whole. Repeated rows are copies of each other;
    other columns are ignored.
    """

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "text"]
        types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        for batch in batches:
            rows = []
            for doc_id, text, ranges in zip(*batch.columns):
                data = (text.as_py() or "").encode("utf-8", "surrogatepass")
                kept, spans = cut(data, ranges.as_py(), length)
                digest = hashlib.sha256(kept).hexdigest()
                rows.append((doc_id.as_py(), len(data), len(data) - len(kept), spans, digest, kept.decode("utf-8", "ignore")))
            columns = list(zip(*rows)) or [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    schema = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, text string"
    return _with_ranges(spark, documents.select("doc_id", "text"), length).drop("row").mapInArrow(report, schema)


def without_repeats(spark: SparkSession, documents: DataFrame, length: int = 400) -> DataFrame:
    """``documents`` with repeated passages cut from ``text``, as `repeat_report` counts them.

    Every row and column stays; texts without repeats are unchanged, nulls
    included. A character cut in two is dropped whole.
    """

    @F.pandas_udf("string")
    def left(texts: pd.Series, ranges: pd.Series) -> pd.Series:
        cuts = [cut(t.encode("utf-8", "surrogatepass"), r, length)[0].decode("utf-8", "ignore") for t, r in zip(texts, ranges)]
        return pd.Series(cuts, dtype=object)

    ranged = _with_ranges(spark, documents, length)
    text = F.when(F.col("repeats").isNull(), F.col("text")).otherwise(left(F.coalesce("text", F.lit("")), F.coalesce("repeats", F.array())))
    return ranged.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in documents.columns])
