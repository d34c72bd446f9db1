"""Packing tokenised documents into sequences of fixed capacity, best fit first.

Documents of one length are interchangeable, and so are gaps of one size. The
documents are counted by length and matched to gaps class by class, longest
first: each step sweeps to the smallest gap that fits, fills a whole run of equal
gaps at once and puts the smaller gaps that remain back. The classes are bounded by
the capacity, whatever the number of documents. Spark then ranks the documents
within their length, and the rank decides which of the matched gaps each one gets.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerkit.session import saved

#: Words whose ids a Python worker remembers; when full, it starts afresh.
REMEMBERED = 1_000_000

#: Documents of one length that are ranked in one group, on average.
RANKED_TOGETHER = 50_000

END_OF_DOCUMENT = np.uint32(0).tobytes()


class WordEncoder:
    """Token ids of texts under a tokenizer that never joins text across spaces, remembered by word."""

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, text: str) -> bytes:
        """The ids as little-endian unsigned 32-bit integers."""
        words = text.replace("\n", " ").split(" ")
        new = [w for w in set(words) if w not in self.known]
        if new:
            if len(self.known) + len(new) > REMEMBERED:
                self.known = {"": b""}
                new = list(set(words) - {""})
            for word, found in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)):
                self.known[word] = np.array(found.ids, dtype="<u4").tobytes()
        return b"".join(map(self.known.__getitem__, words))


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for all tasks of a Python worker, so that words are encoded once."""
    return WordEncoder(tokenizer_file)


def token_pieces(documents: DataFrame, tokenizer_file: str, capacity: int, with_ids: bool = False) -> DataFrame:
    """The ids of each document and a closing id 0, cut into pieces of ``capacity`` tokens.

    Only longer documents are cut; their last piece may be shorter. Returns
    ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and, if asked for,
    ``ids`` (binary, little-endian unsigned 32-bit). Null texts count as empty.
    """
    names = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()] + [pa.binary()] * with_ids

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(tokenizer_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + END_OF_DOCUMENT
                for number, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    rows.append((doc_id, number, at // 4, len(part) // 4, zlib.crc32(part)) + (part,) * with_ids)
            columns = list(zip(*rows)) or [[] for _ in names]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * with_ids
    return documents.select("doc_id", "text").mapInArrow(pieces, schema)


def match_sizes(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the documents of each length go, given how many there are of each.

    Returns blocks (length, first rank, documents, first sequence, documents per
    sequence, offset of the first): documents of that length, from that rank on,
    fill consecutive sequences.
    """
    gaps: dict[int, list[tuple[int, int]]] = {}  # free tokens: runs of sequences (first, number)
    blocks, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            free = min((g for g in gaps if g >= length), default=capacity)
            if free in gaps:
                first, number = gaps[free].pop()
                if not gaps[free]:
                    del gaps[free]
            else:
                first, number = opened, -(-left // (capacity // length))
                opened += number
            each = min(free // length, left)
            filled = min(number, left // each)
            if filled < number:
                gaps.setdefault(free, []).append((first + filled, number - filled))
            blocks.append((length, rank, filled * each, first, each, capacity - free))
            if free - each * length:
                gaps.setdefault(free - each * length, []).append((first, filled))
            rank += filled * each
            left -= filled * each
    return blocks


def pack(spark: SparkSession, pieces: DataFrame, capacity: int) -> DataFrame:
    """``pieces`` (see `token_pieces`) with ``sequence_id`` and ``offset``, the place in that sequence.

    Pieces in a sequence follow each other without gaps from offset 0. Which of
    several pieces of equal length gets which place is settled by hash, ``doc_id``
    and ``piece``; repeated rows get places of their own.
    """
    pieces = saved(spark, pieces, "pieces")
    parts = pieces.count() // RANKED_TOGETHER + 1
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    sizes = saved(spark, dealt.groupBy("length", "part").agg(F.count("*").alias("n")), "sizes")
    # At most one row for each possible length.
    counts = {r.length: r.n for r in sizes.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    schema = "length long, first_rank long, number long, first_sequence long, each long, first_offset long"
    blocks = spark.createDataFrame(match_sizes(counts, capacity), schema)
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    begins = sizes.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("begin"))
    own = F.row_number().over(Window.partitionBy("length", "part").orderBy("doc_id", "piece")) - 1
    ranked = dealt.withColumn("own", own).join(begins, ["length", "part"]).withColumn("rank", F.col("begin") + F.col("own"))
    within = (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("first_rank") + F.col("number"))
    place = F.col("rank") - F.col("first_rank")
    return ranked.join(F.broadcast(blocks), "length").where(within).select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(place / F.col("each"))).alias("sequence_id"),
        (F.col("first_offset") + place % F.col("each") * F.col("length")).alias("offset"),
    )


def packed_sequences(packed: DataFrame) -> DataFrame:
    """The token ids of each sequence (binary), from packed pieces that carry ``ids``."""
    rows = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(rows, F.lit(b""), lambda done, r: F.concat(done, r["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
