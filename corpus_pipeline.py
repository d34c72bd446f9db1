"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it left, written as Parquet in
between, and returns documents with the same columns; the last returns places in
training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerkit.llm import decontaminate, packing, queries, repeats, simhash, toxicity
from offerkit.session import saved
from offerkit.sources.tables import read_table


#: Shortest repeated passage to cut: some 50 words of prose, even where words are short.
PASSAGE_BYTES = 200


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model rejects go."""
    return toxicity.without_toxic(spark, docs, queries.toxicity_model(spark, docs, data_dir), queries.TOXIC_FROM)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return simhash.one_per_group(spark, docs, shingle=3, distance=2)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages of `PASSAGE_BYTES` or more that occur twice are cut from the texts."""
    return repeats.without_repeats(spark, docs, length=PASSAGE_BYTES)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item go."""
    return decontaminate.without_contaminated(docs, read_table(spark, data_dir, "benchmark"), error_rate=0.05)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Every remaining document gets its place in a training sequence."""
    pieces = packing.token_pieces(docs, queries.tokenizer_file(), queries.SEQUENCE_TOKENS)
    return packing.pack(spark, pieces, queries.SEQUENCE_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = saved(spark, stage(spark, docs, data_dir), "corpus")
    return docs
