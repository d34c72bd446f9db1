"""Jobs that apply each corpus operator to its whole table, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from offerkit.llm import decontaminate, divergence, html_text, lexical, neighbours, packing, quality, repeats, simhash, suffix_tree, toxicity, url_rules
from offerkit.sources.tables import read_table

#: Which parts of the web the page crawl may use: host, path start and verdict.
URL_RULES = """
    VALUES ('com', '/', 'allow'),
           ('example.com', '/en/', 'block'),
           ('www.example.com', '/en/', 'allow'),
           ('net', '/es/', 'block'),
           ('net', '/fr/', 'block')
    AS rules(host, path, verdict)
"""

#: Tokens per packed training sequence, and the tokenizer file that counts them.
SEQUENCE_TOKENS = 2048
TOKENIZER = "word_bpe_49k.json"

#: Score from which a document counts as toxic.
TOXIC_FROM = 0.3


def tokenizer_file(folder: str | None = None) -> str:
    """The tokenizer's file in ``folder``, by default the one that ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER)


def judge_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block every page by the longest URL rule that fits it."""
    return url_rules.judge_urls(read_table(spark, data_dir, "pages"), spark.sql(f"SELECT * FROM {URL_RULES}"))


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint every document and group those within two bits of each other."""
    return simhash.near_duplicates(spark, read_table(spark, data_dir, "documents"), shingle=3, distance=2)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what removing every 400-byte string that occurs twice leaves of each document."""
    return repeats.repeat_report(spark, read_table(spark, data_dir, "documents"), length=400)


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark item found in a document, with up to 5 % of its characters edited."""
    return decontaminate.find_items(
        spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), error_rate=0.05
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with a scorer trained on the votes of rough labellers."""
    return quality.classify(spark, read_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most `SEQUENCE_TOKENS` tokens."""
    pieces = packing.token_pieces(read_table(spark, data_dir, "documents"), tokenizer_file(), SEQUENCE_TOKENS)
    return packing.pack(spark, pieces, SEQUENCE_TOKENS)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 nearest neighbours of every hundredth vector among all others."""
    return neighbours.nearest(spark, read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0, k=10)


def held_out(parts: int = 4):
    """One of so many parts of all documents, by checksum of the id, that a model does not learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 2


def toxicity_model(spark: SparkSession, documents: DataFrame, data_dir: str) -> toxicity.ToxicityModel:
    """Learn from the labelled documents that are not held out."""
    return toxicity.train(documents, read_table(spark, data_dir, "labels"), ~held_out())


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity."""
    documents = read_table(spark, data_dir, "documents")
    scores = toxicity.score_documents(documents, toxicity_model(spark, documents, data_dir))
    return scores.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every page."""
    return html_text.main_text(spark, read_table(spark, data_dir, "pages"))


def source_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the word use of every source is from that of the others in its language, and its telling words."""
    return divergence.source_divergence(spark, read_table(spark, data_dir, "documents"), least_docs=10, top_terms=10)


def text_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model learned from six sevenths of them."""
    scores = suffix_tree.score_texts(spark, read_table(spark, data_dir, "documents"), ~held_out(7))
    return scores.select("doc_id", (~F.col("learned")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def documents_for_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents that best match each benchmark item."""
    return lexical.rank_documents(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"), k=20)
