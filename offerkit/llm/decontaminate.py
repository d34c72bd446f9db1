"""Finding benchmark items in documents, allowing a few edits.

An item with an error budget of k edits is split into k + 1 pieces. Whatever k
edits do, one piece stays whole (the pigeonhole principle), so exact hits of
pieces give every place where the item can be. Myers' bit-parallel edit distance
then verifies each place, against stretches of whole words.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: Characters of benchmark text searched for in one pass over the documents.
BLOCK_CHARS = 4_000_000

#: Items of fewer words say too little to be looked for inside other text.
LEAST_WORDS = 3


def normalise(text: str | None) -> str:
    """Lower case, with every stretch of white space as one space."""
    return " ".join((text or "").lower().split())


def split_item(item: str, budget: int) -> list[tuple[int, str]]:
    """``budget`` + 1 pieces of near-equal length and their offsets."""
    edges = [len(item) * i // (budget + 1) for i in range(budget + 2)]
    return [(low, item[low:high]) for low, high in zip(edges, edges[1:])]


def word_edge(text: str, at: int) -> bool:
    """Whether no word of letters and digits goes on across position ``at``."""
    return not (0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum())


def best_match(item: str, text: str, whole_words: bool = False) -> tuple[int, int]:
    """Smallest edit distance of ``item`` to any substring of ``text``, and where the first such substring ends.

    With ``whole_words``, only substrings from the start of ``text`` to a word's edge count.

    Myers' algorithm: one column of the distance table is held as the bits of
    two integers, so each character of the text costs a few integer operations.
    """
    size = len(item)
    every, top = (1 << size) - 1, 1 << (size - 1)
    places: dict[str, int] = {}
    for i, c in enumerate(item):
        places[c] = places.get(c, 0) | 1 << i
    up, down, score = every, 0, size
    best, end = size, 0
    for at, c in enumerate(text, 1):
        equal = places.get(c, 0)
        vertical = equal | down
        equal |= ((equal & up) + up) ^ up
        rise, fall = down | ~(equal | up) & every, up & equal
        if rise & top:
            score += 1
        elif fall & top:
            score -= 1
        rise, fall = (rise << 1 | whole_words) & every, fall << 1 & every
        up, down = fall | ~(vertical | rise) & every, rise & vertical
        if score < best and (not whole_words or word_edge(text, at)):
            best, end = score, at
    return best, end


class ItemFinder:
    """Searches texts for a block of items."""

    def __init__(self, items: list[tuple[int, str]], error_rate: float):
        import ahocorasick

        self.items = [(i, t, int(len(t) * error_rate)) for i, t in items]
        self.short: dict[str, list[int]] = {}
        pieces: dict[str, list[tuple[int, int]]] = {}
        for number, (item_id, text, budget) in enumerate(self.items):
            if len(text.split()) < LEAST_WORDS:
                self.short.setdefault(text, []).append(item_id)
                continue
            for offset, piece in split_item(text, budget):
                pieces.setdefault(piece, []).append((number, offset))
        self.pieces = ahocorasick.Automaton()
        for piece, uses in pieces.items():
            self.pieces.add_word(piece, (len(piece), uses))
        self.pieces.make_automaton()

    def find(self, text: str) -> list[tuple[int, int, int, int]]:
        """Item id, start, end and distance of the best match of each item within its budget."""
        whole = [(item_id, 0, len(text), 0) for item_id in self.short.get(text, ())]
        if not len(self.pieces):
            return whole
        tried: set[tuple[int, int]] = set()
        found: dict[int, tuple[int, int, int, int]] = {}
        for last, (size, uses) in self.pieces.iter(text):
            for number, offset in uses:
                item_id, item, budget = self.items[number]
                start = last + 1 - size - offset
                if (number, start) in tried or (number in found and found[number][3] == 0):
                    continue
                tried.add((number, start))
                end = start + len(item)
                if start >= 0 and text.startswith(item, start) and word_edge(text, start) and word_edge(text, end):
                    found[number] = (item_id, start, end, 0)
                elif budget and best_match(item, text[max(start - budget, 0) : end + budget])[0] <= budget:
                    for first in range(max(start - budget, 0), start + budget + 1):
                        if word_edge(text, first):
                            # One character more shows whether a word ends at the last place allowed.
                            distance, length = best_match(item, text[first : end + budget + 1], whole_words=True)
                            if distance <= budget and (number not in found or distance < found[number][3]):
                                found[number] = (item_id, first, first + length, distance)
        return [*whole, *found.values()]


def _blocks(benchmark: DataFrame) -> Iterator[list[tuple[int, str]]]:
    """The items with any text, normalised, in blocks of bounded size."""
    block, size = [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        item = normalise(row.text)
        if item:
            block.append((row.item_id, item))
            size += len(item)
        if size > BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def find_items(spark: SparkSession, documents: DataFrame, benchmark: DataFrame, error_rate: float = 0.05) -> DataFrame:
    """Every document that holds a benchmark item: ``doc_id``, ``item_id``, ``start``, ``end``, ``distance``.

    Texts are compared in lower case with white space collapsed; positions refer
    to that form. An item is found where a stretch of whole words differs from it by
    up to ``error_rate`` of its length. Items of fewer than `LEAST_WORDS` words are
    found only where they are the whole text. The best match of each item in each
    document is returned once per row of ``documents``.

    The benchmark is taken in blocks of bounded size, one pass over the
    documents each. Null and empty texts match nothing; other columns are ignored.
    """
    schema = "doc_id long, item_id long, start long, end long, distance int"
    names = ["doc_id", "item_id", "start", "end", "distance"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.int64(), pa.int32()]
    found = spark.createDataFrame([], schema)

    def search(block: list[tuple[int, str]]):
        def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            finder = ItemFinder(block, error_rate)
            for batch in batches:
                rows = []
                for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                    rows += [(doc_id, *match) for match in finder.find(normalise(text.as_py()))]
                columns = list(zip(*rows)) or [[] for _ in types]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

        return documents.select("doc_id", "text").mapInArrow(searched, schema)

    for block in _blocks(benchmark):
        found = found.unionByName(search(block))
    return found


def without_contaminated(documents: DataFrame, benchmark: DataFrame, error_rate: float = 0.05) -> DataFrame:
    """The rows of ``documents`` in which `find_items` finds no benchmark item; rows and columns stay as they are.

    Each row is judged by its own text, whatever other rows share its ``doc_id``.
    Null and empty texts stay.
    """

    def free_of(block: list[tuple[int, str]]):
        @F.pandas_udf("boolean")
        def free(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
            finder = ItemFinder(block, error_rate)
            for some in texts:
                yield some.map(lambda text: not finder.find(normalise(text)))

        return free(F.coalesce("text", F.lit("")))

    for block in _blocks(benchmark):
        documents = documents.where(free_of(block))
    return documents
