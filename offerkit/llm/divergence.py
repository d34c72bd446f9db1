"""How the sources of a language differ in their use of words.

Each source gives every common term of its language a smoothed rate, which
depends only on how often the source uses the term. Two sources are therefore
compared without looking at terms one by one: it is enough to know how many terms
have level (count) a in the one and level b in the other.

Those joint tables come from matrix products. In a block of terms, each (source,
level) is an indicator column over the terms; the product of these columns with
their own transpose counts the terms for every pair of them. Blocks are spread
over the cluster and each cell is priced once for all its terms.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from offerkit.llm.terms import END_KEY, LETTERS, closed_texts, counted, numbered, term_table, word_keys
from offerkit.session import saved

#: Rates are whole numbers of this part.
SCALE = 1_000_000_000

#: Bytes of text that a task counts together; bounds its memory.
COUNTED_TOGETHER = 16 << 20

#: Counts (terms times sources) in one block, on average, and indicator columns in one tile of a block's product.
BLOCK_COUNTS = 60_000
TILE_COLUMNS = 2048

#: Languages, sources and terms go by 64-bit keys until the end.
COUNT_SCHEMA = "lang long, source long, term long, word string, n long, docs long"
JOINT_SCHEMA = "lang long, source long, level long, other long, other_level long, terms long"


def count_terms(documents: DataFrame) -> DataFrame:
    """Partial counts of each (``lang``, ``source``, ``term``): uses ``n``, documents ``docs``, and the term as ``word``."""
    table = term_table(LETTERS)

    def count(groups: list[tuple[int, int]], texts: list[bytes]) -> pa.RecordBatch:
        """Counts over texts held together, each of the group in the same place."""
        numbers = {g: i for i, g in enumerate(dict.fromkeys(groups))}
        group = np.array([numbers[g] for g in groups])
        data = closed_texts(texts, table)
        keys, first, last = word_keys(data)
        text = np.cumsum(keys == END_KEY)
        word = keys != END_KEY
        keys, first, last, text = keys[word], first[word], last[word], text[word]
        distinct, number = numbered(keys)
        size = max(len(distinct), 1)
        example = np.zeros(len(distinct), dtype=np.int64)
        example[number] = np.arange(len(number))
        held = counted(text * size + number)[0]
        cells, docs = counted(group[held // size] * size + held % size)
        uses = counted(group[text] * size + number)[1]
        words = pa.array([data[a:b] for a, b in zip(first[example].tolist(), last[example].tolist())], pa.binary()).cast(pa.string())
        own, term = np.array(list(numbers), dtype=np.int64)[cells // size], cells % size
        columns = [own[:, 0], own[:, 1], distinct.view(np.int64)[term], words.take(pa.array(term)), uses, docs]
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["lang", "source", "term", "word", "n", "docs"])

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        groups, texts, size = [], [], 0
        for batch in batches:
            for lang, source, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                groups.append((lang, source))
                texts.append(text.as_py())
                size += len(texts[-1])
                if size > COUNTED_TOGETHER:
                    yield count(groups, texts)
                    groups, texts, size = [], [], 0
        if texts:
            yield count(groups, texts)

    return documents.select("lang", "source", F.col("text").cast("binary")).mapInArrow(counts, COUNT_SCHEMA)


def joint_levels(counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """For counts of terms (rows) in sources (columns): source, level, later source, its level, and terms with both.

    Every pair of sources has at least one cell, if need be one without terms.
    """
    terms, sources = counts.shape
    if not terms:
        first, second = np.triu_indices(sources, 1)
        zero = np.zeros(len(first), dtype=np.int64)
        return first, zero, second, zero, zero
    found = [np.unique(counts[:, s], return_inverse=True) for s in range(sources)]
    starts = np.cumsum([0] + [len(levels) for levels, _ in found])
    column = np.stack([inverse + start for (_, inverse), start in zip(found, starts)], axis=1)
    source = np.repeat(np.arange(sources), np.diff(starts))
    level = np.concatenate([levels for levels, _ in found])

    def indicators(low: int) -> np.ndarray:
        tile = np.zeros((terms, min(TILE_COLUMNS, starts[-1] - low)))
        row, at = np.nonzero((column >= low) & (column < low + TILE_COLUMNS))
        tile[row, column[row, at] - low] = 1
        return tile

    cells = []
    for low in range(0, starts[-1], TILE_COLUMNS):
        left = indicators(low).T
        for high in range(low, starts[-1], TILE_COLUMNS):
            joint = left @ (left.T if high == low else indicators(high))  # exact: sums of ones
            a, b = np.nonzero(joint)
            apart = source[a + low] < source[b + high]
            a, b = a[apart], b[apart]
            cells.append((source[a + low], level[a + low], source[b + high], level[b + high], joint[a, b].astype(np.int64)))
    return tuple(np.concatenate(x) for x in zip(*cells))


def joint_tables(counts: DataFrame) -> DataFrame:
    """`joint_levels` of each (``lang``, ``block``) of ``counts``.

    ``counts`` has ``source``, ``term`` and ``n``, and for each source of the
    language a row without a term.
    """

    def tables(block: pa.Table) -> pa.Table:
        sources, source = np.unique(block["source"].to_numpy(), return_inverse=True)
        held = block["term"].is_valid().to_numpy()
        terms, term = np.unique(block["term"].fill_null(0).to_numpy()[held], return_inverse=True)
        matrix = np.zeros((len(terms), len(sources)), dtype=np.int64)
        matrix[term, source[held]] = block["n"].to_numpy()[held]
        first, level, second, other_level, n = joint_levels(matrix)
        columns = [np.full(len(n), block["lang"][0].as_py()), sources[first], level, sources[second], other_level, n]
        return pa.table([pa.array(c) for c in columns], ["lang", "source", "level", "other", "other_level", "terms"])

    return counts.select("lang", "block", "source", "term", "n").groupBy("lang", "block").applyInArrow(tables, JOINT_SCHEMA)


def _rate(count: str, total: str, terms: str) -> Column:
    """Smoothed rate of a term used ``count`` times, in whole parts of `SCALE`."""
    parts = f"greatest({total} + 2 * {terms}, 1)"
    wide = f"(CAST({SCALE} AS DECIMAL(10, 0)) * CAST({count} + 2 AS DECIMAL(20, 0)))"
    return F.expr(f"1 + if({count} < {2**62 // SCALE}, ({SCALE} * ({count} + 2)) div {parts}, {wide} div {parts})")


def _divergence(p: str, q: str) -> Column:
    return F.expr(f"(({p} - {q}) * ({p} - {q})) div ({p} + {q})")


def source_divergence(spark: SparkSession, documents: DataFrame, least_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Compare each source of a language with the others and with the language as a whole.

    Terms are runs of letters (all characters beyond ASCII count as such), with
    only A-Z lower-cased. Those in at least ``least_docs`` documents of the language
    are compared. A source's rate of a term is p = 1 + floor(10^9 (n + 2) / (N + 2 V)),
    with n uses of the term, N of all V terms compared; a term's divergence between
    rates p and q is floor((p - q)^2 / (p + q)).

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank`` (largest
    value first, then by item). Part ``pair`` has the total divergence from each
    other source, part ``term`` the ``top_terms`` terms that the source uses more
    than its language does. A null ``text``, ``lang`` or ``source`` counts as empty;
    repeated rows count each time; other columns are ignored. Sources without terms
    take part; a language without common terms has divergence 0 throughout.
    """
    named = documents.select(*[F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")])
    keys = [F.xxhash64("lang").alias("lang"), F.xxhash64("lang", "source").alias("source")]
    names = named.select("lang", "source").distinct().select(*keys, F.col("lang").alias("lang_name"), F.col("source").alias("source_name"))
    counts = saved(spark, count_terms(named.select(*keys, "text")), "terms")
    common = counts.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")).where(F.col("docs") >= least_docs)
    common = saved(spark, common.select("lang", "term", "lang_n"), "terms")
    used = counts.select("lang", "source", "term", "n").join(common.hint("shuffle_hash"), ["lang", "term"])
    used = saved(spark, used.groupBy("lang", "source", "term", "lang_n").agg(F.sum("n").alias("n")), "terms")

    langs = common.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_total"))
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    sources = names.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0, ["total", "terms", "lang_total"])
    blocks = F.ceil(F.greatest("terms", F.lit(1)) * F.count("*").over(Window.partitionBy("lang")) / BLOCK_COUNTS).cast("int")
    sources = saved(spark, sources.withColumn("blocks", blocks), "sources")

    shares = sources.groupBy("lang").agg(F.max("blocks").alias("blocks"))
    dealt = used.join(shares, "lang").select("lang", F.pmod("term", "blocks").cast("int").alias("block"), "source", "term", "n")
    every = sources.select(
        "lang", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), "source",
        F.lit(None).cast("long").alias("term"), F.lit(0).cast("long").alias("n"),
    )
    joint = joint_tables(dealt.unionByName(every))
    own = sources.select("lang", "source", "total", "terms")
    priced = (
        joint.withColumnRenamed("terms", "both")
        .join(own, ["lang", "source"])
        .join(own.select("lang", F.col("source").alias("other"), F.col("total").alias("other_total")), ["lang", "other"])
        .withColumns({"p": _rate("level", "total", "terms"), "q": _rate("other_level", "other_total", "terms")})
        .groupBy("source", "other")
        .agg(F.sum(F.col("both") * _divergence("p", "q")).alias("value"))
    )
    pairs = saved(spark, priced, "pairs")
    pairs = pairs.unionByName(pairs.select(F.col("other").alias("source"), F.col("source").alias("other"), "value"))
    pairs = pairs.join(names.select(F.col("source").alias("other"), F.col("source_name").alias("item")), "other")

    rates = used.join(sources.select("source", "total", "terms", "lang_total"), "source").withColumns(
        {"p": _rate("n", "total", "terms"), "q": _rate("lang_n", "lang_total", "terms")}
    )
    telling = rates.where("p > q").select("lang", "source", "term", _divergence("p", "q").alias("value"))
    # Equal values rank by word, so all of them are kept until the words are known.
    telling = telling.withColumn("place", F.rank().over(Window.partitionBy("source").orderBy(F.desc("value")))).where(F.col("place") <= top_terms)
    words = counts.select("lang", "term", F.col("word").alias("item")).join(telling.select("lang", "term").distinct(), ["lang", "term"], "left_semi")
    telling = telling.join(words.distinct(), ["lang", "term"])

    def ranked(found: DataFrame, part: str) -> DataFrame:
        order = Window.partitionBy("source").orderBy(F.desc("value"), "item")
        placed = found.select("source", "item", "value", F.row_number().over(order).alias("rank")).join(names, "source")
        return placed.select(F.col("lang_name").alias("lang"), F.col("source_name").alias("source"), F.lit(part).alias("part"), "item", "value", "rank")

    return ranked(pairs, "pair").unionByName(ranked(telling, "term").where(F.col("rank") <= top_terms))
