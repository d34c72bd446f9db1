"""Describing offers in words from a display catalogue.

The catalogue (lang, code, kind, position, label) is a small, fixed-size
dimension. It is folded into one row per language (ordered optional
features, the mandatory list and the three phrases) and joined to the
offers with a size-checked broadcast, so descriptions are plain column
expressions inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from offerkit.spec import FUNCTION_PREDICTIONS

# A catalogue larger than this is joined without a broadcast hint.
MAX_BROADCAST_LANGUAGES = 10_000


def catalog_by_language(catalog: DataFrame) -> DataFrame:
    """One row per language: ``optional`` (code, label) sorted by position,
    ``mandatory`` text, ``mandatory_heading``, ``extra_heading`` and ``none``."""
    c = catalog.dropDuplicates(["lang", "code"])
    entry = F.struct("position", "code", "label")

    def phrase(code):
        return F.max(F.when((F.col("kind") == "phrase") & (F.col("code") == code), F.col("label")))

    by_lang = c.groupBy("lang").agg(
        F.array_sort(F.collect_list(F.when(F.col("kind") == "optional", entry))).alias("optional"),
        F.array_sort(F.collect_list(F.when(F.col("kind") == "mandatory", entry))).alias("mandatory_entries"),
        phrase("mandatory_heading").alias("mandatory_heading"),
        phrase("extra_heading").alias("extra_heading"),
        phrase("none").alias("none_phrase"),
    )
    return by_lang.select(
        "lang",
        F.transform("optional", lambda e: F.struct(e["code"].alias("code"), e["label"].alias("label"))).alias("optional"),
        F.array_join(F.transform("mandatory_entries", lambda e: e["label"]), ", ").alias("mandatory"),
        "mandatory_heading",
        "extra_heading",
        "none_phrase",
    )


def _prediction_map(columns=FUNCTION_PREDICTIONS):
    pairs = []
    for c in columns:
        pairs += [F.lit(c[len("predicted_"):]), F.col(c).cast("double")]
    return F.create_map(*pairs)


def selected_functions_expr(threshold: float = 0.5):
    """Labels of optional features predicted strictly above ``threshold``, in
    catalogue order, joined by ', '; null when none is selected."""
    preds = _prediction_map()
    chosen = F.filter(
        F.transform(
            "optional",
            lambda e: F.when(F.element_at(preds, e["code"]) > F.lit(threshold), e["label"]),
        ),
        lambda x: x.isNotNull(),
    )
    return F.when(F.size(chosen) > 0, F.array_join(chosen, ", "))


def tariff_description_expr(selected):
    extras = F.when(selected.isNull() | (selected == ""), F.col("none_phrase")).otherwise(selected)
    return F.concat(
        F.col("mandatory_heading"), F.col("mandatory"), F.lit(". "), F.col("extra_heading"), extras
    )


def _join_catalog(offers: DataFrame, by_lang: DataFrame, languages) -> DataFrame:
    if languages is not None:
        by_lang = by_lang.where(F.col("lang").isin(list(languages)))
    n = by_lang.count()
    side = F.broadcast(by_lang) if n <= MAX_BROADCAST_LANGUAGES else by_lang
    # Every offer is described in every selected language: an equi-join on a
    # constant key against the (size-checked) per-language table.
    return offers.withColumn("__k", F.lit(1)).join(side.withColumn("__k", F.lit(1)), "__k").drop("__k")


def label_selected_functions(offers: DataFrame, catalog: DataFrame, lang: str = "en", threshold: float = 0.5,
                             keep=None) -> DataFrame:
    """Add ``selected_functions`` to scored offers using one language's labels."""
    keep = keep or offers.columns
    joined = _join_catalog(offers, catalog_by_language(catalog), [lang])
    return joined.select(*keep, selected_functions_expr(threshold).alias("selected_functions"))


def describe_offers(offers: DataFrame, catalog: DataFrame, languages=None, threshold: float = 0.5,
                    keep=None) -> DataFrame:
    """Add ``lang``, ``selected_functions`` and ``tariff_description``; one row per
    offer and language (all catalogue languages when ``languages`` is None)."""
    keep = keep or offers.columns
    joined = _join_catalog(offers, catalog_by_language(catalog), languages)
    sel = selected_functions_expr(threshold)
    with_sel = joined.select(*keep, "lang", sel.alias("selected_functions"), "mandatory_heading", "mandatory",
                             "extra_heading", "none_phrase")
    return with_sel.select(
        *keep, "lang", "selected_functions", tariff_description_expr(F.col("selected_functions")).alias("tariff_description")
    )
