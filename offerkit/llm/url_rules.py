"""Allow and block rules for URLs, matched by host suffix and path prefix.

Each URL is expanded into every expression a rule could state about it (each
host suffix with each path prefix). Expressions meet the rules in an equi-join
on a short digest prefix; the full digest then confirms the match and the
longest rule decides. Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

#: Hex digits of the digest on which URL expressions and rules are joined.
PREFIX_DIGITS = 8


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (ASCII letters lower-cased) and path of a URL.

    The host lies between the first ``://`` and the next ``/``, ``?``, ``#`` or
    the end; the path goes on up to ``?``, ``#`` or the end. A null URL or one
    without ``://`` has both empty.
    """
    pattern = r"(?s)\A.*?://([^/?#]*)([^?#]*)"
    text = F.coalesce(url, F.lit(""))
    return (
        F.translate(F.regexp_extract(text, pattern, 1), UPPER, UPPER.lower()),
        F.regexp_extract(text, pattern, 2),
    )


def judge_urls(
    pages: DataFrame, rules: DataFrame, url: str = "url", keep: tuple[str, ...] = ("page_id",), default: str = "allow"
) -> DataFrame:
    """The verdict of the longest fitting rule for every row of ``pages``.

    ``rules`` has ``host``, ``path`` and ``verdict``. A rule fits its host and
    all subdomains when the URL's path starts with the rule's path. The longest
    rule wins; between equally long ones the longer host, then ``block``.
    Returns the ``keep`` columns, ``host``, ``path``, ``rule`` (host and path of
    the winner, null if none fits) and ``verdict`` (``default`` without a rule).

    Rows are neither merged nor lost: repeated rows stay repeated, and null or
    malformed URLs get empty parts and the default. Other columns of ``pages``
    are ignored, whatever their names. Rules with a null field never fit.
    """
    host, path = url_parts(F.col(url))
    parts = pages.select(*[F.col(c).alias(f"keep_{i}") for i, c in enumerate(keep)], host.alias("host"), path.alias("path"))

    stated = rules.select(
        F.translate("host", UPPER, UPPER.lower()).alias("rule_host"), F.col("path").alias("rule_path"), "verdict"
    ).dropna()
    expression = F.concat("rule_host", "rule_path")
    keyed = stated.select(
        F.substring(F.sha2(expression, 256), 1, PREFIX_DIGITS).alias("prefix"),
        F.sha2(expression, 256).alias("rule_digest"),
        F.struct(
            F.length(expression).alias("size"),
            F.length("rule_host").alias("host_size"),
            (F.col("verdict") == "block").alias("blocks"),
            expression.alias("rule"),
            "verdict",
        ).alias("match"),
    )

    # Only path lengths that some rule uses can match, so the expansion stays small.
    lengths = stated.agg(F.collect_set(F.length("rule_path"))).scalar()
    labels = F.split("host", r"\.")
    places = parts.select("host", "path").distinct().withColumn("lengths", lengths)
    expanded = (
        places.select(
            "host",
            "path",
            F.explode(
                F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
            ).alias("suffix"),
            F.expr("transform(filter(lengths, n -> n <= length(path)), n -> substring(path, 1, n))").alias("starts"),
        )
        .select("host", "path", F.explode("starts").alias("start"), "suffix")
        .select("host", "path", F.sha2(F.concat("suffix", "start"), 256).alias("digest"))
        .withColumn("prefix", F.substring("digest", 1, PREFIX_DIGITS))
    )
    winners = (
        expanded.join(keyed, "prefix")
        .where(F.col("digest") == F.col("rule_digest"))
        .groupBy("host", "path")
        .agg(F.max("match").alias("match"))
    )
    return parts.join(winners, ["host", "path"], "left").select(
        *[F.col(f"keep_{i}").alias(c) for i, c in enumerate(keep)],
        "host",
        "path",
        F.col("match.rule").alias("rule"),
        F.coalesce("match.verdict", F.lit(default)).alias("verdict"),
    )
