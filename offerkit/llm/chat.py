"""Formatting conversations of typed content parts into training text, and reading them back.

A turn's content is a list of parts: text, image, audio or document. A visitor
turns each part into text or a placeholder, in order, and records what the
placeholders stand for and how many tokens they expand to. Control strings
inside texts are escaped, so only the template itself marks turns and the
original texts can be read back exactly.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TURN, BODY, END = "<|turn|>", "<|body|>", "<|end|>"

#: Control strings of this template and of common others start so: "<|", "<s>", "</s>", "[INST]", "[/INST]".
CONTROL_START = r"<(?=\||/?s>)|\[(?=/?INST\])"

PART_SCHEMA = "array<struct<type:string,text:string,ref:string,tokens:int>>"


def escaped(text: Column) -> Column:
    """Break control strings with a backslash after their first character; double existing backslashes."""
    doubled = F.replace(F.coalesce(text, F.lit("")), F.lit("\\"), F.lit("\\\\"))
    return F.regexp_replace(doubled, f"({CONTROL_START})", r"$1\\")


def unescape(text: str) -> str:
    """The inverse of `escaped`."""
    return re.sub(r"\\(.)", r"\1", text, flags=re.S) if "\\" in text else text


class PartVisitor:
    """How each type of content part appears in the text; override a method to change one type."""

    def text(self, part: Column) -> Column:
        return escaped(part["text"])

    def image(self, part: Column) -> Column:
        return F.lit("<|image|>")

    def audio(self, part: Column) -> Column:
        return F.lit("<|audio|>")

    def document(self, part: Column) -> Column:
        return F.concat(F.lit("<|document|>"), escaped(part["text"]), F.lit("<|/document|>"))

    def visit(self, part: Column) -> Column:
        """Dispatch on the part's type; an unknown or null type is treated as text."""
        kinds = {"image": self.image, "audio": self.audio, "document": self.document}
        chosen = self.text(part)
        for kind, method in kinds.items():
            chosen = F.when(part["type"] == kind, method(part)).otherwise(chosen)
        return chosen


def format_conversations(turns: DataFrame, visitor: PartVisitor | None = None, trained_role: str = "assistant") -> DataFrame:
    """One training text per conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``parts`` (see
    `PART_SCHEMA`). Turns are ordered by ``turn``, ties by role and content;
    repeated rows stay repeated. Returns ``conv_id``, ``formatted``, ``loss``
    (start and length, in code points, of each span to train on: the bodies of
    ``trained_role``), ``attachments`` (turn, type and ref of each placeholder,
    in order) and ``expanded_tokens`` (tokens that all placeholders expand to).

    Null roles and texts count as empty, null parts as none, and a null
    ``conv_id`` is one conversation of its own. Other columns are ignored.
    """
    visitor = visitor or PartVisitor()
    parts = F.coalesce("parts", F.expr(f"cast(array() as {PART_SCHEMA})"))
    body = F.array_join(F.transform(parts, visitor.visit), "")
    head = F.concat(F.lit(TURN), escaped(F.col("role")), F.lit(BODY))
    attached = F.filter(parts, lambda p: p["type"].isin("image", "audio", "document"))
    rendered = turns.select(
        "conv_id",
        "turn",
        F.coalesce("role", F.lit("")).alias("role"),
        F.length(head).alias("head_size"),
        F.length(body).alias("body_size"),
        F.concat(head, body, F.lit(END)).alias("piece"),
        F.transform(attached, lambda p: F.struct(p["type"].alias("type"), p["ref"].alias("ref"))).alias("attached"),
        F.aggregate(attached, F.lit(0).cast("long"), lambda n, p: n + F.coalesce(p["tokens"], F.lit(0))).alias("tokens"),
    )
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "piece")
    before = F.coalesce(F.sum(F.length("piece")).over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = rendered.withColumn("place", F.row_number().over(order)).withColumn("start", before + F.col("head_size"))
    row = F.struct("place", "piece", "start", "body_size", "role", "turn", "attached")
    ordered = placed.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("rows"), F.sum("tokens").alias("tokens"))
    trained = F.filter("rows", lambda r: r["role"] == trained_role)
    return ordered.select(
        "conv_id",
        F.array_join(F.col("rows.piece"), "").alias("formatted"),
        F.transform(trained, lambda r: F.struct(r["start"].alias("start"), r["body_size"].cast("long").alias("length"))).alias("loss"),
        F.flatten(
            F.transform(
                "rows",
                lambda r: F.transform(r["attached"], lambda a: F.struct(r["turn"].alias("turn"), a["type"], a["ref"])),
            )
        ).alias("attachments"),
        F.col("tokens").alias("expanded_tokens"),
    )


def read_turns(formatted: str) -> list[tuple[str, str]]:
    """Role and text of each turn of a formatted conversation (placeholders as they stand)."""
    turns = []
    for piece in formatted.split(TURN)[1:]:
        role, _, body = piece.removesuffix(END).partition(BODY)
        turns.append((unescape(role), unescape(body)))
    return turns


DIGEST_SCHEMA = (
    "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for row in batch.to_pylist():
            text, turns, loss = row["formatted"], hashlib.sha256(), hashlib.sha256()
            read = read_turns(text)
            for role, said in read:
                turns.update(f"{role}\n{said}\n".encode())
            loss_chars = 0
            for span in row["loss"]:
                said = unescape(text[span["start"] : span["start"] + span["length"]])
                loss_chars += len(said)
                loss.update(said.encode())
            rows.append((row["conv_id"], len(read), turns.hexdigest(), loss_chars, loss.hexdigest(), len(text)))
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        columns = list(zip(*rows)) or [[] for _ in names]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def read_back(conversations: DataFrame) -> DataFrame:
    """Check figures read from formatted conversations alone: turn count, digest of all
    turns, length and digest of the text under the loss mask, and formatted length."""
    return conversations.select("conv_id", "formatted", "loss").mapInArrow(_digests, DIGEST_SCHEMA)


def text_turns(rows: DataFrame) -> DataFrame:
    """Turns with a plain ``text`` column as turns of one text part each."""
    part = F.struct(
        F.lit("text").alias("type"), F.col("text"), F.lit(None).cast("string").alias("ref"), F.lit(0).alias("tokens")
    )
    return rows.select("conv_id", "turn", "role", F.array(part).alias("parts"))


def format_and_read_back(rows: DataFrame) -> DataFrame:
    """Format conversations of plain text rows and report what can be read back from the output."""
    return read_back(format_conversations(text_turns(rows)))
