"""Conversations as training text that can be read back exactly.

A turn is written as ``### role: text``, a line feed and ``</turn>``. A small grammar reads
such text: ``### `` and ``</turn>`` are control strings unless a backslash stands before
them, and one backslash before a control string belongs to the format. Every turn is
written, read back and compared with its source; if its text conflicts with the grammar,
each control string in it gets a backslash, and the turn is compared again.

The loss mask marks the texts of the assistant's turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

CONTROL = r"(### |</turn>)"
ESCAPED = r"\\(### |</turn>)"
BORDER = r"(?<!\\)(?:### |</turn>)"


def _escape(text: Column) -> Column:
    return F.regexp_replace(text, CONTROL, r"\\$1")


def unescape(text: Column) -> Column:
    """Text as it was before it was written."""
    return F.regexp_replace(text, ESCAPED, "$1")


def _header(role: Column) -> Column:
    return F.concat(F.lit("### "), F.url_encode(role), F.lit(": "))


def _turn(role: Column, body: Column) -> Column:
    return F.concat(_header(role), body, F.lit("\n</turn>\n"))


def read_turns(formatted: Column) -> Column:
    """Array of ``role`` and ``text`` of all turns in ``formatted``; null if it breaks the grammar."""
    parts = F.split(formatted, BORDER)
    between = F.filter(parts, lambda x, i: i % 2 == 0)
    turns = F.transform(
        F.filter(parts, lambda x, i: i % 2 == 1),
        lambda x: F.struct(
            F.url_decode(F.substring_index(x, ": ", 1)).alias("role"),
            unescape(F.substring(x, F.instr(x, ": ") + 2, F.length(x) - F.instr(x, ": ") - 2)).alias("text"),
        ),
    )
    return F.when(F.forall(between, lambda x: x.isin("", "\n")), turns)


def _readable(role: Column, text: Column) -> Column:
    """``text``, escaped if the turn isn't read back as it is; an error if neither way is exact."""

    def exact(body: Column) -> Column:
        return read_turns(_turn(role, body)) == F.array(F.struct(role.alias("role"), text.alias("text")))

    failed = F.raise_error(F.lit("a turn can't be read back")).cast("string")
    return F.when(exact(text), text).when(exact(_escape(text)), _escape(text)).otherwise(failed)


def format_conversations(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``formatted`` and ``loss_spans`` of each conversation.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, a row per turn. Turns are in
    order of ``turn``, then of role and text; repeated rows are turns of their own, and a null
    role or text is empty. ``loss_spans`` (``start``, ``end``) counts characters of
    ``formatted`` from 0. Rows with a null ``conv_id`` form one conversation.
    """
    clean = turns.select("conv_id", "turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")])
    written = clean.withColumn("body", _readable(F.col("role"), F.col("text")))
    written = written.withColumn("written", _turn(F.col("role"), F.col("body")))
    before = (
        Window.partitionBy("conv_id").orderBy("turn", "role", "text").rowsBetween(Window.unboundedPreceding, -1)
    )
    at = F.coalesce(F.sum(F.length("written")).over(before), F.lit(0))
    placed = written.withColumn("at", at).withColumn("start", F.col("at") + F.length(_header(F.col("role"))))
    row = F.struct("at", "written", "role", "start", (F.col("start") + F.length("body")).alias("end"))
    whole = placed.groupBy("conv_id").agg(F.array_sort(F.collect_list(row)).alias("rows"))
    spans = F.transform(
        F.filter("rows", lambda r: r["role"] == "assistant"), lambda r: F.struct(r["start"], r["end"])
    )
    return whole.select(
        "conv_id",
        F.array_join(F.transform("rows", lambda r: r["written"]), "").alias("formatted"),
        spans.cast("array<struct<start:bigint,end:bigint>>").alias("loss_spans"),
    )


def loss_text(formatted: str = "formatted", spans: str = "loss_spans") -> Column:
    """All text under the loss mask, as it was before it was written."""
    text = F.col(formatted)
    return F.array_join(
        F.transform(
            spans, lambda s: unescape(F.substring(text, (s["start"] + 1).cast("int"), (s["end"] - s["start"]).cast("int")))
        ),
        "",
    )
