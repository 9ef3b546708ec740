"""Conversations as training text that reads back exactly.

A turn is written as a start mark, its role, a line feed, its text and an end
mark. A deterministic parser reads the text back; where it doesn't return a
turn's own role and text, the turn holds control strings, and it is written
again with those escaped. Everything runs as DataFrame functions.

Escaping puts one more backslash into each ``<`` ... ``|`` (and, in roles, ``<``
... ``/``) that has only backslashes between, so it undoes itself at any depth. A
line feed in a role is written as ``</``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, END = "<|im_start|>", "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape_text(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def escape_role(role: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(role, r"<(\\*)([|/])", r"<\\$1$2"), r"\n", "</")


def unescape_role(role: Column) -> Column:
    return F.regexp_replace(F.regexp_replace(role, "</", "\n"), r"<\\(\\*)([|/])", r"<$1$2")


def render(role: Column, text: Column) -> Column:
    return F.concat(F.lit(START), role, F.lit("\n"), text, F.lit(END))


def parse_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation as an array of (role, text).

    A turn begins at every start mark and ends at the first end mark after it, wherever
    they stand; so a mark inside a text never goes unnoticed.
    """
    parts = F.split(formatted, r"<\|im_start\|>", -1)

    def turn(part: Column) -> Column:
        whole = F.substring_index(part, END.rstrip("\n"), 1)
        role = F.substring_index(whole, "\n", 1)
        text = F.substring(whole, F.length(role) + 2, F.length(whole))
        return F.struct(unescape_role(role).alias("role"), unescape_text(text).alias("text"))

    return F.transform(F.slice(parts, 2, F.size(parts)), turn)


def format_conversations(turns: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """Format each conversation and mark what a model is to learn.

    Returns the conversation's id, ``formatted``, ``segments`` (the same text in
    pieces, each with ``loss``: true for the texts of the assistant and nothing
    else), ``source`` (the turns as given) and ``round_trip`` (whether the
    parser returns exactly those). Null roles and texts count as empty. Turns
    with the same number are ordered by role and text, null numbers come first,
    and repeated rows stay. A conversation is one text, so its turns meet in one
    task.
    """
    clean = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = turns.select(F.col(conversation).alias("id"), F.col(turn).alias("turn"), clean(role).alias("role"), clean(text).alias("text"))
    own = F.array(F.struct("role", "text"))
    plain = rows.withColumn("plain", F.coalesce(parse_turns(render(F.col("role"), F.col("text"))) == own, F.lit(False)))
    written = plain.withColumns(
        {
            "as_role": F.when(F.col("plain"), F.col("role")).otherwise(escape_role(F.col("role"))),
            "as_text": F.when(F.col("plain"), F.col("text")).otherwise(escape_text(F.col("text"))),
        }
    )
    grouped = written.groupBy("id").agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text", "as_role", "as_text"))).alias("turns"))
    segment = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
    segments = F.flatten(
        F.transform(
            "turns",
            lambda t: F.array(
                segment(F.concat(F.lit(START), t["as_role"], F.lit("\n")), F.lit(False)),
                segment(t["as_text"], t["role"] == TRAINED_ROLE),
                segment(F.lit(END), F.lit(False)),
            ),
        )
    )
    done = grouped.select(
        F.col("id").alias(conversation),
        segments.alias("segments"),
        F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))).alias("source"),
    ).withColumn("formatted", F.array_join("segments.text", ""))
    return done.withColumn("round_trip", parse_turns(F.col("formatted")) == F.col("source"))
