"""Conversations as training text, made and read back with Spark expressions only.

A message is `<|im_start|>role`, a line feed, its text, `<|im_end|>` and a line feed.  Neighbouring
turns of one role share a message, with `<|im_next|>` between their texts.  Texts may hold any of
these strings: inside a text every `<|` gets a backslash between its characters (`<\\|`, and one more
for each time a text is escaped), so `<|` only ever starts a mark, and reading back restores each turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, NEXT, END, LINE_FEED = "<|im_start|>", "<|im_next|>", "<|im_end|>", "<|lf|>"
#: The role whose texts a model is trained to write.
LEARNED_ROLE = "assistant"


def _mark(text: str) -> str:
    return text.replace("|", r"\|")


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def _join_turns(turns: Column) -> Column:
    """Sorted turns as one text; `before` holds the role of the turn before each turn."""
    before = F.concat(
        F.array(F.lit(None).cast("string")), F.transform(F.slice(turns, F.lit(1), F.size(turns) - 1), lambda t: t["role"])
    )

    def piece(turn: Column, last_role: Column) -> Column:
        header = F.concat(F.lit(START), F.replace(escape(turn["role"]), F.lit("\n"), F.lit(LINE_FEED)), F.lit("\n"))
        lead = (
            F.when(last_role.isNull(), header)
            .when(last_role == turn["role"], F.lit(NEXT))
            .otherwise(F.concat(F.lit(END + "\n"), header))
        )
        return F.concat(lead, escape(turn["text"]))

    return F.concat(F.array_join(F.zip_with(turns, before, piece), ""), F.lit(END + "\n"))


def format_conversations(turns: DataFrame) -> DataFrame:
    """conv_id and `formatted` for each conversation of `turns` (conv_id, turn, role, text).

    Turns go by `turn`; ties by role, then text; a null turn comes first.  Null roles and texts
    count as empty.  Repeated rows are turns of their own.  Other columns are ignored.
    """
    rows = turns.select(
        "conv_id",
        F.struct(
            F.col("turn"),
            F.coalesce(F.col("role"), F.lit("")).alias("role"),
            F.coalesce(F.col("text"), F.lit("")).alias("text"),
        ).alias("entry"),
    )
    sorted_turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("entry")).alias("turns"))
    return sorted_turns.select("conv_id", _join_turns(F.col("turns")).alias("formatted"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation, in order: an array of (role, text)."""

    def turns_of(message: Column) -> Column:
        header = F.substring_index(message, "\n", 1)
        role = unescape(F.replace(header, F.lit(LINE_FEED), F.lit("\n")))
        body = F.substring(message, F.length(header) + 2, F.length(message) - F.length(header) - len(END) - 2)
        return F.transform(F.split(body, _mark(NEXT)), lambda text: F.struct(role.alias("role"), unescape(text).alias("text")))

    messages = F.split(formatted, _mark(START))
    return F.flatten(F.transform(F.slice(messages, F.lit(2), F.size(messages)), turns_of))


def loss_text(turns: Column) -> Column:
    """What the loss covers: the texts of the learned role, end to end."""
    return F.array_join(F.transform(F.filter(turns, lambda t: t["role"] == LEARNED_ROLE), lambda t: t["text"]), "")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and reads them back; counts and digests of what was read.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed for each turn),
    loss_chars, loss_sha256 and formatted_chars, by which a corpus build can be compared with its source.
    """
    read = format_conversations(turns).withColumn("turns", read_turns(F.col("formatted")))
    every = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(every, 256).alias("turns_sha256"),
        F.length(loss_text(F.col("turns"))).cast("long").alias("loss_chars"),
        F.sha2(loss_text(F.col("turns")), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
