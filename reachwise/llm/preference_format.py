"""Preference formatting: one shared prompt and a pair of masked completions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rendered(turn: Column) -> Column:
    """A turn as text: a role line, the message and an end mark; nulls become 'user' and ''."""
    head = F.concat(F.lit("<|"), F.coalesce(turn["role"], F.lit("user")), F.lit("|>\n"))
    return F.concat(head, F.coalesce(turn["text"], F.lit("")), F.lit("<|end|>\n"))


def trained_spans(turns: Column) -> Column:
    """Character spans of a completion that are trained on: the assistant's messages and end marks.

    The role line and all turns of others are masked.
    """
    zero = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def step(state: Column, turn: Column) -> Column:
        end = state["at"] + F.length(rendered(turn))
        start = state["at"] + F.length(F.coalesce(turn["role"], F.lit("user"))) + 5
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(turn["role"] == "assistant", F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    return F.aggregate(turns, zero, step, lambda state: state["spans"])


def format_preferences(chosen: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per conv_id of two tables of turns (conv_id, turn, role, text).

    ``prompt`` is the longest common prefix of turns, rendered once; ``chosen`` and ``rejected``
    are what follows on either side, with the character spans to train on. ``prompt_turns``
    counts the shared turns. ``is_pair`` tells whether both sides have a trained message; other
    rows (equal conversations, a side that is missing or ends early) are kept and marked.

    Turns stand in the order of their number (nulls first), ties by role and text. A turn that
    is repeated exactly counts once. Other columns are ignored. Only DataFrame functions are
    used, so no row leaves the JVM.
    """
    turn = F.struct("turn", "role", "text")
    side = lambda df, is_chosen: df.select("conv_id", turn.alias("turn"), F.lit(is_chosen).alias("is_chosen"))
    of = lambda is_chosen: F.array_sort(F.collect_set(F.when(F.col("is_chosen") == is_chosen, F.col("turn"))))
    both = side(chosen, True).union(side(rejected, False)).groupBy("conv_id").agg(of(True).alias("c"), of(False).alias("r"))
    same = F.zip_with("c", "r", lambda a, b: a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"]) & a.isNotNull() & b.isNotNull())
    differs = F.array_position(same, F.lit(False))
    shared = F.when(differs > 0, differs - 1).otherwise(F.size(same)).cast("int")
    rest = lambda turns: F.slice(turns, F.col("prompt_turns") + 1, F.greatest(F.size(turns) - F.col("prompt_turns"), F.lit(0)))
    text = lambda turns: F.array_join(F.transform(turns, rendered), "")
    split = both.withColumn("prompt_turns", shared).select(
        "conv_id", "prompt_turns", F.slice("c", F.lit(1), F.col("prompt_turns")).alias("prompt"), rest(F.col("c")).alias("c"), rest(F.col("r")).alias("r")
    )
    return split.select(
        "conv_id",
        "prompt_turns",
        text(F.col("prompt")).alias("prompt"),
        text(F.col("c")).alias("chosen"),
        text(F.col("r")).alias("rejected"),
        trained_spans(F.col("c")).alias("chosen_spans"),
        trained_spans(F.col("r")).alias("rejected_spans"),
    ).withColumn("is_pair", (F.size("chosen_spans") > 0) & (F.size("rejected_spans") > 0))
