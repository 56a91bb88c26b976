"""Preference pairs as training text: one shared prompt and two completions with loss masks.

Everything is an expression over the arrays of turns, so it runs inside
Spark's own engine and needs no Python on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN_START = "<|turn|>"
TURN_END = "<|end|>\n"
LEARNT_ROLE = "assistant"


def _rendered(turns: Column) -> Column:
    """A transcript: every turn with its marks, role and text, one after the other."""
    return F.array_join(F.transform(turns, lambda turn: F.concat(
        F.lit(TURN_START), turn["role"], F.lit("\n"), turn["text"], F.lit(TURN_END))), "")


def _learnt_spans(turns: Column) -> Column:
    """Where in the rendered ``turns`` the loss counts: text and end mark of assistant turns, as (start, end)."""
    head = F.length(F.lit(TURN_START)) + 1

    def step(state: Column, turn: Column) -> Column:
        start = state["at"] + head + F.length(turn["role"])
        end = start + F.length(turn["text"]) + F.length(F.lit(TURN_END))
        span = F.struct(start.alias("start"), end.alias("end"))
        spans = F.when(turn["role"] == LEARNT_ROLE, F.concat(state["spans"], F.array(span))).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    nothing = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start: int, end: int>>").alias("spans"))
    return F.aggregate(turns, nothing, step, lambda state: state["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """Render pairs of conversations of which one was preferred.

    ``turns`` has one row per turn: ``pair_id``, ``preferred`` (boolean),
    ``turn`` (order), ``role`` and ``text``. The turns that both conversations
    begin with are rendered once as ``prompt``; what follows becomes
    ``chosen`` and ``rejected``. ``chosen_learnt`` and ``rejected_learnt`` hold
    the character spans of each completion that count for the loss, namely what
    the assistant says; the prompt is masked altogether.

    A null role or text counts as empty, turns that share a number are ordered
    by role and text, and repeated rows count once. Pairs that lack one side
    have nothing to compare and are left out, as are rows without ``pair_id``
    or ``preferred``. Equal conversations give two empty completions.
    """
    row = F.struct("turn", F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                   F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    sides = turns.filter("pair_id IS NOT NULL AND preferred IS NOT NULL").groupBy("pair_id").agg(
        F.sort_array(F.collect_set(F.when(F.col("preferred"), row))).alias("a"),
        F.sort_array(F.collect_set(F.when(~F.col("preferred"), row))).alias("b"),
    ).filter("size(a) > 0 AND size(b) > 0")

    # The first place where the two differ in role or text ends the common prefix.
    same = F.zip_with("a", "b", lambda a, b: (a["role"] == b["role"]) & (a["text"] == b["text"]))
    differs = F.array_position(F.transform(same, lambda equal: F.coalesce(equal, F.lit(False))), False)
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("a")).cast("int")
    parts = sides.withColumn("shared", shared).select(
        "pair_id", F.col("shared").alias("shared_turns"),
        F.slice("a", F.lit(1), F.col("shared")).alias("prompt"),
        F.slice("a", F.col("shared") + 1, F.size("a")).alias("chosen"),
        F.slice("b", F.col("shared") + 1, F.size("b")).alias("rejected"),
    )
    return parts.select(
        "pair_id", "shared_turns", _rendered(F.col("prompt")).alias("prompt"),
        _rendered(F.col("chosen")).alias("chosen"), _learnt_spans(F.col("chosen")).alias("chosen_learnt"),
        _rendered(F.col("rejected")).alias("rejected"), _learnt_spans(F.col("rejected")).alias("rejected_learnt"),
    )
