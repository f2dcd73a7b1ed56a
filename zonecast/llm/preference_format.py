"""Training text for preference tuning: one prompt and two masked completions per pair of conversations.

The longest run of turns that the chosen and the rejected conversation begin
with alike is rendered once, as the prompt.  What follows becomes the two
completions; only the assistant's words in them are trained on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _render(turns: Column) -> Column:
    """Turns as text: a role line, the words, an end mark."""
    return F.array_join(F.transform(turns, _render_turn), "")


def _header(turn: Column) -> Column:
    return F.concat(F.lit("<|"), turn["role"], F.lit("|>\n"))


def _render_turn(turn: Column) -> Column:
    return F.concat(_header(turn), turn["text"], F.lit("<|end|>\n"))


def _trained_spans(turns: Column) -> Column:
    """Start and end, in characters, of each assistant turn's words with their end mark."""
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<start:int,end:int>>").alias("spans"))

    def add(state: Column, turn: Column) -> Column:
        begin = state["at"] + F.length(_header(turn))
        end = begin + F.length(turn["text"]) + len("<|end|>")
        span = F.array(F.struct(begin.alias("start"), end.alias("end")))
        spans = F.when(turn["role"] == "assistant", F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct((end + 1).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, start, add, lambda state: state["spans"])


def format_preferences(turns: DataFrame) -> DataFrame:
    """One row per ``pair_id``: ``prompt``, ``chosen``, ``rejected`` and the spans of each that are trained on.

    ``turns`` has ``pair_id``, ``is_chosen``, ``turn``, ``role`` and ``text``;
    other columns are ignored.  Turns are ordered by number, then role and
    text; repeated rows count once.  A NULL role is ``unknown`` and a NULL text
    is empty.  If one side is missing, its completion is empty and the prompt
    is too.  Two equal conversations are all prompt.  Rows whose ``is_chosen``
    is NULL are ignored.
    """
    turn = F.struct("turn", F.coalesce("role", F.lit("unknown")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    side = lambda chosen: F.sort_array(F.collect_set(F.when(F.col("is_chosen") == chosen, turn)))
    pairs = turns.groupBy("pair_id").agg(side(True).alias("chosen"), side(False).alias("rejected"))
    differs = F.zip_with("chosen", "rejected", lambda a, b: (a["role"].eqNullSafe(b["role"]) & a["text"].eqNullSafe(b["text"])))
    first = F.array_position(differs, F.lit(False)).cast("int")
    shared = F.when(first == 0, F.size("chosen")).otherwise(first - 1)
    pairs = pairs.withColumn("prompt_turns", shared)
    rest = lambda name: F.slice(name, F.col("prompt_turns") + 1, F.greatest(F.size(name) - F.col("prompt_turns"), F.lit(0)))
    pairs = pairs.select("pair_id", "prompt_turns", F.slice("chosen", F.lit(1), F.col("prompt_turns")).alias("shared"), rest("chosen").alias("chosen"), rest("rejected").alias("rejected"))
    return pairs.select(
        "pair_id",
        "prompt_turns",
        _render(F.col("shared")).alias("prompt"),
        _render(F.col("chosen")).alias("chosen"),
        _render(F.col("rejected")).alias("rejected"),
        _trained_spans(F.col("chosen")).alias("chosen_trained"),
        _trained_spans(F.col("rejected")).alias("rejected_trained"),
    )
