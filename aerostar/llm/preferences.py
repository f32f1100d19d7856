"""Preference formatting: one prompt from the turns that two conversations share, and two masked completions.

A pair has the columns ``chosen`` and ``rejected``, each an array of (role, text) turns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|{}|>\n", "\n<|end|>\n"


def render(turns: Column) -> Column:
    """Turns as one text: a line with the role, the turn's text and a closing line."""
    before, after = OPEN.split("{}")
    return F.array_join(F.transform(turns, lambda t: F.concat(
        F.lit(before), F.coalesce(t["role"], F.lit("unknown")), F.lit(after), F.coalesce(t["text"], F.lit("")),
        F.lit(CLOSE))), "")


def trained_spans(turns: Column, role: str = "assistant") -> Column:
    """Where the rendered turns hold text to learn: (start, stop) in code points of each of ``role``'s turns.

    The closing line is learnt too, so that the model learns to stop.  All else is masked.
    """
    head = len(OPEN) - 2
    text = lambda t: F.char_length(F.coalesce(t["text"], F.lit("")))
    name = lambda t: F.char_length(F.coalesce(t["role"], F.lit("unknown")))
    empty = F.array().cast("array<struct<start:int,stop:int>>")

    def add(state: Column, t: Column) -> Column:
        start = state["end"] + head + name(t)
        stop = start + text(t) + len(CLOSE)
        span = F.array(F.struct(start.cast("int").alias("start"), stop.cast("int").alias("stop")))
        return F.struct(stop.cast("int").alias("end"),
                        F.when(t["role"] == role, F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(turns, F.struct(F.lit(0).alias("end"), empty.alias("spans")), add, lambda s: s["spans"])


def format_pairs(pairs: DataFrame) -> DataFrame:
    """Replace ``chosen`` and ``rejected`` by the prompt and both completions with their spans to learn.

    The prompt is the longest run of equal first turns; null roles and texts equal null.  Where
    one conversation begins with all of the other, or both are equal, the shorter completion is
    empty.  A null array counts as no turns.  Other columns pass unchanged; those with the names
    of new columns are replaced.
    """
    none = F.array().cast(pairs.schema["chosen"].dataType)
    sides = {side: F.coalesce(side, none) for side in ("chosen", "rejected")}
    both = F.arrays_zip(sides["chosen"].alias("a"), sides["rejected"].alias("b"))
    differs = F.transform(both, lambda z: ~(z["a"]["role"].eqNullSafe(z["b"]["role"])
                                            & z["a"]["text"].eqNullSafe(z["b"]["text"])
                                            & z["a"].isNotNull() & z["b"].isNotNull()))
    shared = F.when(F.array_contains(differs, True), F.array_position(differs, True) - 1).otherwise(F.size(both))
    rest = pairs.withColumn("shared_turns", shared.cast("int")).withColumn(
        "prompt", render(F.slice(sides["chosen"], F.lit(1), F.col("shared_turns"))))
    for side, turns in sides.items():
        own = F.slice(turns, F.col("shared_turns") + 1, F.greatest(F.size(turns), F.lit(0)))
        rest = rest.withColumns({f"{side}_completion": render(own), f"{side}_spans": trained_spans(own)})
    return rest.drop("chosen", "rejected")
