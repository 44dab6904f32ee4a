"""Format pairs of conversations for preference training."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def rendered(turns: Column, learned_role: str) -> Column:
    """Turns as segments of text, each with whether a model learns from it:
    the words of ``learned_role`` and their end, but no header."""
    return F.flatten(F.transform(turns, lambda t: F.array(
        F.struct(F.concat(F.lit("<|"), F.coalesce(t.role, F.lit("")), F.lit("|>\n")).alias("text"),
                 F.lit(False).alias("learned")),
        F.struct(F.concat(F.coalesce(t.text, F.lit("")), F.lit("<|end|>\n")).alias("text"),
                 F.coalesce(t.role == learned_role, F.lit(False)).alias("learned")))))


def format_preferences(pairs: DataFrame, chosen: str = "chosen", rejected: str = "rejected",
                       learned_role: str = "assistant") -> DataFrame:
    """Split pairs of conversations into one prompt and two completions.

    ``chosen`` and ``rejected`` are arrays of turns with ``role`` and
    ``text``.  The longest run of equal first turns is rendered once as the
    prompt; what follows in each is its completion, in segments marked with
    whether they count for the loss.  Returns ``pair`` (a struct of the other
    columns), ``prompt, shared_turns, chosen, rejected``.  A null
    conversation has no turns; equal conversations give empty completions.
    """
    others = [c for c in pairs.columns if c not in (chosen, rejected)]
    turns = [F.coalesce(F.col(c), F.array().cast(pairs.schema[c].dataType)) for c in (chosen, rejected)]
    rows = pairs.select(F.struct(*others).alias("pair"), turns[0].alias("a"), turns[1].alias("b"))
    equal = F.zip_with("a", "b", lambda x, y: x.eqNullSafe(y) & x.isNotNull() & y.isNotNull())
    differs = F.array_position(equal, False)
    shared = F.when(differs > 0, differs - 1).otherwise(F.size("a")).cast("int")
    rows = rows.withColumn("shared_turns", shared)
    rest = lambda c: F.slice(c, F.col("shared_turns") + 1, F.greatest(F.size(c) - F.col("shared_turns"), F.lit(0)))
    return rows.select(
        "pair", F.array_join(F.transform(rendered(F.slice("a", F.lit(1), F.col("shared_turns")), learned_role),
                                         lambda s: s.text), "").alias("prompt"),
        "shared_turns", rendered(rest("a"), learned_role).alias("chosen"),
        rendered(rest("b"), learned_role).alias("rejected"))
