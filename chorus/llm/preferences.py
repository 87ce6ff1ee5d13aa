"""Render preference pairs for training: one prompt, two masked completions.

The turns that a chosen and a rejected conversation share at their start are
the prompt and are rendered once.  What follows in each is its completion.
Only what the assistant says in a completion is to be learnt, so each
completion comes with the spans of its assistant turns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEGIN, MIDDLE, END = "<|im_start|>", "\n", "<|im_end|>\n"
LEARNT_ROLE = "assistant"


def conversations(turns: DataFrame) -> DataFrame:
    """``conv_id, turns``: the turns of each conversation in order, as structs of ``role`` and ``text``.

    ``turns`` needs ``conv_id, turn, role, text``; other columns are ignored.
    Equal turn numbers are ordered by role and text, missing ones come first,
    and exact copies of a turn count once.
    """
    rows = turns.select("conv_id", "turn", "role", "text").distinct()
    listed = F.array_sort(F.collect_list(F.struct("turn", "role", "text")))
    return rows.groupBy("conv_id").agg(
        F.transform(listed, lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))).alias("turns"))


def completion(turns: str) -> str:
    """SQL for the text of ``turns`` and the spans to learn: code points, the closing mark included."""
    header = f"'{BEGIN}' || t.role || '{MIDDLE}'"
    body = f"a.at + length({header})"
    return f"""struct(
        array_join(transform({turns}, t -> {header} || t.text || '{END}'), '') as text,
        aggregate({turns}, struct(0 as at, cast(array() as array<struct<start: int, end: int>>) as learn),
            (a, t) -> struct({body} + length(t.text) + {len(END)} as at,
                if(t.role = '{LEARNT_ROLE}', array_append(a.learn, struct(
                    {body} as start, {body} + length(t.text) + {len(END.strip())} as end)), a.learn) as learn),
            a -> a.learn) as learn)"""


def format_preferences(pairs: DataFrame) -> DataFrame:
    """``pair_id, n_shared, prompt, chosen, rejected`` for every pair of conversations.

    ``pairs`` needs ``pair_id`` and, as arrays of ``role, text``, ``chosen`` and
    ``rejected``; other columns are ignored.  ``n_shared`` counts the turns of
    the prompt; a completion is a struct of ``text`` and ``learn``, the spans
    to learn.  A null conversation has no turns, a null role is ``user`` and a
    null text is empty.  Equal conversations leave two empty completions.
    Repeated pairs keep a row each.
    """
    clean = lambda side: F.expr(f"""transform(coalesce({side}, array()),
        t -> struct(coalesce(t.role, 'user') as role, coalesce(t.text, '') as text))""").alias(side)
    sides = pairs.select("pair_id", clean("chosen"), clean("rejected"))
    # The first turn that differs, or that only one side has, ends the prompt.
    same = F.expr("zip_with(chosen, rejected, (c, r) -> coalesce(c = r, false))")
    shared = F.when(F.array_position(same, False) > 0, F.array_position(same, False) - 1).otherwise(F.size(same))
    split = sides.withColumn("n_shared", shared.cast("int"))
    rest = "slice({0}, n_shared + 1, size({0}))"
    return split.select("pair_id", "n_shared", F.expr(completion("slice(chosen, 1, n_shared)") + ".text").alias("prompt"),
                        F.expr(completion(rest.format("chosen"))).alias("chosen"),
                        F.expr(completion(rest.format("rejected"))).alias("rejected"))
