"""Format pairs of conversations for preference training.

The chosen and the rejected conversation of a pair usually share their first
turns.  The longest common prefix is rendered once as the prompt; what follows
becomes two completions in which only the assistant's turns are trained on.
All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OPEN, CLOSE = "<|im_start|>", "<|im_end|>"


def _header(turn: Column) -> Column:
    return F.concat(F.lit(OPEN), turn["role"], F.lit("\n"))


def _body(turn: Column) -> Column:
    return F.concat(turn["text"], F.lit(CLOSE + "\n"))


def _completion(turns: Column, trained_role: str) -> Column:
    """Each turn as two segments: its header, and its text, which is trained on
    if the turn has the trained role."""
    segment = lambda text, trained: F.struct(text.alias("text"), trained.alias("trained"))
    return F.flatten(F.transform(turns, lambda t: F.array(
        segment(_header(t), F.lit(False)), segment(_body(t), t["role"] == trained_role))))


def preference_pairs(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """``turns`` holds ``pair_id``, ``chosen`` (boolean), ``turn``, ``role`` and
    ``text``.  Per pair: ``prompt``, ``prompt_turns``, and the completions
    ``chosen`` and ``rejected`` as segments of ``text`` and ``trained``.

    Turns are taken in order of ``turn``, ties by role and text; exact copies of
    a turn count once.  Null roles and texts are empty.  A side without turns, or
    equal to the whole prompt, has an empty completion.  Rows with a null
    ``chosen`` belong to no side and are left out; null pair ids form a pair.
    The markers of turns inside a text lose their bar, so no text opens a turn.
    """
    plain = lambda c: F.replace(F.coalesce(F.col(c).cast("string"), F.lit("")), F.lit("<|im_"), F.lit("<im_"))
    turn = F.struct("turn", plain("role").alias("role"), plain("text").alias("text"))
    side = lambda flag: F.sort_array(F.collect_set(F.when(F.col("chosen") == flag, turn)))
    content = lambda turns: F.transform(turns, lambda t: F.struct(t["role"], t["text"]))
    pairs = (turns.where("chosen is not null").groupBy("pair_id").agg(side(True).alias("a"), side(False).alias("b"))
             .withColumns({"a": content(F.col("a")), "b": content(F.col("b"))}))
    shorter = F.least(F.size("a"), F.size("b"))
    parted = F.array_position(F.zip_with(F.slice("a", 1, shorter), F.slice("b", 1, shorter), lambda x, y: x == y), False)
    pairs = pairs.withColumn("common", F.when(parted > 0, parted - 1).otherwise(shorter).cast("int"))
    rest = lambda c: _completion(F.slice(c, F.col("common") + 1, F.size(c)), trained_role)
    return pairs.select(
        "pair_id", F.array_join(F.transform(F.slice("a", 1, F.col("common")), lambda t: F.concat(_header(t), _body(t))), "").alias("prompt"),
        F.col("common").alias("prompt_turns"), rest("a").alias("chosen"), rest("b").alias("rejected"))
