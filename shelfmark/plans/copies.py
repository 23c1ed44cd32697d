"""Writing counted rows out again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

STEP = 100_000


def repeat_rows(df: DataFrame, copies: str) -> DataFrame:
    """Each row as often as its column ``copies`` says, without that column.

    Rows are counted out in steps, so no array grows with the number of copies
    beyond one element per step.
    """
    steps = F.sequence(F.lit(0).cast("long"), F.floor((F.col(copies) - 1) / STEP))
    stepped = df.where(F.col(copies) > 0).withColumn("_step", F.explode(steps))
    left = F.least(F.lit(STEP).cast("long"), F.col(copies) - F.col("_step") * STEP)
    return stepped.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), left))).drop("_step", "_copy", copies)
