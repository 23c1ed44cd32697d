"""Keeping intermediate tables, and joins that are broadcast by checked size."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.session import checkpoint_dir

BROADCAST_ROWS = 1_000_000


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the session's shared checkpoint folder and read it back,
    so that later steps neither repeat its work nor depend on lost executors."""
    path = f"{checkpoint_dir(df.sparkSession).rstrip('/')}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` if it has at most ``rows`` (narrow) rows; beyond that
    Spark joins by shuffling."""
    return F.broadcast(df) if df.limit(rows + 1).count() <= rows else df


def _marked(docs: DataFrame, key: str, wanted: DataFrame, how: str) -> DataFrame:
    """``docs`` with ``_maybe``: whether its key may occur in ``wanted``.

    Keys are marked in a table of 2**24 bits, at most 2**18 rows, which is small
    enough to go to every task at any size of the data.
    """
    slot = F.pmod(F.xxhash64(F.col(key).cast("bigint")), F.lit(1 << 24))
    bit = F.expr("shiftleft(1L, cast(_slot % 64 as int))")
    marks = wanted.select(slot.alias("_slot")).select(F.shiftright("_slot", 6).alias("_word"), bit.alias("_bit"))
    table = marks.groupBy("_word").agg(F.bit_or("_bit").alias("_bits"))
    return (docs.withColumns({"_slot": slot, "_word": F.shiftright(slot, 6)}).join(F.broadcast(table), "_word", how)
            .withColumn("_maybe", F.coalesce(F.col("_bits").bitwiseAND(bit) != 0, F.lit(False))).select(*docs.columns, "_maybe"))


def rows_with(docs: DataFrame, key: str, wanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key occurs in ``wanted``, and a few others.

    Long texts that a join would drop are thus dropped before they are shuffled;
    with very many wanted keys less is dropped.
    """
    return _marked(docs, key, wanted, "inner").where("_maybe").drop("_maybe")


def rows_without(docs: DataFrame, key: str, unwanted: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose key does not occur in ``unwanted``.  Only rows
    that may have such a key are shuffled."""
    marked = _marked(docs, key, unwanted, "left")
    checked = marked.where("_maybe").join(unwanted.select(key), key, "left_anti")
    return marked.where("not _maybe").unionByName(checked).drop("_maybe")
