"""Remove long byte strings that an earlier document already holds.

Prefix-free parsing: hashes of short runs cut the texts into overlapping
phrases, and equal text gives equal phrases wherever it stands.  A highly
repetitive corpus thus has a small dictionary of distinct phrases.  Phrases
that repeat as a whole are settled on the parse alone; for the others, the
suffixes of the dictionary's phrases are sorted, ties by document, so that
equal strings are neighbours in corpus order.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.repeats import Rule, Units, heads, remove_repeats


GROUP_BYTES = 3 << 20  # text per range of seeds; bytes make more phrases than words do


def byte_units(texts: list[bytes]) -> Units:
    return Units(np.frombuffer(b"".join(texts), np.uint8).astype(np.uint64) + np.uint64(1),
                 np.concatenate([[0], np.cumsum([len(t) for t in texts])]).astype(np.int64))


def cut_bytes(texts: list[bytes], text: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[bytes]:
    return [texts[t][a:b] for t, a, b in zip(text.tolist(), start.tolist(), end.tolist())]


def suffix_order(values: np.ndarray, start: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Suffix array of the given positions, compared over ``window`` bytes and
    eight bytes at a time."""
    raw = np.append(values - np.uint64(1), np.zeros(8, np.uint64))
    eight = np.zeros(len(values) + 1, np.uint64)
    for i in range(8):
        eight = (eight << np.uint64(8)) | raw[i:i + len(eight)]
    keys = [eight[start + min(i, window - 8)] for i in range(0, window, 8)]
    order = np.lexsort(keys[::-1])
    return order, np.cumsum(heads(*(k[order] for k in keys))) - 1


def remove_repeated_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every byte of a ``length``-byte string that also starts in a
    document with a smaller id.  See ``repeats.remove_repeats`` for the columns
    and for nulls and repeated ids; ``length`` is at least 24."""
    return remove_repeats(docs, Rule(length, min(20, length - 4), True, byte_units, cut_bytes, suffix_order, b"".join,
                                     GROUP_BYTES))


def run_repeated_bytes(spark: SparkSession, root: str) -> DataFrame:
    found = remove_repeated_bytes(spark.read.parquet(f"{root}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", F.col("n_units").alias("n_bytes"), removed.alias("n_removed"),
                        F.size("removed").cast("bigint").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
