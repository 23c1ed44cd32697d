"""Remove long passages that occur more than once in a corpus.

Every passage of the minimum length holds an anchor, the smallest hash among its
shorter word sequences.  Documents meet on their anchors, where the hashes of all
passages that hold a shared one are compared; overlapping repeated passages merge
into maximal repeats.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.repeats import Rule, Units, hashed_order, remove_repeats
from shelfmark.llm.sequences import words_of


def word_units(texts: list[bytes]) -> Units:
    words = words_of(texts)
    return Units(words.hash, words.first)


def cut_words(texts: list[bytes], text: np.ndarray, start: np.ndarray, end: np.ndarray) -> list[bytes]:
    words = words_of(texts)
    first = words.first[text]
    return [words.buffer[a:b].tobytes() for a, b in
            zip(words.start[first + start].tolist(), words.end[first + end - 1].tolist())]


def join_words(stretches: list[bytes]) -> bytes:
    return b" ".join(w for s in stretches for w in s.split())


def remove_repeated_passages(docs: DataFrame, words: int = 35) -> DataFrame:
    """Remove every word of a passage of ``words`` words that also starts
    elsewhere, in the same document or another.  ``kept`` holds the remaining
    words, one blank apart.  See ``repeats.remove_repeats`` for the other columns
    and for nulls and repeated ids; ``words`` is at least 2."""
    return remove_repeats(docs, Rule(words, min(8, words - 1), False, word_units, cut_words, hashed_order, join_words))


def run_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    found = remove_repeated_passages(spark.read.parquet(f"{root}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("bigint"), lambda n, r: n + r["end"] - r["start"])
    return found.select("doc_id", F.col("n_units").alias("n_words"), removed.alias("n_removed"),
                        F.sha2("kept", 256).alias("kept_sha256"))
