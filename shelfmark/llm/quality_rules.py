"""Quality rules: drop texts that are too short or that repeat themselves.

Repetition is measured on a suffix array of each text's words.  The longest
common prefix of neighbouring suffixes gives, for every word position, the
longest stretch starting there that occurs again in the same text; the maximal
repeated stretches are the union of these.  A text is rejected when repeated
stretches cover too large a share of its words or when one is too long.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from shelfmark.llm.sequences import Words, mix, over_slices, prefix_sums, stretch, words_of

SYMBOLS = b"#*$%&|<>"
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
            "repeat_covered_words", "longest_repeat"]


@dataclass(frozen=True)
class Limits:
    min_words: int = 10
    max_window_percent: int = 20  # words in repeated five-word windows
    min_repeat: int = 10  # words from which a repeated stretch counts; shorter ones recur by chance in long prose
    max_covered_percent: int = 25
    max_longest: int = 50


def _per_text(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each text's stretch."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]


def _groups(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sort order of ``keys`` and, in that order, where a new key begins."""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    return order, np.concatenate([[True], ordered[1:] != ordered[:-1]]) if len(keys) else np.zeros(0, bool)


def suffix_ranks(words: Words) -> list[np.ndarray]:
    """Prefix doubling: level ``l`` ranks every position by the ``2**l`` words
    from it on; equal ranks mean equal stretches of one text.  It ends when no
    two suffixes tie."""
    n = len(words.hash)
    text = words.text.astype(np.uint64)
    order, new = _groups(mix(words.hash + text * np.uint64(0x2545F4914F6CDD1D)))
    rank = np.empty(n, dtype=np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(n), 0))
    levels, step = [rank], 1
    last = words.first[1:][text.astype(np.int64)] if n else np.zeros(0, np.int64)
    tied = order[~(new & np.append(new[1:], True))] if n else order
    while len(tied):
        after = np.where(tied + step < last[tied], levels[-1][np.minimum(tied + step, n - 1)] + 1, -tied - 1)
        by = np.lexsort((after, levels[-1][tied]))
        tied, after = tied[by], after[by]
        old = levels[-1][tied]
        group = np.concatenate([[True], old[1:] != old[:-1]])
        new = group | np.concatenate([[True], after[1:] != after[:-1]])
        place = np.arange(len(tied))
        offset = place - np.maximum.accumulate(np.where(group, place, 0))
        rank = levels[-1].copy()
        rank[tied] = old + np.maximum.accumulate(np.where(new, place, 0)) - (place - offset)
        levels.append(rank)
        tied = tied[~(new & np.append(new[1:], True))]
        step *= 2
    return levels


def longest_repeats(words: Words) -> np.ndarray:
    """For each position, the words of the longest stretch starting there that
    also starts elsewhere in the text: the larger common prefix with the two
    neighbours in suffix order."""
    n = len(words.hash)
    levels = suffix_ranks(words)
    order = np.argsort(levels[-1], kind="stable")
    left, right = order[:-1], order[1:]
    common = np.zeros(max(n - 1, 0), dtype=np.int64)
    open_ = np.flatnonzero(levels[0][left] == levels[0][right]) if n else np.zeros(0, np.int64)
    for level in range(len(levels) - 1, -1, -1):
        a, b = left[open_] + common[open_], right[open_] + common[open_]
        inside = np.maximum(a, b) < n
        a, b = np.minimum(a, n - 1), np.minimum(b, n - 1)
        common[open_[inside & (levels[level][a] == levels[level][b])]] += 1 << level
    out = np.zeros(n, dtype=np.int64)
    np.maximum.at(out, left, common)
    np.maximum.at(out, right, common)
    return out


def covered(length: np.ndarray) -> np.ndarray:
    """Positions inside any stretch ``[i, i + length[i])``."""
    reach = np.maximum.accumulate(np.arange(len(length)) + length) if len(length) else length
    return np.arange(len(length)) < reach


def repeated_windows(words: Words, size: int = 5) -> np.ndarray:
    """Words covered by a ``size``-word window that occurs twice in its text."""
    n = len(words.hash)
    starts = np.arange(max(n - size + 1, 0))
    text = words.text
    starts = starts[text[starts] == text[starts + size - 1]]
    keys = stretch(prefix_sums(words.hash), starts, starts + size)
    order, new = _groups(mix(keys + text[starts].astype(np.uint64)))
    length = np.zeros(n, dtype=np.int64)
    if len(order):
        length[starts[order[~(new & np.append(new[1:], True))]]] = size
    return covered(length)


def _duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip(b" \t\r\v\f")]
    return len(lines) - len(set(lines))


def measure(texts: list[bytes], limits: Limits = Limits()) -> dict[str, np.ndarray]:
    words = words_of(texts)
    first = words.first
    byte_end = np.cumsum([len(t) + 1 for t in texts])
    byte_first = np.concatenate([[0], byte_end])
    blank = (words.buffer == 32) | ((words.buffer >= 9) & (words.buffer <= 13))
    repeats = longest_repeats(words)
    repeats[repeats < limits.min_repeat] = 0
    longest = np.zeros(len(texts), dtype=np.int64)
    np.maximum.at(longest, words.text, repeats)
    return {
        "n_words": np.diff(first),
        "word_chars": _per_text(~blank & ((words.buffer & 0xC0) != 0x80), byte_first),
        "n_symbols": _per_text(np.isin(words.buffer, np.frombuffer(SYMBOLS, np.uint8)), byte_first),
        "n_dup_lines": np.array([_duplicate_lines(t) for t in texts], dtype=np.int64),
        "n_repeat_words": _per_text(repeated_windows(words), first),
        "repeat_covered_words": _per_text(covered(repeats), first),
        "longest_repeat": longest,
    }


def quality_measures(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """``docs`` with one column per measure, ``base_failed`` and ``kept``.

    A null or empty text has no words and fails.  Columns of ``docs`` that are
    named like a result column are replaced.
    """
    carried = [c for c in docs.columns if c.lower() not in {*MEASURES, "base_failed", "kept"}]
    docs = docs.select(*[f"`{c}`" for c in carried])
    text_at = [c.lower() for c in carried].index("text")

    def work(rows: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
        m = measure(texts, limits)
        failed = (m["n_words"] < limits.min_words) | (
            100 * m["n_repeat_words"] > limits.max_window_percent * m["n_words"])
        kept = ~failed & (100 * m["repeat_covered_words"] <= limits.max_covered_percent * m["n_words"]) & (
            m["longest_repeat"] <= limits.max_longest)
        return pa.RecordBatch.from_arrays(
            [*rows.columns, *(pa.array(m[c], pa.int64()) for c in MEASURES), pa.array(failed), pa.array(kept)],
            [*carried, *MEASURES, "base_failed", "kept"])

    fields = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema]
                       + [f"{c} bigint" for c in MEASURES] + ["base_failed boolean", "kept boolean"])
    return docs.mapInArrow(over_slices(work, carried[text_at]), fields)


def passing_documents(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """The documents that pass, with their own columns."""
    names = [f"_{i}" for i in range(len(docs.columns))]
    plain = docs.toDF(*["text" if c.lower() == "text" else n for c, n in zip(docs.columns, names)])
    return quality_measures(plain, limits).where("kept").select(*plain.columns).toDF(*docs.columns)


def run_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    return quality_measures(docs).drop("text")
