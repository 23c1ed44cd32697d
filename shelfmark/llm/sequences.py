"""Vectorised word and byte sequences of whole texts, for use inside tasks.

A *word* is a maximal run of bytes other than blank, tab, line feed, vertical
tab, form feed and carriage return.  Hashes are 64-bit polynomial hashes over
those bytes, so any stretch of a sequence is hashed from two prefix sums.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = np.uint64(0x9E3779B97F4A7C15 | 5)
INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SLICE_BYTES = 1 << 20
_powers: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xA0761D6478BD642F))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE**i and BASE**-i for i < n."""
    if len(_powers.get("up", ())) < n:
        size = max(n, 2 * SLICE_BYTES)
        for name, base in (("up", BASE), ("down", INVERSE)):
            steps = np.full(size, base, dtype=np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"][:n], _powers["down"][:n]


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Polynomial prefix sums; ``stretch`` hashes any stretch from them."""
    up, _ = powers(len(values) + 1)
    out = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:-1], out=out[1:])
    return out


def stretch(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each pair of positions."""
    _, down = powers(len(sums))
    return mix((sums[end] - sums[start]) * down[start])


@dataclass
class Words:
    """The words of several texts, one after the other."""

    buffer: np.ndarray  # bytes of all texts, a line feed after each
    start: np.ndarray  # first byte of each word
    end: np.ndarray  # byte after each word
    hash: np.ndarray
    first: np.ndarray  # text i has the words first[i]:first[i + 1]

    @property
    def text(self) -> np.ndarray:
        """Index of each word's text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def words_of(texts: list[bytes]) -> Words:
    joined = np.frombuffer(b"\n".join(texts) + b"\n", dtype=np.uint8)
    blank = (joined == 32) | ((joined >= 9) & (joined <= 13))
    edge = np.flatnonzero(np.diff(blank, prepend=True, append=True))
    start, end = edge[0::2], edge[1::2]
    if len(end) < len(start):
        start = start[:len(end)]
    text_end = np.cumsum([len(t) + 1 for t in texts])
    first = np.concatenate([[0], np.searchsorted(start, text_end)]).astype(np.int64)
    sums = prefix_sums(BYTE_VALUES[joined])
    return Words(joined, start, end, stretch(sums, start, end), first)


def slices(batches: Iterator[pa.RecordBatch], column: str = "text",
           max_bytes: int = SLICE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Consecutive rows of the batches with their whole texts as UTF-8 bytes
    (null as empty), cut so that one slice holds about ``max_bytes`` of text;
    a longer text is a slice of its own."""
    for batch in batches:
        whole = batch.column(column)
        begin = held = 0
        for i, size in enumerate([*pc.binary_length(whole).fill_null(0).to_pylist(), None]):
            if i > begin and (size is None or held and held + size > max_bytes):
                part = whole.slice(begin, i - begin)
                yield batch.slice(begin, i - begin), [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in part]
                begin, held = i, 0
            held += size or 0


def over_slices(work: Callable[[pa.RecordBatch, list[bytes]], pa.RecordBatch | None],
                column: str = "text") -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A ``mapInArrow`` function that applies ``work`` to each slice."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches, column):
            out = work(rows, texts)
            if out is not None:
                yield out

    return run
