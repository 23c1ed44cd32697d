"""Packing tokenised documents into fixed-length training sequences.

Each task packs its documents online.  A level array counts the partially
filled sequences by fill level; every document remainder goes to the level
that keeps the sum of squared counts smallest, which spreads the open
sequences over all levels so that later remainders find a close fit.  When a
task ends, the sequences still open are merged by cutting documents, and the
tokens left over after the last full sequence are laid out as sequences whose
lengths are powers of two, which need no padding.
"""

from __future__ import annotations

import functools
import itertools
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.sequences import slices

SCHEMA = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")
ARROW = pa.schema([(f.split()[0], pa.int64()) for f in SCHEMA.split(", ")])


class WordTokens:
    """Token ids of a text, as little-endian 32-bit integers, from the ids of
    its words.  Exact for tokenizers that lower-case, drop white space and never
    join letters or digits with what follows them; each distinct word then
    passes the tokenizer once.

    Known words are kept as arrays of 64-bit hashes and ids, a tenth of what
    they would take as Python objects.
    """

    CLOSING = re.compile(rb"[.,;:!?](?<=[a-z0-9].)(?=\s|\Z)")  # a word of its own, as most words occur without it
    LOT = 500  # words that pass the tokenizer together

    def __init__(self, tokenizer_json: str, end_id: int, keep: int = 1_200_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.end = end_id.to_bytes(4, "little")
        self.keep = keep
        self.hash = self.start = self.size = np.zeros(0, np.int64)  # of each known word, by hash; its ids are ids[start:start + size]
        self.ids = np.zeros(0, "<u4")

    def _forget(self) -> None:
        """Keep the words that were known first, which are the most frequent."""
        limit = np.sort(self.start)[self.keep // 2]
        old = self.start < limit
        self.hash, self.start, self.size, self.ids = self.hash[old], self.start[old], self.size[old], self.ids[:limit].copy()

    def _learn(self, hashes: np.ndarray, words: list[bytes]) -> None:
        size, ids = [], [self.ids]
        for i in range(0, len(words), self.LOT):
            lot = [w.decode("utf-8", "replace") for w in words[i:i + self.LOT]]
            found = [e.ids for e in self.tokenizer.encode_batch_fast(lot, add_special_tokens=False)]
            size += map(len, found)
            ids.append(np.fromiter(itertools.chain.from_iterable(found), "<u4"))
        start = len(self.ids) + np.cumsum([0, *size[:-1]])
        at = np.searchsorted(self.hash, hashes)
        self.hash, self.start, self.size = (np.insert(old, at, new) for old, new in (
            (self.hash, hashes), (self.start, start), (self.size, size)))
        self.ids = np.concatenate(ids)

    def __call__(self, texts: list[bytes]) -> list[bytes]:
        # A special token's name must keep its case; it holds "<|".
        split = [self.CLOSING.sub(rb" \g<0>", t if b"<|" in t else t.lower()).split() for t in texts]
        words = list(itertools.chain.from_iterable(split))
        hashes, first, word = np.unique(np.fromiter(map(hash, words), np.int64, len(words)), return_index=True, return_inverse=True)
        if len(self.hash) > self.keep:
            self._forget()
        new = np.searchsorted(self.hash, hashes, "right") == np.searchsorted(self.hash, hashes)
        if new.any():
            self._learn(hashes[new], [words[i] for i in first[new].tolist()])
        at = np.searchsorted(self.hash, hashes)[word]
        end = np.cumsum(self.size[at])
        ids = self.ids[np.repeat(self.start[at] + self.size[at] - end, self.size[at]) + np.arange(end[-1] if len(end) else 0)]
        edges = np.concatenate([[0], end])[np.cumsum([0, *map(len, split)])]
        return [ids[a:b].tobytes() + self.end for a, b in itertools.pairwise(edges.tolist())]


@functools.lru_cache(maxsize=1)
def word_tokens(tokenizer_json: str, end_id: int) -> WordTokens:
    """Tasks that follow one another in a Python worker share known words."""
    return WordTokens(tokenizer_json, end_id)


class Packer:
    """Sum-of-squares packing of one task's documents."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id = capacity, first_id
        self.level = np.zeros(capacity + 1, dtype=np.int64)  # open sequences by fill
        self.open: dict[int, list[list]] = {}  # fill level to sequences, each a list of pieces
        self.done: list[tuple] = []

    def _close(self, pieces: list) -> None:
        offset = 0
        for doc, start, ids, total in pieces:
            n = len(ids) // 4
            self.done.append((doc, start, n, zlib.crc32(ids), total, self.next_id, offset))
            offset += n
        self.next_id += 1

    def add(self, doc: int, ids: bytes) -> None:
        total = len(ids) // 4
        whole = total - total % self.capacity
        for start in range(0, whole, self.capacity):
            self._close([(doc, start, ids[4 * start:4 * (start + self.capacity)], total)])
        if whole == total:
            return
        size = total - whole
        # Moving a sequence from fill f to f + size changes the sum of squares
        # by 2 * (count[f + size] - count[f] + 1); a full one leaves the array.
        gain = self.level[size:] - self.level[:self.capacity - size + 1] + 1
        gain[-1] = -self.level[self.capacity - size]
        gain[0] = self.level[size]  # a new sequence
        gain[1:][self.level[1:self.capacity - size + 1] == 0] = np.iinfo(np.int64).max
        if size == self.capacity:
            gain[0] = 0
        fill = int(np.argmin(gain[::-1]))
        fill = len(gain) - 1 - fill  # of equal choices the fullest
        pieces = self.open[fill].pop() if fill else []
        self.level[fill] -= fill > 0
        pieces.append((doc, whole, ids[4 * whole:], total))
        if fill + size == self.capacity:
            self._close(pieces)
        else:
            self.open.setdefault(fill + size, []).append(pieces)
            self.level[fill + size] += 1

    def finish(self) -> None:
        """Merge what is still open, cutting documents where sequences end."""
        rest = [p for fill in sorted(self.open, reverse=True) for pieces in self.open[fill] for p in pieces]
        left = sum(len(p[2]) // 4 for p in rest)
        room, held = 0, []
        for doc, start, ids, total in rest:
            while ids:
                if not room:
                    room = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
                n = min(room, len(ids) // 4)
                held.append((doc, start, ids[:4 * n], total))
                ids, start, room, left = ids[4 * n:], start + n, room - n, left - n
                if not room:
                    self._close(held)
                    held = []
        self.open, self.level[:] = {}, 0

    def take(self) -> pa.RecordBatch:
        rows, self.done = self.done, []
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in (zip(*rows) if rows else [[]] * len(ARROW))], schema=ARROW)


def pack_documents(docs: DataFrame, tokenizer_json: str, capacity: int = 4096, end_id: int = 2) -> DataFrame:
    """One row per piece of a document: where it starts in the document, its
    length and checksum, and its place in a sequence of ``capacity`` tokens.

    A null or empty text is the end token alone.  Repeated ids are packed as
    documents of their own.  A task holds at most one open sequence per
    document and fill level it has seen, never whole texts.  Sequence ids are
    unique across tasks: the partition number above, a counter below.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = word_tokens(tokenizer_json, end_id)
        packer = Packer(capacity, TaskContext.get().partitionId() << 36)
        for rows, texts in slices(batches):
            for doc, ids in zip(rows.column("doc_id").to_pylist(), tokens(texts)):
                packer.add(doc, ids)
            yield packer.take()
        packer.finish()
        yield packer.take()

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def tokenizer_file(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """Contents of a tokenizer file; the folder defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def run_packing(spark: SparkSession, root: str) -> DataFrame:
    return pack_documents(spark.read.parquet(f"{root}/documents.parquet"), tokenizer_file())
