"""Packing whole documents into short training sequences, best fit online.

Each task keeps a fixed number of sequences open.  A bitset has a bit for every
amount of free space that an open sequence offers, so the fullest sequence with
room for a document is one shift and one lowest set bit away.  When a new
sequence is needed and all places are taken, the fullest one closes.  A placed
piece is final, so a task holds the open sequences' free space and nothing of
the documents.
"""

from __future__ import annotations

import base64
import functools
import itertools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from shelfmark.llm.sequences import slices

SCHEMA = ("doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
          "sequence_id bigint, offset bigint")
ARROW = pa.schema([(name, pa.int32() if kind == "int" else pa.int64())
                   for name, kind in (f.split() for f in SCHEMA.split(", "))])

# How the vocabulary's tokenizer splits text before merging bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
END_OF_TEXT = "<|endoftext|>"  # its id follows the ranks


def rank_file(folder: str | None = None, name: str = "byte_bpe_50k.tiktoken") -> bytes:
    """Contents of a file of byte-pair ranks; the folder defaults to
    ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


@functools.lru_cache(maxsize=1)
def byte_tokens(ranks: bytes) -> tiktoken.Encoding:
    """The tokenizer of a rank file, shared by a worker's tasks."""
    merges = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=merges, special_tokens={END_OF_TEXT: len(merges)})


def token_ids(tokenizer: tiktoken.Encoding, text: str, end_id: int) -> np.ndarray:
    """Ids of a text and its end, as little-endian 32-bit integers."""
    ids = tokenizer.encode(text, allowed_special="all") if END_OF_TEXT in text else tokenizer.encode_ordinary(text)
    ids.append(end_id)
    return np.array(ids, dtype="<u4")


class OpenSequences:
    """At most ``limit`` open sequences of ``capacity`` tokens."""

    def __init__(self, capacity: int, limit: int, first_id: int):
        self.capacity, self.limit, self.next_id = capacity, limit, first_id
        self.free = 0  # bit f is set when an open sequence has f tokens of free space
        self.by_free: list[list[int]] = [[] for _ in range(capacity + 1)]
        self.count = 0

    def _take(self, at_least: int) -> tuple[int, int]:
        """Free space and id of the fullest open sequence with that much room."""
        fits = self.free >> at_least
        room = at_least + (fits & -fits).bit_length() - 1
        sequences = self.by_free[room]
        found = sequences.pop()
        if not sequences:
            self.free ^= 1 << room
        self.count -= 1
        return room, found

    def place(self, size: int) -> tuple[int, int]:
        """The sequence of a piece of ``size`` tokens and its offset there."""
        if self.free >> size:
            room, sequence = self._take(size)
        else:
            room, sequence = self.capacity, self.next_id
            self.next_id += 1
        left = room - size
        if left:
            if self.count == self.limit:
                self._take(1)
            self.by_free[left].append(sequence)
            self.free |= 1 << left
            self.count += 1
        return sequence, self.capacity - room


def pack_whole_documents(docs: DataFrame, ranks: bytes, capacity: int = 1024, end_id: int = 2,
                         open_sequences: int = 4096) -> DataFrame:
    """One row per piece: its number and start in the document, its length and
    checksum, and its place in a sequence of at most ``capacity`` tokens.

    Only documents longer than a sequence are cut: into full sequences after a
    first piece that takes what is over.  A null or empty text is the end token
    alone.  Rows that repeat an id, or have none, are packed as documents of
    their own; other columns are ignored.  Malformed characters count as U+FFFD.
    Sequence ids are unique across tasks: the partition number above, a counter
    below.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = byte_tokens(ranks)
        sequences = OpenSequences(capacity, open_sequences, TaskContext.get().partitionId() << 36)
        for rows, texts in slices(batches):
            placed = []
            for doc, text in zip(rows.column("doc_id").to_pylist(), texts):
                ids = token_ids(tokenizer, text.decode("utf-8", "replace"), end_id)
                cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(itertools.pairwise(cuts)):
                    sequence, offset = sequences.place(end - start)
                    placed.append((doc, piece, start, end - start, zlib.crc32(ids[start:end]), sequence, offset))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*placed), ARROW)], schema=ARROW)

    return docs.select("doc_id", "text").mapInArrow(run, SCHEMA)


def run_whole_document_packing(spark: SparkSession, root: str) -> DataFrame:
    return pack_whole_documents(spark.read.parquet(f"{root}/documents.parquet"), rank_file())
