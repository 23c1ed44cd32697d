"""Packing whole documents, on small made-up texts."""

from __future__ import annotations

import random
import struct
import zlib
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from shelfmark.llm.best_fit import OpenSequences, byte_tokens, pack_whole_documents, rank_file, token_ids
from shelfmark.llm.packing import tokenizer_file

SIGNS = ["a", "b", "1", "'", "s", " ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "é", ".", ",", "!", "<|endoftext|>", "<|",
         "ß", "٣", "²", "　", "the", "'re", "\0", "😀", "́", "\r", "​", "-"]


@pytest.fixture(scope="module")
def tokenizer():
    """The same vocabulary, read by another library."""
    return Tokenizer.from_str(tokenizer_file(name="byte_bpe_50k.json"))


def packed(ids) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def test_ids_equal_those_of_another_library(tokenizer):
    rng = random.Random(3)
    texts = ["".join(rng.choice(SIGNS) for _ in range(rng.randint(0, 14))) for _ in range(5000)]
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    found = byte_tokens(rank_file())
    assert [token_ids(found, t, 2).tobytes() for t in texts] == [packed([*e.ids, 2]) for e in expected]


def test_fullest_fitting_sequence_is_found_and_fullest_closes_first():
    rng = random.Random(5)
    sequences, open_ones, opened = OpenSequences(50, 6, 0), {}, 0
    for _ in range(3000):
        size = rng.randint(1, 50)
        sequence, offset = sequences.place(size)
        fitting = [room for room in open_ones.values() if room >= size]
        if fitting:
            assert open_ones.pop(sequence) == min(fitting) == 50 - offset
        else:
            assert (sequence, offset) == (opened, 0)
            opened += 1
        left = 50 - offset - size
        if left:
            if len(open_ones) == 6:
                fullest = min(open_ones.values())
                closed = [s for s, room in open_ones.items() if room == fullest and s not in sequences.by_free[fullest]]
                assert len(closed) == 1
                del open_ones[closed[0]]
            open_ones[sequence] = left


def test_pieces_cover_every_document_and_fill_sequences_without_gaps(spark, tokenizer):
    rng = random.Random(1)
    texts = [" ".join(rng.choice(("red", "green", "tree,", "x1")) for _ in range(rng.randint(0, 90))) for _ in range(300)]
    rows = [(i, t, "a") for i, t in enumerate(texts)]
    rows += [(300, None, None), (301, "", "b"), (302, "word " * 20_000, "b"), (5, "again", "b"), (None, "no id", "b")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, piece string").repartition(3)
    capacity = 64
    pieces = pack_whole_documents(docs, rank_file(), capacity, open_sequences=16).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    assert set(by_doc) == {r[0] for r in rows}
    for doc, text, _ in rows:
        if doc == 5:
            continue
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        found = sorted(by_doc[doc], key=lambda p: p.piece)
        assert [p.piece for p in found] == list(range(len(found)))
        assert [p.start for p in found] == [0, *range(len(ids) % capacity or capacity, len(ids), capacity)]
        assert all(p.ids_crc32 == zlib.crc32(packed(ids[p.start:p.start + p.length])) for p in found)
        assert sum(p.length for p in found) == len(ids)
        assert len(found) == 1 or all(p.length == capacity for p in found[1:])
    assert sum(p.length for p in by_doc[5]) == sum(len(tokenizer.encode(t).ids) + 1 for t in (texts[5], "again"))
    for held in by_sequence.values():
        end = 0
        for p in sorted(held, key=lambda p: p.offset):
            assert p.offset == end
            end += p.length
        assert end <= capacity
    assert len(by_sequence) * capacity < 1.15 * sum(p.length for p in pieces)


def test_empty_table(spark):
    assert pack_whole_documents(spark.createDataFrame([], "doc_id bigint, text string"), rank_file()).count() == 0
