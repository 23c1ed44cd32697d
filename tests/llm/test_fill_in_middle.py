"""Fill-in-the-middle texts against a plain version, on made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import zstandard

from shelfmark.llm.fill_in_middle import FrameWriter, StoredText, fill_in_middle, store_texts, with_digests


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def plainly(doc_id: int, text: str) -> tuple:
    n = len(text)
    digits = hashlib.sha256(f"1:{doc_id}".encode()).hexdigest()
    h = [int(digits[i:i + 8], 16) for i in (0, 8, 16, 24)]
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 90:
        return doc_id, n, "plain", None, None, sha(text), sha(text)
    low, high = min(h[0] % (n + 1), h[1] % (n + 1)), max(h[0] % (n + 1), h[1] % (n + 1))
    prefix, middle, suffix = text[:low], text[low:high], text[high:]
    if h[3] % 100 < 20:
        return doc_id, n, "spm", low, high - low, sha(f"<S>{suffix}<P>{prefix}<M>{middle}"), sha(text)
    return doc_id, n, "psm", low, high - low, sha(f"<P>{prefix}<S>{suffix}<M>{middle}"), sha(text)


def test_equals_plain_version_for_any_frame_size(spark):
    rng = random.Random(2)
    signs = ["a", "é", "😀", "́", "<", "P", "S", ">", "M", "\n", "\0", " "]
    texts = ["".join(rng.choice(signs) for _ in range(rng.choice((0, 1, 2, 5, 40, 300)))) for _ in range(400)]
    texts += ["x<P>y", "long " * 50_000, "<" * 90, None]
    docs = spark.createDataFrame([(i, t, "n") for i, t in enumerate(texts)], "doc_id bigint, text string, form string")
    expected = [plainly(i, t or "") for i, t in enumerate(texts)]
    assert {"plain", "spm", "psm"} == set(Counter(e[2] for e in expected))
    for size in (1, 7, 1 << 16):
        found = with_digests(fill_in_middle(store_texts(docs, frame_chars=size if size > 1 else 3), frame_chars=max(size, 2)))
        assert sorted(tuple(r) for r in found.collect()) == expected


def test_repeated_and_missing_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "one"), (1, "one"), (1, "other"), (None, "none")], "doc_id int, text string")
    found = with_digests(fill_in_middle(store_texts(docs))).collect()
    assert sorted(r.restored_sha256 for r in found) == sorted(map(sha, ("one", "one", "other", "none")))
    assert with_digests(fill_in_middle(store_texts(docs.limit(0)))).count() == 0


def test_only_cut_frames_are_opened():
    writer = FrameWriter(zstandard.ZstdCompressor(), 10)
    writer.text("".join(chr(97 + i % 26) for i in range(100)))
    frames = writer.close()

    class Counting:
        calls = 0

        def decompress(self, data):
            self.calls += 1
            return zstandard.ZstdDecompressor().decompress(data)

    counting = Counting()
    out = FrameWriter(zstandard.ZstdCompressor(), 10)
    StoredText(frames, 100, counting).copy(15, 87, out)
    assert counting.calls == 2
    moved = out.close()
    text = "".join(StoredText(moved, out.length, zstandard.ZstdDecompressor()).read(0, out.length))
    assert text == "".join(chr(97 + i % 26) for i in range(15, 87))
