"""Fill-in-the-middle training texts over seekable compressed documents.

A text is stored as zstandard frames that can be read on their own, each with
the number of characters before it.  Rearranging a document then opens only the
frames in which a cut falls; all others move to their new place as they are.
Digests and searches stream the frames in order, so no task holds more than one
decompressed frame of a stored text.  Characters are Unicode code points.
"""

from __future__ import annotations

import bisect
import hashlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession

from shelfmark.llm.sequences import slices

FRAME_CHARS = 1 << 16
MARKERS = ("<P>", "<S>", "<M>")  # before the prefix, the suffix and the middle
FRAMES = "array<struct<first:bigint,data:binary>>"
FRAMES_ARROW = pa.list_(pa.struct([("first", pa.int64()), ("data", pa.binary())]))


class FrameWriter:
    """Collects text and finished frames as the frames of one new text."""

    def __init__(self, compressor: zstandard.ZstdCompressor, frame_chars: int = FRAME_CHARS):
        self.compressor, self.frame_chars = compressor, frame_chars
        self.frames: list[dict] = []
        self.length = 0  # characters in finished frames
        self.held = ""

    def _frame(self, data: bytes, chars: int) -> None:
        self.frames.append({"first": self.length, "data": data})
        self.length += chars

    def _compress(self, text: str) -> None:
        if text:
            self._frame(self.compressor.compress(text.encode()), len(text))

    def text(self, text: str) -> None:
        text = self.held + text
        whole = len(text) - len(text) % self.frame_chars
        for start in range(0, whole, self.frame_chars):
            self._compress(text[start:start + self.frame_chars])
        self.held = text[whole:]

    def frame(self, data: bytes, chars: int) -> None:
        """Take over a finished frame without opening it."""
        self.close()
        self._frame(data, chars)

    def close(self) -> list[dict]:
        self._compress(self.held)
        self.held = ""
        return self.frames


class StoredText:
    """Reads a text from its frames."""

    def __init__(self, frames: list[dict], length: int, decompressor: zstandard.ZstdDecompressor):
        self.frames, self.length, self.decompressor = frames, length, decompressor
        self.starts = [f["first"] for f in frames]
        self.opened = (-1, "")

    def _open(self, i: int) -> str:
        if self.opened[0] != i:
            self.opened = (i, self.decompressor.decompress(self.frames[i]["data"]).decode())
        return self.opened[1]

    def _spans(self, start: int, end: int) -> Iterator[tuple[int, int, int, int]]:
        """Frames that hold characters of a stretch: number, first character,
        and the part of the frame that belongs to the stretch."""
        for i in range(max(bisect.bisect_right(self.starts, start) - 1, 0), len(self.frames)):
            first = self.starts[i]
            after = self.starts[i + 1] if i + 1 < len(self.starts) else self.length
            if first >= end:
                break
            if after > start:
                yield i, after - first, max(start - first, 0), min(end, after) - first

    def read(self, start: int, end: int) -> Iterator[str]:
        for i, _, low, high in self._spans(start, end):
            yield self._open(i)[low:high]

    def copy(self, start: int, end: int, to: FrameWriter) -> None:
        """Append a stretch to another text.  Only cut frames are opened, and
        short ones, which join what stands beside them."""
        for i, chars, low, high in self._spans(start, end):
            if low == 0 and high == chars and chars >= to.frame_chars // 2:
                to.frame(self.frames[i]["data"], chars)
            else:
                to.text(self._open(i)[low:high])

    def find(self, marker: str, start: int) -> int:
        """Position of the first ``marker`` from ``start`` on, also across frames."""
        tail, at = "", start
        for part in self.read(start, self.length):
            found = (tail + part).find(marker)
            if found >= 0:
                return at - len(tail) + found
            at += len(part)
            tail = (tail + part)[-(len(marker) - 1):]
        raise ValueError(f"no {marker} in the text")


def store_texts(docs: DataFrame, markers: tuple[str, ...] = MARKERS, frame_chars: int = FRAME_CHARS) -> DataFrame:
    """``(doc_id, n, marked, frames)``: each whole text in compressed frames of
    ``frame_chars`` characters, its length, and whether it holds a marker.

    A null text counts as empty and has no frames.  Rows that repeat an id or
    have none are stored like all others; further columns are left out.
    Malformed characters become U+FFFD.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(level=1)
        for rows, texts in slices(batches):
            length, marked, frames = [], [], []
            for raw in texts:
                text = raw.decode("utf-8", "replace")
                writer = FrameWriter(compressor, frame_chars)
                writer.text(text)
                length.append(len(text))
                marked.append(any(m in text for m in markers))
                frames.append(writer.close())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").cast(pa.int64()), pa.array(length, pa.int64()), pa.array(marked, pa.bool_()),
                 pa.array(frames, FRAMES_ARROW)], ["doc_id", "n", "marked", "frames"])

    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id bigint, n bigint, marked boolean, frames {FRAMES}")


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four 32-bit numbers that depend on the seed and the id alone."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i:i + 4]) for i in range(0, 16, 4)]


def fill_in_middle(stored: DataFrame, seed: int = 1, rearranged: int = 90, suffix_first: int = 20,
                   markers: tuple[str, str, str] = MARKERS, frame_chars: int = FRAME_CHARS) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, out_chars, output)``:
    stored texts with their middle moved to the end.

    Two cuts, drawn from seed and id, divide a text into prefix, middle and
    suffix.  ``rearranged`` per cent of the texts are rewritten: most as prefix,
    suffix, middle (``psm``), ``suffix_first`` per cent of them as suffix,
    prefix, middle (``spm``), each part behind its marker.  The others, empty
    texts and texts that hold a marker stay ``plain``, with null lengths.
    ``output`` has the frames of the result.
    """
    before_prefix, before_suffix, before_middle = markers

    def arrange(doc_id: int | None, n: int, marked: bool, frames: list[dict], compressor, decompressor) -> tuple:
        one, two, form_draw, order_draw = draws(doc_id, seed)
        if not n or marked or form_draw % 100 >= rearranged:
            return doc_id, n, "plain", None, None, n, frames
        low, high = sorted((one % (n + 1), two % (n + 1)))
        form = "spm" if order_draw % 100 < suffix_first else "psm"
        prefix, suffix = (before_prefix, 0, low), (before_suffix, high, n)
        text, out = StoredText(frames, n, decompressor), FrameWriter(compressor, frame_chars)
        for marker, start, end in (*((prefix, suffix) if form == "psm" else (suffix, prefix)), (before_middle, low, high)):
            out.text(marker)
            text.copy(start, end, out)
        moved = out.close()
        return doc_id, n, form, low, high - low, out.length, moved

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressor, decompressor = zstandard.ZstdCompressor(level=1), zstandard.ZstdDecompressor()
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.int64(), FRAMES_ARROW]
        names = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "out_chars", "output"]
        for batch in batches:
            if batch.num_rows:
                found = [arrange(*row, compressor, decompressor) for row in zip(*(c.to_pylist() for c in batch.columns))]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found), kinds)], names)

    return stored.select("doc_id", "n", "marked", "frames").mapInArrow(
        run, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, out_chars bigint, "
             f"output {FRAMES}")


def original_parts(text: StoredText, form: str, markers: tuple[str, str, str] = MARKERS) -> Iterator[str]:
    """The text before its middle was moved, from the markers in the result."""
    if form == "plain":
        return text.read(0, text.length)
    before_prefix, before_suffix, before_middle = markers
    first, second = (before_prefix, before_suffix) if form == "psm" else (before_suffix, before_prefix)
    cut = text.find(second, len(first))
    middle = text.find(before_middle, cut + len(second))
    parts = [(len(first), cut), (cut + len(second), middle)]
    prefix, suffix = parts if form == "psm" else parts[::-1]
    return (part for start, end in (prefix, (middle + len(before_middle), text.length), suffix)
            for part in text.read(start, end))


def with_digests(moved: DataFrame, markers: tuple[str, str, str] = MARKERS) -> DataFrame:
    """SHA-256 of every result and of the original text rebuilt from it."""

    def digest(parts: Iterator[str]) -> str:
        found = hashlib.sha256()
        for part in parts:
            found.update(part.encode())
        return found.hexdigest()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decompressor = zstandard.ZstdDecompressor()
        for batch in batches:
            output, restored = [], []
            for frames, chars, form in zip(*(batch.column(c).to_pylist() for c in ("output", "out_chars", "form"))):
                text = StoredText(frames, chars, decompressor)
                output.append(digest(text.read(0, chars)))
                restored.append(digest(original_parts(text, form, markers)))
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(output, pa.string()), pa.array(restored, pa.string())],
                                             [*batch.schema.names[:5], "output_sha256", "restored_sha256"])

    return moved.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "out_chars", "output").mapInArrow(
        run, "doc_id bigint, n bigint, form string, prefix_chars bigint, middle_chars bigint, output_sha256 string, "
             "restored_sha256 string")


def run_fill_in_middle(spark: SparkSession, root: str) -> DataFrame:
    return with_digests(fill_in_middle(store_texts(spark.read.parquet(f"{root}/documents.parquet"))))
