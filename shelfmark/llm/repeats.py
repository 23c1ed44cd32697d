"""Windows of a sequence that occur in more than one place of a corpus.

A text is a sequence of units (bytes or words); a window is a fixed number of
consecutive units.  Comparing every window would shuffle far more than the
text itself, so windows are compared in two steps:

1. Each window is assigned to its *seed*, the smallest hash among the shorter
   runs of units in it.  Consecutive windows with one seed form a *phrase*.
   Equal windows have equal seeds, so a window can only repeat within its
   seed's group, and a phrase that occurs elsewhere as a whole repeats in all
   its windows.
2. Only phrases whose seed also lies in a different phrase are compared window
   by window, one occurrence of each distinct phrase.

Phrases travel packed by ranges of seeds.  Each task first settles what it can
among its own texts and ships a phrase once, so a passage in a third of all
texts costs a row per task, not per text.
"""

from __future__ import annotations

import struct
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.llm.sequences import mix, over_slices, prefix_sums, slices, stretch
from shelfmark.session import checkpoint_dir

CODEC = pa.Codec("zstd", compression_level=1)
GROUP_BYTES = 12 << 20  # text per range of seeds


@dataclass
class Units:
    """Unit values of several texts, one after the other."""

    values: np.ndarray
    first: np.ndarray  # text i has the units first[i]:first[i + 1]


@dataclass(frozen=True)
class Rule:
    """What counts as a repeat: ``window`` units that also start in a document
    of a smaller id (``earlier_only``), or anywhere else."""

    window: int
    seed: int  # units of the runs that seeds are hashes of
    earlier_only: bool
    units: Callable[[list[bytes]], Units]
    # Parts of the texts, given as text index, first unit and end unit.
    cut: Callable[[list[bytes], np.ndarray, np.ndarray, np.ndarray], list[bytes]]
    # Order of the windows that start at the given units in which equal ones
    # are neighbours, and the group of equal ones that each sorted row is in.
    order: Callable[[np.ndarray, np.ndarray, int], tuple[np.ndarray, np.ndarray]]
    join: Callable[[list[bytes]], bytes]  # kept stretches of a text as one
    group_bytes: int = GROUP_BYTES


def pack(*columns: np.ndarray) -> bytes:
    """Columns as bytes, each value's high bytes together, compressed."""
    planes = b"".join(np.ascontiguousarray(c.astype("<i8").view(np.uint8).reshape(-1, 8).T).tobytes() for c in columns)
    return struct.pack("<I", len(columns[0])) + CODEC.compress(planes, asbytes=True)


def unpack(data: bytes, columns: int) -> np.ndarray:
    """The packed columns as the rows of one array."""
    n, = struct.unpack_from("<I", data)
    planes = np.frombuffer(CODEC.decompress(data[4:], 8 * n * columns, asbytes=True), np.uint8)
    return np.ascontiguousarray(planes.reshape(columns, 8, n).transpose(0, 2, 1)).view("<i8").reshape(columns, n)


def window_starts(units: Units, rule: Rule) -> tuple[np.ndarray, np.ndarray]:
    """Start and text of every window of the texts."""
    text = np.repeat(np.arange(len(units.first) - 1), np.maximum(np.diff(units.first) - rule.window + 1, 0))
    counts = np.bincount(text, minlength=len(units.first) - 1) if len(text) else np.zeros(len(units.first) - 1, int)
    start = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts) + units.first[text]
    return start, text


def window_seeds(values: np.ndarray, start: np.ndarray, rule: Rule) -> tuple[np.ndarray, np.ndarray]:
    """Seed of each window, and whether the window holds it more than once
    (only told where a document can repeat itself)."""
    if not len(start):
        return np.zeros(0, np.uint64), np.zeros(0, bool)
    sums = prefix_sums(values)
    at = np.arange(len(values) - rule.seed + 1)
    least = stretch(sums, at, at + rule.seed)
    left = right = at
    held, want = 1, rule.window - rule.seed + 1
    while held < want:  # smallest hash of the runs in a window, by doubling
        step = min(held, want - held)
        a, b = least[:-step], least[step:]
        if not rule.earlier_only:
            left, right = np.where(a <= b, left[:-step], left[step:]), np.where(b <= a, right[step:], right[:-step])
        least = np.minimum(a, b)
        held += step
    return least[start], (left != right)[start] if not rule.earlier_only else np.zeros(len(start), bool)


def phrases(units: Units, rule: Rule) -> dict[str, np.ndarray]:
    """Maximal runs of windows with one seed: text, seed, first window
    (counted within the text), number of windows, hash of the content, and
    whether it may repeat windows of its own."""
    start, text = window_starts(units, rule)
    seed, twice = window_seeds(units.values, start, rule)
    new = np.flatnonzero(np.concatenate([[True], (seed[1:] != seed[:-1]) | (text[1:] != text[:-1])])) if len(seed) else np.zeros(0, int)
    size = np.diff(np.append(new, len(seed)))
    # One run of units lies in so many windows at most; a longer phrase holds its seed again.
    again = (size > rule.window - rule.seed + 1) & (not rule.earlier_only)
    content = stretch(prefix_sums(units.values), start[new], start[new] + size + rule.window - 1) if len(new) else seed
    return {"text": text[new], "seed": seed[new], "start": start[new] - units.first[text[new]], "size": size,
            "content": mix(content + size.astype(np.uint64)),
            "twice": np.add.reduceat(twice, new, dtype=np.int64) + again if len(new) else size}


def heads(*sorted_keys: np.ndarray) -> np.ndarray:
    """True where a sorted row differs from the one before."""
    new = np.zeros(len(sorted_keys[0]), dtype=bool)
    new[:1] = True
    for k in sorted_keys:
        new[1:] |= k[1:] != k[:-1]
    return new


def hashed_order(values: np.ndarray, start: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    keys = stretch(prefix_sums(values), start, start + window)
    order = np.argsort(keys, kind="stable")
    return order, np.cumsum(heads(keys[order])) - 1


def _spread(flags: np.ndarray, group: np.ndarray, how: np.ufunc) -> np.ndarray:
    """Reduce ``flags`` over each sorted group and hand the result to its rows."""
    if not len(group):
        return flags
    return how.reduceat(flags, np.flatnonzero(heads(group)))[group - group[0]]


def split(key: np.ndarray, columns: list[np.ndarray], name: str) -> pa.RecordBatch:
    """One packed row for each value of ``key``."""
    order = np.argsort(key, kind="stable")
    key = key[order]
    edge = np.flatnonzero(heads(key))
    data = [pack(*(c[order[a:b]] for c in columns)) for a, b in zip(edge, [*edge[1:], len(key)])]
    return pa.RecordBatch.from_arrays([pa.array(key[edge], pa.int64()), pa.array(data, pa.binary())], [name, "data"])


def joined(table: pa.Table, columns: int) -> np.ndarray:
    parts = [unpack(d, columns) for d in table.column("data").to_pylist()]
    return np.concatenate(parts, axis=1) if parts else np.zeros((columns, 0), dtype=np.int64)


def range_of(seed: np.ndarray, groups: int) -> np.ndarray:
    return ((seed.view(np.uint64) >> np.uint64(32)) * np.uint64(groups) >> np.uint64(32)).astype(np.int64)


def _ids(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.array([NO_ID if i is None else i for i in column.to_pylist()], dtype=np.int64)


NO_ID = -(1 << 63)  # stands for a null id, smaller than any other


def _ship(rule: Rule, groups: int) -> Callable:
    """Phrases of each slice of texts by range of seeds.  Of a phrase that the
    slice holds more than once, the first occurrence is shipped; the others are
    settled and go on as they are."""

    def work(rows: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch | None:
        p = phrases(rule.units(texts), rule)
        if not len(p["seed"]):
            return None
        doc = _ids(rows.column("doc_id"))[p["text"]]
        seed, content = p["seed"].view(np.int64), p["content"].view(np.int64)
        order = np.lexsort((p["start"], doc, content, seed))
        seed, content, doc, start, size, twice = (c[order] for c in (seed, content, doc, p["start"], p["size"], p["twice"]))
        new = heads(seed, content)
        group = np.cumsum(new) - 1
        if rule.earlier_only:
            settled, known = doc > _spread(doc, group, np.minimum), np.zeros(len(doc), np.int64)
        else:
            settled, known = ~new, (np.bincount(group)[group] > 1).astype(np.int64)
        where = np.where(settled, groups + abs(int(doc[0])) % groups, range_of(seed, groups))
        return split(where, [seed, content, doc, start, size, 2 * known + (twice > 0)], "range")

    return over_slices(work)


def _match(rule: Rule, groups: int, parts: int) -> Callable:
    """Phrases of one range of seeds: which repeat as a whole, and which must
    be compared window by window (``open``)."""

    def work(table: pa.Table) -> pa.Table:
        seed, content, doc, start, size, known = joined(table, 6)
        if table.column("range")[0].as_py() >= groups:
            found, opened = np.ones(len(doc), bool), np.zeros(len(doc), bool)
        else:
            order = np.lexsort((start, doc, content, seed))
            seed, content, doc, start, size, known = (c[order] for c in (seed, content, doc, start, size, known))
            first = heads(seed, content)
            phrase, family = np.cumsum(first) - 1, np.cumsum(heads(seed)) - 1
            several = np.bincount(family, weights=first)[family] > 1
            if rule.earlier_only:
                found = doc > _spread(doc, phrase, np.minimum)
                several &= _spread(doc, family, np.minimum) != _spread(doc, family, np.maximum)
                opened = several & ~found
            else:
                found = (np.bincount(phrase)[phrase] > 1) | (_spread(known, phrase, np.maximum) > 1)
                opened = first & (several | ~found & (known == 1))
        keep = found | opened
        columns = [seed, doc, start, size, found.astype(np.int64), opened.astype(np.int64)]
        return pa.Table.from_batches([split(np.mod(doc, parts)[keep], [c[keep] for c in columns], "part")])

    return work


def _open(rule: Rule, groups: int) -> Callable:
    """The text of the open phrases of one part of the documents."""

    def work(docs: pa.Table, answers: pa.Table) -> pa.Table:
        seed, doc, start, size, _, opened = joined(answers, 6)
        keep = np.flatnonzero(opened)
        ids = _ids(docs.column("doc_id"))
        order = np.argsort(ids, kind="stable")
        at = order[np.searchsorted(ids[order], doc[keep])] if len(ids) else keep
        texts, out = docs.column("packed"), []
        by_text = np.argsort(at, kind="stable")
        keep, at = keep[by_text], at[by_text]
        edge = np.flatnonzero(heads(at)) if len(at) else []
        for a, b in zip(edge, [*edge[1:], len(at)]):
            text = _expand(texts[int(at[a])].as_py())
            rows = keep[a:b]
            out += rule.cut([text], np.zeros(b - a, np.int64), start[rows], start[rows] + size[rows] + rule.window - 1)
        where = range_of(seed[keep], groups)
        by_range = np.argsort(where, kind="stable")
        edge = np.flatnonzero(heads(where[by_range])) if len(keep) else []
        names, data, content = [], [], []
        for a, b in zip(edge, [*edge[1:], len(keep)]):
            rows = by_range[a:b]
            held = [out[i] for i in rows]
            names.append(int(where[rows[0]]))
            data.append(pack(*(c[keep[rows]] for c in (seed, doc, start)), np.array([len(t) for t in held])))
            content.append(_shrink(b"".join(held)))
        return pa.table({"range": pa.array(names, pa.int64()), "data": pa.array(data, pa.binary()),
                         "content": pa.array(content, pa.binary())})

    return work


def _compare(rule: Rule, parts: int) -> Callable:
    """Compare the windows of open phrases, a few seeds at a time."""

    def work(table: pa.Table) -> pa.Table:
        rows = joined(table, 4)
        texts: list[bytes] = []
        for data, content in zip(table.column("data").to_pylist(), table.column("content").to_pylist()):
            held, end = _expand(content), np.cumsum(unpack(data, 4)[3])
            texts += [held[a:b] for a, b in zip([0, *end], end)]
        order = np.argsort(rows[0], kind="stable")
        seed, doc, start, length = rows[:, order]
        found: list[np.ndarray] = []
        a = 0
        while a < len(order):
            reach = np.searchsorted(np.cumsum(length[a:]), 1 << 20) + a
            b = int(np.searchsorted(seed, seed[min(reach, len(seed) - 1)], "right"))
            units = rule.units([texts[i] for i in order[a:b]])
            at, text = window_starts(units, rule)
            by, group = rule.order(units.values, at, rule.window)
            owner = doc[a:b][text[by]]
            if rule.earlier_only:
                repeat = owner > _spread(owner, group, np.minimum)
            else:
                repeat = np.bincount(group)[group] > 1
            hit = np.sort(by[repeat])  # back in text order
            place = start[a:b][text[hit]] + at[hit] - units.first[text[hit]]
            new = np.flatnonzero(heads(text[hit], place - np.arange(len(hit)))) if len(hit) else hit
            found.append(np.stack([doc[a:b][text[hit[new]]], place[new], np.diff(np.append(new, len(hit)))]))
            a = b
        doc, start, size = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
        one = np.ones(len(doc), np.int64)
        return pa.Table.from_batches([split(np.mod(doc, parts), [one, doc, start, size, one, one], "part")])

    return work


def _shrink(text: bytes) -> bytes:
    return struct.pack("<Q", len(text)) + CODEC.compress(text, asbytes=True)


def _expand(data: bytes) -> bytes:
    size, = struct.unpack_from("<Q", data)
    return CODEC.decompress(data[8:], size, asbytes=True) if size else b""


def _finish(rule: Rule) -> Callable:
    """Remove the repeated windows of one part of the documents."""

    def work(docs: pa.Table, answers: pa.Table) -> pa.Table:
        _, doc, start, size, found, _ = joined(answers, 6)
        keep = found > 0
        order = np.argsort(doc[keep], kind="stable")
        doc, start, end = doc[keep][order], start[keep][order], (start + size + rule.window - 1)[keep][order]
        columns: dict[str, list] = {"doc_id": docs.column("doc_id").to_pylist(), "n_units": [], "removed": [], "kept": []}
        for i, packed in zip(_ids(docs.column("doc_id")), docs.column("packed").to_pylist()):
            text = _expand(packed)
            n = int(rule.units([text]).first[-1])
            a, b = np.searchsorted(doc, [i, i + 1]) if i < (1 << 63) - 1 else (np.searchsorted(doc, i), len(doc))
            change = np.zeros(n + 1, dtype=np.int64)
            np.add.at(change, np.minimum(start[a:b], n), 1)
            np.add.at(change, np.minimum(end[a:b], n), -1)
            gone = np.diff((np.cumsum(change[:n]) > 0).astype(np.int8), prepend=0, append=0)
            first, last = np.flatnonzero(gone == 1), np.flatnonzero(gone == -1)
            left = [(a, b) for a, b in zip([0, *last.tolist()], [*first.tolist(), n]) if a < b]
            held = rule.cut([text], np.zeros(len(left), np.int64), *np.array(left, np.int64).reshape(-1, 2).T)
            columns["n_units"].append(n)
            columns["removed"].append([{"start": a, "end": b} for a, b in zip(first.tolist(), last.tolist())])
            columns["kept"].append(rule.join(held))
        return pa.table(columns, schema=pa.schema([
            ("doc_id", docs.schema.field("doc_id").type), ("n_units", pa.int64()),
            ("removed", pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), ("kept", pa.binary())]))

    return work


def remove_repeats(docs: DataFrame, rule: Rule) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): ``n_units``, the maximal
    stretches ``removed`` (unit positions) and what is ``kept``, as bytes.

    Every unit inside a repeated window goes.  Null and empty texts have no
    units.  Rows that share an id are one document: what repeats in one of them
    goes from all.  A null id is smaller than any other.
    """
    spark = docs.sparkSession
    docs = docs.select("doc_id", "text")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = 1 + total // rule.group_bytes
    parts = groups | 1
    stored = f"{checkpoint_dir(spark).rstrip('/')}/repeats-{uuid.uuid4().hex}"

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in slices(batches):
            yield pa.RecordBatch.from_arrays([rows.column("part"), rows.column("doc_id"),
                                              pa.array([_shrink(t) for t in texts], pa.binary())], ["part", "doc_id", "packed"])

    id_type = dict(docs.dtypes)["doc_id"]
    texts = docs.withColumn("part", F.pmod(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)), F.lit(parts))).mapInArrow(
        packed, f"part bigint, doc_id {id_type}, packed binary").groupBy("part")
    answer = "part bigint, data binary"
    (docs.mapInArrow(_ship(rule, groups), "range bigint, data binary")
     .groupBy("range").applyInArrow(_match(rule, groups, parts), answer).write.parquet(stored))
    whole = spark.read.schema(answer).parquet(stored)
    windows = (texts.cogroup(whole.groupBy("part"))
               .applyInArrow(_open(rule, groups), "range bigint, data binary, content binary")
               .groupBy("range").applyInArrow(_compare(rule, parts), answer))
    return texts.cogroup(whole.unionByName(windows).groupBy("part")).applyInArrow(
        _finish(rule), f"doc_id {id_type}, n_units bigint, removed array<struct<start: bigint, end: bigint>>, kept binary")
