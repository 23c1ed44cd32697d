"""Remove lines that nearly repeat a line elsewhere in the corpus.

MinHash over character shingles: the smallest hashes of a line's shingles under
several permutations form its signature, and lines that agree on a band of it
meet.  Of these, pairs whose signatures agree as often as similar lines do form
clusters, and inside a cluster the full sets of shingles are compared.  Lines
linked directly or through others form a component, of which the first line in
the corpus stays.

Signatures and comparisons are vectorised in Arrow batches; joins, groups and
components are DataFrame operations.
"""

from __future__ import annotations

import random
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.near_duplicates import RANGE_BYTES, common_counts, in_blocks, key_groups, link_rows, spanning
from shelfmark.llm.repeats import GROUP_BYTES, joined, range_of, split
from shelfmark.llm.sequences import mix, over_slices
from shelfmark.llm.steps import rows_with, stored
from shelfmark.plans.components import star_components

SHINGLE = 5
PERMUTATIONS = 40
FACTORS = [np.uint32(random.Random(i).randrange(1 << 31, 1 << 32) | 1) for i in range(PERMUTATIONS)]
# Lines of similarity 0.8 share one of these bands in 99.8% of cases, lines of 0.9 practically always.
BANDS = [[(i * PERMUTATIONS // 24 + step) % PERMUTATIONS for step in (0, 1, 4, 9, 15)] for i in range(24)]
BLANK = " \t\n\v\f\r"


def shingle_hashes(lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the character shingles of lines of at least one shingle, and
    the position of each line's first."""
    chars = np.frombuffer("".join(lines).encode("utf-32-le", "replace"), np.uint32).astype(np.uint64)
    size = np.array([len(line) for line in lines])
    found = np.zeros(len(chars) - SHINGLE + 1, np.uint64)
    for i in range(SHINGLE):
        found = found * np.uint64(0x100000001B3) + chars[i:i + len(found)]
    inside = np.ones(len(chars), bool)
    for i in range(1, SHINGLE):
        inside[np.cumsum(size) - i] = False
    count = size - SHINGLE + 1
    return mix(found[inside[:len(found)]]), np.cumsum(count) - count


def _signatures(rows: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch | None:
    """Signature of each distinct line of a slice: the low bytes of its smallest
    hashes, then their second bytes.  Lines too short for a shingle are similar to
    no other."""
    lines = {line for t in texts for line in t.decode("utf-8", "replace").split("\n")}
    lines = [line for line in lines if len(line) >= SHINGLE and line.strip(BLANK)]
    if not lines:
        return None
    hashes, first = shingle_hashes(lines)
    short = (hashes >> np.uint64(32)).astype(np.uint32)
    least = np.stack([np.minimum.reduceat(short * f, first) for f in FACTORS], axis=1)
    ids = np.array([xxhash.xxh64_intdigest(line.encode(), 42) for line in lines], np.uint64)  # as Spark's xxhash64
    both = np.hstack([least & 255, least >> 8 & 255]).astype(np.uint8)
    return pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), pa.array([r.tobytes() for r in both], pa.binary())],
                                      ["doc_id", "signature"])


def band_keys(signatures: list[bytes], bits: int) -> np.ndarray:
    """A row of keys for every signature, one key of ``bits`` bits a band."""
    low_high = np.frombuffer(b"".join(signatures), np.uint8).reshape(len(signatures), 2, PERMUTATIONS).astype(np.uint64)
    least = low_high[:, 0] | low_high[:, 1] << np.uint64(8)
    keys = np.empty((len(signatures), len(BANDS)), np.uint64)
    for i, band in enumerate(BANDS):
        key = np.full(len(signatures), i, np.uint64)
        for j in band:
            key = mix(key * np.uint64(0x100000001B3) + least[:, j])
        keys[:, i] = key >> np.uint64(64 - bits)
    return keys


def _pack_keys(bits: int, groups: int) -> Callable:
    """The keys of many lines as one row for each range of keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys = band_keys(batch.column("signature").to_pylist(), bits).ravel()
                yield split(range_of(keys << np.uint64(64 - bits), groups), [keys.view(np.int64)], "range")

    return run


def _count_keys(table: pa.Table) -> pa.Table:
    """Keys of one range that several lines have."""
    keys, counts = np.unique(joined(table, 1)[0], return_counts=True)
    return pa.table({"band": keys[counts > 1], "members": counts[counts > 1]})


def _list_keys(bits: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = band_keys(batch.column("signature").to_pylist(), bits)
            ids = np.repeat(batch.column("doc_id").to_numpy(), len(BANDS))
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(keys.ravel().view(np.int64))], ["doc_id", "band"])

    return run


def _star(ids: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Members that a symmetric link matrix joins, each with the smallest one it
    reaches; ``ids`` are in order."""
    root = spanning(links)
    hit = np.bincount(root, minlength=len(root))[root] > 1
    return ids[hit], ids[root[hit]]


def _alike(similarity: float, few: int = 32) -> Callable:
    """Lines of a band whose signatures agree in nearly as many places as
    expected of similar ones.  Bands of up to ``few`` lines, which are nearly all,
    are compared together."""
    least = round(PERMUTATIONS * (similarity - 0.25))  # 99.9% of the pairs at the limit agree as often

    def work(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_numpy()
        marks = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint8).reshape(-1, PERMUTATIONS)
        groups = key_groups(table, ["band", "low", "high"])
        size = np.array([len(g) for g in groups])
        rows = np.concatenate([g for g in groups if len(g) <= few] or [np.zeros(0, np.int64)])
        band = np.repeat(np.arange((size <= few).sum()), size[size <= few])
        found = []
        for apart in range(1, min(few, len(rows))):
            first = np.flatnonzero(band[apart:] == band[:-apart])
            if not len(first):
                break
            a, b = rows[first], rows[first + apart]
            same = np.flatnonzero((marks[a] == marks[b]).sum(axis=1) >= least)
            found.append(np.stack([ids[a[same]], ids[b[same]]]))
        for group in groups:
            if len(group) > few:
                group = group[np.argsort(ids[group], kind="stable")]
                same = np.zeros((len(group), len(group)), np.uint8)
                for column in marks[group].T:
                    same += column[:, None] == column
                found.append(np.stack(_star(ids[group], same >= least)))
        pairs = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)
        return link_rows(*pairs.tolist())

    return work


def _similar(similarity: float) -> Callable:
    """Lines of a cluster whose sets of shingles are similar enough."""

    def work(table: pa.Table) -> pa.Table:
        ids, lines = table.column("doc_id").to_numpy(), table.column("text")
        found = [np.zeros((2, 0), np.int64)]
        for group in key_groups(table, ["cluster", "low", "high"]):
            group = group[np.argsort(ids[group], kind="stable")]
            hashes, first = shingle_hashes([lines[int(i)].as_py() for i in group])
            sets = [np.unique(h) for h in np.split(hashes, first[1:])]
            n, common = np.array([len(s) for s in sets]), common_counts(sets)
            found.append(np.stack(_star(ids[group], common >= similarity * (n[:, None] + n - common) - 1e-9)))
        return link_rows(*np.concatenate(found, axis=1).tolist())

    return work


def _lines(docs: DataFrame) -> DataFrame:
    """Lines that hold more than white space: row key, position and content."""
    return (docs.select("_doc", "_row", F.posexplode(F.split("_text", "\n", -1)).alias("_no", "_line"))
            .where(F.col("_line").rlike(r"\S")).withColumn("_id", F.xxhash64("_line")))


def line_groups(docs: DataFrame, lines: DataFrame, similarity: float) -> DataFrame:
    """``(node, component)`` over the hashes of similar lines."""
    total = docs.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    ranges = 1 + total // RANGE_BYTES
    signed = stored(docs.select(F.col("_text").alias("text")).mapInArrow(over_slices(_signatures), "doc_id bigint, signature binary")
                    .groupBy("doc_id").agg(F.any_value("signature").alias("signature")), "signatures")
    # Keys are as long as it takes to tell the bands of that much text apart, which keeps the shuffle small.
    bits = min(total.bit_length() + 5, 63)
    shared = stored(signed.mapInArrow(_pack_keys(bits, 1 + total // GROUP_BYTES), "range bigint, data binary")
                    .groupBy("range").applyInArrow(_count_keys, "band bigint, members bigint"), "bands")
    banded = signed.select("doc_id", "signature").mapInArrow(_list_keys(bits), "doc_id bigint, band bigint")
    members = stored(rows_with(banded, "band", shared).join(shared, "band"), "members")
    marks = rows_with(signed, "doc_id", members).select("doc_id", F.substring("signature", 1, PERMUTATIONS).alias("signature"))
    members = in_blocks(members.join(marks, "doc_id"), "band", "members", ranges)
    pairs = members.groupBy("range").applyInArrow(_alike(similarity), "u bigint, v bigint")
    clusters = star_components(stored(pairs, "pairs")).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    clusters = stored(clusters.join(clusters.groupBy("cluster").agg(F.count("*").alias("members")), "cluster"), "clusters")
    texts = rows_with(lines.select(F.col("_id").alias("doc_id"), "_line"), "doc_id", clusters).join(clusters, "doc_id")
    texts = texts.groupBy("doc_id", "cluster", "members").agg(F.any_value("_line").alias("text"))
    links = in_blocks(texts, "cluster", "members", ranges).groupBy("range").applyInArrow(
        _similar(similarity), "u bigint, v bigint")
    return star_components(stored(links, "links"))


def remove_near_lines(docs: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``docs`` without the lines that nearly repeat an earlier one, plus
    ``n_lines`` and ``n_removed``.

    Lines are equal enough when the Jaccard similarity of their sets of
    five-character shingles reaches ``similarity``.  The first line of a
    component, by document id (null first), row and position, stays; blank lines
    always stay.  A null text stays null.  Rows equal in id and text count as one
    place and keep the same lines.  Columns of ``docs`` named like the two counts
    are replaced.
    """
    names = [c for c in docs.columns if c.lower() not in ("n_lines", "n_removed")]
    docs = docs.select(*[f"`{c}`" for c in names])
    keyed = docs.withColumns({"_doc": F.col("doc_id").cast("bigint"), "_row": F.xxhash64("doc_id", "text"), "_text": F.col("text")})
    lines = _lines(keyed)
    groups = line_groups(keyed, lines, similarity)
    places = lines.select("_id", "_doc", "_row", "_no").join(
        groups.select(F.col("node").alias("_id"), "component"), "_id", "left").select(
        F.coalesce("component", "_id").alias("_group"), F.struct("_doc", "_row", "_no").alias("_place"))
    first = places.groupBy("_group").agg(F.min("_place").alias("_first"), F.max("_place").alias("_last")).where("_first < _last")
    dropped = (places.join(first, "_group").where("_place > _first")
               .groupBy(F.col("_place._row").alias("_row")).agg(F.collect_set("_place._no").alias("_gone")))
    split = F.split("_text", "\n", -1)
    joined = keyed.join(dropped, "_row", "left").withColumns({
        "n_lines": F.coalesce(F.size(split), F.lit(0)).cast("bigint"), "n_removed": F.coalesce(F.size("_gone"), F.lit(0)).cast("bigint"),
        "_kept": F.when(F.col("_gone").isNull(), F.col("_text")).otherwise(
            F.array_join(F.filter(split, lambda line, i: ~F.array_contains("_gone", i)), "\n"))})
    return joined.select(*[F.col("_kept").alias(c) if c.lower() == "text" else F.col(f"`{c}`") for c in names],
                         "n_lines", "n_removed")


def run_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    return remove_near_lines(spark.read.parquet(f"{root}/documents.parquet"))
