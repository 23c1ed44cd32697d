"""Near-duplicate documents by bottom-k MinHash sketches.

One hash function gives every document a sketch: the smallest hashes of its
word shingles.  Documents that share one of their smallest hashes meet in an
inverted list, where the union of two sketches estimates their similarity.
Documents joined by likely pairs form clusters, and only inside a cluster are
full shingle sets compared.  Documents with equal sets count as one throughout,
and large lists and clusters are split into pairs of blocks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.sequences import mix, over_slices, prefix_sums, stretch, words_of
from shelfmark.llm.steps import rows_with, stored
from shelfmark.plans.components import star_components

SKETCH = 96  # hashes kept for estimates
LISTED = 12  # of these, hashes that open an inverted list
BLOCK = 1024  # members compared at once
LIKELY = 0.2  # estimates this far below the threshold are still verified
RANGE_BYTES = 1 << 20  # text per group of lists or clusters
NO_HASH = np.uint32(0xFFFFFFFF)


def shingle_sets(texts: list[bytes], size: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``size``-word shingles of each text, ASCII
    letters in lower case; a shorter text is one shingle."""
    words = words_of([t.lower() for t in texts])
    sums, out = prefix_sums(words.hash), []
    for a, b in zip(words.first[:-1], words.first[1:]):
        at = np.arange(a, max(b - size + 1, a + (b > a)))
        out.append(np.unique(stretch(sums, at, np.minimum(at + size, b))))
    return out


def _sketch(size: int) -> Callable:
    def work(rows: pa.RecordBatch, texts: list[bytes]) -> pa.RecordBatch:
        sets = shingle_sets(texts, size)
        mixed = [mix(s ^ np.uint64(0x1B873593CC9E2D51)) for s in sets]
        prints = np.array([[m.sum(dtype=np.uint64), np.bitwise_xor.reduce(m) if len(m) else 0] for m in mixed], np.uint64)
        small = [(s[:SKETCH] >> np.uint64(32)).astype(np.uint32) for s in sets]
        return pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(prints[:, 0].view(np.int64)),
             pa.array(prints[:, 1].view(np.int64)), pa.array([s[:LISTED].view(np.int64) for s in sets], pa.list_(pa.int64())),
             pa.array([s.tobytes() for s in small], pa.binary())],
            ["doc_id", "n_shingles", "print_a", "print_b", "listed", "sketch"])

    return over_slices(work)


def common_counts(sets: list[np.ndarray]) -> np.ndarray:
    """Size of the intersection of every two sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values = np.concatenate(sets)
    order = np.argsort(values, kind="stable")
    values, owner = values[order], owner[order]
    new = np.concatenate([[True], values[1:] != values[:-1]])
    keep = ~(new & np.append(new[1:], True))  # a value of one set only is in no intersection
    column = np.cumsum(new[keep]) - 1 if keep.any() else np.zeros(0, np.int64)
    owner, out = owner[keep], np.zeros((len(sets), len(sets)), np.float32)
    edge = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + 4097, 4096))
    for a, b in zip(edge, edge[1:]):
        if a < b:
            held = np.zeros((len(sets), 4096), np.float32)
            held[owner[a:b], column[a:b] % 4096] = 1
            out += held @ held.T
    return out.astype(np.int64)


def spanning(links: np.ndarray) -> np.ndarray:
    """Smallest member reachable from each member over a symmetric link matrix."""
    root = np.arange(len(links))
    while True:
        least = np.where(links, root, len(root)).min(axis=1, initial=len(root))
        new = np.minimum(root, least)
        new = np.minimum(new, new[new])
        if (new == root).all():
            return root
        root = new


def likely(common: np.ndarray, n: np.ndarray, threshold: float) -> np.ndarray:
    """Pairs whose sketches' union puts their similarity near or above the
    threshold.  The larger set's sketch reaches less far, so of the smaller
    set's sketch only its share of hashes lies in the same reach."""
    small, large = np.minimum.outer(n, n), np.maximum.outer(n, n)
    reach = np.minimum(large, SKETCH)
    union = reach + np.minimum(small, reach * small / large) - common
    return (common >= (threshold - LIKELY) * union) & (small >= threshold * large)


def link_rows(a: list[int], b: list[int]) -> pa.Table:
    return pa.table({"u": pa.array(a, pa.int64()), "v": pa.array(b, pa.int64())})


def key_groups(table: pa.Table, by: list[str]) -> list[np.ndarray]:
    keys = np.stack([table.column(c).to_numpy() for c in by])
    order = np.lexsort(keys[::-1])
    edge = np.flatnonzero(np.concatenate([[True], (keys[:, order[1:]] != keys[:, order[:-1]]).any(axis=0)]))
    return np.split(order, edge[1:])


def _estimate(threshold: float) -> Callable:
    """Stars of likely near duplicates in the inverted lists of one range."""

    def work(table: pa.Table) -> pa.Table:
        n, ids = table.column("n_shingles").to_numpy(), table.column("doc_id").to_numpy()
        sketches = table.column("sketch").to_pylist()
        a, b, seen = [], [], set()
        for rows in key_groups(table, ["hash", "low", "high"]):
            rows = rows[np.argsort(ids[rows], kind="stable")]
            members = ids[rows].tobytes()
            if members in seen:  # copies of one text meet in list after list
                continue
            seen.add(members)
            common = common_counts([np.frombuffer(sketches[i], np.uint32) for i in rows])
            root = spanning(likely(common, n[rows], threshold))
            hit = np.bincount(root, minlength=len(root))[root] > 1
            a += ids[rows[hit]].tolist()
            b += ids[rows[root[hit]]].tolist()
        return link_rows(a, b)

    return work


def _verify(size: int, percent: int) -> Callable:
    """Stars of documents whose full shingle sets are similar enough."""

    def work(table: pa.Table) -> pa.Table:
        ids, texts = table.column("doc_id").to_numpy(), table.column("text")
        a, b = [], []
        for rows in key_groups(table, ["cluster", "low", "high"]):
            rows = rows[np.argsort(ids[rows], kind="stable")]
            sets = shingle_sets([(texts[int(i)].as_py() or "").encode() for i in rows], size)
            n = np.array([len(s) for s in sets])
            common = common_counts(sets)
            root = spanning(100 * common >= percent * (n[:, None] + n - common))
            hit = np.bincount(root, minlength=len(root))[root] > 1
            a += ids[rows[hit]].tolist()
            b += ids[rows[root[hit]]].tolist()
        return link_rows(a, b)

    return work


def in_blocks(members: DataFrame, key: str, size: str, ranges: int) -> DataFrame:
    """Deal the members of each key to tasks; a key of more than ``BLOCK``
    members becomes blocks, and every two blocks meet once."""
    blocks = F.ceil(F.col(size) / F.lit(BLOCK)).cast("int")
    own = F.pmod(F.xxhash64("doc_id"), blocks).cast("int")
    return (members.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), blocks - 1)))
            .withColumn("low", F.least("_own", "_other")).withColumn("high", F.greatest("_own", "_other"))
            .withColumn("range", F.pmod(F.xxhash64(key, "low", "high"), F.lit(ranges))).drop("_own", "_other", size))


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` of every document.

    Documents are linked when their sets of ``words``-word shingles have
    ``100 * intersection >= percent * union``; a component takes the smallest id
    in it, and that document is kept.  A null or empty text has no shingles and
    no links.  Rows that share an id are one document.  A row without an id is
    linked with nothing and kept.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges, threshold = 1 + total // RANGE_BYTES, percent / 100
    sketched = stored(docs.mapInArrow(_sketch(words), "doc_id bigint, n_shingles bigint, print_a bigint, print_b bigint, "
                                               "listed array<bigint>, sketch binary"), "sketches")
    same = ["n_shingles", "print_a", "print_b"]
    sets = (sketched.where("doc_id is not null and n_shingles > 0").groupBy(*same)
            .agg(F.min("doc_id").alias("first_id"), F.min_by(F.struct("listed", "sketch"), "doc_id").alias("s")))
    lists = sets.select(F.col("first_id").alias("doc_id"), "n_shingles", F.explode("s.listed").alias("hash"))
    # Copies of a passage meet in list after list; of the lists with the same
    # members one is enough.
    same_members = [F.bit_xor(F.xxhash64("doc_id")).alias("mark"), F.min("doc_id").alias("least"), F.max("doc_id").alias("most")]
    shared = (lists.groupBy("hash").agg(F.count("*").alias("members"), *same_members).where("members > 1")
              .groupBy("members", "mark", "least", "most").agg(F.min("hash").alias("hash")).select("hash", "members"))
    members = (lists.join(shared, "hash")
               .join(sets.select(F.col("first_id").alias("doc_id"), "n_shingles", "s.sketch"), ["doc_id", "n_shingles"]))
    candidates = in_blocks(members, "hash", "members", ranges).groupBy("range").applyInArrow(
        _estimate(threshold), "u bigint, v bigint")
    clusters = star_components(stored(candidates, "candidates")).select(F.col("node").alias("doc_id"), F.col("component").alias("cluster"))
    sizes = clusters.groupBy("cluster").agg(F.count("*").alias("members"))
    clusters = stored(clusters.join(sizes, "cluster"), "clusters")
    texts = rows_with(docs, "doc_id", clusters).join(clusters, "doc_id")
    links = in_blocks(texts, "cluster", "members", ranges).groupBy("range").applyInArrow(
        _verify(words, percent), "u bigint, v bigint")
    found = star_components(stored(links, "links")).select(F.col("node").alias("first_id"), "component")
    owner = sets.drop("s").join(found, "first_id", "left").select(*same, F.coalesce("component", "first_id").alias("component_id"))
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return (sketched.join(owner, same, "left").withColumn("component_id", component)
            .select("doc_id", "n_shingles", "component_id",
                    F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)).alias("kept")))


def run_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return near_duplicates(spark.read.parquet(f"{root}/documents.parquet"), words=4)
