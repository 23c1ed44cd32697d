"""Connected components of large graphs."""

from __future__ import annotations

import itertools
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.session import checkpoint_dir


def _both_ways(e: DataFrame) -> DataFrame:
    return e.unionByName(e.select(F.col("v").alias("u"), F.col("u").alias("v"))).distinct()


def _large_star(e: DataFrame) -> DataFrame:
    """Link every neighbour of u that is not smaller than u to the smallest
    node of u's neighbourhood."""
    d = _both_ways(e)
    m = d.groupBy("u").agg(F.min("v").alias("_mn")).select("u", F.least("u", "_mn").alias("m"))
    return (d.where(F.col("v") >= F.col("u")).join(m, "u")
            .select(F.col("v").alias("u"), F.col("m").alias("v")))


def _small_star(e: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    d = _both_ways(e).where(F.col("v") <= F.col("u"))
    m = d.groupBy("u").agg(F.min("v").alias("m"))
    return d.join(m, "u").select(F.col("v").alias("u"), "m").unionByName(
        m.select("u", "m")).select("u", F.col("m").alias("v"))


def _normalised(e: DataFrame) -> DataFrame:
    return e.select(F.least("u", "v").alias("u"), F.greatest("u", "v").alias("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for a bipartite edge list ``(key, node)``; the
    component is the smallest node id it contains.

    Each key first becomes a star (every node of the key linked to the key's
    smallest node), so a key shared by a third of all nodes yields one edge
    per node, never all pairs.
    """
    key_min = edges.groupBy("key").agg(F.min("node").alias("_kmin"))
    return star_components(edges.join(key_min, "key").select(F.col("node").alias("u"), F.col("_kmin").alias("v")))


def star_components(e: DataFrame) -> DataFrame:
    """``(node, component)`` for links ``(u, v)`` between nodes.

    The graph is contracted by alternating large-star and small-star rounds
    (Kiveris et al., 2014), which settle in O(log^2 n) rounds.  Every round is a few grouped minima and
    joins of the edge list, distributed like any shuffle; its result is
    written to the session's shared checkpoint folder and read back, which
    cuts the lineage, keeps each round's plan as small as the first and lets a
    lost executor cost at most one round; the files of the round before are then
    removed.
    """
    spark = e.sparkSession
    work = f"{checkpoint_dir(spark).rstrip('/')}/shelfmark/components-{uuid.uuid4().hex}"

    def materialise(df: DataFrame, n: int) -> tuple[DataFrame, tuple]:
        """The stored round and a fingerprint of its edges."""
        _normalised(df).write.parquet(f"{work}/round-{n}")
        stored = spark.read.schema(df.schema).parquet(f"{work}/round-{n}")
        edge = F.xxhash64("u", "v")
        return stored, tuple(stored.agg(F.count(F.lit(1)), F.bit_xor(edge), F.sum(edge % (1 << 31))).first())

    def discard(n: int) -> None:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{work}/round-{n}")
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)

    e, mark = materialise(e, 0)
    for n in itertools.count(1):
        e, new = materialise(_small_star(_large_star(e)), n)
        discard(n - 1)
        if new == mark:
            break
        mark = new
    return (_both_ways(e).groupBy(F.col("u").alias("node"))
            .agg(F.least(F.min("v"), F.first("u")).alias("component")))


def shared_key_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` of the nodes that share a key with another one,
    directly or through a chain, for distinct ``(key, node)`` rows.

    A key with a single node links nothing, so only shared keys enter the
    graph, which at scale removes most of it.
    """
    shared = edges.groupBy("key").agg(F.count(F.lit(1)).alias("_nodes")).where(F.col("_nodes") > 1)
    return connected_components(edges.join(shared.select("key"), "key", "left_semi"))
