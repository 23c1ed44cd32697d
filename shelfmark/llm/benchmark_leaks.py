"""Find passages of benchmark items in documents.

A passage as long as an item can only be similar to it if they share a word
shingle, so documents are first cut to the windows that such a shared shingle
aligns with an item.  Windows and items get SimHash fingerprints; splitting
these into one block more than the radius guarantees that every pair within the
radius agrees on a block.  Pairs that do are verified on their weighted
shingles.  All of it is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.llm.steps import small_side, stored

RADIUS = 18  # differing bits, of 64, up to which every pair is found


def plain(text: Column) -> Column:
    """Words of letters and digits in lower case, one blank apart."""
    return F.trim(F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " "))


def shingles(text: Column, size: int) -> Column:
    """Every ``size``-word shingle of a plain text, in order."""
    return F.regexp_extract_all(text, F.lit(rf"(?<![^ ])(?=([^ ]+(?: [^ ]+){{{size - 1}}})(?![^ ]))"), F.lit(1))


def hashed(found: Column) -> Column:
    return F.transform(found, lambda s: F.xxhash64(s))


def simhash(hashes: Column) -> Column:
    """64-bit fingerprint: each bit is the majority over the shingles, repeated
    shingles weighing as often as they occur."""
    def majority(bit: Column) -> Column:
        ones = F.aggregate(hashes, F.lit(0), lambda n, h: n + F.getbit(h, bit).cast("int"))
        return F.when(2 * ones > F.size(hashes), F.lit(1)).otherwise(F.lit(0)).cast("bigint")

    return F.aggregate(F.sequence(F.lit(0), F.lit(63)), F.lit(0).cast("bigint"),
                       lambda bits, b: F.call_function("shiftleft", bits, F.lit(1)).bitwiseOR(majority(b)))


def blocks(fingerprint: Column, radius: int) -> Column:
    """``radius + 1`` disjoint groups of bits, each with its number."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    return F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned(fingerprint, a).bitwiseAND(
        F.lit((1 << (b - a)) - 1)).alias("bits")) for i, (a, b) in enumerate(zip(edges, edges[1:]))])


def weighted_similarity(a: Column, b: Column) -> Column:
    """Jaccard similarity of two bags of shingles, weights being counts."""
    times = lambda bag, h: F.size(F.filter(bag, lambda x: x == h))
    common = F.aggregate(F.array_intersect(a, b), F.lit(0), lambda n, h: n + F.least(times(a, h), times(b, h)))
    return common / (F.size(a) + F.size(b) - common)


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, similarity: float = 0.8, size: int = 5) -> DataFrame:
    """One row per document and item it holds: ``doc_id``, ``row_key``,
    ``item_id``, the ``similarity`` of the closest passage, its first word
    ``start`` and its words as ``passage``.

    Items of fewer than ``size`` words are too short to tell and match nothing;
    null and empty texts hold nothing.  ``row_key`` is a hash of id and text, so
    rows without an id, or with a repeated one, are told apart.
    """
    # Tables are stored before their columns enter lambda functions, which would
    # otherwise compute the columns' expressions anew for every element.
    items = benchmark.select("item_id", plain(F.col("text")).alias("w"))
    items = stored(items.select("item_id", F.size(F.split("w", " ")).alias("n"), hashed(shingles(F.col("w"), size)).alias("item_hashes"))
                   .where(F.size("item_hashes") > 0), "items").withColumn("item_print", simhash(F.col("item_hashes")))
    anchors = items.select("n", F.posexplode("item_hashes").alias("item_at", "hash")).distinct()
    keyed = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    places = (keyed.select("row_key", F.posexplode(shingles(plain(F.col("text")), size)).alias("at", "shingle"))
              .select("row_key", "at", F.xxhash64("shingle").alias("hash")))
    windows = (places.join(small_side(anchors), "hash")
               .select("row_key", "n", F.greatest(F.col("at") - F.col("item_at"), F.lit(0)).alias("start")).distinct())
    windows = stored(windows.groupBy("row_key").agg(F.collect_list(F.struct("start", "n")).alias("windows")), "windows")
    cut = (keyed.join(small_side(windows), "row_key").dropDuplicates(["row_key"])
           .select("doc_id", "row_key", F.split(plain(F.col("text")), " ").alias("w"), F.explode("windows").alias("at"))
           .select("doc_id", "row_key", "at.*", F.array_join(F.slice("w", F.col("at.start") + 1, F.col("at.n")), " ").alias("passage"))
           .withColumn("hashes", hashed(shingles(F.col("passage"), size))).where(F.size("hashes") > 0))
    marked = stored(cut, "passages").withColumn("print", simhash(F.col("hashes")))
    by_block = lambda df, column: df.withColumn("b", F.explode(blocks(F.col(column), RADIUS))).select("*", "b.*").drop("b")
    near = by_block(marked, "print").join(by_block(items, "item_print"), ["n", "block", "bits"])
    # Of the blocks that a pair agrees on, only the first one reports it.
    both = F.zip_with(blocks(F.col("print"), RADIUS), blocks(F.col("item_print"), RADIUS), lambda a, b: a == b)
    return (near.where((F.bit_count(F.col("print").bitwiseXOR(F.col("item_print"))) <= RADIUS)
                       & (F.array_position(both, True) - 1 == F.col("block")))
            .withColumn("similarity", weighted_similarity(F.col("hashes"), F.col("item_hashes")))
            .where(F.col("similarity") >= similarity)
            .groupBy("doc_id", "row_key", "item_id")
            .agg(F.max(F.struct("similarity", (-F.col("start")).alias("back"), "passage")).alias("best"))
            .select("doc_id", "row_key", "item_id", "best.similarity", (-F.col("best.back")).alias("start"), "best.passage"))


def without_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that hold no benchmark item."""
    leaks = benchmark_leaks(docs, benchmark).select(F.col("row_key").alias("_leak")).distinct()
    return docs.join(leaks, F.xxhash64(docs["doc_id"], docs["text"]) == F.col("_leak"), "left_anti")


def run_benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    return benchmark_leaks(spark.read.parquet(f"{root}/documents.parquet"),
                           spark.read.parquet(f"{root}/benchmark.parquet")).drop("row_key")
