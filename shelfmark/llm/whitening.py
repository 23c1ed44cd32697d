"""Whitening embeddings: uncorrelated components of unit variance.

Vectors are rounded to a grid, and equal ones are grouped first.  The covariance
is then a weighted product over distinct vectors, each distinct vector is
whitened once, and the results are joined back to the rows.  The driver sees
sums and products per dimension, never vectors.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.session import checkpoint_dir

STEPS, OFFSET = 64, 1_000_000  # grid steps per unit, and the grid value of 0
LARGEST = float(1 << 31)
RESULT = ("vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, "
          "identity_error double")


def on_grid(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """``(vec_id, x)``: vectors without null or non-finite entries, each entry
    ``c`` as ``floor(64 * c) + 1000000``.  Entries beyond 2**31 count as that."""
    usable = F.forall(column, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) != float("inf")), F.lit(False)))
    entry = lambda c: F.greatest(F.least(c.cast("double"), F.lit(LARGEST)), F.lit(-LARGEST))
    return (vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & usable)
            .select("vec_id", F.transform(column, lambda c: F.floor(entry(c) * STEPS) + OFFSET).alias("x")))


def _identity(x: str) -> list[Column]:
    """A vector as 128 bits, so that joins need not carry it."""
    return [F.xxhash64(x).alias("key_1"), F.xxhash64(F.lit(1), x).alias("key_2")]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def weighted_products(groups: DataFrame, column: str, total: int = 1, sums: np.ndarray | int = 0) -> np.ndarray:
    """Sum over all groups of ``weight * v * v'`` with v the vector, less
    ``sums / total``, followed by a one.

    The last row therefore holds the weighted sums and the total weight.  Every
    task multiplies its own batches; Spark adds up the cells.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = 0
        for batch in batches:
            if batch.num_rows:
                v = (_matrix(batch.column(0)) * total - sums) / total
                v = np.hstack([v, np.ones((len(v), 1))])
                found = found + (v * batch.column(1).to_numpy()[:, None]).T @ v
        if np.ndim(found):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(found.size)), pa.array(found.ravel())], ["cell", "value"])

    cells = (groups.select(column, "weight").mapInArrow(run, "cell bigint, value double")
             .groupBy("cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell"))
    size = round(len(cells) ** 0.5)
    return cells["value"].to_numpy().reshape(size, size)


def principal_components(covariance: np.ndarray, limit: int) -> tuple[np.ndarray, np.ndarray]:
    """Falling eigenvalues and their unit eigenvectors, as columns, without
    directions in which the vectors don't differ."""
    values, vectors = np.linalg.eigh(covariance)
    values, vectors = values[::-1], vectors[:, ::-1]
    kept = int((values > values[0] * len(values) * np.finfo(float).eps).sum()) if values[0] > 0 else 0
    return values[:min(kept, limit)], vectors[:, :min(kept, limit)]


def whiten(vectors: DataFrame, components: int = 32, weighted: bool = True) -> DataFrame:
    """One row per usable vector and component: the whitened value, the
    component's share of all variance, the vector's squared distance from the
    mean in grid steps times n, and how far the whitened covariance is from the
    identity.

    The fit covers all rows, or with ``weighted=False`` every distinct vector
    once.  Rows without a usable vector give nothing; nor do vectors whose length
    differs from that of most rows (of equally frequent lengths, the longest
    counts).  Repeated and missing ids are rows like all others.  Directions
    without variance are no components, so equal vectors alone, or an empty
    table, give no rows.  A distance beyond 63 bits is null.
    """
    spark = vectors.sparkSession
    work = f"{checkpoint_dir(spark).rstrip('/')}/whitening-{uuid.uuid4().hex}"
    rows = on_grid(vectors)
    (rows.groupBy("x").agg(F.count(F.lit(1)).alias("copies")).withColumn("weight", F.col("copies") if weighted else F.lit(1).cast("long"))
     .write.parquet(f"{work}/groups"))
    groups = spark.read.schema("x array<bigint>, copies bigint, weight bigint").parquet(f"{work}/groups")
    length = groups.groupBy(F.size("x").alias("d")).agg(F.sum("copies").alias("rows")).agg(F.max_by("d", F.struct("rows", "d"))).first()[0]
    if length is None:
        return spark.createDataFrame([], RESULT)
    groups = groups.where(F.size("x") == length)
    totals = (groups.select("weight", F.posexplode("x")).groupBy("pos")
              .agg(F.sum(F.col("col") * F.col("weight")), F.sum("weight")).orderBy("pos").collect())
    sums, n = np.array([r[1] for r in totals], dtype=np.int64), totals[0][2]
    covariance = weighted_products(groups, "x", n, sums)[:-1, :-1] / n
    values, directions = principal_components(covariance, components)
    if not len(values):
        return spark.createDataFrame([], RESULT)
    scaled = directions / np.sqrt(values)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                apart = _matrix(batch.column("x")) * n - sums
                fits = np.square(apart.astype(float)).sum(axis=1) < 9.2e18
                white = (apart / n) @ scaled
                lists = pa.ListArray.from_arrays(np.arange(len(white) + 1, dtype=np.int32) * white.shape[1], white.ravel())
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c) for c in ("key_1", "key_2", "weight")),
                     pa.array(np.square(apart).sum(axis=1), mask=~fits), lists],
                    ["key_1", "key_2", "weight", "deviation", "white"])

    shape = "key_1 bigint, key_2 bigint, weight bigint, deviation bigint, white array<double>"
    groups.select(*_identity("x"), "weight", "x").mapInArrow(project, shape).write.parquet(f"{work}/white")
    white = spark.read.schema(shape).parquet(f"{work}/white")
    products = weighted_products(white, "white") / n
    error = np.abs(products[:-1, :-1] - np.outer(products[-1, :-1], products[-1, :-1]) - np.eye(len(values))).max()
    explained = F.array(*[F.lit(float(v)) for v in values / np.trace(covariance)])
    return (rows.select("vec_id", *_identity("x")).join(white.drop("weight"), ["key_1", "key_2"])
            .select("vec_id", "deviation", F.posexplode("white").alias("i", "whitened"))
            .select("vec_id", (F.col("i") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                    explained[F.col("i")].alias("explained"), F.lit(float(error)).alias("identity_error")))


def run_whitening(spark: SparkSession, root: str) -> DataFrame:
    return whiten(spark.read.parquet(f"{root}/embeddings.parquet"))
