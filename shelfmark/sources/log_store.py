"""The event log stored by calendar month.

Headers belong to the month (``yyyy-MM``) of their client date, or to
``unknown`` when it is NULL; each detail row belongs to its header's month.
Both are written partitioned by ``month``, so a period report reads only the
months it needs: :func:`month_range_filter` turns a period into a partition
filter that Spark prunes before any file is opened, and details are pruned by
the same months as their headers.  Details whose transaction has no header
are kept apart as orphans.

Writes use dynamic partition overwrite: a rerun, or a restart after a stop,
replaces each month it writes and leaves nothing doubled.  The rebalance hint
lets adaptive execution cut each month into evenly sized files, so a month
holding a third of the log is written by many tasks.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from shelfmark.functions.periods import Period
from shelfmark.sources.schemas import SCHEMAS
from shelfmark.sources.storage import current_load, finish_load, shared_dir
from shelfmark.sources.tables import LibraryTables

UNKNOWN_MONTH = "unknown"
ORPHAN_MONTH = "orphan"


def _with_month(schema: StructType) -> StructType:
    return StructType([*schema.fields, StructField("month", StringType(), True)])


def header_month(c: str = "tran_client_date") -> Column:
    return F.coalesce(F.date_format(c, "yyyy-MM"), F.lit(UNKNOWN_MONTH))


def month_range_filter(period: Period) -> Column:
    """Partition filter covering every month the period touches."""
    first, last = period.month_labels()
    first = f"{first[:4]}-{first[4:]}"
    last = f"{last[:4]}-{last[4:]}"
    return (F.col("month") >= first) & (F.col("month") <= last)


def _write(df: DataFrame, path: str) -> None:
    # Sorting each file by event id gives tight per-row-group id ranges, so
    # lookups by transaction id skip most of a month.
    (df.hint("rebalance", "month").sortWithinPartitions("month", "transaction_id")
     .write.partitionBy("month").parquet(path))


def partition_transaction_log(t: LibraryTables, out_root: str) -> DataFrame:
    """Write headers and details by month; one count row per stored month.

    Every run writes a folder of its own below ``out_root``, which replaces the
    earlier ones for readers once it is complete.
    """
    load = uuid.uuid4().hex
    folder = f"{out_root}/{load}"
    spark = t.spark
    headers = t.transaction_headers.withColumn("month", header_month())
    months = headers.select("transaction_id", "month")
    details = t.transaction_details.join(months, "transaction_id", "left").withColumn(
        "month", F.coalesce(F.col("month"), F.lit(ORPHAN_MONTH)))
    _write(headers, f"{folder}/transaction_headers")
    _write(details.where(F.col("month") != ORPHAN_MONTH), f"{folder}/transaction_details")
    (details.where(F.col("month") == ORPHAN_MONTH).drop("month")
     .write.parquet(f"{folder}/orphan_details"))
    finish_load(spark, out_root, load)
    return log_store_counts(spark, out_root)


def read_log_store(spark: SparkSession, out_root: str) -> dict[str, DataFrame]:
    """The stored headers and details, each with its ``month`` column."""
    out_root = current_load(spark, out_root)
    return {
        "transaction_headers": spark.read.schema(_with_month(SCHEMAS["transaction_headers"]))
        .parquet(f"{out_root}/transaction_headers"),
        "transaction_details": spark.read.schema(_with_month(SCHEMAS["transaction_details"]))
        .parquet(f"{out_root}/transaction_details"),
    }


def log_store_counts(spark: SparkSession, out_root: str) -> DataFrame:
    """``(month, headers, details)`` over what is stored, orphans included."""
    store = read_log_store(spark, out_root)
    h = store["transaction_headers"].groupBy("month").agg(F.count(F.lit(1)).alias("headers"))
    d = store["transaction_details"].groupBy("month").agg(F.count(F.lit(1)).alias("details"))
    orphans = (spark.read.schema(SCHEMAS["transaction_details"]).parquet(f"{current_load(spark, out_root)}/orphan_details")
               .agg(F.count(F.lit(1)).alias("details"))
               .where(F.col("details") > 0)
               .select(F.lit(ORPHAN_MONTH).alias("month"), F.lit(0).cast("bigint").alias("headers"),
                       "details"))
    stored = (h.join(d, "month", "left")
              .select("month", "headers", F.coalesce("details", F.lit(0)).cast("bigint").alias("details")))
    return stored.unionByName(orphans)


def partitioned_tables(t: LibraryTables, out_root: str) -> LibraryTables:
    """``t`` with the log tables read from the month-partitioned store."""
    kept = {k: v for k, v in t._overrides.items()
            if k not in ("transaction_headers", "transaction_details")}
    return LibraryTables(t.spark, t.root, kept, log_store=out_root)


def run_partition_transaction_log(spark: SparkSession, root: str) -> DataFrame:
    return partition_transaction_log(LibraryTables(spark, root), shared_dir(spark, "log_by_month"))


PARTITION_TRANSACTION_LOG_SQL = """
WITH h AS (
  SELECT transaction_id, coalesce(strftime(tran_client_date, '%Y-%m'), 'unknown') AS month
  FROM transaction_headers
), d AS (
  SELECT coalesce(h.month, 'orphan') AS month FROM transaction_details t
  LEFT JOIN h ON h.transaction_id = t.transaction_id
), hc AS (SELECT month, COUNT(*) AS headers FROM h GROUP BY 1),
dc AS (SELECT month, COUNT(*) AS details FROM d GROUP BY 1)
SELECT hc.month, hc.headers, coalesce(dc.details, 0) AS details FROM hc LEFT JOIN dc USING (month)
UNION ALL
SELECT 'orphan' AS month, 0 AS headers, details FROM dc WHERE month = 'orphan'
"""
