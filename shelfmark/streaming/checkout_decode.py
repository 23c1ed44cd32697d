"""Continuous decoding of checkouts into the wide checkout table.

Headers and details arrive as two streams of files, and a detail may arrive
before or after its header.  The two streams are read as one (a union of both
shapes) and handled one micro-batch at a time:

1. The batch's headers are stored by calendar month of client time (``month``)
   and batch id.
2. Its details, together with those still waiting for their header, are
   matched to the stored headers: a detail whose header is known is filed
   under the header's month; the rest stay pending, in a small set rewritten
   per batch.
3. The months that received headers or details are rebuilt from their own
   partitions with the same widening as the batch reports, replacing exactly
   those month partitions of the wide table.

A batch therefore reads the header index, the pending details and the months
it touched, never the whole detail history.  Every output of batch ``b`` is
written under ``batch=b`` (or rebuilt from such outputs), so a replayed batch
overwrites what it wrote before and nothing doubles.  A month's rows only grow
as details arrive, so rebuilding whole months keeps the table equal to the
batch decode of everything read so far, whatever the order of arrival.
Progress lives in the stream checkpoint; a restart resumes with the first
unfinished batch.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shelfmark.functions import codes
from shelfmark.operators.circulation import DECODE_OPTIONAL, DECODE_REQUIRED, decode_transaction_log
from shelfmark.sources.log_store import header_month
from shelfmark.sources.schemas import SCHEMAS
from shelfmark.sources.tables import LibraryTables

HEADER_FIELDS = [f.name for f in SCHEMAS["transaction_headers"].fields]
DETAIL_FIELDS = [f.name for f in SCHEMAS["transaction_details"].fields]
_PARTS = [StructField("month", StringType(), True), StructField("batch", LongType(), True)]
STORED_HEADERS = StructType([*SCHEMAS["transaction_headers"].fields, *_PARTS])
STORED_DETAILS = StructType([*SCHEMAS["transaction_details"].fields, *_PARTS])


def _paths(store: str) -> dict[str, str]:
    return {"headers": f"{store}/headers", "details": f"{store}/details",
            "pending": f"{store}/pending", "wide": f"{store}/wide"}


def _write_parts(df: DataFrame, path: str, parts: list[str], sort_by: list[str] | None = None) -> None:
    # Rebalancing on the partition columns writes one file per month (split
    # further by adaptive execution when a month is large) instead of one per
    # task and month.
    df = df.hint("rebalance", *parts)
    if sort_by:
        # Sorted files carry tight min/max statistics per row group, so range
        # filters on the sort column skip most of the data pages.
        df = df.sortWithinPartitions(*parts, *sort_by)
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*parts).parquet(path))


def rebuild_months(spark: SparkSession, store: str, months: Iterable[str],
                   types: Iterable[int], required: Iterable[int], optional: Iterable[int]) -> None:
    """Rebuild the given months of the wide table from their stored
    headers and details (both pruned to those month partitions)."""
    months = sorted(set(months))
    if not months:
        return
    p = _paths(store)
    types = list(types)
    headers = (spark.read.schema(STORED_HEADERS).parquet(p["headers"])
               .where(F.col("month").isin(months) & F.col("transaction_type_id").isin(types)))
    details = spark.read.schema(STORED_DETAILS).parquet(p["details"]).where(F.col("month").isin(months))
    t = LibraryTables(spark, overrides={"transaction_headers": headers, "transaction_details": details})
    wide = decode_transaction_log(t, types, None, required, optional).withColumn("month", header_month())
    _write_parts(wide, p["wide"], ["month"])


def process_batch(spark: SparkSession, batch: DataFrame, batch_id: int, store: str,
                  types: list[int], required: list[int], optional: list[int]) -> list[str]:
    """Store one micro-batch and rebuild the months it touched; returns them."""
    p = _paths(store)
    batch = batch.persist()
    matched = None
    try:
        headers = (batch.where(F.col("_kind") == "h").select(*HEADER_FIELDS)
                   .withColumn("month", header_month()).withColumn("batch", F.lit(batch_id).cast("long")))
        _write_parts(headers, p["headers"], ["month", "batch"], ["transaction_id"])
        arrived = batch.where(F.col("_kind") == "d").select(*DETAIL_FIELDS)
        stored = spark.read.schema(STORED_HEADERS).parquet(p["headers"])
        # Newly arrived details may belong to any stored header, but only to
        # one inside their own id range.  The range goes to the scan as a
        # pushed filter, and the sorted header files' row-group statistics let
        # it skip the months outside it, so this read follows the batch rather
        # than the whole stored log.
        lo, hi = arrived.agg(F.min("transaction_id"), F.max("transaction_id")).first()
        in_range = (stored.where(F.col("transaction_id").between(lo, hi)) if lo is not None
                    else stored.where(F.lit(False)))
        matched = arrived.join(in_range.select("transaction_id", "month"), "transaction_id", "left")
        if batch_id > 0:
            # Pending details already missed every header stored before this
            # batch, so only this batch's headers (one partition) can match them.
            pending = spark.read.schema(SCHEMAS["transaction_details"]).parquet(
                f"{p['pending']}/batch={batch_id - 1}")
            fresh = stored.where(F.col("batch") == batch_id).select("transaction_id", "month")
            matched = matched.unionByName(pending.join(fresh, "transaction_id", "left"))
        matched = matched.persist()
        known = matched.where(F.col("month").isNotNull()).withColumn("batch", F.lit(batch_id).cast("long"))
        _write_parts(known, p["details"], ["month", "batch"])
        (matched.where(F.col("month").isNull()).select(*DETAIL_FIELDS)
         .write.mode("overwrite").parquet(f"{p['pending']}/batch={batch_id}"))
        # The months one batch touches are few (bounded by the calendar),
        # so they come to the driver as a short list of partition names.
        touched = headers.select("month").unionByName(known.select("month")).distinct()
        months = [r[0] for r in touched.collect()]
    finally:
        if matched is not None:
            matched.unpersist()
        batch.unpersist()
    rebuild_months(spark, store, months, types, required, optional)
    return months


def start_checkout_decode_stream(spark: SparkSession, header_landing: str, detail_landing: str,
                                 checkpoint: str, store: str, max_files_per_trigger: int = 1,
                                 types: Iterable[int] = (codes.CHECKOUT,),
                                 required: Iterable[int] = DECODE_REQUIRED,
                                 optional: Iterable[int] = DECODE_OPTIONAL,
                                 available_now: bool = True):
    """Start the decode stream; the wide table is ``<store>/wide``."""
    types, required, optional = list(types), list(required), list(optional)
    headers = (spark.readStream.schema(SCHEMAS["transaction_headers"])
               .option("maxFilesPerTrigger", max_files_per_trigger).parquet(header_landing))
    details = (spark.readStream.schema(SCHEMAS["transaction_details"])
               .option("maxFilesPerTrigger", max_files_per_trigger).parquet(detail_landing))
    both = (headers.withColumn("_kind", F.lit("h"))
            .unionByName(details.withColumn("_kind", F.lit("d")), allowMissingColumns=True))

    def process(batch: DataFrame, batch_id: int) -> None:
        process_batch(spark, batch, batch_id, store, types, required, optional)

    writer = both.writeStream.option("checkpointLocation", checkpoint).foreachBatch(process)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_wide_checkouts(spark: SparkSession, store: str) -> DataFrame:
    # Declared rather than inferred: the table has no files until a checkout is
    # decoded.
    empty = LibraryTables(spark, overrides={k: spark.createDataFrame([], SCHEMAS[k])
                                            for k in ("transaction_headers", "transaction_details")})
    schema = decode_transaction_log(empty, [codes.CHECKOUT], None, DECODE_REQUIRED, DECODE_OPTIONAL).schema
    df = spark.read.schema(schema).parquet(_paths(store)["wide"])
    cols = ["transaction_id", "transaction_type_id", "organization_id", "staff_id", "workstation_id",
            "tran_client_date"] + [f"value_{s}" for s in [*DECODE_REQUIRED, *DECODE_OPTIONAL]]
    return df.select(*cols)


def stream_checkout_decode(spark: SparkSession, header_landing: str, detail_landing: str,
                           checkpoint: str, store: str, max_files_per_trigger: int = 1) -> DataFrame:
    """Run the decode stream over everything that has landed; return the
    wide checkout table."""
    query = start_checkout_decode_stream(spark, header_landing, detail_landing, checkpoint, store,
                                         max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_wide_checkouts(spark, store)
