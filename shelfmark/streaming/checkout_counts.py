"""Running checkout counts per branch and day, from headers read as a stream.

Header files land in a folder as events reach the server; offline events
arrive hours or days after their client time.  The stream counts checkouts by
the client day they happened, so a late event updates an older day's count
instead of being dropped: the aggregation state holds one row per (branch,
day), a number bounded by the calendar and the branch list rather than by the
volume of the log, so no watermark has to evict it.

Exactly-once: the file source records which files each micro-batch read, the
aggregation state lives in the checkpoint, and every batch rewrites the whole
(small) result, so a restart after a stop replays the unfinished batch and
neither loses nor double counts an event.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions import codes
from shelfmark.sources.schemas import SCHEMAS


def checkout_counts(headers: DataFrame) -> DataFrame:
    """``(organization_id, day, checkouts)`` over a header frame (batch or
    streaming); headers are unique by transaction id."""
    return (headers.where((F.col("transaction_type_id") == codes.CHECKOUT)
                          & F.col("tran_client_date").isNotNull())
            .groupBy("organization_id", F.to_date("tran_client_date").alias("day"))
            .agg(F.count(F.lit(1)).alias("checkouts")))


def start_checkout_count_stream(spark: SparkSession, landing: str, checkpoint: str, out: str,
                                max_files_per_trigger: int = 1, available_now: bool = True):
    """Start the stream over header files in ``landing``; the current counts
    are kept as Parquet in ``out``.  Returns the running query."""
    headers = (spark.readStream.schema(SCHEMAS["transaction_headers"])
               .option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    writer = (checkout_counts(headers).writeStream.outputMode("complete")
              .option("checkpointLocation", checkpoint).foreachBatch(publish))
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_checkout_counts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(out).select(
        F.col("organization_id").cast("int"), F.col("day"), F.col("checkouts").cast("bigint"))


def stream_checkout_counts(spark: SparkSession, landing: str, checkpoint: str, out: str,
                           max_files_per_trigger: int = 1) -> DataFrame:
    """Run the stream over everything that has landed, then return the counts."""
    query = start_checkout_count_stream(spark, landing, checkpoint, out, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_checkout_counts(spark, out)
