"""Current state of every hold request, from headers and details read as
streams.

The streams are joined on the event id, so an event counts once its header and
its hold id have both arrived, in either order.  Each event of a hold passes
once, however often its rows are repeated.  A micro-batch then stores one row for
each hold that it changes: the latest event, the first creation and the number of
events in the batch.  ``read_hold_status`` combines these rows, which gives the
same result in any order, so late events need no special treatment.

Exactly once: the checkpoint holds the streams' progress and the join's state,
and a batch that is repeated after a stop replaces what it had stored.  The state
grows with the hold events of the log, as a header may wait for its details for
any length of time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions import codes
from shelfmark.sources.schemas import SCHEMAS

CHANGES = ("hold_id bigint, latest struct<at:timestamp_ntz,transaction_id:bigint,type_id:int>, placed_at timestamp_ntz, "
           "events bigint")


def hold_events(headers: DataFrame, details: DataFrame) -> DataFrame:
    """``(hold_id, transaction_id, type_id, at)``, once for each hold and event;
    for tables and for streams."""
    h = (headers.where(F.col("transaction_type_id").isin(*codes.HOLD_EVENTS, codes.HOLD_TRANSFERRED) & F.col("tran_client_date").isNotNull())
         .select("transaction_id", F.col("transaction_type_id").alias("type_id"), F.col("tran_client_date").alias("at")))
    d = (details.where((F.col("transaction_sub_type_id") == codes.SUB_HOLD_REQUEST) & F.col("num_value").isNotNull())
         .select("transaction_id", F.col("num_value").alias("hold_id")))
    return h.join(d, "transaction_id").dropDuplicates(["transaction_id", "hold_id"])


def hold_changes(events: DataFrame) -> DataFrame:
    placed = F.when(F.col("type_id") == codes.HOLD_CREATED, F.col("at"))
    return events.groupBy("hold_id").agg(F.max(F.struct("at", "transaction_id", "type_id")).alias("latest"),
                                         F.min(placed).alias("placed_at"), F.count(F.lit(1)).alias("events"))


def hold_status(changes: DataFrame) -> DataFrame:
    """``(hold_id, status_type_id, status_since, placed_at, events)`` from any
    number of stored changes."""
    return (changes.groupBy("hold_id")
            .agg(F.max("latest").alias("latest"), F.min("placed_at").alias("placed_at"), F.sum("events").alias("events"))
            .select("hold_id", F.col("latest.type_id").alias("status_type_id"), F.col("latest.at").alias("status_since"),
                    "placed_at", "events"))


def start_hold_status_stream(spark: SparkSession, header_landing: str, detail_landing: str, checkpoint: str, out: str,
                             max_files_per_trigger: int = 1, available_now: bool = True):
    """Start the stream over the files of both landing folders; changes are
    kept in ``out``.  Returns the running query."""
    headers, details = (spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", max_files_per_trigger).parquet(landing)
                        for name, landing in (("transaction_headers", header_landing), ("transaction_details", detail_landing)))

    def store(batch: DataFrame, batch_id: int) -> None:
        hold_changes(batch).write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    writer = hold_events(headers, details).writeStream.option("checkpointLocation", checkpoint).foreachBatch(store)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_hold_status(spark: SparkSession, out: str) -> DataFrame:
    return hold_status(spark.read.schema(CHANGES).parquet(out))


def stream_hold_status(spark: SparkSession, header_landing: str, detail_landing: str, checkpoint: str, out: str,
                       max_files_per_trigger: int = 1) -> DataFrame:
    """Run the stream over everything that has landed, then return the status
    of every hold."""
    query = start_hold_status_stream(spark, header_landing, detail_landing, checkpoint, out, max_files_per_trigger)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return read_hold_status(spark, out)


HOLD_STATUS_SQL = """
WITH e AS (
  SELECT DISTINCT d.num_value AS hold_id, h.transaction_id, h.transaction_type_id AS kind, h.tran_client_date AS moment
  FROM transaction_headers h JOIN transaction_details d ON d.transaction_id = h.transaction_id
  WHERE (h.transaction_type_id BETWEEN 6005 AND 6013 OR h.transaction_type_id = 6058) AND h.tran_client_date IS NOT NULL
    AND d.transaction_sub_type_id = 233 AND d.num_value IS NOT NULL
)
SELECT hold_id, first(kind ORDER BY moment DESC, transaction_id DESC) AS status_type_id, MAX(moment) AS status_since,
       MIN(moment) FILTER (WHERE kind = 6005) AS placed_at, COUNT(DISTINCT transaction_id) AS events
FROM e GROUP BY hold_id
"""
