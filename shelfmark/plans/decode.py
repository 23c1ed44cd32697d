"""Widening the event log.

The log stores one header per event and any number of entity-attribute-value
detail rows ``(transaction_id, transaction_sub_type_id, num_value,
date_value)``.  Reports want one column per subtype.  Joining the details once
per subtype reads and shuffles the largest table once per column; instead the
details are filtered to the wanted subtypes, joined once to the headers that
pass the type and period filters (so the period prunes the details before the
shuffle, helped by Spark's runtime bloom filter), and gathered per event with
one ``collect_list`` per subtype.  The join and the aggregations share the
hash partitioning on ``transaction_id``, so the whole widening costs a single
exchange of each input.  Exact copies of a detail row are counted rather than
collected, so even a group of copies holding a third of the log becomes one
row with a count before any list is built.

Multiplicity matches a join per subtype: every combination of an event's values
gives a row, so a subtype logged twice doubles the event's rows; an event
lacking a required subtype drops out, a lacking optional one gives NULL, and a
detail present with a NULL value keeps the event with a NULL value.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.periods import Period
from shelfmark.plans.copies import repeat_rows
from shelfmark.sources.log_store import month_range_filter
from shelfmark.sources.tables import LibraryTables

HEADER_COLUMNS = (
    "transaction_id", "transaction_type_id", "organization_id", "staff_id",
    "workstation_id", "tran_client_date", "transaction_date",
)
EVENTS_PER_TASK = 200_000


def event_headers(t: LibraryTables, types: Iterable[int] | None = None,
                  period: Period | None = None,
                  date_column: str = "tran_client_date") -> DataFrame:
    """Headers of the listed event types whose date lies in the period."""
    h = t.transaction_headers
    if types is not None:
        h = h.where(F.col("transaction_type_id").isin(sorted(set(types))))
    if period is not None:
        h = h.where(period.contains(date_column))
        if date_column == "tran_client_date" and "month" in h.columns:
            h = h.where(month_range_filter(period))
    return h


def period_ids(t: LibraryTables, period: Period) -> Column:
    """Filter on the range of event ids that the period's headers have.

    Event ids follow time but for late uploads, so the range lets a scan of the
    details skip most other periods by the statistics in the files.  Finding it
    reads two columns of the headers, once for each table set and period.
    """
    if period not in t.id_ranges:
        h = t.transaction_headers.where(period.contains("tran_client_date"))
        t.id_ranges[period] = tuple(h.agg(F.min("transaction_id"), F.max("transaction_id")).first())
    first, last = t.id_ranges[period]
    return F.lit(False) if first is None else F.col("transaction_id").between(first, last)


def event_details(t: LibraryTables, subtypes: Iterable[int] | None,
                  period: Period | None = None) -> DataFrame:
    """Detail rows of the listed subtypes that the period's events can have.

    From a month-partitioned log the period's months are pruned before any file
    is read, as a detail is stored in its header's month; otherwise the scan gets
    the range of the period's event ids."""
    d = t.transaction_details
    if subtypes is not None:
        d = d.where(F.col("transaction_sub_type_id").isin(sorted(set(subtypes))))
    if period is not None:
        d = d.where(month_range_filter(period) if "month" in d.columns else period_ids(t, period))
    return d


def dealt_headers(t: LibraryTables, headers: DataFrame) -> DataFrame:
    """Headers dealt out by event id, so that a join with the details on that id
    gives every task a bounded number of events.

    Left to itself, adaptive execution merges partitions by their size in the
    shuffle.  Event ids compress to a few bytes there and take thirty times as
    much in a task that sorts and groups them.
    """
    if t.event_count is None:
        t.event_count = t.transaction_headers.count()
    tasks = max(int(t.spark.conf.get("spark.sql.shuffle.partitions")), t.event_count // EVENTS_PER_TASK + 1)
    return headers.repartition(tasks, "transaction_id")


def decode_transactions(t: LibraryTables, types: Iterable[int] | None,
                        required: Iterable[int] = (), optional: Iterable[int] = (),
                        period: Period | None = None, dates: Iterable[int] = (),
                        headers: DataFrame | None = None) -> DataFrame:
    """One row per combination of an event's requested detail values.

    Output: the header columns, ``value_N`` (num_value) for every requested
    subtype N and ``date_N`` (date_value) for every subtype listed in
    ``dates``.  ``headers`` may pass an already filtered header frame.
    """
    required = list(dict.fromkeys(required))
    optional = [s for s in dict.fromkeys(optional) if s not in required]
    dates = list(dict.fromkeys(dates))
    subtypes = list(dict.fromkeys([*required, *optional, *dates]))
    if not subtypes:
        raise ValueError("request at least one detail subtype")
    whole_log = headers is None and period is None
    if headers is None:
        headers = event_headers(t, types, period)
    headers = headers.select(*HEADER_COLUMNS)
    if whole_log:
        headers = dealt_headers(t, headers)
    detail_cols = ["transaction_id", "transaction_sub_type_id", "num_value"]
    if dates:
        detail_cols.append("date_value")
    details = event_details(t, subtypes, period).select(*detail_cols)
    # With no required subtype an event carrying none of the optional ones
    # still belongs in the result, so the join must keep it.
    how = "inner" if (required or dates) else "left"
    joined = headers.join(details, "transaction_id", how)
    # Exact copies of a detail row are counted, not carried: the count per
    # (event, subtype, value) runs on the join's partitioning, so it adds no
    # shuffle, and a group of copies of any size becomes one row.
    value_cols = ["transaction_sub_type_id", "num_value", *(["date_value"] if dates else [])]
    header_rest = [c for c in HEADER_COLUMNS if c != "transaction_id"]
    counted = joined.groupBy("transaction_id", *value_cols).agg(
        *[F.any_value(c).alias(c) for c in header_rest], F.count(F.lit(1)).alias("_n"))
    sub = F.col("transaction_sub_type_id")

    def entry(s: int) -> F.Column:
        # Only subtypes whose dates are wanted carry date_value, so the scan
        # reads that column only when some report needs it.
        fields = [F.col("num_value").alias("v"), F.col("_n").alias("n")]
        if s in dates:
            fields.append(F.col("date_value").alias("d"))
        return F.struct(*fields)

    lists = [F.collect_list(F.when(sub == s, entry(s))).alias(f"_l{s}") for s in subtypes]
    # Grouping on the event id alone lets the aggregation reuse the join's
    # hash partitioning; the other header columns depend on it.
    carried = [F.any_value(c).alias(c) for c in header_rest]
    wide = counted.groupBy("transaction_id").agg(*carried, *lists)
    for s in subtypes:
        explode = F.explode if (s in required or s in dates) else F.explode_outer
        wide = wide.withColumn(f"_e{s}", explode(F.col(f"_l{s}")))
    # Each combination stands for the product of its values' copy counts.
    copies = F.lit(1).cast("long")
    for s in subtypes:
        copies = copies * F.coalesce(F.col(f"_e{s}.n"), F.lit(1).cast("long"))
    wide = repeat_rows(wide.withColumn("_copies", copies), "_copies")
    out = [F.col(c) for c in HEADER_COLUMNS]
    for s in [*required, *optional]:
        out.append(F.col(f"_e{s}.v").alias(f"value_{s}"))
    for s in dates:
        out.append(F.col(f"_e{s}.d").alias(f"date_{s}"))
    return wide.select(*out)


def event_values(t: LibraryTables, types: Iterable[int] | None, subtype: int,
                 period: Period | None = None, headers: DataFrame | None = None,
                 keep_null: bool = False) -> DataFrame:
    """``(header columns, value)`` per detail row of one subtype: a cheap
    single-subtype decode that needs no aggregation."""
    if headers is None:
        headers = event_headers(t, types, period)
    d = event_details(t, [subtype], period).select(
        "transaction_id", F.col("num_value").alias("value"))
    if not keep_null:
        d = d.where(F.col("value").isNotNull())
    return headers.select(*HEADER_COLUMNS).join(d, "transaction_id")
