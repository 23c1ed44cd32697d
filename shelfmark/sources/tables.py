"""Lazy access to the library tables.

A :class:`LibraryTables` names a folder holding one Parquet dataset per table
(``<root>/<table>.parquet``).  Nothing is read until an operator asks for a
table, and every read applies the declared schema, so Catalyst can prune
columns and push filters into each scan.

With ``log_store`` the event log is read from the month-partitioned store
written by :func:`shelfmark.sources.log_store.partition_transaction_log`.
Every period report then prunes both headers and details to the period's
months before any file is opened; at scale that is the difference between
shuffling the period's details and shuffling the whole log's.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from shelfmark.sources.schemas import SCHEMAS
from shelfmark.sources.storage import current_load


class LibraryTables:
    """The table set every operator reads from.

    ``root`` is a folder (local, HDFS or object store) with one Parquet dataset
    per table.  ``overrides`` replaces individual tables by DataFrames, which is
    how typed tables written by the loader, a month-partitioned log or
    hand-built test rows are swapped in.
    """

    def __init__(self, spark: SparkSession, root: str | None = None,
                 overrides: dict[str, DataFrame] | None = None, log_store: str | None = None,
                 format: str = "parquet", options: dict[str, str] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else None
        self._overrides = dict(overrides or {})
        self.log_store = log_store.rstrip("/") if log_store else None
        self.format = format
        self.options = dict(options or {})
        self.id_ranges: dict = {}  # first and last event id of periods asked for
        self.event_count: int | None = None  # headers in the log, once asked for

    def path(self, name: str) -> str:
        if self.root is None:
            raise KeyError(f"table {name!r} has no folder and no override")
        return f"{self.root}/{name}.{self.format}"

    @cached_property
    def _current_log(self) -> str:
        return current_load(self.spark, self.log_store)

    def table(self, name: str) -> DataFrame:
        if name in self._overrides:
            return self._overrides[name]
        if self.log_store and name in ("transaction_headers", "transaction_details"):
            schema = StructType([*SCHEMAS[name].fields, StructField("month", StringType(), True)])
            return self.spark.read.schema(schema).parquet(f"{self._current_log}/{name}")
        reader = self.spark.read.schema(SCHEMAS[name]).options(**self.options)
        return reader.format(self.format).load(self.path(name))

    def with_tables(self, **frames: DataFrame) -> "LibraryTables":
        merged = {**self._overrides, **frames}
        return LibraryTables(self.spark, self.root, merged, self.log_store, self.format, self.options)

    # Shorthands, one per table.
    @cached_property
    def organizations(self) -> DataFrame:
        return self.table("organizations")

    @cached_property
    def shelf_locations(self) -> DataFrame:
        return self.table("shelf_locations")

    @cached_property
    def bib_records(self) -> DataFrame:
        return self.table("bib_records")

    @cached_property
    def bib_tags(self) -> DataFrame:
        return self.table("bib_tags")

    @cached_property
    def bib_subfields(self) -> DataFrame:
        return self.table("bib_subfields")

    @cached_property
    def item_records(self) -> DataFrame:
        return self.table("item_records")

    @cached_property
    def patrons(self) -> DataFrame:
        return self.table("patrons")

    @cached_property
    def transaction_headers(self) -> DataFrame:
        return self.table("transaction_headers")

    @cached_property
    def transaction_details(self) -> DataFrame:
        return self.table("transaction_details")

    @cached_property
    def item_checkouts(self) -> DataFrame:
        return self.table("item_checkouts")

    @cached_property
    def notification_queue(self) -> DataFrame:
        return self.table("notification_queue")

    @cached_property
    def ill_requests(self) -> DataFrame:
        return self.table("ill_requests")

    @cached_property
    def code_names(self) -> DataFrame:
        return self.table("code_names")

    @cached_property
    def hold_routing_sequences(self) -> DataFrame:
        return self.table("hold_routing_sequences")

    @cached_property
    def item_templates(self) -> DataFrame:
        return self.table("item_templates")

    @cached_property
    def funds(self) -> DataFrame:
        return self.table("funds")
