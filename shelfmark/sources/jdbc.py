"""Reading the library tables straight from the library system's database.

Each table is read over JDBC in parallel slices of its key range (Spark's
``partitionColumn`` read), then cast to the declared schema, so the reports
see the same types as from Parquet.  Code tables, being small, are read in
one slice.  The result is a :class:`LibraryTables` whose tables are these
DataFrames; writing them once with the loader
(:mod:`shelfmark.sources.loader`) is the usual next step, so reports do not
query the live database.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.sources.schemas import LIBRARY_TABLES, SCHEMAS
from shelfmark.sources.tables import LibraryTables

SLICED_KEYS = {
    "bib_records": "bibliographic_record_id", "bib_tags": "bibliographic_tag_id",
    "bib_subfields": "bibliographic_tag_id", "item_records": "item_record_id",
    "patrons": "patron_id", "transaction_headers": "transaction_id",
    "transaction_details": "transaction_id", "item_checkouts": "item_record_id",
    "notification_queue": "patron_id", "ill_requests": "ill_request_id",
}


def typed(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns in order and cast them to their types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in SCHEMAS[table].fields])


def read_jdbc_table(spark: SparkSession, url: str, table: str, source_table: str,
                    properties: dict[str, str], bounds: tuple[int, int] | None = None,
                    slices: int = 64) -> DataFrame:
    """One table over JDBC; with ``bounds`` on its slicing key, read in
    ``slices`` parallel range queries."""
    key = SLICED_KEYS.get(table)
    if key and bounds:
        df = spark.read.jdbc(url, source_table, column=key, lowerBound=bounds[0],
                             upperBound=bounds[1], numPartitions=slices, properties=properties)
    else:
        df = spark.read.jdbc(url, source_table, properties=properties)
    return typed(df, table)


def jdbc_tables(spark: SparkSession, url: str, properties: dict[str, str],
                source_tables: dict[str, str] | None = None,
                bounds: dict[str, tuple[int, int]] | None = None, slices: int = 64) -> LibraryTables:
    """The table set over a JDBC source.  ``source_tables`` maps our table
    names to the database's; ``bounds`` gives each sliced table's key range."""
    names = source_tables or {t: t for t in LIBRARY_TABLES}
    frames = {t: read_jdbc_table(spark, url, t, names[t], properties, (bounds or {}).get(t), slices)
              for t in LIBRARY_TABLES if t in names}
    return LibraryTables(spark, overrides=frames)



