"""Loading raw library tables into typed, validated tables.

Each raw table is read with its declared schema.  A row is broken when a
never-null column is NULL, or when the table has a key and the row's key value
occurs more than once (then every row with that key is broken, because no
rule says which copy is right).  Good rows are written as typed Parquet for the
reports; broken rows go to a quarantine table with the reason and the row as
JSON.  Every output is overwritten, so a rerun replaces the previous load and
the result does not depend on file order.
"""

from __future__ import annotations

import logging
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shelfmark.sources.schemas import KEYS, LIBRARY_TABLES, NOT_NULL, SCHEMAS
from shelfmark.sources.storage import shared_dir, write_counted
from shelfmark.sources.tables import LibraryTables

log = logging.getLogger(__name__)

LOAD_STATS_SCHEMA = StructType([
    StructField("table_name", StringType(), False),
    StructField("rows_read", LongType(), False),
    StructField("rows_loaded", LongType(), False),
    StructField("rows_quarantined", LongType(), False),
])


def flag_broken_rows(df: DataFrame, table: str) -> DataFrame:
    """``df`` plus ``_reason``: NULL for a good row, else why it is broken.

    Duplicate keys are found by a grouped count, which combines partially
    before the shuffle, so even a key shared by a third of the rows costs no
    single task more than its share; only the keys seen more than once (few,
    in any healthy load) are joined back, a join Spark broadcasts when that
    set is small and splits by adaptive skew handling when it is not.
    """
    reasons = [F.when(F.col(c).isNull(), F.lit(f"null {c}")) for c in NOT_NULL[table]]
    key = list(KEYS[table])
    if key:
        repeated = (df.groupBy(*key).agg(F.count(F.lit(1)).alias("_copies"))
                    .where(F.col("_copies") > 1).select(*key, F.lit(True).alias("_repeated")))
        df = df.join(repeated, key, "left")
        reasons.append(F.when(F.col("_repeated"), F.lit("duplicate key " + ", ".join(key))))
    reason = F.coalesce(*reasons) if reasons else F.lit(None).cast("string")
    out = df.withColumn("_reason", reason)
    return out.drop("_repeated") if key else out


def load_table(spark: SparkSession, source: str, table: str, out_root: str) -> tuple[int, int]:
    """Validate one table; write good rows to ``<out>/<table>.parquet`` and
    broken ones to ``<out>/_quarantine/<table>.parquet``.  Returns the
    loaded and quarantined row counts.

    Each output is written straight from the scan and counted while it is
    written.  Nothing is cached, as the scan with its few repeated keys is cheaper
    to repeat than a whole table is to keep.
    """
    raw = spark.read.schema(SCHEMAS[table]).parquet(f"{source.rstrip('/')}/{table}.parquet")
    flagged = flag_broken_rows(raw, table)
    good = flagged.where(F.col("_reason").isNull()).select(*raw.columns)
    bad = flagged.where(F.col("_reason").isNotNull()).select(
        F.lit(table).alias("table_name"), F.col("_reason").alias("reason"),
        F.to_json(F.struct(*[F.col(c) for c in raw.columns])).alias("row_json"))
    loaded = write_counted(good, lambda w: w.mode("overwrite").parquet(f"{out_root}/{table}.parquet"))
    quarantined = write_counted(bad, lambda w: w.mode("overwrite").parquet(f"{out_root}/_quarantine/{table}.parquet"))
    log.info("loaded %s: %d rows, %d quarantined", table, loaded, quarantined)
    return loaded, quarantined


def load_library_tables(spark: SparkSession, source: str, out_root: str,
                        tables: tuple[str, ...] = LIBRARY_TABLES, parallel: int = 4) -> DataFrame:
    """Load every library table; one stats row per table.

    Tables are independent, so up to ``parallel`` of them are submitted as
    concurrent Spark jobs; the small code tables then cost no extra wall
    time next to the log.
    """
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        results = list(pool.map(lambda tb: load_table(spark, source, tb, out_root), tables))
    rows = [(tb, lo + qu, lo, qu) for tb, (lo, qu) in zip(tables, results)]
    return spark.createDataFrame(rows, LOAD_STATS_SCHEMA)


def loaded_tables(spark: SparkSession, out_root: str) -> LibraryTables:
    """The table set over the typed tables a load wrote."""
    return LibraryTables(spark, out_root)


def run_load_library_tables(spark: SparkSession, root: str) -> DataFrame:
    return load_library_tables(spark, root, shared_dir(spark, "typed_tables"))


def _load_stats_sql() -> str:
    parts = []
    for table in LIBRARY_TABLES:
        nulls = " OR ".join(f"{c} IS NULL" for c in NOT_NULL[table]) or "false"
        key = KEYS[table]
        if key:
            cols = ", ".join(key)
            dup = f"COUNT(*) OVER (PARTITION BY {cols}) > 1"
        else:
            dup = "false"
        parts.append(
            f"SELECT '{table}' AS table_name, COUNT(*) AS rows_read, "
            f"COUNT(*) FILTER (WHERE NOT broken) AS rows_loaded, "
            f"COUNT(*) FILTER (WHERE broken) AS rows_quarantined "
            f"FROM (SELECT ({nulls}) OR ({dup}) AS broken FROM {table})")
    return "\nUNION ALL\n".join(parts)


LOAD_LIBRARY_TABLES_SQL = _load_stats_sql()
