"""Scheduled exports: the monthly snapshot counts and the half-year statistics.

Each job derives its label (and, for the half-year, its period) from
``as_of``, writes one CSV folder per report named ``<Report>_<label>``,
overwriting an earlier output of that label, and logs each report's row count.
Every report is attempted; if any failed, the job raises after the others were
written, naming the failures.
"""

from __future__ import annotations

import datetime as dt
import logging
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from shelfmark.functions.periods import Period, previous_half_year, previous_month
from shelfmark.operators import circulation, lending, snapshots
from shelfmark.sources.csv_sink import export_csv
from shelfmark.sources.storage import shared_dir
from shelfmark.sources.tables import LibraryTables

log = logging.getLogger(__name__)

EXPORT_STATS_SCHEMA = StructType([
    StructField("report", StringType(), False),
    StructField("file_label", StringType(), False),
    StructField("rows_written", LongType(), False),
])


class ExportFailed(RuntimeError):
    """One or more reports of an export job failed; the rest were written."""


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """The first n rows of a report, for a quick look before a full export."""
    return df.limit(n)


def _export_one(report: str, build: Callable[[], DataFrame], small: bool,
                label: str, out_root: str) -> tuple[str, str, int]:
    file_label = f"{report}_{label}"
    path = f"{out_root.rstrip('/')}/{file_label}"
    written = export_csv(build(), path, single_file=small)
    log.info("%s: %d rows written to %s", file_label, written, path)
    return report, file_label, written


def _run_exports(spark: SparkSession, reports: list[tuple[str, Callable[[], DataFrame], bool]],
                 label: str, out_root: str, parallel: int = 4) -> DataFrame:
    """Write every report (as concurrent Spark jobs); raise afterwards if
    any failed."""
    rows, failures = [], []
    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        futures = [(report, pool.submit(_export_one, report, build, small, label, out_root))
                   for report, build, small in reports]
        for report, future in futures:
            try:
                rows.append(future.result())
            except Exception as exc:
                log.error("%s_%s failed: %s", report, label, exc)
                failures.append((f"{report}_{label}", exc))
    if failures:
        names = ", ".join(name for name, _ in failures)
        raise ExportFailed(f"export failed for {names}") from failures[0][1]
    return spark.createDataFrame(rows, EXPORT_STATS_SCHEMA)


def monthly_label(as_of: dt.datetime) -> str:
    """``yyyyMM`` of the calendar month before ``as_of``."""
    return f"{previous_month(as_of).start:%Y%m}"


def monthly_snapshot_export(t: LibraryTables, as_of: dt.datetime, out_root: str) -> DataFrame:
    """Bib, item, patron and shelf-location counts on current data, labelled
    with last month."""
    reports = [
        ("Bib_Count", lambda: snapshots.bib_counts(t), True),
        ("Item_Count", lambda: snapshots.item_counts(t), True),
        ("Patron_Count", lambda: snapshots.patron_counts(t, as_of), True),
        ("ShelfLocation_Count", lambda: snapshots.shelf_location_counts(t), True),
    ]
    return _run_exports(t.spark, reports, monthly_label(as_of), out_root)


def semiannual_label(period: Period) -> str:
    first, last = period.month_labels()
    return f"{first}_{last}"


def semiannual_export(t: LibraryTables, as_of: dt.datetime, out_root: str) -> DataFrame:
    """Checkout and ILL request statistics over the previous half-year."""
    period = previous_half_year(as_of)
    reports = [
        ("CircTrxStatistics", lambda: circulation.circ_transactions(t, period), False),
        ("ILLRequestStatistics", lambda: lending.ill_request_stats(t, period), False),
    ]
    return _run_exports(t.spark, reports, semiannual_label(period), out_root)


def run_monthly_snapshot_export(spark: SparkSession, root: str) -> DataFrame:
    return monthly_snapshot_export(LibraryTables(spark, root), dt.datetime(2025, 1, 6),
                                   shared_dir(spark, "exports", "monthly"))


def run_semiannual_export(spark: SparkSession, root: str) -> DataFrame:
    return semiannual_export(LibraryTables(spark, root), dt.datetime(2025, 1, 6),
                             shared_dir(spark, "exports", "semiannual"))


def _count_sql(report: str, label: str, sql: str) -> str:
    return f"SELECT '{report}' AS report, '{report}_{label}' AS file_label, COUNT(*) AS rows_written FROM ({sql})"


MONTHLY_SNAPSHOT_EXPORT_SQL = "\nUNION ALL\n".join([
    _count_sql("Bib_Count", "202412", snapshots.BIB_COUNTS_SQL.replace("ORDER BY 1", "")),
    _count_sql("Item_Count", "202412", snapshots.ITEM_COUNTS_SQL.replace("ORDER BY 1, 2", "")),
    _count_sql("Patron_Count", "202412", snapshots.PATRON_COUNTS_SQL),
    _count_sql("ShelfLocation_Count", "202412", snapshots.SHELF_LOCATION_COUNTS_SQL),
])

SEMIANNUAL_EXPORT_SQL = "\nUNION ALL\n".join([
    _count_sql("CircTrxStatistics", "202407_202412",
               circulation.CIRC_TRANSACTIONS_SQL.replace("ORDER BY transaction_branch, patron_code", "")),
    _count_sql("ILLRequestStatistics", "202407_202412", lending.ILL_REQUEST_STATS_SQL),
])
