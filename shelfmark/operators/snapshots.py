"""Monthly current-state snapshots: bibs, items, patrons and shelves per branch.

Each count is one aggregation over one large table joined to the small
organization table; exact distinct counts run as Spark's two-phase distinct
aggregation, so a branch with a third of all rows is spread over its distinct
values instead of landing in one task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions import codes
from shelfmark.functions.periods import add_months, ts_lit
from shelfmark.plans.lookups import join_org, with_shelf
from shelfmark.sources.tables import LibraryTables


def _final_items(t: LibraryTables) -> DataFrame:
    return t.item_records.where((F.col("record_status_id") == codes.RECORD_FINAL) & ~F.col("ill_flag"))


def bib_counts(t: LibraryTables) -> DataFrame:
    """Distinct final bibs per branch holding them (not additive)."""
    bibs = t.bib_records.where(F.col("record_status_id") == codes.RECORD_FINAL).select(
        F.col("bibliographic_record_id").alias("associated_bib_record_id"))
    items = t.item_records.select("associated_bib_record_id", "assigned_branch_id").join(
        bibs, "associated_bib_record_id", "left_semi")
    items = join_org(items, t, "assigned_branch_id", "assigned_branch_id", "name")
    return (items.groupBy("assigned_branch_id", "name")
            .agg(F.count_distinct("associated_bib_record_id").alias("bib_count"))
            .orderBy("assigned_branch_id"))


def run_bib_counts(spark: SparkSession, root: str) -> DataFrame:
    return bib_counts(LibraryTables(spark, root))


BIB_COUNTS_SQL = """
SELECT i.assigned_branch_id, o.name, COUNT(DISTINCT i.associated_bib_record_id) AS bib_count
FROM item_records i
JOIN bib_records b ON b.bibliographic_record_id = i.associated_bib_record_id AND b.record_status_id = 1
JOIN organizations o ON o.organization_id = i.assigned_branch_id
GROUP BY 1, 2 ORDER BY 1
"""


def item_counts(t: LibraryTables) -> DataFrame:
    """Distinct final, non-ILL items outside lost and withdrawn statuses by
    branch name and statistical code."""
    items = _final_items(t).where(~F.col("item_status_id").isin(list(codes.ITEM_LOST_WITHDRAWN))
                                  & F.col("statistical_code_id").isNotNull())
    items = join_org(items, t, "assigned_branch_id", "_branch", "assigned_branch")
    return (items.groupBy("assigned_branch", "statistical_code_id")
            .agg(F.count_distinct("item_record_id").alias("item_count"))
            .orderBy("assigned_branch", "statistical_code_id"))


def run_item_counts(spark: SparkSession, root: str) -> DataFrame:
    return item_counts(LibraryTables(spark, root))


ITEM_COUNTS_SQL = """
SELECT o.name AS assigned_branch, i.statistical_code_id, COUNT(DISTINCT i.item_record_id) AS item_count
FROM item_records i JOIN organizations o ON o.organization_id = i.assigned_branch_id
WHERE i.record_status_id = 1 AND i.item_status_id NOT IN (7, 10, 11) AND NOT i.ill_flag
  AND i.statistical_code_id IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""


def patron_counts(t: LibraryTables, as_of: dt.datetime, years: int = 3) -> DataFrame:
    """Distinct final patrons not expired for more than ``years`` years, by
    branch name and patron code."""
    day = dt.datetime(as_of.year, as_of.month, as_of.day)
    bound = add_months(day, -12 * years)
    p = t.patrons.where((F.col("record_status_id") == codes.RECORD_FINAL)
                        & (F.col("expiration_date") >= ts_lit(bound)))
    p = join_org(p, t, "organization_id", "organization_id", "name")
    return p.groupBy("name", "patron_code_id").agg(F.count_distinct("patron_id").alias("patron_count"))


def run_patron_counts(spark: SparkSession, root: str) -> DataFrame:
    return patron_counts(LibraryTables(spark, root), dt.datetime(2025, 1, 6, 12))


PATRON_COUNTS_SQL = """
SELECT o.name, p.patron_code_id, COUNT(DISTINCT p.patron_id) AS patron_count
FROM patrons p JOIN organizations o ON o.organization_id = p.organization_id
WHERE p.record_status_id = 1 AND p.expiration_date >= TIMESTAMP '2022-01-06'
GROUP BY 1, 2
"""


def shelf_location_counts(t: LibraryTables, exclude_branches: Iterable[int] | None = None) -> DataFrame:
    """Final, non-ILL items by branch name and branch-specific shelf
    description; unknown shelves form a NULL group."""
    items = _final_items(t)
    if exclude_branches:
        items = items.where(~F.col("assigned_branch_id").isin(sorted(set(exclude_branches))))
    items = with_shelf(items.select("assigned_branch_id", "shelf_location_id"), t,
                       description="description")
    items = join_org(items, t, "assigned_branch_id", "assigned_branch_id", "name")
    return items.groupBy("name", "description").agg(F.count(F.lit(1)).alias("item_count"))


def run_shelf_location_counts(spark: SparkSession, root: str) -> DataFrame:
    return shelf_location_counts(LibraryTables(spark, root))


SHELF_LOCATION_COUNTS_SQL = """
SELECT o.name, s.description, COUNT(*) AS item_count
FROM item_records i
JOIN organizations o ON o.organization_id = i.assigned_branch_id
LEFT JOIN (SELECT DISTINCT shelf_location_id, organization_id, description FROM shelf_locations) s
  ON s.shelf_location_id = i.shelf_location_id AND s.organization_id = i.assigned_branch_id
WHERE i.record_status_id = 1 AND NOT i.ill_flag
GROUP BY 1, 2
"""


def shelf_location_list(t: LibraryTables, branches: Iterable[int] | None = None) -> DataFrame:
    """Shelf locations with their branch's name, by name and shelf id."""
    s = t.shelf_locations.dropDuplicates(["organization_id", "shelf_location_id"])
    if branches is not None:
        s = s.where(F.col("organization_id").isin(sorted(set(branches))))
    s = join_org(s, t, "organization_id", "organization_id", "organization_name")
    return (s.select("organization_id", "organization_name", "shelf_location_id", "description")
            .orderBy("organization_name", "shelf_location_id"))


def run_shelf_location_list(spark: SparkSession, root: str) -> DataFrame:
    return shelf_location_list(LibraryTables(spark, root))


SHELF_LOCATION_LIST_SQL = """
SELECT DISTINCT s.organization_id, o.name AS organization_name, s.shelf_location_id, s.description
FROM shelf_locations s JOIN organizations o ON o.organization_id = s.organization_id
ORDER BY organization_name, shelf_location_id
"""
