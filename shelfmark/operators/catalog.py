"""Catalogue quality audits.

Searches over bib records and their MARC rows, ISBN duplicate checks, bibs
without or with a single item, and item-level audits that compare a bib's
MARC data with its items' codes.  Every ``run_*(spark, root)`` is a standard
run; the ``*_SQL`` constant beside it is the same result in DuckDB SQL.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions.periods import Period, add_months, ts_lit
from shelfmark.functions.text import like_ci
from shelfmark.plans.copies import repeat_rows
from shelfmark.plans.catalog import (
    bib_item_counts,
    isbn_entries,
    item_context,
    items_per_bib,
    marc_fields,
)
from shelfmark.sources.tables import LibraryTables

_ISBN_SQL = """
  SELECT upper(regexp_extract(s.data, '\\S+')) AS isbn, t.bibliographic_record_id
  FROM bib_tags t JOIN bib_subfields s ON s.bibliographic_tag_id = t.bibliographic_tag_id
  WHERE t.tag_number = 20 AND s.subfield = 'a' AND regexp_matches(s.data, '\\S')
"""

_CONTEXT_SQL = """
  SELECT i.item_record_id, i.associated_bib_record_id AS bibliographic_record_id,
         i.assigned_branch_id, i.assigned_collection_id, i.material_type_id,
         b.primary_marc_tom_id, b.marc_bib_type, i.shelf_location_id, s.description AS shelf_description,
         b.browse_title, b.creation_date AS bib_creation_date
  FROM item_records i
  JOIN bib_records b ON b.bibliographic_record_id = i.associated_bib_record_id
  JOIN (SELECT DISTINCT shelf_location_id, organization_id, description FROM shelf_locations) s
    ON s.shelf_location_id = i.shelf_location_id AND s.organization_id = i.assigned_branch_id
  WHERE i.assigned_collection_id IS NOT NULL
"""


def _in(col: str, values) -> F.Column:
    return F.col(col).isin(sorted(set(values)))

# --------------------------------------------------------------------------
# Bib searches.


def bib_search(t: LibraryTables, status: int | None = None, created: Period | None = None,
               creators: Iterable[int] | None = None, encoding_level: str | None = None,
               import_file: str | None = None) -> DataFrame:
    """Bib ids matching every given criterion; omitted ones do not filter.

    The encoding level is compared exactly (a blank is a level); the import
    file matches when the stored name contains the text, ignoring case.
    """
    b = t.bib_records
    if status is not None:
        b = b.where(F.col("record_status_id") == status)
    if created is not None:
        b = b.where(created.contains("creation_date"))
    if creators is not None:
        b = b.where(_in("creator_id", creators))
    if encoding_level is not None:
        b = b.where(F.col("marc_bib_encoding_level") == encoding_level)
    if import_file is not None:
        b = b.where(F.lower("imported_file_name").contains(import_file.lower()))
    return b.select("bibliographic_record_id")


def run_bib_search(spark: SparkSession, root: str) -> DataFrame:
    return bib_search(LibraryTables(spark, root), status=1,
                      created=Period("2023-01-01", "2024-01-01"),
                      encoding_level="I", import_file="vendor_a")


BIB_SEARCH_SQL = """
SELECT bibliographic_record_id FROM bib_records
WHERE record_status_id = 1
  AND creation_date >= TIMESTAMP '2023-01-01' AND creation_date < TIMESTAMP '2024-01-01'
  AND marc_bib_encoding_level = 'I'
  AND contains(lower(imported_file_name), 'vendor_a')
"""


def bibs_created_other_days(t: LibraryTables, day: dt.date) -> DataFrame:
    """Bibs with MARC data created on any calendar day but ``day``."""
    with_data = t.bib_tags.join(t.bib_subfields, "bibliographic_tag_id", "left_semi")
    return (t.bib_records
            .where(F.to_date("creation_date") != F.lit(day))
            .join(with_data.select("bibliographic_record_id"), "bibliographic_record_id", "left_semi")
            .select("bibliographic_record_id"))


def run_bibs_created_other_days(spark: SparkSession, root: str) -> DataFrame:
    return bibs_created_other_days(LibraryTables(spark, root), dt.date(2024, 3, 15))


BIBS_CREATED_OTHER_DAYS_SQL = """
SELECT b.bibliographic_record_id FROM bib_records b
WHERE CAST(b.creation_date AS DATE) <> DATE '2024-03-15'
  AND EXISTS (SELECT 1 FROM bib_tags t JOIN bib_subfields s ON s.bibliographic_tag_id = t.bibliographic_tag_id
              WHERE t.bibliographic_record_id = b.bibliographic_record_id)
"""


PROVENANCE_COLUMNS = (
    "bibliographic_record_id", "creator_id", "modifier_id", "browse_title", "browse_author",
    "creation_date", "modification_date", "modified_by_authority_job", "imported_file_name",
)


def bib_provenance(t: LibraryTables, bib_ids: Iterable[int] | DataFrame | None = None) -> DataFrame:
    """Creator, last modifier, dates, authority-job flag and import file of
    the listed bibs (a list, a DataFrame of ids, or every bib)."""
    b = t.bib_records
    if isinstance(bib_ids, DataFrame):
        b = b.join(bib_ids.select("bibliographic_record_id"), "bibliographic_record_id", "left_semi")
    elif bib_ids is not None:
        b = b.where(_in("bibliographic_record_id", bib_ids))
    return b.select(*PROVENANCE_COLUMNS)


def run_bib_provenance(spark: SparkSession, root: str) -> DataFrame:
    return bib_provenance(LibraryTables(spark, root))


BIB_PROVENANCE_SQL = f"SELECT {', '.join(PROVENANCE_COLUMNS)} FROM bib_records"


def marc_tag_search(t: LibraryTables, tag: int, subfield: str | None = None,
                    pattern: str | None = None, status: int | None = None,
                    imported_after: dt.datetime | None = None) -> DataFrame:
    """Bib id once per matching MARC row (tag plus one subfield row)."""
    rows = marc_fields(t, [tag], with_empty_tags=False)
    if subfield is not None:
        rows = rows.where(F.col("subfield") == subfield)
    if pattern is not None:
        rows = rows.where(like_ci("data", pattern))
    bibs = t.bib_records
    if status is not None:
        bibs = bibs.where(F.col("record_status_id") == status)
    if imported_after is not None:
        bibs = bibs.where(F.col("imported_date") > ts_lit(imported_after))
    return rows.join(bibs.select("bibliographic_record_id"), "bibliographic_record_id").select(
        "bibliographic_record_id")


def run_marc_tag_search(spark: SparkSession, root: str) -> DataFrame:
    return marc_tag_search(LibraryTables(spark, root), 852, "b", "%B20%", status=1)


MARC_TAG_SEARCH_SQL = """
SELECT t.bibliographic_record_id
FROM bib_tags t
JOIN bib_subfields s ON s.bibliographic_tag_id = t.bibliographic_tag_id
JOIN bib_records b ON b.bibliographic_record_id = t.bibliographic_record_id
WHERE t.tag_number = 852 AND s.subfield = 'b' AND s.data ILIKE '%B20%' AND b.record_status_id = 1
"""


def held_marc_search(t: LibraryTables, tag: int, subfield: str, pattern: str,
                     created_after: dt.datetime | None = None) -> DataFrame:
    """Bib id once per (matching subfield row, item) pair: titles with items
    whose MARC subfield matches."""
    rows = (marc_fields(t, [tag], with_empty_tags=False)
            .where((F.col("subfield") == subfield) & like_ci("data", pattern)))
    bibs = t.bib_records
    if created_after is not None:
        bibs = bibs.where(F.col("creation_date") > ts_lit(created_after))
    # One row per (matching subfield row, item) pair: both sides are counted
    # per bib before the join, so a bib with very many items or matches is
    # one row on each side and the pairs are only counted out at the end.
    matches = (rows.join(bibs.select("bibliographic_record_id"), "bibliographic_record_id")
               .groupBy("bibliographic_record_id").agg(F.count(F.lit(1)).alias("_m")))
    pairs = matches.join(items_per_bib(t), "bibliographic_record_id")
    return repeat_rows(pairs.select("bibliographic_record_id", (F.col("_m") * F.col("item_count")).alias("_pairs")), "_pairs")


def run_held_marc_search(spark: SparkSession, root: str) -> DataFrame:
    return held_marc_search(LibraryTables(spark, root), 40, "d", "NWC")


HELD_MARC_SEARCH_SQL = """
SELECT b.bibliographic_record_id
FROM bib_tags t
JOIN bib_subfields s ON s.bibliographic_tag_id = t.bibliographic_tag_id
JOIN bib_records b ON b.bibliographic_record_id = t.bibliographic_record_id
JOIN item_records i ON i.associated_bib_record_id = b.bibliographic_record_id
WHERE t.tag_number = 40 AND s.subfield = 'd' AND s.data ILIKE 'NWC'
"""


def repeated_genre_headings(t: LibraryTables, pattern: str, tag: int = 655,
                            subfield: str = "a") -> DataFrame:
    """Bibs carrying more than one matching heading row."""
    rows = (marc_fields(t, [tag], with_empty_tags=False)
            .where((F.col("subfield") == subfield) & like_ci("data", pattern)))
    return (rows.groupBy("bibliographic_record_id").agg(F.count(F.lit(1)).alias("heading_count"))
            .where(F.col("heading_count") > 1))


def run_repeated_genre_headings(spark: SparkSession, root: str) -> DataFrame:
    return repeated_genre_headings(LibraryTables(spark, root), "%mystery%")


REPEATED_GENRE_HEADINGS_SQL = """
SELECT t.bibliographic_record_id, COUNT(*) AS heading_count
FROM bib_tags t JOIN bib_subfields s ON s.bibliographic_tag_id = t.bibliographic_tag_id
WHERE t.tag_number = 655 AND s.subfield = 'a' AND s.data ILIKE '%mystery%'
GROUP BY t.bibliographic_record_id HAVING COUNT(*) > 1
"""

# --------------------------------------------------------------------------
# ISBN duplicates.


def duplicate_isbns(t: LibraryTables) -> DataFrame:
    """ISBNs with more than one index entry, across bibs or within one."""
    return (isbn_entries(t).groupBy("isbn").agg(F.count(F.lit(1)).alias("entry_count"))
            .where(F.col("entry_count") > 1))


def run_duplicate_isbns(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_isbns(LibraryTables(spark, root))


DUPLICATE_ISBNS_SQL = f"""
SELECT isbn, COUNT(*) AS entry_count FROM ({_ISBN_SQL}) GROUP BY isbn HAVING COUNT(*) > 1
"""


def isbns_repeated_within_bib(t: LibraryTables) -> DataFrame:
    """``(isbn, bib)`` pairs with more than one entry inside that one bib."""
    return (isbn_entries(t).groupBy("isbn", "bibliographic_record_id")
            .agg(F.count(F.lit(1)).alias("entry_count"))
            .where(F.col("entry_count") > 1))


def run_isbns_repeated_within_bib(spark: SparkSession, root: str) -> DataFrame:
    return isbns_repeated_within_bib(LibraryTables(spark, root))


ISBNS_REPEATED_WITHIN_BIB_SQL = f"""
SELECT isbn, bibliographic_record_id, COUNT(*) AS entry_count FROM ({_ISBN_SQL})
GROUP BY isbn, bibliographic_record_id HAVING COUNT(*) > 1
"""

# --------------------------------------------------------------------------
# Bibs by their items.


def run_bib_item_counts(spark: SparkSession, root: str) -> DataFrame:
    return bib_item_counts(LibraryTables(spark, root))


BIB_ITEM_COUNTS_SQL = """
SELECT b.bibliographic_record_id, COUNT(i.item_record_id) AS item_count
FROM bib_records b LEFT JOIN item_records i ON i.associated_bib_record_id = b.bibliographic_record_id
GROUP BY b.bibliographic_record_id
"""


def orphan_bibs(t: LibraryTables, status: int | None = None) -> DataFrame:
    """Non-ILL bibs no item record names, for deletion review."""
    b = t.bib_records.where(~F.col("ill_flag"))
    if status is not None:
        b = b.where(F.col("record_status_id") == status)
    items = t.item_records.select(F.col("associated_bib_record_id").alias("bibliographic_record_id"))
    return b.select("bibliographic_record_id").join(items, "bibliographic_record_id", "left_anti")


def run_orphan_bibs(spark: SparkSession, root: str) -> DataFrame:
    return orphan_bibs(LibraryTables(spark, root))


ORPHAN_BIBS_SQL = """
SELECT b.bibliographic_record_id FROM bib_records b
WHERE NOT b.ill_flag
  AND NOT EXISTS (SELECT 1 FROM item_records i WHERE i.associated_bib_record_id = b.bibliographic_record_id)
"""


def single_copy_bibs(t: LibraryTables, created: Period) -> DataFrame:
    """Non-ILL bibs created in the period with exactly one item."""
    counts = items_per_bib(t).where(F.col("item_count") == 1)
    b = t.bib_records.where(~F.col("ill_flag") & created.contains("creation_date"))
    return b.join(counts, "bibliographic_record_id").select(
        "bibliographic_record_id", "creation_date", "creator_id", "item_count",
        "primary_marc_tom_id", "browse_author", "browse_title")


def run_single_copy_bibs(spark: SparkSession, root: str) -> DataFrame:
    return single_copy_bibs(LibraryTables(spark, root), Period("2022-01-01", "2024-01-01"))


SINGLE_COPY_BIBS_SQL = """
SELECT b.bibliographic_record_id, b.creation_date, b.creator_id, c.n AS item_count,
       b.primary_marc_tom_id, b.browse_author, b.browse_title
FROM bib_records b
JOIN (SELECT associated_bib_record_id, COUNT(*) AS n FROM item_records GROUP BY 1) c
  ON c.associated_bib_record_id = b.bibliographic_record_id
WHERE NOT b.ill_flag AND c.n = 1
  AND b.creation_date >= TIMESTAMP '2022-01-01' AND b.creation_date < TIMESTAMP '2024-01-01'
"""


def branch_only_copies_by_type(t: LibraryTables, branch: int, bib_type: str) -> DataFrame:
    """A branch's items that are the only copy system-wide, for one MARC
    leader type."""
    ctx = item_context(t, ["browse_title"]).where(
        (F.col("assigned_branch_id") == branch) & (F.col("marc_bib_type") == bib_type))
    single = items_per_bib(t).where(F.col("item_count") == 1).select("bibliographic_record_id")
    return ctx.join(single, "bibliographic_record_id", "left_semi").select(
        "item_record_id", "bibliographic_record_id", "primary_marc_tom_id", "browse_title")


def run_branch_only_copies_by_type(spark: SparkSession, root: str) -> DataFrame:
    return branch_only_copies_by_type(LibraryTables(spark, root), 20, "g")


BRANCH_ONLY_COPIES_BY_TYPE_SQL = f"""
SELECT c.item_record_id, c.bibliographic_record_id, c.primary_marc_tom_id, c.browse_title
FROM ({_CONTEXT_SQL}) c
WHERE c.assigned_branch_id = 20 AND c.marc_bib_type = 'g'
  AND (SELECT COUNT(*) FROM item_records i WHERE i.associated_bib_record_id = c.bibliographic_record_id) = 1
"""


def missing_marc_tags(t: LibraryTables, tags: Iterable[int], branch: int | None = None,
                      exclude_materials: Iterable[int] | None = None,
                      exclude_collections: Iterable[int] | None = None,
                      single_copy: bool = False) -> DataFrame:
    """Items whose bib carries none of the given MARC tags."""
    ctx = item_context(t)
    if branch is not None:
        ctx = ctx.where(F.col("assigned_branch_id") == branch)
    if exclude_materials:
        ctx = ctx.where(~_in("material_type_id", exclude_materials))
    if exclude_collections:
        ctx = ctx.where(~_in("assigned_collection_id", exclude_collections))
    if single_copy:
        single = items_per_bib(t).where(F.col("item_count") == 1).select("bibliographic_record_id")
        ctx = ctx.join(single, "bibliographic_record_id", "left_semi")
    having = t.bib_tags.where(_in("tag_number", tags)).select("bibliographic_record_id")
    return ctx.join(having, "bibliographic_record_id", "left_anti").select(
        "item_record_id", "bibliographic_record_id", "assigned_branch_id", "material_type_id",
        "assigned_collection_id")


def run_missing_marc_tags(spark: SparkSession, root: str) -> DataFrame:
    return missing_marc_tags(LibraryTables(spark, root), [264, 300, 650], branch=20)


MISSING_MARC_TAGS_SQL = f"""
SELECT c.item_record_id, c.bibliographic_record_id, c.assigned_branch_id, c.material_type_id,
       c.assigned_collection_id
FROM ({_CONTEXT_SQL}) c
WHERE c.assigned_branch_id = 20
  AND NOT EXISTS (SELECT 1 FROM bib_tags t WHERE t.bibliographic_record_id = c.bibliographic_record_id
                  AND t.tag_number IN (264, 300, 650))
"""


def control_field_mismatch(t: LibraryTables, prefix: str, expected_materials: Iterable[int],
                           exclude_prefixes: Iterable[str] | None = None) -> DataFrame:
    """Items whose bib's 007 field starts with ``prefix`` (case ignored)
    while the item's material type is not an expected one; one row per item
    and matching field row."""
    fields = marc_fields(t, [7], with_empty_tags=False).where(
        F.lower("data").startswith(prefix.lower()))
    for p in exclude_prefixes or ():
        fields = fields.where(~F.lower("data").startswith(p.lower()))
    # Copies of a field row are counted per bib first, so repeated rows do
    # not multiply the join; the count restores them in the output.
    fields = (fields.groupBy("bibliographic_record_id", F.col("data").alias("field_data"))
              .agg(F.count(F.lit(1)).alias("_copies")))
    ctx = item_context(t).where(~_in("material_type_id", expected_materials))
    return repeat_rows(ctx.join(fields, "bibliographic_record_id").select(
        "item_record_id", "bibliographic_record_id", "material_type_id", "field_data", "_copies"), "_copies")


def run_control_field_mismatch(spark: SparkSession, root: str) -> DataFrame:
    return control_field_mismatch(LibraryTables(spark, root), "vd", [5, 6])


CONTROL_FIELD_MISMATCH_SQL = f"""
SELECT c.item_record_id, c.bibliographic_record_id, c.material_type_id, s.data AS field_data
FROM ({_CONTEXT_SQL}) c
JOIN bib_tags t ON t.bibliographic_record_id = c.bibliographic_record_id AND t.tag_number = 7
JOIN bib_subfields s ON s.bibliographic_tag_id = t.bibliographic_tag_id
WHERE starts_with(lower(s.data), 'vd') AND c.material_type_id NOT IN (5, 6)
"""


def recent_format_audit(t: LibraryTables, format_id: int, material: int,
                        as_of: dt.datetime) -> DataFrame:
    """Items of a format and material type whose bib was created in the
    calendar month before ``as_of``."""
    window = Period(add_months(as_of, -1), as_of)
    ctx = item_context(t, ["creation_date"]).where(
        (F.col("primary_marc_tom_id") == format_id) & (F.col("material_type_id") == material)
        & window.contains("creation_date"))
    return ctx.select("item_record_id", "bibliographic_record_id", "creation_date",
                      "assigned_branch_id", "shelf_description")


def run_recent_format_audit(spark: SparkSession, root: str) -> DataFrame:
    return recent_format_audit(LibraryTables(spark, root), 1, 1, dt.datetime(2025, 1, 6))


RECENT_FORMAT_AUDIT_SQL = f"""
SELECT c.item_record_id, c.bibliographic_record_id, c.bib_creation_date AS creation_date,
       c.assigned_branch_id, c.shelf_description
FROM ({_CONTEXT_SQL}) c
WHERE c.primary_marc_tom_id = 1 AND c.material_type_id = 1
  AND c.bib_creation_date >= TIMESTAMP '2024-12-06' AND c.bib_creation_date < TIMESTAMP '2025-01-06'
"""


def branch_exclusive_bibs(t: LibraryTables, branch: int) -> DataFrame:
    """Bibs all of whose items are assigned to one branch."""
    return (t.item_records
            .groupBy(F.col("associated_bib_record_id").alias("bibliographic_record_id"))
            .agg(F.count(F.lit(1)).alias("item_count"),
                 F.bool_and(F.col("assigned_branch_id") == branch).alias("_only"))
            .where(F.col("_only"))
            .select("bibliographic_record_id", "item_count"))


def run_branch_exclusive_bibs(spark: SparkSession, root: str) -> DataFrame:
    return branch_exclusive_bibs(LibraryTables(spark, root), 20)


BRANCH_EXCLUSIVE_BIBS_SQL = """
SELECT associated_bib_record_id AS bibliographic_record_id, COUNT(*) AS item_count
FROM item_records GROUP BY 1 HAVING bool_and(assigned_branch_id = 20)
"""

# --------------------------------------------------------------------------
# Shared building blocks as reports of their own.


def run_marc_field_rows(spark: SparkSession, root: str) -> DataFrame:
    return marc_fields(LibraryTables(spark, root))


MARC_FIELD_ROWS_SQL = """
SELECT t.bibliographic_record_id, t.bibliographic_tag_id, t.tag_number, s.subfield, s.data
FROM bib_tags t LEFT JOIN bib_subfields s ON s.bibliographic_tag_id = t.bibliographic_tag_id
"""


def run_item_context(spark: SparkSession, root: str) -> DataFrame:
    return item_context(LibraryTables(spark, root))


ITEM_CONTEXT_SQL = f"""
SELECT item_record_id, bibliographic_record_id, assigned_branch_id, assigned_collection_id,
       material_type_id, primary_marc_tom_id, marc_bib_type, shelf_location_id, shelf_description
FROM ({_CONTEXT_SQL})
"""
