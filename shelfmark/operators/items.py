"""Item selections, inventory lists and collection counts.

Most of these are single-table selections over the item records, so they
read only the columns they return plus those they filter, and every filter is
pushed into the Parquet scan.  Counts aggregate partially before the shuffle,
so a branch holding a third of all items adds one row per task, not a hot
partition.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions import codes
from shelfmark.functions.periods import Period, trailing_days, ts_lit
from shelfmark.functions.text import equals_ci, fold, like_any, like_ci, us_currency
from shelfmark.plans.lookups import join_org, with_shelf
from shelfmark.sources.tables import LibraryTables

SEARCH_COLUMNS = (
    "assigned_branch_id", "assigned_collection_id", "shelf_location_id", "loan_period_code_id",
    "fine_code_id", "material_type_id", "statistical_code_id", "record_status_id", "holdable",
)


def _in(col: str, values) -> F.Column:
    return F.col(col).isin(sorted(set(values)))


def item_search(t: LibraryTables, include: Mapping[str, Iterable] | None = None,
                exclude: Mapping[str, Iterable] | None = None,
                missing: Iterable[str] | None = None) -> DataFrame:
    """Item ids by a conjunction of code criteria.

    ``include`` keeps listed values (an empty list matches nothing),
    ``exclude`` keeps values that are set and not listed, ``missing`` keeps
    NULLs.
    """
    items = t.item_records
    for col, values in (include or {}).items():
        if col not in SEARCH_COLUMNS:
            raise ValueError(f"cannot search items by {col}")
        values = list(values)
        items = items.where(_in(col, values) if values else F.lit(False))
    for col, values in (exclude or {}).items():
        if col not in SEARCH_COLUMNS:
            raise ValueError(f"cannot search items by {col}")
        values = list(values)
        test = F.col(col).isNotNull()
        if values:
            test = test & ~_in(col, values)
        items = items.where(test)
    for col in missing or ():
        if col not in SEARCH_COLUMNS:
            raise ValueError(f"cannot search items by {col}")
        items = items.where(F.col(col).isNull())
    return items.select("item_record_id")


def run_item_search(spark: SparkSession, root: str) -> DataFrame:
    return item_search(LibraryTables(spark, root),
                       include={"assigned_branch_id": [20], "loan_period_code_id": [1, 2]},
                       exclude={"statistical_code_id": [3, 4]},
                       missing=["shelf_location_id"])


ITEM_SEARCH_SQL = """
SELECT item_record_id FROM item_records
WHERE assigned_branch_id IN (20) AND loan_period_code_id IN (1, 2)
  AND statistical_code_id IS NOT NULL AND statistical_code_id NOT IN (3, 4)
  AND shelf_location_id IS NULL
"""


def items_created(t: LibraryTables, period: Period) -> DataFrame:
    """Non-ILL items created in the period."""
    return (t.item_records.where(~F.col("ill_flag") & period.contains("creation_date"))
            .select("item_record_id", "creation_date"))


def run_items_created(spark: SparkSession, root: str) -> DataFrame:
    return items_created(LibraryTables(spark, root), Period("2024-07-01", "2025-01-01"))


ITEMS_CREATED_SQL = """
SELECT item_record_id, creation_date FROM item_records
WHERE NOT ill_flag AND creation_date >= TIMESTAMP '2024-07-01' AND creation_date < TIMESTAMP '2025-01-01'
"""


def call_number_search(t: LibraryTables, branch: int, patterns: Iterable[str],
                       collection: int | None = None,
                       exclude_materials: Iterable[int] | None = None,
                       exclude_ill: bool = False) -> DataFrame:
    """A branch's final items whose call number matches any LIKE pattern;
    patterns may hold ``[0-9]``-style classes; case is ignored."""
    items = t.item_records.where(
        (F.col("record_status_id") == codes.RECORD_FINAL) & (F.col("assigned_branch_id") == branch)
        & like_any("call_number", list(patterns), classes=True))
    if collection is not None:
        items = items.where(F.col("assigned_collection_id") == collection)
    if exclude_materials:
        items = items.where(~_in("material_type_id", exclude_materials))
    if exclude_ill:
        items = items.where(~F.col("ill_flag"))
    return items.select("item_record_id", "call_number")


def run_call_number_search(spark: SparkSession, root: str) -> DataFrame:
    return call_number_search(LibraryTables(spark, root), 20, ["FIC [A-Z]%", "641.5%"],
                              exclude_ill=True)


CALL_NUMBER_SEARCH_SQL = """
SELECT item_record_id, call_number FROM item_records
WHERE record_status_id = 1 AND assigned_branch_id = 20 AND NOT ill_flag
  AND (regexp_full_match(call_number, '(?is)FIC [A-Z].*') OR call_number ILIKE '641.5%')
"""


def call_number_review(t: LibraryTables, branch: int) -> DataFrame:
    """A branch's final items with a cutter number, with the call number
    and its parts."""
    return (t.item_records
            .where((F.col("assigned_branch_id") == branch)
                   & (F.col("record_status_id") == codes.RECORD_FINAL)
                   & (F.rtrim("cutter_number") != ""))
            .select("item_record_id", "material_type_id", "assigned_collection_id",
                    "shelf_location_id", "barcode", "call_number", "call_number_prefix",
                    "classification_number", "cutter_number", "call_number_suffix"))


def run_call_number_review(spark: SparkSession, root: str) -> DataFrame:
    return call_number_review(LibraryTables(spark, root), 20)


CALL_NUMBER_REVIEW_SQL = """
SELECT item_record_id, material_type_id, assigned_collection_id, shelf_location_id, barcode,
       call_number, call_number_prefix, classification_number, cutter_number, call_number_suffix
FROM item_records
WHERE assigned_branch_id = 20 AND record_status_id = 1 AND rtrim(cutter_number) <> ''
"""


def shelf_list(t: LibraryTables, branch: int, shelves: Iterable[int],
               statuses: Iterable[int] | None = None) -> DataFrame:
    """Inventory list of a branch's items on the chosen shelves."""
    items = t.item_records.where((F.col("assigned_branch_id") == branch) & _in("shelf_location_id", shelves))
    if statuses is not None:
        items = items.where(_in("item_status_id", statuses))
    return items.select("item_record_id", "shelf_location_id", "assigned_collection_id",
                        "material_type_id", "barcode", "item_status_id", "record_status_id",
                        "call_number").distinct()


def run_shelf_list(spark: SparkSession, root: str) -> DataFrame:
    return shelf_list(LibraryTables(spark, root), 20, [1, 2, 3])


SHELF_LIST_SQL = """
SELECT DISTINCT item_record_id, shelf_location_id, assigned_collection_id, material_type_id, barcode,
       item_status_id, record_status_id, call_number
FROM item_records WHERE assigned_branch_id = 20 AND shelf_location_id IN (1, 2, 3)
"""


def branch_holdings(t: LibraryTables, branch: int) -> DataFrame:
    """Every item of a branch with bib, title, call number, status and
    branch name."""
    items = t.item_records.where(F.col("assigned_branch_id") == branch)
    bibs = t.bib_records.select(F.col("bibliographic_record_id"), "browse_title")
    d = items.join(bibs, items["associated_bib_record_id"] == bibs["bibliographic_record_id"])
    d = join_org(d, t, "assigned_branch_id", "assigned_branch_id", "branch_name")
    return d.select("item_record_id", "bibliographic_record_id", "barcode", "browse_title",
                    "call_number", "item_status_id", "branch_name")


def run_branch_holdings(spark: SparkSession, root: str) -> DataFrame:
    return branch_holdings(LibraryTables(spark, root), 20)


BRANCH_HOLDINGS_SQL = """
SELECT i.item_record_id, b.bibliographic_record_id, i.barcode, b.browse_title, i.call_number,
       i.item_status_id, o.name AS branch_name
FROM item_records i
JOIN bib_records b ON b.bibliographic_record_id = i.associated_bib_record_id
JOIN organizations o ON o.organization_id = i.assigned_branch_id
WHERE i.assigned_branch_id = 20
"""


def items_from_import(t: LibraryTables, branch: int, file_name: str) -> DataFrame:
    """A branch's items whose bib came from the named import file."""
    bibs = t.bib_records.where(equals_ci("imported_file_name", file_name)).select(
        F.col("bibliographic_record_id").alias("associated_bib_record_id"))
    return (t.item_records.where(F.col("assigned_branch_id") == branch)
            .join(bibs, "associated_bib_record_id", "left_semi")
            .select("item_record_id", F.col("associated_bib_record_id").alias("bibliographic_record_id")))


def run_items_from_import(spark: SparkSession, root: str) -> DataFrame:
    return items_from_import(LibraryTables(spark, root), 20, "vendor_a_2023_01.mrc")


ITEMS_FROM_IMPORT_SQL = """
SELECT i.item_record_id, i.associated_bib_record_id AS bibliographic_record_id
FROM item_records i JOIN bib_records b ON b.bibliographic_record_id = i.associated_bib_record_id
WHERE i.assigned_branch_id = 20 AND lower(rtrim(b.imported_file_name)) = 'vendor_a_2023_01.mrc'
"""


def blocked_items_by_note(t: LibraryTables, pattern: str,
                          statuses: Iterable[int] | None = None) -> DataFrame:
    """Items whose free-text block matches a LIKE phrase, case ignored."""
    items = t.item_records.where(like_ci("free_text_block", pattern))
    if statuses is not None:
        items = items.where(_in("item_status_id", statuses))
    return items.select("item_record_id", "barcode", "item_status_id", "free_text_block")


def run_blocked_items_by_note(spark: SparkSession, root: str) -> DataFrame:
    return blocked_items_by_note(LibraryTables(spark, root), "%missing part%")


BLOCKED_ITEMS_BY_NOTE_SQL = """
SELECT item_record_id, barcode, item_status_id, free_text_block FROM item_records
WHERE free_text_block ILIKE '%missing part%'
"""


def bad_barcodes(t: LibraryTables, branch: int, length: int = 14) -> DataFrame:
    """A branch's final items whose barcode, trailing blanks removed, is
    shorter or longer than the standard length."""
    n = F.length(F.rtrim("barcode"))
    return (t.item_records
            .where((F.col("assigned_branch_id") == branch)
                   & (F.col("record_status_id") == codes.RECORD_FINAL) & (n != length))
            .select("item_record_id", "barcode", n.cast("int").alias("barcode_length")))


def run_bad_barcodes(spark: SparkSession, root: str) -> DataFrame:
    return bad_barcodes(LibraryTables(spark, root), 20, 14)


BAD_BARCODES_SQL = """
SELECT item_record_id, barcode, CAST(length(rtrim(barcode)) AS INTEGER) AS barcode_length
FROM item_records
WHERE assigned_branch_id = 20 AND record_status_id = 1 AND length(rtrim(barcode)) <> 14
"""


def embargoed_items(t: LibraryTables, created_before: dt.datetime) -> DataFrame:
    """Items with piece name Embargo in an active status, created up to the
    cut-off."""
    return (t.item_records
            .where(equals_ci("name_of_piece", "Embargo")
                   & _in("item_status_id", codes.ITEM_ACTIVE_STATUSES)
                   & (F.col("creation_date") <= ts_lit(created_before)))
            .select("item_record_id", "barcode", "item_status_id", "creation_date"))


def run_embargoed_items(spark: SparkSession, root: str) -> DataFrame:
    return embargoed_items(LibraryTables(spark, root), dt.datetime(2024, 12, 1))


EMBARGOED_ITEMS_SQL = """
SELECT item_record_id, barcode, item_status_id, creation_date FROM item_records
WHERE lower(rtrim(name_of_piece)) = 'embargo' AND item_status_id IN (1, 2, 3, 4, 6)
  AND creation_date <= TIMESTAMP '2024-12-01'
"""


def hold_restricted_items(t: LibraryTables, branch: int, created: Period) -> DataFrame:
    """A branch's items created in the period that limit holds to the pickup
    branch, own branch or own library."""
    flags = ["holdable_by_pickup", "holdable_by_branch", "holdable_by_library"]
    return (t.item_records
            .where((F.col("assigned_branch_id") == branch) & created.contains("creation_date")
                   & (F.col(flags[0]) | F.col(flags[1]) | F.col(flags[2])))
            .select("item_record_id", *flags))


def run_hold_restricted_items(spark: SparkSession, root: str) -> DataFrame:
    return hold_restricted_items(LibraryTables(spark, root), 20, Period("2020-01-01", "2025-01-01"))


HOLD_RESTRICTED_ITEMS_SQL = """
SELECT item_record_id, holdable_by_pickup, holdable_by_branch, holdable_by_library FROM item_records
WHERE assigned_branch_id = 20
  AND creation_date >= TIMESTAMP '2020-01-01' AND creation_date < TIMESTAMP '2025-01-01'
  AND (holdable_by_pickup OR holdable_by_branch OR holdable_by_library)
"""

# --------------------------------------------------------------------------
# Collection counts and values.


def collection_value(t: LibraryTables) -> DataFrame:
    """Replacement value by branch name and collection, as a decimal and as
    US currency text."""
    items = t.item_records.where(F.col("assigned_collection_id").isNotNull())
    items = join_org(items, t, "assigned_branch_id", "assigned_branch_id", "branch_name")
    return (items.groupBy("branch_name", "assigned_collection_id")
            .agg(F.sum("price").alias("total_price"))
            .select("branch_name", "assigned_collection_id", "total_price",
                    us_currency("total_price").alias("total_price_text")))


def run_collection_value(spark: SparkSession, root: str) -> DataFrame:
    return collection_value(LibraryTables(spark, root))


COLLECTION_VALUE_SQL = """
WITH v AS (
  SELECT o.name AS branch_name, i.assigned_collection_id, SUM(i.price) AS total_price
  FROM item_records i JOIN organizations o ON o.organization_id = i.assigned_branch_id
  WHERE i.assigned_collection_id IS NOT NULL
  GROUP BY o.name, i.assigned_collection_id
)
SELECT branch_name, assigned_collection_id, total_price,
       CASE WHEN total_price IS NULL THEN NULL
            ELSE '$' || format('{:,.2f}', CAST(round(total_price, 2) AS DOUBLE)) END AS total_price_text
FROM v
"""


def collection_material_counts(t: LibraryTables, branch: int | None = None) -> DataFrame:
    """Items by collection and material type, smallest counts first."""
    items = t.item_records.where(F.col("assigned_collection_id").isNotNull())
    if branch is not None:
        items = items.where(F.col("assigned_branch_id") == branch)
    return (items.groupBy("assigned_collection_id", "material_type_id")
            .agg(F.count(F.lit(1)).alias("item_count"))
            .orderBy("item_count"))


def run_collection_material_counts(spark: SparkSession, root: str) -> DataFrame:
    return collection_material_counts(LibraryTables(spark, root), 20)


COLLECTION_MATERIAL_COUNTS_SQL = """
SELECT assigned_collection_id, material_type_id, COUNT(*) AS item_count FROM item_records
WHERE assigned_collection_id IS NOT NULL AND assigned_branch_id = 20
GROUP BY 1, 2 ORDER BY item_count
"""


def shelf_counts(t: LibraryTables) -> DataFrame:
    """Items per (branch, shelf) with the branch's own shelf description;
    unshelved items form a NULL shelf group per branch."""
    counts = (t.item_records.groupBy("assigned_branch_id", "shelf_location_id")
              .agg(F.count(F.lit(1)).alias("item_count")))
    return with_shelf(counts, t).select("assigned_branch_id", "shelf_location_id",
                                        "shelf_description", "item_count")


def run_shelf_counts(spark: SparkSession, root: str) -> DataFrame:
    return shelf_counts(LibraryTables(spark, root))


SHELF_COUNTS_SQL = """
SELECT c.assigned_branch_id, c.shelf_location_id, s.description AS shelf_description, c.item_count
FROM (SELECT assigned_branch_id, shelf_location_id, COUNT(*) AS item_count
      FROM item_records GROUP BY 1, 2) c
LEFT JOIN (SELECT DISTINCT shelf_location_id, organization_id, description FROM shelf_locations) s
  ON s.shelf_location_id = c.shelf_location_id AND s.organization_id = c.assigned_branch_id
"""


def nonlocal_checked_out_items(t: LibraryTables) -> DataFrame:
    """Checked-out items lent by a branch other than their own, counted by
    owning branch, item status and record status."""
    items = t.item_records.where(
        (F.col("item_status_id") == codes.ITEM_OUT) & F.col("loaning_org_id").isNotNull()
        & (F.col("loaning_org_id") != F.col("assigned_branch_id")))
    items = join_org(items, t, "assigned_branch_id", "organization_id", "name")
    return (items.groupBy("organization_id", "name", "item_status_id", "record_status_id")
            .agg(F.count(F.lit(1)).alias("item_count")))


def run_nonlocal_checked_out_items(spark: SparkSession, root: str) -> DataFrame:
    return nonlocal_checked_out_items(LibraryTables(spark, root))


NONLOCAL_CHECKED_OUT_ITEMS_SQL = """
SELECT o.organization_id, o.name, i.item_status_id, i.record_status_id, COUNT(*) AS item_count
FROM item_records i JOIN organizations o ON o.organization_id = i.assigned_branch_id
WHERE i.item_status_id = 2 AND i.loaning_org_id IS NOT NULL AND i.loaning_org_id <> i.assigned_branch_id
GROUP BY 1, 2, 3, 4
"""


def items_in_transit(t: LibraryTables, period: Period) -> DataFrame:
    """Transferred or in-transit items whose status changed in the period,
    with owning, borrowing and sending branch."""
    items = t.item_records.where(
        _in("item_status_id", [codes.ITEM_TRANSFERRED, codes.ITEM_IN_TRANSIT])
        & period.contains("item_status_date"))
    items = join_org(items, t, "assigned_branch_id", "assigned_branch_id", "owning_branch")
    items = join_org(items, t, "loaning_org_id", "loaning_org_id", "borrowing_library")
    items = join_org(items, t, "in_transit_sent_branch_id", "in_transit_sent_branch_id", "sending_branch")
    return items.select("item_record_id", "item_status_date", "item_status_id", "assigned_branch_id",
                        "owning_branch", "loaning_org_id", "borrowing_library",
                        "in_transit_sent_branch_id", "sending_branch")


def run_items_in_transit(spark: SparkSession, root: str) -> DataFrame:
    return items_in_transit(LibraryTables(spark, root), Period("2024-01-01", "2025-01-06"))


ITEMS_IN_TRANSIT_SQL = """
SELECT i.item_record_id, i.item_status_date, i.item_status_id, i.assigned_branch_id,
       a.name AS owning_branch, i.loaning_org_id, l.name AS borrowing_library,
       i.in_transit_sent_branch_id, s.name AS sending_branch
FROM item_records i
JOIN organizations a ON a.organization_id = i.assigned_branch_id
JOIN organizations l ON l.organization_id = i.loaning_org_id
JOIN organizations s ON s.organization_id = i.in_transit_sent_branch_id
WHERE i.item_status_id IN (5, 6)
  AND i.item_status_date >= TIMESTAMP '2024-01-01' AND i.item_status_date < TIMESTAMP '2025-01-06'
"""


def uncontributed_items(t: LibraryTables, as_of: dt.datetime | None = None,
                        created: Period | None = None, materials: Iterable[int] | None = None,
                        exclude_materials: Iterable[int] | None = None,
                        statuses: Iterable[int] | None = None, age_days: int = 90) -> DataFrame:
    """Items not loanable outside the system, either older than ``age_days``
    at ``as_of`` or created in a range, for contribution review."""
    items = t.item_records.where(F.col("loanable_outside_system") == F.lit(False))
    if created is not None:
        items = items.where(created.contains("creation_date"))
    elif as_of is not None:
        cutoff = trailing_days(as_of, age_days).start
        items = items.where(F.col("creation_date") <= ts_lit(cutoff))
    else:
        raise ValueError("give as_of or a creation range")
    if materials is not None:
        items = items.where(_in("material_type_id", materials))
    if exclude_materials:
        items = items.where(~_in("material_type_id", exclude_materials))
    if statuses is not None:
        items = items.where(_in("item_status_id", statuses))
    return items.select("item_record_id", "material_type_id", "creation_date").orderBy("creation_date")


def run_uncontributed_items(spark: SparkSession, root: str) -> DataFrame:
    return uncontributed_items(LibraryTables(spark, root), as_of=dt.datetime(2025, 1, 6),
                               exclude_materials=[5, 6, 17, 21, 22])


UNCONTRIBUTED_ITEMS_SQL = """
SELECT item_record_id, material_type_id, creation_date FROM item_records
WHERE loanable_outside_system = false AND creation_date <= TIMESTAMP '2025-01-06' - INTERVAL 90 DAY
  AND material_type_id NOT IN (5, 6, 17, 21, 22)
ORDER BY creation_date
"""

# --------------------------------------------------------------------------
# Record lookup.


RECORD_KEYS = {"item": ("item_records", "item_record_id"), "patron": ("patrons", "patron_id"),
               "bib": ("bib_records", "bibliographic_record_id")}


def lookup_ids(t: LibraryTables, entity: str, ids: Iterable[int] | DataFrame) -> DataFrame:
    """The listed record ids that exist, once each, for saving as a record
    set.  ``ids`` is a list or a DataFrame with an ``id`` column; missing ids
    in it are passed over."""
    table, key = RECORD_KEYS[entity]
    records = t.table(table).select(F.col(key).alias("record_id"))
    if isinstance(ids, DataFrame):
        wanted = ids.select(F.col("id").alias("record_id")).distinct()
        found = records.join(wanted, "record_id", "left_semi")
    else:
        found = records.where(F.col("record_id").isin(sorted({i for i in ids if i is not None})))
    return found.select(F.lit(entity).alias("entity"), "record_id").distinct()


def record_lookup(t: LibraryTables, entity: str, barcodes: Iterable[str] | DataFrame) -> DataFrame:
    """Record ids for a list of item or patron barcodes, matched ignoring
    case and trailing blanks.  A DataFrame with a ``barcode`` column is
    matched by a semi-join, so a list of any length stays distributed."""
    if entity not in ("item", "patron"):
        raise ValueError("barcodes identify items and patrons")
    table, key = RECORD_KEYS[entity]
    records = t.table(table).select(F.col(key).alias("record_id"), "barcode")
    if isinstance(barcodes, DataFrame):
        wanted = barcodes.select(fold("barcode").alias("_k")).where(F.col("_k").isNotNull()).distinct()
        matched = records.join(wanted, fold(records["barcode"]) == wanted["_k"], "left_semi")
    else:
        values = sorted({b.rstrip(" ").lower() for b in barcodes if b is not None})
        matched = records.where(fold("barcode").isin(values))
    return matched.select(F.lit(entity).alias("entity"), "record_id", "barcode")

# --------------------------------------------------------------------------
# Blocks and saved record sets, kept in tables of their own.


def item_system_blocks(t: LibraryTables, blocks: DataFrame, descriptions: DataFrame,
                       branch: int) -> DataFrame:
    """A branch's items with each system circulation block and its
    description; one row per item and block.

    ``blocks``: ``(item_record_id, system_block_id)``; ``descriptions``:
    ``(system_block_id, block_description)``.
    """
    items = t.item_records.where(F.col("assigned_branch_id") == branch).select(
        "item_record_id", "barcode", "item_status_id")
    return (items.join(blocks, "item_record_id").join(descriptions, "system_block_id", "left")
            .select("item_record_id", "barcode", "item_status_id", "system_block_id", "block_description"))


ITEM_OBJECT_TYPE = 3


def record_set_items(t: LibraryTables, record_sets: DataFrame, set_members: DataFrame,
                     owners: Iterable[int]) -> DataFrame:
    """Items in the item record sets of the given owners, with set, owner,
    title, author, collection, material, call number, volume, status, barcode
    and last circulation.

    ``record_sets``: ``(record_set_id, name, organization_owner_id,
    object_type_id)``; ``set_members``: ``(record_set_id, item_record_id)``.
    """
    sets = record_sets.where((F.col("object_type_id") == ITEM_OBJECT_TYPE)
                             & _in("organization_owner_id", owners)).select(
        "record_set_id", F.col("name").alias("record_set_name"), "organization_owner_id")
    items = t.item_records.select("item_record_id", "associated_bib_record_id", "assigned_collection_id",
                                  "material_type_id", "call_number", "volume_number", "item_status_id",
                                  "barcode", "last_circ_transaction_date")
    bibs = t.bib_records.select(F.col("bibliographic_record_id").alias("associated_bib_record_id"),
                                "browse_title", "browse_author")
    d = sets.join(set_members, "record_set_id").join(items, "item_record_id").join(
        bibs, "associated_bib_record_id", "left")
    d = join_org(d, t, "organization_owner_id", "_owner", "owner_name", how="left")
    return d.select("record_set_id", "record_set_name", "owner_name", "item_record_id", "browse_title",
                    "browse_author", "assigned_collection_id", "material_type_id", "call_number",
                    "volume_number", "item_status_id", "barcode", "last_circ_transaction_date")


def items_added_by_collection(t: LibraryTables, period: Period) -> DataFrame:
    """Non-ILL items created in the period per assigned branch, collection
    and calendar month, for acquisition statistics."""
    items = t.item_records.where(~F.col("ill_flag") & period.contains("creation_date"))
    items = join_org(items, t, "assigned_branch_id", "assigned_branch_id", "branch_name")
    return (items.groupBy("assigned_branch_id", "branch_name", "assigned_collection_id",
                          F.date_format("creation_date", "yyyy-MM").alias("month"))
            .agg(F.count(F.lit(1)).alias("items_added")))


def run_items_added_by_collection(spark: SparkSession, root: str) -> DataFrame:
    return items_added_by_collection(LibraryTables(spark, root), Period("2024-01-01", "2025-01-01"))


ITEMS_ADDED_BY_COLLECTION_SQL = """
SELECT i.assigned_branch_id, o.name AS branch_name, i.assigned_collection_id,
       strftime(i.creation_date, '%Y-%m') AS month, COUNT(*) AS items_added
FROM item_records i JOIN organizations o ON o.organization_id = i.assigned_branch_id
WHERE NOT i.ill_flag AND i.creation_date >= TIMESTAMP '2024-01-01' AND i.creation_date < TIMESTAMP '2025-01-01'
GROUP BY 1, 2, 3, 4
"""
