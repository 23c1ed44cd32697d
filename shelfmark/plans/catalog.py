"""Shared catalogue plans: MARC rows, ISBN index, items per bib, item context.

These are the building blocks the catalogue audits filter.  All are lazy
DataFrames; Catalyst prunes the columns each audit does not use and pushes
its tag and subfield filters into the scans.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfmark.functions.text import isbn_key
from shelfmark.plans.lookups import branch_shelves
from shelfmark.sources.tables import LibraryTables

ISBN_TAG = 20
ISBN_SUBFIELD = "a"


def marc_fields(t: LibraryTables, tags: Iterable[int] | None = None,
                with_empty_tags: bool = True) -> DataFrame:
    """``(bibliographic_record_id, bibliographic_tag_id, tag_number, subfield,
    data)``: one row per tag and each of its subfield rows.

    A tag without subfield rows gives one row with NULL subfield and data when
    ``with_empty_tags``; subfield rows without a tag are left out.
    """
    tag_rows = t.bib_tags
    if tags is not None:
        tag_rows = tag_rows.where(F.col("tag_number").isin(sorted(set(tags))))
    how = "left" if with_empty_tags else "inner"
    return tag_rows.join(t.bib_subfields, "bibliographic_tag_id", how).select(
        "bibliographic_record_id", "bibliographic_tag_id", "tag_number", "subfield", "data")


def isbn_entries(t: LibraryTables) -> DataFrame:
    """The ISBN index: ``(isbn, bibliographic_record_id)`` per 020$a row.

    The key is the subfield's first blank-separated token, upper-cased, so
    ``9780306406157 (pbk.)`` indexes as ``9780306406157``; blank data gives no
    entry.  Repeated subfield rows give repeated entries.
    """
    rows = marc_fields(t, [ISBN_TAG], with_empty_tags=False).where(
        F.col("subfield") == ISBN_SUBFIELD)
    return (rows.select(isbn_key("data").alias("isbn"), "bibliographic_record_id")
            .where(F.col("isbn").isNotNull()))


def items_per_bib(t: LibraryTables) -> DataFrame:
    """``(bibliographic_record_id, item_count)`` for bibs with items, counting
    every item record of any status.  Partial aggregation runs before the
    shuffle, so a bib with very many items costs no more than one row per task."""
    return (t.item_records.groupBy(F.col("associated_bib_record_id").alias("bibliographic_record_id"))
            .agg(F.count(F.lit(1)).alias("item_count")))


def bib_item_counts(t: LibraryTables) -> DataFrame:
    """Items attached to every existing bib, zero included."""
    bibs = t.bib_records.select("bibliographic_record_id")
    return (bibs.join(items_per_bib(t), "bibliographic_record_id", "left")
            .select("bibliographic_record_id",
                    F.coalesce(F.col("item_count"), F.lit(0)).cast("bigint").alias("item_count")))


CONTEXT_BIB_COLUMNS = ("primary_marc_tom_id", "marc_bib_type")


def item_context(t: LibraryTables, bib_columns: Iterable[str] = ()) -> DataFrame:
    """Items with their bib and their branch-specific shelf.

    Keeps items whose bib exists, whose collection is set and whose
    ``(shelf, assigned branch)`` is a known shelf location.  ``bib_columns``
    adds further bib fields.
    """
    extra = [c for c in bib_columns if c not in CONTEXT_BIB_COLUMNS]
    items = (t.item_records.where(F.col("assigned_collection_id").isNotNull())
             .select("item_record_id", F.col("associated_bib_record_id").alias("bibliographic_record_id"),
                     "assigned_branch_id", "assigned_collection_id", "material_type_id",
                     "shelf_location_id"))
    bibs = t.bib_records.select("bibliographic_record_id", *CONTEXT_BIB_COLUMNS, *extra)
    shelves = branch_shelves(t)
    joined = (
        items.join(bibs, "bibliographic_record_id")
        .join(shelves, (items["shelf_location_id"] == shelves["shelf_location_id"])
              & (items["assigned_branch_id"] == shelves["_shelf_branch"]))
        .drop(shelves["shelf_location_id"]).drop("_shelf_branch")
    )
    return joined.select(
        "item_record_id", "bibliographic_record_id", "assigned_branch_id", "assigned_collection_id",
        "material_type_id", *CONTEXT_BIB_COLUMNS, "shelf_location_id", "shelf_description", *extra)
