"""Configuration data: code lists, per-organization codes, hold routing, item
templates, funds, loan limits, the transaction dictionary and report
subscriptions.

Code lists hold the codes of the system's vocabulary and those the records
actually use, with their usage counts, so a list misses neither a known code
that no record carries nor an unknown one that records do.  Tables that belong
to other systems (loan limits, report subscriptions) are passed in as
DataFrames.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions import codes
from shelfmark.plans.decode import dealt_headers, event_headers
from shelfmark.plans.lookups import join_org, named_codes, with_shelf
from shelfmark.sources.tables import LibraryTables

# Kinds of codes: the table and column that carry them, and their type in the
# table of code names.
CODE_KINDS = {
    "item_status": ("item_records", "item_status_id", None),
    "loan_period": ("item_records", "loan_period_code_id", "loan period"),
    "material_type": ("item_records", "material_type_id", "material type"),
    "fine_code": ("item_records", "fine_code_id", "fine"),
    "collection": ("item_records", "assigned_collection_id", "collection"),
    "statistical_code": ("item_records", "statistical_code_id", "statistical"),
    "patron_code": ("patrons", "patron_code_id", "patron"),
    "delivery_option": ("patrons", "delivery_option_id", None),
    "format": ("bib_records", "primary_marc_tom_id", None),
}
SYSTEM_NAMES = {"item_status": codes.ITEM_STATUS_NAMES, "delivery_option": codes.DELIVERY_OPTION_NAMES}


def code_list(t: LibraryTables, kinds: Iterable[str] = tuple(CODE_KINDS)) -> DataFrame:
    """``(kind, code_id, description, records)``: every global code that the
    system or the library names or a record uses, its name if it has one, and
    how many records carry it."""
    parts = []
    for kind in kinds:
        table, column, code_type = CODE_KINDS[kind]
        used = (t.table(table).where(F.col(column).isNotNull())
                .groupBy(F.col(column).cast("int").alias("code_id")).agg(F.count(F.lit(1)).alias("records")))
        if code_type:
            names = named_codes(t, code_type, "code_id", "description")
        else:
            names = t.spark.createDataFrame(sorted(SYSTEM_NAMES.get(kind, {}).items()), "code_id int, description string")
        parts.append(used.join(names, "code_id", "full").select(
            F.lit(kind).alias("kind"), "code_id", "description", F.coalesce("records", F.lit(0).cast("bigint")).alias("records")))
    return functools.reduce(DataFrame.unionByName, parts).orderBy("kind", "code_id")


def run_code_list(spark: SparkSession, root: str) -> DataFrame:
    return code_list(LibraryTables(spark, root))


def org_code_list(t: LibraryTables) -> DataFrame:
    """``(kind, organization_id, organization_name, code_id, description,
    records)``: codes each organization uses, with the organization's name.

    Shelf locations come from the shelf table (with their item counts under
    that branch); collections and statistical codes, with their names, from the
    items assigned to each branch; item templates from their owners.
    """
    shelves = t.shelf_locations.dropDuplicates(["organization_id", "shelf_location_id"])
    shelf_use = (t.item_records.where(F.col("shelf_location_id").isNotNull())
                 .groupBy(F.col("assigned_branch_id").alias("organization_id"), "shelf_location_id")
                 .agg(F.count(F.lit(1)).alias("records")))
    shelf_rows = (shelves.join(shelf_use, ["organization_id", "shelf_location_id"], "left")
                  .select(F.lit("shelf_location").alias("kind"), "organization_id",
                          F.col("shelf_location_id").alias("code_id"), "description",
                          F.coalesce("records", F.lit(0)).alias("records")))
    templates = t.item_templates.select(F.lit("item_template").alias("kind"), F.col("organization_owner_id").alias("organization_id"),
                                        F.col("item_template_id").alias("code_id"), F.col("name").alias("description"),
                                        F.lit(None).cast("bigint").alias("records"))
    parts = [shelf_rows, templates]
    for kind in ("collection", "statistical_code"):
        _, col, code_type = CODE_KINDS[kind]
        parts.append(t.item_records.where(F.col(col).isNotNull())
                     .groupBy(F.col("assigned_branch_id").alias("organization_id"), F.col(col).alias("code_id"))
                     .agg(F.count(F.lit(1)).alias("records"))
                     .join(named_codes(t, code_type, "code_id", "description"), "code_id", "left")
                     .select(F.lit(kind).alias("kind"), "organization_id", "code_id", "description", "records"))
    out = functools.reduce(DataFrame.unionByName, parts)
    out = join_org(out, t, "organization_id", "organization_id", "organization_name")
    return (out.select("kind", "organization_id", "organization_name", "code_id", "description",
                       F.col("records").cast("bigint").alias("records"))
            .orderBy("kind", "organization_name", "code_id"))


def run_org_code_list(spark: SparkSession, root: str) -> DataFrame:
    return org_code_list(LibraryTables(spark, root))


ORG_CODE_LIST_SQL = """
WITH shelves AS (SELECT DISTINCT organization_id, shelf_location_id, description FROM shelf_locations),
use AS (SELECT assigned_branch_id AS organization_id, shelf_location_id, COUNT(*) AS records
        FROM item_records WHERE shelf_location_id IS NOT NULL GROUP BY 1, 2),
names AS (SELECT code_type, code_id, min(rtrim(name)) AS name FROM code_names GROUP BY 1, 2),
rows AS (
  SELECT 'shelf_location' AS kind, s.organization_id, s.shelf_location_id AS code_id, s.description,
         coalesce(u.records, 0) AS records
  FROM shelves s LEFT JOIN use u USING (organization_id, shelf_location_id)
  UNION ALL
  SELECT 'item_template', organization_owner_id, item_template_id, name, NULL FROM item_templates
  UNION ALL
  SELECT 'collection', assigned_branch_id, assigned_collection_id, any_value(n.name), COUNT(*)
  FROM item_records LEFT JOIN names n ON n.code_type = 'collection' AND n.code_id = assigned_collection_id
  WHERE assigned_collection_id IS NOT NULL GROUP BY 2, 3
  UNION ALL
  SELECT 'statistical_code', assigned_branch_id, statistical_code_id, any_value(n.name), COUNT(*)
  FROM item_records LEFT JOIN names n ON n.code_type = 'statistical' AND n.code_id = statistical_code_id
  WHERE statistical_code_id IS NOT NULL GROUP BY 2, 3
)
SELECT r.kind, r.organization_id, o.name AS organization_name, r.code_id, r.description, r.records
FROM rows r JOIN organizations o ON o.organization_id = r.organization_id
"""


def transaction_dictionary(t: LibraryTables, with_codes: bool = False,
                           types: list[int] | None = None,
                           enumerated: tuple[int, ...] = (codes.SUB_CHECKOUT_TYPE, codes.SUB_WEB_CLIENT)) -> DataFrame:
    """Which detail subtypes each event type carries, learned from the log:
    ``(transaction_type_id, transaction_sub_type_id, events, share)`` where
    share is the fraction of that type's events carrying the subtype.  With
    ``with_codes``, enumerated subtypes also list each value and its count."""
    h = event_headers(t, types).select("transaction_id", "transaction_type_id")
    per_type = h.groupBy("transaction_type_id").agg(F.count(F.lit(1)).alias("_type_events"))
    d = t.transaction_details.select("transaction_id", "transaction_sub_type_id", "num_value")
    carried = (dealt_headers(t, h).join(d, "transaction_id")
               .groupBy("transaction_type_id", "transaction_sub_type_id")
               .agg(F.count_distinct("transaction_id").alias("events")))
    out = (carried.join(per_type, "transaction_type_id")
           .select("transaction_type_id", "transaction_sub_type_id", "events",
                   (F.col("events") / F.col("_type_events")).alias("share")))
    if with_codes:
        values = (h.join(d.where(F.col("transaction_sub_type_id").isin(list(enumerated))), "transaction_id")
                  .groupBy("transaction_type_id", "transaction_sub_type_id", "num_value")
                  .agg(F.count(F.lit(1)).alias("value_rows")))
        out = out.join(values, ["transaction_type_id", "transaction_sub_type_id"], "left")
    return out.orderBy("transaction_type_id", "transaction_sub_type_id")


def run_transaction_dictionary(spark: SparkSession, root: str) -> DataFrame:
    return transaction_dictionary(LibraryTables(spark, root))


TRANSACTION_DICTIONARY_SQL = """
WITH h AS (SELECT transaction_id, transaction_type_id FROM transaction_headers),
per_type AS (SELECT transaction_type_id, COUNT(*) AS n FROM h GROUP BY 1),
carried AS (
  SELECT h.transaction_type_id, d.transaction_sub_type_id, COUNT(DISTINCT h.transaction_id) AS events
  FROM h JOIN transaction_details d USING (transaction_id) GROUP BY 1, 2
)
SELECT c.transaction_type_id, c.transaction_sub_type_id, c.events, CAST(c.events AS DOUBLE) / p.n AS share
FROM carried c JOIN per_type p USING (transaction_type_id)
ORDER BY 1, 2
"""

# --------------------------------------------------------------------------
# Hold routing, funds and item templates.


def hold_routing_sequences(t: LibraryTables, primary_secondary_flag: int | None = None) -> DataFrame:
    """The order in which branches are asked to fill another branch's holds,
    the primary order (flag 1) before the secondary (2), or one of them."""
    rows = t.hold_routing_sequences
    if primary_secondary_flag is not None:
        rows = rows.where(F.col("primary_secondary_flag") == primary_secondary_flag)
    return rows.orderBy("requester_branch_id", "primary_secondary_flag", "sequence", "responder_branch_id")


def run_hold_routing_sequences(spark: SparkSession, root: str) -> DataFrame:
    return hold_routing_sequences(LibraryTables(spark, root))


HOLD_ROUTING_SEQUENCES_SQL = "SELECT * FROM hold_routing_sequences ORDER BY 1, 3, 4, 2"


def fund_list(funds: DataFrame, fund_types: DataFrame, organization: int) -> DataFrame:
    """An organization's funds with ``parent id - parent name`` (``' - '``
    for a root fund) and ``type id-type``.

    ``funds``: ``(fund_id, name, alternative_name, parent_fund_id,
    organization_id, type_id)``; ``fund_types``: ``(type_id, type)``.
    """
    f = funds.where(F.col("organization_id") == organization)
    parent = funds.groupBy(F.col("fund_id").alias("parent_fund_id")).agg(F.min("name").alias("_parent"))
    f = f.join(parent, "parent_fund_id", "left").join(fund_types, "type_id", "left")
    # A missing part of the text is left out.
    return f.select(
        "fund_id", "name", "alternative_name",
        F.concat_ws("", F.col("parent_fund_id").cast("string"), F.lit(" - "), F.col("_parent")).alias("parent"),
        F.concat_ws("", F.col("type_id").cast("string"), F.lit("-"), F.col("type")).alias("fund_type"),
    ).orderBy("fund_id")


def run_fund_list(spark: SparkSession, root: str) -> DataFrame:
    t = LibraryTables(spark, root)
    return fund_list(t.funds, named_codes(t, "fund type", "type_id", "type"), 20)


FUND_LIST_SQL = """
SELECT f.fund_id, f.name, f.alternative_name, concat(f.parent_fund_id, ' - ', p.name) AS parent,
       concat(f.type_id, '-', n.name) AS fund_type
FROM funds f
LEFT JOIN (SELECT fund_id, min(name) AS name FROM funds GROUP BY 1) p ON p.fund_id = f.parent_fund_id
LEFT JOIN (SELECT code_id, min(rtrim(name)) AS name FROM code_names WHERE code_type = 'fund type' GROUP BY 1) n
  ON n.code_id = f.type_id
WHERE f.organization_id = 20 ORDER BY f.fund_id
"""


# Codes of an item template: column, name in the list, type of the code.
TEMPLATE_CODES = (("assigned_collection_id", "collection", "collection"), ("material_type_id", "material_type", "material type"),
                  ("loan_period_code_id", "loan_period", "loan period"), ("fine_code_id", "fine_code", "fine"),
                  ("statistical_code_id", "statistical_code", "statistical"))


def item_templates(t: LibraryTables, owner: int) -> DataFrame:
    """An owner's item templates, each code as ``id--description`` (``--`` when
    not set), with call-number parts and hold settings.  A shelf is looked up
    under the template's assigned branch."""
    tpl = with_shelf(t.item_templates.where(F.col("organization_owner_id") == owner), t)
    tpl = join_org(tpl, t, "assigned_branch_id", "_branch", "_branch_name", how="left")

    def coded(code: str, description: str) -> F.Column:
        return F.concat_ws("", F.col(code).cast("string"), F.lit("--"), F.col(description))

    shown = [coded("assigned_branch_id", "_branch_name").alias("branch"), coded("shelf_location_id", "shelf_description").alias("shelf_location")]
    for column, name, code_type in TEMPLATE_CODES:
        tpl = tpl.join(named_codes(t, code_type, column, f"_{name}"), column, "left")
        shown.append(coded(column, f"_{name}").alias(name))
    return tpl.select(
        "item_template_id", "name", *shown, "renewal_limit", "name_of_piece", "call_number_prefix", "classification_number",
        "cutter_number", "call_number_suffix", "copy_number", "holdable", "holdable_by_branch", "loanable_outside_system",
    ).orderBy("item_template_id")


def run_item_templates(spark: SparkSession, root: str) -> DataFrame:
    return item_templates(LibraryTables(spark, root), 20)


ITEM_TEMPLATES_SQL = """
WITH n AS (SELECT code_type, code_id, min(rtrim(name)) AS name FROM code_names GROUP BY 1, 2)
SELECT p.item_template_id, p.name, concat(p.assigned_branch_id, '--', o.name) AS branch,
       concat(p.shelf_location_id, '--', s.description) AS shelf_location, concat(p.assigned_collection_id, '--', c.name) AS collection,
       concat(p.material_type_id, '--', m.name) AS material_type, concat(p.loan_period_code_id, '--', l.name) AS loan_period,
       concat(p.fine_code_id, '--', f.name) AS fine_code, concat(p.statistical_code_id, '--', x.name) AS statistical_code,
       p.renewal_limit, p.name_of_piece, p.call_number_prefix, p.classification_number, p.cutter_number, p.call_number_suffix,
       p.copy_number, p.holdable, p.holdable_by_branch, p.loanable_outside_system
FROM item_templates p LEFT JOIN organizations o ON o.organization_id = p.assigned_branch_id
LEFT JOIN (SELECT DISTINCT organization_id, shelf_location_id, description FROM shelf_locations) s
  ON s.organization_id = p.assigned_branch_id AND s.shelf_location_id = p.shelf_location_id
LEFT JOIN n c ON c.code_type = 'collection' AND c.code_id = p.assigned_collection_id
LEFT JOIN n m ON m.code_type = 'material type' AND m.code_id = p.material_type_id
LEFT JOIN n l ON l.code_type = 'loan period' AND l.code_id = p.loan_period_code_id
LEFT JOIN n f ON f.code_type = 'fine' AND f.code_id = p.fine_code_id
LEFT JOIN n x ON x.code_type = 'statistical' AND x.code_id = p.statistical_code_id
WHERE p.organization_owner_id = 20
"""

# --------------------------------------------------------------------------
# Tables of other systems, passed in as DataFrames.


def loan_limit_list(t: LibraryTables, limits: DataFrame, organization: int, patron_code: int,
                    material_names: DataFrame | None = None) -> DataFrame:
    """Loan and request limits per material type for one organization and
    patron code.  ``limits``: ``(organization_id, patron_code_id,
    material_type_id, max_items, max_request_items)``."""
    lim = limits.where((F.col("organization_id") == organization) & (F.col("patron_code_id") == patron_code))
    lim = join_org(lim, t, "organization_id", "organization_id", "organization_name")
    if material_names is not None:
        lim = lim.join(material_names, "material_type_id", "left")
    else:
        lim = lim.withColumn("material_type", F.lit(None).cast("string"))
    return lim.select("organization_id", "organization_name", "patron_code_id", "material_type_id",
                      "material_type", "max_items", "max_request_items").orderBy("material_type_id")


def report_users(users: DataFrame, name_pattern: str) -> DataFrame:
    """Report-server users whose name matches a LIKE pattern (case ignored)."""
    return users.where(F.col("user_name").ilike(name_pattern))


def report_subscriptions(subscriptions: DataFrame, owner_id: str) -> DataFrame:
    """An owner's report subscriptions."""
    return subscriptions.where(F.col("owner_id") == owner_id)
