"""Circulation statistics and the audit log.

Each operator widens only the detail subtypes it needs (see
:mod:`shelfmark.plans.decode`) over the events of its period, then attaches
names from the small code tables.  Every ``run_*(spark, root)`` function is
the standard run of one report; the ``*_SQL`` constant next to it states the
same result as DuckDB SQL over the raw tables, joined once per subtype, and is
used by the tests to check the Spark plan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions import codes
from shelfmark.functions.periods import Period
from shelfmark.plans.decode import decode_transactions, event_details, event_headers, event_values
from shelfmark.plans.lookups import branch_scope, join_org
from shelfmark.sources.tables import LibraryTables

# --------------------------------------------------------------------------
# Checkout statistics with transacting, patron and item branch.


def circ_transactions(t: LibraryTables, period: Period) -> DataFrame:
    """Every checkout of the period with its three branches and the logged
    patron code, item and item statistical code."""
    d = decode_transactions(
        t, [codes.CHECKOUT], period=period,
        required=[codes.SUB_PATRON_CODE, codes.SUB_PATRON_BRANCH, codes.SUB_ITEM_BRANCH,
                  codes.SUB_ITEM, codes.SUB_ITEM_STAT_CODE],
    )
    d = join_org(d, t, "organization_id", "transaction_branch_id", "transaction_branch")
    d = join_org(d, t, "value_123", "patron_branch_id", "patron_branch")
    d = join_org(d, t, "value_125", "item_branch_id", "item_branch")
    return d.select(
        "transaction_branch_id", "transaction_branch",
        F.col("tran_client_date").alias("transaction_date"),
        "transaction_type_id", "transaction_id",
        F.col("value_7").alias("patron_code"),
        "patron_branch_id", "patron_branch", "item_branch_id", "item_branch",
        F.col("value_38").alias("item_record"),
        F.col("value_60").alias("item_stat_code"),
    ).orderBy("transaction_branch", "patron_code", "transaction_id", "item_record")


def run_circ_transactions(spark: SparkSession, root: str) -> DataFrame:
    return circ_transactions(LibraryTables(spark, root), Period("2024-07-01", "2025-01-01"))


_DETAIL = "(SELECT transaction_id, transaction_sub_type_id AS s, num_value AS v FROM transaction_details)"

CIRC_TRANSACTIONS_SQL = f"""
WITH h AS (
  SELECT * FROM transaction_headers
  WHERE transaction_type_id = 6001
    AND tran_client_date >= TIMESTAMP '2024-07-01' AND tran_client_date < TIMESTAMP '2025-01-01'
), d AS {_DETAIL}
SELECT h.organization_id AS transaction_branch_id, o.name AS transaction_branch,
       h.tran_client_date AS transaction_date, h.transaction_type_id, h.transaction_id,
       d7.v AS patron_code, op.organization_id AS patron_branch_id, op.name AS patron_branch,
       oi.organization_id AS item_branch_id, oi.name AS item_branch,
       d38.v AS item_record, d60.v AS item_stat_code
FROM h
JOIN d d7 ON d7.transaction_id = h.transaction_id AND d7.s = 7
JOIN d d123 ON d123.transaction_id = h.transaction_id AND d123.s = 123
JOIN d d125 ON d125.transaction_id = h.transaction_id AND d125.s = 125
JOIN d d38 ON d38.transaction_id = h.transaction_id AND d38.s = 38
JOIN d d60 ON d60.transaction_id = h.transaction_id AND d60.s = 60
JOIN organizations o ON o.organization_id = h.organization_id
JOIN organizations op ON op.organization_id = d123.v
JOIN organizations oi ON oi.organization_id = d125.v
ORDER BY transaction_branch, patron_code
"""


def circ_with_current_item(t: LibraryTables, period: Period) -> DataFrame:
    """Checkouts with the item's current shelf and statistical code in place
    of the logged ones; items deleted since drop out."""
    d = decode_transactions(
        t, [codes.CHECKOUT], period=period,
        required=[codes.SUB_PATRON_CODE, codes.SUB_PATRON_BRANCH, codes.SUB_ITEM_BRANCH,
                  codes.SUB_ITEM],
    )
    items = t.item_records.select("item_record_id", "shelf_location_id", "statistical_code_id")
    d = d.join(items, d["value_38"] == items["item_record_id"])
    d = join_org(d, t, "organization_id", "transaction_branch_id", "transaction_branch")
    d = join_org(d, t, "value_123", "patron_branch_id", "patron_branch")
    d = join_org(d, t, "value_125", "item_branch_id", "item_branch")
    return d.select(
        "transaction_branch_id", "transaction_branch",
        F.col("tran_client_date").alias("transaction_date"), "transaction_type_id",
        "transaction_id", F.col("value_7").alias("patron_code"),
        "patron_branch_id", "patron_branch", "item_branch_id", "item_branch",
        "item_record_id", "shelf_location_id", "statistical_code_id",
    ).distinct()


def run_circ_with_current_item(spark: SparkSession, root: str) -> DataFrame:
    return circ_with_current_item(LibraryTables(spark, root), Period("2024-03-01", "2024-04-01"))


CIRC_WITH_CURRENT_ITEM_SQL = f"""
WITH h AS (
  SELECT * FROM transaction_headers
  WHERE transaction_type_id = 6001
    AND tran_client_date >= TIMESTAMP '2024-03-01' AND tran_client_date < TIMESTAMP '2024-04-01'
), d AS {_DETAIL}
SELECT DISTINCT h.organization_id AS transaction_branch_id, o.name AS transaction_branch,
       h.tran_client_date AS transaction_date, h.transaction_type_id, h.transaction_id,
       d7.v AS patron_code, op.organization_id AS patron_branch_id, op.name AS patron_branch,
       oi.organization_id AS item_branch_id, oi.name AS item_branch,
       i.item_record_id, i.shelf_location_id, i.statistical_code_id
FROM h
JOIN d d7 ON d7.transaction_id = h.transaction_id AND d7.s = 7
JOIN d d123 ON d123.transaction_id = h.transaction_id AND d123.s = 123
JOIN d d125 ON d125.transaction_id = h.transaction_id AND d125.s = 125
JOIN d d38 ON d38.transaction_id = h.transaction_id AND d38.s = 38
JOIN item_records i ON i.item_record_id = d38.v
JOIN organizations o ON o.organization_id = h.organization_id
JOIN organizations op ON op.organization_id = d123.v
JOIN organizations oi ON oi.organization_id = d125.v
"""


def patron_code_circulation(t: LibraryTables, period: Period,
                            branches: Iterable[int] | None = None) -> DataFrame:
    """Distinct checkout rows by transacting branch and logged patron code.

    With no branch list the scope is every branch-level organization; a list
    is taken as given.
    """
    names = t.organizations.select("organization_id", F.col("name").alias("organization_name"))
    headers = branch_scope(event_headers(t, [codes.CHECKOUT], period), t, "organization_id", branches)
    v = event_values(t, None, codes.SUB_PATRON_CODE, period, headers, keep_null=True)
    return (
        v.join(names, "organization_id")
        .select("organization_id", "organization_name", "transaction_id",
                F.col("tran_client_date").alias("transaction_date"),
                F.col("value").alias("patron_code"))
        .distinct()
    )


def run_patron_code_circulation(spark: SparkSession, root: str) -> DataFrame:
    return patron_code_circulation(LibraryTables(spark, root), Period("2024-01-01", "2025-01-01"))


PATRON_CODE_CIRCULATION_SQL = """
SELECT DISTINCT o.organization_id, o.name AS organization_name, h.transaction_id,
       h.tran_client_date AS transaction_date, d.num_value AS patron_code
FROM transaction_headers h
JOIN organizations o ON o.organization_id = h.organization_id AND o.organization_code_id = 3
JOIN transaction_details d ON d.transaction_id = h.transaction_id AND d.transaction_sub_type_id = 7
WHERE h.transaction_type_id = 6001
  AND h.tran_client_date >= TIMESTAMP '2024-01-01' AND h.tran_client_date < TIMESTAMP '2025-01-01'
"""

# --------------------------------------------------------------------------
# Lending-network and local checkouts.

def _checkout_head() -> list:
    return [
        F.col("tran_client_date").alias("transaction_date"), "transaction_branch_id",
        "transaction_branch", "transaction_id", F.col("value_145").alias("checkout_type"),
        "patron_branch_id", "patron_branch", F.col("value_6").alias("patron_id"),
    ]


def _checkout_tail() -> list:
    return ["item_branch_id", "item_branch", F.col("value_38").alias("item_record_id"),
            "staff_id", "workstation_id"]


def _typed_checkouts(t: LibraryTables, period: Period, extra: list[int],
                     headers: DataFrame | None = None) -> DataFrame:
    d = decode_transactions(
        t, [codes.CHECKOUT], period=period, headers=headers,
        required=[*extra, codes.SUB_CHECKOUT_TYPE, codes.SUB_PATRON_BRANCH,
                  codes.SUB_ITEM_BRANCH, codes.SUB_PATRON, codes.SUB_ITEM],
    )
    d = join_org(d, t, "organization_id", "transaction_branch_id", "transaction_branch")
    d = join_org(d, t, "value_123", "patron_branch_id", "patron_branch")
    return join_org(d, t, "value_125", "item_branch_id", "item_branch")


def network_checkouts(t: LibraryTables, period: Period,
                      network_types: Iterable[int] = codes.NETWORK_CHECKOUT_TYPES) -> DataFrame:
    """Checkouts whose logged checkout type (subtype 145) is a network type."""
    network = F.col("num_value").isin(list(network_types))
    # Few checkouts are network loans, so only their headers are widened.
    chosen = event_details(t, [codes.SUB_CHECKOUT_TYPE], period).where(network).select("transaction_id")
    headers = event_headers(t, [codes.CHECKOUT], period).join(chosen, "transaction_id", "left_semi")
    d = _typed_checkouts(t, period, [], headers)
    d = d.where(F.col("value_145").isin(list(network_types)))
    return d.select(*_checkout_head(), *_checkout_tail()).distinct()


def local_checkouts(t: LibraryTables, period: Period,
                    network_types: Iterable[int] = codes.NETWORK_CHECKOUT_TYPES) -> DataFrame:
    """Checkouts of every other known checkout type, with the patron code."""
    d = _typed_checkouts(t, period, [codes.SUB_PATRON_CODE])
    d = d.where(F.col("value_145").isNotNull() & ~F.col("value_145").isin(list(network_types)))
    return d.select(*_checkout_head(), F.col("value_7").alias("patron_code"),
                    *_checkout_tail()).distinct()


def run_network_checkouts(spark: SparkSession, root: str) -> DataFrame:
    return network_checkouts(LibraryTables(spark, root), Period("2024-07-01", "2025-01-01"))


def run_local_checkouts(spark: SparkSession, root: str) -> DataFrame:
    return local_checkouts(LibraryTables(spark, root), Period("2024-07-01", "2025-01-01"))


def _checkout_sql(extra_select: str, extra_join: str, test: str) -> str:
    return f"""
WITH h AS (
  SELECT * FROM transaction_headers
  WHERE transaction_type_id = 6001
    AND tran_client_date >= TIMESTAMP '2024-07-01' AND tran_client_date < TIMESTAMP '2025-01-01'
), d AS {_DETAIL}
SELECT DISTINCT h.tran_client_date AS transaction_date, o.organization_id AS transaction_branch_id,
       o.name AS transaction_branch, h.transaction_id, d145.v AS checkout_type,
       op.organization_id AS patron_branch_id, op.name AS patron_branch, d6.v AS patron_id,
       {extra_select}
       oi.organization_id AS item_branch_id, oi.name AS item_branch, d38.v AS item_record_id,
       h.staff_id, h.workstation_id
FROM h
JOIN d d145 ON d145.transaction_id = h.transaction_id AND d145.s = 145
JOIN d d123 ON d123.transaction_id = h.transaction_id AND d123.s = 123
JOIN d d125 ON d125.transaction_id = h.transaction_id AND d125.s = 125
JOIN d d6 ON d6.transaction_id = h.transaction_id AND d6.s = 6
JOIN d d38 ON d38.transaction_id = h.transaction_id AND d38.s = 38
{extra_join}
JOIN organizations o ON o.organization_id = h.organization_id
JOIN organizations op ON op.organization_id = d123.v
JOIN organizations oi ON oi.organization_id = d125.v
WHERE {test}
"""


NETWORK_CHECKOUTS_SQL = _checkout_sql("", "", "d145.v IN (53, 55)")
LOCAL_CHECKOUTS_SQL = _checkout_sql(
    "d7.v AS patron_code,",
    "JOIN d d7 ON d7.transaction_id = h.transaction_id AND d7.s = 7",
    "d145.v IS NOT NULL AND d145.v NOT IN (53, 55)",
)

# --------------------------------------------------------------------------
# Borrower and item counts.


def distinct_borrowers(t: LibraryTables, period: Period, by: str, values: Iterable[int],
                       branches: Iterable[int] | None = None) -> DataFrame:
    """Distinct patrons per library among checkouts whose shelf location
    (``by='shelf'``) or item statistical code (``by='statcode'``) is listed."""
    subtype = {"shelf": codes.SUB_SHELF_LOCATION, "statcode": codes.SUB_ITEM_STAT_CODE}[by]
    headers = event_headers(t, [codes.CHECKOUT], period)
    if branches is not None:
        headers = headers.where(F.col("organization_id").isin(sorted(set(branches))))
    chosen = (
        event_details(t, [subtype], period)
        .where(F.col("num_value").isin(sorted(set(values))))
        .select("transaction_id")
    )
    headers = headers.join(chosen, "transaction_id", "left_semi")
    patrons = event_values(t, None, codes.SUB_PATRON, period, headers, keep_null=True)
    patrons = join_org(patrons, t, "organization_id", "organization_id", "library")
    return patrons.groupBy("library").agg(F.count_distinct("value").alias("distinct_patrons"))


def run_distinct_borrowers(spark: SparkSession, root: str) -> DataFrame:
    return distinct_borrowers(LibraryTables(spark, root), Period("2024-07-01", "2025-01-01"),
                              "shelf", range(1, 11))


DISTINCT_BORROWERS_SQL = """
WITH h AS (
  SELECT * FROM transaction_headers
  WHERE transaction_type_id = 6001
    AND tran_client_date >= TIMESTAMP '2024-07-01' AND tran_client_date < TIMESTAMP '2025-01-01'
    AND transaction_id IN (SELECT transaction_id FROM transaction_details
                           WHERE transaction_sub_type_id = 296 AND num_value BETWEEN 1 AND 10)
)
SELECT o.name AS library, COUNT(DISTINCT d6.num_value) AS distinct_patrons
FROM h
JOIN transaction_details d6 ON d6.transaction_id = h.transaction_id AND d6.transaction_sub_type_id = 6
JOIN organizations o ON o.organization_id = h.organization_id
GROUP BY o.name
"""


def item_circulation(t: LibraryTables, owning_branch: int, period: Period) -> DataFrame:
    """Checkouts per item owned by a branch, with current item and title
    fields, busiest first."""
    v = event_values(t, [codes.CHECKOUT], codes.SUB_ITEM, period)
    items = t.item_records.where(F.col("owning_branch_id") == owning_branch).select(
        "item_record_id", "associated_bib_record_id", "barcode", "call_number",
        "material_type_id", "shelf_location_id", "assigned_collection_id")
    bibs = t.bib_records.select(F.col("bibliographic_record_id").alias("associated_bib_record_id"),
                                "browse_title", "browse_author")
    keys = ["browse_title", "browse_author", "barcode", "call_number", "material_type_id",
            "shelf_location_id", "assigned_collection_id"]
    return (
        v.join(items, v["value"] == items["item_record_id"])
        .join(bibs, "associated_bib_record_id")
        .groupBy(*keys)
        .agg(F.count_distinct("transaction_id").alias("checkouts"))
        .select("checkouts", *keys)
        .orderBy(F.desc("checkouts"), "barcode", "browse_title", "call_number")
    )


def run_item_circulation(spark: SparkSession, root: str) -> DataFrame:
    return item_circulation(LibraryTables(spark, root), 20, Period("2024-01-01", "2025-01-01"))


ITEM_CIRCULATION_SQL = """
SELECT COUNT(DISTINCT h.transaction_id) AS checkouts, b.browse_title, b.browse_author, i.barcode,
       i.call_number, i.material_type_id, i.shelf_location_id, i.assigned_collection_id
FROM transaction_headers h
JOIN transaction_details d ON d.transaction_id = h.transaction_id AND d.transaction_sub_type_id = 38
JOIN item_records i ON i.item_record_id = d.num_value AND i.owning_branch_id = 20
JOIN bib_records b ON b.bibliographic_record_id = i.associated_bib_record_id
WHERE h.transaction_type_id = 6001
  AND h.tran_client_date >= TIMESTAMP '2024-01-01' AND h.tran_client_date < TIMESTAMP '2025-01-01'
GROUP BY b.browse_title, b.browse_author, i.barcode, i.call_number, i.material_type_id,
         i.shelf_location_id, i.assigned_collection_id
ORDER BY checkouts DESC
"""


def top_titles(t: LibraryTables, period: Period, n: int = 40,
               exclude_shelves: Iterable[int] | None = None) -> DataFrame:
    """The n most borrowed (title, logged material type, logged shelf) groups.

    Ties are broken by bib id, material and shelf so the cut is stable.
    """
    d = decode_transactions(t, [codes.CHECKOUT], period=period,
                            required=[codes.SUB_MATERIAL_TYPE, codes.SUB_ITEM,
                                      codes.SUB_SHELF_LOCATION])
    d = d.where(F.col("value_296").isNotNull())
    if exclude_shelves:
        d = d.where(~F.col("value_296").isin(sorted(set(exclude_shelves))))
    items = t.item_records.select("item_record_id", "associated_bib_record_id")
    bibs = t.bib_records.select(F.col("bibliographic_record_id").alias("associated_bib_record_id"),
                                "browse_title", "browse_author")
    grouped = (
        d.join(items, d["value_38"] == items["item_record_id"])
        .join(bibs, "associated_bib_record_id")
        .groupBy(F.col("associated_bib_record_id").alias("bibliographic_record_id"),
                 "browse_title", "browse_author",
                 F.col("value_4").alias("material_type_id"),
                 F.col("value_296").alias("shelf_location_id"))
        .agg(F.count(F.lit(1)).alias("circ_count"))
    )
    return grouped.orderBy(F.desc("circ_count"), F.asc_nulls_first("bibliographic_record_id"),
                           F.asc_nulls_first("material_type_id"),
                           F.asc_nulls_first("shelf_location_id")).limit(n)


def run_top_titles(spark: SparkSession, root: str) -> DataFrame:
    return top_titles(LibraryTables(spark, root), Period("2024-01-01", "2025-01-01"), 40, [11])


TOP_TITLES_SQL = f"""
WITH h AS (
  SELECT * FROM transaction_headers
  WHERE transaction_type_id = 6001
    AND tran_client_date >= TIMESTAMP '2024-01-01' AND tran_client_date < TIMESTAMP '2025-01-01'
), d AS {_DETAIL}
SELECT b.bibliographic_record_id, b.browse_title, b.browse_author,
       d4.v AS material_type_id, d296.v AS shelf_location_id, COUNT(*) AS circ_count
FROM h
JOIN d d4 ON d4.transaction_id = h.transaction_id AND d4.s = 4
JOIN d d38 ON d38.transaction_id = h.transaction_id AND d38.s = 38
JOIN d d296 ON d296.transaction_id = h.transaction_id AND d296.s = 296
JOIN item_records i ON i.item_record_id = d38.v
JOIN bib_records b ON b.bibliographic_record_id = i.associated_bib_record_id
WHERE d296.v IS NOT NULL AND d296.v NOT IN (11)
GROUP BY ALL
ORDER BY circ_count DESC, bibliographic_record_id NULLS FIRST, material_type_id NULLS FIRST,
         shelf_location_id NULLS FIRST
LIMIT 40
"""


def transaction_type_counts(t: LibraryTables, branch: int, types: Iterable[int],
                            period: Period) -> DataFrame:
    """Distinct events per listed type at one branch, largest first."""
    return (
        event_headers(t, types, period)
        .where(F.col("organization_id") == branch)
        .groupBy("transaction_type_id")
        .agg(F.count_distinct("transaction_id").alias("event_count"))
        .orderBy(F.desc("event_count"))
    )


def run_transaction_type_counts(spark: SparkSession, root: str) -> DataFrame:
    return transaction_type_counts(LibraryTables(spark, root), 20, codes.ITEM_CREATED_DELETED,
                                   Period("2024-01-01", "2024-04-01"))


TRANSACTION_TYPE_COUNTS_SQL = """
SELECT transaction_type_id, COUNT(DISTINCT transaction_id) AS event_count
FROM transaction_headers
WHERE organization_id = 20 AND transaction_type_id IN (3007, 3008)
  AND tran_client_date >= TIMESTAMP '2024-01-01' AND tran_client_date < TIMESTAMP '2024-04-01'
GROUP BY transaction_type_id
ORDER BY event_count DESC
"""

# --------------------------------------------------------------------------
# Audit trails.


def patron_change_audit(t: LibraryTables, period: Period, patron: int | None = None) -> DataFrame:
    """Registration edits: who, when, where, at which workstation, and
    whether through the web client (subtype 315, NULL when not logged)."""
    d = decode_transactions(t, [codes.PATRON_REGISTRATION_MODIFIED], period=period,
                            required=[codes.SUB_PATRON], optional=[codes.SUB_WEB_CLIENT])
    if patron is not None:
        d = d.where(F.col("value_6") == patron)
    d = join_org(d, t, "organization_id", "organization_id", "modified_at")
    people = t.patrons.select("patron_id", "patron_full_name")
    d = d.join(people, d["value_6"] == people["patron_id"])
    return d.select("transaction_id", F.col("tran_client_date").alias("transaction_date"),
                    "modified_at", "staff_id", "workstation_id", "patron_id",
                    "patron_full_name", F.col("value_315").alias("web_client"))


def run_patron_change_audit(spark: SparkSession, root: str) -> DataFrame:
    return patron_change_audit(LibraryTables(spark, root), Period("2024-01-01", "2025-01-01"))


PATRON_CHANGE_AUDIT_SQL = """
WITH h AS (
  SELECT * FROM transaction_headers
  WHERE transaction_type_id = 2003
    AND tran_client_date >= TIMESTAMP '2024-01-01' AND tran_client_date < TIMESTAMP '2025-01-01'
)
SELECT h.transaction_id, h.tran_client_date AS transaction_date, o.name AS modified_at,
       h.staff_id, h.workstation_id, p.patron_id, p.patron_full_name, d315.num_value AS web_client
FROM h
JOIN transaction_details d6 ON d6.transaction_id = h.transaction_id AND d6.transaction_sub_type_id = 6
LEFT JOIN transaction_details d315
  ON d315.transaction_id = h.transaction_id AND d315.transaction_sub_type_id = 315
JOIN organizations o ON o.organization_id = h.organization_id
JOIN patrons p ON p.patron_id = d6.num_value
"""


def staff_logins(t: LibraryTables, period: Period, staff: Iterable[int] | None = None) -> DataFrame:
    """Log-on and log-off events by server time, in time order, unpaired."""
    h = event_headers(t, codes.STAFF_LOG_ON_OFF, period, date_column="transaction_date")
    if staff is not None:
        h = h.where(F.col("staff_id").isin(sorted(set(staff))))
    return (h.select("transaction_id", "staff_id", "transaction_date", "transaction_type_id")
            .orderBy("transaction_date", "transaction_id"))


def run_staff_logins(spark: SparkSession, root: str) -> DataFrame:
    return staff_logins(LibraryTables(spark, root), Period("2024-06-01", "2024-07-01"))


STAFF_LOGINS_SQL = """
SELECT transaction_id, staff_id, transaction_date, transaction_type_id
FROM transaction_headers
WHERE transaction_type_id IN (7200, 7201)
  AND transaction_date >= TIMESTAMP '2024-06-01' AND transaction_date < TIMESTAMP '2024-07-01'
ORDER BY transaction_date, transaction_id
"""

# --------------------------------------------------------------------------
# The log itself, wide and long.

DECODE_REQUIRED = (codes.SUB_PATRON, codes.SUB_ITEM)
DECODE_OPTIONAL = (codes.SUB_PATRON_CODE, codes.SUB_PATRON_BRANCH, codes.SUB_ITEM_BRANCH,
                   codes.SUB_ITEM_STAT_CODE, codes.SUB_SHELF_LOCATION)
_WIDE_HEADER = ["transaction_id", "transaction_type_id", "organization_id", "staff_id",
                "workstation_id", "tran_client_date"]


def decode_transaction_log(t: LibraryTables, types: Iterable[int] | None,
                           period: Period | None, required: Iterable[int],
                           optional: Iterable[int] = ()) -> DataFrame:
    """The wide log: header columns plus ``value_N`` per requested subtype."""
    required, optional = list(required), list(optional)
    d = decode_transactions(t, types, required=required, optional=optional, period=period)
    values = [f"value_{s}" for s in dict.fromkeys([*required, *optional])]
    return d.select(*_WIDE_HEADER, *values)


def run_decode_transaction_log(spark: SparkSession, root: str) -> DataFrame:
    return decode_transaction_log(LibraryTables(spark, root), [codes.CHECKOUT], None,
                                  DECODE_REQUIRED, DECODE_OPTIONAL)


DECODE_TRANSACTION_LOG_SQL = f"""
WITH h AS (
  SELECT * FROM transaction_headers
  WHERE transaction_type_id = 6001
), d AS {_DETAIL}
SELECT h.transaction_id, h.transaction_type_id, h.organization_id, h.staff_id, h.workstation_id,
       h.tran_client_date, d6.v AS value_6, d38.v AS value_38, d7.v AS value_7,
       d123.v AS value_123, d125.v AS value_125, d60.v AS value_60, d296.v AS value_296
FROM h
JOIN d d6 ON d6.transaction_id = h.transaction_id AND d6.s = 6
JOIN d d38 ON d38.transaction_id = h.transaction_id AND d38.s = 38
LEFT JOIN d d7 ON d7.transaction_id = h.transaction_id AND d7.s = 7
LEFT JOIN d d123 ON d123.transaction_id = h.transaction_id AND d123.s = 123
LEFT JOIN d d125 ON d125.transaction_id = h.transaction_id AND d125.s = 125
LEFT JOIN d d60 ON d60.transaction_id = h.transaction_id AND d60.s = 60
LEFT JOIN d d296 ON d296.transaction_id = h.transaction_id AND d296.s = 296
"""


def transaction_detail_listing(t: LibraryTables, types: Iterable[int] | None = None,
                               subtypes: Iterable[int] | None = None,
                               period: Period | None = None,
                               ids: Iterable[int] | None = None) -> DataFrame:
    """The long log: every detail row with its header, filtered."""
    h = event_headers(t, types, period)
    d = event_details(t, subtypes, period)
    if ids is not None:
        ids = sorted(set(ids))
        h = h.where(F.col("transaction_id").isin(ids))
        d = d.where(F.col("transaction_id").isin(ids))
    h = h.select("transaction_id", "transaction_type_id", "organization_id", "tran_client_date")
    return h.join(d, "transaction_id").select(
        "transaction_id", "transaction_type_id", "organization_id", "tran_client_date",
        "transaction_sub_type_id", "num_value", "date_value")


def run_transaction_detail_listing(spark: SparkSession, root: str) -> DataFrame:
    return transaction_detail_listing(LibraryTables(spark, root), types=[codes.ILL_REQUEST],
                                      period=Period("2024-01-01", "2024-07-01"))


TRANSACTION_DETAIL_LISTING_SQL = """
SELECT h.transaction_id, h.transaction_type_id, h.organization_id, h.tran_client_date,
       d.transaction_sub_type_id, d.num_value, d.date_value
FROM transaction_headers h
JOIN transaction_details d ON d.transaction_id = h.transaction_id
WHERE h.transaction_type_id IN (6033)
  AND h.tran_client_date >= TIMESTAMP '2024-01-01' AND h.tran_client_date < TIMESTAMP '2024-07-01'
"""


def patron_code_checkout_counts(t: LibraryTables, period: Period,
                                branches: Iterable[int] | None = None) -> DataFrame:
    """Checkout counts by transacting branch, calendar month and logged
    patron code: the counted form of :func:`patron_code_circulation`, for
    annual statistics.  An event logged with two patron codes counts once
    under each."""
    rows = patron_code_circulation(t, period, branches)
    return (rows.groupBy("organization_id", "organization_name",
                         F.date_format("transaction_date", "yyyy-MM").alias("month"), "patron_code")
            .agg(F.count_distinct("transaction_id").alias("checkouts")))


def run_patron_code_checkout_counts(spark: SparkSession, root: str) -> DataFrame:
    return patron_code_checkout_counts(LibraryTables(spark, root), Period("2024-01-01", "2025-01-01"))


PATRON_CODE_CHECKOUT_COUNTS_SQL = """
SELECT o.organization_id, o.name AS organization_name, strftime(h.tran_client_date, '%Y-%m') AS month,
       d.num_value AS patron_code, COUNT(DISTINCT h.transaction_id) AS checkouts
FROM transaction_headers h
JOIN organizations o ON o.organization_id = h.organization_id AND o.organization_code_id = 3
JOIN transaction_details d ON d.transaction_id = h.transaction_id AND d.transaction_sub_type_id = 7
WHERE h.transaction_type_id = 6001
  AND h.tran_client_date >= TIMESTAMP '2024-01-01' AND h.tran_client_date < TIMESTAMP '2025-01-01'
GROUP BY 1, 2, 3, 4
"""
