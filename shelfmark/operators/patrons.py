"""Patron selections, open loans and the notice queue.

Patron reports filter one large table (patrons) and join it to the open-loan
and notice tables on their ids; the organization names come from the small
code table.  Bounce lists and barcode lists may be DataFrames, matched by a
semi-join, so a list of millions of contacts never passes through the driver.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions import codes
from shelfmark.functions.periods import (
    Period,
    add_months,
    month_start,
    previous_month,
    trailing_days,
    ts_lit,
)
from shelfmark.functions.text import digits_only
from shelfmark.plans.lookups import join_org, with_shelf
from shelfmark.sources.tables import LibraryTables


def _in(col: str, values) -> F.Column:
    return F.col(col).isin(sorted(set(values)))


def _email_key(c) -> F.Column:
    return F.lower(F.trim(c))


def bounced_contacts(t: LibraryTables, emails: Iterable[str] | DataFrame = (),
                     phones: Iterable[str] | DataFrame = ()) -> DataFrame:
    """Patrons whose e-mail (trimmed, lower-cased) or any of three phones
    (digits only) is on a bounce list; once per patron.

    Lists are Python sequences or DataFrames with an ``email`` / ``phone``
    column.
    """
    p = t.patrons
    contacts = p.select(
        "patron_id", "barcode",
        F.explode(F.array(
            F.struct(F.lit("email").alias("kind"), _email_key("email_address").alias("key")),
            F.struct(F.lit("phone").alias("kind"), digits_only("phone_voice1").alias("key")),
            F.struct(F.lit("phone").alias("kind"), digits_only("phone_voice2").alias("key")),
            F.struct(F.lit("phone").alias("kind"), digits_only("phone_voice3").alias("key")),
        )).alias("c"),
    ).select("patron_id", "barcode", "c.kind", "c.key").where(F.col("key").isNotNull())

    spark = t.spark
    if isinstance(emails, DataFrame):
        e = emails.select(F.lit("email").alias("kind"), _email_key("email").alias("key"))
    else:
        e = spark.createDataFrame([("email", v.strip().lower()) for v in emails if v is not None],
                                  "kind string, key string")
    if isinstance(phones, DataFrame):
        ph = phones.select(F.lit("phone").alias("kind"), digits_only("phone").alias("key"))
    else:
        import re
        ph = spark.createDataFrame([("phone", re.sub(r"[^0-9]", "", v)) for v in phones if v is not None],
                                   "kind string, key string")
    bounced = e.unionByName(ph).where(F.col("key").isNotNull()).distinct()
    return (contacts.join(bounced, ["kind", "key"], "left_semi")
            .select("patron_id", "barcode").distinct())


def address_checks(t: LibraryTables) -> DataFrame:
    """Patrons with a real address-check date, soonest first."""
    p = t.patrons.where(F.col("addr_check_date").isNotNull()
                        & (F.to_date("addr_check_date") != F.lit(dt.date.fromisoformat(codes.NOT_SET_DATE))))
    return (p.select("patron_id", "barcode", "addr_check_date",
                     F.date_format("addr_check_date", "MM/dd/yyyy").alias("check_date_text"))
            .orderBy("addr_check_date", "patron_id"))


def run_address_checks(spark: SparkSession, root: str) -> DataFrame:
    return address_checks(LibraryTables(spark, root))


ADDRESS_CHECKS_SQL = """
SELECT patron_id, barcode, addr_check_date, strftime(addr_check_date, '%m/%d/%Y') AS check_date_text
FROM patrons
WHERE addr_check_date IS NOT NULL AND CAST(addr_check_date AS DATE) <> DATE '2099-12-31'
ORDER BY addr_check_date, patron_id
"""


def expired_patrons(t: LibraryTables, cutoff: dt.datetime) -> DataFrame:
    """Patrons expired on or before the cut-off, as purge candidates."""
    return (t.patrons.where(F.col("expiration_date") <= ts_lit(cutoff))
            .select("patron_id", "barcode", "expiration_date"))


def run_expired_patrons(spark: SparkSession, root: str) -> DataFrame:
    return expired_patrons(LibraryTables(spark, root), dt.datetime(2022, 1, 1))


EXPIRED_PATRONS_SQL = """
SELECT patron_id, barcode, expiration_date FROM patrons
WHERE expiration_date IS NOT NULL AND expiration_date <= TIMESTAMP '2022-01-01'
"""


def patrons_registered(t: LibraryTables, branch: int, period: Period) -> DataFrame:
    """A branch's patrons registered in the period."""
    return (t.patrons.where((F.col("organization_id") == branch) & period.contains("registration_date"))
            .select("patron_id", "barcode", "registration_date"))


def run_patrons_registered(spark: SparkSession, root: str) -> DataFrame:
    return patrons_registered(LibraryTables(spark, root), 20, Period("2024-01-01", "2025-01-01"))


PATRONS_REGISTERED_SQL = """
SELECT patron_id, barcode, registration_date FROM patrons
WHERE organization_id = 20
  AND registration_date >= TIMESTAMP '2024-01-01' AND registration_date < TIMESTAMP '2025-01-01'
"""


def new_patrons(t: LibraryTables, as_of: dt.datetime,
                exclude_codes: Iterable[int] | None = None) -> DataFrame:
    """Last calendar month's registrations with branch and patron code."""
    p = t.patrons.where(previous_month(as_of).contains("registration_date"))
    if exclude_codes:
        p = p.where(~_in("patron_code_id", exclude_codes))
    p = join_org(p, t, "organization_id", "organization_id", "branch_name")
    return p.select("patron_id", "barcode", "patron_full_name", "registration_date",
                    "branch_name", "patron_code_id")


def run_new_patrons(spark: SparkSession, root: str) -> DataFrame:
    return new_patrons(LibraryTables(spark, root), dt.datetime(2025, 1, 6), exclude_codes=[12])


NEW_PATRONS_SQL = """
SELECT p.patron_id, p.barcode, p.patron_full_name, p.registration_date, o.name AS branch_name,
       p.patron_code_id
FROM patrons p JOIN organizations o ON o.organization_id = p.organization_id
WHERE p.registration_date >= TIMESTAMP '2024-12-01' AND p.registration_date < TIMESTAMP '2025-01-01'
  AND p.patron_code_id NOT IN (12)
"""


def established_patrons(t: LibraryTables, as_of: dt.datetime, days: int = 14,
                        n: int = 100) -> DataFrame:
    """The first n patrons registered at least ``days`` ago, by patron code
    descending, registration text, branch name and id."""
    cutoff = trailing_days(as_of, days).start
    p = t.patrons.where(F.col("registration_date") <= ts_lit(cutoff))
    p = join_org(p, t, "organization_id", "organization_id", "branch_name")
    p = p.withColumn("registration_text", F.date_format("registration_date", "yyyy-MM-dd HH:mm:ss"))
    return (p.orderBy(F.desc("patron_code_id"), F.asc_nulls_first("registration_text"),
                      F.asc_nulls_first("branch_name"), F.asc("patron_id"))
            .limit(n)
            .select("barcode", "patron_id", "patron_first_last_name", "registration_text",
                    "branch_name", "patron_code_id", "lifetime_circ_count"))


def run_established_patrons(spark: SparkSession, root: str) -> DataFrame:
    return established_patrons(LibraryTables(spark, root), dt.datetime(2025, 1, 6))


ESTABLISHED_PATRONS_SQL = """
SELECT barcode, patron_id, patron_first_last_name, registration_text, branch_name, patron_code_id,
       lifetime_circ_count
FROM (
  SELECT p.*, strftime(p.registration_date, '%Y-%m-%d %H:%M:%S') AS registration_text, o.name AS branch_name
  FROM patrons p JOIN organizations o ON o.organization_id = p.organization_id
  WHERE p.registration_date <= TIMESTAMP '2025-01-06' - INTERVAL 14 DAY
)
ORDER BY patron_code_id DESC, registration_text NULLS FIRST, branch_name NULLS FIRST, patron_id
LIMIT 100
"""


def password_resets(t: LibraryTables, resets: DataFrame, branch: int, updated: Period,
                    as_of: dt.datetime | None = None) -> DataFrame:
    """A branch's patrons updated in the period who have password reset
    requests.  ``resets`` holds ``(reset_request_id, patron_id,
    expiration_date, entered_login)`` rows.  With ``as_of`` the update must
    also fall in the year of the month before ``as_of``."""
    p = t.patrons.where((F.col("organization_id") == branch) & updated.contains("update_date"))
    if as_of is not None:
        p = p.where(F.year("update_date") == previous_month(as_of).start.year)
    requests = resets.groupBy("patron_id").agg(F.count(F.lit(1)).alias("reset_requests"),
                                              F.max("expiration_date").alias("last_reset_expiry"))
    p = join_org(p.join(requests, "patron_id"), t, "organization_id", "organization_id", "branch_name")
    return p.select("patron_id", "barcode", "registration_date", "update_date", "branch_name",
                    "reset_requests", "last_reset_expiry")

# --------------------------------------------------------------------------
# Open loans and notices.


def recently_due_loans(t: LibraryTables, as_of: dt.datetime, months: int = 2) -> DataFrame:
    """Open loans that fell due in the trailing months (both ends included),
    with title, item status and contact details."""
    start = add_months(as_of, -months)
    loans = t.item_checkouts.where((F.col("due_date") >= ts_lit(start))
                                   & (F.col("due_date") <= ts_lit(as_of)))
    people = t.patrons.where(F.col("delivery_option_id").isNotNull()).select(
        "patron_id", "patron_first_last_name", "email_address", "phone_voice1", "delivery_option_id")
    items = t.item_records.select("item_record_id", "associated_bib_record_id",
                                  F.col("barcode").alias("item_barcode"), "item_status_id")
    bibs = t.bib_records.select(F.col("bibliographic_record_id").alias("associated_bib_record_id"),
                                "browse_title")
    return (loans.join(people, "patron_id").join(items, "item_record_id")
            .join(bibs, "associated_bib_record_id")
            .select("patron_id", "patron_first_last_name", "email_address", "phone_voice1",
                    "delivery_option_id", "item_record_id", "item_barcode", "browse_title",
                    "item_status_id", "due_date"))


def run_recently_due_loans(spark: SparkSession, root: str) -> DataFrame:
    return recently_due_loans(LibraryTables(spark, root), dt.datetime(2025, 1, 6))


RECENTLY_DUE_LOANS_SQL = """
SELECT p.patron_id, p.patron_first_last_name, p.email_address, p.phone_voice1, p.delivery_option_id,
       i.item_record_id, i.barcode AS item_barcode, b.browse_title, i.item_status_id, c.due_date
FROM item_checkouts c
JOIN patrons p ON p.patron_id = c.patron_id AND p.delivery_option_id IS NOT NULL
JOIN item_records i ON i.item_record_id = c.item_record_id
JOIN bib_records b ON b.bibliographic_record_id = i.associated_bib_record_id
WHERE c.due_date BETWEEN TIMESTAMP '2024-11-06' AND TIMESTAMP '2025-01-06'
"""


def branch_loans_due(t: LibraryTables, patron_branch: int, as_of: dt.datetime) -> DataFrame:
    """Loans to a branch's patrons due from two days before the first of
    ``as_of``'s month onward, by collection and call number."""
    bound = month_start(as_of) - dt.timedelta(days=2)
    loans = t.item_checkouts.where(F.col("due_date") >= ts_lit(bound))
    people = t.patrons.where(F.col("organization_id") == patron_branch).select(
        "patron_id", F.col("barcode").alias("patron_barcode"))
    items = t.item_records.select("item_record_id", "associated_bib_record_id",
                                  F.col("barcode").alias("item_barcode"), "assigned_collection_id",
                                  "call_number", "shelf_location_id", "assigned_branch_id")
    bibs = t.bib_records.select(F.col("bibliographic_record_id").alias("associated_bib_record_id"),
                                "browse_title")
    d = (loans.join(people, "patron_id").join(items, "item_record_id")
         .join(bibs, "associated_bib_record_id"))
    d = with_shelf(d, t)
    return (d.select("patron_id", "patron_barcode", "item_record_id", "item_barcode", "browse_title",
                     "assigned_collection_id", "call_number", "shelf_description",
                     F.date_format("due_date", "yyyyMMdd").alias("due_date_text"))
            .orderBy("assigned_collection_id", "call_number"))


def run_branch_loans_due(spark: SparkSession, root: str) -> DataFrame:
    return branch_loans_due(LibraryTables(spark, root), 20, dt.datetime(2025, 1, 6))


BRANCH_LOANS_DUE_SQL = """
SELECT p.patron_id, p.barcode AS patron_barcode, i.item_record_id, i.barcode AS item_barcode,
       b.browse_title, i.assigned_collection_id, i.call_number, s.description AS shelf_description,
       strftime(c.due_date, '%Y%m%d') AS due_date_text
FROM item_checkouts c
JOIN patrons p ON p.patron_id = c.patron_id AND p.organization_id = 20
JOIN item_records i ON i.item_record_id = c.item_record_id
JOIN bib_records b ON b.bibliographic_record_id = i.associated_bib_record_id
LEFT JOIN (SELECT DISTINCT shelf_location_id, organization_id, description FROM shelf_locations) s
  ON s.shelf_location_id = i.shelf_location_id AND s.organization_id = i.assigned_branch_id
WHERE c.due_date >= TIMESTAMP '2024-12-30'
ORDER BY i.assigned_collection_id, i.call_number
"""


def overdue_notices(t: LibraryTables, branch: int, as_of: dt.datetime) -> DataFrame:
    """A branch's overdue notices queued in the day before ``as_of``, with
    the loan, title, the patron's delivery method and phones."""
    since = trailing_days(as_of, 1).start
    notices = t.notification_queue.where(
        _in("notification_type_id", codes.OVERDUE_NOTICE_TYPES)
        & (F.col("reporting_org_id") == branch) & (F.col("creation_date") > ts_lit(since))
    ).select("patron_id", "item_record_id", "notification_type_id")
    loans = t.item_checkouts.select("patron_id", "item_record_id", "due_date", "renewals")
    items = t.item_records.select("item_record_id", "associated_bib_record_id",
                                  F.col("barcode").alias("_item_barcode"), "renewal_limit")
    bibs = t.bib_records.select(F.col("bibliographic_record_id").alias("associated_bib_record_id"),
                                "browse_title")
    people = t.patrons.where(F.col("delivery_option_id").isNotNull()).select(
        "patron_id", F.col("barcode").alias("_patron_barcode"), "organization_id",
        "patron_first_last_name", "phone_voice1", "phone_voice2", "delivery_option_id")
    d = (notices.join(loans, ["patron_id", "item_record_id"]).join(items, "item_record_id")
         .join(bibs, "associated_bib_record_id").join(people, "patron_id"))
    d = join_org(d, t, "organization_id", "organization_id", "library")
    return d.select(
        "patron_id", F.substring("_item_barcode", 1, 20).alias("item_barcode"),
        F.substring("browse_title", 1, 255).alias("title"),
        F.date_format("due_date", "yyyy-MM-dd").alias("due_date_text"),
        "item_record_id", "renewals",
        F.col("associated_bib_record_id").alias("bibliographic_record_id"),
        "renewal_limit", "notification_type_id", "delivery_option_id", "library",
        F.substring("_patron_barcode", 1, 20).alias("patron_barcode"),
        "patron_first_last_name", "phone_voice1", "phone_voice2")


def run_overdue_notices(spark: SparkSession, root: str) -> DataFrame:
    return overdue_notices(LibraryTables(spark, root), 20, dt.datetime(2025, 1, 6))


OVERDUE_NOTICES_SQL = """
SELECT n.patron_id, substring(i.barcode, 1, 20) AS item_barcode, substring(b.browse_title, 1, 255) AS title,
       strftime(c.due_date, '%Y-%m-%d') AS due_date_text, i.item_record_id, c.renewals,
       b.bibliographic_record_id, i.renewal_limit, n.notification_type_id, p.delivery_option_id,
       o.name AS library, substring(p.barcode, 1, 20) AS patron_barcode, p.patron_first_last_name,
       p.phone_voice1, p.phone_voice2
FROM notification_queue n
JOIN item_checkouts c ON c.patron_id = n.patron_id AND c.item_record_id = n.item_record_id
JOIN item_records i ON i.item_record_id = c.item_record_id
JOIN bib_records b ON b.bibliographic_record_id = i.associated_bib_record_id
JOIN patrons p ON p.patron_id = n.patron_id AND p.delivery_option_id IS NOT NULL
JOIN organizations o ON o.organization_id = p.organization_id
WHERE n.notification_type_id IN (1, 12, 13) AND n.reporting_org_id = 20
  AND n.creation_date > TIMESTAMP '2025-01-05'
"""


def notice_queue(t: LibraryTables, delivery_option: int = codes.DELIVERY_MAIL) -> DataFrame:
    """Queued notices for one delivery method with the reporting branch's
    abbreviation."""
    q = t.notification_queue.where(F.col("delivery_option_id") == delivery_option)
    q = join_org(q, t, "reporting_org_id", "reporting_org_id", "abbreviation", name_column="abbreviation")
    return (q.select("reporting_org_id", "abbreviation", "delivery_option_id", "creation_date")
            .orderBy("reporting_org_id", "creation_date"))


def run_notice_queue(spark: SparkSession, root: str) -> DataFrame:
    return notice_queue(LibraryTables(spark, root), 1)


NOTICE_QUEUE_SQL = """
SELECT n.reporting_org_id, o.abbreviation, n.delivery_option_id, n.creation_date
FROM notification_queue n JOIN organizations o ON o.organization_id = n.reporting_org_id
WHERE n.delivery_option_id = 1
ORDER BY n.reporting_org_id
"""


def overdue_loans_by_branch(t: LibraryTables, as_of: dt.datetime) -> DataFrame:
    """Open loans past due at ``as_of`` per lending branch: how many, for
    how many patrons, and the oldest due date."""
    late = t.item_checkouts.where(F.col("due_date") < ts_lit(as_of))
    late = join_org(late, t, "organization_id", "organization_id", "branch_name")
    return (late.groupBy("organization_id", "branch_name")
            .agg(F.count(F.lit(1)).alias("overdue_loans"),
                 F.count_distinct("patron_id").alias("patrons"),
                 F.min("due_date").alias("oldest_due_date")))


def run_overdue_loans_by_branch(spark: SparkSession, root: str) -> DataFrame:
    return overdue_loans_by_branch(LibraryTables(spark, root), dt.datetime(2025, 1, 6))


OVERDUE_LOANS_BY_BRANCH_SQL = """
SELECT o.organization_id, o.name AS branch_name, COUNT(*) AS overdue_loans,
       COUNT(DISTINCT c.patron_id) AS patrons, min(c.due_date) AS oldest_due_date
FROM item_checkouts c JOIN organizations o ON o.organization_id = c.organization_id
WHERE c.due_date < TIMESTAMP '2025-01-06'
GROUP BY 1, 2
"""
