"""Loans rebuilt from the event log, their consistency with today's records,
and the removal of readers from old events.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from shelfmark.functions import codes
from shelfmark.functions.periods import ts_lit
from shelfmark.plans.decode import event_details, event_headers
from shelfmark.sources.storage import replace_table, shared_dir
from shelfmark.sources.tables import LibraryTables

ITEM_STATUSES_OUT = (codes.ITEM_OUT, codes.ITEM_OUT_ILL)


def loan_history(t: LibraryTables) -> DataFrame:
    """Each checkout of an item with its due date, its return and whether that
    was late.

    An item's next event after a checkout closes the loan if it is a check-in;
    a second checkout in a row leaves the first one without a return.  Details
    are reduced to one row per event before they meet the headers, so repeated
    rows change nothing.
    """
    sub = F.col("transaction_sub_type_id")
    value = lambda s: F.when(sub == s, F.col("num_value"))
    logged = (event_details(t, [codes.SUB_ITEM, codes.SUB_PATRON, codes.SUB_DUE_DATE]).groupBy("transaction_id")
              .agg(F.collect_set(value(codes.SUB_ITEM)).alias("items"), F.min(value(codes.SUB_PATRON)).alias("patron_id"),
                   F.max(F.when(sub == codes.SUB_DUE_DATE, F.col("date_value"))).alias("due_date")))
    events = (event_headers(t, [codes.CHECKOUT, codes.CHECKIN]).where(F.col("tran_client_date").isNotNull())
              .select("transaction_id", "transaction_type_id", "organization_id", F.col("tran_client_date").alias("at"))
              .join(logged, "transaction_id").withColumn("item_record_id", F.explode("items")))
    following = F.lead(F.struct("transaction_type_id", "transaction_id", "at")).over(
        Window.partitionBy("item_record_id").orderBy("at", "transaction_id"))
    back = F.when(F.col("next.transaction_type_id") == codes.CHECKIN, F.col("next"))
    return (events.withColumn("next", following).where(F.col("transaction_type_id") == codes.CHECKOUT)
            .withColumn("back", back)
            .select("transaction_id", "item_record_id", "patron_id", "organization_id", F.col("at").alias("checked_out_at"),
                    "due_date", F.col("back.transaction_id").alias("return_transaction_id"),
                    F.col("back.at").alias("returned_at"), (F.col("back.at") > F.col("due_date")).alias("late")))


def run_loan_history(spark: SparkSession, root: str) -> DataFrame:
    return replace_table(loan_history(LibraryTables(spark, root)), shared_dir(spark, "loan_history"))


LOAN_HISTORY_SQL = """
WITH e AS (
  SELECT DISTINCT h.transaction_id, h.transaction_type_id AS kind, h.organization_id, h.tran_client_date AS moment,
         d.num_value AS item_record_id
  FROM transaction_headers h JOIN transaction_details d ON d.transaction_id = h.transaction_id
  WHERE h.transaction_type_id IN (6001, 6002) AND h.tran_client_date IS NOT NULL
    AND d.transaction_sub_type_id = 38 AND d.num_value IS NOT NULL
), n AS (
  SELECT *, lead(kind) OVER w AS next_kind, lead(transaction_id) OVER w AS next_id, lead(moment) OVER w AS next_at
  FROM e WINDOW w AS (PARTITION BY item_record_id ORDER BY moment, transaction_id)
), p AS (SELECT transaction_id, MIN(num_value) AS patron_id FROM transaction_details
         WHERE transaction_sub_type_id = 6 GROUP BY 1),
u AS (SELECT transaction_id, MAX(date_value) AS due_date FROM transaction_details
      WHERE transaction_sub_type_id = 186 GROUP BY 1)
SELECT n.transaction_id, n.item_record_id, p.patron_id, n.organization_id, n.moment AS checked_out_at, u.due_date,
       CASE WHEN next_kind = 6002 THEN next_id END AS return_transaction_id,
       CASE WHEN next_kind = 6002 THEN next_at END AS returned_at,
       CASE WHEN next_kind = 6002 THEN next_at > u.due_date END AS late
FROM n LEFT JOIN p USING (transaction_id) LEFT JOIN u USING (transaction_id)
WHERE kind = 6001
"""


def loan_status_audit(t: LibraryTables) -> DataFrame:
    """Contradictions between open loans, item statuses and patrons, one row
    each: a loan of an unknown item or to an unknown patron, a loan of an item
    that is not out, and an item that is out without a loan."""
    loans = t.item_checkouts.select("item_record_id", "patron_id", F.lit(True).alias("lent"))
    items = t.item_records.select("item_record_id", "item_status_id", "assigned_branch_id",
                                  F.col("item_status_id").isin(*ITEM_STATUSES_OUT).alias("out"))
    patrons = t.patrons.select("patron_id", F.lit(True).alias("known"))
    lent = F.col("lent").isNotNull()
    both = loans.join(items, "item_record_id", "full").where(lent | F.col("out")).join(patrons, "patron_id", "left")
    problems = F.array_compact(F.array(
        F.when(lent & F.col("out").isNull(), F.lit("item missing")),
        F.when(lent & F.col("known").isNull(), F.lit("patron missing")),
        F.when(lent & ~F.col("out"), F.lit("item not out")),
        F.when(~lent, F.lit("no open loan"))))
    return both.select(F.explode(problems).alias("problem"), "item_record_id", "patron_id", "item_status_id", "assigned_branch_id")


def run_loan_status_audit(spark: SparkSession, root: str) -> DataFrame:
    return loan_status_audit(LibraryTables(spark, root))


LOAN_STATUS_AUDIT_SQL = """
WITH l AS (
  SELECT c.item_record_id, c.patron_id, i.item_status_id, i.assigned_branch_id, i.item_record_id IS NULL AS no_item,
         c.patron_id NOT IN (SELECT patron_id FROM patrons) AS no_patron
  FROM item_checkouts c LEFT JOIN item_records i ON i.item_record_id = c.item_record_id
)
SELECT 'item missing' AS problem, item_record_id, patron_id, item_status_id, assigned_branch_id FROM l WHERE no_item
UNION ALL
SELECT 'patron missing', item_record_id, patron_id, item_status_id, assigned_branch_id FROM l WHERE no_patron
UNION ALL
SELECT 'item not out', item_record_id, patron_id, item_status_id, assigned_branch_id FROM l
WHERE NOT no_item AND item_status_id NOT IN (2, 3)
UNION ALL
SELECT 'no open loan', item_record_id, NULL, item_status_id, assigned_branch_id FROM item_records
WHERE item_status_id IN (2, 3) AND item_record_id NOT IN (SELECT item_record_id FROM item_checkouts)
"""


def anonymize_transaction_log(t: LibraryTables, cutoff: dt.datetime | str) -> DataFrame:
    """The log's details without the patrons of events before ``cutoff``.

    An event's age is its client date, or its server date without one; details
    without a header have no known age and count as old.  Only the rows that
    name a patron are matched with the headers; all others pass as they are.
    """
    details = t.transaction_details.select("transaction_id", "transaction_sub_type_id", "num_value", "date_value")
    recent = (t.transaction_headers.where(F.coalesce("tran_client_date", "transaction_date") >= ts_lit(cutoff))
              .select("transaction_id", F.lit(True).alias("recent")).distinct())
    names_patron = F.col("transaction_sub_type_id") == codes.SUB_PATRON
    patrons = (details.where(names_patron).join(recent, "transaction_id", "left")
               .withColumn("num_value", F.when(F.col("recent"), F.col("num_value"))).drop("recent"))
    return details.where(~names_patron).unionByName(patrons)


def run_anonymize_transaction_log(spark: SparkSession, root: str) -> DataFrame:
    cleaned = anonymize_transaction_log(LibraryTables(spark, root), "2023-01-01")
    return replace_table(cleaned, shared_dir(spark, "anonymous_details"))


ANONYMIZE_TRANSACTION_LOG_SQL = """
SELECT d.transaction_id, d.transaction_sub_type_id,
       CASE WHEN d.transaction_sub_type_id <> 6
              OR coalesce(h.tran_client_date, h.transaction_date) >= TIMESTAMP '2023-01-01' THEN d.num_value END AS num_value,
       d.date_value
FROM transaction_details d LEFT JOIN transaction_headers h ON h.transaction_id = d.transaction_id
"""
