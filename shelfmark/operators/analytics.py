"""Analytics over the whole log and catalogue.

Dashboards, turnover and balance matrices, weeding candidates, hold fill
times and purchase suggestions, approximate counts, ISBN duplicate clusters and
a hold no-show score.  All are aggregations that combine partially before the
shuffle (sums, counts, HyperLogLog sketches, quantile summaries), so a branch
or key holding a third of all rows never lands whole in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmark.functions import codes
from shelfmark.functions.periods import Period, add_months, trailing_days, ts_lit
from shelfmark.plans.catalog import isbn_entries
from shelfmark.plans.components import shared_key_components
from shelfmark.plans.decode import decode_transactions, event_headers, event_values
from shelfmark.sources.tables import LibraryTables

_DETAIL = "(SELECT transaction_id, transaction_sub_type_id AS s, num_value AS v FROM transaction_details)"


def _month(c: str) -> F.Column:
    return F.date_format(c, "yyyy-MM")


def _held_items(t: LibraryTables) -> DataFrame:
    return t.item_records.where(
        (F.col("record_status_id") == codes.RECORD_FINAL) & ~F.col("ill_flag")
        & ~F.col("item_status_id").isin(list(codes.ITEM_LOST_WITHDRAWN)))

# --------------------------------------------------------------------------
# Approximate counts.


def approx_distinct_borrowers(t: LibraryTables, log_k: int = 14) -> DataFrame:
    """Approximate distinct borrowers per branch and month over the whole
    log (HyperLogLog sketches of ``2 ** log_k`` registers; small groups are
    exact)."""
    headers = event_headers(t, [codes.CHECKOUT]).where(F.col("tran_client_date").isNotNull())
    v = event_values(t, None, codes.SUB_PATRON, headers=headers)
    return (v.groupBy("organization_id", _month("tran_client_date").alias("month"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("value", log_k)).cast("double").alias("borrowers_estimate")))


def run_approx_distinct_borrowers(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_borrowers(LibraryTables(spark, root))


def loan_periods(t: LibraryTables) -> DataFrame:
    """``(organization_id, days)``: each logged due date (subtype 186) of a
    checkout, as days after the checkout's client time."""
    headers = event_headers(t, [codes.CHECKOUT]).where(F.col("tran_client_date").isNotNull())
    due = (t.transaction_details
           .where((F.col("transaction_sub_type_id") == codes.SUB_DUE_DATE) & F.col("date_value").isNotNull())
           .select("transaction_id", "date_value"))
    d = headers.select("transaction_id", "organization_id", "tran_client_date").join(due, "transaction_id")
    days = F.timestamp_diff("MICROSECOND", F.col("tran_client_date"), F.col("date_value")) / F.lit(86400e6)
    return d.select("organization_id", days.alias("days"))


def approx_loan_period_quantiles(t: LibraryTables, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile loan period per lending branch, from
    quantile summaries with rank error ``1 / accuracy``."""
    return (loan_periods(t).groupBy("organization_id")
            .agg(F.count(F.lit(1)).alias("loans"),
                 F.percentile_approx("days", [0.5, 0.9], accuracy).alias("_q"))
            .select("organization_id", "loans", F.col("_q")[0].alias("p50_days"),
                    F.col("_q")[1].alias("p90_days")))


def run_approx_loan_period_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx_loan_period_quantiles(LibraryTables(spark, root))

# --------------------------------------------------------------------------
# Dashboards and ratios.


def branch_monthly_activity(t: LibraryTables) -> DataFrame:
    """Checkouts, holds placed, ILL requests and new registrations per
    branch and calendar month."""
    types = [codes.CHECKOUT, codes.HOLD_CREATED, codes.ILL_REQUEST]
    h = (event_headers(t, types).where(F.col("tran_client_date").isNotNull())
         .select("organization_id", _month("tran_client_date").alias("month"),
                 "transaction_type_id"))

    def events_of(kind: int) -> F.Column:
        return F.count_if(F.col("transaction_type_id") == kind)

    events = h.groupBy("organization_id", "month").agg(
        events_of(codes.CHECKOUT).alias("checkouts"),
        events_of(codes.HOLD_CREATED).alias("holds_placed"),
        events_of(codes.ILL_REQUEST).alias("ill_requests"),
        F.lit(0).cast("bigint").alias("new_patrons"))
    joins = (t.patrons.groupBy("organization_id", _month("registration_date").alias("month"))
             .agg(F.lit(0).cast("bigint").alias("checkouts"), F.lit(0).cast("bigint").alias("holds_placed"),
                  F.lit(0).cast("bigint").alias("ill_requests"),
                  F.count(F.lit(1)).alias("new_patrons")))
    counts = ["checkouts", "holds_placed", "ill_requests", "new_patrons"]
    return (events.unionByName(joins).groupBy("organization_id", "month")
            .agg(*[F.sum(c).cast("bigint").alias(c) for c in counts]))


def run_branch_monthly_activity(spark: SparkSession, root: str) -> DataFrame:
    return branch_monthly_activity(LibraryTables(spark, root))


BRANCH_MONTHLY_ACTIVITY_SQL = """
WITH e AS (
  SELECT organization_id, strftime(tran_client_date, '%Y-%m') AS month,
         COUNT(DISTINCT CASE WHEN transaction_type_id = 6001 THEN transaction_id END) AS checkouts,
         COUNT(DISTINCT CASE WHEN transaction_type_id = 6005 THEN transaction_id END) AS holds_placed,
         COUNT(DISTINCT CASE WHEN transaction_type_id = 6033 THEN transaction_id END) AS ill_requests
  FROM transaction_headers
  WHERE tran_client_date IS NOT NULL AND transaction_type_id IN (6001, 6005, 6033)
  GROUP BY 1, 2
), p AS (
  SELECT organization_id, strftime(registration_date, '%Y-%m') AS month, COUNT(*) AS new_patrons
  FROM patrons GROUP BY 1, 2
)
SELECT coalesce(e.organization_id, p.organization_id) AS organization_id,
       coalesce(e.month, p.month) AS month,
       coalesce(e.checkouts, 0) AS checkouts, coalesce(e.holds_placed, 0) AS holds_placed,
       coalesce(e.ill_requests, 0) AS ill_requests, coalesce(p.new_patrons, 0) AS new_patrons
FROM e FULL OUTER JOIN p ON e.organization_id = p.organization_id AND e.month = p.month
"""


def collection_turnover(t: LibraryTables, period: Period) -> DataFrame:
    """Checkouts in the period per item currently held, by branch and
    material type."""
    held = _held_items(t).select("item_record_id", "assigned_branch_id", "material_type_id")
    sizes = held.groupBy("assigned_branch_id", "material_type_id").agg(F.count(F.lit(1)).alias("items"))
    v = event_values(t, [codes.CHECKOUT], codes.SUB_ITEM, period)
    used = (v.join(held, v["value"] == held["item_record_id"])
            .groupBy("assigned_branch_id", "material_type_id")
            .agg(F.count_distinct("transaction_id").alias("checkouts")))
    out = sizes.join(used, ["assigned_branch_id", "material_type_id"], "left")
    checkouts = F.coalesce(F.col("checkouts"), F.lit(0)).cast("bigint")
    return out.select("assigned_branch_id", "material_type_id", "items", checkouts.alias("checkouts"),
                      (checkouts / F.col("items")).cast("double").alias("turnover"))


def run_collection_turnover(spark: SparkSession, root: str) -> DataFrame:
    return collection_turnover(LibraryTables(spark, root), Period("2024-01-01", "2025-01-01"))


COLLECTION_TURNOVER_SQL = """
WITH held AS (
  SELECT * FROM item_records WHERE record_status_id = 1 AND NOT ill_flag AND item_status_id NOT IN (7, 10, 11)
), sizes AS (
  SELECT assigned_branch_id, material_type_id, COUNT(*) AS items FROM held GROUP BY 1, 2
), used AS (
  SELECT i.assigned_branch_id, i.material_type_id, COUNT(DISTINCT h.transaction_id) AS checkouts
  FROM transaction_headers h
  JOIN transaction_details d ON d.transaction_id = h.transaction_id AND d.transaction_sub_type_id = 38
  JOIN held i ON i.item_record_id = d.num_value
  WHERE h.transaction_type_id = 6001
    AND h.tran_client_date >= TIMESTAMP '2024-01-01' AND h.tran_client_date < TIMESTAMP '2025-01-01'
  GROUP BY 1, 2
)
SELECT s.assigned_branch_id, s.material_type_id, s.items, coalesce(u.checkouts, 0) AS checkouts,
       CAST(coalesce(u.checkouts, 0) AS DOUBLE) / s.items AS turnover
FROM sizes s LEFT JOIN used u USING (assigned_branch_id, material_type_id)
"""


def lending_balance_matrix(t: LibraryTables, period: Period) -> DataFrame:
    """Checkouts by the item's branch (as logged) and the lending branch."""
    v = event_values(t, [codes.CHECKOUT], codes.SUB_ITEM_BRANCH, period)
    return (v.groupBy(F.col("value").alias("item_branch_id"),
                      F.col("organization_id").alias("transaction_branch_id"))
            .agg(F.count_distinct("transaction_id").alias("checkouts")))


def run_lending_balance_matrix(spark: SparkSession, root: str) -> DataFrame:
    return lending_balance_matrix(LibraryTables(spark, root), Period("2024-01-01", "2025-01-01"))


LENDING_BALANCE_MATRIX_SQL = """
SELECT d.num_value AS item_branch_id, h.organization_id AS transaction_branch_id,
       COUNT(DISTINCT h.transaction_id) AS checkouts
FROM transaction_headers h
JOIN transaction_details d ON d.transaction_id = h.transaction_id AND d.transaction_sub_type_id = 125
WHERE h.transaction_type_id = 6001 AND d.num_value IS NOT NULL
  AND h.tran_client_date >= TIMESTAMP '2024-01-01' AND h.tran_client_date < TIMESTAMP '2025-01-01'
GROUP BY 1, 2
"""


def idle_items(t: LibraryTables, as_of: dt.datetime, months: int = 24) -> DataFrame:
    """Final items on the shelf, older than the window, with no checkout
    logged in the ``months`` before ``as_of``: weeding candidates."""
    window = Period(add_months(as_of, -months), as_of)
    items = t.item_records.where(
        (F.col("record_status_id") == codes.RECORD_FINAL) & (F.col("item_status_id") == codes.ITEM_IN)
        & (F.col("creation_date") < ts_lit(window.start)))
    used = event_values(t, [codes.CHECKOUT], codes.SUB_ITEM, window).select(
        F.col("value").alias("item_record_id"))
    return (items.join(used, "item_record_id", "left_anti")
            .select("item_record_id", "assigned_branch_id", "material_type_id", "creation_date",
                    "last_circ_transaction_date"))


def run_idle_items(spark: SparkSession, root: str) -> DataFrame:
    return idle_items(LibraryTables(spark, root), dt.datetime(2025, 1, 1))


IDLE_ITEMS_SQL = """
SELECT i.item_record_id, i.assigned_branch_id, i.material_type_id, i.creation_date,
       i.last_circ_transaction_date
FROM item_records i
WHERE i.record_status_id = 1 AND i.item_status_id = 1 AND i.creation_date < TIMESTAMP '2023-01-01'
  AND NOT EXISTS (
    SELECT 1 FROM transaction_headers h
    JOIN transaction_details d ON d.transaction_id = h.transaction_id AND d.transaction_sub_type_id = 38
    WHERE h.transaction_type_id = 6001 AND d.num_value = i.item_record_id
      AND h.tran_client_date >= TIMESTAMP '2023-01-01' AND h.tran_client_date < TIMESTAMP '2025-01-01')
"""


def patron_activity_summary(t: LibraryTables, period: Period) -> DataFrame:
    """Checkouts in the period and the latest checkout per existing patron."""
    v = event_values(t, [codes.CHECKOUT], codes.SUB_PATRON, period)
    per = (v.groupBy(F.col("value").alias("patron_id"))
           .agg(F.count_distinct("transaction_id").alias("checkouts"),
                F.max("tran_client_date").alias("last_checkout")))
    p = t.patrons.select("patron_id", "organization_id", "patron_code_id").join(per, "patron_id", "left")
    checkouts = F.coalesce(F.col("checkouts"), F.lit(0)).cast("bigint")
    return p.select("patron_id", "organization_id", "patron_code_id", checkouts.alias("checkouts"),
                    "last_checkout", (checkouts > 0).alias("active"))


def run_patron_activity_summary(spark: SparkSession, root: str) -> DataFrame:
    return patron_activity_summary(LibraryTables(spark, root), Period("2024-01-01", "2025-01-01"))


PATRON_ACTIVITY_SUMMARY_SQL = """
WITH c AS (
  SELECT d.num_value AS patron_id, COUNT(DISTINCT h.transaction_id) AS checkouts,
         max(h.tran_client_date) AS last_checkout
  FROM transaction_headers h
  JOIN transaction_details d ON d.transaction_id = h.transaction_id AND d.transaction_sub_type_id = 6
  WHERE h.transaction_type_id = 6001
    AND h.tran_client_date >= TIMESTAMP '2024-01-01' AND h.tran_client_date < TIMESTAMP '2025-01-01'
  GROUP BY 1
)
SELECT p.patron_id, p.organization_id, p.patron_code_id, coalesce(c.checkouts, 0) AS checkouts,
       c.last_checkout, coalesce(c.checkouts, 0) > 0 AS active
FROM patrons p LEFT JOIN c ON c.patron_id = p.patron_id
"""

# --------------------------------------------------------------------------
# Holds.


def _hold_events(t: LibraryTables, types) -> DataFrame:
    """``(hold_id, transaction_type_id, tran_client_date, ...)`` per hold
    event and hold id (subtype 233, non-NULL)."""
    v = event_values(t, types, codes.SUB_HOLD_REQUEST)
    return v.withColumnRenamed("value", "hold_id")


def hold_fill_times(t: LibraryTables) -> DataFrame:
    """When each hold was placed, when it was first filled, and the wait."""
    ev = _hold_events(t, [codes.HOLD_CREATED, codes.HOLD_HELD]).where(F.col("tran_client_date").isNotNull())
    placed = (ev.where(F.col("transaction_type_id") == codes.HOLD_CREATED)
              .groupBy("hold_id").agg(F.min("tran_client_date").alias("placed_at")))
    fills = ev.where(F.col("transaction_type_id") == codes.HOLD_HELD).select(
        "hold_id", F.col("tran_client_date").alias("_filled"))
    filled = (fills.join(placed, "hold_id").where(F.col("_filled") >= F.col("placed_at"))
              .groupBy("hold_id").agg(F.min("_filled").alias("filled_at")))
    wait = F.timestamp_diff("MICROSECOND", F.col("placed_at"), F.col("filled_at")) / F.lit(3600e6)
    return (placed.join(filled, "hold_id", "left")
            .select("hold_id", "placed_at", "filled_at", wait.cast("double").alias("wait_hours")))


def run_hold_fill_times(spark: SparkSession, root: str) -> DataFrame:
    return hold_fill_times(LibraryTables(spark, root))


HOLD_FILL_TIMES_SQL = """
WITH ev AS (
  SELECT d.num_value AS hold_id, h.transaction_type_id, h.tran_client_date
  FROM transaction_headers h
  JOIN transaction_details d ON d.transaction_id = h.transaction_id AND d.transaction_sub_type_id = 233
  WHERE d.num_value IS NOT NULL AND h.tran_client_date IS NOT NULL AND h.transaction_type_id IN (6005, 6006)
), placed AS (
  SELECT hold_id, min(tran_client_date) AS placed_at FROM ev WHERE transaction_type_id = 6005 GROUP BY 1
), filled AS (
  SELECT p.hold_id, min(e.tran_client_date) AS filled_at
  FROM placed p JOIN ev e ON e.hold_id = p.hold_id AND e.transaction_type_id = 6006
   AND e.tran_client_date >= p.placed_at
  GROUP BY 1
)
SELECT p.hold_id, p.placed_at, f.filled_at,
       CAST(epoch_us(f.filled_at) - epoch_us(p.placed_at) AS DOUBLE) / 3600e6 AS wait_hours
FROM placed p LEFT JOIN filled f USING (hold_id)
"""


def hold_ratio_report(t: LibraryTables, period: Period, ratio: float = 3) -> DataFrame:
    """Titles whose holds placed in the period reach ``ratio`` times their
    holdable copies: purchase suggestions."""
    d = decode_transactions(t, [codes.HOLD_CREATED], period=period,
                            required=[codes.SUB_BIB, codes.SUB_HOLD_REQUEST])
    holds = (d.where(F.col("value_233").isNotNull())
             .groupBy(F.col("value_36").alias("bibliographic_record_id"))
             .agg(F.count_distinct("value_233").alias("holds")))
    copies = t.item_records.where((F.col("holdable") == F.lit(True))
                                  & (F.col("record_status_id") == codes.RECORD_FINAL)
                                  & ~F.col("item_status_id").isin(list(codes.ITEM_LOST_WITHDRAWN)))
    copies = copies.groupBy(F.col("associated_bib_record_id").alias("bibliographic_record_id")).agg(
        F.count(F.lit(1)).alias("copies"))
    bibs = t.bib_records.select("bibliographic_record_id", "browse_title")
    out = holds.join(bibs, "bibliographic_record_id").join(copies, "bibliographic_record_id", "left")
    n_copies = F.coalesce(F.col("copies"), F.lit(0)).cast("bigint")
    return (out.where((F.col("holds") > 0) & (F.col("holds") >= F.lit(ratio) * n_copies))
            .select("bibliographic_record_id", "browse_title", "holds", n_copies.alias("copies")))


def run_hold_ratio_report(spark: SparkSession, root: str) -> DataFrame:
    return hold_ratio_report(LibraryTables(spark, root), Period("2024-07-01", "2025-01-01"))


HOLD_RATIO_REPORT_SQL = """
WITH holds AS (
  SELECT d36.num_value AS bibliographic_record_id, COUNT(DISTINCT d233.num_value) AS holds
  FROM transaction_headers h
  JOIN transaction_details d36 ON d36.transaction_id = h.transaction_id AND d36.transaction_sub_type_id = 36
  JOIN transaction_details d233 ON d233.transaction_id = h.transaction_id AND d233.transaction_sub_type_id = 233
  WHERE h.transaction_type_id = 6005 AND d233.num_value IS NOT NULL
    AND h.tran_client_date >= TIMESTAMP '2024-07-01' AND h.tran_client_date < TIMESTAMP '2025-01-01'
  GROUP BY 1
), copies AS (
  SELECT associated_bib_record_id AS bibliographic_record_id, COUNT(*) AS copies FROM item_records
  WHERE holdable AND record_status_id = 1 AND item_status_id NOT IN (7, 10, 11) GROUP BY 1
)
SELECT b.bibliographic_record_id, b.browse_title, h.holds, coalesce(c.copies, 0) AS copies
FROM holds h JOIN bib_records b USING (bibliographic_record_id)
LEFT JOIN copies c USING (bibliographic_record_id)
WHERE h.holds > 0 AND h.holds >= 3 * coalesce(c.copies, 0)
"""

# --------------------------------------------------------------------------
# ISBN duplicate clusters: connected components of the bib-ISBN graph.


def isbn_duplicate_clusters(t: LibraryTables) -> DataFrame:
    """Bibs linked directly or through chains of shared ISBNs, with the
    smallest bib id of their cluster and its size (clusters of two or more)."""
    comp = shared_key_components(isbn_entries(t).select(
        F.col("isbn").alias("key"), F.col("bibliographic_record_id").alias("node")).distinct())
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    return (comp.join(sizes.where(F.col("cluster_size") >= 2), "component")
            .select(F.col("node").alias("bibliographic_record_id"),
                    F.col("component").alias("cluster_id"), "cluster_size"))


def run_isbn_duplicate_clusters(spark: SparkSession, root: str) -> DataFrame:
    return isbn_duplicate_clusters(LibraryTables(spark, root))


ISBN_DUPLICATE_CLUSTERS_SQL = """
WITH RECURSIVE e AS (
  SELECT DISTINCT upper(regexp_extract(s.data, '\\S+')) AS isbn, t.bibliographic_record_id AS bib
  FROM bib_tags t JOIN bib_subfields s ON s.bibliographic_tag_id = t.bibliographic_tag_id
  WHERE t.tag_number = 20 AND s.subfield = 'a' AND regexp_matches(s.data, '\\S')
), pairs AS (
  SELECT DISTINCT a.bib AS x, b.bib AS y FROM e a JOIN e b ON a.isbn = b.isbn
), reach(x, y) AS (
  SELECT x, y FROM pairs
  UNION
  SELECT r.x, p.y FROM reach r JOIN pairs p ON p.x = r.y
)
SELECT x AS bibliographic_record_id, min(y) AS cluster_id, COUNT(DISTINCT y) AS cluster_size
FROM reach GROUP BY x HAVING COUNT(DISTINCT y) >= 2
"""

# --------------------------------------------------------------------------
# Hold no-show risk.


NOT_COLLECTED = (codes.HOLD_UNCLAIMED, codes.HOLD_EXPIRED, codes.HOLD_CANCELLED)


def hold_outcomes(t: LibraryTables, as_of: dt.datetime, shelf_days: int = 14) -> DataFrame:
    """Per hold id that reached the hold shelf (a 6006 event) before
    ``as_of - shelf_days``: the patron, the item, when it was held, and
    whether it ended without the patron collecting it: unclaimed, expired or
    cancelled after it was put on the shelf."""
    v = decode_transactions(t, [codes.HOLD_HELD, *NOT_COLLECTED],
                            required=[codes.SUB_HOLD_REQUEST],
                            optional=[codes.SUB_PATRON, codes.SUB_ITEM, codes.SUB_PICKUP_BRANCH])
    v = v.where(F.col("value_233").isNotNull() & F.col("tran_client_date").isNotNull()
                & (F.col("tran_client_date") < ts_lit(as_of)))
    held = F.col("transaction_type_id") == codes.HOLD_HELD
    per = v.groupBy(F.col("value_233").alias("hold_id")).agg(
        F.min(F.when(held, F.col("tran_client_date"))).alias("held_at"),
        F.max(F.when(held, F.col("value_6"))).alias("patron_id"),
        F.max(F.when(held, F.col("value_38"))).alias("item_record_id"),
        F.max(F.when(held, F.col("value_130"))).alias("pickup_branch_id"),
        F.max(F.when(~held, F.col("tran_client_date"))).alias("_ended"),
    ).withColumn("no_show", F.coalesce(F.col("_ended") >= F.col("held_at"), F.lit(False)).cast("int")).drop("_ended").where(F.col("held_at").isNotNull() & F.col("patron_id").isNotNull())
    cutoff = trailing_days(as_of, shelf_days).start
    return per.withColumn("resolved", (F.col("no_show") == 1) | (F.col("held_at") < ts_lit(cutoff)))


def hold_no_show_risk(t: LibraryTables, as_of: dt.datetime, shelf_days: int = 14,
                      prior_weight: float = 5.0) -> DataFrame:
    """Score holds now waiting on the hold shelf by the chance the patron
    never collects them.

    The score is an empirical-Bayes rate: the patron's past no-show rate over
    resolved holds, shrunk toward the rate of their patron code, which is
    itself shrunk toward the system rate, each with ``prior_weight`` pseudo
    holds.  Every step is a grouped count, so it scales with the log.
    """
    outcomes = hold_outcomes(t, as_of, shelf_days)
    people = t.patrons.select("patron_id", "patron_code_id")
    resolved = outcomes.where(F.col("resolved")).join(people, "patron_id")
    # The system rate is one number; it is computed once and inlined.
    base = resolved.agg(F.avg("no_show")).first()[0] or 0.0
    by_code = (resolved.groupBy("patron_code_id")
               .agg(F.count(F.lit(1)).alias("code_holds"), F.sum("no_show").alias("code_no_shows")))
    by_patron = (resolved.groupBy("patron_id")
                 .agg(F.count(F.lit(1)).alias("past_holds"), F.sum("no_show").alias("past_no_shows")))
    waiting = outcomes.where(~F.col("resolved")).join(people, "patron_id")
    w = F.lit(prior_weight)
    scored = (waiting.join(by_code, "patron_code_id", "left").join(by_patron, "patron_id", "left")
              .fillna(0, ["code_holds", "code_no_shows", "past_holds", "past_no_shows"])
              .withColumn("code_rate", (F.col("code_no_shows") + w * F.lit(float(base)))
                          / (F.col("code_holds") + w))
              .withColumn("no_show_risk",
                          (F.col("past_no_shows") + w * F.col("code_rate")) / (F.col("past_holds") + w)))
    return scored.select("hold_id", "patron_id", "patron_code_id", "item_record_id", "pickup_branch_id",
                         "held_at", F.col("past_holds").cast("bigint").alias("past_holds"),
                         F.col("past_no_shows").cast("bigint").alias("past_no_shows"),
                         F.col("no_show_risk").cast("double").alias("no_show_risk"))


def run_hold_no_show_risk(spark: SparkSession, root: str) -> DataFrame:
    return hold_no_show_risk(LibraryTables(spark, root), dt.datetime(2025, 1, 1))
