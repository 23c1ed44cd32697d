"""Planning and advice from the log: reading suggestions, expected checkouts,
space for returns, patrons who stay, and copies for waiting holds.
"""

from __future__ import annotations

import datetime as dt

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfmark.functions import codes
from shelfmark.functions.periods import add_months, month_start, ts_lit
from shelfmark.plans.decode import event_details, event_headers
from shelfmark.sources.tables import LibraryTables

# --------------------------------------------------------------------------
# Reading suggestions.


def borrowed_titles(t: LibraryTables) -> DataFrame:
    """Distinct ``(patron_id, bib)`` over all checkouts of items and titles that
    still exist."""
    value = lambda sub, name: event_details(t, [sub]).where(F.col("num_value").isNotNull()).select(
        "transaction_id", F.col("num_value").alias(name))
    checkouts = event_headers(t, [codes.CHECKOUT]).select("transaction_id")
    bibs = t.bib_records.select(F.col("bibliographic_record_id").alias("bib"))
    items = (t.item_records.select("item_record_id", F.col("associated_bib_record_id").alias("bib"))
             .join(bibs, "bib", "left_semi"))
    return (checkouts.join(value(codes.SUB_PATRON, "patron_id"), "transaction_id").join(value(codes.SUB_ITEM, "item_record_id"), "transaction_id")
            .join(items, "item_record_id").select("patron_id", "bib").distinct())


def shared_borrowers(borrowed: DataFrame, block: int = 1000) -> DataFrame:
    """``(bib_1, bib_2, shared_borrowers)`` with ``bib_1 < bib_2``, from
    distinct ``(patron_id, bib)``.

    A patron of n titles adds n * n / 2 pairs, so the titles of heavy borrowers
    are split into blocks of about ``block``; each block meets all of the
    patron's titles in a task of its own, and pairs are counted there before
    they are shuffled.
    """
    heavy = (borrowed.groupBy("patron_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"))
             .where(F.col("blocks") > 1))
    blocks = F.coalesce("blocks", F.lit(1))
    spread = borrowed.join(heavy, "patron_id", "left")
    one = spread.select("patron_id", F.pmod(F.xxhash64("bib"), blocks).cast("int").alias("block"), F.col("bib").alias("bib_1"))
    other = spread.select("patron_id", F.explode(F.sequence(F.lit(0), blocks - 1)).alias("block"), F.col("bib").alias("bib_2"))
    return (one.join(other, ["patron_id", "block"]).where(F.col("bib_1") < F.col("bib_2"))
            .groupBy("bib_1", "bib_2").agg(F.count(F.lit(1)).alias("shared_borrowers")))


def also_borrowed_titles(t: LibraryTables, suggestions: int = 10) -> DataFrame:
    """For each title the other titles that most of its borrowers borrowed too,
    ties going to the smaller bib id."""
    pairs = shared_borrowers(borrowed_titles(t))
    both = pairs.select("shared_borrowers", F.explode(F.array(
        F.struct(F.col("bib_1").alias("bib"), F.col("bib_2").alias("other")),
        F.struct(F.col("bib_2").alias("bib"), F.col("bib_1").alias("other")))).alias("p")).select("p.*", "shared_borrowers")
    # The rank filter also runs before the shuffle, so a task sends at most
    # ten candidates for a title.
    best = Window.partitionBy("bib").orderBy(F.desc("shared_borrowers"), "other")
    top = both.withColumn("position", F.row_number().over(best)).where(F.col("position") <= suggestions)
    titles = t.bib_records.select(F.col("bibliographic_record_id").alias("other"), F.col("browse_title").alias("suggested_title"))
    return top.join(titles, "other").select(
        F.col("bib").alias("bibliographic_record_id"), "position", F.col("other").alias("suggested_bib_id"), "suggested_title", "shared_borrowers")


def run_also_borrowed_titles(spark: SparkSession, root: str) -> DataFrame:
    return also_borrowed_titles(LibraryTables(spark, root))


ALSO_BORROWED_TITLES_SQL = """
WITH b AS (
  SELECT DISTINCT p.num_value AS patron_id, i.associated_bib_record_id AS bib
  FROM transaction_headers h
  JOIN transaction_details p ON p.transaction_id = h.transaction_id AND p.transaction_sub_type_id = 6
  JOIN transaction_details d ON d.transaction_id = h.transaction_id AND d.transaction_sub_type_id = 38
  JOIN item_records i ON i.item_record_id = d.num_value
  WHERE h.transaction_type_id = 6001 AND p.num_value IS NOT NULL
    AND i.associated_bib_record_id IN (SELECT bibliographic_record_id FROM bib_records)
), pairs AS (
  SELECT x.bib, y.bib AS other, COUNT(*) AS n FROM b x JOIN b y ON x.patron_id = y.patron_id AND x.bib <> y.bib GROUP BY 1, 2
), ranked AS (SELECT *, row_number() OVER (PARTITION BY bib ORDER BY n DESC, other) AS position FROM pairs)
SELECT r.bib AS bibliographic_record_id, r.position, r.other AS suggested_bib_id, b.browse_title AS suggested_title,
       r.n AS shared_borrowers
FROM ranked r JOIN bib_records b ON b.bibliographic_record_id = r.other WHERE r.position <= 10
"""

# --------------------------------------------------------------------------
# Expected checkouts.


def branch_checkout_forecast(t: LibraryTables, as_of: dt.datetime | str, months: int = 6, years: int = 3,
                             prior: float = 2000.0) -> DataFrame:
    """``(organization_id, month, forecast)``: expected checkouts of each
    organization in the months from ``as_of``, the first of a month.

    The forecast is the monthly average of the last twelve months times the
    season of the month.  A season is the month's share of a year's checkouts
    over the last ``years`` whole years: the organization's own share as far as
    its history is large, else that of all organizations, which counts as much
    as ``prior`` checkouts.  A history of under a year has no seasons.  Only
    events before ``as_of`` are read.
    """
    as_of = dt.datetime.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    if as_of != month_start(as_of):
        raise ValueError(f"not the first of a month: {as_of}")
    now = as_of.year * 12 + as_of.month - 1
    history = event_headers(t, [codes.CHECKOUT]).where(F.col("tran_client_date") < ts_lit(as_of))
    index = F.year("tran_client_date") * 12 + F.month("tran_client_date") - 1
    counts = history.groupBy("organization_id", index.alias("index")).agg(F.count(F.lit(1)).alias("n"))
    first = history.agg(F.min("tran_client_date")).first()[0]
    known = now - (first.year * 12 + first.month - 1) if first else 1
    recent, whole = min(12, known), 12 * min(years, known // 12)
    coming = F.explode(F.array(*[F.struct(F.lit(f"{add_months(as_of, i):%Y-%m}").alias("month"), F.lit((now + i) % 12).alias("season"))
                                 for i in range(months)])).alias("coming")
    levels = (counts.groupBy("organization_id")
              .agg((F.sum(F.when(F.col("index") >= now - recent, F.col("n")).otherwise(0)) / recent).alias("level"),
                   F.sum(F.when(F.col("index") >= now - whole, F.col("n")).otherwise(0)).alias("total"))
              .select("*", coming).select("organization_id", "level", "total", "coming.*"))
    if not whole:
        return levels.select("organization_id", "month", F.col("level").alias("forecast"))
    seasons = counts.where(F.col("index") >= now - whole).groupBy("organization_id", (F.col("index") % 12).alias("season")).agg(F.sum("n").alias("own"))
    common = seasons.groupBy("season").agg(F.sum("own").alias("everywhere"))
    shares = common.withColumn("usual", F.col("everywhere") / F.sum("everywhere").over(Window.partitionBy()))
    share = (F.coalesce("own", F.lit(0)) + prior * F.coalesce("usual", F.lit(0.0))) / (F.col("total") + prior)
    return (levels.join(shares, "season", "left").join(seasons, ["organization_id", "season"], "left")
            .select("organization_id", "month", (F.col("level") * 12 * share).alias("forecast")))


def run_branch_checkout_forecast(spark: SparkSession, root: str) -> DataFrame:
    return branch_checkout_forecast(LibraryTables(spark, root), "2024-07-01")

# --------------------------------------------------------------------------
# Space for returns.


def branch_peak_loans(t: LibraryTables) -> DataFrame:
    """``(organization_id, most_on_loan, reached_at)``: the largest number of an
    organization's loans running at one moment, and the first such moment.

    A loan ends at its item's next checkout or check-in anywhere.  Loans are
    reduced to changes per moment, then summed up day by day; a day's running
    sum starts from the total of the days before, so the busiest branch is
    spread over as many tasks as it has days.
    """
    items = (event_details(t, [codes.SUB_ITEM]).where(F.col("num_value").isNotNull())
             .select("transaction_id", F.col("num_value").alias("item")).distinct())
    events = (event_headers(t, [codes.CHECKOUT, codes.CHECKIN]).where(F.col("tran_client_date").isNotNull())
              .select("transaction_id", "transaction_type_id", "organization_id", F.col("tran_client_date").alias("at"))
              .join(items, "transaction_id"))
    until = F.lead("at").over(Window.partitionBy("item").orderBy("at", "transaction_id"))
    loans = events.withColumn("until", until).where(F.col("transaction_type_id") == codes.CHECKOUT)
    moments = (loans.select("organization_id", F.explode(F.array(
        F.struct("at", F.lit(1).alias("change")), F.struct(F.col("until").alias("at"), F.lit(-1).alias("change")))).alias("c"))
        .where(F.col("c.at").isNotNull()).groupBy("organization_id", F.col("c.at").alias("at")).agg(F.sum("c.change").alias("change"))
        .withColumn("day", F.to_date("at")))
    days = moments.groupBy("organization_id", "day").agg(F.sum("change").alias("net"))
    before = F.sum("net").over(Window.partitionBy("organization_id").orderBy("day")) - F.col("net")
    running = F.sum("change").over(Window.partitionBy("organization_id", "day").orderBy("at"))
    on_loan = (moments.withColumn("running", running).join(days.select("organization_id", "day", before.alias("before")), ["organization_id", "day"])
               .select("organization_id", "at", (F.col("before") + F.col("running")).alias("on_loan")))
    best = on_loan.groupBy("organization_id").agg(F.min(F.struct(-F.col("on_loan"), "at")).alias("best"))
    return (best.select("organization_id", (-F.col("best.col1")).alias("most_on_loan"), F.col("best.at").alias("reached_at"))
            .where(F.col("most_on_loan") > 0))


def run_branch_peak_loans(spark: SparkSession, root: str) -> DataFrame:
    return branch_peak_loans(LibraryTables(spark, root))


BRANCH_PEAK_LOANS_SQL = """
WITH e AS (
  SELECT DISTINCT h.transaction_id, h.transaction_type_id AS kind, h.organization_id, h.tran_client_date AS moment,
         d.num_value AS item
  FROM transaction_headers h JOIN transaction_details d ON d.transaction_id = h.transaction_id
  WHERE h.transaction_type_id IN (6001, 6002) AND h.tran_client_date IS NOT NULL
    AND d.transaction_sub_type_id = 38 AND d.num_value IS NOT NULL
), l AS (
  SELECT *, lead(moment) OVER (PARTITION BY item ORDER BY moment, transaction_id) AS until FROM e
), c AS (
  SELECT organization_id, moment, 1 AS change FROM l WHERE kind = 6001
  UNION ALL
  SELECT organization_id, until, -1 FROM l WHERE kind = 6001 AND until IS NOT NULL
), m AS (SELECT organization_id, moment, SUM(change) AS change FROM c GROUP BY 1, 2),
r AS (SELECT organization_id, moment, SUM(change) OVER (PARTITION BY organization_id ORDER BY moment) AS n FROM m)
SELECT organization_id, CAST(MAX(n) AS BIGINT) AS most_on_loan, first(moment ORDER BY n DESC, moment) AS reached_at
FROM r GROUP BY 1 HAVING MAX(n) > 0
"""

# --------------------------------------------------------------------------
# Patrons who stay.


def patron_retention(t: LibraryTables) -> DataFrame:
    """How many patrons of each registration quarter borrowed in the quarters
    from then on: ``(cohort, quarters_since, active_patrons, cohort_patrons,
    share)``.  Patrons are counted per quarter before they meet the log's other
    quarters, so repeated checkouts cost one row each."""
    quarter = lambda c: F.year(c) * 4 + F.quarter(c) - 1
    registered = t.patrons.select("patron_id", quarter("registration_date").alias("cohort")).distinct()
    borrowers = (event_details(t, [codes.SUB_PATRON]).where(F.col("num_value").isNotNull())
                 .select("transaction_id", F.col("num_value").alias("patron_id")))
    active = (event_headers(t, [codes.CHECKOUT]).where(F.col("tran_client_date").isNotNull())
              .select("transaction_id", quarter("tran_client_date").alias("active")).join(borrowers, "transaction_id")
              .select("patron_id", "active").distinct())
    since = F.col("active") - F.col("cohort")
    counts = (active.join(registered, "patron_id").where(since >= 0).groupBy("cohort", since.alias("quarters_since"))
              .agg(F.count(F.lit(1)).alias("active_patrons")))
    sizes = registered.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_patrons"))
    label = F.format_string("%d-Q%d", F.floor(F.col("cohort") / 4), F.col("cohort") % 4 + 1)
    return (counts.join(sizes, "cohort").select(
        label.alias("cohort"), "quarters_since", "active_patrons", "cohort_patrons",
        (F.col("active_patrons") / F.col("cohort_patrons")).alias("share")))


def run_patron_retention(spark: SparkSession, root: str) -> DataFrame:
    return patron_retention(LibraryTables(spark, root))


PATRON_RETENTION_SQL = """
WITH p AS (SELECT DISTINCT patron_id, year(registration_date) * 4 + quarter(registration_date) - 1 AS q FROM patrons),
sizes AS (SELECT q, COUNT(*) AS n FROM p GROUP BY 1),
a AS (
  SELECT DISTINCT d.num_value AS patron_id, year(h.tran_client_date) * 4 + quarter(h.tran_client_date) - 1 AS q
  FROM transaction_headers h JOIN transaction_details d ON d.transaction_id = h.transaction_id
  WHERE h.transaction_type_id = 6001 AND h.tran_client_date IS NOT NULL AND d.transaction_sub_type_id = 6
)
SELECT (p.q // 4) || '-Q' || (p.q % 4 + 1) AS cohort, a.q - p.q AS quarters_since, COUNT(*) AS active_patrons,
       any_value(s.n) AS cohort_patrons, COUNT(*) / any_value(s.n) AS share
FROM a JOIN p USING (patron_id) JOIN sizes s ON s.q = p.q WHERE a.q >= p.q GROUP BY p.q, a.q
"""

# --------------------------------------------------------------------------
# Copies for waiting holds.


def waiting_holds(t: LibraryTables) -> DataFrame:
    """``(hold_id, since, bib, pickup_branch_id)``: holds whose latest event is
    their creation or leaves them pending, with the date of the first event and
    the latest one's title and pickup branch."""
    sub = F.col("transaction_sub_type_id")
    least = lambda s: F.min(F.when(sub == s, F.col("num_value")))
    logged = (event_details(t, [codes.SUB_HOLD_REQUEST, codes.SUB_BIB, codes.SUB_PICKUP_BRANCH]).groupBy("transaction_id")
              .agg(F.collect_set(F.when(sub == codes.SUB_HOLD_REQUEST, F.col("num_value"))).alias("holds"),
                   least(codes.SUB_BIB).alias("bib"), least(codes.SUB_PICKUP_BRANCH).alias("pickup_branch_id")))
    events = (event_headers(t, [*codes.HOLD_EVENTS, codes.HOLD_TRANSFERRED]).where(F.col("tran_client_date").isNotNull())
              .select("transaction_id", "transaction_type_id", F.col("tran_client_date").alias("at"))
              .join(logged, "transaction_id").select("*", F.explode("holds").alias("hold_id")))
    holds = events.groupBy("hold_id").agg(
        F.min("at").alias("since"), F.max(F.struct("at", "transaction_id", "transaction_type_id", "bib", "pickup_branch_id")).alias("last"))
    return (holds.where(F.col("last.transaction_type_id").isin(codes.HOLD_CREATED, codes.HOLD_PENDING)
                        & F.col("last.bib").isNotNull() & F.col("last.pickup_branch_id").isNotNull())
            .select("hold_id", "since", "last.bib", "last.pickup_branch_id"))


ROUTED = ("hold_id bigint, bibliographic_record_id bigint, pickup_branch_id bigint, item_record_id bigint, "
          "assigned_branch_id int")


def _give_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serve a stream of titles, each with its free copies before its holds in
    the order of their turn."""
    kinds = [pa.int64()] * 4 + [pa.int32()]
    title, free = None, {}
    for batch in batches:
        served = []
        for bib, hold_id, pickup, item, branch, routes in zip(*(c.to_pylist() for c in batch.columns)):
            if bib != title:
                title, free = bib, {}
            if hold_id is None:
                free.setdefault(branch, []).append(item)  # largest item id first
                continue
            best = None
            for route in routes or ():
                if best and route["sequence"] > best[0]:
                    break
                if free.get(route["responder"]):
                    found = (route["sequence"], free[route["responder"]][-1], route["responder"])
                    best = min(best, found) if best else found
            if best:
                free[best[2]].pop()
            served.append((hold_id, bib, pickup, best and best[1], best and best[2]))
        columns = zip(*served) if served else [[]] * len(kinds)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [c.split()[0] for c in ROUTED.split(", ")])


def route_waiting_holds(t: LibraryTables) -> DataFrame:
    """Every waiting hold with the free copy that it gets, if any.

    Holds of a title are served by the date of their first event.  Each takes,
    among the copies left, the one whose branch comes first in the pickup
    branch's primary order, then the one with the smallest item id.  Titles are
    independent: each streams through one task in the order of its holds, which
    remembers the title's free copies only.
    """
    holds = waiting_holds(t)
    routes = (t.hold_routing_sequences.where(F.col("primary_secondary_flag") == 1)
              .groupBy(F.col("requester_branch_id").cast("bigint").alias("pickup_branch_id"))
              .agg(F.array_sort(F.collect_set(F.struct("sequence", F.col("responder_branch_id").alias("responder")))).alias("routes")))
    copies = (t.item_records.where((F.col("item_status_id") == codes.ITEM_IN) & (F.col("record_status_id") == codes.RECORD_FINAL) & F.col("holdable"))
              .select(F.col("associated_bib_record_id").alias("bib"), F.col("item_record_id").alias("item"), F.col("assigned_branch_id").alias("branch"))
              .distinct().join(holds.select("bib"), "bib", "left_semi"))
    turns = (holds.join(routes, "pickup_branch_id", "left").unionByName(copies, allowMissingColumns=True)
             .repartition("bib").sortWithinPartitions("bib", F.col("since").asc_nulls_first(), F.desc("item"), "hold_id"))
    return turns.select("bib", "hold_id", "pickup_branch_id", "item", "branch", "routes").mapInArrow(_give_copies, ROUTED)


def run_route_waiting_holds(spark: SparkSession, root: str) -> DataFrame:
    return route_waiting_holds(LibraryTables(spark, root))
