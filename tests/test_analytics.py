"""Analytics against brute-force or exact versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from shelfmark.operators import analytics
from shelfmark.plans.components import connected_components
from shelfmark.plans.decode import event_headers, event_values
from shelfmark.sources.tables import LibraryTables
from tests.builders import tables, ts


def _union_find(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_key = {}
    for k, n in edges:
        find(n)
        by_key.setdefault(k, []).append(n)
    for nodes in by_key.values():
        for n in nodes[1:]:
            a, b = find(nodes[0]), find(n)
            if a != b:
                parent[max(a, b)] = min(a, b)
    groups = {}
    for n in parent:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


@pytest.mark.parametrize("shape", ["random", "chain", "hub"])
def test_connected_components_match_union_find(spark, shape):
    rng = random.Random(7)
    if shape == "random":
        edges = [(rng.randint(0, 60), rng.randint(0, 120)) for _ in range(150)]
    elif shape == "chain":
        # A long path: key i links nodes i and i + 1, in shuffled id order.
        ids = list(range(1, 80))
        rng.shuffle(ids)
        edges = [(k, ids[k]) for k in range(78)] + [(k, ids[k + 1]) for k in range(78)]
    else:
        # One key shared by a third of all nodes, plus small pairs.
        edges = [(0, n) for n in range(0, 300, 3)] + [(n, n) for n in range(1, 300, 3)] + \
                [(n - 1, n) for n in range(2, 300, 3)]
    df = spark.createDataFrame(edges, "key long, node long")
    got = {r.node: r.component for r in connected_components(df).collect()}
    assert got == _union_find(edges)


def test_isbn_clusters_link_through_chains(spark):
    tags = [{"bibliographic_tag_id": n, "bibliographic_record_id": b, "tag_number": 20}
            for n, b in [(1, 5), (2, 3), (3, 3), (4, 9), (5, 11)]]
    subs = [{"bibliographic_tag_id": 1, "subfield": "a", "data": "111"},
            {"bibliographic_tag_id": 2, "subfield": "a", "data": "111 (pbk.)"},
            {"bibliographic_tag_id": 3, "subfield": "a", "data": "222"},
            {"bibliographic_tag_id": 4, "subfield": "a", "data": "222"},
            {"bibliographic_tag_id": 5, "subfield": "a", "data": "333"}]
    t = tables(spark, bib_tags=tags, bib_subfields=subs)
    got = sorted(tuple(r) for r in analytics.isbn_duplicate_clusters(t).collect())
    assert got == [(3, 3, 3), (5, 3, 3), (9, 3, 3)]


def test_approximate_borrowers_within_five_percent(spark, sf001):
    t = LibraryTables(spark, sf001)
    est = analytics.approx_distinct_borrowers(t)
    headers = event_headers(t, [6001]).where(F.col("tran_client_date").isNotNull())
    exact = (event_values(t, None, 6, headers=headers)
             .groupBy("organization_id", F.date_format("tran_client_date", "yyyy-MM").alias("month"))
             .agg(F.count_distinct("value").alias("exact")))
    joined = exact.join(est, ["organization_id", "month"], "full")
    rows = joined.collect()
    assert rows and all(r.exact is not None and r.borrowers_estimate is not None for r in rows)
    assert all(abs(r.borrowers_estimate - r.exact) <= 0.05 * r.exact for r in rows)


def test_loan_period_quantiles_within_rank_tolerance(spark, sf001):
    t = LibraryTables(spark, sf001)
    got = {r.organization_id: r for r in analytics.approx_loan_period_quantiles(t).collect()}
    periods = analytics.loan_periods(t).toPandas()
    for org, group in periods.groupby("organization_id"):
        values = sorted(group["days"])
        n = len(values)
        row = got[org]
        assert row.loans == n
        for q, v in ((0.5, row.p50_days), (0.9, row.p90_days)):
            lo, hi = values.index(v), n - 1 - values[::-1].index(v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_hold_fill_times_and_no_show_scores(spark):
    def ev(tid, kind, when, hold, patron=1, item=7):
        h = {"transaction_id": tid, "transaction_type_id": kind, "organization_id": 20, "staff_id": 1,
             "transaction_date": when, "tran_client_date": when}
        d = [{"transaction_id": tid, "transaction_sub_type_id": s, "num_value": v}
             for s, v in [(233, hold), (6, patron), (38, item)]]
        return h, d

    events = [ev(1, 6005, ts(2024, 1, 1), 100), ev(2, 6006, ts(2024, 1, 2), 100),
              ev(3, 6008, ts(2024, 1, 12), 100),
              ev(4, 6005, ts(2024, 2, 1), 200), ev(5, 6006, ts(2024, 2, 1, 6), 200),
              ev(6, 6005, ts(2024, 3, 1), 300),
              ev(7, 6006, ts(2024, 12, 28), 400, patron=1)]
    t = tables(spark, transaction_headers=[e[0] for e in events],
               transaction_details=[d for e in events for d in e[1]],
               patrons=[{"patron_id": 1, "organization_id": 20, "patron_code_id": 2, "record_status_id": 1,
                         "registration_date": ts(2020, 1, 1)}])
    fills = {r.hold_id: (r.filled_at, r.wait_hours) for r in analytics.hold_fill_times(t).collect()}
    assert fills == {100: (ts(2024, 1, 2), 24.0), 200: (ts(2024, 2, 1, 6), 6.0), 300: (None, None)}
    scores = analytics.hold_no_show_risk(t, dt.datetime(2025, 1, 1), prior_weight=1.0).collect()
    assert [(r.hold_id, r.past_holds, r.past_no_shows) for r in scores] == [(400, 2, 1)]
    # Brute force: base 1/2; code rate (1 + 0.5) / (2 + 1); patron rate (1 + 0.5) / (2 + 1).
    assert scores[0].no_show_risk == pytest.approx(0.5)


def test_no_show_score_ranks_habitual_no_shows_first(spark):
    # Made-up history: patrons 1-3 never collect held items, patrons 4-6 always do.
    headers, details, tid = [], [], 0

    def hold(hold_id, patron, when, unclaimed):
        nonlocal tid
        kinds = [(6006, when)] + ([(6008, when + dt.timedelta(days=8))] if unclaimed else [])
        for kind, at in kinds:
            tid += 1
            headers.append({"transaction_id": tid, "transaction_type_id": kind, "organization_id": 20,
                            "staff_id": 1, "transaction_date": at, "tran_client_date": at})
            details.extend({"transaction_id": tid, "transaction_sub_type_id": s, "num_value": v}
                           for s, v in [(233, hold_id), (6, patron), (38, 1000 + hold_id)])

    hold_id = 0
    for patron in range(1, 7):
        for k in range(6):
            hold_id += 1
            hold(hold_id, patron, ts(2024, 1 + k, 3), unclaimed=patron <= 3)
        hold_id += 1
        hold(hold_id, patron, ts(2024, 12, 28), unclaimed=False)  # still waiting on the shelf
    people = [{"patron_id": p, "organization_id": 20, "patron_code_id": 1, "record_status_id": 1,
               "registration_date": ts(2020, 1, 1)} for p in range(1, 7)]
    t = tables(spark, transaction_headers=headers, transaction_details=details, patrons=people)
    scores = {r.patron_id: r.no_show_risk for r in analytics.hold_no_show_risk(t, dt.datetime(2025, 1, 1)).collect()}
    assert sorted(scores) == [1, 2, 3, 4, 5, 6]
    assert min(scores[p] for p in (1, 2, 3)) > 0.5 > max(scores[p] for p in (4, 5, 6))
