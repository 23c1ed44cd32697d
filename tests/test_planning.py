"""Planning reports beyond their SQL statements."""

from __future__ import annotations

import itertools
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from shelfmark.operators.planning import branch_checkout_forecast, route_waiting_holds, shared_borrowers, waiting_holds
from shelfmark.plans.decode import event_headers
from shelfmark.sources.tables import LibraryTables
from tests.builders import tables, ts


@pytest.mark.parametrize("block", [1, 7, 1000])
def test_heavy_borrowers_are_counted_completely(spark, block):
    rng = random.Random(9)
    borrowed = {(p, rng.randrange(60)) for p in range(20) for _ in range(50 if p < 2 else 6)}
    found = shared_borrowers(spark.createDataFrame(sorted(borrowed), "patron_id bigint, bib bigint"), block).collect()
    titles = defaultdict(set)
    for patron, bib in borrowed:
        titles[patron].add(bib)
    expected = Counter(pair for held in titles.values() for pair in itertools.combinations(sorted(held), 2))
    assert {(r.bib_1, r.bib_2): r.shared_borrowers for r in found} == expected


def test_forecast_beats_last_year_and_ignores_later_events(spark, sf001):
    t = LibraryTables(spark, sf001)
    forecast = {(r.organization_id, r.month): r.forecast for r in branch_checkout_forecast(t, "2024-07-01").collect()}
    actual = {(r.organization_id, r.month): r["count"] for r in event_headers(t, [6001]).groupBy(
        "organization_id", F.date_format("tran_client_date", "yyyy-MM").alias("month")).count().collect()}
    error = lambda expected: sum(abs(expected(o, m) - actual.get((o, m), 0)) for o, m in forecast)
    assert error(lambda o, m: forecast[o, m]) < error(lambda o, m: actual.get((o, f"2023{m[4:]}"), 0))
    assert min(forecast.values()) >= 0
    earlier = t.with_tables(transaction_headers=t.transaction_headers.where("tran_client_date < '2024-07-01'"))
    assert forecast == pytest.approx({(r.organization_id, r.month): r.forecast
                                      for r in branch_checkout_forecast(earlier, "2024-07-01").collect()})


def test_forecast_of_a_short_history_and_of_none(spark):
    rows = [{"transaction_id": i, "transaction_type_id": 6001, "organization_id": 3, "tran_client_date": ts(2024, 4 + i % 3, 5)}
            for i in range(12)]
    found = branch_checkout_forecast(tables(spark, transaction_headers=rows), "2024-07-01", months=2).collect()
    assert [tuple(r) for r in found] == [(3, "2024-07", 4.0), (3, "2024-08", 4.0)]
    assert branch_checkout_forecast(tables(spark), "2024-07-01").count() == 0
    with pytest.raises(ValueError):
        branch_checkout_forecast(tables(spark), "2024-07-02")


def test_every_hold_takes_the_best_copy_left(spark, sf001):
    t = LibraryTables(spark, sf001)
    rank = {}
    for r in t.hold_routing_sequences.where("primary_secondary_flag = 1").collect():
        key = r.requester_branch_id, r.responder_branch_id
        rank[key] = min(r.sequence, rank.get(key, r.sequence))
    free = defaultdict(dict)
    for r in t.item_records.where("item_status_id = 1 AND record_status_id = 1 AND holdable").collect():
        free[r.associated_bib_record_id][r.item_record_id] = r.assigned_branch_id
    expected = set()
    for h in sorted(waiting_holds(t).collect(), key=lambda h: (h.since, h.hold_id)):
        copies = free[h.bib]
        choice = min(((rank[h.pickup_branch_id, b], i) for i, b in copies.items() if (h.pickup_branch_id, b) in rank), default=(None, None))[1]
        expected.add((h.hold_id, h.bib, h.pickup_branch_id, choice, copies.pop(choice, None)))
    found = [tuple(r) for r in route_waiting_holds(t).collect()]
    assert set(found) == expected and len(found) == len(expected)


def test_waiting_holds_follow_their_latest_event(spark):
    events = [(1, 6005, 3), (2, 6006, 4), (3, 6010, 5), (4, 6005, 1), (5, 6010, None), (6, 6005, 2)]
    headers = [{"transaction_id": i, "transaction_type_id": kind, "tran_client_date": day and ts(2024, 5, day)} for i, kind, day in events]
    values = {1: (7, 40, 3), 2: (7, 40, 3), 3: (7, 41, 4), 4: (8, 40, None), 5: (9, 40, 3), 6: (10, 42, 3)}
    details = [{"transaction_id": i, "transaction_sub_type_id": sub, "num_value": v}
               for i, held in values.items() for sub, v in zip((233, 36, 130), held) for _ in range(2)]
    found = {tuple(r) for r in waiting_holds(tables(spark, transaction_headers=headers, transaction_details=details)).collect()}
    assert found == {(7, ts(2024, 5, 3), 41, 4), (10, ts(2024, 5, 2), 42, 3)}
