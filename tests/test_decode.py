"""Widening the log: multiplicity, missing and NULL details, and agreement
with a brute-force join per subtype on random logs."""

from __future__ import annotations

import itertools
import random

import pytest

from pyspark.sql import functions as F

from shelfmark.functions.periods import Period
from shelfmark.plans import decode
from shelfmark.plans.decode import dealt_headers, decode_transactions
from tests.builders import tables, ts


def _brute_force(headers, details, types, required, optional, period):
    """One join per subtype over Python lists."""
    out = []
    for h in headers:
        if h["transaction_type_id"] not in types:
            continue
        c = h.get("tran_client_date")
        if period and (c is None or not (period.start <= c < period.end)):
            continue
        lists = []
        for s in required:
            vals = [d.get("num_value") for d in details
                    if d["transaction_id"] == h["transaction_id"] and d["transaction_sub_type_id"] == s]
            lists.append(vals)
        for s in optional:
            vals = [d.get("num_value") for d in details
                    if d["transaction_id"] == h["transaction_id"] and d["transaction_sub_type_id"] == s]
            lists.append(vals or [None])
        for combo in itertools.product(*lists):
            out.append((h["transaction_id"], *combo))
    return sorted(out, key=repr)


def _spark_rows(df, required, optional):
    cols = ["transaction_id"] + [f"value_{s}" for s in [*required, *optional]]
    return sorted((tuple(r) for r in df.select(*cols).collect()), key=repr)


def test_missing_null_and_repeated_details(spark):
    headers = [
        {"transaction_id": 1, "transaction_type_id": 6001, "organization_id": 20, "staff_id": 1,
         "transaction_date": ts(2024, 7, 1), "tran_client_date": ts(2024, 7, 1)},
        {"transaction_id": 2, "transaction_type_id": 6001, "organization_id": 20, "staff_id": 1,
         "transaction_date": ts(2024, 7, 2), "tran_client_date": ts(2024, 7, 2)},
        {"transaction_id": 3, "transaction_type_id": 6001, "organization_id": 20, "staff_id": 1,
         "transaction_date": ts(2024, 7, 3), "tran_client_date": ts(2024, 7, 3)},
        {"transaction_id": 4, "transaction_type_id": 6001, "organization_id": 20, "staff_id": 1,
         "transaction_date": ts(2024, 7, 4), "tran_client_date": None},
    ]
    details = [
        # event 1: patron, item twice (an exact repeat), no patron code
        {"transaction_id": 1, "transaction_sub_type_id": 6, "num_value": 100},
        {"transaction_id": 1, "transaction_sub_type_id": 38, "num_value": 500},
        {"transaction_id": 1, "transaction_sub_type_id": 38, "num_value": 500},
        # event 2: item detail present with a NULL value, patron code present
        {"transaction_id": 2, "transaction_sub_type_id": 6, "num_value": 101},
        {"transaction_id": 2, "transaction_sub_type_id": 38, "num_value": None},
        {"transaction_id": 2, "transaction_sub_type_id": 7, "num_value": 3},
        # event 3: lacks the required item detail
        {"transaction_id": 3, "transaction_sub_type_id": 6, "num_value": 102},
        # event 4: NULL client date
        {"transaction_id": 4, "transaction_sub_type_id": 6, "num_value": 103},
        {"transaction_id": 4, "transaction_sub_type_id": 38, "num_value": 503},
    ]
    t = tables(spark, transaction_headers=headers, transaction_details=details)
    period = Period("2024-07-01", "2024-08-01")
    d = decode_transactions(t, [6001], required=[6, 38], optional=[7], period=period)
    assert _spark_rows(d, [6, 38], [7]) == sorted(
        [(1, 100, 500, None), (1, 100, 500, None), (2, 101, None, 3)], key=repr)
    everything = decode_transactions(t, [6001], required=[6, 38], optional=[7])
    assert (4, 103, 503, None) in _spark_rows(everything, [6, 38], [7])


def test_only_optional_subtypes_keep_bare_events(spark):
    headers = [{"transaction_id": 9, "transaction_type_id": 2003, "organization_id": 20, "staff_id": 1,
                "transaction_date": ts(2024, 1, 1), "tran_client_date": ts(2024, 1, 1)}]
    t = tables(spark, transaction_headers=headers)
    d = decode_transactions(t, [2003], optional=[315])
    assert _spark_rows(d, [], [315]) == [(9, None)]


@pytest.mark.parametrize("seed", range(4))
def test_matches_a_join_per_subtype_on_random_logs(spark, seed):
    rng = random.Random(seed)
    headers, details = [], []
    for tid in range(1, 40):
        client = None if rng.random() < 0.1 else ts(2024, rng.randint(1, 12), rng.randint(1, 28))
        headers.append({"transaction_id": tid, "transaction_type_id": rng.choice([6001, 6001, 6002]),
                        "organization_id": rng.choice([20, 21]), "staff_id": 1,
                        "transaction_date": ts(2024, 12, 31), "tran_client_date": client})
        for sub in (6, 38, 7, 60):
            for _ in range(rng.choice([0, 1, 1, 1, 2])):
                value = None if rng.random() < 0.1 else rng.randint(1, 5)
                details.append({"transaction_id": tid, "transaction_sub_type_id": sub, "num_value": value})
    # Details of an event that has no header are ignored.
    details.append({"transaction_id": 999, "transaction_sub_type_id": 6, "num_value": 1})
    t = tables(spark, transaction_headers=headers, transaction_details=details)
    period = Period("2024-03-01", "2024-10-01")
    for req, opt, per in [([6, 38], [7, 60], period), ([38], [], None), ([6, 7, 60], [38], period)]:
        got = _spark_rows(decode_transactions(t, [6001], required=req, optional=opt, period=per), req, opt)
        assert got == _brute_force(headers, details, {6001}, req, opt, per)


def test_a_large_group_of_copies_keeps_its_multiplicity(spark):
    headers = [{"transaction_id": 1, "transaction_type_id": 6001, "organization_id": 20, "staff_id": 1,
                "transaction_date": ts(2024, 7, 1), "tran_client_date": ts(2024, 7, 1)}]
    details = ([{"transaction_id": 1, "transaction_sub_type_id": 38, "num_value": 5}] * 300
               + [{"transaction_id": 1, "transaction_sub_type_id": 6, "num_value": 9}] * 2
               + [{"transaction_id": 1, "transaction_sub_type_id": 6, "num_value": None}])
    t = tables(spark, transaction_headers=headers, transaction_details=details)
    d = decode_transactions(t, [6001], required=[6, 38], optional=[7])
    counts = {(r.value_6, r.value_38, r.value_7): r["count"]
              for r in d.groupBy("value_6", "value_38", "value_7").count().collect()}
    assert counts == {(9, 5, None): 600, (None, 5, None): 300}


def test_network_and_local_checkouts_are_disjoint_for_single_type_events(spark, sf001):
    from pyspark.sql import functions as F

    from shelfmark.operators import circulation
    from shelfmark.sources.tables import LibraryTables

    t = LibraryTables(spark, sf001)
    period = Period("2024-07-01", "2025-01-01")
    single = (t.transaction_details.where(F.col("transaction_sub_type_id") == 145)
              .groupBy("transaction_id").agg(F.count_distinct("num_value").alias("n"))
              .where(F.col("n") == 1).select("transaction_id"))
    net = circulation.network_checkouts(t, period).select("transaction_id").join(single, "transaction_id", "left_semi")
    loc = circulation.local_checkouts(t, period).select("transaction_id").join(single, "transaction_id", "left_semi")
    assert net.count() > 0 and loc.count() > 0
    assert net.intersect(loc).count() == 0


@pytest.fixture
def large_log(spark, monkeypatch):
    """600 events with a patron and an item each, joined by shuffle, 20 a task."""
    monkeypatch.setattr(decode, "EVENTS_PER_TASK", 20)
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    headers = [{"transaction_id": i, "transaction_type_id": 6001, "organization_id": 20, "staff_id": 1,
                "transaction_date": ts(2024, 7, 1)} for i in range(600)]
    details = [{"transaction_id": i, "transaction_sub_type_id": s, "num_value": i} for i in range(600) for s in (6, 38)]
    yield tables(spark, transaction_headers=headers, transaction_details=details)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def _most_rows_in_a_task(df):
    return df.groupBy(F.spark_partition_id().alias("task")).count().agg(F.max("count")).first()[0]


def test_each_task_joins_a_bounded_number_of_events(large_log):
    headers = dealt_headers(large_log, large_log.transaction_headers)
    joined = headers.join(large_log.transaction_details, "transaction_id")
    assert joined.count() == 1200
    assert _most_rows_in_a_task(joined) < 100


def test_each_task_widens_a_bounded_number_of_events(large_log):
    wide = decode_transactions(large_log, [6001], required=[6, 38])
    assert wide.count() == 600
    assert _most_rows_in_a_task(wide) < 50
