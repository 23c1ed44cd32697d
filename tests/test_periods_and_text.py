"""Period bounds and text matching rules."""

from __future__ import annotations

import datetime as dt
import decimal

import pytest

from shelfmark.functions.periods import (
    Period,
    add_months,
    previous_half_year,
    previous_month,
    trailing_months,
)
from shelfmark.plans import copies
from shelfmark.functions.text import isbn_key, like_ci, like_to_regex, us_currency

D = dt.datetime


@pytest.mark.parametrize("as_of, start, end", [
    (D(2025, 1, 6), D(2024, 12, 1), D(2025, 1, 1)),
    (D(2024, 3, 31, 23, 59), D(2024, 2, 1), D(2024, 3, 1)),
    (D(2024, 7, 1), D(2024, 6, 1), D(2024, 7, 1)),
])
def test_previous_month(as_of, start, end):
    p = previous_month(as_of)
    assert (p.start, p.end) == (start, end)


@pytest.mark.parametrize("as_of, start, end", [
    (D(2025, 1, 6), D(2024, 7, 1), D(2025, 1, 1)),
    (D(2024, 6, 30), D(2023, 7, 1), D(2024, 1, 1)),
    (D(2024, 7, 1), D(2024, 1, 1), D(2024, 7, 1)),
    (D(2024, 12, 31), D(2024, 1, 1), D(2024, 7, 1)),
])
def test_previous_half_year(as_of, start, end):
    p = previous_half_year(as_of)
    assert (p.start, p.end) == (start, end)
    assert p.month_labels() == (f"{start:%Y%m}", f"{(end - dt.timedelta(days=1)):%Y%m}")


def test_month_arithmetic_clamps_to_month_end():
    assert add_months(D(2024, 3, 31), -1) == D(2024, 2, 29)
    assert add_months(D(2023, 3, 31), -1) == D(2023, 2, 28)
    assert add_months(D(2024, 1, 31), 1) == D(2024, 2, 29)
    assert trailing_months(D(2025, 1, 6), 2).start == D(2024, 11, 6)


def test_inverted_period_is_rejected():
    with pytest.raises(ValueError):
        Period("2024-07-01", "2024-06-01")


def test_adjacent_periods_neither_overlap_nor_gap(spark):
    rows = [(D(2024, 6, 30, 23, 59, 59, 999999),), (D(2024, 7, 1),), (D(2024, 7, 31, 23, 59, 59, 999999),),
            (D(2024, 8, 1),)]
    df = spark.createDataFrame(rows, "ts timestamp_ntz")
    july, august = Period("2024-07-01", "2024-08-01"), Period("2024-08-01", "2024-09-01")
    got = df.select(july.contains("ts").alias("j"), august.contains("ts").alias("a")).collect()
    assert [(r.j, r.a) for r in got] == [(False, False), (True, False), (True, False), (False, True)]


def test_like_with_character_classes(spark):
    df = spark.createDataFrame([("E 13x",), ("e 13x",), ("E 12x",), (None,)], "c string")
    got = [r.m for r in df.select(like_ci("c", "E [0-9][3-6]%", classes=True).alias("m")).collect()]
    assert got == [True, True, False, None]
    assert like_to_regex("a_b%") == "(?isu)^a.b.*$"


def test_like_without_wildcard_is_exact_ignoring_case(spark):
    df = spark.createDataFrame([("NWC",), ("nwc",), ("NWC ",), ("xNWC",)], "c string")
    got = [r.m for r in df.select(like_ci("c", "NWC").alias("m")).collect()]
    assert got == [True, True, False, False]


def test_currency_text_rounds_half_up(spark):
    df = spark.createDataFrame([(decimal.Decimal("1234.125"),), (decimal.Decimal("0.004"),), (None,)],
                               "v decimal(29,4)")
    got = [r.t for r in df.select(us_currency("v").alias("t")).collect()]
    assert got == ["$1,234.13", "$0.00", None]


def test_isbn_key(spark):
    df = spark.createDataFrame([("  9780306406157 (pbk.) ",), ("978030640615x",), ("   ",), (None,),
                                ("\t9780306406157\tpbk",), (" \t\n",)], "d string")
    got = [r.k for r in df.select(isbn_key("d").alias("k")).collect()]
    assert got == ["9780306406157", "978030640615X", None, None, "9780306406157", None]


def test_reports_do_not_depend_on_the_session_time_zone(spark, sf001):
    from shelfmark.operators import analytics, circulation, patrons
    from shelfmark.sources.tables import LibraryTables

    t = LibraryTables(spark, sf001)
    builds = [lambda: circulation.circ_transactions(t, Period("2024-07-01", "2025-01-01")),
              lambda: patrons.address_checks(t), lambda: analytics.branch_monthly_activity(t),
              lambda: analytics.hold_fill_times(t)]
    before = [sorted(map(tuple, b().collect()), key=repr) for b in builds]
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        after = [sorted(map(tuple, b().collect()), key=repr) for b in builds]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert before == after


def test_only_wildcards_are_special_in_plain_patterns(spark):
    df = spark.createDataFrame([("x[2023]y",), ("x2y",), ("a\\b",), ("éa",)], "c string")
    hits = lambda test: [r.c for r in df.where(test).collect()]
    assert hits(like_ci("c", "%[2023]%")) == ["x[2023]y"]
    assert hits(like_ci("c", "A\\b")) == ["a\\b"]
    assert hits(like_ci("c", "É[a-z]%", classes=True)) == ["éa"]


def test_repeated_rows_come_in_steps(spark, monkeypatch):
    monkeypatch.setattr(copies, "STEP", 3)
    df = spark.createDataFrame([("a", 7), ("b", 3), ("c", 1), ("d", 0)], "k string, n long")
    assert sorted(r.k for r in copies.repeat_rows(df, "n").collect()) == list("aaaaaaabbbc")
