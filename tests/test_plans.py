"""Physical plans: one scan of the details per widening, filters in the scan,
no Cartesian products, no Python evaluation."""

from __future__ import annotations

import contextlib
import io
import re

from shelfmark.functions.periods import Period
from shelfmark.operators import catalog, circulation, items
from shelfmark.sources.tables import LibraryTables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _formatted(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_flagship_reads_details_once_with_pushed_filters(spark, sf001):
    df = circulation.circ_transactions(LibraryTables(spark, sf001), Period("2024-07-01", "2025-01-01"))
    text = _formatted(df)
    scans = re.findall(r"Location: \S+ \[\S*transaction_details\.parquet\]", text)
    assert len(scans) == 1, text
    assert "GreaterThanOrEqual(tran_client_date" in text
    assert re.search(r"PushedFilters: \[[^\n]*GreaterThanOrEqual\(transaction_id,\d+\), LessThanOrEqual\(transaction_id,\d+\)", text), text
    assert "transaction_sub_type_id" in text.split("PushedFilters")[1] or "In(transaction_sub_type_id" in text
    for banned in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert banned not in text


def test_selections_prune_columns(spark, sf001):
    df = items.bad_barcodes(LibraryTables(spark, sf001), 20)
    text = _formatted(df)
    read_schema = re.search(r"ReadSchema: (struct<[^\n]*>)", text).group(1)
    assert "call_number" not in read_schema and "barcode" in read_schema
    assert "EqualTo(assigned_branch_id,20)" in text


def test_catalogue_audits_use_semi_and_anti_joins(spark, sf001):
    t = LibraryTables(spark, sf001)
    assert "LeftAnti" in _plan(catalog.missing_marc_tags(t, [264, 300, 650], branch=20))
    assert "LeftAnti" in _plan(catalog.orphan_bibs(t))


def test_widening_shuffles_each_input_once_when_nothing_is_broadcast(spark, sf001):
    """With every table too large to broadcast, the widening exchanges the
    headers and the details once each, both on the event id; the copy count
    and the per-event lists reuse that partitioning."""
    from shelfmark.plans.decode import decode_transactions
    saved = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        df = decode_transactions(LibraryTables(spark, sf001), [6001], required=[7, 123, 125, 38, 60],
                                 period=Period("2024-07-01", "2025-01-01"))
        plan = _plan(df)
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)
    exchanges = re.findall(r"Exchange (\w+)\(([^)]*)\)", plan)
    assert len(exchanges) == 2, plan
    assert all(kind == "hashpartitioning" and args.startswith("transaction_id") for kind, args in exchanges)


def test_code_tables_are_broadcast_by_size_without_hints(spark, sf001):
    """No report hints a broadcast; Spark broadcasts the organization table
    because its measured size is under the threshold, and falls back to a
    sort-merge join when the threshold is lowered below it."""
    df = circulation.circ_transactions(LibraryTables(spark, sf001), Period("2024-07-01", "2025-01-01"))
    assert "ResolvedHint" not in df._jdf.queryExecution().analyzed().toString()
    df.write.format("noop").mode("overwrite").save()
    final = _formatted(df)
    assert final.count("BroadcastHashJoin") >= 3
    saved = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    saved_aqe = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        plan = _plan(circulation.circ_transactions(LibraryTables(spark, sf001), Period("2024-07-01", "2025-01-01")))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", saved)
        spark.conf.set("spark.sql.adaptive.enabled", saved_aqe)
    assert "BroadcastHashJoin" not in plan and "SortMergeJoin" in plan
