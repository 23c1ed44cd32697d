"""Loader, month-partitioned log store and CSV exports: outputs, reruns and
round trips."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from shelfmark.functions.periods import Period
from shelfmark.jobs import exports
from shelfmark.operators import circulation
from shelfmark.plans.decode import decode_transactions
from shelfmark.sources.csv_sink import export_csv, read_csv
from shelfmark.sources.storage import replace_table, superseded_loads
from shelfmark.sources.loader import load_library_tables
from shelfmark.sources.log_store import partition_transaction_log, partitioned_tables
from shelfmark.sources.tables import LibraryTables
from tests.builders import ORGS, frame, tables, ts


def _write_raw(spark, root, **rows):
    for name, table_rows in rows.items():
        frame(spark, name, table_rows).write.mode("overwrite").parquet(f"{root}/{name}.parquet")


def test_loader_quarantines_null_and_duplicate_keys(spark, tmp_path):
    raw, out = str(tmp_path / "raw"), str(tmp_path / "out")
    # Patrons made up for the test, including deliberately broken rows.
    people = [
        {"patron_id": 1, "organization_id": 20, "patron_code_id": 1, "record_status_id": 1,
         "registration_date": ts(2020, 1, 1), "patron_full_name": "  Kept, As Stored "},
        {"patron_id": 2, "organization_id": 20, "patron_code_id": 1, "record_status_id": 1,
         "registration_date": ts(2020, 1, 1)},
        {"patron_id": 2, "organization_id": 21, "patron_code_id": 1, "record_status_id": 1,
         "registration_date": ts(2020, 1, 1)},
        {"patron_id": 3, "organization_id": None, "patron_code_id": 1, "record_status_id": 1,
         "registration_date": ts(2020, 1, 1)},
    ]
    details = [{"transaction_id": 1, "transaction_sub_type_id": 6, "num_value": 1}] * 2 + [
        {"transaction_id": None, "transaction_sub_type_id": 6, "num_value": 1}]
    _write_raw(spark, raw, patrons=people, transaction_details=details)
    for _ in range(2):  # a rerun replaces the first load
        stats = load_library_tables(spark, raw, out, tables=("patrons", "transaction_details"))
        got = {r.table_name: (r.rows_read, r.rows_loaded, r.rows_quarantined) for r in stats.collect()}
        assert got == {"patrons": (4, 1, 3), "transaction_details": (3, 2, 1)}
    kept = spark.read.parquet(f"{out}/patrons.parquet").collect()
    assert [(r.patron_id, r.patron_full_name) for r in kept] == [(1, "  Kept, As Stored ")]
    reasons = sorted(r.reason for r in spark.read.parquet(f"{out}/_quarantine/patrons.parquet").collect())
    assert reasons == ["duplicate key patron_id", "duplicate key patron_id", "null organization_id"]


def test_log_store_counts_rerun_and_pruning(spark, tmp_path):
    out = str(tmp_path / "log")
    h = [{"transaction_id": i, "transaction_type_id": 6001, "organization_id": 20, "staff_id": 1,
          "transaction_date": ts(2024, 12, 31), "tran_client_date": c}
         for i, c in [(1, ts(2024, 6, 3)), (2, ts(2024, 7, 9)), (3, None)]]
    d = [{"transaction_id": tid, "transaction_sub_type_id": s, "num_value": tid * 10}
         for tid in (1, 2, 3, 4) for s in (6, 38)] + [{"transaction_id": 2, "transaction_sub_type_id": 6,
                                                      "num_value": 20}]
    t = tables(spark, transaction_headers=h, transaction_details=d)
    for _ in range(2):
        counts = {r.month: (r.headers, r.details) for r in partition_transaction_log(t, out).collect()}
        assert counts == {"2024-06": (1, 2), "2024-07": (1, 3), "unknown": (1, 2), "orphan": (0, 2)}
    fewer = tables(spark, transaction_headers=h[1:2], transaction_details=d[:4])
    counts = {r.month: (r.headers, r.details) for r in partition_transaction_log(fewer, str(tmp_path / "log")).collect()}
    assert counts == {"2024-07": (1, 2), "orphan": (0, 2)}
    partition_transaction_log(t, out)
    stored = partitioned_tables(t, out)
    period = Period("2024-07-01", "2024-08-01")
    wide = decode_transactions(stored, [6001], required=[6, 38], period=period)
    assert sorted(tuple(r) for r in wide.select("transaction_id", "value_6", "value_38").collect()) == [
        (2, 20, 20), (2, 20, 20)]
    plan = wide._jdf.queryExecution().executedPlan().toString()
    assert plan.count("PartitionFilters: [isnotnull(month") == 2, plan


def test_csv_round_trip_keeps_awkward_text(spark, tmp_path):
    path = str(tmp_path / "csv")
    # Titles made up for the test.
    rows = [(1, 'A title, with a comma', ts(2024, 1, 2, 3, 4, 5)), (2, 'He said "hi"', None),
            (3, "  leading blank", ts(2024, 1, 1)), (4, None, None), (5, "", None)]
    df = spark.createDataFrame(rows, "id int, title string, at timestamp_ntz")
    export_csv(df, path, single_file=True)
    back = read_csv(spark, path, "id int, title string, at string").orderBy("id").collect()
    assert [(r.id, r.title) for r in back] == [(1, "A title, with a comma"), (2, 'He said "hi"'),
                                               (3, "  leading blank"), (4, None), (5, None)]
    assert back[0].at == "2024-01-02 03:04:05"
    part = [f for f in os.listdir(path) if f.endswith(".csv")][0]
    raw = open(os.path.join(path, part), "rb").read()
    assert raw.startswith(b"id,title,at\r\n")
    assert b'"He said ""hi"""' in raw


def test_monthly_export_labels_and_counts(spark, tmp_path):
    bibs = [{"bibliographic_record_id": 1, "record_status_id": 1, "ill_flag": False,
             "creation_date": ts(2020, 1, 1)}]
    it = [{"item_record_id": 1, "associated_bib_record_id": 1, "assigned_branch_id": 20, "owning_branch_id": 20,
           "material_type_id": 1, "record_status_id": 1, "item_status_id": 1, "ill_flag": False,
           "creation_date": ts(2020, 1, 1), "statistical_code_id": 4, "shelf_location_id": 1}]
    t = tables(spark, organizations=ORGS, bib_records=bibs, item_records=it)
    stats = exports.monthly_snapshot_export(t, dt.datetime(2025, 1, 6), str(tmp_path))
    got = {r.report: (r.file_label, r.rows_written) for r in stats.collect()}
    assert got == {"Bib_Count": ("Bib_Count_202412", 1), "Item_Count": ("Item_Count_202412", 1),
                   "Patron_Count": ("Patron_Count_202412", 0),
                   "ShelfLocation_Count": ("ShelfLocation_Count_202412", 1)}
    assert os.path.isdir(tmp_path / "Bib_Count_202412")


def test_export_attempts_every_report_then_fails(spark, tmp_path):
    ok = spark.createDataFrame([(1,)], "n int")

    def broken():
        raise RuntimeError("no such table")

    with pytest.raises(exports.ExportFailed, match="Bad_202412"):
        exports._run_exports(spark, [("Bad", broken, True), ("Good", lambda: ok, True)], "202412",
                             str(tmp_path))
    assert os.path.isdir(tmp_path / "Good_202412")


def test_preview_shows_the_first_rows(spark):
    assert exports.preview(spark.range(50).orderBy("id"), 3).collect() == spark.range(3).collect()


def test_replaced_tables_stay_listed_until_deleted(spark, tmp_path):
    root = str(tmp_path / "stored")
    for n in (3, 2):
        assert replace_table(spark.range(n), root).count() == n
    (old,) = superseded_loads(spark, root)
    assert spark.read.parquet(old).count() == 3


def test_semiannual_label():
    assert exports.semiannual_label(Period("2024-07-01", "2025-01-01")) == "202407_202412"
    assert exports.monthly_label(dt.datetime(2025, 1, 6)) == "202412"


def test_flagship_over_loaded_tables_equals_raw(spark, sf001, tmp_path):
    out = str(tmp_path / "typed")
    load_library_tables(spark, sf001, out, tables=("organizations", "transaction_headers", "transaction_details"))
    period = Period("2024-07-01", "2025-01-01")
    raw = circulation.circ_transactions(LibraryTables(spark, sf001), period)
    typed = circulation.circ_transactions(LibraryTables(spark, out), period)
    assert raw.count() == typed.count()
    assert raw.exceptAll(typed).count() == 0


def test_reports_over_the_month_store_equal_the_raw_log(spark, sf001, tmp_path):
    raw = LibraryTables(spark, sf001)
    partition_transaction_log(raw, str(tmp_path / "log"))
    stored = LibraryTables(spark, sf001, log_store=str(tmp_path / "log"))
    period = Period("2024-07-01", "2025-01-01")
    for build in (lambda t: circulation.circ_transactions(t, period),
                  lambda t: circulation.top_titles(t, period, 40, [11]),
                  lambda t: circulation.transaction_detail_listing(t, types=[6033], period=period)):
        a, b = build(raw), build(stored)
        assert a.count() == b.count() and a.exceptAll(b).count() == 0


def test_tables_read_other_formats_with_declared_types(spark, sf001, tmp_path):
    raw = LibraryTables(spark, sf001)
    raw.organizations.write.mode("overwrite").orc(str(tmp_path / "organizations.orc"))
    orc = LibraryTables(spark, str(tmp_path), format="orc")
    assert orc.organizations.schema == raw.organizations.schema
    assert orc.organizations.exceptAll(raw.organizations).count() == 0


def test_typed_casts_to_the_declared_schema(spark):
    from shelfmark.sources.jdbc import typed
    df = spark.createDataFrame([("7", "20", "3", "Main", None, None, "x")],
                               "organization_id string, parent_organization_id string, "
                               "organization_code_id string, name string, display_name string, "
                               "abbreviation string, extra string")
    out = typed(df, "organizations")
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["int", "int", "int", "string", "string",
                                                                      "string"]
    assert out.first().organization_id == 7
