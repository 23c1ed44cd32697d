"""Every standard report run equals its DuckDB statement over the same tables.

Runs at sf0.01 and over the odd tables (NULLs, repeated rows, repeated keys).
"""

from __future__ import annotations

import importlib
import os

import pytest

from tests.compare import assert_same

MODULES = (
    "shelfmark.operators.catalog", "shelfmark.operators.items", "shelfmark.operators.patrons",
    "shelfmark.operators.circulation", "shelfmark.operators.lending", "shelfmark.operators.loans", "shelfmark.operators.snapshots",
    "shelfmark.operators.clean_up", "shelfmark.operators.planning",
    "shelfmark.operators.analytics", "shelfmark.operators.reference_data", "shelfmark.sources.loader",
    "shelfmark.sources.log_store", "shelfmark.jobs.exports",
)


def _pairs():
    out = []
    for path in MODULES:
        mod = importlib.import_module(path)
        for attr in sorted(dir(mod)):
            if attr.startswith("run_"):
                name = attr[4:]
                sql = getattr(mod, name.upper() + "_SQL", None)
                if sql is not None:
                    out.append(pytest.param(getattr(mod, attr), sql, id=name))
    return out


PAIRS = _pairs()


def test_every_module_has_checked_reports():
    assert len(PAIRS) >= 80


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("run, sql", PAIRS)
def test_report_matches_sql(spark, data_dir, folder, run, sql):
    root = os.path.join(data_dir, folder)
    assert_same(run(spark, root), root, sql)
