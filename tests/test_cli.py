"""The command-line runner."""

from __future__ import annotations

from shelfmark.__main__ import main, standard_runs


def test_lists_every_report(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert "circ_transactions" in listed and len(listed) == len(standard_runs()) >= 90


def test_runs_a_report_to_parquet(spark, sf001, tmp_path):
    out = str(tmp_path / "holdings")
    assert main(["run", "branch_holdings", "--tables", sf001, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
