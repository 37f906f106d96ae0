"""The command-line runner lists jobs and runs one over a data folder."""

from __future__ import annotations

from helpers import data_dir
from ledgerlift.__main__ import main
from ledgerlift.plans.catalog import JOBS


def test_list_names_every_job(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert listed == set(JOBS)


def test_runs_a_job_to_parquet(spark, tmp_path):
    out = str(tmp_path / "summary")
    assert main(["reconcile_summary", data_dir("sf0.01"), "--out", out]) == 0
    row = spark.read.parquet(out).first()
    assert row.ok + row.difference + row.no_due_dates > 0
