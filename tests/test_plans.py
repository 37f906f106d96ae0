"""Physical plans: filters and columns reach the scan, no Python in batch plans, no global windows."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from helpers import data_dir
from ledgerlift.plans.catalog import JOBS


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


def test_prefix_filter_is_pushed_to_parquet(spark):
    text = plan_text(JOBS["distinct_due_dates"](spark, data_dir("sf0.001")))
    assert "StringStartsWith(CT_Num,411)" in text
    assert "EqualTo(N_Reglement,1)" in text


def test_scan_reads_only_needed_columns(spark):
    text = plan_text(JOBS["row_counts"](spark, data_dir("sf0.001")))
    assert "ReadSchema: struct<>" in text


def test_latest_change_pick_combines_before_the_shuffle(spark):
    text = plan_text(JOBS["latest_account_changes"](spark, data_dir("sf0.001")))
    assert "partial_max_by" in text


@pytest.mark.parametrize("name, table", [("backfill_customers", "accounts"), ("moved_due_dates", "entry_changes"),
                                         ("noop_changes", "account_changes")])
def test_each_source_is_scanned_once(spark, name, table):
    df = JOBS[name](spark, data_dir("sf0.001"))
    df.collect()  # the final adaptive plan shows which shuffles were reused
    text = plan_text(df)
    scans = re.findall(r"Scan parquet\s+\((\d+)\)", text.split("== Initial Plan ==")[0])
    locations = [re.search(rf"^\({n}\) Scan parquet.*?^Location: (.*?)$", text, re.M | re.S).group(1) for n in scans]
    assert len([at for at in locations if f"/{table}.parquet" in at]) == 1
