"""Each job against its reference SQL, run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from helpers import assert_same_rows, data_dir, duckdb_rows, rows_of
from ledgerlift.plans.catalog import JOBS, reference_sql, reference_sql_names

CHECKED = [n for n in reference_sql_names() if n in JOBS]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CHECKED)
def test_job_matches_reference_sql(spark, name, scale):
    root = data_dir(scale)
    columns, expected = duckdb_rows(root, reference_sql(name))
    df = JOBS[name](spark, root)
    assert df.columns == columns
    assert_same_rows(rows_of(df), expected)
