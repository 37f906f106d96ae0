"""Insert-only backfills, id assignment and upserts: properties and DuckDB restatements.

New ids are not fixed by the rules (only distinct and above every existing id), so rows
are compared without them and the ids are checked separately.
"""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import assert_same_rows, data_dir, duckdb_rows, rows_of
from ledgerlift.operators import maintain
from ledgerlift.plans import changes, staging
from ledgerlift.plans.catalog import reference_sql
from ledgerlift.schemas import CUSTOMERS, DUE_DATES, INVOICES
from ledgerlift.sources.tables import Tables

SCALES = ["sf0.01", "odd"]


def _split(df, existing):
    high = existing.agg(F.max("id")).first()[0] or 0
    return df.where(F.col("id") <= high), df.where(F.col("id") > high), high


def _check_ids(new, high, expected_count):
    ids = [r.id for r in new.select("id").collect()]
    assert len(ids) == expected_count == len(set(ids))
    assert all(i > high for i in ids)


def _mapped_from(name: str, source_sql: str) -> str:
    """A mapping's reference SQL applied to another row set with the source's columns."""
    base = reference_sql(name)
    table = {"map_customers": "accounts", "map_invoices": "doc_headers", "map_due_dates": "ledger_entries"}[name]
    return base.replace(f"FROM {table}", f"FROM ({source_sql}) src")


@pytest.mark.parametrize("scale", SCALES)
def test_backfill_customers(spark, scale):
    root = data_dir(scale)
    t = Tables(spark, root)
    result = staging.backfill_customers(spark, root)
    kept, new, high = _split(result, t.outbox_customers)
    assert rows_of(kept) == rows_of(t.outbox_customers)
    source = ("SELECT * FROM accounts WHERE starts_with(CT_Num, '411') AND CT_Intitule IS NOT NULL "
              "AND CT_Num NOT IN (SELECT sage_id FROM outbox_customers)")
    _, expected = duckdb_rows(root, f"SELECT *, false, NULL::TIMESTAMP FROM ({_mapped_from('map_customers', source)})")
    assert_same_rows(rows_of(new.drop("id")), expected)
    _check_ids(new, high, sum(expected.values()))
    assert maintain.backfill_customers(t.accounts, result).count() == result.count()


@pytest.mark.parametrize("scale", SCALES)
def test_backfill_invoices_and_due_dates(spark, scale):
    root = data_dir(scale)
    t = Tables(spark, root)
    invoices = staging.backfill_invoices(spark, root)
    kept, new, high = _split(invoices, t.outbox_invoices)
    assert rows_of(kept) == rows_of(t.outbox_invoices)
    source = ("SELECT * FROM doc_headers WHERE DO_Type = 7 AND starts_with(DO_Tiers, '411') "
              "AND DO_Date >= DATE '2020-01-01' AND DO_TotalTTC > 0 "
              "AND DO_Piece NOT IN (SELECT sage_id FROM outbox_invoices)")
    _, expected = duckdb_rows(root, f"SELECT *, false, NULL::TIMESTAMP FROM ({_mapped_from('map_invoices', source)})")
    assert_same_rows(rows_of(new.drop("id")), expected)
    _check_ids(new, high, sum(expected.values()))

    due = staging.backfill_due_dates(spark, root)
    kept_d, new_d, high_d = _split(due, t.outbox_due_dates)
    assert rows_of(kept_d) == rows_of(t.outbox_due_dates)
    new_keys = ",".join(f"'{r.sage_id}'" for r in new.select("sage_id").collect()) or "NULL"
    expected_sql = (f"SELECT *, false, NULL::TIMESTAMP FROM ({reference_sql('distinct_due_dates')}) d "
                    "WHERE sage_ecriture_id NOT IN (SELECT sage_ecriture_id FROM outbox_due_dates) "
                    f"AND (invoice_sage_id IN (SELECT sage_id FROM outbox_invoices) OR invoice_sage_id IN ({new_keys}))")
    _, expected_d = duckdb_rows(root, expected_sql)
    assert_same_rows(rows_of(new_d.drop("id")), expected_d)
    _check_ids(new_d, high_d, sum(expected_d.values()))
    again = maintain.backfill_due_dates(t.ledger_entries, due, invoices)
    assert again.count() == due.count()


@pytest.mark.parametrize("scale", SCALES)
def test_assign_ids_above_existing(spark, scale):
    root = data_dir(scale)
    t = Tables(spark, root)
    ids = staging.assign_ids(spark, root)
    high = t.outbox_customers.agg(F.max("id")).first()[0] or 0
    _check_ids(ids, high, staging.backfill_customers(spark, root).count() - t.outbox_customers.count())


def test_assign_ids_respects_issued_high_water(spark):
    rows = spark.createDataFrame([("a",), ("b",), ("b",)], "sage_id string")
    start = maintain.highest_id(spark.createDataFrame([(3,)], "id bigint"), issued=100)
    from ledgerlift.operators.keys import assign_ids

    ids = sorted(r.id for r in assign_ids(rows, start, buckets=4).collect())
    assert ids == [101, 102, 103]


UPSERTS = [(CUSTOMERS, "map_customers", "latest_account_changes", changes.upsert_customers),
           (INVOICES, "map_invoices", "latest_document_changes", changes.upsert_invoices),
           (DUE_DATES, "map_due_dates", "latest_entry_changes", changes.upsert_due_dates)]


def test_upsert_requeues_unchanged_row_and_keeps_id(spark):
    from ledgerlift.schemas import OUTBOX_CUSTOMERS

    row = dict.fromkeys(OUTBOX_CUSTOMERS.fieldNames())
    row.update(id=7, sage_id="4110001", code="4110001", address=" ", payment_delay=30, currency="XOF",
               max_days_overdue=30, risk_level="high", is_active=True, synced=True)
    staged = spark.createDataFrame([row, {**row, "id": 8}], OUTBOX_CUSTOMERS)
    change = staged.limit(1).select(*CUSTOMERS.business_columns)
    out = maintain.upsert_table(staged, change, CUSTOMERS)
    assert Counter((r.id, r.synced) for r in out.collect()) == Counter({(7, False): 1, (8, False): 1})
