"""Receiver JSON documents, compared as parsed JSON values against DuckDB restatements."""

from __future__ import annotations

import json
from decimal import Decimal

import pytest

from helpers import data_dir
from ledgerlift.plans import delivery


def parsed(text):
    return json.loads(text, parse_float=Decimal, parse_int=Decimal)


CUSTOMER_SQL = """
SELECT id, sage_id, to_json({'sage_id': sage_id, 'code': code, 'company_name': company_name,
       'contact_name': contact_name, 'email': email, 'phone': phone, 'address': address,
       'payment_delay': payment_delay, 'currency': currency, 'credit_limit': credit_limit,
       'max_days_overdue': max_days_overdue, 'risk_level': risk_level, 'notes': notes,
       'is_active': is_active})::VARCHAR
FROM outbox_customers WHERE synced = false OR synced IS NULL
"""

INVOICE_SQL = """
SELECT i.id, i.sage_id, to_json({'sage_id': i.sage_id, 'invoice_number': i.invoice_number,
       'customer_sage_id': i.customer_sage_id, 'reference': i.reference, 'type': i.type,
       'invoice_date': strftime(i.invoice_date, '%Y-%m-%d') || 'T00:00:00.000Z', 'currency': i.currency,
       'total_amount': i.total_amount, 'notes': i.notes, 'created_by': i.created_by,
       'due_dates': l.due_dates})::VARCHAR
FROM outbox_invoices i
JOIN (SELECT invoice_sage_id,
             list({'due_date': strftime(due_date, '%Y-%m-%d'), 'amount': amount} ORDER BY due_date, amount) AS due_dates
      FROM outbox_due_dates WHERE synced = false OR synced IS NULL GROUP BY invoice_sage_id) l
  ON l.invoice_sage_id = i.sage_id
WHERE i.synced = false OR i.synced IS NULL
"""


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", [(delivery.customer_payloads, CUSTOMER_SQL),
                                     (delivery.invoice_payloads, INVOICE_SQL)], ids=["customers", "invoices"])
def test_payloads_parse_to_expected_documents(spark, scale, job, sql):
    root = data_dir(scale)
    actual = {r.id: (r.sage_id, parsed(r.payload)) for r in job(spark, root).collect()}
    import duckdb

    con = duckdb.connect()
    for name in ("outbox_customers", "outbox_invoices", "outbox_due_dates"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    expected = {i: (k, parsed(p)) for i, k, p in con.execute(sql).fetchall()}
    assert actual == expected
    assert all(len(doc) == len(next(iter(actual.values()))[1]) for _, doc in actual.values())


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_preview_has_all_due_dates_of_newest_invoices(spark, scale):
    root = data_dir(scale)
    rows = delivery.preview_payloads(spark, root).collect()
    sql = """
    SELECT i.id, strftime(i.invoice_date, '%Y-%m-%d'),
           (SELECT list({'due_date': strftime(d.due_date, '%Y-%m-%d'), 'amount': d.amount})
            FROM outbox_due_dates d WHERE d.invoice_sage_id = i.sage_id)
    FROM outbox_invoices i
    WHERE EXISTS (SELECT 1 FROM outbox_due_dates d WHERE d.invoice_sage_id = i.sage_id)
    ORDER BY i.invoice_date DESC, i.sage_id, i.id LIMIT 2
    """
    import duckdb

    con = duckdb.connect()
    for name in ("outbox_invoices", "outbox_due_dates"):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    expected = con.execute(sql).fetchall()
    assert [r.id for r in rows] == [e[0] for e in expected]
    for row, (_, date, items) in zip(rows, expected):
        assert row.invoice_date == date
        got = sorted((d["due_date"], Decimal(str(d["amount"]))) for d in json.loads(row.due_dates_json))
        want = sorted((d["due_date"], d["amount"]) for d in items)
        assert got == want
