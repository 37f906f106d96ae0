"""Delivery through outages and the combined stream, each against a plain replay."""

from __future__ import annotations

from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from ledgerlift.operators import  payloads
from ledgerlift.plans import outages
from ledgerlift.sources.store import OutboxStore
from ledgerlift.sources.tables import Tables


def sent_until_accepted(rows):
    """Cycles that sent each row, and the last of them; rows of a broken request wait, unless a copy of their key got through."""
    times, last, cycle = defaultdict(int), {}, 0
    while rows:
        cycle += 1
        for r in rows:
            times[r], last[r] = times[r] + 1, cycle
        through = {r[1] for n, r in enumerate(rows) if (n // 50 + 1) % 3}
        rows = [r for r in rows if r[1] not in through]
    return {r: (times[r], last[r]) for r in times}


def test_sync_through_outages(spark, tmp_path):
    root, store = data_dir("sf0.01"), OutboxStore(spark, str(tmp_path / "s"))
    t = Tables(spark, root)
    customers = payloads.next_customer_batch(t.outbox_customers, None).orderBy("id").collect()
    invoices = payloads.next_invoice_batch(t.outbox_invoices, t.outbox_due_dates, None).orderBy(F.desc("invoice_date"), "sage_id", "id").collect()
    expected = {(e, *r): n for e, rows in (("customers", customers), ("invoices", invoices))
                for r, n in sent_until_accepted([(r.id, r.sage_id) for r in rows]).items()}
    found = outages.sync_through_outages(spark, root, store.root).collect()
    assert {(r.entity, r.id, r.sage_id): (r.times_sent, r.synced_in_cycle) for r in found} == expected
    assert store.read("outbox_customers").where("synced IS NULL OR NOT synced").count() == 0
