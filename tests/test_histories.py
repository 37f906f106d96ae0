"""Jobs over the whole change history against a plain replay of it, night by night or key by key."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from ledgerlift.operators import acks, changes, conform, maintain
from ledgerlift.plans import nightly, restore
from ledgerlift.schemas import CUSTOMERS, DUE_DATES, INVOICES, OUTBOX_TABLES
from ledgerlift.sources.store import PURGED, OutboxStore
from ledgerlift.sources.tables import Tables

ENTITIES = (CUSTOMERS, INVOICES, DUE_DATES)


def arrived_changes(tables, entity):
    return changes.applicable_changes(getattr(tables, entity.changes_table), entity).collect()


def replayed_nights(tables):
    """Rows sent and left: every midnight the agent sends and deletes all it can."""
    events = sorted((c.captured_at, c.change_seq, e.name, c[e.source_key], (c.EC_Piece or "")[:50] if e is DUE_DATES else None)
                    for e in ENTITIES for c in arrived_changes(tables, e))
    applied, staged, sent = {}, {e.name: {} for e in ENTITIES}, []
    midnight = None
    for at, seq, entity, key, invoice in [*events, (dt.datetime.max, 0, None, None, None)]:
        if midnight is not None and at >= midnight:
            day, due = midnight.date(), defaultdict(list)
            for no, (_, parent) in staged["due_dates"].items():
                due[parent].append(no)
            sent += [(day, "customers", k, s, None) for k, (s, _) in staged["customers"].items()]
            staged["customers"].clear()
            for k in [k for k in staged["invoices"] if due[k]]:
                sent.append((day, "invoices", k, staged["invoices"].pop(k)[0], len(due[k])))
                for no in due[k]:
                    del staged["due_dates"][no]
        if entity is None:
            break
        midnight = dt.datetime.combine(at.date() + dt.timedelta(1), dt.time())
        if seq > applied.get((entity, key), -1):
            applied[entity, key] = seq
            staged[entity][key] = (seq, invoice)
    return sent, staged


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_nightly_purge_sync(spark, tmp_path, scale):
    root, store = data_dir(scale), OutboxStore(spark, str(tmp_path / "s"))
    sent, staged = replayed_nights(Tables(spark, root))
    assert sorted(map(str, map(tuple, nightly.nightly_purge_sync(spark, root, store.root).collect()))) == sorted(map(str, sent))
    for entity in ENTITIES:
        left = store.read(entity.table).collect()
        assert {r[entity.key]: r.change_seq for r in left} == {k: s for k, (s, _) in staged[entity.name].items()}
        gone = sum(e == entity.name for _, e, *_ in sent) if entity is not DUE_DATES else sum(n or 0 for *_, n in sent)
        assert sorted(r.id for r in left) == list(range(gone + 1, gone + 1 + len(left))) and store.high_water(entity.table) == gone + len(left)
        assert store.has(PURGED[entity.table]) and store.has(f"quarantined_{entity.changes_table}")


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_restored_outbox(spark, tmp_path, scale):
    root, store = data_dir(scale), OutboxStore(spark, str(tmp_path / "s"))
    tables = Tables(spark, root)
    accepted = defaultdict(list)
    for a in acks.parse_acks(tables.receiver_responses).where(acks.is_accepted()).collect():
        accepted[a.entity, a.sage_id].append(a.sent_at)
    rows = {}
    for entity, extract in ((CUSTOMERS, maintain.customer_candidates(tables.accounts)), (INVOICES, maintain.invoice_candidates(tables.doc_headers)),
                            (DUE_DATES, maintain.distinct_due_dates(tables.ledger_entries))):
        for c in sorted(arrived_changes(tables, entity), key=lambda c: c.change_seq):
            value = {CUSTOMERS: "CT_Encours", INVOICES: "DO_TotalTTC", DUE_DATES: "EC_Montant"}[entity]
            rows[entity.name, str(c[entity.source_key])] = (c[value], c.captured_at, c.EC_Piece[:50] if entity is DUE_DATES else c[entity.source_key])
        value = restore.AMOUNT[entity]
        for r in extract.where(~conform.breaks_rules(entity)).where(F.col(entity.key).isNotNull()).collect():
            parent = r.invoice_sage_id if entity is DUE_DATES else r.sage_id
            if entity is not DUE_DATES or ("invoices", parent) in rows:
                rows.setdefault((entity.name, str(r[entity.key])), (r[value], dt.datetime.min, parent))
    arrival = defaultdict(lambda: dt.datetime.min)
    for (name, _), (_, at, parent) in rows.items():
        group = ("customers" if name == "customers" else "invoices", parent)
        arrival[group] = max(arrival[group], at)
    expected = []
    for (name, key), (amount, _, parent) in rows.items():
        group = ("customers" if name == "customers" else "invoices", parent)
        last = max(accepted[group], default=None)
        synced = last is not None and last >= arrival[group]
        expected.append((name, key, amount, synced, last if synced else None))
    found = restore.restore_outbox(spark, root, store.root).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, expected))
    for table in OUTBOX_TABLES:
        assert store.read(table).select("id").distinct().count() == store.read(table).count()
