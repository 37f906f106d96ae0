"""Delivery in chunks, acknowledgement of the answers, and whole sync cycles."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from ledgerlift.operators import acks, payloads
from ledgerlift.plans import delivery
from ledgerlift.schemas import OUTBOX_TABLES, TABLE_SCHEMAS
from ledgerlift.sources.delivery import deliver
from ledgerlift.sources.store import OutboxStore
from ledgerlift.sources.tables import Tables
from receivers import AcceptingReceiver, FailingReceiver


def test_whole_backlog_is_sent_once_in_chunks_of_50(spark, tmp_path):
    root = data_dir("sf0.01")
    customers = Tables(spark, root).outbox_customers
    docs = payloads.customer_payloads(customers)
    responses = deliver(docs, "customers", "/sync/customers", AcceptingReceiver(), str(tmp_path / "r"),
                        max_parallel=3)
    bodies = [json.loads(r.body)["data"]["processed"] for r in responses.collect()]
    assert all(1 <= len(b) <= 50 for b in bodies)
    sent = sorted(item["sage_id"] for b in bodies for item in b)
    assert sent == sorted(r.sage_id for r in docs.collect())
    assert responses.select("response_id").distinct().count() == responses.count()


def _state(store):
    return {n: store.read(n, TABLE_SCHEMAS[n]) for n in OUTBOX_TABLES}


def test_failed_delivery_changes_nothing(spark, tmp_path):
    root = data_dir("sf0.01")
    report = delivery.sync_cycle(spark, root, transport=FailingReceiver(), store_root=str(tmp_path / "s")).first()
    assert report.customers_acknowledged == 0 and report.invoices_acknowledged == 0
    assert report.customers_pending_after == report.customers_pending_before
    assert report.invoices_pending_after == report.invoices_pending_before
    assert report.customers_processed == 0


def test_cycle_marks_accepted_rows_and_cascades(spark, tmp_path):
    root = data_dir("sf0.01")
    store_root = str(tmp_path / "s")
    report = delivery.sync_cycle(spark, root, transport=AcceptingReceiver(), store_root=store_root).first()
    store = OutboxStore(spark, store_root)
    t = Tables(spark, root)
    batch = payloads.next_customer_batch(t.outbox_customers, 50)
    accepted = {r.sage_id for r in batch.collect() if not r.sage_id.endswith("7")}
    after = _state(store)["outbox_customers"]
    marked = {r.sage_id for r in after.where(F.col("sync_date").isNotNull() & F.col("synced")
                                               & (F.col("sync_date") > F.lit("2026-12-31"))).collect()}
    assert accepted <= marked
    assert report.customers_processed == len(batch.collect()) - sum(1 for r in batch.collect()
                                                                      if r.sage_id.endswith("7"))
    invoices = payloads.next_invoice_batch(t.outbox_invoices, t.outbox_due_dates, 50)
    accepted_invoices = {r.sage_id for r in invoices.collect() if not r.sage_id.endswith("7")}
    due_after = _state(store)["outbox_due_dates"]
    cascaded = due_after.where(F.col("invoice_sage_id").isin(*accepted_invoices))
    assert cascaded.where(~F.col("synced")).count() == 0
    assert report.invoices_acknowledged >= len(accepted_invoices)


def test_purge_mode_keeps_high_water(spark, tmp_path):
    root = data_dir("sf0.01")
    store_root = str(tmp_path / "s")
    delivery.sync_cycle(spark, root, transport=AcceptingReceiver(), purge=True, store_root=store_root)
    store = OutboxStore(spark, store_root)
    t = Tables(spark, root)
    original_max = t.outbox_customers.agg(F.max("id")).first()[0]
    assert store.high_water("outbox_customers") == original_max
    left = store.read("outbox_customers", TABLE_SCHEMAS["outbox_customers"]).count()
    assert left < t.outbox_customers.count()


def test_parse_of_recorded_responses_round_trips(spark, tmp_path):
    root = data_dir("sf0.01")
    t = Tables(spark, root)
    docs = payloads.customer_payloads(t.outbox_customers, limit=50)
    responses = deliver(docs, "customers", "/sync/customers", AcceptingReceiver(), str(tmp_path / "r"))
    keys = {r.sage_id for r in acks.accepted_keys(acks.parse_acks(responses)).collect()}
    assert keys == {r.sage_id for r in docs.collect() if not r.sage_id.endswith("7")}


def test_delivery_loop_runs_cycles_until_stopped(spark, tmp_path):
    from ledgerlift.streaming import sync

    root = data_dir("sf0.01")
    reports = sync.stream_sync(spark, root, transport=AcceptingReceiver(), interval="1 second", cycles=2,
                               store_root=str(tmp_path / "s")).orderBy("version").collect()
    assert len(reports) == 2
    first, second = reports
    assert second.version > first.version
    assert second.customers_pending_before == first.customers_pending_after
    assert second.customers_pending_after < first.customers_pending_after
    assert first.customers_acknowledged > 0 and second.customers_acknowledged > 0


def test_delivery_loop_merges_arrived_changes_as_the_only_writer(spark, tmp_path):
    from ledgerlift.plans import changes as change_jobs
    from ledgerlift.streaming import sync

    root = data_dir("sf0.01")
    store_root = str(tmp_path / "s")
    reports = sync.stream_sync(spark, root, transport=AcceptingReceiver(), interval="1 second", cycles=2,
                               store_root=store_root, feed_root=root).orderBy("version").collect()
    assert len(reports) == 2
    store = OutboxStore(spark, store_root)
    merged = change_jobs.upsert_customers(spark, root)
    customers = store.read("outbox_customers", TABLE_SCHEMAS["outbox_customers"])
    assert customers.count() == merged.count()
    business = [c for c in merged.columns if c not in ("id", "synced", "sync_date")]
    assert customers.select(business).exceptAll(merged.select(business)).count() == 0
    assert reports[0].customers_pending_before == merged.where(F.col("synced").isNull() | ~F.col("synced")).count()


def test_delivery_loop_merges_files_that_arrive_with_older_times(spark, tmp_path):
    from ledgerlift.streaming import sync

    root, feeds, store_root = data_dir("sf0.001"), str(tmp_path / "feeds"), str(tmp_path / "s")
    tables = Tables(spark, root)
    for name in sync.FEEDS:
        getattr(tables, name).write.parquet(f"{feeds}/{name}.parquet")
    sync.stream_sync(spark, root, AcceptingReceiver(), "1 second", 1, store_root, feeds)
    last = tables.account_changes.agg(F.max("captured_at")).first()[0]
    change = tables.account_changes.where("CT_Num LIKE '411%' AND CT_Intitule IS NOT NULL").limit(1)
    late = [change.withColumns({"CT_Num": F.lit(key), "CT_Telephone": F.lit("1"), "change_seq": F.lit(seq).cast("long"),
                                "captured_at": (F.lit(last) - F.expr(f"INTERVAL {age} SECONDS")).cast("timestamp_ntz")})
            for key, seq, age in (("411LATE1", 1, 0), ("411LATE2", 2, 5))]
    late[0].unionByName(late[1]).coalesce(1).write.mode("append").parquet(f"{feeds}/account_changes.parquet")
    query = sync.stream_sync_query(spark, OutboxStore(spark, store_root), AcceptingReceiver(), "1 second", cycles=1, feed_root=feeds)
    try:
        for _ in range(60):
            customers = OutboxStore(spark, store_root).read("outbox_customers", TABLE_SCHEMAS["outbox_customers"])
            if customers.where("sage_id LIKE '411LATE%'").count() == 2:
                break
            query.awaitTermination(1)
    finally:
        query.stop()
    assert customers.where("sage_id LIKE '411LATE%'").count() == 2


class BreaksOnInvoices(AcceptingReceiver):
    """Accepts customers and fails when invoices come; made up for the test."""

    def post(self, endpoint, body, request_id):
        if "invoices" in endpoint:
            raise ConnectionError("no answer")
        return super().post(endpoint, body, request_id)


def pending(store, table):
    return store.read(table, TABLE_SCHEMAS[table]).where("synced IS NULL OR NOT synced").count()


def test_accepted_customers_stay_marked_when_invoices_fail(spark, tmp_path):
    root, store = data_dir("sf0.001"), OutboxStore(spark, str(tmp_path / "s"))
    report = delivery.sync_cycle(spark, root, transport=BreaksOnInvoices(), store_root=store.root).first()
    assert report.customers_acknowledged > 0 and report.invoices_acknowledged == 0
    assert report.customers_pending_after == pending(store, "outbox_customers") < report.customers_pending_before
    assert report.invoices_pending_after == pending(store, "outbox_invoices") == report.invoices_pending_before


class BreaksOnce(AcceptingReceiver):
    """Breaks off the request that holds one key, by an error or with its whole process; made up for the test."""

    def __init__(self, key: str, crash: bool):
        self.key, self.crash = key, crash

    def post(self, endpoint, body, request_id):
        import os
        import time

        if f'"{self.key}"'.encode() in body:
            time.sleep(3)  # the others are done by then
            if self.crash:
                os._exit(1)
            raise ConnectionError("broken off")
        return super().post(endpoint, body, request_id)


@pytest.mark.parametrize("crash", [False, True])
def test_answers_of_other_requests_survive_a_broken_one(spark, tmp_path, crash):
    customers = spark.range(1, 401).selectExpr("id", "concat('C', id, '0') AS sage_id")
    docs = customers.selectExpr("id", "sage_id", "to_json(struct(sage_id)) AS payload")
    responses = deliver(docs, "customers", "/sync/customers", BreaksOnce("C2000", crash), str(tmp_path / "r"), max_parallel=8)
    accepted = {r.sage_id for r in acks.accepted_keys(acks.parse_acks(responses)).collect()}
    assert len(accepted) >= 300 and "C2000" not in accepted and {"C10", "C4000"} <= accepted


def test_cycle_without_accepted_keys_writes_no_table(spark, tmp_path):
    store = OutboxStore(spark, str(tmp_path / "s"))
    delivery.sync_cycle(spark, data_dir("sf0.001"), transport=FailingReceiver(), store_root=store.root)
    assert store.version() == 0


def test_mismatched_invoices_are_named_on_the_executors(spark, tmp_path, monkeypatch, caplog):
    batch = spark.range(8, 13).selectExpr(
        "id", "concat('F', id) AS sage_id", "CAST(10 AS DECIMAL(24,2)) AS total_amount",
        "array(named_struct('amount', CAST(id AS DECIMAL(24,2)))) AS due_dates")

    def note(invoices):
        for row in invoices:
            (tmp_path / row.sage_id).touch()

    monkeypatch.setattr(delivery, "warn_of_mismatches", note, raising=False)
    assert delivery.check_before_sending(batch) == {"checked": 5, "flagged": 4}
    assert sorted(p.name for p in tmp_path.iterdir()) == ["F11", "F12", "F8", "F9"]
    assert len(caplog.records) == 1
