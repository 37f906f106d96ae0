"""Streams and cycles on a store that other jobs have used, and what the store keeps and removes."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import functions as F

from helpers import data_dir
from ledgerlift.plans import delivery
from ledgerlift.schemas import CUSTOMERS, DUE_DATES, INVOICES, OUTBOX_TABLES, TABLE_SCHEMAS
from ledgerlift.sources.store import LANDED, OutboxStore, seed
from ledgerlift.sources.tables import Tables
from ledgerlift.streaming import landing, sync
from receivers import AcceptingReceiver

SCALE = "sf0.001"


def used_store(spark, folder, versions=10) -> OutboxStore:
    """The outbox tables after as many versions, most of them about another table."""
    store = OutboxStore(spark, str(folder / "store"))
    delivery.seed_outbox(spark, data_dir(SCALE), store)
    for _ in range(versions - 1):
        store.publish({"notes": spark.range(1)})
    return store


def pending(store, table):
    return store.read(table, TABLE_SCHEMAS[table]).where("synced IS NULL OR NOT synced")


def test_loop_keeps_acknowledgements_on_a_used_store(spark, tmp_path):
    store = used_store(spark, tmp_path)
    reports = sync.stream_sync(spark, data_dir(SCALE), AcceptingReceiver(), "1 second", 1, store.root).collect()
    assert reports[0].customers_acknowledged > 0 and store.version() > 9
    assert pending(store, "outbox_customers").count() == reports[0].customers_pending_after < reports[0].customers_pending_before
    assert pending(store, "outbox_invoices").count() == reports[0].invoices_pending_after


def test_loop_goes_on_after_a_failed_cycle_and_starts_at_once(spark, tmp_path, monkeypatch, caplog):
    store, calls, run = used_store(spark, tmp_path, 1), [], sync.run_cycle

    def sometimes(*args):
        calls.append(args)
        if len(calls) == 1:
            raise RuntimeError("no cycle today")
        return run(*args)

    monkeypatch.setattr(sync, "run_cycle", sometimes)
    reports = sync.stream_sync(spark, data_dir(SCALE), AcceptingReceiver(), "1 second", 1, store.root)
    assert reports.count() == 1 and len(calls) == 2 and "delivery cycle failed" in caplog.text
    # With a long interval only a cycle at the start can report in time.
    later = OutboxStore(spark, str(tmp_path / "later"))
    assert sync.stream_sync(spark, data_dir(SCALE), AcceptingReceiver(), "300 seconds", 1, later.root).count() == 1


def test_only_touched_parts_are_written(spark, tmp_path):
    store = OutboxStore(spark, str(tmp_path / "s"), parts=32)
    delivery.seed_outbox(spark, data_dir(SCALE), store)
    before = store.latest()["tables"]
    delivery.run_cycle(spark, store, AcceptingReceiver(), limit=3)
    after = store.latest()["tables"]
    for table in OUTBOX_TABLES:
        moved = {p for p, v in after[table]["parts"].items() if v != before[table]["parts"].get(p)}
        assert len(moved) <= 3 < len(after[table]["parts"])
        assert store.read(table, TABLE_SCHEMAS[table]).count() == getattr(Tables(spark, data_dir(SCALE)), table).count()


def test_old_copies_are_removed(spark, tmp_path):
    other = OutboxStore(spark, str(tmp_path / "s"), keep=3)
    seed(other, {CUSTOMERS.table: Tables(spark, data_dir(SCALE)).outbox_customers})
    store = OutboxStore(spark, other.root, keep=3)
    for n in range(8):
        store.publish({"numbers": spark.range(n + 1)})
        with store.scratch() as work:
            spark.range(1).write.parquet(f"{work}/x")
    left = {p.name for p in Path(store.root, "numbers").iterdir() if any(p.glob("part=*"))}
    assert left == {"v=6", "v=7", "v=8"} and store.read("numbers", below=7).count() == 6
    assert not list(Path(store.root, "work").iterdir())
    assert store.read(CUSTOMERS.table).count() > 0  # written by another run, so left alone


def test_older_changes_of_purged_keys_stage_nothing(spark, tmp_path):
    store = OutboxStore(spark, str(tmp_path / "s"))
    seed(store, {n: spark.createDataFrame([], TABLE_SCHEMAS[n]) for n in OUTBOX_TABLES})
    one = Tables(spark, data_dir("sf0.01")).account_changes.where("CT_Num LIKE '411%' AND CT_Intitule IS NOT NULL").limit(1)

    def arrive(seq, batch_id):
        change = one.withColumns({"CT_Num": F.lit("4110"), "change_seq": F.lit(seq).cast("long"), "CT_Telephone": F.lit("1"), "CT_Contact": F.lit("x"),
                                  "CT_EMail": F.lit("e"), "CT_Intitule": F.lit("n")})
        empty = {e.changes_table: spark.createDataFrame([], TABLE_SCHEMAS[e.changes_table]) for e in (INVOICES, DUE_DATES)}
        return sync.merge_new_changes(store, {CUSTOMERS.changes_table: change} | empty, "a query", batch_id)

    assert arrive(50, 0) and store.read(CUSTOMERS.table).count() == 1
    delivery.run_cycle(spark, store, AcceptingReceiver(), purge=True)
    assert store.read(CUSTOMERS.table).count() == 0
    assert not arrive(49, 1) and not arrive(50, 2) and store.read(CUSTOMERS.table).count() == 0
    assert arrive(51, 3) and [r.id for r in store.read(CUSTOMERS.table).collect()] == [2]


def test_landed_changes_are_free_of_copies_while_the_stream_runs(spark, tmp_path):
    store, feeds = OutboxStore(spark, str(tmp_path / "s")), str(tmp_path / "feeds")
    tables = Tables(spark, data_dir("odd"))
    for name in ("account_changes", "doc_header_changes", "entry_changes"):
        getattr(tables, name).write.parquet(f"{feeds}/{name}.parquet")
    for copies in (1, 2):
        landing.stream_landing(spark, feeds, store).awaitTermination()
        landed = store.read(LANDED)
        assert landed.count() == landed.select("entity", "change_seq").distinct().count()
        assert landed.where("entity = 'accounts'").agg(F.sum("copies")).first()[0] == copies * tables.account_changes.count()
        tables.account_changes.write.mode("append").parquet(f"{feeds}/account_changes.parquet")
