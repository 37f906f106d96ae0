"""Versioned publication: all tables of a version or none, newest committed version wins."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from helpers import data_dir
from ledgerlift.plans import drain, lifecycle, loads, resync
from ledgerlift.schemas import OUTBOX_TABLES, TABLE_SCHEMAS
from ledgerlift.sources.store import OutboxStore
from ledgerlift.sources.tables import Tables


def test_failed_check_publishes_nothing(spark, tmp_path):
    store = OutboxStore(spark, str(tmp_path / "store"))
    first = spark.range(3).withColumn("id", F.col("id") + 1)
    store.publish({"a": first, "b": first}, note="first")

    def refuse(observed):
        raise ValueError("refused")

    with pytest.raises(ValueError):
        store.publish({"a": spark.range(10), "b": spark.range(10)}, check=refuse)
    assert store.version() == 0
    assert store.read("a").count() == 3 and store.read("b").count() == 3
    assert store.high_water("a") == 3


def test_versions_carry_unchanged_tables_and_read_below(spark, tmp_path):
    store = OutboxStore(spark, str(tmp_path / "store"))
    store.publish({"a": spark.range(2), "b": spark.range(5)})
    store.publish({"a": spark.range(7)})
    assert store.version() == 1
    assert store.read("a").count() == 7 and store.read("b").count() == 5
    assert store.read("a", below=1).count() == 2


def test_refused_load_changes_no_table(spark, tmp_path):
    root = data_dir("odd")
    store = OutboxStore(spark, str(tmp_path / "new"))
    row = loads.initial_load(spark, root, store_root=store.root).first()
    assert row.refused and row.violations > 0 and row.customers_candidates > 0
    assert (row.customers_added, row.customers_total) == (0, None)
    assert store.version() is None
    assert spark.read.parquet(f"{store.root}/violations").count() == row.violations

    filled = OutboxStore(spark, str(tmp_path / "filled"))
    filled.publish({n: getattr(Tables(spark, root), n) for n in OUTBOX_TABLES})
    before = {n: filled.read(n).count() for n in OUTBOX_TABLES}
    assert loads.initial_load(spark, root, store_root=filled.root).first().refused
    assert {n: filled.read(n).count() for n in OUTBOX_TABLES} == before


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_lifecycle_steps_follow_from_each_other(spark, tmp_path, scale):
    root, store = data_dir(scale), OutboxStore(spark, str(tmp_path / "store"))
    steps = lifecycle.outbox_lifecycle(spark, root, store_root=store.root).collect()
    total = {t: getattr(Tables(spark, root), t).count() for t in OUTBOX_TABLES}
    for row in steps:
        table = f"outbox_{row.entity}"
        total[table] += row.rows_added - row.rows_removed
        assert row.rows_total == total[table] and 0 <= row.rows_pending <= row.rows_total
    assert [r.step for r in steps[::3]] == ["backfill", "changes", "acknowledge", "purge", "refill"]
    for table in OUTBOX_TABLES:
        now = store.read(table, TABLE_SCHEMAS[table])
        assert now.count() == total[table] == now.select("id").distinct().count()


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_resynced_outbox_agrees_with_the_extracts(spark, tmp_path, scale):
    root, store = data_dir(scale), OutboxStore(spark, str(tmp_path / "store"))
    first = resync.resync_outbox(spark, root, store_root=store.root).collect()
    assert {"refreshed", "added"} <= {r.action for r in first}
    version = store.version()
    again = resync.resync_outbox(spark, root, store_root=store.root).collect()
    assert sorted(again) == sorted(r for r in first if r.action == "quarantined")
    assert store.version() == version  # nothing left to write


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_drained_backlog_leaves_only_what_was_rejected(spark, tmp_path, scale):
    root, store = data_dir(scale), OutboxStore(spark, str(tmp_path / "store"))
    first = drain.drain_backlog(spark, root, store_root=store.root).collect()
    assert {r.entity for r in first} == {"customers", "invoices"}
    again = drain.drain_backlog(spark, root, store_root=store.root).collect()
    assert sorted((r.entity, r.id) for r in again) == sorted((r.entity, r.id) for r in first if r.synced is not True)


def test_invoices_are_delivered_although_customers_fail(spark, tmp_path, monkeypatch):
    root, store = data_dir("sf0.001"), OutboxStore(spark, str(tmp_path / "store"))

    def fail(*_):
        raise RuntimeError("no customers today")

    monkeypatch.setattr(drain, "_customers", fail)
    with pytest.raises(RuntimeError, match="no customers today"):
        drain.drain_backlog(spark, root, store_root=store.root)
    assert store.latest()["note"] == "drained invoices"
