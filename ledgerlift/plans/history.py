"""Jobs that look back: past delivery cycles, what became of each key, and source versions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.operators import changes, cycles, receiver_state, reports, statements
from ledgerlift.schemas import CUSTOMERS, DUE_DATES, INVOICES
from ledgerlift.session import new_run_folder
from ledgerlift.sources.tables import Tables

ENTITIES = (CUSTOMERS, INVOICES, DUE_DATES)


def cycle_history(spark: SparkSession, root: str) -> DataFrame:
    """Past delivery cycles: what each sent, what was acknowledged, and the backlog before and after."""
    t = Tables(spark, root)
    return cycles.cycle_history(t.cycle_steps, t.receiver_responses)


def delivery_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every key ever sent: how often it was accepted, rejected, left out or lost with its request."""
    t = Tables(spark, root)
    return cycles.delivery_ledger(t.cycle_steps, t.receiver_responses)


def stale_at_receiver(spark: SparkSession, root: str) -> DataFrame:
    """Customers and invoices that changed after the receiver last accepted them."""
    t = Tables(spark, root)
    return cycles.stale_at_receiver({e.changes_table: getattr(t, e.changes_table) for e in ENTITIES},
                                    t.outbox_customers, t.outbox_invoices, t.outbox_due_dates, t.receiver_responses)


def payment_behaviour(spark: SparkSession, root: str) -> DataFrame:
    """How late each customer pays, from the settled due dates in the ledger."""
    return reports.payment_behaviour(Tables(spark, root).ledger_entries)


def source_history(spark: SparkSession, root: str, run_root: str | None = None) -> DataFrame:
    """Versions of every changed account, document and entry: which values held from when to when.

    The versions are written with all their source columns, one table per feed; the report leaves those out.
    """
    folder = run_root or new_run_folder(spark, "source_history")
    parts = []
    for entity in ENTITIES:
        path = f"{folder}/{entity.feed_name}"
        changes.source_versions(getattr(Tables(spark, root), entity.changes_table), entity).write.parquet(path)
        parts.append(spark.read.parquet(path).select(*changes.VERSION_COLUMNS))
    return reduce(DataFrame.unionByName, parts)


def delivery_latency(spark: SparkSession, root: str) -> DataFrame:
    """How long source changes waited until the receiver accepted them, per entity and month."""
    t = Tables(spark, root)
    return receiver_state.delivery_latency({e.changes_table: getattr(t, e.changes_table) for e in ENTITIES}, t.receiver_responses)


def receiver_outdated_values(spark: SparkSession, root: str) -> DataFrame:
    """Values of customers and invoices that have changed since the receiver last accepted them."""
    t = Tables(spark, root)
    return reduce(DataFrame.unionByName, [
        receiver_state.outdated_values(e, getattr(t, e.changes_table), getattr(t, e.source_table), t.receiver_responses)
        for e in (CUSTOMERS, INVOICES)])


def customer_statements(spark: SparkSession, root: str) -> DataFrame:
    """Monthly statement of every customer: opening balance, invoiced, settled and closing balance."""
    t = Tables(spark, root)
    return statements.customer_statements(t.doc_headers, t.ledger_entries)


def lost_references(spark: SparkSession, root: str) -> DataFrame:
    """References between the extracts that only match once case and trailing spaces are ignored."""
    t = Tables(spark, root)
    return statements.lost_references(t.accounts, t.doc_headers, t.ledger_entries)
