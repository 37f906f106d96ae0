"""Change-feed jobs: net effect per key, upserts into the outbox, and feed diagnostics."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.operators import changes, maintain
from ledgerlift.schemas import CUSTOMERS, DUE_DATES, INVOICES, Entity
from ledgerlift.session import checkpoint_root
from ledgerlift.sources.tables import Tables

ALL = (CUSTOMERS, INVOICES, DUE_DATES)


def _feed(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    return getattr(Tables(spark, root), entity.changes_table)


def latest_account_changes(spark: SparkSession, root: str) -> DataFrame:
    """Last applicable change per account (eligible and writable, greatest change_seq)."""
    return changes.latest_changes(_feed(spark, root, CUSTOMERS), CUSTOMERS)


def latest_document_changes(spark: SparkSession, root: str) -> DataFrame:
    """Last applicable change per document (posted invoice of a customer, writable)."""
    return changes.latest_changes(_feed(spark, root, INVOICES), INVOICES)


def latest_entry_changes(spark: SparkSession, root: str) -> DataFrame:
    """Last applicable change per ledger entry (eligible due date, writable)."""
    return changes.latest_changes(_feed(spark, root, DUE_DATES), DUE_DATES)


def _upsert(spark: SparkSession, root: str, entity: Entity) -> DataFrame:
    """Next outbox state; the net change set is checkpointed once since the merge reads it twice."""
    staged = getattr(Tables(spark, root), entity.table)
    checkpoint_root(spark)
    latest = changes.latest_mapped_changes(_feed(spark, root, entity), entity).checkpoint()
    return maintain.upsert_table(staged, latest, entity)


def upsert_customers(spark: SparkSession, root: str) -> DataFrame:
    """Outbox customers after merging the account feed's net effect; touched rows are requeued."""
    return _upsert(spark, root, CUSTOMERS)


def upsert_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Outbox invoices after merging the document feed's net effect; touched rows are requeued."""
    return _upsert(spark, root, INVOICES)


def upsert_due_dates(spark: SparkSession, root: str) -> DataFrame:
    """Outbox due dates after the entry feed; a due date may move to another invoice."""
    return _upsert(spark, root, DUE_DATES)


def _per_feed(spark: SparkSession, root: str, build) -> DataFrame:
    """One report over the three feeds; the plans are built concurrently, as building one may
    already run a small job (the sequence-range quantiles)."""
    with ThreadPoolExecutor(max_workers=len(ALL)) as pool:
        parts = list(pool.map(lambda e: build(_feed(spark, root, e), e), ALL))
    return reduce(DataFrame.unionByName, parts)


def noop_changes(spark: SparkSession, root: str) -> DataFrame:
    """Updates whose source values equal the key's previous change, yet requeue the staged row."""
    return _per_feed(spark, root, changes.noop_changes)


def change_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: changes, redeliveries, late arrivals, largest lag and out-of-order arrivals."""
    return _per_feed(spark, root, changes.change_lag)


def busiest_change_keys(spark: SparkSession, root: str) -> DataFrame:
    """The ten most frequently changed keys of each change feed."""
    return _per_feed(spark, root, changes.busiest_keys)


def moved_due_dates(spark: SparkSession, root: str) -> DataFrame:
    """Entry changes that move a ledger entry to another document."""
    t = Tables(spark, root)
    return changes.moved_due_dates(t.entry_changes, t.ledger_entries)
