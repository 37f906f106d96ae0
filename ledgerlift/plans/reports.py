"""Backlog, progress, reconciliation and consistency reports over the outbox tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.operators import reports
from ledgerlift.plans import DEFAULT_CLOCK
from ledgerlift.sources.tables import Tables


def _outbox(spark: SparkSession, root: str):
    t = Tables(spark, root)
    return t.outbox_customers, t.outbox_invoices, t.outbox_due_dates


def sync_stats(spark: SparkSession, root: str) -> DataFrame:
    """Backlog and progress of the three outbox tables in one row."""
    return reports.sync_stats(*_outbox(spark, root))


def pending_amount_text(spark: SparkSession, root: str) -> DataFrame:
    """The pending invoice amount in French number style, for the progress log."""
    return reports.pending_amount_text(Tables(spark, root).outbox_invoices)


def reconcile(spark: SparkSession, root: str) -> DataFrame:
    """Staged invoice totals against the sum of their staged due dates."""
    t = Tables(spark, root)
    return reports.reconcile(t.outbox_invoices, t.outbox_due_dates)


def reconcile_summary(spark: SparkSession, root: str) -> DataFrame:
    """How many staged invoices reconcile, differ, or have no due dates."""
    return reports.reconcile_summary(reconcile(spark, root))


def latest_reconciliation(spark: SparkSession, root: str, n: int = 5) -> DataFrame:
    """The newest reconciled invoices formatted as the backfill report prints them."""
    t = Tables(spark, root)
    return reports.latest_reconciliation(t.outbox_invoices, t.outbox_due_dates, n)


def invoice_due_date_join(spark: SparkSession, root: str) -> DataFrame:
    """Each staged invoice with each of its staged due dates, keeping invoices without any."""
    t = Tables(spark, root)
    return reports.invoice_due_date_join(t.outbox_invoices, t.outbox_due_dates)


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row count of each outbox table."""
    return reports.row_counts(*_outbox(spark, root))


def pending_rows(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows still waiting for delivery, per table."""
    return reports.pending_rows(*_outbox(spark, root))


def sync_progress_daily(spark: SparkSession, root: str) -> DataFrame:
    """Rows delivered per outbox table and calendar day."""
    return reports.sync_progress_daily(*_outbox(spark, root))


def duplicate_staged_keys(spark: SparkSession, root: str) -> DataFrame:
    """Business keys staged more than once, with their ids."""
    return reports.duplicate_staged_keys(*_outbox(spark, root))


def backlog_by_customer(spark: SparkSession, root: str) -> DataFrame:
    """Per customer: pending invoices, their amount, pending due dates, oldest pending date."""
    t = Tables(spark, root)
    return reports.backlog_by_customer(t.outbox_invoices, t.outbox_due_dates)


def orphan_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Staged invoices whose customer is not staged (they are still delivered)."""
    t = Tables(spark, root)
    return reports.orphan_invoices(t.outbox_invoices, t.outbox_customers)


def orphan_due_dates(spark: SparkSession, root: str) -> DataFrame:
    """Staged due dates that belong to no staged invoice (never delivered)."""
    t = Tables(spark, root)
    return reports.orphan_due_dates(t.outbox_due_dates, t.outbox_invoices)


def stranded_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Pending invoices never sent because none of their due dates is pending."""
    t = Tables(spark, root)
    return reports.stranded_invoices(t.outbox_invoices, t.outbox_due_dates)


def staged_customer_drift(spark: SparkSession, root: str) -> DataFrame:
    """Staged customers whose values no longer match the account extract."""
    t = Tables(spark, root)
    return reports.staged_customer_drift(t.outbox_customers, t.accounts)


def staged_invoice_drift(spark: SparkSession, root: str) -> DataFrame:
    """Staged invoices whose values no longer match the document extract."""
    t = Tables(spark, root)
    return reports.staged_invoice_drift(t.outbox_invoices, t.doc_headers)


def staged_due_date_drift(spark: SparkSession, root: str) -> DataFrame:
    """Staged due dates whose values no longer match the ledger extract."""
    t = Tables(spark, root)
    return reports.staged_due_date_drift(t.outbox_due_dates, t.ledger_entries)


def ineligible_staged_rows(spark: SparkSession, root: str) -> DataFrame:
    """Staged rows whose source row vanished or no longer qualifies."""
    t = Tables(spark, root)
    return reports.ineligible_staged_rows(t.outbox_customers, t.outbox_invoices, t.outbox_due_dates,
                                          t.accounts, t.doc_headers, t.ledger_entries)


def receivables_aging(spark: SparkSession, root: str, as_of: dt.date | dt.datetime = DEFAULT_CLOCK) -> DataFrame:
    """Open staged receivables per customer by days past due (current, 0-30, 31-60, 61-90, over 90)."""
    return reports.receivables_aging(Tables(spark, root).outbox_due_dates, as_of)


def credit_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Staged customers' credit limits against their open staged receivables."""
    t = Tables(spark, root)
    return reports.credit_exposure(t.outbox_customers, t.outbox_due_dates)


def settlement_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per staged invoice: due, settled and open amounts of its staged due dates."""
    t = Tables(spark, root)
    return reports.settlement_progress(t.outbox_invoices, t.outbox_due_dates)
