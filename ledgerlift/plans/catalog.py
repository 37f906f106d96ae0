"""Every job by name, for the command line and the test suite, plus their reference SQL.

A reference SQL file states, in plain SQL over the same tables, what its job returns;
the tests run it in DuckDB and compare. Jobs whose output includes freshly issued ids
or JSON text have no such file and are checked by properties instead.
"""

from __future__ import annotations

from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.plans import acknowledge, changes, delivery, drain, history, lifecycle, loads, nightly, outages, reports, resync, restore, staging
from ledgerlift.streaming import acknowledgements, landing, outbox, sync, upserts

Job = Callable[[SparkSession, str], DataFrame]

JOBS: dict[str, Job] = {
    "map_customers": staging.map_customers,
    "map_invoices": staging.map_invoices,
    "map_due_dates": staging.map_due_dates,
    "account_eligibility": staging.account_eligibility,
    "document_eligibility": staging.document_eligibility,
    "entry_eligibility": staging.entry_eligibility,
    "distinct_due_dates": staging.distinct_due_dates,
    "staging_violations": staging.staging_violations,
    "backfill_customers": staging.backfill_customers,
    "backfill_invoices": staging.backfill_invoices,
    "backfill_due_dates": staging.backfill_due_dates,
    "assign_ids": staging.assign_ids,
    "backfill_outbox": loads.backfill_outbox,
    "initial_load": loads.initial_load,
    "apply_change_feeds": loads.apply_change_feeds,
    "latest_account_changes": changes.latest_account_changes,
    "latest_document_changes": changes.latest_document_changes,
    "latest_entry_changes": changes.latest_entry_changes,
    "upsert_customers": changes.upsert_customers,
    "upsert_invoices": changes.upsert_invoices,
    "upsert_due_dates": changes.upsert_due_dates,
    "noop_changes": changes.noop_changes,
    "moved_due_dates": changes.moved_due_dates,
    "change_lag": changes.change_lag,
    "busiest_change_keys": changes.busiest_change_keys,
    "next_customer_batch": delivery.next_customer_batch,
    "next_invoice_batch": delivery.next_invoice_batch,
    "customer_payloads": delivery.customer_payloads,
    "invoice_payloads": delivery.invoice_payloads,
    "nest_due_dates": delivery.nest_due_dates,
    "invoices_with_pending_due_dates": delivery.invoices_with_pending_due_dates,
    "check_totals": delivery.check_totals,
    "mismatch_count": delivery.mismatch_count,
    "preview_payloads": delivery.preview_payloads,
    "parse_acks": acknowledge.parse_acks,
    "accepted_keys": acknowledge.accepted_keys,
    "delivery_summary": acknowledge.delivery_summary,
    "response_outcomes": acknowledge.response_outcomes,
    "ack_status_counts": acknowledge.ack_status_counts,
    "rejected_keys": acknowledge.rejected_keys,
    "unknown_ack_keys": acknowledge.unknown_ack_keys,
    "cascade_unsent_due_dates": acknowledge.cascade_unsent_due_dates,
    "mark_customers_synced": acknowledge.mark_customers_synced,
    "mark_invoices_synced": acknowledge.mark_invoices_synced,
    "purge_customers": acknowledge.purge_customers,
    "purge_invoices": acknowledge.purge_invoices,
    "apply_acknowledgements": acknowledge.apply_acknowledgements,
    "purge_acknowledged": acknowledge.purge_acknowledged,
    "sync_stats": reports.sync_stats,
    "pending_amount_text": reports.pending_amount_text,
    "reconcile": reports.reconcile,
    "reconcile_summary": reports.reconcile_summary,
    "latest_reconciliation": reports.latest_reconciliation,
    "invoice_due_date_join": reports.invoice_due_date_join,
    "row_counts": reports.row_counts,
    "pending_rows": reports.pending_rows,
    "sync_progress_daily": reports.sync_progress_daily,
    "duplicate_staged_keys": reports.duplicate_staged_keys,
    "backlog_by_customer": reports.backlog_by_customer,
    "orphan_invoices": reports.orphan_invoices,
    "orphan_due_dates": reports.orphan_due_dates,
    "stranded_invoices": reports.stranded_invoices,
    "staged_customer_drift": reports.staged_customer_drift,
    "staged_invoice_drift": reports.staged_invoice_drift,
    "staged_due_date_drift": reports.staged_due_date_drift,
    "ineligible_staged_rows": reports.ineligible_staged_rows,
    "receivables_aging": reports.receivables_aging,
    "credit_exposure": reports.credit_exposure,
    "settlement_progress": reports.settlement_progress,
    "cycle_history": history.cycle_history,
    "delivery_ledger": history.delivery_ledger,
    "stale_at_receiver": history.stale_at_receiver,
    "payment_behaviour": history.payment_behaviour,
    "source_history": history.source_history,
    "delivery_latency": history.delivery_latency,
    "receiver_outdated_values": history.receiver_outdated_values,
    "customer_statements": history.customer_statements,
    "lost_references": history.lost_references,
    "outbox_lifecycle": lifecycle.outbox_lifecycle,
    "resync_outbox": resync.resync_outbox,
    "drain_backlog": drain.drain_backlog,
    "sync_through_outages": outages.sync_through_outages,
    "nightly_purge_sync": nightly.nightly_purge_sync,
    "restore_outbox": restore.restore_outbox,
    "deliver_payloads": delivery.deliver_payloads,
    "sync_cycle": delivery.sync_cycle,
    "stream_customer_upserts": upserts.stream_customer_upserts,
    "stream_invoice_upserts": upserts.stream_invoice_upserts,
    "stream_due_date_upserts": upserts.stream_due_date_upserts,
    "dedup_change_feeds": landing.dedup_change_feeds,
    "stream_acknowledgements": acknowledgements.stream_acknowledgements,
    "stream_sync": sync.stream_sync,
    "stream_outbox": outbox.stream_outbox,
}

SQL_DIR = Path(__file__).resolve().parent


def reference_sql(name: str) -> str | None:
    """The reference SQL of job ``name`` (DuckDB dialect over tables named as in ``root``)."""
    path = SQL_DIR / f"{name}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None


def reference_sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
