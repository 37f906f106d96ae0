"""Mapping, eligibility, rule checks and insert-only backfills of single tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.operators import conform, eligibility, maintain, mapping
from ledgerlift.operators.keys import highest_id
from ledgerlift.schemas import CUSTOMERS, DUE_DATES, INVOICES
from ledgerlift.sources.tables import Tables


def map_customers(spark: SparkSession, root: str) -> DataFrame:
    """Every account row mapped to the staged customer model, no filter."""
    return mapping.map_customers(Tables(spark, root).accounts)


def map_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Every document header mapped to the staged invoice model, no filter."""
    return mapping.map_invoices(Tables(spark, root).doc_headers)


def map_due_dates(spark: SparkSession, root: str) -> DataFrame:
    """Every ledger entry mapped to the staged due-date model, no filter."""
    return mapping.map_due_dates(Tables(spark, root).ledger_entries)


def account_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """Per account number: staged by the change path (merge) and by the backfill?"""
    return eligibility.account_eligibility(Tables(spark, root).accounts)


def document_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """Per document number: staged as an invoice by the merge and by the backfill?"""
    return eligibility.document_eligibility(Tables(spark, root).doc_headers)


def entry_eligibility(spark: SparkSession, root: str) -> DataFrame:
    """Per entry number: is it a customer due date to stage?"""
    return eligibility.entry_eligibility(Tables(spark, root).ledger_entries)


def distinct_due_dates(spark: SparkSession, root: str) -> DataFrame:
    """Eligible ledger entries mapped to due dates, one row per distinct mapped row."""
    return maintain.distinct_due_dates(Tables(spark, root).ledger_entries)


def staging_violations(spark: SparkSession, root: str) -> DataFrame:
    """Backfill candidates' values that break the staging tables' NOT NULL and length rules."""
    t = Tables(spark, root)
    customers = conform.staging_violations(maintain.customer_candidates(t.accounts), CUSTOMERS)
    invoices = conform.staging_violations(maintain.invoice_candidates(t.doc_headers), INVOICES)
    due_dates = conform.staging_violations(
        mapping.map_due_dates(t.ledger_entries.where(eligibility.entry_eligible())), DUE_DATES)
    return customers.unionByName(invoices).unionByName(due_dates)


def backfill_customers(spark: SparkSession, root: str) -> DataFrame:
    """Outbox customers after an insert-only load of eligible accounts not staged yet."""
    t = Tables(spark, root)
    return maintain.backfill_customers(t.accounts, t.outbox_customers)


def backfill_invoices(spark: SparkSession, root: str) -> DataFrame:
    """Outbox invoices after an insert-only load of eligible invoice headers not staged yet."""
    t = Tables(spark, root)
    return maintain.backfill_invoices(t.doc_headers, t.outbox_invoices)


def backfill_due_dates(spark: SparkSession, root: str) -> DataFrame:
    """Due-date backfill after the invoice backfill of the same run (its new invoices count)."""
    t = Tables(spark, root)
    # Staged invoices and candidates together are the invoices staged afterwards; only their keys matter here.
    invoice_keys = (t.outbox_invoices.select("sage_id")
                    .unionByName(maintain.invoice_candidates(t.doc_headers).select("sage_id")))
    return maintain.backfill_due_dates(t.ledger_entries, t.outbox_due_dates, invoice_keys)


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """New ids for the customers the backfill would add: above every id already issued."""
    t = Tables(spark, root)
    added = maintain.added_customers(t.accounts, t.outbox_customers, highest_id(t.outbox_customers))
    return added.select("sage_id", "id")
