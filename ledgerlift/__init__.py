"""Accounts-receivable outbox engine on Spark.

Maps accounting extracts (accounts, document headers, ledger entries) to a canonical
model of customers, invoices and due dates; keeps outbox tables current through
batch backfills and change-feed upserts; builds the receiver's JSON payloads; applies
its acknowledgements; and reports backlog, drift and mismatched totals.
"""
