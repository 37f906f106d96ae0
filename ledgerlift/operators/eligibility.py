"""Which source rows each load path stages.

The change path (merge) only needs the customer prefix and, for documents, the posted
invoice type; the backfill also wants a name, a recent date and a positive total.
Each test is a plain predicate that Parquet can push down (the prefix becomes
``StringStartsWith``); as a filter, a null input drops the row. The reported flags are
false, never null, on a null input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.functions.columns import all_true, flag, starts_with

# Customer accounts start with '411'; the backfill takes documents from 2020-01-01 and due
# dates after that day; document type 7 is a posted sales invoice.
CUSTOMER_PREFIX = "411"
CUTOFF = dt.date(2020, 1, 1)
INVOICE_TYPES = (7,)


def account_merge_eligible(prefix: str = CUSTOMER_PREFIX) -> Column:
    return starts_with("CT_Num", prefix)


def account_backfill_eligible(prefix: str = CUSTOMER_PREFIX) -> Column:
    return all_true(account_merge_eligible(prefix), F.col("CT_Intitule").isNotNull())


def document_merge_eligible(prefix: str = CUSTOMER_PREFIX, types: tuple[int, ...] = INVOICE_TYPES) -> Column:
    return all_true(F.col("DO_Type").isin(*types), starts_with("DO_Tiers", prefix))


def document_backfill_eligible(prefix: str = CUSTOMER_PREFIX, types: tuple[int, ...] = INVOICE_TYPES,
                               cutoff: dt.date = CUTOFF) -> Column:
    return all_true(document_merge_eligible(prefix, types), F.col("DO_Date") >= F.lit(cutoff),
                    F.col("DO_TotalTTC") > 0)


def entry_eligible(prefix: str = CUSTOMER_PREFIX, cutoff: dt.date = CUTOFF) -> Column:
    """A customer due-date line: settlement line type 1, customer account, due after the cutoff, positive."""
    return all_true(F.col("N_Reglement") == 1, starts_with("CT_Num", prefix),
                    F.col("EC_Echeance") > F.lit(cutoff), F.col("EC_Montant") > 0)


def account_eligibility(accounts: DataFrame) -> DataFrame:
    """One row per account number with both load-path flags."""
    return accounts.select(
        "CT_Num",
        flag(account_merge_eligible()).alias("merge_eligible"),
        flag(account_backfill_eligible()).alias("backfill_eligible"),
    ).distinct()


def document_eligibility(documents: DataFrame) -> DataFrame:
    return documents.select(
        "DO_Piece",
        flag(document_merge_eligible()).alias("merge_eligible"),
        flag(document_backfill_eligible()).alias("backfill_eligible"),
    ).distinct()


def entry_eligibility(entries: DataFrame) -> DataFrame:
    return entries.select("EC_No", flag(entry_eligible()).alias("eligible")).distinct()


MERGE_TEST = {"customers": account_merge_eligible, "invoices": document_merge_eligible, "due_dates": entry_eligible}
