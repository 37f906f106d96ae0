"""Map source extracts to the canonical staged model (customers, invoices, due dates).

Each mapping is a single projection, so it fuses into the scan's codegen stage and
never shuffles. Defaults are parameters with the accounting system's usual values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.schemas import MONEY

# Values the staged model is defined with: currency 'XOF', a 30-day payment delay when the
# price category is missing, 30 days allowed overdue, creator 'SAGE' when none is recorded,
# risk 'low' for quality 'FIDELE', 'medium' for 'PROSPECT', 'high' otherwise, and
# settlement dates on or before 1900-01-01 meaning "not settled".
NO_SETTLEMENT = dt.date(1900, 1, 1)


def customer_columns(currency: str = "XOF", default_delay: int = 30, max_days_overdue: int = 30) -> list[Column]:
    return [
        F.col("CT_Num").alias("sage_id"),
        F.col("CT_Num").alias("code"),
        F.col("CT_Intitule").alias("company_name"),
        F.col("CT_Contact").alias("contact_name"),
        F.col("CT_EMail").alias("email"),
        F.col("CT_Telephone").alias("phone"),
        F.concat(F.coalesce(F.col("CT_Adresse"), F.lit("")), F.lit(" "),
                 F.coalesce(F.col("CT_Complement"), F.lit(""))).alias("address"),
        F.coalesce(F.col("N_CatTarif"), F.lit(default_delay)).cast("int").alias("payment_delay"),
        F.lit(currency).alias("currency"),
        F.col("CT_Encours").cast(MONEY).alias("credit_limit"),
        F.lit(max_days_overdue).cast("int").alias("max_days_overdue"),
        F.when(F.col("CT_Qualite") == "FIDELE", "low")
         .when(F.col("CT_Qualite") == "PROSPECT", "medium")
         .otherwise("high").alias("risk_level"),
        F.col("CT_Commentaire").alias("notes"),
        (F.coalesce(F.col("CT_Sommeil"), F.lit(0)) == 0).alias("is_active"),
    ]


def invoice_columns(currency: str = "XOF", default_creator: str = "SAGE") -> list[Column]:
    ref = F.coalesce(F.col("DO_Ref"), F.lit(""))
    return [
        F.col("DO_Piece").alias("sage_id"),
        F.col("DO_Piece").alias("invoice_number"),
        F.col("DO_Tiers").alias("customer_sage_id"),
        ref.alias("reference"),
        F.when(F.col("DO_Type") == 6, "credit_note").otherwise("invoice").alias("type"),
        F.col("DO_Date").alias("invoice_date"),
        F.lit(currency).alias("currency"),
        F.col("DO_TotalTTC").cast(MONEY).alias("total_amount"),
        ref.alias("notes"),
        F.coalesce(F.col("cbCreateur"), F.lit(default_creator)).alias("created_by"),
    ]


def due_date_columns(key_length: int = 50) -> list[Column]:
    return [
        F.substring(F.col("EC_Piece"), 1, key_length).alias("invoice_sage_id"),
        F.col("CT_Num").alias("customer_sage_id"),
        F.col("EC_No").cast("bigint").alias("sage_ecriture_id"),
        F.col("EC_Echeance").alias("due_date"),
        F.col("EC_Montant").cast(MONEY).alias("amount"),
        F.coalesce(F.col("EC_StatusRegle"), F.lit(0)).cast("int").alias("status_regle"),
        F.coalesce(F.col("EC_MontantRegle"), F.lit(0).cast(MONEY)).cast(MONEY).alias("montant_regle"),
        F.when(F.col("EC_DateRegle") > F.lit(NO_SETTLEMENT), F.col("EC_DateRegle")).alias("date_regle"),
        F.col("EC_Reference").alias("reference"),
    ]


def map_customers(accounts: DataFrame, *extra: str, **defaults) -> DataFrame:
    """Accounts → the 14 customer business columns; ``extra`` columns ride along unchanged."""
    return accounts.select(*customer_columns(**defaults), *extra)


def map_invoices(documents: DataFrame, *extra: str, **defaults) -> DataFrame:
    """Document headers → the 10 invoice business columns."""
    return documents.select(*invoice_columns(**defaults), *extra)


def map_due_dates(entries: DataFrame, *extra: str, **defaults) -> DataFrame:
    """Ledger entries → the 9 due-date business columns (document number cut to 50 characters)."""
    return entries.select(*due_date_columns(**defaults), *extra)


MAPPERS = {"customers": map_customers, "invoices": map_invoices, "due_dates": map_due_dates}
