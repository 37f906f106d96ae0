"""Reports over the source extracts: account statements, and references that exact comparison loses."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlift.operators import eligibility as elig
from ledgerlift.operators.mapping import map_due_dates

TOTAL = "decimal(25,2)"
LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def customer_statements(documents: DataFrame, entries: DataFrame) -> DataFrame:
    """Opening balance, invoiced, settled and closing balance per customer and month with a movement.

    An entry counts if it is a due date of a document that the backfill would take. It is invoiced on the document's date
    and settled on its settlement date, or when it was due if none is recorded.
    """
    invoices = (documents.where(elig.document_backfill_eligible()).select(F.col("DO_Piece").alias("_piece"), "DO_Date")
                .dropDuplicates(["_piece"]))
    due = map_due_dates(entries.where(elig.entry_eligible()).dropDuplicates(["EC_No"]), "EC_Piece")
    movements = due.join(invoices, F.col("EC_Piece") == F.col("_piece")).select("customer_sage_id", F.explode(F.array(
        F.struct(F.col("DO_Date").alias("day"), F.col("amount").alias("invoiced"), F.lit(0).cast("decimal(15,2)").alias("settled")),
        F.struct(F.coalesce("date_regle", "due_date").alias("day"), F.lit(0).cast("decimal(15,2)").alias("invoiced"),
                 F.col("montant_regle").alias("settled")))).alias("m")).where("m.invoiced <> 0 OR m.settled <> 0")
    months = movements.groupBy("customer_sage_id", F.trunc("m.day", "month").alias("month")).agg(
        F.sum("m.invoiced").cast(TOTAL).alias("invoiced"), F.sum("m.settled").cast(TOTAL).alias("settled"))
    so_far = F.sum(F.col("invoiced") - F.col("settled")).over(Window.partitionBy("customer_sage_id").orderBy("month")).cast(TOTAL)
    return months.withColumn("closing", so_far).select(
        "customer_sage_id", "month", (F.col("closing") - F.col("invoiced") + F.col("settled")).cast(TOTAL).alias("opening"),
        "invoiced", "settled", "closing")


def _loose(key: str) -> Column:
    """A key as databases commonly compare it: without case of A-Z and trailing spaces."""
    return F.rtrim(F.translate(key, LETTERS, LETTERS.lower()))


def lost_references(accounts: DataFrame, documents: DataFrame, entries: DataFrame) -> DataFrame:
    """Values that refer to no key exactly but to one or more loosely, with their rows and amounts.

    Values are counted before they meet the keys, so a value behind many rows is compared once.
    """
    documents, entries = documents.dropDuplicates(["DO_Piece"]), entries.dropDuplicates(["EC_No"])
    parts = []
    for name, rows, value, amount, keys in (
            ("document_account", documents, "DO_Tiers", "DO_TotalTTC", accounts.select(F.col("CT_Num").alias("key"))),
            ("entry_document", entries, "EC_Piece", "EC_Montant", documents.select(F.col("DO_Piece").alias("key"))),
            ("entry_account", entries, "CT_Num", "EC_Montant", accounts.select(F.col("CT_Num").alias("key")))):
        used = rows.where(F.col(value).isNotNull()).groupBy(F.col(value).alias("lost_value")).agg(
            F.count(F.lit(1)).alias("n_rows"), F.sum(amount).cast(TOTAL).alias("amount"))
        loosely = keys.groupBy(_loose("key").alias("loose")).agg(F.array_sort(F.collect_set("key")).alias("candidates"))
        parts.append(used.join(keys, F.col("lost_value") == F.col("key"), "left_anti")
                     .join(loosely, _loose("lost_value") == F.col("loose"))
                     .select(F.lit(name).alias("reference"), "lost_value", "candidates", "n_rows", "amount"))
    return reduce(DataFrame.unionByName, parts)
