"""Delivery batches and the receiver's JSON documents.

Due dates are nested by one aggregate per invoice key and one join, instead of a
correlated subquery per invoice. Top-n batches use ``orderBy().limit()``, which Spark
plans as a map-side top-k (``TakeOrderedAndProject``); with ``limit=None`` the whole
backlog is produced without a global sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.functions.columns import is_pending, iso_date, iso_midnight_utc, pinned
from ledgerlift.schemas import CUSTOMER_COLUMNS, DUE_DATE_LIST, INVOICE_COLUMNS, MONEY

CUSTOMER_FIELDS = CUSTOMER_COLUMNS.fieldNames()
INVOICE_FIELDS = INVOICE_COLUMNS.fieldNames()
DEFAULT_BATCH = 50
SUM_TYPE = "decimal(25,2)"


def _limit(df: DataFrame, order: list, limit: int | None) -> DataFrame:
    return df if limit is None else df.orderBy(*order).limit(limit)


def next_customer_batch(customers: DataFrame, limit: int | None = DEFAULT_BATCH) -> DataFrame:
    """Pending customers with the smallest ids: id and the 14 payload columns."""
    pending = customers.where(is_pending()).select("id", *CUSTOMER_FIELDS)
    return _limit(pending, [F.col("id").asc()], limit)


def due_date_lists(due_dates: DataFrame, pending_only: bool = True) -> DataFrame:
    """Per invoice key: ``due_dates`` as (due_date text, amount) sorted by date then amount."""
    rows = due_dates.where(is_pending()) if pending_only else due_dates
    item = F.struct(iso_date("due_date").alias("due_date"), F.col("amount").cast(MONEY).alias("amount"))
    return (rows.groupBy(F.col("invoice_sage_id").alias("_invoice_key"))
            .agg(F.sort_array(F.collect_list(item)).alias("due_dates")))


def nest_due_dates(invoices: DataFrame, due_dates: DataFrame) -> DataFrame:
    """Each distinct invoice key with its pending due dates (empty list, not null, when none)."""
    keys = invoices.select("sage_id").distinct()
    lists = due_date_lists(due_dates)
    nested = keys.join(lists, F.col("sage_id") == F.col("_invoice_key"), "left")
    arr = F.coalesce(F.col("due_dates"), F.array().cast(DUE_DATE_LIST))
    return nested.select("sage_id", arr.alias("due_dates"), F.size(arr).cast("int").alias("n_due_dates"))


def next_invoice_batch(invoices: DataFrame, due_dates: DataFrame, limit: int | None = DEFAULT_BATCH) -> DataFrame:
    """Newest pending invoices that have a pending due date, each with those due dates nested.

    For the whole backlog (``limit=None``) the join with the per-key lists is both the existence test
    and the nesting. For a batch the newest candidates are picked first (semi-join and top-k) and only
    their due dates are nested. Nothing passes through the driver, whatever the ``limit``.
    """
    order = [F.col("invoice_date").desc(), F.col("sage_id").asc(), F.col("id").asc()]
    waiting = due_dates.where(is_pending())
    candidates = invoices.where(is_pending()).select("id", *INVOICE_FIELDS)
    if limit is not None:
        keys = waiting.select(F.col("invoice_sage_id").alias("_pending_key"))
        candidates = (candidates.join(keys, F.col("sage_id") == F.col("_pending_key"), "left_semi")
                      .orderBy(*order).limit(limit))
        waiting = waiting.join(candidates.select(F.col("sage_id").alias("_picked")),
                               F.col("invoice_sage_id") == F.col("_picked"), "left_semi")
    batch = candidates.join(due_date_lists(waiting), F.col("sage_id") == F.col("_invoice_key"), "inner").select(
        "id", *INVOICE_FIELDS, F.col("due_dates").cast(DUE_DATE_LIST).alias("due_dates"))
    return batch if limit is None else batch.orderBy(*order)


def _json(struct_col) -> F.Column:
    return F.to_json(struct_col, {"ignoreNullFields": "false"})


def customer_payloads(customers: DataFrame, limit: int | None = None) -> DataFrame:
    """Pending customers as the receiver's JSON objects: 14 fields, nulls kept."""
    batch = next_customer_batch(customers, limit)
    return batch.select("id", "sage_id", _json(F.struct(*CUSTOMER_FIELDS)).alias("payload"))


def invoice_document(batch: DataFrame) -> F.Column:
    fields = [iso_midnight_utc("invoice_date").alias(c) if c == "invoice_date" else F.col(c)
              for c in INVOICE_FIELDS]
    return _json(F.struct(*fields, F.col("due_dates")))


def invoice_payloads(invoices: DataFrame, due_dates: DataFrame, limit: int | None = None) -> DataFrame:
    """Sendable invoices as nested JSON documents (dates in the receiver's formats, nulls kept)."""
    batch = next_invoice_batch(invoices, due_dates, limit)
    return batch.select("id", "sage_id", invoice_document(batch).alias("payload"))


def with_totals(batch: DataFrame) -> DataFrame:
    """``batch`` with the exact sum of each invoice's nested amounts and its gap; |gap| > 0.01 is flagged.

    The lambda casts back to the accumulator's decimal type so the fold stays exact.
    """
    due_total = F.aggregate("due_dates", F.lit(0).cast(SUM_TYPE),
                            lambda acc, x: (acc + x["amount"]).cast(SUM_TYPE))
    return (batch.withColumn("due_total", due_total)
            .withColumn("gap", (F.col("total_amount") - F.col("due_total")).cast("decimal(26,2)"))
            .withColumn("flagged", F.abs(F.col("gap")) > F.lit(0.01).cast("decimal(3,2)")))


def check_totals(batch: DataFrame) -> DataFrame:
    """Each invoice's total against its nested due dates."""
    return with_totals(batch).select("id", "sage_id", "total_amount", "due_total", "gap", "flagged")


def mismatch_count(checked: DataFrame) -> DataFrame:
    return checked.agg(F.count(F.lit(1)).alias("checked"), F.count_if("flagged").alias("flagged"))


def preview_payloads(invoices: DataFrame, due_dates: DataFrame, n: int = 2) -> DataFrame:
    """The ``n`` newest invoices having any due date, with all their due dates as JSON text.

    The top ``n`` are found first (kept as ``n`` local rows), so only their due dates are
    read and nested, through an ``IN`` filter on the scan.
    """
    with_any = invoices.join(due_dates.select(F.col("invoice_sage_id").alias("_k")),
                             F.col("sage_id") == F.col("_k"), "left_semi")
    top = pinned(with_any.orderBy(F.col("invoice_date").desc(), F.col("sage_id"), F.col("id")).limit(n))
    keys = sorted({r.sage_id for r in top.select("sage_id").collect()})
    lists = (due_dates.where(F.col("invoice_sage_id").isin(keys))
             .groupBy(F.col("invoice_sage_id").alias("_invoice_key"))
             .agg(F.collect_list(F.struct(iso_date("due_date").alias("due_date"), F.col("amount"))).alias("_all")))
    fields = [iso_date("invoice_date").alias(c) if c == "invoice_date" else F.col(c) for c in INVOICE_FIELDS]
    return (top.join(lists, F.col("sage_id") == F.col("_invoice_key"), "left")
            .select("id", *fields, F.to_json(F.col("_all")).alias("due_dates_json")))
