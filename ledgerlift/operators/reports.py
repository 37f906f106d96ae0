"""Reports over the outbox tables: reconciliation, backlog, progress, drift and orphans.

Counts that would take one scalar subquery each are conditional aggregates here, so
every table is scanned once per report.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.functions.columns import (differing_columns, flag, french_amount, grouped_integer, is_pending,
                                          is_synced, pinned, xof)
from ledgerlift.operators import eligibility as elig
from ledgerlift.operators.mapping import map_customers, map_due_dates, map_invoices
from ledgerlift.schemas import CUSTOMER_COLUMNS, DUE_DATE_COLUMNS, INVOICE_COLUMNS

RECONCILE_KEYS = ["sage_id", "customer_sage_id", "invoice_date", "total_amount"]


def invoice_due_date_join(invoices: DataFrame, due_dates: DataFrame) -> DataFrame:
    """Each invoice row with each of its due dates; invoices without any keep one null-padded row."""
    i = invoices.alias("i")
    d = due_dates.alias("d")
    return i.join(d, F.col("d.invoice_sage_id") == F.col("i.sage_id"), "left").select(
        F.col("i.id").alias("invoice_id"), F.col("i.sage_id"), F.col("i.total_amount"), F.col("i.invoice_date"),
        F.col("d.id").alias("due_date_id"), F.col("d.amount"), F.col("d.due_date"),
        F.col("d.synced").alias("synced_due"))


def due_date_totals(due_dates: DataFrame) -> DataFrame:
    """Per invoice key: number of staged due dates and their exact sum (map-side combined)."""
    return due_dates.groupBy(F.col("invoice_sage_id").alias("_invoice_key")).agg(
        F.count("id").alias("_n"), F.sum("amount").alias("_total"))


def _verdict(gap) -> F.Column:
    return F.when(gap.isNull(), F.lit(None).cast("string")).when(F.abs(gap) < 1, "OK").otherwise("DIFFERENCE")


def reconcile(invoices: DataFrame, due_dates: DataFrame) -> DataFrame:
    """Per (sage_id, customer, date, total): due-date count and sum, gap and OK/DIFFERENCE.

    Equivalent to grouping the invoice/due-date left join, but the due dates are summed
    per invoice key first, so the join is one-to-one and never multiplies rows; an
    invoice staged twice still counts each due date once per copy.
    """
    totals = due_date_totals(due_dates)
    joined = invoices.select(*RECONCILE_KEYS).join(totals, F.col("sage_id") == F.col("_invoice_key"), "left")
    grouped = joined.groupBy(*RECONCILE_KEYS).agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("due_date_count"),
        F.sum("_total").cast("decimal(25,2)").alias("due_date_total"))
    gap = (F.col("total_amount") - F.col("due_date_total")).cast("decimal(26,2)")
    return grouped.withColumn("gap", gap).withColumn("status", _verdict(F.col("gap")))


def reconcile_summary(reconciled: DataFrame) -> DataFrame:
    return reconciled.agg(
        F.count_if(F.col("status") == "OK").alias("ok"),
        F.count_if(F.col("status") == "DIFFERENCE").alias("difference"),
        F.count_if(F.col("status").isNull()).alias("no_due_dates"))


RECONCILIATION_LABEL = "FACTURES AVEC ÉCHÉANCES"
OK_TEXT = "✅ OK"
DIFFERENCE_TEXT = "⚠️ DIFFÉRENCE: "


def latest_reconciliation(invoices: DataFrame, due_dates: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` newest reconciled invoices as the backfill report prints them.

    The newest ``n`` groups are picked from the invoices first (a top-k, kept as ``n``
    local rows), and only their due dates are read: the ``n`` keys become an ``IN`` filter
    that reaches the Parquet scan.
    """
    order = [F.col("invoice_date").desc(), F.col("sage_id"), F.col("customer_sage_id"), F.col("total_amount")]
    groups = invoices.groupBy(*RECONCILE_KEYS).agg(F.count(F.lit(1)).alias("_copies"))
    top = pinned(groups.orderBy(*order).limit(n))
    keys = sorted({r.sage_id for r in top.select("sage_id").collect()})
    totals = due_date_totals(due_dates.where(F.col("invoice_sage_id").isin(keys)))
    joined = top.join(F.broadcast(totals), F.col("sage_id") == F.col("_invoice_key"), "left")
    count = (F.col("_copies") * F.coalesce(F.col("_n"), F.lit(0))).cast("bigint")
    total = (F.col("_total") * F.col("_copies")).cast("decimal(25,2)")
    gap = (F.col("total_amount") - total).cast("decimal(26,2)")
    verdict = _verdict(gap)
    return joined.orderBy(*order).select(
        F.lit(RECONCILIATION_LABEL).alias("label"),
        F.col("sage_id").alias("facture"),
        F.col("customer_sage_id").alias("client"),
        F.date_format("invoice_date", "dd/MM/yyyy").alias("date_facture"),
        xof(F.col("total_amount")).alias("montant_facture"),
        count.alias("nb_echeances"),
        F.when(total.isNotNull(), xof(total)).alias("total_echeances"),
        F.when(verdict == "OK", F.lit(OK_TEXT))
         .when(verdict == "DIFFERENCE", F.concat(F.lit(DIFFERENCE_TEXT), grouped_integer(gap)))
         .alias("validation"),
    )


def pending_amount(invoices: DataFrame) -> DataFrame:
    return invoices.agg(F.sum(F.when(is_pending(), F.col("total_amount"))).cast("decimal(25,2)").alias("pending_amount"))


def sync_stats(customers: DataFrame, invoices: DataFrame, due_dates: DataFrame) -> DataFrame:
    """One row: total / synced / pending per table and the pending invoice amount (null if none).

    The three tables are tagged and stacked, so one aggregation answers all ten values.
    """
    stacked = (customers.select(F.lit("customers").alias("_t"), "synced", F.lit(None).cast("decimal(15,2)")
                                .alias("total_amount"))
               .unionByName(invoices.select(F.lit("invoices").alias("_t"), "synced", "total_amount"))
               .unionByName(due_dates.select(F.lit("due_dates").alias("_t"), "synced",
                                             F.lit(None).cast("decimal(15,2)").alias("total_amount"))))
    counts = []
    for table in ("customers", "invoices", "due_dates"):
        mine = F.col("_t") == table
        counts += [F.count_if(mine).alias(f"{table}_total"),
                   F.count_if(mine & is_synced()).alias(f"{table}_synced"),
                   F.count_if(mine & is_pending()).alias(f"{table}_pending")]
    amount = F.sum(F.when((F.col("_t") == "invoices") & is_pending(), F.col("total_amount")))
    return stacked.agg(*counts, amount.cast("decimal(25,2)").alias("pending_amount"))


def pending_amount_text(invoices: DataFrame) -> DataFrame:
    """The pending amount as the French-locale progress line shows it, null when nothing is due."""
    amount = F.col("pending_amount")
    text = F.when(amount.isNotNull() & (amount != 0), F.concat(french_amount(amount), F.lit(" XOF")))
    return pending_amount(invoices).select("pending_amount", text.alias("amount_text"))


def row_counts(customers: DataFrame, invoices: DataFrame, due_dates: DataFrame) -> DataFrame:
    parts = [t.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
             for name, t in (("outbox_customers", customers), ("outbox_invoices", invoices),
                             ("outbox_due_dates", due_dates))]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def _keyed(customers: DataFrame, invoices: DataFrame, due_dates: DataFrame) -> DataFrame:
    """The three tables as (entity, id, business_key, synced, sync_date)."""
    cols = ["id", "synced", "sync_date"]
    return (customers.select(F.lit("customers").alias("entity"), F.col("sage_id").alias("business_key"), *cols)
            .unionByName(invoices.select(F.lit("invoices").alias("entity"),
                                         F.col("sage_id").alias("business_key"), *cols))
            .unionByName(due_dates.select(F.lit("due_dates").alias("entity"),
                                          F.col("sage_ecriture_id").cast("string").alias("business_key"), *cols)))


def pending_rows(customers: DataFrame, invoices: DataFrame, due_dates: DataFrame) -> DataFrame:
    return _keyed(customers, invoices, due_dates).where(is_pending()).select("entity", "id", "business_key")


def sync_progress_daily(customers: DataFrame, invoices: DataFrame, due_dates: DataFrame) -> DataFrame:
    rows = _keyed(customers, invoices, due_dates).where(is_synced() & F.col("sync_date").isNotNull())
    return rows.groupBy("entity", F.to_date("sync_date").alias("sync_day")).agg(F.count(F.lit(1)).alias("n_rows"))


def duplicate_staged_keys(customers: DataFrame, invoices: DataFrame, due_dates: DataFrame) -> DataFrame:
    """Business keys held by two or more staged rows, with their ids.

    Keys are counted first (fixed-width, map-side combined); ids are gathered only for
    the repeated keys.
    """
    keyed = _keyed(customers, invoices, due_dates)
    repeated = (keyed.groupBy("entity", "business_key").agg(F.count(F.lit(1)).alias("n_rows"))
                .where(F.col("n_rows") >= 2))
    return (keyed.join(repeated, ["entity", "business_key"], "left_semi")
            .groupBy("entity", "business_key").agg(
                F.count(F.lit(1)).alias("n_rows"),
                F.array_sort(F.collect_list("id")).alias("ids"),
                F.count_if(is_pending()).alias("pending")))


def backlog_by_customer(invoices: DataFrame, due_dates: DataFrame) -> DataFrame:
    """Per customer with any pending row: pending invoices, their amount, pending due dates, oldest date.

    Both tables are projected to one shape and grouped once (map-side combined, so a
    large customer reaches the reducer as one partial row per map task).
    """
    inv = invoices.where(is_pending()).select(
        "customer_sage_id", F.lit(1).alias("_inv"), F.lit(0).alias("_dd"),
        F.col("total_amount").alias("_amount"), F.col("invoice_date").alias("_date"))
    dd = due_dates.where(is_pending()).select(
        "customer_sage_id", F.lit(0).alias("_inv"), F.lit(1).alias("_dd"),
        F.lit(None).cast("decimal(15,2)").alias("_amount"), F.lit(None).cast("date").alias("_date"))
    return inv.unionByName(dd).groupBy("customer_sage_id").agg(
        F.sum("_inv").cast("bigint").alias("pending_invoices"),
        F.sum("_amount").cast("decimal(25,2)").alias("pending_amount"),
        F.sum("_dd").cast("bigint").alias("pending_due_dates"),
        F.min("_date").alias("oldest_pending_invoice"))


def orphan_invoices(invoices: DataFrame, customers: DataFrame) -> DataFrame:
    keys = customers.select(F.col("sage_id").alias("_customer_key"))
    return (invoices.join(keys, F.col("customer_sage_id") == F.col("_customer_key"), "left_anti")
            .select("id", "sage_id", "customer_sage_id", "synced"))


def orphan_due_dates(due_dates: DataFrame, invoices: DataFrame) -> DataFrame:
    keys = invoices.select(F.col("sage_id").alias("_invoice_key"))
    return (due_dates.join(keys, F.col("invoice_sage_id") == F.col("_invoice_key"), "left_anti")
            .select("id", "sage_ecriture_id", "invoice_sage_id", "customer_sage_id", "synced"))


def _due_date_states(due_dates: DataFrame) -> DataFrame:
    return due_dates.groupBy(F.col("invoice_sage_id").alias("_invoice_key")).agg(
        F.count(F.lit(1)).alias("_all"), F.count_if(is_pending()).alias("_pending"))


def stranded_invoices(invoices: DataFrame, due_dates: DataFrame) -> DataFrame:
    """Pending invoices with no pending due date: no delivery cycle ever sends them."""
    states = _due_date_states(due_dates)
    return (invoices.where(is_pending())
            .join(states, F.col("sage_id") == F.col("_invoice_key"), "left")
            .where(F.coalesce(F.col("_pending"), F.lit(0)) == 0)
            .select("id", "sage_id", "total_amount", F.coalesce(F.col("_all"), F.lit(0)).cast("bigint").alias("due_dates")))


def invoices_with_pending_due_dates(invoices: DataFrame, due_dates: DataFrame) -> DataFrame:
    states = _due_date_states(due_dates.where(is_pending()))
    return (invoices.where(is_pending())
            .join(states, F.col("sage_id") == F.col("_invoice_key"), "inner")
            .select("id", "sage_id", "invoice_date", F.col("_pending").cast("bigint").alias("pending_due_dates")))


def cascade_unsent_due_dates(due_dates: DataFrame, invoice_keys: DataFrame) -> DataFrame:
    """Already-synced due dates of accepted invoices: the cascade marks them although they were not sent."""
    keys = invoice_keys.select(F.col("sage_id").alias("_accepted_key"))
    return (due_dates.where(is_synced())
            .join(keys, F.col("invoice_sage_id") == F.col("_accepted_key"), "left_semi")
            .select("id", "sage_ecriture_id", "invoice_sage_id", "sync_date"))


def _drift(staged: DataFrame, mapped_source: DataFrame, key: str, columns: list[str], select: list[str]) -> DataFrame:
    """Staged rows whose business columns differ from the mapped source row of their key.

    Source rows sharing a key are identical copies, so rather than de-duplicating the
    whole source before the join, the (rare) repeated matches are collapsed afterwards,
    on the few drifted rows only.
    """
    src = mapped_source.alias("m")
    st = staged.alias("s")
    joined = st.join(src, F.col(f"s.{key}") == F.col(f"m.{key}"), "inner")
    diff = differing_columns("s", "m", columns)
    return (joined.select(*[F.col(f"s.{c}").alias(c) for c in select], diff.alias("differing_columns"))
            .where(F.size("differing_columns") > 0)
            .dropDuplicates(["id"]))


def staged_customer_drift(customers: DataFrame, accounts: DataFrame) -> DataFrame:
    return _drift(customers, map_customers(accounts), "sage_id", CUSTOMER_COLUMNS.fieldNames(),
                  ["id", "sage_id", "synced"])


def staged_invoice_drift(invoices: DataFrame, documents: DataFrame) -> DataFrame:
    return _drift(invoices, map_invoices(documents), "sage_id", INVOICE_COLUMNS.fieldNames(),
                  ["id", "sage_id", "synced"])


def staged_due_date_drift(due_dates: DataFrame, entries: DataFrame) -> DataFrame:
    return _drift(due_dates, map_due_dates(entries), "sage_ecriture_id", DUE_DATE_COLUMNS.fieldNames(),
                  ["id", "sage_ecriture_id", "synced"])


def _ineligible(staged: DataFrame, entity: str, key: str, source: DataFrame, source_key: str, test) -> DataFrame:
    """Copies of a source row share its flag, so repeated matches collapse after the join."""
    flags = source.select(F.col(source_key).alias("_source_key"), flag(test).alias("_eligible"))
    joined = staged.select("id", key).join(flags, F.col(key) == F.col("_source_key"), "left")
    reason = (F.when(F.col("_source_key").isNull(), "missing")
              .when(~F.col("_eligible"), "ineligible"))
    return (joined.select(F.lit(entity).alias("entity"), "id", F.col(key).cast("string").alias("business_key"),
                          reason.alias("reason"))
            .where(F.col("reason").isNotNull())
            .dropDuplicates(["id"]))


def ineligible_staged_rows(customers: DataFrame, invoices: DataFrame, due_dates: DataFrame,
                           accounts: DataFrame, documents: DataFrame, entries: DataFrame) -> DataFrame:
    """Staged rows whose source row is gone ('missing') or fails the merge test ('ineligible')."""
    return (_ineligible(customers, "customers", "sage_id", accounts, "CT_Num", elig.account_merge_eligible())
            .unionByName(_ineligible(invoices, "invoices", "sage_id", documents, "DO_Piece",
                                     elig.document_merge_eligible()))
            .unionByName(_ineligible(due_dates, "due_dates", "sage_ecriture_id", entries, "EC_No",
                                     elig.entry_eligible())))


AGING_BUCKETS = ((0, 30), (31, 60), (61, 90))


def receivables_aging(due_dates: DataFrame, as_of) -> DataFrame:
    """Open receivables per customer, aged by days past due as of ``as_of``.

    An item is open while its settlement status is not 1 (paid) and the amount still due
    (amount - montant_regle) is positive. Items not yet due are ``current``; overdue ones
    fall into 0-30, 31-60, 61-90 or over 90 days past due. One grouped pass, combined
    map-side, so a large customer never lands whole on one reducer.
    """
    open_amount = (F.col("amount") - F.coalesce(F.col("montant_regle"), F.lit(0))).cast("decimal(16,2)")
    items = due_dates.where(F.coalesce(F.col("status_regle"), F.lit(0)) != 1).select(
        "customer_sage_id", open_amount.alias("_open"),
        F.datediff(F.lit(as_of).cast("date"), F.col("due_date")).alias("_late"))
    items = items.where(F.col("_open") > 0)

    def total(cond):
        return F.coalesce(F.sum(F.when(cond, F.col("_open"))), F.lit(0)).cast("decimal(26,2)")

    aged = [total(F.col("_late").between(lo, hi)).alias(f"overdue_{lo}_{hi}") for lo, hi in AGING_BUCKETS]
    return items.groupBy("customer_sage_id").agg(
        F.count(F.lit(1)).alias("open_items"),
        F.sum("_open").cast("decimal(26,2)").alias("open_amount"),
        total(F.col("_late") < 0).alias("current"),
        *aged,
        total(F.col("_late") > 90).alias("overdue_over_90"),
        F.max(F.when(F.col("_late") > 0, F.col("_late"))).alias("max_days_late"))


def credit_exposure(customers: DataFrame, due_dates: DataFrame) -> DataFrame:
    """Per staged customer: credit limit against open receivables; over_limit when exceeded.

    A customer staged twice is reported once, with the highest staged limit. Customers
    without open items have zero exposure.
    """
    limits = customers.groupBy("sage_id").agg(F.max("credit_limit").alias("credit_limit"))
    open_amount = (F.col("amount") - F.coalesce(F.col("montant_regle"), F.lit(0))).cast("decimal(16,2)")
    exposure = (due_dates.where(F.coalesce(F.col("status_regle"), F.lit(0)) != 1)
                .select("customer_sage_id", open_amount.alias("_open")).where(F.col("_open") > 0)
                .groupBy("customer_sage_id").agg(F.sum("_open").cast("decimal(26,2)").alias("open_amount")))
    joined = limits.join(exposure, F.col("sage_id") == F.col("customer_sage_id"), "left")
    amount = F.coalesce(F.col("open_amount"), F.lit(0).cast("decimal(26,2)"))
    return joined.select(
        F.col("sage_id").alias("customer_sage_id"), "credit_limit", amount.alias("open_amount"),
        (F.col("credit_limit") - amount).cast("decimal(27,2)").alias("headroom"),
        F.coalesce(amount > F.col("credit_limit"), F.lit(False)).alias("over_limit"))


def settlement_progress(invoices: DataFrame, due_dates: DataFrame) -> DataFrame:
    """Per staged invoice row: how much of its staged due dates has been settled.

    Due dates are summed per invoice key first (map-side combined) and joined one-to-one.
    ``settled_share`` is settled over due, null when nothing is due; ``fully_settled`` when
    every due date of the invoice carries settlement status 1 (paid). A paid due date counts as settled
    in full, even where a smaller settled amount was recorded, so it is never open here or in the aging.
    """
    paid = F.coalesce(F.col("status_regle"), F.lit(0)) == 1
    recorded = F.coalesce(F.col("montant_regle"), F.lit(0).cast("decimal(15,2)"))
    per_key = due_dates.groupBy(F.col("invoice_sage_id").alias("_invoice_key")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("amount").alias("_due"),
        F.sum(F.when(paid, F.greatest("amount", recorded)).otherwise(recorded)).alias("_settled"),
        F.count_if(paid).alias("_paid"))
    joined = invoices.select("id", "sage_id", "total_amount").join(
        per_key, F.col("sage_id") == F.col("_invoice_key"), "left")
    due = F.coalesce(F.col("_due"), F.lit(0)).cast("decimal(25,2)")
    settled = F.coalesce(F.col("_settled"), F.lit(0)).cast("decimal(25,2)")
    return joined.select(
        "id", "sage_id", "total_amount",
        F.coalesce(F.col("_n"), F.lit(0)).cast("bigint").alias("due_dates"),
        due.alias("due_total"), settled.alias("settled_total"),
        (due - settled).cast("decimal(26,2)").alias("open_total"),
        F.when(due != 0, F.round(settled.cast("double") / due.cast("double"), 4)).alias("settled_share"),
        F.coalesce((F.col("_n") > 0) & (F.col("_paid") == F.col("_n")), F.lit(False)).alias("fully_settled"))


def payment_behaviour(entries: DataFrame, overdue_after: int = 30) -> DataFrame:
    """Per customer: number, amount and lateness of the due dates paid so far (days, negative when early).

    Entries are reduced to their due-date model first, which also collapses copies. The median is exact;
    Spark keeps one count per distinct number of days for it, not the rows.
    """
    paid = map_due_dates(entries.where(elig.entry_eligible() & (F.col("EC_StatusRegle") == 1)))
    late = F.datediff("date_regle", "due_date")
    settled = (paid.where(F.col("date_regle").isNotNull())
               .select("sage_ecriture_id", "customer_sage_id", "amount", late.alias("_late")).distinct())
    return settled.groupBy("customer_sage_id").agg(
        F.count(F.lit(1)).alias("paid_due_dates"),
        F.sum("amount").cast("decimal(25,2)").alias("paid_amount"),
        F.count_if(F.col("_late") > 0).alias("late_due_dates"),
        F.count_if(F.col("_late") > overdue_after).alias("overdue_due_dates"),
        F.avg("_late").alias("mean_days_late"),
        F.median("_late").alias("median_days_late"))
