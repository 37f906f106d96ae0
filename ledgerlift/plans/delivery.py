"""Delivery batches and payloads built from the outbox tables."""

from __future__ import annotations

import datetime as dt
import logging
import sys
import uuid
from collections.abc import Iterable

from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ledgerlift.operators import acks, maintain, payloads, reports
from ledgerlift.schemas import CUSTOMERS, DUE_DATES, INVOICES, OUTBOX_TABLES
from ledgerlift.session import new_run_folder
from ledgerlift.sources.delivery import FileDropTransport, deliver
from ledgerlift.sources.store import PART_KEYS, OutboxStore, seed, stored_schema, with_purged
from ledgerlift.sources.tables import Tables, qualified


LOG = logging.getLogger("ledgerlift.delivery")


def next_customer_batch(spark: SparkSession, root: str, limit: int | None = payloads.DEFAULT_BATCH) -> DataFrame:
    """The next customers to send: pending rows with the smallest ids (``limit=None``: all)."""
    return payloads.next_customer_batch(Tables(spark, root).outbox_customers, limit)


def next_invoice_batch(spark: SparkSession, root: str, limit: int | None = payloads.DEFAULT_BATCH) -> DataFrame:
    """The next invoices to send, newest first, with their pending due dates nested."""
    t = Tables(spark, root)
    return payloads.next_invoice_batch(t.outbox_invoices, t.outbox_due_dates, limit)


def customer_payloads(spark: SparkSession, root: str) -> DataFrame:
    """The whole customer backlog as receiver JSON objects."""
    return payloads.customer_payloads(Tables(spark, root).outbox_customers)


def invoice_payloads(spark: SparkSession, root: str) -> DataFrame:
    """The whole sendable invoice backlog as nested receiver JSON documents."""
    t = Tables(spark, root)
    return payloads.invoice_payloads(t.outbox_invoices, t.outbox_due_dates)


def nest_due_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each staged invoice key with the list of its pending due dates."""
    t = Tables(spark, root)
    return payloads.nest_due_dates(t.outbox_invoices, t.outbox_due_dates)


def invoices_with_pending_due_dates(spark: SparkSession, root: str) -> DataFrame:
    """Pending invoices a delivery cycle can send now, with their pending due-date count."""
    t = Tables(spark, root)
    return reports.invoices_with_pending_due_dates(t.outbox_invoices, t.outbox_due_dates)


def check_totals(spark: SparkSession, root: str) -> DataFrame:
    """Pre-send check of every sendable invoice's total against its pending due dates."""
    t = Tables(spark, root)
    return payloads.check_totals(payloads.next_invoice_batch(t.outbox_invoices, t.outbox_due_dates, None))


def mismatch_count(spark: SparkSession, root: str) -> DataFrame:
    """How many sendable invoices disagree with their pending due dates."""
    return payloads.mismatch_count(check_totals(spark, root))


def preview_payloads(spark: SparkSession, root: str, n: int = 2) -> DataFrame:
    """The newest invoices having any due date, with all of them as JSON text, for eyeballing."""
    t = Tables(spark, root)
    return payloads.preview_payloads(t.outbox_invoices, t.outbox_due_dates, n)


def _customer_docs(customers: DataFrame, limit: int | None) -> DataFrame:
    batch = payloads.next_customer_batch(customers, limit)
    return batch.select("id", "sage_id", payloads._json(F.struct(*payloads.CUSTOMER_FIELDS)).alias("payload"))


def _invoice_docs(batch: DataFrame) -> DataFrame:
    return batch.select("id", "sage_id", payloads.invoice_document(batch).alias("payload"))


def warn_of_mismatches(invoices: Iterable[Row]) -> None:
    for row in invoices:
        LOG.warning("Invoice %s: total %s, pending due dates %s; sending anyway", row.sage_id, row.total_amount, row.due_total)


def check_before_sending(batch: DataFrame) -> dict[str, int]:
    """Counts of ``check_totals``, with a warning for each invoice that disagrees with its due dates.

    The executors write these warnings to their own logs; the driver logs how many there are.
    """
    totals = payloads.check_totals(batch)
    counts = payloads.mismatch_count(totals).first().asDict()
    if counts["flagged"]:
        LOG.warning("%s of %s invoices disagree with their pending due dates; the executors' logs name them",
                    counts["flagged"], counts["checked"])
        # Ship this module's code with the task, so executors don't need this package.
        cloudpickle.register_pickle_by_value(sys.modules[__name__])
        totals.where("flagged").foreachPartition(warn_of_mismatches)
    return counts


def deliver_payloads(spark: SparkSession, root: str, transport=None, run_root: str | None = None,
                     chunk: int = 50) -> DataFrame:
    """Send the whole customer and invoice backlog in chunks of ``chunk``; return the responses.

    Without a transport the requests are dropped as files under the run folder.
    """
    folder = run_root or new_run_folder(spark, "deliver_payloads")
    transport = transport or FileDropTransport(qualified(spark, f"{folder}/outbound"))
    t = Tables(spark, root)
    sent_c = deliver(_customer_docs(t.outbox_customers, None), "customers", CUSTOMERS.endpoint, transport,
                     f"{folder}/responses/customers", chunk, run_key=folder)
    docs = _invoice_docs(payloads.next_invoice_batch(t.outbox_invoices, t.outbox_due_dates, None))
    sent_i = deliver(docs, "invoices", INVOICES.endpoint, transport, f"{folder}/responses/invoices", chunk,
                     run_key=folder)
    return sent_c.unionByName(sent_i)


def _acknowledge(store: OutboxStore, responses: DataFrame, entity: str, tables: tuple[str, ...], purge: bool,
                 clock) -> dict[str, int]:
    """Publish ``tables`` with the keys that ``responses`` accept marked (or purged); rows touched per table.

    Only the parts that hold such keys are written; without an accepted key nothing is.
    """
    with store.scratch() as work:
        acks.accepted_keys(acks.parse_acks(responses)).write.parquet(f"{work}/accepted_keys")
        keys = acks.keys_of(store.spark.read.parquet(f"{work}/accepted_keys"), entity)
        if keys.isEmpty():
            return dict.fromkeys(tables, 0)
        parts = {n: store.touched(n, keys.withColumnRenamed("sage_id", PART_KEYS[n])) for n in tables}
        marked = {n: maintain.mark_synced(store.read(n, stored_schema(n), parts=parts[n]), keys, PART_KEYS[n], clock) for n in tables}
        remembered, more_parts = with_purged(store, {n: df.where("_accepted") for n, df in marked.items()}) if purge else ({}, {})
        _, observed = store.publish(
            marked | remembered, parts=parts | more_parts, metrics={n: [F.count_if("_accepted").alias("acknowledged")] for n in tables},
            keep={n: ~F.col("_accepted") for n in tables} if purge else None, note=f"acknowledged {entity}")
        return {n: int(observed[n]["acknowledged"]) for n in tables}


def _stats(store: OutboxStore) -> dict:
    return reports.sync_stats(*(store.read(n, stored_schema(n)) for n in OUTBOX_TABLES)).first().asDict()


def run_cycle(spark: SparkSession, store: OutboxStore, transport, limit: int | None = payloads.DEFAULT_BATCH,
              purge: bool = False, now: dt.datetime | None = None) -> dict:
    """One delivery cycle on the newest committed snapshot; returns a report.

    Stats, send the next customers, save their acknowledgements, send the next invoices (with the totals
    check), save theirs (cascading to due dates), stats. Each saving is a version of its own. If sending
    customers fails, invoices are still sent before the error is raised; a failure with invoices
    leaves the customers' acknowledgements saved. All responses are kept under ``responses``.
    """
    customers, invoices, due_dates = (store.read(n, stored_schema(n)) for n in OUTBOX_TABLES)
    before = _stats(store)
    clock = F.localtimestamp() if now is None else F.lit(now).cast("timestamp_ntz")
    marked: dict[str, int] = dict.fromkeys(OUTBOX_TABLES, 0)
    answers, failed, checked = [], None, {"checked": 0, "flagged": 0}
    run = f"{store.root}/responses/cycle={uuid.uuid4().hex}"

    if before["customers_pending"]:
        try:
            answers.append(deliver(_customer_docs(customers, limit), "customers", CUSTOMERS.endpoint, transport,
                                   f"{run}/entity=customers", run_key=run))
            marked |= _acknowledge(store, answers[-1], "customers", (CUSTOMERS.table,), purge, clock)
        except Exception as error:
            LOG.exception("Customers could not be delivered; going on with invoices")
            failed = error
    if before["invoices_pending"]:
        with store.scratch() as work:
            # Written once: the check and the requests use the same rows.
            payloads.next_invoice_batch(invoices, due_dates, limit).write.parquet(f"{work}/invoices")
            batch = spark.read.parquet(f"{work}/invoices")
            checked = check_before_sending(batch)
            answers.append(deliver(_invoice_docs(batch), "invoices", INVOICES.endpoint, transport, f"{run}/entity=invoices", run_key=run))
        marked |= _acknowledge(store, answers[-1], "invoices", (INVOICES.table, DUE_DATES.table), purge, clock)
    if failed is not None:
        raise failed
    after = before
    if any(marked.values()):
        after = _stats(store)
    summary = {r["entity"]: r["processed"] for part in answers for r in acks.delivery_summary(part).collect()}
    return {
        "version": store.version(),
        "customers_sent": int(before["customers_pending"] if limit is None else min(limit, before["customers_pending"])),
        "invoices_sent": int(checked["checked"]),
        "invoices_flagged": int(checked["flagged"]),
        "customers_processed": int(summary.get("customers", 0)),
        "invoices_processed": int(summary.get("invoices", 0)),
        "customers_acknowledged": marked[CUSTOMERS.table],
        "invoices_acknowledged": marked[INVOICES.table],
        "due_dates_acknowledged": marked[DUE_DATES.table],
        "customers_pending_before": int(before["customers_pending"]),
        "customers_pending_after": int(after["customers_pending"]),
        "invoices_pending_before": int(before["invoices_pending"]),
        "invoices_pending_after": int(after["invoices_pending"]),
        "due_dates_pending_before": int(before["due_dates_pending"]),
        "due_dates_pending_after": int(after["due_dates_pending"]),
        "pending_amount_after": after["pending_amount"],
    }


CYCLE_DDL = ("version bigint, customers_sent bigint, invoices_sent bigint, invoices_flagged bigint, "
             "customers_processed bigint, invoices_processed bigint, customers_acknowledged bigint, "
             "invoices_acknowledged bigint, due_dates_acknowledged bigint, customers_pending_before bigint, "
             "customers_pending_after bigint, invoices_pending_before bigint, invoices_pending_after bigint, "
             "due_dates_pending_before bigint, due_dates_pending_after bigint, pending_amount_after decimal(25,2)")


def seed_outbox(spark: SparkSession, root: str, store: OutboxStore) -> None:
    """Start a store from the outbox tables of ``root`` unless it has versions already."""
    seed(store, {n: getattr(Tables(spark, root), n) for n in OUTBOX_TABLES})


def sync_cycle(spark: SparkSession, root: str, transport=None, limit: int | None = payloads.DEFAULT_BATCH,
               purge: bool = False, store_root: str | None = None) -> DataFrame:
    """Run one delivery cycle over the outbox tables of ``root``; one report row.

    Without a transport, requests are dropped as files in the run folder and nothing is
    acknowledged until the receiver's responses come back.
    """
    store = OutboxStore(spark, store_root or new_run_folder(spark, "sync_cycle"))
    seed_outbox(spark, root, store)
    transport = transport or FileDropTransport(qualified(spark, f"{store.root}/outbound"))
    return spark.createDataFrame([run_cycle(spark, store, transport, limit, purge)], CYCLE_DDL)
