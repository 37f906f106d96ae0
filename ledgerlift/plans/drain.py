"""Deliver the whole backlog to a stand-in receiver and report what became of every row."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.operators import acks, maintain, payloads, stand_in
from ledgerlift.plans.delivery import check_before_sending
from ledgerlift.schemas import CUSTOMERS, DUE_DATES, INVOICES, OUTBOX_TABLES, Entity
from ledgerlift.session import new_run_folder
from ledgerlift.sources.store import OutboxStore, outbox_tables
from ledgerlift.sources.tables import table_path

LOG = logging.getLogger("ledgerlift.drain")
REPORT = ("entity string, id bigint, sage_id string, status string, due_dates_sent bigint, mismatched boolean, "
          "synced boolean")


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _customers(tables: dict[str, DataFrame], work: str) -> DataFrame:
    batch = payloads.next_customer_batch(tables[CUSTOMERS.table], None)
    return _written(stand_in.number_requests(batch.select(
        "id", "sage_id", F.lit(None).cast("bigint").alias("due_dates_sent"), F.lit(None).cast("boolean").alias("mismatched"),
        payloads._json(F.struct(*payloads.CUSTOMER_FIELDS)).alias("payload"))), f"{work}/sent")


def _invoices(tables: dict[str, DataFrame], work: str) -> DataFrame:
    batch = _written(payloads.next_invoice_batch(tables[INVOICES.table], tables[DUE_DATES.table], None), f"{work}/batch")
    check_before_sending(batch)
    flagged = payloads.with_totals(batch)
    return _written(stand_in.number_requests(flagged.select(
        "id", "sage_id", F.size("due_dates").cast("bigint").alias("due_dates_sent"), F.col("flagged").alias("mismatched"),
        payloads.invoice_document(batch).alias("payload"))), f"{work}/sent")


def _deliver(spark: SparkSession, store: OutboxStore, root: str, entity: Entity, work: str) -> DataFrame | None:
    """Send one entity's backlog, publish what was accepted, and report; None if nothing is pending."""
    tables = outbox_tables(store, root)
    sent = (_customers if entity is CUSTOMERS else _invoices)(tables, work)
    if sent.isEmpty():
        return None
    requests = stand_in.request_bodies(sent)
    answers = acks.parse_acks(_written(
        stand_in.answer(requests, entity, None if entity is CUSTOMERS else tables[CUSTOMERS.table]), f"{work}/responses"))
    accepted = acks.keys_of(_written(acks.accepted_keys(answers), f"{work}/accepted"), entity.name)
    if not accepted.isEmpty():
        now = F.localtimestamp()
        if entity is CUSTOMERS:
            marked = {CUSTOMERS.table: maintain.mark_customers_synced(tables[CUSTOMERS.table], accepted, now)}
        else:
            marked = dict(zip((INVOICES.table, DUE_DATES.table), maintain.mark_invoices_synced(
                tables[INVOICES.table], tables[DUE_DATES.table], accepted, now)))
        # A new store starts from the tables in ``root``; those not written here stay where they are.
        carry = {n: table_path(root, n) for n in OUTBOX_TABLES} if store.latest() is None else None
        store.publish({n: df.drop("_accepted") for n, df in marked.items()}, carry=carry, note=f"drained {entity.name}")
    after = outbox_tables(store, root)[entity.table].select("id", "synced")
    status = answers.select(F.col("response_id").alias("request_id"), "item_no", "status")
    return (sent.drop("payload").join(status, ["request_id", "item_no"], "left").join(after, "id")
            .select(F.lit(entity.name).alias("entity"), "id", "sage_id", "status", "due_dates_sent", "mismatched", "synced"))


def drain_backlog(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Send every pending customer, then every sendable invoice, each once; one row per row sent.

    The customers' acknowledgements are saved before invoices are sent. If one of the two fails, the
    other is still delivered before the error is raised. Without a pending row nothing is written to the store.
    """
    store = OutboxStore(spark, store_root or new_run_folder(spark, "drain_backlog"))
    work = new_run_folder(spark, "drain_backlog-requests")
    report, failed = spark.createDataFrame([], REPORT), None
    for entity in (CUSTOMERS, INVOICES):
        try:
            rows = _deliver(spark, store, root, entity, f"{work}/{entity.name}")
            report = report if rows is None else report.unionByName(rows)
        except Exception as error:
            LOG.exception("The backlog of %s could not be delivered", entity.name)
            failed = failed or error
    if failed is not None:
        raise failed
    return report
