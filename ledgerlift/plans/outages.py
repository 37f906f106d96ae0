"""Deliver the whole backlog to a receiver that breaks off some requests, cycle after cycle until all is accepted."""

from __future__ import annotations

import sys
from functools import reduce

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.operators import payloads, stand_in
from ledgerlift.plans.delivery import _acknowledge, seed_outbox
from ledgerlift.schemas import CUSTOMERS, DUE_DATES, INVOICES, OUTBOX_TABLES
from ledgerlift.session import new_run_folder
from ledgerlift.sources.delivery import send_requests
from ledgerlift.sources.store import OutboxStore, stored_schema


def _backlog(store: OutboxStore, entity, path: str) -> DataFrame:
    """All rows to send now in numbered requests of 50."""
    customers, invoices, due_dates = (store.read(n, stored_schema(n)) for n in OUTBOX_TABLES)
    if entity is CUSTOMERS:
        docs, order = payloads.next_customer_batch(customers, None), [F.col("id")]
        docs = docs.select("id", "sage_id", payloads._json(F.struct(*payloads.CUSTOMER_FIELDS)).alias("payload"))
    else:
        batch, order = payloads.next_invoice_batch(invoices, due_dates, None), [F.desc("invoice_date"), F.col("sage_id"), F.col("id")]
        docs = batch.select("id", "sage_id", "invoice_date", payloads.invoice_document(batch).alias("payload"))
    return stand_in.requests_in_order(docs, order, path)


def sync_through_outages(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Every row sent, in how many cycles, and the cycle whose answer marked it as delivered.

    The receiver breaks off every third request. Such requests are logged, all other answers count, and what is left is sent
    again in the next cycle. Customers' acknowledgements are saved before invoices are sent.
    """
    store = OutboxStore(spark, store_root or new_run_folder(spark, "sync_through_outages"))
    cloudpickle.register_pickle_by_value(sys.modules[stand_in.__name__])
    seed_outbox(spark, root, store)
    folder, logs, cycle = new_run_folder(spark, "sync_through_outages-sends"), [], 0
    while True:
        cycle, idle = cycle + 1, True
        for entity, tables in ((CUSTOMERS, (CUSTOMERS.table,)), (INVOICES, (INVOICES.table, DUE_DATES.table))):
            work = f"{folder}/cycle={cycle}/{entity.name}"
            sent = _backlog(store, entity, f"{work}/sent")
            logs.append(spark.read.parquet(f"{work}/sent").select(F.lit(entity.name).alias("entity"), "id", "sage_id", F.lit(cycle).alias("cycle")))
            if logs[-1].isEmpty():
                continue
            idle = False
            answers = send_requests(stand_in.request_bodies(sent), entity.name, entity.endpoint, stand_in.UnreliableReceiver(), f"{work}/responses")
            _acknowledge(store, answers, entity.name, tables, False, F.localtimestamp())
        if idle:
            break
    return reduce(DataFrame.unionByName, logs).groupBy("entity", "id", "sage_id").agg(
        F.count(F.lit(1)).cast("int").alias("times_sent"), F.max("cycle").alias("synced_in_cycle"))
