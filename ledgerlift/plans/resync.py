"""Bring the outbox back in line with the source extracts, for instance after change capture was off."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.operators import maintain, resync
from ledgerlift.operators.keys import highest_id
from ledgerlift.schemas import CUSTOMERS, DUE_DATES, INVOICES, Entity
from ledgerlift.session import new_run_folder
from ledgerlift.sources.store import OutboxStore, outbox_tables
from ledgerlift.sources.tables import Tables


def resync_outbox(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Refresh drifted rows, add missing ones and requeue their invoices; one row per row concerned.

    Rows whose source values break a staging rule are listed as quarantined and not written. The three
    next tables are published together, or none if no row changes.
    """
    store = OutboxStore(spark, store_root or new_run_folder(spark, "resync_outbox"))
    work = new_run_folder(spark, "resync_outbox-rows")
    t, staged = Tables(spark, root), outbox_tables(store, root)

    def compared(entity: Entity, fresh: DataFrame) -> DataFrame:
        now = staged[entity.table]
        rows = resync.refresh(now, getattr(t, entity.source_table), entity).unionByName(
            resync.add(fresh, entity, highest_id(now, store.high_water(entity.table))))
        rows.write.parquet(f"{work}/{entity.name}")
        return spark.read.schema(rows.schema).parquet(f"{work}/{entity.name}")

    customers = compared(CUSTOMERS, maintain.new_rows(
        maintain.customer_candidates(t.accounts), staged[CUSTOMERS.table], CUSTOMERS.key))
    invoices = compared(INVOICES, maintain.new_rows(
        maintain.invoice_candidates(t.doc_headers), staged[INVOICES.table], INVOICES.key))
    parents = invoices.where("kept").select(F.col("sage_id").alias("_parent"))
    due_dates = compared(DUE_DATES, maintain.new_rows(
        maintain.distinct_due_dates(t.ledger_entries), staged[DUE_DATES.table], DUE_DATES.key)
        .join(parents, F.col("invoice_sage_id") == F.col("_parent"), "left_semi"))

    keys = resync.changed_invoices(invoices, due_dates)
    after = {CUSTOMERS: customers, INVOICES: resync.requeue(invoices, "sage_id", keys),
             DUE_DATES: resync.requeue(due_dates, "invoice_sage_id", keys)}
    if not (keys.isEmpty() and customers.where(F.col("action").isin(*resync.CHANGED)).isEmpty()):
        store.publish({e.table: rows.where("kept").select(*e.staged_columns) for e, rows in after.items()}, note="resync")
    return reduce(DataFrame.unionByName, [
        rows.where("action IS NOT NULL").select(F.lit(e.name).alias("entity"), F.col(e.key).cast("string").alias("business_key"), "action")
        for e, rows in after.items()])
