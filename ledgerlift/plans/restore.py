"""Rebuild lost outbox tables from what is left: the extracts, the change feeds and the receiver's answers."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.operators import acks, changes, conform, maintain
from ledgerlift.operators.keys import assign_ids
from ledgerlift.schemas import CUSTOMERS, DUE_DATES, INVOICES, Entity
from ledgerlift.session import new_run_folder
from ledgerlift.sources.store import APPLIED_SEQ, PART_KEYS, OutboxStore, stored_schema
from ledgerlift.sources.tables import Tables

AMOUNT = {CUSTOMERS: "credit_limit", INVOICES: "total_amount", DUE_DATES: "amount"}


def with_state(rows: DataFrame, state: DataFrame, key: str) -> DataFrame:
    """``rows`` marked as delivered where ``state`` says so for their ``key``."""
    joined = rows.join(state.select(F.col("key").alias("_key"), "delivered_at"), F.col(key) == F.col("_key"), "left")
    return joined.withColumns({"synced": F.col("delivered_at").isNotNull(), "sync_date": F.col("delivered_at")}).drop("_key", "delivered_at")


def delivered(arrivals: DataFrame, accepted: DataFrame) -> DataFrame:
    """``key`` and ``delivered_at``, its latest acceptance, if that came no earlier than the last of its ``arrivals``."""
    latest = arrivals.groupBy("key").agg(F.max("captured_at").alias("captured_at"))
    known = accepted.select(F.col("sage_id").alias("key"), F.col("accepted_at").alias("delivered_at"))
    return latest.join(known, "key").where("captured_at IS NULL OR delivered_at >= captured_at").select("key", "delivered_at")


def restore_outbox(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Every row of the rebuilt outbox with its state: only what the receiver lacks is pending.

    A row takes the values of its key's last change, or else of the extract. An invoice and its due dates are
    sent together, so they share one state. Extract rows that break staging rules are kept apart as quarantined.
    """
    store = OutboxStore(spark, store_root or new_run_folder(spark, "restore_outbox"))
    t, tables = Tables(spark, root), {}
    with store.scratch() as work:
        def restored(entity: Entity, extract: DataFrame, parents: DataFrame | None = None) -> DataFrame:
            changed = changes.latest_arrived_changes(getattr(t, entity.changes_table), entity)
            changed.write.parquet(f"{work}/changed-{entity.name}")
            changed = spark.read.parquet(f"{work}/changed-{entity.name}")
            fresh = maintain.new_rows(extract.dropDuplicates([entity.key]), changed, entity.key)
            if parents is not None:
                fresh = fresh.join(parents.select(F.col("sage_id").alias("_parent")), F.col("invoice_sage_id") == F.col("_parent"), "left_semi")
            broken = conform.breaks_rules(entity)
            tables[f"quarantined_{entity.source_table}"] = fresh.where(broken)
            (changed.unionByName(fresh.where(~broken), allowMissingColumns=True)).write.parquet(f"{work}/{entity.name}")
            return spark.read.parquet(f"{work}/{entity.name}")

        rows = {CUSTOMERS: restored(CUSTOMERS, maintain.customer_candidates(t.accounts))}
        rows[INVOICES] = restored(INVOICES, maintain.invoice_candidates(t.doc_headers))
        rows[DUE_DATES] = restored(DUE_DATES, maintain.distinct_due_dates(t.ledger_entries), rows[INVOICES])
        acks.latest_acceptance(acks.parse_acks(t.receiver_responses)).write.parquet(f"{work}/accepted")
        accepted = spark.read.parquet(f"{work}/accepted")

        def arrivals(*entities: Entity) -> DataFrame:
            return reduce(DataFrame.unionByName, [rows[e].select(F.col(PART_KEYS[e.table]).alias("key"), "captured_at") for e in entities])

        customer_state = delivered(arrivals(CUSTOMERS), accepted.where("entity = 'customers'"))
        invoice_state = delivered(arrivals(INVOICES, DUE_DATES), accepted.where("entity = 'invoices'"))
        none_issued = spark.range(1).select(F.lit(0).cast("bigint").alias("high"))
        for entity, found in rows.items():
            state = customer_state if entity is CUSTOMERS else invoice_state
            numbered = assign_ids(found.select(*entity.business_columns, APPLIED_SEQ), none_issued)
            tables[entity.table] = with_state(numbered, state, PART_KEYS[entity.table]).select(*stored_schema(entity.table).fieldNames())
        store.publish(tables, note="restored")
    return reduce(DataFrame.unionByName, [store.read(e.table, e.staged_schema).select(
        F.lit(e.name).alias("entity"), F.col(e.key).cast("string").alias("business_key"), F.col(AMOUNT[e]).alias("amount"), "synced", "sync_date")
        for e in rows])
