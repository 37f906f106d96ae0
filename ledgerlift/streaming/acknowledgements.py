"""Apply receiver responses to the outbox tables as they arrive.

Every staged row keeps ``acked_at``, the latest ``sent_at`` of a counted response that
accepted its key (for due dates, their invoice's key). A micro-batch can only move it
forward, so redelivered or reordered responses change nothing, and ``sync_date``
becomes that latest acceptance time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlift.operators import acks
from ledgerlift.schemas import CUSTOMERS, DUE_DATES, INVOICES, OUTBOX_TABLES
from ledgerlift.session import new_run_folder
from ledgerlift.sources.store import PART_KEYS, OutboxStore, seed, stored_schema
from ledgerlift.sources.tables import Tables, read_stream
from ledgerlift.streaming import query_of

ACKED_AT = "acked_at"
ENTITY_OF = {CUSTOMERS.table: "customers", INVOICES.table: "invoices", DUE_DATES.table: "invoices"}


def acked_schema(table: str) -> T.StructType:
    """The staged table as the stream stores it: plus the latest accepting ``sent_at`` per row."""
    return stored_schema(table, T.StructField(ACKED_AT, T.TimestampNTZType()))


def mark_acknowledged(staged: DataFrame, accepted: DataFrame, key: str) -> DataFrame:
    """Rows accepted in ``accepted`` (sage_id, accepted_at) move ``acked_at`` forward and are synced."""
    hits = accepted.select(F.col("sage_id").alias("_k"), F.col("accepted_at").alias("_at"))
    joined = staged.join(hits, F.col(key) == F.col("_k"), "left")
    acked: Column = F.greatest(F.col(ACKED_AT), F.col("_at"))
    hit = F.col("_at").isNotNull()
    return joined.select(*[
        F.when(hit, F.lit(True)).otherwise(F.col(c)).alias(c) if c == "synced"
        else F.when(hit, acked).otherwise(F.col(c)).alias(c) if c in ("sync_date", ACKED_AT)
        else F.col(c) for c in staged.columns])


def apply_batch(spark: SparkSession, store: OutboxStore, batch: DataFrame, batch_id: int) -> None:
    """Mark what the responses of one micro-batch accept; a batch applied before changes nothing."""
    query = query_of(batch)
    if store.is_applied(query, batch_id):
        return
    with store.scratch() as work:
        acks.latest_acceptance(acks.parse_acks(batch)).write.parquet(f"{work}/accepted")
        accepted = spark.read.parquet(f"{work}/accepted")
        if accepted.isEmpty():
            return
        tables, parts = {}, {}
        for name in OUTBOX_TABLES:
            own = accepted.where(F.col("entity") == ENTITY_OF[name])
            parts[name] = store.touched(name, own.withColumnRenamed("sage_id", PART_KEYS[name]))
            tables[name] = mark_acknowledged(store.read(name, acked_schema(name), parts=parts[name]), own, PART_KEYS[name])
        store.publish(tables, parts=parts, batch=(query, batch_id), note=f"batch {batch_id}")


def stream_acknowledgements_query(spark: SparkSession, root: str, store: OutboxStore,
                                  max_files_per_trigger: int | None = None,
                                  processing_time: str | None = None) -> StreamingQuery:
    responses = read_stream(spark, root, "receiver_responses", max_files_per_trigger)
    writer = (responses.writeStream.foreachBatch(lambda df, batch_id: apply_batch(spark, store, df, batch_id))
              .option("checkpointLocation", f"{store.root}/_checkpoint"))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def final_state(store: OutboxStore) -> DataFrame:
    parts = [store.read(name, acked_schema(name)).select(F.lit(name.removeprefix("outbox_")).alias("entity"), "id", "synced", "sync_date")
             for name in OUTBOX_TABLES]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def stream_acknowledgements(spark: SparkSession, root: str, store_root: str | None = None,
                            max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream every response in ``root`` into a store seeded with its outbox tables; final rows."""
    store = OutboxStore(spark, store_root or new_run_folder(spark, "stream_acknowledgements"))
    t = Tables(spark, root)
    seed(store, {n: getattr(t, n) for n in OUTBOX_TABLES})
    stream_acknowledgements_query(spark, root, store, max_files_per_trigger).awaitTermination()
    return final_state(store)
