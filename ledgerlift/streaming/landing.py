"""Land the three change feeds once per change, dropping redeliveries.

The landed table is the stream's memory: each micro-batch is merged into it by change, keeping the earliest arrival
and counting copies. The table is cut by the week of the change, so a batch only rewrites the weeks that its
changes belong to. At any time, also after a restart, readers find every change once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerlift.schemas import CUSTOMERS, DUE_DATES, INVOICES
from ledgerlift.session import new_run_folder
from ledgerlift.sources.store import LANDED, OutboxStore
from ledgerlift.sources.tables import read_stream
from ledgerlift.streaming import query_of

FEEDS = (CUSTOMERS, INVOICES, DUE_DATES)


def _arrivals(spark: SparkSession, root: str, max_files_per_trigger: int | None) -> DataFrame:
    parts = [read_stream(spark, root, e.changes_table, max_files_per_trigger)
             .select(F.lit(e.feed_name).alias("entity"), "change_seq",
                     F.col(e.source_key).cast("string").alias("source_key"), "change_ts", "change_op",
                     "captured_at")
             for e in FEEDS]
    return reduce(DataFrame.unionByName, parts)


def collapse(arrivals: DataFrame, captured: str = "captured_at", copies: str | None = None) -> DataFrame:
    counted = F.sum(copies) if copies else F.count(F.lit(1))
    return arrivals.groupBy("entity", "change_seq").agg(
        F.any_value("source_key").alias("source_key"),
        F.any_value("change_ts").alias("change_ts"),
        F.any_value("change_op").alias("change_op"),
        F.min(captured).alias("first_captured_at"),
        counted.cast("int").alias("copies"))


def land_batch(store: OutboxStore, batch: DataFrame, batch_id: int) -> None:
    """Merge one micro-batch into the landed table; a batch landed before changes nothing."""
    query = query_of(batch)
    if store.is_applied(query, batch_id):
        return
    with store.scratch() as work:
        collapse(batch).write.parquet(f"{work}/arrived")
        arrived = store.spark.read.parquet(f"{work}/arrived")
        if arrived.isEmpty():
            return
        weeks = store.touched(LANDED, arrived)
        both = arrived.unionByName(store.read(LANDED, parts=weeks)) if store.has(LANDED) else arrived
        store.publish({LANDED: collapse(both, captured="first_captured_at", copies="copies")}, parts={LANDED: weeks},
                      batch=(query, batch_id), note=f"batch {batch_id}")


def stream_landing(spark: SparkSession, root: str, store: OutboxStore,
                   max_files_per_trigger: int | None = None, processing_time: str | None = None) -> StreamingQuery:
    writer = (_arrivals(spark, root, max_files_per_trigger).writeStream
              .foreachBatch(lambda df, batch_id: land_batch(store, df, batch_id))
              .option("checkpointLocation", f"{store.root}/_checkpoint"))
    writer = writer.trigger(processingTime=processing_time) if processing_time else writer.trigger(availableNow=True)
    return writer.start()


def dedup_change_feeds(spark: SparkSession, root: str, run_root: str | None = None,
                       max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the three feeds in ``root`` into the landed table and return it: one row per change."""
    store = OutboxStore(spark, run_root or new_run_folder(spark, "dedup_change_feeds"))
    stream_landing(spark, root, store, max_files_per_trigger).awaitTermination()
    return store.read(LANDED).select("entity", "change_seq", "source_key", "change_ts", "change_op", "first_captured_at", "copies")
