"""The delivery loop as a stream: one sync cycle per trigger, retrying what was not acknowledged.

A file stream runs no batch when idle, but delivery must retry on a timer even without
new input, so the loop is driven by a ``rate`` source ticking once per trigger. A
single query is the only writer of the store, so cycles never overlap.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ledgerlift.plans.delivery import CYCLE_DDL, run_cycle, seed_outbox
from ledgerlift.schemas import CUSTOMERS, DUE_DATES, INVOICES, TABLE_SCHEMAS
from ledgerlift.session import new_run_folder
from ledgerlift.sources.delivery import FileDropTransport
from ledgerlift.sources.store import OutboxStore
from ledgerlift.sources.tables import path_exists, qualified, read_stream
from ledgerlift.streaming import query_of, upserts

LOG = logging.getLogger("ledgerlift.delivery")


def merge_new_changes(store: OutboxStore, arrived: dict[str, DataFrame], query: str, batch_id: int) -> bool:
    """Merge newly arrived changes, by feed name, into the store.

    The ``change_seq`` kept on each row makes an older or redelivered change a no-op, and a batch merged before is
    left out. Returns whether anything was published.
    """
    if store.is_applied(query, batch_id):
        return False
    with store.scratch() as work:
        found = {e: upserts.merged(store, arrived[e.changes_table], e, work) for e in (CUSTOMERS, INVOICES, DUE_DATES)}
        found = {e.table: rows for e, rows in found.items() if rows}
        if found:
            store.publish({n: rows for n, (rows, _) in found.items()}, parts={n: parts for n, (_, parts) in found.items()},
                          batch=(query, batch_id), note="merge new changes")
    return bool(found)


FEEDS = [entity.changes_table for entity in (CUSTOMERS, INVOICES, DUE_DATES)]


def _ticks_and_changes(spark: SparkSession, feed_root: str | None) -> DataFrame:
    """One stream of timer ticks and, with ``feed_root``, of the rows of every change feed.

    Each row fills the column of its feed; ticks fill none. The checkpoint remembers which files were
    read, so a change is merged once its file arrives, whatever times it carries.
    """
    schema = {name: T.StructType(TABLE_SCHEMAS[name].fields) for name in FEEDS}

    def only(rows: DataFrame, filled: str | None) -> DataFrame:
        return rows.select(*(F.struct(*schema[n].fieldNames()).alias(n) if n == filled
                             else F.lit(None).cast(schema[n]).alias(n) for n in FEEDS))

    ticks = only(spark.readStream.format("rate").option("rowsPerSecond", 1).option("numPartitions", 1).load(), None)
    for name in FEEDS if feed_root is not None else []:
        ticks = ticks.unionByName(only(read_stream(spark, feed_root, name), name))
    return ticks


def stream_sync_query(spark: SparkSession, store: OutboxStore, transport, interval: str = "300 seconds",
                      limit: int | None = 50, purge: bool = False, cycles: int | None = None,
                      feed_root: str | None = None) -> StreamingQuery:
    """Start the loop: at once and then every ``interval`` run one cycle; reports go to ``<store>/cycle_reports``.

    A cycle that fails is logged, and the next one tries again. Only if changes can't be merged does the query
    stop, since going on would lose them; started again, it resumes with them.

    With ``feed_root``, each tick first merges the changes that arrived since the previous
    tick, then delivers, so one query is the only writer of the store. With ``cycles``,
    ticks after that many successful cycles deliver nothing more, so the query can be stopped cleanly.
    """
    done: list[int] = []

    def tick(batch: DataFrame, batch_id: int) -> None:
        if feed_root is not None:
            merge_new_changes(store, {n: batch.where(F.col(n).isNotNull()).select(f"{n}.*") for n in FEEDS}, query_of(batch), batch_id)
        if cycles is not None and len(done) >= cycles:
            return
        try:
            report = run_cycle(spark, store, transport, limit, purge)
            (spark.createDataFrame([report], CYCLE_DDL).coalesce(1).write.mode("overwrite")
             .parquet(f"{store.root}/cycle_reports/query={query_of(batch)}/batch={batch_id}"))
            done.append(batch_id)
        except Exception:
            LOG.exception("A delivery cycle failed; the next one tries again")

    return (_ticks_and_changes(spark, feed_root).writeStream.foreachBatch(tick).trigger(processingTime=interval)
            .option("checkpointLocation", f"{store.root}/_checkpoint").start())


def stream_sync(spark: SparkSession, root: str, transport=None, interval: str = "1 second", cycles: int = 2,
                store_root: str | None = None, feed_root: str | None = None) -> DataFrame:
    """Run the loop over the outbox tables of ``root`` for ``cycles`` cycles, then stop; their reports."""
    store = OutboxStore(spark, store_root or new_run_folder(spark, "stream_sync"))
    seed_outbox(spark, root, store)
    transport = transport or FileDropTransport(qualified(spark, f"{store.root}/outbound"))
    query = stream_sync_query(spark, store, transport, interval, cycles=cycles, feed_root=feed_root)
    reports = f"{store.root}/cycle_reports"
    try:
        while query.isActive:
            query.awaitTermination(1)
            if query.exception():
                raise query.exception()
            if path_exists(spark, reports) and spark.read.schema(CYCLE_DDL).parquet(reports).count() >= cycles:
                break
    finally:
        query.stop()
    return spark.read.schema(CYCLE_DDL).parquet(f"{store.root}/cycle_reports")
