"""Delete-after-sync mode over the whole change history, from empty outbox tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlift.operators import changes, nightly
from ledgerlift.operators.keys import assign_ids
from ledgerlift.schemas import CUSTOMERS, DUE_DATES, INVOICES
from ledgerlift.session import new_run_folder
from ledgerlift.sources.store import APPLIED_SEQ, PURGED, OutboxStore, stored_schema
from ledgerlift.sources.tables import Tables


def nightly_purge_sync(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Every row that a nightly sync with deletion would have sent, if the receiver accepted all of them.

    The store then holds the rows left in the end, the last change of every deleted key and the changes that break staging
    rules. Ids of deleted rows count as issued.
    """
    store = OutboxStore(spark, store_root or new_run_folder(spark, "nightly_purge_sync"))
    t, entities = Tables(spark, root), (CUSTOMERS, INVOICES, DUE_DATES)
    feeds = {e.changes_table: getattr(t, e.changes_table) for e in entities}
    sent, left = nightly.nightly_sends(feeds)
    folder = new_run_folder(spark, "nightly_purge_sync-sends")
    sent.write.parquet(f"{folder}/sent")
    left.write.parquet(f"{folder}/left")
    sent, left = spark.read.parquet(f"{folder}/sent"), spark.read.parquet(f"{folder}/left")

    dues = sent.select(F.explode("due").alias("d")).select(F.col("d.no").cast("string").alias("key"), F.col("d.seq").alias("seq"))
    deleted = {CUSTOMERS: sent.where("entity = 'customers'"), INVOICES: sent.where("entity = 'invoices'"), DUE_DATES: dues}
    waiting = {CUSTOMERS: sent.limit(0).select("seq"), INVOICES: left.where("seq IS NOT NULL").select("seq"),
               DUE_DATES: left.select(F.explode("due").alias("d")).select(F.col("d.seq").alias("seq"))}
    tables, issued = {}, {}
    for e in entities:
        issued[e.table] = deleted[e].count()
        rows = (changes.latest_arrived_changes(feeds[e.changes_table], e)
                .join(waiting[e], F.col(APPLIED_SEQ) == F.col("seq"), "left_semi").select(*e.business_columns, APPLIED_SEQ))
        numbered = assign_ids(rows, spark.range(1).select(F.lit(issued[e.table]).cast("bigint").alias("high")))
        tables[e.table] = numbered.withColumns({"synced": F.lit(False), "sync_date": F.lit(None).cast("timestamp_ntz")}).select(
            *stored_schema(e.table).fieldNames())
        tables[PURGED[e.table]] = deleted[e].groupBy("key").agg(F.max("seq").alias(APPLIED_SEQ))
        tables[f"quarantined_{e.changes_table}"] = changes.quarantined_changes(feeds[e.changes_table], e).dropDuplicates([APPLIED_SEQ])
    store.publish(tables, issued=issued, note="nightly purge sync")
    return sent.select(F.date_add("day", 1).alias("sync_day"), "entity", F.col("key").alias("sage_id"), F.col("seq").alias("change_seq"),
                       F.when(F.col("entity") == "invoices", F.size("due").cast("long")).alias("due_dates_sent"))
