"""Compare the outbox tables with the source extracts row by row, and correct what differs.

Every step returns whole outbox rows with two more columns: ``action`` (null where nothing is to be
done) and ``kept`` (false for a new row that may not be written).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.functions.columns import is_synced
from ledgerlift.operators import conform, maintain
from ledgerlift.operators.eligibility import MERGE_TEST
from ledgerlift.operators.mapping import MAPPERS
from ledgerlift.schemas import Entity

CHANGED = ("refreshed", "added")


def refresh(staged: DataFrame, source: DataFrame, entity: Entity) -> DataFrame:
    """Staged rows with the values of their source row where these differ and the source is eligible.

    Refreshed rows are pending again. Source values that break a staging rule are not taken over: the row
    stays as it is and is ``quarantined``. Source rows that share a key are copies, so one of them counts.
    """
    mapped = MAPPERS[entity.name](source.where(MERGE_TEST[entity.name]())).dropDuplicates([entity.key])
    fresh = mapped.select(F.col(entity.key).alias("_key"), F.struct(*entity.business_columns).alias("_new"),
                          conform.breaks_rules(entity).alias("_broken"))
    joined = staged.join(fresh, F.col(entity.key) == F.col("_key"), "left")
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_new.{c}")) for c in entity.business_columns])
    drifted = F.col("_key").isNotNull() & ~same
    taken = drifted & ~F.col("_broken")
    return joined.select(
        "id", *(F.when(taken, F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in entity.business_columns),
        F.when(taken, F.lit(False)).otherwise(F.col("synced")).alias("synced"),
        F.when(~taken, F.col("sync_date")).alias("sync_date"),
        F.when(taken, "refreshed").when(drifted, "quarantined").alias("action"), F.lit(True).alias("kept"))


def add(fresh: DataFrame, entity: Entity, start_after: DataFrame) -> DataFrame:
    """New rows as staged ones; those that break a staging rule are ``quarantined`` and get no id."""
    broken = conform.breaks_rules(entity)
    added = maintain.as_new_staged(fresh.where(~broken), entity, start_after)
    rejected = fresh.where(broken).select(
        F.lit(None).cast("bigint").alias("id"), *entity.business_columns, F.lit(None).cast("boolean").alias("synced"),
        F.lit(None).cast("timestamp_ntz").alias("sync_date"), F.lit("quarantined").alias("action"), F.lit(False).alias("kept"))
    return added.withColumns({"action": F.lit("added"), "kept": F.lit(True)}).unionByName(rejected)


def changed_invoices(invoices: DataFrame, due_dates: DataFrame) -> DataFrame:
    """``invoice_key`` of every invoice that changed itself or through one of its due dates."""
    changed = F.col("action").isin(*CHANGED)
    return (invoices.where(changed).select(F.col("sage_id").alias("invoice_key"))
            .unionByName(due_dates.where(changed).select(F.col("invoice_sage_id").alias("invoice_key"))).distinct())


def requeue(rows: DataFrame, key: str, invoice_keys: DataFrame) -> DataFrame:
    """Delivered rows of the given invoices are pending again, since an invoice is only sent whole."""
    marked = rows.join(invoice_keys, F.col(key) == F.col("invoice_key"), "left")
    again = F.col("invoice_key").isNotNull() & F.col("kept") & is_synced()
    return marked.withColumns({
        "action": F.when(again, F.coalesce("action", F.lit("requeued"))).otherwise(F.col("action")),
        "sync_date": F.when(~again, F.col("sync_date")),
        "synced": F.when(again, F.lit(False)).otherwise(F.col("synced"))}).drop("invoice_key")
