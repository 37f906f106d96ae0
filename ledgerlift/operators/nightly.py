"""Deliveries that a nightly delete-after-sync run makes over a change history, worked out without running every night.

What is staged at a midnight follows from the changes that arrived since the key was last sent. Customers are sent the
night after any change that counts. An invoice also waits for a due date, so its events are replayed in order, one row
per invoice and day; due dates move between invoices by their own changes alone, so invoices can be replayed apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlift.operators.changes import applicable_changes
from ledgerlift.schemas import CUSTOMERS, DUE_DATES, INVOICES, Entity

DUE = "struct<no:long,seq:long>"
SENT = f"array<struct<day:date,seq:long,due:array<{DUE}>>>"


def days_that_count(feed: DataFrame, entity: Entity) -> DataFrame:
    """Per key and day of arrival the newest change, unless a newer one arrived on an earlier day.

    ``until`` is the next such day of the key. Due dates also have their ``invoice``.
    """
    invoice = F.substring("EC_Piece", 1, 50) if entity is DUE_DATES else F.lit(None).cast("string")
    per_day = (applicable_changes(feed, entity).groupBy(F.col(entity.source_key).alias("key"), F.to_date("captured_at").alias("day"))
               .agg(F.max("change_seq").alias("seq"), F.max_by(invoice, "change_seq").alias("invoice")))
    by_day = Window.partitionBy("key").orderBy("day")
    before = F.max("seq").over(by_day.rowsBetween(Window.unboundedPreceding, -1))
    counted = per_day.withColumn("before", before).where("before IS NULL OR seq > before").drop("before")
    return counted.withColumn("until", F.lead("day").over(by_day))


def replayed_invoices(invoices: DataFrame, due_dates: DataFrame) -> DataFrame:
    """Per invoice key what was ``sent`` after which day, and the invoice's and due dates' changes left in the end."""
    due = F.struct(F.col("key").alias("no"), "seq")
    none = F.lit(None).cast(DUE)
    events = (invoices.select("key", "day", "seq", none.alias("comes"), none.alias("goes"))
              .unionByName(due_dates.select(F.col("invoice").alias("key"), "day", F.lit(None).cast("long").alias("seq"), due.alias("comes"), none.alias("goes")))
              .unionByName(due_dates.where("until IS NOT NULL").select(
                  F.col("invoice").alias("key"), F.col("until").alias("day"), F.lit(None).cast("long").alias("seq"), none.alias("comes"), due.alias("goes"))))
    days = events.groupBy("key", "day").agg(F.max("seq").alias("seq"), F.collect_list("comes").alias("comes"), F.collect_list("goes").alias("goes"))
    history = days.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("day", "seq", "comes", "goes"))).alias("events"))

    def night(state: Column, event: Column) -> Column:
        seq = F.coalesce(event["seq"], state["seq"])
        waiting = F.concat(F.array_except(state["due"], event["goes"]), event["comes"])
        sends = seq.isNotNull() & (F.size(waiting) > 0)
        delivery = F.array(F.struct(event["day"].alias("day"), seq.alias("seq"), waiting.alias("due")))
        return F.struct(F.when(~sends, seq).alias("seq"), F.when(sends, F.array().cast(f"array<{DUE}>")).otherwise(waiting).alias("due"),
                        F.when(sends, F.concat(state["sent"], delivery)).otherwise(state["sent"]).alias("sent"))

    start = F.struct(F.lit(None).cast("long").alias("seq"), F.array().cast(f"array<{DUE}>").alias("due"), F.array().cast(SENT).alias("sent"))
    return history.select("key", F.aggregate("events", start, night).alias("end")).select("key", "end.*")


def nightly_sends(feeds: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Every row sent (``day`` of the last change before it, ``entity``, ``key``, ``seq``, ``due``), and what is left per invoice key."""
    customers, invoices, due_dates = (days_that_count(feeds[e.changes_table], e) for e in (CUSTOMERS, INVOICES, DUE_DATES))
    replayed = replayed_invoices(invoices, due_dates)
    sent = (customers.select("day", F.lit("customers").alias("entity"), "key", "seq", F.lit(None).cast(f"array<{DUE}>").alias("due"))
            .unionByName(replayed.select("key", F.explode("sent").alias("s")).select(
                "s.day", F.lit("invoices").alias("entity"), "key", "s.seq", "s.due")))
    return sent, replayed.select("key", "seq", "due")
