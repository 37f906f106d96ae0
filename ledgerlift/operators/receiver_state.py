"""What the receiver knows, from its past answers: how late it learned of changes and which values it still holds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlift.operators import acks
from ledgerlift.operators.changes import applicable_changes, source_columns
from ledgerlift.operators.eligibility import account_backfill_eligible, document_backfill_eligible
from ledgerlift.operators.mapping import MAPPERS, map_due_dates
from ledgerlift.schemas import CUSTOMERS, DUE_DATES, INVOICES, Entity


def _seconds(later: str, earlier: str) -> Column:
    return (F.timestamp_diff("MICROSECOND", F.col(earlier), F.col(later)) / F.lit(1e6)).cast("double")


def delivered_changes(feeds: dict[str, DataFrame], responses: DataFrame) -> DataFrame:
    """Every applicable change with ``delivered_at``, when the receiver first accepted its key after it had arrived.

    Changes and acceptances of a key are lined up month by month; where a month has no later acceptance, the first
    one of the following months counts. So no task holds the whole history of a busy key.
    """
    changes = []
    for entity in (CUSTOMERS, INVOICES, DUE_DATES):
        rows = applicable_changes(feeds[entity.changes_table], entity)
        if entity is DUE_DATES:
            rows = map_due_dates(rows, "change_ts", "captured_at").withColumnRenamed("invoice_sage_id", "key")
        else:
            rows = rows.withColumnRenamed(entity.source_key, "key")
        changes.append(rows.select(F.lit(entity.name).alias("entity"), F.lit("customers" if entity is CUSTOMERS else "invoices").alias("answered_as"),
                                   "key", "change_ts", F.col("captured_at").alias("at"), F.lit(None).cast("timestamp_ntz").alias("accepted_at")))
    accepted = (acks.parse_acks(responses).where(F.col("sage_id").isNotNull() & acks.is_accepted())
                .select(F.lit(None).cast("string").alias("entity"), F.col("entity").alias("answered_as"), F.col("sage_id").alias("key"),
                        F.lit(None).cast("timestamp_ntz").alias("change_ts"), F.col("sent_at").alias("at"), F.col("sent_at").alias("accepted_at"))
                .distinct())
    rows = reduce(DataFrame.unionByName, [*changes, accepted]).withColumn("month", F.trunc("at", "month"))
    own, key = ["answered_as", "key", "month"], ["answered_as", "key"]
    soonest = F.first("accepted_at", ignorenulls=True)
    later = (rows.groupBy(*own).agg(F.min("accepted_at").alias("accepted_at"))
             .withColumn("later", soonest.over(Window.partitionBy(*key).orderBy("month").rowsBetween(1, Window.unboundedFollowing)))
             .drop("accepted_at"))
    # At the same moment the acceptance comes last, so it counts for the change.
    order = Window.partitionBy(*own).orderBy("at", F.col("accepted_at").asc_nulls_first()).rowsBetween(0, Window.unboundedFollowing)
    return (rows.withColumn("in_month", soonest.over(order)).where(F.col("entity").isNotNull()).join(later, own)
            .select("entity", "key", "change_ts", F.coalesce("in_month", "later").alias("delivered_at")))


def delivery_latency(feeds: dict[str, DataFrame], responses: DataFrame) -> DataFrame:
    """Per entity and month of the change: changes, how many were delivered, and how long those waited in seconds."""
    waits = delivered_changes(feeds, responses).withColumn("wait", _seconds("delivered_at", "change_ts"))
    return waits.groupBy("entity", F.trunc("change_ts", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("changes"), F.count("wait").alias("delivered"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY wait)").alias("median_wait"),
        F.expr("percentile_disc(0.95) WITHIN GROUP (ORDER BY wait)").alias("p95_wait"), F.max("wait").alias("max_wait"))


def outdated_values(entity: Entity, feed: DataFrame, source: DataFrame, responses: DataFrame) -> DataFrame:
    """Columns in which the version that the receiver last accepted differs from the current one, values as text.

    The accepted version is the newest change that had arrived by then, or else the extract's row.
    """
    columns, key = source_columns(entity), entity.source_key
    accepted = acks.latest_acceptance(acks.parse_acks(responses)).where(F.col("entity") == entity.name).select(
        F.col("sage_id").alias("_key"), F.col("accepted_at").alias("last_accepted"))
    version = F.struct(*columns)
    known = F.col("captured_at") <= F.col("last_accepted")
    changed = (applicable_changes(feed, entity).join(accepted, F.col(key) == F.col("_key"))
               .groupBy("_key", "last_accepted").agg(
                   F.max_by(version, "change_seq").alias("current"),
                   F.max_by(F.when(known, version), F.when(known, F.col("change_seq"))).alias("held")))
    eligible = account_backfill_eligible() if entity is CUSTOMERS else document_backfill_eligible()
    extract = source.where(eligible).dropDuplicates([key]).select(F.col(key).alias("_source_key"), version.alias("extract"))
    both = (changed.join(extract, F.col("_key") == F.col("_source_key"), "left").withColumn("held", F.coalesce("held", "extract"))
            .where(F.col("held").isNotNull()))
    mapped = MAPPERS[entity.name](both.select("held.*", "last_accepted", "current"), "last_accepted", "current").select(
        "last_accepted", "current", F.struct(*entity.business_columns).alias("held"))
    mapped = MAPPERS[entity.name](mapped.select("current.*", "last_accepted", "held"), "last_accepted", "held")
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"held.{c}").cast("string").alias("held_value"),
                               F.col(c).cast("string").alias("current_value")) for c in entity.business_columns])
    return (mapped.select(F.lit(entity.name).alias("entity"), "sage_id", "last_accepted", F.explode(pairs).alias("p"))
            .where(~F.col("p.held_value").eqNullSafe(F.col("p.current_value")))
            .select("entity", "sage_id", "p.column_name", "last_accepted", "p.held_value", "p.current_value"))
