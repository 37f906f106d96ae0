"""Change-feed operators: net effect per key, redeliveries, no-op updates, moves, lag.

The feeds carry one hot key (a large customer account) behind a sizeable share of all
changes, so nothing here funnels a key's changes through one task:

* the latest change per key is a ``max_by`` aggregate, which combines map-side before
  the shuffle, so a hot key reaches the reducer as one row per map task;
* "previous change of the same key" splits every key's history into equal-count ranges
  of the global sequence number, works within each (key, range) and then stitches range
  boundaries together from one summary row per (key, range).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ledgerlift.functions.columns import differing_columns
from ledgerlift.operators.conform import breaks_rules
from ledgerlift.operators.eligibility import MERGE_TEST
from ledgerlift.operators.mapping import MAPPERS
from ledgerlift.schemas import CHANGE_COLUMNS, TABLE_SCHEMAS, Entity

FEED_COLUMNS = [f.name for f in CHANGE_COLUMNS.fields]


def source_columns(entity: Entity) -> list[str]:
    return TABLE_SCHEMAS[entity.source_table].fieldNames()


def mapped_changes(feed: DataFrame, entity: Entity) -> DataFrame:
    """Merge-eligible changes with their mapped staged columns and a rule-check flag."""
    source = source_columns(entity)
    mapper = MAPPERS[entity.name]
    eligible = feed.where(MERGE_TEST[entity.name]())
    mapped = mapper(eligible, *[F.col(c).alias(f"_src_{c}") for c in FEED_COLUMNS + source])
    return mapped.withColumn("_breaks_rules", breaks_rules(entity))


def latest_changes(feed: DataFrame, entity: Entity) -> DataFrame:
    """Last applicable change per source key: eligible, writable, then greatest change_seq.

    A later ineligible or unwritable change never hides an earlier applicable one,
    because the filter runs before the pick. Redelivered copies are identical, so
    either copy may win a tie. Columns are the change's own: change_seq, change_ts,
    change_op and the source columns.
    """
    source = source_columns(entity)
    keep = ["change_seq", "change_ts", "change_op"] + source
    applicable = mapped_changes(feed, entity).where(~F.col("_breaks_rules"))
    picked = (applicable.groupBy(F.col(f"_src_{entity.source_key}").alias("_k"))
              .agg(F.max_by(F.struct(*[F.col(f"_src_{c}").alias(c) for c in keep]),
                            F.col("_src_change_seq")).alias("_last")))
    return picked.select("_last.*")


def applicable_changes(feed: DataFrame, entity: Entity) -> DataFrame:
    """Every eligible and writable change once, with the ``captured_at`` of its first arrival."""
    source = source_columns(entity)
    once = ["change_seq", "change_ts", "change_op", *source]
    applicable = mapped_changes(feed, entity).where(~F.col("_breaks_rules"))
    return (applicable.select(*[F.col(f"_src_{c}").alias(c) for c in [*once, "captured_at"]])
            .groupBy(*once).agg(F.min("captured_at").alias("captured_at")))


def latest_arrived_changes(feed: DataFrame, entity: Entity) -> DataFrame:
    """``latest_mapped_changes`` with the ``captured_at`` of each change's first arrival."""
    last = (applicable_changes(feed, entity).groupBy(F.col(entity.source_key).alias("_k"))
            .agg(F.max_by(F.struct("change_seq", "captured_at", *source_columns(entity)), "change_seq").alias("_last")))
    return MAPPERS[entity.name](last.select("_last.*"), "change_seq", "captured_at")


def latest_mapped_changes(feed: DataFrame, entity: Entity) -> DataFrame:
    """Latest applicable change per key, mapped to staged business columns plus ``change_seq``."""
    latest = latest_changes(feed, entity)
    return MAPPERS[entity.name](latest, "change_seq")


def quarantined_changes(feed: DataFrame, entity: Entity) -> DataFrame:
    """Eligible changes dropped because their mapped row breaks a staging rule."""
    source = source_columns(entity)
    bad = mapped_changes(feed, entity).where(F.col("_breaks_rules"))
    return bad.select(*[F.col(f"_src_{c}").alias(c) for c in FEED_COLUMNS + source])


def collapse_redeliveries(feed: DataFrame, entity: Entity) -> DataFrame:
    """One row per change_seq: first arrival, number of copies, key as text.

    Copies of a change are identical apart from ``captured_at``, so grouping by every
    other column is grouping by change; it keeps the aggregation buffers fixed-width
    (a min and a count), which Spark runs as a hash aggregate with map-side combining.
    """
    return (feed.groupBy("change_seq", "change_ts", "change_op", entity.source_key)
            .agg(F.min("captured_at").alias("first_captured_at"), F.count(F.lit(1)).cast("int").alias("copies"))
            .withColumn("source_key", F.col(entity.source_key).cast("string")))


def seq_ranges(df: DataFrame, seq: str, ranges: int, sample_from: DataFrame | None = None) -> DataFrame:
    """Add ``_range``: the row's slot among ``ranges`` slices of ``seq`` holding about equal row counts.

    Slice boundaries are approximate quantiles of ``seq`` (one aggregation pass, at most
    ``ranges`` values reach the driver), and rows are placed by binary search in the JVM
    (``Bucketizer``). Equal-count slices keep every slice near 1/``ranges`` of the rows
    even when sequence numbers come in bursts. The order of slices follows ``seq``.
    ``sample_from`` may name a cheaper frame with the same ``seq`` values to take the
    quantiles from (the raw feed, a plain column scan, instead of an aggregate of it).
    """
    as_double = df.withColumn("_seq_value", F.col(seq).cast("double"))
    probabilities = [i / ranges for i in range(1, ranges)]
    source = (sample_from if sample_from is not None else df).select(F.col(seq).cast("double").alias("_seq_value"))
    cuts = sorted(set(source.approxQuantile("_seq_value", probabilities, 1.0 / (4 * ranges)))) if ranges > 1 else []
    if not cuts:
        return df.withColumn("_range", F.lit(0))
    splits = [-math.inf, *cuts, math.inf]
    placed = Bucketizer(splits=splits, inputCol="_seq_value", outputCol="_range_value").transform(as_double)
    return placed.withColumn("_range", F.col("_range_value").cast("int")).drop("_seq_value", "_range_value")


def with_previous(df: DataFrame, key: str, seq: str, values: Sequence[str], ranges: int | None = None,
                  sample_from: DataFrame | None = None) -> DataFrame:
    """``key``, ``_range``, ``_now`` and ``_prev``: each row's struct(seq, *values) and that of the same
    key's row with the next lower ``seq``. Rows without a key are left out.

    ``seq`` must be unique per key. The history of each key is cut into sequence ranges,
    ``lag`` runs inside each (key, range), and a range's first row takes the last row of
    the key's previous non-empty range, found from one summary row per (key, range). Both sides
    read the same columns, so Spark scans and shuffles the changes once.
    """
    n = ranges or 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    keyed = df.where(F.col(key).isNotNull())
    ranged = seq_ranges(keyed, seq, n, sample_from).select(key, "_range", F.struct(seq, *values).alias("_now"))
    within = ranged.withColumn("_prev_in_range", F.lag("_now").over(
        Window.partitionBy(key, "_range").orderBy(f"_now.{seq}")))
    tails = (ranged.groupBy(key, "_range").agg(F.max_by("_now", F.col(f"_now.{seq}")).alias("_tail"))
             .withColumn("_prev_tail", F.lag("_tail").over(Window.partitionBy(key).orderBy("_range")))
             .select(key, "_range", "_prev_tail"))
    return (within.join(tails, [key, "_range"], "left")
            .select(key, "_range", "_now", F.coalesce("_prev_in_range", "_prev_tail").alias("_prev")))


def _with_previous_values(feed: DataFrame, entity: Entity) -> DataFrame:
    """Changes of ``feed``, redeliveries collapsed, with the key's previous change and ``_changed``: the
    source columns whose values differ between the two."""
    source = source_columns(entity)
    changes = feed.select("change_seq", "change_ts", *source).distinct()
    return (with_previous(changes, entity.source_key, "change_seq", ["change_ts", *source], sample_from=feed)
            .withColumn("_changed", differing_columns("_now", "_prev", source)))


def noop_changes(feed: DataFrame, entity: Entity) -> DataFrame:
    """Changes whose source columns equal (null-safe) those of the key's previous change."""
    return (_with_previous_values(feed, entity).where(F.col("_prev").isNotNull() & (F.size("_changed") == 0))
            .select(F.lit(entity.feed_name).alias("entity"), F.col("_now.change_seq").alias("change_seq"),
                    F.col(entity.source_key).cast("string").alias("source_key")))


VERSION_COLUMNS = ["entity", "source_key", "version_no", "change_seq", "valid_from", "valid_to", "changed_columns"]


def source_versions(feed: DataFrame, entity: Entity) -> DataFrame:
    """Every key's versions with their validity, the columns that changed and all source columns.

    A change that alters no value opens no version. Numbers and ends are found within each (key, range)
    and continued across ranges from one summary row each, so no task holds the history of a busy key.
    """
    key, moment = entity.source_key, "_now.change_seq"
    opened = _with_previous_values(feed, entity).where(F.col("_prev").isNull() | (F.size("_changed") > 0))
    in_range = Window.partitionBy(key, "_range").orderBy(moment)
    per_key = Window.partitionBy(key).orderBy("_range")
    spans = (opened.groupBy(key, "_range")
             .agg(F.count(F.lit(1)).alias("_n"), F.min_by("_now.change_ts", moment).alias("_first"))
             .select(key, "_range", F.lead("_first").over(per_key).alias("_next_range"),
                     F.coalesce(F.sum("_n").over(per_key.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
                     .alias("_before")))
    return (opened.withColumn("_place", F.row_number().over(in_range))
            .withColumn("_next", F.lead("_now.change_ts").over(in_range))
            .join(spans, [key, "_range"])
            .select(F.lit(entity.feed_name).alias("entity"), F.col(key).cast("string").alias("source_key"),
                    (F.col("_before") + F.col("_place")).cast("int").alias("version_no"),
                    F.col("_now.change_seq").alias("change_seq"), F.col("_now.change_ts").alias("valid_from"),
                    F.coalesce("_next", "_next_range").alias("valid_to"),
                    F.when(F.col("_prev").isNull(), F.array().cast("array<string>")).otherwise(F.col("_changed"))
                    .alias("changed_columns"),
                    *[F.col(f"_now.{c}").alias(c) for c in source_columns(entity)]))


def moved_due_dates(entry_changes: DataFrame, ledger_entries: DataFrame) -> DataFrame:
    """Entry changes whose document number differs from the entry's previous image.

    The previous image of an entry's first change is its ledger row; changes with no
    previous image are not listed. Comparison is null-safe and exact.
    """
    changes = entry_changes.select("EC_No", "change_seq", "EC_Piece").distinct()
    prev = with_previous(changes, "EC_No", "change_seq", ["EC_Piece"], sample_from=entry_changes)
    originals = ledger_entries.select(F.col("EC_No").alias("_no"), F.struct("EC_Piece").alias("_original")).distinct()
    earlier = F.when(F.col("_prev").isNotNull(), F.struct("_prev.EC_Piece")).otherwise(F.col("_original"))
    return (prev.join(originals, (F.col("EC_No") == F.col("_no")) & F.col("_prev").isNull(), "left")
            .withColumn("_earlier", earlier)
            .where(F.col("_earlier").isNotNull() & ~F.col("_now.EC_Piece").eqNullSafe(F.col("_earlier.EC_Piece")))
            .select("EC_No", F.col("_now.change_seq").alias("change_seq"), F.col("_earlier.EC_Piece").alias("from_piece"),
                    F.col("_now.EC_Piece").alias("to_piece")))


def change_lag(feed: DataFrame, entity: Entity, late_after_seconds: int = 3600, ranges: int | None = None) -> DataFrame:
    """One row: changes, redelivered, late, max_lag_seconds, out_of_order for one feed.

    A change is out of order when it first arrived after some change with a greater
    sequence number. The later-change minimum of first arrivals is a suffix minimum:
    computed within sequence ranges, then across one summary row per range.
    """
    n = ranges or 4 * int(feed.sparkSession.conf.get("spark.sql.shuffle.partitions", "200"))
    changes = collapse_redeliveries(feed, entity)
    lag_seconds = F.timestamp_diff("MICROSECOND", F.col("change_ts"), F.col("first_captured_at")) / F.lit(1e6)
    ranged = seq_ranges(changes, "change_seq", n, sample_from=feed)
    later_in_range = F.min("first_captured_at").over(
        Window.partitionBy("_range").orderBy(F.col("change_seq").desc())
        .rowsBetween(Window.unboundedPreceding, -1))
    per_range = (ranged.groupBy("_range").agg(F.min("first_captured_at").alias("_range_min"))
                 .withColumn("_later_ranges_min", F.min("_range_min").over(
                     Window.orderBy(F.col("_range").desc()).rowsBetween(Window.unboundedPreceding, -1)))
                 .select("_range", "_later_ranges_min"))
    flagged = (ranged.withColumn("_later_in_range", later_in_range)
               .join(F.broadcast(per_range), "_range")
               .withColumn("_later_min", F.least("_later_in_range", "_later_ranges_min")))
    return flagged.agg(
        F.count(F.lit(1)).alias("changes"),
        F.count_if(F.col("copies") > 1).alias("redelivered"),
        F.count_if(lag_seconds > late_after_seconds).alias("late"),
        F.max(lag_seconds).cast("double").alias("max_lag_seconds"),
        F.count_if(F.coalesce(F.col("first_captured_at") > F.col("_later_min"), F.lit(False))).alias("out_of_order"),
    ).select(F.lit(entity.feed_name).alias("entity"), "*")


def busiest_keys(feed: DataFrame, entity: Entity, top: int = 10) -> DataFrame:
    """The ``top`` keys by distinct changes, ties by key in binary order (a top-k report)."""
    per_key = (feed.select(F.col(entity.source_key).cast("string").alias("source_key"), "change_seq")
               .distinct()
               .groupBy("source_key").agg(F.count(F.lit(1)).alias("changes")))
    best = per_key.orderBy(F.col("changes").desc(), F.col("source_key").asc()).limit(top)
    return best.select(
        F.lit(entity.feed_name).alias("entity"),
        F.row_number().over(Window.partitionBy(F.lit(1)).orderBy(F.col("changes").desc(), F.col("source_key")))
        .cast("int").alias("key_rank"),
        "source_key", "changes")
