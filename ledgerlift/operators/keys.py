"""Surrogate ids for rows about to be staged.

A global ``row_number`` would pull every row through one task, and
``monotonically_increasing_id`` changes with the partitioning, so a retried task could
hand out different ids. Instead distinct rows are hashed into a fixed number of buckets,
placed within each bucket in a total order of their values, and shifted by the sizes of
the buckets before them. The per-bucket size table holds one row per bucket, so its size
is bounded by the bucket count, not by the data, and it is safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def default_buckets(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions", "200")))


def highest_id(staged: DataFrame, issued: int | None = None) -> DataFrame:
    """One-row frame ``high``: the largest id in ``staged`` or already issued, 0 for none."""
    high = F.coalesce(F.max("id"), F.lit(0)).cast("bigint")
    if issued is not None:
        high = F.greatest(high, F.lit(int(issued)).cast("bigint"))
    return staged.agg(high.alias("high"))


def assign_ids(rows: DataFrame, start_after: DataFrame, buckets: int | None = None,
               chunk: int = 100_000) -> DataFrame:
    """Add ``id``: distinct, deterministic, consecutive and greater than ``start_after.high``.

    Identical rows are first collapsed to one row with a copy count (a hash aggregate,
    combined map-side), so a row repeated millions of times cannot swamp one task. Each
    distinct row then gets a block of ``copies`` ids: its bucket's offset, plus the copies
    of the rows before it in the bucket's value order. Blocks are expanded back into one
    row per copy; a block larger than ``chunk`` is cut into chunks spread over tasks.
    """
    spark = rows.sparkSession
    n = buckets or default_buckets(spark)
    columns = rows.columns
    order = [F.col(c).asc_nulls_first() for c in columns]
    distinct_rows = (rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
                     # Never null, which Spark can only tell from the coalesce: both readers of these rows
                     # then have the same plan and share one scan and shuffle.
                     .withColumn("_bucket", F.coalesce(F.pmod(F.xxhash64(*[F.col(c) for c in columns]), F.lit(n)),
                                                       F.lit(0).cast("bigint"))))
    before = F.coalesce(F.sum("_copies").over(
        Window.partitionBy("_bucket").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = distinct_rows.withColumn("_before", before.cast("bigint"))
    # One row per bucket, preceded by a row -1 holding the highest id already issued: the
    # running sum before each bucket is then its first id minus one.
    sizes = (distinct_rows.groupBy("_bucket").agg(F.sum("_copies").alias("_n"))
             .unionByName(start_after.select(F.lit(-1).cast("long").alias("_bucket"),
                                             F.col("high").cast("bigint").alias("_n"))))
    offsets = sizes.select("_bucket", F.sum("_n").over(
        Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)).cast("bigint").alias("_base"))
    blocks = (placed.join(F.broadcast(offsets), "_bucket")
              .select(*columns, "_copies", (F.col("_base") + F.col("_before") + 1).alias("_first")))
    light = (blocks.where(F.col("_copies") <= chunk)
             .select(*columns, "_first", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_copies") - 1))
                     .alias("_k")))
    heavy = (blocks.where(F.col("_copies") > chunk)
             .select(*columns, "_first", "_copies",
                     F.explode(F.sequence(F.lit(0).cast("bigint"),
                                          F.ceil(F.col("_copies") / F.lit(chunk)).cast("bigint") - 1)).alias("_c"))
             .repartition("_first", "_c")
             .select(*columns, "_first",
                     F.explode(F.sequence(F.col("_c") * chunk,
                                          F.least(F.col("_copies"), (F.col("_c") + 1) * chunk) - 1)).alias("_k")))
    return (light.unionByName(heavy)
            .select((F.col("_first") + F.col("_k")).alias("id"), *columns))
