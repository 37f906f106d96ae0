"""Streams equal their batch counterparts whatever the micro-batch split, and survive restarts."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.window import Window

from helpers import assert_same_rows, data_dir, duckdb_rows, rows_of
from ledgerlift.plans.catalog import reference_sql
from ledgerlift.schemas import  TABLE_SCHEMAS
from ledgerlift.sources.store import seed
from ledgerlift.streaming import landing


def split_feed(spark, root: str, table: str, folder: str, parts: int, order, only=None) -> list[str]:
    """Write ``table`` as ``parts`` files in arrival order (or just the parts in ``only``)."""
    df = spark.read.schema(TABLE_SCHEMAS[table]).parquet(f"{root}/{table}.parquet")
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order)))
    paths = []
    for i in only or range(1, parts + 1):
        path = f"{folder}/{table}.parquet/part={i:03d}"
        ranked.where(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def staged_minus_new_ids(df, staged):
    high = staged.agg(F.max("id")).first()[0] or 0
    return rows_of(df.where(F.col("id") <= high)), rows_of(df.where(F.col("id") > high).drop("id"))


def test_landing_dedups_across_batches_and_restarts(spark, tmp_path):
    root = data_dir("sf0.01")
    feed_root = str(tmp_path / "feeds")
    for e in ("account_changes", "doc_header_changes", "entry_changes"):
        split_feed(spark, root, e, feed_root, 3, "captured_at")
    run = str(tmp_path / "run")
    first = landing.dedup_change_feeds(spark, feed_root, run_root=run, max_files_per_trigger=1)
    again = landing.dedup_change_feeds(spark, feed_root, run_root=run, max_files_per_trigger=1)
    _, expected = duckdb_rows(root, reference_sql("dedup_change_feeds"))
    assert_same_rows(rows_of(first), expected)
    assert_same_rows(rows_of(again), expected)
