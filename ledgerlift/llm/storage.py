"""Intermediate tables in the shared work folder."""

from __future__ import annotations

from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from ledgerlift.session import new_run_folder
from ledgerlift.sources.tables import remove

# Where the tables lie that ``stored`` wrote for the innermost ``stored_alone``.
_passing: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("passing", default=None)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the cluster's checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor costs
    only its own tasks, and nothing before this point is computed twice.
    """
    spark = df.sparkSession
    path = new_run_folder(spark, name)
    if (passing := _passing.get()) is not None:
        passing.append((spark, path))
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stored_alone(make: Callable[[], DataFrame], name: str) -> DataFrame:
    """Store what ``make`` returns, then remove every table that was stored while making it.

    No DataFrame built inside ``make`` may be read afterwards, other than the one returned here.
    """
    made: list[tuple[SparkSession, str]] = []
    before = _passing.set(made)
    try:
        try:
            df = make()
        finally:
            _passing.reset(before)
        return stored(df, name)
    finally:
        for spark, path in made:
            remove(spark, path)
