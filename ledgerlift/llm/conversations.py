"""Conversations as one row each, gathered from a table with a row per turn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def gathered(turns: DataFrame) -> DataFrame:
    """``conv_id`` and its ``turns`` in order: a list of ``turn``, ``role`` and ``text``.

    Rows without a turn number come first, rows of the same number by role and text. Null roles and texts
    become empty; repeated rows stay repeated. Other columns are left out.
    """
    turn = F.struct(F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                    F.coalesce("text", F.lit("")).alias("text"))
    return turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
