"""Staging rules: NOT NULL columns and character limits of the outbox tables.

A cast to a bounded string type enforces nothing in Spark, so the rules are explicit
expressions. They are evaluated row by row in the same projection as the mapping and
never need a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.schemas import Entity


def violation_list(entity: Entity) -> Column:
    """Array of (column_name, violation, value_length) for every rule the row breaks."""
    checks = []
    for column in entity.not_null:
        checks.append(F.when(F.col(column).isNull(), F.struct(
            F.lit(column).alias("column_name"), F.lit("not_null").alias("violation"),
            F.lit(None).cast("int").alias("value_length"))))
    for column, limit in entity.max_length:
        n = F.char_length(F.col(column))
        checks.append(F.when(n > limit, F.struct(
            F.lit(column).alias("column_name"), F.lit("too_long").alias("violation"),
            n.cast("int").alias("value_length"))))
    return F.filter(F.array(*checks), lambda v: v.isNotNull())


def breaks_rules(entity: Entity) -> Column:
    """True when the mapped row could not be written to the staging table."""
    checks = [F.col(c).isNull() for c in entity.not_null]
    checks += [F.coalesce(F.char_length(F.col(c)) > limit, F.lit(False)) for c, limit in entity.max_length]
    out = F.lit(False)
    for check in checks:
        out = out | check
    return out


def staging_violations(mapped: DataFrame, entity: Entity) -> DataFrame:
    """One row per (mapped row, broken rule): entity, row_key, column_name, violation, value_length."""
    return (
        mapped.select(F.col(entity.key).cast("string").alias("row_key"),
                      F.explode(violation_list(entity)).alias("v"))
        .select(F.lit(entity.name).alias("entity"), "row_key", "v.column_name", "v.violation", "v.value_length")
    )


class StagingRuleError(ValueError):
    """Rows about to be staged break NOT NULL or length rules; nothing was published."""

    def __init__(self, message: str, violations_path: str | None = None):
        super().__init__(message)
        self.violations_path = violations_path
