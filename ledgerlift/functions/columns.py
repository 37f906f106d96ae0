"""Scalar column helpers: pending test, exact prefix, number and date formats, diffs."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

NARROW_NBSP = "\u202f"  # narrow no-break space, the French thousands separator


def is_pending(synced: str | Column = "synced") -> Column:
    """Waiting for delivery: ``synced`` is false or was never set."""
    c = F.col(synced) if isinstance(synced, str) else synced
    return c.isNull() | ~c


def is_synced(synced: str | Column = "synced") -> Column:
    """Delivered: ``synced`` is exactly true (null is not)."""
    c = F.col(synced) if isinstance(synced, str) else synced
    return F.coalesce(c, F.lit(False))


def starts_with(column: str, prefix: str) -> Column:
    """Exact, case-sensitive prefix test (null on a null value; a filter drops such rows).

    Left bare so Parquet receives it as ``StringStartsWith``; use ``flag`` for an output column.
    """
    return F.col(column).startswith(prefix)


def all_true(*conditions: Column) -> Column:
    """Conjunction of tests; as a filter a null test drops the row, as with false."""
    out = conditions[0]
    for cond in conditions[1:]:
        out = out & cond
    return out


def flag(condition: Column) -> Column:
    """A test as a boolean column that is false, never null, when an input is null."""
    return F.coalesce(condition, F.lit(False))


def grouped_integer(amount: Column) -> Column:
    """Amount rounded half away from zero to an integer, digits grouped by ',' ('-1,235')."""
    return F.format_number(F.round(amount, 0), 0)


def xof(amount: Column) -> Column:
    return F.concat(grouped_integer(amount), F.lit(" XOF"))


def french_amount(amount: Column) -> Column:
    """French number style: U+202F thousands separator, decimal comma, at most 3 decimals.

    Trailing zeros and a bare decimal separator are dropped ('1 234 567,5').
    """
    text = F.call_function("format_number", amount, F.lit("#,##0.###"))
    return F.translate(text, ",.", NARROW_NBSP + ",")


def iso_date(column: str | Column) -> Column:
    c = F.col(column) if isinstance(column, str) else column
    return F.date_format(c, "yyyy-MM-dd")


def iso_midnight_utc(column: str | Column) -> Column:
    """A date written as the receiver's timestamp text: 'yyyy-MM-ddT00:00:00.000Z'."""
    c = F.col(column) if isinstance(column, str) else column
    return F.concat(F.date_format(c, "yyyy-MM-dd"), F.lit("T00:00:00.000Z"))


def differing_columns(left: str, right: str, columns: Iterable[str]) -> Column:
    """Names of the columns whose values differ null-safely between two aliases, sorted."""
    names = sorted(columns)
    flags = [F.when(~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")), F.lit(c)) for c in names]
    return F.filter(F.array(*flags), lambda x: x.isNotNull())


def key_equals(left: str, right: str, collation: str | None = None) -> Column:
    """Join condition on business keys: exact by default; under e.g. ``UTF8_LCASE_RTRIM`` case
    and trailing spaces are ignored, as a case-insensitive database collation would."""
    if collation is None:
        return F.col(left) == F.col(right)
    return F.collate(F.col(left), collation) == F.collate(F.col(right), collation)


def pinned(top_k: DataFrame) -> DataFrame:
    """A top-k result computed once and kept as a small local frame.

    Only for frames bounded by a parameter (a batch limit, a preview size): the rows pass
    through the driver, so later joins and key filters reuse them instead of recomputing
    the ranking over the whole table.
    """
    return top_k.sparkSession.createDataFrame(top_k.collect(), top_k.schema)
