"""Outbox table maintenance: backfill, upsert, acknowledge and purge.

Each operator returns the table's next state as a DataFrame; nothing is updated in
place, since plain Parquet has no MERGE, UPDATE or DELETE. Key comparisons are exact
(binary collation): case and trailing spaces count. Operators that compare keys take
``collation`` (e.g. ``UTF8_LCASE_RTRIM``) to match a case-insensitive source database.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.functions.columns import is_pending, key_equals
from ledgerlift.operators import eligibility as elig
from ledgerlift.operators.keys import assign_ids, highest_id
from ledgerlift.operators.mapping import map_customers, map_due_dates, map_invoices
from ledgerlift.schemas import CUSTOMERS, DUE_DATES, INVOICES, Entity


def new_rows(candidates: DataFrame, staged: DataFrame, key: str, staged_key: str | None = None,
             collation: str | None = None) -> DataFrame:
    """Candidates whose key is not staged yet (``NOT IN`` with null keys dropped first)."""
    keys = staged.select(F.col(staged_key or key).alias("_staged_key"))
    return (candidates.where(F.col(key).isNotNull())
            .join(keys, key_equals(key, "_staged_key", collation), "left_anti"))


def as_new_staged(rows: DataFrame, entity: Entity, start_after: DataFrame, buckets: int | None = None) -> DataFrame:
    """Business rows → staged rows: new ids above ``start_after``, pending, never sent."""
    numbered = assign_ids(rows.select(*entity.business_columns), start_after, buckets)
    return numbered.select(
        "id", *entity.business_columns,
        F.lit(False).alias("synced"), F.lit(None).cast("timestamp_ntz").alias("sync_date"))


def _staged_view(staged: DataFrame, entity: Entity) -> DataFrame:
    return staged.select(*entity.staged_columns)


def customer_candidates(accounts: DataFrame) -> DataFrame:
    """Backfill candidates: eligible accounts mapped; repeated source rows stay repeated."""
    return map_customers(accounts.where(elig.account_backfill_eligible()))


def invoice_candidates(documents: DataFrame) -> DataFrame:
    return map_invoices(documents.where(elig.document_backfill_eligible()))


def distinct_due_dates(entries: DataFrame) -> DataFrame:
    """Eligible entries mapped to due dates, one row per distinct mapped row."""
    return map_due_dates(entries.where(elig.entry_eligible())).distinct()


def added_customers(accounts: DataFrame, customers: DataFrame, start_after: DataFrame) -> DataFrame:
    return as_new_staged(new_rows(customer_candidates(accounts), customers, "sage_id"), CUSTOMERS, start_after)


def added_invoices(documents: DataFrame, invoices: DataFrame, start_after: DataFrame) -> DataFrame:
    return as_new_staged(new_rows(invoice_candidates(documents), invoices, "sage_id"), INVOICES, start_after)


def added_due_dates(entries: DataFrame, due_dates: DataFrame, next_invoices: DataFrame,
                    start_after: DataFrame) -> DataFrame:
    """Distinct eligible due dates not staged yet whose invoice is staged (in ``next_invoices``)."""
    fresh = new_rows(distinct_due_dates(entries), due_dates, "sage_ecriture_id")
    invoice_keys = next_invoices.select(F.col("sage_id").alias("_invoice_key"))
    with_invoice = fresh.join(invoice_keys, F.col("invoice_sage_id") == F.col("_invoice_key"), "left_semi")
    return as_new_staged(with_invoice, DUE_DATES, start_after)


def backfill_customers(accounts: DataFrame, customers: DataFrame, issued: int | None = None) -> DataFrame:
    """Insert-only load of eligible accounts not staged yet; existing rows unchanged."""
    added = added_customers(accounts, customers, highest_id(customers, issued))
    return _staged_view(customers, CUSTOMERS).unionByName(added)


def backfill_invoices(documents: DataFrame, invoices: DataFrame, issued: int | None = None) -> DataFrame:
    added = added_invoices(documents, invoices, highest_id(invoices, issued))
    return _staged_view(invoices, INVOICES).unionByName(added)


def backfill_due_dates(entries: DataFrame, due_dates: DataFrame, next_invoices: DataFrame,
                       issued: int | None = None) -> DataFrame:
    added = added_due_dates(entries, due_dates, next_invoices, highest_id(due_dates, issued))
    return _staged_view(due_dates, DUE_DATES).unionByName(added)


def upsert(staged: DataFrame, changes: DataFrame, entity: Entity, start_after: DataFrame,
           seq: str | None = None, collation: str | None = None, more: tuple[str, ...] = ()) -> tuple[DataFrame, DataFrame]:
    """MERGE on the business key, as a left join (matched rows) and an anti-join (new keys).

    ``changes`` holds at most one mapped row per key; it is read twice, so pass a
    materialized frame (written or checkpointed). A matched staged row takes every
    business column of the change, nulls included, keeps its id and is requeued (even
    when nothing changed); a change with no staged row is inserted with a new id.
    With ``seq``, staged rows carry the sequence number of the change last applied to
    them and an older change is ignored, which makes out-of-order replays harmless. Columns named in ``more``
    are kept beside each row and taken from its change too.

    Returns (kept_or_updated with an ``_updated`` flag, inserted); their union is the next state.
    """
    key = entity.key
    s_cols = [*entity.staged_columns, *([seq] if seq else []), *more]
    c_cols = [*entity.business_columns, *([seq] if seq else []), *more]
    c = changes.select(*[F.col(col).alias(f"_c_{col}") for col in c_cols], F.lit(True).alias("_change"))
    joined = staged.select(*s_cols).join(c, key_equals(key, f"_c_{key}", collation), "left")

    applies: Column = F.coalesce(F.col("_change"), F.lit(False))
    if seq:
        applies = applies & (F.col(seq).isNull() | (F.col(f"_c_{seq}") > F.col(seq)))

    def merged(col: str) -> Column:
        if col == key:
            return F.col(key)
        return F.when(applies, F.col(f"_c_{col}")).otherwise(F.col(col)).alias(col)

    kept = joined.select(
        "id",
        *[merged(col) for col in entity.business_columns],
        F.when(applies, F.lit(False)).otherwise(F.col("synced")).alias("synced"),
        F.when(applies, F.lit(None).cast("timestamp_ntz")).otherwise(F.col("sync_date")).alias("sync_date"),
        *([F.when(applies, F.col(f"_c_{seq}")).otherwise(F.col(seq)).alias(seq)] if seq else []),
        *[merged(col) for col in more],
        applies.alias("_updated"),
    )
    fresh = new_rows(changes.select(*c_cols), staged, key, collation=collation)
    inserted = assign_ids(fresh, start_after).select(
        "id", *entity.business_columns, F.lit(False).alias("synced"),
        F.lit(None).cast("timestamp_ntz").alias("sync_date"), *([seq] if seq else []), *more)
    return kept, inserted


def upsert_table(staged: DataFrame, changes: DataFrame, entity: Entity, issued: int | None = None,
                 collation: str | None = None) -> DataFrame:
    """Next state of ``staged`` after merging the latest mapped change per key."""
    kept, inserted = upsert(staged, changes, entity, highest_id(staged, issued), collation=collation)
    return kept.drop("_updated").unionByName(inserted)


def _accepted_marker(keys: DataFrame, extra: list[str] | None = None) -> DataFrame:
    return keys.select(F.col("sage_id").alias("_accepted_key"), *(extra or []), F.lit(True).alias("_accepted"))


def mark_synced(staged: DataFrame, keys: DataFrame, key: str, now: Column, collation: str | None = None) -> DataFrame:
    """Rows whose ``key`` is accepted get synced = true and sync_date = now; others unchanged.

    ``keys`` has one row per accepted key (column ``sage_id``). A key staged twice marks
    both rows. Adds ``_accepted`` so a caller can count marked rows.
    """
    columns = staged.columns
    joined = staged.join(_accepted_marker(keys), key_equals(key, "_accepted_key", collation), "left")
    return _mark(joined, columns, F.coalesce(F.col("_accepted"), F.lit(False)), now)


def _mark(joined: DataFrame, columns: list[str], hit: Column, now: Column) -> DataFrame:
    out = []
    for c in columns:
        if c == "synced":
            out.append(F.when(hit, F.lit(True)).otherwise(F.col(c)).alias(c))
        elif c == "sync_date":
            out.append(F.when(hit, now.cast("timestamp_ntz")).otherwise(F.col(c)).alias(c))
        else:
            out.append(F.col(c))
    return joined.select(*out, hit.alias("_accepted"))


def mark_customers_synced(customers: DataFrame, customer_keys: DataFrame, now: Column) -> DataFrame:
    return mark_synced(customers, customer_keys, "sage_id", now)


def mark_invoices_synced(invoices: DataFrame, due_dates: DataFrame, invoice_keys: DataFrame,
                         now: Column) -> tuple[DataFrame, DataFrame]:
    """Accepted invoices and every due date of them, sent or not, become synced at ``now``."""
    return (mark_synced(invoices, invoice_keys, "sage_id", now),
            mark_synced(due_dates, invoice_keys, "invoice_sage_id", now))


def purge(staged: DataFrame, keys: DataFrame, key: str, collation: str | None = None) -> DataFrame:
    """Rows whose key is not accepted (delete-after-sync); every copy of an accepted key goes."""
    return staged.join(_accepted_marker(keys), key_equals(key, "_accepted_key", collation), "left_anti")


def purge_invoices(invoices: DataFrame, due_dates: DataFrame, invoice_keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    return purge(invoices, invoice_keys, "sage_id"), purge(due_dates, invoice_keys, "invoice_sage_id")


def pending_only(staged: DataFrame) -> DataFrame:
    return staged.where(is_pending())
