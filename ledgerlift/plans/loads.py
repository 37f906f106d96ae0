"""Jobs that rewrite the outbox tables: backfill, initial load and change-feed catch-up.

Each publishes the three next tables to a versioned store in one commit and returns a
report. Counts come from observations taken while the tables are written, so the data
is not scanned again to report on it.
"""

from __future__ import annotations

import logging
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ledgerlift.operators import changes, conform, maintain
from ledgerlift.operators.keys import highest_id
from ledgerlift.schemas import CUSTOMERS, DUE_DATES, ENTITIES, INVOICES, OUTBOX_TABLES, TABLE_SCHEMAS
from ledgerlift.session import new_run_folder
from ledgerlift.sources.store import APPLIED_SEQ, OutboxStore, not_purged, outbox_tables
from ledgerlift.sources.tables import Tables

LOG = logging.getLogger("ledgerlift.loads")
SUMMARY_LABEL = "RÉSUMÉ SYNCHRONISATION"
SUMMARY = ("label string, customers_added bigint, invoices_added bigint, due_dates_added bigint, "
           "customers_total bigint, invoices_total bigint, due_dates_total bigint, customers_unsynced bigint, "
           "invoices_unsynced bigint, due_dates_unsynced bigint, refused boolean, customers_candidates bigint, "
           "invoices_candidates bigint, due_dates_candidates bigint, violations bigint")


def reset_staging(spark: SparkSession) -> dict[str, DataFrame]:
    """The three outbox tables empty, with their declared schemas; nothing is published yet."""
    return {name: spark.createDataFrame([], TABLE_SCHEMAS[name]) for name in OUTBOX_TABLES}


def _flagged(existing: DataFrame, added: DataFrame) -> DataFrame:
    return existing.withColumn("_added", F.lit(False)).unionByName(added.withColumn("_added", F.lit(True)), allowMissingColumns=True)


def _load_metrics(entity) -> list:
    return [F.count_if("_added").alias("added"),
            F.count_if(F.col("synced") == F.lit(False)).alias("unsynced"),
            F.coalesce(F.sum(F.when(F.col("_added"), F.size(conform.violation_list(entity)))), F.lit(0)).alias("violations")]


def run_backfill(spark: SparkSession, root: str, store: OutboxStore, existing: dict[str, DataFrame],
                 fresh: bool = False) -> DataFrame:
    """Backfill customers, invoices, then due dates (seeing the new invoices); publish all or none.

    If a row to add breaks a staging rule, the load is refused: the store stays as it is, the violations
    are written beside it, and the summary says so. ``fresh``: the tables start empty, so a refused
    load leaves none to count.
    """
    t = Tables(spark, root)
    customers, invoices, due_dates = (existing[n] for n in OUTBOX_TABLES)
    issued = {n: store.high_water(n) for n in OUTBOX_TABLES} if store.latest() else {}
    new_c = maintain.added_customers(t.accounts, customers, highest_id(customers, issued.get(CUSTOMERS.table)))
    new_i = maintain.added_invoices(t.doc_headers, invoices, highest_id(invoices, issued.get(INVOICES.table)))

    added_due: dict[str, DataFrame] = {}
    counted: dict[str, dict] = {}

    def due_dates_after(next_invoices: DataFrame) -> DataFrame:
        added_due["rows"] = maintain.added_due_dates(t.ledger_entries, due_dates, next_invoices,
                                                     highest_id(due_dates, issued.get(DUE_DATES.table)))
        added_due["invoices"] = next_invoices
        return _flagged(due_dates, added_due["rows"])

    def no_violations(observed: dict[str, dict]) -> None:
        counted.update(observed)
        bad = {n: observed[n]["violations"] for n in OUTBOX_TABLES if observed[n]["violations"]}
        if bad:
            # The same rows as the ones just written, before ids are given (ids play no part).
            fresh_c = maintain.new_rows(maintain.customer_candidates(t.accounts), customers, "sage_id")
            fresh_i = maintain.new_rows(maintain.invoice_candidates(t.doc_headers), invoices, "sage_id")
            fresh_d = (maintain.new_rows(maintain.distinct_due_dates(t.ledger_entries), due_dates, "sage_ecriture_id")
                       .join(added_due["invoices"].select(F.col("sage_id").alias("_invoice_key")),
                             F.col("invoice_sage_id") == F.col("_invoice_key"), "left_semi"))
            violations = (conform.staging_violations(fresh_c, CUSTOMERS)
                          .unionByName(conform.staging_violations(fresh_i, INVOICES))
                          .unionByName(conform.staging_violations(fresh_d, DUE_DATES)))
            path = f"{store.root}/violations/load={uuid.uuid4().hex[:12]}"
            violations.write.parquet(path)
            sample = "; ".join(
                f"{r.entity} {r.row_key!r} {r.column_name} {r.violation}"
                + (f" ({r.value_length} characters)" if r.value_length is not None else "")
                for r in spark.read.parquet(path).orderBy("entity", "row_key", "column_name").take(10))
            raise conform.StagingRuleError(
                f"rows to stage break staging rules {bad}; nothing was published. First violations: {sample}. "
                f"All of them: {path}", path)

    refused = False
    try:
        store.publish(
            {CUSTOMERS.table: _flagged(customers, new_c), INVOICES.table: _flagged(invoices, new_i),
             DUE_DATES.table: due_dates_after},
            metrics={n: _load_metrics(ENTITIES[e]) for n, e in zip(OUTBOX_TABLES, ("customers", "invoices", "due_dates"))},
            check=no_violations, note="backfill")
    except conform.StagingRuleError as error:
        LOG.warning("%s", error)
        refused = True
    row = {"label": SUMMARY_LABEL, "refused": refused, "violations": sum(counted[n]["violations"] for n in OUTBOX_TABLES)}
    for entity, table in zip(("customers", "invoices", "due_dates"), OUTBOX_TABLES):
        seen = counted[table]
        # Added rows are all unsynced, so without them both counts drop by as many.
        back = seen["added"] if refused else 0
        row |= {f"{entity}_candidates": seen["added"], f"{entity}_added": seen["added"] - back,
                f"{entity}_total": None if refused and fresh else seen["_rows"] - back,
                f"{entity}_unsynced": None if refused and fresh else seen["unsynced"] - back}
    return spark.createDataFrame([row], SUMMARY)


def backfill_outbox(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Insert-only load of the outbox tables from the extracts in ``root``; one summary row."""
    store = OutboxStore(spark, store_root or new_run_folder(spark, "backfill_outbox"))
    return run_backfill(spark, root, store, outbox_tables(store, root))


def initial_load(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Recreate the outbox tables empty, then fill them from the extracts in ``root``."""
    store = OutboxStore(spark, store_root or new_run_folder(spark, "initial_load"))
    return run_backfill(spark, root, store, reset_staging(spark), fresh=True)


def apply_change_feeds(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Merge the net effect of all three change feeds into the outbox tables; report per entity.

    Each feed's latest applicable change per key is written once to the run folder and
    read back, which cuts the lineage before the merge and gives the applied count.
    """
    store = OutboxStore(spark, store_root or new_run_folder(spark, "apply_change_feeds"))
    t = Tables(spark, root)
    outbox, issued = outbox_tables(store, root), {n: store.high_water(n) for n in OUTBOX_TABLES}
    tables, metrics, applied = {}, {}, {}

    def prepare(entity, work: str) -> None:
        feed = getattr(t, entity.changes_table)
        staged = outbox[entity.table]
        latest_path = f"{work}/{entity.changes_table}"
        obs = Observation(f"applied_{entity.name}")
        (changes.latest_mapped_changes(feed, entity).observe(obs, F.count(F.lit(1)).alias("n"))
         .write.mode("overwrite").parquet(latest_path))
        applied[entity.name] = obs.get["n"]
        latest = not_purged(store, spark.read.parquet(latest_path), entity)
        kept, inserted = maintain.upsert(staged, latest, entity, highest_id(staged, issued[entity.table]), seq=APPLIED_SEQ)
        tables[entity.table] = (kept.withColumn("_inserted", F.lit(False))
                                .unionByName(inserted.withColumn("_updated", F.lit(False))
                                             .withColumn("_inserted", F.lit(True))))
        metrics[entity.table] = [F.count_if("_updated").alias("updated"), F.count_if("_inserted").alias("inserted")]
        tables[f"quarantined_{entity.changes_table}"] = (
            changes.quarantined_changes(feed, entity).dropDuplicates(["change_seq"]))

    entities = (CUSTOMERS, INVOICES, DUE_DATES)
    feeds = reduce(DataFrame.unionByName, [
        getattr(t, e.changes_table).select(F.lit(e.name).alias("entity"), "change_seq") for e in entities])
    with store.scratch() as work:
        with ThreadPoolExecutor(max_workers=len(entities)) as pool:
            for future in [pool.submit(prepare, e, work) for e in entities]:
                future.result()
        reads = {r["entity"]: r["n"] for r in
                 feeds.groupBy("entity").agg(F.count_distinct("change_seq").alias("n")).collect()}
        _, observed = store.publish(tables, metrics=metrics, note="apply_change_feeds")
    rows = [{"entity": e.name, "changes_read": reads.get(e.name, 0), "changes_applied": applied[e.name],
             "rows_updated": observed[e.table]["updated"], "rows_inserted": observed[e.table]["inserted"],
             "quarantined": observed[f"quarantined_{e.changes_table}"]["_rows"]}
            for e in (CUSTOMERS, INVOICES, DUE_DATES)]
    return spark.createDataFrame(rows, "entity string, changes_read bigint, changes_applied bigint, "
                                       "rows_updated bigint, rows_inserted bigint, quarantined bigint")
