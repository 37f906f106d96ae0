"""The outbox from backfill to purge: the batch jobs one after another on one store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Row, SparkSession

from ledgerlift.operators import reports
from ledgerlift.plans import acknowledge, loads
from ledgerlift.session import new_run_folder
from ledgerlift.sources.store import OutboxStore, outbox_tables

ENTITIES = ("customers", "invoices", "due_dates")
REPORT = ("step_no int, step string, entity string, rows_added bigint, rows_removed bigint, rows_total bigint, "
          "rows_pending bigint")


def _backfilled(report: list[Row]) -> dict[str, tuple[int, int]]:
    return {e: (report[0][f"{e}_added"], 0) for e in ENTITIES}


# Each step with its job and how to read (rows added, rows removed) per entity from the job's report.
STEPS = (
    ("backfill", loads.backfill_outbox, _backfilled),
    ("changes", loads.apply_change_feeds, lambda report: {r.entity: (r.rows_inserted, 0) for r in report}),
    ("acknowledge", acknowledge.apply_acknowledgements, lambda report: {r.entity: (0, 0) for r in report}),
    ("purge", acknowledge.purge_acknowledged, lambda report: {r.entity: (0, r.rows_deleted) for r in report}),
    ("refill", loads.backfill_outbox, _backfilled),
)


def outbox_lifecycle(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Backfill, change feeds, acknowledgements, purge and backfill again on one store; rows per step.

    Each step works on the tables that the one before left. A refused backfill changes no table, and the
    next step goes on. The second backfill stages purged keys again, under new ids.
    """
    store = OutboxStore(spark, store_root or new_run_folder(spark, "outbox_lifecycle"))
    rows = []
    for number, (step, job, effect) in enumerate(STEPS, start=1):
        moved = effect(job(spark, root, store_root=store.root).collect())
        stats = reports.sync_stats(*outbox_tables(store, root).values()).first()
        rows += [(number, step, e, *moved[e], stats[f"{e}_total"], stats[f"{e}_pending"]) for e in ENTITIES]
    return spark.createDataFrame(rows, REPORT)
