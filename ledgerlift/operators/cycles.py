"""What delivery cycles sent and what the receiver answered.

Each request step meets its response by id first. The keys it sent are then looked up in that
response's own list, inside the row, so keys are never shuffled against the answers of other requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.functions.columns import is_pending
from ledgerlift.operators import acks
from ledgerlift.operators.changes import latest_changes
from ledgerlift.schemas import CUSTOMERS, DUE_DATES, INVOICES

SENDING_STEPS = ("customers", "invoices")
BACKLOG = ("customers_pending", "invoices_pending", "due_dates_pending")


def answered_steps(steps: DataFrame, responses: DataFrame) -> DataFrame:
    """Logged steps, copies collapsed, with ``_listed`` and ``_accepted``: keys in the step's own response.

    Both are null where no response of the step's entity counts.
    """
    item = F.try_variant_get("_json", "$.data.processed", "array<variant>")
    listed = F.transform(F.coalesce(item, F.array().cast("array<variant>")), lambda x: F.struct(
        F.try_variant_get(x, "$.sage_id", "string").alias("sage_id"),
        F.try_variant_get(x, "$.status", "string").alias("status")))
    answers = acks.counted(responses).select(
        F.col("response_id").alias("_answer"), F.col("entity").alias("_entity"), listed.alias("_items"))
    accepted = F.filter("_items", lambda x: acks.is_accepted(F.col("step"), x["status"]))
    return (steps.distinct()
            .join(answers, (F.col("response_id") == F.col("_answer")) & (F.col("step") == F.col("_entity")), "left")
            .select(*steps.columns, F.col("_items.sage_id").alias("_listed"),
                    F.transform(accepted, lambda x: x["sage_id"]).alias("_accepted")))


def _holds(keys: str, key: Column) -> Column:
    return F.coalesce(F.array_contains(F.col(keys), key), F.lit(False))


def cycle_history(steps: DataFrame, responses: DataFrame) -> DataFrame:
    """One row per cycle: keys sent and acknowledged, and the backlog before and after it."""
    sent = F.filter("sent_keys", lambda k: k.isNotNull())
    rows = answered_steps(steps, responses).select(
        "*", F.size(sent).alias("_sent"), F.size(F.filter(sent, lambda k: _holds("_accepted", k))).alias("_taken"))

    def total(column: str, step: str) -> Column:
        return F.coalesce(F.sum(F.when((F.col("step") == step) & F.col("sent_keys").isNotNull(), F.col(column))),
                          F.lit(0)).cast("bigint")

    def moment(step: str) -> Column:
        return F.when(F.col("step") == step, F.struct("logged_at", "step_id"))

    return rows.groupBy("cycle_id").agg(
        F.min("logged_at").alias("started_at"), F.max("logged_at").alias("ended_at"),
        *[total(column, step).alias(f"{step}_{name}") for step in SENDING_STEPS
          for column, name in (("_sent", "sent"), ("_taken", "acknowledged"))],
        F.min_by(F.struct(*BACKLOG), moment("stats_before")).alias("_before"),
        F.max_by(F.struct(*BACKLOG), moment("stats_after")).alias("_after"),
    ).select(
        "cycle_id", "started_at", "ended_at", "customers_sent", "customers_acknowledged", "invoices_sent",
        "invoices_acknowledged",
        *[F.col(f"_{when}.{c}").alias(f"{c}_{when}") for c in BACKLOG for when in ("before", "after")])


def delivery_ledger(steps: DataFrame, responses: DataFrame) -> DataFrame:
    """Per key ever sent: sends by outcome and the last one.

    A send is ``failed`` without a response that counts, ``left_out`` when the response does not list the
    key, ``accepted`` when it lists it so at least once, else ``rejected``.
    """
    key = F.col("sage_id")
    outcome = (F.when(F.col("_listed").isNull(), "failed").when(_holds("_accepted", key), "accepted")
               .when(_holds("_listed", key), "rejected").otherwise("left_out"))
    sends = (answered_steps(steps.where(F.col("step").isin(*SENDING_STEPS)), responses)
             .withColumn("sage_id", F.explode(F.array_distinct("sent_keys"))).where(key.isNotNull())
             .select(F.col("step").alias("entity"), "sage_id", "logged_at", "step_id", outcome.alias("_outcome")))
    return sends.groupBy("entity", "sage_id").agg(
        F.count(F.lit(1)).alias("sends"),
        *[F.count_if(F.col("_outcome") == o).alias(o) for o in ("accepted", "rejected", "left_out", "failed")],
        F.max("logged_at").alias("last_sent"),
        F.max_by("_outcome", F.struct("logged_at", "step_id")).alias("last_outcome"))


def stale_at_receiver(feeds: dict[str, DataFrame], customers: DataFrame, invoices: DataFrame, due_dates: DataFrame,
                      responses: DataFrame) -> DataFrame:
    """Keys that changed at the source after the receiver last accepted them; is the newer state queued?

    Acceptances, changes and queued keys are stacked and grouped once per key. ``feeds`` holds the change
    feeds by table name; changes of a due date concern its invoice.
    """
    none = {"accepted_at": F.lit(None).cast("timestamp_ntz"), "change_ts": F.lit(None).cast("timestamp_ntz"),
            "queued": F.lit(False)}

    def facts(rows: DataFrame, entity: Column, key: str, **known: Column) -> DataFrame:
        return rows.select(entity.alias("entity"), F.col(key).alias("sage_id"),
                           *[(known.get(name, empty)).alias(name) for name, empty in none.items()])

    changed = [facts(latest_changes(feeds[e.changes_table], e), F.lit(name), key, change_ts=F.col("change_ts"))
               for e, name, key in ((CUSTOMERS, "customers", "CT_Num"), (INVOICES, "invoices", "DO_Piece"),
                                    (DUE_DATES, "invoices", "EC_Piece"))]
    accepted = facts(acks.latest_acceptance(acks.parse_acks(responses)), F.col("entity"), "sage_id",
                     accepted_at=F.col("accepted_at"))
    waiting = due_dates.where(is_pending()).select(F.col("invoice_sage_id").alias("_invoice_key"))
    sendable = invoices.where(is_pending()).join(waiting, F.col("sage_id") == F.col("_invoice_key"), "left_semi")
    stacked = (accepted.unionByName(facts(customers.where(is_pending()), F.lit("customers"), "sage_id", queued=F.lit(True)))
               .unionByName(facts(sendable, F.lit("invoices"), "sage_id", queued=F.lit(True))))
    for part in changed:
        stacked = stacked.unionByName(part)
    return (stacked.groupBy("entity", "sage_id").agg(
                F.max("accepted_at").alias("last_accepted"), F.max("change_ts").alias("last_change"),
                F.bool_or("queued").alias("queued"))
            .where(F.col("last_change") > F.col("last_accepted")))
