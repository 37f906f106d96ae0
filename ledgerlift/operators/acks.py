"""Receiver responses: which ones count, per-key acknowledgements and their reports.

Bodies are parsed once with ``try_parse_json`` into a VARIANT, which is null for
anything that is not valid JSON (HTML error pages, truncated text). A response counts
when its HTTP status is 2xx, its body parses and its ``success`` field is the JSON
literal ``true``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.schemas import ENTITIES

ACCEPTED = {name: e.accepted_statuses for name, e in ENTITIES.items() if e.accepted_statuses}


def is_accepted(entity: Column | str = "entity", status: Column | str = "status") -> Column:
    """Exact-text test of a status against the entity's accepted statuses (false on null)."""
    e = F.col(entity) if isinstance(entity, str) else entity
    s = F.col(status) if isinstance(status, str) else status
    out = F.lit(False)
    for name, statuses in ACCEPTED.items():
        out = F.when(e == name, F.coalesce(s.isin(*statuses), F.lit(False))).otherwise(out)
    return out


def _parsed(responses: DataFrame) -> DataFrame:
    return responses.withColumn("_json", F.try_parse_json("body"))


def _success(v: Column) -> Column:
    return F.coalesce(F.to_json(F.try_variant_get(v, "$.success", "variant")) == "true", F.lit(False))


def _http_ok(status: Column) -> Column:
    return F.coalesce(status.between(200, 299), F.lit(False))


def counted(responses: DataFrame) -> DataFrame:
    """Responses whose acknowledgements count, with the parsed body in ``_json``."""
    parsed = _parsed(responses)
    return parsed.where(_http_ok(F.col("http_status")) & F.col("_json").isNotNull() & _success(F.col("_json")))


def parse_acks(responses: DataFrame) -> DataFrame:
    """One row per element of ``data.processed`` of a counted response, values as given."""
    items = counted(responses).select(
        "response_id", "entity", "sent_at",
        F.posexplode(F.try_variant_get("_json", "$.data.processed", "array<variant>")).alias("_pos", "_item"))
    return items.select(
        "response_id",
        (F.col("_pos") + 1).cast("int").alias("item_no"),
        "entity", "sent_at",
        F.try_variant_get("_item", "$.sage_id", "string").alias("sage_id"),
        F.try_variant_get("_item", "$.status", "string").alias("status"),
    )


def accepted_keys(acks: DataFrame) -> DataFrame:
    """Distinct (entity, sage_id) accepted at least once; null keys dropped."""
    return (acks.where(F.col("sage_id").isNotNull() & is_accepted())
            .select("entity", "sage_id").distinct())


def keys_of(accepted: DataFrame, entity: str) -> DataFrame:
    return accepted.where(F.col("entity") == entity).select("sage_id")


def latest_acceptance(acks: DataFrame) -> DataFrame:
    """Accepted (entity, sage_id) with ``accepted_at``, the latest sent_at accepting it."""
    return (acks.where(F.col("sage_id").isNotNull() & is_accepted())
            .groupBy("entity", "sage_id").agg(F.max("sent_at").alias("accepted_at")))


def _reported_count(path: str) -> Column:
    return F.coalesce(F.try_variant_get("_json", path, "bigint"), F.lit(0))


def delivery_summary(responses: DataFrame) -> DataFrame:
    """Per entity: responses, succeeded, and processed = sum of imported + updated as reported."""
    parsed = _parsed(responses)
    ok = _http_ok(F.col("http_status")) & F.col("_json").isNotNull() & _success(F.col("_json"))
    return parsed.groupBy("entity").agg(
        F.count(F.lit(1)).alias("responses"),
        F.count_if(ok).alias("succeeded"),
        F.coalesce(F.sum(F.when(ok, _reported_count("$.data.imported") + _reported_count("$.data.updated"))),
                   F.lit(0)).cast("bigint").alias("processed"),
    )


def response_outcomes(responses: DataFrame) -> DataFrame:
    """Per (entity, outcome): timeout, http_error, unparseable, rejected or ok."""
    parsed = _parsed(responses)
    outcome = (F.when(F.col("http_status").isNull(), "timeout")
               .when(~F.col("http_status").between(200, 299), "http_error")
               .when(F.col("_json").isNull(), "unparseable")
               .when(~_success(F.col("_json")), "rejected")
               .otherwise("ok"))
    return parsed.groupBy("entity", outcome.alias("outcome")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.min("sent_at").alias("first_sent"),
        F.max("sent_at").alias("last_sent"),
    )


def ack_status_counts(acks: DataFrame) -> DataFrame:
    return acks.groupBy("entity", "status").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.count_distinct("sage_id").alias("distinct_keys"),
    ).withColumn("accepted", is_accepted())


def rejected_keys(acks: DataFrame) -> DataFrame:
    """Keys whose last mention (sent_at, response_id, item_no) is not an acceptance."""
    order = F.struct("sent_at", "response_id", "item_no")
    per_key = (acks.where(F.col("sage_id").isNotNull())
               .withColumn("_ok", is_accepted())
               .groupBy("entity", "sage_id").agg(
                   F.max_by(F.struct("status", "sent_at", "_ok"), order).alias("_last"),
                   F.count(F.lit(1)).alias("mentions"),
                   F.count_if("_ok").alias("_accepted_mentions")))
    return (per_key.where(~F.col("_last._ok"))
            .select("entity", "sage_id", F.col("_last.status").alias("last_status"),
                    F.col("_last.sent_at").alias("last_sent"), "mentions",
                    (F.col("_accepted_mentions") > 0).alias("accepted_before")))


def unknown_ack_keys(acks: DataFrame, customers: DataFrame, invoices: DataFrame) -> DataFrame:
    """Mentioned keys that match no staged row of their entity's table."""
    staged = (customers.select(F.lit("customers").alias("_e"), F.col("sage_id").alias("_k"))
              .unionByName(invoices.select(F.lit("invoices").alias("_e"), F.col("sage_id").alias("_k"))))
    per_key = acks.groupBy("entity", "sage_id").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.array_sort(F.collect_set("status")).alias("statuses"))
    return per_key.join(staged, (F.col("entity") == F.col("_e")) & (F.col("sage_id") == F.col("_k")), "left_anti")
