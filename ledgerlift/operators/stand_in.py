"""Delivery to a stand-in for the receiving application, as DataFrame steps from rows to responses.

It shows what a delivery would lead to without a receiver: requests have the real bodies, and answers the form
of real responses.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlift.operators.keys import default_buckets
from ledgerlift.schemas import Entity


def number_requests(docs: DataFrame, chunk: int = 50) -> DataFrame:
    """``docs`` with ``request_id`` and ``item_no`` (from 1), at most ``chunk`` rows to a request.

    Rows are numbered within buckets of their id, so no task has to see them all.
    """
    buckets = default_buckets(docs.sparkSession)
    number = F.row_number().over(Window.partitionBy("_bucket").orderBy("id")) - 1
    return (docs.withColumn("_bucket", F.pmod(F.xxhash64("id"), F.lit(buckets))).withColumn("_number", number)
            .withColumns({"request_id": F.floor(F.col("_number") / chunk) * buckets + F.col("_bucket"),
                          "item_no": (F.col("_number") % chunk + 1).cast("int")})
            .drop("_bucket", "_number"))


def requests_in_order(docs: DataFrame, order: list[Column], path: str, chunk: int = 50) -> DataFrame:
    """``docs`` with ``request_id`` and ``item_no``, both from 1, by their place in the whole order.

    Places are counted within the sorted partitions that are written to ``path``; only the partitions' sizes, one row
    each, are summed up in one task.
    """
    docs.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()).write.parquet(path)
    placed = docs.sparkSession.read.parquet(path).withColumn("_partition", F.shiftright("_place", 33))
    before = F.sum("count").over(Window.orderBy("_partition").rowsBetween(Window.unboundedPreceding, -1))
    sizes = placed.groupBy("_partition").count().select("_partition", F.coalesce(before, F.lit(0)).alias("_before"))
    number = F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1))
    return (placed.join(F.broadcast(sizes), "_partition").withColumn("_number", number)
            .withColumns({"request_id": F.floor(F.col("_number") / chunk) + 1, "item_no": (F.col("_number") % chunk + 1).cast("int")})
            .drop("_number", "_place", "_partition", "_before"))


class UnreliableReceiver:
    """Breaks off every third request and creates all rows of the others."""

    def post(self, endpoint: str, body: bytes, request_id: int) -> tuple[int, str]:
        if request_id % 3 == 0:
            raise ConnectionError(f"request {request_id} broken off")
        done = [{"sage_id": item["sage_id"], "status": "created"} for item in json.loads(body)]
        return 200, json.dumps({"success": True, "data": {"imported": len(done), "updated": 0, "processed": done}})


def request_bodies(numbered: DataFrame) -> DataFrame:
    """``request_id`` and ``body``, the JSON array of the request's payloads in order."""
    items = F.array_sort(F.collect_list(F.struct("item_no", "payload")))
    return numbered.groupBy("request_id").agg(items.alias("items")).select(
        "request_id", F.concat(F.lit("["), F.array_join("items.payload", ","), F.lit("]")).alias("body"))


def answer(requests: DataFrame, entity: Entity, customers: DataFrame | None = None) -> DataFrame:
    """Responses to ``requests``: every item is ``created``.

    With ``customers``, an item whose customer_sage_id none of them has is an ``error``.
    """
    items = requests.select("request_id", F.posexplode(F.from_json(
        "body", "array<struct<sage_id:string,customer_sage_id:string>>")).alias("place", "item"))
    status = F.lit("created")
    if customers is not None:
        known = customers.select(F.col("sage_id").alias("_known")).where("_known IS NOT NULL").distinct()
        items = items.join(known, F.col("item.customer_sage_id") == F.col("_known"), "left")
        status = F.when(F.col("_known").isNotNull(), "created").otherwise("error")
    processed = F.array_sort(F.collect_list(F.struct("place", F.col("item.sage_id").alias("sage_id"), status.alias("status"))))
    said = F.transform("processed", lambda p: F.struct(p["sage_id"].alias("sage_id"), p["status"].alias("status")))
    imported = F.size(F.filter("processed", lambda p: p["status"] == "created"))
    data = F.struct(imported.alias("imported"), F.lit(0).alias("updated"), said.alias("processed"))
    return items.groupBy("request_id").agg(processed.alias("processed")).select(
        F.col("request_id").alias("response_id"), F.lit(entity.name).alias("entity"), F.lit(entity.endpoint).alias("endpoint"),
        F.localtimestamp().alias("sent_at"), F.lit(200).alias("http_status"),
        F.to_json(F.struct(F.lit(True).alias("success"), data.alias("data")), {"ignoreNullFields": "false"}).alias("body"))
