"""URL filtering by dated lists: was this address listed when it was fetched?

A list is a history of entries put on it and taken off again. Entries are domains, which cover
their subdomains, or a host and the beginning of a path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlift.llm.storage import stored

# Parts that the captures under one entry are dealt into; the list is repeated for each.
SHARES = 16
ADDRESS = r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:@]*)(?::[0-9]*)?([^?#]*)"


def _host(url: str) -> Column:
    return F.rtrim(F.lower(F.regexp_extract(url, ADDRESS, 1)), F.lit("."))


def _folders(url: str) -> Column:
    return F.filter(F.split(F.regexp_extract(url, ADDRESS, 2), "/"), lambda part: part != "")


def listable_keys(url: str) -> Column:
    """Every entry that would cover the address: its domains, then its host with each path prefix."""
    labels, folders, host = F.split(_host(url), r"\."), _folders(url), _host(url)
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    paths = F.transform(folders, lambda _, i: F.concat(host, F.lit("/"), F.array_join(F.slice(folders, 1, i + 1), "/")))
    return F.when(host != "", F.concat(domains, paths)).otherwise(F.array().cast("array<string>"))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``entry``, ``valid_from`` and ``valid_to`` (exclusive; null: still listed).

    ``entries`` has ``entry``, ``changed_at`` and ``listed`` (false: taken off). Of changes at the same
    time, being listed wins. Rows with a null entry or time are left out.
    """
    address = F.concat_ws("/", F.array(_host("entry")), _folders("entry"))
    changes = (entries.where(F.col("changed_at").isNotNull()).select(address.alias("entry"), "changed_at", "listed")
               .where("entry <> ''").groupBy("entry", "changed_at").agg(F.max(F.coalesce("listed", F.lit(False))).alias("listed")))
    following = F.lead("changed_at").over(Window.partitionBy("entry").orderBy("changed_at"))
    return (changes.withColumn("valid_to", following).where("listed")
            .select("entry", F.col("changed_at").alias("valid_from"), "valid_to"))


def filter_urls(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """``captures`` with the longest ``entry`` that was listed at ``fetched_at``, and ``blocked``.

    Each capture is looked up as of its own time: an entry added later or removed before doesn't count.
    Captures without url or time are not blocked. Repeated captures are judged each, an empty table gives no rows.
    Columns named like those added are replaced.
    """
    captures = stored(captures.drop("entry", "valid_from", "valid_to", "blocked", "row")
                      .withColumn("row", F.monotonically_increasing_id()), "url-captures")
    # Every address in a busy domain asks for that domain, so the captures of an entry are spread over several tasks.
    keys = captures.select("row", "fetched_at", F.pmod("row", F.lit(SHARES)).alias("share"), F.explode(listable_keys("url")).alias("entry"))
    intervals = validity_intervals(entries).withColumn("share", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SHARES - 1).cast("long"))))
    active = (F.col("fetched_at") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched_at") < F.col("valid_to")))
    found = (keys.join(intervals, ["entry", "share"]).where(active).groupBy("row")
             .agg(F.max(F.struct(F.length("entry").alias("length"), "entry", "valid_from")).alias("best")))
    return (captures.join(found, "row", "left")
            .withColumns({"blocked": F.col("best").isNotNull(), "entry": F.col("best.entry"), "valid_from": F.col("best.valid_from")})
            .drop("row", "best"))
