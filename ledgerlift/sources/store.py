"""A folder of outbox tables published together, version by version.

Plain Parquet can neither update rows nor commit several tables at once. So each table is cut into parts by a hash of
its business key (``<root>/<table>/v=<n>/part=<p>``), a change writes only the parts that it touches, and one small record
``<root>/_commits/<n>.json`` then says which parts make up each table. Readers take the newest record; a job that
fails half-way leaves parts that no record names. A record also keeps

* the highest id ever issued per table, so ids of purged rows are never used again;
* the last batch of every streaming query, so a replayed batch is recognised and changes nothing.

Within a part rows are split by ``synced``, so the delivery backlog is read without touching delivered rows.

Versions count up from the newest one, whichever job wrote it. A store has one writer at a time.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerlift.schemas import CUSTOMERS, DUE_DATES, INVOICES, OUTBOX_TABLES, TABLE_SCHEMAS
from ledgerlift.sources.tables import list_names, read_table, read_text, remove, write_text

DELIVERY_FLAG = "synced"
# The sequence number of the change that a staged row's values come from.
APPLIED_SEQ = "change_seq"
# Due dates lie with their invoice, since both are acknowledged together.
PART_KEYS = {CUSTOMERS.table: "sage_id", INVOICES.table: "sage_id", DUE_DATES.table: "invoice_sage_id"}
PURGED = {entity.table: f"purged_{entity.name}" for entity in (CUSTOMERS, INVOICES, DUE_DATES)}
# The latest acceptance of every key that the receiver has ever accepted.
ACCEPTED = {"customers": "accepted_customers", "invoices": "accepted_invoices"}
PART_KEYS |= dict.fromkeys([*PURGED.values(), *ACCEPTED.values()], "key")
# Landed changes are cut by week instead: copies of a change carry its time, so old weeks are seldom touched.
LANDED = "landed_changes"

def stored_schema(table: str, *more: T.StructField) -> T.StructType:
    """An outbox table as a store holds it: plus the ``change_seq`` last applied to each row."""
    return T.StructType([*TABLE_SCHEMAS[table].fields, T.StructField(APPLIED_SEQ, T.LongType()), *more])


class OutboxStore:
    """Versioned, all-or-nothing publication of a set of tables under one folder.

    ``parts`` is how many parts a table gets when it is first written; choose it so that one holds a few gigabytes at
    most. Of the versions that this object publishes, the newest ``keep`` stay readable and older copies are removed.
    What other runs left is never touched.
    """

    def __init__(self, spark: SparkSession, root: str, parts: int = 4, keep: int = 6):
        self.spark, self.root, self.parts, self.keep = spark, root.rstrip("/"), parts, keep
        self._written: list[tuple[str, int, str]] = []
        self._committed: list[dict] = []
        self._records: dict[int, dict] = {}

    def _versions(self) -> list[int]:
        """Committed version numbers, from the names of the records (no file is read)."""
        names = list_names(self.spark, f"{self.root}/_commits")
        return sorted(int(n.removesuffix(".json")) for n in names if n.endswith(".json"))

    def _record(self, version: int) -> str:
        return f"{self.root}/_commits/{version:012d}.json"

    def latest(self, below: int | None = None) -> dict | None:
        """The newest commit record (optionally older than version ``below``).

        Only that version's record is read, so reading stays cheap however many versions a
        long-running stream has committed.
        """
        newest = max((v for v in self._versions() if below is None or v < below), default=None)
        if newest is not None and newest not in self._records:
            self._records = {newest: json.loads(read_text(self.spark, self._record(newest)))}
        return None if newest is None else self._records[newest]

    def version(self, below: int | None = None) -> int | None:
        latest = self.latest(below)
        return None if latest is None else int(latest["version"])

    def high_water(self, table: str) -> int:
        return int((self.latest() or {"high_water": {}})["high_water"].get(table, 0))

    def has(self, table: str) -> bool:
        return table in (self.latest() or {"tables": {}})["tables"]

    def is_applied(self, query: str, batch_id: int) -> bool:
        """Whether this batch of the streaming query, or a later one, has been committed."""
        return (self.latest() or {"batches": {}})["batches"].get(query, -1) >= batch_id

    def read(self, table: str, schema: T.StructType | None = None, below: int | None = None,
             parts: list[int] | None = None) -> DataFrame:
        """The table as of the newest commit (before version ``below``), or only some of its parts."""
        latest = self.latest(below)
        if latest is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        location = latest["tables"][table]
        if isinstance(location, str):
            return self.spark.read.schema(schema).parquet(location).select(*schema.fieldNames()) if schema else self.spark.read.parquet(location)
        schema = schema or T.StructType.fromJson(location["schema"])
        paths = [f"{self.root}/{table}/v={v}/part={p}" for p, v in location["parts"].items() if parts is None or int(p) in parts]
        if not paths:
            return self.spark.createDataFrame([], schema)
        # Folder-level columns come back last; restore the declared column order.
        return (self.spark.read.schema(schema).option("basePath", f"{self.root}/{table}").parquet(*paths)
                .select(*schema.fieldNames()))

    def _part(self, table: str, count: int) -> Column:
        if table == LANDED:
            return F.coalesce(F.floor(F.unix_date(F.col("change_ts").cast("date")) / 7).cast("int"), F.lit(0))
        return F.pmod(F.xxhash64(PART_KEYS[table]), F.lit(count)).cast("int") if table in PART_KEYS else F.lit(0)

    def touched(self, table: str, *rows: DataFrame) -> list[int] | None:
        """The parts that ``rows`` belong to by the table's part key; null if the table has to be written whole."""
        location = (self.latest() or {"tables": {}})["tables"].get(table)
        if not isinstance(location, dict) or table not in PART_KEYS and table != LANDED:
            return None
        found = {r.part for df in rows for r in df.select(self._part(table, location["count"]).alias("part")).distinct().collect()}
        return sorted(found)

    def publish(self, tables: dict[str, DataFrame], metrics: dict[str, list] | None = None, check=None, note: str = "",
                carry: dict[str, str] | None = None, keep: dict[str, object] | None = None,
                parts: dict[str, list[int] | None] | None = None, batch: tuple[str, int] | None = None,
                issued: dict[str, int] | None = None) -> tuple[int, dict[str, dict]]:
        """Write ``tables`` as the next version, then commit all of them.

        A value may be a function of the next invoices, for a table built from those
        published earlier in the same call (due dates). ``parts`` limits a table to the parts that its rows
        come from and go to (see ``touched``); its other parts stay where they are.
        ``metrics`` maps a table to aggregate columns observed while it is written (one
        pass, no recount); ``keep`` maps a table to a row filter applied after the
        observation, and columns whose name starts with ``_`` are helper columns that
        are observed but not written. ``check(observed)`` may raise to abort before the
        commit. ``batch`` names the streaming query and batch that this version completes, ``issued`` the highest
        ids given to rows that are gone already.
        Tables published earlier and not in ``tables`` are carried into the new version
        (``carry`` overrides where each one is read from).
        Returns (version, observed metrics per table).
        """
        previous = self.latest() or {"version": -1, "tables": {}, "high_water": {}, "batches": {}}
        v, high = int(previous["version"]) + 1, dict(previous["high_water"])
        locations = previous["tables"] | (carry or {})
        observed: dict[str, dict] = {}

        def write(name: str, df: DataFrame) -> None:
            old, only = locations.get(name), (parts or {}).get(name)
            count = old["count"] if isinstance(old, dict) else self.parts
            # Rows of a part are brought together; Spark splits large parts again and joins small ones.
            df = df.withColumn("part", self._part(name, count))
            df = df.hint("rebalance", "part") if name in PART_KEYS or name == LANDED else df
            obs = Observation(f"publish_{name}_{uuid.uuid4().hex[:8]}")
            exprs = list((metrics or {}).get(name, []))
            if "id" in df.columns:
                exprs.append(F.max("id").alias("_max_id"))
            exprs.append(F.count(F.lit(1)).alias("_rows"))
            out = df.observe(obs, *exprs)
            if keep and name in keep:
                out = out.where(keep[name])
            out = out.select(*[c for c in df.columns if not c.startswith("_")])
            # The flag as a folder level: readers of the backlog skip delivered rows.
            folder = f"{self.root}/{name}/v={v}"
            out.write.mode("overwrite").partitionBy("part", *[DELIVERY_FLAG] * (DELIVERY_FLAG in out.columns)).parquet(folder)
            observed[name] = dict(obs.get)
            new = [n.split("=", 1)[1] for n in list_names(self.spark, folder) if n.startswith("part=")]
            self._written += [(name, v, p) for p in new]
            stay = {p: at for p, at in old["parts"].items() if int(p) not in only} if only is not None and isinstance(old, dict) else {}
            written[name] = {"count": count, "schema": out.drop("part").schema.jsonValue(), "parts": stay | dict.fromkeys(new, v)}

        # Independent tables are written by concurrent jobs; tables built from ones written
        # in this call follow once those are done.
        written: dict[str, dict] = {}
        ready = {n: df for n, df in tables.items() if not callable(df)}
        with ThreadPoolExecutor(max_workers=max(1, len(ready))) as pool:
            for future in [pool.submit(write, n, df) for n, df in ready.items()]:
                future.result()
        for name, build in tables.items():
            if callable(build):
                invoices = [f"{self.root}/{INVOICES.table}/v={at}/part={p}" for p, at in written[INVOICES.table]["parts"].items()]
                schema = TABLE_SCHEMAS[INVOICES.table]
                write(name, build(self.spark.read.schema(schema).option("basePath", f"{self.root}/{INVOICES.table}").parquet(*invoices)
                                  if invoices else self.spark.createDataFrame([], schema)))
        for name in tables:
            top = max((issued or {}).get(name, 0), observed[name].get("_max_id") or 0)
            if top:
                high[name] = max(high.get(name, 0), top)
        if check is not None:
            check(observed)
        self._commit(v, locations | written, high, previous["batches"] | dict([batch] if batch else []), note)
        return v, observed

    def _commit(self, v: int, tables: dict, high: dict, batches: dict, note: str) -> None:
        write_text(self.spark, self._record(v), json.dumps({
            "version": v, "committed_at": dt.datetime.now(dt.timezone.utc).isoformat(), "tables": tables, "high_water": high,
            "batches": batches, "note": note}))
        self._committed.append({"version": v, "tables": tables})
        self._remove_old_copies()

    def _remove_old_copies(self) -> None:
        """Remove the parts and records that this object wrote and that its newest versions don't name."""
        old, self._committed = self._committed[:-self.keep], self._committed[-self.keep:]
        if not old:
            return
        for record in old:
            remove(self.spark, self._record(record["version"]))
        used = {(name, at, p) for record in self._committed for name, where in record["tables"].items() if isinstance(where, dict)
                for p, at in where["parts"].items()}
        newest = self._committed[0]["version"]
        for part in [w for w in self._written if w not in used and w[1] <= newest]:
            remove(self.spark, "{}/{}/v={}/part={}".format(self.root, *part))
            self._written.remove(part)

    @contextmanager
    def scratch(self) -> Iterator[str]:
        """A fresh folder for intermediate tables, removed afterwards."""
        folder = f"{self.root}/work/{uuid.uuid4().hex}"
        try:
            yield folder
        finally:
            remove(self.spark, folder)


def outbox_tables(store: OutboxStore, root: str) -> dict[str, DataFrame]:
    """The outbox tables as the store's newest version holds them; those in ``root`` if it has none yet."""
    if store.latest() is None:
        return {name: read_table(store.spark, root, name).withColumn(APPLIED_SEQ, F.lit(None).cast("bigint")) for name in OUTBOX_TABLES}
    return {name: store.read(name, stored_schema(name)) for name in OUTBOX_TABLES}


def seed(store: OutboxStore, tables: dict[str, DataFrame]) -> None:
    """Publish the starting tables, no change applied to any row yet, unless the store has versions already."""
    if store.latest() is None:
        store.publish({n: df.withColumn(APPLIED_SEQ, F.lit(None).cast("bigint")) for n, df in tables.items()}, note="seed")


def purged_changes(store: OutboxStore, entity) -> DataFrame | None:
    """``key`` and ``change_seq`` of the rows that were deleted after delivery; None if none ever were."""
    return store.read(PURGED[entity.table]) if store.has(PURGED[entity.table]) else None


def with_purged(store: OutboxStore, purged: dict[str, DataFrame]) -> tuple[dict[str, DataFrame], dict[str, list[int] | None]]:
    """The next tables of purged keys and their touched parts, given the rows about to be deleted, by table.

    They remember the last change of each key, so that an older one that arrives late stages nothing.
    """
    tables, parts = {}, {}
    for entity in (CUSTOMERS, INVOICES, DUE_DATES):
        if entity.table in purged:
            name = PURGED[entity.table]
            new = purged[entity.table].where(F.col(APPLIED_SEQ).isNotNull()).select(F.col(entity.key).cast("string").alias("key"), APPLIED_SEQ)
            if store.has(name):
                parts[name] = store.touched(name, new)
                new = new.unionByName(store.read(name, parts=parts[name]))
            tables[name] = new.groupBy("key").agg(F.max(APPLIED_SEQ).alias(APPLIED_SEQ))
    return tables, parts


def not_purged(store: OutboxStore, latest: DataFrame, entity) -> DataFrame:
    """``latest`` changes per key without those that are no newer than what was delivered and deleted."""
    known = purged_changes(store, entity)
    if known is None:
        return latest
    known = known.select(F.col("key").alias("_purged"), F.col(APPLIED_SEQ).alias("_purged_seq"))
    return latest.join(known, (F.col(entity.key).cast("string") == F.col("_purged")) & (F.col(APPLIED_SEQ) <= F.col("_purged_seq")), "left_anti")
