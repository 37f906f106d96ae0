"""Exact duplicates between and within deliveries of documents.

Texts count as equal when they agree in every byte but white space. What is already held is an
immutable snapshot: one row per distinct text (its bucket) and, beside it, static filters
over the texts' digests. A new delivery is grouped by itself first. Its distinct texts pass the
filters; those that can't be in the snapshot are new at once, and only the others are joined
with the buckets, where all 32 bytes of the SHA-256 digest must agree.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.fuse_filter import FuseFilter, build, contains
from ledgerlift.llm.storage import stored

WHITE_SPACE = b" \t\n\v\f\r"
# Digests per filter, and per task that screens a delivery.
FILTER_KEYS = 100_000
FILTERS = "part long, seed string, segment long, segments long, slots binary"


class Snapshot(NamedTuple):
    """Distinct texts (``digest``, ``best``, ``size``) and the filters over their digests."""

    texts: DataFrame
    filters: DataFrame
    parts: int


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``digest`` of the text without white space, ``points`` of the whole text.

    A null text counts as empty.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pc.fill_null(batch.column("text"), "")
            found = [hashlib.sha256(t.translate(None, WHITE_SPACE)).digest() for t in texts.cast(pa.binary()).to_pylist()]
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "digest": pa.array(found, pa.binary()),
                "points": pc.utf8_length(texts).cast(pa.int64())})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digests, "doc_id long, digest binary, points long")


def distinct_texts(digests: DataFrame) -> DataFrame:
    """One row per text: the row that stays (longest original, then smallest id) and the copies."""
    return digests.groupBy("digest").agg(
        F.min(F.struct((-F.col("points")).alias("less"), "doc_id")).alias("best"), F.count(F.lit(1)).alias("size"))


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("digest"), F.lit(parts))


def _keys(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(d[:8] for d in table.column("digest").to_pylist()), np.uint64)


def take_snapshot(texts: DataFrame) -> Snapshot:
    """Store distinct texts and build their filters, each over a bounded share of the digests."""
    texts = stored(texts, "distinct-texts")
    parts = max(1, math.ceil(texts.count() / FILTER_KEYS))

    def filters(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        fuse = build(_keys(table))
        return pa.table({"part": [key[0].as_py()], "seed": [str(fuse.seed)], "segment": [fuse.segment],
                         "segments": [fuse.segments], "slots": pa.array([fuse.slots], pa.binary())})

    built = texts.select("digest", _part(parts).alias("part")).groupBy("part").applyInArrow(filters, FILTERS)
    return Snapshot(texts, stored(built, "digest-filters"), parts)


def screen(texts: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Distinct texts of a delivery with ``possible``: may the snapshot hold this text?"""
    chunks = max(1, math.ceil(texts.count() / (FILTER_KEYS * snapshot.parts)))
    columns = texts.columns

    def probe(new: pa.Table, filters: pa.Table) -> pa.Table:
        possible = np.zeros(len(new), bool)
        for row in filters.to_pylist():
            fuse = FuseFilter(int(row["seed"]), row["segment"], row["segments"], row["slots"])
            possible |= contains(fuse, _keys(new)) if len(new) else possible
        return new.select(columns).append_column("possible", pa.array(possible))

    dealt = texts.withColumns({"part": _part(snapshot.parts), "chunk": F.pmod(F.xxhash64("digest", F.lit(1)), F.lit(chunks))})
    filters = snapshot.filters.withColumn("chunk", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(chunks - 1).cast("long"))))
    schema = ", ".join(f"{n} {t}" for n, t in texts.dtypes) + ", possible boolean"
    return (dealt.groupBy("part", "chunk").cogroup(filters.groupBy("part", "chunk")).applyInArrow(probe, schema))


def add_delivery(snapshot: Snapshot, texts: DataFrame) -> DataFrame:
    """Distinct texts of the snapshot and a delivery together."""
    screened = stored(screen(stored(texts, "delivered-texts"), snapshot), "screened-texts")
    again = screened.where("possible").select("digest", F.col("best").alias("new_best"), F.col("size").alias("new_size"))
    either = snapshot.texts.join(again, "digest", "full_outer").select(
        "digest", F.least("best", "new_best").alias("best"),
        (F.coalesce("size", F.lit(0)) + F.coalesce("new_size", F.lit(0))).alias("size"))
    return either.unionByName(screened.where(~F.col("possible")).drop("possible"))


def exact_copies(docs: DataFrame, deliveries: int = 2) -> DataFrame:
    """Per document the one that stays of its equal texts, and how many there are.

    The table is taken in as ``deliveries`` of about equal size. Of equal texts the longest
    original stays, then the smallest doc_id. All empty and null texts are equal. An empty
    table gives no rows; other columns of ``docs`` are ignored.
    """
    digests = stored(text_digests(docs), "text-digests")
    delivered = [digests.where(F.pmod(F.xxhash64("doc_id"), F.lit(deliveries)) == i) for i in range(deliveries)]
    texts = distinct_texts(delivered[0])
    for delivery in delivered[1:]:
        texts = add_delivery(take_snapshot(texts), distinct_texts(delivery))
    return digests.join(texts, "digest").select(
        "doc_id", F.col("best.doc_id").alias("keep_id"), F.col("size").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))
