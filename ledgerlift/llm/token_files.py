"""Token ids of documents in compressed binary files.

A file is Parquet, so any store that Spark reaches can hold it. Each row is a shard: the ids of some
documents in a row, in blocks of entropy-coded ids that share the shard's frequency table.
Shards follow each other by ascending doc_id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlift.llm.encoding import encoder, text_slices
from ledgerlift.llm.entropy import (
    Block, decode_block, encode_block, frequency_table, slot_symbols, table_from_bytes)

# Bytes of text encoded at once, and words kept from one lot to the next: many words stand in few texts.
SLICE, WORDS = 8 << 20, 300_000
BLOCK_IDS = 1 << 20
SHARD_IDS = 4 << 20
SHARDS = ("part int, shard int, first long, total long, doc_ids array<long>, sizes array<int>, frequencies binary, "
          "blocks array<struct<count int, crc32 long, lanes int, states binary, offsets array<int>, words binary>>")


SHARD_TYPES = pa.schema([
    ("part", pa.int32()), ("shard", pa.int32()), ("first", pa.int64()), ("total", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
    ("sizes", pa.list_(pa.int32())), ("frequencies", pa.binary()),
    ("blocks", pa.list_(pa.struct([("count", pa.int32()), ("crc32", pa.int64()), ("lanes", pa.int32()), ("states", pa.binary()),
                                   ("offsets", pa.list_(pa.int32())), ("words", pa.binary())])))])


def write_tokens(docs: DataFrame, tokenizer: str, path: str, end_id: int = 0) -> None:
    """Encode ``text`` of every row and write the ids, each document closed by ``end_id``.

    A null text counts as empty. Rows are sorted by ``doc_id``; each row is a document of its own.
    """
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, part, shard, first = encoder(tokenizer, WORDS).encode, TaskContext.get().partitionId(), 0, 0
        held: list[tuple[np.ndarray, np.ndarray, list[int]]] = []

        def close() -> pa.RecordBatch:
            nonlocal shard, first
            ids = np.concatenate([h[0] for h in held])
            table = frequency_table(ids)
            row = dict(zip(SHARD_TYPES.names, (
                part, shard, first, len(ids), [d for h in held for d in h[2]], np.concatenate([h[1] for h in held]).tolist(),
                table.to_bytes(), [encode_block(ids[i:i + BLOCK_IDS], table)._asdict() for i in range(0, len(ids), BLOCK_IDS)])))
            shard, first = shard + 1, first + len(ids)
            held.clear()
            return pa.RecordBatch.from_pylist([row], SHARD_TYPES)

        for batch in batches:
            for rows, texts in text_slices(batch, "text", SLICE):
                ids, at = encode(texts)
                held.append((np.insert(ids, at[1:], end_id), np.diff(at) + 1, rows.column("doc_id").to_pylist()))
                if sum(len(h[0]) for h in held) >= SHARD_IDS:
                    yield close()
        if held:
            yield close()

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(shards, SHARDS).write.parquet(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` as little-endian
    unsigned 32-bit integers, per document."""
    files = spark.read.schema(SHARDS).parquet(path)
    # One row per writing task: small enough to send to every executor.
    parts = files.groupBy("part").agg(F.sum("total").alias("total"))
    before = parts.select("part", (F.sum("total").over(Window.orderBy("part")) - F.col("total")).alias("before"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                table = table_from_bytes(row["frequencies"])
                slots = slot_symbols(table)
                ids = np.concatenate([decode_block(Block(**b), table, slots) for b in row["blocks"]]).astype("<u4")
                at = np.concatenate([[0], np.cumsum(row["sizes"], dtype=np.int64)])
                offsets = pa.py_buffer((at * 4).astype(np.int32))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(at[:-1] + row["first"] + row["before"]),
                     pa.Array.from_buffers(pa.binary(), len(at) - 1, [None, offsets, pa.py_buffer(ids)])],
                    ["doc_id", "start", "ids"])

    return files.join(F.broadcast(before), "part").mapInArrow(documents, "doc_id long, start long, ids binary")
