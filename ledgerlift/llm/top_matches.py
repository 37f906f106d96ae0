"""Exact search for the vectors with the largest inner products, through KD-trees.

Vectors are dealt into shards of bounded size with a tree each: median splits along the widest
dimension, and tight boxes around what each leaf holds. A query visits the leaves by the best product
that their boxes allow and stops where that falls below its k-th score so far.

A task holds a block of queries while the trees of one aisle pass by, and a query's k-th score goes along
from tree to tree. Queries and trees meet in a shuffle, so neither is ever collected or broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_VECTORS = 4_096
LEAF_VECTORS = 256
# Shards of queries that a task holds at once. Every block of them reads all trees once.
BLOCK_SHARDS = 16
# Parts of the trees that are searched side by side. Each gives up to k matches per query.
AISLES = 16
LOWEST = -(1 << 63)
SHARDS = "length int, shard long, width int, ids binary, vectors binary, ends array<int>, low binary, high binary"


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """The order of the rows leaf by leaf, and where each leaf ends."""
    order, ends, open_parts = np.arange(len(vectors)), [], [(0, len(vectors))]
    while open_parts:
        begin, end = open_parts.pop()
        own = order[begin:end]
        if end - begin <= LEAF_VECTORS:
            ends.append(end)
            continue
        widest = np.argmax(vectors[own].max(axis=0) - vectors[own].min(axis=0))
        half = (end - begin) // 2
        order[begin:end] = own[np.argpartition(vectors[own, widest], half)]
        open_parts += [(begin + half, end), (begin, begin + half)]
    return order, ends


def search_tree(ids: np.ndarray, vectors: np.ndarray, ends: list[int], low: np.ndarray, high: np.ndarray,
                query_ids: np.ndarray, queries: np.ndarray, best: tuple[np.ndarray, ...], k: int) -> tuple[np.ndarray, ...]:
    """``best`` with this tree's vectors: query number, id and score of up to ``k`` matches per query, best first."""
    largest = max(1, *(abs(int(m)) for m in (queries.min(), queries.max()))) * max(1, *(abs(int(m)) for m in (low.min(), high.max()))) * queries.shape[1]
    # Python integers where a float would round
    exact = np.float32 if largest < 1 << 24 else np.float64 if largest < 1 << 53 else object
    queries, vectors = queries.astype(exact), vectors.astype(exact)
    bounds = np.maximum(queries, 0) @ high.astype(exact).T + np.minimum(queries, 0) @ low.astype(exact).T
    leaves, begins, least = np.argsort(-bounds, axis=1), [0, *ends[:-1]], np.full(len(queries), LOWEST).astype(exact)

    def raise_least() -> None:
        last = np.flatnonzero(np.bincount(best[0], minlength=len(queries)) == k)
        least[last] = best[2][np.searchsorted(best[0], last, side="right") - 1]

    raise_least()
    active = np.arange(len(queries))
    for turn in range(len(ends)):
        leaf = leaves[active, turn]
        open_still = bounds[active, leaf] >= least[active]
        active, leaf = active[open_still], leaf[open_still]
        if not len(active):
            break
        new = [best]
        for number in np.unique(leaf):
            own, rows = active[leaf == number], slice(begins[number], ends[number])
            scores = queries[own] @ vectors[rows].T
            q, v = np.nonzero((scores >= least[own][:, None]) & (ids[rows][None, :] != query_ids[own][:, None]))
            new.append((own[q], ids[rows][v], scores[q, v].astype(np.int64)))
        if sum(len(n[0]) for n in new[1:]):
            query, vector, score = (np.concatenate(c) for c in zip(*new))
            order = np.lexsort((vector, -score, query))
            query, vector, score = query[order], vector[order], score[order]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            best = tuple(c[rank < k] for c in (query, vector, score))
            raise_least()
    return best


def _matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy().reshape(len(column), -1)


def build_shards(vectors: DataFrame, shards: int) -> DataFrame:
    """One row per tree over ``id`` and ``vector`` (whole numbers), numbered within each length.

    Components take as few bytes as the largest of the tree needs: ``width``.
    """
    def build(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        values, ids = _matrix(table.column("vector")), table.column("id").to_numpy()
        values = values.astype(np.result_type(np.int8, *(np.min_scalar_type(min(int(m), -1 - int(m))) for m in (values.min(), values.max()))))
        order, ends = build_tree(values)
        values, begins = values[order], [0, *ends[:-1]]
        return pa.table({
            "length": pa.array([key[0].as_py()], pa.int32()), "shard": [key[1].as_py()], "width": pa.array([values.itemsize], pa.int32()),
            "ids": [ids[order].tobytes()], "vectors": [values.tobytes()], "ends": pa.array([ends], pa.list_(pa.int32())),
            "low": [np.minimum.reduceat(values, begins).tobytes()], "high": [np.maximum.reduceat(values, begins).tobytes()]})

    return (vectors.select(F.size("vector").alias("length"), F.pmod(F.xxhash64("id"), F.lit(shards)).alias("shard"), "id", "vector")
            .groupBy("length", "shard").applyInArrow(build, SHARDS))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            row["ids"] = np.frombuffer(row["ids"], np.int64)
            for name in ("vectors", "low", "high"):
                row[name] = np.frombuffer(row[name], f"i{row['width']}").reshape(-1, row["length"])
            yield row


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` best ``vectors`` for each of ``queries``: ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both have ``id`` and ``vector``, a list of whole numbers without nulls. A vector isn't compared with
    the query of its own id, nor with queries of another length. Ties go to the smaller id. Ids should be
    unique: repeated rows of ``vectors`` are matches each. Empty vectors and tables match nothing.
    """
    vectors, queries = (t.where(F.size("vector") > 0).select("id", "vector") for t in (vectors, queries))
    trees, asking = (max(1, math.ceil(t.count() / SHARD_VECTORS)) for t in (vectors, queries))
    blocks, aisles = math.ceil(asking / BLOCK_SHARDS), min(AISLES, trees)

    def everywhere(name: str, n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1))).alias(name)

    # A cell is a block of queries and an aisle of trees; queries come first in it.
    held = build_shards(queries, asking).select("*", F.lit(0).alias("part"), (F.col("shard") % blocks).cast("int").alias("block"), everywhere("aisle", aisles))
    passing = build_shards(vectors, trees).select("*", F.lit(1).alias("part"), everywhere("block", blocks), (F.col("shard") % aisles).cast("int").alias("aisle"))
    cells = (held.unionByName(passing).withColumn("cell", F.col("block") * aisles + F.col("aisle"))
             .repartitionById(blocks * aisles, "cell").sortWithinPartitions("cell", "length", "part"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(_rows(batches), lambda row: (row["cell"], row["length"])):
            asked, best = [], []
            for row in rows:
                if row["part"] == 0:
                    asked.append((row["ids"], row["vectors"]))
                    best.append((np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)))
                    continue
                tree = [row[name] for name in ("ids", "vectors", "ends", "low", "high")]
                best = [search_tree(*tree, *own, found, k) for own, found in zip(asked, best)]
            for (ids, _), (query, vector, score) in zip(asked, best):
                yield pa.RecordBatch.from_pydict({"query_id": ids[query], "vec_id": vector, "score": score})

    found = cells.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
