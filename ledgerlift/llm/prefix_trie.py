"""The tree of beginnings that conversations share, with what sharing them would save.

Equal conversations are first collapsed into one weighted sequence, so that a conversation held by a third of
all rows costs as much as any other. Every beginning of a sequence is a node, known by a digest that is
chained from turn to turn. Nodes get their figures from two aggregations over the beginnings of
all sequences, which Spark combines before the shuffle; no task sees all conversations below a busy node.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.storage import stored

ROOT = bytes(16)
# Ids of equal conversations that are joined into one text before the shuffle lie in a range as wide as this.
ID_RANGE = 4096


def chained(conversations: DataFrame) -> DataFrame:
    """``conv_id``, the ``path`` of node digests from the root on, and ``upto``, the code points up to each node."""
    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths, sums = [], []
            for marks, sizes in zip(batch.column("marks").to_pylist(), batch.column("sizes").to_pylist()):
                path, upto = [ROOT], [0]
                for mark, size in zip(marks or [], sizes or []):
                    path.append(hashlib.blake2b(path[-1] + mark, digest_size=16).digest())
                    upto.append(upto[-1] + size)
                paths.append(path)
                sums.append(upto)
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), pa.array(paths, pa.list_(pa.binary())), pa.array(sums, pa.list_(pa.int64()))],
                ["conv_id", "path", "upto"])

    role, text = (lambda t: F.coalesce(t["role"], F.lit(""))), (lambda t: F.coalesce(t["text"], F.lit("")))
    marks = F.transform("turns", lambda t: F.unhex(F.sha2(F.concat(F.length(role(t)), F.lit(":"), role(t), text(t)), 256)))
    return (conversations.select(F.col("conv_id").cast("long").alias("conv_id"), marks.alias("marks"),
                                 F.transform("turns", lambda t: F.length(text(t))).alias("sizes"))
            .mapInArrow(chain, "conv_id long, path array<binary>, upto array<long>"))


def end_digests(ends: DataFrame) -> DataFrame:
    """SHA-256 of the comma-joined ``conv_id`` per ``node``, from pieces that are hashed one after the other."""
    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, so_far = None, None
        for batch in batches:
            done = []
            for key, ids in zip(batch.column("node").to_pylist(), batch.column("ids").to_pylist()):
                if key == node:
                    so_far.update(f",{ids}".encode())
                else:
                    if so_far is not None:
                        done.append((node, so_far.hexdigest()))
                    node, so_far = key, hashlib.sha256(ids.encode())
            yield pa.RecordBatch.from_pydict({"node": pa.array([n for n, _ in done], pa.binary()),
                                              "ends_sha256": pa.array([d for _, d in done], pa.string())})
        if so_far is not None:
            yield pa.RecordBatch.from_pydict({"node": pa.array([node], pa.binary()), "ends_sha256": [so_far.hexdigest()]})

    pieces = (ends.groupBy("node", F.floor(F.col("conv_id") / ID_RANGE).alias("range"))
              .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids")))
    return pieces.repartition("node").sortWithinPartitions("node", "range").mapInArrow(digest, "node binary, ends_sha256 string")


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per distinct beginning (list of first turns) of the ``conversations``, the empty one included.

    ``conversations`` has a unique ``conv_id`` and ``turns``, a list of structs with ``role`` and ``text``; null roles, texts
    and lists count as empty, and further columns are ignored. A node is named after its smallest member:

    * ``conv_id``, ``depth``, ``parent_conv_id`` (null for the root), ``n_convs`` (conversations that begin so),
      ``n_children``, ``n_leaves`` (nodes below it, or itself, that nothing continues);
    * ``saved_tokens``: code points that needn't be repeated if each text below it, its own included, is kept once;
    * ``ends_sha256``: digest of the sorted ids of the conversations that end here.

    Without conversations there are no rows.
    """
    members = stored(chained(conversations).withColumn("node", F.element_at("path", -1)), "conversation-paths")
    sequences = stored(members.groupBy("node").agg(
        F.count(F.lit(1)).alias("weight"), F.min("conv_id").alias("conv_id"), F.first("path").alias("path"), F.first("upto").alias("upto")),
        "weighted-sequences")
    continued = sequences.select(F.explode(F.slice("path", 1, F.size("path") - 1)).alias("node")).distinct()
    leaves = sequences.join(continued, "node", "left_anti").select("node", F.lit(1).alias("leaf"))

    def at(position: Column) -> Column:
        return F.get("upto", position)

    beginnings = sequences.select("conv_id", "weight", "path", "upto", F.posexplode("path").alias("depth", "at"))
    nodes = stored(beginnings.select(
        F.col("at").alias("node"), "depth", "conv_id", "weight", F.get("path", F.col("depth") - 1).alias("parent"))
        .groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.min("depth").cast("long").alias("depth"), F.first("parent").alias("parent"),
                             F.sum("weight").alias("n_convs")), "trie-nodes")

    # Each node's text is counted once, with the sequence that the node is named after. Such a sequence
    # names all nodes of its path from some depth on.
    named = nodes.groupBy("conv_id").agg(F.min("depth").cast("int").alias("named_from"))
    total, depth = F.element_at("upto", -1), F.col("depth")
    all_texts = total - at(F.greatest(depth - 1, F.lit(0)))
    first_texts = total - at(F.greatest(depth - 1, F.coalesce("named_from", F.size("path")) - 1, F.lit(0)))
    below = (sequences.join(leaves, "node", "left").join(named, "conv_id", "left")
             .select("weight", "leaf", "named_from", "path", "upto", F.posexplode("path").alias("depth", "below"))
             .select("below", "leaf", (F.col("weight") * all_texts - first_texts).alias("saved"))
             .groupBy("below").agg(F.count("leaf").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))
    children = nodes.where("parent IS NOT NULL").groupBy(F.col("parent").alias("with_children")).agg(F.count(F.lit(1)).alias("n_children"))
    parents = nodes.select(F.col("node").alias("above"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(below, F.col("node") == F.col("below")).join(end_digests(members.select("node", "conv_id")), "node", "left")
            .join(children, F.col("node") == F.col("with_children"), "left").join(parents, F.col("parent") == F.col("above"), "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves",
                    "saved_tokens", F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
