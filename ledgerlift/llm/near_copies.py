"""Near copies: documents whose sets of five-word shingles are alike by a given percentage, 85 if not said otherwise.

Candidates come from MinHash tables with tensored keys. Two collections of ``HALVES`` half keys,
each made of ``HALF_HASHES`` minimum hashes, give HALVES * HALVES tables, so the number of hashes is
about the square root of what separate tables would take. A pair with a similarity of exactly 0.85 is
missed with a probability of 2 in 100,000, one of exactly 0.80 with 4 in 10,000. Every candidate is
confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.components import components
from ledgerlift.llm.encoding import text_slices
from ledgerlift.llm.storage import stored, stored_alone

SHINGLE_WORDS = 5
PERCENT = 85
HALVES, HALF_HASHES = 12, 3
# Members of a family of candidates that are compared in one task; larger families are split into blocks,
# which all meet about SHARED_MEMBERS of the family.
FAMILY_BLOCK, SHARED_MEMBERS = 4096, 64
# Shingles of a family that one task holds, at eight bytes each; families of long texts have smaller blocks.
BLOCK_SHINGLES = 8_000_000
MARKS = "doc_id long, n_shingles long, set_key binary, halves array<long>"
# Lower case for A-Z, and one kind of space for all six.
PLAIN = bytes(b + 32 if 65 <= b <= 90 else 32 if 9 <= b <= 13 else b for b in range(256))
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return values ^ (values >> np.uint64(32))


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct shingles of each text as sorted 64-bit hashes.

    Fewer words than a shingle has count as one shingle; no words as none.
    """
    encoded = texts.cast(pa.binary())
    at = np.frombuffer(encoded.buffers()[1], np.int32)[encoded.offset:encoded.offset + len(encoded) + 1]
    data = encoded.buffers()[2].to_pybytes()[at[0]:at[-1]] if encoded.buffers()[2] else b""
    plain = pa.Array.from_buffers(pa.string(), len(texts), [None, pa.py_buffer(at - at[0]), pa.py_buffer(data.translate(PLAIN))])
    split = pc.split_pattern(plain, " ")
    coded = split.flatten().dictionary_encode()
    full = pc.binary_length(coded.dictionary).to_numpy(zero_copy_only=False) > 0
    codes = coded.indices.to_numpy()
    ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False), dtype=np.int64)
    words = np.concatenate([[0], np.cumsum(full[codes])])[np.concatenate([[0], ends])]
    hashes = pd.util.hash_array(coded.dictionary.to_numpy(zero_copy_only=False), categorize=False)[codes[full[codes]]]
    count = max(0, len(hashes) - SHINGLE_WORDS + 1)
    shingles = np.zeros(count, np.uint64)
    for k in range(SHINGLE_WORDS):
        shingles = shingles * FACTOR + hashes[k:k + count]
    shingles, sets = _mixed(shingles), []
    for begin, end in zip(words[:-1].tolist(), words[1:].tolist()):
        if end - begin >= SHINGLE_WORDS:
            sets.append(np.unique(shingles[begin:end - SHINGLE_WORDS + 1]))
        else:
            whole = np.full(min(1, end - begin), end - begin, np.uint64)
            for h in hashes[begin:end]:
                whole = whole * FACTOR + h
            sets.append(_mixed(whole))
    return sets


def half_keys(sets: list[np.ndarray]) -> np.ndarray:
    """``2 * HALVES`` keys for each set that isn't empty."""
    random = np.random.default_rng(11)
    at = np.cumsum([0] + [len(s) for s in sets[:-1]])
    values, keys = np.concatenate(sets), np.zeros((len(sets), 2 * HALVES), np.uint64)
    for place in range(2 * HALVES):
        for _ in range(HALF_HASHES):
            change, factor = random.integers(0, 1 << 63, 2, np.uint64)
            lowest = np.minimum.reduceat((values ^ change) * (factor | np.uint64(1)), at)
            keys[:, place] = _mixed(keys[:, place] * FACTOR + lowest)
    return keys


def mark_documents(docs: DataFrame, keep: tuple[str, ...] = (), with_sets: bool = False) -> DataFrame:
    """Size, digest and half keys of every document's shingle set; columns in ``keep`` come along."""
    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                sets = shingle_sets(texts)
                filled = np.array([len(s) > 0 for s in sets])
                keys = np.zeros((len(sets), 2 * HALVES), np.uint64)
                if filled.any():
                    keys[filled] = half_keys([s for s in sets if len(s)])
                raw = [s.tobytes() for s in sets]
                ends = pa.array(np.arange(len(sets) + 1, dtype=np.int32) * 2 * HALVES)
                columns = {"doc_id": part.column("doc_id"), "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                           "set_key": pa.array([hashlib.blake2b(r, digest_size=16).digest() for r in raw], pa.binary()),
                           "halves": pa.ListArray.from_arrays(ends, pa.array(keys.view(np.int64).ravel()))}
                if with_sets:
                    columns["shingles"] = pa.array(raw, pa.binary())
                yield pa.RecordBatch.from_pydict(columns | {name: part.column(name) for name in keep})

    docs = docs.select(F.col("doc_id").cast("long"), "text", *keep)
    more = (["shingles binary"] if with_sets else []) + [f"{name} {docs.schema[name].dataType.simpleString()}" for name in keep]
    return docs.mapInArrow(mark, ", ".join([MARKS, *more]))


def candidate_links(sets: DataFrame) -> DataFrame:
    """Each ``node`` with the smallest one in every table bucket that it shares, as ``a`` and ``b``.

    Half keys that no other set has can't lead to a shared bucket and are dropped before
    the tables' keys are formed.
    """
    halves = sets.select("node", F.posexplode("halves").alias("place", "half"))
    shared = halves.groupBy("place", "half").agg(F.min("node").alias("low"), F.max("node").alias("high")).where("low < high")
    own = (halves.join(shared.select("place", "half"), ["place", "half"], "left_semi").groupBy("node")
           .agg(F.collect_list(F.struct("place", "half")).alias("halves")))
    keys = own.select("node", F.explode(F.flatten(F.transform(
        F.filter("halves", lambda h: h["place"] < HALVES), lambda first: F.transform(
            F.filter("halves", lambda h: h["place"] >= HALVES), lambda second: F.xxhash64(first, second))))).alias("key"))
    keys = stored(keys, "table-keys")
    buckets = keys.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("high")).where("b < high")
    return keys.join(buckets, "key").where("node > b").select(F.col("node").alias("a"), "b").distinct()


def similar_pairs(nodes: list[int], sets: list[np.ndarray], keys: np.ndarray, known: list[int],
                  percent: int) -> list[tuple[int, int]]:
    """Links that connect what is similar enough: a spanning forest, not all pairs.

    Only sets that share a table bucket and aren't connected yet are compared; those with the same
    number in ``known`` are connected from the start.
    """
    root, links = np.unique(known, return_inverse=True)[1], []
    sizes = np.array([len(s) for s in sets])
    for i in range(len(nodes) - 1):
        rest = slice(i + 1, None)
        alike = keys[rest] == keys[i]
        fits = alike[:, :HALVES].any(axis=1) & alike[:, HALVES:].any(axis=1) & (root[rest] != root[i])
        fits &= (100 * np.minimum(sizes[rest], sizes[i]) >= percent * np.maximum(sizes[rest], sizes[i]))
        others = np.flatnonzero(fits) + i + 1
        if not len(others):
            continue
        found = np.concatenate([sets[j] for j in others])
        place = np.minimum(np.searchsorted(sets[i], found), sizes[i] - 1)
        common = np.add.reduceat(sets[i][place] == found, np.cumsum(sizes[others]) - sizes[others], dtype=np.int64)
        for j in others[100 * common >= percent * (sizes[others] + sizes[i] - common)]:
            links.append((nodes[i], nodes[j]))
            root[root == root[j]] = root[i]
    return links


def compared(docs: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Links ``a``-``b`` between members that meet, by their full sets.

    ``members`` has ``doc_id``, ``family``, ``known`` and ``meets``, the numbers of the family's tasks that it takes part in.
    """
    # The texts meet their families by a sort-merge join at every size: the ids grow with the corpus.
    texts = docs.select("doc_id", "text").hint("merge")
    sets = mark_documents(texts.join(members, "doc_id"), ("family", "known", "meets"), with_sets=True)

    def compare(table: pa.Table) -> pa.Table:
        keys = table.column("halves").combine_chunks().flatten().to_numpy().reshape(-1, 2 * HALVES)
        pairs = similar_pairs(table.column("doc_id").to_pylist(), [np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()],
                              keys, table.column("known").to_pylist(), percent)
        return pa.table({"a": pa.array([a for a, _ in pairs], pa.int64()), "b": pa.array([b for _, b in pairs], pa.int64())})

    return (sets.where("n_shingles > 0").select("family", F.explode("meets").alias("task"), "doc_id", "known", "halves", "shingles")
            .groupBy("family", "task").applyInArrow(compare, "a long, b long"))


def confirmed_links(docs: DataFrame, families: DataFrame, percent: int) -> DataFrame:
    """Links ``a``-``b`` that connect the documents of a family whose full sets are similar enough.

    A family too large for one task is dealt into blocks. Each block is compared in itself and with the
    members that all blocks share, which connects most copies of one text. Only the documents left outside
    the family's largest group then meet all other blocks.
    """
    sizes = families.groupBy("family").agg(F.count(F.lit(1)).alias("size"), F.sum("n_shingles").alias("n_shingles"))
    blocks = F.greatest(F.ceil(F.col("size") / FAMILY_BLOCK), F.least("size", F.ceil(F.col("n_shingles") / BLOCK_SHINGLES)))
    sizes = sizes.select("family", "size", blocks.cast("int").alias("blocks"), F.ceil(F.col("size") / blocks).alias("in_block"))
    members = families.drop("n_shingles").join(sizes, "family").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int"))
    every_block = F.sequence(F.lit(0), F.col("blocks") - 1)
    shared = (F.col("blocks") > 1) & (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("size"))
                                     < F.least(F.lit(SHARED_MEMBERS), F.ceil(F.col("in_block") / 4)))
    links = stored(compared(docs, members.select(
        "doc_id", "family", F.col("doc_id").alias("known"), F.when(shared, every_block).otherwise(F.array("block")).alias("meets")), percent),
        "similar-documents")
    split = members.where("blocks > 1")
    if split.isEmpty():
        return links
    groups = components(links).select(F.col("node").alias("doc_id"), "component")
    split = stored(split.join(groups, "doc_id", "left").withColumn("known", F.coalesce("component", "doc_id")).drop("component"),
                   "family-groups")
    largest = (split.groupBy("family", "known").agg(F.count(F.lit(1)).alias("n")).groupBy("family")
               .agg(F.max_by("known", F.struct("n", "known")).alias("largest")))
    split = split.join(largest, "family").withColumn("outside", F.col("known") != F.col("largest"))
    parts = (split.groupBy("family").agg(F.ceil(F.count_if("outside") / F.max("in_block")).cast("int").alias("parts"))
             .where("parts > 0"))
    part = F.pmod(F.xxhash64("doc_id", F.lit(2)), F.col("parts")).cast("int")
    at_home = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda p: p * F.col("blocks") + F.col("block"))
    visits = F.transform(every_block, lambda block: part * F.col("blocks") + block)
    rest = compared(docs, split.join(parts, "family").select(
        "doc_id", "family", "known", F.when(F.col("outside"), F.array_union(at_home, visits)).otherwise(at_home).alias("meets")), percent)
    return links.unionByName(stored(rest, "similar-documents"))


def near_copies(docs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per document.

    Documents are similar if ``percent`` of their joint shingles are in both. A component holds all documents
    that similar ones connect; the smallest doc_id in it is its id and
    the document that stays. Texts that are null or without words are alike to nothing. doc_ids
    should be unique: rows that repeat one are taken as connected. An empty table gives no rows.
    """
    marks = stored(mark_documents(docs), "shingle-marks")
    sets = stored(marks.where("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("node"), F.first("halves").alias("halves"), F.first("n_shingles").alias("n_shingles")),
                  "distinct-sets")
    families = stored_alone(lambda: components(candidate_links(sets)).join(sets.select("node", "n_shingles"), "node").select(
        F.col("node").alias("doc_id"), F.col("component").alias("family"), "n_shingles"), "candidate-families")
    found = stored_alone(lambda: components(confirmed_links(docs, families, percent)), "confirmed-families")
    return (marks.join(sets.select("set_key", "node"), "set_key", "left").join(found, "node", "left")
            .withColumn("component_id", F.coalesce("component", "node", "doc_id"))
            .select("doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept")))
