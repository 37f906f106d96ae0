"""Packing of tokenised documents into sequences of a fixed length.

Documents longer than a sequence are cut into pieces; all others stay whole. Pieces above a
third of the capacity are the hard part: at most two of them share a sequence, so they are
paired greedily, the largest with the largest partner that fits. Smaller pieces then go into
the tightest remaining gap.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.encoding import encoder, text_slices
from ledgerlift.llm.storage import stored

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
# Pieces and ids that are packed together. Each group may leave one sequence part-filled.
GROUP_PIECES, GROUP_IDS = 20_000, 8_000_000


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0,
                 keep_ids: bool = False) -> DataFrame:
    """One row per piece of at most ``capacity`` ids; ``end_id`` closes every document.

    ``docs`` needs ``doc_id`` and ``text``. A null text counts as empty and gives one piece
    that holds the end id alone. With ``keep_ids`` the ids come along as a list.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer).encode
        for batch in batches:
            for part, texts in text_slices(batch, "text"):
                ids, at = encode(texts)
                ids = np.insert(ids, at[1:], end_id).astype("<u4")
                at = at + np.arange(len(at))
                rows, crcs = [], []
                for i, (begin, end) in enumerate(zip(at[:-1].tolist(), at[1:].tolist())):
                    for start in range(begin, end, capacity):
                        stop = min(end, start + capacity)
                        rows.append((i, (start - begin) // capacity, start - begin, stop - start))
                        crcs.append(zlib.crc32(ids[start:stop]))
                doc, piece, start, length = np.array(rows, np.int64).reshape(-1, 4).T
                columns = {"doc_id": part.column("doc_id").take(pa.array(doc)), "piece": pa.array(piece, pa.int32()),
                           "start": pa.array(start), "length": pa.array(length), "ids_crc32": pa.array(crcs, pa.int64())}
                if keep_ids:
                    ends = np.concatenate([[0], np.cumsum(length)]).astype(np.int32)
                    columns["ids"] = pa.ListArray.from_arrays(pa.array(ends), pa.array(ids.astype(np.int32)))
                yield pa.RecordBatch.from_pydict(columns)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        cut, PIECES + (", ids array<int>" if keep_ids else ""))


def pack(lengths: list[int], capacity: int) -> tuple[list[int], list[int], int]:
    """Sequence and offset of each piece, and how many sequences there are.

    Lengths must lie between 1 and ``capacity``. Bit n of ``waiting`` says that a piece of
    length n waits for a partner, bit n of ``gaps`` that a sequence has room for n more ids.
    """
    sequence, offset = [0] * len(lengths), [0] * len(lengths)
    order = sorted(range(len(lengths)), key=lengths.__getitem__, reverse=True)
    split = next((k for k, i in enumerate(order) if 3 * lengths[i] <= capacity), len(order))
    by_length: list[list[int]] = [[] for _ in range(capacity + 1)]
    by_gap: list[list[int]] = [[] for _ in range(capacity + 1)]
    waiting = gaps = count = 0
    for i in order[:split]:
        by_length[lengths[i]].append(i)
        waiting |= 1 << lengths[i]

    def take(length: int) -> int:
        nonlocal waiting
        i = by_length[length].pop()
        if not by_length[length]:
            waiting ^= 1 << length
        return i

    def leave(number: int, gap: int) -> None:
        nonlocal gaps
        if gap:
            by_gap[gap].append(number)
            gaps |= 1 << gap

    while waiting:
        first = take(waiting.bit_length() - 1)
        room = capacity - lengths[first]
        sequence[first] = count
        if partners := waiting & ((1 << (room + 1)) - 1):
            second = take(partners.bit_length() - 1)
            sequence[second], offset[second] = count, lengths[first]
            room -= lengths[second]
        leave(count, room)
        count += 1
    for i in order[split:]:
        if fitting := gaps >> lengths[i]:
            gap = lengths[i] + (fitting & -fitting).bit_length() - 1
            number = by_gap[gap].pop()
            if not by_gap[gap]:
                gaps ^= 1 << gap
        else:
            number, gap, count = count, capacity, count + 1
        sequence[i], offset[i] = number, capacity - gap
        leave(number, gap - lengths[i])
    return sequence, offset, count


def place(pieces: DataFrame, capacity: int) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to pieces with ``doc_id``, ``piece`` and ``length``.

    Every task packs the pieces that it reads, in groups of bounded size, so no ids are sent between tasks and
    neither copies nor a large source meet in one of them. Few pieces are read by few tasks.
    """
    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, waiting, rows, ids = TaskContext.get().partitionId() << 32, [], 0, 0

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal first
            table = pa.Table.from_batches(waiting)
            sequence, offset, count = pack(table.column("length").to_pylist(), capacity)
            numbers = pa.array(np.array(sequence, np.int64) + first)
            first += count
            yield from table.append_column("sequence_id", numbers).append_column("offset", pa.array(offset, pa.int64())).to_batches()

        for batch in batches:
            waiting.append(batch)
            rows, ids = rows + len(batch), ids + (pc.sum(batch.column("length")).as_py() or 0)
            if rows >= GROUP_PIECES or ids >= GROUP_IDS:
                yield from packed()
                waiting, rows, ids = [], 0, 0
                pa.default_memory_pool().release_unused()
        if waiting:
            yield from packed()

    schema = ", ".join(f"`{n}` {t}" for n, t in pieces.dtypes)
    tasks = max(1, math.ceil(pieces.count() / GROUP_PIECES))
    return pieces.coalesce(tasks).mapInArrow(fill, f"{schema}, sequence_id long, `offset` long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, end_id: int = 0,
                   keep_ids: bool = False) -> DataFrame:
    """Every piece of every document with its place in a sequence of ``capacity`` tokens.

    Repeated doc_ids are packed once per row. An empty table gives no rows.
    """
    pieces = stored(token_pieces(docs, tokenizer, capacity, end_id, keep_ids), "token-pieces")
    return place(pieces, capacity)
