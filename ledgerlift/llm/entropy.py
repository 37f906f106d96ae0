"""Static range asymmetric numeral system for token ids, with interleaved states.

One frequency table serves many blocks. In a block, state k of ``LANES`` codes ids k, k + LANES,
and so on, so numpy moves all states by one step at once. Every ``CHECKPOINT`` steps the states are
kept, so the parts of a block can be decoded in any order or at the same time.
"""

from __future__ import annotations

import zlib
from typing import NamedTuple

import numpy as np

LANES = 2048
CHECKPOINT = 128
# Frequencies add up to 2**PRECISION; states lie in [LOWEST, LOWEST << 32).
PRECISION = 20
LOWEST = 1 << 31


class FrequencyTable(NamedTuple):
    ids: np.ndarray
    frequency: np.ndarray
    begin: np.ndarray

    def to_bytes(self) -> bytes:
        return zlib.compress(np.stack([self.ids, self.frequency]).astype("<u4").tobytes())


class Block(NamedTuple):
    """``states`` and ``offsets`` hold a row for each checkpoint; ``crc32`` is that of the ids."""

    count: int
    crc32: int
    lanes: int
    states: bytes
    offsets: list[int]
    words: bytes


def frequency_table(ids: np.ndarray) -> FrequencyTable:
    """Frequencies of the distinct ids, each at least 1, scaled to the fixed total."""
    found, count = np.unique(ids, return_counts=True)
    total = 1 << PRECISION
    if len(found) > total:
        raise ValueError(f"{len(found)} distinct ids don't fit a table of {total}")
    frequency = np.maximum(1, count * total // max(count.sum(), 1))
    excess = int(frequency.sum()) - total
    order = np.argsort(-frequency, kind="stable")
    if excess < 0 and len(order):
        frequency[order[0]] -= excess
    elif excess > 0:
        spare = np.cumsum(frequency[order] - 1)
        taken = np.diff(np.minimum(spare, excess), prepend=0)
        frequency[order] -= taken
    return _table(found, frequency)


def _table(ids: np.ndarray, frequency: np.ndarray) -> FrequencyTable:
    frequency = frequency.astype(np.uint64)
    return FrequencyTable(ids.astype(np.uint32), frequency, np.cumsum(frequency) - frequency)


def table_from_bytes(data: bytes) -> FrequencyTable:
    return _table(*np.frombuffer(zlib.decompress(data), "<u4").reshape(2, -1))


def encode_block(ids: np.ndarray, table: FrequencyTable) -> Block:
    """Code at least one id; all of them must be in the table."""
    lanes = min(LANES, len(ids))
    steps = -(-len(ids) // lanes)
    symbols = np.searchsorted(table.ids, np.append(ids, np.repeat(ids[-1:], steps * lanes - len(ids)))).reshape(steps, lanes)
    state = np.full(lanes, LOWEST, np.uint64)
    chunks, states, written, passed = [], [], [], 0
    for step in range(steps - 1, -1, -1):
        frequency, begin = table.frequency[symbols[step]], table.begin[symbols[step]]
        full = state >= frequency << np.uint64(63 - PRECISION)
        chunks.append(state[full].astype(np.uint32))
        passed += len(chunks[-1])
        state[full] >>= np.uint64(32)
        turns = state // frequency
        state = (turns << np.uint64(PRECISION)) + (state - turns * frequency) + begin
        if step % CHECKPOINT == 0:
            states.append(state.copy())
            written.append(passed)
    return Block(len(ids), zlib.crc32(ids.astype("<u4").tobytes()), lanes, np.stack(states[::-1]).astype("<u8").tobytes(),
                 [passed - w for w in reversed(written)], np.concatenate(chunks[::-1]).astype("<u4").tobytes())


def decode_part(block: Block, table: FrequencyTable, slots: np.ndarray, part: int) -> np.ndarray:
    """The ids from one checkpoint to the next. ``slots`` gives the symbol of each frequency slot."""
    state = np.frombuffer(block.states, "<u8").reshape(-1, block.lanes)[part].astype(np.uint64)
    words, at = np.frombuffer(block.words, "<u4"), block.offsets[part]
    steps = min(CHECKPOINT, -(-block.count // block.lanes) - part * CHECKPOINT)
    symbols = np.empty((steps, block.lanes), slots.dtype)
    for step in range(steps):
        slot = state & np.uint64((1 << PRECISION) - 1)
        symbols[step] = slots[slot]
        state = (table.frequency[symbols[step]] * (state >> np.uint64(PRECISION))) + slot - table.begin[symbols[step]]
        low = np.flatnonzero(state < LOWEST)
        state[low] = (state[low] << np.uint64(32)) | words[at:at + len(low)]
        at += len(low)
    return table.ids[symbols.ravel()[:block.count - part * CHECKPOINT * block.lanes]]


def decode_block(block: Block, table: FrequencyTable, slots: np.ndarray) -> np.ndarray:
    """All ids of a block; raises ValueError if they don't match its checksum."""
    ids = np.concatenate([decode_part(block, table, slots, part) for part in range(len(block.offsets))])
    if zlib.crc32(ids.astype("<u4").tobytes()) != block.crc32:
        raise ValueError("a block of token ids is damaged: its checksum does not match")
    return ids


def slot_symbols(table: FrequencyTable) -> np.ndarray:
    return np.repeat(np.arange(len(table.ids), dtype=np.int32), table.frequency.astype(np.int64))
