"""Binary fuse filters: static sets of 64-bit keys in about nine bits a key.

A key is in the set if the fingerprints in its three slots combine to its own; of keys that
are not, one in 256 passes. Building peels the keys off in rounds, each round taking all keys
that are alone in one of their slots, and then fills the slots in the opposite order.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np


class FuseFilter(NamedTuple):
    seed: int
    segment: int
    segments: int
    slots: bytes


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    mixed = keys + np.uint64(seed)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(33))


def _slots(mixed: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """The three slots of each key, in neighbouring segments."""
    first = ((mixed >> np.uint64(32)) * np.uint64(segment * segments)) >> np.uint64(32)
    inside = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ ((mixed >> np.uint64(18)) & inside)
    third = (first + np.uint64(2 * segment)) ^ (mixed & inside)
    return np.stack([first, second, third]).astype(np.int64)


def _fingerprints(mixed: np.ndarray) -> np.ndarray:
    return (mixed ^ (mixed >> np.uint64(32))).astype(np.uint8)


def build(keys: np.ndarray) -> FuseFilter:
    keys = np.unique(keys)
    n = max(len(keys), 2)
    segment = 1 << min(18, int(math.log(n) / math.log(3.33) + 2.25))
    capacity = n * max(1.125, 0.875 + 0.25 * math.log(1e6) / math.log(n))
    segments = max(1, math.ceil(capacity / segment) - 2)
    seed = 0
    while True:
        seed += 1
        mixed = _mixed(keys, seed * 0x9E3779B97F4A7C15 % (1 << 64))
        slots = _slots(mixed, segment, segments)
        rounds = _peel(slots, (segments + 2) * segment)
        if rounds is not None:
            break
        if seed % 20 == 0:
            segments += 1
    table, prints = np.zeros((segments + 2) * segment, np.uint8), _fingerprints(mixed)
    for members, alone in reversed(rounds):
        own = slots[:, members]
        table[alone] = 0
        table[alone] = prints[members] ^ table[own[0]] ^ table[own[1]] ^ table[own[2]]
    return FuseFilter(seed * 0x9E3779B97F4A7C15 % (1 << 64), segment, segments, table.tobytes())


def _peel(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of (keys, the slot where each was alone), or None if some keys can't be peeled."""
    count = np.bincount(slots.ravel(), minlength=size)
    held = np.zeros(size, np.int64)  # the sum of the keys in a slot: of a single one, itself
    for row in slots:
        np.add.at(held, row, np.arange(slots.shape[1]))
    alone, left, rounds = np.flatnonzero(count == 1), slots.shape[1], []
    while len(alone):
        members, first = np.unique(held[alone], return_index=True)
        rounds.append((members, alone[first]))
        left -= len(members)
        touched = slots[:, members]
        np.subtract.at(count, touched.ravel(), 1)
        np.subtract.at(held, touched.ravel(), np.tile(members, 3))
        touched = np.unique(touched)
        alone = touched[count[touched] == 1]
    return rounds if left == 0 else None


def contains(fuse: FuseFilter, keys: np.ndarray) -> np.ndarray:
    """Which keys may be in the set; never False for one that is."""
    mixed, table = _mixed(keys, fuse.seed), np.frombuffer(fuse.slots, np.uint8)
    first, second, third = _slots(mixed, fuse.segment, fuse.segments)
    return (table[first] ^ table[second] ^ table[third]) == _fingerprints(mixed)
