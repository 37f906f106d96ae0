"""Conversations put back into an order that a chat model can be trained on, by the cheapest edits.

A sound conversation is empty, or has an optional system turn and then pairs of a user and an assistant turn.
Reading it from the front, all that counts is the last turn kept: four states. The edits are found by
divide and conquer: the costs of reaching each state in the middle from the front, and of getting from there to
the end, tell where the best repair crosses the middle, and both halves are then repaired by themselves.
Only two vectors of four costs are held at a time, however long the conversation is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\v\f\r"
SENTENCE_ENDS = ".!?"
DELETE, INSERT, KEEP, REROLE = "DIKR"
COST = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
TRUNCATED_COST = 1
# States by the initial of the last turn, "" for none yet, with the initials that may come next.
FOLLOWS = {"": "su", "s": "u", "u": "a", "a": "u"}
ROLES = {"u": "user", "a": "assistant"}
# Inserted turns that complete a conversation from each state.
CLOSING = {"": "", "s": "II", "u": "I", "a": ""}
REMEMBERED_ROWS = 64
RESULT = ("conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
          "repaired array<struct<role:string,text:string>>")
TURN = pa.struct([("role", pa.string()), ("text", pa.string())])


def insertable(state: str) -> str:
    """The one initial that an inserted turn can have here; system turns are never inserted."""
    return FOLLOWS[state][-1]


@lru_cache(maxsize=None)
def steps(kind: str, state: str) -> dict[str, tuple[int, str]]:
    """Cost and letters of the best way from ``state`` over one row to every state, inserts before the row included.

    ``kind`` is the role's initial, then ``-`` for a row that has to go or ``~`` for a truncated one. Of
    equally cheap ways the first by letters counts.
    """
    found: dict[str, tuple[int, str]] = {}
    letters, at = "", state
    for _ in range(3):
        ways = [(at, DELETE, 0)]
        if "-" not in kind[1:]:
            worse = TRUNCATED_COST if "~" in kind[1:] else 0
            ways.append((insertable(at), REROLE, worse))
            if kind[0] in FOLLOWS[at]:
                ways.append((kind[0], KEEP, worse))
        for after, letter, worse in ways:
            way = (len(letters) * COST[INSERT] + COST[letter] + worse, letters + letter)
            found[after] = min(found.get(after, way), way)
        letters, at = letters + INSERT, insertable(at)
    return found


def forward(kinds: tuple[str, ...], start: str) -> dict[str, tuple[int, int]]:
    """Least cost of reaching each state after the rows, and the rank of its audit among those of the states.

    No audit over the same rows is the beginning of another, so what follows can't change their order.
    """
    best = {start: (0, 0)}
    for kind in kinds:
        reached: dict[str, tuple[int, int, str]] = {}
        for state, (cost, rank) in best.items():
            for after, (more, letters) in steps(kind, state).items():
                way = (cost + more, rank, letters)
                reached[after] = min(reached.get(after, way), way)
        order = sorted(reached, key=lambda s: reached[s][1:])
        best = {state: (reached[state][0], order.index(state)) for state in order}
    return best


def backward(kinds: tuple[str, ...], ends: dict[str, int]) -> dict[str, int]:
    """Least cost from each state before the rows to the end; ``ends`` has the costs after them."""
    for kind in reversed(kinds):
        before = {}
        for state in FOLLOWS:
            if ways := [more + ends[after] for after, (more, _) in steps(kind, state).items() if after in ends]:
                before[state] = min(ways)
        ends = before
    return ends


def repair(kinds: tuple[str, ...], start: str, ends: dict[str, int]) -> tuple[str, str]:
    """The cheapest audit from ``start`` over the rows, the first by letters if several are, and its last state."""
    if not kinds:
        return "", start
    if len(kinds) == 1:
        _, letters, after = min((cost + ends[after], letters, after) for after, (cost, letters) in steps(kinds[0], start).items()
                                if after in ends)
        return letters, after
    half = len(kinds) // 2
    front, back = forward(kinds[:half], start), backward(kinds[half:], ends)
    middle = min((s for s in front if s in back), key=lambda s: (front[s][0] + back[s], front[s][1]))
    first, _ = repair(kinds[:half], start, {middle: 0})
    second, last = repair(kinds[half:], middle, ends)
    return first + second, last


def audit_of(kinds: tuple[str, ...]) -> str:
    letters, last = repair(kinds, "", {state: len(closing) * COST[INSERT] for state, closing in CLOSING.items()})
    return letters + CLOSING[last]


# Most conversations share a few patterns of roles and faults.
known_audit = lru_cache(maxsize=100_000)(audit_of)


def repaired(turns: list[tuple[str, str]], audit: str) -> list[tuple[str, str]]:
    """``turns`` after the edits that the audit's letters name."""
    kept, state, rows = [], "", iter(turns)
    for letter in audit:
        if letter == INSERT:
            state = insertable(state)
            kept.append((ROLES[state], ""))
            continue
        role, text = next(rows)
        if letter == KEEP:
            state = role[0]
            kept.append((role, text))
        elif letter == REROLE:
            state = insertable(state)
            kept.append((ROLES[state], text))
    return kept


def examined(turns: list[tuple[int | None, str, str]]) -> dict:
    """Faults and repair of one conversation; of a row's faults the first counts: blank, duplicate, truncated."""
    kinds, seen, faults = [], set(), {"-b": 0, "-d": 0, "~": 0, "": 0}
    for _, role, text in turns:
        said = text.rstrip(SPACES)
        fault = "-b" if not said else "-d" if (role, text) in seen else "" if said[-1] in SENTENCE_ENDS else "~"
        seen.add((role, text))
        faults[fault] += 1
        kinds.append((role[:1] or " ") + fault[:1])
    numbers = {number for number, _, _ in turns if number is not None}
    initials = [role[:1] for _, role, _ in turns]
    audit = (known_audit if len(kinds) <= REMEMBERED_ROWS else audit_of)(tuple(kinds))
    edits = [letter for letter in audit if letter != INSERT]
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            "blank": faults["-b"], "duplicate": faults["-d"], "truncated": faults["~"],
            "illegal": sum(not a or not b or b not in FOLLOWS.get(a, "") for a, b in zip(initials, initials[1:])),
            "cost": (sum(map(COST.__getitem__, audit))
                     + TRUNCATED_COST * sum(kind[1:] == "~" and edit != DELETE for kind, edit in zip(kinds, edits))),
            "audit": audit, "repaired": [{"role": r, "text": t} for r, t in repaired([t[1:] for t in turns], audit)]}


def repair_conversations(conversations: DataFrame) -> DataFrame:
    """Faults of every conversation and its cheapest repair.

    ``conversations`` has ``conv_id`` and ``turns``, an ordered list of ``turn``, ``role`` and ``text``; null roles and texts count
    as empty, a null list as one without turns, and further columns are ignored. Blank and duplicate turns are
    deleted, others kept, given another role or deleted, and empty turns inserted where one is missing. ``audit`` has an
    initial per edit: (K)eep, (R)erole, (D)elete, (I)nsert; of equally cheap repairs the one with the first audit
    by ASCII is taken. Conversations without turns have no faults and stay empty; repeated rows are repaired each.
    """
    def examine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
        types = {name: pa.int64() for name in columns} | {"audit": pa.string(), "repaired": pa.list_(TURN)}
        for batch in batches:
            found = [examined([(t["turn"], t["role"] or "", t["text"] or "") for t in turns or []])
                     for turns in batch.column("turns").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("conv_id"), *(pa.array([f[name] for f in found], kind) for name, kind in types.items())],
                ["conv_id", *types])

    return conversations.select(F.col("conv_id").cast("long").alias("conv_id"), "turns").mapInArrow(examine, RESULT)
