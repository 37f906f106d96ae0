"""Prefix trees and repairs of conversations against brute force. All conversations are made up."""

from __future__ import annotations

import hashlib
import heapq
import random

from ledgerlift.llm.conversations import gathered
from ledgerlift.llm.prefix_trie import prefix_trie
from ledgerlift.llm.turn_repair import audit_of, repair_conversations

TURNS = "conv_id long, turns array<struct<turn:long,role:string,text:string>>, node string"


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "assistant", None, "x"), (1, None, None, "first", "x"), (1, 1, "user", "b", "x"), (1, 1, "user", "a", "x"), (1, 1, "user", "a", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, turns string")
    assert [tuple(t) for t in gathered(table).first().turns] == [
        (None, "", "first"), (1, "user", "a"), (1, "user", "a"), (1, "user", "b"), (2, "assistant", "")]
    assert gathered(table.limit(0)).count() == 0


def trie(talks):
    """What ``prefix_trie`` should return, found by walking down from each beginning."""
    begins = {turns[:d] for turns in talks.values() for d in range(len(turns) + 1)}
    members = {b: [c for c, turns in talks.items() if turns[:len(b)] == b] for b in begins}
    rows = []
    for b in begins:
        below = [x for x in begins if x[:len(b)] == b]
        parents = {x[:-1] for x in begins if x}
        ends = ",".join(str(c) for c in sorted(members[b]) if len(talks[c]) == len(b))
        rows.append((min(members[b]), len(b), min(members[b[:-1]]) if b else None, len(members[b]), sum(x[:-1] == b for x in begins if x),
                     sum(x not in parents for x in below), sum((len(members[x]) - 1) * len(x[-1][1]) for x in below if x),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def test_prefix_trie(spark, monkeypatch):
    monkeypatch.setattr("ledgerlift.llm.prefix_trie.ID_RANGE", 7)
    draw = random.Random(4)
    said = [("user", "hi"), ("user", "h"), ("assistant", "é😀 " * 9), ("", ""), ("userh", "i")]
    talks = {c: tuple(draw.choice(said[:2 + d % 4]) for d in range(draw.randrange(6))) for c in range(0, 400, 3)}
    talks |= {1000 + c: (said[0], said[2]) for c in range(50)}
    rows = [(c, [(n, role or None, text or None) for n, (role, text) in enumerate(turns)] or None, "clash") for c, turns in talks.items()]
    table = spark.createDataFrame(rows, TURNS)
    assert sorted((tuple(r) for r in prefix_trie(table).collect()), key=str) == trie(talks)
    assert prefix_trie(table.limit(0)).count() == 0


def cheapest_audit(kinds):
    """Search all edits in order of cost, then of their letters."""
    after, inserted = {"": "su", "s": "u", "u": "a", "a": "u"}, {"": "u", "s": "u", "u": "a", "a": "u"}
    open_ways, done = [(0, "", 0, "")], set()
    while True:
        cost, audit, row, state = heapq.heappop(open_ways)
        if row == len(kinds) and state in ("", "a"):
            return audit
        if (row, state) in done:
            continue
        done.add((row, state))
        heapq.heappush(open_ways, (cost + 2, audit + "I", row, inserted[state]))
        if row < len(kinds):
            initial, fault = kinds[row][0], kinds[row][1:]
            heapq.heappush(open_ways, (cost + 3, audit + "D", row + 1, state))
            if fault != "-":
                heapq.heappush(open_ways, (cost + 2 + (fault == "~"), audit + "R", row + 1, inserted[state]))
                if initial in after[state]:
                    heapq.heappush(open_ways, (cost + (fault == "~"), audit + "K", row + 1, initial))


def test_repairs_are_the_cheapest_and_first_by_letters():
    draw = random.Random(2)
    for _ in range(3000):
        kinds = tuple(draw.choice("suax-~") + draw.choice(["", "", "~", "-"]) for _ in range(draw.randrange(10)))
        assert audit_of(kinds) == cheapest_audit(kinds)


def test_repaired_conversations(spark):
    talks = {
        1: [(0, "system", "Be brief."), (1, "user", "Hi!"), (2, "assistant", "Hello.")],
        2: [(0, "user", "Hi!"), (0, "user", "Hi!"), (3, "assistant", "no end"), (4, None, None)],
        3: [], 4: None, 5: [(None, "user", " \t"), (None, "tool", "Done.")],
        6: [(n, "user" if n % 2 == 0 else "assistant", f"Number {n}.") for n in range(3000)]}
    table = spark.createDataFrame([(c, t, "clash") for c, t in talks.items()], TURNS)
    found = {r.conv_id: r for r in repair_conversations(table).collect()}
    assert len(found) == len(talks)
    faults = {c: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for c, r in found.items()}
    assert faults[1] == (0, 0, 0, 0, 0, 0, "KKK")
    assert faults[2] == (2, 1, 1, 1, 2, 7, "KDKD")
    assert [tuple(t) for t in found[2].repaired] == [("user", "Hi!"), ("assistant", "no end")]
    assert faults[3] == faults[4] == (0, 0, 0, 0, 0, 0, "") and found[3].repaired == []
    assert faults[5] == (0, 1, 0, 0, 1, 6, "DD")
    assert faults[6] == (0, 0, 0, 0, 0, 0, "K" * 3000)
    assert repair_conversations(table.limit(0)).count() == 0
