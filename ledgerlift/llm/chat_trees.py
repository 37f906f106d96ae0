"""Conversations as training sequences that hold shared beginnings once.

Conversations are sorted by their turns, so those with the same beginning follow each other. A
sequence is then a depth-first walk through their prefix tree: each turn is a node whose tokens
appear once, with the position they have in the conversation and the intervals of the sequence
(the turn's ancestors and itself) that they may attend to.

A turn reads ``<|im_start|>role``, a line break, the text, ``<|im_end|>`` and a line break. In roles and
texts every ``<|`` gets a backslash between its characters, which reading takes out again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.encoding import byte_characters, encoder

SEQUENCE_TOKENS = 8_192
TURN = re.compile(r"<\|im_start\|>([^\n]*)\n(.*?)<\|im_end\|>\n", re.DOTALL)
NODE = ("struct<parent:int,begin:int,end:int,position:int,loss_begin:int,loss_end:int,"
        "attends:array<struct<begin:int,end:int>>>")
TREES = f"sequence_id long, tokens array<int>, nodes array<{NODE}>, conversations array<struct<conv_id:long,node:int>>"
INTERVAL = pa.struct([("begin", pa.int32()), ("end", pa.int32())])
TREE_TYPES = pa.schema([
    ("sequence_id", pa.int64()), ("tokens", pa.list_(pa.int32())),
    ("nodes", pa.list_(pa.struct([(n, pa.int32()) for n in ("parent", "begin", "end", "position", "loss_begin", "loss_end")]
                                 + [("attends", pa.list_(INTERVAL))]))),
    ("conversations", pa.list_(pa.struct([("conv_id", pa.int64()), ("node", pa.int32())])))])


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n"))


def unescape_role(role: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(role))


class Sequence:
    """One sequence under construction: its tokens, nodes, and the turns of the last conversation."""

    def __init__(self) -> None:
        self.tokens, self.length, self.nodes, self.conversations = [], 0, [], []
        self.path: list[tuple[tuple[str, str], int]] = []

    def shared(self, turns: list[tuple[str, str]]) -> int:
        """How many first turns the last conversation has in common with this one."""
        count = 0
        for turn, (other, _) in zip(turns, self.path):
            if turn != other:
                break
            count += 1
        return count

    def add(self, conv_id: int, turns: list[tuple[str, str]], encoded: dict[tuple[str, str], list[np.ndarray]]) -> None:
        del self.path[self.shared(turns):]
        for turn in turns[len(self.path):]:
            parent = self.path[-1][1] if self.path else -1
            before = self.nodes[parent] if self.path else {"attends": [], "position": 0, "begin": 0, "end": 0}
            head, body, foot = encoded[turn]
            begin = self.length
            end = begin + len(head) + len(body) + len(foot)
            attends = [dict(a) for a in before["attends"]]
            if attends and attends[-1]["end"] == begin:
                attends[-1]["end"] = end
            else:
                attends.append({"begin": begin, "end": end})
            learned = begin + len(head) if turn[0] == "assistant" else end
            self.nodes.append({"parent": parent, "begin": begin, "end": end, "attends": attends,
                               "position": before["position"] + before["end"] - before["begin"],
                               "loss_begin": learned, "loss_end": learned + len(body) if turn[0] == "assistant" else end})
            self.tokens += [head, body, foot]
            self.length = end
            self.path.append((turn, len(self.nodes) - 1))
        self.conversations.append({"conv_id": conv_id, "node": self.path[-1][1]})

    def row(self, sequence_id: int) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([{
            "sequence_id": sequence_id, "tokens": np.concatenate(self.tokens).astype(np.int32), "nodes": self.nodes,
            "conversations": self.conversations}], TREE_TYPES)


def format_conversations(turns: DataFrame, tokenizer: str, most: int = SEQUENCE_TOKENS) -> DataFrame:
    """Sequences of up to ``most`` tokens (more only for a single longer conversation).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; null roles and texts count as empty. The loss
    covers the texts of ``assistant`` turns. ``tokenizer`` is a byte-level one. Conversations with the same
    beginning may be spread over several sequences, each of which then holds that beginning.
    """
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, number, sequence = encoder(tokenizer).encode, TaskContext.get().partitionId() << 32, Sequence()
        for batch in batches:
            rows = [(r["conv_id"], [(t["role"], t["text"]) for t in r["turns"]]) for r in batch.to_pylist()]
            distinct = list(dict.fromkeys(t for _, turns in rows for t in turns))
            parts = [p for role, text in distinct for p in (f"<|im_start|>{escape_role(role)}\n", escape(text), "<|im_end|>\n")]
            ids, at = encode(pa.array(parts, pa.string()))
            encoded = {t: [ids[at[k]:at[k + 1]] for k in range(3 * i, 3 * i + 3)] for i, t in enumerate(distinct)}
            for conv_id, own in rows:
                new = sum(len(p) for t in own[sequence.shared(own):] for p in encoded[t])
                if sequence.nodes and sequence.length + new > most:
                    yield sequence.row(number)
                    number, sequence = number + 1, Sequence()
                sequence.add(conv_id, own, encoded)
        if sequence.nodes:
            yield sequence.row(number)

    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    conversations = turns.groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    ordered = conversations.withColumn("path", path).repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    return ordered.select("conv_id", "turns").mapInArrow(build, TREES)


def read_conversations(trees: DataFrame, tokenizer: str) -> DataFrame:
    """The conversations in the sequences: ``conv_id``, ``formatted``, ``turns`` and the ``learned`` texts.

    Each is put together from the tokens that its last turn may attend to.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = {character: byte for byte, character in byte_characters().items()}
        model = encoder(tokenizer).tokenizer
        pieces = {i: bytes(values[c] for c in t) for t, i in model.get_vocab(with_added_tokens=False).items() if all(c in values for c in t)}
        schema = pa.schema([("conv_id", pa.int64()), ("formatted", pa.string()),
                            ("turns", pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))), ("learned", pa.list_(pa.string()))])

        def text(tokens: list[int]) -> str:
            return b"".join(map(pieces.__getitem__, tokens)).decode()

        for batch in batches:
            for i in range(len(batch)):
                row = batch.slice(i, 1).to_pylist()[0]
                tokens, nodes, found, out = row["tokens"], row["nodes"], {}, []
                for conversation in row["conversations"]:
                    leaf = conversation["node"]
                    if leaf not in found:
                        formatted = "".join(text(tokens[a["begin"]:a["end"]]) for a in nodes[leaf]["attends"])
                        learned, node = [], leaf
                        while node >= 0:
                            if nodes[node]["loss_begin"] < nodes[node]["end"]:
                                learned.append(unescape(text(tokens[nodes[node]["loss_begin"]:nodes[node]["loss_end"]])))
                            node = nodes[node]["parent"]
                        turns = [{"role": unescape_role(r), "text": unescape(t)} for r, t in TURN.findall(formatted)]
                        found[leaf] = {"formatted": formatted, "turns": turns, "learned": learned[::-1]}
                    out.append({"conv_id": conversation["conv_id"]} | found[leaf])
                yield pa.RecordBatch.from_pylist(out, schema)

    return trees.mapInArrow(read, "conv_id long, formatted string, turns array<struct<role:string,text:string>>, learned array<string>")
