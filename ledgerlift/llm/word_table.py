"""BPE ids by way of tables of distinct words, and back to text through the table of pieces.

Spark cuts the documents into blocks. In each block the texts are split into words, each distinct
word is encoded once, and its ids take the word's place wherever it stands. Blocks share nothing, so
no word or text has to travel between executors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.encoding import encoder, text_slices

# Bytes of text, or of ids, that a task works on at once. Encoding and decoding run side by side.
SLICE = 4 << 20


def encode_documents(docs: DataFrame, tokenizer: str) -> DataFrame:
    """``doc_id`` and ``ids`` of every whole text, as little-endian unsigned 32-bit integers.

    They are those of ``Tokenizer.encode(text, add_special_tokens=False)``. A null text counts as empty and
    has no ids; an empty table gives no rows.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, "text", SLICE):
                ids, at = encoder(tokenizer).encode(texts)
                ends = pa.py_buffer((at * 4).astype(np.int32))
                raw = pa.Array.from_buffers(pa.binary(), len(texts), [None, ends, pa.py_buffer(ids.astype("<u4"))])
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), raw], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_documents(encoded: DataFrame, tokenizer: str) -> DataFrame:
    """``encoded`` with ``text``: each id joined with its piece of the vocabulary, in order.

    The vocabulary has one row per id and is sent to every task. Pieces are joined by spaces, which
    is how a tokenizer without a decoder of its own puts them together.
    """
    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = encoder(tokenizer).tokenizer
        pieces = pa.array([model.id_to_token(i) for i in range(max(model.get_vocab().values()) + 1)], pa.string())
        for batch in batches:
            for part, raw in text_slices(batch, "ids", SLICE):
                at = np.concatenate([[0], np.cumsum(pc.binary_length(raw).to_numpy())]).astype(np.int32) // 4
                ids = np.frombuffer(b"".join(raw.to_pylist()), "<u4")
                lists = pa.ListArray.from_arrays(pa.array(at), pieces.take(pa.array(ids)))
                yield pa.RecordBatch.from_arrays([*part.columns, pc.binary_join(lists, " ")], [*part.schema.names, "text"])

    return encoded.mapInArrow(decode, ", ".join(f"`{n}` {t}" for n, t in encoded.dtypes) + ", text string")
