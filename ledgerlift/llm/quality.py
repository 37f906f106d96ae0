"""Quality of whole texts, judged by boosted trees over statistics of their characters and words.

Texts are read once for their statistics, a short row of numbers each. Both the training sample and
the scores come from those rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.boosted_trees import BoostedTrees, chances, fit
from ledgerlift.llm.encoding import text_slices

# Labelled texts that the trees are fitted to.
TRAINING_TEXTS = 50_000
# Kinds of bytes, and how many bytes make a passage; a text may be sound but for one passage.
UPPER, DIGIT, SPACE, BREAK, STOP, SYMBOL = range(1, 7)
PASSAGE = 256
SLICE = 4 << 20


def _kinds() -> np.ndarray:
    kinds = np.zeros(256, np.uint8)
    kinds[[*range(0x21, 0x30), *range(0x3A, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x7F)]] = SYMBOL
    for members, kind in (("ABCDEFGHIJKLMNOPQRSTUVWXYZ", UPPER), ("0123456789", DIGIT), (" \t", SPACE), ("\n\v\f\r", BREAK), (".,", STOP)):
        kinds[list(members.encode())] = kind
    return kinds


KINDS = _kinds()


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of numbers per text: length, share of each kind of byte in the text and at most in a passage,
    lengths of words and lines, and the share of words that are new."""
    data, length = "".join(texts.to_pylist()).encode(), pc.binary_length(texts).to_numpy(zero_copy_only=False).astype(np.int64)
    out = np.zeros((len(texts), 16))
    filled = np.flatnonzero(length)
    if not len(filled):
        return out
    size = length[filled]
    kinds = KINDS[np.frombuffer(data, np.uint8)]
    begin, passages = np.cumsum(size) - size, -(-size // PASSAGE)
    first = np.cumsum(passages) - passages
    start = np.repeat(begin, passages) + PASSAGE * (np.arange(passages.sum()) - np.repeat(first, passages))
    columns = [np.log1p(size)]
    for kind in range(1, 7):
        counts = np.add.reduceat(kinds == kind, start, dtype=np.int64)
        columns += [np.add.reduceat(counts, first) / size, np.maximum.reduceat(counts, first) / np.minimum(size, PASSAGE)]
    columns += [size / (1 + columns[5] * size), size / (1 + columns[7] * size)]
    words = pc.split_pattern(texts.take(pa.array(filled)), " ")
    codes = words.flatten().dictionary_encode().indices.to_numpy().astype(np.int64)
    count = pc.list_value_length(words).to_numpy(zero_copy_only=False).astype(np.int64)
    distinct = np.unique(np.repeat(np.arange(len(filled)), count) * (codes.max() + 1) + codes) // (codes.max() + 1)
    out[filled] = np.stack([*columns, np.bincount(distinct, minlength=len(filled)) / count], axis=1)
    return out


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with ``statistics`` of its ``text`` in place of the text; a null text counts as empty.

    A column of ``docs`` with that name is replaced.
    """
    docs = docs.drop("statistics")
    kept = [name for name in docs.columns if name != "text"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, "text", SLICE):
                numbers = pa.FixedSizeListArray.from_arrays(pa.array(statistics(texts).ravel()), 16).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*(part.column(name) for name in kept), numbers], [*kept, "statistics"])

    schema = "".join(f"`{n}` {t}, " for n, t in docs.dtypes if n != "text")
    return docs.mapInArrow(measure, f"{schema}statistics array<double>")


def fit_quality(labelled: DataFrame, most: int = TRAINING_TEXTS) -> BoostedTrees | None:
    """Trees fitted to at most ``most`` rows of ``statistics`` and ``quality`` (0 or 1), chosen by a hash.

    Texts with the same statistics and label, copies above all, count once. Rows without a label are left out; without any
    labelled row there is no model.
    """
    sample = (labelled.where(F.col("quality").isin(0, 1)).select(F.col("quality").cast("int").alias("quality"), "statistics",
                                                                 F.xxhash64("statistics").alias("order"))
              .dropDuplicates(["order", "quality"]).orderBy("order", "quality").limit(most).toArrow())
    if not len(sample):
        return None
    values = sample.column("statistics").combine_chunks().flatten().to_numpy().reshape(len(sample), -1)
    return fit(values, sample.column("quality").to_numpy().astype(float))


def score_quality(measured: DataFrame, model: BoostedTrees | None) -> DataFrame:
    """``measured`` with ``score``, the chance that a text is good, in place of its ``statistics``.

    Without a model every text scores 0.5. A column named ``score`` is replaced.
    """
    measured = measured.drop("score")
    if model is None:
        return measured.drop("statistics").withColumn("score", F.lit(0.5))
    kept = [name for name in measured.columns if name != "statistics"]

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("statistics").flatten().to_numpy().reshape(len(batch), -1)
            yield pa.RecordBatch.from_arrays([*(batch.column(name) for name in kept), pa.array(chances(model, values))], [*kept, "score"])

    schema = "".join(f"`{n}` {t}, " for n, t in measured.dtypes if n != "statistics")
    return measured.mapInArrow(score, f"{schema}score double")
