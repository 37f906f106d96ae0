"""Language identification of whole texts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlift.llm.encoding import text_slices
from ledgerlift.llm.language_model import WINDOW, LanguageModel, probabilities, train, windows

UNKNOWN = "und"
# Labelled texts that the network is fitted to, and how much of each: one passage from anywhere
# in the text.
TRAINING_TEXTS = 8_000
PASSAGE = 2 * WINDOW
SLICE = 4 << 20


def _windows(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    encoded = pc.utf8_lower(texts).cast(pa.binary()).cast(pa.large_binary())
    at = np.frombuffer(encoded.buffers()[1], np.int64)[encoded.offset:encoded.offset + len(encoded) + 1]
    data = encoded.buffers()[2]
    return windows(np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8), at)


def fit_languages(labelled: DataFrame, most: int = TRAINING_TEXTS) -> LanguageModel | None:
    """Train on at most ``most`` rows of ``text`` and ``lang``, chosen by a hash of the text.

    Copies of a text with the same language count once. Rows without text or language are left out. Without any labelled row there is no model.
    """
    start = F.pmod(F.xxhash64("text"), F.greatest(F.length("text") - PASSAGE, F.lit(0)) + 1) + 1
    sample = (labelled.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
              .select("lang", F.substring("text", start.cast("int"), F.lit(PASSAGE)).alias("text"), F.xxhash64("text").alias("order"))
              .distinct().orderBy("order", "lang").limit(most).toArrow())
    if not len(sample):
        return None
    labels = sorted(set(sample.column("lang").to_pylist()))
    rows, owner = map(np.concatenate, zip(*_windows(sample.column("text").combine_chunks())))
    targets = np.array([labels.index(x) for x in sample.column("lang").to_pylist()])[owner]
    return train(rows, targets, labels)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score``, the mean probability over all windows of the text.

    Texts that are null or hold no letter are ``und`` with score 0, and so is every text if
    there is no model. Columns of ``docs`` with these two names are replaced.
    """
    docs = docs.drop("lang_pred", "score")
    labels = pa.array([*(model.labels if model else []), UNKNOWN])

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, texts in text_slices(batch, "text", SLICE):
                total = np.zeros((len(texts), len(labels) - 1))
                count = np.zeros(len(texts))
                for rows, owner in _windows(texts) if model else ():
                    np.add.at(total, owner, probabilities(model, rows))
                    np.add.at(count, owner, 1)
                total /= np.maximum(count, 1)[:, None]
                letters = pc.match_substring_regex(texts, r"\p{L}").to_numpy(zero_copy_only=False) & bool(model)
                best = total.argmax(axis=1) if model else np.zeros(len(texts), int)
                score = total[np.arange(len(texts)), best] if model else np.zeros(len(texts))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns, labels.take(pa.array(np.where(letters, best, len(labels) - 1))),
                     pa.array(np.where(letters, np.clip(score, 0, 1), 0.0))], [*part.schema.names, "lang_pred", "score"])

    schema = ", ".join(f"`{n}` {t}" for n, t in docs.dtypes)
    return docs.mapInArrow(predict, f"{schema}, lang_pred string, score double")
