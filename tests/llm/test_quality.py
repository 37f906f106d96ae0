"""Quality scores on held-out texts. All texts are made up."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa

from ledgerlift.llm.boosted_trees import chances, fit
from ledgerlift.llm.quality import fit_quality, score_quality, statistics, text_statistics


def test_trees_learn_what_no_single_column_tells():
    values = np.random.default_rng(3).random((4000, 3))
    labels = ((values[:, 0] > 0.5) ^ (values[:, 1] > 0.3)).astype(float)
    model = fit(values[:3000], labels[:3000])
    assert np.mean((chances(model, values[3000:]) >= 0.5) == labels[3000:]) > 0.95
    assert np.allclose(chances(fit(values, np.ones(4000)), values), 1, atol=0.01)


def test_statistics_are_those_of_each_text_alone():
    texts = ["", "One two two.\n", "é" * 700, "A" * 300 + "b" * 300, "$$ %% " * 90, "", "x"]
    together = statistics(pa.array(texts))
    assert np.isfinite(together).all() and not together[0].any()
    for i, text in enumerate(texts):
        assert np.array_equal(statistics(pa.array([text]))[0], together[i])
    assert together[3][1] == 0.5 and together[3][2] == 1  # half of all characters are capitals, in one passage all


def test_quality_of_held_out_texts(spark):
    draw = random.Random(1)

    def text(good):
        words = ["".join(draw.choices("abcdefg", k=draw.randrange(2, 9))) for _ in range(draw.randrange(20, 200))]
        if not good:
            words[5:15] = [w.upper() + draw.choice(["$$", "!!", "##"]) for w in words[5:15]]
        return " ".join(words) + "."

    rows = [(i, text(i % 4 > 0), int(i % 4 > 0), "clash") for i in range(800)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int, score string")
    measured = text_statistics(table)
    found = score_quality(measured.where("doc_id >= 600"), fit_quality(measured.where("doc_id < 600"))).collect()
    assert np.mean([(r.score >= 0.5) == bool(r.quality) for r in found]) > 0.95
    odd = spark.createDataFrame([(1, None, None, None), (1, "", 7, None), (None, "x" * 100_000, None, None)], table.schema)
    scored = score_quality(text_statistics(odd), fit_quality(measured)).collect()
    assert len(scored) == 3 and all(0 <= r.score <= 1 for r in scored)
    assert fit_quality(text_statistics(odd)) is None
    assert [r.score for r in score_quality(text_statistics(odd), None).collect()] == [0.5] * 3
    assert text_statistics(table.limit(0)).count() == 0
