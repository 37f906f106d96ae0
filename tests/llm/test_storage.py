"""Working tables go once the result that was made from them is written."""

from __future__ import annotations

from pathlib import Path

import pytest

from ledgerlift.llm import storage
from ledgerlift.llm.components import components
from ledgerlift.llm.storage import stored, stored_alone


@pytest.fixture
def folders(monkeypatch, tmp_path):
    monkeypatch.setattr(storage, "new_run_folder", lambda spark, name: f"{tmp_path}/{name}-{len(list(tmp_path.iterdir()))}")
    return lambda: sorted(p.name.rpartition("-")[0] for p in Path(tmp_path).iterdir())


def test_only_the_result_stays(spark, folders):
    before = stored(spark.range(5), "before")

    def inner():
        return stored(before.where("id > 1"), "inner").where("id > 2")

    def outer():
        return stored_alone(inner, "half").unionByName(stored(before, "other"))

    assert sorted(r.id for r in stored_alone(outer, "result").collect()) == [0, 1, 2, 3, 3, 4, 4]
    assert folders() == ["before", "result"]


def test_a_failure_leaves_nothing(spark, folders):
    def broken():
        stored(spark.range(3), "first")
        raise ValueError("made up for this test")

    with pytest.raises(ValueError):
        stored_alone(broken, "result")
    assert folders() == []
    stored(spark.range(1), "later")
    assert folders() == ["later"]


def test_components_keep_one_table(spark, folders):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(50, 60)], "a long, b long")
    assert {tuple(r) for r in components(links).collect()} == {(i, 1) for i in range(1, 41)} | {(50, 50), (60, 50)}
    assert folders() == ["node-roots"]
