"""The stages of the corpus pipeline, each by itself on small tables."""

from __future__ import annotations

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from ledgerlift.llm.encoding import default_tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, rows):
    return spark.createDataFrame([(i, text, lang, "web", len(text or "")) for i, text, lang in rows], SCHEMA)


def words(first, last):
    return " ".join(f"word{i}" for i in range(first, last))


def test_near_copies_from_80_percent_are_dropped(spark):
    # Of 96 shingles each, the second document shares 87 with the first (0.83), the third 83 with the fourth (0.76).
    docs = documents(spark, [(1, words(0, 100), "en"), (2, words(9, 109), "en"), (3, words(500, 600), "en"), (4, words(513, 613), "en")])
    assert sorted(r.doc_id for r in corpus_pipeline.without_near_copies(spark, docs, "").collect()) == [1, 3, 4]


def test_texts_stay_when_no_language_is_known(spark):
    docs = documents(spark, [(1, "some words", None), (2, None, None), (3, "12 + 34", None), (4, "é", None), (5, "", None)])
    assert sorted((r.doc_id, r.lang) for r in corpus_pipeline.in_a_language(spark, docs, "").collect()) == [(1, None), (4, None)]


def test_rows_with_repeated_ids_are_judged_by_themselves(spark):
    docs = documents(spark, [(1, "a b", "en"), (1, "a b", "en"), (5, "x y z", "en"), (5, "other", "en"), (2, "x y z", "en"), (7, "x  y z", "en")])
    left = corpus_pipeline.without_exact_copies(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.text) for r in left.collect()) == [(1, "a b"), (5, "other"), (7, "x  y z")]
    docs = documents(spark, [(5, words(0, 100), "en"), (5, "other", "en"), (2, words(1, 101), "en")])
    left = corpus_pipeline.without_near_copies(spark, docs, "").collect()
    assert sorted((r.doc_id, r.text) for r in left) == [(2, words(1, 101)), (5, "other")]


def test_credentials_are_masked_in_documents_that_stay(spark):
    # The password is made up for this test.
    docs = documents(spark, [(1, "é password: abcdefgh.", "en"), (2, None, "en"), (3, "plain", None)])
    left = corpus_pipeline.without_credentials(spark, docs, "")
    assert left.columns == docs.columns
    assert sorted((r.doc_id, r.text, r.n_chars) for r in left.collect()) == [(1, "é [assign]", 10), (2, None, None), (3, "plain", 5)]


def test_packed_ids_are_those_of_the_documents(spark):
    docs = documents(spark, [(1, words(0, 900), "en"), (2, "short text", "en"), (3, None, "en")])
    tokenizer = Tokenizer.from_str(default_tokenizer("word_bpe_49k.json"))
    found = {}
    for r in corpus_pipeline.packed(spark, docs, "").orderBy("doc_id", "piece").collect():
        assert len(r.ids) == r.length <= corpus_pipeline.SEQUENCE_TOKENS
        found.setdefault(r.doc_id, []).extend(r.ids)
    assert found == {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids + [0] for r in docs.collect()}


@pytest.mark.parametrize("rows,left", [([], []), (
    [(1, words(0, 60), "en"), (2, words(0, 60) + " ", "en"), (3, words(0, 59), "en"), (4, "1 2", "en"), (5, words(200, 230), None)], [2, 5])])
def test_whole_pipeline(spark, tmp_path, rows, left):
    documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert sorted({r.doc_id for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}) == left


def test_texts_go_to_python_in_small_batches(spark):
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    try:
        for given, used in (("10000", "2000"), ("0", "2000"), ("500", "500")):
            spark.conf.set(name, given)
            corpus_pipeline.use_small_batches(spark)
            assert spark.conf.get(name) == used
    finally:
        spark.conf.set(name, before)
