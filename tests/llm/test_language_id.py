"""Character language models: proper probabilities, and held-out accuracy."""

from __future__ import annotations

import numpy as np

from marketlake.llm import language_id
from marketlake.llm.queries import document_languages
from marketlake.sources.tables import read_table


def test_probabilities_add_up():
    rng = np.random.default_rng(2)
    size = language_id.CLASSES
    counts = np.zeros((size, size, size))
    counts[tuple(rng.integers(0, 20, (3, 4000)))] = rng.integers(1, 9, 4000)
    for table in language_id.kneser_ney(counts)[:2]:
        assert np.allclose(table.sum(-1), 1)
        assert table.min() > 0


def test_trigrams_do_not_depend_on_the_batch():
    texts = ["Ab, c", "", "123 !?", "é", "İx"]
    owner, grams = language_id.trigrams(texts)
    for i, text in enumerate(texts):
        assert grams[owner == i].tolist() == language_id.trigrams([text])[1].tolist()
    # a, b, boundary, c, boundary
    assert (owner == 0).sum() == 5 and not (owner == 2).any()


def test_held_out_languages(spark, small):
    found = document_languages(spark, small)
    known = read_table(spark, small, "documents").select("doc_id", "lang")
    rows = found.join(known, "doc_id").where("held_out and lang is not null").collect()
    assert len(rows) > 100
    assert np.mean([r.lang_pred == r.lang for r in rows]) > 0.98
    assert all(0 <= r.score <= 1 for r in rows)


def test_odd_texts_and_rejection(spark, small):
    models = language_id.fit(read_table(spark, small, "documents"))
    found = models.identify([None, "", "12 !", "the and of that with", "zzxq qqxz " * 30, "the and of that with " * 30_000])
    assert found.language[:3].tolist() == ["und"] * 3 and found.score[:3].tolist() == [0.0] * 3
    assert found.language[3] == found.language[5] == "en"
    assert found.rejected.tolist() == [True, True, True, False, True, False]


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None), (2, None, "en")], "doc_id long, text string, lang string")
    models = language_id.fit(docs)
    assert models is None
    rows = docs.select(language_id.identified(docs, models).alias("f")).select("f.*").collect()
    assert {(r.language, r.score) for r in rows} == {("und", 0.0)}
