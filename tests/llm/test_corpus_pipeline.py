"""The corpus pipeline end to end."""

from __future__ import annotations

import corpus_pipeline
from marketlake.llm.queries import document_exact_duplicates
from marketlake.sources.tables import read_table


def test_stages_keep_columns_and_act(spark, small):
    docs = read_table(spark, small, "documents")
    sizes = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, small)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        docs = docs.checkpoint()
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] >= sizes[2] > sizes[3] >= sizes[4] > 0
    # Good labelled documents stay unless a copy stands for them or they are short.
    good = read_table(spark, small, "labels").where("quality = 1").join(document_exact_duplicates(spark, small).where("kept"), "doc_id")
    good = good.join(read_table(spark, small, "documents").where("size(split(text, ' ')) > 80"), "doc_id")
    kept = good.join(docs.select("doc_id"), "doc_id", "left_semi").count()
    assert kept > 0.95 * good.count()


def test_run(spark, tiny):
    packed = corpus_pipeline.run(spark, tiny)
    assert packed.count() > 0
    assert packed.where("offset + length > 2048").count() == 0


def test_stages_accept_odd_and_missing_rows(spark, tiny):
    rows = [(1, None, None, None, None, "x"), (None, "a b", "en", "h", 3, "x"), (2, "a b", "en", "h", 3, "x"), (2, "a b", "en", "h", 3, "x")]
    schema = "doc_id long, text string, lang string, source string, n_chars long, digest string"
    for part in (rows, []):
        for _, stage in corpus_pipeline.STAGES:
            assert stage(spark, spark.createDataFrame(part, schema), tiny).count() <= len(part)
