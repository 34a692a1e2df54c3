"""Quality rules against brute force, and the classifier on held-out labels.
Small texts are made up."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlake.llm import quality_classifier, quality_rules
from marketlake.llm.common import attach, mark_members
from marketlake.llm.queries import document_quality_scores
from marketlake.sources.tables import read_table


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    windows = Counter(tuple(words[i : i + 3]) for i in range(len(words) - 2))
    repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in range(3)}
    again = sum(line in lines[:i] for i, line in enumerate(lines))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), again, len(lines), len(repeated)


@pytest.mark.parametrize(
    "text",
    [None, "", " \n\n", "a b c a b c", "a a a a", "x\n x\nx\n\nx\r\nx\r", "é ü # $$ <b> |", "a b c d a b c x b c d " * 9, "one\x85two\x1cthree"],
)
def test_measures(text):
    assert quality_rules.measure_text(text) == plain_measures(text)


def hosted(spark):
    good = " ".join(f"word{i}" for i in range(60))
    rows = [(i, good, "fine", 1) for i in range(40)] + [(100 + i, "too short", "poor", 1) for i in range(60)]
    rows += [(200, good, "poor", 1), (201, good, None, 1), (202, None, None, 1), (203, good + " #" * 100, "fine", 1), (204, good + " #" * 20, "fine", 1), (300, "short", "rare", 1)]
    return spark.createDataFrame(rows + [(301, good, "rare", 1), (0, good, "fine", 1)], "doc_id long, text string, source string, host long")


def test_host_verdicts(spark):
    docs = hosted(spark)
    judged = {r.doc_id: r for r in quality_rules.judge_documents(docs).collect()}
    assert judged[0].kept and judged[201].kept and judged[301].kept
    assert judged[200].host_rejected and not judged[200].base_failed and not judged[200].kept
    assert not judged[203].kept and not judged[203].host_rejected
    assert judged[202].base_failed and judged[202].n_words == 0
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter([i for i in range(40)] + [0, 201, 204, 301])
    assert quality_rules.judge_documents(docs.limit(0)).count() == 0
    assert quality_rules.keep_good_documents(docs.limit(0)).count() == 0


def plain_verdicts(docs):
    """(doc_id, kept) by host rates in plain Python, with and without them."""
    measured = [(i, host or "", plain_measures(text)) for i, text, host in docs]
    base = lambda m: m[0] < 50 or 100 * m[5] > 50 * m[0]
    hosts = {}
    for _, host, m in measured:
        hosts.setdefault(host, []).append(base(m) or m[2] > 0.1 * m[0] or m[3] > 0.3 * m[4])
    mean = sum(map(sum, hosts.values())) / len(measured)
    rates = [sum(found) / len(found) for found in hosts.values()]
    noise = mean * (1 - mean) * sum(1 / len(found) for found in hosts.values()) / len(hosts)
    between = max(np.var(rates) - noise, mean * (1 - mean) * 1e-4)
    strength = max(mean * (1 - mean) / between - 1, 1)
    shrunk = {host: (sum(found) + mean * strength) / (len(found) + strength) for host, found in hosts.items()}
    alone = {i: not base(m) and m[2] <= 0.5 * m[0] for i, _, m in measured}
    kept = {i: alone[i] and shrunk[h] <= 0.9 and (m[2] <= 0.1 * m[0] or shrunk[h] <= mean) for i, h, m in measured}
    return kept, alone


def test_hosts_decide_on_doubtful_documents(spark, small):
    docs = read_table(spark, small, "documents")
    kept, alone = plain_verdicts([(r.doc_id, r.text, r.source) for r in docs.collect()])
    assert {r.doc_id: r.kept for r in quality_rules.judge_documents(docs).collect()} == kept
    assert {r.doc_id for r in quality_rules.keep_good_documents(docs).collect()} == {i for i in kept if kept[i]}
    changed = {i for i in kept if kept[i] != alone[i]}
    assert changed and not changed & {r.doc_id for r in read_table(spark, small, "labels").where("quality = 1").collect()}


def test_small_hosts_are_shrunk(spark):
    flags = spark.createDataFrame([(f"h{i % 20}", i % 7 == 0) for i in range(2000)] + [("one", True)], "host string, failed boolean")
    rates = {r.host: r.rate for r in quality_rules.host_rates(flags).collect()}
    assert rates["one"] < 0.5 and abs(rates["h3"] - 1 / 7) < 0.05


def test_many_keys_are_joined_like_few(spark):
    docs = hosted(spark)
    keys = spark.createDataFrame([("poor",), ("absent",)], "k string")
    few = mark_members(docs, docs["source"], keys, "hit")
    many = mark_members(docs, docs["source"], keys, "hit", broadcast_keys=0, salts=5)
    rows = lambda df: sorted(map(str, df.collect()))
    assert rows(few) == rows(many)
    assert few.where("hit").count() == 61


def test_crowded_keys_keep_their_rows(spark):
    df = spark.createDataFrame([("a", i) for i in range(50)] + [("b", 1), ("c", 2), (None, 3)] + [("d", i) for i in range(50)], "k string, n int")
    values = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "k string, v double")
    got = attach(df, "k", df.groupBy("k").count(), values, share=10)
    assert Counter(got.groupBy("k", "v").count().collect()) == Counter([("a", 1.0, 50), ("b", 2.0, 1), ("c", None, 1), (None, None, 1), ("d", None, 50)])


def test_ngrams_do_not_depend_on_the_batch():
    texts = [b"a b a b", b"", b"\xc3\xa9t\xc3\xa9 !! a", b"same same same"]
    owner, grams = quality_classifier.hashed_ngrams(texts, 18)
    for i, text in enumerate(texts):
        alone = quality_classifier.hashed_ngrams([text], 18)[1]
        assert sorted(grams[owner == i]) == sorted(alone)
    assert len(alone) == 5 and len(set(alone)) == 2


def test_quality_scores_on_held_out_labels(spark, small):
    scored = document_quality_scores(spark, small)
    rows = scored.join(read_table(spark, small, "labels"), "doc_id").where("held_out").collect()
    right = np.mean([r.predicted == r.quality for r in rows])
    assert len(rows) > 80 and right > 0.95
    assert all(0 <= r.score <= 1 for r in rows)


def test_classifier_without_labels_and_with_odd_rows(spark):
    docs = hosted(spark).withColumn("label", F.lit("clash"))
    labels = spark.createDataFrame([(None, 1), (5, None), (6, 3)], "doc_id long, quality int")
    model = quality_classifier.fit(docs, labels)
    scores = docs.select(quality_classifier.quality_score(docs, model).alias("s")).distinct().collect()
    assert [r.s for r in scores] == [0.5]
    labels = spark.createDataFrame([(i, 1) for i in range(40)] + [(100 + i, 0) for i in range(60)], "doc_id long, quality int")
    score = quality_classifier.fit(docs, labels).score(["word1 word2 word3", "too short", None, ""])
    assert score[0] > 0.5 > score[1] and score[2] == score[3]
