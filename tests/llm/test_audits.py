"""Token counts, source divergence and filter audit against plain Python.  Small
texts are made up."""

from __future__ import annotations

import os
import re
from collections import Counter
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from marketlake.llm import filter_audit, source_divergence, token_counts
from marketlake.llm.queries import document_token_counts, filter_interactions, source_differences, tokenizer_definition
from marketlake.sources.tables import read_table

ODD_DOCS = [
    (1, "Apples and pears, apples!  and\tpears", "en", "a", 1), (2, "apples and plums", "en", "b", 0), (3, "APPLES and Äpfel äpfel", "en", None, 1),
    (4, None, None, "a", 1), (5, "", "en", "empty", 1), (5, "apples and", "en", "a", 1), (None, "apples and", "en", "a", 1),
    (6, "  apples\nand ", "en", "b", 1), (7, "¡única! #1", "", "b", 1), (8, "<|endoftext|> x\x1fy\x00z", "en", "b", 1), (9, "apples and", "fr", "a", 1),
    (10, "one " * 120, "en", "a", 1), (11, "one " * 120, "en", "b", 1), (12, "ONE TWO " + " ".join(f"w{i}" for i in range(150)), "fr", "b", 1),
]
SCHEMA = "doc_id long, text string, lang string, source string, term int"


def odd_docs(spark):
    return spark.createDataFrame(ODD_DOCS, SCHEMA)


def rows_of(df):
    return Counter(tuple(row) for row in df.collect())


def plain_divergence(docs, min_docs, top):
    groups, lang_docs = {}, {}
    for text, lang, source in docs:
        lang, source = lang or "", source or ""
        found = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), term) for term in found]
        groups.setdefault((lang, source), Counter()).update(found)
        lang_docs.setdefault(lang, Counter()).update(set(found))
    rows = Counter()
    for lang in lang_docs:
        kept = [term for term, n in lang_docs[lang].items() if n >= min_docs]
        sources = {s: uses for (l, s), uses in groups.items() if l == lang}
        everything = sum(sources.values(), Counter())

        def shares(uses):
            total = sum(uses[term] for term in kept)
            return {term: 1 + 10**9 * (uses[term] + 2) // (total + 2 * len(kept)) for term in kept}

        p, q = {s: shares(uses) for s, uses in sources.items()}, shares(everything)
        f = lambda a, b: (a - b) ** 2 // (a + b)
        for source in sources:
            pairs = [(sum(f(p[source][t], p[other][t]) for t in kept), other) for other in sources if other != source]
            apart = [(f(p[source][t], q[t]), t) for t in kept if sources[source][t] and p[source][t] > q[t]]
            for part, items in (("pair", pairs), ("term", apart)):
                items.sort(key=lambda item: (-item[0], item[1].encode()))
                for rank, (value, item) in enumerate(items[: None if part == "pair" else top], 1):
                    rows[lang, source, part, item, value, rank] += 1
    return rows


@pytest.mark.parametrize("min_docs", [1, 2, 50])
def test_divergence_of_odd_documents(spark, min_docs):
    docs = odd_docs(spark)
    got = source_divergence.audit_sources(docs, min_docs=min_docs, top_terms=3)
    assert rows_of(got) == plain_divergence([row[1:4] for row in ODD_DOCS], min_docs, 3)
    assert source_divergence.audit_sources(docs.limit(0)).count() == 0


def test_divergence_of_all_documents(spark, small):
    docs = read_table(spark, small, "documents")
    wanted = plain_divergence([(r.text, r.lang, r.source) for r in docs.collect()], 10, 10)
    assert rows_of(source_differences(spark, small)) == wanted
    # Many small blocks give the same sums as one.
    counts = source_divergence.count_terms(docs).checkpoint()
    terms = counts.groupBy("lang").agg(F.sum("new_terms").alias("n_terms"))
    groups = counts.groupBy("lang", "source").agg(F.sum("total").alias("total")).join(terms, "lang")
    pairs = source_divergence.compare_sources(counts, groups, block=3)
    assert rows_of(pairs) == Counter({(row[0], row[1], row[3], row[4]): 1 for row in wanted if row[2] == "pair"})


def test_tasks_hand_on_their_sums_in_time(spark, monkeypatch):
    import pyarrow as pa

    monkeypatch.setattr(source_divergence, "HELD_TERMS", 3)
    batch = pa.RecordBatch.from_pylist([{"l": "en", "s": "a", "t": "one two Two three four"}, {"l": "en", "s": "a", "t": "two"}] * 2)
    rows = [row for part in source_divergence._task_counts(iter([batch]), 1) for row in part.to_pylist()]
    assert len(rows) == 3
    sums = Counter()
    for row in rows:
        for term, packed in zip(row["terms"].split(), memoryview(row["sums"]).cast("q")):
            sums[term] += packed
    assert {term: divmod(n, source_divergence.ONE_DOC) for term, n in sums.items()} == {b"one": (2, 2), b"two": (4, 6), b"three": (2, 2), b"four": (2, 2)}


def library_counts(texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return [len(e.ids) for e in tokenizer.encode_batch_fast([text or "" for text in texts], add_special_tokens=False)]


def test_token_counts_and_cache(spark, small, scratch, monkeypatch):
    docs, definition, cache = odd_docs(spark), tokenizer_definition("word_bpe_49k.json"), f"{scratch}/cache"
    texts = [row[1] for row in ODD_DOCS]
    wanted = Counter(
        (row[0], len((row[1] or "").encode()), n, n > 100) for row, n in zip(ODD_DOCS, library_counts(texts))
    )
    entries = lambda: spark.read.parquet(cache).count()
    assert rows_of(token_counts.count_tokens(docs.where("doc_id < 5"), definition, cache, max_tokens=100)) == Counter(
        {row: n for row, n in wanted.items() if row[0] and row[0] < 5}
    )
    before = entries()
    assert rows_of(token_counts.count_tokens(docs, definition, cache, max_tokens=100)) == wanted
    distinct = {re.sub(r"[\x20\x09-\x0d]+", " ", text or "").strip(" ") for text in texts}
    assert before < entries() == len(distinct)
    # What is stored is not encoded again, and repeated entries do no harm.
    spark.read.parquet(cache).write.mode("append").partitionBy("tokenizer").parquet(cache)
    monkeypatch.setattr(token_counts, "number_of_tokens", None)
    assert rows_of(token_counts.count_tokens(docs, definition, cache, max_tokens=100)) == wanted
    assert token_counts.count_tokens(docs.limit(0), definition, f"{scratch}/other").count() == 0


def test_token_counts_of_all_documents(spark, small, monkeypatch):
    rows = read_table(spark, small, "documents").collect()
    wanted = {r.doc_id: n for r, n in zip(rows, library_counts([r.text for r in rows]))}
    assert {r.doc_id: r.n_tokens for r in document_token_counts(spark, small).collect()} == wanted
    monkeypatch.setattr(token_counts, "BROADCAST_KEYS", 0)
    assert {r.doc_id: r.n_tokens for r in document_token_counts(spark, small).collect()} == wanted


def plain_audit(docs, labels):
    first = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            first[text or ""] = min(first.get(text or "", doc_id), doc_id)
    parts = {}
    for doc_id, text, part in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {
            "A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": doc_id is not None and first[text] < doc_id,
        }
        good, toxic = labels.get(doc_id, (0, 0))
        parts.setdefault(part or "", []).append(({name for name in fails if fails[name]}, good == 1, toxic == 1))
    rows = Counter()
    for part, members in parts.items():
        found, shapley = [], Counter()
        for order in permutations("ABCDE"):
            left, gone = members, []
            for step, name in enumerate(order, 1):
                out, left = [m for m in left if name in m[0]], [m for m in left if name not in m[0]]
                redundant = sum(name in m[0] for m in gone)
                gone = gone + out
                shapley[name] += len(out)
                alone = sum(m[0] == {name} for m in members)
                found.append((part, "".join(order), step, len(left), len(out), redundant, alone, sum(m[1] for m in out), sum(m[2] for m in out)))
        rows.update((*row, shapley[row[1][row[2] - 1]]) for row in found)
    return rows


def test_filter_audit_of_odd_documents(spark):
    labels = spark.createDataFrame([(1, 1, 0), (5, 1, 1), (5, 1, 1), (9, None, 1), (10, 1, 0), (None, 1, 1), (11, 0, 1)], "doc_id long, quality int, toxic int")
    got = filter_audit.audit_filters(odd_docs(spark), labels)
    assert rows_of(got) == plain_audit([row[:3] for row in ODD_DOCS], {1: (1, 0), 5: (1, 1), 9: (0, 1), 10: (1, 0), 11: (0, 1)})
    assert filter_audit.audit_filters(odd_docs(spark).limit(0), labels.limit(0)).count() == 0


def test_filter_audit_of_all_documents(spark, small):
    docs = [(r.doc_id, r.text, r.lang) for r in read_table(spark, small, "documents").collect()]
    labels = {r.doc_id: (r.quality, r.toxic) for r in read_table(spark, small, "labels").collect()}
    assert rows_of(filter_interactions(spark, small)) == plain_audit(docs, labels)
