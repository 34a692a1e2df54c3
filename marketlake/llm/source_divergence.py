"""How the sources of each language differ in the words that they use.

Each document is cut into terms by one table: ``bytes.translate`` lowers the
letters A to Z and blanks every other ASCII character, and ``bytes.split`` gives
the terms.  A counter per document tells which terms it has.  Each task sums up
its documents by language and source, and sends each part of the vocabulary on
as one packed row per source.

The share of a term in a source is smoothed and kept as a whole number, so all
results are exact and do not depend on the order of the rows.  Two sources
differ by the sum of (p - q)^2 / (p + q) over all terms of their language.
Sources are compared in blocks over parts of the vocabulary: a task holds a small
table of shares and never more than two blocks of sources.

Defined results: a null text, language or source is the empty text; a source
without any term is compared all the same; rows that repeat count each; an empty
table gives an empty result.
"""

from __future__ import annotations

import heapq
import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from marketlake.llm.common import materialise

#: Terms are found in at least so many documents of their language.
MIN_DOCS = 10
TOP_TERMS = 10
#: A task hands on its sums whenever it holds this many terms.
HELD_TERMS = 1_000_000
#: Documents and uses of a term are summed in one number, the uses in its low bits.
USE_BITS = 40
ONE_DOC = 1 << USE_BITS
ALL_USES = ONE_DOC - 1
#: A vocabulary grows about as the square root of the text does.  It is cut into one
#: part for each so many in the root of the texts' bytes, so parts keep their size.
PART_ROOT = 1_000
#: Sources of a block: a task compares two blocks.
BLOCK = 256

#: Keeps letters and all bytes beyond ASCII, lowers A to Z, blanks the rest.
TERM_BYTES = bytes(
    byte if byte >= 0x80 or chr(byte).islower() else byte + 32 if chr(byte).isupper() else 0x20 for byte in range(256)
)

TERMS = pa.schema({"lang": pa.string(), "source": pa.string(), "item": pa.string(), "value": pa.int64()})
PAIRS = TERMS.append(pa.field("unused", pa.int64()))
COUNTS = pa.schema(
    {
        "lang": pa.string(), "part": pa.int32(), "source": pa.string(), "terms": pa.binary(), "uses": pa.binary(),
        "lang_uses": pa.binary(), "total": pa.int64(), "new_terms": pa.int64(),
    }
)


def terms(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").translate(TERM_BYTES).split()


def _packed(lang: str, source: str, sums: dict[bytes, int], parts: int) -> pa.RecordBatch:
    """The sums of one source, one row per part of the vocabulary.  Terms hold no
    blank, so a blank parts them."""
    placed = [[] for _ in range(parts)]
    for term in sums:
        placed[zlib.crc32(term) % parts].append(term)
    filled = [part for part, found in enumerate(placed) if found or not part]
    return pa.RecordBatch.from_pydict(
        {
            "lang": pa.repeat(pa.scalar(lang), len(filled)),
            "part": pa.array(filled, pa.int32()),
            "source": pa.repeat(pa.scalar(source), len(filled)),
            "terms": pa.array([b" ".join(placed[part]) for part in filled], pa.binary()),
            "sums": pa.array([np.array([sums[term] for term in placed[part]], np.int64).tobytes() for part in filled], pa.binary()),
        }
    )


def _task_counts(batches: Iterator[pa.RecordBatch], parts: int) -> Iterator[pa.RecordBatch]:
    """(lang, part, source, terms, sums) of the documents of a task; the first
    part has every source, also one without terms."""
    groups: dict[tuple[str, str], dict[bytes, int]] = {}
    held = 0
    for batch in batches:
        for lang, source, text in zip(*(batch.column(i) for i in range(3))):
            sums = groups.setdefault((lang.as_py(), source.as_py()), {})
            before, known = len(sums), sums.get
            for term, uses in Counter(terms(text.as_py())).items():
                sums[term] = known(term, 0) + ONE_DOC + uses
            held += len(sums) - before
            if held > HELD_TERMS:
                yield from (_packed(*group, sums, parts) for group, sums in groups.items())
                groups, held = {}, 0
    yield from (_packed(*group, sums, parts) for group, sums in groups.items())


def _common_terms(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    """The rows of ``count_terms`` for one part of a language's vocabulary."""
    by_source: dict[str, dict[bytes, int]] = {}
    docs, lang, part = Counter(), "", 0
    for batch in batches:
        for row in batch.to_pylist():
            lang, part, sums = row["lang"], row["part"], by_source.setdefault(row["source"], {})
            known = sums.get
            for term, packed in zip(row["terms"].split(b" "), np.frombuffer(row["sums"], np.int64).tolist()):
                sums[term] = known(term, 0) + packed
    for sums in by_source.values():
        for term, packed in sums.items():
            docs[term] += packed >> USE_BITS
    common = {term: 0 for term, number in docs.items() if number >= min_docs}
    for sums in by_source.values():
        for term in sums.keys() & common.keys():
            common[term] += sums[term] & ALL_USES
    counted = set()
    for source, sums in by_source.items():
        found = [term for term in sums if term in common]
        uses = np.array([sums[term] & ALL_USES for term in found], np.int64)
        new = set(found) - counted
        counted |= new
        yield pa.RecordBatch.from_pylist(
            [
                {
                    "lang": lang, "part": part, "source": source, "terms": b" ".join(found), "uses": uses.tobytes(),
                    "lang_uses": np.array([common[term] for term in found], np.int64).tobytes(),
                    "total": int(uses.sum()), "new_terms": len(new),
                }
            ],
            schema=COUNTS,
        )


def count_terms(docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source", min_docs: int = MIN_DOCS) -> DataFrame:
    """The terms that enough documents of their language have, packed by
    language, part of its vocabulary and source: terms (parted by blanks), uses
    in the source and in the language (64-bit integers), total of the source's
    uses, and new_terms, which add up to the number of terms of the language.

    The vocabulary of each language is dealt over parts whose number follows the
    size of all texts.  The first part has a row for every source."""
    size = docs.agg(F.sum(F.octet_length(text_column))).first()[0] or 0
    parts = 1 + math.isqrt(size) // PART_ROOT
    texts = docs.select(
        F.coalesce(F.col(lang_column), F.lit("")), F.coalesce(F.col(source_column), F.lit("")), F.col(text_column)
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _task_counts(batches, parts)

    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _common_terms(batches, min_docs)

    return (
        texts.mapInArrow(count, "lang string, part int, source string, terms binary, sums binary")
        .groupBy("lang", "part")
        .applyInArrow(combine, from_arrow_schema(COUNTS))
    )


def shares(uses: bytes, total: int, terms: int) -> np.ndarray:
    """The smoothed share of each term among all uses, in parts of a thousand
    million.  Python's integers keep the products exact at any size."""
    of = total + 2 * terms
    return np.array([1 + 10**9 * (number + 2) // of for number in np.frombuffer(uses, np.int64).tolist()], np.int64)


def distance(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def _pair_sums(rows: pa.Table) -> pa.Table:
    """(lang, source, item, value, unused) of the sources of two blocks over one
    part of the vocabulary.  ``unused`` is what a term adds that neither source
    uses, and ``value`` how much more than that the terms of this part add."""
    rows = rows.to_pylist()
    vocabulary = {term: i for i, term in enumerate({term for row in rows for term in (row["terms"] or b"").split()})}
    none = np.array([shares(bytes(8), row["total"], max(row["n_terms"], 1))[0] for row in rows])
    table = np.tile(none, (len(vocabulary), 1))
    for number, row in enumerate(rows):
        if row["terms"]:
            at = [vocabulary[term] for term in row["terms"].split()]
            table[at, number] = shares(row["uses"], row["total"], row["n_terms"])
    low, high = rows[0]["low"], rows[0]["high"]
    first = np.array([i for i, row in enumerate(rows) if row["block"] == low])
    second = np.array([i for i, row in enumerate(rows) if row["block"] == high])
    unused = distance(none[first, None], none[None, second])
    sums = -len(vocabulary) * unused
    at_once = max(1, 1_000_000 // sums.size)
    for at in range(0, len(vocabulary), at_once):
        part = table[at : at + at_once]
        sums += distance(part[:, first, None], part[:, None, second]).sum(axis=0)
    names = np.array([row["source"] for row in rows], object)
    one, other = np.repeat(names[first], len(second)), np.tile(names[second], len(first))
    pairs = pd.DataFrame({"source": one, "item": other, "value": sums.ravel(), "unused": unused.ravel()})
    if low < high:
        pairs = pd.concat([pairs, pairs.rename(columns={"source": "item", "item": "source"})])
    pairs.insert(0, "lang", rows[0]["lang"])
    return pa.Table.from_pandas(pairs[pairs["source"] != pairs["item"]], PAIRS, preserve_index=False)


def compare_sources(counts: DataFrame, groups: DataFrame, block: int = BLOCK) -> DataFrame:
    """(lang, source, item, value) of every two sources of a language.  ``groups``
    has lang, source, total and n_terms."""
    groups = groups.withColumn("block", F.floor((F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1) / block))
    groups = groups.withColumn("last_block", F.max("block").over(Window.partitionBy("lang")))
    # In each part of the vocabulary, every source takes part, also those without a term there.
    every = groups.withColumn("other", F.explode(F.sequence(F.lit(0), "last_block"))).join(counts.select("lang", "part").distinct(), "lang")
    return (
        every.join(counts.select("lang", "part", "source", "terms", "uses"), ["lang", "part", "source"], "left")
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .groupBy("lang", "part", "low", "high")
        .applyInArrow(_pair_sums, from_arrow_schema(PAIRS))
        .groupBy("lang", "source", "item")
        .agg(F.sum("value").alias("more"), F.first("unused").alias("unused"))
        .join(groups.select("lang", "n_terms").distinct(), "lang")
        .select("lang", "source", "item", (F.col("more") + F.col("n_terms") * F.col("unused")).alias("value"))
    )


def leading_terms(counts: DataFrame, groups: DataFrame, top_terms: int) -> DataFrame:
    """(lang, source, item, value) of the terms that a source uses more than its
    language does: of each part of the vocabulary, those that can lead."""

    def lead(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                p, q = shares(row["uses"], row["total"], row["n_terms"]), shares(row["lang_uses"], row["lang_total"], row["n_terms"])
                found = zip((-np.where(p > q, distance(p, q), -1)).tolist(), row["terms"].split())
                best = heapq.nsmallest(top_terms, ((less, term) for less, term in found if less <= 0))
                rows += [{"lang": row["lang"], "source": row["source"], "item": term.decode(), "value": -less} for less, term in best]
            yield pa.RecordBatch.from_pylist(rows, schema=TERMS)

    used = counts.where("total > 0").select("lang", "source", "terms", "uses", "lang_uses").join(groups, ["lang", "source"])
    return used.mapInArrow(lead, from_arrow_schema(TERMS))


def audit_sources(
    docs: DataFrame, text_column: str = "text", lang_column: str = "lang", source_column: str = "source",
    min_docs: int = MIN_DOCS, top_terms: int = TOP_TERMS,
) -> DataFrame:
    """(lang, source, part, item, value, rank) for each source of each language.

    Part ``pair`` has every other source of the language, the most different
    first.  Part ``term`` has the ``top_terms`` terms that set the source apart
    from its language most, of those that it uses more than the language does."""
    counts = materialise(count_terms(docs, text_column, lang_column, source_column, min_docs))
    totals = counts.groupBy("lang").agg(F.sum("new_terms").alias("n_terms"), F.sum("total").alias("lang_total"))
    groups = materialise(counts.groupBy("lang", "source").agg(F.sum("total").alias("total")).join(totals, "lang"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")

    def ranked(rows: DataFrame, part: str) -> DataFrame:
        rows = rows.withColumn("rank", F.row_number().over(order))
        return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", "rank")

    pairs, apart = compare_sources(counts, groups), leading_terms(counts, groups, top_terms)
    return ranked(pairs, "pair").unionByName(ranked(apart, "term").where(F.col("rank") <= top_terms))
