"""Near duplicates by SimHash, linked by covering locality-sensitive hashing.

A text's fingerprint has 64 bits, each the majority of that bit over the
XXH64 hashes of its word shingles.  Two fingerprints link when at most
``radius`` bits differ, and *no* such pair is missed:

* Every bit position carries a non-zero vector of radius+1 bits.  Table v
  (one for each non-zero vector v) compares only the positions whose vector
  has an odd overlap with v.  Any ``radius`` differing positions span too
  small a space to overlap oddly with every v, so some table compares none
  of them, and the pair agrees there in full.
* Fingerprints that share a bucket of a table are linked without forming
  pairs.  Each emits the codes near itself (flips of at most half the radius
  in positions that the table ignores).  Two fingerprints are within the
  radius exactly when they meet at such a code.  A code can gather only the
  fingerprints around it, so these groups are small whatever the data hold,
  and each is written as a star rather than as all its pairs.

Equal fingerprints are handled once, so a large group of copies costs one row.

Defined results: a null text or one without a word has fingerprint zero and
links like any other; a text shorter than a shingle is one shingle; repeated
shingles count each time; a document without links is its own component.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from marketlake.llm.common import kept_rows, materialise
from marketlake.llm.components import components

BITS = 64
SEED = 42
_LANES = np.uint64(0x0101010101010101)
_SHIFTS = np.arange(8, dtype=np.uint64)[:, None]


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit integer whose bits are set in over half of ``hashes``.

    Eight bits are counted at a time in the eight bytes of an integer, in runs
    of 255 hashes so that no byte overflows."""
    lanes = (hashes[None, :] >> _SHIFTS) & _LANES
    runs = np.add.reduceat(lanes, np.arange(0, len(hashes), 255), axis=1)
    counts = runs.view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64)
    # counts[s, byte] belongs to bit 8 * byte + s.
    set_bits = (2 * counts.T.ravel() > len(hashes)).astype(np.uint8)
    return int.from_bytes(np.packbits(set_bits, bitorder="little").tobytes(), "little")


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the whole text, A-Z in lower case."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    digest = xxhash.xxh64_intdigest
    if len(words) <= shingle_words:
        return digest(b" ".join(words), SEED)
    shifted = [words[i:] for i in range(shingle_words)]
    hashes = [digest(b" ".join(shingle), SEED) for shingle in zip(*shifted)]
    return majority_bits(np.array(hashes, dtype=np.uint64))


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    """``fingerprint`` of a text column, as a signed 64-bit integer."""

    @pandas_udf("long")
    def signed(texts: pd.Series) -> pd.Series:
        codes = np.fromiter((fingerprint(t, shingle_words) for t in texts), np.uint64, len(texts))
        return pd.Series(codes.view(np.int64))

    return signed(text)


def covering_masks(radius: int) -> list[int]:
    """The compared positions of each table, as 64-bit masks."""
    vectors = 2 ** (radius + 1) - 1
    return [
        sum(1 << bit for bit in range(BITS) if ((bit % vectors + 1) & table).bit_count() % 2)
        for table in range(1, vectors + 1)
    ]


def _signed(code: int) -> int:
    return code - 2**BITS if code >= 2 ** (BITS - 1) else code


def _flips(mask: int, radius: int) -> list[tuple[int, bool]]:
    """(pattern, near) for the flips of at most half the radius, rounded up, in
    positions outside ``mask``; near: also at most half rounded down."""
    free = [bit for bit in range(BITS) if not mask >> bit & 1]
    return [
        (_signed(sum(1 << bit for bit in chosen)), size <= radius // 2)
        for size in range((radius + 1) // 2 + 1)
        for chosen in combinations(free, size)
    ]


def fingerprint_links(codes: DataFrame, radius: int) -> DataFrame:
    """Edges (a, b) between distinct fingerprints within ``radius`` bits: not
    all such pairs, but enough to connect whatever they connect.  ``codes``
    has one column, code."""
    masks = covering_masks(radius)
    tables = codes.select(
        "code",
        F.explode(
            F.array(*[F.struct(F.lit(i).alias("table"), F.col("code").bitwiseAND(F.lit(_signed(m))).alias("key")) for i, m in enumerate(masks)])
        ).alias("place"),
    ).select("code", "place.*")
    shared = (
        tables.groupBy("table", "key")
        .agg(F.min("code").alias("low"), F.max("code").alias("high"))
        .where("low < high")
        .select("table", "key")
    )
    # The patterns go in as JSON, which Spark folds into one literal.
    patterns = "[" + ",".join(
        "[" + ",".join(f'{{"flip":{flip},"near":{str(near).lower()}}}' for flip, near in _flips(m, radius)) + "]" for m in masks
    ) + "]"
    flips = F.from_json(F.lit(patterns), "array<array<struct<flip:bigint,near:boolean>>>")
    meetings = (
        tables.join(shared, ["table", "key"], "left_semi")
        .select("code", F.explode(F.get(flips, F.col("table"))).alias("by"))
        .select("code", F.col("code").bitwiseXOR(F.col("by.flip")).alias("at"), F.col("by.near").alias("near"))
        .groupBy("at")
        .agg(F.min(F.when(F.col("near"), F.col("code"))).alias("b"), F.collect_set("code").alias("around"))
        .where(F.col("b").isNotNull() & (F.size("around") > 1))
    )
    return meetings.select(F.explode("around").alias("a"), "b").where("a != b").distinct()


def _placed(docs: DataFrame, id_column: str, text_column: str, shingle_words: int, radius: int) -> tuple[DataFrame, DataFrame]:
    """(doc_id, code) of every row, and (code, first_id, root) of every distinct
    fingerprint: its smallest id and the fingerprint that names its component."""
    coded = materialise(
        docs.select(F.col(id_column).alias("doc_id"), fingerprint_column(F.col(text_column), shingle_words).alias("code"))
    )
    firsts = materialise(coded.groupBy("code").agg(F.min("doc_id").alias("first_id")))
    roots = components(fingerprint_links(firsts.select("code"), radius)).withColumnRenamed("node", "code")
    return coded, firsts.join(roots, "code", "left").select("code", "first_id", F.coalesce("root", "code").alias("root"))


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """One row per row of ``docs``: doc_id, fingerprint (16 hex digits) and
    component_id, the smallest id reachable over links."""
    coded, placed = _placed(docs, id_column, text_column, shingle_words, radius)
    smallest = placed.groupBy("root").agg(F.min("first_id").alias("component_id"))
    by_code = placed.join(smallest, "root").select("code", "component_id")
    return coded.join(by_code, "code").select(
        "doc_id", F.lower(F.lpad(F.hex("code"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, radius: int = 2
) -> DataFrame:
    """One row of each component, with all its columns: that of the smallest id.

    Rows that share an id or have none are told apart by their fingerprint."""
    coded, placed = _placed(docs, id_column, text_column, shingle_words, radius)
    order = F.struct(F.col("first_id").isNull().alias("unnamed"), "first_id", "code")
    leaders = placed.groupBy("root").agg(F.min(order).alias("leader"))
    by_code = placed.join(leaders, "root").select("code", "first_id", (F.col("code") == F.col("leader.code")).alias("leads"))
    verdicts = coded.join(by_code, "code").select(
        "doc_id", F.col("code").alias("key"), (F.col("leads") & F.col("doc_id").eqNullSafe(F.col("first_id"))).alias("kept")
    )
    return kept_rows(docs, id_column, text_column, fingerprint_column(F.col(text_column), shingle_words), verdicts)
