"""How the filters of a corpus interact, in every order they could run in.

A document that fails several filters is removed by the first of them, so what
a filter removes depends on those before it.  This audit tells, for each order
of the filters and each step, what the step removes and what it finds removed
already.

Documents are reduced to counts by the set of filters that they fail.  There are
few such sets, however many documents there are.  Two small matrices give the
rest: which filters each set fails (0, or infinite where it passes), and the
position of each filter in each order, the inverse of the permutation.  Their
min-plus product is the step that removes a set in an order, and the counts are
scattered to these steps.

Defined results: a null text is empty, a null part is the empty text; a document
without a label counts as neither good nor toxic; a document without an id
neither repeats another nor is repeated; an empty table gives an empty result.
"""

from __future__ import annotations

from itertools import permutations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
SYMBOLS = b"#$%&*|"
#: The filters in the order of their bits: few words, few different words, many
#: capitals, symbols, and a text that an earlier document has.
FILTERS = "ABCDE"
REPEATED = 1 << FILTERS.index("E")


def failed_text_filters(text: str | None) -> int:
    """The filters A to D that a text fails, as bits."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    words = raw.split()
    capitals = len(raw) - len(raw.translate(None, CAPITALS))
    return (
        (len(words) < 100)
        | (100 * len(set(words)) < 80 * len(words)) << 1
        | (100 * capitals > 10 * len(text or "")) << 2
        | (len(raw.translate(None, SYMBOLS)) < len(raw)) << 3
    )


def text_filters(text: Column) -> Column:
    @pandas_udf("int")
    def failed(texts: pd.Series) -> pd.Series:
        return pd.Series([failed_text_filters(text) for text in texts], dtype="int32")

    return failed(text)


def count_failures(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "lang"
) -> DataFrame:
    """Documents, good and toxic ones by part and set of failed filters.

    ``labels`` has doc_id, quality and toxic, 1 meaning yes.  Texts are compared
    by their SHA-256.  Copies are counted, never gathered: of each text only the
    smallest id and one row per part, failed filters and labels remain."""
    text = F.coalesce(F.col(text_column), F.lit(""))
    marks = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    rows = docs.select(
        F.col(id_column).alias("doc_id"), F.coalesce(F.col(part_column).cast("string"), F.lit("")).alias("part"),
        text_filters(F.col(text_column)).alias("failed"), F.unhex(F.sha2(text, 256)).alias("digest"),
    ).join(marks, "doc_id", "left").fillna(False, ["good", "toxic"])
    kind = ["digest", "part", "failed", "good", "toxic"]
    named = F.col("doc_id").isNotNull()
    kinds = (
        rows.groupBy("doc_id", *kind)
        .agg(F.count(F.lit(1)).alias("docs"))
        .groupBy(*kind)
        .agg(
            F.sum("docs").alias("docs"),
            F.sum(F.when(~named, F.col("docs")).otherwise(0)).alias("nameless"),
            F.min(F.when(named, F.struct("doc_id", "docs"))).alias("first"),
        )
        .withColumn("earliest", F.min("first.doc_id").over(Window.partitionBy("digest")))
    )
    originals = F.col("nameless") + F.when(F.col("first.doc_id") == F.col("earliest"), F.col("first.docs")).otherwise(0)
    split = F.array(
        F.struct(F.col("failed"), originals.alias("docs")),
        F.struct(F.col("failed").bitwiseOR(F.lit(REPEATED)).alias("failed"), (F.col("docs") - originals).alias("docs")),
    )
    return (
        kinds.select("part", "good", "toxic", F.inline(split))
        .groupBy("part", "failed")
        .agg(
            F.sum("docs").alias("docs"),
            F.sum(F.when(F.col("good"), F.col("docs")).otherwise(0)).alias("good"),
            F.sum(F.when(F.col("toxic"), F.col("docs")).otherwise(0)).alias("toxic"),
        )
    )


def removal_steps(failed: np.ndarray, position: np.ndarray) -> np.ndarray:
    """Step that removes each set of failed filters (rows) in each order
    (columns), from 0, or the number of filters if none does.

    ``failed`` tells which filters (columns) a set fails, ``position`` the step
    of each filter (rows) in each order (columns)."""
    filters = len(position)
    steps = np.full((len(failed), position.shape[1]), filters)
    for number in range(filters):
        cost = np.where(failed[:, number], 0, filters)
        np.minimum(steps, cost[:, None] + position[number], out=steps)
    return steps


def audit_orders(counts: pd.DataFrame, filters: str = FILTERS) -> pd.DataFrame:
    """The audit of one part.  ``counts`` has failed (bits in the order of
    ``filters``), docs, good and toxic."""
    size = len(filters)
    orders = np.array(list(permutations(range(size))))
    position = np.argsort(orders, axis=1).T
    failed = (counts["failed"].to_numpy()[:, None] >> np.arange(size) & 1).astype(bool)
    steps = removal_steps(failed, position)
    every = np.arange(len(orders))

    def scattered(weight: str) -> np.ndarray:
        sums = np.zeros((len(orders), size + 1), np.int64)
        np.add.at(sums, (np.broadcast_to(every, steps.shape), steps), counts[weight].to_numpy()[:, None])
        return sums[:, :size]

    docs, removed = counts["docs"].to_numpy(), scattered("docs")
    failing = docs @ failed
    alone = docs @ (failed & (failed.sum(axis=1) == 1)[:, None])
    shapley = np.array([removed[every, position[number]].sum() for number in range(size)])
    columns = {
        "kept": docs.sum() - removed.cumsum(axis=1),
        "removed": removed,
        "redundant": failing[orders] - removed,
        "unique_fails": alone[orders],
        "good_lost": scattered("good"),
        "toxic_lost": scattered("toxic"),
        "shapley": shapley[orders],
    }
    names = np.repeat(["".join(filters[i] for i in order) for order in orders], size)
    steps_of = np.tile(np.arange(1, size + 1, dtype=np.int32), len(orders))
    return pd.DataFrame({"filter_order": names, "step": steps_of} | {name: table.ravel() for name, table in columns.items()})


def audit_filters(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text", part_column: str = "lang"
) -> DataFrame:
    """One row per part, order of the filters and step: documents kept after the
    step, removed by it, failing its filter but removed earlier (redundant),
    failing its filter alone (unique_fails), good and toxic ones that the step
    removes, and what its filter removes over all orders (shapley)."""

    def audit(key: tuple, counts: pd.DataFrame) -> pd.DataFrame:
        table = audit_orders(counts)
        table.insert(0, "part", key[0])
        return table

    numbers = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")
    return count_failures(docs, labels, id_column, text_column, part_column).groupBy("part").applyInPandas(
        audit, "part string, filter_order string, step int, " + ", ".join(f"{name} long" for name in numbers)
    )
