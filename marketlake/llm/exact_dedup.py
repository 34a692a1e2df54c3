"""Exact duplicates of whole texts, found without gathering a group of copies.

Two texts are equal when they are identical after deleting all white space.
Copies are combined in three steps, and each step groups by the full text
beside its digest, so a digest alone never decides:

1. every task combines the copies among its own rows before anything moves;
2. the partial groups meet by digest; a digest that many rows share is dealt
   over ``salts`` tasks first;
3. the winners of those salts are combined into one group.

Frequent digests are counted first from a narrow table of digests.  There can
be at most ``1 / HOT_SHARE`` of them, which bounds the broadcast list.  Whole
texts are shuffled once; only the winners of salted groups move again.

Defined results: a null text counts as empty; empty texts are copies of each
other; of equal texts the longest original stays, then the smallest id (a
null id last); rows that repeat an id and its text share one verdict.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.llm.common import WHITE_SPACE, kept_rows, materialise

#: A digest with at least this share of all rows is salted.
HOT_SHARE = 0.001
SALTS = 32


def normalised(text: Column) -> Column:
    """The text without white space; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def _salted(rows: DataFrame, hot: DataFrame, salts: int) -> DataFrame:
    salt = F.pmod(F.xxhash64("doc_id", "length"), F.lit(salts)).cast("int")
    return rows.join(F.broadcast(hot), "digest", "left").withColumn(
        "salt", F.when(F.col("hot"), salt).otherwise(F.lit(-1))
    )


def duplicate_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", hot_share: float = HOT_SHARE, salts: int = SALTS
) -> DataFrame:
    """One row per row of ``docs``: doc_id, keep_id (id of the row of its group
    that stays), group_size, kept and text_sha256 (of the normalised text)."""
    content = normalised(F.col(text_column))
    rows = docs.select(
        F.col(id_column).alias("doc_id"),
        F.char_length(F.coalesce(text_column, F.lit(""))).cast("long").alias("length"),
        content.alias("content"),
    ).withColumn("digest", F.sha2("content", 256))
    members = materialise(rows.select("doc_id", "length", "digest", F.xxhash64("content").alias("variant")))
    least = max(2, int(members.count() * hot_share))
    hot = materialise(
        members.groupBy("digest").count().where(F.col("count") >= least).select("digest", F.lit(True).alias("hot"))
    )
    order = F.struct((-F.col("length")).alias("shorter"), F.col("doc_id").isNull().alias("unnamed"), "doc_id")
    merged = (
        _salted(rows, hot, salts)
        .groupBy("digest", "salt", "content")
        .agg(F.min(order).alias("best"), F.count(F.lit(1)).alias("n"))
    )
    groups = (
        merged.select(
            "digest", F.xxhash64("content").alias("variant"), "best", "n",
            F.when(F.col("salt") >= 0, F.col("content")).alias("content"),
        )
        .groupBy("digest", "variant", "content")
        .agg(F.min("best").alias("best"), F.sum("n").alias("group_size"), F.first(F.col("content").isNotNull()).alias("hot"))
        .select(
            "digest", "variant", "group_size", F.col("best.doc_id").alias("keep_id"),
            F.explode(
                F.when(F.col("hot"), F.sequence(F.lit(0), F.lit(salts - 1))).otherwise(F.array(F.lit(-1)))
            ).alias("salt"),
        )
    )
    return (
        _salted(members, hot, salts)
        .join(groups, ["digest", "variant", "salt"])
        .select(
            "doc_id", "keep_id", F.col("group_size").cast("long"),
            F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
            F.col("digest").alias("text_sha256"),
        )
    )


def drop_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row of each group of equal texts, with all its columns.

    Rows that share an id or have none are told apart by their text."""
    groups = duplicate_groups(docs, id_column, text_column).select("doc_id", F.col("text_sha256").alias("key"), "kept")
    return kept_rows(docs, id_column, text_column, F.sha2(normalised(F.col(text_column)), 256), groups)
