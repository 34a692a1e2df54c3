"""Helpers shared by the document operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlake.sources.tables import shared_folder

#: The white space that separates words: blank, tab, line feed, vertical tab,
#: form feed, carriage return.  ``bytes.split()`` splits on the same six.
WHITE_SPACE = " \t\n\x0b\x0c\r"

#: Most keys that ``mark_members`` sends to every executor.
BROADCAST_KEYS = 100_000


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it from there, so
    that later uses neither recompute it nor depend on a lost executor."""
    shared_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def fold(key: Column, folds: int) -> Column:
    """Fold 0..folds-1 of a row, by the CRC-32 of its key's text."""
    return F.crc32(F.coalesce(key.cast("string"), F.lit("")).cast("binary")) % folds


def kept_rows(docs: DataFrame, id_column: str, text_column: str, key: Column, verdicts: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``verdicts`` keeps: one for each kept (doc_id, key).

    ``verdicts`` has doc_id, key and kept for every row of ``docs``; the column
    ``key`` computes the same key from ``docs``.  An id that stands in one row
    decides by itself.  Rows that share an id or have none are told apart by
    their key, and of those that agree in both the longest text stays."""
    verdicts = materialise(verdicts)
    unclear = materialise(verdicts.groupBy("doc_id").count().where("count > 1 or doc_id is null").select("doc_id"))
    dropped = verdicts.where("not kept and doc_id is not null").select(F.col("doc_id").alias(id_column))
    named = docs.where(F.col(id_column).isNotNull())
    once = named.join(dropped, id_column, "left_anti")
    if unclear.isEmpty():
        return once.select(*docs.columns)
    several = unclear.where("doc_id is not null").select(F.col("doc_id").alias(id_column))
    once = once.join(several, id_column, "left_anti").select(*docs.columns)
    rest = named.join(several, id_column, "left_semi").select(*docs.columns).union(docs.where(F.col(id_column).isNull()))
    stays = verdicts.where("kept").select(F.col("doc_id").alias("kept_id"), F.col("key").alias("kept_key")).distinct()
    first = (
        rest.select(F.struct(*docs.columns).alias("row"), F.col(id_column).alias("doc_id"), key.alias("key"))
        .groupBy("doc_id", "key")
        .agg(F.max_by("row", F.char_length(F.coalesce(F.col("row")[text_column], F.lit("")))).alias("row"))
        .join(stays, (F.col("key") == F.col("kept_key")) & F.col("doc_id").eqNullSafe(F.col("kept_id")), "left_semi")
    )
    return once.union(first.select("row.*"))


def mark_members(
    df: DataFrame, key: Column, keys: DataFrame, flag: str, broadcast_keys: int = BROADCAST_KEYS, salts: int = 64
) -> DataFrame:
    """``df`` with the boolean column ``flag``: does the text ``key`` stand in
    the one text column of ``keys`` (distinct, no nulls)?

    Up to ``broadcast_keys`` keys are broadcast, which moves no row of ``df``.
    More are joined by shuffle, with the rows of each key spread over
    ``salts`` tasks and the keys repeated for each, so that a key that holds
    a large part of all rows does not meet in one task.
    """
    keys = materialise(keys.select(F.col(keys.columns[0]).alias(free_name(df, "member_key"))))
    name = keys.columns[0]
    if keys.count() <= broadcast_keys:
        marked = df.join(F.broadcast(keys), key == F.col(name), "left")
        return marked.select(*[df[c] for c in df.columns], F.col(name).isNotNull().alias(flag))
    salt, other = free_name(df, "member_salt"), free_name(df, "key_salt")
    # A hash, not a random number: a task that runs again must deal alike.
    hashed = F.xxhash64(*[df[c] for c, kind in df.dtypes if "map<" not in kind and kind != "variant"])
    spread = df.withColumn(salt, F.pmod(hashed, F.lit(salts)).cast("int"))
    repeated = keys.withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
    marked = spread.join(repeated, (key == F.col(name)) & (F.col(salt) == F.col(other)), "left")
    return marked.select(*[spread[c] for c in df.columns], F.col(name).isNotNull().alias(flag))


def attach(df: DataFrame, key: str, sizes: DataFrame, values: DataFrame, share: int = 1000) -> DataFrame:
    """``df`` left-joined with ``values``, which has a ``key`` once at most.

    ``sizes`` has each key of ``df`` once, with its number of rows as ``count``.
    Keys that hold at least one row in ``share`` are at most ``share`` many, so
    their values are broadcast; the others are too small to crowd a task."""
    total = sizes.agg(F.sum("count")).first()[0] or 0
    crowded = materialise(sizes.where(F.col("count") * share >= total).select(key))
    known = values.join(F.broadcast(crowded), key, "left_semi")
    near = df.join(F.broadcast(crowded.join(known, key, "left")), key)
    return df.join(F.broadcast(crowded), key, "left_anti").join(values, key, "left").unionByName(near)
