"""Number of tokens of every document, from a cache of counts.

A text that was counted once need not be encoded again.  The cache stores, for
each version of a tokenizer, the digest of a text and its number of tokens.
Documents are digested where they are read and looked up in the cache.  Only
the distinct texts that it lacks are encoded, one copy of each, and their
counts are appended.  Then every document takes its count from the cache.

Texts that differ in white space alone share an entry, as the tokenizer drops
white space: each run of it counts as one blank, and none at the ends.

The cache is a Parquet folder partitioned by the digest of the tokenizer's
definition, so a new definition never meets old counts.  Each of its rows is
right by itself.  So a job that stops midway, or two that append at once, do no
harm: the next one takes what is there, and repeated entries count once.

Defined results: a null text counts as empty; an empty table gives an empty
result; rows that repeat an id, or have none, are counted each for itself.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from marketlake.llm.bpe import load_encoder
from marketlake.llm.common import BROADCAST_KEYS, attach, materialise
from marketlake.sources.tables import path_exists

MAX_TOKENS = 2048


def content_digest(text: Column) -> Column:
    """SHA-256 of a text whose white space is reduced to single blanks."""
    return F.unhex(F.sha2(F.trim(F.regexp_replace(F.coalesce(text, F.lit("")), r"[ \t\n\x0B\f\r]+", " ")), 256))


def number_of_tokens(text: Column, definition: str) -> Column:
    @pandas_udf("long")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = load_encoder(definition)
        for texts in batches:
            yield pd.Series([len(encoder.encode(text)) // 4 for text in texts], dtype="int64")

    return count(text)


def stored_counts(docs: DataFrame, cache: str, tokenizer: str) -> DataFrame:
    """(digest, n_tokens) of the texts that ``cache`` knows for a tokenizer."""
    spark, schema = docs.sparkSession, "digest binary, n_tokens long, tokenizer string"
    known = spark.read.schema(schema).parquet(cache) if path_exists(spark, cache) else spark.createDataFrame([], schema)
    return known.where(F.col("tokenizer") == tokenizer).groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))


def add_missing(docs: DataFrame, text_column: str, digests: DataFrame, definition: str, cache: str, tokenizer: str) -> int:
    """Count the texts whose digest ``cache`` lacks, append them, and return how
    many there were.  ``digests`` has each digest of ``docs`` once."""
    missing = materialise(digests.select("digest").join(stored_counts(docs, cache, tokenizer), "digest", "left_anti"))
    number = missing.count()
    if number:
        texts = docs.select(content_digest(F.col(text_column)).alias("digest"), F.col(text_column).alias("text"))
        if number <= BROADCAST_KEYS:
            # Few texts are new: the others stay where they are.
            texts = texts.join(F.broadcast(missing), "digest", "left_semi")
        once = texts.groupBy("digest").agg(F.first("text").alias("text")).join(missing, "digest", "left_semi")
        counted = once.select("digest", number_of_tokens(F.col("text"), definition).alias("n_tokens"), F.lit(tokenizer).alias("tokenizer"))
        counted.write.mode("append").partitionBy("tokenizer").parquet(cache)
    return number


def count_tokens(
    docs: DataFrame, definition: str, cache: str, id_column: str = "doc_id", text_column: str = "text", max_tokens: int = MAX_TOKENS
) -> DataFrame:
    """One row per row of ``docs``: doc_id, n_bytes (UTF-8), n_tokens, and
    over_limit, whether it has more than ``max_tokens``.

    ``definition`` is the text of the tokenizer's JSON file.  ``cache`` is a
    folder that all executors share; it need not exist yet."""
    tokenizer = hashlib.sha256(definition.encode()).hexdigest()
    text = F.coalesce(F.col(text_column), F.lit(""))
    keyed = materialise(
        docs.select(F.col(id_column).alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"), content_digest(text).alias("digest"))
    )
    digests = materialise(keyed.groupBy("digest").count())
    add_missing(docs, text_column, digests, definition, cache, tokenizer)
    counted = attach(keyed, "digest", digests, stored_counts(docs, cache, tokenizer))
    return counted.select("doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > max_tokens).alias("over_limit"))
