"""The document operators applied to the tables of a folder.

Every function takes the session and a folder with one ``<table>.parquet`` per
table, and returns one row per document or page."""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlake.llm import (
    bpe,
    exact_dedup,
    filter_audit,
    html_content,
    language_id,
    packing,
    quality_classifier,
    quality_rules,
    sharding,
    simhash,
    source_divergence,
    token_counts,
)
from marketlake.llm.common import fold
from marketlake.sources.tables import read_table, shared_folder

#: One of this many folds of the labelled documents is held out.
QUALITY_FOLDS = 3
HELD_OUT_QUALITY_FOLD = 1
LANGUAGE_FOLDS = 5
HELD_OUT_LANGUAGE_FOLD = 0

SHARDS = [f"shard-{number:03d}" for number in range(256)]


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer's JSON file in ``folder``, which defaults to the
    folder that the environment variable TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document, by models that never saw the held-out
    fold."""
    docs = read_table(spark, root, "documents")
    held_out = fold(F.col("doc_id"), LANGUAGE_FOLDS) == HELD_OUT_LANGUAGE_FOLD
    models = language_id.fit(docs.where(~held_out))
    found = docs.select("doc_id", held_out.alias("held_out"), language_id.identified(docs, models).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.language").alias("lang_pred"), "found.score", "found.cross_entropy", "found.rejected"
    )


def document_quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text measures of every document, and whether it and its host pass."""
    return quality_rules.judge_documents(read_table(spark, root, "documents"))


def quality_model(spark: SparkSession, root: str) -> quality_classifier.Model:
    """The quality classifier, trained without the held-out fold."""
    labels = read_table(spark, root, "labels").where(fold(F.col("doc_id"), QUALITY_FOLDS) != HELD_OUT_QUALITY_FOLD)
    return quality_classifier.fit(read_table(spark, root, "documents"), labels)


def document_quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """The classifier's quality score of every document."""
    docs = read_table(spark, root, "documents")
    score = quality_classifier.quality_score(docs, quality_model(spark, root))
    return docs.select(
        "doc_id", (fold(F.col("doc_id"), QUALITY_FOLDS) == HELD_OUT_QUALITY_FOLD).alias("held_out"), score.alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def document_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return simhash.near_duplicates(read_table(spark, root, "documents"), shingle_words=3, radius=2)


def document_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """For every document, the copy of its text that stays."""
    return exact_dedup.duplicate_groups(read_table(spark, root, "documents"))


def document_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents, tokenised and packed into sequences of 2048 ids."""
    return packing.pack_documents(read_table(spark, root, "documents"), tokenizer_definition("byte_bpe_50k.json"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, root, "pages")
    return pages.select("page_id", "url", html_content.extracted_text("html").alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """The shard of every document."""
    return sharding.place_documents(read_table(spark, root, "documents"), SHARDS).select("doc_id", "slot", "shard")


def document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Number and digest of every document's tokens, and the digest of the text
    that they decode to."""
    definition = tokenizer_definition("word_bpe_49k.json")
    docs = read_table(spark, root, "documents")
    return docs.select("doc_id", bpe.round_trip(F.col("text"), definition).alias("tokens")).select("doc_id", "tokens.*").select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_differences(spark: SparkSession, root: str) -> DataFrame:
    """How the sources of each language differ, and by which terms."""
    return source_divergence.audit_sources(read_table(spark, root, "documents"))


def document_token_counts(spark: SparkSession, root: str, cache: str | None = None) -> DataFrame:
    """Number of tokens of every document.  Counts are taken from the folder
    ``cache`` and added to it; without one, a new folder serves this run."""
    cache = cache or f"{shared_folder(spark)}/token_counts/{uuid.uuid4().hex}"
    return token_counts.count_tokens(read_table(spark, root, "documents"), tokenizer_definition("word_bpe_49k.json"), cache)


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What each of five filters removes in every order of them, by language."""
    return filter_audit.audit_filters(read_table(spark, root, "documents"), read_table(spark, root, "labels"))
