"""From crawled documents to packed training sequences, in five stages.

Every stage takes (spark, docs, folder of the raw tables) and returns a
DataFrame; ``run`` writes each result as Parquet in the shared folder and
hands what it reads back to the next stage.  All but the last return the
columns of the documents they keep.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from marketlake.llm import exact_dedup, packing, quality_classifier, quality_rules, simhash
from marketlake.llm.queries import quality_model, tokenizer_definition
from marketlake.sources.tables import read_table, shared_folder


def passing_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules and whose host does."""
    return quality_rules.keep_good_documents(docs)


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the classifier scores at one half or more.  It learns
    from the labelled raw documents, as the rules have removed bad examples."""
    return docs.where(quality_classifier.quality_score(docs, quality_model(spark, sf_dir)) >= 0.5)


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each component of near-equal texts."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, radius=2)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The remaining documents as pieces of full training sequences, with their
    token ids."""
    return packing.pack_documents(docs, tokenizer_definition("byte_bpe_50k.json"), with_ids=True)


STAGES = [
    ("quality rules", passing_rules),
    ("quality classifier", good_quality),
    ("exact dedup", without_copies),
    ("near dedup", without_near_copies),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    folder = f"{shared_folder(spark)}/corpus_pipeline/{uuid.uuid4().hex}"
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/stage{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
