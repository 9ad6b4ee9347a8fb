"""Prepares a training corpus: good documents, one of each group of near copies, without private data, packed.

Every stage takes (spark, docs, sf_dir), works on all documents that the stage before kept, and returns the
columns of ``documents``; the last returns packed pieces with their token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pangenome_spark.llm import ngram_join, packing, pii, quality
from pangenome_spark.llm.storage import save
from pangenome_spark.sources.tables import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches the threshold."""
    labels = read_table(spark, sf_dir, "labels").filter(~quality.held_out(F.col("doc_id")))
    scored = quality.score_quality(docs, quality.fit_quality(docs, labels))
    return scored.filter(F.col("quality_score") >= quality.THRESHOLD).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, and every document without words."""
    return ngram_join.drop_near_duplicates(docs)


def replace_private(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with surrogates in place of private data."""
    return pii.replace_private_data(docs, b"replace this key").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Training sequences as pieces of documents."""
    return packing.pack_documents(docs, os.environ["TOKENIZER_DIR"])


STAGES = [("quality", keep_good), ("near duplicates", keep_one_of_each), ("private data", replace_private), ("packing", pack)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Applies the stages to ``documents``, each to the saved result of the one before."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = save(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
