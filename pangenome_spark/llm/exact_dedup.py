"""Finds documents whose texts are equal when white space is left out.

Texts are compared in full, never by digest alone, and no group of copies is held by one task:

1. Every task first merges the copies among its own rows (Spark's partial aggregation).
2. What is left is merged by digest, content and a salt, so that a text found in every task is spread over
   several.
3. The winners of all salts are merged by digest and content.

Every document then looks up its group by digest. Groups that hold a large share of all rows are few by
definition and reach the documents by broadcast, so their rows are not gathered; the rest is a plain join.
Should two different texts ever share a digest, their documents are looked up by content too.

A null text counts as empty, and all texts without visible characters are equal. A row without an id takes
part but stays only if no copy of its length has one. Rows that repeat an id and a text count each and are
kept or dropped together. Other columns are ignored. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pangenome_spark.llm.storage import save
from pangenome_spark.sources.tables import read_table

SPACE = r"[\x20\x09-\x0D]+"
SALTS = 16
#: A group with at least this share of all rows is broadcast: there can be no more than 1 / share of them.
LARGE_SHARE = 0.001


def digest(content: Column) -> Column:
    return F.sha2(content, 256)


def _contents(docs: DataFrame) -> DataFrame:
    """doc_id, the text without white space, its digest, and the original text's length."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.length(text).alias("chars"),
                       F.regexp_replace(text, SPACE, "").alias("content"))
    return rows.withColumn("digest", digest(F.col("content")))


def _groups(contents: DataFrame, salts: int) -> DataFrame:
    """digest, content, group_size, and first: length and (inverted) id of the row that stays."""
    # the longest text wins, then the smallest id; inverting the bits turns the order of ids round
    rows = contents.select("digest", "content", F.pmod(F.spark_partition_id(), F.lit(salts)).alias("salt"),
                           F.struct("chars", F.bitwise_not("doc_id").alias("inverted_id")).alias("first"))
    by_salt = rows.groupBy("digest", "content", "salt").agg(F.count(F.lit(1)).alias("group_size"), F.max("first").alias("first"))
    return by_salt.groupBy("digest", "content").agg(F.sum("group_size").alias("group_size"), F.max("first").alias("first"))


def exact_duplicates(docs: DataFrame, salts: int = SALTS) -> DataFrame:
    """doc_id, keep_id (the id of the row that stays), group_size, kept, text_sha256: one row per document."""
    contents = _contents(docs)
    found = _groups(contents, salts).select("digest", "content", "group_size", F.bitwise_not("first.inverted_id").alias("keep_id"))
    by_digest = save(found.groupBy("digest").agg(
        F.count(F.lit(1)).alias("contents"), F.sum("group_size").alias("group_size"), F.max("keep_id").alias("keep_id")), "digests")

    rows = save(contents.select("doc_id", "digest"), "document-digests")
    one_text = by_digest.filter("contents = 1").drop("contents")
    total = by_digest.agg(F.sum("group_size")).first()[0] or 0
    is_large = F.col("group_size") >= F.lit(LARGE_SHARE * total)
    large = F.broadcast(one_text.filter(is_large))
    matched = rows.join(large, "digest").union(
        rows.join(F.broadcast(large.select("digest")), "digest", "left_anti").join(one_text.filter(~is_large), "digest"))
    shared = by_digest.filter("contents > 1").select("digest")
    if not shared.isEmpty():
        of_shared = found.join(shared, "digest", "left_semi")
        matched = matched.union(contents.join(of_shared, ["digest", "content"]).select(matched.columns))
    return matched.select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
                          F.col("digest").alias("text_sha256"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the copy of it that stays."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))
