"""Keeps token totals by source, language and tokenizer version current as documents change.

Each batch of changes adds signed entries for the documents it touches: an insert adds a document's count,
a delete takes away what is on record for it, and a revision does both. Totals are sums of entries, so a
batch costs as much as its own documents, and no total is ever recomputed from texts.

A ledger folder holds ``entries`` and ``totals`` of every attempt at a batch, and ``commits``, which name the
attempt that counts. Only a finished attempt is committed, a committed batch is not applied again, and of two
attempts committed at once the first by name counts. So a batch that failed half-way can simply be repeated.

Null and empty texts are documents of no tokens. A document id that occurs several times in a batch counts
each time, and a later change takes all its rows away. Rows without an id are counted and cannot be changed
later. A null source or language is a group of its own. Other columns are ignored, and an empty batch changes
nothing.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pangenome_spark.llm.byte_bpe import ByteEncoder
from pangenome_spark.session import scratch_path
from pangenome_spark.sources.tables import read_table

GROUP = ["source", "lang", "version"]
TOTALS = "source string, lang string, version string, documents long, tokens long"
ENTRIES = f"doc_id long, {TOTALS}"
COMMITS = "batch string, attempt string"


def count_tokens(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """doc_id, source, lang and the number of tokens of every text."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(tokenizer_dir)
        for batch in batches:
            tokens = pa.array([len(encoder.encode(text.as_py() or "")) for text in batch.column(3)], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], tokens], names=["doc_id", "source", "lang", "tokens"])

    columns = [F.col("doc_id").cast("long"), *(F.col(c).cast("string") for c in ("source", "lang", "text"))]
    return docs.select(columns).mapInArrow(count, "doc_id long, source string, lang string, tokens long")


class TokenLedger:
    """Token totals in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path

    def _commits(self) -> DataFrame:
        """The attempt that counts for each committed batch."""
        folder = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{self.path}/commits")
        if not folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
            return self.spark.createDataFrame([], COMMITS)
        return self.spark.read.schema(COMMITS).parquet(f"{self.path}/commits").groupBy("batch").agg(F.min("attempt").alias("attempt"))

    def _committed(self, table: str, schema: str) -> DataFrame:
        commits = self._commits()
        if commits.isEmpty():
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(f"{schema}, attempt string").parquet(f"{self.path}/{table}")
        return rows.join(commits.select("attempt"), "attempt", "left_semi").drop("attempt")

    def apply(self, batch: str, changed: DataFrame, version: str, tokenizer_dir: str, deleted: DataFrame | None = None) -> bool:
        """Counts the new or revised documents ``changed`` (doc_id, source, lang, text) and takes away those of
        ``deleted`` (doc_id). False if the batch has been committed before."""
        if not self._commits().filter(F.col("batch") == batch).isEmpty():
            return False
        attempt = uuid.uuid4().hex
        touched = changed.select(F.col("doc_id").cast("long"))
        touched = (touched if deleted is None else touched.union(deleted.select(F.col("doc_id").cast("long")))).distinct()
        on_record = self._committed("entries", ENTRIES)
        gone = (on_record.join(touched, "doc_id", "left_semi").groupBy("doc_id", *GROUP)
                .agg((-F.sum("documents")).alias("documents"), (-F.sum("tokens")).alias("tokens")).filter("documents != 0"))
        new = count_tokens(changed, tokenizer_dir).select(
            "doc_id", "source", "lang", F.lit(version).alias("version"), F.lit(1).cast("long").alias("documents"), "tokens")
        (new.unionByName(gone).withColumn("attempt", F.lit(attempt))
         .write.partitionBy("attempt").parquet(f"{self.path}/entries", mode="append"))
        entries = self.spark.read.schema(f"{ENTRIES}, attempt string").parquet(f"{self.path}/entries").filter(F.col("attempt") == attempt)
        (entries.groupBy("attempt", *GROUP).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
         .write.partitionBy("attempt").parquet(f"{self.path}/totals", mode="append"))
        self.spark.createDataFrame([(batch, attempt)], COMMITS).coalesce(1).write.parquet(f"{self.path}/commits", mode="append")
        return True

    def totals(self) -> DataFrame:
        """Documents and tokens of every source, language and tokenizer version that has documents."""
        return (self._committed("totals", TOTALS).groupBy(*GROUP)
                .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens")).filter("documents > 0"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token totals after the whole ``documents`` table has come in as one batch of a new ledger."""
    ledger = TokenLedger(spark, scratch_path(spark, "token-ledger"))
    ledger.apply("documents", read_table(spark, data_dir, "documents"), "byte_bpe_50k", os.environ["TOKENIZER_DIR"])
    return ledger.totals()
