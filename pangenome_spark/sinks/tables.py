"""Per-sample Parquet outputs in which a later run supersedes the samples it wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from pangenome_spark.sinks.table_store import finished_folders, new_version


def write_by_sample(df: DataFrame, path: str) -> None:
    """Write ``df`` as ``run=R/sample_id=S`` folders under ``path``.

    Nothing written earlier is touched: ``read_by_sample`` takes each sample from the newest run that
    holds it. Rows are gathered by sample, and a sample too large for one task is split over several.
    """
    df.hint("rebalance", "sample_id").write.partitionBy("sample_id").parquet(f"{path}/run={new_version()}")


def read_by_sample(spark: SparkSession, path: str) -> DataFrame:
    """Each sample's rows from the newest finished run that wrote it; sample IDs stay text."""
    runs = finished_folders(spark, f"{path}/run=*")
    if not runs:
        raise FileNotFoundError(f"no finished run under {path}")
    data = read_with_text_ids(spark, *runs, base=path)
    newest = data.groupBy("sample_id").agg(F.max("run").alias("run"))
    return data.join(newest, ["sample_id", "run"], "left_semi").drop("run")


def read_with_text_ids(spark: SparkSession, *paths: str, base: str) -> DataFrame:
    """Partitioned Parquet folders with sample and run IDs as text, also where they look like numbers."""
    reader = spark.read.option("basePath", base)
    fields = [StructField(f.name, StringType()) if f.name in ("sample_id", "run") else f for f in reader.parquet(*paths).schema]
    return reader.schema(StructType(fields)).parquet(*paths)
