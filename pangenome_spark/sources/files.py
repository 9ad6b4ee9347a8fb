"""Files of a folder: listing them, and reading text files as numbered lines.

Spark splits large plain files between tasks and reads a gzip file in one task. Either way every line gets
its number in the file: lines are numbered inside each split while they are read, and a table with
one row per split holds how many lines come before it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pangenome_spark.session import scratch_path
from pangenome_spark.sources.gff3 import percent_decode

LINES = "file string, line_no long, text string"


def qualified(spark: SparkSession, path: str) -> str:
    """``path`` with its file system, as Spark reports the paths of files."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).makeQualified(p).toString().rstrip("/")


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """path, size, modified of every file below ``folder``, without opening any. Hidden files (names that start with
    a dot or an underscore) are left out."""
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)
    return found.select("path", F.col("length").alias("size"), F.col("modificationTime").alias("modified"))


def without_gz(path: Column) -> Column:
    return F.regexp_replace(path, r"\.gz$", "")


def find_files(spark: SparkSession, folder: str, wanted: DataFrame) -> DataFrame:
    """file, path: where each ``file`` of ``wanted`` lies below ``folder``; missing ones are left out.

    ``x.gz`` also serves as ``x``, but only where ``x`` is absent.
    """
    root = qualified(spark, folder)
    below = F.substring(F.col("path"), len(root) + 1, 1 << 30)
    present = (list_files(spark, folder).select("path", without_gz(below).alias("plain"))
               .groupBy("plain").agg(F.min_by("path", F.length("path")).alias("path")))
    return (wanted.select("file").distinct().withColumn("plain", without_gz(F.concat(F.lit("/"), F.regexp_replace("file", "^/+", ""))))
            .join(present, "plain").select("file", "path"))


def numbered_lines(spark: SparkSession, paths: list[str]) -> DataFrame:
    """path, line_no (from 1 in each file), text of plain and gzip files. Carriage returns stay in the text."""
    if not paths:
        return spark.createDataFrame([], "path string, line_no long, text string")
    # the lines are saved before they are counted, as a second scan may split the files in another way
    place = scratch_path(spark, "lines")
    (spark.read.option("lineSep", "\n").text(paths)
     .select(percent_decode(F.col("_metadata.file_path")).alias("path"), F.col("_metadata.file_block_start").alias("split"),
             F.monotonically_increasing_id().alias("at"), F.col("value").alias("text")).write.parquet(place))
    lines = spark.read.parquet(place)
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy("path", "split").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
              .select("path", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift")))
    # a split is many megabytes of text, so its table is small; joined by a shuffle, all the text would move
    return lines.join(F.broadcast(splits), ["path", "split"]).select("path", (F.col("at") + F.col("shift")).alias("line_no"), "text")


def read_lines(spark: SparkSession, folder: str, wanted: DataFrame) -> DataFrame:
    """file, line_no, text: the lines of the ``wanted`` files (column ``file``) below ``folder``, under the names asked for."""
    found = find_files(spark, folder, wanted)
    paths = [r.path for r in found.select("path").distinct().collect()]
    # both sides as plain paths: a local file is written file:/x by one reader and file:///x by the other
    key = F.regexp_replace("path", "^([a-z0-9]+):/*", "$1:/")
    lines = numbered_lines(spark, paths).withColumn("path", key)
    return lines.join(F.broadcast(found.withColumn("path", key)), "path").select("file", "line_no", "text")
