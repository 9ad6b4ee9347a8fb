"""Text files with given names, written by Spark tasks."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_named_files(lines: DataFrame, folder: str, name: str = "file", order: Sequence[str] = ("line_no",), text: str = "text") -> list[str]:
    """One file per value of ``name`` (a path below ``folder``) with its lines in ``order``; names ending in .gz are compressed.

    Spark writes the files under a folder of their own, so a repeated or lost task leaves no half file;
    then each is moved to its name. A file that exists is an error and stays as it is. Returns the names in order.
    """
    spark = lines.sparkSession
    names = sorted(r[0] for r in lines.select(name).distinct().collect())
    ids = spark.createDataFrame(list(enumerate(names)), f"_file int, {name} string")
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    root = hadoop.Path(folder)
    files = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    taken = [n for n in names if files.exists(hadoop.Path(f"{folder}/{n.lstrip('/')}"))]
    if taken:
        raise FileExistsError(f"{len(taken)} files exist below {folder}, such as {taken[0]}")
    parts = f"{folder}/_parts-{uuid.uuid4().hex}"
    numbered = lines.join(F.broadcast(ids), name).select("_file", *order, F.col(text).alias("_text"))
    packed = F.col("_file").isin([k for k, n in enumerate(names) if n.endswith(".gz")])
    for kind, rows in (("gzip", numbered.filter(packed)), ("none", numbered.filter(~packed))):
        (rows.repartition("_file").sortWithinPartitions("_file", *order).select("_file", "_text")
         .write.option("compression", kind).option("lineSep", "\n").partitionBy("_file").text(f"{parts}/{kind}"))
    for part in files.globStatus(hadoop.Path(f"{parts}/*/_file=*/part-*")):
        written = part.getPath()
        target = hadoop.Path(f"{folder}/{names[int(written.getParent().getName().split('=')[1])].lstrip('/')}")
        files.mkdirs(target.getParent())
        if not files.rename(written, target):
            raise OSError(f"cannot move a written file to {target}")
    files.delete(hadoop.Path(parts), True)
    return names
