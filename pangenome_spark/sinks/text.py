"""Text outputs.

A file's lines come as a DataFrame with a ``line`` column and sort columns. A single text (one GFA,
one graph VCF) is sorted by ranges and written as part files, one for each range: a small text has one,
and those of a large one, joined in name order, are the file, also when they are gzip files. Per-group files (one GFF3 per genome, one VCF per sample) are written with
``partitionBy``, so each group is written by its own tasks in parallel. Every writer needs a new
folder: one that exists is an error, never replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def write_lines(lines: DataFrame, path: str, order: Sequence[str], compression: str | None = None) -> None:
    """One text (part files in folder ``path``, in name order) holding ``line`` in ``order``."""
    writer = lines.repartitionByRange(*order).sortWithinPartitions(*order).select("line").write
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_lines_by(lines: DataFrame, path: str, by: Sequence[str], order: Sequence[str],
                   compression: str | None = None) -> None:
    """One text file per value of ``by`` (as ``by=value`` folders), lines in ``order``."""
    d = lines.repartition(*[F.col(c) for c in by]).sortWithinPartitions(*by, *order).select(*by, "line")
    writer = d.write.partitionBy(*by)
    if compression:
        writer = writer.option("compression", compression)
    writer.text(path)


def write_tsv(df: DataFrame, path: str, header: bool = True) -> None:
    df.write.option("sep", "\t").option("header", header).option("emptyValue", "").csv(path)


def write_sample_sheet(samples: DataFrame, path: str) -> bool:
    """CSV with header ``SampleID,R1,R2``, sorted by ID, empty R2 as an empty field.

    Writes nothing and returns False when there are no samples.
    """
    if samples.limit(1).count() == 0:
        return False
    (samples.select(F.col("sample_id").alias("SampleID"), F.col("r1").alias("R1"), F.coalesce("r2", F.lit("")).alias("R2"))
     .repartition(1).sortWithinPartitions("SampleID")
     .write.option("header", True).option("emptyValue", "").option("quoteAll", False).csv(path))
    return True


def gaf_lines(walks: DataFrame) -> DataFrame:
    """GAF rows of feature walks: name, length, 0, length, +, walk, walk length, start, end,
    matches, block length, 255."""
    n = F.col("walk_end") - F.col("walk_start")
    return walks.select("line_no", F.concat_ws(
        "\t", F.coalesce("feature_id", F.col("line_no").cast("string")), n.cast("string"), F.lit("0"), n.cast("string"),
        F.lit("+"), "walk", F.col("walk_len").cast("string"), F.col("walk_start").cast("string"),
        F.col("walk_end").cast("string"), n.cast("string"), n.cast("string"), F.lit("255")).alias("line"))
