"""Sample discovery, registry and run status."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pangenome_spark.functions.filenames import (file_dir, file_name, is_fastq, mate_name, paired_id,
                                                 path_components, single_id)


def listing(files: DataFrame) -> DataFrame:
    """path, dir, name, comps for every listed file."""
    p = F.col("path")
    return files.select("path", file_dir(p).alias("dir"), file_name(p).alias("name"), path_components(p).alias("comps"))


def discover(files: DataFrame) -> DataFrame:
    """sample_id, r1, r2 from a file listing.

    Pass 1 pairs each ``X_1_clean.fq.gz`` with ``X_2_clean.fq.gz`` in the same folder (the last R1
    in path order wins an ID; all R1 files and their mates are consumed). Pass 2 names the first
    unconsumed FASTQ file per ID not taken in pass 1.
    """
    f = listing(files)
    r1 = (f.withColumn("sample_id", paired_id(F.col("name"))).filter(F.col("sample_id").isNotNull())
          .withColumn("mate_name", mate_name(F.col("name"))))
    mates = f.select("dir", F.col("name").alias("mate_name"), F.col("path").alias("r2"))
    p1 = r1.join(mates, ["dir", "mate_name"], "left")
    paired = p1.groupBy("sample_id").agg(F.max_by(F.struct(F.col("path").alias("r1"), "r2"), "comps").alias("w")).select(
        "sample_id", "w.r1", "w.r2")
    consumed = p1.select("path").unionByName(p1.select(F.col("r2").alias("path")).filter(F.col("path").isNotNull()))
    singles = (f.filter(is_fastq(F.col("name"))).join(consumed, "path", "left_anti")
               .withColumn("sample_id", single_id(F.col("name")))
               .join(paired.select("sample_id"), "sample_id", "left_anti")
               .groupBy("sample_id").agg(F.min_by("path", "comps").alias("r1"))
               .select("sample_id", "r1", F.lit(None).cast("string").alias("r2")))
    return paired.unionByName(singles)


def registry_from(sheet: DataFrame, discovered: DataFrame) -> DataFrame:
    """sample_id, r1, r2, source: sheet samples (first line per ID) win over discovered ones."""
    valid = sheet.filter(F.col("sample_id").rlike(r"\S") & F.col("r1").rlike(r"\S"))
    from_sheet = (valid.groupBy("sample_id").agg(F.min_by(F.struct("r1", "r2"), "line_no").alias("w"))
                  .select("sample_id", "w.r1", "w.r2", F.lit("sheet").alias("source")))
    from_listing = (discovered.join(from_sheet.select("sample_id"), "sample_id", "left_anti")
                    .select("sample_id", "r1", "r2", F.lit("listing").alias("source")))
    return from_sheet.unionByName(from_listing)


def merge_into(registry: DataFrame | None, incoming: DataFrame) -> DataFrame:
    """Insert the incoming IDs not yet in ``registry``; existing rows never change."""
    if registry is None:
        return incoming
    return registry.unionByName(incoming.join(registry.select("sample_id"), "sample_id", "left_anti"))


def run_status(sheet: DataFrame, valid_files: DataFrame, alignments: DataFrame) -> DataFrame:
    """sample_id, status (SUCCESS or FAILED), reason: one row per distinct sheet sample ID.

    ``valid_files`` lists files (column ``file``) holding at least one valid read record.
    """
    rows = sheet.withColumn("sample_id", F.coalesce("sample_id", F.lit("")))
    per = rows.groupBy("sample_id").agg(
        F.max((~F.coalesce("r1", F.lit("")).rlike(r"\S")).cast("int")).alias("missing_r1"),
        F.count_distinct(F.struct(F.coalesce("r1", F.lit("\u0000")), F.coalesce("r2", F.lit("\u0000")))).alias("variants"))
    files = rows.select("sample_id", F.explode(F.array_compact(F.array("r1", "r2"))).alias("file")).distinct()
    missing = (files.join(valid_files.select("file").distinct().withColumn("ok", F.lit(1)), "file", "left")
               .groupBy("sample_id").agg(F.count_if(F.col("ok").isNull()).alias("missing_files")))
    covered = (alignments.filter(F.col("walk").isNotNull()).select("sample_id").distinct().withColumn("covered", F.lit(1)))
    d = per.join(missing, "sample_id", "left").join(covered, "sample_id", "left")
    reason = (F.when(~F.col("sample_id").rlike(r"\S"), "blank_id")
              .when(F.col("missing_r1") == 1, "missing_r1")
              .when(F.col("variants") > 1, "conflicting_rows")
              .when(F.coalesce(F.col("missing_files"), F.lit(0)) > 0, "no_reads")
              .when(F.col("covered").isNull(), "no_coverage"))
    return d.select("sample_id", F.when(reason.isNull(), "SUCCESS").otherwise("FAILED").alias("status"), reason.alias("reason"))
