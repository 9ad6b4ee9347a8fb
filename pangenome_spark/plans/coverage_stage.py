"""The coverage stage as a restartable job writing per-sample outputs.

Layout under ``out_dir``::

    base/sample_id=S/run=R/      base coverage runs of sample S written by run R
    edges/sample_id=S/run=R/     edge coverage
    summary/sample_id=S/run=R/   the sample's summary row
    commits/sample_id=S/run=R/   written last; its presence marks S complete as of run R

Samples of one run are computed together, and their commit markers are written in one job after all
their data, so each sample's output becomes visible all at once. When a run fails, its samples are
split until the failing ones stand alone (``isolation``). A sample without a commit
(never started, or stopped half-way) is recomputed under a new run id; earlier partial files stay
where they are and are never read, because readers follow the commits.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pangenome_spark.operators import coverage as V
from pangenome_spark.plans.isolation import run_isolated
from pangenome_spark.session import materialize
from pangenome_spark.sinks.tables import read_with_text_ids
from pangenome_spark.sources.gfa import nodes_from_segments
from pangenome_spark.sources.sheet import sheet_samples
from pangenome_spark.sources.tables import read_table

SUMMARY_SCHEMA = "sample_id string, alignments long, covered_bases long, total_depth long, edges long"


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def committed(spark: SparkSession, out_dir: str) -> DataFrame:
    """sample_id, run: the committed run of every complete sample (the latest if several)."""
    if not path_exists(spark, f"{out_dir}/commits"):
        return spark.createDataFrame([], "sample_id string, run string")
    c = read_with_text_ids(spark, f"{out_dir}/commits", base=f"{out_dir}/commits").select("sample_id", F.col("run").cast("string"), "committed_at")
    return c.groupBy("sample_id").agg(F.max_by("run", "committed_at").alias("run"))


def read_committed(spark: SparkSession, out_dir: str, table: str) -> DataFrame:
    """The rows of ``table`` (base, edges or summary) from committed runs only."""
    runs = committed(spark, out_dir)
    data = read_with_text_ids(spark, f"{out_dir}/{table}", base=f"{out_dir}/{table}")
    return data.join(runs, ["sample_id", "run"], "left_semi").drop("run")


def append_run(df: DataFrame, run: str, path: str) -> None:
    (df.withColumn("run", F.lit(run)).hint("rebalance", "sample_id")
     .write.mode("append").partitionBy("sample_id", "run").parquet(path))


def commit(samples: DataFrame, run: str, out_dir: str) -> None:
    """Mark every sample of a finished run complete."""
    append_run(samples.select("sample_id", F.current_timestamp().alias("committed_at")), run, f"{out_dir}/commits")


def run_coverage_stage(spark: SparkSession, data_dir: str, out_dir: str, min_mapq: int = 0,
                       resume: bool = True) -> DataFrame:
    """Compute and commit coverage for the sheet's samples lacking a committed output (all of them when
    ``resume`` is False). Returns one summary row per sheet sample with its status: FAILED when its
    coverage raised an error or it has no counted alignment."""
    samples = sheet_samples(read_table(spark, data_dir, "sheet_lines"))
    pending = materialize(samples.join(committed(spark, out_dir), "sample_id", "left_anti") if resume else samples)
    nodes = nodes_from_segments(read_table(spark, data_dir, "gfa_segments"))

    def cover(group: DataFrame) -> None:
        run = uuid.uuid4().hex
        aln = read_table(spark, data_dir, "read_alignments").join(group, "sample_id", "left_semi")
        counted = materialize(V.counted_alignments(aln, min_mapq))
        runs = V.depth_runs(V.alignment_node_spans(counted, nodes))
        edges = V.edge_coverage(aln, counted=counted)
        for name, df in (("base", runs), ("edges", edges), ("summary", V.summary_per_sample(group, counted, runs, edges))):
            append_run(df, run, f"{out_dir}/{name}")
        commit(group, run, out_dir)

    failed = run_isolated(pending, cover)
    result = samples.filter(~F.col("sample_id").isin(list(failed)))
    if path_exists(spark, f"{out_dir}/summary"):
        result = result.join(read_committed(spark, out_dir, "summary"), "sample_id")
    else:
        result = spark.createDataFrame([], SUMMARY_SCHEMA)
    errors = spark.createDataFrame([(s, 0, 0, 0, 0) for s in sorted(failed)], SUMMARY_SCHEMA)
    return result.select(errors.columns).unionByName(errors).withColumn(
        "status", F.when(F.col("alignments") > 0, "SUCCESS").otherwise("FAILED"))
