"""The calling stage as a restartable job writing per-sample calls.

Sites are computed once for all samples. Samples whose calls were committed by an earlier run are
skipped; the others are genotyped together, their calls written under ``calls/sample_id=S/run=R``
and then committed under ``commits/sample_id=S/run=R`` in one job, as in the coverage stage.
Every sample gets a status: SUCCESS, or FAILED when calling it raised an error or none of its
alignments is mapped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pangenome_spark.operators import calling as C
from pangenome_spark.operators import coverage as V
from pangenome_spark.operators import sites as S
from pangenome_spark.plans.coverage_stage import append_run, commit, committed, path_exists, read_committed
from pangenome_spark.plans.isolation import run_isolated
from pangenome_spark.session import materialize
from pangenome_spark.sources.gfa import graph_from_tables
from pangenome_spark.sources.tables import read_table


def run_calling_stage(spark: SparkSession, data_dir: str, out_dir: str, min_mapq: int = 0,
                      resume: bool = True) -> DataFrame:
    """Call every sample of ``read_alignments`` lacking committed calls; return sample_id,
    calls (committed non-reference calls) and status for every sample."""
    aln = read_table(spark, data_dir, "read_alignments")
    samples = aln.select("sample_id").distinct()
    pending = materialize(samples.join(committed(spark, out_dir), "sample_id", "left_anti") if resume else samples)
    failed = {}
    if not pending.isEmpty():
        alleles, _, walks = S.variant_sites(graph_from_tables(spark, data_dir), with_walks=True)
        edges = materialize(C.allele_edges(walks))

        def call(group: DataFrame) -> None:
            run = uuid.uuid4().hex
            depth = V.edge_coverage(aln.join(group, "sample_id", "left_semi"), min_mapq)
            append_run(C.site_calls(C.genotype_sites(C.site_support(edges, depth)), alleles), run, f"{out_dir}/calls")
            commit(group, run, out_dir)

        failed = run_isolated(pending, call)
    mapped = F.bool_or(F.col("walk").isNotNull()).alias("mapped")
    result = aln.groupBy("sample_id").agg(mapped).withColumn("failed", F.col("sample_id").isin(list(failed)))
    if path_exists(spark, f"{out_dir}/calls"):
        n_calls = committed_calls(spark, out_dir).groupBy("sample_id").agg(F.count(F.lit(1)).alias("calls"))
        result = result.join(n_calls, "sample_id", "left")
    else:
        result = result.withColumn("calls", F.lit(0))
    return result.select("sample_id", F.coalesce("calls", F.lit(0)).cast("long").alias("calls"),
                         F.when(F.col("mapped") & ~F.col("failed"), "SUCCESS").otherwise("FAILED").alias("status"))


def committed_calls(spark: SparkSession, out_dir: str) -> DataFrame:
    return read_committed(spark, out_dir, "calls")
