from pyspark.sql import functions as F

from pangenome_spark.plans import coverage_jobs
from pangenome_spark.plans.calling_stage import committed_calls, run_calling_stage
from pangenome_spark.session import scratch_path
from tests.util import rows_of


def test_calling_stage_resumes_and_matches(spark, sf_dir):
    out = scratch_path(spark, "calls-test")
    first = rows_of(run_calling_stage(spark, sf_dir, out))
    assert all(r[2] == "SUCCESS" for r in first)
    stored = rows_of(committed_calls(spark, out).select(
        "sample_id", "site_id", "contig", "pos", "ref", "alts", "gt", "ad", "dp", "gq"))
    assert stored == rows_of(coverage_jobs.call_variants(spark, sf_dir))
    runs_before = spark.read.parquet(f"{out}/commits").select("run").distinct().count()
    again = rows_of(run_calling_stage(spark, sf_dir, out))
    assert again == first
    assert spark.read.parquet(f"{out}/commits").select("run").distinct().count() == runs_before
    assert rows_of(committed_calls(spark, out).filter(F.col("dp") < 0)) == []
