from pyspark.sql import functions as F

from pangenome_spark.plans.isolation import run_isolated


def test_failing_samples_do_not_stop_the_others(spark):
    """Made-up work that raises an error for two of the samples."""
    samples = spark.createDataFrame([(f"S{i}",) for i in range(9)], "sample_id string")
    done = []

    def work(group):
        bad = F.col("sample_id").isin("S3", "S7")
        done.extend(r[0] for r in group.select(F.when(bad, F.raise_error(F.lit("broken"))).otherwise(F.col("sample_id"))).collect())

    failed = run_isolated(samples, work)
    assert set(failed) == {"S3", "S7"}
    assert sorted(done) == [f"S{i}" for i in range(9) if i not in (3, 7)]
