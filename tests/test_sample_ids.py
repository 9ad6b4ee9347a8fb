"""Sample IDs that are easy to mistake: blank ones, repeated files, and numbers with leading zeros."""

from pangenome_spark.sinks.tables import read_by_sample, write_by_sample


def test_numeric_sample_ids_stay_text_and_later_runs_supersede(spark, tmp_path):
    write_by_sample(spark.createDataFrame([("007", 1), ("7", 2)], "sample_id string, depth int"), f"{tmp_path}/t")
    write_by_sample(spark.createDataFrame([("7", 3)], "sample_id string, depth int"), f"{tmp_path}/t")
    assert sorted((r.sample_id, r.depth) for r in read_by_sample(spark, f"{tmp_path}/t").collect()) == [("007", 1), ("7", 3)]
