"""Vector search against brute force, with ties, copies and rows that take no part."""

import numpy as np
import pytest

from pangenome_spark.llm import kd_search, multi_index
from pangenome_spark.llm.vectors import every_fiftieth, valid_vectors


@pytest.fixture(scope="module")
def table(spark):
    points = np.random.default_rng(0).normal(size=(1200, 16)).round(2)
    points[100:300] = points[100]
    rows = [(k, p.tolist()) for k, p in enumerate(points)]
    odd = [(5000, None), (5050, [1.0, None]), (5100, [float("nan")] * 16), (None, points[0].tolist()), (0, points[0].tolist()), (5150, [])]
    return points, spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")


def test_highest_products_are_exact(table):
    points, df = table
    from pyspark.sql import functions as F
    whole = valid_vectors(df).withColumn("vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double")))
    got = kd_search.highest_products(whole, whole.filter(every_fiftieth()), 5).collect()
    steps, want = np.floor(points * 256), []
    for q in range(0, 1200, 50):
        score = steps @ steps[q]
        best = [k for k in np.lexsort((np.arange(1200), -score)) if k != q][:5]
        want += [(q, n + 1, int(k), int(score[k])) for n, k in enumerate(best)]
    assert sorted(map(tuple, got)) == want


def test_largest_cosines_reach_the_recall(table):
    points, df = table
    vectors = valid_vectors(df)
    got = multi_index.largest_cosines(vectors, vectors.filter(every_fiftieth()), 5).collect()
    unit = points / np.linalg.norm(points, axis=1)[:, None]
    near = unit @ unit.T
    np.fill_diagonal(near, -2)
    least = np.sort(near, axis=1)[:, -5]
    assert len(got) == 24 * 5
    assert np.mean([r.score >= least[r.query_id] - 1e-9 for r in got]) >= 0.9
    assert all(abs(r.score - near[r.query_id, r.vec_id]) < 1e-12 for r in got)
