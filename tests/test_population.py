"""Principal components against NumPy on the whole genotype matrix."""

import numpy as np
import pytest

from pangenome_spark.operators import population
from pangenome_spark.plans import coverage_jobs as J
from tests.util import rows_of


def _expected(genotypes, samples):
    sites = sorted({g[0] for g in genotypes if g[2] != "./."})
    x = np.full((len(samples), len(sites)), np.nan)
    for site, sample, gt in genotypes:
        if gt != "./.":
            x[samples.index(sample), sites.index(site)] = sum(a != "0" for a in gt.split("/"))
    x = np.where(np.isnan(x), np.nanmean(x, axis=0), x) if sites else np.zeros((len(samples), 1))
    x = x - x.mean(axis=0)
    u, s, _ = np.linalg.svd(x, full_matrices=False)
    return u * s, s ** 2 / max((s ** 2).sum(), 1e-300)


def _check(got, genotypes, samples):
    place, share = _expected(genotypes, samples)
    assert len(got) == 4 * len(samples)
    for c in range(4):
        mine = {s: (x, e) for s, k, x, e in got if k == c + 1}
        x = np.array([mine[s][0] for s in samples])
        want = place[:, c] if c < place.shape[1] and share[c] > 1e-9 else np.zeros(len(samples))
        assert min(np.abs(x - want).max(), np.abs(x + want).max()) <= 0.001 * max(np.abs(want).max(), 1e-6)
        assert abs(mine[samples[0]][1] - (share[c] if want.any() else 0)) < 1e-6


@pytest.mark.parametrize("block", [1024, 3])
def test_made_up_cohort(spark, monkeypatch, block):
    monkeypatch.setattr(population.summed_products, "__defaults__", (block,))
    rng = np.random.default_rng(1)
    samples = [f"s{k}" for k in range(8)]
    genotypes = [(f"x{site}", s, rng.choice(["0/0", "0/1", "1/1", "1/2", "./."], p=[0.2, 0.3, 0.3, 0.1, 0.1] if k < 4 else [0.7, 0.1, 0.1, 0, 0.1]))
                 for site in range(200) for k, s in enumerate(samples)]
    genotypes += [("none", s, "./.") for s in samples] + [("same", s, "0/1") for s in samples]
    df = spark.createDataFrame([tuple(map(str, g)) for g in genotypes], "site_id string, sample_id string, gt string").repartition(5)
    _check(rows_of(population.principal_components(df, df)), genotypes, samples)


def test_cohort_without_variance(spark):
    df = spark.createDataFrame([("x", "a", "0/1"), ("x", "b", "0/1")], "site_id string, sample_id string, gt string")
    assert {r[2:] for r in rows_of(population.principal_components(df, df))} == {(0.0, 0.0)}
    assert population.principal_components(df.limit(0), df.limit(0)).count() == 0


def test_stored_cohort(spark, odd_dir):
    genotypes = [tuple(r) for r in J.genotype_from_support(spark, odd_dir).select("site_id", "sample_id", "gt").collect()]
    _check(rows_of(J.sample_population_structure(spark, odd_dir)), genotypes, sorted({g[1] for g in genotypes}))
