"""Reports on assemblies, lifted sites, sample identity and unmapped reads, on small hand-worked inputs."""

import pandas as pd

from pangenome_spark.operators.paths import path_tiles, step_offsets, walk_steps
from pangenome_spark.plans import  coverage_jobs, sites_jobs
from pangenome_spark.sources.gfa import graph_from_tables
from tests.util import GOLDEN_WALKS, golden_graph_dir, write_tables


def test_lifted_sites_spell_their_alleles(spark, tmp_path):
    """alt1 is written backwards here; both paths start inside their contig."""
    d = golden_graph_dir(tmp_path)
    walks = GOLDEN_WALKS.assign(seq_start=[0, 100, 7], walk=[GOLDEN_WALKS.walk[0], "<8<7<6<4<3<1", GOLDEN_WALKS.walk[2]])
    write_tables(d, {"gfa_walks": walks})
    got = sites_jobs.lift_sites_to_genomes(spark, d)
    g = graph_from_tables(spark, d)
    paths = {r.path_name: r.seq for r in path_tiles(step_offsets(walk_steps(g.walks), g.nodes), g.nodes).collect()}
    alleles = {(r.site_id, r.allele_idx): r.seq for r in sites_jobs.variant_sites(spark, d).collect()}
    prefixed = {">4>6"}  # the only site with an empty allele
    rows = got.collect()
    assert {(r.site_id, r.genome) for r in rows} >= {(">1>4", "alt1"), (">1>4", "alt2"), (">4>6", "alt1")}
    complement = str.maketrans("ACGT", "TGCA")
    for r in rows:
        first = {"alt1": 100, "alt2": 7}[r.genome]
        seq = paths[r.path_name][r.start - first:r.end - first]
        seq = seq if r.same_strand else seq[::-1].translate(complement)
        assert r.same_strand == (r.genome == "alt2")
        assert alleles[r.site_id, r.allele_idx][r.site_id in prefixed:] == seq


def test_samples_match_the_haplotypes_they_come_from(spark, sf_dir):
    got = coverage_jobs.sample_genome_match(spark, sf_dir).toPandas()
    assert (got.matches <= got.sites).all() and got.groupby("sample_id")["rank"].apply(lambda r: sorted(r) == list(range(1, len(r) + 1))).all()
    gts = coverage_jobs.cohort_genotype_matrix(spark, sf_dir).toPandas()
    calls = sites_jobs.graph_genotypes(spark, sf_dir).toPandas().dropna(subset=["allele_idx"])
    both = gts[gts["gt"] != "./."].merge(calls, on="site_id")
    both["hit"] = [str(int(a)) in gt.split("/") for a, gt in zip(both.allele_idx, both["gt"])]
    want = both.groupby(["sample_id", "genome", "haplotype"]).hit.agg(["size", "sum"])
    mine = got[got.genome != "HR1"].set_index(["sample_id", "genome", "haplotype"])
    assert {k: tuple(v) for k, v in want.iterrows()} == {k: (r.sites, r.matches) for k, r in mine.iterrows() if r.sites}
