"""Kinship and gene expression against plain Python."""

from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from pangenome_spark.operators import expression, kinship, population
from pangenome_spark.plans import coverage_jobs as J
from pangenome_spark.sources.gff3 import unique_features
from tests.brute_graph import PlainGraph
from tests.util import rows_of


def _kinship(genotypes, samples):
    called = defaultdict(dict)
    for site, sample, gt in genotypes:
        if gt != "./.":
            called[sample][site] = sorted(gt.split("/"))
    rows = []
    for a, b in combinations(sorted(samples), 2):
        both = [(called[a][s], called[b][s]) for s in called[a].keys() & called[b].keys()]
        shared = sum(sum((Counter(x) & Counter(y)).values()) for x, y in both)
        het = lambda g: g[0] != g[1]
        hets = sum(het(x) + het(y) for x, y in both)
        same = sum(x == y and het(x) for x, y in both)
        opposite = sum(not het(x) and not het(y) and x != y for x, y in both)
        rows.append((a, b, len(both), round(shared / len(both) / 2, 9) if both else None, round((same - 2 * opposite) / hets, 9) if hets else None))
    return sorted(rows, key=repr)


@pytest.mark.parametrize("block", [1024, 3])
def test_kinship_of_made_up_cohort(spark, monkeypatch, block):
    monkeypatch.setattr(population.summed_products, "__defaults__", (block,))
    rng = np.random.default_rng(2)
    samples = [f"s{k}" for k in range(8)] + ["S1"]
    genotypes = [(f"x{site}", s, str(rng.choice(["0/0", "0/1", "1/1", "1/2", "2/2", "./."]))) for site in range(60) for s in samples]
    genotypes += [("only", "never", "./."), ("one", "inbred", "1/1")]
    df = spark.createDataFrame(genotypes, "site_id string, sample_id string, gt string").repartition(5)
    assert rows_of(kinship.sample_pairs(df, df)) == _kinship(genotypes, [*samples, "never", "inbred"])
    assert kinship.sample_pairs(df.limit(0), df.limit(0)).count() == 0


def test_kinship_of_stored_cohort(spark, odd_dir):
    genotypes = [tuple(r) for r in J.genotype_from_support(spark, odd_dir).select("site_id", "sample_id", "gt").collect()]
    assert rows_of(J.sample_kinship(spark, odd_dir)) == _kinship(genotypes, {g[1] for g in genotypes})


def _expression(folder, features):
    graph = PlainGraph(folder)
    by_id, genes = defaultdict(list), {f.line_no: f for f in features if not f.parents}
    for f in features:
        by_id[f.feature_id].append(f)

    def above(f, seen):
        if not f.parents:
            return {f.line_no}
        return {g for p in f.parents if p for x in by_id[p] if x.line_no not in seen for g in above(x, seen | {x.line_no})}

    exonic = defaultdict(set)
    for f in features:
        if f.type == "exon":
            for g in above(f, {f.line_no}) if f.parents else ():
                exonic[g] |= {(f.contig, p) for p in range(f.start, f.end)}
    for g, f in genes.items():
        exonic[g] = exonic[g] or {(f.contig, p) for p in range(f.start, f.end)}
    genes_at = defaultdict(set)
    for g in genes:
        for p in exonic[g]:
            genes_at[p].add(g)
    of_base = {base: set().union(*(genes_at.get(p, set()) for p in places)) for base, places in graph.reference_bases({0}).items()}
    touched, samples = defaultdict(set), set()
    for a in pd.read_parquet(f"{folder}/read_alignments.parquet").itertuples():
        samples.add(a.sample_id)
        if a.walk is None or pd.isna(a.walk_start) or pd.isna(a.walk_end):
            continue
        at = 0
        for step in a.walk:
            n = len(graph.seqs.get(step["node_id"], ""))
            for k in range(max(0, int(a.walk_start) - at), min(n, int(a.walk_end) - at)):
                touched[a.sample_id, a.read_name] |= of_base.get((step["node_id"], n - 1 - k if step["is_rev"] else k), set())
            at += n
    counts = Counter((s, *found) for (s, _), found in touched.items() if len(found) == 1)
    rows = []
    for s in samples:
        whole = sum(counts[s, g] / len(exonic[g]) for g in genes if exonic[g])
        rows += [(g, f.feature_id, s, len(exonic[g]), counts[s, g], round(1e6 * counts[s, g] / len(exonic[g]) / whole, 6) if counts[s, g] else 0.0)
                 for g, f in genes.items()]
    return sorted(rows, key=repr)


def test_expression(spark, odd_dir):
    features = unique_features(spark.read.parquet(f"{odd_dir}/gff_lines.parquet")).collect()
    want = _expression(odd_dir, features)
    got = sorted(((*r[:5], round(r[5], 6)) for r in J.gene_expression(spark, odd_dir).collect()), key=repr)
    assert sum(r[4] for r in want) > 0 and [r[:5] for r in got] == [r[:5] for r in want]
    assert np.allclose([r[5] for r in got], [r[5] for r in want], rtol=1e-9, atol=1e-5)


def test_exons_through_parents(spark):
    rows = [(1, "g", "gene", "c", 0, 100, []), (2, "t", "mRNA", "c", 0, 100, ["g"]), (3, "u", "mRNA", "c", 0, 100, ["g"]),
            (4, None, "exon", "c", 10, 20, ["t", "u"]), (5, None, "exon", "c", 15, 30, ["u"]), (6, None, "exon", "c", 30, 40, ["t"]),
            (7, None, "exon", "c", 60, 70, ["g"]), (8, "h", "gene", "c", 5, 9, []), (9, "x", "exon", "c", 0, 5, ["y"]), (10, "y", "mRNA", "c", 0, 5, ["x"])]
    df = spark.createDataFrame(rows, "line_no long, feature_id string, type string, contig string, start long, end long, parents array<string>")
    assert rows_of(expression.exonic_intervals(df)) == [(1, "c", 10, 40), (1, "c", 60, 70), (8, "c", 5, 9)]
