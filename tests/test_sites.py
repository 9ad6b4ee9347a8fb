import pandas as pd
import pytest

from pangenome_spark.plans import sites_jobs as J
from tests.util import golden_graph_dir, rows_of, write_tables


def test_golden_sites(spark, tmp_path):
    d = golden_graph_dir(tmp_path)
    got = rows_of(J.variant_sites(spark, d))
    assert got == [(">1>4", "chrI", 5, 0, "C"), (">1>4", "chrI", 5, 1, "T"),
                   (">4>6", "chrI", 9, 0, "TCCA"), (">4>6", "chrI", 9, 1, "T"), (">4>6", "chrI", 9, 2, "TTGG"),
                   (">6>8", "chrI", 17, 0, "AG"), (">6>8", "chrI", 17, 1, "AGAG")]


def test_golden_genotypes(spark, tmp_path):
    d = golden_graph_dir(tmp_path)
    got = {(r[0], r[2]): r[4] for r in rows_of(J.graph_genotypes(spark, d))}
    assert got == {(">1>4", "alt1"): 1, (">4>6", "alt1"): 1, (">6>8", "alt1"): 0,
                   (">1>4", "alt2"): 0, (">4>6", "alt2"): 2, (">6>8", "alt2"): 1}


def test_golden_counts_and_vcf(spark, tmp_path):
    d = golden_graph_dir(tmp_path)
    counts = {(r[1], r[3]): r[4] for r in rows_of(J.genome_variant_counts(spark, d))}
    assert counts == {("alt1", "snv"): 1, ("alt1", "deletion"): 1, ("alt2", "mnv"): 1, ("alt2", "insertion"): 1}
    lines = [r[3] for r in sorted(J.graph_vcf_lines(spark, d).collect(), key=lambda r: (r[0], r[1], r[2]))]
    assert lines[0] == "##fileformat=VCFv4.2" and lines[1] == "##contig=<ID=chrI>"
    assert lines[3].endswith("FORMAT\talt1\talt2")
    assert lines[4:] == ["chrI\t5\t>1>4\tC\tT\t.\t.\t.\tGT\t1\t0", "chrI\t9\t>4>6\tTCCA\tT,TTGG\t.\t.\t.\tGT\t1\t2",
                         "chrI\t17\t>6>8\tAG\tAGAG\t.\t.\t.\tGT\t0\t1"]


@pytest.mark.parametrize("which", ["sf", "odd"])
def test_alleles_rebuild_paths(spark, sf_dir, odd_dir, which):
    """Every haplotype with an allele at every site is rebuilt exactly by putting its alleles into the
    reference sequence at the sites' positions."""
    from pangenome_spark.plans.graph_jobs import path_sequences
    sf_dir = sf_dir if which == "sf" else odd_dir
    seqs = {}
    for name, start, seq in rows_of(path_sequences(spark, sf_dir)):
        seqs.setdefault(name, []).append((start, seq))
    seqs = {k: "".join(s for _, s in sorted(v)) for k, v in seqs.items()}
    alleles = {}
    for site_id, contig, pos, idx, seq in rows_of(J.variant_sites(spark, sf_dir)):
        alleles.setdefault(site_id, {"contig": contig, "pos": pos, "seqs": {}})["seqs"][idx] = seq
    calls = {}
    for site_id, path, genome, hap, idx in rows_of(J.graph_genotypes(spark, sf_dir)):
        calls.setdefault(path, {})[site_id] = idx
    checked = 0
    for path, per_site in calls.items():
        if any(v is None for v in per_site.values()):
            continue
        contig = path.split("#")[2]
        ref = seqs[f"HR1#0#{contig}"]
        out, cursor = [], 0
        for site_id in sorted(per_site, key=lambda s: alleles[s]["pos"]):
            a = alleles[site_id]
            start = a["pos"] - 1
            out.append(ref[cursor:start])
            out.append(a["seqs"][per_site[site_id]])
            cursor = start + len(a["seqs"][0])
        out.append(ref[cursor:])
        assert "".join(out) == seqs[path], path
        checked += 1
    assert checked >= 3


def graph_dir(folder, walks):
    """A graph whose nodes 1 to 7 spell A, C, G, T, AA, CC and GG, with the given walks."""
    return write_tables(str(folder), {
        "gfa_segments": pd.DataFrame({"node_id": range(1, 8), "seq": ["A", "C", "G", "T", "AA", "CC", "GG"], "tags": [None] * 7}),
        "gfa_links": pd.DataFrame([(1, "+", 2, "+")], columns=["from_id", "from_orient", "to_id", "to_orient"]).assign(overlap="0M"),
        "gfa_walks": pd.DataFrame(walks, columns=["sample", "hap", "seq_id", "walk"]).assign(seq_start=0, seq_end=0)})


def test_translocated_haplotype_keeps_its_alleles(spark, tmp_path):
    """Node 5 moves between 2 and 3: the sites on both sides of its new and old place stay."""
    d = graph_dir(tmp_path, [("HR1", 0, "chrI", ">1>2>3>4>5>6"), ("alt", 0, "chrI", ">1>2>5>3>7>4>6")])
    alleles = {}
    for site, _, _, idx, seq in rows_of(J.variant_sites(spark, d)):
        alleles.setdefault(site, {})[idx] = seq
    # the prefix is the last base of each site's left boundary
    assert alleles == {">2>3": {0: "C", 1: "CAA"}, ">3>4": {0: "G", 1: "GGG"}, ">5>6": {0: "A", 1: "AGGGT"}}
    assert {r[0]: r[4] for r in rows_of(J.graph_genotypes(spark, d))} == {">2>3": 1, ">3>4": 1, ">5>6": 1}


def test_vcf_keeps_the_place_of_a_missing_haplotype(spark, tmp_path):
    """Haplotype 2 of ``two`` has no chrI, and ``far`` has only chrII."""
    d = graph_dir(tmp_path, [("HR1", 0, "chrI", ">1>2>4"), ("HR1", 0, "chrII", ">5>6"), ("two", 1, "chrI", ">1>3>4"),
                             ("two", 2, "chrII", ">5>6"), ("far", 0, "chrII", ">5>6")])
    lines = [r.line for r in J.export_graph_vcf(spark, d).collect()]
    assert [x for x in lines if x.startswith("#CHROM")][0].split("\t")[9:] == ["far", "two"]
    assert [x.split("\t")[9:] for x in lines if not x.startswith("#")] == [[".", "1|."]]


def test_path_crossing_a_site_twice_has_one_allele(spark, tmp_path):
    d = golden_graph_dir(tmp_path)
    walks = pd.DataFrame({
        "sample": ["HR1", "alt1", "alt3"], "hap": [0] * 3, "seq_id": ["chrI"] * 3, "seq_start": [0] * 3, "seq_end": [22, 9, 18],
        "walk": [">1>2>4>5>6>7>8", ">1>3>4", ">1>3>4>1>2>4"]})
    gene = "chrI\tx\tgene\t1\t22\t.\t+\t.\tID=g"
    write_tables(d, {"gfa_walks": walks, "gff_lines": pd.DataFrame({"file": ["a"], "line_no": [1], "text": [gene]})})
    assert rows_of(J.feature_variants(spark, d)) == [(1, "g", ">1>4", "alt1#0#chrI", 1, "substitution")]
    assert {(r[1], r[4]) for r in rows_of(J.graph_genotypes(spark, d)) if r[0] == ">1>4"} == {("alt1#0#chrI", 1), ("alt3#0#chrI", 0)}
