"""Regions cut out of the graph and sequences that the reference lacks, against plain Python."""

import glob
import re

import pandas as pd
import pytest

from pangenome_spark.plans import graph_jobs as J
from pangenome_spark.plans.writers import write_nonreference_fasta
from tests.brute_graph import PlainGraph, turned
from tests.util import GOLDEN_LINKS, golden_graph_dir, rows_of, write_tables


def _pieces(graph, contig, start, end):
    path = graph.paths.get(("HR1", 0, contig, 0), [])
    inside = {n for n, _, at in path if at < end and at + len(graph.seqs[n]) > start}
    found = []
    for (genome, hap, name, _), steps in graph.paths.items():
        at = [k for k, s in enumerate(steps) if s[0] in inside]
        if at:
            piece = steps[at[0]:at[-1] + 1]
            text = "".join("><"[back] + str(n) for n, back, _ in piece)
            found.append((genome, hap, name, piece[0][2], piece[-1][2] + len(graph.seqs[piece[-1][0]]), text))
    return sorted(found, key=repr)


@pytest.mark.parametrize("where", [("ctg0", 2000, 4000), ("ctg0", 0, 1), ("ctg0", 10 ** 9, 10 ** 9 + 5), ("nowhere", 0, 10)])
def test_region(spark, odd_dir, where):
    assert rows_of(J.extract_graph_region(spark, odd_dir, *where)) == _pieces(PlainGraph(odd_dir), *where)


def test_region_file(spark, tmp_path):
    folder = golden_graph_dir(tmp_path)
    J.write_region_gfa(spark, folder, str(tmp_path / "gfa"), "chrI", 4, 10)
    lines = [x for f in sorted(glob.glob(f"{tmp_path}/gfa/part-*")) for x in open(f).read().splitlines()]
    assert lines == ["H\tVN:Z:1.1", "S\t2\tC", "S\t4\tGGAT", "S\t5\tCCA", "L\t2\t+\t4\t+\t0M", "L\t4\t+\t5\t+\t0M", "L\t4\t+\t5\t-\t0M",
                     "W\tHR1\t0\tchrI\t4\t12\t>2>4>5", "W\talt1\t0\tchrI\t5\t9\t>4", "W\talt2\t0\tchrI\t4\t12\t>2>4<5"]


def _lacking(graph, least):
    known = {n for key, steps in graph.paths.items() if key[0] == "HR1" for n, _, _ in steps}
    places, found = graph.reference_bases(), {}
    for (genome, *_), steps in graph.paths.items():
        k = 0
        while k < len(steps):
            end = k
            while end < len(steps) and steps[end][0] not in known:
                end += 1
            seq = graph.spelled(steps[k:end])
            if len(seq) >= max(least, 1):
                row = found.setdefault(min(seq, turned(seq)), [0, set(), []])
                row[0] += 1
                row[1].add(genome)
                if k:
                    n, back, _ = steps[k - 1]
                    row[2] += places[n, 0 if back else len(graph.seqs[n]) - 1]
                if end < len(steps):
                    n, back, _ = steps[end]
                    row[2] += places[n, len(graph.seqs[n]) - 1 if back else 0]
            k = end + 1
    return sorted(((seq, len(seq), n, tuple(sorted(genomes)), *(min(at) if at else (None, None)))
                   for seq, (n, genomes, at) in found.items()), key=repr)


@pytest.mark.parametrize("least", [50, 1])
def test_nonreference_sequences(spark, odd_dir, least):
    want = _lacking(PlainGraph(odd_dir), least)
    assert want and rows_of(J.nonreference_sequences(spark, odd_dir, least)) == want


def test_turned_and_unplaced_stretches(spark, tmp_path):
    folder = write_tables(str(tmp_path / "g"), {
        "gfa_links": GOLDEN_LINKS.head(0),
        "gfa_segments": pd.DataFrame({"node_id": [1, 2, 3, 4], "seq": ["ACGA", "TTTTG", "GG", "CCCCCA"]}),
        "gfa_walks": pd.DataFrame({"sample": ["HR1", "b", "a", "a"], "hap": [0, 0, 0, 0], "seq_id": ["c", "c", "c", "d"], "seq_start": [0] * 4,
                                   "seq_end": [6, 11, 11, 6], "walk": [">1>3", ">1>2>3", "<3<2<1", ">4"]})})
    got = rows_of(J.nonreference_sequences(spark, folder, 5))
    assert got == [("CAAAA", 5, 2, ("a", "b"), "c", 3), ("CCCCCA", 6, 1, ("a",), None, None)]
    out = str(tmp_path / "fasta")
    write_nonreference_fasta(spark, folder, out, width=4)
    text = "".join(open(f).read() for f in sorted(glob.glob(f"{out}/part-*")))
    assert text == ""  # both are shorter than 50 bases


def test_fasta_rows(spark, odd_dir, tmp_path):
    write_nonreference_fasta(spark, odd_dir, str(tmp_path / "fasta"), width=60)
    text = "".join(open(f).read() for f in sorted(glob.glob(f"{tmp_path}/fasta/part-*")))
    records = [r.split("\n", 1) for r in re.split("^>", text, flags=re.M)[1:]]
    assert sorted(body.replace("\n", "") for _, body in records) == [r[0] for r in _lacking(PlainGraph(odd_dir), 50)]
    assert max(len(line) for _, body in records for line in body.split("\n")) == 60
