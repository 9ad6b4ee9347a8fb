"""Consequences of alleles, against translating whole transcripts in plain Python."""

import pandas as pd
import pytest

from pangenome_spark.plans import sites_jobs as J
from pangenome_spark.plans.graph_jobs import path_sequences
from tests.util import rows_of, write_tables

CODE = {a + b + c: "FFLLSSSSYY**CC*WLLLLPPPPHHQQRRRRIIIMTTTTNNKKSSRRVVVVAAAADDEEGGGG"[16 * i + 4 * j + k]
        for i, a in enumerate("TCAG") for j, b in enumerate("TCAG") for k, c in enumerate("TCAG")}


def _translate(seq):
    return [CODE.get(seq[k:k + 3], "X") for k in range(0, len(seq) - 2, 3)]


def _coding(pieces, strand, phase):
    seq = "".join(pieces)
    return (seq[::-1].translate(str.maketrans("ACGT", "TGCA")) if strand == "-" else seq)[phase:]


def test_hand_worked_cases(spark, tmp_path):
    """ATG GCA | intron CCC | TGG TAA on both strands: the codon after the intron starts with the last exon base."""
    segments = {1: "ATGGC", 2: "A", 3: "C", 4: "CCCT", 5: "G", 6: "A", 7: "GTA", 8: "A", 9: "CAAA", 10: "G"}
    walks = [("HR1", [1, 2, 4, 5, 7, 8, 10]), ("v1", [1, 3, 4, 6, 7, 8, 10]), ("v2", [1, 2, 4, 5, 7, 9, 10])]
    gff = "\n".join(f"c\tx\tCDS\t{s}\t{e}\t.\t{strand}\t{phase}\tParent={name}" for name, strand, parts in (
        ("fwd", "+", [(1, 6, 0), (10, 15, 0)]), ("back", "-", [(1, 6, 0), (10, 15, 1)]), ("overlap", "+", [(1, 6, 0), (5, 9, 0)]), ("beyond", "+", [(1, 60, 0)]))
        for s, e, phase in parts).split("\n")
    d = write_tables(str(tmp_path), {
        "gfa_segments": pd.DataFrame({"node_id": list(segments), "seq": list(segments.values())}),
        "gfa_links": pd.DataFrame([(1, "+", 2, "+")], columns=["from_id", "from_orient", "to_id", "to_orient"]).assign(overlap="0M"),
        "gfa_walks": pd.DataFrame([(g, 0, "c", 0, sum(len(segments[n]) for n in w), "".join(f">{n}" for n in w)) for g, w in walks],
                                  columns=["sample", "hap", "seq_id", "seq_start", "seq_end", "walk"]),
        "gff_lines": pd.DataFrame({"file": "a", "line_no": range(len(gff)), "text": gff})})
    got = {(r[1], r[3]): r[5] for r in rows_of(J.coding_consequences(spark, d))}
    # fwd: GCA>GCC, TGG>TAG, and three bases more before the end; back reads TAC CAT GCC AT behind its first base
    assert got == {("fwd", ">1>4"): "synonymous", ("fwd", ">4>7"): "nonsense", ("fwd", ">7>10"): "inframe_indel",
                   ("back", ">1>4"): "missense", ("back", ">4>7"): "missense", ("back", ">7>10"): "inframe_indel"}
