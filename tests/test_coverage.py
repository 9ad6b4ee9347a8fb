import re

import pandas as pd
import pyarrow as pa
import pytest
from pangenome_spark.operators import coverage as V
from pangenome_spark.plans import coverage_jobs as J
from tests.conftest import duck_for
from tests.util import assert_same_rows, duck_rows, golden_graph_dir, rows_of, write_tables

ORACLES = [
    (J.base_coverage, J.BASE_COVERAGE_SQL),
    (J.node_depth_matrix, J.NODE_DEPTH_SQL),
    (J.approx_depth_quantiles, J.DEPTH_QUANTILES_SQL),
    (J.edge_coverage, J.EDGE_COVERAGE_SQL),
    (J.mapping_summary, J.MAPPING_SUMMARY_SQL),
    (J.dedup_alignments, J.DEDUP_ALIGNMENTS_SQL),
    (J.reference_window_depth, J.WINDOW_DEPTH_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same_rows(rows_of(job(spark, d)), duck_rows(duck_for(d), sql))


STEP = pa.struct([("node_id", pa.int64()), ("is_rev", pa.bool_())])
ALN_SCHEMA = pa.schema([("sample_id", pa.string()), ("read_name", pa.string()), ("mate", pa.int32()),
                        ("walk", pa.list_(STEP)), ("walk_start", pa.int64()), ("walk_end", pa.int64()),
                        ("mismatches", pa.list_(pa.int32())), ("score", pa.int32()), ("mapq", pa.int32()),
                        ("proper_pair", pa.bool_())])


def walk(text):
    out, i = [], 0
    while i < len(text):
        j = i + 1
        while j < len(text) and text[j].isdigit():
            j += 1
        out.append({"node_id": int(text[i + 1:j]), "is_rev": text[i] == "<"})
        i = j
    return out


GOLDEN_READS = [("r1", ">1>2>4", 2, 7, 60), ("r2", ">1>3>4", 1, 8, 60), ("r3", "<4<3<1", 1, 7, 60),
                ("r4", ">1>2>4", 0, 9, 3), ("r5", ">4>6", 1, 7, 60), ("r6", ">4>6", 2, 8, 60)]


def golden_alignments(rows, sample="s1"):
    return pd.DataFrame([{"sample_id": sample, "read_name": n, "mate": 1, "walk": walk(w), "walk_start": s,
                          "walk_end": e, "mismatches": [], "score": e - s, "mapq": q, "proper_pair": None}
                         for n, w, s, e, q in rows])


@pytest.fixture()
def golden(tmp_path):
    d = golden_graph_dir(tmp_path)
    reads = golden_alignments(GOLDEN_READS)
    # one exact repeat, which must count once
    reads = pd.concat([reads, reads.iloc[[0]]])
    write_tables(d, {"read_alignments": (reads, ALN_SCHEMA)})
    return d


def per_base(runs):
    depth = {}
    for _, node, s, e, d in runs:
        for p in range(s, e):
            depth[(node, p)] = d
    return depth


@pytest.mark.parametrize("min_mapq,expect,total", [
    (0, {1: [1, 2, 4, 4], 2: [2], 3: [2], 4: [4, 5, 5, 3], 6: [2, 2, 2, 1]}, 39),
    (5, {1: [0, 1, 3, 3], 2: [1], 3: [2], 4: [3, 4, 4, 2], 6: [2, 2, 2, 1]}, 30),
])
def test_golden_depths(spark, golden, min_mapq, expect, total):
    runs = rows_of(J.base_coverage(spark, golden, min_mapq))
    depth = per_base(runs)
    for node, values in expect.items():
        assert [depth.get((node, i), 0) for i in range(len(values))] == values
    assert sum(depth.values()) == total


def test_golden_edges(spark, golden):
    got = {(r[1], r[3]): r[5] for r in rows_of(J.edge_coverage(spark, golden))}
    assert got == {(1, 2): 2, (2, 4): 2, (1, 3): 2, (3, 4): 2, (4, 6): 2}
    got5 = {(r[1], r[3]): r[5] for r in rows_of(J.edge_coverage(spark, golden, 5))}
    assert got5 == {(1, 2): 1, (2, 4): 1, (1, 3): 2, (3, 4): 2, (4, 6): 2}


def test_golden_genotypes(spark, golden):
    got = {r[1]: (r[2], r[3], r[5]) for r in rows_of(J.genotype_from_support(spark, golden))}
    assert got == {">1>4": ("0/1", (2, 2), 34), ">4>6": ("1/1", (0, 2, 0), 6), ">6>8": ("./.", (0, 0), None)}
    calls = rows_of(J.call_variants(spark, golden))
    assert [(r[1], r[3], r[4], r[5]) for r in calls] == [(">1>4", 5, "C", ("T",)), (">4>6", 9, "TCCA", ("T", "TTGG"))]


def test_reverse_complemented_reads_give_same_coverage(spark, golden, tmp_path):
    """A read and its reverse-complemented twin (walk reversed, offsets mirrored) cover the same bases."""
    lengths = {1: 4, 2: 1, 3: 1, 4: 4, 5: 3, 6: 4, 7: 2, 8: 4}
    flipped = []
    for n, w, s, e, q in GOLDEN_READS:
        steps = walk(w)
        total = sum(lengths[x["node_id"]] for x in steps)
        text = "".join((">" if x["is_rev"] else "<") + str(x["node_id"]) for x in reversed(steps))
        flipped.append((n, text, total - e, total - s, q))
    nodes = spark.read.parquet(f"{golden}/gfa_segments.parquet").selectExpr("node_id", "seq", "length(seq) AS len")
    a = spark.read.parquet(f"{golden}/read_alignments.parquet")
    write_tables(str(tmp_path / "flip"), {"read_alignments": (golden_alignments(flipped), ALN_SCHEMA)})
    b = spark.read.parquet(str(tmp_path / "flip" / "read_alignments.parquet"))
    assert rows_of(V.base_coverage(a, nodes)) == rows_of(V.base_coverage(b, nodes))


def test_alignments_that_differ_in_a_null_list_stay_apart(spark, golden, tmp_path):
    rows = pd.concat([golden_alignments([("a", ">1>2", 0, 5, 60)])] * 2)
    rows["mismatches"] = [None, []]
    d = write_tables(str(tmp_path / "nulls"), {"read_alignments": (rows, ALN_SCHEMA)})
    nodes = spark.read.parquet(f"{golden}/gfa_segments.parquet").selectExpr("node_id", "seq", "length(seq) AS len")
    runs = rows_of(V.base_coverage(spark.read.parquet(f"{d}/read_alignments.parquet"), nodes))
    assert [r[1:] for r in runs] == [(1, 0, 4, 2), (2, 0, 1, 2)]


def _shuffled_by(df):
    """What each shuffle of the plan deals rows out by."""
    return re.findall(r"hashpartitioning\(([^)]*)\)", df._jdf.queryExecution().executedPlan().toString())


def test_edge_counts_move_no_mismatches(spark, golden):
    keys = _shuffled_by(J.edge_coverage(spark, golden))
    assert keys and not [k for k in keys if "mismatches" in k or "read_name" in k]
