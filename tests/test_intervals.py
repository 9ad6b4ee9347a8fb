"""The ordered helpers with tiny blocks, so block boundaries are crossed many times."""

import numpy as np
import pandas as pd
import pytest

from pangenome_spark.operators.intervals import dense_index, interval_join, running_aggregate


@pytest.fixture(scope="module")
def frame():
    rng = np.random.default_rng(11)
    rows = []
    for g in range(4):
        order = np.sort(rng.choice(200, size=40 + 10 * g, replace=False))
        for o in order:
            v = None if rng.random() < 0.2 else int(rng.integers(-5, 50))
            rows.append((f"g{g}", int(o), v))
    return pd.DataFrame(rows, columns=["g", "o", "v"])


def expected(pdf, how, inclusive, reverse):
    out = {}
    for g, part in pdf.groupby("g"):
        part = part.sort_values("o", ascending=not reverse)
        vals = list(part["v"])
        for i, (o, _) in enumerate(zip(part["o"], vals)):
            window = [x for x in vals[:i + (1 if inclusive else 0)] if x is not None and not pd.isna(x)]
            if how == "sum":
                out[(g, int(o))] = int(sum(window))
            else:
                out[(g, int(o))] = (max if how == "max" else min)(window) if window else None
    return out


@pytest.mark.parametrize("how", ["sum", "max", "min"])
@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize("reverse", [False, True])
def test_running_aggregate_small_blocks(spark, frame, how, inclusive, reverse):
    df = spark.createDataFrame(frame.astype(object).where(frame.notna(), None), "g string, o long, v long")
    got = running_aggregate(df, ["g"], "o", "v", "r", how, inclusive=inclusive, reverse=reverse, block_size=7)
    got = {(r["g"], r["o"]): r["r"] for r in got.collect()}
    want = expected(frame, how, inclusive, reverse)
    for k, v in want.items():
        assert got[k] == v, (k, got[k], v)


def test_dense_index_small_blocks(spark, frame):
    df = spark.createDataFrame(frame[["g", "o"]], "g string, o long")
    got = {(r["g"], r["o"]): r["i"] for r in dense_index(df, ["g"], "o", "i", block_size=5).collect()}
    for g, part in frame.groupby("g"):
        for i, o in enumerate(sorted(part["o"])):
            assert got[(g, int(o))] == i


def test_interval_join_small_bins(spark):
    rng = np.random.default_rng(5)
    left = [(f"c{int(rng.integers(2))}", i, int(s), int(s + rng.integers(1, 30)))
            for i, s in enumerate(rng.integers(0, 100, 60))]
    right = [(f"c{int(rng.integers(2))}", j, int(s), int(s + rng.integers(1, 12)))
             for j, s in enumerate(rng.integers(0, 100, 80))]
    lf = spark.createDataFrame(left, "lc string, li long, ls long, le long")
    rf = spark.createDataFrame(right, "rc string, rj long, rs long, re long")
    got = sorted((r["li"], r["rj"]) for r in interval_join(lf, rf, [("lc", "rc")], ("ls", "le"), ("rs", "re"), bin_size=4).collect())
    want = sorted((a[1], b[1]) for a in left for b in right if a[0] == b[0] and a[2] < b[3] and b[2] < a[3])
    assert got == want


def test_step_offsets_small_blocks(spark, sf_dir):
    """Path coordinates are the same whatever the block size."""
    from pangenome_spark.operators import paths as P
    from pangenome_spark.sources.gfa import graph_from_tables
    g = graph_from_tables(spark, sf_dir)
    steps = P.walk_steps(g.walks)
    with_len = steps.join(g.nodes.select("node_id", "len"), "node_id", "left")
    small = running_aggregate(with_len, ["path_name"], "step_idx", "len", "b", "sum", inclusive=False, block_size=16)
    big = running_aggregate(with_len, ["path_name"], "step_idx", "len", "b", "sum", inclusive=False)
    key = ["path_name", "step_idx", "b"]
    assert sorted(map(tuple, small.select(*key).collect())) == sorted(map(tuple, big.select(*key).collect()))
