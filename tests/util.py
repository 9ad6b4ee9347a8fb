"""Comparison helpers for tests."""

import math
import os

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict(recursive=False).items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict(recursive=False).items()))
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def duck_rows(con, sql):
    return sorted((tuple(_norm(x) for x in r) for r in con.sql(sql).fetchall()), key=repr)


def assert_same_rows(got, want):
    assert len(got) == len(want), f"row counts differ: {len(got)} vs {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"{a} != {b}"


def write_tables(folder, tables):
    """Write {name: pandas.DataFrame or (DataFrame, schema)} as name.parquet files."""
    os.makedirs(folder, exist_ok=True)
    for name, value in tables.items():
        if isinstance(value, tuple):
            frame, schema = value
            table = pa.Table.from_pandas(frame, schema=schema, preserve_index=False)
        else:
            table = pa.Table.from_pandas(value, preserve_index=False)
        pq.write_table(table, f"{folder}/{name}.parquet")
    return folder


GOLDEN_SEGMENTS = pd.DataFrame({
    "node_id": [1, 2, 3, 4, 5, 6, 7, 8],
    "seq": ["ACGA", "C", "T", "GGAT", "CCA", "TGAC", "AG", "TTCG"],
    "tags": [None] * 8,
})
GOLDEN_LINKS = pd.DataFrame(
    [(1, "+", 2, "+"), (1, "+", 3, "+"), (2, "+", 4, "+"), (3, "+", 4, "+"), (4, "+", 5, "+"), (4, "+", 5, "-"),
     (4, "+", 6, "+"), (5, "+", 6, "+"), (5, "-", 6, "+"), (6, "+", 7, "+"), (7, "+", 7, "+"), (7, "+", 8, "+")],
    columns=["from_id", "from_orient", "to_id", "to_orient"]).assign(overlap="0M")
GOLDEN_WALKS = pd.DataFrame({
    "sample": ["HR1", "alt1", "alt2"], "hap": [0, 0, 0], "seq_id": ["chrI"] * 3, "seq_start": [0, 0, 0],
    "seq_end": [22, 19, 24], "walk": [">1>2>4>5>6>7>8", ">1>3>4>6>7>8", ">1>2>4<5>6>7>7>8"],
})


def golden_graph_dir(tmp_path):
    """The eight-node graph with a SNP, a deletion, an inversion and a tandem repeat."""
    return write_tables(str(tmp_path / "golden"), {
        "gfa_segments": GOLDEN_SEGMENTS, "gfa_links": GOLDEN_LINKS, "gfa_walks": GOLDEN_WALKS,
        "genome_manifest": pd.DataFrame({"line_no": [1, 2, 3], "text": ["HR1 /a/HR1.fa", "alt1\t/a/alt1.fa", "alt2 /a/alt2.fa"]}),
    })
