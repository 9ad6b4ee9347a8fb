import glob
import gzip
import os

import pandas as pd

from pangenome_spark.plans import writers as W
from pangenome_spark.sinks.tables import read_by_sample
from pangenome_spark.sinks.text import write_lines
from tests.test_annotation import GOLDEN_GFF
from tests.util import golden_graph_dir, write_tables


def read_text(folder):
    out = []
    for f in sorted(glob.glob(f"{folder}/**/part-*", recursive=True)):
        opener = gzip.open if f.endswith(".gz") else open
        with opener(f, "rt") as fh:
            out.extend(fh.read().splitlines())
    return out


def test_subset_file(spark, sf_dir, tmp_path):
    out = str(tmp_path / "subset")
    W.write_annotation_subset(spark, sf_dir, out)
    lines = read_text(out)
    assert lines[0] == "##gff-version 3" and len(glob.glob(f"{out}/part-*.gz")) == 1


def test_large_text_is_written_in_ordered_parts(spark, tmp_path):
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")  # small parts stay apart, as large ones do
    try:
        lines = spark.range(999, -1, -1).selectExpr("id DIV 300 AS section", "id AS pos", "CAST(id AS string) AS line")
        write_lines(lines, str(tmp_path / "out"), ["section", "pos"], compression="gzip")
    finally:
        spark.conf.set(setting, before)
    parts = sorted(glob.glob(f"{tmp_path}/out/part-*.gz"))
    joined = b"".join(open(part, "rb").read() for part in parts)
    assert len(parts) > 1 and gzip.decompress(joined).decode().split() == [str(k) for k in range(1000)]


def test_per_target_gff3_and_matrix(spark, tmp_path):
    d = golden_graph_dir(tmp_path)
    write_tables(d, {"gff_lines": pd.DataFrame({"file": "a", "line_no": range(len(GOLDEN_GFF)), "text": GOLDEN_GFF})})
    out = str(tmp_path / "gff")
    W.write_transferred_gff3(spark, d, out)
    alt2 = read_text(f"{out}/genome=alt2")
    assert alt2[0] == "##gff-version 3"
    starts = [int(x.split("\t")[3]) for x in alt2[1:]]
    assert starts == sorted(starts)
    m = str(tmp_path / "pav")
    W.write_presence_matrix(spark, d, m)
    rows = read_text(m)
    assert rows[0] == "feature_id\talt1\talt2" and "geneB\t0\t1" in rows


def test_sample_sheet_csv(spark, sf_dir, tmp_path):
    out = str(tmp_path / "sheet")
    assert W.write_discovered_sheet(spark, sf_dir, out)
    rows = read_text(out)
    assert rows[0] == "SampleID,R1,R2"
    ids = [r.split(",")[0] for r in rows[1:]]
    assert ids == sorted(ids) and any(r.endswith(",") for r in rows[1:])


def test_vcfs(spark, sf_dir, tmp_path):
    out = str(tmp_path / "vcf")
    W.write_sample_vcfs(spark, sf_dir, out)
    folders = sorted(os.listdir(out))
    assert any(f.startswith("sample_id=") for f in folders)
    one = read_text(f"{out}/{[f for f in folders if f.startswith('sample_id=')][0]}")
    assert one[0] == "##fileformat=VCFv4.2" and one[[i for i, x in enumerate(one) if x.startswith("#CHROM")][0]].count("\t") == 9


def test_cohort_upsert_replaces_only_recalled(spark, sf_dir, tmp_path):
    out = str(tmp_path / "cohort")
    W.upsert_cohort(spark, sf_dir, out)
    stored = read_by_sample(spark, out)
    names = sorted(r[0] for r in stored.select("sample_id").distinct().collect())
    total = stored.count()
    files = {f for f in glob.glob(f"{out}/**", recursive=True)}
    W.upsert_cohort(spark, sf_dir, out, samples=[names[0]])
    assert files < {f for f in glob.glob(f"{out}/**", recursive=True)}
    assert read_by_sample(spark, out).count() == total


def test_registry_upsert_is_idempotent(spark, sf_dir, tmp_path):
    reg = str(tmp_path / "registry")
    assert W.upsert_registry(spark, sf_dir, reg) == 1
    assert W.upsert_registry(spark, sf_dir, reg) == 1
    current, version = W.latest_registry(spark, reg)
    assert version == 1 and current.count() == current.select("sample_id").distinct().count()
