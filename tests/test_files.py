"""Reading folders of plain and gzip files, and writing files with given names."""

import gzip

import pandas as pd
import pytest
from pangenome_spark.plans.project import discover_in_folder
from pangenome_spark.sinks.named_files import write_named_files
from pangenome_spark.sources.files import read_lines
from tests.util import rows_of

FILES = {
    "genomes.txt": "HR1\tasm/HR1.fa\n\nX8.1  /asm/X8 a.fa.gz  \n",
    "samples.csv": "SampleID,R1,R2\ns1,/fq/s1_1_clean.fq.gz,/fq/s1_2_clean.fq.gz\ns2, fq/s2.fastq,\ns3,/fq/gone.fq,\n",
    "asm/HR1.fa": ">c1 first\r\nACgt\r\nAC\r\n>c10\nTTTT\n",
    "asm/X8 a.fa.gz": ">c1\nACGTA  \n\n>c2\n>c1b\nGG\n",
    "ann/HR1.gff3.gz": "##gff-version 3\nc1\tx\tgene\t1\t4\t.\t+\t.\tID=g\nbroken\tline\n",
    "fq/s1_1_clean.fq.gz": "@a 1\nACGT\n+\nIIII\n@b 1\nAC\n",
    "fq/s1_2_clean.fq.gz": "@a 2\nACGA\n+\nIIII\n",
    "fq/s2.fastq": "@c\nnn\n+\nII",
}


def _write(folder, files):
    for name, text in files.items():
        path = folder / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress(text.encode()) if name.endswith(".gz") else text.encode())
    return str(folder)


@pytest.fixture
def tiny_splits(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "7")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


def test_lines_are_numbered_across_splits(spark, tmp_path, tiny_splits):
    long = "\n".join(f"line {k}" if k % 3 else "" for k in range(60)) + "\r\nlast"
    folder = _write(tmp_path, {"a/x y%41+.txt": long, "b.txt.gz": long, "c.txt": "plain\n", "c.txt.gz": "never read\n", "d.txt": "\n\nx"})
    wanted = spark.createDataFrame([("/a/x y%41+.txt",), ("b.txt",), ("c.txt.gz",), ("/d.txt",), ("gone.txt",)], "file string")
    got = {}
    for file, line_no, text in rows_of(read_lines(spark, folder, wanted)):
        got.setdefault(file, []).append((line_no, text))
    lines = list(enumerate(long.split("\n"), 1))
    assert {k: sorted(v) for k, v in got.items()} == {
        "/a/x y%41+.txt": lines, "b.txt": lines, "c.txt.gz": [(1, "plain")], "/d.txt": [(1, ""), (2, ""), (3, "x")]}


def test_samples_are_found_in_a_folder(spark, tmp_path):
    folder = _write(tmp_path, FILES)
    found = {r[0]: [p and p.rsplit("/", 1)[1] for p in r[1:]] for r in rows_of(discover_in_folder(spark, folder))}
    assert found == {"s1": ["s1_1_clean.fq.gz", "s1_2_clean.fq.gz"], "s2": ["s2.fastq", None]}


def test_named_files_are_never_replaced(spark, tmp_path):
    lines = spark.createDataFrame([("a/b.txt", 2, "two"), ("a/b.txt", 1, "one\r"), ("c.gz", 1, "three")], "file string, line_no long, text string")
    assert write_named_files(lines, str(tmp_path)) == ["a/b.txt", "c.gz"]
    assert (tmp_path / "a/b.txt").read_bytes() == b"one\r\ntwo\n" and gzip.decompress((tmp_path / "c.gz").read_bytes()) == b"three\n"
    assert sorted(p.name for p in tmp_path.iterdir() if not p.name.startswith(".")) == ["a", "c.gz"]
    with pytest.raises(FileExistsError):
        write_named_files(lines, str(tmp_path))
