import pandas as pd
import pytest

from pangenome_spark.operators import samples as SM
from tests.util import  rows_of

TREE = ["a/A_1_clean.fq.gz", "a/A_2_clean.fq.gz", "a/A.fq", "a/B_1_clean.fq.gz", "b/B_2_clean.fq.gz",
        "a/C.clean.fq.gz", "a/D.clean.fq", "a/E.fastq", "a-b/E.fastq.gz", "a/F_1_clean.fq.gz", "a/F_2_clean.fq.gz",
        "b/F_1_clean.fq.gz", "a/G_R1.fq.gz", "a/G_R2.fq.gz", "a/notes.txt", "a/H.FQ"]


def test_discovery_cases(spark):
    files = spark.createDataFrame([("/d/" + p,) for p in TREE], "path string")
    got = {r[0]: (r[1], r[2]) for r in rows_of(SM.discover(files))}
    assert got == {
        "A": ("/d/a/A_1_clean.fq.gz", "/d/a/A_2_clean.fq.gz"),
        "B": ("/d/a/B_1_clean.fq.gz", None),
        "B_2_clean": ("/d/b/B_2_clean.fq.gz", None),
        "C": ("/d/a/C.clean.fq.gz", None),
        "D.clean": ("/d/a/D.clean.fq", None),
        "E": ("/d/a/E.fastq", None),
        "F": ("/d/b/F_1_clean.fq.gz", None),
        "G_R1": ("/d/a/G_R1.fq.gz", None),
        "G_R2": ("/d/a/G_R2.fq.gz", None),
    }


def sheet(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_no long, text string")
