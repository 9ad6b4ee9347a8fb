import pandas as pd
import pytest
from pangenome_spark.sources.gff3 import quarantined_lines
from tests.util import  golden_graph_dir, rows_of, write_tables


GOLDEN_GFF = [
    "##gff-version 3",
    "##sequence-region chrI 1 22",
    "chrI\tt\tgene\t3\t8\t.\t+\t.\tID=geneA",
    "chrI\tt\tgene\t10\t12\t.\t+\t.\tID=geneB",
    "chrI\tt\tgene\t14\t21\t.\t-\t.\tID=geneC;Note=a%2Cb",
    "chrI\tt\tmRNA\t14\t21\t.\t-\t.\tID=tC;Parent=geneC",
    "chrI\tt\tmRNA\t10\t12\t.\t+\t.\tID=tB;Parent=geneB",
    "chrI\tt\tgene\t14\t21\t.\t-\t.\tID=geneC;Note=a%2Cb",
    "chrI\tt\tbroken\t1\t2",
    "chrX\tt\tgene\t1\t5\t.\t+\t.\tID=geneX",
]


@pytest.fixture()
def golden(tmp_path):
    d = golden_graph_dir(tmp_path)
    write_tables(d, {"gff_lines": pd.DataFrame({"file": "a.gff3", "line_no": range(len(GOLDEN_GFF)), "text": GOLDEN_GFF})})
    return d


def test_quarantine(spark, golden):
    q = rows_of(quarantined_lines(spark.read.parquet(f"{golden}/gff_lines.parquet")))
    assert q == [(8, "chrI\tt\tbroken\t1\t2", "field_count")]


def test_attribute_rules(spark):
    # made-up attribute strings for the test
    lines = spark.createDataFrame([(0, "c\ts\tt\t1\t2\t.\t.\t.\tID=a%2Cb;junk;ID=c+d;Parent=p1,p2;K==v")], ["line_no", "text"])
    from pangenome_spark.sources.gff3 import parse_features
    r = parse_features(lines).collect()[0]
    assert r["feature_id"] == "c+d" and r["parents"] == ["p1", "p2"] and r["attrs"]["K"] == "=v"
