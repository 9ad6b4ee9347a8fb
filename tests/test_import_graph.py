"""Importing graphs written as GFA text."""

import pytest

from pangenome_spark.operators.paths import walk_steps
from pangenome_spark.sources import gfa
from tests.util import rows_of

TEXT = """H\tVN:Z:1.1
S\ts1\tacgt\tLN:i:4
S\tS1\tGG
S\tn-2+\tT
S\tunused\tA
# a comment
L\ts1\t+\tS1\t+\t0M
L\tS1\t-\ts1\t-\t0M
L\tn-2+\t+\tS1\t-\t0M
L\ts1\t+\tn-2+\t-\t0M
P\tg#0#c\ts1+,S1+,n-2+-\t*
W\th\t1\tc\t0\t6\t>s1>S1\r
W\th\t1\tc\t10\t13\t<S1>n-2+"""


def _lines(spark, text):
    return spark.createDataFrame([(x,) for x in text.split("\n")], "text string").repartition(4)


def test_long_path_keeps_its_steps(spark, sf_dir, tmp_path):
    walks = gfa.graph_from_tables(spark, sf_dir).walks
    steps = gfa._named_steps(walks, "[<>][^<>]+")
    want = walk_steps(walks).selectExpr("path_name", "step_idx", "concat(if(is_rev, '<', '>'), node_id) AS step")
    assert rows_of(steps.select("path_name", "step_idx", "step")) == rows_of(want)
