import pytest

from pangenome_spark.plans import graph_jobs as J
from tests.conftest import duck_for
from tests.util import assert_same_rows, duck_rows, golden_graph_dir, rows_of

ORACLES = [
    (J.graph_stats_report, J.GRAPH_STATS_SQL),
    (J.parse_walk_steps, J.WALK_STEPS_SQL),
    (J.path_step_offsets, J.STEP_OFFSETS_SQL),
    (J.list_graph_paths, J.PATH_LIST_SQL),
    (J.derive_edges_from_walks, J.DERIVED_EDGES_SQL),
    (J.node_degree_summary, J.NODE_DEGREE_SQL),
    (J.core_accessory_nodes, J.NODE_CLASSES_SQL),
    (J.private_sequence_per_genome, J.PRIVATE_SEQUENCE_SQL),
    (J.genome_pair_shared_bases, J.GENOME_PAIRS_SQL),
    (J.pangenome_growth, J.GROWTH_SQL),
    (J.graph_components, J.COMPONENTS_SQL),
    (J.validate_graph, J.VALIDATE_SQL),
]


@pytest.mark.parametrize("job,sql", ORACLES, ids=[j.__name__ for j, _ in ORACLES])
@pytest.mark.parametrize("which", ["sf", "odd"])
def test_matches_sql(spark, sf_dir, odd_dir, job, sql, which):
    d = sf_dir if which == "sf" else odd_dir
    assert_same_rows(rows_of(job(spark, d)), duck_rows(duck_for(d), sql))


def test_golden_stats(spark, tmp_path):
    d = golden_graph_dir(tmp_path)
    assert rows_of(J.graph_stats_report(spark, d)) == [(8, 12, 1, 23)]


def test_golden_path_sequences(spark, tmp_path):
    d = golden_graph_dir(tmp_path)
    got = dict((r[0], r[2]) for r in rows_of(J.path_sequences(spark, d)))
    assert got == {"HR1#0#chrI": "ACGACGGATCCATGACAGTTCG", "alt1#0#chrI": "ACGATGGATTGACAGTTCG",
                   "alt2#0#chrI": "ACGACGGATTGGTGACAGAGTTCG"}


def test_golden_validate_is_clean(spark, tmp_path):
    d = golden_graph_dir(tmp_path)
    assert rows_of(J.validate_graph(spark, d)) == []


def test_gfa_round_trip(spark, tmp_path):
    """Writing the golden graph as GFA text and reading it back gives the same graph."""
    from pangenome_spark.sources.gfa import read_gfa
    d = golden_graph_dir(tmp_path)
    out = str(tmp_path / "gfa")
    J.write_graph_gfa(spark, d, out)
    lines = [r[0] for r in spark.read.text(out).collect()]
    assert lines[0] == "H\tVN:Z:1.1" and lines[1] == "S\t1\tACGA" and lines[-1].startswith("W\talt2")
    g = read_gfa(spark, out)
    assert sorted(tuple(r) for r in g.nodes.collect()) == sorted(
        tuple(r) for r in spark.read.parquet(f"{d}/gfa_segments.parquet").selectExpr("node_id", "seq", "length(seq)").collect())
    assert g.walks.count() == 3 and g.links.count() == 12
