"""Jobs over the stored graph (``gfa_segments``, ``gfa_links``, ``gfa_walks``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pangenome_spark.operators import graph as G
from pangenome_spark.operators import nonreference as NR
from pangenome_spark.operators import pangenome as PG
from pangenome_spark.operators.annotation import REFERENCE
from pangenome_spark.operators.paths import path_tiles, step_offsets, walk_steps
from pangenome_spark.operators.region import cut_region
from pangenome_spark.sources.gfa import Graph, graph_from_tables
from pangenome_spark.sources.manifest import genome_order, parse_manifest
from pangenome_spark.sources.tables import read_table


def graph_stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Node count, distinct edge count (mirrors merged), self-loops and total node length."""
    return G.graph_stats(graph_from_tables(spark, data_dir))


def parse_walk_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per path step with the path name parts, step index, node and orientation."""
    g = graph_from_tables(spark, data_dir)
    return walk_steps(g.walks).select("path_name", "genome", "haplotype", "contig", "step_idx", "node_id", "is_rev")


def path_step_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each step's half-open coordinates along its path: the offset table used by annotation and mapping."""
    g = graph_from_tables(spark, data_dir)
    return step_offsets(walk_steps(g.walks), g.nodes).select(
        "path_name", "step_idx", "node_id", "is_rev", "start", "end")


def list_graph_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every path with genome, haplotype, contig, step count and spelled length."""
    g = graph_from_tables(spark, data_dir)
    steps = walk_steps(g.walks).join(g.nodes.select("node_id", "len"), "node_id", "left")
    per = steps.groupBy("path_name", "seq_start").agg(
        F.count(F.lit(1)).alias("step_count"), F.sum(F.coalesce(F.col("len"), F.lit(0))).alias("length"))
    return (g.walks.join(per, ["path_name", "seq_start"], "left")
            .select("path_name", "genome", "haplotype", "contig",
                    F.coalesce(F.col("step_count"), F.lit(0)).cast("long").alias("step_count"),
                    F.coalesce(F.col("length"), F.lit(0)).cast("long").alias("length")))


def derive_edges_from_walks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges implied by consecutive path steps, with how often paths traverse each."""
    g = graph_from_tables(spark, data_dir)
    return G.derive_edges(walk_steps(g.walks))


def validate_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Problems found in the graph: missing nodes and links, wrong lengths, unused nodes and links."""
    g = graph_from_tables(spark, data_dir)
    return G.validate(g, walk_steps(g.walks))


def node_degree_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many nodes have each degree (distinct edges per node)."""
    return G.degree_histogram(graph_from_tables(spark, data_dir))


def graph_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected component of every node, labelled by its smallest node id."""
    g = graph_from_tables(spark, data_dir)
    return G.connected_components(g.nodes, g.links)


def path_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each path spelled in 65,536-base tiles."""
    g = graph_from_tables(spark, data_dir)
    return path_tiles(step_offsets(walk_steps(g.walks), g.nodes), g.nodes)


def core_accessory_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Core, shell, private or unvisited class of every node."""
    g = graph_from_tables(spark, data_dir)
    return PG.node_classes(g.nodes, walk_steps(g.walks))


def private_sequence_per_genome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nodes and bases each genome visits, and how many only it visits."""
    g = graph_from_tables(spark, data_dir)
    return PG.private_sequence(g.nodes, walk_steps(g.walks))


def pangenome_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pangenome and core size as genomes are added in manifest order."""
    g = graph_from_tables(spark, data_dir)
    order = genome_order(parse_manifest(read_table(spark, data_dir, "genome_manifest")))
    return PG.growth_curve(g.nodes, walk_steps(g.walks), order)


def genome_pair_shared_bases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shared and union node sequence of every genome pair, with the base-weighted Jaccard index."""
    g = graph_from_tables(spark, data_dir)
    return PG.genome_pair_shared(g.nodes, walk_steps(g.walks))


# DuckDB statements over the input tables (registered as views under their own names) that state
# what the jobs above return. The test suite compares each job with its statement.

WALK_STEPS_CTE = """
walks AS (
  SELECT sample || '#' || hap || '#' || seq_id AS path_name, sample AS genome, hap AS haplotype,
         seq_id AS contig, seq_start, seq_end, regexp_extract_all(walk, '[<>][0-9]+') AS t
  FROM gfa_walks),
steps AS (
  SELECT path_name, genome, haplotype, contig, seq_start, CAST(i - 1 AS BIGINT) AS step_idx,
         CAST(substr(tok, 2) AS BIGINT) AS node_id, substr(tok, 1, 1) = '<' AS is_rev
  FROM (SELECT *, unnest(t) AS tok, generate_subscripts(t, 1) AS i FROM walks)),
nodes AS (SELECT DISTINCT node_id, length(seq) AS len FROM gfa_segments)
"""

CANONICAL_LINKS_CTE = """
links AS (
  SELECT DISTINCT least({'src': from_id, 'src_rev': from_orient = '-', 'dst': to_id, 'dst_rev': to_orient = '-'},
                        {'src': to_id, 'src_rev': to_orient <> '-', 'dst': from_id, 'dst_rev': from_orient <> '-'}) AS e
  FROM gfa_links)
"""

GRAPH_STATS_SQL = f"""
WITH {CANONICAL_LINKS_CTE}
SELECT (SELECT count(DISTINCT node_id) FROM gfa_segments)::BIGINT AS node_count,
       (SELECT count(*) FROM links)::BIGINT AS edge_count,
       (SELECT count(*) FROM links WHERE e.src = e.dst)::BIGINT AS self_loop_count,
       (SELECT sum(length(seq)) FROM (SELECT DISTINCT node_id, seq FROM gfa_segments))::BIGINT AS total_length
"""

WALK_STEPS_SQL = f"""
WITH {WALK_STEPS_CTE}
SELECT path_name, genome, haplotype, contig, step_idx, node_id, is_rev FROM steps
"""

STEP_OFFSETS_SQL = f"""
WITH {WALK_STEPS_CTE}
SELECT path_name, step_idx, s.node_id, is_rev,
       (seq_start + coalesce(sum(len) OVER (PARTITION BY path_name ORDER BY step_idx
                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))::BIGINT AS start,
       (seq_start + sum(len) OVER (PARTITION BY path_name ORDER BY step_idx
                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS "end"
FROM steps s LEFT JOIN nodes n ON s.node_id = n.node_id
"""

PATH_LIST_SQL = f"""
WITH {WALK_STEPS_CTE}
SELECT path_name, genome, haplotype, contig, count(*)::BIGINT AS step_count, coalesce(sum(len), 0)::BIGINT AS length
FROM steps s LEFT JOIN nodes n ON s.node_id = n.node_id
GROUP BY path_name, genome, haplotype, contig, seq_start
"""

DERIVED_EDGES_SQL = f"""
WITH {WALK_STEPS_CTE},
pairs AS (
  SELECT least({{'src': a.node_id, 'src_rev': a.is_rev, 'dst': b.node_id, 'dst_rev': b.is_rev}},
               {{'src': b.node_id, 'src_rev': NOT b.is_rev, 'dst': a.node_id, 'dst_rev': NOT a.is_rev}}) AS e
  FROM steps a JOIN steps b ON a.path_name = b.path_name AND b.step_idx = a.step_idx + 1)
SELECT e.src AS src, e.src_rev AS src_rev, e.dst AS dst, e.dst_rev AS dst_rev, count(*)::BIGINT AS traversals
FROM pairs GROUP BY e
"""

NODE_DEGREE_SQL = f"""
WITH {CANONICAL_LINKS_CTE},
ends AS (SELECT DISTINCT e, unnest(list_distinct([e.src, e.dst])) AS node_id FROM links),
deg AS (SELECT n.node_id, count(ends.node_id) AS degree
        FROM (SELECT DISTINCT node_id FROM gfa_segments) n LEFT JOIN ends ON n.node_id = ends.node_id
        GROUP BY n.node_id)
SELECT degree::INT AS degree, count(*)::BIGINT AS nodes FROM deg GROUP BY degree
"""

NODE_CLASSES_SQL = f"""
WITH {WALK_STEPS_CTE},
visits AS (SELECT DISTINCT node_id, genome FROM steps),
total AS (SELECT count(DISTINCT genome) AS n FROM visits),
per AS (SELECT n.node_id, n.len, count(v.genome) AS g
        FROM nodes n LEFT JOIN visits v ON n.node_id = v.node_id GROUP BY n.node_id, n.len)
SELECT node_id, len::BIGINT AS length, g::INT AS n_genomes,
       CASE WHEN g = 0 THEN 'unvisited' WHEN g = (SELECT n FROM total) THEN 'core'
            WHEN g = 1 AND (SELECT n FROM total) > 1 THEN 'private' ELSE 'shell' END AS class
FROM per
"""

PRIVATE_SEQUENCE_SQL = f"""
WITH {WALK_STEPS_CTE},
visits AS (SELECT DISTINCT node_id, genome FROM steps),
per AS (SELECT node_id, count(*) AS g FROM visits GROUP BY node_id)
SELECT genome, count(*)::BIGINT AS nodes, coalesce(sum(len), 0)::BIGINT AS bases,
       count(*) FILTER (WHERE g = 1)::BIGINT AS private_nodes,
       coalesce(sum(len) FILTER (WHERE g = 1), 0)::BIGINT AS private_bases
FROM visits JOIN per USING (node_id) LEFT JOIN nodes USING (node_id)
GROUP BY genome
"""

GENOME_PAIRS_SQL = f"""
WITH {WALK_STEPS_CTE},
visits AS (SELECT DISTINCT v.node_id, genome, coalesce(len, 0) AS len FROM steps v LEFT JOIN nodes USING (node_id)),
tot AS (SELECT genome, sum(len) AS t FROM visits GROUP BY genome),
pairs AS (SELECT a.genome AS genome_a, b.genome AS genome_b, a.t AS ta, b.t AS tb FROM tot a JOIN tot b ON a.genome < b.genome),
shared AS (SELECT a.genome AS genome_a, b.genome AS genome_b, sum(a.len) AS s
           FROM visits a JOIN visits b ON a.node_id = b.node_id AND a.genome < b.genome GROUP BY 1, 2)
SELECT p.genome_a, p.genome_b, coalesce(s, 0)::BIGINT AS shared_bases, (ta + tb - coalesce(s, 0))::BIGINT AS union_bases,
       CASE WHEN ta + tb - coalesce(s, 0) > 0 THEN coalesce(s, 0) / (ta + tb - coalesce(s, 0)) END AS jaccard
FROM pairs p LEFT JOIN shared USING (genome_a, genome_b)
"""

GROWTH_SQL = f"""
WITH {WALK_STEPS_CTE},
visits AS (SELECT DISTINCT node_id, genome FROM steps),
man AS (
  SELECT line_no, regexp_split_to_array(trim(text), '[ \\t]+')[1] AS name FROM genome_manifest WHERE trim(text) <> ''),
gen AS (SELECT CASE WHEN regexp_matches(name, '^(.+)\\.([0-9]+)$') THEN regexp_extract(name, '^(.+)\\.([0-9]+)$', 1) ELSE name END AS genome,
               line_no FROM man),
ord AS (SELECT genome, row_number() OVER (ORDER BY min(line_no), genome) AS k FROM gen
        WHERE genome IN (SELECT genome FROM visits) GROUP BY genome),
ks AS (SELECT k, genome FROM ord)
SELECT ks.k::INT AS k, ks.genome,
  (SELECT count(DISTINCT v.node_id) FROM visits v JOIN ord o USING (genome) WHERE o.k <= ks.k)::BIGINT AS pan_nodes,
  (SELECT coalesce(sum(len), 0) FROM nodes WHERE node_id IN (SELECT v.node_id FROM visits v JOIN ord o USING (genome) WHERE o.k <= ks.k))::BIGINT AS pan_bases,
  (SELECT coalesce(sum(len), 0) FROM nodes WHERE node_id IN (
      SELECT v.node_id FROM visits v JOIN ord o USING (genome) WHERE o.k <= ks.k GROUP BY v.node_id HAVING count(*) = ks.k))::BIGINT AS core_bases
FROM ks
"""

COMPONENTS_SQL = """
WITH RECURSIVE ids AS (SELECT DISTINCT node_id FROM gfa_segments),
e AS (SELECT from_id AS u, to_id AS v FROM gfa_links WHERE from_id IN (SELECT node_id FROM ids) AND to_id IN (SELECT node_id FROM ids)),
adj AS (SELECT u, v FROM e UNION SELECT v, u FROM e UNION SELECT node_id, node_id FROM ids),
reach(node_id, r) AS (
  SELECT node_id, node_id FROM ids
  UNION
  SELECT reach.node_id, adj.v FROM reach JOIN adj ON reach.r = adj.u),
comp AS (SELECT node_id, min(r) AS component FROM reach GROUP BY node_id)
SELECT node_id, component, (count(*) OVER (PARTITION BY component))::BIGINT AS size FROM comp
"""


def graph_text_lines(g: Graph) -> DataFrame:
    """GFA 1.1 lines with their file order: record, line, then sort columns sec, s1, a, b, s2, c, d.

    The header comes first, then segments by node id, links by their canonical tuple (+ before -)
    and walks by sample, haplotype, contig and start.
    """

    def orient(c: str):
        return F.when(F.col(c), F.lit("-")).otherwise(F.lit("+"))

    def keys(sec, s1=None, a=None, b=None, s2=None, c=None, d=None):
        lit = F.lit(None)
        return [F.lit(sec).alias("sec"), (s1 if s1 is not None else lit).cast("string").alias("s1"),
                (a if a is not None else lit).cast("long").alias("a"), (b if b is not None else lit).cast("int").alias("b"),
                (s2 if s2 is not None else lit).cast("string").alias("s2"), (c if c is not None else lit).cast("long").alias("c"),
                (d if d is not None else lit).cast("int").alias("d")]

    header = g.nodes.sparkSession.range(1).select(F.lit("H").alias("record"), F.lit("H\tVN:Z:1.1").alias("line"), *keys(0))
    segs = g.nodes.select(F.lit("S").alias("record"),
                          F.concat_ws("\t", F.lit("S"), F.col("node_id").cast("string"), "seq").alias("line"),
                          *keys(1, a=F.col("node_id")))
    links = G.canonical_links(g.links).select(
        F.lit("L").alias("record"),
        F.concat_ws("\t", F.lit("L"), F.col("src").cast("string"), orient("src_rev"), F.col("dst").cast("string"),
                    orient("dst_rev"), F.lit("0M")).alias("line"),
        *keys(2, a=F.col("src"), b=F.col("src_rev"), c=F.col("dst"), d=F.col("dst_rev")))
    walks = g.walks.select(
        F.lit("W").alias("record"),
        F.concat_ws("\t", F.lit("W"), "genome", F.col("haplotype").cast("string"), "contig", F.col("seq_start").cast("string"),
                    F.col("seq_end").cast("string"), "walk").alias("line"),
        *keys(3, s1=F.col("genome"), b=F.col("haplotype"), s2=F.col("contig"), c=F.col("seq_start")))
    return header.unionByName(segs).unionByName(links).unionByName(walks)


GFA_ORDER = ("sec", "s1", "a", "b", "s2", "c", "d")


def write_graph_gfa(spark: SparkSession, data_dir: str, path: str) -> None:
    """Write the graph as one GFA 1.1 text file in the stated line order."""
    from pangenome_spark.sinks.text import write_lines
    write_lines(graph_text_lines(graph_from_tables(spark, data_dir)), path, GFA_ORDER)


def export_graph_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The graph as GFA 1.1 lines: header, segments, distinct canonical links, walks."""
    return graph_text_lines(graph_from_tables(spark, data_dir)).select("record", "line")


def region_graph(spark: SparkSession, data_dir: str, contig: str = "ctg0", start: int = 2000, end: int = 4000) -> Graph:
    """The stored graph around the bases [start, end) of a reference contig."""
    return cut_region(graph_from_tables(spark, data_dir), f"{REFERENCE}#0#{contig}", start, end)


def extract_graph_region(spark: SparkSession, data_dir: str, contig: str = "ctg0", start: int = 2000, end: int = 4000) -> DataFrame:
    """Every haplotype's way through a region of the reference, to view or analyse one locus."""
    return region_graph(spark, data_dir, contig, start, end).walks.select(
        F.col("genome").alias("sample"), F.col("haplotype").alias("hap"), F.col("contig").alias("seq_id"), "seq_start", "seq_end", "walk")


def write_region_gfa(spark: SparkSession, data_dir: str, path: str, contig: str = "ctg0", start: int = 2000, end: int = 4000) -> None:
    """Write a region's graph as one GFA 1.1 text."""
    from pangenome_spark.sinks.text import write_lines
    write_lines(graph_text_lines(region_graph(spark, data_dir, contig, start, end)), path, GFA_ORDER)


def nonreference_sequences(spark: SparkSession, data_dir: str, min_bases: int = 50) -> DataFrame:
    """Sequences that assembled genomes carry and the reference lacks, with their place and carriers."""
    g = graph_from_tables(spark, data_dir)
    return NR.nonreference_sequences(walk_steps(g.walks), g.nodes, min_bases)


VALIDATE_SQL = f"""
WITH {WALK_STEPS_CTE}, {CANONICAL_LINKS_CTE},
pairs AS (
  SELECT a.path_name, a.step_idx,
         least({{'src': a.node_id, 'src_rev': a.is_rev, 'dst': b.node_id, 'dst_rev': b.is_rev}},
               {{'src': b.node_id, 'src_rev': NOT b.is_rev, 'dst': a.node_id, 'dst_rev': NOT a.is_rev}}) AS e
  FROM steps a JOIN steps b ON a.path_name = b.path_name AND b.step_idx = a.step_idx + 1),
spelled AS (SELECT path_name, coalesce(sum(len), 0) AS s FROM steps LEFT JOIN nodes USING (node_id) GROUP BY path_name)
SELECT 'missing_node' AS kind, path_name, step_idx, NULL::BIGINT AS node_id FROM steps
  WHERE node_id NOT IN (SELECT node_id FROM nodes)
UNION ALL
SELECT 'missing_edge', path_name, step_idx, NULL FROM pairs WHERE e NOT IN (SELECT e FROM links)
UNION ALL
SELECT 'bad_length', w.path_name, NULL, NULL FROM walks w LEFT JOIN spelled s USING (path_name)
  WHERE coalesce(s.s, 0) <> w.seq_end - w.seq_start
UNION ALL
SELECT 'unused_node', NULL, NULL, node_id FROM nodes WHERE node_id NOT IN (SELECT node_id FROM steps)
UNION ALL
SELECT 'unused_edge', NULL, NULL, least(e.src, e.dst) FROM links WHERE e NOT IN (SELECT e FROM pairs)
"""
