"""Graph-level operators: edges, statistics, validation, degrees and connected components."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pangenome_spark.functions.edges import EDGE_COLUMNS, canonical_edge
from pangenome_spark.sources.gfa import Graph


def canonical_links(links: DataFrame) -> DataFrame:
    """Distinct edges of the link table, each in its canonical form (repeats and mirrors merged)."""
    e = canonical_edge(F.col("from_id"), F.col("from_rev"), F.col("to_id"), F.col("to_rev"))
    return links.select(e.alias("e")).select("e.*").distinct()


def step_pairs(steps: DataFrame) -> DataFrame:
    """Consecutive steps of each path, as (path_name, seq_start, step_idx, a, ra, b, rb).

    A contig given in several pieces has one path per ``seq_start``. A self-join on ``step_idx + 1`` instead of ``lead()`` keeps long paths spread over many tasks.
    """
    a = steps.select("path_name", "seq_start", "step_idx", F.col("node_id").alias("a"), F.col("is_rev").alias("ra"))
    b = steps.select("path_name", "seq_start", (F.col("step_idx") - 1).alias("step_idx"), F.col("node_id").alias("b"),
                     F.col("is_rev").alias("rb"))
    return a.join(b, ["path_name", "seq_start", "step_idx"])


def derive_edges(steps: DataFrame) -> DataFrame:
    """Edges traversed by the paths, canonical form, with the number of traversals."""
    pairs = step_pairs(steps)
    e = canonical_edge(F.col("a"), F.col("ra"), F.col("b"), F.col("rb"))
    return (pairs.select(e.alias("e")).select("e.*")
            .groupBy(*EDGE_COLUMNS).agg(F.count(F.lit(1)).alias("traversals")))


def graph_stats(graph: Graph) -> DataFrame:
    """One row: node_count, edge_count, self_loop_count, total_length."""
    n = graph.nodes.agg(F.count(F.lit(1)).alias("node_count"), F.sum("len").cast("long").alias("total_length"))
    e = canonical_links(graph.links).agg(
        F.count(F.lit(1)).alias("edge_count"),
        F.count_if(F.col("src") == F.col("dst")).alias("self_loop_count"))
    return n.crossJoin(e).select(
        F.col("node_count").cast("long"), F.col("edge_count").cast("long"),
        F.col("self_loop_count").cast("long"), F.coalesce(F.col("total_length"), F.lit(0)).cast("long").alias("total_length"))


def node_degrees(graph: Graph) -> DataFrame:
    """Degree of every node: distinct edges touching it, a self-loop counted once."""
    edges = canonical_links(graph.links)
    ends = edges.select(F.explode(F.array_distinct(F.array("src", "dst"))).alias("node_id"))
    deg = ends.groupBy("node_id").agg(F.count(F.lit(1)).alias("degree"))
    return (graph.nodes.select("node_id").join(deg, "node_id", "left")
            .select("node_id", F.coalesce(F.col("degree"), F.lit(0)).cast("int").alias("degree")))


def degree_histogram(graph: Graph) -> DataFrame:
    return node_degrees(graph).groupBy("degree").agg(F.count(F.lit(1)).alias("nodes"))


def validate(graph: Graph, steps: DataFrame) -> DataFrame:
    """Problems of a graph, one row each: kind, path_name, step_idx, node_id.

    Kinds: missing_node, missing_edge, bad_length, unused_node, unused_edge.
    """
    nodes = graph.nodes.select("node_id", "len")
    links = canonical_links(graph.links)
    missing_node = (steps.join(nodes, "node_id", "left_anti")
                    .select(F.lit("missing_node").alias("kind"), "path_name", "step_idx",
                            F.lit(None).cast("long").alias("node_id")))
    pairs = step_pairs(steps)
    e = canonical_edge(F.col("a"), F.col("ra"), F.col("b"), F.col("rb"))
    walked = pairs.select("path_name", "step_idx", e.alias("e")).select("path_name", "step_idx", "e.*")
    missing_edge = (walked.join(links, list(EDGE_COLUMNS), "left_anti")
                    .select(F.lit("missing_edge").alias("kind"), "path_name", "step_idx",
                            F.lit(None).cast("long").alias("node_id")))
    lengths = (steps.join(nodes, "node_id", "left").groupBy("path_name", "seq_start")
               .agg(F.sum(F.coalesce(F.col("len"), F.lit(0))).alias("spelled")))
    declared = graph.walks.select("path_name", "seq_start", (F.col("seq_end") - F.col("seq_start")).alias("declared"))
    bad_length = (declared.join(lengths, ["path_name", "seq_start"], "left")
                  .filter(F.coalesce(F.col("spelled"), F.lit(0)) != F.col("declared"))
                  .select(F.lit("bad_length").alias("kind"), "path_name", F.lit(None).cast("long").alias("step_idx"),
                          F.lit(None).cast("long").alias("node_id")))
    visited = steps.select("node_id").distinct()
    unused_node = (nodes.select("node_id").join(visited, "node_id", "left_anti")
                   .select(F.lit("unused_node").alias("kind"), F.lit(None).cast("string").alias("path_name"),
                           F.lit(None).cast("long").alias("step_idx"), "node_id"))
    traversed = walked.select(*EDGE_COLUMNS).distinct()
    unused_edge = (links.join(traversed, list(EDGE_COLUMNS), "left_anti")
                   .select(F.lit("unused_edge").alias("kind"), F.lit(None).cast("string").alias("path_name"),
                           F.lit(None).cast("long").alias("step_idx"), F.least("src", "dst").alias("node_id")))
    return missing_node.unionByName(missing_edge).unionByName(bad_length).unionByName(unused_node).unionByName(unused_edge)


def require_complete(graph: Graph, steps: DataFrame) -> None:
    """Raise an error if a path visits a node or follows an edge that the graph lacks."""
    broken = validate(graph, steps).filter(F.col("kind").isin("missing_node", "missing_edge"))
    found = {r["kind"]: (r["n"], r["path_name"]) for r in broken.groupBy("kind").agg(
        F.count(F.lit(1)).alias("n"), F.min("path_name").alias("path_name")).collect()}
    if found:
        raise ValueError("broken graph: " + ", ".join(f"{n} {kind} steps, first on {path}" for kind, (n, path) in sorted(found.items())))


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Weakly connected components: node_id, component (smallest node id), size.

    Alternating large-star and small-star rounds (Kiveris et al., 2014) converge in a
    logarithmic number of rounds even on long chains, unlike label propagation, whose rounds grow
    with the graph's diameter. Each round is a group-by and a join. The round's edge table is
    cached, summarised by an order-independent signature (edge count and summed edge hash; equal
    signatures on consecutive rounds mean the edge set stopped changing) and written to the shared
    checkpoint folder to keep the lineage short.
    """
    from pyspark import StorageLevel

    from pangenome_spark.session import checkpoint_root

    checkpoint_root(nodes.sparkSession)

    def settle(df: DataFrame):
        cached = df.persist(StorageLevel.MEMORY_AND_DISK)
        sig = cached.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).collect()[0]
        saved = cached.checkpoint(eager=True)
        cached.unpersist()
        return saved, (sig[0], sig[1])

    ids = nodes.select("node_id").distinct()
    raw = links.select(F.col("from_id").alias("u"), F.col("to_id").alias("v"))
    raw = (raw.join(ids.withColumnRenamed("node_id", "u"), "u", "left_semi")
           .join(ids.withColumnRenamed("node_id", "v"), "v", "left_semi"))
    edges = (raw.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
             .filter(F.col("u") != F.col("v")).distinct())
    edges, sig = settle(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        m = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = (both.filter(F.col("v") > F.col("u")).join(m, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        small_n = large.filter(F.col("v") < F.col("u"))
        m2 = small_n.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        small = (small_n.join(m2, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(m2.select("u", F.col("m").alias("v"))))
        new_edges = small.filter(F.col("u") != F.col("v")).select(
            F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
        edges, new_sig = settle(new_edges)
        if new_sig == sig:
            break
        sig = new_sig
    star = edges.groupBy("u").agg(F.min("v").alias("component"))
    labelled = (ids.join(star.withColumnRenamed("u", "node_id"), "node_id", "left")
                .select("node_id", F.coalesce(F.col("component"), F.col("node_id")).alias("component")))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("node_id", "component", F.col("size").cast("long"))
