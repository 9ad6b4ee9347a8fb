"""Cutting a graph down to what lies around a stretch of one path."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pangenome_spark.functions.walks import walk_tokens
from pangenome_spark.operators.paths import step_offsets, walk_steps
from pangenome_spark.session import materialize
from pangenome_spark.sources.gfa import Graph

WALK = ["path_name", "seq_start"]


def region_nodes(graph: Graph, path: str, start: int, end: int) -> DataFrame:
    """Distinct node_id of the steps of ``path`` that overlap the bases [start, end)."""
    offsets = step_offsets(walk_steps(graph.walks.filter(F.col("path_name") == path)), graph.nodes)
    return offsets.filter((F.col("start") < end) & (F.col("end") > start) & (F.col("end") > F.col("start"))).select("node_id").distinct()


def cut_region(graph: Graph, path: str, start: int, end: int) -> Graph:
    """The graph around [start, end) of ``path``: every path's piece from its first to its last step on a region node.

    Pieces keep everything between these steps, so an allele that leaves the region nodes and returns stays whole. Their
    coordinates count on from the path's own start. Links stay where both nodes are visited by a piece.
    """
    nodes = region_nodes(graph, path, start, end)
    steps = walk_steps(graph.walks).select(*WALK, "step_idx", "node_id")
    span = steps.join(nodes, "node_id", "left_semi").groupBy(*WALK).agg(F.min("step_idx").alias("first"), F.max("step_idx").alias("last"))
    # only paths that touch the region are measured, and with sums instead of an ordered pass over their steps
    reached = steps.join(span, WALK).filter("step_idx <= last").join(graph.nodes.select("node_id", "len"), "node_id", "left")
    length = F.coalesce("len", F.lit(0))
    inside = F.col("step_idx") >= F.col("first")
    bounds = reached.groupBy(*WALK, "first", "last").agg(
        F.sum(F.when(inside, 0).otherwise(length)).alias("before"), F.sum(F.when(inside, length).otherwise(0)).alias("bases"))
    piece = F.array_join(F.slice(walk_tokens("walk"), (F.col("first") + 1).cast("int"), (F.col("last") - F.col("first") + 1).cast("int")), "")
    begin = F.col("seq_start") + F.col("before")
    walks = materialize(graph.walks.join(bounds, WALK).select(
        "path_name", "genome", "haplotype", "contig", begin.alias("seq_start"), (begin + F.col("bases")).alias("seq_end"), piece.alias("walk")))
    visited = materialize(walk_steps(walks).select("node_id").distinct())
    links = (graph.links.join(visited.withColumnRenamed("node_id", "from_id"), "from_id", "left_semi")
             .join(visited.withColumnRenamed("node_id", "to_id"), "to_id", "left_semi")
             .select("from_id", "from_rev", "to_id", "to_rev"))
    return Graph(nodes=graph.nodes.join(visited, "node_id", "left_semi"), links=links, walks=walks)
