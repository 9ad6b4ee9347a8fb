"""Paths through the graph: steps, coordinates, spelled sequences."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pangenome_spark.functions.sequence import ordered_concat, spelled
from pangenome_spark.functions.walks import token_is_rev, token_node, walk_tokens
from pangenome_spark.operators.intervals import running_aggregate
from pangenome_spark.sources.gfa import Graph

TILE = 65536


def walk_steps(walks: DataFrame) -> DataFrame:
    """One row per step: path_name, genome, haplotype, contig, seq_start, step_idx, node_id, is_rev."""
    exploded = walks.select(
        "path_name", "genome", "haplotype", "contig", "seq_start",
        F.posexplode(walk_tokens("walk")).alias("step_idx", "tok"),
    )
    return exploded.select(
        "path_name", "genome", "haplotype", "contig", "seq_start",
        F.col("step_idx").cast("long").alias("step_idx"),
        token_node(F.col("tok")).alias("node_id"),
        token_is_rev(F.col("tok")).alias("is_rev"),
    )


def graph_steps(graph: Graph) -> DataFrame:
    """The graph's steps: the stored table where it has one, else parsed from the walk texts."""
    return walk_steps(graph.walks) if graph.steps is None else graph.steps


def step_offsets(steps: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``len``, ``start`` and ``end``: each step's half-open span along its path.

    start is seq_start plus the lengths of the earlier steps (a two-level prefix sum, so a
    chromosome-length path is spread over many tasks).
    """
    with_len = steps.join(nodes.select("node_id", "len"), "node_id", "left")
    d = running_aggregate(with_len, ["path_name", "seq_start"], "step_idx", F.coalesce(F.col("len"), F.lit(0)),
                          "_before", "sum", inclusive=False)
    return (d.withColumn("start", F.col("seq_start") + F.col("_before"))
            .withColumn("end", F.col("start") + F.col("len"))
            .drop("_before"))


def path_tiles(offsets: DataFrame, nodes: DataFrame, tile: int = TILE) -> DataFrame:
    """Spell every path in tiles of ``tile`` bases: path_name, start (from the path's first base), seq."""
    d = offsets.join(nodes.select("node_id", "seq"), "node_id").select(
        "path_name", (F.col("start") - F.col("seq_start")).alias("o"), "len",
        F.upper(spelled("seq", "is_rev")).alias("s"))
    d = d.filter(F.col("len") > 0).withColumn(
        "t", F.explode(F.sequence(F.floor(F.col("o") / tile), F.floor((F.col("o") + F.col("len") - 1) / tile))))
    lo = F.greatest(F.col("o"), F.col("t") * tile)
    hi = F.least(F.col("o") + F.col("len"), (F.col("t") + 1) * tile)
    pieces = d.select("path_name", "t", lo.alias("lo"),
                      F.substring(F.col("s"), (lo - F.col("o") + 1).cast("int"), (hi - lo).cast("int")).alias("piece"))
    return (pieces.groupBy("path_name", "t")
            .agg(ordered_concat(F.collect_list(F.struct("lo", "piece")), "lo", "piece").alias("seq"))
            .select("path_name", (F.col("t") * tile).cast("long").alias("start"), "seq"))


def path_stretches(spans: DataFrame, tiles: DataFrame, tile: int = TILE) -> DataFrame:
    """Add ``seq`` to ``spans``: the bases [start, end) of ``path_name``, counted from the path's first base."""
    on = ["path_name", "start", "end"]
    at = F.explode(F.sequence(F.floor(F.col("start") / tile), F.floor((F.col("end") - 1) / tile)))
    d = (spans.select(*on).distinct().filter(F.col("end") > F.col("start")).withColumn("t", at)
         .withColumn("t", (F.col("t") * tile).cast("long"))
         .join(tiles.select("path_name", F.col("start").alias("t"), F.col("seq").alias("whole")), ["path_name", "t"]))
    lo = F.greatest("start", "t")
    piece = F.substring("whole", (lo - F.col("t") + 1).cast("int"), (F.least("end", F.col("t") + tile) - lo).cast("int"))
    seqs = d.select(*on, lo.alias("lo"), piece.alias("piece")).groupBy(*on).agg(
        ordered_concat(F.collect_list(F.struct("lo", "piece")), "lo", "piece").alias("seq"))
    return spans.join(seqs, on, "left").withColumn("seq", F.coalesce("seq", F.lit("")))
