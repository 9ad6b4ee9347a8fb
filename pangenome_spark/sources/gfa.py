"""Variation graphs: nodes, links and walks, from input tables or from GFA text.

A graph is a bundle of DataFrames:

- ``nodes``: ``node_id`` long, ``seq`` string, ``len`` long
- ``links``: ``from_id``, ``from_rev``, ``to_id``, ``to_rev`` as written (repeats and mirrors kept)
- ``walks``: ``path_name``, ``genome``, ``haplotype``, ``contig``, ``seq_start``, ``seq_end``, ``walk``
- ``steps``: one row per step as ``operators.paths.walk_steps`` gives them, for graphs that keep a
  table of them; such a graph's ``walks`` need no ``walk`` text
- ``names``: ``segment`` and ``node_id``, for graphs read from a text that names its segments
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pangenome_spark.functions.edges import orient_is_rev
from pangenome_spark.functions.walks import parse_path_name, path_name
from pangenome_spark.operators.intervals import number_rows
from pangenome_spark.session import materialize
from pangenome_spark.sources.tables import read_table


@dataclass(frozen=True)
class Graph:
    nodes: DataFrame
    links: DataFrame
    walks: DataFrame
    steps: DataFrame | None = None
    names: DataFrame | None = None


def nodes_from_segments(segments: DataFrame) -> DataFrame:
    """Distinct nodes with their sequence (upper case) and length."""
    return (segments.select("node_id", F.upper("seq").alias("seq"))
            .dropDuplicates(["node_id"])
            .withColumn("len", F.length("seq").cast("long")))


def links_from_table(links: DataFrame) -> DataFrame:
    return links.select(
        F.col("from_id"), orient_is_rev("from_orient").alias("from_rev"),
        F.col("to_id"), orient_is_rev("to_orient").alias("to_rev"),
    )


def walks_from_table(walks: DataFrame) -> DataFrame:
    return walks.select(
        path_name("sample", "hap", "seq_id").alias("path_name"),
        F.col("sample").alias("genome"), F.col("hap").alias("haplotype"), F.col("seq_id").alias("contig"),
        F.col("seq_start").cast("long").alias("seq_start"), F.col("seq_end").cast("long").alias("seq_end"),
        F.col("walk"),
    )


def graph_from_tables(spark: SparkSession, data_dir: str) -> Graph:
    """The graph stored as ``gfa_segments``, ``gfa_links`` and ``gfa_walks`` tables."""
    return Graph(
        nodes=nodes_from_segments(read_table(spark, data_dir, "gfa_segments")),
        links=links_from_table(read_table(spark, data_dir, "gfa_links")),
        walks=walks_from_table(read_table(spark, data_dir, "gfa_walks")),
    )


#: Steps that one row holds while a walk's text is cut up.
PIECE_STEPS = 200


def _named_steps(paths: DataFrame, pattern: str) -> DataFrame:
    """One row per step of ``walk`` texts whose steps match ``pattern``.

    A walk is first cut into pieces of ``PIECE_STEPS`` steps, which are spread over all tasks and only then
    cut into steps, so that a long path is not taken apart by one task.
    """
    key = ["path_name", "genome", "haplotype", "contig", "seq_start"]
    pieces = paths.select(*key, F.posexplode(F.regexp_extract_all("walk", F.lit(f"(?:{pattern}){{1,{PIECE_STEPS}}}"), 0)).alias("piece", "text"))
    steps = pieces.repartition(*key, "piece").select(*key, "piece", F.posexplode(F.regexp_extract_all("text", F.lit(pattern), 0)).alias("at", "step"))
    return steps.select(*key, (F.col("piece").cast("long") * PIECE_STEPS + F.col("at")).alias("step_idx"), "step")


def _segment_ids(names: DataFrame) -> DataFrame:
    """segment, node_id for distinct ``segment`` names. Names that are all plain numbers stay the ids."""
    if names.filter(~F.col("segment").rlike("^(0|[1-9][0-9]{0,17})$")).isEmpty():
        return names.select("segment", F.col("segment").cast("long").alias("node_id"))
    return number_rows(names, "segment", "n").select("segment", (F.col("n") + 1).alias("node_id"))


def graph_from_gfa_lines(lines: DataFrame) -> Graph:
    """Parse GFA 1.1 text held as one row per line (column ``text``): S, L, W and P records.

    Segment names may be any text; ``names`` maps them to node ids. P and W lines both become paths
    ``genome#haplotype#contig``; P lines start at 0. A step on a segment without an S line has no ``node_id``, and a link to one is
    left out. Tags and other records are ignored.
    """
    f = F.split(F.regexp_replace("text", "\r$", ""), "\t")
    rec = F.try_element_at(f, F.lit(1))

    def field(i: int):
        return F.try_element_at(f, F.lit(i))

    segments = lines.filter(rec == "S").select(field(2).alias("segment"), F.upper(field(3)).alias("seq")).dropDuplicates(["segment"])
    ids = materialize(_segment_ids(segments.select("segment")))
    nodes = segments.join(ids, "segment").select("node_id", "seq", F.length("seq").cast("long").alias("len"))

    def id_of(side: str) -> DataFrame:
        return ids.select(F.col("segment").alias(side), F.col("node_id").alias(f"{side}_id"))

    links = (lines.filter(rec == "L").select(field(2).alias("from"), orient_is_rev(field(3)).alias("from_rev"),
                                             field(4).alias("to"), orient_is_rev(field(5)).alias("to_rev"))
             .join(id_of("from"), "from").join(id_of("to"), "to").select("from_id", "from_rev", "to_id", "to_rev"))

    w = lines.filter(rec == "W").select(
        field(2).alias("genome"), field(3).cast("int").alias("haplotype"), field(4).alias("contig"),
        F.coalesce(field(5).try_cast("long"), F.lit(0)).alias("seq_start"), field(6).try_cast("long").alias("seq_end"), field(7).alias("walk"))
    genome, haplotype, contig = parse_path_name(field(2))
    p = lines.filter(rec == "P").select(
        genome.alias("genome"), F.coalesce(haplotype, F.lit(0)).alias("haplotype"), F.coalesce(contig, field(2)).alias("contig"),
        F.lit(0).cast("long").alias("seq_start"), F.lit(None).cast("long").alias("seq_end"), field(3).alias("walk"))
    w, p = (d.withColumn("path_name", path_name("genome", "haplotype", "contig")) for d in (w, p))
    w_steps = _named_steps(w, "[<>][^<>]+").withColumns({"is_rev": F.startswith("step", F.lit("<")), "segment": F.substring("step", 2, 1 << 30)})
    p_steps = _named_steps(p, "[^,]+(?:,|$)").withColumn("step", F.regexp_replace("step", ",$", ""))
    p_steps = p_steps.withColumns({"is_rev": F.endswith("step", F.lit("-")), "segment": F.regexp_replace("step", "[+-]$", "")})
    steps = w_steps.unionByName(p_steps).join(ids, "segment", "left").select(
        "path_name", "genome", "haplotype", "contig", "seq_start", "step_idx", "node_id", "is_rev", "segment")
    return Graph(nodes=nodes, links=links, walks=w.unionByName(p).drop("walk"), steps=steps, names=ids)


def read_gfa(spark: SparkSession, path: str) -> Graph:
    """Load a GFA text file (plain or gzip) written by any graph builder."""
    return graph_from_gfa_lines(spark.read.text(path).withColumnRenamed("value", "text"))
