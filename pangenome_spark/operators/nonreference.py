"""Sequences that assembled genomes carry and the reference lacks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pangenome_spark.functions.sequence import ordered_concat, revcomp, spelled
from pangenome_spark.operators.annotation import REFERENCE
from pangenome_spark.operators.intervals import running_aggregate
from pangenome_spark.operators.paths import step_offsets
from pangenome_spark.session import materialize

WALK = ["path_name", "seq_start"]


def reference_ends(steps: DataFrame, nodes: DataFrame, reference: str = REFERENCE) -> DataFrame:
    """node_id, first_base, last_base: where the reference has a node's two end bases first (contig, pos), over all its visits."""
    d = step_offsets(steps.filter(F.col("genome") == reference), nodes).filter("len > 0")
    low, high = (F.struct("contig", p.alias("pos")) for p in (F.col("start"), F.col("end") - 1))
    return d.groupBy("node_id").agg(F.min(F.when(F.col("is_rev"), high).otherwise(low)).alias("first_base"),
                                    F.min(F.when(F.col("is_rev"), low).otherwise(high)).alias("last_base"))


def nonreference_sequences(steps: DataFrame, nodes: DataFrame, min_bases: int = 50, reference: str = REFERENCE) -> DataFrame:
    """seq, length, copies, genomes, ref_contig, ref_pos: one row per distinct sequence of at least ``min_bases``.

    A stretch is a longest run of a path's steps on nodes that no reference path visits. It and its reverse complement are one
    sequence, of which ``seq`` is the smaller. Its place is the first reference position of a base beside one of its stretches,
    null where all of them fill their paths.
    """
    ends = materialize(reference_ends(steps, nodes, reference))
    others = steps.filter(F.col("genome") != reference).join(
        ends.select("node_id", F.lit(True).alias("known")), "node_id", "left").withColumn("known", F.coalesce("known", F.lit(False)))
    # a run is named by the last reference node's step before it
    runs = running_aggregate(others, WALK, "step_idx", F.when(F.col("known"), F.col("step_idx")), "before", "max").filter(~F.col("known"))
    pieces = runs.withColumn("before", F.coalesce("before", F.lit(-1))).join(nodes.select("node_id", "len", "seq"), "node_id")
    run = [*WALK, "before"]
    long_runs = materialize(pieces.groupBy(*run, "genome").agg(F.sum("len").alias("length"), F.max("step_idx").alias("last"))
                            .filter(F.col("length") >= min_bases))
    text = ordered_concat(F.collect_list(F.struct("step_idx", "s")), "step_idx", "s")
    spelt = (pieces.join(long_runs.select(*run), run, "left_semi").select(*run, "step_idx", F.upper(spelled("seq", "is_rev")).alias("s"))
             .groupBy(*run).agg(text.alias("seq")).withColumn("seq", F.least("seq", revcomp("seq"))))
    # the base before a run is its neighbour's last one as the path reads it, the base after it the first one
    beside = long_runs.select(*run, F.explode(F.array(
        F.struct(F.col("before").alias("step_idx"), F.lit(True).alias("ahead")),
        F.struct((F.col("last") + 1).alias("step_idx"), F.lit(False).alias("ahead")))).alias("n")).select(*run, "n.*")
    base = F.when(F.col("ahead") != F.col("is_rev"), F.col("last_base")).otherwise(F.col("first_base"))
    places = (beside.join(steps.select(*WALK, "step_idx", "node_id", "is_rev"), [*WALK, "step_idx"]).join(ends, "node_id")
              .groupBy(*run).agg(F.min(base).alias("place")))
    # equal sequences meet by their digest, so that no long text is a sort key
    found = (spelt.join(long_runs, run).join(places, run, "left").withColumn("digest", F.sha2("seq", 256))
             .groupBy("digest").agg(F.first("seq").alias("seq"), F.first("length").alias("length"), F.count(F.lit(1)).alias("copies"),
                                    F.array_sort(F.collect_set("genome")).alias("genomes"), F.min("place").alias("place")))
    return found.select("seq", F.col("length").cast("long"), "copies", "genomes", F.col("place.contig").alias("ref_contig"),
                        F.col("place.pos").cast("long").alias("ref_pos"))
