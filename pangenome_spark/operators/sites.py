"""Variant sites of a graph: bubbles between consecutive boundary nodes of the reference path.

For contig ``c`` the reference path is ``reference#0#c``; the other paths on ``c`` are compared,
after flipping any path that runs mostly in reverse. A path *spans* reference node ``n`` when it
visits reference-path nodes both before and after ``n``. ``n`` is a *boundary* when the reference
and every spanning path visit it exactly once, forward. Between consecutive boundaries ``L`` and
``R`` each path visiting ``L`` then ``R`` spells an allele; a site needs two distinct alleles.

Nothing here compares every node with every path: the number of paths spanning each node comes
from a sweep over path start and end events (a prefix sum in blocks), and the steps inside a site
are found by a binned interval join, so a chromosome is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pangenome_spark.functions.sequence import ordered_concat, spelled
from pangenome_spark.operators.intervals import dense_index, interval_join, running_aggregate
from pangenome_spark.operators.paths import graph_steps, step_offsets
from pangenome_spark.session import materialize
from pangenome_spark.sources.gfa import Graph

REFERENCE = "HR1"


def oriented_steps(steps: DataFrame) -> DataFrame:
    """Steps of every path, with paths that have more reverse than forward steps flipped."""
    per = steps.groupBy("path_name").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_rev").alias("nrev"))
    d = steps.join(per, "path_name")
    flip = F.col("nrev") * 2 > F.col("n")
    return d.select(
        "path_name", "genome", "haplotype", "contig", "node_id",
        F.when(flip, F.col("n") - 1 - F.col("step_idx")).otherwise(F.col("step_idx")).alias("step_idx"),
        F.when(flip, ~F.col("is_rev")).otherwise(F.col("is_rev")).alias("is_rev"))


def boundaries(steps: DataFrame, reference: str = REFERENCE) -> DataFrame:
    """Boundary nodes: contig, node_id, rank (step index on the reference path)."""
    ref = steps.filter((F.col("genome") == reference) & (F.col("haplotype") == 0))
    ref_nodes = ref.groupBy("contig", "node_id").agg(
        F.min("step_idx").alias("min_rank"), F.max("step_idx").alias("max_rank"),
        F.count(F.lit(1)).alias("cnt"), F.count_if("is_rev").alias("nrev"))
    visits = steps.join(ref_nodes.select("contig", "node_id", "min_rank", "max_rank"), ["contig", "node_id"])
    span = visits.groupBy("path_name", "contig").agg(F.min("min_rank").alias("lo"), F.max("max_rank").alias("hi"))
    candidates = ref_nodes.filter((F.col("cnt") == 1) & (F.col("nrev") == 0)).select(
        "contig", "node_id", F.col("min_rank").alias("rank"))
    # paths spanning each rank r: lo < r < hi, counted by a sweep over +1 at lo + 1 and -1 at hi
    events = (span.filter(F.col("hi") > F.col("lo") + 1)
              .select("contig", F.explode(F.array(F.struct((F.col("lo") + 1).alias("pos"), F.lit(1).alias("d")),
                                                   F.struct(F.col("hi").alias("pos"), F.lit(-1).alias("d")))).alias("e"))
              .groupBy("contig", F.col("e.pos").alias("pos")).agg(F.sum("e.d").alias("d"))
              .select("contig", (F.col("pos") * 2).alias("key"), "d", F.lit(None).cast("long").alias("node_id"),
                      F.lit(None).cast("long").alias("rank")))
    cand_rows = candidates.select("contig", (F.col("rank") * 2 + 1).alias("key"), F.lit(0).cast("long").alias("d"),
                                  "node_id", "rank")
    swept = running_aggregate(events.unionByName(cand_rows), ["contig"], "key", "d", "spanning", "sum")
    spanning = swept.filter(F.col("node_id").isNotNull()).select("contig", "node_id", "rank", "spanning")
    per_path = steps.groupBy("path_name", "contig", "node_id").agg(
        F.count(F.lit(1)).alias("c"), F.count_if("is_rev").alias("r"))
    good = (per_path.filter((F.col("c") == 1) & (F.col("r") == 0))
            .join(candidates, ["contig", "node_id"])
            .join(span, ["path_name", "contig"])
            .filter((F.col("lo") < F.col("rank")) & (F.col("rank") < F.col("hi")))
            .groupBy("contig", "node_id").agg(F.count(F.lit(1)).alias("good")))
    return (spanning.join(good, ["contig", "node_id"], "left")
            .filter(F.coalesce(F.col("good"), F.lit(0)) == F.col("spanning"))
            .select("contig", "node_id", "rank"))


def site_pairs(bounds: DataFrame) -> DataFrame:
    """Consecutive boundaries per contig: contig, L, R."""
    idx = dense_index(bounds, ["contig"], "rank", "i")
    a = idx.select("contig", "i", F.col("node_id").alias("L"))
    b = idx.select("contig", (F.col("i") - 1).alias("i"), F.col("node_id").alias("R"))
    return a.join(b, ["contig", "i"]).select("contig", "L", "R")


def path_alleles(steps: DataFrame, nodes: DataFrame, sites: DataFrame) -> DataFrame:
    """What each path spells between a site's boundaries L and R, wherever they lie on the path.

    Other boundaries may stand between the two: a path that moves a segment elsewhere still has an
    allele at every site whose L it visits before R. Only steps inside a site are read and joined.
    Output: path_name, genome, haplotype, contig, L, R, their steps pL and pR, seq (possibly empty), inner (the steps).
    """
    ends = sites.select("contig", "L", "R", F.explode(F.array(
        F.struct(F.col("L").alias("node_id"), F.lit(True).alias("is_left")),
        F.struct(F.col("R").alias("node_id"), F.lit(False).alias("is_left")))).alias("e")).select("contig", "L", "R", "e.*")
    visits = steps.filter(~F.col("is_rev")).join(ends, ["contig", "node_id"])
    following = F.lead(F.struct("is_left", "step_idx")).over(Window.partitionBy("path_name", "L").orderBy("step_idx"))
    pairs = (visits.withColumn("next", following).filter(F.col("is_left") & ~F.col("next.is_left"))
             .select("path_name", "genome", "haplotype", "contig", "L", "R", F.col("step_idx").alias("pL"),
                     F.col("next.step_idx").alias("pR")))
    spans = pairs.select(F.col("path_name").alias("s_path"), "pL", (F.col("pL") + 1).alias("lo"), "pR")
    inside = interval_join(steps.select("path_name", "step_idx", (F.col("step_idx") + 1).alias("step_end"), "node_id", "is_rev"),
                           spans, [("path_name", "s_path")], ("step_idx", "step_end"), ("lo", "pR"))
    seqs = (inside.join(nodes.select("node_id", "seq"), "node_id")
            .select("path_name", "pL", "step_idx", "node_id", "is_rev", spelled("seq", "is_rev").alias("s"))
            .groupBy("path_name", "pL").agg(
                ordered_concat(F.collect_list(F.struct("step_idx", "s")), "step_idx", "s").alias("seq"),
                F.array_sort(F.collect_list(F.struct("step_idx", "node_id", "is_rev"))).alias("inner")))
    empty = F.array().cast("array<struct<step_idx:bigint,node_id:bigint,is_rev:boolean>>")
    return (pairs.join(seqs, ["path_name", "pL"], "left")
            .select("path_name", "genome", "haplotype", "contig", "L", "R", "pL", "pR", F.coalesce(F.col("seq"), F.lit("")).alias("seq"),
                    F.coalesce(F.col("inner"), empty).alias("inner")))


def variant_sites(graph: Graph, reference: str = REFERENCE, with_walks: bool = False):
    """Sites with their alleles, and each path's allele.

    Returns ``alleles`` (site_id, contig, pos, allele_idx, seq, L, R) and ``calls`` (site_id,
    path_name, genome, haplotype, contig, allele_idx, and the steps pL and pR of L and R along the
    oriented path) for every path that visits L then R. With
    ``with_walks`` also ``allele_walks`` (site_id, allele_idx, walk): the steps from L to R that a
    path carrying the allele takes (the first such path by name).
    """
    steps = materialize(oriented_steps(graph_steps(graph)))
    sites = materialize(site_pairs(boundaries(steps, reference)))
    per_path = materialize(path_alleles(steps, graph.nodes, sites))
    is_ref = (F.col("genome") == reference) & (F.col("haplotype") == 0)
    ref_seq = per_path.filter(is_ref).select("contig", "L", "R", F.col("seq").alias("ref_seq"))
    distinct = per_path.select("contig", "L", "R", "seq").distinct().join(ref_seq, ["contig", "L", "R"])
    n_alleles = distinct.groupBy("contig", "L", "R").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.length("seq") == 0).alias("n_empty"))
    real = distinct.join(n_alleles.filter(F.col("n") >= 2), ["contig", "L", "R"])
    w = Window.partitionBy("contig", "L", "R").orderBy(F.col("seq").asc())
    alt_rank = F.row_number().over(w.orderBy(F.when(F.col("seq") == F.col("ref_seq"), 0).otherwise(1), F.col("seq")))
    ranked = real.withColumn("allele_idx", (alt_rank - 1).cast("int"))
    ref_offsets = step_offsets(graph_steps(graph).filter(is_ref), graph.nodes)
    l_info = ref_offsets.join(graph.nodes.select("node_id", "seq"), "node_id").select(
        "contig", F.col("node_id").alias("L"), F.col("end").alias("l_end"),
        F.substring(F.col("seq"), -1, 1).alias("l_base"))
    prefixed = F.col("n_empty") > 0
    alleles = ranked.join(l_info, ["contig", "L"]).select(
        F.concat(F.lit(">"), F.col("L").cast("string"), F.lit(">"), F.col("R").cast("string")).alias("site_id"),
        "contig", F.when(prefixed, F.col("l_end")).otherwise(F.col("l_end") + 1).alias("pos"),
        "allele_idx", F.when(prefixed, F.concat("l_base", "seq")).otherwise(F.col("seq")).alias("seq"),
        "L", "R", F.col("seq").alias("raw_seq"))
    alleles = materialize(alleles)
    carried = per_path.join(alleles.select("contig", "L", "R", "site_id", "allele_idx", F.col("raw_seq").alias("seq")),
                            ["contig", "L", "R", "seq"])
    calls = carried.select("site_id", "path_name", "genome", "haplotype", "contig", "allele_idx", "pL", "pR")
    if not with_walks:
        return alleles.drop("raw_seq"), calls
    step = "struct<node_id:bigint,is_rev:boolean>"
    walks = carried.groupBy("site_id", "allele_idx", "L", "R").agg(F.min_by("inner", "path_name").alias("inner")).select(
        "site_id", "allele_idx",
        F.concat(F.array(F.struct(F.col("L").alias("node_id"), F.lit(False).alias("is_rev")).cast(step)),
                 F.transform("inner", lambda x: F.struct(x["node_id"].alias("node_id"), x["is_rev"].alias("is_rev")).cast(step)),
                 F.array(F.struct(F.col("R").alias("node_id"), F.lit(False).alias("is_rev")).cast(step))).alias("walk"))
    return alleles.drop("raw_seq"), calls, walks


def lifted_sites(calls: DataFrame, steps: DataFrame, nodes: DataFrame, reference: str = REFERENCE) -> DataFrame:
    """Where each non-reference path has each site: the stretch between L and R in the contig's own coordinates.

    A path that crosses a site several times gives its crossing with the lowest allele, then the first.
    """
    per = steps.groupBy("path_name").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_rev").alias("nrev"))
    d = calls.filter(F.col("genome") != reference).join(per, "path_name").withColumn("same_strand", F.col("nrev") * 2 <= F.col("n"))
    before = F.when(F.col("same_strand"), F.col("pL")).otherwise(F.col("n") - 1 - F.col("pR"))
    after = F.when(F.col("same_strand"), F.col("pR")).otherwise(F.col("n") - 1 - F.col("pL"))
    offsets = step_offsets(steps.filter(F.col("genome") != reference), nodes)
    d = (d.withColumn("before", before).withColumn("after", after)
         .join(offsets.select("path_name", F.col("step_idx").alias("before"), F.col("end").alias("from")), ["path_name", "before"])
         .join(offsets.select("path_name", F.col("step_idx").alias("after"), F.col("start").alias("to")), ["path_name", "after"]))
    first = F.min(F.struct("allele_idx", "from", "to", "same_strand")).alias("c")
    return d.groupBy("site_id", "genome", "haplotype", "contig", "path_name").agg(first).select(
        "site_id", "genome", "haplotype", "contig", "path_name", F.col("c.from").alias("start"), F.col("c.to").alias("end"),
        "c.same_strand", "c.allele_idx")


def genotype_grid(alleles: DataFrame, calls: DataFrame, walks: DataFrame, reference: str = REFERENCE) -> DataFrame:
    """Allele index of every non-reference path at every site of its contig (null when the path
    does not cross the site)."""
    sites = alleles.select("site_id", "contig").distinct()
    paths = walks.filter(F.col("genome") != reference).select("path_name", "genome", "haplotype", "contig").distinct()
    grid = sites.join(paths, "contig")
    c = calls.groupBy("site_id", "path_name").agg(F.min("allele_idx").alias("allele_idx"))
    return grid.join(c, ["site_id", "path_name"], "left").select(
        "site_id", "path_name", "genome", "haplotype", F.col("allele_idx").cast("int"))


def variant_kind(seq: F.Column, ref: F.Column, snv_mnv: bool = True) -> F.Column:
    same = F.length(seq) == F.length(ref)
    if snv_mnv:
        return (F.when(same & (F.length(ref) == 1), "snv").when(same, "mnv")
                .when(F.length(seq) > F.length(ref), "insertion").otherwise("deletion"))
    return F.when(same, "substitution").when(F.length(seq) > F.length(ref), "insertion").otherwise("deletion")
