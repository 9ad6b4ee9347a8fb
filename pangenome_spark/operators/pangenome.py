"""Pangenome composition: which genomes visit which nodes.

A genome is a path's genome (all its haplotypes together); it visits a node if any of its paths
steps on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pangenome_spark.operators.pairwise import all_pairs, pairwise_shared


def genome_visits(steps: DataFrame) -> DataFrame:
    """Distinct (node_id, genome) pairs."""
    return steps.select("node_id", "genome").distinct()


def node_classes(nodes: DataFrame, steps: DataFrame) -> DataFrame:
    """node_id, length, n_genomes, class (core, shell, private, unvisited)."""
    visits = genome_visits(steps)
    n_total = visits.agg(F.count_distinct("genome").alias("n_total"))
    per_node = visits.groupBy("node_id").agg(F.count(F.lit(1)).alias("n_genomes"))
    d = (nodes.select("node_id", "len").join(per_node, "node_id", "left")
         .crossJoin(n_total)
         .withColumn("n_genomes", F.coalesce(F.col("n_genomes"), F.lit(0)).cast("int")))
    cls = (F.when(F.col("n_genomes") == 0, "unvisited")
           .when(F.col("n_genomes") == F.col("n_total"), "core")
           .when((F.col("n_genomes") == 1) & (F.col("n_total") > 1), "private")
           .otherwise("shell"))
    return d.select("node_id", F.col("len").alias("length"), "n_genomes", cls.alias("class"))


def private_sequence(nodes: DataFrame, steps: DataFrame) -> DataFrame:
    """genome, nodes, bases, private_nodes, private_bases."""
    visits = genome_visits(steps)
    per_node = visits.groupBy("node_id").agg(F.count(F.lit(1)).alias("n_genomes"))
    d = visits.join(per_node, "node_id").join(nodes.select("node_id", "len"), "node_id", "left")
    length = F.coalesce(F.col("len"), F.lit(0))
    private = F.col("n_genomes") == 1
    return d.groupBy("genome").agg(
        F.count(F.lit(1)).alias("nodes"),
        F.sum(length).cast("long").alias("bases"),
        F.count_if(private).alias("private_nodes"),
        F.coalesce(F.sum(F.when(private, length)), F.lit(0)).cast("long").alias("private_bases"),
    )


def growth_curve(nodes: DataFrame, steps: DataFrame, order: DataFrame) -> DataFrame:
    """Pangenome growth as genomes are added in ``order`` (genome, first_line).

    For each node, r_min is the first rank that visits it and m the first rank that does not; the
    node is in the pangenome of the first k genomes when r_min <= k and in its core when m > k.
    Two small histograms and a running sum over k give the curve without any per-k rescans.
    """
    visits = genome_visits(steps)
    ranked = (order.join(visits.select("genome").distinct(), "genome", "left_semi")
              .withColumn("k", F.row_number().over(Window.orderBy("first_line", "genome"))))
    g = ranked.agg(F.count(F.lit(1)).alias("g"))
    per_node = (visits.join(ranked.select("genome", "k"), "genome")
                .groupBy("node_id").agg(F.array_sort(F.collect_list("k")).alias("ks"))
                .join(nodes.select("node_id", "len"), "node_id", "left")
                .select("node_id", F.coalesce(F.col("len"), F.lit(0)).alias("len"),
                        F.col("ks")[0].alias("r_min"),
                        F.aggregate("ks", F.lit(1), lambda acc, x: F.when(x == acc, acc + 1).otherwise(acc)).alias("m")))
    first = per_node.groupBy(F.col("r_min").alias("k")).agg(F.count(F.lit(1)).alias("dn"), F.sum("len").alias("db"))
    lost = per_node.groupBy(F.col("m").alias("k")).agg(F.sum("len").alias("dc"))
    w = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, 0)
    d = (ranked.select("k", "genome").join(first, "k", "left").join(lost, "k", "left").crossJoin(g)
         .na.fill(0, ["dn", "db", "dc"]))
    total_core = per_node.agg(F.sum("len").alias("all_len"))
    d = d.crossJoin(total_core)
    return d.select(
        F.col("k").cast("int"), "genome",
        F.sum("dn").over(w).cast("long").alias("pan_nodes"),
        F.sum("db").over(w).cast("long").alias("pan_bases"),
        (F.coalesce(F.col("all_len"), F.lit(0)) - F.sum("dc").over(w)).cast("long").alias("core_bases"),
    )


def genome_pair_shared(nodes: DataFrame, steps: DataFrame) -> DataFrame:
    """genome_a < genome_b, shared_bases, union_bases, jaccard (base-weighted)."""
    visits = genome_visits(steps).join(nodes.select("node_id", "len"), "node_id", "left").na.fill(0, ["len"])
    shared = pairwise_shared(visits, "node_id", "genome", "len")
    totals = visits.groupBy("genome").agg(F.sum("len").cast("long").alias("tot"))
    d = (all_pairs(totals, "genome").join(shared, ["set_a", "set_b"], "left")
         .withColumnsRenamed({"set_a": "genome_a", "set_b": "genome_b"})
         .join(totals.select(F.col("genome").alias("genome_a"), F.col("tot").alias("tot_a")), "genome_a")
         .join(totals.select(F.col("genome").alias("genome_b"), F.col("tot").alias("tot_b")), "genome_b"))
    sh = F.coalesce(F.col("shared"), F.lit(0)).cast("long")
    union = F.col("tot_a") + F.col("tot_b") - sh
    return d.select("genome_a", "genome_b", sh.alias("shared_bases"), union.cast("long").alias("union_bases"),
                    F.when(union > 0, sh / union).alias("jaccard"))
