"""Gene expression from RNA-seq reads aligned to the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pangenome_spark.operators.annotation import feature_pieces
from pangenome_spark.operators.intervals import interval_join
from pangenome_spark.operators.pairwise import for_each
from pangenome_spark.session import materialize


def ancestors(features: DataFrame, kind: str) -> DataFrame:
    """line_no, root: the features without parents above each feature of type ``kind``, however many levels up.

    Parents that are not in the table, and circles of parents, lead nowhere.
    """
    ids = materialize(features.select(F.col("feature_id").alias("parent"), F.col("line_no").alias("above"), "parents").na.drop(subset=["parent"]))
    step = lambda d: d.select("line_no", F.explode("parents").alias("parent")).join(ids, "parent").select("line_no", "above", "parents")
    level = materialize(step(features.filter(F.col("type") == kind)).dropDuplicates(["line_no", "above"]))
    seen = level
    while not level.isEmpty():
        level = materialize(step(level).dropDuplicates(["line_no", "above"]).join(seen, ["line_no", "above"], "left_anti"))
        seen = seen.unionByName(level)
    return seen.filter(F.size("parents") == 0).select("line_no", F.col("above").alias("root")).distinct()


def exonic_intervals(features: DataFrame) -> DataFrame:
    """line_no, contig, start, end: the bases of each gene's exons as separate intervals; a gene without exons keeps its own."""
    genes = features.filter(F.size("parents") == 0).select("line_no", "contig", "start", "end")
    exons = ancestors(features, "exon").join(features.select("line_no", "contig", "start", "end"), "line_no").select(
        F.col("root").alias("line_no"), "contig", "start", "end").join(genes.select("line_no"), "line_no", "left_semi")
    every = exons.unionByName(genes.join(exons.select("line_no").distinct(), "line_no", "left_anti")).filter(F.col("end") > F.col("start")).distinct()
    in_order = Window.partitionBy("line_no", "contig").orderBy("start", "end")
    reach = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    opens = F.when(reach.isNull() | (F.col("start") > reach), 1).otherwise(0)
    island = every.withColumn("opens", opens).withColumn("island", F.sum("opens").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    return island.groupBy("line_no", "contig", "island").agg(F.min("start").alias("start"), F.max("end").alias("end")).drop("island")


def gene_expression(features: DataFrame, offsets: DataFrame, spans: DataFrame, samples: DataFrame) -> DataFrame:
    """line_no, feature_id, sample_id, length, fragments, tpm for every gene and sample.

    ``offsets`` are the reference's steps, ``spans`` the node bases of each sample's reads with their ``read_name``. A fragment is
    all reads of one name; it counts for a gene only if it touches no other one.
    """
    exonic = materialize(exonic_intervals(features))
    lengths = exonic.groupBy("line_no").agg(F.sum(F.col("end") - F.col("start")).alias("length"))
    placed = feature_pieces(exonic.withColumn("feature_id", F.lit(None).cast("string")), offsets).select(
        "line_no", F.col("node_id").alias("g_node"), F.col("node_start").alias("g_start"), F.col("node_end").alias("g_end"))
    touched = interval_join(spans, placed, [("node_id", "g_node")], ("node_start", "node_end"), ("g_start", "g_end"))
    per = (touched.groupBy("sample_id", "read_name").agg(F.min("line_no").alias("line_no"), F.max("line_no").alias("other"))
           .filter(F.col("line_no") == F.col("other")).groupBy("sample_id", "line_no").agg(F.count(F.lit(1)).alias("fragments")))
    rates = materialize(per.join(lengths, "line_no").withColumn("rate", F.col("fragments") / F.col("length")))
    scaled = rates.join(rates.groupBy("sample_id").agg(F.sum("rate").alias("all")), "sample_id").select(
        "line_no", "sample_id", "fragments", (F.lit(1e6) * F.col("rate") / F.col("all")).alias("tpm"))
    genes = features.filter(F.size("parents") == 0).select("line_no", "feature_id").join(lengths, "line_no", "left")
    return for_each(genes, samples, "sample_id").join(scaled, ["line_no", "sample_id"], "left").select(
        "line_no", "feature_id", "sample_id", *(F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("length", "fragments")),
        F.coalesce("tpm", F.lit(0.0)).alias("tpm"))
