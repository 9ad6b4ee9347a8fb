"""Read coverage of the graph from alignments.

An alignment places read offset ``i`` at offset ``walk_start + i`` of its walk's spelled sequence.
Depth is counted per node base in forward node coordinates; mismatched read offsets add nothing.
Coverage is built from +1/-1 events per node, summed per position before any ordering, so the
ordered work per (sample, node) is bounded by the node's length however deep the coverage is.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pangenome_spark.functions.edges import EDGE_COLUMNS, canonical_edge

ALIGNMENT_COLUMNS = ("sample_id", "read_name", "mate", "walk", "walk_start", "walk_end", "mismatches",
                     "score", "mapq", "proper_pair")
#: A walk's steps as two plain lists.
CROSSED = ("walk.node_id AS node_ids", "walk.is_rev AS reversed")


def counted_alignments(alignments: DataFrame, min_mapq: int = 0) -> DataFrame:
    """Mapped alignments at or above ``min_mapq``, exact repeated rows once (filter first, so the
    de-duplicating shuffle only carries rows that count)."""
    return (alignments.select(*ALIGNMENT_COLUMNS)
            .filter(F.col("walk").isNotNull() & (F.col("mapq") >= F.lit(min_mapq)))
            .dropDuplicates())


def alignment_node_spans(counted: DataFrame, nodes: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Per alignment step: sample_id, node_id, node_start, node_end (covered forward node range),
    mm (mismatched node positions inside it) and the alignment's columns ``keep``. Alignments without offsets place no bases."""
    # steps travel with a 128-bit key of their alignment instead of its walk and mismatches; hashing the
    # columns themselves would give a null and an empty list the same key, so their text is hashed
    keys = ["key_a", "key_b"]
    placed = counted.filter(F.col("walk_start").isNotNull() & F.col("walk_end").isNotNull())
    placed = placed.withColumn("_text", F.to_json(F.struct(*ALIGNMENT_COLUMNS))).select(
        *ALIGNMENT_COLUMNS, F.xxhash64("_text").alias("key_a"), F.xxhash64(F.lit(1), "_text").alias("key_b"))
    steps = placed.select(*keys, F.posexplode("walk").alias("k", "st")).select(
        *keys, "k", F.col("st.node_id").alias("node_id"), F.col("st.is_rev").alias("is_rev"))
    steps = steps.join(nodes.select("node_id", "len"), "node_id", "left").withColumn("len", F.coalesce("len", F.lit(0)))
    w = Window.partitionBy(*keys).orderBy("k").rowsBetween(Window.unboundedPreceding, -1)
    steps = (steps.withColumn("o", F.coalesce(F.sum("len").over(w), F.lit(0)))
             .join(placed.select(*keys, "sample_id", "walk_start", "walk_end", "mismatches", *keep), keys))
    lo = F.greatest(F.col("walk_start"), F.col("o"))
    hi = F.least(F.col("walk_end"), F.col("o") + F.col("len"))
    d = steps.withColumn("lo", lo).withColumn("hi", hi).filter(F.col("hi") > F.col("lo"))
    mm_walk = F.transform(F.array_distinct(F.coalesce("mismatches", F.array().cast("array<int>"))),
                          lambda i: F.col("walk_start") + i)
    mm_in = F.filter(mm_walk, lambda p: (p >= F.col("lo")) & (p < F.col("hi")))
    to_node = F.transform(mm_in, lambda p: F.when(F.col("is_rev"), F.col("o") + F.col("len") - 1 - p).otherwise(p - F.col("o")))
    return d.select(
        "sample_id", "node_id",
        F.when(F.col("is_rev"), F.col("o") + F.col("len") - F.col("hi")).otherwise(F.col("lo") - F.col("o")).alias("node_start"),
        F.when(F.col("is_rev"), F.col("o") + F.col("len") - F.col("lo")).otherwise(F.col("hi") - F.col("o")).alias("node_end"),
        to_node.alias("mm"),
        (F.col("hi") - F.col("lo")).alias("bases"), *keep)


def depth_runs(spans: DataFrame) -> DataFrame:
    """Maximal runs of equal positive depth: sample_id, node_id, start, end, depth."""
    ev = spans.select("sample_id", "node_id", F.explode(F.concat(
        F.array(F.struct(F.col("node_start").alias("pos"), F.lit(1).alias("d")),
                F.struct(F.col("node_end").alias("pos"), F.lit(-1).alias("d"))),
        F.flatten(F.transform("mm", lambda p: F.array(F.struct(p.cast("long").alias("pos"), F.lit(-1).alias("d")),
                                                      F.struct((p + 1).cast("long").alias("pos"), F.lit(1).alias("d")))))
    )).alias("e"))
    ev = (ev.groupBy("sample_id", "node_id", F.col("e.pos").alias("pos")).agg(F.sum("e.d").alias("d"))
          .filter(F.col("d") != 0))
    w = Window.partitionBy("sample_id", "node_id").orderBy("pos")
    seg = (ev.withColumn("depth", F.sum("d").over(w.rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("end", F.lead("pos").over(w)))
    return seg.filter((F.col("depth") > 0) & F.col("end").isNotNull()).select(
        "sample_id", "node_id", F.col("pos").cast("int").alias("start"), F.col("end").cast("int").alias("end"),
        F.col("depth").cast("long").alias("depth"))


def base_coverage(alignments: DataFrame, nodes: DataFrame, min_mapq: int = 0) -> DataFrame:
    return depth_runs(alignment_node_spans(counted_alignments(alignments, min_mapq), nodes))


def edge_coverage(alignments: DataFrame, min_mapq: int = 0, counted: DataFrame | None = None) -> DataFrame:
    """Reads crossing each edge (either direction) per sample: sample_id, src, src_rev, dst, dst_rev, depth.

    The rows stay together by edge, so that a join on the edge that follows moves none of them again.
    """
    c = counted.selectExpr("sample_id", *CROSSED) if counted is not None else _crossing_reads(alignments, min_mapq)
    n = F.size("node_ids")
    sides = [F.slice(name, start, F.greatest(n - 1, F.lit(0))).alias(f"{name}_{start}") for start in (1, 2) for name in ("node_ids", "reversed")]
    d = c.filter(n > 1).select("sample_id", F.explode(F.arrays_zip(*sides)).alias("p"))
    e = canonical_edge(F.col("p.node_ids_1"), F.col("p.reversed_1"), F.col("p.node_ids_2"), F.col("p.reversed_2"))
    return (d.select("sample_id", e.alias("e")).select("sample_id", "e.*").repartition(*EDGE_COLUMNS)
            .groupBy("sample_id", *EDGE_COLUMNS).agg(F.count(F.lit(1)).alias("depth")))


def _crossing_reads(alignments: DataFrame, min_mapq: int) -> DataFrame:
    """sample_id, node_ids, reversed of ``counted_alignments`` that cross an edge. Repeated rows are found by a 128-bit key of
    the whole alignment, so the shuffle carries neither its name nor its mismatches."""
    crossing = alignments.filter((F.size("walk") > 1) & (F.col("mapq") >= F.lit(min_mapq)))
    return (crossing.withColumn("_text", F.to_json(F.struct(*ALIGNMENT_COLUMNS)))
            .selectExpr("sample_id", *CROSSED, "xxhash64(_text) AS key_a", "xxhash64(1, _text) AS key_b")
            .distinct().drop("key_a", "key_b"))


def node_depth(runs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Per sample and touched node: covered_bases, mean_depth (summed depth over node length)."""
    per = runs.groupBy("sample_id", "node_id").agg(
        F.sum(F.col("end") - F.col("start")).alias("covered_bases"),
        F.sum((F.col("end") - F.col("start")) * F.col("depth")).alias("summed"))
    return per.join(nodes.select("node_id", "len"), "node_id", "left").select(
        "sample_id", "node_id", F.col("covered_bases").cast("long"),
        (F.col("summed") / F.col("len")).alias("mean_depth"))


def depth_quantiles(runs: DataFrame, quantiles: dict[str, float]) -> DataFrame:
    """Per sample, depth quantiles over covered node bases, exact, from a depth histogram.

    The histogram has one row per sample and distinct depth, so ordering it is cheap even when
    the covered bases number in the billions.
    """
    hist = runs.groupBy("sample_id", "depth").agg(F.sum(F.col("end") - F.col("start")).alias("n"))
    w = Window.partitionBy("sample_id").orderBy("depth")
    hist = (hist.withColumn("cum", F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .withColumn("tot", F.sum("n").over(Window.partitionBy("sample_id"))))
    aggs = [F.min(F.when(F.col("cum") >= F.lit(q) * F.col("tot"), F.col("depth"))).cast("long").alias(name)
            for name, q in quantiles.items()]
    return hist.groupBy("sample_id").agg(*aggs)


def summary_per_sample(samples: DataFrame, counted: DataFrame, runs: DataFrame, edges: DataFrame) -> DataFrame:
    """sample_id, alignments, covered_bases, total_depth, edges; zeros for samples without coverage."""
    a = counted.groupBy("sample_id").agg(F.count(F.lit(1)).alias("alignments"))
    r = runs.groupBy("sample_id").agg(F.sum(F.col("end") - F.col("start")).alias("covered_bases"),
                                      F.sum((F.col("end") - F.col("start")) * F.col("depth")).alias("total_depth"))
    e = edges.groupBy("sample_id").agg(F.count(F.lit(1)).alias("edges"))
    d = samples.select("sample_id").distinct().join(a, "sample_id", "left").join(r, "sample_id", "left").join(e, "sample_id", "left")
    return d.select("sample_id", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c)
                                   for c in ("alignments", "covered_bases", "total_depth", "edges")])


def dedup_alignments(alignments: DataFrame) -> DataFrame:
    """One alignment per (sample_id, read_name, mate): highest score, then mapq, mapped before
    unmapped, smallest walk text, smallest walk_start."""
    from pangenome_spark.functions.walks import walk_text
    d = alignments.select(*ALIGNMENT_COLUMNS)
    rank_key = F.struct((-F.col("score")).alias("a"), (-F.col("mapq")).alias("b"),
                        F.col("walk").isNull().alias("c"), walk_text("walk").alias("d"), F.col("walk_start").alias("e"),
                        F.col("walk_end").alias("f"), F.col("mismatches").alias("g"), F.col("proper_pair").alias("h"))
    best = d.groupBy("sample_id", "read_name", "mate").agg(F.min_by(F.struct(*ALIGNMENT_COLUMNS), rank_key).alias("r"))
    return best.select("r.*")


def mapping_summary(alignments: DataFrame) -> DataFrame:
    d = alignments.select(*ALIGNMENT_COLUMNS).dropDuplicates()
    mapped = F.col("walk").isNotNull()
    aligned_len = F.when(mapped, F.col("walk_end") - F.col("walk_start"))
    mm = F.when(mapped, F.size(F.coalesce("mismatches", F.array().cast("array<int>"))))
    per = d.groupBy("sample_id").agg(
        F.count(F.lit(1)).alias("alignments"), F.count_if(mapped).alias("mapped"), F.count_if(~mapped).alias("unmapped"),
        F.count_if(mapped & (F.col("mapq") < 20)).alias("mapq_below_20"),
        F.avg(F.when(mapped, F.col("mapq"))).alias("mean_mapq"),
        F.count_if(F.col("proper_pair") == F.lit(True)).alias("proper_pairs"),
        F.sum(mm).alias("mm"), F.sum(aligned_len).alias("al"))
    return per.select("sample_id", *[F.col(c).cast("long") for c in ("alignments", "mapped", "unmapped", "mapq_below_20")],
                      "mean_mapq", F.col("proper_pairs").cast("long"),
                      F.when(F.col("al") > 0, F.col("mm") / F.col("al")).alias("mismatch_rate"))
