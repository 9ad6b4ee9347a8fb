"""Coverage and calling jobs over read alignments (``read_alignments``) and the graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pangenome_spark.operators import calling as C
from pangenome_spark.operators import coverage as V
from pangenome_spark.operators import expression
from pangenome_spark.operators import sites as S
from pangenome_spark.operators.annotation import feature_pieces
from pangenome_spark.operators.intervals import interval_join
from pangenome_spark.operators.kinship import sample_pairs
from pangenome_spark.operators.pairwise import for_each
from pangenome_spark.operators.paths import step_offsets, walk_steps
from pangenome_spark.operators.population import principal_components
from pangenome_spark.session import materialize
from pangenome_spark.sources.gff3 import unique_features
from pangenome_spark.sources.gfa import graph_from_tables, nodes_from_segments
from pangenome_spark.sources.sheet import sheet_samples
from pangenome_spark.sources.tables import read_table

WINDOW = 10000
VCF_FILEFORMAT = "##fileformat=VCFv4.2"


def _alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "read_alignments")


def _nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    return nodes_from_segments(read_table(spark, data_dir, "gfa_segments"))


def _samples(alignments: DataFrame) -> DataFrame:
    return alignments.select("sample_id").distinct()


def base_coverage(spark: SparkSession, data_dir: str, min_mapq: int = 0) -> DataFrame:
    """Per sample, runs of equal read depth over node bases, forward node coordinates."""
    return V.base_coverage(_alignments(spark, data_dir), _nodes(spark, data_dir), min_mapq)


def edge_coverage(spark: SparkSession, data_dir: str, min_mapq: int = 0) -> DataFrame:
    """Per sample, reads crossing each edge in either direction."""
    return V.edge_coverage(_alignments(spark, data_dir), min_mapq)


def node_depth_matrix(spark: SparkSession, data_dir: str, min_mapq: int = 0) -> DataFrame:
    """Mean depth and covered bases of every node a sample's reads touch."""
    nodes = _nodes(spark, data_dir)
    return V.node_depth(V.base_coverage(_alignments(spark, data_dir), nodes, min_mapq), nodes)


def sample_coverage(spark: SparkSession, data_dir: str, min_mapq: int = 0) -> DataFrame:
    """One summary row per sheet sample: counted alignments, covered bases, total depth, edges."""
    aln = _alignments(spark, data_dir)
    counted = materialize(V.counted_alignments(aln, min_mapq))
    runs = V.depth_runs(V.alignment_node_spans(counted, _nodes(spark, data_dir)))
    edges = V.edge_coverage(aln, counted=counted)
    return V.summary_per_sample(sheet_samples(read_table(spark, data_dir, "sheet_lines")), counted, runs, edges)


def approx_depth_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Median and 95th percentile of per-base depth per sample, over covered node bases."""
    runs = V.base_coverage(_alignments(spark, data_dir), _nodes(spark, data_dir))
    return V.depth_quantiles(runs, {"p50": 0.5, "p95": 0.95})


def dedup_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """One alignment per read and mate, the best placement kept."""
    return V.dedup_alignments(_alignments(spark, data_dir))


def mapping_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-sample mapped and unmapped reads, mapping quality, proper pairs and mismatch rate."""
    return V.mapping_summary(_alignments(spark, data_dir))


def gene_depth_per_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean depth and breadth of every reference gene in every sample (zeros included)."""
    g = graph_from_tables(spark, data_dir)
    aln = _alignments(spark, data_dir)
    genes = unique_features(read_table(spark, data_dir, "gff_lines")).filter(F.size("parents") == 0)
    src = g.walks.filter((F.col("genome") == S.REFERENCE) & (F.col("haplotype") == 0))
    pieces = feature_pieces(genes, step_offsets(walk_steps(src), g.nodes))
    placed = pieces.select("line_no", "feature_id", "step_idx", "node_id", "node_start", "node_end", "f_start", "f_end")
    runs = V.base_coverage(aln, g.nodes)
    ov = interval_join(placed, runs.withColumnRenamed("node_id", "r_node"), [("node_id", "r_node")],
                       ("node_start", "node_end"), ("start", "end")).withColumn(
        "ov", F.least("node_end", "end") - F.greatest("node_start", "start"))
    per = ov.groupBy("line_no", "sample_id").agg(F.sum(F.col("ov") * F.col("depth")).alias("dsum"),
                                                 F.sum("ov").alias("covered"))
    on_path = genes.join(src.select("contig").distinct(), "contig", "left_semi")
    grid = (on_path.select("line_no", "feature_id", F.col("start").alias("s"), F.col("end").alias("e"))
            .filter(F.col("e") > F.col("s")))
    d = for_each(grid, _samples(aln), "sample_id").join(per, ["line_no", "sample_id"], "left")
    length = F.col("e") - F.col("s")
    return d.select("line_no", "feature_id", "sample_id",
                    (F.coalesce(F.col("dsum"), F.lit(0)) / length).alias("mean_depth"),
                    (F.coalesce(F.col("covered"), F.lit(0)) / length).alias("breadth"))


def gene_expression(spark: SparkSession, data_dir: str) -> DataFrame:
    """RNA-seq fragments and transcripts per million of every gene in every sample."""
    g = graph_from_tables(spark, data_dir)
    aln = _alignments(spark, data_dir)
    src = g.walks.filter((F.col("genome") == S.REFERENCE) & (F.col("haplotype") == 0))
    spans = V.alignment_node_spans(V.counted_alignments(aln), g.nodes, keep=["read_name"]).drop("mm", "bases")
    return expression.gene_expression(unique_features(read_table(spark, data_dir, "gff_lines")), step_offsets(walk_steps(src), g.nodes),
                                      spans, _samples(aln))


def reference_window_depth(spark: SparkSession, data_dir: str, window: int = WINDOW) -> DataFrame:
    """Mean depth and covered bases per sample in fixed windows of the reference paths."""
    g = graph_from_tables(spark, data_dir)
    aln = _alignments(spark, data_dir)
    src = g.walks.filter((F.col("genome") == S.REFERENCE) & (F.col("haplotype") == 0))
    offs = step_offsets(walk_steps(src), g.nodes).withColumn("o", F.col("start") - F.col("seq_start"))
    runs = V.base_coverage(aln, g.nodes)
    d = offs.select("contig", "node_id", "is_rev", "o", "len").join(runs, "node_id")
    a = F.when(F.col("is_rev"), F.col("o") + F.col("len") - F.col("end")).otherwise(F.col("o") + F.col("start"))
    b = F.when(F.col("is_rev"), F.col("o") + F.col("len") - F.col("start")).otherwise(F.col("o") + F.col("end"))
    d = d.select("sample_id", "contig", "depth", a.alias("a"), b.alias("b"))
    d = d.withColumn("w", F.explode(F.sequence(F.floor(F.col("a") / window), F.floor((F.col("b") - 1) / window))))
    ov = F.least(F.col("b"), (F.col("w") + 1) * window) - F.greatest(F.col("a"), F.col("w") * window)
    per = d.groupBy("sample_id", "contig", "w").agg(F.sum(ov * F.col("depth")).alias("dsum"), F.sum(ov).alias("covered"))
    lengths = offs.groupBy("contig").agg(F.max(F.col("o") + F.col("len")).alias("plen"))
    grid = (lengths.filter(F.col("plen") > 0)
            .withColumn("w", F.explode(F.sequence(F.lit(0).cast("long"), F.floor((F.col("plen") - 1) / window)))))
    out = for_each(grid, _samples(aln), "sample_id").join(per, ["sample_id", "contig", "w"], "left")
    ws = F.col("w") * window
    we = F.least(F.col("plen"), (F.col("w") + 1) * window)
    return out.select("sample_id", "contig", ws.cast("long").alias("window_start"), we.cast("long").alias("window_end"),
                      (F.coalesce(F.col("dsum"), F.lit(0)) / (we - ws)).alias("mean_depth"),
                      F.coalesce(F.col("covered"), F.lit(0)).cast("long").alias("covered"))


def _support(spark: SparkSession, data_dir: str, every_sample: bool = False):
    """The sites' alleles, and each sample's support for them where it has reads (everywhere with ``every_sample``)."""
    aln = _alignments(spark, data_dir)
    alleles, _, walks = S.variant_sites(graph_from_tables(spark, data_dir), with_walks=True)
    edges = materialize(C.allele_edges(walks))
    support = C.site_support(edges, V.edge_coverage(aln))
    return alleles, C.for_every_sample(support, edges, _samples(aln)) if every_sample else support


def allele_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read support per sample, site and allele from edge coverage over the allele's edges."""
    _, support = _support(spark, data_dir, every_sample=True)
    return support.select("sample_id", "site_id", F.explode("al").alias("a")).select("sample_id", "site_id", "a.allele_idx", "a.support")


def genotype_from_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most likely diploid genotype per sample and site with GT, AD, DP and GQ."""
    _, support = _support(spark, data_dir, every_sample=True)
    return C.genotype_sites(support)


def _calls(spark: SparkSession, data_dir: str, keep_all: bool = False) -> DataFrame:
    alleles, support = _support(spark, data_dir, every_sample=keep_all)
    return C.site_calls(C.genotype_sites(support), alleles, keep_all)


def call_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-reference genotype calls of every sample at the graph's sites, in reference coordinates."""
    return _calls(spark, data_dir)


def cohort_genotype_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample's genotype at every site, reference and missing calls included."""
    return _calls(spark, data_dir, keep_all=True).select("site_id", "sample_id", "contig", "pos", "gt", "dp", "gq")


def sample_genome_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each assembled haplotype explains each sample: the share of the sample's called sites where
    one of its two alleles is the haplotype's. Exposes swapped samples."""
    g = graph_from_tables(spark, data_dir)
    aln = _alignments(spark, data_dir)
    alleles, carried, walks = S.variant_sites(g, with_walks=True)
    support = C.site_support(materialize(C.allele_edges(walks)), V.edge_coverage(aln))
    called = C.genotype_sites(support).filter(F.col("gt") != "./.").select(
        "sample_id", "site_id", F.split("gt", "/").cast("array<int>").alias("alleles"))
    entry = ["genome", "haplotype"]
    reference = (alleles.select("site_id").distinct()
                 .select("site_id", F.lit(S.REFERENCE).alias("genome"), F.lit(0).alias("haplotype"), F.lit(0).alias("allele_idx")))
    of_haplotype = (S.genotype_grid(alleles, carried, g.walks).filter(F.col("allele_idx").isNotNull())
                    .select("site_id", *entry, "allele_idx").unionByName(reference))
    per = called.join(of_haplotype, "site_id").groupBy("sample_id", *entry).agg(
        F.count(F.lit(1)).alias("sites"), F.count_if(F.array_contains("alleles", F.col("allele_idx"))).alias("matches"))
    d = for_each(_samples(aln), g.walks, *entry).join(per, ["sample_id", *entry], "left").na.fill(0, ["sites", "matches"])
    d = d.withColumn("concordance", F.when(F.col("sites") > 0, F.col("matches") / F.col("sites")))
    best_first = Window.partitionBy("sample_id").orderBy(F.col("concordance").desc_nulls_last(), *entry)
    return d.withColumn("rank", F.row_number().over(best_first))


def sample_population_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Principal components of the cohort's genotypes, which show its structure and outlying samples."""
    _, support = _support(spark, data_dir)
    return principal_components(materialize(C.genotype_sites(support)), _samples(_alignments(spark, data_dir)))


def sample_kinship(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likeness and kinship of every pair of samples, to find duplicates and relatives before a cohort is analysed."""
    _, support = _support(spark, data_dir)
    return sample_pairs(materialize(C.genotype_sites(support)), _samples(_alignments(spark, data_dir)))


def site_allele_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allele counts and frequencies per site over called genotypes."""
    alleles, support = _support(spark, data_dir)
    gts = materialize(C.genotype_sites(support).filter(F.col("gt") != "./."))
    copies = (gts.select("site_id", F.explode(F.split("gt", "/")).alias("a"))
              .select("site_id", F.col("a").cast("int").alias("allele_idx")))
    ac = copies.groupBy("site_id", "allele_idx").agg(F.count(F.lit(1)).alias("ac"))
    an = gts.groupBy("site_id").agg((F.count(F.lit(1)) * 2).alias("an"))
    d = alleles.select("site_id", "allele_idx").join(ac, ["site_id", "allele_idx"], "left").join(an, "site_id", "left")
    an_c = F.coalesce(F.col("an"), F.lit(0)).cast("long")
    return d.select("site_id", F.col("allele_idx").cast("int"), F.coalesce(F.col("ac"), F.lit(0)).cast("long").alias("ac"),
                    an_c.alias("an"), F.when(an_c > 0, F.coalesce(F.col("ac"), F.lit(0)) / an_c).alias("af"))


def sample_vcf_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of each sample's VCF with their file order (section, contig, pos)."""
    aln = _alignments(spark, data_dir)
    alleles, support = _support(spark, data_dir)
    calls = C.site_calls(C.genotype_sites(support), alleles)
    alleles_contigs = alleles.select("contig").distinct()
    fmt = ['##FORMAT=<ID=GT,Number=1,Type=String,Description="Genotype">',
           '##FORMAT=<ID=AD,Number=R,Type=Integer,Description="Allelic depths">',
           '##FORMAT=<ID=DP,Number=1,Type=Integer,Description="Read depth">',
           '##FORMAT=<ID=GQ,Number=1,Type=Integer,Description="Genotype quality">']
    per_sample = _samples(aln)
    head = per_sample.select("sample_id", F.explode(F.array(
        F.struct(F.lit(0).alias("section"), F.lit("").alias("contig"), F.lit(0).cast("long").alias("pos"), F.lit(VCF_FILEFORMAT).alias("line")),
        *[F.struct(F.lit(2).alias("section"), F.lit("").alias("contig"), F.lit(i).cast("long").alias("pos"), F.lit(t).alias("line"))
          for i, t in enumerate(fmt)],
        F.struct(F.lit(3).alias("section"), F.lit("").alias("contig"), F.lit(0).cast("long").alias("pos"),
                 F.concat(F.lit("#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT\t"), F.col("sample_id")).alias("line"))
    )).alias("h")).select("sample_id", "h.*")
    ctg = for_each(alleles_contigs, per_sample, "sample_id").select(
        "sample_id", F.lit(1).alias("section"), "contig", F.lit(0).cast("long").alias("pos"),
        F.concat(F.lit("##contig=<ID="), "contig", F.lit(">")).alias("line"))
    rec = calls.select("sample_id", F.lit(4).alias("section"), "contig", "pos", F.concat_ws(
        "\t", "contig", F.col("pos").cast("string"), "site_id", "ref", F.array_join("alts", ","), F.lit("."), F.lit("PASS"),
        F.lit("."), F.lit("GT:AD:DP:GQ"),
        F.concat_ws(":", "gt", F.array_join(F.col("ad").cast("array<string>"), ","), F.col("dp").cast("string"),
                    F.coalesce(F.col("gq").cast("string"), F.lit(".")))).alias("line"))
    return head.unionByName(ctg).unionByName(rec)


def export_sample_vcfs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sample's VCF as lines (header-only for samples without calls)."""
    return sample_vcf_lines(spark, data_dir).select("sample_id", "line")


# DuckDB statements over the input tables (views under their own names) stating what the jobs
# above return; the test suite compares each job with its statement. Depth is derived here by
# exploding every aligned base, a different route from the event sums the jobs use.

PER_BASE_DEPTH_CTE = """
nodes AS (SELECT DISTINCT node_id, length(seq) AS len FROM gfa_segments),
ca AS (SELECT *, row_number() OVER () AS aid FROM (SELECT DISTINCT * FROM read_alignments WHERE walk IS NOT NULL)
       WHERE walk_start IS NOT NULL AND walk_end IS NOT NULL),
st AS (SELECT aid, sample_id, walk_start, walk_end, mismatches, k, s.node_id AS node_id, s.is_rev AS is_rev
       FROM (SELECT *, unnest(walk) AS s, generate_subscripts(walk, 1) AS k FROM ca)),
so AS (SELECT st.*, coalesce(n.len, 0) AS len,
              coalesce(sum(coalesce(n.len, 0)) OVER (PARTITION BY aid ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o
       FROM st LEFT JOIN nodes n USING (node_id)),
bases AS (SELECT sample_id, node_id, is_rev, o, len, walk_start, mismatches,
                 unnest(range(CAST(greatest(walk_start, o) AS BIGINT), CAST(least(walk_end, o + len) AS BIGINT))) AS p
          FROM so WHERE least(walk_end, o + len) > greatest(walk_start, o)),
cov AS (SELECT sample_id, node_id, CASE WHEN is_rev THEN o + len - 1 - p ELSE p - o END AS nb FROM bases
        WHERE NOT list_contains(coalesce(mismatches, []), CAST(p - walk_start AS INT))),
depth AS (SELECT sample_id, node_id, nb, count(*) AS d FROM cov GROUP BY ALL)
"""

BASE_COVERAGE_SQL = f"""
WITH {PER_BASE_DEPTH_CTE},
isl AS (SELECT *, nb - row_number() OVER (PARTITION BY sample_id, node_id, d ORDER BY nb) AS g FROM depth)
SELECT sample_id, node_id, min(nb)::INT AS start, (max(nb) + 1)::INT AS "end", d::BIGINT AS depth
FROM isl GROUP BY sample_id, node_id, d, g
"""

NODE_DEPTH_SQL = f"""
WITH {PER_BASE_DEPTH_CTE}
SELECT sample_id, node_id, count(*)::BIGINT AS covered_bases, sum(d) / any_value(len) AS mean_depth
FROM depth JOIN nodes USING (node_id) GROUP BY sample_id, node_id
"""

DEPTH_QUANTILES_SQL = f"""
WITH {PER_BASE_DEPTH_CTE},
h AS (SELECT sample_id, d, count(*) AS n FROM depth GROUP BY ALL),
c AS (SELECT *, sum(n) OVER (PARTITION BY sample_id ORDER BY d) AS cum, sum(n) OVER (PARTITION BY sample_id) AS tot FROM h)
SELECT sample_id, min(d) FILTER (WHERE cum >= 0.5 * tot)::BIGINT AS p50, min(d) FILTER (WHERE cum >= 0.95 * tot)::BIGINT AS p95
FROM c GROUP BY sample_id
"""

EDGE_COVERAGE_SQL = """
WITH ca AS (SELECT DISTINCT * FROM read_alignments WHERE walk IS NOT NULL),
pr AS (SELECT sample_id, walk[i] AS a, walk[i + 1] AS b FROM (SELECT *, unnest(range(1, len(walk))) AS i FROM ca)),
e AS (SELECT sample_id, least({'src': a.node_id, 'src_rev': a.is_rev, 'dst': b.node_id, 'dst_rev': b.is_rev},
                             {'src': b.node_id, 'src_rev': NOT b.is_rev, 'dst': a.node_id, 'dst_rev': NOT a.is_rev}) AS e FROM pr)
SELECT sample_id, e.src AS src, e.src_rev AS src_rev, e.dst AS dst, e.dst_rev AS dst_rev, count(*)::BIGINT AS depth
FROM e GROUP BY sample_id, e
"""

MAPPING_SUMMARY_SQL = """
WITH a AS (SELECT DISTINCT * FROM read_alignments)
SELECT sample_id, count(*)::BIGINT AS alignments, count(walk)::BIGINT AS mapped,
       count(*) FILTER (WHERE walk IS NULL)::BIGINT AS unmapped,
       count(*) FILTER (WHERE walk IS NOT NULL AND mapq < 20)::BIGINT AS mapq_below_20,
       avg(mapq) FILTER (WHERE walk IS NOT NULL) AS mean_mapq,
       count(*) FILTER (WHERE proper_pair)::BIGINT AS proper_pairs,
       CASE WHEN sum(walk_end - walk_start) FILTER (WHERE walk IS NOT NULL) > 0
            THEN sum(len(coalesce(mismatches, []))) FILTER (WHERE walk IS NOT NULL)
                 / sum(walk_end - walk_start) FILTER (WHERE walk IS NOT NULL) END AS mismatch_rate
FROM a GROUP BY sample_id
"""

REF_STEPS_CTE = """
rw AS (SELECT seq_id AS contig, regexp_extract_all(walk, '[<>][0-9]+') AS t FROM gfa_walks WHERE sample = 'HR1' AND hap = 0),
rs AS (SELECT contig, i - 1 AS step_idx, CAST(substr(tok, 2) AS BIGINT) AS node_id, substr(tok, 1, 1) = '<' AS is_rev
       FROM (SELECT *, unnest(t) AS tok, generate_subscripts(t, 1) AS i FROM rw)),
ro AS (SELECT rs.*, n.len, coalesce(sum(n.len) OVER (PARTITION BY contig ORDER BY step_idx
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS o
       FROM rs JOIN nodes n USING (node_id)),
samples AS (SELECT DISTINCT sample_id FROM read_alignments)
"""

WINDOW_DEPTH_SQL = f"""
WITH {PER_BASE_DEPTH_CTE}, {REF_STEPS_CTE},
plen AS (SELECT contig, sum(len) AS L FROM ro GROUP BY contig),
win AS (SELECT contig, L, unnest(range(0, CAST(ceil(L / 10000.0) AS BIGINT))) AS w FROM plen WHERE L > 0),
pb AS (SELECT d.sample_id, ro.contig, CASE WHEN ro.is_rev THEN ro.o + ro.len - 1 - d.nb ELSE ro.o + d.nb END AS p, d.d
       FROM ro JOIN depth d ON d.node_id = ro.node_id),
agg AS (SELECT sample_id, contig, p // 10000 AS w, sum(d) AS s, count(*) AS c FROM pb GROUP BY ALL)
SELECT s.sample_id, win.contig, (win.w * 10000)::BIGINT AS window_start,
       least(win.L, (win.w + 1) * 10000)::BIGINT AS window_end,
       coalesce(agg.s, 0) / (least(win.L, (win.w + 1) * 10000) - win.w * 10000) AS mean_depth,
       coalesce(agg.c, 0)::BIGINT AS covered
FROM win CROSS JOIN samples s LEFT JOIN agg ON agg.sample_id = s.sample_id AND agg.contig = win.contig AND agg.w = win.w
"""

DEDUP_ALIGNMENTS_SQL = """
WITH a AS (SELECT DISTINCT * FROM read_alignments),
r AS (SELECT *, row_number() OVER (PARTITION BY sample_id, read_name, mate
        ORDER BY score DESC, mapq DESC, walk IS NULL,
                 array_to_string(list_transform(walk, lambda x: CASE WHEN x.is_rev THEN '<' ELSE '>' END || x.node_id), '') NULLS FIRST,
                 walk_start NULLS FIRST, walk_end NULLS FIRST, mismatches NULLS FIRST, proper_pair NULLS FIRST) AS rn FROM a)
SELECT sample_id, read_name, mate, walk, walk_start, walk_end, mismatches, score, mapq, proper_pair FROM r WHERE rn = 1
"""
