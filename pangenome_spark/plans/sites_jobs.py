"""Jobs over the graph's variant sites: alleles, path genotypes, the graph VCF, variants in genes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pangenome_spark.operators import sites as S
from pangenome_spark.operators.coding import allele_changes, coding_transcripts, consequences
from pangenome_spark.operators.intervals import interval_join
from pangenome_spark.operators.paths import graph_steps, path_tiles, step_offsets, walk_steps
from pangenome_spark.session import materialize
from pangenome_spark.sources.gff3 import parse_features, unique_features
from pangenome_spark.sources.gfa import graph_from_tables
from pangenome_spark.sources.tables import read_table

VCF_FILEFORMAT = "##fileformat=VCFv4.2"


def _sites(spark: SparkSession, data_dir: str):
    g = graph_from_tables(spark, data_dir)
    alleles, calls = S.variant_sites(g)
    return g, alleles, calls


def variant_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site between consecutive reference boundaries with its distinct alleles (allele 0 is
    the reference's; the rest in binary order; all prefixed by L's last base if one is empty)."""
    _, alleles, _ = _sites(spark, data_dir)
    return alleles.select("site_id", "contig", "pos", "allele_idx", "seq")


def graph_genotypes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allele index of each assembled haplotype at each site of its contig (null if not crossed)."""
    g, alleles, calls = _sites(spark, data_dir)
    return S.genotype_grid(alleles, calls, g.walks)


def lift_sites_to_genomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every site in each assembled genome's own coordinates, so that calls can be read there."""
    g, _, calls = _sites(spark, data_dir)
    return S.lifted_sites(calls, graph_steps(g), g.nodes)


def genome_variant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sites where each non-reference path differs from the reference, by kind (snv, mnv,
    insertion, deletion)."""
    g, alleles, calls = _sites(spark, data_dir)
    grid = S.genotype_grid(alleles, calls, g.walks).filter(F.col("allele_idx") > 0)
    a = alleles.select("site_id", "allele_idx", "seq")
    ref = alleles.filter(F.col("allele_idx") == 0).select("site_id", F.col("seq").alias("ref"))
    d = grid.join(a, ["site_id", "allele_idx"]).join(ref, "site_id")
    return (d.withColumn("kind", S.variant_kind(F.col("seq"), F.col("ref")))
            .groupBy("path_name", "genome", "haplotype", "kind").agg(F.count(F.lit(1)).alias("sites")))


def feature_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Substitutions, insertions and deletions each path carries inside each source feature."""
    g, alleles, calls = _sites(spark, data_dir)
    feats = unique_features(read_table(spark, data_dir, "gff_lines")).select(
        "line_no", "feature_id", F.col("contig").alias("f_contig"), F.col("start").alias("f_start"), F.col("end").alias("f_end"))
    ref = alleles.filter(F.col("allele_idx") == 0).select(
        "site_id", F.col("contig").alias("s_contig"), (F.col("pos") - 1).alias("s_start"),
        (F.col("pos") - 1 + F.length("seq")).alias("s_end"), F.col("seq").alias("ref"))
    hits = interval_join(feats, ref, [("f_contig", "s_contig")], ("f_start", "f_end"), ("s_start", "s_end"))
    # a path that crosses a site several times has its lowest allele there, as in the genotypes
    pc = (calls.filter(F.col("genome") != S.REFERENCE).groupBy("site_id", "path_name").agg(F.min("allele_idx").alias("allele_idx"))
          .filter("allele_idx > 0"))
    a = alleles.select("site_id", "allele_idx", "seq")
    d = hits.join(pc, "site_id").join(a, ["site_id", "allele_idx"])
    return d.select("line_no", "feature_id", "site_id", "path_name", F.col("allele_idx").cast("int"),
                    S.variant_kind(F.col("seq"), F.col("ref"), snv_mnv=False).alias("kind"))


def coding_consequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each alternative allele does to the proteins of the annotated transcripts: synonymous, missense, nonsense,
    inframe_indel, frameshift, or boundary where it reaches over a coding interval's end."""
    g, alleles, _ = _sites(spark, data_dir)
    ref = g.walks.filter((F.col("genome") == S.REFERENCE) & (F.col("haplotype") == 0))
    tiles = path_tiles(step_offsets(walk_steps(ref), g.nodes), g.nodes).join(ref.select("path_name", "contig"), "path_name")
    tiles = materialize(tiles.select(F.col("contig").alias("path_name"), "start", "seq"))
    transcripts = materialize(coding_transcripts(parse_features(read_table(spark, data_dir, "gff_lines")), tiles))
    return consequences(allele_changes(alleles), transcripts)


def graph_vcf_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines of the graph VCF with their file order: ``section`` (0 format line, 1 contig lines, 2 FORMAT,
    3 column header, 4 records), then contig and pos."""
    g, alleles, calls = _sites(spark, data_dir)
    # every genome's full list of haplotypes, so that one lacking the contig still has its place
    haplotypes = (g.walks.filter(F.col("genome") != S.REFERENCE)
                  .agg(F.array_sort(F.collect_set(F.struct("genome", "haplotype"))).alias("all")))
    grid = (alleles.select("site_id").distinct().crossJoin(haplotypes)
            .select("site_id", F.explode("all").alias("h")).select("site_id", "h.*"))
    found = calls.groupBy("site_id", "genome", "haplotype").agg(F.min("allele_idx").cast("string").alias("allele"))
    per_genome = grid.join(found, ["site_id", "genome", "haplotype"], "left").groupBy("site_id", "genome").agg(
        F.array_sort(F.collect_list(F.struct("haplotype", F.coalesce("allele", F.lit(".")).alias("allele")))).alias("h"))
    gt = F.array_join(F.col("h.allele"), "|")
    per_site = per_genome.groupBy("site_id").agg(F.array_sort(F.collect_list(F.struct("genome", gt.alias("gt")))).alias("gts"))
    info = alleles.groupBy("site_id", "contig", "pos").agg(
        F.array_sort(F.collect_list(F.struct("allele_idx", "seq"))).alias("al"))
    records = info.join(per_site, "site_id", "left").select(
        F.lit(4).alias("section"), "contig", "pos",
        F.concat_ws("\t", "contig", F.col("pos").cast("string"), "site_id", F.col("al")[0]["seq"],
                    F.array_join(F.transform(F.slice("al", 2, F.size("al")), lambda x: x["seq"]), ","),
                    F.lit("."), F.lit("."), F.lit("."), F.lit("GT"), F.col("gts.gt")).alias("line"))
    contigs = alleles.select("contig").distinct().select(
        F.lit(1).alias("section"), "contig", F.lit(0).cast("long").alias("pos"),
        F.concat(F.lit("##contig=<ID="), "contig", F.lit(">")).alias("line"))
    fixed = [(0, VCF_FILEFORMAT), (2, '##FORMAT=<ID=GT,Number=1,Type=String,Description="Genotype">')]
    head = spark.createDataFrame([(sec, "", 0, t) for sec, t in fixed], "section int, contig string, pos long, line string")
    columns = haplotypes.select(
        F.lit(3).alias("section"), F.lit("").alias("contig"), F.lit(0).cast("long").alias("pos"),
        F.concat_ws("\t", F.lit("#CHROM\tPOS\tID\tREF\tALT\tQUAL\tFILTER\tINFO\tFORMAT"),
                    F.array_distinct("all.genome")).alias("line"))
    return head.unionByName(columns).unionByName(contigs).unionByName(records)


def export_graph_vcf(spark: SparkSession, data_dir: str) -> DataFrame:
    """The graph VCF as lines: header, then one record per site with every genome's allele."""
    return graph_vcf_lines(spark, data_dir).select("line")
