"""Writing job results as the files a pangenome workflow delivers.

Each writer takes (spark, data_dir, out) and writes under ``out``; a single GFF3, GAF or VCF text is
written as part files that follow each other in name order, per-genome and per-sample files by ``partitionBy``.
No writer removes or replaces an earlier output.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from pangenome_spark.plans import annotation_jobs, coverage_jobs, graph_jobs, sample_jobs, sites_jobs
from pangenome_spark.sinks.table_store import finished_folders
from pangenome_spark.sinks.tables import write_by_sample
from pangenome_spark.sinks.text import gaf_lines, write_lines, write_lines_by, write_sample_sheet, write_tsv
from pangenome_spark.sources.sheet import sheet_samples
from pangenome_spark.sources.tables import read_table


def write_annotation_subset(spark: SparkSession, data_dir: str, out: str, contig: str = "ctg0") -> None:
    """One gzip GFF3 file with the lines kept for ``contig``, in line order."""
    lines = annotation_jobs.prepare_annotation_subset(spark, data_dir, contig).withColumnRenamed("text", "line")
    write_lines(lines, out, ["line_no"], compression="gzip")


def write_features(spark: SparkSession, data_dir: str, out: str) -> None:
    """The parsed features as Parquet, and the quarantined lines beside them."""
    annotation_jobs.parse_gff3(spark, data_dir).write.parquet(f"{out}/features")
    annotation_jobs.quarantined_gff3_lines(spark, data_dir).write.parquet(f"{out}/quarantine")


def write_gaf(spark: SparkSession, data_dir: str, out: str) -> None:
    """One GAF file of the source features as graph walks."""
    write_lines(gaf_lines(annotation_jobs.annotate_graph_features(spark, data_dir)), out, ["line_no"])


def write_transferred_gff3(spark: SparkSession, data_dir: str, out: str) -> None:
    """One gzip GFF3 file per target genome-haplotype (``genome=G/haplotype=H`` folders)."""
    lines = annotation_jobs.transferred_gff3_lines(spark, data_dir)
    write_lines_by(lines, out, ["genome", "haplotype"], ["sort_key"], compression="gzip")


def write_presence_matrix(spark: SparkSession, data_dir: str, out: str) -> None:
    """Tab-separated gene-by-genome matrix, one column per genome in name order."""
    pav = annotation_jobs.gene_presence_matrix(spark, data_dir)
    genomes = sorted(r[0] for r in pav.select("genome").distinct().collect())
    wide = pav.groupBy("feature_id").pivot("genome", genomes).agg(F.first("present")).orderBy("feature_id")
    write_tsv(wide.repartition(1), out)


def write_expression_matrix(spark: SparkSession, data_dir: str, out: str) -> None:
    """Tab-separated fragment counts, one row per gene in line order and one column per sample in name order."""
    counts = coverage_jobs.gene_expression(spark, data_dir)
    samples = sorted(r[0] for r in counts.select("sample_id").distinct().collect())
    wide = counts.groupBy("line_no", "feature_id").pivot("sample_id", samples).agg(F.first("fragments"))
    write_tsv(wide.repartition(1).sortWithinPartitions("line_no"), out)


def write_nonreference_fasta(spark: SparkSession, data_dir: str, out: str, width: int = 80) -> None:
    """One FASTA text of the sequences that the reference lacks, named by their digest, with place and carriers."""
    found = graph_jobs.nonreference_sequences(spark, data_dir)
    place = F.coalesce(F.concat_ws(":", "ref_contig", F.col("ref_pos").cast("string")), F.lit(""))
    head = F.concat(F.lit(">"), F.sha2("seq", 256), F.lit(" place="), place, F.lit(" genomes="), F.array_join("genomes", ","))
    rows = F.regexp_replace("seq", f"(.{{{width}}})(?=.)", "$1\n")
    write_lines(found.select(F.concat_ws("\n", head, rows).alias("line"), "ref_contig", "ref_pos", F.sha2("seq", 256).alias("digest")), out,
                ["ref_contig", "ref_pos", "digest"])


def write_graph_report(spark: SparkSession, data_dir: str, out: str) -> None:
    """Statistics report and the path list sorted by name, as tab-separated files."""
    write_tsv(graph_jobs.graph_stats_report(spark, data_dir).repartition(1), f"{out}/stats")
    write_tsv(graph_jobs.list_graph_paths(spark, data_dir).repartition(1).sortWithinPartitions("path_name"), f"{out}/paths")


def write_graph_vcf(spark: SparkSession, data_dir: str, out: str) -> None:
    write_lines(sites_jobs.graph_vcf_lines(spark, data_dir), out, ["section", "contig", "pos", "line"])


def write_sample_vcfs(spark: SparkSession, data_dir: str, out: str) -> None:
    """One VCF per sample (``sample_id=S`` folders); samples without calls get the header only."""
    write_lines_by(coverage_jobs.sample_vcf_lines(spark, data_dir), out, ["sample_id"], ["section", "contig", "pos", "line"])


def write_coverage(spark: SparkSession, data_dir: str, out: str, min_mapq: int = 0) -> None:
    """Base and edge coverage by sample; a later run supersedes only the samples it wrote (``read_by_sample``)."""
    write_by_sample(coverage_jobs.base_coverage(spark, data_dir, min_mapq), f"{out}/base")
    write_by_sample(coverage_jobs.edge_coverage(spark, data_dir, min_mapq), f"{out}/edges")


def write_discovered_sheet(spark: SparkSession, data_dir: str, out: str) -> bool:
    """The discovered sample sheet as CSV (header SampleID,R1,R2); no file when nothing is found."""
    return write_sample_sheet(sample_jobs.discover_samples(spark, data_dir), out)


def write_reads(spark: SparkSession, data_dir: str, out: str) -> None:
    """Reads partitioned by sample, with malformed records in a quarantine table."""
    write_by_sample(sample_jobs.ingest_reads(spark, data_dir), f"{out}/reads")
    sample_jobs.quarantined_fastq_records(spark, data_dir).write.parquet(f"{out}/quarantine")


def write_unmapped_reads(spark: SparkSession, data_dir: str, out: str) -> None:
    """One FASTQ file per sample and mate (``sample_id=S/mate=M`` folders) with the reads that fit no path."""
    reads = sample_jobs.export_unmapped_reads(spark, data_dir)
    record = F.concat_ws("\n", F.concat(F.lit("@"), "name"), "seq", F.lit("+"), "qual")
    write_lines_by(reads.withColumn("line", record), out, ["sample_id", "mate"], ["read_idx"])


def sheet_sample_count(spark: SparkSession, data_dir: str) -> int:
    return sheet_samples(read_table(spark, data_dir, "sheet_lines")).count()


def upsert_cohort(spark: SparkSession, data_dir: str, out: str, samples: list[str] | None = None) -> None:
    """Write the cohort genotype rows of ``samples`` (all when None); ``read_by_sample`` then gives these
    samples' new rows and every other sample's rows as stored before."""
    rows = coverage_jobs.cohort_genotype_matrix(spark, data_dir)
    if samples is not None:
        rows = rows.filter(F.col("sample_id").isin(list(samples)))
    write_by_sample(rows, out)


def upsert_registry(spark: SparkSession, data_dir: str, registry: str) -> int:
    """Merge the sheet and discovered samples into the stored registry, inserting new IDs only.

    Each merge writes a new version folder (``version=N``); readers use the latest. Returns the
    version written, or the current one when nothing was new.
    """
    from pangenome_spark.operators import samples as SM

    incoming = sample_jobs.merge_sample_registry(spark, data_dir)
    current, version = latest_registry(spark, registry)
    merged = SM.merge_into(current, incoming)
    if current is not None and merged.join(current, "sample_id", "left_anti").limit(1).count() == 0:
        return version
    merged.write.parquet(f"{registry}/version={version + 1}")
    return version + 1


def latest_registry(spark: SparkSession, registry: str):
    """The newest stored registry version and its number (None and 0 when there is none)."""
    versions = {int(folder.rsplit("=", 1)[1]): folder for folder in finished_folders(spark, f"{registry}/version=*")}
    if not versions:
        return None, 0
    return spark.read.parquet(versions[max(versions)]), max(versions)
