"""Loading a project folder of plain and gzip files into the tables that every other job reads.

A project folder holds ``genomes.txt`` (the genome manifest), ``samples.csv`` (the sample sheet), GFF3 annotation, and the assemblies
and reads that the two lists name, at those paths below the folder. Any of them may be gzip-compressed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pangenome_spark.operators import samples as SM
from pangenome_spark.plans import annotation_jobs, assembly_jobs, sample_jobs
from pangenome_spark.session import scratch_path
from pangenome_spark.sinks.table_store import TableStore
from pangenome_spark.sources.fasta import MissingAssemblyError, contig_lengths
from pangenome_spark.sources.fastq import fastq_records, quarantined_records, reads_from_records, sheet_files
from pangenome_spark.sources.files import find_files, list_files, qualified, read_lines
from pangenome_spark.sources.gff3 import parse_features, quarantined_lines
from pangenome_spark.sources.manifest import parse_manifest
from pangenome_spark.sources.sheet import sheet_rows
from pangenome_spark.sources.tables import read_table, table_path

GENOMES, SAMPLES, ANNOTATION = "genomes.txt", "samples.csv", r"\.gff3?(\.gz)?$"


def _keep(lines: DataFrame, out: str, name: str) -> DataFrame:
    lines.write.parquet(table_path(out, name))
    return read_table(lines.sparkSession, out, name)


def discover_in_folder(spark: SparkSession, folder: str) -> DataFrame:
    """A sample sheet (sample_id, r1, r2) from the sequencing files below ``folder``."""
    return SM.discover(list_files(spark, folder))


def load_project(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Read ``folder`` and save its tables under ``out``; one row per file loaded: path, kind, lines, records.

    ``out`` becomes a data folder for all other jobs (one row per line of text). Beside it, a ``TableStore``
    in ``out`` holds the typed tables ``sequences``, ``features``, ``samples`` and ``reads``, and what was set aside:
    ``malformed_features`` and ``malformed_reads``, with file and line. An assembly that is listed but missing is
    an error, found before anything is saved; missing read files are left out.
    """
    names = lambda *files: spark.createDataFrame([(f,) for f in files], "file string")
    genome_lines = read_lines(spark, folder, names(GENOMES)).drop("file")
    manifest = parse_manifest(genome_lines)
    assemblies = manifest.select(F.col("path").alias("file"))
    missing = assemblies.join(find_files(spark, folder, assemblies), "file", "left_anti").limit(5).collect()
    if missing:
        raise MissingAssemblyError(f"{GENOMES} lists files that are missing below {folder}: {[r[0] for r in missing]}")
    sheet_lines = read_lines(spark, folder, names(SAMPLES)).drop("file")
    files = sheet_files(sheet_rows(sheet_lines))

    root = qualified(spark, folder)
    annotations = (list_files(spark, folder).filter(F.col("path").rlike(ANNOTATION))
                   .select(F.substring("path", len(root) + 1, 1 << 30).alias("file")))
    genome_lines, sheet_lines = _keep(genome_lines, out, "genome_manifest"), _keep(sheet_lines, out, "sheet_lines")
    assembly_lines = _keep(read_lines(spark, folder, assemblies), out, "assembly_lines")
    gff_lines = _keep(read_lines(spark, folder, annotations), out, "gff_lines")
    fastq_lines = _keep(read_lines(spark, folder, files), out, "fastq_lines")

    store = TableStore(spark, out)
    store.save("sequences", assembly_jobs.ingest_assemblies(spark, out))
    store.save("features", annotation_jobs.parse_gff3(spark, out))
    store.save("malformed_features", quarantined_lines(gff_lines, with_file=True))
    store.save("samples", sample_jobs.load_sample_sheet(spark, out))
    # put together once for the reads, the malformed records and the counts
    place = scratch_path(spark, "records")
    fastq_records(fastq_lines, gapless=True).write.parquet(place)
    records = spark.read.parquet(place)
    store.save("reads", reads_from_records(records, F.broadcast(files)))
    store.save("malformed_reads", quarantined_records(records))

    count = F.count(F.lit(1)).alias("records")
    found = {
        "genomes": (genome_lines.withColumn("file", F.lit(GENOMES)), parse_manifest(genome_lines).select(F.lit(GENOMES).alias("file"))),
        "samples": (sheet_lines.withColumn("file", F.lit(SAMPLES)), store.load("samples").select(F.lit(SAMPLES).alias("file"))),
        "assembly": (assembly_lines, contig_lengths(assembly_lines).filter("bases > 0").select("file")),
        "annotation": (gff_lines, parse_features(gff_lines, with_file=True).select("file")),
        "reads": (fastq_lines, records.filter("valid").select("file")),
    }
    loaded = None
    for kind, (lines, rows) in found.items():
        per_file = (lines.groupBy("file").agg(F.count(F.lit(1)).alias("lines")).join(rows.groupBy("file").agg(count), "file", "left")
                    .select("file", F.lit(kind).alias("kind"), "lines", F.coalesce("records", F.lit(0)).cast("long").alias("records")))
        loaded = per_file if loaded is None else loaded.union(per_file)
    places = find_files(spark, folder, loaded.select("file"))
    return loaded.join(places, "file").select(F.substring("path", len(root) + 1, 1 << 30).alias("path"), "kind", "lines", "records").distinct()
