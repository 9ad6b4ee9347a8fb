"""Access to the input tables of a data folder.

A data folder holds one Parquet file per table: ``genome_manifest``, ``assembly_lines``,
``gfa_segments``, ``gfa_links``, ``gfa_walks``, ``gff_lines``, ``seq_files``, ``sheet_lines``,
``fastq_lines`` and ``read_alignments``. Text inputs arrive as one row per line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = (
    "genome_manifest",
    "assembly_lines",
    "gfa_segments",
    "gfa_links",
    "gfa_walks",
    "gff_lines",
    "seq_files",
    "sheet_lines",
    "fastq_lines",
    "read_alignments",
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table; Catalyst prunes columns and pushes filters into the scan."""
    return spark.read.parquet(table_path(data_dir, name))
