"""Pangenome analytics on Spark.

Genome assemblies, variation graphs, gene annotations, sample sheets, sequencing reads and read
alignments are handled as DataFrames. Every job is a composition of Spark joins, aggregates and
windows; nothing shells out to external bioinformatics programs.

Packages:

- ``sources``: readers that turn raw text tables (one row per line) or files into typed DataFrames.
- ``functions``: column expressions (walk parsing, reverse complement, canonical edges, file names).
- ``operators``: DataFrame-to-DataFrame operators (graph statistics, annotation transfer, variant
  sites, coverage, calling, sample discovery, k-mers).
- ``sinks``: writers for GFA, GFF3, VCF, GAF, CSV and per-sample Parquet outputs.
- ``streaming``: Structured Streaming versions of the ingest jobs.
- ``plans``: named jobs that read a folder of input tables and return one result DataFrame.
"""

__all__ = ["session"]
