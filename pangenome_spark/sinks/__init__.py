"""Writers for text formats (GFA, GFF3, GAF, VCF, CSV, TSV) and per-sample Parquet tables."""
