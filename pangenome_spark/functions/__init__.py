"""Column expressions shared by the jobs. All are built-in Spark expressions (no Python UDFs),
except the vectorised k-mer encoder in ``kmers``, which is an Arrow-batched pandas UDF."""

from pangenome_spark.functions.edges import canonical_edge, orient_is_rev
from pangenome_spark.functions.sequence import revcomp, spelled
from pangenome_spark.functions.walks import parse_path_name, path_name, walk_text, walk_tokens

__all__ = [
    "canonical_edge",
    "orient_is_rev",
    "revcomp",
    "spelled",
    "parse_path_name",
    "path_name",
    "walk_text",
    "walk_tokens",
]
