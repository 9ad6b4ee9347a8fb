"""Walk strings (``>12>13<15``) and path names (``genome#haplotype#contig``)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def walk_tokens(walk: Column | str) -> Column:
    """Split a walk string into its steps, such as ``['>12', '>13', '<15']``."""
    col = F.col(walk) if isinstance(walk, str) else walk
    return F.regexp_extract_all(col, F.lit("[<>][0-9]+"), 0)


def token_node(token: Column) -> Column:
    return F.substring(token, 2, 64).cast("long")


def token_is_rev(token: Column) -> Column:
    return F.substring(token, 1, 1) == F.lit("<")


def walk_text(walk: Column | str) -> Column:
    """Write an ``array<struct<node_id, is_rev>>`` walk as text, such as ``>1>2<5``."""
    col = F.col(walk) if isinstance(walk, str) else walk
    return F.array_join(
        F.transform(col, lambda s: F.concat(F.when(s["is_rev"], F.lit("<")).otherwise(F.lit(">")),
                                            s["node_id"].cast("string"))),
        "",
    )


def path_name(genome: Column | str, haplotype: Column | str, contig: Column | str) -> Column:
    cols = [F.col(c) if isinstance(c, str) else c for c in (genome, haplotype, contig)]
    return F.concat_ws("#", cols[0], cols[1].cast("string"), cols[2])


def parse_path_name(name: Column | str) -> tuple[Column, Column, Column]:
    """Split ``genome#haplotype#contig`` into its three parts (haplotype as int, null if not a number)."""
    col = F.col(name) if isinstance(name, str) else name
    parts = F.split(col, "#", 3)
    return (
        F.try_element_at(parts, F.lit(1)),
        F.try_element_at(parts, F.lit(2)).try_cast("int"),
        F.try_element_at(parts, F.lit(3)),
    )
