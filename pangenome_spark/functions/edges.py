"""Edges of a bidirected graph.

An edge ``(a, ra, b, rb)`` (leave ``a`` in orientation ``ra``, enter ``b`` in orientation ``rb``)
is the same edge as its mirror ``(b, not rb, a, not ra)``. The canonical form is the smaller of
the two tuples, comparing ids numerically and ``false`` before ``true``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def orient_is_rev(orient: Column | str) -> Column:
    col = F.col(orient) if isinstance(orient, str) else orient
    return col == F.lit("-")


def canonical_edge(src: Column, src_rev: Column, dst: Column, dst_rev: Column) -> Column:
    """Struct ``(src, src_rev, dst, dst_rev)`` holding the smaller of an edge and its mirror."""
    fwd = F.struct(src.alias("src"), src_rev.alias("src_rev"), dst.alias("dst"), dst_rev.alias("dst_rev"))
    mirror = F.struct(dst.alias("src"), (~dst_rev).alias("src_rev"), src.alias("dst"), (~src_rev).alias("dst_rev"))
    return F.least(fwd, mirror)


EDGE_COLUMNS = ("src", "src_rev", "dst", "dst_rev")
