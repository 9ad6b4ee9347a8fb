"""DNA strand helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def revcomp(seq: Column | str) -> Column:
    """Reverse complement; bases other than ACGT (such as N) keep their letter."""
    col = F.col(seq) if isinstance(seq, str) else seq
    return F.reverse(F.translate(col, "ACGTacgt", "TGCAtgca"))


def spelled(seq: Column | str, is_rev: Column | str) -> Column:
    """The sequence a step spells: the node's sequence, reverse-complemented on a reverse step."""
    col = F.col(seq) if isinstance(seq, str) else seq
    rev = F.col(is_rev) if isinstance(is_rev, str) else is_rev
    return F.when(rev, revcomp(col)).otherwise(col)


def ordered_concat(pieces: Column, order_field: str, value_field: str) -> Column:
    """Concatenate ``value_field`` of an array of structs in ``order_field`` order."""
    ordered = F.array_sort(pieces, lambda a, b: F.when(a[order_field] < b[order_field], -1)
                           .when(a[order_field] > b[order_field], 1).otherwise(0))
    return F.array_join(F.transform(ordered, lambda x: x[value_field]), "")
