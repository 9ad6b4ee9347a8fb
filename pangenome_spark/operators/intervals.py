"""Ordered and interval building blocks that stay parallel on chromosome-length partitions.

A plain ``Window.partitionBy(path).orderBy(step)`` puts a whole path in one task; a single
chromosome can hold a large share of all rows. These helpers split each partition into blocks of
the ordering key, work within blocks, and fix block boundaries with a small per-block table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK = 1 << 16


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def running_aggregate(df: DataFrame, by: Sequence[str], order: str, value: Column | str, out: str,
                      how: str = "sum", inclusive: bool = True, reverse: bool = False,
                      block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: the running ``sum``, ``max`` or ``min`` of ``value`` along ``order`` within ``by``.

    ``order`` must be numeric and unique within ``by``. With ``reverse`` the aggregate runs over the
    following rows instead of the preceding ones. ``inclusive`` controls whether the current row
    counts. Work is split into blocks of ``block_size`` ordering values, so a long partition is
    spread over many tasks; only the per-block totals are ordered per partition.
    """
    agg = {"sum": F.sum, "max": F.max, "min": F.min}[how]
    combine = {"sum": lambda a, b: a + b, "max": F.greatest, "min": F.least}[how]
    val = F.col(value) if isinstance(value, str) else value
    blk = "_blk_" + out
    loc = "_loc_" + out
    base = "_base_" + out
    v = "_v_" + out
    d = df.withColumn(v, val).withColumn(blk, F.floor(F.col(order) / F.lit(block_size)).cast("long"))
    ordered = F.col(order).desc() if reverse else F.col(order).asc()
    upto = 0 if inclusive else -1
    w_local = Window.partitionBy(*by, blk).orderBy(ordered).rowsBetween(Window.unboundedPreceding, upto)
    d = d.withColumn(loc, agg(F.col(v)).over(w_local))
    totals = d.groupBy(*by, blk).agg(agg(F.col(v)).alias("_tot"))
    blk_order = F.col(blk).desc() if reverse else F.col(blk).asc()
    w_blocks = Window.partitionBy(*by).orderBy(blk_order).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn(base, agg(F.col("_tot")).over(w_blocks)).drop("_tot")
    d = d.join(totals, [*by, blk], "left")
    if how == "sum":
        result = F.coalesce(F.col(base), F.lit(0)) + F.coalesce(F.col(loc), F.lit(0))
    else:
        result = F.when(F.col(base).isNull(), F.col(loc)).when(F.col(loc).isNull(), F.col(base)).otherwise(
            combine(F.col(base), F.col(loc)))
    return d.withColumn(out, result).drop(blk, loc, base, v)


def dense_index(df: DataFrame, by: Sequence[str], order: str, out: str,
                block_size: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: the 0-based position of each row in ``order`` within ``by`` (order unique)."""
    d = running_aggregate(df, by, order, F.lit(1).cast("long"), out, "sum", inclusive=False,
                          block_size=block_size)
    return d


def number_rows(df: DataFrame, key: str, out: str, buckets: int = DEFAULT_BLOCK) -> DataFrame:
    """Add ``out``: the numbers 0 to n-1 in no meaningful order, the same in every run.

    ``key`` must be distinct. Rows are numbered inside ``buckets`` buckets of the key's hash; only
    the table of bucket sizes, which has at most that many rows, is ordered as a whole.
    """
    d = df.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    earlier = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = d.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n")).select(
        "_bucket", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    inside = F.row_number().over(Window.partitionBy("_bucket").orderBy(key)) - 1
    return (d.withColumn(out, inside).join(sizes, "_bucket")
            .withColumn(out, F.col(out) + F.col("_before")).drop("_bucket", "_before"))


def interval_join(left: DataFrame, right: DataFrame, keys: Sequence[tuple[str, str]],
                  left_span: tuple[str, str], right_span: tuple[str, str],
                  bin_size: int = 4096, how: str = "inner") -> DataFrame:
    """Pairs of rows with equal ``keys`` whose half-open intervals overlap.

    Both sides are cut into bins of ``bin_size`` and equi-joined on the keys plus the bin; a pair is
    kept only in the bin that holds the later of the two starts, so each overlapping pair appears
    exactly once. Column names of the two sides must not clash.
    """
    ls, le = left_span
    rs, re = right_span

    def binned(df: DataFrame, s: str, e: str, name: str) -> DataFrame:
        first = F.floor(F.col(s) / F.lit(bin_size)).cast("long")
        last = F.floor((F.col(e) - F.lit(1)) / F.lit(bin_size)).cast("long")
        return df.filter(F.col(e) > F.col(s)).withColumn(name, F.explode(F.sequence(first, F.greatest(first, last))))

    lb = binned(left, ls, le, "_lbin")
    rb = binned(right, rs, re, "_rbin")
    cond = [F.col(a) == F.col(b) for a, b in keys]
    cond += [F.col("_lbin") == F.col("_rbin"), F.col(ls) < F.col(re), F.col(rs) < F.col(le),
             F.floor(F.greatest(F.col(ls), F.col(rs)) / F.lit(bin_size)).cast("long") == F.col("_lbin")]
    joined = lb.join(rb, cond, "inner").drop("_lbin", "_rbin")
    if how == "inner":
        return joined
    raise ValueError(f"unsupported join type {how}")
