"""Saved intermediate tables and joins that broadcast only what is known to be small."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pangenome_spark.session import scratch_path

#: Keys up to this number (about 16 bytes each) are broadcast; more are joined by a shuffle.
BROADCAST_KEYS = 2_000_000


def save(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` to the shared checkpoint folder and reads it back, so that a lost executor costs no
    recomputation of what came before."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def match_keys(df: DataFrame, keys: DataFrame, on: str, how: str = "left_semi") -> DataFrame:
    """Rows of ``df`` whose key is (``left_semi``) or is not (``left_anti``) among the distinct saved ``keys``."""
    small = keys.count() <= BROADCAST_KEYS
    return df.join(F.broadcast(keys) if small else keys, on, how)
