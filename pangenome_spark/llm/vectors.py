"""Blocks of vectors, and the search of one set of vectors against another in blocks.

Vectors that are null, empty, or hold null or non-finite components take no part, nor do rows without an id.
Of several rows with one id the smallest vector counts. Vectors are compared with those of equal length only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS, QUERY_ROWS = 16_384, 2_048
_BLOCK = "size int, ids binary, vectors binary"

Best = tuple[np.ndarray, np.ndarray]
#: Takes a shard's ids and vectors, the queries' ids and vectors, and the best found for each so far.
Search = Callable[[np.ndarray, np.ndarray, np.ndarray, np.ndarray, list[Best]], list[Best]]


def valid_vectors(df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """vec_id and vector (array of doubles) of the rows that take part."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = df.select(F.col(id_column).cast("long").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector"))
    return rows.filter(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & finite).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Vectors of equal length packed into blocks of at most ``rows``."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[int, np.ndarray]]] = {}

        def block(size: int) -> pa.RecordBatch:
            ids, points = zip(*held.pop(size), strict=True)
            values = (size, np.array(ids, dtype=np.int64).tobytes(), np.stack(points).tobytes())
            return pa.RecordBatch.from_pylist([dict(zip(kinds.names, values, strict=True))], kinds)

        for batch in batches:
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                point = vector.values.to_numpy(zero_copy_only=False)
                held.setdefault(len(point), []).append((vec_id, point))
                if len(held[len(point)]) == rows:
                    yield block(len(point))
        for size in list(held):
            yield block(size)

    kinds = pa.schema([("size", pa.int32()), ("ids", pa.binary()), ("vectors", pa.binary())])
    return vectors.mapInArrow(pack, _BLOCK)


def best_of(scores: np.ndarray, ids: np.ndarray, k: int) -> Best:
    """The ``k`` highest scores, ties to the smaller id."""
    order = np.lexsort((ids, -scores))[:k]
    return scores[order], ids[order]


def search(vectors: DataFrame, queries: DataFrame, one: Search, k: int, kind: str) -> DataFrame:
    """query_id, rank, vec_id and score of each query's ``k`` best vectors other than its own.

    Every block of queries meets every block of vectors. What a task has found for a query so far goes on
    to its next block.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[bytes, list[Best]] = {}
        for batch in batches:
            for row in batch.to_pylist():
                if row["size"] != row["query_size"]:
                    continue
                ids, query_ids = (np.frombuffer(row[c], np.int64) for c in ("ids", "query_ids"))
                points, asked = (np.frombuffer(row[c]).reshape(len(i), -1) for c, i in (("vectors", ids), ("query_vectors", query_ids)))
                so_far = found.get(row["query_ids"]) or [(np.empty(0), np.empty(0, dtype=np.int64))] * len(query_ids)
                found[row["query_ids"]] = one(ids, points, query_ids, asked, so_far)
        for query_ids, best in found.items():
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.frombuffer(query_ids, np.int64), [len(ids) for _, ids in best])),
                 pa.array(np.concatenate([ids for _, ids in best])), pa.array(np.concatenate([s for s, _ in best])).cast(kinds[kind])],
                names=["query_id", "vec_id", "score"])

    kinds = {"long": pa.int64(), "double": pa.float64()}
    asked = _blocks(queries, QUERY_ROWS)
    asked = asked.select([F.col(c).alias(f"query_{c}") for c in asked.columns])
    # sizes are compared in the task: a join on them would send everything to one
    near = _blocks(vectors, SHARD_ROWS).crossJoin(asked).mapInArrow(run, f"query_id long, vec_id long, score {kind}")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def every_fiftieth(vec_id: str = "vec_id") -> Column:
    """The rows that serve as queries."""
    return F.col(vec_id) % 50 == 0
