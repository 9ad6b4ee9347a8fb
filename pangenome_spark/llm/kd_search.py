"""Exact search for the vectors with the highest inner product, by a KD-tree for each shard.

A tree splits its vectors at the median of the widest dimension, down to small leaves, and keeps the tight
bounding box of each node. A box bounds the inner product of everything in it. A query goes to the node with
the best bound first and stops when no bound reaches its kth best score, which it brings from shard to shard.

See ``vectors`` for which rows take part; ties go to the smaller id, and a query with fewer than k candidates
gets them all. An empty table gives an empty result.
"""

from __future__ import annotations

import heapq

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pangenome_spark.llm.vectors import Best, best_of, every_fiftieth, search, valid_vectors
from pangenome_spark.sources.tables import read_table

LEAF_ROWS = 256


class KDTree:
    """Nodes as arrays: the bounding box, the range of rows in ``order``, and the first of two children (0: a leaf)."""

    def __init__(self, points: np.ndarray, leaf_rows: int = LEAF_ROWS) -> None:
        self.order = np.arange(len(points))
        self.ranges, self.children, low, high = [(0, len(points))], [], [], []
        for start, stop in self.ranges:  # grows while it is walked
            own = points[self.order[start:stop]]
            low.append(own.min(axis=0))
            high.append(own.max(axis=0))
            split = stop - start > leaf_rows and (high[-1] > low[-1]).any()
            self.children.append(len(self.ranges) if split else 0)
            if split:
                middle = (stop - start) // 2
                widest = np.argmax(high[-1] - low[-1])
                self.order[start:stop] = self.order[start:stop][np.argpartition(own[:, widest], middle)]
                self.ranges += [(start, start + middle), (start + middle, stop)]
        self.low, self.high = np.array(low), np.array(high)

    def bounds(self, queries: np.ndarray) -> np.ndarray:
        """The highest inner product that each query can have in each node."""
        return np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T


def search_tree(k: int):
    """A search of one shard for each query's ``k`` highest inner products."""

    def run(ids: np.ndarray, points: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, so_far: list[Best]) -> list[Best]:
        tree, out = KDTree(points), []
        ids, points, bounds = ids[tree.order], points[tree.order], tree.bounds(queries)
        for query_id, query, bound, (scores, found) in zip(query_ids, queries, bounds.tolist(), so_far, strict=True):
            least, heap = scores[-1] if len(scores) == k else -np.inf, [(-bound[0], 0)]
            while heap and -heap[0][0] >= least:  # an equal score may still belong to a smaller id
                node = heapq.heappop(heap)[1]
                if child := tree.children[node]:
                    for part in (child, child + 1):
                        heapq.heappush(heap, (-bound[part], part))
                    continue
                start, stop = tree.ranges[node]
                score = points[start:stop] @ query
                at = np.flatnonzero((score >= least) & (ids[start:stop] != query_id))
                if len(at):
                    scores, found = best_of(np.concatenate((scores, score[at])), np.concatenate((found, ids[start:stop][at])), k)
                    least = scores[-1] if len(scores) == k else -np.inf
            out.append((scores, found))
        return out

    return run


def highest_products(vectors: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """query_id, rank, vec_id and score; vectors hold whole numbers whose products stay below 2**53."""
    return search(vectors, queries, search_tree(k), k, "long")


def nearest_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest inner products of every fiftieth embedding, in steps of 1/256."""
    whole = valid_vectors(read_table(spark, data_dir, "embeddings")).withColumn(
        "vector", F.transform("vector", lambda x: F.floor(x * 256).cast("double")))
    return highest_products(whole, whole.filter(every_fiftieth()), 5)
