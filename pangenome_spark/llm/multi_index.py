"""Approximate search for the vectors with the largest cosine, by an inverted multi-index.

Vectors are scaled to length one and cut into halves, and each half is quantised by its own centroids. A pair of
centroids is a cell. A query walks the cells by the sum of its two distances with a heap, until it has met a
given share of a shard's vectors, and ranks those by their exact cosine.

The centroids are fitted on at most ``SAMPLE_ROWS`` vectors, chosen by a hash of the id. On the same sample the
share to walk is set: the smallest at which ``TARGET_RECALL`` of the true neighbours are met. Every vector
is indexed.

Vectors of length zero take no part; see ``vectors`` for the other rules. Ties go to the smaller id. An empty
table gives an empty result.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pangenome_spark.llm.vectors import Best, best_of, every_fiftieth, search, valid_vectors
from pangenome_spark.sources.tables import read_table

SAMPLE_ROWS, CENTROIDS, TARGET_RECALL = 8_000, 32, 0.97


def fit_centroids(points: np.ndarray, count: int, seed: int = 0, rounds: int = 12) -> np.ndarray:
    """k-means centroids."""
    distinct = np.unique(points, axis=0)
    centroids = distinct[np.random.default_rng(seed).permutation(len(distinct))[:count]]
    for _ in range(rounds):
        nearest = half_distances(points, centroids).argmin(axis=1)
        sizes = np.bincount(nearest, minlength=len(centroids))
        sums = np.stack([np.bincount(nearest, column, len(centroids)) for column in points.T], axis=1)
        centroids = np.where(sizes[:, None] > 0, sums / np.maximum(sizes, 1)[:, None], centroids)
    return centroids


def half_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points ** 2).sum(axis=1)[:, None] + (centroids ** 2).sum(axis=1) - 2 * points @ centroids.T


@dataclass
class MultiIndex:
    """Centroids of both halves, and the share of vectors that a query walks."""

    left: np.ndarray
    right: np.ndarray
    share: float = 1.0

    def distances(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        half = points.shape[1] // 2
        return half_distances(points[:, :half], self.left), half_distances(points[:, half:], self.right)

    def cells(self, points: np.ndarray) -> np.ndarray:
        left, right = self.distances(points)
        return left.argmin(axis=1) * len(self.right) + right.argmin(axis=1)


def walk(left: np.ndarray, right: np.ndarray, sizes: list[int], need: int) -> list[int]:
    """Cells by rising sum of distances, until they hold ``need`` vectors."""
    a, b = np.argsort(left).tolist(), np.argsort(right).tolist()
    left, right = np.sort(left).tolist(), np.sort(right).tolist()
    heap, out = [(left[0] + right[0], 0, 0)], []
    while heap and need > 0:
        _, i, j = heapq.heappop(heap)
        cell = a[i] * len(b) + b[j]
        if sizes[cell]:
            out.append(cell)
            need -= sizes[cell]
        if j + 1 < len(b):
            heapq.heappush(heap, (left[i] + right[j + 1], i, j + 1))
        if j == 0 and i + 1 < len(a):
            heapq.heappush(heap, (left[i + 1] + right[0], i + 1, 0))
    return out


def fit_index(points: np.ndarray, k: int, centroids: int = CENTROIDS, target: float = TARGET_RECALL) -> MultiIndex:
    """Fits centroids and the share to walk on a sample of vectors of length one."""
    half, queries = points.shape[1] // 2, points[:400]
    index = MultiIndex(fit_centroids(points[:, :half], centroids), fit_centroids(points[:, half:], centroids))
    left, right = index.distances(queries)
    cells = index.cells(points)
    cost = left[:, cells // len(index.right)] + right[:, cells % len(index.right)]
    true = np.argsort(-(queries @ points.T), axis=1)[:, 1:k + 1]
    met = (np.argsort(np.argsort(cost, axis=1), axis=1)[np.arange(len(queries))[:, None], true] + 1) / len(points)
    index.share = float(np.quantile(met, target)) if met.size else 1.0
    return index


def search_index(indexes: dict[int, MultiIndex], k: int):
    """A search of one shard for each query's ``k`` largest cosines."""

    def run(ids: np.ndarray, points: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, so_far: list[Best]) -> list[Best]:
        length = np.sqrt((points ** 2).sum(axis=1))
        index = indexes.get(points.shape[1]) or MultiIndex(np.zeros((1, points.shape[1] // 2)), np.zeros((1, -(-points.shape[1] // 2))))
        cells = index.cells(points / length[:, None])
        order = np.argsort(cells, kind="stable")
        ids, points, length = ids[order], points[order], length[order]
        sizes = np.bincount(cells, minlength=len(index.left) * len(index.right))
        ends = np.cumsum(sizes).tolist()
        sizes, out = sizes.tolist(), []
        own = np.sqrt((queries ** 2).sum(axis=1))
        need = max(k + 1, int(np.ceil(index.share * len(ids))))
        for query_id, query, size, left, right, (scores, found) in zip(
                query_ids, queries, own, *index.distances(queries / own[:, None]), so_far, strict=True):
            met = np.zeros(len(ids), dtype=bool)
            for cell in walk(left, right, sizes, need):
                met[ends[cell] - sizes[cell]:ends[cell]] = True
            at = np.flatnonzero(met & (ids != query_id))
            # rough scores choose the rows whose cosine is worked out in full
            rough = points[at] @ query / (length[at] * size)
            if len(at) > k:
                at = at[rough >= np.partition(rough, -k)[-k] - 1e-9]
            score = (points[at] * query).sum(axis=1) / (length[at] * size)
            out.append(best_of(np.concatenate((scores, score)), np.concatenate((found, ids[at])), k))
        return out

    return run


def largest_cosines(vectors: DataFrame, queries: DataFrame, k: int, sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` nearest found."""
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample_rows).select("vector").toArrow()["vector"].to_pylist()
    indexes = {}
    for size in {len(x) for x in sample}:
        points = np.array([x for x in sample if len(x) == size])
        indexes[size] = fit_index(points / np.sqrt((points ** 2).sum(axis=1))[:, None], k)
    return search(vectors, queries, search_index(indexes, k), k, "double")


def nearest_by_cosine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = valid_vectors(read_table(spark, data_dir, "embeddings")).filter(F.exists("vector", lambda x: x != 0))
    return largest_cosines(vectors, vectors.filter(every_fiftieth()), 5)
