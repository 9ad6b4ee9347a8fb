"""Scores documents for quality with a model learned from pairs of better and worse ones.

A Bradley-Terry model: every document has a strength, and the chance that one is better than another is
the logistic function of the difference. The strength is a sum of one weight for each surface feature's
bin (shares of character kinds, repetition of words and phrases, word and text lengths), learned by
logistic loss on the differences between documents labelled 1 and 0. The share of labelled documents
with label 0 gives the score quantile that separates the two; the published score is 0.7 there.

Every labelled row teaches the model. Rows are dealt by a hash of the id into shards of about ``SHARD_ROWS``; tasks learn
weights for one shard each, over common bins, and the model is their mean. Its quantile is taken over all labelled rows. The
model holds a few hundred numbers. Features come from whole texts.

Null and blank texts have all features zero. Repeated rows get equal scores. Labels that are null or
whose id is null teach nothing, and of conflicting labels of one id the lowest counts. Without labels of
both kinds every document scores the threshold, so that a filter keeps everything. An empty table gives
an empty result; other columns are kept, apart from an old ``quality_score``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructType

from pangenome_spark.llm.storage import save
from pangenome_spark.llm.words import hashed_texts, shingle_set
from pangenome_spark.sources.tables import read_table

SHARD_ROWS = 40_000
THRESHOLD = 0.7
BINS, STEPS, PAIRS = 24, 400, 20_000
FEATURES = 17
#: Steps of strength by which labelled rows are counted for the quantile.
STRENGTH_STEPS = 1024

_KINDS = np.zeros((256, 9))
for _kind, _bytes in enumerate((range(65, 91), range(97, 123), range(48, 58), (32, 9), (10, 13), b".,;:?'()-", b"!", b"|<>{}[]=/\\_",
                                b"#$%&*@^~+")):
    _KINDS[list(_bytes), _kind] = 1


def text_features(text: str | None, words: np.ndarray) -> np.ndarray:
    """Surface features of one text and its word hashes."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), dtype=np.uint8)
    n, m = len(data), len(words)
    if m == 0:
        return np.zeros(FEATURES)
    kinds = np.bincount(data, minlength=256) @ _KINDS
    _, counts = np.unique(words, return_counts=True)
    share = counts / m
    return np.concatenate((kinds / n, [
        np.log(n), np.log(m), n / m,
        np.mean(words[1:] == words[:-1]) if m > 1 else 0.0,
        len(counts) / m ** 0.8,
        share.max(),
        len(shingle_set(words)) / max(1, m - 4),
        -np.sum(share * np.log(share)) / np.log(m + 1),
    ]))


@dataclass
class QualityModel:
    """Bin edges and weights by feature, the strength that scores the threshold, and the number of rows learned from."""

    edges: np.ndarray
    weights: np.ndarray
    cut: float = 0.0
    labelled: int = 0

    def strengths(self, features: np.ndarray) -> np.ndarray:
        return self.weights[np.arange(len(self.edges)), _binned(features, self.edges)].sum(axis=1)

    def scores(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.strengths(features) - self.cut, -30, 30)) * (1 - THRESHOLD) / THRESHOLD)


def _binned(features: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.stack([np.searchsorted(e, features[:, k], side="right") for k, e in enumerate(edges)], axis=1)


def bin_edges(features: np.ndarray) -> np.ndarray:
    """The quantiles of every feature that part its bins."""
    return np.quantile(features, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T


def learn_ranking(features: np.ndarray, good: np.ndarray, edges: np.ndarray, seed: int = 0) -> np.ndarray:
    """Fits the weights by adaptive gradient steps on random pairs of a good and a bad document, so many that each comes up often."""
    weights = np.zeros((len(edges), BINS))
    columns, bins = np.arange(len(edges)) * BINS, _binned(features, edges)
    cells = bins + columns
    best, worst, pick = np.flatnonzero(good), np.flatnonzero(~good), np.random.default_rng(seed)
    flat, slope = weights.reshape(-1), np.full(weights.size, 1e-6)
    for _ in range(STEPS):
        a, b = cells[pick.choice(best, PAIRS)], cells[pick.choice(worst, PAIRS)]
        wrong = 1 / (1 + np.exp(np.clip(flat[a].sum(axis=1) - flat[b].sum(axis=1), -30, 30)))
        each = np.repeat(wrong / PAIRS, len(edges))
        step = np.bincount(a.ravel(), each, flat.size) - np.bincount(b.ravel(), each, flat.size) - 1e-4 * flat
        slope += step * step
        flat += 0.1 * step / np.sqrt(slope)
    return weights


def _mean_over_shards(rows: DataFrame, learn: Callable[[np.ndarray, np.ndarray], np.ndarray | None], shape: tuple[int, int]) -> np.ndarray:
    """The mean of what ``learn`` makes of the features and labels of each shard, weighted by rows. A shard may give None."""
    def of_shard(shard: pd.DataFrame) -> pd.DataFrame:
        order = sorted(zip(map(tuple, shard["features"]), shard["quality"], strict=True))
        found = learn(np.array([x for x, _ in order]), np.array([q == 1 for _, q in order]))
        values = np.empty(0) if found is None else found.ravel()
        return pd.DataFrame({"cell": np.arange(len(values)), "value": values, "n": len(shard)})

    mean = (F.sum(F.col("value") * F.col("n")) / F.sum("n")).alias("mean")
    cells = rows.groupBy("shard").applyInPandas(of_shard, "cell long, value double, n long").groupBy("cell").agg(mean).collect()
    out = np.zeros(shape)
    for cell, value in cells:
        out.flat[cell] = value
    return out


def _cut(rows: DataFrame, model: QualityModel, bad: int) -> float:
    """The strength with ``bad`` of all ``rows`` below it."""
    def strengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = model.strengths(np.array(batch.column(0).to_pylist()).reshape(-1, FEATURES))
            yield pa.RecordBatch.from_arrays([pa.array(np.rint(found * STRENGTH_STEPS), pa.int64())], names=["step"])

    steps = rows.select("features").mapInArrow(strengths, "step long").groupBy("step").count().orderBy("step").toPandas()
    last = np.cumsum(steps["count"].to_numpy())
    return float(steps["step"].to_numpy()[np.searchsorted(last, [bad - 1, bad], side="right")].mean() / STRENGTH_STEPS)


def fit_quality(docs: DataFrame, labels: DataFrame, shard_rows: int = SHARD_ROWS) -> QualityModel:
    """Learns from all ``labels`` (doc_id, quality) of ``docs``."""
    known = (labels.filter(F.col("doc_id").isNotNull() & F.col("quality").isNotNull())
             .groupBy("doc_id").agg(F.min("quality").cast("int").alias("quality")))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).to_pylist()
            features = [text_features(t, w) for t, w in zip(texts, hashed_texts(texts), strict=True)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(features, pa.list_(pa.float64()))], names=["doc_id", "features"])

    # texts stay where they are: only their features are joined
    described = docs.select("doc_id", F.col("text").cast("string")).mapInArrow(
        describe, StructType([docs.schema["doc_id"]]).add("features", ArrayType(DoubleType())))
    rows = save(described.join(known, "doc_id"), "quality-features")
    n, good = rows.agg(F.count(F.lit(1)), F.count_if(F.col("quality") == 1)).first()
    if good in (0, n):
        return QualityModel(np.zeros((FEATURES, BINS - 1)), np.zeros((FEATURES, BINS)), labelled=n)
    rows = rows.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(-(-n // shard_rows))))
    edges = _mean_over_shards(rows, lambda features, good: bin_edges(features), (FEATURES, BINS - 1))
    weights = _mean_over_shards(rows, lambda features, good: None if good.all() or not good.any() else learn_ranking(features, good, edges),
                                (FEATURES, BINS))
    model = QualityModel(edges, weights, labelled=n)
    model.cut = _cut(rows, model, n - good)
    return model


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with the column ``quality_score``, from 0 to 1."""
    kept = docs.drop("quality_score")
    at = kept.columns.index("text")

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(at).to_pylist()
            features = np.array([text_features(t, w) for t, w in zip(texts, hashed_texts(texts), strict=True)]).reshape(-1, FEATURES)
            scores = model.scores(features) if texts else np.empty(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores, pa.float64())], names=[*batch.schema.names, "quality_score"])

    return kept.mapInArrow(score, StructType([*kept.schema.fields]).add("quality_score", DoubleType()))


def held_out(doc_id: Column, folds: int = 4, fold: int = 2) -> Column:
    """Whether a document is kept out of training, by the crc32 of its id as text."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % folds == fold, F.lit(False))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of every document, learned from the labels outside the held-out quarter."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").filter(~held_out(F.col("doc_id")))
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("quality_score").alias("score"),
                         (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"))
