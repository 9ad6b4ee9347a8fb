"""Population structure of a cohort: principal components of its genotypes.

Sites are many and samples few, so the components come from the samples-by-samples matrix of summed
products. Tasks sum their sites into blocks of that matrix; only the finished matrix (8 bytes for each pair of
samples) is taken apart on one machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pangenome_spark.session import materialize

BLOCK = 1024


def centred_dosages(genotypes: DataFrame) -> DataFrame:
    """site_id, sample_id, x: copies of non-reference alleles less the site's mean over its called samples.

    Samples without a call take the mean, which is 0 here, and give no row.
    """
    called = genotypes.filter(F.col("gt") != "./.")
    copies = F.size(F.filter(F.split("gt", "/"), lambda a: a != "0"))
    d = called.select("site_id", "sample_id", copies.alias("copies"))
    means = d.groupBy("site_id").agg(F.avg("copies").alias("mean"))
    return d.join(means, "site_id").select("site_id", "sample_id", (F.col("copies") - F.col("mean")).alias("x")).filter("x != 0")


def summed_products(values: DataFrame, block: int = BLOCK) -> DataFrame:
    """kind, i, j, product: for each pair of columns ``i`` and ``j``, the sum of ``x`` times ``x`` over all rows of a kind.

    ``values`` holds kind (text), row, i and x. A task holds one ``block`` by ``block`` part of the result at a time.
    """
    part = lambda c: F.floor(c / block)
    rows = values.groupBy("kind", "row", part(F.col("i")).alias("part")).agg(F.collect_list(F.struct("i", "x")).alias("v"))
    a, b = (rows.select("kind", "row", F.col("part").alias(c), F.col("v.i").alias(f"i{c}"), F.col("v.x").alias(f"x{c}")) for c in "ab")
    both = a.join(b, ["kind", "row"]).filter("a <= b").drop("row")

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, total = None, None

        def finished() -> pd.DataFrame:
            i, j = np.nonzero(total)
            return pd.DataFrame({"kind": current[0], "i": i + current[1] * block, "j": j + current[2] * block, "product": total[i, j]})

        def dense(columns: pd.Series, values: pd.Series, first: int) -> np.ndarray:
            x = np.zeros((len(columns), block))
            x[np.repeat(np.arange(len(columns)), columns.map(len)), np.concatenate(columns.to_list()) - first] = np.concatenate(values.to_list())
            return x

        for batch in batches:
            for key, of_part in batch.groupby(["kind", "a", "b"], sort=True):
                if key != current:
                    if current is not None:
                        yield finished()
                    current, total = key, np.zeros((block, block))
                total += dense(of_part["ia"], of_part["xa"], key[1] * block).T @ dense(of_part["ib"], of_part["xb"], key[2] * block)
        if current is not None:
            yield finished()

    parts = both.sortWithinPartitions("kind", "a", "b").mapInPandas(add, "kind string, i long, j long, product double")
    return parts.groupBy("kind", "i", "j").agg(F.sum("product").alias("product"))


def principal_components(genotypes: DataFrame, samples: DataFrame, components: int = 4) -> DataFrame:
    """sample_id, component (from 1), coordinate, explained: every sample's place on the directions of greatest variance.

    ``explained`` is a component's share of all variance. Components without variance are 0.
    """
    ids = materialize(samples.select("sample_id").distinct().withColumn(
        "i", (F.row_number().over(Window.orderBy("sample_id")) - 1).cast("long")))
    values = centred_dosages(genotypes).join(ids, "sample_id").select(F.lit("copies").alias("kind"), F.col("site_id").alias("row"), "i", "x")
    names = [r[0] for r in ids.orderBy("i").select("sample_id").collect()]
    matrix = np.zeros((len(names), len(names)))
    found = summed_products(values).toPandas()
    matrix[found["i"], found["j"]] = found["product"]
    matrix[found["j"], found["i"]] = found["product"]
    strength, directions = np.linalg.eigh(matrix) if names else (np.zeros(0), matrix)
    total = np.trace(matrix)
    rows = []
    for c in range(components):
        k = len(names) - 1 - c
        # what is left of a component without variance is rounding
        real = k >= 0 and strength[k] > 1e-9 * total
        place = directions[:, k] * np.sqrt(strength[k]) if real else np.zeros(len(names))
        rows += [(name, c + 1, float(x), float(strength[k] / total) if real else 0.0) for name, x in zip(names, place, strict=True)]
    return genotypes.sparkSession.createDataFrame(rows, "sample_id string, component int, coordinate double, explained double")
