"""Finds documents whose sets of word n-grams have a Jaccard similarity of at least a threshold.

An exact similarity join by prefix filtering. All n-grams get one global order, rare ones first. Two
sets that are similar enough must share an n-gram among the first ones of both (the prefix), so only
prefix n-grams are joined. Length and position filters drop pairs that cannot reach the threshold, a
suffix filter bounds the overlap of the rest, and what is left is verified once per pair on the texts.

The order comes from a table of fixed size: n-gram counts over all documents, summed in 2**20 slots.
Any total order gives the same result; a rough count only costs a few more candidates.

Large groups of copies never become all their pairs. Documents with equal sets are one class from the
start. Of the classes that share a prefix n-gram, each is first compared with the cleanest one, in which
the n-gram stands nearest to the front. Links found so form components, and a second join looks only at
pairs between different components. That finds every component exactly, though not every link within one.

Null and blank texts have no n-grams and are linked with nothing. Texts shorter than the n-gram width
are one n-gram. Rows with equal texts belong together, also when they repeat an id; rows without an id
take part, and a component where no row has an id gets none. Other columns are ignored. An empty table
gives an empty result. Sets are compared by 64-bit hashes of their members.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pangenome_spark.llm.storage import match_keys, save
from pangenome_spark.llm.words import hashed_texts, mix, shingle_set
from pangenome_spark.operators.graph import connected_components
from pangenome_spark.sources.tables import read_table

WIDTH, PERCENT = 5, 75
SLOT_BITS = 20
_SLICE = 1 << 14


def _slices(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(list(sums), pa.int32()), pa.array([x.tobytes() for x in sums.values()], pa.binary())], names=["part", "counts"])


def ngram_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How many n-grams of all documents fall into each slot of the fixed table."""
    slots = 1 << SLOT_BITS

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, held = np.zeros(slots, dtype=np.int64), []

        def flush() -> None:
            if held:
                total[:] += np.bincount((np.concatenate(held) & np.uint64(slots - 1)).astype(np.int64), minlength=slots)
                held.clear()

        for batch in batches:
            for k, words in enumerate(hashed_texts(batch.column(0).to_pylist())):
                held.append(shingle_set(words, width))
                if k % 2000 == 1999:
                    flush()
            flush()
        yield _slices(dict(enumerate(total.reshape(-1, _SLICE))))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums[part] = sums.get(part, 0) + np.frombuffer(counts, dtype=np.int64)
        yield _slices(sums)

    total = np.zeros((slots // _SLICE, _SLICE), dtype=np.int64)
    parts = docs.select(F.col("text").cast("string")).mapInArrow(count, "part int, counts binary")
    for part, counts in parts.repartition("part").mapInArrow(add, "part int, counts binary").collect():
        total[part] = np.frombuffer(counts, dtype=np.int64)
    return total.reshape(-1)


def set_class(grams: np.ndarray) -> int:
    """One number for a set of n-grams, whatever their order."""
    return int(mix(np.array([np.sum(mix(grams), dtype=np.uint64) + np.uint64(len(grams))])).view(np.int64)[0])


def _sets(docs: DataFrame, width: int, percent: int, counts: np.ndarray) -> DataFrame:
    """doc_id, n_shingles, the set's class, and its prefix in the global order. A task gives a class's
    prefix once."""
    rank = np.empty(len(counts), dtype=np.uint64)
    rank[np.argsort(counts, kind="stable")] = np.arange(len(counts), dtype=np.uint64)
    ranks = docs.sparkSession.sparkContext.broadcast(rank << np.uint64(64 - SLOT_BITS))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, seen = ranks.value, set()
        for batch in batches:
            sizes, classes, prefixes = [], [], []
            for words in hashed_texts(batch.column(1).to_pylist()):
                grams = shingle_set(words, width)
                n, own = len(grams), set_class(grams)
                sizes.append(n)
                classes.append(own)
                if n == 0 or own in seen:
                    prefixes.append(None)
                    continue
                seen.add(own)
                # the slot's rank leads and the rest of the hash follows: still one number for each n-gram
                order = first[(grams & np.uint64(len(first) - 1)).astype(np.int64)] | (grams >> np.uint64(SLOT_BITS))
                prefixes.append(np.sort(order)[:n - -(-percent * n // 100) + 1].view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(classes, pa.int64()), pa.array(prefixes, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "class", "prefix"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(
        describe, "doc_id long, n_shingles long, class long, prefix array<long>")


def _possible(a: str, b: str, percent: int) -> Column:
    """Length and position filter for two set descriptions with fields ``n`` and ``rest``, the number of
    n-grams from the shared one on."""
    small, large = F.least(f"{a}.n", f"{b}.n"), F.greatest(f"{a}.n", f"{b}.n")
    return (100 * small >= percent * large) & (
        (100 + percent) * F.least(f"{a}.rest", f"{b}.rest") >= percent * (small + large))


def _shared_prefixes(sets: DataFrame) -> DataFrame:
    """Prefix n-grams that more than one class has: gram, the class's description ``own``, and that of the
    class ``hub`` in which the n-gram stands nearest to the front."""
    grams = (sets.filter(F.col("prefix").isNotNull())
             .select("class", "n_shingles", F.posexplode("prefix").alias("at", "gram"))
             .select("gram", F.struct(F.col("at").cast("int").alias("at"), F.col("n_shingles").cast("int").alias("n"), "class").alias("own")))
    order = Window.partitionBy("gram").orderBy("own")
    same = lambda c: F.coalesce(c == F.col("own.class"), F.lit(False))
    found = (grams.withColumns({"before": F.lag("own.class").over(order), "after": F.lead("own.class").over(order),
                                "hub": F.first("own").over(order.rowsBetween(Window.unboundedPreceding, 0))})
             .filter((F.col("before").isNotNull() | F.col("after").isNotNull()) & ~same(F.col("before"))))
    describe = lambda c: F.struct(f"{c}.class", f"{c}.n", (F.col(f"{c}.n") - F.col(f"{c}.at")).alias("rest")).alias(c)
    return found.select("gram", describe("own"), describe("hub"))


def _similar(pairs: DataFrame, texts: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs (a, b) of classes that reach the threshold."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep, held = [], {}
            sides = [batch.column(k).to_pylist() for k in (0, 1)]
            for k, (a, b) in enumerate(zip(*sides, strict=True)):
                for key, column in ((a, 2), (b, 3)):
                    if key not in held:
                        held[key] = shingle_set(next(hashed_texts([batch.column(column)[k].as_py()])), width)
                x, y = held[a], held[b]
                need = -(-percent * (len(x) + len(y)) // (100 + percent))
                keep.append(most_overlap(x, y) >= need and len(np.intersect1d(x, y, assume_unique=True)) >= need)
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    with_a = pairs.join(texts.select(F.col("class").alias("a"), F.col("text").alias("text_a")), "a")
    with_b = with_a.join(texts.select(F.col("class").alias("b"), F.col("text").alias("text_b")), "b")
    return with_b.select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def most_overlap(x: np.ndarray, y: np.ndarray, parts: int = 16) -> int:
    """Suffix filter: cuts both sorted sets at the same values; no part shares more than its smaller side."""
    cuts = (np.arange(1, parts, dtype=np.uint64) * np.uint64((1 << 64) // parts))
    count = lambda s: np.diff(np.concatenate(([0], np.searchsorted(s, cuts), [len(s)])))
    return int(np.minimum(count(x), count(y)).sum())


def _between_components(shared: DataFrame, labels: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of different components that share a prefix n-gram and pass the filters."""
    rows = (shared.select("gram", "own").withColumn("class", F.col("own.class"))
            .join(labels, "class", "left").select("gram", "own", F.coalesce("label", "class").alias("label")))
    # a row whose rest is too short for even the smallest set of its n-gram has no partner there
    least = rows.groupBy("gram").agg(F.min("own.n").alias("least"))
    rows = rows.join(least, "gram").filter((100 + percent) * F.col("own.rest") >= percent * (F.col("own.n") + F.col("least")))
    mixed = rows.groupBy("gram").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high")
    rows = rows.join(mixed.select("gram"), "gram", "left_semi")
    x, y = (rows.select("gram", F.col("own").alias(c), F.col("label").alias(f"label_{c}")) for c in "xy")
    return (x.join(y, "gram").filter((F.col("label_x") < F.col("label_y")) & _possible("x", "y", percent))
            .select(F.col("x.class").alias("a"), F.col("y.class").alias("b")).distinct())


def _components(links: DataFrame) -> DataFrame:
    """class, label: the smallest class that links (a, b) reach."""
    ends = links.select(F.col("a").alias("node_id")).union(links.select("b")).distinct()
    found = connected_components(ends, links.select(F.col("a").alias("from_id"), F.col("b").alias("to_id")))
    return found.select(F.col("node_id").alias("class"), F.col("component").alias("label"))


def near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """doc_id, n_shingles, and component_id: the smallest doc_id that links of similar texts reach."""
    sets = save(_sets(docs, width, percent, ngram_counts(docs, width)), "ngram-sets")
    shared = save(_shared_prefixes(sets), "shared-prefixes")
    needed = save(shared.select(F.col("own.class").alias("class")).distinct(), "candidates")
    texts = save(match_keys(_texts_by_class(docs, width), needed, "class").groupBy("class").agg(F.first("text").alias("text")),
                 "candidate-texts")

    near_hub = (shared.filter((F.col("own.class") != F.col("hub.class")) & _possible("own", "hub", percent))
                .select(F.col("own.class").alias("a"), F.col("hub.class").alias("b")).distinct())
    links = save(_similar(near_hub, texts, width, percent), "links")
    labels = save(_components(links), "labels")
    more = save(_similar(_between_components(shared, labels, percent), texts, width, percent), "more-links")
    labels = _components(links.union(more))

    light = sets.select("doc_id", "n_shingles", "class")
    full = (light.filter("n_shingles > 0").join(labels, "class", "left")
            .select("doc_id", "n_shingles", F.coalesce("label", "class").alias("label")))
    first = full.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    empty = light.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return full.join(first, "label").select("doc_id", "n_shingles", "component_id").union(empty)


def _texts_by_class(docs: DataFrame, width: int) -> DataFrame:
    """class, text; a task gives each class once."""

    def classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            own = [set_class(shingle_set(words, width)) for words in hashed_texts(batch.column(0).to_pylist())]
            fresh = [not (c in seen or seen.add(c)) for c in own]
            yield pa.RecordBatch.from_arrays([pa.array(own, pa.int64()), batch.column(0)], names=["class", "text"]).filter(pa.array(fresh))

    return docs.select(F.col("text").cast("string")).mapInArrow(classes, "class long, text string")


def drop_near_duplicates(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of each component, and of rows without words every different one.

    Rows are told apart by a hash of id and text, so ids may be missing or repeat.
    """
    key = "near_duplicate_key"
    keyed = docs.withColumn(key, F.xxhash64("doc_id", "text"))
    found = save(near_duplicates(keyed.select(F.col(key).alias("doc_id"), "text"), width, percent), "components")
    rows = found.groupBy(F.col("doc_id").alias(key)).agg(F.count(F.lit(1)).alias("rows"), F.min("component_id").alias("first"))
    rows = save(rows.filter((F.col("rows") > 1) | (F.col(key) != F.col("first"))), "copies")
    single = match_keys(keyed, rows.select(key), key, "left_anti")
    repeated = match_keys(keyed, save(rows.filter(F.col(key) == F.col("first")).select(key), "repeated"), key).dropDuplicates([key])
    return single.union(repeated.select(single.columns)).select(docs.columns)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of documents that share at least three quarters of their five-word shingles."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
