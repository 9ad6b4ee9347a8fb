"""Finds the highest-scoring documents for every query text by its words, with posting lists cut into blocks.

Terms are runs of ASCII letters, ASCII digits and all characters beyond ASCII; only A-Z are lower-cased. A
document's score sums, over the query's terms (repeats included), the term's weight, which falls with the number
of documents that have it, times a saturating count of the term in the document, which falls with the document's
length. All scores are whole numbers, so results don't depend on the order of work.

Documents are held in shards. Within a shard, every term's posting list is clustered by document similarity:
documents whose projections lie near the same pivot form a block, and a block keeps the greatest value that any
of its documents has for each term that queries ask for together with the list's own. The query's score against these summaries bounds the score of every document
in the block. A block is left out only where that bound is below the lowest score still wanted, so no result is
lost. A query takes its terms by the most they can add, and stops when the terms left cannot lift a new
document to that score. The lowest score wanted carries over from one shard of a task to the next.

The first pass keeps each shard's counts of the queries' terms; statistics come from all documents. Queries are
worked on in groups of bounded number, each in two passes over the documents.

Null texts have no terms; queries without known terms and documents without common terms give no rows. Repeated rows are
ranked one by one, and rows without an id come after others of the same score. Other columns are ignored. Empty
tables give an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pangenome_spark.llm.storage import save
from pangenome_spark.sources.tables import read_table

RESULTS = 20
#: Queries that travel to every task at once.
QUERIES_AT_ONCE = 1000
SHARD_DOCS = 2048
#: Documents of a posting list for each pivot.
BLOCK_DOCS = 32
_PROJECTION = 16

_IS_TERM = np.zeros(256, dtype=bool)
_IS_TERM[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
_FOLD = bytes((c + 32 if 65 <= c <= 90 else c) if _IS_TERM[c] else 32 for c in range(256))


def text_terms(text: str | None) -> list[bytes]:
    """The terms of a text, repeats included."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLD).split()


@dataclass(frozen=True)
class Queries:
    """Query texts as terms of one shared vocabulary."""

    ids: list[int | None]
    vocabulary: dict[bytes, int]
    terms: list[np.ndarray]
    times: list[np.ndarray]

    def asked_together(self) -> list[np.ndarray]:
        """For each term, the terms of all queries that have it."""
        of_term: list[list[np.ndarray]] = [[] for _ in self.vocabulary]
        for terms in self.terms:
            for term in terms.tolist():
                of_term[term].append(terms)
        return [np.unique(np.concatenate(found)) for found in of_term]

    @staticmethod
    def of(rows: list) -> Queries:
        vocabulary: dict[bytes, int] = {}
        found = [np.unique(np.array([vocabulary.setdefault(t, len(vocabulary)) for t in text_terms(text)], dtype=np.int64), return_counts=True)
                 for _, text in rows]
        return Queries([item for item, _ in rows], vocabulary, [t for t, _ in found], [n for _, n in found])


_SHARD = "documents long, tokens long, doc_ids array<long>, lengths array<long>, ends array<int>, terms array<int>, counts array<int>"


def _shards(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Counts of the vocabulary's terms in every document with a term, about ``SHARD_DOCS`` documents a row."""

    def collect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, lengths, terms, counts = [], [], [], []

        def shard() -> pa.RecordBatch:
            ends = np.cumsum([len(t) for t in terms])
            columns = [[len(ids)], [sum(lengths)], [ids], [lengths], [ends], [np.concatenate(terms)], [np.concatenate(counts)]]
            types = [pa.int64(), pa.int64(), *[pa.list_(t) for t in (pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32())]]
            names = ["documents", "tokens", "doc_ids", "lengths", "ends", "terms", "counts"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names=names)

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                words = text_terms(text.as_py())
                if not words:
                    continue
                known, times = np.unique(np.array([k for k in map(vocabulary.get, words) if k is not None], dtype=np.int32), return_counts=True)
                ids.append(doc_id)
                lengths.append(len(words))
                terms.append(known)
                counts.append(times.astype(np.int32))
                if len(ids) == SHARD_DOCS:
                    yield shard()
                    ids, lengths, terms, counts = [], [], [], []
        if ids:
            yield shard()

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(collect, _SHARD)


def _document_counts(shards: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term of the vocabulary occurs."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["term", "documents"])

    total = np.zeros(size, dtype=np.int64)
    for term, n in shards.select("terms").mapInArrow(count, "term long, documents long").groupBy("term").agg(F.sum("documents")).collect():
        total[term] = n
    return total


class Shard:
    """The value of every term in every document of a shard, and the blocks of the posting lists asked for so far."""

    def __init__(self, values: np.ndarray, projection: np.ndarray, together: list[np.ndarray]) -> None:
        self.values = values
        self.together = together
        self.most = values.max(axis=0)
        self.near = values.astype(np.float32) @ projection
        self.blocks: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def posting_blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A term's documents in block order, the first place of each block, and the blocks' greatest values
        of the terms in ``together``."""
        if term not in self.blocks:
            docs = np.flatnonzero(self.values[:, term])
            near = self.near[docs]
            pivots = near[::BLOCK_DOCS]
            closest = np.argmin((pivots ** 2).sum(axis=1) - 2 * near @ pivots.T, axis=1)
            order = np.argsort(closest, kind="stable")
            starts = np.flatnonzero(np.diff(closest[order], prepend=-1))
            self.blocks[term] = docs[order], starts, np.maximum.reduceat(self.values[np.ix_(docs[order], self.together[term])], starts, axis=0)
        return self.blocks[term]

    def search(self, terms: np.ndarray, weights: np.ndarray, lowest: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents that may score at least ``lowest`` (and at least 1), with their scores."""
        adds = weights * self.most[terms]
        order = np.argsort(-adds, kind="stable")
        left = np.cumsum(adds[order][::-1])[::-1]
        seen = np.zeros(len(self.values), dtype=bool)
        for k in range(len(order)):
            # documents with none of the terms so far score no more than what the others add
            if left[k] < max(lowest, 1):
                break
            term = int(terms[order[k]])
            if adds[order[k]] == 0:
                break
            docs, starts, summaries = self.posting_blocks(term)
            open_blocks = summaries[:, np.searchsorted(self.together[term], terms)].astype(np.int64) @ weights >= lowest
            seen[docs[np.repeat(open_blocks, np.diff(starts, append=len(docs)))]] = True
        found = np.flatnonzero(seen)
        scores = self.values[np.ix_(found, terms)].astype(np.int64) @ weights
        return found[scores >= max(lowest, 1)], scores[scores >= max(lowest, 1)]


def _search(docs: DataFrame, queries: Queries, k: int) -> DataFrame:
    """item_id, doc_id, score: every task's best ``k`` documents for each query."""
    size = max(1, len(queries.vocabulary))
    shards = save(_shards(docs, queries.vocabulary), "term-counts")
    documents, tokens = shards.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("tokens"), F.lit(0))).first()
    weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * _document_counts(shards, size) + 1))).astype(np.int64)
    projection = np.random.default_rng(0).standard_normal((size, _PROJECTION)).astype(np.float32)
    together = queries.asked_together()

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)) for _ in queries.ids]
        missing = [np.empty(0, dtype=bool) for _ in queries.ids]
        for batch in batches:
            for row in range(batch.num_rows):
                doc_ids, lengths, ends, terms, counts = (column[row].values for column in batch.columns)
                ends, terms, counts = ends.to_numpy(), terms.to_numpy(), counts.to_numpy().astype(np.int64)
                owner = np.repeat(np.arange(len(ends)), np.diff(ends, prepend=0))
                length = 75 + 25 * lengths.to_numpy() * documents // tokens
                values = np.zeros((len(ends), size), dtype=np.int32)
                values[owner, terms] = 1_000_000_000 * counts // (1000 * counts + 12 * length[owner])
                shard = Shard(values, projection, together)
                ids, absent = doc_ids.fill_null(0).to_numpy(), doc_ids.is_null().to_numpy(zero_copy_only=False)
                for q, (of_query, times) in enumerate(zip(queries.terms, queries.times, strict=True)):
                    held_ids, held_scores = best[q]
                    lowest = int(held_scores[-1]) if len(held_scores) == k else 0
                    found, scores = shard.search(of_query, times * weight[of_query], lowest)
                    if len(found):
                        held_ids, held_scores = np.concatenate((held_ids, ids[found])), np.concatenate((held_scores, scores))
                        none = np.concatenate((missing[q], absent[found]))
                        order = np.lexsort((held_ids, none, -held_scores))[:k]
                        best[q], missing[q] = (held_ids[order], held_scores[order]), none[order]
        for q, (ids, scores) in enumerate(best):
            yield pa.RecordBatch.from_arrays(
                [pa.array([queries.ids[q]] * len(ids), pa.int64()), pa.array(ids, mask=missing[q]), pa.array(scores)],
                names=["item_id", "doc_id", "score"])

    return shards.drop("documents", "tokens").mapInArrow(find, "item_id long, doc_id long, score long")


def search_documents(docs: DataFrame, items: DataFrame, k: int = RESULTS) -> DataFrame:
    """item_id, rank (from 1), doc_id, score: the ``k`` best documents for each row of ``items`` (``item_id``, ``text``)
    that score above 0; equal scores by smaller doc_id."""
    texts = items.select(F.col("item_id").cast("long"), F.col("text").cast("string"))
    groups = max(1, -(-texts.count() // QUERIES_AT_ONCE))
    found = None
    for group in range(groups):
        rows = texts.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(groups)) == group).collect()
        part = _search(docs, Queries.of(rows), k)
        found = part if found is None else found.union(part)
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last())
    return (found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))


def documents_for_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents closest to each benchmark item by common words, to find leaked items."""
    return search_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
