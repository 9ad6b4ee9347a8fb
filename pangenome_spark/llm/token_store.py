"""Stores token ids compressed by a grammar, one for each block of documents, and reads them back.

Documents are written in ascending order of their ids. The token ids of a block are compressed by
Re-Pair: frequent pairs of neighbouring symbols become new symbols, again and again, until no pair is
frequent. The most frequent pairs go first; pairs that do not overlap are replaced in one round.

A store is a Parquet folder with one row for each block: ``shard`` and ``block`` give the order, ``tokens``
the number of ids, ``doc_ids`` and ``doc_tokens`` the documents, ``first_rule`` the number of the first new
symbol, ``rules`` its pairs, ``spans`` the number of ids that each new symbol stands for, and ``symbols`` the
compressed sequence; the last three are little-endian unsigned 32-bit integers (``symbols`` 16-bit ones where
they fit). The spans tell which symbols hold a range of ids, so a range is read without expanding the rest.

Null and empty texts are one end id. Documents without an id come first, repeated rows stand next to each
other, other columns are ignored, and an empty table makes an empty store.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pangenome_spark.llm.storage import BROADCAST_KEYS
from pangenome_spark.llm.word_bpe import word_table
from pangenome_spark.session import scratch_path
from pangenome_spark.sources.tables import read_table

END_ID = 1
BLOCK_TOKENS = 1 << 20
#: A pair is replaced while it occurs this often in a block, and rounds go on while they save this share.
LEAST_PAIRS, LEAST_SAVING = 16, 0.02
BLOCKS = ("shard int, block int, tokens long, doc_ids array<long>, doc_tokens array<long>, first_rule long, rules binary, spans binary, "
          "symbols binary")
_NAMES = [field.split()[0] for field in BLOCKS.split(", ")]
_SLOTS = 20


def compress(ids: np.ndarray, first_rule: int) -> tuple[np.ndarray, np.ndarray]:
    """The symbols for ``ids``, and the pairs that the symbols from ``first_rule`` on stand for."""
    symbols, rules, following = ids.astype(np.uint64), [np.empty((0, 2), dtype=np.uint64)], first_rule
    while len(symbols) > 2:
        pairs = (symbols[:-1] << np.uint64(32)) | symbols[1:]
        # a rough count in slots says which pairs go first, an exact one which are worth a rule
        slots = ((pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _SLOTS)).astype(np.int64)
        weight = np.bincount(slots, minlength=1 << _SLOTS)[slots]
        first = weight >= LEAST_PAIRS
        first[1:] &= weight[1:] >= weight[:-1]
        first[:-1] &= weight[:-1] >= weight[1:]
        at = np.flatnonzero(first)
        if not len(at):
            break
        # pairs that overlap in a run of equal weights: every other one
        run = np.flatnonzero(np.diff(at, prepend=-2) != 1)
        at = at[(np.arange(len(at)) - np.repeat(run, np.diff(run, append=len(at)))) % 2 == 0]
        found = np.sort(pairs[at])
        edges = np.flatnonzero(np.concatenate(([True], found[1:] != found[:-1], [True])))
        new = found[edges[:-1]][np.diff(edges) >= LEAST_PAIRS]
        if not len(new):
            break
        row = np.searchsorted(new, pairs[at])
        kept = new[np.minimum(row, len(new) - 1)] == pairs[at]
        at, row = at[kept], row[kept]
        if len(at) < LEAST_SAVING * len(symbols):
            break
        symbols[at] = (row + following).astype(np.uint64)
        symbols = np.delete(symbols, at + 1)
        rules.append(np.stack((new >> np.uint64(32), new & np.uint64(0xFFFFFFFF)), axis=1))
        following += len(new)
    return symbols.astype(np.uint32), np.concatenate(rules).astype(np.uint32)


def rule_spans(rules: np.ndarray, first_rule: int) -> np.ndarray:
    """How many ids each rule's symbol stands for."""
    spans = np.ones(first_rule + len(rules), dtype=np.uint32)
    done = first_rule
    while done < len(spans):  # rules of one round refer to earlier rounds only
        later = np.flatnonzero((rules[done - first_rule:] >= done).any(axis=1))
        end = done + (later[0] if len(later) else len(spans) - done)
        spans[done:end] = spans[rules[done - first_rule:end - first_rule]].sum(axis=1)
        done = end
    return spans[first_rule:]


def expand(symbols: np.ndarray, rules: np.ndarray, spans: np.ndarray, first_rule: int, start: int = 0, stop: int | None = None) -> np.ndarray:
    """The ids from ``start`` to ``stop``; only symbols that reach into the range are expanded."""
    size = np.concatenate((np.ones(first_rule, dtype=np.int64), spans))
    ends = np.cumsum(size[symbols])
    stop = stop if stop is not None else int(ends[-1]) if len(ends) else 0
    low, high = np.searchsorted(ends, start, side="right"), np.searchsorted(ends, stop, side="left") + 1
    skipped, symbols = int(ends[low - 1]) if low else 0, symbols[low:high].astype(np.int64)
    # each rule is expanded once, and its ids are then copied to all its places
    whole = np.arange(len(size))
    while (composed := whole >= first_rule).any():
        out = np.repeat(whole, composed + 1)
        at = np.flatnonzero(composed) + np.arange(np.count_nonzero(composed))
        out[at], out[at + 1] = rules[whole[composed] - first_rule].T
        whole = out
    begins, sizes = (np.cumsum(size) - size)[symbols], size[symbols]
    before = np.cumsum(sizes) - sizes
    return whole[np.arange(sizes.sum()) + np.repeat(begins - before, sizes)][start - skipped:stop - skipped].astype("<u4")


def write_tokens(docs: DataFrame, tokenizer_dir: str, path: str, end_id: int = END_ID, block_tokens: int = BLOCK_TOKENS) -> None:
    """Writes the store of all documents to a new folder."""

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, shard = word_table(tokenizer_dir), TaskContext.get().partitionId()
        first_rule, block, doc_ids, held, size = table.tokenizer.get_vocab_size(), 0, [], [], 0

        def packed() -> pa.RecordBatch:
            symbols, rules = compress(np.concatenate(held), first_rule)
            row = (shard, block, size, doc_ids, [len(x) for x in held], first_rule, rules.astype("<u4").tobytes(),
                   rule_spans(rules, first_rule).astype("<u4").tobytes(),
                   symbols.astype("<u2" if first_rule + len(rules) <= 1 << 16 else "<u4").tobytes())
            kinds = [pa.int32(), pa.int32(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.int64()] + [pa.binary()] * 3
            return pa.RecordBatch.from_arrays([pa.array([x], kind) for x, kind in zip(row, kinds, strict=True)], names=_NAMES)

        for batch in batches:
            for doc_id, ids in zip(batch.column(0).to_pylist(), table.encode(batch.column(1).to_pylist()), strict=True):
                doc_ids.append(doc_id)
                held.append(np.append(ids, np.uint32(end_id)))
                size += len(held[-1])
                if size >= block_tokens:
                    yield packed()
                    block, doc_ids, held, size = block + 1, [], [], 0
        if held:
            yield packed()

    order = [F.col("doc_id"), F.xxhash64("text")]
    (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).repartitionByRange(*order).sortWithinPartitions(*order)
     .mapInArrow(blocks, BLOCKS).write.parquet(path))


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start (ids of all documents before it), and ids as little-endian unsigned 32-bit integers."""
    stored = spark.read.schema(BLOCKS).parquet(path)
    # positions add up over shards, then over a shard's blocks, so no window holds more than one of the two
    sizes = stored.select("shard", "block", "tokens")
    shards = sizes.groupBy("shard").agg(F.sum("tokens").alias("all"))
    before = lambda column, window: F.coalesce(F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = shards.select("shard", before("all", Window.orderBy("shard")).alias("shard_start"))
    starts = sizes.join(shards, "shard").select(
        "shard", "block", (F.col("shard_start") + before("tokens", Window.partitionBy("shard").orderBy("block"))).alias("start"))
    starts = F.broadcast(starts) if stored.count() <= BROADCAST_KEYS else starts

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                first = row["first_rule"]
                rules, spans = np.frombuffer(row["rules"], "<u4").reshape(-1, 2), np.frombuffer(row["spans"], "<u4")
                ids = expand(np.frombuffer(row["symbols"], "<u2" if first + len(rules) <= 1 << 16 else "<u4"), rules, spans, first)
                ends = np.cumsum(row["doc_tokens"])
                parts = [x.tobytes() for x in np.split(ids, ends[:-1])]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - row["doc_tokens"], pa.int64()), pa.array(parts, pa.binary())],
                    names=["doc_id", "start", "ids"])

    return stored.join(starts, ["shard", "block"]).mapInArrow(documents, "doc_id long, start long, ids binary")


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes all documents' ids to a store in the shared checkpoint folder and describes what is read back."""
    path = scratch_path(spark, "token-store")
    write_tokens(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"], path)
    return read_tokens(spark, path).select("doc_id", "start", (F.length("ids") / 4).cast("long").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
