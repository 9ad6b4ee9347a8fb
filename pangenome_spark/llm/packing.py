"""Packs documents into training sequences of several context sizes.

Every document becomes its token ids and an end id. Windows of the largest context are cut off whole;
what is left of each document is routed to the smallest context size (tier) that holds it. Tiers are
packed from the largest down: each window starts with the longest piece left, and its gap is filled
from the same or shorter tiers with the longest piece that fits, at last with one cut to size. So all
windows are full except the last of a block of documents, which has the smallest context.

A task packs its own documents in blocks, so nothing is shuffled and memory holds one block,
whatever the corpus size. Sequences are then dealt to step groups that have about the same
attention cost.

Null and empty texts are documents of one end id. Repeated rows are packed as often as they occur.
Columns other than the id and the text are ignored. An empty table has no pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pangenome_spark.llm.byte_bpe import ByteEncoder
from pangenome_spark.sources.tables import read_table

CONTEXTS = (2048, 1024, 512, 256)
END_ID = 1
#: Tokens packed together, and tokens of one training step.
BLOCK_TOKENS, STEP_TOKENS = 1 << 22, 1 << 19

PIECES = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
          "context int, step_group long, ids binary")


class Shelves:
    """Pieces by length, with the longest one up to a given length found at once."""

    def __init__(self) -> None:
        self.pieces: dict[int, list[tuple[int, int]]] = {}
        self.lengths = 0  # bit n is set while a piece of n tokens is there

    def put(self, doc: int, start: int, length: int) -> None:
        if length:
            self.pieces.setdefault(length, []).append((doc, start))
            self.lengths |= 1 << length

    def take(self, most: int) -> tuple[int, int, int] | None:
        length = (self.lengths & ((2 << most) - 1)).bit_length() - 1
        if length < 1:
            return None
        held = self.pieces[length]
        doc, start = held.pop()
        if not held:
            self.lengths ^= 1 << length
        return doc, start, length


def pack_lengths(lengths: list[int], contexts: tuple[int, ...] = CONTEXTS) -> list[tuple[int, list[tuple[int, int, int]]]]:
    """Sequences as (context size, [(document, start, length), ...]) that hold every token of every document once."""
    contexts = tuple(sorted(contexts, reverse=True))
    largest, shelves, out, left = contexts[0], Shelves(), [], sum(n % contexts[0] for n in lengths)
    for doc, n in enumerate(lengths):
        whole = n - n % largest
        out += [(largest, [(doc, at, largest)]) for at in range(0, whole, largest)]
        shelves.put(doc, whole, n - whole)

    def window(size: int) -> list[tuple[int, int, int]]:
        pieces, gap = [], size
        while gap and (piece := shelves.take(gap) or shelves.take(largest)):
            doc, start, length = piece
            pieces.append((doc, start, min(length, gap)))
            shelves.put(doc, start + gap, max(0, length - gap))
            gap -= pieces[-1][2]
        return pieces

    for tier, below in zip(contexts, (*contexts[1:], 0), strict=True):
        while left >= tier and shelves.lengths >> (below + 1):
            out.append((tier, window(tier)))
            left -= tier
    return [*out, (contexts[-1], window(contexts[-1]))] if left else out


def step_groups(sequences: list, step_tokens: int = STEP_TOKENS) -> np.ndarray:
    """A group for each sequence: dealt back and forth by falling attention cost, so that costs even out."""
    cost = np.array([sum(n * n for _, _, n in window) for _, window in sequences], dtype=np.int64)
    groups = max(1, sum(tier for tier, _ in sequences) // step_tokens)
    turn = np.arange(len(cost)) % (2 * groups)
    out = np.empty(len(cost), dtype=np.int64)
    out[np.argsort(-cost, kind="stable")] = np.minimum(turn, 2 * groups - 1 - turn)
    return out


def _packed(doc_ids: list, ids: list[np.ndarray], contexts: tuple[int, ...], base: int) -> tuple[pa.RecordBatch, int]:
    sequences = pack_lengths([len(x) for x in ids], contexts)
    groups = step_groups(sequences)
    columns: list[list] = [[] for _ in range(9)]
    for k, (tier, window) in enumerate(sequences):
        offset = 0
        for doc, start, length in window:
            row = (doc_ids[doc], start, length, len(ids[doc]), base + k, offset, tier, base + int(groups[k]),
                   ids[doc][start:start + length].tobytes())
            for column, value in zip(columns, row, strict=True):
                column.append(value)
            offset += length
    kinds = [pa.int64()] * 6 + [pa.int32(), pa.int64(), pa.binary()]
    names = [field.split()[0] for field in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names), len(sequences)


def pack_documents(docs: DataFrame, tokenizer_dir: str, contexts: tuple[int, ...] = CONTEXTS, end_id: int = END_ID,
                   block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """One row per piece: its document's id, token range and length, its place in a sequence, and its
    token ids as little-endian unsigned 32-bit integers."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = ByteEncoder(tokenizer_dir)
        base = TaskContext.get().partitionId() << 33
        doc_ids, ids, held = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                tokens = np.array([*encoder.encode(text.as_py() or ""), end_id], dtype="<u4")
                doc_ids.append(doc_id)
                ids.append(tokens)
                held += len(tokens)
                if held >= block_tokens:
                    out, count = _packed(doc_ids, ids, contexts, base)
                    yield out
                    base, doc_ids, ids, held = base + count, [], [], 0
        if ids:
            yield _packed(doc_ids, ids, contexts, base)[0]

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(pack, PIECES)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every piece of the packed ``documents`` table with the crc32 of its ids."""
    pieces = pack_documents(read_table(spark, data_dir, "documents"), os.environ["TOKENIZER_DIR"])
    return pieces.withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset", "context", "step_group")
