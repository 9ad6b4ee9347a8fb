"""Encodes texts with a word-level BPE vocabulary by a table of distinct words, and decodes them again.

The vocabulary's tokenizer drops white space and never merges across it, nor between letters and
punctuation. So texts are split there, every distinct word is encoded once, and its ids are joined back
to each position where it stands. A worker keeps the table of the words it has met: a table of the whole corpus
would have to be joined with every word position, which moves many times the size of the texts. The
table holds at most ``TABLE_WORDS`` words at a time; a word seen again later is encoded again. A long text is
encoded in pieces, so it may have any number of distinct words.

Decoding looks up each id's piece and joins the pieces with spaces, as the tokenizer does without a decoder.

Null and empty texts have no ids and decode to an empty text. A text that contains a special token's
string is encoded whole. Repeated rows get equal results, other columns are ignored, and an empty table
gives an empty result.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pangenome_spark.llm.words import CHUNK_BYTES, code_words
from pangenome_spark.sources.tables import read_table

#: More than the distinct words of two chunks of text, the most that is encoded together.
TABLE_WORDS = 1 << 21
#: Documents encoded or decoded together.
SLICE_ROWS = 500
VOCABULARY = "word_bpe_49k.json"
_SPECIAL = re.compile(r"oftext\|>", re.IGNORECASE)
#: Ends where one word ends and another may start: after white space, or between a letter and punctuation.
_BREAK = re.compile(rb"[\t-\r ]|[A-Za-z](?=[!-&(-/:-@[-`{-~])|[!-&(-/:-@[-`{-~](?=[A-Za-z])")


def load_tokenizer(tokenizer_dir: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, VOCABULARY))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _pieces(data: bytes) -> Iterator[bytes]:
    """Pieces of one chunk and the rest of its last word."""
    at = 0
    while at < len(data):
        found = _BREAK.search(data, at + CHUNK_BYTES - 1)
        end = found.end() if found else len(data)
        yield data[at:end]
        at = end


class WordTable:
    """Ids of distinct words, found by the words' hashes."""

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.ends = np.array([tokenizer.id_to_token(k).endswith("</w>") for k in range(tokenizer.get_vocab_size())])
        self.clear()

    def clear(self) -> None:
        self.keys, self.rows = np.zeros(2 * TABLE_WORDS, dtype=np.uint64), np.zeros(2 * TABLE_WORDS, dtype=np.int32)
        self.starts, self.words = np.zeros(TABLE_WORDS + 1, dtype=np.int64), 0
        self.ids = np.empty(0, dtype=np.uint32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, or -1. Words stand in the first free place from the one that their hash names."""
        out, at = np.full(len(hashes), -1, dtype=np.int64), (hashes % np.uint64(len(self.keys))).astype(np.int64)
        left = np.arange(len(hashes))
        while len(left):
            found = self.keys[at]
            hit = found == hashes[left]
            out[left[hit]] = self.rows[at[hit]]
            on = ~hit & (found != 0)
            left, at = left[on], (at[on] + 1) % len(self.keys)
        return out

    def learn(self, hashes: np.ndarray, words: list[str]) -> None:
        """Adds new distinct words, encoded together."""
        ids, sizes = self._encode_words(words)
        rows = np.arange(self.words, self.words + len(words), dtype=np.int32)
        self.starts[rows + 1] = len(self.ids) + np.cumsum(sizes)
        self.ids, self.words = np.concatenate((self.ids, ids)), self.words + len(words)
        at = (hashes % np.uint64(len(self.keys))).astype(np.int64)
        while len(at):
            free = self.keys[at] == 0
            self.keys[at[free]] = hashes[free]  # of several words for one place the last stays, the others move on
            own = self.keys[at] == hashes
            self.rows[at[own]] = rows[own]
            at, hashes, rows = (at[~own] + 1) % len(self.keys), hashes[~own], rows[~own]

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words, and how many each has."""
        if all(map(str.isalpha, words)):
            # one text is cheaper than many words, and words of letters end where an end-of-word piece stands
            ids = np.array(self.tokenizer.encode(" ".join(words), add_special_tokens=False).ids, dtype=np.uint32)
            ends = np.flatnonzero(self.ends[ids]) + 1
            if len(ends) == len(words):
                return ids, np.diff(ends, prepend=0)
        found = self.tokenizer.encode(words, is_pretokenized=True, add_special_tokens=False)
        return np.array(found.ids, dtype=np.uint32), np.bincount(np.array(found.word_ids, dtype=np.int64), minlength=len(words))

    def number(self, data: bytes, hashes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The table's number of every word of ``data``; unknown words are learned first."""
        found = self.find(hashes)
        if (found >= 0).all():
            return found
        missing = np.flatnonzero(found < 0)
        new, first = np.unique(hashes[missing], return_index=True)
        if self.words + len(new) > TABLE_WORDS:
            self.clear()
            missing = np.arange(len(hashes))
            new, first = np.unique(hashes, return_index=True)
        words = [data[starts[k]:ends[k]].decode() for k in missing[first]]
        letters = np.array([word.isalpha() for word in words])
        for kind in (letters, ~letters):
            if kind.any():
                self.learn(new[kind], [word for word, own in zip(words, kind, strict=True) if own])
        return self.find(hashes)

    def encode(self, texts: list[str | None]) -> Iterator[np.ndarray]:
        """The ids of each text, in order."""
        held: list[bytes] = []
        size = 0
        for text in texts:
            data, whole = (text or "").encode(), _SPECIAL.search(text or "")
            alone = whole or len(data) > CHUNK_BYTES
            if not alone:
                held.append(data)
                size += len(data)
            if alone or size > CHUNK_BYTES:
                yield from self._joined(held)
                held, size = [], 0
            if whole:
                yield np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype=np.uint32)
            elif alone:
                yield np.concatenate([ids for piece in _pieces(data) for ids in self._joined([piece])])
        yield from self._joined(held)

    def _joined(self, texts: list[bytes]) -> Iterator[np.ndarray]:
        if not texts:
            return
        data = b"\n".join(texts)
        hashes, starts, ends = code_words(data)
        row = self.number(data, hashes, starts, ends)
        sizes = self.starts[row + 1] - self.starts[row]
        before = np.concatenate(([0], np.cumsum(sizes)))
        # position k of a word's ids in the output is read from position k of its ids in the table
        ids = self.ids[np.arange(before[-1]) + np.repeat(self.starts[row] - before[:-1], sizes)]
        bounds = np.searchsorted(starts, np.cumsum([len(x) + 1 for x in texts])[:-1])
        yield from np.split(ids, before[bounds])


@functools.cache
def word_table(tokenizer_dir: str) -> WordTable:
    """The table that a worker process keeps for all its tasks."""
    return WordTable(load_tokenizer(tokenizer_dir))


def encode_texts(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """doc_id and the text's ids."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = word_table(tokenizer_dir)
        for batch in batches:
            for part in (batch.slice(k, SLICE_ROWS) for k in range(0, batch.num_rows, SLICE_ROWS)):
                ids = pa.array([x.view(np.int32) for x in table.encode(part.column(1).to_pylist())], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([part.column(0), ids], names=["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(encode, "doc_id long, ids array<int>")


def decode_ids(encoded: DataFrame, tokenizer_dir: str) -> DataFrame:
    """doc_id, ids, and the text that the ids stand for."""

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_dir)
        piece = [tokenizer.id_to_token(k) for k in range(tokenizer.get_vocab_size())].__getitem__
        for batch in batches:
            for part in (batch.slice(k, SLICE_ROWS) for k in range(0, batch.num_rows, SLICE_ROWS)):
                texts = pa.array([" ".join(map(piece, ids.values.to_numpy().tolist())) for ids in part.column(1)], pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=["doc_id", "ids", "text"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids array<int>, text string")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of the ids and of the decoded text of every document."""
    folder = os.environ["TOKENIZER_DIR"]
    decoded = decode_ids(encode_texts(read_table(spark, data_dir, "documents"), folder), folder)
    return decoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))
