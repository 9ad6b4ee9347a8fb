"""Finds passages that repeat back to back in a text (runs) and collapses them to one copy.

A run is a longest stretch of consecutive words with a smallest period ``q`` (words ``q`` apart are equal) of
at least two periods and ``min_length`` words.

Every run holds a Lyndon word of its period's length, under the order of words or under the reverse order, and
no longer Lyndon word starts at the same place. The first phase of Baier's suffix sorter gives exactly these
longest Lyndon words: it keeps suffixes in groups and takes the groups from the highest down; each suffix in
a group lengthens the one before it that is still waiting, which moves to a new group. Every Lyndon word is then
extended to both sides by the longest common extension of its two ends, and is a run if two periods fit.

Only stretches of a text whose word groups occur again in the same text can hold a run, so the rest is left
out before sorting. That loses nothing: every word of a run lies in a group of ``min_length / 2`` words that the run
repeats.

Null and blank texts have no words and no runs. Rows without an id, repeated rows and other columns are
treated like any row; an empty table gives an empty result. A task holds about 250 bytes for each word of the
repeated stretches of the texts it works on together, so a single text must fit in that.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pangenome_spark.llm.words import mix

MIN_LENGTH = 12
#: Words worked on together.
CHUNK_WORDS = 1 << 19
_SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lyndon_lengths(codes: list[int]) -> list[int]:
    """The length of the longest Lyndon word that starts at each position of ``codes``."""
    n = len(codes)
    members: list[list[int]] = []
    group_of = [0] * n
    numbers = {code: g for g, code in enumerate(sorted(set(codes)))}
    members = [[] for _ in numbers]
    for i, code in enumerate(codes):
        g = group_of[i] = numbers[code]
        members[g].append(i)
    below = list(range(-1, len(members) - 1))
    above = list(range(1, len(members) + 1))
    # positions still waiting form a linked list; index -1 stands for both of its ends
    left, right = list(range(-1, n)), [*range(1, n), -1, 0]
    length = [1] * n
    group = len(members) - 1
    while group >= 0:
        extended: dict[int, int] = {}
        size = 0
        for i in members[group]:
            if group_of[i] == group:
                size = length[i]
                before, after = left[i], right[i]
                right[before], left[after] = after, before
                if before >= 0:
                    extended[before] = extended.get(before, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for i, times in extended.items():
            length[i] += times * size
            moved.setdefault((times, group_of[i]), []).append(i)
        # the more often a suffix was lengthened, the higher its new group; all stand right above the old one
        for times, old in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            new = len(members)
            members.append(moved[times, old])
            for i in members[new]:
                group_of[i] = new
            nearest = above[old]
            above.append(nearest)
            below.append(old)
            above[old] = new
            below[nearest] = new
        group = below[group]
    return length


class Extensions:
    """Longest common extensions between positions of a sequence, from names of its stretches of 1, 2, 4, ... items."""

    def __init__(self, codes: np.ndarray) -> None:
        self.names = [codes]
        width = 1
        while 2 * width <= len(codes):
            last = self.names[-1].astype(np.int64)
            pairs = (last[:-width] << 32) | last[width:]
            distinct, names = np.unique(pairs, return_inverse=True)
            if len(distinct) == len(pairs):
                break
            self.names.append(names.astype(np.int32))
            width *= 2

    def after(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many items from ``a`` on equal those from ``b`` on, where ``a < b``."""
        found = np.zeros(len(a), dtype=np.int64)
        for k in range(len(self.names) - 1, -1, -1):
            names = self.names[k]
            x, y = a + found, b + found
            fits = y < len(names)
            found[fits] += (names[x[fits]] == names[y[fits]]).astype(np.int64) << k
        return found

    def before(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """How many items before ``a`` equal those before ``b``, where ``a < b``."""
        found = np.zeros(len(a), dtype=np.int64)
        for k in range(len(self.names) - 1, -1, -1):
            names = self.names[k]
            x, y = a - found - (1 << k), b - found - (1 << k)
            fits = x >= 0
            found[fits] += (names[x[fits]] == names[y[fits]]).astype(np.int64) << k
        return found


def repeated_stretches(codes: np.ndarray, texts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches covered by groups of ``width`` items that occur again in the same text."""
    if len(codes) < width:
        return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
    last = len(codes) - width + 1
    groups = texts[:last].astype(np.uint64)
    for k in range(width):
        groups = mix(groups + codes[k:last + k].astype(np.uint64))
    inside = np.flatnonzero(texts[:last] == texts[width - 1:])
    order = inside[np.argsort(groups[inside], kind="stable")]
    same = groups[order[1:]] == groups[order[:-1]]
    covered = np.zeros(len(codes) + 1, dtype=np.int64)
    again = np.zeros(len(codes), dtype=bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    np.add.at(covered, np.flatnonzero(again), 1)
    np.subtract.at(covered, np.flatnonzero(again) + width, 1)
    inside = np.concatenate(([False], np.cumsum(covered[:-1]) > 0, [False]))
    edges = np.diff(inside.astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    # a stretch that reaches over the end of a text is cut there
    cuts = np.flatnonzero(np.diff(texts)) + 1
    cuts = cuts[inside[cuts] & inside[cuts + 1]]
    return np.sort(np.concatenate((starts, cuts))), np.sort(np.concatenate((ends, cuts)))


def find_runs(codes: np.ndarray, texts: np.ndarray, min_length: int = MIN_LENGTH) -> np.ndarray:
    """Start, length and period of every run of ``codes``, by start, then period. ``texts`` numbers the text of each item; no run
    reaches from one text into the next."""
    starts, ends = repeated_stretches(codes, texts, min_length // 2)
    if len(starts) == 0:
        return np.empty((0, 3), dtype=np.int64)
    # the stretches one after another, each behind an item that occurs nowhere else
    parts, positions = [], []
    for k, (start, end) in enumerate(zip(starts.tolist(), ends.tolist(), strict=True)):
        parts.append(np.concatenate(([-1 - k], codes[start:end])))
        positions.append(np.arange(start - 1, end))
    joined, position = np.concatenate(parts), np.concatenate(positions)
    names = np.unique(joined, return_inverse=True)[1].astype(np.int32)
    sizes = [np.concatenate([[1, *lyndon_lengths((sign * part[1:]).tolist())] for part in parts]) for sign in (1, -1)]
    at = np.tile(np.arange(len(joined)), 2)
    period = np.concatenate(sizes)
    real = (joined[at] >= 0) & (at + period < len(joined))
    at, period = at[real], period[real]
    extensions = Extensions(names)
    back = extensions.before(at, at + period)
    length = back + period + extensions.after(at, at + period)
    found = np.stack((position[at - back], length, period), axis=1)[length >= np.maximum(min_length, 2 * period)]
    return np.unique(found[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def _describe(texts: list[str | None], min_length: int) -> Iterator[tuple[list[tuple[int, int, int]], str]]:
    """The runs and the collapsed form of each text."""
    held: list[list[bytes]] = []
    size = 0

    def flush() -> Iterator[tuple[list[tuple[int, int, int]], str]]:
        codes = []
        for words in held:
            numbers: dict[bytes, int] = {}
            codes.append(np.array([numbers.setdefault(word, len(numbers)) for word in words], dtype=np.int64))
        first = np.concatenate(([0], np.cumsum([len(words) for words in held]))).astype(np.int64)
        runs = find_runs(np.concatenate(codes), np.repeat(np.arange(len(held)), np.diff(first)), min_length)
        bounds = np.searchsorted(runs[:, 0], first)
        for k, words in enumerate(held):
            own = runs[bounds[k]:bounds[k + 1]] - [first[k], 0, 0]
            if len(own):
                repeats = np.zeros(len(words) + 1, dtype=np.int64)
                np.add.at(repeats, own[:, 0] + own[:, 2], 1)
                np.subtract.at(repeats, own[:, 0] + own[:, 1], 1)
                words = [words[i] for i in np.flatnonzero(np.cumsum(repeats[:-1]) == 0)]
            yield list(map(tuple, own.tolist())), b" ".join(words).decode("utf-8", "surrogatepass")

    for text in texts:
        words = (text or "").encode("utf-8", "surrogatepass").split()
        if held and size + len(words) > CHUNK_WORDS:
            yield from flush()
            held, size = [], 0
        held.append(words)
        size += len(words)
    if held:
        yield from flush()


def collapse_runs(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """doc_id, runs (start, length and period in words, by start, then period), and collapsed: the text's words
    without those that a run repeats, joined by single spaces."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs, collapsed = [], []
            for own, text in _describe(batch.column(1).to_pylist(), min_length):
                runs.append([dict(zip(("start", "length", "period"), run, strict=True)) for run in own])
                collapsed.append(text)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(runs, pa.list_(_RUN)), pa.array(collapsed, pa.string())],
                                             names=["doc_id", "runs", "collapsed"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(describe, _SCHEMA)


def run_digests(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """doc_id, n_runs, the longest run (start, length, period, exponent_milli; nulls without one), and digests of the list of runs
    and of the collapsed text."""
    found = collapse_runs(docs, min_length)
    # the longest run; of equal ones the first, then that of the shortest period
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.array_join(F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"),
                                                                             r["period"].cast("string")), F.lit("\n"))), "")
    d = found.select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"), F.sha2(lines, 256).alias("runs_sha256"),
                     F.sha2("collapsed", 256).alias("collapsed_sha256"))
    start, length, period = (-F.col("longest.start"), F.col("longest.length"), -F.col("longest.period"))
    return d.select("doc_id", "n_runs", start.alias("start"), length.alias("length"), period.alias("period"),
                    F.floor(1000 * length / period).alias("exponent_milli"), "runs_sha256", "collapsed_sha256")
