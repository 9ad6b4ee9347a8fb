"""Vectorised word splitting and hashing shared by the text operators.

Texts are lower-cased on A-Z only and split at ASCII white space (space, tab, line feed, vertical
tab, form feed, carriage return). Every word becomes a 64-bit hash, so later steps compare integers
instead of strings. A null or blank text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

#: Bytes of text handled at once; bounds the temporary arrays of one task (about 60 bytes per byte of text).
CHUNK_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the whole word."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_CODE = mix(_LOWER.astype(np.uint64) + np.uint64(1))
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the multiplier and of its inverse modulo 2**64."""
    if not _POWERS or len(_POWERS["up"]) < n:
        size = max(n, CHUNK_BYTES + CHUNK_BYTES // 4)
        for name, factor in (("up", _MULTIPLIER), ("down", _INVERSE)):
            steps = np.full(size, factor, dtype=np.uint64)
            steps[0] = 1
            _POWERS[name] = np.cumprod(steps, dtype=np.uint64)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def hash_runs(codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run ``codes[start:end]``; equal runs have equal hashes wherever they stand."""
    up, down = _powers(len(codes) + 1)
    total = np.zeros(len(codes) + 1, dtype=np.uint64)
    np.cumsum(codes * up[:-1], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def word_hashes(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of UTF-8 bytes, and the position of each word's first byte."""
    raw = np.frombuffer(data, dtype=np.uint8)
    inside = np.zeros(len(raw) + 2, dtype=np.int8)
    inside[1:-1] = ~_SPACE[raw]
    edge = np.diff(inside)
    starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    return hash_runs(_BYTE_CODE[raw], starts, ends), starts


#: Kinds of bytes between which a word may be cut: 1 letter, 2 punctuation, 3 white space, 0 anything else.
_KIND = np.zeros(256, dtype=np.uint8)
_KIND[[*range(65, 91), *range(97, 123)]] = 1
_KIND[list(b'!"#$%&()*+,-./:;<=>?@[\\]^_`{|}~')] = 2
_KIND[_SPACE] = 3


def code_words(data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes, starts and ends of words that are also cut between letters and punctuation.

    Only ASCII and Latin-1 letters count as letters; other characters, digits and apostrophes stay with
    their neighbours.
    """
    raw = np.frombuffer(data, dtype=np.uint8)
    kind = np.full(len(raw) + 2, 3, dtype=np.uint8)
    kind[1:-1] = _KIND[raw]
    lead = np.flatnonzero(raw[:-1] == 0xC3)
    lead = lead[(raw[lead + 1] != 0x97) & (raw[lead + 1] != 0xB7)]
    kind[lead + 1] = kind[lead + 2] = 1
    left, right = kind[:-1], kind[1:]
    space = kind == 3
    cut = left * right == 2
    starts = np.flatnonzero(~space[1:] & (space[:-1] | cut))
    ends = np.flatnonzero(~space[:-1] & (space[1:] | cut))
    return hash_runs(_BYTE_CODE[raw], starts, ends), starts, ends


def _cut(data: bytes) -> Iterator[bytes]:
    """Pieces of about one chunk, cut at white space where there is any."""
    at = 0
    while len(data) - at > CHUNK_BYTES:
        end = max(data.rfind(b" ", at, at + CHUNK_BYTES), data.rfind(b"\n", at, at + CHUNK_BYTES))
        if end <= at:
            found = [p for p in (data.find(c, at + CHUNK_BYTES) for c in (b" ", b"\n", b"\t", b"\r", b"\v", b"\f")) if p > 0]
            end = min(found, default=len(data))
        yield data[at:end]
        at = end
    yield data[at:]


def hashed_texts(texts: list[str | None]) -> Iterator[np.ndarray]:
    """The word hashes of each text, in order; texts are handled together up to one chunk."""
    held: list[bytes] = []
    size = 0

    def flush() -> Iterator[np.ndarray]:
        if held:
            hashes, starts = word_hashes(b"\n".join(held))
            bounds = np.cumsum([len(x) + 1 for x in held])
            yield from np.split(hashes, np.searchsorted(starts, bounds[:-1]))

    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if size + len(data) > CHUNK_BYTES:
            yield from flush()
            held, size = [], 0
        if len(data) > CHUNK_BYTES:
            yield np.concatenate([word_hashes(part)[0] for part in _cut(data)])
            continue
        held.append(data)
        size += len(data) + 1
    yield from flush()


def shingle_set(words: np.ndarray, width: int = 5) -> np.ndarray:
    """Sorted distinct hashes of runs of ``width`` words; a shorter text is one run, an empty one has none."""
    if len(words) == 0:
        return np.empty(0, dtype=np.uint64)
    span = min(width, len(words))
    total = np.zeros(len(words) - span + 1, dtype=np.uint64)
    for k in range(span):
        total = total * np.uint64(_MULTIPLIER) + words[k:len(words) - span + 1 + k]
    return np.unique(mix(total + np.uint64(span)))
