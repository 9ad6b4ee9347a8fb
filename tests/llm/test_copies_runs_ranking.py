"""Exact copies, repeated passages and ranked search on small made-up texts, against plain Python."""

import hashlib
import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from pangenome_spark.llm import block_search, exact_dedup, runs

SCHEMA = "doc_id long, text string, kept string, digest int, rank int"


def _rows(spark, texts):
    return spark.createDataFrame([(i, t, "clash", 1, 2) for i, t in texts], SCHEMA)


def _key(row):
    return tuple((x is not None, x) for x in row)


COPIES = [(3, "one two"), (1, "onetwo"), (2, "one  two"), (9, "\tone two "), (4, None), (5, ""), (6, " \n"), (7, "One two"), (7, "One two"),
          (None, "onetwo"), (None, "a lonely long text without an id"), (8, "x" * 100_000), (10, "x" * 50_000 + "\r" + "x" * 50_000), (11, "été !")]


def _copies(rows):
    groups = {}
    for i, text in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), i is None, i))
    want = []
    for i, text in rows:
        content = re.sub(r"[\x20\x09-\x0D]", "", text or "")
        keep = min(groups[content])[2]
        want.append((i, keep, len(groups[content]), i == keep, hashlib.sha256(content.encode()).hexdigest()))
    return sorted(want, key=_key)


@pytest.mark.parametrize("large_share", [0.001, 0.2, 2.0])
def test_exact_copies(spark, monkeypatch, large_share):
    monkeypatch.setattr(exact_dedup, "LARGE_SHARE", large_share)
    got = exact_dedup.exact_duplicates(_rows(spark, COPIES).repartition(5), salts=3)
    assert sorted(map(tuple, got.collect()), key=_key) == _copies(COPIES)


def test_texts_with_one_digest_stay_apart(spark, monkeypatch):
    monkeypatch.setattr(exact_dedup, "digest", lambda content: F.length(content).cast("string"))
    got = exact_dedup.exact_duplicates(_rows(spark, COPIES)).drop("text_sha256").collect()
    assert sorted(map(tuple, got), key=_key) == [row[:-1] for row in _copies(COPIES)]


def _runs(words, least):
    found = set()
    for q in range(1, len(words) // 2 + 1):
        i = 0
        while i + q < len(words):
            start = i
            while i + q < len(words) and words[i] == words[i + q]:
                i += 1
            length = i - start + q
            part = words[start:start + length]
            if length >= max(least, 2 * q) and not any(part[p:] == part[:-p] for p in range(1, q)):
                found.add((start, length, q))
            i += 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def test_lyndon_words_and_runs_equal_brute_force():
    rnd = random.Random(5)
    for _ in range(500):
        words = [rnd.randrange(rnd.randint(1, 4)) for _ in range(rnd.randint(0, 40))]
        longest = []
        for i in range(len(words)):
            j = i + 1
            while j < len(words) and words[j:] > words[i:]:
                j += 1
            longest.append(j - i)
        assert runs.lyndon_lengths(words) == longest
        cut = rnd.randint(0, len(words))
        texts = (np.arange(len(words)) >= cut).astype(np.int64)
        want = _runs(words[:cut], 6) + [(s + cut, n, q) for s, n, q in _runs(words[cut:], 6)]
        assert list(map(tuple, runs.find_runs(np.array(words, dtype=np.int64), texts, 6).tolist())) == want


def test_repeated_passages_are_collapsed(spark, monkeypatch):
    monkeypatch.setattr(runs, "CHUNK_WORDS", 300)
    line = "buy now and save a lot today".split()
    texts = [(1, " ".join(["intro", *line * 3, "buy", "the", "end"])), (2, "ha " * 12), (3, "ha " * 11), (4, None), (5, " \t"), (None, "no id"), (6, "Ha ha " * 6),
             (7, " ".join(f"w{k % 400}" for k in range(1000))), (7, "ha " * 12)]
    got = runs.collapse_runs(_rows(spark, texts)).collect()
    want = []
    for i, text in texts:
        words = (text or "").split()
        found = _runs(words, 12)
        dropped = {k for start, length, q in found for k in range(start + q, start + length)}
        want.append((i, found, " ".join(w for k, w in enumerate(words) if k not in dropped)))
    assert sorted(((r.doc_id, list(map(tuple, r.runs)), r.collapsed) for r in got), key=repr) == sorted(want, key=repr)
    digests = {r.doc_id: r for r in runs.run_digests(_rows(spark, texts[:5])).collect()}
    assert tuple(digests[1])[1:6] == (1, 1, 22, 7, 3142) and digests[1].runs_sha256 == hashlib.sha256(b"1,22,7\n").hexdigest()
    assert tuple(digests[4])[1:6] == (0, None, None, None, None) and digests[4].collapsed_sha256 == hashlib.sha256(b"").hexdigest()


def _ranked(docs, items, k):
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
    terms = lambda text: pattern.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    counted = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    tokens, spread = sum(sum(c.values()) for _, c in counted), Counter(t for _, c in counted for t in c)
    want = []
    for item, text in items:
        scores = []
        for i, c in counted:
            length = 75 + 25 * sum(c.values()) * len(counted) // tokens
            score = sum(math.floor(1000 * math.log((2 * len(counted) + 2) / (2 * spread[t] + 1))) * (10 ** 9 * c[t] // (1000 * c[t] + 12 * length))
                        for t in terms(text))
            if score > 0:
                scores.append((-score, i is None, i))
        want += [(item, at + 1, i, -score) for at, (score, _, i) in enumerate(sorted(scores)[:k])]
    return sorted(want, key=_key)


def test_ranking_equals_scoring_every_document(spark, monkeypatch):
    monkeypatch.setattr(block_search, "SHARD_DOCS", 16)
    monkeypatch.setattr(block_search, "BLOCK_DOCS", 3)
    rnd = random.Random(2)
    words = [f"wörd{k}" for k in range(60)] + ["The", "THE", "über", "42"]
    make = lambda n: rnd.choice([" ", "-", "\n", "_"]).join(rnd.choices(words, [1 / (k + 1) for k in range(len(words))], k=n))
    docs = [(i, make(rnd.randint(1, 50))) for i in range(300)]
    docs += [(5, docs[5][1]), (None, docs[7][1]), (301, None), (302, "... !"), (303, make(20_000))]
    items = [(k, make(12)) for k in range(15)] + [(20, None), (21, "unknown words"), (22, docs[7][1])]
    queries = spark.createDataFrame(items, "item_id long, text string")
    for at_once in (1000, 5):
        monkeypatch.setattr(block_search, "QUERIES_AT_ONCE", at_once)
        got = block_search.search_documents(_rows(spark, docs).repartition(3), queries, k=7).collect()
        assert sorted(map(tuple, got), key=_key) == _ranked(docs, items, 7)


def test_empty_tables(spark):
    none = _rows(spark, COPIES).limit(0)
    queries = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert exact_dedup.exact_duplicates(none).count() == 0
    assert runs.run_digests(none).count() == 0
    assert block_search.search_documents(none, queries).count() == 0
    assert block_search.search_documents(_rows(spark, COPIES), queries.limit(0)).count() == 0
