"""Importance resampling against a plain version of the same rules."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np

from lakelayer.llm import importance
from lakelayer.llm.corpus import Workspace

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
BUCKETS = 500

DOCS = [
    (1, None), (2, ""), (3, "one two three"), (4, "The cat, THE cat; the-cat ÉTÉ été 42x " * 6),
    (5, "red green blue " * 900), (6, "日本語 text \U0001f600 end " * 8), (7, "x" * 5000 + " y"),
    (8, "benchmark words about the cat " * 7), (9, "benchmark words about the cat " * 7), (10, " ...!?\t\n "),
    *((i, f"row {i} has its own words w{i % 13} w{i % 7} and more of them so that it is long enough to be drawn at all by w{i}")
      for i in range(11, 60)),
]
TARGET = [(0, "words about the cat"), (1, None), (2, "The cat has words")]


def _features(text):
    words = WORD.findall((text or "").translate(SMALL))
    return [zlib.crc32(f.encode()) % BUCKETS for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]], len(words)


def _plain(docs, target, percent, least_words):
    found = {i: _features(t) for i, t in docs}
    source = Counter(b for i, _ in docs for b in found[i][0])
    wanted = Counter(b for _, t in target for b in _features(t)[0])
    n, m = source.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (n + BUCKETS) / ((source[b] + 1) * (m + BUCKETS)))) for b in range(BUCKETS)]
    out = {}
    for i, _ in docs:
        buckets, words = found[i]
        weight = sum(gain[b] for b in buckets) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [words, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2 ** 32))), None]
    order = sorted((i for i in out if out[i][0] >= least_words), key=lambda i: (-out[i][3], i))
    for rank, i in enumerate(order[:len(order) * percent // 100], 1):
        out[i][4] = rank
    return out


def test_resampling_equals_a_plain_version(spark):
    docs = spark.createDataFrame(DOCS, "doc_id long, text string").repartition(3)
    target = spark.createDataFrame(TARGET, "item_id long, text string")
    found = importance.importance_resample(docs, target, Workspace(spark, "t"), percent=40, buckets=BUCKETS)
    got = {r["doc_id"]: [r["n_words"], r["n_features"], r["weight"], r["score"], r["rank"]] for r in found.collect()}
    assert got == _plain(DOCS, TARGET, 40, 20)
    drawn = importance.drawn_documents(docs, found)
    assert drawn.columns == docs.columns and drawn.count() == sum(v[4] is not None for v in got.values())


def test_empty_tables(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert importance.importance_resample(none, none, Workspace(spark, "t")).count() == 0


def test_joined_checksums_and_a_small_dictionary():
    parts = [(b"ab", b" c"), (b"", b"x"), (b"long" * 99, b" " + b"z" * 70_000)]
    crc = lambda side: np.array([zlib.crc32(p[side]) for p in parts], dtype=np.uint32)
    joined = importance.joined_crc(crc(0), crc(1), np.array([len(b) for _, b in parts]))
    assert joined.tolist() == [zlib.crc32(a + b) for a, b in parts]
    # Words that the automaton lacks get the same payloads as those it holds.
    texts = [b" a bb a ccc  a ", b" bb dd a bb ", b" zz yy xx "]
    small, large = importance.WordDictionary(1), importance.WordDictionary()
    for text in texts + texts:
        (ends, one), (same_ends, other) = small.scan(text), large.scan(text)
        assert ends.tolist() == same_ends.tolist()
        assert [x.tolist() for x in one] == [x.tolist() for x in other]
        assert one[0].tolist() == [zlib.crc32(w) for w in text.split()]
