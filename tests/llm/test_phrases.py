"""Phrase mining against a version that counts every run of words."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from random import Random

from lakelayer.llm import phrases
from lakelayer.llm.corpus import Workspace

SMALL = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def _plain(docs, longest, least, most, covered):
    counts, total = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(SMALL)):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            counts[lang].update(tuple(words[i:i + k]) for k in range(1, longest + 1) for i in range(len(words) - k + 1))
    out = []
    for lang, f in counts.items():
        found = {g: a for g, a in f.items() if len(g) > 1 and a >= least}
        held = {g[i:i + k] for g, a in found.items() for k in range(2, len(g)) for i in range(len(g) - k + 1)
                if 100 * a >= covered * found[g[i:i + k]]}
        rows = []
        for g in found.keys() - held:
            a = found[g]
            score, _, l, r = min((1000 * a * total[lang] // (f[g[:k]] * f[g[k:]]), k, f[g[:k]], f[g[k:]]) for k in range(1, len(g)))
            rows.append((-score, -a, " ".join(g).encode(), l, r))
        out += [(lang, i, g.decode(), -a, l, r, total[lang], -s) for i, (s, a, g, l, r) in enumerate(sorted(rows)[:most], 1)]
    return sorted(out)


def _docs():
    random = Random(5)
    words = ["new", "york", "City", "the", "of", "a", "été", "café", "x-y", " ", "b2"]
    text = lambda n: "".join(random.choice(words) + random.choice([" ", " ", " ", "\t", "  ", ", ", ".", "\n", "\r\n"]) for _ in range(n))
    docs = [(random.choice(["en", "fr", None, "und", ""]), text(random.randint(0, 60)) + random.choice(["", "New York City. ", "of the café"]))
            for _ in range(300)]
    return docs + [("en", None), ("xx", ""), ("en", text(20_000)), *[("en", "same row again and again")] * 12]


def test_collocations_equal_a_plain_version(spark):
    docs = _docs()
    table = spark.createDataFrame(docs, "lang string, text string").repartition(3)
    for longest, least, most, covered in [(5, 10, 2000, 100), (3, 4, 7, 60)]:
        # A small table of bits lets infrequent pairs through, which must change nothing.
        found = phrases.collocations(table, Workspace(spark, "t"), longest, least, most, covered, filter_bits=1 << 8)
        assert sorted(map(tuple, found.collect())) == _plain(docs, longest, least, most, covered)


def test_counted_rows_grow_with_the_texts(spark, monkeypatch):
    """Pairs that become frequent by chance in a larger corpus must not add windows of their own."""
    counted, made = phrases._counted, []

    def noted(*args):
        rows = counted(*args)
        made.append(rows.count())
        return rows

    monkeypatch.setattr(phrases, "_counted", noted)
    random = Random(3)
    for n in (3_000, 15_000):
        docs = spark.createDataFrame([("en", " ".join(f"w{random.randrange(30)}" for _ in range(n)))], "lang string, text string")
        phrases.collocations(docs, Workspace(spark, "t"), least=8).collect()
    passes = len(made) // 2
    assert all(large <= 6 * small for small, large in zip(made[:passes], made[passes:]))


def test_no_documents(spark):
    none = spark.createDataFrame([], "lang string, text string")
    assert phrases.collocations(none, Workspace(spark, "t")).count() == 0
