"""Identifiers found by their surroundings, and long texts. All names and keys are made up for the tests."""

from __future__ import annotations

import hashlib
import time

import pytest

from lakelayer.llm import personal_data
from lakelayer.llm.corpus import Workspace


def _key(i):
    return hashlib.sha1(str(i).encode()).hexdigest()


def _found(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    return {r.doc_id: r for r in personal_data.find_personal_data(docs, Workspace(spark, "tests")).collect()}


def test_secrets_by_surroundings(spark):
    seeds = [(i, f'word{i} other{i} token = "{_key(i)}" more{i} text{i}') for i in range(40)]
    joined = [(i, f"word{i} set api_key={_key(i)}, more{i} text{i}") for i in range(50, 90)]
    held_back = "Zq8-wYtRb3_kLmPx7vNcDs"
    got = _found(spark, [
        *seeds, *joined,
        (100, f'a b token = "{held_back}" c d'),         # no hexadecimal string, so no seed
        (101, f"see commit {_key(1)} for more"),          # a digest that nothing assigns
        (102, f'first sight of unique = "{_key(2)}" here'),  # surroundings that occur once
        (103, f"again set api_key={held_back}== and more"),
        (104, ""), (105, None),
    ])
    assert all(got[i].spans == "secret:{}:{}".format(text.index(_key(i)), text.index(_key(i)) + 40) for i, text in seeds + joined)
    assert got[100].spans == f"secret:13:{13 + len(held_back)}"
    assert got[103].spans.startswith("secret:18:")
    assert [got[i].spans for i in (101, 102, 104, 105)] == [""] * 4


@pytest.mark.parametrize("word", ["user{}@example.com", "192.0.2.{} x", "key={} y"])
def test_time_follows_the_length_of_a_text(word):
    text = " ".join(word.format(i % 200) for i in range(100_000))
    start = time.process_time()
    personal_data.candidates(text, personal_data.fixed_spans(text))
    assert time.process_time() - start < 20
