"""Token counts of whole texts and of all their prefixes, from one pass.

A byte-level BPE tokenizer first cuts a text into pieces. The count of a prefix is
the running total at the piece it ends in, plus the count of that piece's own
prefix. A forward pass over each distinct piece stores the latter for every
length, so questions about truncation and budgets need no further encoding.
"""

from __future__ import annotations

import json
import os
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayer.llm.corpus import documents
from lakelayer.llm.hashing import text_slices
from lakelayer.llm.prefix_bpe import PrefixBpe

#: How byte-level tokenizers of this family cut a text.
PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Beginnings of the contractions above, which are cut otherwise while incomplete.
HALF_CONTRACTIONS = ("'r", "'v", "'l")
LIMIT = 512
KNOWN_PIECES = 1 << 18


def _byte_letters() -> dict[str, str]:
    """The printable letter that stands for each byte in the vocabulary, mapped to the byte as a character."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): chr(b) for b in plain} | {chr(256 + i): chr(b) for i, b in enumerate(others)}


class PrefixTokenCounter:
    """Token counts under the byte-level BPE tokenizer of a ``tokenizers`` JSON file."""

    def __init__(self, definition: str):
        spec = json.loads(definition)
        cut = spec["pre_tokenizer"] or {}
        if spec["normalizer"] or spec["model"]["type"] != "BPE" or cut.get("type") != "ByteLevel" or cut.get("add_prefix_space"):
            raise ValueError("only plain byte-level BPE tokenizers are supported")
        letters = str.maketrans(_byte_letters())
        pairs = [tuple(m.split(" ") if isinstance(m, str) else m) for m in spec["model"]["merges"]]
        pairs = [(a.translate(letters), b.translate(letters)) for a, b in pairs]
        halves = {a + b: (a, b) for a, b in reversed(pairs)}
        self._bpe = PrefixBpe({a + b: i for i, (a, b) in reversed([*enumerate(pairs)])}, halves.get, strict=True)
        special = [t["content"] for t in spec["added_tokens"]]
        self._special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True))) or r"(?!)")
        self._words = tuple(special)
        self._totals: dict[str, int] = dict.fromkeys(special, 1)
        self._tables: dict[str, tuple[int, ...]] = {}

    def _learn(self, pieces: set[str]) -> None:
        """Store the prefix counts of ``pieces``."""
        by_bytes = {p.encode("utf-8", "surrogatepass").decode("latin-1"): p for p in pieces if p not in self._totals}
        for raw, _, counts in self._bpe.walk(sorted(by_bytes)):
            piece = by_bytes[raw]
            self._totals[piece] = counts[-1]
            # Counts at whole characters only: a continuation byte ends none.
            self._tables[piece] = tuple(counts) if piece.isascii() else (
                0, *(n for i, n in enumerate(counts[1:], 1) if i == len(raw) or not "\x80" <= raw[i] < "\xc0"))

    def _cut(self, text: str) -> list[str]:
        """``text`` cut into pieces; special tokens are pieces of their own."""
        if not any(w in text for w in self._words):
            return PIECE.findall(text)
        found, at = [], 0
        for m in self._special.finditer(text):
            found += [*PIECE.findall(text[at:m.start()]), m[0]]
            at = m.end()
        return found + PIECE.findall(text[at:])

    def within(self, texts: list[str], limit: int) -> list[tuple[int, int]]:
        """For each text its number of tokens, and the characters in its longest prefix of at most ``limit``."""
        if len(self._totals) > KNOWN_PIECES:
            self._totals, self._tables = dict.fromkeys(self._words, 1), {}
        cut = [self._cut(text) for text in texts]
        self._learn(set().union(*cut))
        return [self._fit(text, pieces, limit) for text, pieces in zip(texts, cut)]

    def _fit(self, text: str, pieces: list[str], limit: int) -> tuple[int, int]:
        totals = [0, *accumulate(map(self._totals.__getitem__, pieces))]
        if totals[-1] <= limit:
            return totals[-1], len(text)
        # The limit falls into the piece before this one, unless white space joins up.
        k = min(bisect_right(totals, limit), len(pieces) - 1)
        start = sum(map(len, pieces[:k]))
        while True:
            for i in range(len(pieces[k]), 0, -1):
                if self._at(pieces, totals, k, i) <= limit:
                    return totals[-1], start + i
            if not k:
                return totals[-1], 0
            k -= 1
            start -= len(pieces[k])

    def _at(self, pieces: list[str], totals: list[int], k: int, i: int) -> int:
        """Tokens of the prefix that ends after ``i`` characters of piece ``k``."""
        part = pieces[k][:i]
        if k and part.isspace() and pieces[k - 1].isspace():
            part, k = pieces[k - 1] + part, k - 1  # white space at a text's end is one piece
            self._learn({part})
            return totals[k] + self._totals[part]
        if pieces[k] in self._words:
            if i == len(pieces[k]):
                return totals[k + 1]
            # The beginning of a special token is ordinary text and may join the pieces before it.
            first = k
            while first and k - first < 2 and pieces[first - 1] not in self._words:
                first -= 1
            cut = PIECE.findall("".join(pieces[first:k]) + part)
            self._learn({*cut})
            return totals[first] + sum(self._totals[p] for p in cut)
        if part in HALF_CONTRACTIONS and i < len(pieces[k]):
            return totals[k] + 2
        return totals[k] + self._tables[pieces[k]][i]


@lru_cache(maxsize=2)
def _counter(definition: str) -> PrefixTokenCounter:
    """One counter per Python worker, so that tasks share what it has learned."""
    return PrefixTokenCounter(definition)


def count_tokens(docs: DataFrame, definition: str, limit: int = LIMIT) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit, limit_chars`` per row of ``docs (doc_id, text)``.

    ``definition`` is the tokenizer file's content. ``limit_chars`` is the length of the
    longest prefix of at most ``limit`` tokens. A null text counts as empty. Repeated
    rows give repeated rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = _counter(definition)
        for whole in batches:
            for batch in text_slices(whole):
                found = counter.within([t or "" for t in batch.column("text").to_pylist()], limit)
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), batch.column("n_bytes"), pa.array([n for n, _ in found], pa.int64()),
                    pa.array([n > limit for n, _ in found], pa.bool_()), pa.array([c for _, c in found], pa.int64()),
                ], names=["doc_id", "n_bytes", "n_tokens", "over_limit", "limit_chars"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    return docs.select("doc_id", "text", size.alias("n_bytes")).mapInArrow(
        run, f"doc_id {kind}, n_bytes bigint, n_tokens bigint, over_limit boolean, limit_chars bigint")


def document_token_counts(spark: SparkSession, root: str, tokenizer: str | None = None) -> DataFrame:
    """Token counts of all documents; ``tokenizer`` defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``."""
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return count_tokens(documents(spark, root), file.read())
