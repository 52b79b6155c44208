"""Draw documents that look like a target collection, by importance resampling.

Texts are described by hashed runs of one and two words. A document weighs as much
as its features are more common in the target than in the whole corpus, and random
numbers that depend on ids only turn weights into a sample without replacement.

Words are found by an Aho-Corasick automaton whose entries are bounded by delimiters,
so that an entry matches whole words only. Each entry carries its checksum and length.
The checksum of two adjacent words follows from those payloads alone, without hashing
their text again.
"""

from __future__ import annotations

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayer.llm.corpus import Workspace, documents
from lakelayer.llm.hashing import ended_texts, text_slices

BUCKETS = 10_000
LEAST_WORDS = 20
DRAWN_PERCENT = 25
SEED = 7
#: Most entries of an automaton. Other words get their payload from their text.
DICTIONARY_WORDS = 1 << 15

#: A-Z become small letters; other ASCII characters but letters and digits become spaces.
_PLAIN = bytes(c if c > 127 else ord(chr(c).lower()) if chr(c).isalnum() else 32 for c in range(256))


def _shift_tables(bits: int = 40) -> np.ndarray:
    """Per power of two and byte of a CRC-32, what that byte becomes when as many zero bytes follow."""
    one = np.array([zlib.crc32(b"\0", 1 << i) ^ zlib.crc32(b"\0", 0) for i in range(32)], dtype=np.uint32)
    apply = lambda columns, x: np.bitwise_xor.reduce(np.where(x[..., None] >> np.arange(32, dtype=np.uint32) & 1, columns, 0), axis=-1)
    values = np.arange(256, dtype=np.uint32)[None, :] << np.array([[0], [8], [16], [24]], dtype=np.uint32)
    tables = []
    for _ in range(bits):
        tables.append(apply(one, values))
        one = apply(one, one)
    return np.array(tables, dtype=np.uint32)


_SHIFTS = _shift_tables()


def joined_crc(first: np.ndarray, second: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """CRC-32 of two byte strings put together, from their own and the second one's length."""
    out = first.copy()
    for bit in range(int(lengths.max(initial=0)).bit_length()):
        at = np.flatnonzero(lengths >> bit & 1)
        x, table = out[at], _SHIFTS[bit]
        out[at] = table[0][x & 255] ^ table[1][x >> 8 & 255] ^ table[2][x >> 16 & 255] ^ table[3][x >> 24]
    return out ^ second


class WordDictionary:
    """Finds the words of plain text and their payloads: CRC-32 alone and after a space, and length.

    The automaton holds the most frequent words of the first text. It is made anew from
    a text that it knows less than half of.
    """

    def __init__(self, size: int = DICTIONARY_WORDS):
        self.size, self.automaton = size, None

    @staticmethod
    def _payloads(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        return (np.array([zlib.crc32(w) for w in words], dtype=np.uint32),
                np.array([zlib.crc32(b" " + w) for w in words], dtype=np.uint32),
                np.array([len(w) + 1 for w in words], dtype=np.int64))

    def _learn(self, words: list[bytes]) -> None:
        known = [w for w, _ in Counter(words).most_common(self.size)]
        self.payloads = self._payloads(known)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, word in enumerate(known):
            self.automaton.add_word(f" {word.decode('latin-1')} ", i)
        self.automaton.make_automaton()

    def scan(self, text: bytes) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Where each word of ``text`` ends, and the words' payloads; spaces surround ``text``."""
        inside = np.frombuffer(text, dtype=np.uint8) != 32
        edges = np.flatnonzero(np.diff(inside))
        starts, ends = edges[::2] + 1, edges[1::2] + 1
        out = (np.zeros(len(ends), np.uint32), np.zeros(len(ends), np.uint32), np.zeros(len(ends), np.int64))
        missing = np.ones(len(ends), dtype=bool)
        if self.automaton is not None:
            found = np.fromiter(self.automaton.iter(text.decode("latin-1")), dtype=[("end", np.int64), ("word", np.int64)])
            at = np.searchsorted(ends, found["end"])
            missing[at] = False
            for values, known in zip(out, self.payloads):
                values[at] = known[found["word"]]
        at = np.flatnonzero(missing)
        words = [text[a:b] for a, b in zip(starts[at].tolist(), ends[at].tolist())]
        for values, new in zip(out, self._payloads(words)):
            values[at] = new
        if 2 * len(words) > len(ends):
            self._learn(words)
        return ends, out


def feature_buckets(texts: pa.Array, words: WordDictionary, buckets: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all features of ``texts``, the text each belongs to, and each text's number of words."""
    text, ends_of_texts = ended_texts(texts, " ")
    ends, (crc, spaced_crc, length) = words.scan(b" " + text.translate(_PLAIN))
    owner = np.searchsorted(ends_of_texts, ends)
    pairs = np.flatnonzero(owner[1:] == owner[:-1])
    both = joined_crc(crc[pairs], spaced_crc[pairs + 1], length[pairs + 1])
    found = np.concatenate([crc, both]) % np.uint32(buckets)
    return found.astype(np.int64), np.concatenate([owner, owner[pairs]]), np.bincount(owner, minlength=len(texts))


def feature_counts(docs: DataFrame, buckets: int = BUCKETS) -> list[int]:
    """How many features of all texts of ``docs (text)`` fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, total = WordDictionary(), np.zeros(buckets, dtype=np.int64)
        for whole in batches:
            for batch in text_slices(whole):
                total += np.bincount(feature_buckets(batch.column("text"), words, buckets)[0], minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(total[used], pa.int64())], names=["bucket", "n"])

    counts = [0] * buckets
    for row in docs.select("text").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row["bucket"]] = row["n"]
    return counts


def bucket_gains(source: list[int], target: list[int]) -> list[int]:
    """Per bucket, a thousand times the log ratio of its smoothed shares in target and source, floored."""
    all_source, all_target, buckets = sum(source), sum(target), len(source)
    return [math.floor(1000 * math.log((t + 1) * (all_source + buckets) / ((s + 1) * (all_target + buckets))))
            for s, t in zip(source, target)]


def importance_scores(docs: DataFrame, target: DataFrame, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """``doc_id, n_words, n_features, weight, score`` per row of ``docs (doc_id, text)``.

    ``weight`` is the floored mean gain of a text's features, 0 for a text without
    words (null texts have none). ``score`` adds Gumbel noise drawn from ``seed`` and
    doc_id, so the highest scores are a sample in proportion to the exponentials of the
    weights. Repeated rows get equal scores. Without any target text, rare features gain.
    """
    gains = np.array(bucket_gains(feature_counts(docs, buckets), feature_counts(target, buckets)), dtype=np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordDictionary()
        for whole in batches:
            for batch in text_slices(whole):
                found, owner, n_words = feature_buckets(batch.column("text"), words, buckets)
                total = np.zeros(len(batch), dtype=np.int64)
                np.add.at(total, owner, gains[found])
                n_features = np.maximum(2 * n_words - 1, 0)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *(pa.array(x, pa.int64()) for x in (n_words, n_features, total // np.maximum(n_features, 1)))],
                    names=["doc_id", "n_words", "n_features", "weight"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    weighed = docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint")
    key = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn = F.conv(F.substring(F.sha2(key, 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0))))
    return weighed.withColumn("score", F.col("weight") + noise)


def with_ranks(rows: DataFrame, order: list, work: Workspace) -> DataFrame:
    """``rows`` with ``rank`` from 1 under ``order``, without bringing them together.

    Rows are dealt out by ranges and sorted, and written with their places; a rank is
    the place within a range after the rows of all earlier ranges.
    """
    places = work.save(rows.orderBy(*order).withColumn("_place", F.monotonically_increasing_id()), "ordered")
    part = F.shiftright("_place", 33)
    before, offsets = 0, []
    for row in sorted(places.groupBy(part.alias("part")).count().collect()):
        offsets.append((row["part"], before))
        before += row["count"]
    offsets = rows.sparkSession.createDataFrame(offsets, "_part bigint, _before bigint")
    return (places.join(F.broadcast(offsets), part == F.col("_part"))
            .withColumn("rank", F.col("_before") + F.col("_place").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
            .drop("_place", "_part", "_before"))


def importance_resample(docs: DataFrame, target: DataFrame, work: Workspace, percent: int = DRAWN_PERCENT,
                        least_words: int = LEAST_WORDS, buckets: int = BUCKETS, seed: int = SEED) -> DataFrame:
    """The scores of all ``docs``, and ``rank``: a drawn document's place from 1, null for others.

    Of the documents with ``least_words`` words or more, ``percent`` % are drawn
    (rounded down): those with the highest scores, of equal ones the smallest doc_id.
    An empty table gives an empty one.
    """
    scores = work.save(importance_scores(docs, target, buckets, seed), "scores")
    long = scores.where(F.col("n_words") >= least_words)
    most = long.count() * percent // 100
    ranked = with_ranks(long, [F.desc("score"), F.asc("doc_id")], work)
    ranked = ranked.withColumn("rank", F.when(F.col("rank") <= most, F.col("rank")))
    return ranked.unionByName(scores.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("bigint")))


def drawn_documents(docs: DataFrame, ranked: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`importance_resample` drew; columns stay as they are."""
    drawn = ranked.where("rank is not null").select(F.col("doc_id").alias("_drawn"))
    return docs.join(drawn, F.col("doc_id").eqNullSafe(F.col("_drawn")), "left_semi")


def benchmark_like_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's weight against the benchmark texts, and its rank in the sample drawn by it."""
    target = spark.read.parquet(f"{root.rstrip('/')}/benchmark.parquet")
    found = importance_resample(documents(spark, root), target, Workspace(spark, "importance"))
    return found.select("doc_id", "n_features", "weight", "score", "rank", "n_words")
