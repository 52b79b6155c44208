"""Mine phrases whose words keep company more often than chance, per language.

A phrase can only be frequent if all shorter ones in it are. Words are counted first,
then every pair and every three neighbours of frequent words. Longer windows of words,
padded where a piece of text ends, are made only where all three neighbours are
frequent, which leaves few of them at any corpus size. (Pairs would not do: the larger a
corpus, the more of them are frequent by chance.) Sums over the windows' prefixes give
the counts of all phrases from three words on.

Frequent words and threes are remembered as bits in tables of fixed size. A bit set by
chance costs some extra rows and never a wrong count.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayer.llm.corpus import Workspace, documents
from lakelayer.llm.hashing import ended_texts, mix, text_slices, word_hashes
from lakelayer.operators.aggregates import top_n_per_group

LONGEST = 5
LEAST_COUNT = 100
PER_LANGUAGE = 2000
#: Percentage of a phrase's count from which a longer phrase replaces it.
COVERED_PERCENT = 100
NO_LANGUAGE = "und"
#: Bits of the tables of frequent words and threes: 8 MB each, at any corpus size.
FILTER_BITS = 1 << 26
SLICE_BYTES = 1 << 22

_BREAKS = np.zeros(256, dtype=bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_GAPS = _BREAKS.copy()
_GAPS[[0x20, 0x09]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Words:
    """The words of some texts: ``distinct`` ones, each word's number there, and its piece of text."""

    def __init__(self, texts: pa.Array):
        data, _ = ended_texts(texts, "\n")
        raw = _LOWER[np.frombuffer(data, dtype=np.uint8)]
        inside = ~_GAPS[raw]
        starts = inside.copy()
        starts[1:] &= ~inside[:-1]
        self.piece = np.cumsum(_BREAKS[raw], dtype=np.int32)[starts]
        letters, at = raw[inside], np.flatnonzero(starts[inside])
        bounds = np.append(at, len(letters)).astype(np.int64)
        words = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(bounds), pa.py_buffer(letters)).dictionary_encode()
        self.distinct, self.number = words.dictionary, words.indices.to_numpy()

    def keys(self, lang: str, seed: int) -> np.ndarray:
        """A 64-bit key per distinct word of ``lang``; 0 is left free for padding."""
        own = np.frombuffer(hashlib.blake2b(f"{seed}:{lang}".encode(), digest_size=8).digest(), dtype=np.uint64)
        # A word holds no white space, so that each is one word to the hashes as well.
        return np.maximum(mix(word_hashes(self.distinct)[0] ^ own), np.uint64(1))


def _known(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    at = keys & np.uint64(8 * len(bits) - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1).astype(bool)


def _frequent_bits(keys: DataFrame, size: int) -> np.ndarray:
    """A table of ``size`` bits with those of ``keys (key)`` set."""
    at = F.col("key").bitwiseAND(F.lit(size - 1))
    rows = (keys.groupBy(F.shiftright(at, 15).alias("block"))
            .agg(F.bitmap_construct_agg(at.bitwiseAND(F.lit((1 << 15) - 1))).alias("bits")).collect())
    bits = np.zeros(max(size, 1 << 15) // 8, dtype=np.uint8)
    for row in rows:
        bits[row["block"] * 4096:(row["block"] + 1) * 4096] = np.frombuffer(row["bits"], dtype=np.uint8)
    return bits[:size // 8]


def _counted(docs: DataFrame, count_slice: Callable[[str, pa.Array], pa.Table], schema: str) -> DataFrame:
    """The rows that ``count_slice(lang, texts)`` makes of runs of texts in one language."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch.column("lang").unique():
                for part in text_slices(batch.filter(pc.equal(batch.column("lang"), lang)), limit=SLICE_BYTES):
                    yield from count_slice(lang.as_py(), part.column("text")).to_batches()

    return docs.mapInArrow(run, schema)


def _grouped(columns: dict[str, np.ndarray]) -> pa.Table:
    """Distinct rows of 64-bit ``columns`` and how often each occurs, as ``n``."""
    rows = pa.table({name: pa.array(values.view(np.int64)) for name, values in columns.items()})
    found = rows.group_by(list(columns), use_threads=False).aggregate([([], "count_all")])
    return found.rename_columns([*columns, "n"])


def count_words(docs: DataFrame, seed: int = 0) -> DataFrame:
    """``lang, word, key, n`` of every word of ``docs (lang, text)``."""

    def words(lang: str, texts: pa.Array) -> pa.Table:
        found = Words(texts)
        n = np.bincount(found.number, minlength=len(found.distinct))
        return pa.table({"lang": pa.array([lang] * len(n), pa.string()), "word": found.distinct.cast(pa.string()),
                         "key": pa.array(found.keys(lang, seed).view(np.int64)), "n": pa.array(n, pa.int64())})

    return _counted(docs, words, "lang string, word string, key bigint, n bigint").groupBy("lang", "word", "key").agg(F.sum("n").alias("n"))


def count_phrases(docs: DataFrame, words: DataFrame, work: Workspace, longest: int = LONGEST, least: int = LEAST_COUNT,
                  seed: int = 0, filter_bits: int = FILTER_BITS) -> DataFrame:
    """``lang, words, f`` of all phrases of up to ``longest`` words that occur ``least`` times; words are keys."""
    frequent = words.where(F.col("n") >= least)
    common = _frequent_bits(frequent, filter_bits)

    def neighbours(lang: str, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Each word's key, 0 for infrequent ones; where pairs and threes of frequent words start, and the threes' keys."""
        found = Words(texts)
        keys = found.keys(lang, seed)
        own = np.where(_known(common, keys), keys, np.uint64(0))[found.number]
        joined = (own[:-1] != 0) & (own[1:] != 0) & (found.piece[1:] == found.piece[:-1])
        threes = np.flatnonzero(joined[:-1] & joined[1:])
        return own, np.flatnonzero(joined), threes, mix(mix(own[threes] * _STEP + own[threes + 1]) * _STEP + own[threes + 2])

    def short(lang: str, texts: pa.Array) -> pa.Table:
        own, pairs, threes, keys = neighbours(lang, texts)
        # 0 is the key of no word, so that threes stay apart from pairs.
        return pa.concat_tables([_grouped({"w0": own[pairs], "w1": own[pairs + 1]}),
                                 _grouped({"w0": np.zeros_like(keys), "w1": keys})])

    found = _counted(docs, short, "w0 bigint, w1 bigint, n bigint").groupBy("w0", "w1").agg(F.sum("n").alias("f"))
    found = work.save(found.where(F.col("f") >= least), "short")
    common_threes = _frequent_bits(found.where("w0 = 0").select(F.col("w1").alias("key")), filter_bits)
    leads = [f"w{i}" for i in range(longest)]

    def windows(lang: str, texts: pa.Array) -> pa.Table:
        own, _, threes, keys = neighbours(lang, texts)
        linked = np.zeros(len(own), dtype=bool)
        linked[threes] = _known(common_threes, keys)
        start = np.flatnonzero(linked)
        columns, goes_on = {lead: own[start + i] for i, lead in enumerate(leads[:3])}, True
        for i, lead in enumerate(leads[3:], 3):
            # A word belongs to the window if the three that end with it are frequent, and all before.
            goes_on &= linked[np.minimum(start + i - 2, len(own) - 1)]
            columns[lead] = np.where(goes_on, own[np.minimum(start + i, len(own) - 1)], np.uint64(0))
        return _grouped(columns)

    phrases = found.where("w0 != 0").select(F.array("w0", "w1").alias("words"), "f")
    if longest > 2:
        counts = _counted(docs, windows, f"{', '.join(f'{c} bigint' for c in leads)}, n bigint").rollup(*leads).agg(F.sum("n").alias("f"))
        # A prefix that ends in padding is a shorter phrase, counted with its own length.
        counts = counts.where((F.coalesce(*leads[::-1]) != 0) & F.col("w2").isNotNull() & (F.col("f") >= least))
        phrases = phrases.union(counts.select(F.array_compact(F.array(*leads)), "f"))
    # No two words share a key, whatever their languages.
    phrases = phrases.join(frequent.select("lang", "key"), F.col("words")[0] == F.col("key")).select("lang", "words", "f")
    return phrases.union(frequent.select("lang", F.array("key"), "n"))


def _part(start: Column | int, length: Column | int) -> Column:
    as_column = lambda x: F.lit(x) if isinstance(x, int) else x
    return F.slice("words", as_column(start), as_column(length))


def collocations(docs: DataFrame, work: Workspace, longest: int = LONGEST, least: int = LEAST_COUNT,
                 per_language: int = PER_LANGUAGE, covered_percent: int = COVERED_PERCENT,
                 filter_bits: int = FILTER_BITS) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's best phrases of 2 to ``longest`` words.

    ``a`` is how often a phrase occurs, at least ``least`` times; ``n`` counts the
    language's words. Cut in two parts that occur ``l`` and ``r`` times, a phrase scores
    ``1000 * a * n / (l * r)``, rounded down; its weakest cut counts, of equal ones the
    first. A phrase goes when a longer one holds it and occurs ``covered_percent`` % as
    often. Null texts are empty, and a null language is ``und``. Repeated rows count
    again. Languages without frequent phrases give no rows.
    """
    docs = docs.select(F.coalesce("lang", F.lit(NO_LANGUAGE)).alias("lang"), "text")
    for seed in count():
        words = work.save(count_words(docs, seed), "words")
        # Keys stand for words from here on, so no two words may share one.
        if words.groupBy("key").count().where("count > 1").isEmpty():
            break
    phrases = work.save(count_phrases(docs, words, work, longest, least, seed, filter_bits), "phrases")
    size = F.size("words")

    longer = phrases.where(size > 2)
    covers = (longer.select("lang", _part(1, size - 1).alias("words"), "f").union(longer.select("lang", _part(2, size - 1), "f"))
              .groupBy("lang", "words").agg(F.max("f").alias("longer")))
    kept = (phrases.where(size > 1).join(covers, ["lang", "words"], "left")
            .where(F.col("longer").isNull() | (100 * F.col("longer") < covered_percent * F.col("f"))).drop("longer"))

    cut = F.col("cut")
    cuts = kept.withColumn("cut", F.explode(F.sequence(F.lit(1), size - 1)))
    cuts = cuts.select("lang", "words", F.col("f").alias("a"), "cut", _part(1, cut).alias("first"), _part(cut + 1, size - cut).alias("rest"))
    cuts = (cuts.join(phrases.toDF("lang", "first", "l"), ["lang", "first"]).join(phrases.toDF("lang", "rest", "r"), ["lang", "rest"])
            .join(words.groupBy("lang").agg(F.sum("n").alias("n")), "lang"))
    wide = {c: f"cast({c} as decimal(19,0))" for c in "alrn"}
    score = F.expr(f"(1000BD * {wide['a']} * {wide['n']}) div ({wide['l']} * {wide['r']})")
    scored = cuts.groupBy("lang", "words", "a", "n").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))

    spelled = (scored.select("*", F.posexplode("words").alias("place", "key")).join(words.select("lang", "key", "word"), ["lang", "key"])
               .groupBy("lang", "words", "a", "n", "weakest").agg(F.sort_array(F.collect_list(F.struct("place", "word"))).alias("spelling")))
    spelled = spelled.select("lang", F.array_join("spelling.word", " ").alias("phrase"), "a", "weakest.l", "weakest.r", "n", "weakest.score")
    best = top_n_per_group(spelled, ["lang"], [F.desc("score"), F.desc("a"), F.asc("phrase")], per_language, "rank", salt_on=["phrase"])
    return best.select("lang", F.col("rank").cast("bigint"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, root: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(documents(spark, root), Workspace(spark, "phrases"))
