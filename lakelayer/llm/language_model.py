"""A maximum-entropy language model, trained and applied by Spark tasks.

Words are dealt into classes by their hash, and a word's probability has two factors:
its class given the words before it, and its share of the words of that class. The
class is found bit by bit. Each bit is a maximum-entropy model over four features: the
previous word, and that word together with the second, the third, and both before it,
each with the bits found so far. The second factor comes from exact word counts.

Every feature holds the previous word, so words are dealt out by it, and a weight
is learned in one task from all that the training texts say about it. Weights never
travel, and there are as many as there are distinct features. Words after a very
frequent word are dealt out by the longer contexts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayer.llm.corpus import Workspace, documents
from lakelayer.llm.hashing import mix, text_slices, word_hashes

#: Words fall into two to the power of so many classes.
CLASS_BITS = 8
CLASSES = 1 << CLASS_BITS
#: How many words' worth of trust a feature puts in what is known without it.
PRIOR_WORDS = 4.0
#: Words that one task learns from at a time, and those after one context among them.
SHARD_WORDS = 1 << 19
CONTEXT_WORDS = 1 << 17
#: Texts that share one numbering; a text's number and whether it is held out fit 16 bits.
NUMBERED_TEXTS = 1 << 15
#: Frequent contexts are found on one in so many words.
SAMPLED = 509
#: The most frequent words' counts go to every task; other words meet theirs in a join.
FREQUENT_WORDS = 1 << 18
SMOOTHING = 0.1
END, BEGIN = np.uint64(1), np.uint64(2)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with one end token after each text, and the texts' offsets."""
    words, offsets = word_hashes(texts)
    return np.insert(words, offsets[1:], END), offsets + np.arange(len(offsets))


def _buckets(tokens: np.ndarray) -> np.ndarray:
    return (mix(tokens) >> np.uint64(40)).astype(np.int64) % CLASSES


def _before(tokens: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """32-bit hashes (tokens x 3) of the words before each token, the nearest first."""
    short = (tokens >> np.uint64(32)).astype(np.uint32)
    place = np.arange(len(tokens)) - np.repeat(offsets[:-1], np.diff(offsets))
    return np.stack([np.where(place >= k, np.roll(short, k), np.uint32(BEGIN)) for k in (1, 2, 3)], axis=1)


def _contexts(before: np.ndarray) -> list[np.ndarray]:
    """Hashes of the last word, the last two and the last three."""
    one, two, three = before.T.astype(np.uint64)
    pair = mix((one << np.uint64(32)) + two)
    return [mix(one), pair, mix(pair + three)]


def _features(before: np.ndarray) -> list[np.ndarray]:
    one, pair, triple = _contexts(before)
    return [one, pair, mix(one + before[:, 2]), triple]


def _shards(before: np.ndarray, frequent: np.ndarray, parts: np.ndarray, shards: int) -> np.ndarray:
    """The shard of each token; a context in the sorted ``frequent`` is spread over its ``parts``."""
    contexts = _contexts(before)
    key = contexts[0].copy()
    if len(frequent):
        for context, finer in zip(contexts, [*contexts[1:], np.arange(len(before), dtype=np.uint64)]):
            at = np.minimum(np.searchsorted(frequent, context), len(frequent) - 1)
            spread = np.flatnonzero(frequent[at] == context)
            key[spread] = mix(context[spread] + np.uint64(1) + finer[spread] % parts[at[spread]])
    return (mix(key) % np.uint64(shards)).astype(np.int64)


def _odds(expected: np.ndarray, ones: np.ndarray, n: np.ndarray, prior_words: float) -> np.ndarray:
    """What the odds of a set bit are scaled by where ``ones`` of ``n`` rows have it and ``expected`` were to.

    Observed rows count as far as they outweigh ``prior_words`` rows that fall out as expected.
    """
    least = np.float32(1e-6)
    return (n * ones / np.maximum(expected, least) + prior_words) / (n * (n - ones) / np.maximum(n - expected, least) + prior_words)


def _context_scores(before: np.ndarray, bucket: np.ndarray, training: np.ndarray, totals: np.ndarray,
                    prior_words: float = PRIOR_WORDS) -> np.ndarray:
    """log10 probability of each token's class, learned from the ``training`` tokens by iterative scaling.

    One feature at a time, for one bit after the other, the expected bits of the rows
    that agree in the feature and in the bits before are made to meet the observed ones.
    Sorted by feature and class, such rows are neighbours.
    """
    prior_words, zero = np.float32(prior_words), np.zeros(1, np.int32)
    # Nothing is certain, or later features could not speak against it.
    least = np.float32(1e-6)
    sorts = []
    for feature in _features(before):
        key = feature & ~np.uint64(CLASSES - 1) | bucket
        order = np.argsort(key).astype(np.int32)
        key = key[order]
        changes = key ^ np.concatenate((~key[:1], key[:-1]))
        first = changes >= np.uint64(CLASSES)
        alone = first & np.append(first[1:], True)
        shared = np.flatnonzero(~alone)
        single, order = np.sort(order[alone]), order[shared]
        trained = training[order]
        sorts.append((single[training[single]], order, changes[shared], trained, bucket[order], np.concatenate((zero, np.cumsum(trained, dtype=np.int32)))))
    found = np.ones(len(bucket))
    for bit in range(CLASS_BITS - 1, -1, -1):
        halves = totals.reshape(-1, 2, 1 << bit).sum(axis=2) + 1.0
        p = (halves[:, 1] / halves.sum(axis=1)).astype(np.float32)[bucket >> np.uint8(bit) >> np.uint8(1)]
        is_set = bucket >> np.uint8(bit) & np.uint8(1)
        for single, order, changes, trained, classes, count in sorts:
            # What the odds come to for a feature seen once.
            p[single] = (prior_words * p[single] + is_set[single]) / (prior_words + 1)
            ends = np.append(np.flatnonzero(changes >= np.uint64(2 << bit)), len(order))
            own = p[order]
            ones = np.concatenate((zero, np.cumsum(trained & (classes >> np.uint8(bit)), dtype=np.int32)))
            expected = np.concatenate((zero, np.cumsum(own * trained, dtype=np.float64)))
            odds = _odds(*(np.diff(sums[ends]).astype(np.float32) for sums in (expected, ones, count)), prior_words)
            scaled = own * np.repeat(odds, np.diff(ends))
            p[order] = np.clip(scaled / (scaled + 1 - own), least, 1 - least)
        found *= np.where(is_set, p, 1 - p)
    return np.log10(np.maximum(found, 1e-30))


def _word_counts(texts: DataFrame) -> DataFrame:
    """``context, word, n``: the count of every token of ``texts (text)``, and of sampled contexts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in text_slices(whole, limit=1 << 24):
                tokens, offsets = _tokens(batch.column("text"))
                start = int(mix(tokens[:1] + np.uint64(len(tokens)))[0] % np.uint64(SAMPLED))
                sample = np.concatenate(_contexts(_before(tokens, offsets)[start::SAMPLED]))
                for context, found in ((False, tokens), (True, sample)):
                    words, n = np.unique(found, return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(words), context)), pa.array(words.view(np.int64)), pa.array(n)],
                                                     names=["context", "word", "n"])

    return texts.mapInArrow(run, "context boolean, word bigint, n bigint").groupBy("context", "word").agg(F.sum("n").alias("n"))


def _packed(values: np.ndarray, cuts: np.ndarray) -> pa.Array:
    """The bytes of ``values``, one entry from each cut to the next."""
    values = np.ascontiguousarray(values)
    ends = np.append(cuts, len(values)) * (values.nbytes // max(1, len(values)))
    return pa.Array.from_buffers(pa.large_binary(), len(cuts), [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(values)]).cast(pa.binary())


#: Types of what a task returns of the words that it learned from.
_SUMS = {"text_no": np.uint16, "learned": np.float32}


def _binary(names: Iterable[str]) -> str:
    return ", ".join(f"{name} binary" for name in names)


def _learned(docs: DataFrame, contexts: tuple[np.ndarray, np.ndarray], totals: np.ndarray, shards: int) -> DataFrame:
    """``run, keys, text_no, learned``: log10 probabilities of the words' classes, summed by text, one row per run and shard.

    ``docs (row_key, held_out, text)``; ``contexts`` are the frequent ones and their parts.
    Texts are numbered within runs, so that words travel without their text's key. One
    row of each run holds the keys.
    """
    packed = {"before": np.uint32, "bucket": np.uint8, "text_no": np.uint16}

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, len(whole), NUMBERED_TEXTS):
                for batch in text_slices(whole.slice(start, NUMBERED_TEXTS)):
                    keys = batch.column("row_key").to_numpy()
                    run = np.bitwise_xor.reduce(mix(keys.view(np.uint64) + mix(np.arange(len(keys), dtype=np.uint64)))).astype(np.int64)
                    tokens, offsets = _tokens(batch.column("text"))
                    before = _before(tokens, offsets)
                    shard = _shards(before, *contexts, shards)
                    order = np.argsort(shard.astype(np.min_scalar_type(shards)), kind="stable")
                    shard = shard[order]
                    cuts = np.flatnonzero(np.diff(shard, prepend=-1))
                    held_out = batch.column("held_out").to_numpy(zero_copy_only=False)
                    text_no = np.repeat((2 * np.arange(len(keys)) + held_out).astype(np.uint16), np.diff(offsets))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(shard[cuts]), pa.array(np.full(len(cuts), run)), pa.array([keys.tobytes()] + [None] * (len(cuts) - 1), pa.binary()),
                        _packed(before[order], cuts), _packed(_buckets(tokens)[order].astype(np.uint8), cuts), _packed(text_no[order], cuts),
                    ], names=["shard", "run", "keys", *packed])

    def learn(table: pa.Table) -> pa.Table:
        # In a fixed order, sums are the same in every run.
        table = table.sort_by([("run", "ascending"), ("before", "ascending")])
        before, bucket, text_no = (np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in packed.items())
        found = _context_scores(before.reshape(-1, 3), bucket, text_no & 1 == 0, totals)
        cuts = np.cumsum([0, *pc.binary_length(table["bucket"]).to_pylist()[:-1]])
        new = np.diff(text_no.astype(np.int64), prepend=-1) != 0
        new[cuts] = True
        texts = np.flatnonzero(new)
        text_cuts = np.searchsorted(texts, cuts)
        return pa.table({"run": table["run"], "keys": table["keys"], "text_no": _packed(text_no[texts], text_cuts),
                         "learned": _packed(np.add.reduceat(found, texts).astype(np.float32), text_cuts)})

    dealt = docs.select("row_key", "held_out", "text").mapInArrow(deal, f"shard bigint, run bigint, keys binary, {_binary(packed)}")
    return dealt.groupBy("shard").applyInArrow(learn, f"run bigint, keys binary, {_binary(_SUMS)}")


def _by_text(learned: DataFrame) -> DataFrame:
    """``row_key, learned``: the sums of all shards."""

    def add_up(table: pa.Table) -> pa.Table:
        table = table.sort_by([("text_no", "ascending"), ("learned", "ascending")])
        text_no, learned = (np.frombuffer(b"".join(table[name].to_pylist()), kind) for name, kind in _SUMS.items())
        # Equal runs of texts come together; each of them has brought its keys and the same sums.
        keys = table["keys"].drop_null().to_pylist()
        row_key = np.frombuffer(keys[0], np.int64)
        return pa.table({"row_key": row_key, "learned": np.bincount(text_no >> 1, learned, len(row_key)) / len(keys)})

    texts = learned.groupBy("run").applyInArrow(add_up, "row_key bigint, learned double")
    return texts.groupBy("row_key").agg(F.avg("learned").alias("learned"))


def score_texts(docs: DataFrame, work: Workspace) -> DataFrame:
    """``doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score`` per row of ``docs (doc_id, text)``.

    Documents whose ``crc32(doc_id)`` is a multiple of 10 are held out; the others,
    null ids included, train the word counts and the model. ``base_score`` is the
    smoothed unigram log10 probability, ``score`` the model's. Null texts count as
    empty: one end token. Repeated rows give repeated rows.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0, F.lit(False))
    docs = docs.select("doc_id", "text", held_out.alias("held_out"), F.xxhash64("doc_id", "text").alias("row_key"))
    training = docs.where("not held_out")
    counted = work.save(_word_counts(training.select("text")), "counts")
    contexts = counted.where(F.col("context") & (F.col("n") * SAMPLED > CONTEXT_WORDS)).toArrow()
    counts = counted.where("not context").select("word", "n")
    frequent = counts.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).toArrow()
    order = np.argsort(frequent["word"].to_numpy())
    words, amounts = frequent["word"].to_numpy()[order], frequent["n"].to_numpy()[order].astype(np.float64)

    def by_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bucket = _buckets(batch.column("word").to_numpy().view(np.uint64))
            size = CLASSES
            yield pa.RecordBatch.from_arrays([
                pa.array(np.arange(size)), pa.array(np.bincount(bucket, minlength=size)),
                pa.array(np.bincount(bucket, batch.column("n").to_numpy(), size).astype(np.int64))], names=["bucket", "types", "n"])

    sizes = counts.mapInArrow(by_bucket, "bucket bigint, types bigint, n bigint").groupBy("bucket").agg(F.sum("types").alias("types"), F.sum("n").alias("n"))
    types, totals = np.zeros(CLASSES), np.zeros(CLASSES)
    for r in sizes.collect():
        types[r["bucket"]], totals[r["bucket"]] = r["types"], r["n"]
    shares = np.log10(totals + SMOOTHING * (types + 1))
    n_words, n_types = int(totals.sum()), int(types.sum())
    hashes = contexts["word"].to_numpy().view(np.uint64)
    order = np.argsort(hashes)
    parts = (contexts["n"].to_numpy()[order] * SAMPLED // CONTEXT_WORDS + 1).astype(np.uint64)
    learned = work.save(_by_text(_learned(docs, (hashes[order], parts), totals, 1 + n_words // SHARD_WORDS)), "learned")
    sent = docs.sparkSession.sparkContext.broadcast((words, amounts, shares))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, amounts, shares = sent.value
        for whole in batches:
            for batch in text_slices(whole):
                tokens, offsets = _tokens(batch.column("text"))
                at = np.minimum(np.searchsorted(words, tokens.view(np.int64)), max(0, len(words) - 1))
                known = words[at] == tokens.view(np.int64) if len(words) else np.zeros(len(tokens), bool)
                logs = np.where(known, np.log10(amounts[at] + SMOOTHING) if len(words) else 0, 0)
                context = -shares[_buckets(tokens)]
                rare = np.concatenate(([0], np.cumsum(~known)))[offsets]
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id"), batch.column("held_out"), batch.column("row_key"), pa.array(np.diff(offsets)),
                    pa.array(np.add.reduceat(known.astype(np.int64), offsets[:-1])), pa.array(np.add.reduceat(logs, offsets[:-1])),
                    pa.array(np.add.reduceat(context, offsets[:-1])),
                    pa.LargeListArray.from_arrays(pa.array(rare), pa.array(tokens[~known].view(np.int64))).cast(pa.list_(pa.int64())),
                ], names=["doc_id", "held_out", "row_key", "n_tokens", "known", "logs", "context", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    rows = work.save(docs.mapInArrow(run, f"doc_id {kind}, held_out boolean, row_key bigint, n_tokens bigint, known bigint, "
                                          "logs double, context double, rare array<bigint>"), "scored")
    # Each row adds its own key as a mark, so that repeated rows can share one sum.
    rare = rows.where("size(rare) > 0").select("row_key", F.explode(F.array_append("rare", F.col("row_key"))).alias("word"))
    mark = F.col("word") == F.col("row_key")
    sums = rare.join(counts, "word", "left").groupBy("row_key").agg(
        F.sum(mark.cast("int")).alias("copies"), F.sum((~mark & F.col("n").isNotNull()).cast("int")).alias("more_known"),
        F.sum(F.when(~mark, F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING))).alias("more_logs"))
    rows = rows.drop("rare").join(sums, "row_key", "left").join(learned, "row_key")
    more = lambda name: F.coalesce(F.col(name) / F.col("copies"), F.lit(0.0))
    logs = F.col("logs") + more("more_logs")
    every = float(np.log10(n_words + SMOOTHING * (n_types + 1)))
    return rows.select("doc_id", "held_out", "n_tokens", (F.col("known") + more("more_known").cast("bigint")).alias("n_known"),
                       F.lit(n_words).cast("bigint").alias("train_tokens"), (logs - F.col("n_tokens") * every).alias("base_score"),
                       (F.col("context") + F.col("learned") + logs).alias("score"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Unigram and maximum-entropy log probabilities of all documents."""
    return score_texts(documents(spark, root), Workspace(spark, "language-model"))
