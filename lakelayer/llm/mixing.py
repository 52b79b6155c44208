"""Mix sources to target weights by fitting each source's word budget.

A source that should give more words than it has is taken whole, and what remains
of its budget is a subset-sum problem. Documents of equal length are
interchangeable there, so the choice is made on counts of documents by length:
a proportional share of every length, then a bounded knapsack for the words that
rounding left over. A seeded hash picks which documents fill each length's count.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelayer.llm.corpus import Workspace, documents, repeat_documents, word_count

WEIGHTS = (3, 1, 2)
SHARE = 1.5
MOST_COPIES = 2
SEED = 17
#: The knapsack's budget in words, unless a single document needs more.
KNAPSACK_WORDS = 1 << 14


def source_targets(totals: DataFrame, weights: Sequence[float], share: float, most: int) -> DataFrame:
    """``totals (source, source_size)`` with each source's ``target`` number of words.

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    ``share`` times all words. A target stops at ``most`` times the source's size
    and the excess is shared again by weight. That settles at one level ``target /
    weight`` for all sources below their limit; sorted by the level at which each
    reaches its limit, running sums give it. One row per source is windowed here.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    every = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    before = by_level.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_level.rowsBetween(0, Window.unboundedFollowing)
    rows = totals.withColumn("weight", weight).withColumn("limit", F.lit(float(most)) * F.col("source_size"))
    rows = rows.withColumn("full_at", F.col("limit") / F.col("weight"))
    level = ((F.lit(float(share)) * F.sum("source_size").over(every) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(onward))
    rows = rows.withColumn("level", level)
    settled = F.max(F.when(F.col("level") < F.col("full_at"), F.col("level"))).over(every)
    target = F.least("limit", F.coalesce(settled * F.col("weight"), F.col("limit")))
    return rows.select("source", "source_size", target.alias("target"))


def fit_budget(lengths: np.ndarray, counts: np.ndarray, budget: int) -> np.ndarray:
    """How many of ``counts`` documents of each length to take for ``budget`` words in all.

    Never goes over the budget, and misses it only if no choice within the
    knapsack's reach hits it.
    """
    total = int((lengths * counts).sum())
    if budget >= total:
        return counts.copy()
    # Each length's share to the nearest document, long ones first while they fit.
    take, rest = np.zeros(len(counts), dtype=np.int64), budget
    for i in np.argsort(-lengths, kind="stable"):
        take[i] = min((2 * int(counts[i]) * budget + total) // (2 * total), rest // int(lengths[i]))
        rest -= int(take[i]) * int(lengths[i])
    for i in np.argsort(-lengths, kind="stable"):
        if rest <= KNAPSACK_WORDS:
            break
        more = min(int(counts[i] - take[i]), (rest - KNAPSACK_WORDS) // int(lengths[i]))
        take[i] += more
        rest -= more * int(lengths[i])
    # reached[s]: the first lot (a number of documents of one length) that made sum s.
    reached = np.full(rest + 1, -1, dtype=np.int64)
    reached[0] = 0
    lots: list[tuple[int, int, int]] = [(0, 0, 0)]
    for i in np.argsort(lengths, kind="stable"):
        left, lot = int(counts[i] - take[i]), 1
        while left > 0 and reached[rest] < 0 and lengths[i] <= rest:
            lot = min(lot, left)
            words = lot * int(lengths[i])
            if words <= rest:
                new = np.flatnonzero((reached[:rest + 1 - words] >= 0) & (reached[words:] < 0)) + words
                reached[new] = len(lots)
                lots.append((int(i), lot, words))
            left -= lot
            lot *= 2
    at = int(np.flatnonzero(reached >= 0)[-1])
    while at:
        i, lot, words = lots[reached[at]]
        take[i] += lot
        at -= words
    return take


def mix_sources(docs: DataFrame, work: Workspace, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                most: int = MOST_COPIES, seed: int = SEED) -> DataFrame:
    """``doc_id, text_hash, size, source_size, target, copies`` per row of ``docs (doc_id, text, source)``.

    ``size`` counts words (null text: 0). Each source's copies hold at most its
    target of words and come as near as whole documents allow; no document is
    taken more than ``most`` times. The choice depends on ids, texts and ``seed``
    only. Documents without words are never taken.
    """
    sizes = work.save(docs.select("doc_id", "source", word_count(F.col("text")).alias("size"),
                                  F.xxhash64("text").alias("text_hash")), "sizes")
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = work.save(source_targets(totals, weights, share, most), "targets").withColumnRenamed("source", "of")
    draw = F.xxhash64(F.lit(seed), "doc_id", "text_hash")
    rows = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).withColumns({
        "draw": draw, "part": F.shiftright(draw, 52)})
    # Small parts of each length's documents, so that no task orders a large group.
    parts = work.save(rows.where("size > 0").groupBy("of", "source_size", "target", "size", "part").agg(
        F.count(F.lit(1)).alias("n")), "parts")
    lengths = parts.groupBy("of", "source_size", "target", "size").agg(F.sum("n").alias("n"))

    def fit(frame: pd.DataFrame) -> pd.DataFrame:
        total, target = int(frame["source_size"].iloc[0]), float(frame["target"].iloc[0])
        whole = min(int(target // total), most)
        take = fit_budget(frame["size"].to_numpy(), frame["n"].to_numpy(), int(target - whole * total) if whole < most else 0)
        return pd.DataFrame({"of": frame["of"], "size": frame["size"], "whole": whole, "take": take})

    kind = sizes.schema["source"].dataType.simpleString()
    chosen = lengths.groupBy("of").applyInPandas(fit, f"of {kind}, size bigint, whole int, take bigint").select(
        F.col("of").alias("of_"), F.col("size").alias("size_"), "whole", "take")
    earlier = Window.partitionBy("of", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    quotas = parts.join(chosen, F.col("of").eqNullSafe(F.col("of_")) & (F.col("size") == F.col("size_"))).select(
        F.col("of").alias("of_"), F.col("size").alias("size_"), F.col("part").alias("part_"), "whole",
        F.greatest(F.lit(0), F.col("take") - F.coalesce(F.sum("n").over(earlier), F.lit(0))).alias("quota"))
    ranked = rows.join(quotas, F.col("of").eqNullSafe(F.col("of_")) & (F.col("size") == F.col("size_"))
                       & (F.col("part") == F.col("part_")), "left")
    rank = F.row_number().over(Window.partitionBy("of", "size", "part").orderBy("draw", "doc_id", "text_hash"))
    copies = F.coalesce(F.col("whole") + (rank <= F.col("quota")).cast("int"), F.lit(0))
    return ranked.select("doc_id", "text_hash", "size", "source_size", "target", copies.alias("copies"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """Words taken from each document so that sources reach their target weights."""
    mixed = mix_sources(documents(spark, root), Workspace(spark, "mix"))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).cast("bigint").alias("taken"))


def mixed_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` as the mix takes them: rows left out, taken once, or repeated."""
    mixed = mix_sources(docs, Workspace(spark, "mix"))
    return repeat_documents(docs, mixed.groupBy("doc_id", "text_hash").agg(F.sum("copies").alias("copies")))
