"""Quality rules: text statistics, then a hashed n-gram likelihood ratio.

The ratio compares two multinomial models over hashed one- and two-token features:
one of trusted documents, one of the whole corpus. A document's score is its mean
log ratio per feature, so long and short texts share one threshold. Everything is
DataFrame expressions; the model is a fixed number of buckets, kept as a literal.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayer.llm.corpus import SPACE, documents

#: Runs of letters, digits and marks, and runs of other visible characters.
TOKEN = r"[\p{L}\p{M}\p{N}_]+|[^\p{L}\p{M}\p{N}_\s]+"
BUCKETS = 1 << 14
TRUSTED_DOCUMENTS = 20_000
SMOOTHING = 1.0
LEAST_SCORE = -0.25
SPACES = " \t\n\x0b\x0c\r"


def _total(numbers: Column, of=lambda x: x) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("bigint"), lambda total, x: total + of(x))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` (0 for null text).

    ``n_repeat_words`` counts the words inside three-word windows that occur at
    least twice in the text, the first occurrence included.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    words = F.array_remove(F.split(text, SPACE), "")
    rows = docs.withColumns({
        "word_chars": F.length(F.translate(text, SPACES, "")).cast("bigint"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("bigint"),
        "_lines": lines, "_words": F.transform(words, lambda w: F.xxhash64(w))})
    windows = F.slice(F.transform("_words", lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2))),
                      F.lit(1), F.greatest(F.size("_words") - 2, F.lit(0)))
    rows = rows.withColumns({
        "n_words": F.size("_words").cast("bigint"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint"),
        "_windows": windows, "_bits": F.length(F.bin(F.size("_words").cast("bigint")))})
    # A window's hash and its place share one number: the place takes the bits that
    # the word count needs. Equal windows then stand side by side once sorted. Most
    # texts have none and skip that.
    placed = F.when(F.size(F.array_distinct("_windows")) < F.size("_windows"), F.sort_array(
        F.transform("_windows", lambda w, i: F.call_function("shiftleft", w, F.col("_bits")).bitwiseOR(i.cast("bigint")))))
    rows = rows.withColumn("_placed", F.coalesce(placed, F.array().cast("array<bigint>")))
    same = lambda p, j: F.coalesce(F.call_function(
        "shiftrightunsigned", p.bitwiseXOR(F.get("_placed", j)), F.col("_bits")) == 0, F.lit(False))
    repeated = F.filter("_placed", lambda p, i: same(p, i - 1) | same(p, i + 1))
    place = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("_bits")) - 1
    rows = rows.withColumn("_place", place).withColumn(
        "_at", F.sort_array(F.transform(repeated, lambda p: p.bitwiseAND(F.col("_place")))))
    covered = F.transform("_at", lambda p, i: F.least(F.lit(3), F.coalesce(F.get("_at", i + 1), p + 3) - p))
    return rows.withColumn("n_repeat_words", _total(covered)).drop(
        "_lines", "_words", "_windows", "_bits", "_placed", "_place", "_at")


def _features(text: Column, buckets: int) -> tuple[Column, Column]:
    """Token hashes of ``text``, and from a column ``_tokens`` of them the feature buckets."""
    tokens = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(TOKEN), F.lit(0)), lambda t: F.xxhash64(t))
    single = F.transform("_tokens", lambda t: F.pmod(t, F.lit(buckets)).cast("int"))
    double = F.transform("_tokens", lambda t, i: F.pmod(F.xxhash64(t, F.get("_tokens", i + 1)), F.lit(buckets)).cast("int"))
    return tokens, F.concat(single, double)


def learn_ratios(docs: DataFrame, trusted: DataFrame, buckets: int = BUCKETS,
                 most_trusted: int = TRUSTED_DOCUMENTS, smoothing: float = SMOOTHING) -> list[float]:
    """Log ratio of each feature bucket between trusted documents and all of ``docs``.

    ``trusted (doc_id)`` names the trusted ones; of more than ``most_trusted``, those
    with the smallest id hashes are used, so the list can go to every task. Without
    any, all ratios are 0.
    """
    ids = trusted.where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id"), "doc_id").limit(most_trusted)
    tokens, features = _features(F.col("text"), buckets)
    flagged = docs.select("doc_id", "text").join(F.broadcast(ids.withColumn("_trusted", F.lit(1))), "doc_id", "left")
    counts = (flagged.select("_trusted", tokens.alias("_tokens")).select("_trusted", F.explode(features).alias("bucket"))
              .groupBy("bucket").agg(F.count(F.lit(1)).alias("all"), F.count("_trusted").alias("trusted")).collect())
    every, target = sum(r["all"] for r in counts), sum(r["trusted"] for r in counts)
    ratios = [0.0] * buckets
    if target:

        for r in counts:
            ratios[r["bucket"]] = (math.log((r["trusted"] + smoothing) / (target + smoothing * buckets))
                                   - math.log((r["all"] + smoothing) / (every + smoothing * buckets)))
    return ratios


def quality_verdicts(docs: DataFrame, trusted: DataFrame, least_score: float = LEAST_SCORE,
                     buckets: int = BUCKETS) -> DataFrame:
    """``docs`` with its text statistics, ``base_failed``, ``score`` and ``kept``.

    ``base_failed``: fewer than 50 words, or over half of the words in repeated
    three-word windows. ``kept``: not failed, and a score of ``least_score`` or more.
    A text without tokens scores 0. Repeated rows get equal verdicts.
    """
    ratios = ",".join(f"{x:.6f}" for x in learn_ratios(docs, trusted, buckets))
    model = F.split(F.lit(ratios), ",").cast("array<double>")
    tokens, features = _features(F.col("text"), buckets)
    rows = text_statistics(docs.withColumn("_tokens", tokens)).withColumn("_features", features)
    score = F.aggregate("_features", F.lit(0.0), lambda total, f: total + F.get(model, f)) / F.greatest(F.size("_features"), F.lit(1))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    rows = rows.withColumns({"score": score, "base_failed": failed}).drop("_tokens", "_features")
    return rows.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score))


def _trusted(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/labels.parquet").where("quality = 1").select("doc_id")


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Text statistics and the quality verdict of every document."""
    return quality_verdicts(documents(spark, root).select("doc_id", "text"), _trusted(spark, root)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score")


def good_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The rows of ``docs`` that pass the quality rules."""
    # The row number keeps the filter above the projections that compute the verdict;
    # pushed below them, it would repeat their expressions many times over.
    rows = quality_verdicts(docs, _trusted(spark, root)).withColumn("_row", F.monotonically_increasing_id())
    return rows.where("kept and _row >= 0").select(*docs.columns)
