"""Language labelling from word profiles learned with Spark.

Training counts every word of every labelled language. A text gets the language
under which its known words are most likely, naive-Bayes style. The profiles are a
table and texts meet them in a join on the word, so neither the vocabulary nor the
number of languages is limited, and nothing is gathered on the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_SPLIT = r"[^\p{L}]+"


def words(text: Column | str) -> Column:
    """Lower-cased runs of letters of ``text`` (empty array for null)."""
    c = F.col(text) if isinstance(text, str) else text
    parts = F.split(F.lower(F.coalesce(c, F.lit(""))), WORD_SPLIT)
    return F.filter(parts, lambda w: F.length(w) > 0)


def text_id(text: Column | str) -> Column:
    """A short stand-in for a text, by which its label is joined back."""
    return F.unhex(F.sha1(text))


@dataclass(frozen=True)
class WordProfiles:
    """``table (word, languages)``: per language that uses the word, ``gain`` and ``cost``.

    A text's score for a language is the sum of its words' gains, the logs of their
    smoothed counts, less ``cost``, the log of the language's size, per known word.
    """

    table: DataFrame

    def labels(self, texts: DataFrame, text_col: str) -> DataFrame:
        """``text_id, language`` for the distinct texts that hold a known word; see :func:`text_id`.

        Texts are left behind once their words are counted, so what is shuffled grows
        with the number of their distinct words.
        """
        split = texts.select(F.col(text_col).alias("text")).where("text is not null").distinct()
        counted = split.select(text_id("text").alias("text_id"), F.explode(words("text")).alias("word")).groupBy(
            "text_id", "word").agg(F.count(F.lit(1)).alias("n"))
        known = counted.join(self.table, "word")
        sizes = known.groupBy("text_id").agg(F.sum("n").alias("known"))
        sums = known.select("text_id", "n", F.explode("languages").alias("l")).groupBy("text_id", "l.language").agg(
            F.sum(F.col("n") * F.col("l.gain")).alias("gain"), F.first("l.cost").alias("cost"))
        score = F.col("known") * F.col("cost") - F.col("gain")
        return sums.join(sizes, "text_id").groupBy("text_id").agg(F.min_by("language", F.struct(score, "language")).alias("language"))


def train_word_profiles(docs: DataFrame, text_col: str = "text", label_col: str = "lang") -> WordProfiles:
    """Learn :class:`WordProfiles` from labelled documents."""
    counts = docs.where(F.col(label_col).isNotNull()).select(
        F.col(label_col).alias("language"), F.explode(words(text_col)).alias("word")).groupBy("language", "word").agg(
        F.count(F.lit(1)).alias("n"))
    sizes = counts.groupBy("language").agg(F.sum("n").alias("total"))
    vocabulary = counts.agg(F.count_distinct("word").alias("words"))
    costs = sizes.select("language", F.log(F.col("total") + vocabulary.scalar()).alias("cost"))
    rows = counts.join(costs, "language").select("word", F.struct("language", F.log(F.col("n") + 1).alias("gain"), "cost").alias("l"))
    return WordProfiles(rows.groupBy("word").agg(F.collect_list("l").alias("languages")))


def detect_language(df: DataFrame, text_col: str, profiles: WordProfiles, out_col: str = "language") -> DataFrame:
    """Add ``out_col`` with the best language of ``text_col`` (null if no known word; ties go to the smallest code)."""
    found = profiles.labels(df, text_col).toDF("_text", out_col)
    # As a column of its own the id can travel without the text, where no one reads that.
    return df.withColumn("_id", text_id(df[text_col])).join(found, F.col("_id") == F.col("_text"), "left").drop("_id", "_text")
