"""Commit-message language jobs, trained on the labelled ``documents`` table.

Profiles are learned from documents with an even ``doc_id``; documents with
an odd ``doc_id`` are held out to measure accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayer.jobs.activity import silver_events
from lakelayer.jobs.common import start, table
from lakelayer.operators.language import WordProfiles, detect_language, train_word_profiles
from lakelayer.plans import activity as plan
from lakelayer.schemas import DOCUMENT
from lakelayer.sources.files import list_files, write_table


#: Tables of trained profiles per documents table version, so the jobs of one session
#: train once per version of the labelled documents.
_PROFILES: dict[tuple, str] = {}


def documents(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, "documents", DOCUMENT)


def _version(spark: SparkSession, root: str) -> tuple:
    """The documents table's files as (path, count, total bytes, latest change)."""
    path = f"{root.rstrip('/')}/documents.parquet"
    files = list_files(spark, path).agg(F.count(F.lit(1)), F.sum("length"),
                                        F.max("modificationTime")).first()
    return (spark.sparkContext.applicationId, path, *files)


def train(spark: SparkSession, root: str) -> WordProfiles:
    """Word profiles from the even-id documents (trained once per table version)."""
    key = _version(spark, root)
    if key not in _PROFILES:
        docs = documents(spark, root).where(F.col("doc_id") % 2 == 0)
        path = f"{start(spark, 'language')}/profiles"
        write_table(train_word_profiles(docs, "text", "lang").table, path)
        _PROFILES[key] = path
    return WordProfiles(spark.read.parquet(_PROFILES[key]))


def message_language(spark: SparkSession, root: str) -> DataFrame:
    """Every commit message with its detected language."""
    return plan.message_language(plan.commit_messages(silver_events(spark, root)),
                                 train(spark, root))


def language_breakdown(spark: SparkSession, root: str) -> DataFrame:
    """Messages and events per detected language."""
    return plan.language_breakdown(message_language(spark, root))


def language_holdout_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy per true language on the held-out odd-id documents."""
    profiles = train(spark, root)
    held_out = documents(spark, root).where(F.col("doc_id") % 2 == 1)
    labelled = detect_language(held_out, "text", profiles, "predicted")
    return labelled.groupBy("lang").agg(
        F.count(F.lit(1)).alias("documents"),
        F.count(F.when(F.col("predicted") == F.col("lang"), 1)).alias("correct"),
    ).withColumn("accuracy", F.col("correct") / F.col("documents"))
