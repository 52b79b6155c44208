"""From raw documents to an encoded training mix, one written table per stage.

``STAGES`` lists ``(name, function)`` pairs; a function takes ``(spark, docs, root)``,
``root`` being the folder of input tables. All but the last return the columns of
documents. Each stage works on everything that the one before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakelayer.llm import lines, mixing, near_duplicates, quality, sentence_pieces
from lakelayer.llm.corpus import Workspace, documents


def keep_good(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents that fail the quality rules."""
    return quality.good_documents(spark, docs, root)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Remove lines that nearly repeat an earlier line."""
    return lines.unrepeated_documents(spark, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return near_duplicates.drop_near_duplicates(spark, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out or repeat documents until sources reach their target weights."""
    return mixing.mixed_documents(spark, docs)


def encode(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the texts as SentencePiece ids."""
    return sentence_pieces.encode_documents(docs, sentence_pieces.read_model())


STAGES = [
    ("quality rules", keep_good),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mix", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply the stages to the documents of ``root``."""
    work, docs = Workspace(spark, "corpus"), documents(spark, root)
    for name, stage in STAGES:
        docs = work.save(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
