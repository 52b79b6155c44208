"""Reading corpora, splitting words, and staging intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakelayer.session import new_work_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
SPACE = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Spark's setting to delete a query's shuffle files when it ends.
RELEASE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents table of ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and every other character left alone."""
    # Both ways agree on plain ASCII text, where lower() is many times faster.
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def word_count(text: Column) -> Column:
    """Number of words (0 for null)."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


class Workspace:
    """A folder of intermediate tables for one run, on storage all executors share.

    Writing a table and reading it back cuts the lineage, so a lost executor
    costs its running tasks only, and gives the next step real sizes. The shuffle
    files behind a written table are of no more use and leave the executors' disks.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.path, self._tables = spark, new_work_dir(spark, name), 0

    def save(self, df: DataFrame, name: str) -> DataFrame:
        self._tables += 1
        path = f"{self.path}/{self._tables:03d}-{name}"
        before = self.spark.conf.get(RELEASE_SHUFFLES, "false")
        self.spark.conf.set(RELEASE_SHUFFLES, "true")
        try:
            df.write.parquet(path)
        finally:
            self.spark.conf.set(RELEASE_SHUFFLES, before)
        return self.spark.read.schema(df.schema).parquet(path)


def repeat_documents(docs: DataFrame, copies: DataFrame) -> DataFrame:
    """Each document of ``docs`` as often as ``copies (doc_id, text_hash, copies)`` says.

    ``text_hash`` is ``xxhash64(text)``. Documents that ``copies`` does not name are
    dropped; rows that agree in id and text count as one document.
    """
    times = copies.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"), F.col("copies").alias("_n"))
    joined = docs.withColumn("_text_hash", F.xxhash64("text")).join(
        times, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash")))
    # The join has brought equal keys together in order, so this needs no further sort.
    first = F.row_number().over(Window.partitionBy("_id", "_hash").orderBy("_hash"))
    return (joined.withColumn("_row", first).where("_row = 1")
            .withColumn("_copy", F.explode(F.expr("array_repeat(1, cast(_n as int))"))).select(*docs.columns))
