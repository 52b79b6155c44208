"""Helpers shared by the jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lakelayer.session import new_work_dir, use_job_settings
from lakelayer.sources.files import read_input


def start(spark: SparkSession, name: str) -> str:
    """Apply job settings and return a fresh work folder for one run of ``name``."""
    use_job_settings(spark)
    return new_work_dir(spark, name)


def table(spark: SparkSession, root: str, name: str,
          schema: T.StructType | None = None) -> DataFrame:
    """An input table of ``root`` with job settings applied."""
    use_job_settings(spark)
    return read_input(spark, root, name, schema)


def read_back(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read a written Parquet table with the columns and types of ``like``."""
    return spark.read.schema(like.schema).parquet(path).select(*like.columns)
