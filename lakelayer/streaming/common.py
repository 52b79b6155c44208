"""Pieces shared by the streaming jobs."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

BATCH = "batch_id"

#: Files per micro-batch unless told otherwise: a backlog is worked off in
#: bounded batches instead of one batch holding everything that has piled up.
DEFAULT_MAX_FILES = 1000


def file_stream(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "parquet",
                max_files_per_trigger: int | None = DEFAULT_MAX_FILES) -> DataFrame:
    """A stream of the files arriving under ``path`` (a folder or glob), oldest first."""
    reader = spark.readStream.format(fmt).schema(schema).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.load(path)


def run(writer: DataStreamWriter, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Start a checkpointed query; ``available_now`` processes what is there, then stops."""
    writer = writer.option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def run_to_end(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process every available input file, then return (re-raising a query failure)."""
    query = run(writer, checkpoint, available_now=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch as its own partition of a log table.

    Dynamic partition overwrite replaces only this batch's partition, so a
    batch replayed after a failure leaves the log as if it ran once.
    """
    (df.withColumn(BATCH, F.lit(batch_id).cast("bigint")).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(BATCH).parquet(path))


def each_batch(fn: Callable[[DataFrame, int], None]) -> Callable[[DataFrame, int], None]:
    """Persist a micro-batch while ``fn`` reads it several times."""
    def handler(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            fn(batch, batch_id)
        finally:
            batch.unpersist()
    return handler
