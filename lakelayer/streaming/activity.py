"""Streaming activity: archive files → silver, and running hourly counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lakelayer.plans import activity as plan
from lakelayer.schemas import GH_EVENT
from lakelayer.streaming.common import (
    BATCH, DEFAULT_MAX_FILES, file_stream, run_to_end, write_batch,
)


def silver_stream(spark: SparkSession, source: str, silver_path: str, checkpoint: str, *,
                  max_files_per_trigger: int | None = DEFAULT_MAX_FILES) -> None:
    """Append the silver rows of every newly arrived archive file to ``silver_path``.

    The checkpoint records which files were processed and the file sink's log
    which batches committed, so each file lands exactly once across restarts.
    """
    raw = file_stream(spark, source, GH_EVENT, max_files_per_trigger=max_files_per_trigger)
    writer = plan.event_silver(raw).writeStream.format("parquet").option("path", silver_path)
    run_to_end(writer.outputMode("append"), checkpoint)


def hourly_counts_stream(spark: SparkSession, source: str, gold_path: str, checkpoint: str, *,
                         max_files_per_trigger: int | None = DEFAULT_MAX_FILES) -> None:
    """Keep running event counts per creation hour and type.

    The state store holds the running count of each group; a late file
    updates the hour its events were created in. Each micro-batch writes the
    groups it changed as one partition of a log; :func:`current_hourly_counts`
    reads the latest count of each group.
    """
    raw = file_stream(spark, source, GH_EVENT, max_files_per_trigger=max_files_per_trigger)
    counts = plan.with_hour(plan.event_silver(raw)).groupBy(*plan.HOUR_KEYS, "event_type").agg(
        F.count(F.lit(1)).alias("count"))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda batch, batch_id: write_batch(batch, gold_path, batch_id)))
    run_to_end(writer, checkpoint)


def current_hourly_counts(spark: SparkSession, gold_path: str,
                          snapshot_root: str | None = None) -> DataFrame:
    """Latest count of every (hour, event type) group.

    With ``snapshot_root``, the newest compacted snapshot stands in for the
    log batches it covers, so the read does not grow with the stream's age.
    """
    log = spark.read.parquet(gold_path)
    if snapshot_root is not None:
        try:
            snaps = spark.read.parquet(snapshot_root)
        except AnalysisException:
            snaps = None
        if snaps is not None:
            latest = snaps.agg(F.max("through")).first()[0]
            base = (snaps.where(F.col("through") == latest).drop("through")
                    .withColumn(BATCH, F.lit(latest).cast("bigint")))
            log = log.where(F.col(BATCH) > latest).unionByName(base, allowMissingColumns=True)
    keys = [*plan.HOUR_KEYS, "event_type"]
    return log.groupBy(*keys).agg(F.max_by("count", BATCH).alias("count")).select(
        *[F.col(k).cast("int") if k != "event_type" else F.col(k) for k in keys], "count")


def compact_hourly_counts(spark: SparkSession, gold_path: str, snapshot_root: str) -> int:
    """Fold the log into a snapshot ``<snapshot_root>/through=<last batch>``.

    Later reads start from the newest snapshot; the log itself is left as it
    is. Returns the last batch the snapshot covers.
    """
    through = spark.read.parquet(gold_path).agg(F.max(BATCH)).first()[0]
    current = current_hourly_counts(spark, gold_path, snapshot_root)
    current.write.mode("overwrite").parquet(f"{snapshot_root}/through={through}")
    return through
