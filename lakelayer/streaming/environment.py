"""Streaming environment feeds: air star-schema refresh, weather fact, notice landing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayer.plans import air, notices, weather
from lakelayer.schemas import AIR_RECORD, AIR_SILVER, OBJECT_NOTICE, WEATHER_RESPONSE
from lakelayer.sources.files import write_partitioned
from lakelayer.streaming.common import (
    DEFAULT_MAX_FILES, each_batch, file_stream, run_to_end, write_batch,
)
from lakelayer.streaming.gold_tables import add_air_readings, add_weather, pending_loads, publish_air_years, write_load
from lakelayer.streaming.incremental import read_if_exists


def air_refresh_stream(spark: SparkSession, source: str, gold_root: str, checkpoint: str, *,
                       year: int = 2022, months=(8, 9),
                       max_files_per_trigger: int | None = DEFAULT_MAX_FILES) -> None:
    """Refresh the air star schema from the silver files that have arrived.

    A micro-batch stores its distinct readings and its daily sums and counts, and reads
    nothing else. Once all are in, the years they touch are rewritten from those
    totals, and new dimension rows are appended. A run that stops before that leaves it
    to the next one.
    """
    state = f"{gold_root}/_state"

    def store(batch: DataFrame, batch_id: int) -> None:
        add_air_readings(batch, state, batch_id, year, months)

    stream = file_stream(spark, source, AIR_SILVER, max_files_per_trigger=max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(each_batch(store)), checkpoint)
    done = read_if_exists(spark, f"{state}/published", spark.createDataFrame([], "load bigint"))
    since = -1 if done is None else done.agg(F.max("load")).first()[0]
    pending = pending_loads(spark, state, since + 1, year, months)
    if pending:
        publish_air_years(spark, state, gold_root, sorted({y for _, y in pending}), year, months)
        newest = spark.createDataFrame([(max(load for load, _ in pending),)], "load bigint")
        newest.write.mode("append").parquet(f"{state}/published")


def weather_fact_stream(spark: SparkSession, source: str, fact_path: str, checkpoint: str, *,
                        max_files_per_trigger: int | None = DEFAULT_MAX_FILES) -> None:
    """Append the weather fact of arriving response snapshots, partitioned by day.

    Exact duplicates are removed across batches: each batch is compared with the stored
    days it touches, so no state is kept in memory and late duplicates still go.
    """
    def add(batch: DataFrame, batch_id: int) -> None:
        silver = weather.weather_silver(weather.weather_bronze(batch))
        add_weather(spark, silver, f"{fact_path}/_state", fact_path, batch_id)

    responses = file_stream(spark, source, WEATHER_RESPONSE, max_files_per_trigger=max_files_per_trigger)
    run_to_end(responses.writeStream.foreachBatch(each_batch(add)), checkpoint)


def air_feed_stream(spark: SparkSession, source: str, bronze_path: str, silver_path: str, checkpoint: str, *,
                    max_files_per_trigger: int | None = DEFAULT_MAX_FILES) -> None:
    """Land the raw air feed and keep its hourly silver readings current.

    Every line of an arriving file becomes a bronze row with its file's path, unchanged.
    Once all are in, the silver readings of the days they touch are rebuilt from bronze, so
    late and repeated records fall into place whatever the order of files, and a day is
    rebuilt once however many batches touch it. A run that stops before that leaves it to
    the next one. Lines that are no records stay in bronze only.
    """
    parts = [F.coalesce(F.col(f"record.{c}").cast("string"), F.lit("none")) for c in air.CALENDAR[:3]]

    def land(batch: DataFrame, batch_id: int) -> None:
        landed = batch.withColumn("record", F.from_json("value", AIR_RECORD)).select("file", "value", F.concat_ws("-", *parts).alias("day"))
        write_load(landed, bronze_path, batch_id, ["day"])

    reader = spark.readStream.format("text").option("latestFirst", "false").option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(source).select(F.col("_metadata.file_path").alias("file"), "value")
    run_to_end(lines.writeStream.foreachBatch(land), checkpoint)
    like = spark.createDataFrame([], "file string, value string, day string, load bigint")
    bronze = read_if_exists(spark, bronze_path, like)
    if bronze is None:
        return
    log = f"{silver_path}/_published"
    done = read_if_exists(spark, log, spark.createDataFrame([], "load bigint"))
    since = -1 if done is None else done.agg(F.max("load")).first()[0]
    # Both are partition columns, so this opens no more than the new loads' files.
    pending = bronze.where(F.col("load") > since).groupBy("day").agg(F.max("load").alias("load")).collect()
    if pending:
        touched = bronze.where(F.col("day").isin([r["day"] for r in pending]))
        records = touched.select("day", F.from_json("value", AIR_RECORD).alias("r")).select("r.*", "day")
        write_partitioned(air.readings_from_records(records, ["day"]), silver_path, ["day"], dynamic=True)
        spark.createDataFrame([(max(r["load"] for r in pending),)], "load bigint").write.mode("append").parquet(log)


def notice_landing_stream(spark: SparkSession, source: str, gold_root: str, checkpoint: str, *,
                          max_files_per_trigger: int | None = DEFAULT_MAX_FILES) -> None:
    """Record where each notified air file lands, as notices arrive.

    Parsed objects are logged per micro-batch under ``<gold>/landing_log``;
    notices that cannot be parsed go to ``<gold>/quarantine`` with their id.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        write_batch(notices.parse_notices(batch, keep=("received_at",)),
                    f"{gold_root}/landing_log", batch_id)
        write_batch(notices.quarantined(batch), f"{gold_root}/quarantine", batch_id)

    stream = file_stream(spark, source, OBJECT_NOTICE, max_files_per_trigger=max_files_per_trigger)
    run_to_end(stream.writeStream.foreachBatch(each_batch(land)), checkpoint)


def landing_table(spark: SparkSession, gold_root: str) -> DataFrame:
    """Per landing key, the latest-received notice naming it."""
    return notices.latest_landing(spark.read.parquet(f"{gold_root}/landing_log"))


def ingest_stream(spark: SparkSession, source: str, bronze_path: str, checkpoint: str, *,
                  max_files_per_trigger: int | None = DEFAULT_MAX_FILES) -> None:
    """Copy the records of every arriving feed file into bronze, tagged with their file.

    Each line of a landed file becomes one bronze row ``(file_name, landed_at,
    value)``; the checkpoint makes each file land exactly once across restarts.
    """
    reader = spark.readStream.format("text").option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(source).select(
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"), "value")
    writer = lines.writeStream.format("parquet").option("path", bronze_path).outputMode("append")
    run_to_end(writer, checkpoint)
