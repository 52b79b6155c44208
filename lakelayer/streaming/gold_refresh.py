"""Bring the air and weather gold tables up to date from newly modified silver files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayer.schemas import AIR_SILVER_STORED, WEATHER_SILVER
from lakelayer.sources.files import read_modified_after
from lakelayer.streaming import incremental
from lakelayer.streaming.gold_tables import add_air_readings, add_weather, pending_loads, publish_air_years

#: Gold tables by the name they are reported under.
GOLD_TABLES = {"location": "air_location", "time": "air_time", "fact": "air_fact", "weather": "weather_fact"}


def refresh_gold(spark: SparkSession, air_source: str, weather_source: str, gold_root: str, year: int = 2022,
                 months: Iterable[int] | None = (8, 9)) -> bool:
    """Load the silver files modified after the marks of the tables they feed; False if there are none.

    The air tables get their marks together, after all three are written; a run that
    stops before is repeated from the earliest mark and replaces what it had stored.
    Weather duplicates are removed across runs.
    """
    state, loaded = f"{gold_root}/_state", False

    def new_files(source: str, mark, schema) -> tuple[DataFrame, object]:
        files = read_modified_after(spark, source, mark, schema)
        return files, incremental._utc(files.agg(F.max("_metadata.file_modification_time")).first()[0])

    mark = min(incremental.read_mark(spark, gold_root, name) for name in incremental.AIR_TABLES)
    readings, newest = new_files(air_source, mark, AIR_SILVER_STORED)
    if newest is not None:
        load = incremental._load_id(mark)
        add_air_readings(readings, state, load, year, months)
        years = sorted({y for _, y in pending_loads(spark, state, load, year, months)})
        publish_air_years(spark, state, gold_root, years, year, months)
        incremental._write_air_marks(spark, gold_root, newest)
        loaded = True
    mark = incremental.read_mark(spark, gold_root, "weather_fact")
    silver, newest = new_files(weather_source, mark, WEATHER_SILVER)
    if newest is not None:
        add_weather(spark, silver, state, f"{gold_root}/weather_fact", incremental._load_id(mark))
        incremental.write_mark(spark, gold_root, "weather_fact", newest)
        loaded = True
    return loaded


def gold_state(spark: SparkSession, gold_root: str) -> DataFrame:
    """``table_name, rows, mark`` of each gold table; a table that was never written has no rows."""
    states = []
    for name, table in GOLD_TABLES.items():
        try:
            rows = spark.read.parquet(f"{gold_root}/{table}").count()
        except incremental.AnalysisException as error:
            if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                raise
            rows = 0
        states.append((name, rows, incremental.read_mark(spark, gold_root, table)))
    return spark.createDataFrame(states, "table_name string, rows bigint, mark timestamp")
