"""Mark-based incremental loads (the batch alternative to a streaming checkpoint).

Each output keeps its own load log under ``<gold>/_marks/<table>``: one row
appended per load, holding the latest landing time loaded. The mark is the
greatest logged value, never before :data:`MARK_FLOOR`. Appends commit
atomically, so a log never holds a half-written mark. The log is written
after the data, so a run that dies in between is simply repeated.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from lakelayer.operators.aggregates import MARK_FLOOR
from lakelayer.operators.relational import anti_join_rows
from lakelayer.plans import air, weather
from lakelayer.sources.files import append_table, read_modified_after, write_partitioned, write_table


def _utc(value: datetime | None) -> datetime | None:
    """Collected timestamps come back naive in the local zone; make them UTC-aware."""
    return None if value is None else value.astimezone(timezone.utc)


def _mark_path(gold_root: str, table: str) -> str:
    return f"{gold_root}/_marks/{table}"


def read_mark(spark: SparkSession, gold_root: str, table: str,
              floor: datetime = MARK_FLOOR) -> datetime:
    """The load mark of one output table (``floor`` before its first load)."""
    try:
        row = spark.read.parquet(_mark_path(gold_root, table)).agg(F.max("mark")).first()
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return floor
    value = _utc(row[0]) if row else None
    return floor if value is None else max(value, floor)


def write_mark(spark: SparkSession, gold_root: str, table: str, mark: datetime) -> None:
    """Log a new load mark for one output table."""
    row = spark.createDataFrame([(mark,)], "mark timestamp")
    row.write.mode("append").parquet(_mark_path(gold_root, table))


def read_if_exists(spark: SparkSession, path: str, like: DataFrame) -> DataFrame | None:
    """A table written earlier, or None on the first run."""
    try:
        return spark.read.schema(like.schema).parquet(path).select(*like.columns)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def append_new_rows(spark: SparkSession, rows: DataFrame, path: str,
                    by: Iterable[str] = ()) -> None:
    """Append only rows not already present in the table at ``path``."""
    existing = read_if_exists(spark, path, rows)
    fresh = rows if existing is None else anti_join_rows(rows, existing)
    append_table(fresh.distinct(), path, by)


def publish_air(spark: SparkSession, enriched: DataFrame, gold_root: str) -> None:
    """Overwrite the fact's year partitions present in ``enriched``; append new dimension rows."""
    write_partitioned(air.air_fact(enriched), f"{gold_root}/air_fact", ["utc_year"], dynamic=True)
    append_new_rows(spark, enriched.select(*air.LOCATION_COLUMNS), f"{gold_root}/air_location")
    append_new_rows(spark, enriched.select(*air.TIME_COLUMNS), f"{gold_root}/air_time",
                    by=["utc_year"])


#: The air tables; each has its own mark.
AIR_TABLES = ("air_fact", "air_location", "air_time")


def _write_air_marks(spark: SparkSession, gold_root: str, mark: datetime) -> None:
    for name in AIR_TABLES:
        write_mark(spark, gold_root, name, mark)


def air_backfill(spark: SparkSession, silver: DataFrame, gold_root: str, year: int = 2022,
                 months: Iterable[int] | None = (8, 9)) -> None:
    """Replace all three air tables with what every silver reading gives; rerunning changes nothing."""
    published = _utc(silver.agg(F.max("landed_at")).first()[0])
    enriched = air.air_enriched(silver, year, months)
    write_partitioned(air.air_fact(enriched), f"{gold_root}/air_fact", ["utc_year"], dynamic=False)
    write_table(enriched.select(*air.LOCATION_COLUMNS).distinct(), f"{gold_root}/air_location")
    write_partitioned(enriched.select(*air.TIME_COLUMNS).distinct(), f"{gold_root}/air_time", ["utc_year"], dynamic=False)
    if published is not None:
        _write_air_marks(spark, gold_root, published)


def _load_id(mark: datetime) -> int:
    """A load is named by the mark it starts from, so that a retry replaces its own rows."""
    return int(mark.timestamp() * 1_000_000)


def load_new_files(spark: SparkSession, source: str, gold_root: str, table: str,
                   schema, transform, by: Iterable[str] = (), fmt: str = "parquet") -> bool:
    """Append ``transform`` of the files under ``source`` modified after the table's mark.

    The scan lists ``source`` once, keeping files modified strictly after the
    mark; the new mark is the latest modification time among the files that
    scan read, taken from the scan's own file metadata. Rows carry the load's id in
    a partition column ``load``; a load repeated because its mark was never logged
    replaces its own rows, later arrivals included. Returns False,
    changing nothing, when no file is new.
    """
    mark = read_mark(spark, gold_root, table)
    new = read_modified_after(spark, source, mark, schema, fmt)
    newest = _utc(new.agg(F.max("_metadata.file_modification_time")).first()[0])
    if newest is None:
        return False
    rows = transform(new).withColumn("load", F.lit(_load_id(mark)))
    write_partitioned(rows, f"{gold_root}/{table}", [*by, "load"], dynamic=True)
    write_mark(spark, gold_root, table, newest)
    return True


def load_new_air_files(spark: SparkSession, silver: DataFrame, gold_root: str,
                       year: int = 2022, months: Iterable[int] | None = (8, 9),
                       until: datetime | None = None) -> bool:
    """Load files landed strictly after the air fact's mark (and, if given, by ``until``).

    The years touched by new readings are recomputed from every reading
    landed so far and their partitions overwritten, so period averages cover
    the whole year, not only the new files. Returns False, changing nothing,
    when no file is new.
    """
    mark = min(read_mark(spark, gold_root, name) for name in AIR_TABLES)
    arrived = silver if until is None else silver.where(F.col("landed_at") <= F.lit(until))
    new = arrived.where(F.col("landed_at") > F.lit(mark))
    new_mark = _utc(new.agg(F.max("landed_at")).first()[0])
    if new_mark is None:
        return False
    touched = air.kept_readings(new, year, months).select("utc_year").distinct()
    if not touched.isEmpty():
        visible = arrived.where(F.col("landed_at") <= F.lit(new_mark))
        scope = visible.join(F.broadcast(touched), "utc_year", "left_semi")
        publish_air(spark, air.air_enriched(scope, year, months), gold_root)
    _write_air_marks(spark, gold_root, new_mark)
    return True


def load_new_weather_snapshots(spark: SparkSession, landed: DataFrame, gold_root: str,
                               until: datetime | None = None) -> bool:
    """Append the weather fact of snapshots run strictly after the weather fact's own mark.

    Duplicates are removed within each load. Each load's rows go to their own
    ``load=<mark before it>`` sub-partition under the ``time_id`` partitions, written
    with dynamic overwrite: if a load is repeated because its mark was never
    logged, it replaces its own rows instead of adding them twice. Returns
    False when nothing is new.
    """
    mark = read_mark(spark, gold_root, "weather_fact")
    arrived = landed if until is None else landed.where(F.col("run_at") <= F.lit(until))
    new = arrived.where(F.col("run_at") > F.lit(mark))
    new_mark = _utc(new.agg(F.max("run_at")).first()[0])
    if new_mark is None:
        return False
    fact = weather.weather_fact(weather.weather_silver(weather.weather_bronze(new)))
    write_partitioned(fact.withColumn("load", F.lit(_load_id(mark))), f"{gold_root}/weather_fact",
                      ["time_id", "load"], dynamic=True)
    write_mark(spark, gold_root, "weather_fact", new_mark)
    return True


def arrival_cuts(df: DataFrame, col: str, parts: int = 3) -> list[datetime]:
    """``parts - 1`` landing times splitting ``df`` into roughly equal arrival waves."""
    qs = [i / parts for i in range(1, parts)]
    micros = F.percentile_approx(F.unix_micros(F.col(col)), qs, 1000)
    values = df.agg(micros.alias("q")).first()["q"] or []
    row = df.sparkSession.createDataFrame([(v,) for v in values], "v bigint")
    return [_utc(r[0]) for r in row.select(F.timestamp_micros("v")).collect()]
