"""Air and weather gold tables that grow load by load.

Every load stores what later ones need of it under the state folder: distinct rows, and
for the air tables exact sums and counts per location and day. A load is a partition of
its own there, so one repeated after a failure replaces itself. Its cost follows its
own size and the days it touches, however much has been loaded before.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakelayer.functions.scalars import from_epoch
from lakelayer.operators.periods import attach_averages, merged_totals, period_totals
from lakelayer.operators.relational import anti_join_rows
from lakelayer.plans import air, weather
from lakelayer.schemas import AIR_SILVER, WEATHER_SILVER
from lakelayer.sources.files import write_partitioned
from lakelayer.streaming.incremental import publish_air, read_if_exists

LOAD = "load"
DAILY = ["location", "utc_year", "utc_month", "utc_day"]


def write_load(rows: DataFrame, path: str, load: int, by: Sequence[str] = ()) -> None:
    """Add ``rows`` to the table at ``path`` as load number ``load``, in place of an earlier try of it."""
    write_partitioned(rows.withColumn(LOAD, F.lit(load).cast("bigint")), path, [*by, LOAD], dynamic=True)


# ------------------------------------------------------------------ air
def _air_state(spark: SparkSession, year: int, months: Iterable[int] | None) -> tuple[DataFrame, DataFrame]:
    """Empty frames with the columns of the two state tables."""
    kept = air.kept_readings(spark.createDataFrame([], AIR_SILVER), year, months).withColumn(LOAD, F.lit(0).cast("bigint"))
    return kept, period_totals(kept, DAILY, air.MEASURES).withColumn(LOAD, F.lit(0).cast("bigint"))


def add_air_readings(readings: DataFrame, state: str, load: int, year: int = 2022, months: Iterable[int] | None = (8, 9)) -> None:
    """Store the distinct readings of a load, and its daily totals, in which repeated readings weigh."""
    kept = air.kept_readings(readings, year, months)
    write_load(kept.distinct(), f"{state}/readings", load, ["utc_year"])
    write_load(period_totals(kept, DAILY, air.MEASURES), f"{state}/totals", load, ["utc_year"])


def pending_loads(spark: SparkSession, state: str, since: int, year: int = 2022,
                  months: Iterable[int] | None = (8, 9)) -> list[tuple[int, int]]:
    """``(load, year)`` of the readings that loads number ``since`` and later have stored."""
    totals = read_if_exists(spark, f"{state}/totals", _air_state(spark, year, months)[1])
    if totals is None:
        return []
    return [tuple(r) for r in totals.where(F.col(LOAD) >= since).select(LOAD, "utc_year").distinct().collect()]


def publish_air_years(spark: SparkSession, state: str, gold_root: str, years: Sequence[int], year: int = 2022,
                      months: Iterable[int] | None = (8, 9)) -> None:
    """Rewrite the fact partitions of ``years`` from the stored loads, and add new dimension rows."""
    if not years:
        return
    readings, totals = (read_if_exists(spark, f"{state}/{name}", like).where(F.col("utc_year").isin(list(years)))
                        for name, like in zip(("readings", "totals"), _air_state(spark, year, months)))
    averaged = attach_averages(readings.drop(LOAD).distinct(), merged_totals(totals, DAILY, air.MEASURES), DAILY,
                               "location", air.MEASURES, air.CALENDAR_GRAINS)
    publish_air(spark, averaged, gold_root)


# ------------------------------------------------------------------ weather
def add_weather(spark: SparkSession, silver: DataFrame, state: str, fact_path: str, load: int) -> None:
    """Append the fact rows of ``silver`` that no other load has brought, exact duplicates removed.

    Equal rows were observed on the same day, so only the stored days that a load
    touches are compared with it.
    """
    day = F.coalesce(F.date_format(from_epoch("datetime"), "yyyy-MM-dd"), F.lit("unknown"))
    columns = WEATHER_SILVER.fieldNames()
    rows = silver.select(*columns).distinct().withColumn("day", day)
    stored = T.StructType([*WEATHER_SILVER.fields, T.StructField("day", T.StringType()), T.StructField(LOAD, T.LongType())])
    like = spark.createDataFrame([], stored)
    before = read_if_exists(spark, f"{state}/weather", like)
    if before is not None:
        days = [r[0] for r in rows.select("day").distinct().collect()]
        before = before.where(F.col("day").isin(days) & (F.col(LOAD) != load))
        rows = anti_join_rows(rows, before.drop(LOAD))
    write_load(rows, f"{state}/weather", load, ["day"])
    own = read_if_exists(spark, f"{state}/weather", like)
    if own is not None:
        fact = weather.fact_columns(own.where(F.col(LOAD) == load))
        write_load(fact.withColumn("day", F.regexp_extract("time_id", r"^(.*)-[^-]*$", 1)), fact_path, load, ["day"])
