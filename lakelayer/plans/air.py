"""Air quality: silver readings → enriched rows → location, time and fact tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakelayer.functions.scalars import location_key, nan_to_null, round_coordinate, time_key
from lakelayer.operators.aggregates import approx_quantiles, top_n_per_group
from lakelayer.operators.columns import filter_period, rename_columns, require
from lakelayer.operators.periods import SUM_TYPE, exact_mean, period_averages
from lakelayer.operators.profiling import describe
from lakelayer.schemas import AIR_MEASURES

MEASURES = [f"{m}_ppm" for m in AIR_MEASURES]
CALENDAR = ["utc_year", "utc_month", "utc_day", "utc_hour"]

#: Full calendar keys: a day is a date, a month belongs to its year.
CALENDAR_GRAINS = {"daily": ["utc_year", "utc_month", "utc_day"],
                   "monthly": ["utc_year", "utc_month"],
                   "yearly": ["utc_year"]}
#: Keys of older outputs: day of month alone, month alone, year.
AS_WRITTEN_GRAINS = {"daily": ["utc_day"], "monthly": ["utc_month"], "yearly": ["utc_year"]}

ENRICHED_BASE = ["location", "city", "country", "latitude", "longitude", *CALENDAR, *MEASURES,
                 "time_id", "location_id"]
AVERAGES = [f"{m}_{g}" for g in ("daily", "monthly", "yearly") for m in MEASURES]
FACT_COLUMNS = ["time_id", "utc_year", "location_id", *MEASURES, *AVERAGES]
LOCATION_COLUMNS = ["location_id", "latitude", "longitude", "location", "city", "country"]
TIME_COLUMNS = ["time_id", *CALENDAR]


def normalize_measure_names(df: DataFrame) -> DataFrame:
    """Map measure names spelled with a space (``pm25 ppm``) to ``pm25_ppm``."""
    for m in AIR_MEASURES:
        old, new = f"{m} ppm", f"{m}_ppm"
        if old in df.columns and new in df.columns:
            df = df.withColumn(new, F.coalesce(new, f"`{old}`")).drop(old)
    return rename_columns(df, {f"{m} ppm": f"{m}_ppm" for m in AIR_MEASURES})


def readings_from_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Hourly readings, one column per measure (``pm25 ppm``, ...), from single-value feed records.

    A measure's value is the mean of the distinct finite values that the feed gave for
    it, so repeated records don't weigh. ``keep`` names further columns to group by.
    """
    keys = [*ENRICHED_BASE[:9], *keep]
    finite = records.where(F.col("parameter").isin(AIR_MEASURES) & (F.abs("value") < float("inf")))
    values = finite.select(*keys, "parameter", "value").distinct()
    of = {m: F.when(F.col("parameter") == m, F.col("value")) for m in AIR_MEASURES}
    return values.groupBy(*keys).agg(*[exact_mean(F.sum(v.cast(SUM_TYPE)), F.count(v)).alias(f"{m} ppm") for m, v in of.items()])


def kept_readings(readings: DataFrame, year: int = 2022, months: Iterable[int] | None = (8, 9),
                  fixed_keys: bool = True) -> DataFrame:
    """Readings of the period with both coordinates, rounded, with their keys; NaN → null."""
    period = filter_period(normalize_measure_names(readings), year, months)
    located = require(period, ["latitude", "longitude"])
    return located.select(
        "location", "city", "country",
        round_coordinate("latitude").cast("double").alias("latitude"),
        round_coordinate("longitude").cast("double").alias("longitude"),
        *CALENDAR, *[nan_to_null(m).alias(m) for m in MEASURES],
        time_key(*CALENDAR).alias("time_id"),
        location_key("latitude", "longitude", fixed=fixed_keys).alias("location_id"),
    )


def air_enriched(readings: DataFrame, year: int = 2022, months: Iterable[int] | None = (8, 9),
                 as_written: bool = False) -> DataFrame:
    """Kept readings with daily, monthly and yearly means per location, duplicates removed.

    Means are taken over the kept rows before duplicate removal, so repeated
    readings weigh. ``as_written`` uses the older period keys and key text.
    """
    kept = kept_readings(readings, year, months, fixed_keys=not as_written)
    grains = AS_WRITTEN_GRAINS if as_written else CALENDAR_GRAINS
    enriched = period_averages(kept, "location", MEASURES, grains, rows=kept.distinct())
    return enriched.select(*ENRICHED_BASE, *AVERAGES)


def air_fact(enriched: DataFrame) -> DataFrame:
    """Keys, readings and the 21 averages of every enriched row."""
    return enriched.select(*FACT_COLUMNS)


def air_location_dim(enriched: DataFrame) -> DataFrame:
    """Distinct site keys with coordinates and names, by location."""
    return enriched.select(*LOCATION_COLUMNS).distinct().orderBy("location")


def air_time_dim(enriched: DataFrame) -> DataFrame:
    """Distinct hourly keys with calendar parts, in time order."""
    return enriched.select(*TIME_COLUMNS).distinct().orderBy(*CALENDAR)


def air_daily_summary(readings: DataFrame, year: int = 2022,
                      months: Iterable[int] | None = (8, 9)) -> DataFrame:
    """One row per location and day: kept readings and the seven daily means."""
    kept = kept_readings(readings, year, months)
    return kept.groupBy("location", "utc_year", "utc_month", "utc_day").agg(
        F.count(F.lit(1)).alias("readings"),
        *[exact_mean(F.sum(F.col(m).cast(SUM_TYPE)), F.count(m)).alias(f"{m}_daily")
          for m in MEASURES])


def air_measure_summary(readings: DataFrame) -> DataFrame:
    """Descriptive statistics of each measure over all readings."""
    stats = describe(normalize_measure_names(readings), MEASURES, name_col="measure")
    return stats.withColumn("measure", F.regexp_replace("measure", "_ppm$", ""))


def air_pm25_quantiles(readings: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of pm25 per location and month."""
    values = normalize_measure_names(readings).select(
        "location", "utc_year", "utc_month", nan_to_null("pm25_ppm").alias("pm25_ppm"))
    values = values.where(F.col("pm25_ppm").isNotNull())
    return approx_quantiles(values, ["location", "utc_year", "utc_month"], "pm25_ppm",
                            [0.5, 0.9], ["p50", "p90"], accuracy)


def air_pm25_top_locations(readings: DataFrame, k: int = 10, year: int = 2022,
                           months: Iterable[int] | None = (8, 9)) -> DataFrame:
    """Per month, the ``k`` locations with the highest monthly pm25 mean."""
    kept = kept_readings(readings, year, months)
    monthly = kept.groupBy("location", "utc_year", "utc_month").agg(
        exact_mean(F.sum(F.col("pm25_ppm").cast(SUM_TYPE)), F.count("pm25_ppm"))
        .alias("pm25_ppm_monthly")).where(F.col("pm25_ppm_monthly").isNotNull())
    top = top_n_per_group(monthly, ["utc_year", "utc_month"],
                          [F.desc("pm25_ppm_monthly"), F.asc("location")], k,
                          rank_col="rank", salt_on=["location"])
    return top.select("utc_year", "utc_month", F.col("rank").cast("int"), "location",
                      "pm25_ppm_monthly")


def air_location_conflicts(location_dim: DataFrame) -> DataFrame:
    """Location keys with more than one dimension row."""
    return (location_dim.groupBy("location_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("location").alias("names"),
        F.countDistinct("city").alias("cities")).where(F.col("rows") > 1))


def file_marks(readings: DataFrame, loaded: Sequence[str] | None = None) -> DataFrame:
    """Per loaded file, its latest landing time."""
    files = readings if loaded is None else readings.where(F.col("source_file").isin(list(loaded)))
    return files.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"))


def files_after_mark(readings: DataFrame, mark) -> DataFrame:
    """Files whose landing time is strictly after ``mark``, with their row counts."""
    return (readings.groupBy("source_file").agg(F.max("landed_at").alias("landed_at"),
                                                F.count(F.lit(1)).alias("rows"))
            .where(F.col("landed_at") > F.lit(mark).cast("timestamp")))


def running_day_means(readings: DataFrame, measures: Mapping[str, str], hours: int = 24) -> DataFrame:
    """Per location and hour, means over the last ``hours`` hours and how many of them had a value.

    ``measures`` maps a reading's column to its name in the result. An hour's own
    value is the mean of its distinct finite readings. Hours without one are
    skipped, and rows whose parts name no real hour are left out.
    """
    hour = F.try_make_timestamp("utc_year", "utc_month", "utc_day", "utc_hour", F.lit(0), F.lit(0))
    finite = {c: F.when(F.abs(c) < float("inf"), F.col(c)).alias(c) for c in measures}
    hourly = (readings.select("location", hour.alias("hour"), *finite.values()).where("hour is not null")
              .groupBy("location", "hour").agg(*[F.expr(f"avg(distinct {c})").alias(c) for c in measures]))
    last = (Window.partitionBy("location").orderBy(F.unix_seconds("hour"))
            .rangeBetween(-3600 * (hours - 1), Window.currentRow))
    out = [f(c).over(last).alias(f"{name}_{end}") for c, name in measures.items()
           for f, end in ((F.avg, f"{hours}h"), (F.count, "hours"))]
    return hourly.select("location", "hour", *out)
