"""Environment jobs: air quality and weather star schemas, geocoding, notices.

Inputs: ``air_readings`` (silver air readings with the file each landed in),
``weather_responses`` (landed weather responses), ``weather_sites`` and
``place_candidates`` (coordinate lists and geocoding answers) and
``object_notices`` (object-created notices of landed air files).
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayer.jobs.common import read_back, start, table
from lakelayer.operators.aggregates import MARK_FLOOR, high_water_mark
from lakelayer.plans import air, notices, weather
from lakelayer.schemas import (
    AIR_SILVER, AIR_SILVER_STORED, OBJECT_NOTICE, PLACE_CANDIDATE, WEATHER_RESPONSE, WEATHER_SILVER, WEATHER_SITE,
)
from lakelayer.sources.files import (
    append_table, coordinates_by_position, land_snapshot, write_table,
)
from lakelayer.streaming import incremental

#: Default mark for listing newly landed air files.
DEFAULT_NEW_FILES_MARK = datetime(2022, 10, 1, tzinfo=timezone.utc)


def readings(spark: SparkSession, root: str) -> DataFrame:
    """Air readings, whichever spelling of the measure names their files use."""
    stored = table(spark, root, "air_readings", AIR_SILVER_STORED)
    return air.normalize_measure_names(stored).select(*AIR_SILVER.fieldNames())


def responses(spark: SparkSession, root: str) -> DataFrame:
    """Weather responses as stored, new fields included; declared columns that are absent are null."""
    stored = table(spark, root, "weather_responses")
    return stored.withColumns({f.name: F.lit(None).cast(f.dataType) for f in WEATHER_RESPONSE if f.name not in stored.columns})


def weather_fact_frame(spark: SparkSession, root: str) -> DataFrame:
    return weather.weather_fact(weather.weather_silver(weather.weather_bronze(
        responses(spark, root))))


# ----------------------------------------------------------------- air
def air_enriched(spark: SparkSession, root: str) -> DataFrame:
    """August–September 2022 readings with keys and period averages."""
    return air.air_enriched(readings(spark, root))


def air_enriched_as_written(spark: SparkSession, root: str) -> DataFrame:
    """The same enrichment with the older period keys and key text."""
    return air.air_enriched(readings(spark, root), as_written=True)


def air_fact(spark: SparkSession, root: str) -> DataFrame:
    """Air fact rows, written partitioned by year."""
    work = start(spark, "air-fact")
    fact = air.air_fact(air.air_enriched(readings(spark, root)))
    path = f"{work}/gold/air_fact"
    append_table(fact, path, by=["utc_year"])
    return read_back(spark, path, fact)


def air_location_dim(spark: SparkSession, root: str) -> DataFrame:
    """Location dimension: only rows not already in the gold table are appended."""
    work = start(spark, "air-location")
    dim = air.air_location_dim(air.air_enriched(readings(spark, root)))
    path = f"{work}/gold/air_location"
    incremental.append_new_rows(spark, dim, path)
    return read_back(spark, path, dim).orderBy("location")


def air_time_dim(spark: SparkSession, root: str) -> DataFrame:
    """Time dimension, partitioned by year; only new keys are appended."""
    work = start(spark, "air-time")
    dim = air.air_time_dim(air.air_enriched(readings(spark, root)))
    path = f"{work}/gold/air_time"
    incremental.append_new_rows(spark, dim, path, by=["utc_year"])
    return read_back(spark, path, dim).orderBy(*air.CALENDAR)


def gold_air_fact(spark: SparkSession, gold: str) -> DataFrame:
    """The air fact table written under ``gold``."""
    like = air.air_fact(air.air_enriched(spark.createDataFrame([], AIR_SILVER)))
    return read_back(spark, f"{gold}/air_fact", like)


def air_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the air star schema from all readings; return the fact table."""
    gold = f"{start(spark, 'air-backfill')}/gold"
    incremental.air_backfill(spark, readings(spark, root), gold)
    return gold_air_fact(spark, gold)


def air_incremental_load(spark: SparkSession, root: str, waves: int = 2) -> DataFrame:
    """Catch up in landing-time waves, then once more with nothing new; return the fact.

    Each wave loads only files landed after the fact's mark and recomputes the
    years they touch, so the result equals a backfill over everything loaded.
    """
    gold = f"{start(spark, 'air-incremental')}/gold"
    silver = readings(spark, root)
    for cut in incremental.arrival_cuts(silver, "landed_at", waves):
        incremental.load_new_air_files(spark, silver, gold, until=cut)
    incremental.load_new_air_files(spark, silver, gold)
    incremental.load_new_air_files(spark, silver, gold)
    return gold_air_fact(spark, gold)


def air_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily means of the seven measures per location."""
    return air.air_daily_summary(readings(spark, root))


def air_measure_summary(spark: SparkSession, root: str) -> DataFrame:
    """Descriptive statistics per air measure."""
    return air.air_measure_summary(readings(spark, root))


def air_particles_running_day(spark: SparkSession, root: str) -> DataFrame:
    """Running 24-hour means of fine and coarse particles per location and hour."""
    return air.running_day_means(readings(spark, root), {"pm25_ppm": "pm25", "pm10_ppm": "pm10"})


def air_pm25_quantiles_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate pm25 median and 90th percentile per location and month."""
    return air.air_pm25_quantiles(readings(spark, root))


def air_pm25_top_locations(spark: SparkSession, root: str) -> DataFrame:
    """Ten locations with the highest monthly pm25 mean, per month."""
    return air.air_pm25_top_locations(readings(spark, root))


def air_location_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Location keys shared by more than one dimension row."""
    dim = air.air_enriched(readings(spark, root)).select(*air.LOCATION_COLUMNS).distinct()
    return air.air_location_conflicts(dim)


def air_high_water_mark(spark: SparkSession, root: str,
                        loaded: list[str] | None = None) -> DataFrame:
    """Load mark over the loaded files (default: all), never before the floor."""
    marks = air.file_marks(readings(spark, root), loaded)
    return high_water_mark(marks, "landed_at", MARK_FLOOR,
                           extra={"files": F.count(F.lit(1))})


def new_air_files_after_mark(spark: SparkSession, root: str,
                             mark: datetime = DEFAULT_NEW_FILES_MARK) -> DataFrame:
    """Air files landed strictly after ``mark``, with their row counts."""
    return air.files_after_mark(readings(spark, root), mark)


# ----------------------------------------------------------------- weather
def site_coordinates(spark: SparkSession, root: str) -> DataFrame:
    """Latitude and longitude of every listed site, by column position."""
    return coordinates_by_position(table(spark, root, "weather_sites"), "shard")


def resolve_places(spark: SparkSession, root: str) -> DataFrame:
    """Coordinates for listed sites without any, from geocoding candidates."""
    return weather.resolve_places(table(spark, root, "weather_sites", WEATHER_SITE),
                                  table(spark, root, "place_candidates", PLACE_CANDIDATE))


def weather_bronze(spark: SparkSession, root: str) -> DataFrame:
    """Flatten responses and land one snapshot per run hour and shard."""
    work = start(spark, "weather-bronze")
    bronze = weather.weather_bronze(responses(spark, root))
    path = f"{work}/bronze/weather"
    land_snapshot(bronze, path)
    return read_back(spark, path, bronze)


def weather_silver(spark: SparkSession, root: str) -> DataFrame:
    """Bronze weather columns under the names and types gold reads."""
    return weather.weather_silver(weather.weather_bronze(responses(spark, root)))


def weather_fact(spark: SparkSession, root: str) -> DataFrame:
    """Weather fact rows, appended partitioned by hour key by the single writer.

    Silver is written first and the fact is built from silver read back with
    its declared schema, as the gold step runs in production.
    """
    work = start(spark, "weather-fact")
    silver_path = f"{work}/silver/weather"
    write_table(weather.weather_silver(weather.weather_bronze(responses(spark, root))),
                silver_path)
    fact = weather.weather_fact(spark.read.schema(WEATHER_SILVER).parquet(silver_path))
    path = f"{work}/gold/weather_fact"
    append_table(fact, path, by=["time_id"])
    return read_back(spark, path, fact)


def weather_incremental_load(spark: SparkSession, root: str, waves: int = 2) -> DataFrame:
    """Load landed snapshots in run-time waves after the fact's own mark; return the fact."""
    gold = f"{start(spark, 'weather-incremental')}/gold"
    landed = responses(spark, root)
    for cut in incremental.arrival_cuts(landed, "run_at", waves):
        incremental.load_new_weather_snapshots(spark, landed, gold, until=cut)
    incremental.load_new_weather_snapshots(spark, landed, gold)
    incremental.load_new_weather_snapshots(spark, landed, gold)
    like = weather_fact_frame(spark, root)
    return read_back(spark, f"{gold}/weather_fact", like)


def air_weather_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Air readings paired with the weather at the same place and hour."""
    a = air.air_fact(air.air_enriched(readings(spark, root))).select(
        "time_id", "location_id", "pm25_ppm", "pm10_ppm", "no2_ppm", "o3_ppm")
    w = weather_fact_frame(spark, root).select("time_id", "location_id",
                                               F.col("temperature"), "humidity", "wind_speed")
    return a.join(w, ["time_id", "location_id"], "inner")


def air_weather_daily(spark: SparkSession, root: str) -> DataFrame:
    """Per location and day, means of the paired air and weather readings."""
    return weather.air_weather_daily(air_weather_hourly(spark, root))


def weather_poll_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per shard and poll run, how many listed sites answered."""
    return weather.poll_coverage(responses(spark, root),
                                 table(spark, root, "weather_sites", WEATHER_SITE))


def weather_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily weather per location."""
    return weather.weather_daily_summary(weather_fact_frame(spark, root))


# ----------------------------------------------------------------- notices
def parse_notices(spark: SparkSession, root: str) -> DataFrame:
    """Every object named by a notice; unparseable notices go to quarantine."""
    work = start(spark, "notices")
    raw = table(spark, root, "object_notices", OBJECT_NOTICE)
    write_table(notices.quarantined(raw), f"{work}/quarantine/object_notices")
    return notices.parse_notices(raw)


# ----------------------------------------------------------------- reference SQL
_M = air.MEASURES


def _dec_loc(c: str) -> str:
    return f"CAST(round(CAST({c} AS DECIMAL(12,8)), 4) AS DECIMAL(12,4))"


def _mean(c: str) -> str:
    return f"CAST(sum(CAST({c} AS DECIMAL(38,18))) AS DOUBLE) / nullif(count({c}), 0)"


AIR_KEPT_CTE = f"""
WITH kept AS (
  SELECT location, city, country,
         CAST({_dec_loc('latitude')} AS DOUBLE) AS latitude,
         CAST({_dec_loc('longitude')} AS DOUBLE) AS longitude,
         utc_year, utc_month, utc_day, utc_hour,
         {", ".join(f"CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS {m}" for m in _M)},
         concat_ws('-', utc_year, utc_month, utc_day, utc_hour) AS time_id,
         concat_ws(', ', CAST({_dec_loc('latitude')} AS VARCHAR),
                   CAST({_dec_loc('longitude')} AS VARCHAR)) AS location_id
  FROM air_readings
  WHERE utc_year = 2022 AND utc_month IN (8, 9) AND latitude IS NOT NULL
    AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
)"""


def _grain(name: str, keys: list[str]) -> str:
    cols = ", ".join(keys)
    means = ", ".join(f"{_mean(m)} AS {m}_{name}" for m in _M)
    return f"{name} AS (SELECT location, {cols}, {means} FROM kept GROUP BY location, {cols})"


AIR_ENRICHED_SQL = AIR_KEPT_CTE + ", " + ", ".join(
    _grain(g, keys) for g, keys in air.CALENDAR_GRAINS.items()) + f"""
SELECT DISTINCT k.*, {", ".join(f"d.{m}_daily" for m in _M)},
       {", ".join(f"mo.{m}_monthly" for m in _M)}, {", ".join(f"y.{m}_yearly" for m in _M)}
FROM kept k
JOIN daily d USING (location, utc_year, utc_month, utc_day)
JOIN monthly mo USING (location, utc_year, utc_month)
JOIN yearly y USING (location, utc_year)
"""

AIR_FACT_SQL = f"SELECT {', '.join(air.FACT_COLUMNS)} FROM ({AIR_ENRICHED_SQL})"
AIR_BACKFILL_SQL = AIR_FACT_SQL
AIR_INCREMENTAL_LOAD_SQL = AIR_FACT_SQL
AIR_LOCATION_DIM_SQL = f"SELECT DISTINCT {', '.join(air.LOCATION_COLUMNS)} FROM ({AIR_ENRICHED_SQL})"
AIR_TIME_DIM_SQL = f"SELECT DISTINCT {', '.join(air.TIME_COLUMNS)} FROM ({AIR_ENRICHED_SQL})"

AIR_DAILY_SUMMARY_SQL = AIR_KEPT_CTE + f"""
SELECT location, utc_year, utc_month, utc_day, count(*) AS readings,
       {", ".join(f"{_mean(m)} AS {m}_daily" for m in _M)}
FROM kept GROUP BY location, utc_year, utc_month, utc_day
"""

AIR_MEASURE_SUMMARY_SQL = " UNION ALL ".join(f"""
SELECT '{m[:-4]}' AS measure, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std,
       min(v) AS min, quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50,
       quantile_cont(v, 0.75) AS q75, max(v) AS max
FROM (SELECT CASE WHEN isnan({m}) THEN NULL ELSE {m} END AS v FROM air_readings)""" for m in _M)

AIR_PM25_TOP_LOCATIONS_SQL = AIR_KEPT_CTE + f""",
monthly AS (
  SELECT location, utc_year, utc_month, {_mean('pm25_ppm')} AS pm25_ppm_monthly
  FROM kept GROUP BY location, utc_year, utc_month
)
SELECT utc_year, utc_month,
       CAST(row_number() OVER (PARTITION BY utc_year, utc_month
                               ORDER BY pm25_ppm_monthly DESC, location) AS INTEGER) AS rank,
       location, pm25_ppm_monthly
FROM monthly WHERE pm25_ppm_monthly IS NOT NULL
QUALIFY rank <= 10
"""

AIR_LOCATION_CONFLICTS_SQL = f"""
SELECT location_id, count(*) AS rows, count(DISTINCT location) AS names,
       count(DISTINCT city) AS cities
FROM ({AIR_LOCATION_DIM_SQL}) GROUP BY location_id HAVING count(*) > 1
"""

AIR_HIGH_WATER_MARK_SQL = """
SELECT greatest(max(landed_at), TIMESTAMPTZ '2012-08-30 00:00:00+00') AS mark,
       count(DISTINCT source_file) AS files
FROM air_readings
"""

NEW_AIR_FILES_AFTER_MARK_SQL = """
SELECT source_file, max(landed_at) AS landed_at, count(*) AS rows
FROM air_readings GROUP BY source_file
HAVING max(landed_at) > TIMESTAMPTZ '2022-10-01 00:00:00+00'
"""

SITE_COORDINATES_SQL = "SELECT shard, latitude, longitude FROM weather_sites"

RESOLVE_PLACES_SQL = """
SELECT s.site_code, s.city, s.state, s.country,
       arg_min(c.lat, c.rank) AS lat, arg_min(c.lon, c.rank) AS lon
FROM weather_sites s
LEFT JOIN place_candidates c
  ON c.city = s.city
 AND CASE WHEN s.country = 'US' THEN c.state = s.state ELSE c.country = s.country END
WHERE s.latitude IS NULL OR s.longitude IS NULL
GROUP BY s.site_code, s.city, s.state, s.country
"""

WEATHER_BRONZE_SQL = """
SELECT weather, base, visibility, dt, timezone, id, name, cod,
       coord.lon AS coord_lon, coord.lat AS coord_lat,
       main.temp AS main_temp, main.feels_like AS main_feels_like,
       main.temp_min AS main_temp_min, main.temp_max AS main_temp_max,
       main.pressure AS main_pressure, main.humidity AS main_humidity,
       main.sea_level AS main_sea_level, main.grnd_level AS main_grnd_level,
       wind.speed AS wind_speed, wind.deg AS wind_deg, wind.gust AS wind_gust,
       clouds."all" AS clouds_all, sys.type AS sys_type, sys.id AS sys_id,
       sys.country AS sys_country, sys.sunrise AS sys_sunrise, sys.sunset AS sys_sunset,
       shard, run_at
FROM weather_responses
"""

WEATHER_SILVER_SQL = """
SELECT coord.lon AS lon, coord.lat AS lat, main.temp AS temp, main.feels_like AS feels_like,
       CAST(main.humidity AS DOUBLE) AS humidity, CAST(main.sea_level AS DOUBLE) AS sea_level,
       CAST(main.grnd_level AS DOUBLE) AS grnd_level, wind.speed AS wind_speed,
       wind.gust AS wind_gust, dt AS datetime
FROM weather_responses
"""

WEATHER_FACT_SQL = f"""
WITH silver AS (SELECT DISTINCT * FROM ({WEATHER_SILVER_SQL})),
t AS (SELECT *, make_timestamp(datetime * 1000000) AS ts FROM silver
      WHERE lon IS NOT NULL AND lat IS NOT NULL)
SELECT temp AS temperature, feels_like, humidity, sea_level AS above_sea_level, wind_speed,
       wind_gust, concat_ws('-', year(ts), month(ts), day(ts), hour(ts)) AS time_id,
       concat_ws(', ', CAST({_dec_loc('lat')} AS VARCHAR), CAST({_dec_loc('lon')} AS VARCHAR))
         AS location_id
FROM t
"""

WEATHER_INCREMENTAL_LOAD_SQL = WEATHER_FACT_SQL

AIR_WEATHER_HOURLY_SQL = f"""
SELECT a.time_id, a.location_id, a.pm25_ppm, a.pm10_ppm, a.no2_ppm, a.o3_ppm,
       w.temperature, w.humidity, w.wind_speed
FROM ({AIR_FACT_SQL}) a JOIN ({WEATHER_FACT_SQL}) w USING (time_id, location_id)
"""

WEATHER_DAILY_SUMMARY_SQL = f"""
SELECT location_id, regexp_extract(time_id, '^(.*)-[^-]*$', 1) AS day, count(*) AS observations,
       {_mean('temperature')} AS mean_temperature, min(temperature) AS min_temperature,
       max(temperature) AS max_temperature, {_mean('humidity')} AS mean_humidity,
       {_mean('wind_speed')} AS mean_wind_speed, max(wind_gust) AS max_wind_gust
FROM ({WEATHER_FACT_SQL}) GROUP BY 1, 2
"""

_DECODED = ("CASE WHEN regexp_replace(raw_key, '%[0-9A-Fa-f]{2}', '', 'g') LIKE '%\\%%' ESCAPE '\\' "
            "THEN raw_key ELSE url_decode(replace(raw_key, '+', ' ')) END")

PARSE_NOTICES_SQL = f"""
WITH n AS (
  SELECT notice_id, body FROM object_notices
  WHERE json_valid(body) AND json_type(json_extract(body, '$.Records')) = 'ARRAY'
), r AS (
  SELECT notice_id, unnest(CAST(json_extract(body, '$.Records') AS JSON[])) AS rec FROM n
), wrapped AS (
  SELECT notice_id, json_extract_string(rec, '$.Sns.Message') AS msg FROM r
  WHERE json_extract(rec, '$.s3') IS NULL OR json_type(json_extract(rec, '$.s3')) = 'NULL'
), o AS (
  SELECT notice_id, json_extract_string(rec, '$.s3.bucket.name') AS bucket,
         json_extract_string(rec, '$.s3.object.key') AS raw_key
  FROM r WHERE json_type(json_extract(rec, '$.s3')) NOT IN ('NULL')
  UNION ALL
  SELECT notice_id, json_extract_string(w, '$.s3.bucket.name'), json_extract_string(w, '$.s3.object.key')
  FROM (SELECT notice_id, unnest(CAST(json_extract(msg, '$.Records') AS JSON[])) AS w FROM wrapped
        WHERE json_valid(msg) AND json_type(json_extract(msg, '$.Records')) = 'ARRAY')
), d AS (
  SELECT notice_id, bucket, raw_key, {_DECODED} AS object_key FROM o
  WHERE raw_key IS NOT NULL OR bucket IS NOT NULL
)
SELECT notice_id, bucket, raw_key, object_key,
       regexp_extract(object_key, '[^/]*$') AS file_name,
       'openaqstream/' || regexp_extract(object_key, '[^/]*$') AS landing_key
FROM d
"""

AIR_WEATHER_DAILY_SQL = f"""
SELECT location_id, regexp_extract(time_id, '^(.*)-[^-]*$', 1) AS day, count(*) AS pairs,
       {_mean('pm25_ppm')} AS mean_pm25_ppm, {_mean('no2_ppm')} AS mean_no2_ppm,
       {_mean('temperature')} AS mean_temperature, {_mean('humidity')} AS mean_humidity,
       {_mean('wind_speed')} AS mean_wind_speed
FROM ({AIR_WEATHER_HOURLY_SQL}) GROUP BY 1, 2
"""

WEATHER_POLL_COVERAGE_SQL = """
WITH listed AS (SELECT shard, count(*) AS listed FROM weather_sites GROUP BY shard),
runs AS (SELECT shard, run_at, count(*) AS responses, count(DISTINCT id) AS sites_responding
         FROM weather_responses GROUP BY shard, run_at)
SELECT r.shard, r.run_at, coalesce(l.listed, 0) AS listed, r.responses, r.sites_responding,
       greatest(coalesce(l.listed, 0) - r.sites_responding, 0) AS missing
FROM runs r LEFT JOIN listed l USING (shard)
"""

AIR_PARTICLES_RUNNING_DAY_SQL = """
WITH hourly AS (
  SELECT location, try_strptime(concat_ws('-', utc_year, utc_month, utc_day, utc_hour), '%Y-%m-%d-%H') AS hour,
         avg(DISTINCT CASE WHEN isfinite(pm25_ppm) THEN pm25_ppm END) AS pm25,
         avg(DISTINCT CASE WHEN isfinite(pm10_ppm) THEN pm10_ppm END) AS pm10
  FROM air_readings GROUP BY ALL
)
SELECT location, hour, avg(pm25) OVER w AS pm25_24h, count(pm25) OVER w AS pm25_hours,
       avg(pm10) OVER w AS pm10_24h, count(pm10) OVER w AS pm10_hours
FROM hourly WHERE hour IS NOT NULL
WINDOW w AS (PARTITION BY location ORDER BY hour RANGE BETWEEN INTERVAL 23 HOURS PRECEDING AND CURRENT ROW)
"""
