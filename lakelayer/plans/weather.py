"""Weather: landed responses → bronze → silver → fact keyed like the air star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakelayer.functions.scalars import from_epoch, location_key, time_key
from lakelayer.operators.columns import flatten, require
from lakelayer.operators.periods import SUM_TYPE, exact_mean

SILVER_COLUMNS = ["lon", "lat", "temp", "feels_like", "humidity", "sea_level", "grnd_level",
                  "wind_speed", "wind_gust", "datetime"]
FACT_COLUMNS = ["temperature", "feels_like", "humidity", "above_sea_level", "wind_speed",
                "wind_gust", "time_id", "location_id"]
CARRIED = ["shard", "run_at"]


def weather_bronze(responses: DataFrame) -> DataFrame:
    """One flat row per response: struct fields become ``<struct>_<field>``; lists stay whole."""
    flat = flatten(responses, scalars_first=True)
    return flat.select(*[c for c in flat.columns if c not in CARRIED],
                       *[c for c in CARRIED if c in flat.columns])


def weather_silver(bronze: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Bronze names → the names and types the gold job reads, and the columns ``keep`` as they are."""
    def opt(name: str):
        return F.col(name) if name in bronze.columns else F.lit(None)

    return bronze.select(
        opt("coord_lon").cast("double").alias("lon"), opt("coord_lat").cast("double").alias("lat"),
        opt("main_temp").cast("double").alias("temp"),
        opt("main_feels_like").cast("double").alias("feels_like"),
        opt("main_humidity").cast("double").alias("humidity"),
        opt("main_sea_level").cast("double").alias("sea_level"),
        opt("main_grnd_level").cast("double").alias("grnd_level"),
        opt("wind_speed").cast("double").alias("wind_speed"),
        opt("wind_gust").cast("double").alias("wind_gust"),
        opt("dt").cast("bigint").alias("datetime"), *keep,
    )


def fact_columns(silver: DataFrame) -> DataFrame:
    """Fact projection of silver rows with both coordinates (no duplicate removal)."""
    ts = from_epoch("datetime")
    located = require(silver, ["lon", "lat"])
    return located.select(
        F.col("temp").alias("temperature"), "feels_like", "humidity",
        F.col("sea_level").alias("above_sea_level"), "wind_speed", "wind_gust",
        time_key(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts)).alias("time_id"),
        location_key("lat", "lon").alias("location_id"),
    )


def weather_fact(silver: DataFrame) -> DataFrame:
    """Remove exact duplicate silver rows, require coordinates, project the fact."""
    return fact_columns(silver.select(*SILVER_COLUMNS).distinct())


def weather_daily_summary(fact: DataFrame) -> DataFrame:
    """Per location and day: observations and temperature, humidity and wind figures."""
    day = F.regexp_extract("time_id", r"^(.*)-[^-]*$", 1)

    def mean(c: str):
        return exact_mean(F.sum(F.col(c).cast(SUM_TYPE)), F.count(c))

    return fact.withColumn("day", day).groupBy("location_id", "day").agg(
        F.count(F.lit(1)).alias("observations"), mean("temperature").alias("mean_temperature"),
        F.min("temperature").alias("min_temperature"),
        F.max("temperature").alias("max_temperature"),
        mean("humidity").alias("mean_humidity"), mean("wind_speed").alias("mean_wind_speed"),
        F.max("wind_gust").alias("max_wind_gust"))


def resolve_places(sites: DataFrame, candidates: DataFrame) -> DataFrame:
    """Coordinates for sites that have none, from geocoding candidates.

    A candidate must share the site's city exactly; a US site then needs the
    same state, any other site the same country. The lowest-ranked match wins.
    Candidates per city are few, so the join is light whatever the skew of sites.
    """
    missing = sites.where(F.col("latitude").isNull() | F.col("longitude").isNull()).select(
        "site_code", "city", "state", "country")
    cand = candidates.select(F.col("city").alias("c_city"), F.col("rank").alias("c_rank"),
                             F.col("state").alias("c_state"), F.col("country").alias("c_country"),
                             F.col("lat").alias("c_lat"), F.col("lon").alias("c_lon"))
    matches = F.when(F.col("country") == "US", F.col("c_state") == F.col("state")) \
        .otherwise(F.col("c_country") == F.col("country"))
    joined = missing.join(cand, (F.col("city") == F.col("c_city")) & matches, "left")
    best = F.min_by(F.struct(F.col("c_lat").alias("lat"), F.col("c_lon").alias("lon")),
                    F.col("c_rank"))
    return (joined.groupBy("site_code", "city", "state", "country").agg(best.alias("b"))
            .select("site_code", "city", "state", "country", F.col("b.lat").alias("lat"),
                    F.col("b.lon").alias("lon")))


def poll_coverage(responses: DataFrame, sites: DataFrame) -> DataFrame:
    """Per shard and poll run: listed sites, responses, responding sites and the gap.

    A poll run that answers for fewer sites than its shard lists points at
    failed or throttled requests.
    """
    listed = sites.groupBy("shard").agg(F.count(F.lit(1)).alias("listed"))
    runs = responses.groupBy("shard", "run_at").agg(
        F.count(F.lit(1)).alias("responses"), F.countDistinct("id").alias("sites_responding"))
    joined = runs.join(listed, "shard", "left")
    return joined.select(
        "shard", "run_at", F.coalesce("listed", F.lit(0)).alias("listed"), "responses",
        "sites_responding",
        F.greatest(F.coalesce("listed", F.lit(0)) - F.col("sites_responding"), F.lit(0))
        .alias("missing"))


def air_weather_daily(pairs: DataFrame) -> DataFrame:
    """Daily means of paired air and weather readings per location."""
    day = F.regexp_extract("time_id", r"^(.*)-[^-]*$", 1)

    def mean(c: str):
        return exact_mean(F.sum(F.col(c).cast(SUM_TYPE)), F.count(c))

    return pairs.withColumn("day", day).groupBy("location_id", "day").agg(
        F.count(F.lit(1)).alias("pairs"), mean("pm25_ppm").alias("mean_pm25_ppm"),
        mean("no2_ppm").alias("mean_no2_ppm"), mean("temperature").alias("mean_temperature"),
        mean("humidity").alias("mean_humidity"), mean("wind_speed").alias("mean_wind_speed"))
