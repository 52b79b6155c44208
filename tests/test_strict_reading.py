"""Text and files are read strictly: nothing is guessed, and nothing stored is lost."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from lakelayer.functions.scalars import numeric_text, parse_instant, parse_local_timestamp, round_coordinate
from lakelayer.jobs import environment
from lakelayer.plans.notices import parseable
from lakelayer.streaming import incremental


def values(spark, rows, kind, column):
    return [r[0] for r in spark.createDataFrame([(r,) for r in rows], f"c {kind}").select(column).collect()]


def test_partial_timestamps_are_null(spark):
    got = values(spark, ["T12:30", "2020", "2020-01-03T14:22:05Z", ""], "string", parse_instant("c"))
    assert [x is not None for x in got] == [False, False, True, False]
    got = values(spark, ["2020", "2020-01-03", "2020-01-03 04:05:06"], "string", parse_local_timestamp("c"))
    assert got == [None, dt.datetime(2020, 1, 3), dt.datetime(2020, 1, 3, 4, 5, 6)]


def test_only_number_text_counts_as_a_number(spark):
    assert values(spark, ["12", "1.5", "nan", "inf", "1d", "7f", "main"], "string", numeric_text("c")) \
        == [12.0, 1.5, None, None, None, None, None]


def test_coordinates_are_rounded_once(spark):
    got = values(spark, [41.123449996, -41.12345], "double", round_coordinate("c").cast("double"))
    assert got == [41.1234, -41.1235]


def test_json_validity(spark):
    bodies = ['{"a": 1}', '{"a": 1} more', '{"a": 1, "a": 2}', '{"a": ', None]
    df = spark.createDataFrame([(b,) for b in bodies], "body string")
    assert [r[0] for r in df.select(parseable()).collect()] == [True, False, True, False, False]


def test_air_measures_in_either_spelling(spark, sf0001, tmp_dir):
    new = environment.readings(spark, sf0001).limit(50).cache()
    old = new.withColumnsRenamed({c: c.replace("_ppm", " ppm") for c in new.columns if c.endswith("_ppm")})
    new.write.parquet(f"{tmp_dir}/air_readings.parquet")
    old.write.mode("append").parquet(f"{tmp_dir}/air_readings.parquet")
    counts = lambda df: df.agg(F.count("pm25_ppm")).first()[0]
    assert counts(environment.readings(spark, tmp_dir)) == 2 * counts(new) > 0


def test_new_weather_fields_reach_bronze(spark, sf0001, tmp_dir):
    stored = environment.responses(spark, sf0001).limit(5)
    stored.withColumn("rain", F.lit(0.5)).write.parquet(f"{tmp_dir}/weather_responses.parquet")
    assert "rain" in environment.weather_bronze(spark, tmp_dir).columns


def test_a_weather_load_stopped_before_its_mark_leaves_no_extra_rows(spark, sf0001, tmp_dir, monkeypatch):
    landed = environment.responses(spark, sf0001)
    cut = incremental.arrival_cuts(landed, "run_at", 2)[0]
    with monkeypatch.context() as stopped:
        stopped.setattr(incremental, "write_mark", lambda *a: None)
        incremental.load_new_weather_snapshots(spark, landed, f"{tmp_dir}/stopped", until=cut)
    for name in ("stopped", "clean"):
        incremental.load_new_weather_snapshots(spark, landed, f"{tmp_dir}/{name}")
    rows = [spark.read.parquet(f"{tmp_dir}/{name}/weather_fact").count() for name in ("stopped", "clean")]
    assert rows[0] == rows[1] > 0


def test_a_backfill_replaces_all_air_tables(spark, sf0001, tmp_dir):
    silver = environment.readings(spark, sf0001)
    incremental.air_backfill(spark, silver, tmp_dir, months=(8,))
    incremental.air_backfill(spark, silver, tmp_dir, months=(9,))
    for name in ("air_fact", "air_time"):
        months = spark.read.parquet(f"{tmp_dir}/{name}").select(F.split("time_id", "-")[1]).distinct().collect()
        assert [r[0] for r in months] == ["9"]
