"""Tables that grow load by load: late and repeated data, retries, and new fields. All records are made up."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from lakelayer.jobs import activity, environment
from lakelayer.plans import weather
from lakelayer.schemas import WEATHER_SILVER
from lakelayer.sources.growing import land_records, landed_records
from lakelayer.streaming import environment as streams
from lakelayer.streaming import incremental
from lakelayer.streaming.gold_refresh import gold_state, refresh_gold
from lakelayer.streaming.gold_tables import add_air_readings, add_weather, pending_loads, publish_air_years

UTC = dt.timezone.utc
RECORD = "value string, run_at timestamp, shard int"


def _rows(df):
    return sorted(map(repr, df.collect()))


def _records(spark, hour, *values, shard=1):
    at = dt.datetime(2022, 8, 1, hour, 5, tzinfo=UTC)
    return spark.createDataFrame([(json.dumps(v) if isinstance(v, dict) else v, at, shard) for v in values], RECORD)


def test_a_new_field_becomes_a_column_in_any_order(spark, tmp_dir):
    declared = spark.createDataFrame([], "id bigint, main struct<temp double>").schema
    snapshots = [_records(spark, 1, {"id": 1, "main": {"temp": 3}}),
                 _records(spark, 2, {"id": 2, "main": {"temp": 1.5, "dew": 2}, "rain": {"1h": 1}, "tags": ["a"]}, "not json"),
                 _records(spark, 3, {"id": 3, "rain": {"1h": 0.25}, "none": None})]
    results = []
    for i, order in enumerate(permutations(snapshots)):
        for snapshot in order:
            land_records(snapshot, f"{tmp_dir}/{i}", declared)
        found = landed_records(spark, f"{tmp_dir}/{i}", last=["shard", "run_at"])
        results.append((sorted(found.columns), _rows(found.select(*sorted(found.columns)))))
    assert all(r == results[0] for r in results)
    got = {r["id"]: r for r in found.collect()}
    assert got[1]["rain_1h"] is None and got[2]["rain_1h"] == 1.0 and got[3]["rain_1h"] == 0.25
    assert got[1]["main_temp"] == 3.0 and got[2]["main_dew"] == 2.0 and got[2]["tags"] == ["a"] and got[None]["shard"] == 1


def test_landing_again_replaces_one_snapshot(spark, tmp_dir):
    declared = spark.createDataFrame([], "id bigint").schema
    land_records(_records(spark, 1, {"id": 1}), tmp_dir + "/t", declared)
    land_records(_records(spark, 1, {"id": 2}, shard=2), tmp_dir + "/t", declared)
    land_records(_records(spark, 1, {"id": 3, "x": 1}), tmp_dir + "/t", declared)
    assert sorted(r["id"] for r in landed_records(spark, tmp_dir + "/t").collect()) == [2, 3]
    with pytest.raises(ValueError, match="x holds double"):
        land_records(_records(spark, 2, {"id": 4, "x": "text"}), tmp_dir + "/t", declared)


def test_weather_duplicates_go_across_loads(spark, tmp_dir):
    def silver(*rows):
        return spark.createDataFrame([(1.0, 2.0, t, None, None, None, None, None, None, at) for t, at in rows], WEATHER_SILVER)
    day = 86_400
    state, fact = f"{tmp_dir}/state", f"{tmp_dir}/fact"
    loads = [silver((1.0, 10), (1.0, 10), (2.0, day)), silver((1.0, 10), (3.0, 20)), silver((2.0, day), (None, None)), silver((None, None))]
    for number, rows in enumerate(loads):
        add_weather(spark, rows, state, fact, number)
        add_weather(spark, rows, state, fact, number)
    everything = loads[0].union(loads[1]).union(loads[2]).union(loads[3])
    assert _rows(spark.read.parquet(fact).select(*weather.FACT_COLUMNS)) == _rows(weather.weather_fact(everything))


def test_air_loads_in_any_split_equal_a_backfill(spark, data_dir, tmp_dir):
    silver = environment.readings(spark, os.path.join(data_dir, "odd"))
    incremental.air_backfill(spark, silver, f"{tmp_dir}/whole")
    part = F.pmod(F.xxhash64("source_file", "location"), F.lit(3))
    for load in range(3):
        add_air_readings(silver.where(part == load), f"{tmp_dir}/state", load)
        if load != 1:
            # The second load was stored by a run that stopped before publishing; its retry stores it again.
            add_air_readings(silver.where(part == load), f"{tmp_dir}/state", load)
            years = {y for _, y in pending_loads(spark, f"{tmp_dir}/state", max(load - 1, 0))}
            publish_air_years(spark, f"{tmp_dir}/state", f"{tmp_dir}/gold", sorted(years))
    for table in ("air_fact", "air_location", "air_time"):
        whole = spark.read.parquet(f"{tmp_dir}/whole/{table}")
        assert _rows(spark.read.parquet(f"{tmp_dir}/gold/{table}").select(*whole.columns)) == _rows(whole)


def test_the_air_feed_takes_late_and_repeated_records(spark, tmp_dir):
    def record(hour, parameter, value, day=1):
        return json.dumps({"location": "A", "city": "B", "country": "C", "latitude": 1.5, "utc_year": 2022, "utc_month": 8,
                           "utc_day": day, "utc_hour": hour, "parameter": parameter, "value": value})
    feed = f"{tmp_dir}/feed"
    os.makedirs(feed)
    waves = [{"b": [record(1, "pm25", 4), record(1, "pm25", 4), "{broken"], "c": [record(2, "o3", 1, day=2)]},
             {"a": [record(1, "pm25", 8), record(1, "co", 2)], "d": [record(1, "xy", 9), record(3, "o3", 5, day=2)]}, {}]
    for wave in waves:
        for name, lines in wave.items():
            with open(f"{feed}/{name}.json", "w") as f:
                f.write("\n".join(lines) + "\n")
        streams.air_feed_stream(spark, feed, f"{tmp_dir}/bronze", f"{tmp_dir}/silver", f"{tmp_dir}/checkpoint")
    silver = spark.read.parquet(f"{tmp_dir}/silver").select("utc_day", "utc_hour", "`pm25 ppm`", "`co ppm`", "`o3 ppm`")
    assert sorted(map(tuple, silver.collect())) == [(1, 1, 6.0, 2.0, None), (2, 2, None, None, 1.0), (2, 3, None, None, 5.0)]
    bronze = spark.read.parquet(f"{tmp_dir}/bronze")
    assert sorted(r["value"] for r in bronze.collect()) == sorted(line for wave in waves for lines in wave.values() for line in lines)
    assert {os.path.basename(r["file"]) for r in bronze.collect()} == {"a.json", "b.json", "c.json", "d.json"}


def test_the_air_feed_rebuilds_a_day_once_for_many_batches(spark, tmp_dir, monkeypatch):
    feed, written, write = f"{tmp_dir}/feed", [], streams.write_partitioned
    monkeypatch.setattr(streams, "write_partitioned", lambda df, path, *a, **k: (written.append(path), write(df, path, *a, **k)))
    os.makedirs(feed)
    for hour in range(3):
        with open(f"{feed}/{hour}.json", "w") as f:
            f.write(json.dumps({"location": "A", "utc_year": 2022, "utc_month": 8, "utc_day": 1, "utc_hour": hour, "parameter": "co", "value": 1}))
    for _ in range(2):
        streams.air_feed_stream(spark, feed, f"{tmp_dir}/bronze", f"{tmp_dir}/silver", f"{tmp_dir}/checkpoint", max_files_per_trigger=1)
    assert spark.read.parquet(f"{tmp_dir}/silver").count() == 3 and written == [f"{tmp_dir}/silver"]


def test_gold_refresh_by_modification_time(spark, data_dir, tmp_dir):
    root = os.path.join(data_dir, "sf0.001")
    readings = environment.readings(spark, root)
    silver = environment.weather_silver(spark, root)
    air_files, weather_files, gold = f"{tmp_dir}/air", f"{tmp_dir}/weather", f"{tmp_dir}/gold"

    def land(df, folder, minute):
        df.coalesce(1).write.parquet(folder)
        stamp = dt.datetime(2022, 8, 1, 12, minute, tzinfo=UTC).timestamp()
        for name in os.listdir(folder):
            os.utime(f"{folder}/{name}", (stamp, stamp))

    half = F.pmod("utc_hour", F.lit(2))
    for wave in (0, 1):
        land(readings.where(half == wave), f"{air_files}/{wave}", wave)
        # Every weather row comes twice, in different runs.
        land(silver, f"{weather_files}/{wave}", 10 + wave)
        assert refresh_gold(spark, air_files, weather_files, gold)
    assert not refresh_gold(spark, air_files, weather_files, gold)
    got = {r["table_name"]: (r["rows"], r["mark"].astimezone(UTC).minute) for r in gold_state(spark, gold).collect()}
    assert got == {"fact": (environment.air_fact(spark, root).count(), 1), "location": (environment.air_location_dim(spark, root).count(), 1),
                   "time": (environment.air_time_dim(spark, root).count(), 1), "weather": (weather.weather_fact(silver).count(), 11)}


def test_archive_months_are_read_alone(spark, tmp_dir):
    events = {"2020/01/2020-01-31-23.json.gz": [{"id": "1", "type": "PushEvent", "created_at": "2020-02-01T00:00:00Z", "payload": {
                  "commits": [], "size": 0}}, {"id": "2", "actor": {"login": 'a "quoted"\n\U0001f600'}}],
              "2020/02/2020-02-01-00.json.gz": [{"id": "3", "payload": {"commits": [{"message": "m" * 50_000, "sha": "s"}]}}]}
    for name, lines in events.items():
        os.makedirs(os.path.dirname(f"{tmp_dir}/archive/{name}"))
        with gzip.open(f"{tmp_dir}/archive/{name}", "wt") as f:
            f.write("\n".join(map(json.dumps, lines)))
    got = {r["unique_id"]: r for r in activity.load_archive(spark, f"{tmp_dir}/archive", f"{tmp_dir}/silver").collect()}
    assert sorted(got) == ["1", "2", "3"] and got["1"]["month"] == 2
    assert got["1"]["commits_message"] == [] and got["2"]["commits_message"] is None
    assert got["2"]["actor_login"] == 'a "quoted"\n\U0001f600' and got["3"]["commits_message"] == ["m" * 50_000]
    january = activity.load_archive(spark, f"{tmp_dir}/archive", f"{tmp_dir}/silver", [(2020, 1)])
    assert sorted(r["unique_id"] for r in january.collect()) == ["1", "2"]
