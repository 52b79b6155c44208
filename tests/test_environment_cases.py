"""Hand-worked environment cases: period averages, keys, geocoding, notices, loads."""

from __future__ import annotations

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from lakelayer.functions.scalars import from_epoch, location_key, time_key
from lakelayer.plans import air, notices, weather
from lakelayer.schemas import AIR_SILVER, OBJECT_NOTICE, PLACE_CANDIDATE, WEATHER_SITE
from lakelayer.sources.files import list_files, read_modified_after
from lakelayer.streaming import incremental

UTC = dt.timezone.utc


def rows(*specs):
    """Air readings ``(location, month, day, pm25, landed day)`` at one made-up site."""
    out = []
    for loc, month, day, value, landed in specs:
        out.append({"location": loc, "city": "X", "country": "BR", "latitude": 41.5,
                    "longitude": -81.69368, "utc_year": 2022, "utc_month": month, "utc_day": day,
                    "utc_hour": 3, "pm25_ppm": value, "source_file": f"f{landed}",
                    "landed_at": dt.datetime(2022, 10, landed, tzinfo=UTC)})
    return out


def test_period_averages_use_full_calendar_keys(spark):
    df = spark.createDataFrame(rows(("s", 8, 5, 10.0, 1), ("s", 8, 5, 20.0, 1),
                                    ("s", 9, 5, 60.0, 1)), AIR_SILVER)
    got = sorted((r.utc_month, r.pm25_ppm_daily, r.pm25_ppm_monthly, r.pm25_ppm_yearly)
                 for r in air.air_enriched(df).collect())
    assert got == [(8, 15.0, 15.0, 30.0), (8, 15.0, 15.0, 30.0), (9, 60.0, 60.0, 30.0)]
    as_written = {r.pm25_ppm_daily for r in air.air_enriched(df, as_written=True).collect()}
    assert as_written == {30.0}


def test_duplicates_weigh_before_removal(spark):
    df = spark.createDataFrame(rows(("s", 8, 5, 10.0, 1), ("s", 8, 5, 10.0, 1),
                                    ("s", 8, 5, 40.0, 1)), AIR_SILVER)
    out = air.air_enriched(df).collect()
    assert len(out) == 2 and {r.pm25_ppm_daily for r in out} == {20.0}


def test_trailing_space_makes_another_location(spark):
    df = spark.createDataFrame(rows(("s", 8, 5, 10.0, 1), ("s ", 8, 5, 30.0, 1)), AIR_SILVER)
    assert {r.pm25_ppm_daily for r in air.air_enriched(df).collect()} == {10.0, 30.0}
    conflicts = air.air_location_conflicts(air.air_location_dim(air.air_enriched(df))).first()
    assert (conflicts.rows, conflicts.names) == (2, 2)


def test_nan_is_ignored(spark):
    df = spark.createDataFrame(rows(("s", 8, 5, float("nan"), 1), ("s", 8, 5, 4.0, 1)), AIR_SILVER)
    assert {r.pm25_ppm_daily for r in air.air_enriched(df).collect()} == {4.0}


def test_keys(spark):
    df = spark.createDataFrame([(41.5, -81.69368, 1659668400), (0.0005, -0.00001, 0)],
                               "lat double, lon double, t bigint")
    ts = from_epoch("t")
    got = df.select(location_key("lat", "lon").alias("k"),
                    location_key("lat", "lon", fixed=False).alias("legacy"),
                    time_key(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts)).alias("t"))
    assert [tuple(r) for r in got.collect()] == [
        ("41.5000, -81.6937", "41.5, -81.6937", "2022-8-5-3"),
        ("0.0005, 0.0000", "5.0E-4, 0.0", "1970-1-1-0")]


def test_resolve_places_takes_lowest_matching_rank(spark):
    sites = spark.createDataFrame([
        {"site_code": "a", "site_name": "A", "city": "Springfield", "state": "OR",
         "country": "US", "shard": 1},
        {"site_code": "b", "site_name": "B", "city": "Nowhere", "state": None,
         "country": "FR", "shard": 1},
        {"site_code": "c", "site_name": "C", "latitude": 1.0, "longitude": 2.0,
         "city": "Springfield", "state": "OR", "country": "US", "shard": 1}], WEATHER_SITE)
    cands = spark.createDataFrame([
        {"city": "Springfield", "rank": 1, "name": "S", "state": "IL", "country": "US",
         "lat": 1.0, "lon": 1.0},
        {"city": "Springfield", "rank": 3, "name": "S", "state": "OR", "country": "US",
         "lat": 3.0, "lon": 3.0},
        {"city": "Springfield", "rank": 2, "name": "S", "state": "OR", "country": "US",
         "lat": 2.0, "lon": 2.0}], PLACE_CANDIDATE)
    got = {r.site_code: (r.lat, r.lon) for r in weather.resolve_places(sites, cands).collect()}
    assert got == {"a": (2.0, 2.0), "b": (None, None)}


def test_notice_with_two_records_and_wrapped_and_broken(spark):
    # Notice bodies are made up for the test; the third one is deliberately truncated.
    direct = ('{"Records":[{"s3":{"bucket":{"name":"b"},"object":{"key":"in/a+b%3D1.json"}}},'
              '{"s3":{"bucket":{"name":"b"},"object":{"key":"in/c.json"}}}]}')
    wrapped = ('{"Records":[{"Sns":{"Message":"{\\"Records\\":[{\\"s3\\":{\\"bucket\\":'
               '{\\"name\\":\\"w\\"},\\"object\\":{\\"key\\":\\"x/caf%C3%A9.json\\"}}}]}"}}]}')
    broken = '{"Records":[{"s3":{"bucket"'
    now = dt.datetime(2022, 7, 1, tzinfo=UTC)
    df = spark.createDataFrame([("1", now, direct), ("2", now, wrapped), ("3", now, broken)],
                               OBJECT_NOTICE)
    got = sorted((r.notice_id, r.object_key, r.file_name, r.landing_key)
                 for r in notices.parse_notices(df).collect())
    assert got == [("1", "in/a b=1.json", "a b=1.json", "openaqstream/a b=1.json"),
                   ("1", "in/c.json", "c.json", "openaqstream/c.json"),
                   ("2", "x/café.json", "café.json", "openaqstream/café.json")]
    assert [r.notice_id for r in notices.quarantined(df).collect()] == ["3"]


def test_modified_after_is_strict(spark, tmp_dir):
    base = os.path.join(tmp_dir, "silver")
    for name, minute in (("a", 0), ("b", 30)):
        spark.createDataFrame([(name,)], "v string").coalesce(1).write.parquet(f"{base}/{name}")
        stamp = dt.datetime(2022, 8, 1, 12, minute, tzinfo=UTC).timestamp()
        for f in os.listdir(f"{base}/{name}"):
            os.utime(f"{base}/{name}/{f}", (stamp, stamp))
    schema = spark.createDataFrame([], "v string").schema
    got = read_modified_after(spark, base, dt.datetime(2022, 8, 1, 12, 0), schema)
    assert [r.v for r in got.collect()] == ["b"]
    listed = list_files(spark, base).where(F.col("path").endswith(".parquet"))
    assert listed.count() == 2


def test_marks_are_per_table(spark, tmp_dir):
    gold = os.path.join(tmp_dir, "gold")
    assert incremental.read_mark(spark, gold, "air_fact") == incremental.MARK_FLOOR
    incremental.write_mark(spark, gold, "weather_fact", dt.datetime(2022, 9, 1, tzinfo=UTC))
    assert incremental.read_mark(spark, gold, "air_fact") == incremental.MARK_FLOOR
    assert incremental.read_mark(spark, gold, "weather_fact") == dt.datetime(2022, 9, 1, tzinfo=UTC)


def test_incremental_air_equals_backfill_and_reruns_change_nothing(spark, tmp_dir):
    df = spark.createDataFrame(rows(("s", 8, 5, 10.0, 1), ("s", 8, 5, 30.0, 3)), AIR_SILVER)
    gold = os.path.join(tmp_dir, "gold")
    first = dt.datetime(2022, 10, 2, tzinfo=UTC)
    assert incremental.load_new_air_files(spark, df, gold, until=first)
    assert {r.pm25_ppm_daily for r in spark.read.parquet(f"{gold}/air_fact").collect()} == {10.0}
    # A file landing exactly at the mark is not new.
    assert not incremental.load_new_air_files(spark, df, gold, until=dt.datetime(2022, 10, 1, tzinfo=UTC))
    assert incremental.load_new_air_files(spark, df, gold)
    assert not incremental.load_new_air_files(spark, df, gold)
    fact = spark.read.parquet(f"{gold}/air_fact").collect()
    assert sorted(r.pm25_ppm_daily for r in fact) == [20.0, 20.0]
    assert spark.read.parquet(f"{gold}/air_location").count() == 1
    assert spark.read.parquet(f"{gold}/air_time").count() == 1


def test_distinct_actor_estimates_are_close(spark, data_dir):
    from lakelayer.jobs import activity
    root = os.path.join(data_dir, "sf0.01")
    silver = activity.silver_events(spark, root)
    exact = {(r.repo_id, r.year, r.month, r.day): r.n for r in silver.groupBy(
        "repo_id", "year", "month", "day").agg(F.countDistinct("actor_login").alias("n")).collect()}
    for r in activity.distinct_actors_per_repo_day_approx(spark, root).collect():
        true = exact[(r.repo_id, r.year, r.month, r.day)]
        assert r.approx_actors >= 1
        assert abs(r.approx_actors - true) <= (2 if true < 20 else 0.1 * true)


def test_language_model_holds_out_ninety_percent(spark, data_dir):
    from lakelayer.jobs import language
    rows = language.language_holdout_accuracy(spark, os.path.join(data_dir, "sf0.01")).collect()
    assert sum(r.correct for r in rows) >= 0.9 * sum(r.documents for r in rows)


def test_texts_stay_behind_when_labels_are_joined(spark):
    from lakelayer.operators.language import detect_language, train_word_profiles
    docs = spark.createDataFrame([("the cat", "en"), ("die Katze", "de"), ("the cat", "en")], "text string, lang string")
    labelled = detect_language(docs, "text", train_word_profiles(docs), "found").select("lang", "found")
    assert sorted(map(tuple, labelled.collect())) == [("de", "de"), ("en", "en"), ("en", "en")]
    plan = labelled._jdf.queryExecution().optimizedPlan().toString()
    assert not [line for line in plan.splitlines() if re.search(r"Join.*sha1", line)]


def test_language_labels_and_unknown_text(spark, data_dir):
    from lakelayer.jobs import language
    profiles = language.train(spark, os.path.join(data_dir, "sf0.01"))
    df = spark.createDataFrame([("Fix the typo in the readme and update the tests",), ("",),
                                ("🙂 !!!",), (None,)], "message string")
    labelled = language.detect_language(df, "message", profiles)
    assert {r.message: r.language for r in labelled.collect()} == {
        "Fix the typo in the readme and update the tests": "en", "": None, "🙂 !!!": None, None: None}


def test_rare_training_words_are_known(spark):
    from lakelayer.operators.language import detect_language, train_word_profiles
    docs = spark.createDataFrame([("the " * 500 + "zyzzyva", "en"), ("der " * 500, "de")], "text string, lang string")
    df = spark.createDataFrame([("zyzzyva",), ("unknown",)], "message string")
    assert {r.message: r.language for r in detect_language(df, "message", train_word_profiles(docs)).collect()} \
        == {"zyzzyva": "en", "unknown": None}


def test_load_new_files_by_modification_time(spark, tmp_dir):
    source, gold = os.path.join(tmp_dir, "silver"), os.path.join(tmp_dir, "gold")
    schema = spark.createDataFrame([], "v int").schema

    def land(name, value, minute):
        spark.createDataFrame([(value,)], schema).coalesce(1).write.parquet(f"{source}/{name}")
        stamp = dt.datetime(2022, 8, 1, 12, minute, tzinfo=UTC).timestamp()
        for f in os.listdir(f"{source}/{name}"):
            os.utime(f"{source}/{name}/{f}", (stamp, stamp))

    def loaded():
        return sorted(r.v for r in spark.read.parquet(f"{gold}/t").collect())

    land("a", 1, 0)
    assert incremental.load_new_files(spark, source, gold, "t", schema, lambda d: d)
    assert not incremental.load_new_files(spark, source, gold, "t", schema, lambda d: d)
    land("b", 2, 0)   # modified exactly at the mark: not new
    land("c", 3, 5)
    assert incremental.load_new_files(spark, source, gold, "t", schema, lambda d: d)
    assert loaded() == [1, 3]
    # A write to another table does not move this table's mark.
    incremental.write_mark(spark, gold, "other", dt.datetime(2030, 1, 1, tzinfo=UTC))
    land("d", 4, 9)
    assert incremental.load_new_files(spark, source, gold, "t", schema, lambda d: d)
    assert loaded() == [1, 3, 4]


def test_read_coordinates_by_position_and_shard(spark, tmp_dir):
    from lakelayer.sources.files import read_coordinates
    for shard, rows in ((1, "a,Site A,41.5,-81.7\nb,Site B,,\n"), (2, "c,Site C,10,20\n")):
        with open(os.path.join(tmp_dir, f"coordinates_{shard}.csv"), "w") as f:
            f.write("code,name,lat_x,lon_y\n" + rows)
    got = sorted((tuple(r) for r in read_coordinates(spark, tmp_dir).collect()), key=repr)
    assert got == [(1, 41.5, -81.7), (1, None, None), (2, 10.0, 20.0)]


def test_ingest_stream_lands_each_file_once(spark, tmp_dir):
    from lakelayer.streaming.environment import ingest_stream
    feed = os.path.join(tmp_dir, "feed")
    os.makedirs(feed)
    bronze, checkpoint = os.path.join(tmp_dir, "bronze"), os.path.join(tmp_dir, "ck")
    # Feed lines are made up for the test.
    for name, lines in (("a.ndjson", ['{"v": 1}', '{"v": 2}']), ("b.ndjson", ['{"v": 3}'])):
        with open(os.path.join(feed, name), "w") as f:
            f.write("\n".join(lines) + "\n")
    ingest_stream(spark, feed, bronze, checkpoint)
    with open(os.path.join(feed, "c.ndjson"), "w") as f:
        f.write('{"v": 4}\n')
    ingest_stream(spark, feed, bronze, checkpoint)
    ingest_stream(spark, feed, bronze, checkpoint)
    got = sorted((r.file_name, r.value) for r in spark.read.parquet(bronze).collect())
    assert got == [("a.ndjson", '{"v": 1}'), ("a.ndjson", '{"v": 2}'), ("b.ndjson", '{"v": 3}'),
                   ("c.ndjson", '{"v": 4}')]


def test_weather_load_repeated_after_a_crash_adds_nothing(spark, data_dir, tmp_dir, monkeypatch):
    from lakelayer.jobs import environment
    from lakelayer.plans import weather as weather_plan
    root = os.path.join(data_dir, "sf0.001")
    landed = environment.responses(spark, root)
    gold = os.path.join(tmp_dir, "gold")
    real_write_mark = incremental.write_mark

    def crash(*args, **kwargs):
        raise RuntimeError("stopped before the mark was logged")

    monkeypatch.setattr(incremental, "write_mark", crash)
    with pytest.raises(RuntimeError):
        incremental.load_new_weather_snapshots(spark, landed, gold)
    monkeypatch.setattr(incremental, "write_mark", real_write_mark)
    assert incremental.load_new_weather_snapshots(spark, landed, gold)
    assert not incremental.load_new_weather_snapshots(spark, landed, gold)
    expected = weather_plan.weather_fact(weather_plan.weather_silver(
        weather_plan.weather_bronze(landed)))
    got = spark.read.parquet(f"{gold}/weather_fact").select(*expected.columns)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(
        map(tuple, expected.collect()), key=repr)


def test_latest_notice_wins_per_landing_key(spark):
    # Notice bodies are made up for the test; the wrapped message of "3" is not valid JSON.
    def body(key):
        return '{"Records":[{"s3":{"bucket":{"name":"b"},"object":{"key":"%s"}}}]}' % key
    early, late = dt.datetime(2022, 7, 1, tzinfo=UTC), dt.datetime(2022, 7, 2, tzinfo=UTC)
    df = spark.createDataFrame([
        ("1", early, body("x/f.json")), ("2", late, body("y/f.json")),
        ("3", late, '{"Records":[{"Sns":{"Message":"{not json"}}]}')], OBJECT_NOTICE)
    parsed = notices.parse_notices(df, keep=("received_at",))
    assert parsed.where(F.col("notice_id") == "3").count() == 0
    row = notices.latest_landing(parsed).first()
    assert (row.landing_key, row.object_key) == ("openaqstream/f.json", "y/f.json")


def test_time_key_skips_null_parts(spark):
    df = spark.createDataFrame([(2022, None, 5, 3)], "y int, m int, d int, h int")
    assert df.select(time_key("y", "m", "d", "h")).first()[0] == "2022-5-3"


def test_backfill_twice_leaves_the_same_tables(spark, data_dir, tmp_dir):
    from lakelayer.jobs import environment
    root = os.path.join(data_dir, "sf0.001")
    gold = os.path.join(tmp_dir, "gold")
    silver = environment.readings(spark, root)

    def tables():
        return [sorted(map(repr, spark.read.parquet(f"{gold}/{t}").collect()))
                for t in ("air_fact", "air_location", "air_time")]

    incremental.air_backfill(spark, silver, gold)
    first = tables()
    incremental.air_backfill(spark, silver, gold)
    assert tables() == first
    assert len(first[0]) == environment.air_fact(spark, root).count()
