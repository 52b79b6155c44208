"""Readers, writers and column operators on small tables built here."""

from __future__ import annotations

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from lakelayer.operators.columns import (
    fill_nulls, flatten, project, recase_columns, rename_columns, require,
)
from lakelayer.sources.files import (
    append_table, land_snapshot, read_json, read_partitions, read_table, write_many,
    write_partitioned, write_table,
)

UTC = dt.timezone.utc


def test_json_with_declared_schema_and_flatten(spark, tmp_dir):
    path = os.path.join(tmp_dir, "w.json")
    with open(path, "w") as f:
        f.write(json.dumps({"coord": {"lon": 1.5, "lat": 2.5}, "name": "a", "list": [1, 2]}) + "\n")
        f.write(json.dumps({"coord": None, "name": "b"}) + "\n")
    schema = "coord struct<lon: double, lat: double>, name string, list array<int>"
    flat = flatten(read_json(spark, path, spark.createDataFrame([], schema).schema),
                   scalars_first=True)
    assert flat.columns == ["name", "list", "coord_lon", "coord_lat"]
    assert sorted(tuple(r) for r in flat.collect()) == [("a", [1, 2], 1.5, 2.5),
                                                        ("b", None, None, None)]


def test_partition_pruning_reaches_the_scan(spark, tmp_dir):
    df = spark.createDataFrame([(y, m, y * 100 + m) for y in (2018, 2019) for m in (1, 2)],
                               "year int, month int, v int")
    write_partitioned(df, os.path.join(tmp_dir, "t"), ["year", "month"])
    picked = read_partitions(spark, os.path.join(tmp_dir, "t"), year=2019, month=[2])
    assert [r.v for r in picked.collect()] == [201902]
    plan = picked._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(year" in plan


def test_dynamic_overwrite_replaces_only_written_partitions(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t")
    write_partitioned(spark.createDataFrame([(1, "a"), (2, "b")], "p int, v string"), path, ["p"])
    write_partitioned(spark.createDataFrame([(2, "c")], "p int, v string"), path, ["p"])
    assert sorted(tuple(r) for r in read_table(spark, path).select("p", "v").collect()) == [
        (1, "a"), (2, "c")]


def test_snapshot_rerun_replaces_its_hour_and_shard_only(spark, tmp_dir):
    path = os.path.join(tmp_dir, "landing")
    hour = dt.datetime(2022, 8, 1, 13, 0, tzinfo=UTC)
    first = spark.createDataFrame([(1, hour, "x"), (2, hour, "y")], "shard int, run_at timestamp, v string")
    land_snapshot(first, path)
    land_snapshot(spark.createDataFrame([(1, hour, "z")], first.schema), path)
    got = sorted((r.shard, r.v) for r in spark.read.parquet(path).collect())
    assert got == [(1, "z"), (2, "y")]


def test_write_table_files_and_append(spark, tmp_dir):
    path = os.path.join(tmp_dir, "t")
    write_table(spark.range(100), path, num_files=3)
    assert len([f for f in os.listdir(path) if f.endswith(".parquet")]) == 3
    append_table(spark.range(5), path)
    assert spark.read.parquet(path).count() == 105


def test_write_many_writes_every_output(spark, tmp_dir):
    base = spark.range(10).withColumn("even", F.col("id") % 2 == 0)
    outputs = {os.path.join(tmp_dir, "a"): (lambda d: d.where("even"), write_table),
               os.path.join(tmp_dir, "b"): (lambda d: d.where("not even"), write_table)}
    write_many(base, outputs)
    assert [spark.read.parquet(p).count() for p in outputs] == [5, 5]


def test_column_operators(spark):
    df = spark.createDataFrame([("a", None, 1.0), (None, "x", float("nan"))],
                               "port_of_unlading string, `bc ppm` string, w double")
    assert recase_columns(df, "title").columns == ["Port_Of_Unlading", "Bc Ppm", "W"]
    renamed = rename_columns(df, {"bc ppm": "bc_ppm", "missing": "x"})
    assert renamed.columns == ["port_of_unlading", "bc_ppm", "w"]
    assert require(df, ["w"]).count() == 1
    filled = fill_nulls(renamed, "None", ["port_of_unlading", "bc_ppm"]).collect()
    assert [(r.port_of_unlading, r.bc_ppm) for r in filled] == [("a", "None"), ("None", "x")]
    assert project(renamed, {"p": "port_of_unlading"}).columns == ["p"]


def test_landed_snapshots_merge_their_columns(spark, tmp_dir):
    from lakelayer.sources.files import read_landed
    path = os.path.join(tmp_dir, "landing")
    hour1 = dt.datetime(2022, 8, 1, 13, tzinfo=UTC)
    hour2 = dt.datetime(2022, 8, 1, 14, tzinfo=UTC)
    land_snapshot(spark.createDataFrame([(1, hour1, 2.5)],
                                        "shard int, run_at timestamp, wind_gust double"), path)
    land_snapshot(spark.createDataFrame([(1, hour2, "x")],
                                        "shard int, run_at timestamp, extra string"), path)
    rows = {r.run_hour: r for r in read_landed(spark, path).collect()}
    assert (rows[13].wind_gust, rows[13].extra) == (2.5, None)
    assert (rows[14].wind_gust, rows[14].extra) == (None, "x")
