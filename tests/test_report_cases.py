"""Hand-worked cases of name histories, contributors, running means and port delays. All rows are made up for the test."""

from __future__ import annotations

from datetime import datetime, timezone

import pytest
from lakelayer.plans import activity, air
from lakelayer.schemas import GH_EVENT


def at(day, hour, minute=0):
    return datetime(2020, 1, day, hour, minute, tzinfo=timezone.utc)


def test_a_name_taken_up_again_is_a_new_period(spark):
    rows = [(1, "a", at(1, 0)), (1, "a", at(1, 0)), (1, "b", at(1, 5, 10)), (1, "a", at(1, 5, 20)), (1, "a", at(2, 0)), (2, "x", at(1, 1)), (2, "x", None)]
    silver = spark.createDataFrame(rows, "repo_id bigint, repo_name string, created_at timestamp")
    got = activity.repo_name_history(silver).selectExpr("repo_id", "repo_name", "hour(valid_from)", "hour(valid_to)", "events").collect()
    assert sorted(tuple(r) for r in got) == [(1, "a", 0, 5, 2), (1, "a", 5, None, 2), (1, "b", 5, 5, 1), (2, "x", 1, None, 1)]


def test_commits_pushed_twice_count_once(spark):
    def push(id_, *commits):
        listed = [{"author": email and {"email": email}, "sha": sha} for email, sha in commits]
        return {"id": id_, "repo": {"id": 7}, "created_at": f"2020-01-0{id_}T00:00:00Z", "actor": {}, "payload": {"commits": listed}}
    raw = spark.createDataFrame([push("1", ("Ann@x.org", "s1"), (None, "s3")), push("2", ("ann@x.org", "s1"), ("ann@x.org", "s2")), push("2", ("ann@x.org", "s1"), ("ann@x.org", "s2"))], GH_EVENT)
    got = {r.author_email: (r.commits, r.pushes, r.last_pushed_at.day) for r in activity.repo_contributors(raw).collect()}
    assert got == {"ann@x.org": (2, 2, 2), None: (1, 1, 1)}


def test_running_day_skips_hours_without_a_value(spark):
    rows = [("a", 2021, 12, 31, 23, 10.0), ("a", 2021, 12, 31, 23, 10.0), ("a", 2021, 12, 31, 23, 20.0), ("a", 2022, 1, 1, 5, float("nan")),
            ("a", 2022, 1, 1, 22, 30.0), ("a", 2022, 1, 1, 23, 50.0), ("a", 2022, 2, 30, 1, 9.0), ("b", 2022, 1, 1, 0, None)]
    frame = spark.createDataFrame(rows, "location string, utc_year int, utc_month int, utc_day int, utc_hour int, v double")
    got = air.running_day_means(frame, {"v": "v"}).orderBy("location", "hour").collect()
    assert [(r.location, r.v_24h, r.v_hours) for r in got] == [("a", 15.0, 1), ("a", 15.0, 1), ("a", 22.5, 2), ("a", 40.0, 2), ("b", None, 0)]
