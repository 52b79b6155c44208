"""Hand-worked activity cases: fills, copies, hourly aggregates, star schema."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lakelayer.plans import activity as plan
from lakelayer.schemas import GH_EVENT


def event(id_, type_="PushEvent", created="2020-01-03T14:22:05Z", login="ann", org=None,
          repo=(1, "o/r"), commits=None, size=None, ref=None, ref_type=None, pr=None):
    """A raw archive event; people, repositories and messages are made up for the test."""
    payload = {"action": None, "description": None, "master_branch": None, "pusher_type": None,
               "ref": ref, "ref_type": ref_type, "push_id": None, "size": size,
               "distinct_size": None, "head": None, "before": None, "comment": None,
               "member": None, "pull_request": pr, "commits": commits}
    if type_ == "PushEvent":
        payload["push_id"] = int(id_) * 10
    return {"id": id_, "type": type_,
            "actor": {"id": 1, "login": login, "display_login": login, "gravatar_id": None,
                      "url": None, "avatar_url": None},
            "repo": {"id": repo[0], "name": repo[1], "url": None},
            "org": None if org is None else {"id": org[0], "login": org[1], "gravatar_id": None,
                                             "url": None, "avatar_url": None},
            "payload": payload, "public": True, "created_at": created,
            "source_file": "2020-01-03-14.json.gz"}


def commit(message):
    return {"author": {"email": "a@example.com", "name": "a"}, "distinct": True,
            "message": message, "sha": "0" * 8, "url": None}


@pytest.fixture()
def raw(spark):
    def make(*events):
        return spark.createDataFrame(list(events), GH_EVENT)
    return make


def test_event_without_org_and_commits_is_filled(raw):
    row = plan.event_silver(raw(event("1", type_="WatchEvent"))).first()
    assert (row.org_id, row.org_login, row.push_id) == (0, "None", 0)
    assert row.commits_message is None and row.size is None


def test_copies_stay_copies_and_null_type_keeps_payload(raw):
    silver = plan.event_silver(raw(event("1"), event("1"), event("2", type_=None, ref="main")))
    assert silver.count() == 3
    untyped = silver.where(F.col("unique_id") == "2").first()
    assert untyped.event_type == "None" and untyped.ref == "main"
    assert plan.event_payload(raw(event("2", type_=None))).first().event_type is None


def test_unreadable_created_at_gives_null_parts(raw):
    rows = plan.event_silver(raw(event("1", created=""), event("2", created="2020-01-0xT??"),
                                 event("3", created=None))).collect()
    assert all(r.created_at is None and r.year is None for r in rows)


def test_three_pushes_in_an_hour(raw):
    events = [event(str(i), created=f"2020-01-03T14:{i:02d}:00Z") for i in range(3)]
    rows = plan.events_per_hour(plan.event_silver(raw(*events))).collect()
    assert [(r.hour, r.event_type, r["count"]) for r in rows] == [(14, "PushEvent", 3)]


def test_activity_per_user_counts_and_numeric_ref_means(raw):
    silver = plan.event_silver(raw(
        event("1", ref="refs/heads/x", size=1),
        event("2", type_="CreateEvent", ref="2"),
        event("3", type_="WatchEvent")))
    row = plan.activity_per_user(silver).first()
    assert (row.n_event_type, row.n_push_id, row.n_size) == (3, 3, 1)
    assert row.avg_ref == 2.0 and row.avg_ref_type is None


def test_reported_size_and_listed_messages(raw):
    silver = plan.event_silver(raw(event("1", size=25, commits=[commit("a"), commit("b")]),
                                   event("2", size=3, commits=[])))
    per_push = {r.unique_id: r.num_commits for r in plan.commits_per_push(silver).collect()}
    assert per_push == {"1": 25, "2": 3}
    assert sorted(r.message for r in plan.commit_messages(silver).collect()) == ["a", "b"]
    truncated = {(r.unique_id, r.size, r.listed) for r in plan.truncated_pushes(silver).collect()}
    assert truncated == {("1", 25, 2), ("2", 3, 0)}


def test_star_schema_of_one_actor(raw):
    silver = plan.event_silver(raw(event("1", type_="WatchEvent"), event("2", type_="ForkEvent")))
    fact = plan.activity_fact(silver).collect()
    assert len(fact) == 2 and all(r.size is None for r in fact)
    assert plan.activity_dimension(silver, "actor").count() == 1
    assert plan.activity_dimension(silver, "payload").count() == 2
    assert plan.activity_dimension(silver, "org").collect()[0].asDict() == {
        "org_id": 0, "org_login": "None"}


def test_repo_current_name_prefers_latest_timed_row(raw):
    silver = plan.event_silver(raw(
        event("1", repo=(7, "old/name"), created="2020-01-01T00:00:00Z"),
        event("2", repo=(7, "new/name"), created="2020-01-02T00:00:00Z"),
        event("3", repo=(7, "zzz/untimed"), created=None),
        event("4", repo=(8, "only/untimed"), created=None)))
    got = {r.repo_id: (r.repo_name, r.names) for r in plan.repo_current_name(silver).collect()}
    assert got == {7: ("new/name", 3), 8: ("only/untimed", 1)}


def test_late_events_per_file(raw):
    df = raw(event("1", created="2020-01-03T14:10:00Z"), event("2", created="2020-01-03T11:59:00Z"),
             event("3", created=None))
    row = plan.late_events_per_file(df).first()
    assert (row.events, row.late_events, row.max_lateness_hours) == (3, 1, 3)
    assert str(row.file_hour) == "2020-01-03 14:00:00"


def test_top_event_hours_ranks_by_count_then_keys(raw):
    events = ([event(str(i), type_="PushEvent") for i in range(3)]
              + [event(str(10 + i), type_="WatchEvent") for i in range(3)]
              + [event("20", type_="ForkEvent")])
    rows = plan.top_event_hours(plan.events_per_hour(plan.event_silver(raw(*events))), 2).collect()
    assert [(r.event_type, r["count"], r["rank"]) for r in rows] == [
        ("PushEvent", 3, 1), ("WatchEvent", 3, 2)]


def test_silver_is_one_projection_without_join(raw):
    plan_text = plan.event_silver(raw(event("1")))._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan_text and "Exchange" not in plan_text


def test_hourly_count_stream_with_compaction(spark, raw, tmp_dir):
    from lakelayer.streaming.activity import (
        compact_hourly_counts, current_hourly_counts, hourly_counts_stream,
    )
    landing, gold = f"{tmp_dir}/landing", f"{tmp_dir}/gold"
    snaps, ck = f"{tmp_dir}/snapshots", f"{tmp_dir}/ck"

    def land(name, *events):
        raw(*events).coalesce(1).write.parquet(f"{landing}/{name}")

    land("a", event("1"), event("2"), event("3", created="2020-01-03T15:00:00Z"))
    hourly_counts_stream(spark, f"{landing}/*/*.parquet", gold, ck)
    compact_hourly_counts(spark, gold, snaps)
    # A late file: its event belongs to hour 14, the hour it was created in.
    land("b", event("4"))
    hourly_counts_stream(spark, f"{landing}/*/*.parquet", gold, ck)
    plain = sorted((r.hour, r["count"]) for r in current_hourly_counts(spark, gold).collect())
    compacted = sorted((r.hour, r["count"])
                       for r in current_hourly_counts(spark, gold, snaps).collect())
    assert plain == compacted == [(14, 3), (15, 1)]
