"""Code-hosting activity: raw archive events → silver → gold aggregates and star schema.

Every function maps DataFrames to DataFrames; reading and writing is left to
:mod:`lakelayer.jobs.activity` and :mod:`lakelayer.streaming.activity`, so
batch and streaming runs share these transforms.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakelayer.functions.scalars import parse_instant, pluck
from lakelayer.operators.aggregates import build_dimension, count_by
from lakelayer.functions.scalars import numeric_text
from lakelayer.operators.language import WordProfiles, detect_language
from lakelayer.operators.ordering import top_k

#: Columns of the silver activity table, in order.
SILVER_COLUMNS = [
    "unique_id", "event_type", "created_at", "actor_login", "actor_display", "org_id",
    "org_login", "repo_id", "repo_name", "year", "month", "day", "action", "comment",
    "commits_author", "commits_distinct", "commits_message", "description", "master_branch",
    "pull_request", "push_id", "pusher_type", "ref", "ref_type", "size",
]
HOUR_KEYS = ["year", "month", "day", "hour"]


def _filled(path: str, value) -> Column:
    return F.coalesce(F.col(path), F.lit(value))


def _core_columns() -> dict[str, Column]:
    """Event, actor, org and repo columns: missing text → ``None``, missing ids → 0."""
    created = parse_instant("created_at")
    return {
        "unique_id": F.col("id"), "event_type": _filled("type", "None"), "created_at": created,
        "actor_login": _filled("actor.login", "None"),
        "actor_display": _filled("actor.display_login", "None"),
        "org_id": _filled("org.id", 0).cast("bigint"), "org_login": _filled("org.login", "None"),
        "repo_id": _filled("repo.id", 0).cast("bigint"), "repo_name": _filled("repo.name", "None"),
        "year": F.year(created), "month": F.month(created), "day": F.dayofmonth(created),
    }


def _payload_columns() -> dict[str, Column]:
    """Payload columns; the commit list becomes parallel arrays in list order."""
    return {
        "action": _filled("payload.action", "None"), "comment": F.col("payload.comment"),
        "commits_author": pluck("payload.commits", "author"),
        "commits_distinct": pluck("payload.commits", "distinct"),
        "commits_message": pluck("payload.commits", "message"),
        "commits_sha": pluck("payload.commits", "sha"),
        "description": _filled("payload.description", "None"),
        "master_branch": _filled("payload.master_branch", "None"),
        "member": F.col("payload.member"), "pull_request": F.col("payload.pull_request"),
        "push_id": _filled("payload.push_id", 0).cast("bigint"),
        "pusher_type": _filled("payload.pusher_type", "None"),
        "ref": _filled("payload.ref", "None"), "ref_type": _filled("payload.ref_type", "None"),
        "size": F.col("payload.size"),
    }


def _select(raw: DataFrame, columns: dict[str, Column]) -> DataFrame:
    return raw.select(*[expr.alias(name) for name, expr in columns.items()])


def event_core(raw: DataFrame) -> DataFrame:
    """Event, actor, org and repo columns with UTC calendar parts; nulls filled."""
    return _select(raw, _core_columns())


def event_payload(raw: DataFrame) -> DataFrame:
    """Payload columns of each event, keyed by id and (unfilled) type."""
    return _select(raw, {"unique_id": F.col("id"), "event_type": F.col("type"),
                         "payload_created_at": parse_instant("created_at"),
                         **_payload_columns()})


def event_silver(raw: DataFrame) -> DataFrame:
    """One flat, filled row per archived event.

    Core and payload come from the same row, so this is a single projection:
    no join, and a re-delivered event stays two rows rather than four.
    """
    payload = {k: v for k, v in _payload_columns().items() if k not in ("commits_sha", "member")}
    return _select(raw, {**_core_columns(), **payload})


def with_hour(silver: DataFrame) -> DataFrame:
    """Silver rows plus ``hour`` (UTC hour of ``created_at``)."""
    return silver.withColumn("hour", F.hour("created_at"))


def events_per_hour(silver: DataFrame) -> DataFrame:
    """Events per hour and type."""
    return count_by(with_hour(silver), [*HOUR_KEYS, "event_type"])


def activity_per_user(silver: DataFrame) -> DataFrame:
    """Per hour and login: non-null counts and means of the numeric ref texts."""
    return (with_hour(silver).groupBy(*HOUR_KEYS, "actor_login").agg(
        F.count("event_type").alias("n_event_type"), F.count("push_id").alias("n_push_id"),
        F.count("pull_request").alias("n_pull_request"), F.count("size").alias("n_size"),
        F.avg(numeric_text("ref")).alias("avg_ref"),
        F.avg(numeric_text("ref_type")).alias("avg_ref_type")))


def commits_per_push(silver: DataFrame) -> DataFrame:
    """Push events per hour with the commit count the push reports."""
    pushes = with_hour(silver).where(F.col("event_type") == "PushEvent")
    counted = pushes.groupBy(*HOUR_KEYS, "unique_id", "event_type", "size").agg(
        F.count(F.lit(1)).alias("count"))
    return counted.select(*HOUR_KEYS, "unique_id", "event_type",
                          F.col("size").alias("num_commits"), "count")


def top_event_hours(per_hour: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` busiest (hour, type) groups with their rank."""
    order = [F.desc("count"), *[F.asc_nulls_first(c) for c in HOUR_KEYS], F.asc("event_type")]
    return top_k(per_hour, order, k)


def top_pushes_by_commits(per_push: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` pushes reporting the most commits, with their rank."""
    order = [F.desc_nulls_last("num_commits"), F.asc("unique_id"),
             *[F.asc_nulls_first(c) for c in HOUR_KEYS], F.asc("event_type"), F.desc("count")]
    return top_k(per_push, order, k)


def distinct_actors_per_repo_day(silver: DataFrame, rsd: float = 0.03) -> DataFrame:
    """Events and approximate distinct actors per repository and day.

    HyperLogLog++ sketches (relative standard deviation ``rsd``) merge
    partially per task, so a busy repository costs one small sketch per task.
    """
    return silver.groupBy("repo_id", "year", "month", "day").agg(
        F.count(F.lit(1)).alias("exact_events"),
        F.greatest(F.approx_count_distinct("actor_login", rsd), F.lit(1)).cast("bigint")
        .alias("approx_actors"))


def truncated_pushes(silver: DataFrame) -> DataFrame:
    """Pushes whose listed commits differ in number from the count they report."""
    listed = F.coalesce(F.size("commits_message"), F.lit(0)).cast("bigint")
    return (silver.where((F.col("event_type") == "PushEvent") & F.col("size").isNotNull())
            .select("unique_id", "size", listed.alias("listed"))
            .where(F.col("size") != F.col("listed")))


def commit_messages(silver: DataFrame) -> DataFrame:
    """One row per listed commit message with its hour and event."""
    return with_hour(silver).select(*HOUR_KEYS, "unique_id", "event_type",
                                    F.explode("commits_message").alias("message"))


def late_events_per_file(raw: DataFrame) -> DataFrame:
    """Per archive file: events, events created before the file's hour, worst lateness."""
    name = F.regexp_extract("source_file", r"^(\d{4}-\d{2}-\d{2})-(\d{1,2})", 1)
    hour = F.regexp_extract("source_file", r"^(\d{4}-\d{2}-\d{2})-(\d{1,2})", 2)
    file_hour = F.timestamp_add("HOUR", hour.try_cast("int"), F.try_to_timestamp(name))
    created = parse_instant("created_at")
    late = created < F.col("file_hour")
    lateness = F.timestamp_diff("HOUR", F.date_trunc("HOUR", created), F.col("file_hour"))
    return (raw.withColumn("file_hour", file_hour)
            .groupBy("source_file", "file_hour").agg(
                F.count(F.lit(1)).alias("events"),
                F.count(F.when(late, 1)).alias("late_events"),
                F.max(F.when(late, lateness)).cast("bigint").alias("max_lateness_hours")))


def redelivered_events(raw: DataFrame) -> DataFrame:
    """Event ids delivered more than once, with copies and distinct files."""
    return (raw.where(F.col("id").isNotNull()).groupBy(F.col("id").alias("unique_id")).agg(
        F.count(F.lit(1)).alias("copies"), F.countDistinct("source_file").alias("files"))
        .where(F.col("copies") > 1))


# ----------------------------------------------------------------- star schema
FACT_COLUMNS = ["unique_id", "event_type", "created_at", "year", "month", "day", "actor_login",
                "org_id", "repo_id", "push_id", "commits_author", "commits_distinct",
                "commits_message", "ref", "ref_type", "size"]

DIMENSIONS = {
    "event": ["unique_id", "event_type", "created_at", "year", "month", "day"],
    "actor": ["actor_login", "actor_display"],
    "org": ["org_id", "org_login"],
    "repo": ["repo_id", "repo_name"],
    "commits": ["unique_id", "push_id", "commits_author", "commits_distinct", "commits_message",
                "ref", "ref_type", "size"],
    "payload": ["unique_id", "push_id", "action", "comment", "description", "master_branch",
                "pull_request"],
}


def activity_fact(silver: DataFrame) -> DataFrame:
    """Fact table: one row per silver row with keys and measures."""
    return silver.select(*FACT_COLUMNS)


def activity_dimension(silver: DataFrame, name: str) -> DataFrame:
    """One of the six dimensions: distinct combinations of its columns."""
    return build_dimension(silver, DIMENSIONS[name])


def repo_current_name(silver: DataFrame) -> DataFrame:
    """Latest name per repository and how many names it had.

    ``max`` over (has time, time, name) picks the latest timed row, the
    greatest name among equal times, and an untimed row only when no timed
    row exists; it aggregates partially, so a hot repository is no problem.
    """
    latest = F.max(F.struct(F.col("created_at").isNotNull().alias("t"),
                            F.col("created_at").alias("ts"), F.col("repo_name").alias("name")))
    return silver.groupBy("repo_id").agg(latest["name"].alias("repo_name"),
                                         F.countDistinct("repo_name").alias("names"))


def repo_daily_activity(silver: DataFrame) -> DataFrame:
    """Per repository and day: events by kind, distinct actors and names."""
    def kind(event_type: str) -> Column:
        return F.count(F.when(F.col("event_type") == event_type, 1))

    return silver.groupBy("repo_id", "year", "month", "day").agg(
        F.count(F.lit(1)).alias("events"), kind("PushEvent").alias("pushes"),
        kind("WatchEvent").alias("stars"), kind("PullRequestEvent").alias("pull_requests"),
        F.countDistinct("actor_login").alias("actors"),
        F.countDistinct("repo_name").alias("names"))


# ----------------------------------------------------------------- language
def message_language(messages: DataFrame, profiles: WordProfiles) -> DataFrame:
    """Commit-message rows plus their detected language."""
    return detect_language(messages, "message", profiles)


def language_breakdown(labelled: DataFrame) -> DataFrame:
    """Messages and distinct events per detected language (null is a group)."""
    return labelled.groupBy("language").agg(F.count(F.lit(1)).alias("messages"),
                                            F.countDistinct("unique_id").alias("events"))



def repo_name_history(silver: DataFrame) -> DataFrame:
    """The periods in which each repository bore each of its names.

    A period runs from its first event to the next period's, the last one is
    open. Hours in which a repository had one name shrink to a row each before
    anything is put in order, so a busy repository stays small.
    """
    events = silver.where(F.col("created_at").isNotNull()).select(
        "repo_id", "repo_name", "created_at", F.date_trunc("hour", "created_at").alias("hour"))
    hours = events.groupBy("repo_id", "hour").agg(
        F.min("repo_name").alias("repo_name"), F.max("repo_name").alias("other"),
        F.min("created_at").alias("created_at"), F.count(F.lit(1)).alias("events"))
    steady = hours.where("repo_name = other").select("repo_id", "repo_name", "created_at", "events")
    mixed = events.join(hours.where("repo_name < other").select("repo_id", "hour"), ["repo_id", "hour"], "left_semi")
    mixed = mixed.groupBy("repo_id", "repo_name", "created_at").agg(F.count(F.lit(1)).alias("events"))
    in_order = Window.partitionBy("repo_id").orderBy("created_at", "repo_name")
    renamed = F.coalesce(F.lag("repo_name").over(in_order) != F.col("repo_name"), F.lit(True))
    runs = (steady.unionByName(mixed).withColumn("renamed", renamed.cast("int"))
            .withColumn("run", F.sum("renamed").over(in_order))
            .groupBy("repo_id", "repo_name", "run")
            .agg(F.min("created_at").alias("valid_from"), F.sum("events").alias("events")))
    next_start = F.lead("valid_from").over(Window.partitionBy("repo_id").orderBy("run"))
    return runs.select("repo_id", "repo_name", "valid_from", next_start.alias("valid_to"), "events")


def repo_contributors(raw: DataFrame) -> DataFrame:
    """Distinct commits and pushes per repository and author address, letter case aside.

    A commit counts once however often it was pushed or delivered.
    """
    commits = raw.select(F.coalesce("repo.id", F.lit(0)).cast("bigint").alias("repo_id"), "id",
                         parse_instant("created_at").alias("created_at"),
                         F.explode("payload.commits").alias("commit")).where("commit is not null")
    return commits.groupBy("repo_id", F.lower("commit.author.email").alias("author_email")).agg(
        F.count_distinct("commit.sha").alias("commits"), F.count_distinct("id").alias("pushes"),
        F.max("created_at").alias("last_pushed_at"))
