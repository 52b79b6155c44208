"""Activity jobs over the raw event archive table ``gh_events``.

Silver is one projection of the raw events; gold holds the hourly aggregates,
the hourly detail and the activity star schema. SQL constants next to the
jobs state the same results in portable SQL over the input tables; the tests
run them on DuckDB and compare.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakelayer.jobs.common import read_back, start, table
from lakelayer.plans import activity as plan
from lakelayer.schemas import GH_EVENT
from lakelayer.sources.files import read_json, write_many, write_partitioned, write_table

ARCHIVE = "gh_events"


def raw_events(spark: SparkSession, root: str) -> DataFrame:
    """The raw archive with its declared schema."""
    return table(spark, root, ARCHIVE, GH_EVENT)


def silver_events(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows computed from the raw archive (not written)."""
    return plan.event_silver(raw_events(spark, root))


# ----------------------------------------------------------------- silver
def event_core(spark: SparkSession, root: str) -> DataFrame:
    """Event, actor, org and repo columns of every raw event."""
    return plan.event_core(raw_events(spark, root))


def event_payload(spark: SparkSession, root: str) -> DataFrame:
    """Flattened payload of every raw event."""
    return plan.event_payload(raw_events(spark, root))


def write_silver(raw: DataFrame, silver_root: str) -> None:
    """Replace the silver activity table and the silver payload table."""
    write_table(plan.event_silver(raw), f"{silver_root}/activity")
    write_table(plan.event_payload(raw), f"{silver_root}/payload")


def event_silver(spark: SparkSession, root: str) -> DataFrame:
    """Build and write silver; return the written silver table."""
    work = start(spark, "activity-silver")
    raw = raw_events(spark, root)
    write_silver(raw, f"{work}/silver")
    return read_back(spark, f"{work}/silver/activity", plan.event_silver(raw))


def load_archive(spark: SparkSession, archive: str, silver_path: str,
                 months: Iterable[tuple[int, int]] | None = None) -> DataFrame:
    """Replace the silver table with the events of a JSON archive; return it.

    Hourly files lie under ``<archive>/<year>/<month>``, the month in two digits.
    ``months`` are ``(year, month)`` pairs, by default all; only their files are listed and
    read. An event belongs to the month of its file, whenever it was created.
    """
    folders = f"{archive}/*/*" if months is None else [f"{archive}/{year:04d}/{month:02d}" for year, month in months]
    silver = plan.event_silver(read_json(spark, folders, GH_EVENT))
    write_table(silver, silver_path)
    return read_back(spark, silver_path, silver)


def events_for_archive_hour(spark: SparkSession, root: str,
                            file: str = "2020-01-03-14.json.gz") -> DataFrame:
    """Silver rows of the events held by one archive file (pushed down to the scan)."""
    return plan.event_silver(raw_events(spark, root).where(F.col("source_file") == F.lit(file)))


# ----------------------------------------------------------------- gold
def _gold(spark: SparkSession, root: str, name: str, build) -> DataFrame:
    work = start(spark, name)
    result = build(silver_events(spark, root))
    path = f"{work}/gold/{name}"
    write_table(result, path)
    return read_back(spark, path, result)


def events_per_hour(spark: SparkSession, root: str) -> DataFrame:
    """Events per hour and type, written to gold; largest first."""
    return _gold(spark, root, "events_per_hour", plan.events_per_hour).orderBy(F.desc("count"))


def activity_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Per hour and actor counts and ref means, written to gold; by login."""
    return _gold(spark, root, "activity_per_user", plan.activity_per_user).orderBy("actor_login")


def commits_per_push(spark: SparkSession, root: str) -> DataFrame:
    """Commit counts reported per push and hour, written to gold; largest first."""
    return _gold(spark, root, "commits_per_push", plan.commits_per_push).orderBy(
        F.desc_nulls_last("num_commits"))


def top_event_hours(spark: SparkSession, root: str) -> DataFrame:
    """The twenty busiest (hour, event type) groups."""
    return plan.top_event_hours(plan.events_per_hour(silver_events(spark, root)))


def top_pushes_by_commits(spark: SparkSession, root: str) -> DataFrame:
    """The twenty pushes reporting the most commits."""
    return plan.top_pushes_by_commits(plan.commits_per_push(silver_events(spark, root)))


def distinct_actors_per_repo_day_approx(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct actors per repository and day."""
    return plan.distinct_actors_per_repo_day(silver_events(spark, root))


def truncated_pushes(spark: SparkSession, root: str) -> DataFrame:
    """Pushes listing fewer (or more) commits than they report."""
    return plan.truncated_pushes(silver_events(spark, root))


def hourly_detail(spark: SparkSession, root: str) -> DataFrame:
    """Silver rows with their hour, written to gold partitioned by hour.

    Dynamic partition overwrite replaces only the hours present in this run.
    """
    work = start(spark, "hourly-detail")
    detail = plan.with_hour(silver_events(spark, root))
    path = f"{work}/gold/hourly_detail"
    write_partitioned(detail, path, plan.HOUR_KEYS)
    return read_back(spark, path, detail)


def commit_messages(spark: SparkSession, root: str) -> DataFrame:
    """One row per listed commit message."""
    return plan.commit_messages(silver_events(spark, root))


def event_schema_profile(spark: SparkSession, root: str) -> DataFrame:
    """Type and non-null count of every field path of the raw archive."""
    from lakelayer.operators.profiling import profile

    prof = profile(table(spark, root, "gh_events"), nested=True, nan_is_missing=False)
    return prof.select(F.col("column_name").alias("field_path"), "data_type", "rows", "non_null")


def late_events_per_file(spark: SparkSession, root: str) -> DataFrame:
    """Per archive file, events created before the file's hour."""
    return plan.late_events_per_file(raw_events(spark, root))


def redelivered_events(spark: SparkSession, root: str) -> DataFrame:
    """Event ids delivered more than once."""
    return plan.redelivered_events(raw_events(spark, root))


def repo_current_name(spark: SparkSession, root: str) -> DataFrame:
    """Latest name of every repository."""
    return plan.repo_current_name(silver_events(spark, root))


def repo_daily_activity(spark: SparkSession, root: str) -> DataFrame:
    """Per repository and day: events by kind and distinct actors."""
    return plan.repo_daily_activity(silver_events(spark, root))


# ----------------------------------------------------------------- star schema
def write_star(silver: DataFrame, star_root: str) -> dict[str, str]:
    """Write the fact table and the six dimensions from one persisted silver frame."""
    derive = {"fact": plan.activity_fact}
    derive.update({f"dim_{name}": partial(plan.activity_dimension, name=name)
                   for name in plan.DIMENSIONS})
    paths = {name: f"{star_root}/{name}" for name in derive}
    write_many(silver, {paths[name]: (fn, write_table) for name, fn in derive.items()})
    return paths


def _star_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    work = start(spark, f"activity-star-{name}")
    silver = silver_events(spark, root)
    derived = plan.activity_fact(silver) if name == "fact" else plan.activity_dimension(silver, name)
    path = f"{work}/gold/star/{'fact' if name == 'fact' else 'dim_' + name}"
    write_table(derived, path)
    return read_back(spark, path, derived)


def activity_fact(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the activity fact table."""
    return _star_table(spark, root, "fact")


def event_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the event dimension."""
    return _star_table(spark, root, "event")


def actor_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the actor dimension."""
    return _star_table(spark, root, "actor")


def org_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the organisation dimension."""
    return _star_table(spark, root, "org")


def repo_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the repository dimension."""
    return _star_table(spark, root, "repo")


def commits_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the commits dimension."""
    return _star_table(spark, root, "commits")


def payload_dimension(spark: SparkSession, root: str) -> DataFrame:
    """Write and return the payload dimension."""
    return _star_table(spark, root, "payload")


def build_activity_star(spark: SparkSession, root: str) -> DataFrame:
    """Write the whole star schema; return (table, rows) of what was written."""
    work = start(spark, "activity-star")
    paths = write_star(silver_events(spark, root), f"{work}/gold/star")
    counts = [spark.read.parquet(p).agg(F.count(F.lit(1)).alias("rows"))
              .select(F.lit(name).alias("table"), "rows") for name, p in paths.items()]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def repo_name_history(spark: SparkSession, root: str) -> DataFrame:
    """Every name of each repository with the period it was in use."""
    return plan.repo_name_history(silver_events(spark, root))


def repo_contributors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct commits per repository and author."""
    return plan.repo_contributors(raw_events(spark, root))


# ----------------------------------------------------------------- reference SQL
#: Silver rows of the raw archive, as a DuckDB common table expression.
SILVER_CTE = """
WITH raw AS (
  SELECT *, try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS ts FROM gh_events
), silver AS (
  SELECT id AS unique_id, coalesce(type, 'None') AS event_type, ts AS created_at,
         coalesce(actor.login, 'None') AS actor_login,
         coalesce(actor.display_login, 'None') AS actor_display,
         coalesce(org.id, 0) AS org_id, coalesce(org.login, 'None') AS org_login,
         coalesce(repo.id, 0) AS repo_id, coalesce(repo.name, 'None') AS repo_name,
         CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
         CAST(day(ts) AS INTEGER) AS day,
         coalesce(payload.action, 'None') AS action, payload.comment AS comment,
         [c.author FOR c IN payload.commits] AS commits_author,
         [c."distinct" FOR c IN payload.commits] AS commits_distinct,
         [c.message FOR c IN payload.commits] AS commits_message,
         coalesce(payload.description, 'None') AS description,
         coalesce(payload.master_branch, 'None') AS master_branch,
         payload.pull_request AS pull_request, coalesce(payload.push_id, 0) AS push_id,
         coalesce(payload.pusher_type, 'None') AS pusher_type,
         coalesce(payload.ref, 'None') AS ref, coalesce(payload.ref_type, 'None') AS ref_type,
         payload.size AS size,
         CAST(hour(ts) AS INTEGER) AS hour
  FROM raw
)
"""

EVENTS_PER_HOUR_SQL = SILVER_CTE + """
SELECT year, month, day, hour, event_type, count(*) AS count
FROM silver GROUP BY year, month, day, hour, event_type
"""

ACTIVITY_PER_USER_SQL = SILVER_CTE + """
SELECT year, month, day, hour, actor_login,
       count(event_type) AS n_event_type, count(push_id) AS n_push_id,
       count(pull_request) AS n_pull_request, count(size) AS n_size,
       avg(try_cast(ref AS DOUBLE)) AS avg_ref, avg(try_cast(ref_type AS DOUBLE)) AS avg_ref_type
FROM silver GROUP BY year, month, day, hour, actor_login
"""

COMMITS_PER_PUSH_SQL = SILVER_CTE + """
SELECT year, month, day, hour, unique_id, event_type, size AS num_commits, count(*) AS count
FROM silver WHERE event_type = 'PushEvent'
GROUP BY year, month, day, hour, unique_id, event_type, size
"""

TOP_EVENT_HOURS_SQL = "SELECT *, CAST(row_number() OVER (ORDER BY count DESC, year NULLS FIRST, " \
    "month NULLS FIRST, day NULLS FIRST, hour NULLS FIRST, event_type) AS INTEGER) AS rank " \
    "FROM (" + EVENTS_PER_HOUR_SQL + ") QUALIFY rank <= 20"

TOP_PUSHES_BY_COMMITS_SQL = "SELECT *, CAST(row_number() OVER (ORDER BY num_commits DESC NULLS LAST, " \
    "unique_id, year NULLS FIRST, month NULLS FIRST, day NULLS FIRST, hour NULLS FIRST) AS INTEGER) " \
    "AS rank FROM (" + COMMITS_PER_PUSH_SQL + ") QUALIFY rank <= 20"

TRUNCATED_PUSHES_SQL = SILVER_CTE + """
SELECT unique_id, size, CAST(coalesce(len(commits_message), 0) AS BIGINT) AS listed
FROM silver
WHERE event_type = 'PushEvent' AND size IS NOT NULL AND size <> coalesce(len(commits_message), 0)
"""

EVENT_CORE_SQL = SILVER_CTE + """
SELECT unique_id, event_type, created_at, actor_login, actor_display, org_id, org_login,
       repo_id, repo_name, year, month, day FROM silver
"""

EVENT_PAYLOAD_SQL = """
SELECT id AS unique_id, type AS event_type,
       try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS payload_created_at,
       coalesce(payload.action, 'None') AS action, payload.comment AS comment,
       [c.author FOR c IN payload.commits] AS commits_author,
       [c."distinct" FOR c IN payload.commits] AS commits_distinct,
       [c.message FOR c IN payload.commits] AS commits_message,
       [c.sha FOR c IN payload.commits] AS commits_sha,
       coalesce(payload.description, 'None') AS description,
       coalesce(payload.master_branch, 'None') AS master_branch,
       payload.member AS member, payload.pull_request AS pull_request,
       coalesce(payload.push_id, 0) AS push_id, coalesce(payload.pusher_type, 'None') AS pusher_type,
       coalesce(payload.ref, 'None') AS ref, coalesce(payload.ref_type, 'None') AS ref_type,
       payload.size AS size
FROM gh_events
"""

_SILVER_COLS = ", ".join(plan.SILVER_COLUMNS)

EVENT_SILVER_SQL = SILVER_CTE + f"SELECT {_SILVER_COLS} FROM silver"

HOURLY_DETAIL_SQL = SILVER_CTE + f"SELECT {_SILVER_COLS}, hour FROM silver"

EVENTS_FOR_ARCHIVE_HOUR_SQL = (SILVER_CTE.replace(
    "FROM gh_events", "FROM gh_events WHERE source_file = '2020-01-03-14.json.gz'")
    + f"SELECT {_SILVER_COLS} FROM silver")

COMMIT_MESSAGES_SQL = SILVER_CTE + """
SELECT year, month, day, hour, unique_id, event_type, unnest(commits_message) AS message
FROM silver
"""

LATE_EVENTS_PER_FILE_SQL = """
WITH f AS (
  SELECT source_file,
         try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS ts,
         try_strptime(regexp_extract(source_file, '^(\\d{4}-\\d{2}-\\d{2})-(\\d{1,2})', 1), '%Y-%m-%d')
           + to_hours(CAST(regexp_extract(source_file, '^(\\d{4}-\\d{2}-\\d{2})-(\\d{1,2})', 2) AS INTEGER))
           AS file_hour
  FROM gh_events
)
SELECT source_file, file_hour, count(*) AS events,
       count(*) FILTER (WHERE ts < file_hour) AS late_events,
       max(date_diff('hour', date_trunc('hour', ts), file_hour)) FILTER (WHERE ts < file_hour)
         AS max_lateness_hours
FROM f GROUP BY source_file, file_hour
"""

REDELIVERED_EVENTS_SQL = """
SELECT id AS unique_id, count(*) AS copies, count(DISTINCT source_file) AS files
FROM gh_events WHERE id IS NOT NULL GROUP BY id HAVING count(*) > 1
"""

ACTIVITY_FACT_SQL = SILVER_CTE + "SELECT " + ", ".join(plan.FACT_COLUMNS) + " FROM silver"


def _dimension_sql(name: str) -> str:
    return SILVER_CTE + "SELECT DISTINCT " + ", ".join(plan.DIMENSIONS[name]) + " FROM silver"


EVENT_DIMENSION_SQL = _dimension_sql("event")
ACTOR_DIMENSION_SQL = _dimension_sql("actor")
ORG_DIMENSION_SQL = _dimension_sql("org")
REPO_DIMENSION_SQL = _dimension_sql("repo")
COMMITS_DIMENSION_SQL = _dimension_sql("commits")
PAYLOAD_DIMENSION_SQL = _dimension_sql("payload")

REPO_CURRENT_NAME_SQL = SILVER_CTE + """
SELECT repo_id,
       arg_max(repo_name, (created_at IS NOT NULL, coalesce(created_at, TIMESTAMP '1970-01-01'), repo_name)) AS repo_name,
       count(DISTINCT repo_name) AS names
FROM silver GROUP BY repo_id
"""

REPO_DAILY_ACTIVITY_SQL = SILVER_CTE + """
SELECT repo_id, year, month, day, count(*) AS events,
       count(*) FILTER (WHERE event_type = 'PushEvent') AS pushes,
       count(*) FILTER (WHERE event_type = 'WatchEvent') AS stars,
       count(*) FILTER (WHERE event_type = 'PullRequestEvent') AS pull_requests,
       count(DISTINCT actor_login) AS actors, count(DISTINCT repo_name) AS names
FROM silver GROUP BY repo_id, year, month, day
"""

REPO_NAME_HISTORY_SQL = SILVER_CTE + """, marked AS (
  SELECT repo_id, repo_name, created_at,
         coalesce(lag(repo_name) OVER w <> repo_name, true) AS renamed, row_number() OVER w AS place
  FROM silver WHERE created_at IS NOT NULL
  WINDOW w AS (PARTITION BY repo_id ORDER BY created_at, repo_name)
), runs AS (
  SELECT *, sum(CAST(renamed AS INTEGER)) OVER (PARTITION BY repo_id ORDER BY place) AS run FROM marked
), periods AS (
  SELECT repo_id, repo_name, run, min(created_at) AS valid_from, count(*) AS events
  FROM runs GROUP BY repo_id, repo_name, run
)
SELECT repo_id, repo_name, valid_from,
       lead(valid_from) OVER (PARTITION BY repo_id ORDER BY run) AS valid_to, events FROM periods
"""

REPO_CONTRIBUTORS_SQL = """
WITH commits AS (
  SELECT coalesce(repo.id, 0) AS repo_id, id, unnest(payload.commits) AS c,
         try_strptime(created_at, '%Y-%m-%dT%H:%M:%SZ') AS created_at FROM gh_events
)
SELECT repo_id, lower(c.author.email) AS author_email, count(DISTINCT c.sha) AS commits,
       count(DISTINCT id) AS pushes, max(created_at) AS last_pushed_at
FROM commits WHERE c IS NOT NULL GROUP BY ALL
"""
