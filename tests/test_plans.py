"""Plan checks: filters reach the scan, only needed columns are read, no stray shuffles."""

from __future__ import annotations

import os

from lakelayer.jobs import activity, environment
from lakelayer.plans import activity as plan


def _physical(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_archive_hour_filter_is_pushed_to_the_scan(spark, data_dir):
    df = activity.events_for_archive_hour(spark, os.path.join(data_dir, "sf0.001"))
    assert "EqualTo(source_file,2020-01-03-14.json.gz)" in _physical(df)


def test_hourly_counts_read_only_two_columns(spark, data_dir):
    df = plan.events_per_hour(activity.silver_events(spark, os.path.join(data_dir, "sf0.001")))
    assert "ReadSchema: struct<type:string,created_at:string>" in _physical(df)


def test_enrichment_reads_readings_twice_and_shuffles_little(spark, data_dir):
    df = environment.air_enriched(spark, os.path.join(data_dir, "sf0.001"))
    text = _physical(df)
    # One scan feeds the per-day sums, one the distinct rows they are joined to.
    assert text.count("Scan parquet") == 2
    assert text.count("Exchange") <= 4
