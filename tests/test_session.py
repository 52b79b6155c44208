"""Work folders come from the session's shared checkpoint folder."""

from __future__ import annotations

from lakelayer.session import new_work_dir, shared_root, use_job_settings


def test_work_dirs_live_under_the_shared_root(spark):
    root = shared_root(spark)
    first, second = new_work_dir(spark, "job"), new_work_dir(spark, "job")
    assert first != second
    for path in (first, second):
        assert path.startswith(root + "/job-")


def test_job_settings_pin_utc(spark):
    use_job_settings(spark)
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
