"""Session helpers: UTC time zone, shared work folders."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

#: Settings every job relies on. Timestamps are UTC instants, and the hour keys
#: of every feed are UTC hours.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
}


def build_session(master: str = "local[*]", app: str = "lakelayer",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect.

    Cluster deployments normally pass ``master`` through spark-submit instead;
    this helper is for local runs and tests.
    """
    builder = (SparkSession.builder.master(master).appName(app)
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false"))
    for key, value in {**JOB_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_job_settings(spark: SparkSession) -> SparkSession:
    """Apply :data:`JOB_CONF` to a session handed in by a caller."""
    for key, value in JOB_CONF.items():
        spark.conf.set(key, value)
    return spark


#: Local work folders made by this process, by application.
_LOCAL_ROOTS: dict[str, str] = {}


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder. Only
    local sessions that name neither get a fresh folder on this machine; on a
    cluster the setting is required, as executors do not share local disks.
    """
    sc = spark.sparkContext
    root = (sc.getConf().get("spark.checkpoint.dir", None)
            or spark.conf.get("spark.checkpoint.dir", None)
            or _LOCAL_ROOTS.get(sc.applicationId) or sc.getCheckpointDir())
    if not root:
        if not re.match(r"local(\[|$)", sc.master):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = _LOCAL_ROOTS[sc.applicationId] = f"file://{tempfile.mkdtemp(prefix='lakelayer-')}"
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A unique path under :func:`shared_root` for one run of a job (made on first write)."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
