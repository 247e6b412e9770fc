"""Session settings the jobs rely on, and the shared folder for written tables."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every session running these jobs should carry: UTC wall-clock times (the envelope
# holds zone-less UTC timestamps), strict casts, and adaptive execution for runtime re-planning
# of shuffle partition counts, skewed joins and broadcast conversion.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
}


def build_session(master: str = "local[*]", app_name: str = "lakestrata", shuffle_partitions: int = 8,
                  extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app_name)
    settings = dict(SESSION_SETTINGS)
    settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings["spark.ui.enabled"] = "false"
    settings["spark.ui.showConsoleProgress"] = "false"
    settings.update(extra or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def apply_session_settings(spark: SparkSession) -> None:
    """Pin the settings the jobs depend on (zone, strict casts) on an existing session."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.ansi.enabled", "true")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables, as the session names it.

    On a cluster `spark.checkpoint.dir` must name shared storage. Only a local session without
    the setting gets a fresh temporary folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for this job")
    folder = tempfile.mkdtemp(prefix="lakestrata-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir().rstrip("/")


_MADE: set[str] = set()


def fresh_workspace(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run of a job."""
    path = f"{checkpoint_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
    _MADE.add(path)
    return path


def remove_workspace(spark: SparkSession, path: str) -> None:
    """Remove a folder that `fresh_workspace` gave out in this process, once nothing reads it any more."""
    if path not in _MADE:
        raise ValueError(f"{path} is no workspace of this process")
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def new_run_id() -> str:
    return uuid.uuid4().hex
