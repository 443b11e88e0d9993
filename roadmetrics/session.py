"""Session helpers: a local session for tests and tools, and the shared folder
that jobs write to."""

from __future__ import annotations

import hashlib
import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def local_session(app_name: str = "roadmetrics", cores: str = "*", partitions: int = 8) -> SparkSession:
    """A local session with the settings the jobs expect: UTC, AQE on, UI off."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


TASK_BYTES = 16 << 20
"""Shuffled bytes in a task, about."""

SCAN_BYTES = 8 << 20
"""Bytes of table files in a task, about."""


def in_small_tasks(df: DataFrame) -> DataFrame:
    """Have the session read files in tasks of ``SCAN_BYTES`` and join shuffled partitions into tasks of ``TASK_BYTES``, at most.

    The warehouse's rows are keys and codes, which compress to some 15 bytes and
    take 15 times as much in a sort or a hash table. By default tasks grow with
    the tables up to 64 MB of shuffled rows or, where a small table is broadcast
    and rows are grouped as they are read, 128 MB of files: more than a GB in
    memory for each core. A session that asks for smaller tasks keeps them.
    """
    _at_most(df.sparkSession, "spark.sql.adaptive.advisoryPartitionSizeInBytes", TASK_BYTES)
    _at_most(df.sparkSession, "spark.sql.files.maxPartitionBytes", SCAN_BYTES)
    return df


def _at_most(spark: SparkSession, setting: str, size: int) -> None:
    """Lower a setting in bytes to ``size`` unless it is smaller."""
    number, unit = re.fullmatch(r"(\d+)([a-z]?)b?", spark.conf.get(setting).strip().lower()).groups()
    if int(number) << 10 * "bkmgtp".index(unit or "b") > size:
        spark.conf.set(setting, str(size))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and job output.

    Reads the session's checkpoint directory (``spark.checkpoint.dir`` or one
    set through ``setCheckpointDir``). Only a local-mode session without one
    gets a fresh temporary folder; on a cluster a machine-local folder would
    not be shared, so the setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs that write tables need a folder shared by all executors"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="roadmetrics-"))
    return sc.getCheckpointDir()


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/roadmetrics/{job}/{uuid.uuid4().hex}"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder in which ``job`` keeps its progress over the tables at ``source``.

    It is the same on every call, so a job goes on where it stopped. The setting
    ``spark.roadmetrics.state.dir`` names the folder that outlives the session;
    without it, progress lasts as long as the session's checkpoint folder.
    """
    root = (spark.conf.get("spark.roadmetrics.state.dir", None) or checkpoint_dir(spark)).rstrip("/")
    return f"{root}/roadmetrics/{job}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:16]}"
