"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: adaptive execution (partition coalescing and
# skew-join splitting), a fixed UTC session zone, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "adpulse", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints and intermediate tables: the
    session's checkpoint folder (``spark.checkpoint.dir``).

    It must be on storage every executor and the driver can reach; jobs
    refuse to run without one rather than fall back to a machine-local
    folder.
    """
    sc = spark.sparkContext
    base = sc.getCheckpointDir()
    if not base:
        configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        if not configured:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder (for example on HDFS or object storage)")
        sc.setCheckpointDir(configured)
        base = sc.getCheckpointDir() or configured
    return base


_made: set[str] = set()


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder of the shared folder for one run of a job."""
    path = os.path.join(shared_dir(spark), f"{name}-{uuid.uuid4().hex}")
    _made.add(path)
    return path


def saved(frame: DataFrame, name: str) -> DataFrame:
    """``frame`` written to the shared folder and read back: computed once,
    with a short lineage that survives lost executors."""
    path = fresh_dir(frame.sparkSession, name)
    frame.write.parquet(path)
    return frame.sparkSession.read.parquet(path)


def drop_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``fresh_dir`` named in this process; any other
    path is refused."""
    if path not in _made:
        raise ValueError(f"not a work folder of this process: {path}")
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
    _made.discard(path)
