"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs are tuned for.  Adaptive execution re-plans shuffles at
# run time: it coalesces small partitions and splits skewed join partitions,
# which matters because a single cloned history can own a large share of
# all rows.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.compression.codec": "snappy",
    # Streaming state grows with the number of reports: keep it on disk, not in executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "healthsift",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or fetch) a session with the recommended settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Job outputs of the catalogue queries, streaming checkpoints and lineage
    cuts live below it, so that every executor can reach them and a lost
    executor never takes finished work with it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running healthsift jobs")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


# Folders that this process has handed out and not yet removed.
_handed_out: list[str] = []


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh output folder for one run of a job, below the shared folder."""
    path = f"{shared_dir(spark)}/healthsift-runs/{name}-{uuid.uuid4().hex[:12]}"
    _handed_out.append(path)
    return path


def remove_run_folders(spark: SparkSession) -> int:
    """Remove the folders of this process's runs; returns how many there were.

    Results of the jobs read these folders until they are written elsewhere, so call this last.
    """
    hadoop = spark.sparkContext._jsc.hadoopConfiguration()
    removed = 0
    while _handed_out:
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_handed_out.pop())
        removed += path.getFileSystem(hadoop).delete(path, True)
    return removed
