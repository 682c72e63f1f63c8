"""SparkSession construction and shared run settings."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: UTC wall clock, adaptive execution with
# partition coalescing and skew-join splitting, Arrow for pandas exchange.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app_name: str = "clickpulse", master: str | None = None,
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the library's defaults.

    On a cluster leave ``master`` unset so spark-submit decides; size
    ``shuffle_partitions`` to the data (about 128-256 MB per partition).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for written tables and checkpoints.

    Uses ``spark.checkpoint.dir`` as the cluster names it. Only a local-mode
    session without that setting gets a fresh private folder (tests and
    single-machine runs); a cluster session without it is an error, because a
    machine-local folder is not visible to executors.
    """
    root = (spark.sparkContext.getCheckpointDir()
            or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
            or spark.conf.get("spark.checkpoint.dir", None))
    if root:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this job")
    root = tempfile.mkdtemp(prefix="clickpulse-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the checkpoint root for one run of one job."""
    root = checkpoint_root(spark)
    path = f"{root}/{name}-{uuid.uuid4().hex[:12]}"
    local = local_path(path)
    if local is not None:
        os.makedirs(local, exist_ok=True)
    return path


def local_path(path: str) -> str | None:
    """The file-system path of a local or ``file:`` location, else None."""
    if path.startswith("file://"):
        return path[len("file://"):]
    if path.startswith("file:"):
        return path[len("file:"):]
    head = path.split("/", 1)[0]
    return None if ":" in head else path


def stored(df, name: str):
    """Write ``df`` once as Parquet to a new run folder and read it back.

    For tables that several steps read in part: they are compressed, and each
    step reads only its columns.
    """
    path = run_folder(df.sparkSession, name)
    df.write.mode("append").parquet(path)
    return df.sparkSession.read.parquet(path)


def materialize(df):
    """Write ``df`` once to the checkpoint folder and read it back.

    Iterative jobs (model fits, repeated scoring) then re-read stored rows
    instead of recomputing the whole lineage on every pass, and a lost
    executor costs a re-read rather than a re-run of the upstream plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
