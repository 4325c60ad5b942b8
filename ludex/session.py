"""Session settings and the shared work folder.

Every job in this package runs on an ordinary ``SparkSession``. The settings
below are the ones the jobs rely on: UTC session time (dates are derived by
arithmetic anyway, but file names and metadata text must not move with a local
zone), ANSI casts (bad data raises instead of turning into NULL silently), and
adaptive query execution, which re-plans joins at run time: a join side whose
measured size is under ``spark.sql.adaptive.autoBroadcastJoinThreshold`` is
broadcast, anything larger stays a sort-merge join, and skewed partitions are
split.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BROADCAST_ROWS = 1_000_000  # rows of a few numbers each up to which a table is sent to every executor

SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # JSON text may repeat a key; the last value wins, as in most JSON readers.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app_name: str = "ludex", extra: dict | None = None) -> SparkSession:
    """Return a session with the settings the jobs expect.

    ``master`` is only for local runs; on a cluster leave it ``None`` so the
    launcher decides.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    # Checkpoint files of DataFrames that are no longer referenced are removed
    # by Spark's cleaner, so per-job checkpoints do not pile up.
    builder = builder.config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
    for key, value in {**SESSION_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a shared file system (HDFS, S3, ...);
    executors can be lost at any time and anything the jobs write to survive
    that goes here. In a local session without the setting, a fresh temporary
    folder is made and registered, which is safe because there is only one
    machine.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext._jsc.sc().conf().get("spark.checkpoint.dir", "") or None
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a shared folder so that "
            "jobs can write durable intermediate tables"
        )
    root = tempfile.mkdtemp(prefix="ludex-checkpoint-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` writes below the shared folder."""
    root = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared folder for one run of a job."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df):
    """Checkpoint a DataFrame into the shared checkpoint folder, computing it once.

    Writing a checkpoint recomputes the plan unless its rows are cached, so the
    rows are cached for the write and released right after; later reads come
    from the checkpoint files, which survive the loss of any executor.
    """
    ensure_checkpoint_dir(df.sparkSession)
    df.persist()
    try:
        return df.checkpoint()
    finally:
        df.unpersist()


def broadcast_if_small(keys: DataFrame) -> DataFrame:
    """Have a stored table of a few narrow columns broadcast in joins if it has at most ``BROADCAST_ROWS`` rows.

    Spark only has an estimate of a checkpoint's size, often far too high, and
    would then shuffle the other side with all its texts.
    """
    return F.broadcast(keys) if keys.count() <= BROADCAST_ROWS else keys
