"""Session settings and the shared working folder.

Jobs that store tables or checkpoints write below the folder named by the
session's ``spark.checkpoint.dir``.  On a cluster that folder must be shared
storage; the library never falls back to a machine-local folder there.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are tuned for; applied only when the caller has not set them.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Exact streaming dedup and late-row counts keep state without a watermark;
    # RocksDB keeps that state off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "feedloom", master: str | None = None,
                  checkpoint_dir: str | None = None) -> SparkSession:
    """Create or reuse a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.ui.enabled", "false")
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder.

    Reads ``spark.checkpoint.dir``.  Only a local-mode session without the
    setting gets a fresh folder of its own, since there the local disk is the
    shared storage; a cluster session without it is an error.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "(for example an HDFS or object-store folder)"
            )
        root = tempfile.mkdtemp(prefix="feedloom-ckpt-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return (sc.getCheckpointDir() or root).rstrip("/")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new, empty folder for one job run, below the checkpoint folder."""
    return f"{checkpoint_root(spark)}/feedloom-work/{label}-{uuid.uuid4().hex[:12]}"


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete each query's shuffle files when the query ends, not when its plan is forgotten.

    For jobs in steps: what a step stored is read from there, so its shuffles only fill the disks.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def pinned(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table below the checkpoint folder and return
    it read back.

    This cuts lineage like a reliable checkpoint, survives executor loss, and,
    being columnar, lets later jobs read only the columns they need.
    """
    path = new_work_dir(df.sparkSession, label)
    with shuffles_removed(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


@contextmanager
def scratch_table(df: DataFrame, label: str) -> Iterator[DataFrame]:
    """Like ``pinned``, but the table is deleted at the end of the block.

    Whatever is computed from it must be stored by then.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, label)
    with shuffles_removed(spark):
        df.write.parquet(path)
    try:
        yield spark.read.parquet(path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
