"""Idempotent upserts of micro-batch results into stored Parquet tables.

Streaming aggregations in ``update`` mode emit whole aggregate values for the
keys a batch touched, so replacing those keys' rows is idempotent: replaying
a batch after a failure writes the same rows again.

* :func:`upsert_partitions` keeps the table partitioned and rewrites only the
  partitions a batch touched (dynamic partition overwrite), so cost follows
  the batch, not the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import checkpoint_root


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The stored table, or an empty one as long as nothing has arrived."""
    empty = spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(empty.columns) if _exists(spark, path) else empty


def upsert_partitions(updates: DataFrame, path: str, keys: Sequence[str], partition: str) -> None:
    """Replace rows with the same ``keys`` in the table at ``path``.

    Only partitions (values of ``partition``, which must be one of ``keys``)
    present in ``updates`` are read and rewritten.  The merged partitions are
    checkpointed before the overwrite, so the write never reads its target.
    """
    spark = updates.sparkSession
    checkpoint_root(spark)
    updates = updates.checkpoint(eager=True)
    if _exists(spark, path):
        old = spark.read.schema(updates.schema).parquet(path)
        touched = updates.select(partition).distinct()
        old = old.join(touched, partition, "left_semi")
        cond = None
        for k in keys:
            c = old[k].eqNullSafe(updates[k])
            cond = c if cond is None else cond & c
        kept = old.join(updates, cond, "left_anti")
        merged = kept.unionByName(updates.select(*old.columns)).checkpoint(eager=True)
    else:
        merged = updates
    (merged.hint("rebalance", partition).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path))
