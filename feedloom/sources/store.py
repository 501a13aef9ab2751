"""A warehouse store: Parquet tables in namespaces below one root folder.

Namespaces mirror the warehouse layout: ``control`` (configs, ledger),
``raw`` (loaded feed rows), ``staging`` and ``fact``.  Tables are written by
path, so a partitioned table can replace single partitions, and can also be
published as named tables in the session catalog.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.utils import AnalysisException


def _balanced(df: DataFrame, partition_by, balance: bool) -> DataFrame:
    """Optionally group rows of one output partition into few tasks before a
    partitioned write, so a table with many partitions gets few files per
    partition.  Adaptive execution splits a partition that holds a large
    share of the rows across several tasks and merges small ones (the
    REBALANCE hint).  It costs a shuffle, so tables with a handful of
    partitions skip it."""
    return df.hint("rebalance", *partition_by) if (partition_by and balance) else df


@dataclass(frozen=True)
class Store:
    spark: SparkSession
    root: str

    def path(self, namespace: str, table: str) -> str:
        """The table's folder: its newest complete version if it was rebuilt whole."""
        base = f"{self.root.rstrip('/')}/{namespace}/{table}"
        version = self._version(base)
        return f"{base}@{version}" if version else base

    def _version(self, base: str) -> int:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{base}@*/_SUCCESS")
        done = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).globStatus(path)
        return max((int(f.getPath().getParent().getName().rsplit("@", 1)[1]) for f in done or ()), default=0)

    def exists(self, namespace: str, table: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        jsc = self.spark.sparkContext._jsc
        p = jvm.org.apache.hadoop.fs.Path(self.path(namespace, table))
        fs = p.getFileSystem(jsc.hadoopConfiguration())
        return fs.exists(p)

    def read(self, namespace: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(namespace, table))

    def read_or(self, namespace: str, table: str, empty: DataFrame) -> DataFrame:
        """The stored table, or ``empty`` (same schema) when it was never written."""
        if not self.exists(namespace, table):
            return empty
        try:
            return self.read(namespace, table)
        except AnalysisException:
            return empty

    def overwrite(self, df: DataFrame, namespace: str, table: str, partition_by=(),
                  balance: bool = False) -> DataFrame:
        """Rebuild a whole table and return it read back from storage.

        The rows go to a new version of the table, which counts only once it is
        complete.  So ``df`` may read the table itself, and a failed rebuild leaves the
        old version in place.
        """
        base = f"{self.root.rstrip('/')}/{namespace}/{table}"
        writer = _balanced(df, partition_by, balance).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{base}@{self._version(base) + 1}")
        return self.read(namespace, table)

    def replace_partitions(self, df: DataFrame, namespace: str, table: str, partition_by,
                           balance: bool = False) -> None:
        """Replace only the partitions present in ``df``; others stay untouched.

        A failed job leaves the old partitions in place.
        """
        (
            _balanced(df, partition_by, balance).write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*partition_by)
            .parquet(self.path(namespace, table))
        )

    def replace_partition(self, df: DataFrame, namespace: str, table: str, column: str, value: int) -> None:
        """Store ``df`` as the one partition in which ``column`` has ``value``.

        All rows go to the same folder, so they need no sorting by partition.
        """
        df.write.mode("overwrite").parquet(f"{self.path(namespace, table)}/{column}={value}")

    def append(self, df: DataFrame, namespace: str, table: str, partition_by=(),
               balance: bool = False) -> None:
        writer = _balanced(df, partition_by, balance).write.mode("append")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(namespace, table))

    def publish(self, namespace: str, table: str, name: str | None = None) -> str:
        """Register the stored table as ``namespace.name`` in the session catalog."""
        name = name or table
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
        full = f"{namespace}.{name}"
        self.spark.sql(f"DROP TABLE IF EXISTS {full}")
        self.spark.catalog.createTable(full, path=self.path(namespace, table), source="parquet")
        try:
            self.spark.catalog.recoverPartitions(full)
        except AnalysisException:
            pass  # not a partitioned table
        return full
