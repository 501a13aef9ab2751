"""Control and staging tables in an external relational database, over JDBC.

Reads are split into ``num_partitions`` parallel range queries on a numeric
key (the config or ledger id), so a large ledger is not pulled through one
connection.  Writes replace a table's rows with ``truncate`` (keeping its
definition, indexes and grants) or append, in batches, from every partition.
Credentials are passed in by the caller; nothing is stored here.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.sources import tables


def read_table(spark: SparkSession, url: str, table: str, properties: dict[str, str],
               key: str | None = None, num_partitions: int = 8,
               bounds: tuple[int, int] | None = None) -> DataFrame:
    """Read ``table``; with ``key``, as parallel ranges of that numeric column.

    ``bounds`` (lowest and highest key) default to one small ``MIN``/``MAX``
    query against the database.
    """
    if key is None:
        return spark.read.jdbc(url, table, properties=properties)
    if bounds is None:
        q = f"(SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}) AS b"
        row = spark.read.jdbc(url, q, properties=properties).first()
        bounds = (int(row["lo"] or 0), int(row["hi"] or 0))
    lo, hi = bounds
    return spark.read.jdbc(url, table, column=key, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=num_partitions, properties=properties)


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                mode: str = "append", batch_size: int = 5000,
                num_connections: int | None = None) -> None:
    """Write rows to ``table``.  ``mode='overwrite'`` truncates instead of
    dropping, so the table keeps its definition."""
    out = df.coalesce(num_connections) if num_connections else df
    writer = out.write.option("batchsize", batch_size)
    if mode == "overwrite":
        writer = writer.option("truncate", "true")
    writer.jdbc(url, table, mode=mode, properties=properties)


def copy_control_tables(spark: SparkSession, root: str, url: str, properties: dict[str, str],
                        names=("configs", "file_logs", "status_lookup", "process_properties"),
                        prefix: str = "") -> dict[str, int]:
    """Replace the control tables in the database with the Parquet ones and
    return the row count read back from each."""
    counts = {}
    for name in names:
        write_table(tables.read_table(spark, root, name), url, prefix + name, properties,
                    mode="overwrite")
        back = read_table(spark, url, prefix + name, properties)
        counts[name] = back.agg(F.count(F.lit(1))).first()[0]
    return counts
