"""Access to the input tables, stored one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_FIELDS = [f"field_{i}" for i in range(1, 22)]

CONFIG_COLUMNS = [
    "config_id", "save_location", "tble_warehouse", "tble_staging", "url",
    "file_name", "schedule", "staging_fields", "dw_fields",
    "fields_terminated_by", "optionally_enclosed_by", "lines_terminated_by",
    "ignore_rows", "staging_table", "property_id",
]

LEDGER_COLUMNS = [
    "file_log_id", "config_id", "time", "file_path", "count", "start_time",
    "end_time", "file_size", "update_at", "status",
]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table by name from a folder of Parquet tables."""
    return spark.read.parquet(table_path(root, name))


def raw_phones(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "raw_phones")


def feed_files(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "feed_files")


def configs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "configs")


def config_edits(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "config_edits")


def file_logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "file_logs")


def status_lookup(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "status_lookup")


def process_properties(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "process_properties")
