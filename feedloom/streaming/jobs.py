"""Structured Streaming versions of the ingest and ledger jobs.

Each job reads its source as a stream with an explicit schema, keeps its
progress in a checkpoint folder, and writes through an exactly-once sink
(the file sink, or ``foreachBatch`` with idempotent upserts), so a restart
after a stop neither skips nor repeats input.

The registered jobs run with ``trigger(availableNow=True)``: they process
everything present and stop, which is how a scheduled incremental run uses
the same code as a continuously running one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.functions.casts import crawl_day
from feedloom.functions.keys import retailer_of
from feedloom.plans.files import match_by_name
from feedloom.plans.ledger import LOADED
from feedloom.session import new_work_dir
from feedloom.sources import feeds, tables
from feedloom.sources.tables import RAW_FIELDS
from feedloom.streaming.upsert import stored, upsert_partitions

FEED_FILE_SCHEMA = "path string, modified_at timestamp_ntz, content binary"
RAW_SCHEMA = "raw_table string, config_id bigint, " + ", ".join(f"{f} string" for f in RAW_FIELDS)
LEDGER_SCHEMA = (
    "file_log_id bigint, config_id bigint, time timestamp_ntz, file_path string, count bigint, "
    "start_time timestamp_ntz, end_time timestamp_ntz, file_size decimal(18,2), "
    "update_at timestamp_ntz, status string"
)

STATUS_SCHEMA = "config_id bigint, last_status string, last_time timestamp_ntz, last_log_id bigint, rows bigint, ever_loaded boolean"
COUNTS_SCHEMA = "retailer string, day date, rows bigint, distinct_listings bigint"


def landing_stream(spark: SparkSession, folder: str) -> DataFrame:
    """New files of a landing folder as (path, modified_at, content) rows."""
    return (spark.readStream.format("binaryFile")
            .schema("path string, modificationTime timestamp, length long, content binary")
            .load(folder)
            .select("path", F.col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
                    "content"))


def table_stream(spark: SparkSession, folder: str, schema: str, name_glob: str = "*.parquet",
                 files_per_batch: int | None = None) -> DataFrame:
    """New Parquet files of a folder (matching ``name_glob``) as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", name_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def input_stream(spark: SparkSession, root: str, name: str, schema: str) -> DataFrame:
    """An input table as a stream: its one file, or all part files in its folder as they arrive.

    Only a path that is a pattern may name a single file, hence the last letter in brackets.
    """
    path = tables.table_path(root, name)
    return spark.readStream.schema(schema).parquet(f"{path[:-1]}[{path[-1]}]")


def feed_records(files: DataFrame, configs: DataFrame) -> DataFrame:
    """Records of each file named by exactly one config, read by its dialect.

    Works on a stream of files: the configs side is static and aggregated
    per file name, so the join is a stream-static join.
    """
    matched = match_by_name(files.select("path", "content"), configs).where(
        F.col("config_id").isNotNull())
    d = feeds.dialect_of()
    staged = matched.select(F.col("path").alias("file_path"), "config_id", "content",
                            "fields_terminated_by", "optionally_enclosed_by", "ignore_rows")
    recs = feeds.with_fields(feeds.data_records(staged, d), d, count_col=None)
    return recs.select("file_path", "record_no", "config_id", *RAW_FIELDS)


def start_ingest(files: DataFrame, configs: DataFrame, out: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Land the records of new feed files in ``out`` (Parquet file sink)."""
    writer = (feed_records(files, configs).writeStream.format("parquet")
              .option("path", out).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def incremental_ingest(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Ingest the landed feed files as a stream, each file once."""
    work = store_dir or new_work_dir(spark, "ingest")
    files = input_stream(spark, root, "feed_files", FEED_FILE_SCHEMA)
    q = start_ingest(files, tables.configs(spark, root), f"{work}/raw", f"{work}/_checkpoint")
    q.awaitTermination()
    return stored(spark, f"{work}/raw", "file_path string, record_no bigint, config_id bigint, " + ", ".join(f"{f} string" for f in RAW_FIELDS))


# -- ledger status -------------------------------------------------------------

def status_updates(ledger: DataFrame) -> DataFrame:
    """Per config: the latest outcome (by time, then id), row count and
    whether it was ever loaded.  Late rows cannot overwrite a newer outcome
    because the latest is a maximum, not the last arrival."""
    return ledger.where(F.col("config_id").isNotNull()).groupBy("config_id").agg(
        F.max(F.struct("time", "file_log_id", "status")).alias("last"),
        F.count(F.lit(1)).alias("rows"),
        F.max((F.col("status") == LOADED).cast("int")).alias("loaded"),
    ).select(
        "config_id", F.col("last.status").alias("last_status"), F.col("last.time").alias("last_time"),
        F.col("last.file_log_id").alias("last_log_id"), "rows",
        F.coalesce(F.col("loaded") == 1, F.lit(False)).alias("ever_loaded"),
    )


def start_status(ledger: DataFrame, table: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Keep ``table`` (partitioned by a config bucket) upserted with each
    config's status as ledger rows arrive."""
    def upsert(batch: DataFrame, _batch_id: int) -> None:
        bucketed = batch.withColumn("bucket", F.pmod(F.col("config_id"), F.lit(64)))
        upsert_partitions(bucketed, table, ["config_id"], "bucket")

    writer = (status_updates(ledger).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(upsert))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def streaming_load_status(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    work = store_dir or new_work_dir(spark, "status")
    ledger = input_stream(spark, root, "file_logs", LEDGER_SCHEMA)
    start_status(ledger, f"{work}/status", f"{work}/_checkpoint").awaitTermination()
    return stored(spark, f"{work}/status", STATUS_SCHEMA)


# -- daily counts ---------------------------------------------------------------

def listing_day_counts(raw: DataFrame) -> DataFrame:
    """Rows per (retailer, day, listing id) with a valid crawl day."""
    keyed = raw.select(retailer_of("raw_table").alias("retailer"),
                       crawl_day("field_20").alias("day"), "field_21").where(F.col("day").isNotNull())
    return keyed.groupBy("retailer", "day", "field_21").agg(F.count(F.lit(1)).alias("rows"))


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumn("month", F.trunc("day", "MM"))


def start_daily_counts(raw: DataFrame, table: str, checkpoint: str,
                       available_now: bool = True) -> StreamingQuery:
    """Maintain per-listing-day counts and the per-day summary
    (``<table>_summary``), both partitioned by month, as raw rows arrive,
    late rows included: a late row rewrites only its own month."""
    summary = f"{table}_summary"

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        upsert_partitions(_with_month(batch), table, ["retailer", "day", "field_21"], "month")
        spark = batch.sparkSession
        days = batch.select("day").distinct()
        per_day = spark.read.schema(_with_month(batch).schema).parquet(table).join(days, "day", "left_semi").groupBy(
            "retailer", "day").agg(F.sum("rows").alias("rows"),
                                   F.count("field_21").alias("distinct_listings"))
        upsert_partitions(_with_month(per_day), summary, ["retailer", "day"], "month")

    writer = (listing_day_counts(raw).writeStream.outputMode("update")
              .option("checkpointLocation", checkpoint).foreachBatch(upsert))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def streaming_daily_counts(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    work = store_dir or new_work_dir(spark, "daily")
    raw = input_stream(spark, root, "raw_phones", RAW_SCHEMA)
    start_daily_counts(raw, f"{work}/listing_days", f"{work}/_checkpoint").awaitTermination()
    return stored(spark, f"{work}/listing_days_summary", COUNTS_SCHEMA)


# -- raw dedup -------------------------------------------------------------------

def start_dedup(raw: DataFrame, out: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Write each distinct raw row once (all columns equal, nulls equal).

    The state keeps a digest of each row seen, not the row.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*raw.columns)), 256))
    distinct = raw.withColumn("_row_digest", digest).dropDuplicates(["_row_digest"]).drop("_row_digest")
    writer = (distinct.writeStream.format("parquet").outputMode("append")
              .option("path", out).option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def streaming_raw_dedup(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    work = store_dir or new_work_dir(spark, "dedup")
    raw = input_stream(spark, root, "raw_phones", RAW_SCHEMA)
    start_dedup(raw, f"{work}/raw", f"{work}/_checkpoint").awaitTermination()
    return stored(spark, f"{work}/raw", RAW_SCHEMA)
