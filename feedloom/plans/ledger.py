"""The load ledger (``file_logs``): what is loaded, pending or failing.

A config is loaded once some ledger row carries its id and the exact status
``L_SE``; failed (``L_FE``) and never-tried configs are both pending.  The
ledger only ever grows, so every report here is an aggregate or anti-join
over it; none updates rows in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.keys import joined_path, staging_word
from feedloom.sources import tables

LOADED = "L_SE"
FAILED = "L_FE"


def successes(logs: DataFrame, key: str = "config_id") -> DataFrame:
    """Ledger rows that mark ``key`` as loaded (null keys ignored)."""
    return logs.where((F.col("status") == LOADED) & F.col(key).isNotNull())


def pending_configs(configs: DataFrame, logs: DataFrame, compat: bool = False) -> DataFrame:
    """Configs with no success row for their id.

    A plain anti-join, so a success row with a null id does not hide every
    config.  ``compat=True`` keeps the legacy ``NOT IN`` meaning instead:
    one such row leaves nothing pending.
    """
    done = successes(logs).select("config_id")
    pending = configs.join(done, "config_id", "left_anti")
    if not compat:
        return pending
    null_success = logs.where((F.col("status") == LOADED) & F.col("config_id").isNull()).agg(
        (F.count(F.lit(1)) > 0).alias("_blocked"))
    return pending.crossJoin(F.broadcast(null_success)).where(~F.col("_blocked")).drop("_blocked")


def failure_counts(logs: DataFrame) -> DataFrame:
    return logs.where(F.col("status") == FAILED).groupBy("config_id").agg(
        F.count(F.lit(1)).alias("failures")
    )


def pending_view(configs: DataFrame, logs: DataFrame) -> DataFrame:
    """The pending configs: id, file and staging target."""
    return pending_configs(configs, logs).select("config_id", "file_name", "tble_staging")


def pending_files(spark: SparkSession, root: str) -> DataFrame:
    """Configs that still need loading, with their number of failed attempts."""
    logs = tables.file_logs(spark, root)
    pending = pending_configs(tables.configs(spark, root), logs)
    out = pending.join(failure_counts(logs), "config_id", "left")
    return out.select("config_id", "file_name", "tble_staging",
                      F.coalesce("failures", F.lit(0)).alias("failures"))


def successful_loads(spark: SparkSession, root: str) -> DataFrame:
    """Success rows whose path is exactly a landed file's path."""
    logs = tables.file_logs(spark, root).where(F.col("status") == LOADED)
    paths = tables.feed_files(spark, root).select(F.col("path").alias("file_path"))
    return logs.join(paths, "file_path", "left_semi").select(
        "file_log_id", "config_id", "file_path", "time", "count"
    )


def success_count(spark: SparkSession, root: str) -> DataFrame:
    """Success rows per logged path; zero successes means the path needs loading."""
    logs = tables.file_logs(spark, root)
    out = logs.groupBy("file_path").agg(
        F.count(F.when(F.col("status") == LOADED, F.lit(1))).alias("successes"),
        F.count(F.lit(1)).alias("rows"),
    )
    return out.withColumn("needs_load", F.col("successes") == 0)


def ledger_details(spark: SparkSession, root: str) -> DataFrame:
    """Ledger rows with duration, status description and config names.

    The status lookup is a fixed handful of codes and is broadcast; configs
    are joined normally and left to adaptive execution.
    """
    logs = tables.file_logs(spark, root)
    status = tables.status_lookup(spark, root).select(
        F.col("status_code").alias("status"), "description"
    )
    cfg = tables.configs(spark, root).select("config_id", "file_name", "tble_staging")
    out = logs.join(F.broadcast(status), "status", "left").join(cfg, "config_id", "left")
    return out.select(
        "file_log_id", "config_id", "status", "file_path",
        F.expr("timestampdiff(SECOND, start_time, end_time)").alias("process_duration"),
        "description", "file_name", "tble_staging",
    )


def failed_loads(spark: SparkSession, root: str) -> DataFrame:
    """Feeds that failed and are still not loaded: failures and the last one."""
    logs = tables.file_logs(spark, root)
    cfg = pending_configs(tables.configs(spark, root), logs).select("config_id", "tble_staging")
    fails = logs.where(F.col("status") == FAILED).groupBy("config_id").agg(
        F.count(F.lit(1)).alias("failures"),
        F.max(F.struct("time", "file_log_id", "file_path")).alias("last"),
    )
    out = cfg.join(fails, "config_id")
    return out.select("config_id", "tble_staging", "failures",
                      F.col("last.time").alias("last_failure"),
                      F.col("last.file_path").alias("file_path"))


def load_attempt_stats(spark: SparkSession, root: str) -> DataFrame:
    """Attempts, failures and successes per config, and the time to first success."""
    logs = tables.file_logs(spark, root).where(F.col("config_id").isNotNull())
    per = logs.groupBy("config_id").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("status") == FAILED, F.lit(1))).alias("failures"),
        F.count(F.when(F.col("status") == LOADED, F.lit(1))).alias("successes"),
        F.min("time").alias("first_time"),
        F.min(F.when(F.col("status") == LOADED, F.col("time"))).alias("first_success"),
    )
    fails = logs.where(F.col("status") == FAILED).select("config_id", F.col("time").alias("ft"))
    before = (
        per.select("config_id", "first_success").where(F.col("first_success").isNotNull())
        .join(fails, "config_id")
        .groupBy("config_id")
        .agg(F.count(F.when(F.col("ft") < F.col("first_success"), F.lit(1))).alias("fbs"))
    )
    out = per.join(before, "config_id", "left")
    return out.select(
        "config_id", "attempts", "failures", "successes",
        (F.col("attempts") - F.col("failures") - F.col("successes")).alias("other_status"),
        "first_time", "first_success",
        F.when(F.col("first_success").isNotNull(), F.coalesce("fbs", F.lit(0)))
        .alias("failures_before_success"),
        (F.expr("timestampdiff(MICROSECOND, first_time, first_success)") / F.lit(3.6e9))
        .alias("hours_to_success"),
    )


def latest_success(logs: DataFrame) -> DataFrame:
    """Each config's latest success row by time, the larger id winning ties."""
    return successes(logs).groupBy("config_id").agg(
        F.max(F.struct("time", "file_log_id", "count")).alias("last")
    )


def ledger_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Logged record count of each loaded feed against its raw rows."""
    logs = tables.file_logs(spark, root)
    last = latest_success(logs).select("config_id", F.col("last.count").alias("logged_count"))
    loaded = tables.raw_phones(spark, root).where(F.col("config_id").isNotNull()).groupBy(
        "config_id").agg(F.count(F.lit(1)).alias("loaded_rows"))
    out = last.join(loaded, "config_id", "left").select(
        "config_id", "logged_count", F.coalesce("loaded_rows", F.lit(0)).alias("loaded_rows")
    )
    diff = F.col("loaded_rows") - F.col("logged_count")
    return out.select("config_id", "logged_count", "loaded_rows", diff.alias("difference"),
                      (diff == 0).alias("matches"))


def stale_success(spark: SparkSession, root: str) -> DataFrame:
    """Landed files modified after their last successful load."""
    logs = tables.file_logs(spark, root).where(F.col("status") == LOADED)
    last = logs.groupBy("file_path").agg(F.max("time").alias("last_success"))
    files = tables.feed_files(spark, root).select(F.col("path").alias("file_path"), "modified_at")
    out = files.join(last, "file_path")
    return out.where(F.col("modified_at") > F.col("last_success")).select(
        "file_path", "last_success", "modified_at"
    )


def load_latency(spark: SparkSession, root: str) -> DataFrame:
    """How long each landed feed waited to be loaded: from the file's
    modification time to its config's first success, in hours (negative when
    the success was logged before the file last changed)."""
    firsts = successes(tables.file_logs(spark, root)).groupBy("config_id").agg(
        F.min("time").alias("first_success"))
    cfg = tables.configs(spark, root).select(
        "config_id", joined_path("save_location", "file_name").alias("file_path"))
    files = tables.feed_files(spark, root).select(F.col("path").alias("file_path"), "modified_at")
    out = cfg.join(files, "file_path").join(firsts, "config_id")
    return out.select(
        "config_id", "file_path", "modified_at", "first_success",
        (F.expr("timestampdiff(MICROSECOND, modified_at, first_success)") / F.lit(3.6e9))
        .alias("latency_hours"),
    )


def feed_freshness(spark: SparkSession, root: str) -> DataFrame:
    """Per retailer: configs loaded, pending and failing, and the last success."""
    logs = tables.file_logs(spark, root).where(F.col("config_id").isNotNull())
    per_config = logs.groupBy("config_id").agg(
        F.max(F.when(F.col("status") == LOADED, F.col("time"))).alias("last_success"),
        F.count(F.when(F.col("status") == LOADED, F.lit(1))).alias("ok"),
        F.count(F.when(F.col("status") == FAILED, F.lit(1))).alias("bad"),
    )
    cfg = tables.configs(spark, root).select("config_id", staging_word("tble_staging").alias("retailer"))
    joined = cfg.join(per_config, "config_id", "left")
    loaded = F.coalesce(F.col("ok"), F.lit(0)) > 0
    failing = ~loaded & (F.coalesce(F.col("bad"), F.lit(0)) > 0)
    return joined.groupBy("retailer").agg(
        F.count(F.lit(1)).alias("configs"),
        F.count(F.when(loaded, F.lit(1))).alias("loaded"),
        F.count(F.when(~loaded, F.lit(1))).alias("pending"),
        F.count(F.when(failing, F.lit(1))).alias("failing"),
        F.max("last_success").alias("last_success"),
    )


PENDING_VIEW_SQL = """
SELECT c.config_id, c.file_name, c.tble_staging
FROM {configs} AS c
LEFT ANTI JOIN (
  SELECT config_id FROM {logs} WHERE status = 'L_SE' AND config_id IS NOT NULL
) AS s ON c.config_id = s.config_id
"""


def publish_pending_view(spark: SparkSession, configs_table: str, logs_table: str,
                         view: str = "pending_feeds") -> str:
    """Create or replace a view of the pending feeds over two tables.

    The view stores the query, not its rows, so reading it always reflects
    the tables' current contents.
    """
    body = PENDING_VIEW_SQL.format(configs=configs_table, logs=logs_table)
    spark.sql(f"CREATE OR REPLACE VIEW {view} AS {body}")
    return view


def materialize_view(spark: SparkSession, root: str) -> DataFrame:
    """Publish the pending-feeds view over the control tables and read it.

    The view reads the tables where they are stored, so rows appended there show up
    without re-creating it."""
    spark.sql("CREATE DATABASE IF NOT EXISTS control")
    stored = [f"parquet.`{tables.table_path(root, name)}`" for name in ("configs", "file_logs")]
    return spark.table(publish_pending_view(spark, *stored, view="control.pending_feeds"))
