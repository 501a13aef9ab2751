"""Streaming jobs: a restart after a stop neither skips nor repeats input."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

import pytest

from feedloom.plans import ledger
from feedloom.plans.expected import expected_sql
from feedloom.sources import tables
from feedloom.streaming import jobs, record_lows
from tests.compare import duckdb_rows, normalized


def _land_in_parts(df, folder, parts):
    """Write ``df`` as ``parts`` separate files, one folder write per part."""
    chunks = df.withColumn("_part", F.pmod(F.hash(*df.columns), F.lit(parts)))
    for i in range(parts):
        chunks.where(F.col("_part") == i).drop("_part").coalesce(1).write.mode("append").parquet(folder)


def test_dedup_restart_emits_each_distinct_row_once(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    raw = tables.raw_phones(spark, folder)
    work = tempfile.mkdtemp(prefix="dedup-")
    landing, out, ckpt = f"{work}/in", f"{work}/out", f"{work}/ckpt"
    half_a = raw.where(F.col("field_20") < "2025")
    half_b = raw.where((F.col("field_20") >= "2025") | F.col("field_20").isNull())
    # The first landing also carries some second-half rows: repeats across batches.
    _land_in_parts(half_a.unionByName(half_b.where(F.col("field_21").endswith("7"))), landing, 2)
    jobs.start_dedup(jobs.table_stream(spark, landing, jobs.RAW_SCHEMA), out, ckpt).awaitTermination()
    _land_in_parts(half_b, landing, 2)
    jobs.start_dedup(jobs.table_stream(spark, landing, jobs.RAW_SCHEMA), out, ckpt).awaitTermination()
    got = spark.read.schema(jobs.RAW_SCHEMA).parquet(out)
    assert got.count() == raw.distinct().count()
    assert got.distinct().count() == got.count()


def test_status_restart_keeps_newest_outcome(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    logs = tables.file_logs(spark, folder)
    work = tempfile.mkdtemp(prefix="status-")
    landing, table, ckpt = f"{work}/in", f"{work}/status", f"{work}/ckpt"
    # Newer rows first, older (late) rows after the restart.
    cut = logs.approxQuantile("file_log_id", [0.5], 0)[0]
    _land_in_parts(logs.where(F.col("file_log_id") > cut), landing, 2)
    jobs.start_status(jobs.table_stream(spark, landing, jobs.LEDGER_SCHEMA), table, ckpt).awaitTermination()
    _land_in_parts(logs.where(F.col("file_log_id") <= cut), landing, 2)
    jobs.start_status(jobs.table_stream(spark, landing, jobs.LEDGER_SCHEMA), table, ckpt).awaitTermination()
    got = {r["config_id"]: (r["last_log_id"], r["rows"], r["ever_loaded"])
           for r in spark.read.parquet(table).collect()}
    want = {r["config_id"]: (r["last_log_id"], r["rows"], r["ever_loaded"])
            for r in jobs.status_updates(logs).collect()}
    assert got == want
    assert len(got) == logs.where(F.col("config_id").isNotNull()).select("config_id").distinct().count()
    assert all(v[2] == (k in {r["config_id"] for r in ledger.successes(logs).collect()})
               for k, v in got.items())


def test_ingest_restart_reads_each_file_once(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    files = tables.feed_files(spark, folder)
    configs = tables.configs(spark, folder)
    work = tempfile.mkdtemp(prefix="ingest-")
    landing, out, ckpt = f"{work}/in", f"{work}/out", f"{work}/ckpt"
    _land_in_parts(files.where(F.col("path") < "/data/feeds/c"), landing, 2)
    jobs.start_ingest(jobs.table_stream(spark, landing, jobs.FEED_FILE_SCHEMA), configs, out, ckpt).awaitTermination()
    _land_in_parts(files.where(F.col("path") >= "/data/feeds/c"), landing, 2)
    jobs.start_ingest(jobs.table_stream(spark, landing, jobs.FEED_FILE_SCHEMA), configs, out, ckpt).awaitTermination()
    got = spark.read.parquet(out)
    want = jobs.feed_records(files, configs)
    assert got.count() == want.count()
    assert got.select("file_path", "record_no").distinct().count() == got.count()


GROWING = {
    "incremental_ingest": (jobs.incremental_ingest, "feed_files", "path"),
    "streaming_load_status": (jobs.streaming_load_status, "file_logs", "file_log_id"),
    "streaming_daily_counts": (jobs.streaming_daily_counts, "raw_phones", "field_20"),
    "streaming_raw_dedup": (jobs.streaming_raw_dedup, "raw_phones", "field_20"),
    "record_low_alerts": (record_lows.record_low_alerts, "raw_phones", "field_20"),
}


@pytest.mark.parametrize("name", GROWING)
def test_jobs_follow_part_files_as_they_arrive(spark, data_dir, name):
    """A table stored as a folder gives the rows of its one-file form, however its parts arrive."""
    job, table, order = GROWING[name]
    source = os.path.join(data_dir, "sf0.001")
    rows = tables.read_table(spark, source, table)
    folder = tempfile.mkdtemp(prefix="growing-")
    tables.configs(spark, source).write.parquet(f"{folder}/configs.parquet")
    landing, store = f"{folder}/{table}.parquet", f"{folder}/store"
    rows.limit(0).write.parquet(landing)
    assert job(spark, folder, store).isEmpty()
    # The later half comes first, so the second run brings late rows, and some rows twice.
    half = F.coalesce(F.ntile(2).over(Window.orderBy(F.desc(order))), F.lit(2))
    parts = rows.withColumn("_half", half)
    parts.where("_half = 1").drop("_half").write.mode("append").parquet(landing)
    first = normalized(tuple(r) for r in job(spark, folder, store).collect())
    parts.where("_half = 2").drop("_half").write.mode("append").parquet(landing)
    second = normalized(tuple(r) for r in job(spark, folder, store).collect())
    whole = normalized(tuple(r) for r in job(spark, source).collect())
    assert first != second == whole
    assert normalized(tuple(r) for r in job(spark, folder, store).collect()) == whole


def test_alerts_do_not_depend_on_the_order_of_arrival(spark, data_dir):
    """Many small batches in random order, one of them run twice, give the alerts of the whole table."""
    source = os.path.join(data_dir, "sf0.001")
    raw = tables.raw_phones(spark, source)
    store = tempfile.mkdtemp(prefix="alerts-")
    for batch, part in enumerate(raw.randomSplit([1.0] * 5, seed=4)):
        record_lows.apply_rows(part, batch, store)
        if batch == 2:
            record_lows.apply_rows(part, batch, store)
    alerts = record_lows.current_alerts(spark.read.schema(record_lows.ALERTS_SCHEMA).parquet(f"{store}/alerts"))
    want = normalized(duckdb_rows(source, expected_sql("record_low_alerts")))
    assert normalized(tuple(r) for r in alerts.collect()) == want and want
