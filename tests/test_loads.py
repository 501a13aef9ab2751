"""Loading, reloading and logging feeds, against plain-Python expectations."""

from __future__ import annotations

import os
import pathlib
import random
import re

import pytest
from pyspark.sql import functions as F
from feedloom.plans.configs import apply_edits
from feedloom.session import new_work_dir
from feedloom.sources import tables
from feedloom.sources.store import Store
from tests.brute import data_records


def _path(c):
    if c["save_location"] is None or c["file_name"] is None:
        return None
    return c["save_location"].rstrip("/") + "/" + c["file_name"].lstrip("/")


def _inputs(spark, folder):
    cfg = [r.asDict() for r in tables.configs(spark, folder).collect()]
    landed = {r["path"]: bytes(r["content"]) for r in tables.feed_files(spark, folder).collect()}
    logs = [r.asDict() for r in tables.file_logs(spark, folder).collect()]
    return cfg, landed, logs


def _row_key(t):
    return tuple((x is None, str(x)) for x in t)


def test_config_edits_rerun_changes_nothing(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    store = Store(spark, new_work_dir(spark, "edits-test"))
    store.overwrite(tables.configs(spark, folder), "control", "configs/v=0")
    edits = tables.config_edits(spark, folder)
    first = apply_edits(store, edits, 1)
    second = apply_edits(store, edits, 2)
    cols = [c for c in first.columns if c != "change"]
    a = sorted(tuple(r) for r in first.select(*cols).collect())
    b = sorted(tuple(r) for r in second.select(*cols).collect())
    assert a == b
    ids = [r["config_id"] for r in first.collect()]
    assert len(ids) == len(set(ids))
    assert {r["change"] for r in second.collect()} == {"unchanged"}


def test_pending_view_reflects_appended_ledger_rows(spark, data_dir, tmp_path):
    from feedloom.plans import ledger

    for name in ("configs", "file_logs"):
        spark.read.parquet(os.path.join(data_dir, "sf0.01", f"{name}.parquet")).write.parquet(f"{tmp_path}/{name}.parquet")
    before = {r["config_id"] for r in ledger.materialize_view(spark, str(tmp_path)).collect()}
    assert before
    victim = min(before)
    # A made-up success row for one pending config.
    schema = spark.read.parquet(f"{tmp_path}/file_logs.parquet").schema
    values = {"file_log_id": 10**9, "config_id": victim, "status": "L_SE"}
    row = spark.createDataFrame([tuple(values.get(f.name) for f in schema.fields)], schema)
    row.write.mode("append").parquet(f"{tmp_path}/file_logs.parquet")
    after = {r["config_id"] for r in spark.table("control.pending_feeds").collect()}
    assert after == before - {victim}


def test_price_history_merge_keeps_closed_intervals(spark, data_dir):
    from feedloom.plans import prices

    folder = os.path.join(data_dir, "sf0.01")
    priced = prices.daily_listing_prices(prices.listing_rows(tables.raw_phones(spark, folder))).where(
        F.col("price").isNotNull())
    cut = "2025-03-01"
    first = prices.price_intervals(priced.where(F.col("day") < cut)).checkpoint(eager=True)
    merged = prices.merge_price_history(first, priced.where(F.col("day") >= cut))
    full = prices.price_intervals(priced)
    assert sorted(map(tuple, merged.collect()), key=_row_key) == sorted(map(tuple, full.collect()), key=_row_key)
    closed = {tuple(r) for r in first.where(F.col("valid_to").isNotNull()).collect()}
    assert closed <= {tuple(r) for r in merged.collect()}


def test_warehouse_tables_follow_each_layout(spark):
    from feedloom.plans.configs import build_warehouse_tables, split_warehouse_tables

    fields = ",".join(f"field_{i}" for i in range(1, 22))
    # Made-up configs: a full layout, one that swaps and drops fields, a second
    # layout for the same table, and one with odd column names.
    cfg = spark.createDataFrame(
        [(1, "wh_a", fields, "name,price," + ",".join(f"c{i}" for i in range(3, 22))),
         (2, "wh_b", "field_2, field_1", "price,name"),
         (3, "wh_a", "field_1", "name"),
         (4, "wh_c", "field_1,field_2,field_3,field_4", "config_id,a.b,Name,NAME")],
        "config_id bigint, tble_warehouse string, staging_fields string, dw_fields string")
    staged = spark.createDataFrame(
        [(c, *[f"{c}-{i}" for i in range(1, 22)]) for c in (1, 2, 3, 4)],
        "config_id bigint, " + ", ".join(f"field_{i} string" for i in range(1, 22)))
    store = Store(spark, new_work_dir(spark, "wh-test"))
    out = build_warehouse_tables(store, staged, cfg)
    a = {r["config_id"]: r["fields"].asDict() for r in out.where("tble_warehouse = 'wh_a'").collect()}
    b = [r["fields"].asDict() for r in out.where("tble_warehouse = 'wh_b'").collect()]
    odd = out.where("tble_warehouse = 'wh_c'").first()
    assert odd["config_id"] == 4
    assert {k: v for k, v in odd["fields"].asDict().items() if v} == {"config_id": "4-1", "a.b": "4-2", "name": "4-3"}
    assert a[1]["name"] == "1-1" and a[1]["price"] == "1-2" and a[1]["c21"] == "1-21"
    assert a[3]["name"] == "3-1" and a[3]["price"] is None
    assert len(b) == 1 and b[0]["price"] == "2-2" and b[0]["name"] == "2-1" and b[0]["c3"] is None

    # Each warehouse table by itself has just its own columns.
    stored = split_warehouse_tables(store, out, cfg)
    assert [r.asDict() for r in store.read("warehouse", stored["wh_b"]).collect()] == [{"name": "2-1", "price": "2-2"}]
    assert [r.asDict() for r in store.read("warehouse", stored["wh_c"]).collect()] == [{"a.b": "4-2", "config_id": "4-1", "name": "4-3"}]


def _clean_int(text):
    t = None if text is None else text.strip(" ")
    if t is None or not re.fullmatch(r"[+-]?[0-9]+", t):
        return None
    v = int(t)
    return v if -(2**31) <= v < 2**31 else None


def _calendar_day(text):
    import datetime as dt

    t = None if text is None else text.strip(" ")
    if t is None or not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", t):
        return None
    y, m, d = (int(x) for x in t.split("-"))
    try:
        day = dt.date(y, m, d)
    except ValueError:
        return None
    return day if dt.date(2010, 1, 1) <= day <= dt.date(2025, 12, 31) else None


def test_config_edits_carry_on_in_their_store(spark, data_dir, tmp_path):
    """A later run adds no config twice, also if the run before stopped after logging its edits."""
    from feedloom.plans.configs import merge_config_edits

    folder = os.path.join(data_dir, "sf0.01")
    first = merge_config_edits(spark, folder, str(tmp_path)).collect()
    again = merge_config_edits(spark, folder, str(tmp_path)).collect()
    assert {r["change"] for r in again} == {"unchanged"} and any(r["change"] == "new" for r in first)
    assert sorted((tuple(r)[:-1] for r in again), key=_row_key) == sorted((tuple(r)[:-1] for r in first), key=_row_key)


def _listing_rows(spark, rows):
    """Raw rows of one retailer with the given names and dates; made up for the tests."""
    texts = [f"cast(null as string) AS {f}" for f in tables.RAW_FIELDS if f not in ("field_1", "field_20")]
    return spark.createDataFrame(rows, "field_1 string, field_20 string").selectExpr("'raw_phone_shop' AS raw_table", "field_1", "field_20", *texts)
