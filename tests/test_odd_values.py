"""Odd input with results worked out by hand.  All rows here are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from feedloom.functions.keys import product_key
from feedloom.plans import prices
from feedloom.session import new_work_dir
from feedloom.sources.store import Store
from feedloom.sources.tables import RAW_FIELDS


def made_up_tables(spark, rows) -> str:
    """A tables folder whose raw_phones has (name, price, day, listing id, retailer) rows."""
    folder = new_work_dir(spark, "made-up")
    values = {"field_1": 0, "field_2": 1, "field_20": 2, "field_21": 3}
    listed = [(f"raw_phone_{r[4]}", 1, *[r[values[f]] if f in values else None for f in RAW_FIELDS]) for r in rows]
    schema = "raw_table string, config_id bigint, " + ", ".join(f"{f} string" for f in RAW_FIELDS)
    spark.createDataFrame(listed, schema).write.parquet(f"{folder}/raw_phones.parquet")
    return folder


def test_zero_and_extreme_prices(spark):
    folder = made_up_tables(spark, [
        ("a", "0", "2024-01-01", "1", "alpha"), ("a", "50", "2024-01-02", "1", "alpha"), ("a", "25", "2024-01-03", "1", "alpha"),
        ("b", "-2147483648", "2024-01-01", "2", "alpha"), ("b", "2147483647", "2024-01-02", "2", "alpha"),
        ("\tc \n x", "0", "2024-01-01", "3", "alpha"), ("C x", "9", "2024-01-01", "3", "beta"),
    ])
    changes = {(r.listing_key, str(r.day)): r.change_pct for r in prices.price_changes(spark, folder).collect()}
    assert changes == {("1", "2024-01-02"): None, ("1", "2024-01-03"): -50.0,
                       ("2", "2024-01-02"): pytest.approx(4294967295 * 100 / -2147483648)}
    assert [(r.product_key, r.spread) for r in prices.cross_retailer_prices(spark, folder).collect()] == [("c x", 9)]
    assert all(r.ratio is None or r.median_price for r in prices.price_outliers(spark, folder).collect())


def test_product_key_ignores_tabs_around_names(spark):
    row = spark.createDataFrame([("\tIphone\t 15 ",)], "name string").select(product_key("name")).first()
    assert row[0] == "iphone 15"


def test_failed_rebuild_keeps_the_table(spark):
    store = Store(spark, new_work_dir(spark, "store"))
    store.overwrite(spark.range(3), "fact", "ids")
    with pytest.raises(Exception):
        store.overwrite(spark.range(3).select(F.raise_error(F.lit("made to fail")).alias("id")), "fact", "ids")
    assert store.read("fact", "ids").count() == 3
    store.overwrite(store.read("fact", "ids").where("id > 0"), "fact", "ids")
    assert store.read("fact", "ids").count() == 2


def test_price_history_carries_on(spark):
    folder = made_up_tables(spark, [("a", "5", "2024-01-01", "1", "alpha"), ("a", "6", "2024-01-02", "1", "alpha")])
    store = new_work_dir(spark, "history")
    first = sorted(map(str, prices.price_history_intervals(spark, folder, store).collect()))
    assert sorted(map(str, prices.price_history_intervals(spark, folder, store).collect())) == first and len(first) == 2
