"""Guarded casts and derived keys on odd inputs."""

from __future__ import annotations

import datetime as dt
import unicodedata

from feedloom.functions.casts import clean_date, clean_double, clean_int, crawl_day
from feedloom.functions.keys import (file_name_of, joined_path, listing_key, product_key,
                                     retailer_of, staging_word)

INTS = {"12990000": 12990000, " 42 ": 42, "12.7": None, "1e3": None, "12.990.000": None,
        "12990000₫": None, "": None, "3000000000": None, "-5": -5, "+7": 7, "007": 7}
DOUBLES = {"6.7": 6.7, "6.7d": None, "NaN": None, "6,7": None, "6.7 inch": None, '6.7"': None,
           "7": 7.0}
DATES = {"2024-9-5": dt.date(2024, 9, 5), "2024-09-20 10:00:00": dt.date(2024, 9, 20),
         "2024": None, "2024/09/20": None, "09/2024": None, "20240920": None,
         "2024-02-30": None, "0000-00-00": None, " 2024-01-02 ": dt.date(2024, 1, 2)}


def _eval(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    return {r["t"]: r["v"] for r in df.select("t", fn("t").alias("v")).collect()}


def test_casts(spark):
    assert _eval(spark, list(INTS), clean_int) == INTS
    assert _eval(spark, list(DOUBLES), clean_double) == DOUBLES
    assert _eval(spark, list(DATES), clean_date) == DATES
    days = _eval(spark, ["2024-9-5", "2024-09-20 10:00:00", "05/09/2024", "2026-02-28"], crawl_day)
    assert days == {"2024-9-5": dt.date(2024, 9, 5), "2024-09-20 10:00:00": None,
                    "05/09/2024": None, "2026-02-28": dt.date(2026, 2, 28)}


def test_product_and_listing_keys(spark):
    decomposed = unicodedata.normalize("NFD", "Điện Thoại  Đen")
    names = {"  Corvani Lite 32 5G 128GB ": "corvani lite 32 5g 128gb",
             "CORVANI   LITE\t32": "corvani lite 32",
             decomposed: unicodedata.normalize("NFC", "điện thoại đen"),
             "   ": None, "": None}
    assert _eval(spark, list(names), product_key) == names
    ids = {"00012": "12", "000": "0", " 42 ": "42", "": None, "  ": None}
    assert _eval(spark, list(ids), listing_key) == ids


def test_names_and_paths(spark):
    df = spark.createDataFrame(
        [("raw_phone_alpha", "staging_phone_beta_temp", "/data/feeds/a/x (1).csv", "/data/feeds/a", "f.csv"),
         ("other", "stg_beta", "plain.csv", "/data/feeds/a/", "f.csv"),
         (None, None, "/x/", None, "f.csv")],
        "raw_table string, tble string, path string, loc string, name string")
    rows = df.select(retailer_of("raw_table").alias("r"), staging_word("tble").alias("w"),
                     file_name_of("path").alias("n"), joined_path("loc", "name").alias("p")).collect()
    assert [tuple(r) for r in rows] == [
        ("alpha", "beta", "x (1).csv", "/data/feeds/a/f.csv"),
        ("other", None, "plain.csv", "/data/feeds/a/f.csv"),
        (None, None, "", None),
    ]
