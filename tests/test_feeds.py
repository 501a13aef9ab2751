"""Feed parsing against a plain-Python parser, on made-up files with odd
records and on the landed files of the test tables."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from feedloom.plans import files
from feedloom.sources.tables import RAW_FIELDS
from tests.brute import data_records, record_count

HEADER = ",".join(f"h{i}" for i in range(1, 22))
ROW = ",".join(f"v{i}" for i in range(1, 22))

# Made-up feed files covering the dialect rules.
SAMPLES = {
    "/t/plain.csv": (HEADER + "\n" + ROW + "\n").encode(),
    "/t/crlf_no_final_end.csv": (HEADER + "\r\n" + ROW + "\r\n" + ROW).encode(),
    "/t/quoted.csv": (HEADER + '\n1,"x,y",z\n2,"6.7"" q",z\n4,,""\n5,\\N,NULL\n').encode(),
    "/t/newline_in_quotes.csv": (HEADER + '\n"a\nb",2,"c\r\nd"\n\n' + ROW + "\n").encode(),
    "/t/short_and_long.csv": (HEADER + "\n6,short\n7,b,c," + ",".join(["x"] * 25) + "\n").encode(),
    "/t/bom.csv": ("\ufeff" + HEADER + "\nĐen,Xanh lá\n").encode(),
    "/t/header_only.csv": (HEADER + "\n").encode(),
    "/t/empty.csv": b"",
    "/t/inch_mark.csv": (HEADER + '\n6.7",b\n').encode(),
}


def _files_df(spark, samples):
    t = dt.datetime(2025, 1, 1)
    return spark.createDataFrame([(p, t, bytearray(c)) for p, c in samples.items()],
                                 "path string, modified_at timestamp_ntz, content binary")


def _as_dict(rows):
    return {(r["file_path"], r["record_no"]): [r[f] for f in RAW_FIELDS] for r in rows}


def _expected(samples, delimiter=",", quote='"', skip=1):
    out = {}
    for path, content in samples.items():
        for no, fields in data_records(content, delimiter, quote, skip):
            padded = (fields + [None] * 21)[:21]
            out[(path, no)] = padded
    return out


def test_loader_dialect_matches_python_csv(spark):
    df = files.parsed_with_loader_dialect(_files_df(spark, SAMPLES))
    assert _as_dict(df.collect()) == _expected(SAMPLES)


def test_field_counts_and_raw_records(spark):
    df = files.parsed_with_loader_dialect(_files_df(spark, SAMPLES))
    rows = {(r["file_path"], r["record_no"]): r for r in df.collect()}
    short = rows[("/t/short_and_long.csv", 1)]
    long_ = rows[("/t/short_and_long.csv", 2)]
    assert short["field_count"] == 2 and short["raw_record"] == "6,short"
    assert long_["field_count"] == 28
    assert rows[("/t/newline_in_quotes.csv", 1)]["field_1"] == "a\nb"
    assert rows[("/t/newline_in_quotes.csv", 1)]["field_3"] == "c\r\nd"
    quoted = rows[("/t/quoted.csv", 3)]
    assert quoted["field_2"] is None and quoted["field_3"] == ""


@pytest.mark.parametrize("part", ["sf0.01", "odd", "sf0.1"])
def test_landed_files_match_python_csv(spark, data_dir, part):
    folder = os.path.join(data_dir, part)
    landed = spark.read.parquet(f"{folder}/feed_files.parquet")
    samples = {r["path"]: bytes(r["content"]) for r in landed.collect()}
    got = _as_dict(files.parsed_with_loader_dialect(landed).collect())
    assert got == _expected(samples)


@pytest.mark.parametrize("part", ["sf0.01", "odd", "sf0.1"])
def test_config_dialects_match_python_csv(spark, data_dir, part):
    folder = os.path.join(data_dir, part)
    cfg = spark.read.parquet(f"{folder}/configs.parquet")
    landed = spark.read.parquet(f"{folder}/feed_files.parquet")
    joined = files.files_with_config_dialect(cfg, landed).collect()
    want = {}
    for r in joined:
        for no, fields in data_records(bytes(r["content"]), r["fields_terminated_by"],
                                       r["optionally_enclosed_by"], r["ignore_rows"]):
            want[(r["config_id"], no)] = (fields + [None] * 21)[:21]
    parsed = files.read_by_config_dialect(cfg, landed).collect()
    got = {(r["config_id"], r["record_no"]): [r[f] for f in RAW_FIELDS] for r in parsed}
    assert got == want
