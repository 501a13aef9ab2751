"""Header checks, audit rows, quarantine and config merges against
plain-Python versions of their rules."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from decimal import Decimal

from feedloom.plans import configs, files
from feedloom.sources import tables
from feedloom.sources.tables import CONFIG_COLUMNS
from feedloom.streaming import jobs
from tests.brute import data_records, record_count

CLOCK = dt.datetime(2026, 3, 1)


def _path(c):
    if c["save_location"] is None or c["file_name"] is None:
        return None
    return c["save_location"].rstrip("/") + "/" + c["file_name"].lstrip("/")


def _lines(content: bytes, quote='"', delimiter=","):
    """Records of a file as raw text.  A quote opens a quoted field only at
    the start of a field, and a doubled quote inside it stays inside."""
    text = content.decode("utf-8")
    if text.startswith("\ufeff"):
        text = text[1:]
    out, cur, inq, at_start, i = [], [], False, True, 0
    while i < len(text):
        ch = text[i]
        if inq:
            if ch == quote and i + 1 < len(text) and text[i + 1] == quote:
                cur.append(ch + ch)
                i += 2
                continue
            if ch == quote:
                inq = False
            cur.append(ch)
            i += 1
            continue
        if ch == "\n":
            out.append("".join(cur).removesuffix("\r"))
            cur, at_start = [], True
            i += 1
            continue
        if quote is not None and ch == quote and at_start:
            inq = True
        at_start = ch == delimiter
        cur.append(ch)
        i += 1
    if cur:
        out.append("".join(cur).removesuffix("\r"))
    return out


def _folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("part", ["sf0.01", "odd"])
def test_header_check(spark, data_dir, part):
    folder = os.path.join(data_dir, part)
    cfg = [r.asDict() for r in tables.configs(spark, folder).collect()]
    landed = {r["path"]: bytes(r["content"]) for r in tables.feed_files(spark, folder).collect()}
    props = {r["property_id"]: r["header_csv"] for r in tables.process_properties(spark, folder).collect()}
    want = {}
    for c in cfg:
        p = _path(c)
        if p not in landed:
            continue
        n = 1 if c["ignore_rows"] is None else c["ignore_rows"]
        lines = _lines(landed[p], c["optionally_enclosed_by"], c["fields_terminated_by"])
        actual = lines[n - 1] if 1 <= n <= len(lines) else None
        expected = props.get(c["property_id"])
        if expected is None:
            status = "no_expected"
        elif actual is None:
            status = "no_header"
        else:
            a = [x.strip(" ") for x in actual.split(c["fields_terminated_by"])]
            e = [x.strip(" ") for x in expected.split(",")]
            status = "match" if a == e else "differs"
        want[c["config_id"]] = (p, expected, actual, status)
    got = {r["config_id"]: (r["file_path"], r["expected"], r["actual"], r["status"])
           for r in files.header_check(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("part", ["sf0.01", "odd"])
def test_malformed_records_quarantine(spark, data_dir, part):
    folder = os.path.join(data_dir, part)
    cfg = [r.asDict() for r in tables.configs(spark, folder).collect()]
    by_name = {}
    for c in cfg:
        by_name.setdefault(c["file_name"], []).append(c)
    want = {}
    for r in tables.feed_files(spark, folder).collect():
        named = by_name.get(r["path"].rsplit("/", 1)[-1], [])
        c = named[0] if len(named) == 1 else {"fields_terminated_by": ",",
                                              "optionally_enclosed_by": '"', "ignore_rows": 1}
        content = bytes(r["content"])
        skip = 1 if c["ignore_rows"] is None else max(c["ignore_rows"], 0)
        lines = [x for x in _lines(content, c["optionally_enclosed_by"],
                                   c["fields_terminated_by"])[skip:] if x != ""]
        recs = data_records(content, c["fields_terminated_by"], c["optionally_enclosed_by"],
                            c["ignore_rows"])
        for (no, fields), raw in zip(recs, lines):
            if len(fields) != 21:
                want[(r["path"], no)] = (len(fields), raw)
    got = {(r["file_path"], r["record_no"]): (r["field_count"], r["raw_record"])
           for r in files.malformed_records(spark, folder).collect()}
    assert got == want


def _merge_python(cfgs, edits):
    cols = CONFIG_COLUMNS
    edits = list({tuple(e[c] for c in cols + ["edited_at"]): e for e in edits}.values())
    base = {c["config_id"]: c for c in cfgs}
    latest = {}
    for e in edits:
        cid = e["config_id"]
        if cid is None or cid not in base:
            continue
        text = tuple((e[c] is not None, "" if e[c] is None else str(e[c])) for c in cols)
        key = (e["edited_at"], text)
        if cid not in latest or key > latest[cid][0]:
            latest[cid] = (key, e)
    out = {}
    for cid, c in base.items():
        if cid in latest:
            e = latest[cid][1]
            changed = any(c[k] != e[k] for k in cols[1:])
            row = {k: e[k] for k in cols}
            out[cid] = (row, e["edited_at"] if changed else None, "changed" if changed else "unchanged")
        else:
            out[cid] = ({k: c[k] for k in cols}, None, "unchanged")
    fresh = sorted((e for e in edits if e["config_id"] is None),
                   key=lambda e: (e["edited_at"], e["file_name"] or ""))
    top = max(base)
    for i, e in enumerate(fresh, start=1):
        row = {k: e[k] for k in cols}
        row["config_id"] = top + i
        out[top + i] = (row, e["edited_at"], "new")
    return out


def test_merge_config_edits_matches_python(spark, data_dir):
    for part in ("sf0.01", "odd"):
        folder = os.path.join(data_dir, part)
        cfgs = [r.asDict() for r in tables.configs(spark, folder).collect()]
        edits = [r.asDict() for r in tables.config_edits(spark, folder).collect()]
        want = _merge_python(cfgs, edits)
        got = {}
        for r in configs.merge_edits(tables.configs(spark, folder),
                                     tables.config_edits(spark, folder)).collect():
            got[r["config_id"]] = ({k: r[k] for k in CONFIG_COLUMNS}, r["last_modified"], r["change"])
        assert got == want


def test_ingest_from_landing_folder(spark, data_dir):
    folder = _folder(data_dir)
    landing = tempfile.mkdtemp(prefix="landing-")
    landed = tables.feed_files(spark, folder).collect()
    # Land every file under its own name, as a retailer's drop would.
    for r in landed:
        with open(os.path.join(landing, r["path"].rsplit("/", 1)[-1]), "wb") as fh:
            fh.write(bytes(r["content"]))
    cfg = tables.configs(spark, folder)
    by_name = {}
    for c in cfg.collect():
        by_name.setdefault(c["file_name"], []).append(c)
    expect = 0
    for r in landed:
        named = by_name.get(r["path"].rsplit("/", 1)[-1], [])
        if len(named) == 1:
            c = named[0]
            expect += len(data_records(bytes(r["content"]), c["fields_terminated_by"],
                                       c["optionally_enclosed_by"], c["ignore_rows"]))
    out, ckpt = f"{landing}-out", f"{landing}-ckpt"
    jobs.start_ingest(jobs.landing_stream(spark, landing), cfg, out, ckpt).awaitTermination()
    assert spark.read.parquet(out).count() == expect
    # A second run over the same folder ingests nothing new.
    jobs.start_ingest(jobs.landing_stream(spark, landing), cfg, out, ckpt).awaitTermination()
    assert spark.read.parquet(out).count() == expect


def test_csv_load_columns_binds_the_load_list(spark, data_dir):
    folder = _folder(data_dir)
    got = {(r["file_path"], r["record_no"]): r for r in files.csv_load_columns(spark, folder).collect()}
    for r in tables.feed_files(spark, folder).collect():
        for no, fields in data_records(bytes(r["content"])):
            row = got[(r["path"], no)]
            padded = (fields + [None] * 4)[:4]
            assert [row["field_21"], row["field_1"], row["field_2"], row["field_3"]] == padded
            assert all(row[f"field_{i}"] is None for i in range(4, 21)) and row["config_id"] is None
