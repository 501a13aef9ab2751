"""Plain-Python versions of the feed parsing rules, used as test oracles."""

from __future__ import annotations

import csv
import io


def data_records(content: bytes, delimiter=",", quote='"', skip=1):
    """(record_no, fields) of a file's data records by the dialect rules."""
    text = content.decode("utf-8")
    if text.startswith("\ufeff"):
        text = text[1:]
    kwargs = dict(delimiter=delimiter, strict=False)
    if quote is None:
        kwargs.update(quoting=csv.QUOTE_NONE)
    else:
        kwargs.update(quotechar=quote, doublequote=True, quoting=csv.QUOTE_NOTNULL)
    rows = list(csv.reader(io.StringIO(text, newline=""), **kwargs))
    skip = 1 if skip is None else max(skip, 0)
    out = []
    for fields in rows[skip:]:
        if fields == []:
            continue
        fields = [None if f in ("", "\\N") else f for f in fields] if quote is None else [
            None if f is None or f == "\\N" else f for f in fields]
        out.append(fields)
    return list(enumerate(out, start=1))


def record_count(content: bytes) -> int:
    text = content.decode("utf-8")
    return sum(1 for r in csv.reader(io.StringIO(text, newline="")) if r != [])


def components(edges):
    """Union-find over an edge list; returns node -> smallest node."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in list(parent)}
