"""Find every window of a fixed length that starts at more than one place.

The search goes through ever longer anchors (see ``anchors``).  At each step the
windows still in question are grouped by anchor.  A group whose anchor is seen once holds
no repeat.  A group whose whole text is seen twice is a repeat as a whole.  What is left,
the groups around the ends of repeats, goes to the next step; in the last one the
anchor is the window itself, so nothing stays open.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.anchors import ranges, window_groups
from feedloom.llm.spans import BLOCK_BYTES, Block, Spans
from feedloom.llm.tables import key_filter, may_contain, scan, scan_rows, with_columns
from feedloom.session import pinned

GROUP = "first: bigint, last: bigint, anchor: bigint, path: bigint"


@dataclass
class Search:
    """What to search for, and how groups are judged.

    ``parts`` cuts a block into words or bytes, and ``anchors`` are the anchor lengths in
    rising order, ending with ``length``.  ``repeated`` gets all anchors (column
    ``anchor``) and returns those seen more than once.  ``judge`` gets groups (``row``, ``first``,
    ``anchor``, ``path``, ``known``; a known group counts twice) and returns, for each
    ``anchor`` and ``path`` whose anchor is repeated: ``whole``, if the path is repeated
    too; ``compared``, if some path around the anchor is not; and the ``row`` and ``first`` of
    one such group as ``sample``.  ``block_bytes`` of text are searched at a time: arrays
    over single bytes need smaller blocks than those over words.
    """

    parts: Callable[[Block], Spans]
    length: int
    anchors: tuple[int, ...]
    repeated: Callable[[DataFrame], DataFrame]
    judge: Callable[[DataFrame], DataFrame]
    block_bytes: int = BLOCK_BYTES


def _signed(hashes: np.ndarray) -> np.ndarray:
    return hashes.view(np.int64)


def cut_repeats(docs: DataFrame, search: Search, extra: str,
                finish: Callable[[Block, Spans, np.ndarray, pa.RecordBatch], pa.RecordBatch]) -> DataFrame:
    """Mark each part that lies in a repeated window, and let ``finish`` add the ``extra`` columns.

    ``finish`` gets a block, its parts, their marks and the block's rows.
    """
    parts, length, size = search.parts, search.length, search.block_bytes

    def first_anchors(block: Block, rows: dict) -> pa.Table:
        return pa.table({"anchor": _signed(window_groups(parts(block), length, search.anchors[0]).anchor)})

    bitmap = key_filter(search.repeated(scan(docs, "anchor bigint", first_anchors, (), size)), "anchor")

    def suspected(block: Block, part: Spans) -> tuple:
        groups = window_groups(part, length, search.anchors[0])
        at = np.flatnonzero(may_contain(bitmap.value, _signed(groups.anchor)))
        return np.searchsorted(part.firsts, groups.first[at], side="right") - 1, at, groups

    def clean(block: Block, batch: pa.RecordBatch) -> pa.RecordBatch:
        part = parts(block)
        whole = np.ones(len(block), bool)
        whole[suspected(block, part)[0]] = False
        return finish(block, part, np.zeros(len(part), bool), batch).filter(pa.array(whole))

    def suspects(block: Block, batch: pa.RecordBatch) -> pa.RecordBatch:
        part = parts(block)
        owner, at, groups = suspected(block, part)
        borders = np.searchsorted(owner, np.arange(len(block) + 1))
        start = part.firsts[owner]
        columns = (groups.first[at] - start, groups.last[at] - start, _signed(groups.anchor[at]), _signed(groups.path[at]))
        listed = pa.StructArray.from_arrays([pa.array(c) for c in columns], names=["first", "last", "anchor", "path"])
        return with_columns(batch, _repeat_groups=pa.ListArray.from_arrays(pa.array(borders, pa.int32()), listed)).filter(
            pa.array(np.diff(borders) > 0))

    held = pinned(scan_rows(docs, f"_repeat_groups array<struct<{GROUP}>>", suspects, size)
                  .withColumn("_repeat_row", F.monotonically_increasing_id()), "repeat-suspects")
    own_row = F.col("_repeat_row").alias("row")
    groups, repeats = held.select(own_row, F.inline("_repeat_groups"), F.lit(False).alias("known")), None
    for step, inner in enumerate(search.anchors):
        if step:
            groups = pinned(_regrouped(held.select(own_row, "text"), left, search, inner), "repeat-groups")
        judged = search.judge(groups)
        sample = F.col("sample") == F.struct("row", "first")
        placed = pinned(
            groups.join(judged, ["anchor", "path"])
            .select("row", "first", "last", (F.col("whole") & ~F.col("known")).alias("found"),
                    (F.col("whole") | F.col("known")).alias("known"),
                    (F.col("compared") & (~F.col("whole") | sample)).alias("open"))
            .where("found OR open"), "repeat-steps")
        found = placed.where("found").select("row", "first", "last")
        repeats = found if repeats is None else repeats.unionByName(found)
        left = placed.where("open").groupBy("row").agg(F.collect_list(F.struct("first", "last", "known")).alias("spans"))

    def cut(block: Block, batch: pa.RecordBatch) -> pa.RecordBatch:
        part, spans = parts(block), batch.column("_repeat_spans")
        owner = np.repeat(np.arange(len(block)), np.diff(spans.offsets.to_numpy()))
        first, last = (c.to_numpy() + part.firsts[owner] for c in spans.flatten().flatten())
        edges = np.bincount(first, minlength=len(part) + 1) - np.bincount(last + length, minlength=len(part) + 1)
        return finish(block, part, np.cumsum(edges)[:-1] > 0, batch)

    spans = repeats.groupBy(F.col("row").alias("_repeat_row")).agg(F.collect_list(F.struct("first", "last")).alias("_repeat_spans"))
    marked = held.drop("_repeat_groups").join(spans, "_repeat_row", "left")
    marked = marked.withColumn("_repeat_spans", F.coalesce("_repeat_spans", F.array().cast("array<struct<first: bigint, last: bigint>>")))
    own = [*docs.columns, *(field.split()[0] for field in extra.split(", "))]
    return scan_rows(docs, extra, clean, size).select(own).unionByName(scan_rows(marked, extra, cut, size).select(own))


def _regrouped(held: DataFrame, left: DataFrame, search: Search, inner: int) -> DataFrame:
    """Group the windows that are left by longer anchors."""
    def regroup(block: Block, rows: dict) -> pa.Table:
        part, spans = search.parts(block), rows["spans"]
        owner = np.repeat(np.arange(len(block)), np.diff(spans.offsets.to_numpy()))
        first, last, known = (c.to_numpy(zero_copy_only=False) for c in spans.flatten().flatten())
        order = np.lexsort((first, owner))
        first, last, known, owner = first[order], last[order], known[order], owner[order]
        size = last - first + 1
        span = np.repeat(np.arange(len(size)), size)
        starts = ranges(first + part.firsts[owner], size)
        groups = window_groups(part, search.length, inner, starts, span)
        new = span[np.searchsorted(starts, groups.first)]
        low = part.firsts[owner[new]]
        return pa.table({
            "row": rows["row"].take(pa.array(owner[new])), "first": groups.first - low, "last": groups.last - low,
            "anchor": _signed(groups.anchor), "path": _signed(groups.path), "known": known[new],
        })

    return scan(held.join(left, "row"), f"row bigint, {GROUP.replace(':', '')}, known boolean",
                regroup, ("row", "spans"), search.block_bytes)
