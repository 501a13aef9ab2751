"""The tree of shared beginnings of conversations.

Chats that start with the same turns can share the work on those turns, so it helps to
know where they part.  Every distinct sequence of first turns is a node of the tree.

Conversations are sorted by their turns, so those that begin alike stand together, and
the turns that two neighbours share say where they part.  Taking these links from the
deepest up, a union-find merges neighbouring groups, and each merge makes the node at which
they part.  This runs on pieces of the sorted table.  Nodes that reach over a piece's
border are left open; their parts are added up afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.anchors import ranges
from feedloom.session import pinned

# A turn in a path: the digest of its role and text in base 64, and its text's bytes in hexadecimal.
DIGEST_CHARS, SIZE_CHARS = 22, 8
TURN_CHARS = DIGEST_CHARS + SIZE_CHARS
PIECE_CHARS = 1 << 24
PIECE_ROWS = 1 << 17

NODE = "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation with its turns' digests and sizes in order, as one string."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.base64(F.unhex(F.md5(F.concat_ws(":", F.length(role), F.concat(role, text)).cast("binary")))), 1, DIGEST_CHARS)
    size = F.lpad(F.hex(F.octet_length(text)), SIZE_CHARS, "0")
    steps = turns.select("conv_id", F.struct(F.col("turn").isNotNull().alias("known"), "turn", F.concat(digest, size).alias("step")).alias("at"))
    if conversations is not None:
        steps = steps.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    ordered = F.transform(F.sort_array(F.collect_list("at")), lambda at: at["step"])
    return steps.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.array_join(ordered, "").alias("path"))


def shared_turns(a: str | None, b: str | None) -> int:
    """How many first turns two paths share; -1 if there is no second path."""
    if a is None or b is None:
        return -1
    at, end = 0, min(len(a), len(b))
    while at < end and a[at:at + TURN_CHARS] == b[at:at + TURN_CHARS]:
        at += TURN_CHARS
    return at // TURN_CHARS


@dataclass
class Branches:
    """Nodes where paths part or end: the paths ``low`` to ``high`` that pass, and the node above."""

    low: list[int]
    high: list[int]
    depth: list[int]
    least: list[int]
    children: list[int]
    parent: list[int]


def merged_neighbours(lengths: list[int], shared: list[int], least: list[int]) -> Branches:
    """Join sorted, distinct paths into a tree, from the deepest links up.

    ``shared[i]`` is the number of turns that path i shares with the one before it, and
    ``least[i]`` its smallest conversation.
    """
    n = len(lengths)
    nodes = Branches(list(range(n)), list(range(1, n + 1)), list(lengths), list(least), [0] * n, [-1] * n)
    group, top = list(range(n)), list(range(n))

    def find(i: int) -> int:
        while group[i] != i:
            group[i] = group[group[i]]
            i = group[i]
        return i

    for right in sorted(range(1, n), key=lambda i: -shared[i]):
        left, depth = find(right - 1), shared[right]
        upper, lower = top[left], top[right]
        if nodes.depth[upper] > depth:
            for values, value in ((nodes.low, nodes.low[upper]), (nodes.high, nodes.high[upper]), (nodes.depth, depth),
                                  (nodes.least, nodes.least[upper]), (nodes.children, 1), (nodes.parent, -1)):
                values.append(value)
            nodes.parent[upper] = top[left] = len(nodes.low) - 1
            upper = top[left]
        nodes.parent[lower] = upper
        nodes.children[upper] += 1
        nodes.high[upper] = nodes.high[lower]
        nodes.least[upper] = min(nodes.least[upper], nodes.least[lower])
        group[right] = left
    return nodes


def _prefix_keys(path: str, depth: int) -> list[str]:
    """A key for each of the path's beginnings of 0 to ``depth`` turns."""
    digest, keys = hashlib.md5(), []
    for at in range(0, (depth + 1) * TURN_CHARS, TURN_CHARS):
        keys.append(digest.hexdigest())
        digest.update(path[at:at + TURN_CHARS].encode())
    return keys


def piece_nodes(before: str | None, rows: list[tuple[str, int]], after: str | None) -> pa.RecordBatch:
    """All nodes of some rows (path, conversation) that follow each other in the sorted table.

    ``before`` and ``after`` are the paths around them.  A node that reaches over a border has a
    ``key`` and only this piece's part of the sums: what two pieces could both count, a node's
    first appearance, is left to the first of them.
    """
    runs = [(path, [conv for _, conv in same]) for path, same in groupby(rows, key=lambda row: row[0])]
    paths = [path for path, _ in runs]
    n = len(paths)
    lengths = np.array([len(path) // TURN_CHARS for path in paths])
    shared = np.array([shared_turns(a, b) for a, b in zip([before, *paths], [*paths, after])])
    before_depth, after_depth = int(shared[0]), int(shared[-1])
    tree = merged_neighbours(lengths.tolist(), shared.tolist(), [ids[0] for _, ids in runs])

    sizes = [[0, *(int(path[at - SIZE_CHARS:at], 16) for at in range(TURN_CHARS, len(path) + 1, TURN_CHARS))] for path in paths]
    first = np.concatenate([[0], np.cumsum(lengths + 1)])
    total = np.concatenate([np.cumsum(own) for own in sizes])

    def bytes_up_to(path: np.ndarray, depth: np.ndarray) -> np.ndarray:
        return total[first[path] + np.maximum(depth, 0)]

    # One row for each depth from a node down to the one above it: the same paths pass there.
    low, high, depth, least, children, parent = (np.array(getattr(tree, f), np.int64) for f in ("low", "high", "depth", "least", "children", "parent"))
    floor = np.where(parent >= 0, depth[parent], -1)
    node = np.repeat(np.arange(len(low)), depth - floor)
    at = ranges(floor + 1, depth - floor)
    lo, hi = low[node], high[node]

    def between(values: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(values)])
        return sums[hi] - sums[lo]

    every, counts = np.arange(n), np.array([len(ids) for _, ids in runs])
    whole, known = bytes_up_to(every, lengths), bytes_up_to(every, shared[:-1])
    n_convs = between(counts)
    # Bytes of all turns from this depth on, less one copy of each turn where it first appears.
    saved = between(counts * whole - whole + known) - n_convs * bytes_up_to(lo, at - 1)
    saved += bytes_up_to(lo, np.maximum(shared[lo], at - 1)) - known[lo]

    def border_keys(lo: np.ndarray, hi: np.ndarray, at: np.ndarray) -> np.ndarray:
        left = np.array([*_prefix_keys(paths[0], before_depth), None], object)
        right = np.array([*_prefix_keys(paths[-1], after_depth), None], object)
        own = np.where((hi == n) & (at >= 0) & (at <= after_depth), at, -1)
        keys = right[own]
        over = (lo == 0) & (at >= 0) & (at <= before_depth)
        keys[over] = left[at[over]]
        return keys

    lowest = at == floor[node] + 1
    above = np.where(lowest, parent[node], node)
    ends = [ids if length == depth else None for ids, length, depth in zip((runs[i][1] for i in lo.tolist()), lengths[lo].tolist(), at.tolist())]
    return pa.record_batch({
        "conv_id": least[node], "depth": at,
        "parent_conv_id": pa.array(least[above], mask=above < 0),
        "n_convs": n_convs, "n_children": np.where(at == depth[node], children[node], 1) - (shared[lo] > at),
        "n_leaves": between(shared[1:] < lengths), "saved_tokens": saved,
        "ends_from": pa.array([ids[0] if ids else None for ids in ends], pa.int64()),
        "ends": pa.array([",".join(map(str, ids)) if ids else None for ids in ends], pa.string()),
        "key": pa.array(border_keys(lo, hi, at), pa.string()),
        "parent_key": pa.array(border_keys(low[above], high[above], np.where(above < 0, -1, at - 1)), pa.string()),
    })


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str | None, list[tuple[str, int]], str | None]]:
    """Cut each range of sorted rows into pieces, with the paths just before and after each."""
    before, held, size, current = None, [], 0, None
    for batch in batches:
        for place, side, path, conv_id in zip(*(column.to_pylist() for column in batch.columns)):
            if place != current:
                if held:
                    yield before, held, None
                before, held, size, current = None, [], 0, place
            elif held and (side > 0 or size >= PIECE_CHARS or len(held) >= PIECE_ROWS):
                yield before, held, path
                before, held, size = held[-1][0], [], 0
            if side < 0:
                before = path
            elif side == 0:
                held.append((path, conv_id))
                size += len(path)
    if held:
        yield before, held, None


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash each node's parts of its list of conversations one after the other."""
    rows = (row for batch in batches for row in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()))
    for key, parts in groupby(rows, key=lambda row: row[0]):
        digest = hashlib.sha256()
        for i, (_, ids) in enumerate(parts):
            digest.update(f"{',' if i else ''}{ids}".encode())
        yield pa.record_batch({"key": [key], "ends_sha256": [digest.hexdigest()]})


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns, from the empty one (``depth`` 0) on.

    ``turns`` has ``conv_id``, ``turn`` (its place; nulls first, equal ones in any fixed order),
    ``role`` and ``text`` (null: empty).  ``conversations`` may name ids that have no turns.
    Rows without an id belong to no conversation and are left out; without any conversation,
    there is no node.  A node is named by the smallest conversation that passes it:
    ``conv_id`` and, for the node above, ``parent_conv_id``.  ``n_convs`` conversations pass it,
    it has ``n_children``, and ``n_leaves`` nodes without children stand at or below it.
    ``saved_tokens`` are the bytes of text that need not be read again at or below it if each
    node is read once.  ``ends_sha256`` is the digest of the ids of the conversations that
    end there, ascending and joined by commas.
    """
    paths = turn_paths(turns, conversations)
    ranged = pinned(paths.repartitionByRange("path", "conv_id").withColumn("place", F.spark_partition_id()), "tree-paths")
    order = Window.orderBy("place")
    borders = ranged.groupBy("place").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    around = borders.select("place", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    around = around.select("place", F.explode(F.create_map(F.lit(-1), "before", F.lit(1), "after")).alias("side", "path")).where("path IS NOT NULL")
    rows = ranged.withColumn("side", F.lit(0)).unionByName(around.withColumn("conv_id", F.lit(None).cast("long")))
    sorted_rows = rows.select("place", "side", "path", "conv_id").repartition("place").sortWithinPartitions("place", "side", "path", "conv_id")
    parts = pinned(sorted_rows.mapInArrow(
        lambda batches: (piece_nodes(*piece) for piece in _pieces(batches)),
        f"{NODE}, ends_from bigint, ends string, key string, parent_key string"), "tree-parts")

    shared = parts.where("key IS NOT NULL")
    ends = shared.where("ends IS NOT NULL").select("key", "ends_from", "ends").repartition("key").sortWithinPartitions("key", "ends_from")
    ends = ends.select("key", "ends").mapInArrow(_digest_ends, "key string, ends_sha256 string")
    nothing = F.sha2(F.lit("").cast("binary"), 256)
    merged = pinned(
        shared.groupBy("key", "parent_key", "depth").agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in SUMS))
        .join(ends, "key", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nothing)), "tree-borders")
    inner = parts.where("key IS NULL").withColumn("ends_sha256", F.coalesce(F.sha2(F.col("ends").cast("binary"), 256), nothing))
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]
    known = inner.where("parent_key IS NULL").select(columns)
    open_above = inner.select("parent_key", *(c for c in columns if c != "parent_conv_id")).where("parent_key IS NOT NULL")
    open_above = open_above.unionByName(merged.where("parent_key IS NOT NULL").select(open_above.columns))
    above = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    root = merged.where("parent_key IS NULL").withColumn("parent_conv_id", F.lit(None).cast("long")).select(columns)
    return known.unionByName(open_above.join(above, "parent_key").select(columns)).unionByName(root)
