"""Remove every stretch of 200 or more bytes that also stands elsewhere.

This is a suffix sort with two economies.  Only the suffixes that begin at an anchor
are sorted, and they are spelled in digests: one letter for the anchor, one for the
whole text of the windows around it.  Each task sorts its suffixes and sends them out as
front-coded runs, which leave out the letters shared with the suffix before.  The
runs of one range are merged by a loser tree that knows how long a prefix each suffix shares
with the last one put out, so no shared letter is compared again; the same lengths tell
which suffixes are repeated, and how far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.repeats import Search, cut_repeats
from feedloom.llm.spans import BLOCK_BYTES, Block, Spans, per_document, single_bytes
from feedloom.llm.tables import documents, with_columns

WINDOW = 200
ANCHORS = (48, 120, 176, WINDOW)
RUN_ROWS = 1 << 19
LETTERS = 2

Suffix = tuple[int, int]


def front_coded(anchor: np.ndarray, path: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sorted suffixes as shared prefix lengths and the letters that are not shared."""
    shared = np.zeros(len(anchor), np.uint8)
    same = anchor[1:] == anchor[:-1]
    shared[1:] = same + (same & (path[1:] == path[:-1]))
    letters = np.column_stack([anchor, path])
    return shared, letters[np.arange(LETTERS) >= shared[:, None]]


def decoded(shared: np.ndarray, letters: np.ndarray) -> list[Suffix]:
    """The suffixes of a front-coded run."""
    rest, suffixes, last = iter(letters.tolist()), [], (0, 0)
    for length in shared.tolist():
        last = (next(rest), next(rest)) if not length else (last[0], next(rest)) if length == 1 else last
        suffixes.append(last)
    return suffixes


def merge_runs(runs: list[tuple[list[int], list[Suffix]]]) -> Iterator[tuple[int, int, int]]:
    """Merge sorted runs of (shared prefix lengths, suffixes).

    Yields run, position and the length of the prefix shared with the suffix before.
    A tree node holds the run that lost there and the prefix its suffix shares with the
    winner.  Of two suffixes that share different lengths with the last output, the
    longer one is smaller; only at equal lengths are the next letters compared.
    """
    size = 1 << max(len(runs) - 1, 0).bit_length()
    at = [0] * size
    ends = [len(suffixes) for _, suffixes in runs] + [0] * (size - len(runs))

    def duel(a: int, a_shares: int, b: int, b_shares: int) -> tuple[int, int, int, int]:
        """Winner and its shared length, then the same of the loser."""
        if b < 0 or at[b] >= ends[b]:
            return a, a_shares, b, -1
        if a < 0 or at[a] >= ends[a]:
            return b, b_shares, a, -1
        if a_shares != b_shares:
            return (a, a_shares, b, b_shares) if a_shares > b_shares else (b, b_shares, a, a_shares)
        x, y, known = runs[a][1][at[a]], runs[b][1][at[b]], a_shares
        while known < LETTERS and x[known] == y[known]:
            known += 1
        if known == LETTERS or x[known] < y[known]:
            return a, a_shares, b, known
        return b, b_shares, a, known

    loser, shares = [-1] * size, [-1] * size
    level, first = [(run, 0) for run in range(size)], size
    while len(level) > 1:
        first //= 2
        winners = []
        for i in range(0, len(level), 2):
            run, kept, other, known = duel(*level[i], *level[i + 1])
            loser[first + i // 2], shares[first + i // 2] = other, known
            winners.append((run, kept))
        level = winners
    run, known = level[0]
    while run >= 0 and at[run] < ends[run]:
        yield run, at[run], known
        at[run] += 1
        known = runs[run][0][at[run]] if at[run] < ends[run] else -1
        node = (run + size) // 2
        while node:
            # Most suffixes differ in what is known, or else in their first letter.
            other, order = loser[node], known - shares[node]
            if not order and not known:
                order = runs[other][1][at[other]][0] - runs[run][1][at[run]][0]
            if order < 0:
                run, known, loser[node], shares[node] = other, shares[node], run, known
            elif not order:
                run, known, loser[node], shares[node] = duel(run, known, other, shares[node])
            node //= 2


def _runs(groups: DataFrame, bits: int) -> DataFrame:
    """Front-coded sorted runs of distinct suffixes, one row for each range of anchors.

    ``times`` counts a suffix's places, and ``row`` and ``first`` name one of them.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += batch.num_rows
            if n >= RUN_ROWS:
                yield from sort(held)
                held, n = [], 0
        if n:
            yield from sort(held)

    def sort(held: list[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(held)
        anchor, path = (table[c].to_numpy().view(np.uint64) for c in ("anchor", "path"))
        weight, row, first = (table[c].to_numpy() for c in ("weight", "row", "first"))
        order = np.lexsort((path, anchor))
        anchor, path = anchor[order], path[order]
        new = np.flatnonzero(np.append(True, (anchor[1:] != anchor[:-1]) | (path[1:] != path[:-1])))
        times = np.minimum(np.add.reduceat(weight[order], new), 2).astype(np.uint8)
        anchor, path, row, first = anchor[new], path[new], row[order][new], first[order][new]
        place = anchor >> np.uint64(64 - bits)
        cuts = np.flatnonzero(np.append(True, place[1:] != place[:-1]))
        rows = []
        for a, b in zip(cuts, np.append(cuts[1:], len(anchor))):
            shared, letters = front_coded(anchor[a:b], path[a:b])
            rows.append((int(place[a]), *(c.tobytes() for c in (shared, letters, times[a:b], row[a:b], first[a:b]))))
        yield pa.record_batch(dict(zip(("range", "shared", "letters", "times", "row", "first"), map(list, zip(*rows)))))

    schema = "range bigint, shared binary, letters binary, times binary, row binary, first binary"
    return groups.select("anchor", "path", "weight", "row", "first").mapInArrow(run, schema)


def judge_suffixes(groups: DataFrame) -> DataFrame:
    """Which suffixes around repeated anchors are repeated (``whole``), by merging sorted runs."""
    weighted = groups.withColumn("weight", F.when(F.col("known"), 2).otherwise(1).cast("long"))
    partitions = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bits = max(partitions * 4, 2).bit_length()

    def merge(table: pa.Table) -> pa.Table:
        runs, owners = [], []
        for entry in table.to_pylist():
            shared = np.frombuffer(entry["shared"], np.uint8)
            runs.append((shared.tolist(), decoded(shared, np.frombuffer(entry["letters"], np.uint64))))
            owners.append((entry["times"], np.frombuffer(entry["row"], np.int64), np.frombuffer(entry["first"], np.int64)))
        anchor, path, whole, compared, row, first = ([] for _ in range(6))
        places, repeated = [], []

        def close() -> None:
            """End an anchor's suffixes: a lone one is no repeat, and the others learn whether one is single."""
            if len(repeated) > 1 or repeated and repeated[0]:
                for run, at in places:
                    suffix = runs[run][1][at]
                    anchor.append(suffix[0])
                    path.append(suffix[1])
                    row.append(owners[run][1][at])
                    first.append(owners[run][2][at])
                whole.extend(repeated)
                compared.extend([not all(repeated)] * len(repeated))
            places.clear()
            repeated.clear()

        for run, at, shares in merge_runs(runs):
            if shares == LETTERS:
                repeated[-1] = True
                continue
            if not shares:
                close()
            places.append((run, at))
            repeated.append(owners[run][0][at] > 1)
        close()
        return pa.table({
            "anchor": np.array(anchor, np.uint64).view(np.int64), "path": np.array(path, np.uint64).view(np.int64),
            "whole": np.array(whole, bool), "compared": np.array(compared, bool),
            "row": np.array(row, np.int64), "first": np.array(first, np.int64),
        })

    merged = _runs(weighted, bits).groupBy("range").applyInArrow(
        merge, "anchor bigint, path bigint, whole boolean, compared boolean, row bigint, first bigint")
    return merged.select("anchor", "path", "whole", "compared", F.struct("row", "first").alias("sample"))


def repeated_anchors(anchors: DataFrame) -> DataFrame:
    """The anchors seen more than once."""
    alone = anchors.select("anchor", *(F.lit(0).cast("long").alias(c) for c in ("path", "row", "first")), F.lit(False).alias("known"))
    return judge_suffixes(alone).select("anchor")


def _kept_bytes(block: Block, part: Spans, removed: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
    begins = removed & ~np.append(False, removed[:-1])
    inner = block.borders[:-1][np.diff(block.borders) > 0]
    begins[inner] = removed[inner]
    kept = block.data[~removed].tobytes()
    ends = np.concatenate([[0], np.cumsum(~removed)])[block.borders]
    return with_columns(
        batch, n_bytes=np.diff(block.borders), n_removed=per_document(part, removed).astype(np.int64),
        n_spans=per_document(part, begins).astype(np.int64),
        kept_bytes=pa.array([kept[a:b] for a, b in zip(ends, ends[1:])], pa.binary()))


def remove_repeated_bytes(docs: DataFrame) -> DataFrame:
    """Add ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_bytes`` to every row of ``docs``.

    A byte of the UTF-8 text is removed if it lies in a string of 200 bytes that starts
    anywhere else too, in the same text or another; strings are judged on the input.
    ``n_spans`` counts the removed runs.  ``kept_bytes`` are the others joined; a
    cut may fall inside a character.  A null text is empty, and a repeated row is a
    repeat of its whole text.  Columns already named like the added ones are replaced.
    """
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept_bytes").withColumn("text", F.col("text").cast("string"))
    search = Search(single_bytes, WINDOW, ANCHORS, repeated_anchors, judge_suffixes, BLOCK_BYTES // 4)
    return cut_repeats(docs, search, "n_bytes bigint, n_removed bigint, n_spans bigint, kept_bytes binary", _kept_bytes)


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many bytes of each document are repeats, and a digest of the rest."""
    cut = remove_repeated_bytes(documents(spark, tables_dir).select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept_bytes", 256).alias("kept_sha256"))
