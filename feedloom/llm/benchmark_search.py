"""Find benchmark passages inside documents.

A passage is a window of 13 consecutive words of a benchmark item (all words of
a shorter one).  The search is Wu and Manber's multi-pattern method on words.  A
window of the text is judged by its last two words: the shift table says how far the
next possible passage is, and everything up to there is skipped.  Where the shift is
zero, the hash of the whole window picks a bucket of passages, and its words are
compared with theirs.

The shift table and the bitmap of used buckets have a fixed size, whatever the
benchmark's.  The passages themselves stay a distributed table: the few windows that
get through are joined to it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.anchors import ranges, window_starts
from feedloom.llm.spans import PUNCTUATION, Block, Spans, between, running_sums, span_hashes, words
from feedloom.llm.tables import documents, key_filter, may_contain, scan, scan_rows, with_columns
from feedloom.session import pinned, shuffles_removed
from feedloom.sources.tables import read_table

WINDOW = 13
PAIR = 2
SHIFT_SLOTS = 1 << 22
# Each stretch of this many windows is searched by its own cursor, all of a block at once.
STRETCH = 128

CANDIDATE = "first: bigint, last: bigint, bucket: bigint, phrase: binary"


def _phrases(block: Block, word: Spans, starts: np.ndarray, length: int) -> list[bytes]:
    """The lower-cased words from each start on, joined by blanks."""
    return [
        b" ".join(block.data[a:b].tobytes().lower() for a, b in zip(word.starts[s:s + length], word.ends[s:s + length]))
        for s in starts.tolist()
    ]


def _slots(hashes: np.ndarray, length: int) -> np.ndarray:
    return ((hashes + np.uint64(length)) % np.uint64(SHIFT_SLOTS)).astype(np.int64)


def _of_length(word: Spans, length: int) -> np.ndarray:
    """Which items have passages of this length."""
    counts = word.counts()
    return counts >= length if length == WINDOW else counts == length


def passages(benchmark: DataFrame) -> DataFrame:
    """Each item's passages: ``length``, ``bucket`` (the hash), ``phrase`` and ``item``."""
    def cut(block: Block, rows: dict) -> pa.Table:
        word, tables = words(block, PUNCTUATION, lower=True), []
        owner = word.owners()
        for length in range(1, WINDOW + 1):
            starts = window_starts(word, length)
            starts = starts[_of_length(word, length)[owner[starts]]]
            tables.append(pa.table({
                "length": np.full(len(starts), length, np.int32),
                "bucket": span_hashes(word, starts, starts + length).view(np.int64),
                "phrase": pa.array(_phrases(block, word, starts, length), pa.binary()),
                "item": rows["item"].take(pa.array(owner[starts])),
            }))
        return pa.concat_tables(tables)

    items = benchmark.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item"), "text")
    return scan(items, "length int, bucket bigint, phrase binary, item string", cut, ("item",))


def shift_table(benchmark: DataFrame) -> np.ndarray:
    """By slot of a word pair: how many words at least lie between it and the end of a passage.

    Pairs that share a slot share the smallest shift, so no passage is ever skipped.
    """
    def cut(block: Block, rows: dict) -> pa.Table:
        word = words(block, PUNCTUATION, lower=True)
        owner, slots, shifts = word.owners(), [], []
        for length in range(1, WINDOW + 1):
            pair = min(PAIR, length)
            starts = window_starts(word, pair)
            starts = starts[_of_length(word, length)[owner[starts]]]
            slots.append(_slots(span_hashes(word, starts, starts + pair), length))
            shifts.append(np.maximum(length - pair - (starts - word.firsts[owner[starts]]), 0))
        return pa.table({"slot": np.concatenate(slots), "shift": np.concatenate(shifts)})

    with shuffles_removed(benchmark.sparkSession):
        least = scan(benchmark, "slot bigint, shift bigint", cut, ()).groupBy("slot").agg(F.min("shift").alias("shift")).toArrow()
    table = np.full(SHIFT_SLOTS, WINDOW, np.uint8)
    table[least["slot"].to_numpy()] = least["shift"].to_numpy()
    return table


def possible_starts(word: Spans, sums: np.ndarray, length: int, shifts: np.ndarray) -> np.ndarray:
    """Starts of the windows that the shift table doesn't rule out."""
    pair, counts = min(PAIR, length), np.maximum(word.counts() - length + 1, 0)
    stretches = -(-counts // STRETCH)
    at = np.repeat(word.firsts[:-1], stretches) + STRETCH * ranges(np.zeros_like(stretches), stretches)
    end = np.minimum(at + STRETCH, np.repeat(word.firsts[:-1] + counts, stretches))
    found = [np.zeros(0, np.int64)]
    while len(at):
        tail = at + length - pair
        shift = np.minimum(shifts[_slots(between(sums, tail, tail + pair), length)], length - pair + 1)
        found.append(at[shift == 0])
        at = at + np.maximum(shift, 1)
        at, end = at[at < end], end[at < end]
    return np.sort(np.concatenate(found))


def search(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Add ``n_words``, ``n_hit`` (words inside any occurrence) and ``items`` to each document.

    ``items`` lists the items with occurring passages, sorted.  All columns of ``docs`` are
    kept, with earlier columns of these names replaced.  Null and empty texts
    have no words and no hits, and an item without words has no passages; a
    missing item id counts as an empty one.  Repeated rows are searched each for itself.
    """
    spark = docs.sparkSession
    known = pinned(passages(benchmark).groupBy("length", "bucket", "phrase").agg(
        F.array_sort(F.collect_set("item")).alias("items")), "benchmark-passages")
    lengths = sorted(row.length for row in known.select("length").distinct().collect())
    shifts, buckets = spark.sparkContext.broadcast(shift_table(benchmark)), key_filter(known, "bucket")

    def candidates(word: Spans) -> list[tuple[int, np.ndarray, np.ndarray]]:
        """By length: starts of the windows whose bucket is in use, and the buckets."""
        sums, found = running_sums(word), []
        for length in lengths:
            starts = possible_starts(word, sums, length, shifts.value)
            bucket = between(sums, starts, starts + length).view(np.int64)
            used = may_contain(buckets.value, bucket)
            found.append((length, starts[used], bucket[used]))
        return found

    def owners(word: Spans, starts: np.ndarray) -> np.ndarray:
        return np.searchsorted(word.firsts, starts, side="right") - 1

    def clean(block: Block, batch: pa.RecordBatch) -> pa.RecordBatch:
        word, free = words(block, PUNCTUATION, lower=True), np.ones(len(block), bool)
        for _, starts, _ in candidates(word):
            free[owners(word, starts)] = False
        return with_columns(batch, n_words=word.counts()).filter(pa.array(free))

    def suspected(block: Block, batch: pa.RecordBatch) -> pa.RecordBatch:
        word = words(block, PUNCTUATION, lower=True)
        listed = [[] for _ in range(len(block))]
        for length, starts, bucket in candidates(word):
            owner = owners(word, starts)
            first = starts - word.firsts[owner]
            for document, at, key, phrase in zip(owner, first.tolist(), bucket.tolist(), _phrases(block, word, starts, length)):
                listed[document].append({"first": at, "last": at + length, "bucket": key, "phrase": phrase})
        kind = pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("bucket", pa.int64()), ("phrase", pa.binary())]))
        return with_columns(batch, n_words=word.counts(), _candidates=pa.array(listed, kind)).filter(
            pa.array([bool(found) for found in listed], pa.bool_()))

    texts = docs.drop("n_words", "n_hit", "items").withColumn("text", F.col("text").cast("string"))
    none = F.array().cast("array<string>")
    free = scan_rows(texts, "n_words bigint", clean).withColumns({"n_hit": F.lit(0).cast("long"), "items": none})
    if not lengths:
        return free
    held = pinned(scan_rows(texts, f"n_words bigint, _candidates array<struct<{CANDIDATE}>>", suspected)
                  .withColumn("_search_row", F.monotonically_increasing_id()), "benchmark-suspects")
    hits = (
        held.select("_search_row", F.inline("_candidates")).join(known.select("bucket", "phrase", "items"), ["bucket", "phrase"])
        .groupBy("_search_row").agg(
            F.array_sort(F.collect_list(F.struct("first", "last"))).alias("_spans"),
            F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
        .select("_search_row", "items", _union_size(F.col("_spans")).alias("n_hit"))
    )
    judged = held.drop("_candidates").join(hits, "_search_row", "left").withColumns(
        {"n_hit": F.coalesce("n_hit", F.lit(0).cast("long")), "items": F.coalesce("items", none)})
    return free.unionByName(judged.select(free.columns))


def _union_size(spans):
    """How many words lie in any of the sorted spans."""
    zero = F.lit(0).cast("long")

    def add(state, span):
        new = F.greatest(span["last"] - F.greatest(state["reach"], span["first"]), zero)
        return F.struct(F.greatest(state["reach"], span["last"]).alias("reach"), (state["n"] + new).alias("n"))

    return F.aggregate(spans, F.struct(zero.alias("reach"), zero.alias("n")), add, lambda state: state["n"])


def contaminated():
    """Whether at least a twentieth of a searched document's words are benchmark words."""
    return (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document is benchmark text, and from which items."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    found = search(docs, read_table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        contaminated().alias("contaminated"),
    )
