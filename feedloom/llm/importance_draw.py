"""Draw documents that resemble a target collection, by importance resampling.

A text's features are its runs of consecutive words, hashed into a fixed number of
buckets.  A bucket's gain is the log ratio of its share among the target's features
to its share among the corpus's, and a document's weight is the sum of its features'
gains.  Adding Gumbel noise to the weights and taking the highest scores draws
documents without replacement, in proportion to their likelihood ratio.

Words are not hashed one by one.  An Aho-Corasick automaton holds common words between
two blanks, each with the CRC-32 and length of its bytes.  One scan of a text finds all
their places and emits these payloads; only what stands between two finds is split and
hashed.  The CRC of a run follows from the payloads of its words, without its text.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from itertools import chain
from zlib import crc32

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.spans import PUNCTUATION, Block
from feedloom.llm.tables import documents, scan
from feedloom.llm.vocabulary import common_words
from feedloom.operators.row_ids import with_row_id
from feedloom.session import pinned
from feedloom.sources.tables import read_table

COMMON_WORDS = 1 << 16
_LENGTH_AT = 32
_CRC = (1 << _LENGTH_AT) - 1
_CRC_POLYNOMIAL = 0xEDB88320
_BLANK = np.uint32(crc32(b" "))

# Lower-cases A-Z and turns every separator into a blank, byte by byte.
_FOLDED = np.where(PUNCTUATION, 0x20, np.arange(256)).astype(np.uint8)
_FOLDED[0x41:0x5B] += 0x20


class _ZeroBytes:
    """What 1, 2, 4, ... zero bytes do to a CRC-32, as tables by byte of the CRC."""

    def __init__(self):
        one = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            one = np.where(one & 1, (one >> 1) ^ np.uint32(_CRC_POLYNOMIAL), one >> 1).astype(np.uint32)
        low = np.arange(256, dtype=np.uint32)
        self.steps = [np.stack([one, low, low << np.uint32(8), low << np.uint32(16)])]

    @staticmethod
    def _apply(step: np.ndarray, crcs: np.ndarray) -> np.ndarray:
        return step[0][crcs & 255] ^ step[1][crcs >> 8 & 255] ^ step[2][crcs >> 16 & 255] ^ step[3][crcs >> 24]

    def append(self, crcs: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Each CRC moved on by as many zero bytes as its count says."""
        bit = 0
        while (counts >> bit).any():
            if len(self.steps) == bit:
                self.steps.append(self._apply(self.steps[-1], self.steps[-1]))
            crcs = np.where(counts >> bit & 1, self._apply(self.steps[bit], crcs), crcs)
            bit += 1
        return crcs


_ZEROS = _ZeroBytes()


def joined_crc(first: np.ndarray, second: np.ndarray, second_length: np.ndarray) -> np.ndarray:
    """CRC-32 of two byte strings in a row, from their own CRCs and the second one's length."""
    return _ZEROS.append(first, second_length) ^ second


def word_automaton(listed: list[str]) -> ahocorasick.Automaton:
    """Finds the listed words where they stand between two blanks.

    It works on bytes, written as one Latin-1 character each.  Each word's payload is
    its CRC-32, with its length in bytes above bit 32.
    """
    automaton = ahocorasick.Automaton()
    for data in (word.encode() for word in listed):
        automaton.add_word(f" {data.decode('latin-1')} ", crc32(data) | len(data) << _LENGTH_AT)
    automaton.make_automaton()
    return automaton


def word_payloads(folded: str, automaton: ahocorasick.Automaton) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, CRC and length of every word of a folded text that begins and ends with a blank."""
    found = np.zeros((0, 2), np.int64)
    if automaton.kind == ahocorasick.AHOCORASICK:
        found = np.fromiter(chain.from_iterable(automaton.iter(folded)), np.int64).reshape(-1, 2)
    ends, payloads = found[:, 0], found[:, 1]
    starts = ends - (payloads >> _LENGTH_AT)
    open_from, open_to = np.append(0, ends), np.append(starts - 1, len(folded))
    others = []
    for gap in np.flatnonzero(open_to - open_from > 1).tolist():
        at = int(open_from[gap])
        for word in folded[at:int(open_to[gap])].split(" "):
            if word:
                data = word.encode("latin-1")
                others.append((at, crc32(data) | len(data) << _LENGTH_AT))
            at += len(word) + 1
    rest = np.array(others, np.int64).reshape(-1, 2)
    starts, payloads = np.append(starts, rest[:, 0]), np.append(payloads, rest[:, 1])
    order = np.argsort(starts, kind="stable")
    payloads = payloads[order]
    return starts[order], (payloads & _CRC).astype(np.uint32), payloads >> _LENGTH_AT


def run_crcs(owners: np.ndarray, crcs: np.ndarray, lengths: np.ndarray, shortest: int, longest: int,
             ) -> tuple[np.ndarray, np.ndarray]:
    """Owner and CRC of every run of ``shortest`` to ``longest`` words of one owner, joined by blanks."""
    spaced = joined_crc(np.full(len(crcs), _BLANK), crcs, lengths)
    run, owner, found = crcs, owners, []
    for size in range(1, longest + 1):
        if size > 1:
            onward = size - 1
            same = owner[:len(owners) - onward] == owners[onward:]
            run = joined_crc(run[:len(same)], spaced[onward:], lengths[onward:] + 1)
            # Runs that reach into the next text stay in place, so that indexes still match.
            owner = np.where(same, owner[:len(same)], -1)
        if size >= shortest:
            found.append((owner[owner >= 0], run[owner >= 0]))
    return np.concatenate([o for o, _ in found]), np.concatenate([r for _, r in found])


def bucketed(docs: DataFrame, automaton: Broadcast, buckets: int, shortest: int, longest: int,
             columns: tuple[str, ...] = ()) -> DataFrame:
    """``columns``, ``n_words`` and the ``buckets`` of all features for each text, stored."""
    def features(block: Block, rows: dict) -> pa.Table:
        n = len(block)
        # A blank before and after each text keeps its words apart from its neighbours'.
        spread = np.insert(_FOLDED[block.data], block.borders, 0x20)
        starts, crcs, lengths = word_payloads(spread.tobytes().decode("latin-1"), automaton.value)
        owners = np.searchsorted(block.borders + np.arange(n + 1), starts, side="right") - 1
        owner, run = run_crcs(owners, crcs, lengths, shortest, longest)
        order = np.argsort(owner, kind="stable")
        offsets = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=n))]).astype(np.int32)
        place = (run[order] % np.uint32(buckets)).astype(np.int32)
        return pa.table({
            **rows, "n_words": np.bincount(owners, minlength=n).astype(np.int64),
            "buckets": pa.ListArray.from_arrays(pa.array(offsets), pa.array(place)),
        })

    own = "".join(f"`{c}` {docs.schema[c].dataType.simpleString()}, " for c in columns)
    return pinned(scan(docs, f"{own}n_words bigint, buckets array<int>", features, columns), "importance-features")


def bucket_counts(featured: DataFrame, buckets: int) -> np.ndarray:
    """How many features fall into each bucket; each task sends one sum per bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(buckets, np.int64)
        for batch in batches:
            sums += np.bincount(batch.column("buckets").flatten().to_numpy(), minlength=buckets)
        used = np.flatnonzero(sums)
        yield pa.record_batch({"bucket": used, "n": sums[used]})

    found = featured.select("buckets").mapInArrow(count, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(buckets, np.int64)
    counts[found["bucket"].to_numpy()] = found["n"].to_numpy()
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times each bucket's smoothed log ratio of target share to corpus share, rounded down."""
    size, all_corpus, all_target = len(corpus), int(corpus.sum()), int(target.sum())
    return np.array([
        math.floor(1000 * math.log((t + 1) * (all_corpus + size) / ((s + 1) * (all_target + size))))
        for s, t in zip(corpus.tolist(), target.tolist())
    ], np.int64)


def noise(seed: int, doc_id) -> int:
    """A thousand times a Gumbel variate that depends only on the seed and the id, rounded down."""
    key = f"{seed}:{'' if doc_id is None else doc_id}"
    share = (int(hashlib.sha256(key.encode()).hexdigest()[:8], 16) + 0.5) / (1 << 32)
    return math.floor(-1000 * math.log(-math.log(share)))


def importance_scores(docs: DataFrame, target: DataFrame, buckets: int = 10_000, shortest: int = 1, longest: int = 1,
                      seed: int = 2024, common: int = COMMON_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features``, ``weight`` and ``score`` of each row of ``docs``.

    Both tables need a column ``text``; other columns are ignored.  Null and empty texts
    have no features and weight 0.  Rows that share an id get the same noise; a null id
    counts as an empty one.  ``common`` bounds the words in the automaton, taken from a
    sample of texts; it changes the time needed, never a result.
    """
    spark = docs.sparkSession
    listed = common_words(docs, common, lower=True, separators=PUNCTUATION)
    automaton = spark.sparkContext.broadcast(word_automaton(listed))
    featured = bucketed(docs, automaton, buckets, shortest, longest, ("doc_id",))
    wanted = bucketed(target, automaton, buckets, shortest, longest)
    gains = spark.sparkContext.broadcast(bucket_gains(bucket_counts(featured, buckets), bucket_counts(wanted, buckets)))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = batch.column("buckets")
            sums = np.concatenate([[0], np.cumsum(gains.value[places.flatten().to_numpy()])])
            borders = np.concatenate([[0], np.cumsum(places.value_lengths().to_numpy())])
            weight = sums[borders[1:]] - sums[borders[:-1]]
            ids = batch.column("doc_id")
            yield pa.record_batch({
                "doc_id": ids, "n_words": batch.column("n_words"), "n_features": np.diff(borders), "weight": weight,
                "score": weight + np.array([noise(seed, i) for i in ids.to_pylist()], np.int64),
            })

    kind = docs.schema["doc_id"].dataType.simpleString()
    return featured.mapInArrow(weigh, f"doc_id {kind}, n_words bigint, n_features bigint, weight bigint, score bigint")


def ranked_draw(scored: DataFrame, percent: int = 10, min_words: int = 20) -> DataFrame:
    """Add ``rank`` (1 for the highest score) to the drawn rows; it is null for all others.

    ``percent`` of the rows with ``min_words`` or more are drawn, rounded down.  Equal
    scores go by the smaller ``doc_id``, a null id first.
    """
    scored = pinned(scored, "importance-scores")
    eligible = scored.where(F.col("n_words") >= min_words)
    drawn = eligible.count() * percent // 100
    ranked = with_row_id(eligible, [F.desc("score"), F.asc("doc_id")], id_col="rank")
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).cast("long")
    return ranked.withColumn("rank", rank).unionByName(
        scored.where(F.col("n_words") < min_words).withColumn("rank", F.lit(None).cast("long")))


def document_draw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the drawn tenth in order."""
    scored = importance_scores(documents(spark, tables_dir), read_table(spark, tables_dir, "benchmark"))
    return ranked_draw(scored).select("doc_id", "n_features", "weight", "score", "rank")
