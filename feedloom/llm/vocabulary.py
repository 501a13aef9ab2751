"""Word counts, and tables of common words small enough to broadcast.

The few hundred thousand most common words make up nearly all running text.
Their values are looked up where the text is read; only the other words travel.
Which words are in the table changes how much travels, never a result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.spans import BLANK, Block, Spans, blocks, words


def texts_of(block: Block, word: Spans, chosen: np.ndarray, lower: bool = False) -> list[str]:
    """The chosen words as strings; ``lower`` maps only A-Z."""
    data = block.data.tobytes()
    found = [data[a:b] for a, b in zip(word.starts[chosen].tolist(), word.ends[chosen].tolist())]
    return [(x.lower() if lower else x).decode() for x in found]


def word_counts(docs: DataFrame, lower: bool = False, separators: np.ndarray = BLANK) -> DataFrame:
    """How often each word between ``separators`` occurs in the texts (``word``, ``n``)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                word = words(block, separators, lower)
                _, first, times = np.unique(word.hashes, return_index=True, return_counts=True)
                yield pa.record_batch({"word": pa.array(texts_of(block, word, first, lower), pa.string()), "n": times})

    return docs.select("text").mapInArrow(run, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def common_words(docs: DataFrame, size: int, sample: int = 20_000, lower: bool = False,
                 separators: np.ndarray = BLANK) -> list[str]:
    """Up to ``size`` words, most frequent first, as counted in about ``sample`` documents."""
    share = max(1, round(1_000_000 * min(1.0, sample / max(docs.count(), 1))))
    some = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < share)
    return word_counts(some, lower, separators).orderBy(F.desc("n"), "word").limit(size).toArrow()["word"].to_pylist()


class WordTable:
    """Finds the number of a word in a fixed list from the word's hash."""

    def __init__(self, listed: list[str], lower: bool = False):
        hashes = np.zeros(0, np.uint64)
        if listed:
            hashes = np.concatenate([words(b, BLANK, lower).hashes for b in blocks(pa.array(listed, pa.string()))])
        self._sort(hashes)

    @classmethod
    def of_hashes(cls, hashes: np.ndarray) -> WordTable:
        """A table of the words with these hashes."""
        table = cls([])
        table._sort(hashes)
        return table

    def _sort(self, hashes: np.ndarray) -> None:
        self.numbers = np.argsort(hashes)
        self.hashes = hashes[self.numbers]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Number of each word in the list, -1 where it is not listed."""
        if not len(self.hashes):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.numbers[at], -1)


def rare_rows(block: Block, word: Spans, rare: np.ndarray, lower: bool = False) -> tuple[np.ndarray, list[str], np.ndarray]:
    """Document, word and frequency for each distinct word among the ``rare`` ones of each document."""
    at = np.flatnonzero(rare)
    owner = word.owners()[at]
    order = np.lexsort((word.hashes[at], owner))
    at, owner = at[order], owner[order]
    hashes = word.hashes[at]
    new = np.ones(len(at), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
    first = np.flatnonzero(new)
    return owner[first], texts_of(block, word, at[first], lower), np.diff(np.append(first, len(at)))
