"""Remove passages of 35 or more words that also stand elsewhere.

The texts form a De Bruijn graph whose edges are runs of 12 words; of each window
only the anchor run is kept as an edge.  Around an edge, its path is the text of the
windows that share it.  Edges seen once end every repeat and go first.  An edge that
always lies on the same path does not branch, and its path repeats as a whole, as does
any other path seen twice.  Where the graph branches into paths seen once, the
windows are compared one by one at their places in the source texts.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.repeats import Search, cut_repeats
from feedloom.llm.spans import Block, Spans, per_document, words
from feedloom.llm.tables import documents, with_columns

WINDOW = 35
EDGE = 12


def repeated_edges(edges: DataFrame) -> DataFrame:
    """The edges seen more than once."""
    return edges.groupBy("anchor").count().where("count > 1").select("anchor")


def compact_paths(groups: DataFrame) -> DataFrame:
    """Which paths around repeated edges repeat as a whole, and where the graph branches."""
    paths = groups.groupBy("anchor", "path").agg(
        F.sum(F.when(F.col("known"), 2).otherwise(1)).alias("n"), F.min(F.struct("row", "first")).alias("sample"))
    edges = paths.groupBy("anchor").agg(F.sum("n").alias("total"), F.min("n").alias("rarest")).where("total > 1")
    return paths.join(edges, "anchor").select(
        "anchor", "path", (F.col("n") > 1).alias("whole"), (F.col("rarest") == 1).alias("compared"), "sample")


def _kept_words(block: Block, word: Spans, removed: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
    data, kept = block.data.tobytes(), np.flatnonzero(~removed)
    spans = list(zip(word.starts[kept].tolist(), word.ends[kept].tolist()))
    borders = np.searchsorted(kept, word.firsts)
    texts = [b" ".join([data[a:b] for a, b in spans[i:j]]) for i, j in zip(borders, borders[1:])]
    return with_columns(batch, n_words=word.counts(), n_removed=per_document(word, removed).astype(np.int64),
                        kept_text=pa.array(texts, pa.binary()).cast(pa.string()))


def _kept_parts(block: Block, word: Spans, removed: np.ndarray, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Like ``_kept_words``, but only the removed passages are cut from the text."""
    texts = []
    for i, (low, high) in enumerate(zip(word.firsts, word.firsts[1:])):
        edges = np.flatnonzero(np.diff(np.concatenate([[False], removed[low:high], [False]]).astype(np.int8))) + low
        cuts = zip(word.starts[edges[::2]].tolist(), word.ends[edges[1::2] - 1].tolist())
        at, parts = int(block.borders[i]), []
        for first, last in cuts:
            parts.append(block.data[at:first].tobytes())
            at = last
        texts.append(b"".join([*parts, block.data[at:block.borders[i + 1]].tobytes()]))
    return with_columns(batch, n_words=word.counts(), n_removed=per_document(word, removed).astype(np.int64),
                        kept_text=pa.array(texts, pa.binary()).cast(pa.string()))


def remove_passages(docs: DataFrame, keep_layout: bool = False) -> DataFrame:
    """Add ``n_words``, ``n_removed`` and ``kept_text`` to every row of ``docs``.

    A word is removed if it lies in a window of 35 words whose word sequence starts
    anywhere else too, in the same text or another; windows are judged on the
    input.  Words are separated by white space and compared unchanged.  ``kept_text``
    joins the other words by single blanks or, with ``keep_layout``, is the text with
    all white space around and between them.  Null and empty texts have no words, and
    a repeated row is a repeat of its whole text.  Columns already named like the
    added ones are replaced.
    """
    docs = docs.drop("n_words", "n_removed", "kept_text").withColumn("text", F.col("text").cast("string"))
    search = Search(words, WINDOW, (EDGE, WINDOW), repeated_edges, compact_paths)
    return cut_repeats(docs, search, "n_words bigint, n_removed bigint, kept_text string", _kept_parts if keep_layout else _kept_words)


def document_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document are repeated passages, and a digest of the rest."""
    cut = remove_passages(documents(spark, tables_dir).select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
