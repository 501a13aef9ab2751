"""Count the tokens of each document without tokenizing whole documents.

A tokenizer that drops white space gives a word the same pieces wherever it
stands.  So the pieces of each distinct word are counted once, and a document's
count is the sum over its distinct words of frequency times pieces.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedloom.llm.spans import Block, words
from feedloom.llm.tables import documents, scan
from feedloom.llm.vocabulary import WordTable, common_words, rare_rows

COMMON_WORDS = 1 << 18
TOKEN_LIMIT = 2048


def pieces(tokenizer: Tokenizer, listed: list[str]) -> np.ndarray:
    """Number of tokens of each string, without added begin or end tokens.

    It runs on one thread: on executors, Spark's tasks use the cores already, and
    each further thread would hold memory of its own.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    counts = [
        len(encoded.ids) for at in range(0, len(listed), 4096)
        for encoded in tokenizer.encode_batch(listed[at:at + 4096], add_special_tokens=False)
    ]
    return np.array(counts, np.int64)


def count_tokens(docs: DataFrame, tokenizer_json: str, common: int = COMMON_WORDS) -> DataFrame:
    """``n_bytes`` (UTF-8) and ``n_tokens`` for each ``doc_id``; a null text is empty.

    ``tokenizer_json`` is the definition of a tokenizer that drops white space.
    Rows that share a ``doc_id`` count as parts of one document.  The ``common``
    most frequent words' counts are broadcast; the other words are brought
    together by word, counted once each and summed by document.
    """
    listed = common_words(docs, common)
    spark = docs.sparkSession
    known = spark.sparkContext.broadcast((WordTable(listed), pieces(Tokenizer.from_str(tokenizer_json), listed)))
    definition = spark.sparkContext.broadcast(tokenizer_json)

    def split(block: Block, rows: dict) -> pa.Table:
        table, counts = known.value
        word = words(block)
        number = table.find(word.hashes)
        values = np.append(np.where(number >= 0, np.append(counts, 0)[number], 0), 0)
        sums = np.concatenate([[0], np.cumsum(values)])
        owner, rare, times = rare_rows(block, word, number < 0)
        ids = rows["doc_id"].cast(pa.int64())
        whole, n = len(block), len(rare)
        return pa.table({
            "doc_id": pa.concat_arrays([ids, ids.take(pa.array(owner))]),
            "word": pa.array([None] * whole + rare, pa.string()),
            "times": np.concatenate([np.zeros(whole, np.int64), times]),
            "n_bytes": np.concatenate([np.diff(block.borders), np.zeros(n, np.int64)]),
            "n_tokens": np.concatenate([sums[word.firsts[1:]] - sums[word.firsts[:-1]], np.zeros(n, np.int64)]),
        })

    def count_once(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = Tokenizer.from_str(definition.value)
        last, last_count = None, 0
        for batch in batches:
            coded = pc.dictionary_encode(batch.column("word"))
            distinct = coded.dictionary.to_pylist()
            skip = int(bool(distinct) and distinct[0] == last)
            counts = np.concatenate([[last_count][:skip], pieces(tokenizer, distinct[skip:]), [0]]).astype(np.int64)
            if distinct:
                last, last_count = distinct[-1], counts[-2]
            number = coded.indices.fill_null(len(distinct)).to_numpy(zero_copy_only=False)
            total = batch.column("n_tokens").to_numpy() + counts[number] * batch.column("times").to_numpy()
            yield pa.record_batch({"doc_id": batch.column("doc_id"), "n_bytes": batch.column("n_bytes"), "n_tokens": total})

    rows = scan(docs, "doc_id bigint, word string, times bigint, n_bytes bigint, n_tokens bigint", split)
    together = rows.repartition(F.when(F.col("word").isNull(), F.xxhash64("doc_id")).otherwise(F.xxhash64("word")))
    return (
        together.sortWithinPartitions("word")
        .mapInArrow(count_once, "doc_id bigint, n_bytes bigint, n_tokens bigint")
        .groupBy("doc_id").agg(F.sum("n_bytes").alias("n_bytes"), F.sum("n_tokens").alias("n_tokens"))
    )


def document_tokens(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document, and whether it exceeds the context limit."""
    folder = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    counted = count_tokens(documents(spark, tables_dir), (folder / "word_bpe_49k.json").read_text(encoding="utf-8"))
    return counted.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)
