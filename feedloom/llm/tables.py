"""Helpers shared by the text operators: block-wise scans and key filters."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.llm.spans import BLOCK_BYTES, Block, blocks
from feedloom.session import shuffles_removed
from feedloom.sources.tables import read_table

FILTER_BITS = 1 << 26


def documents(spark, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def scan(docs: DataFrame, schema: str, per_block: Callable[[Block, dict], pa.Table | None],
         columns: tuple[str, ...] = ("doc_id",), block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Run ``per_block`` over the documents' texts, about ``block_bytes`` at a time.

    It gets the block and the block's other ``columns`` (Arrow arrays) and
    returns an Arrow table of ``schema``.  Only ``columns`` and ``text`` are
    read, whatever else the table holds.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), block_bytes):
                rows = {c: batch.column(c).slice(block.first, len(block)) for c in columns}
                table = per_block(block, rows)
                if table is not None:
                    yield from table.to_batches()

    return docs.select(*columns, F.col("text").cast("string").alias("text")).mapInArrow(run, schema)


def scan_rows(docs: DataFrame, extra: str, change: Callable[[Block, pa.RecordBatch], pa.RecordBatch],
              block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Like ``scan``, but ``change`` gets whole rows and returns them with the ``extra`` columns.

    It may drop rows.  ``docs`` must have a string column ``text``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text"), block_bytes):
                yield change(block, batch.slice(block.first, len(block)))

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields]
    return docs.mapInArrow(run, ", ".join([*fields, extra]))


def with_columns(batch: pa.RecordBatch, **columns) -> pa.RecordBatch:
    """The batch with more columns at its end."""
    arrays = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()]
    return pa.RecordBatch.from_arrays([*batch.columns, *arrays], names=[*batch.schema.names, *columns])


def key_filter(keys: DataFrame, column: str) -> Broadcast:
    """A bitmap of fixed size in which every key's bit is set.

    Dropping rows whose bit is clear before a join on the key saves shuffling
    them.  The bitmap never exceeds ``FILTER_BITS`` bits; when it fills up, it
    lets more rows through and the join still decides.
    """
    place = F.pmod(F.col(column), F.lit(FILTER_BITS))
    words = (
        keys.select(place.alias("place"))
        .groupBy(F.shiftright("place", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(place & 63))")).alias("bits"))
    )
    with shuffles_removed(keys.sparkSession):
        filled = words.toArrow()
    bitmap = np.zeros(FILTER_BITS >> 6, np.uint64)
    bitmap[filled["word"].to_numpy()] = filled["bits"].to_numpy().view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(bitmap)


def may_contain(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each 64-bit integer key's bit is set in a ``key_filter`` bitmap."""
    place = keys.astype(np.int64) % FILTER_BITS
    return (bitmap[place >> 6] >> (place & 63).astype(np.uint64)) & np.uint64(1) > 0
