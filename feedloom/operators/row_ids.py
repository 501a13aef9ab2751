"""Gap-free row numbers at scale.

``row_number().over(Window.orderBy(...))`` without a partition runs in one
task.  Here the rows are range-partitioned on the full sort key, sorted inside
each range, and numbered by position; each range's count is then turned into
an offset.  Only the offsets table, one row per (range, group), is broadcast,
so its size is bounded by the partition count, not by the data.

Range bounds come from sampling, so the numbered ranges are pinned (written
as a Parquet table in the checkpoint folder) before the counts are taken: a
recomputation after an executor loss then cannot move a row to another
range, and the count job reads only the range and position columns.

Rows equal on every sort column are interchangeable, so a per-row salt is
added as the last sort column: it lets the range partitioner split even a
single row repeated across a large share of the table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.session import checkpoint_root, pinned

_PART = "_rid_part"
_POS = "_rid_pos"
_FIRST = "_rid_first"
_COUNT = "_rid_count"
_OFFSET = "_rid_offset"
_SALT = "_rid_salt"
# monotonically_increasing_id() puts the partition index above bit 33.
_POS_BITS = 33


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def with_row_id(
    df: DataFrame,
    order_by: Sequence,
    by: Sequence[str] = (),
    id_col: str = "id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add ``id_col``: 1 to N within each ``by`` group, in ``order_by`` order.

    Rows equal on every sort column get consecutive ids in arbitrary order, so
    the result does not depend on partitioning when the sort key covers all
    columns that are kept.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    group_cols = list(by)
    ranged = ranked_ranges(df, order_by, group_cols, num_partitions)

    counts = ranged.groupBy(_PART, *group_cols).agg(
        F.count(F.lit(1)).alias(_COUNT), F.min(_POS).alias(_FIRST)
    )
    before = Window.partitionBy(*group_cols).orderBy(_PART).rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = counts.withColumn(_OFFSET, F.coalesce(F.sum(_COUNT).over(before), F.lit(0)))

    cond = F.col(f"r.{_PART}") == F.col(f"o.{_PART}")
    for g in group_cols:
        cond = cond & F.col(f"r.{g}").eqNullSafe(F.col(f"o.{g}"))
    numbered = ranged.alias("r").join(F.broadcast(offsets.alias("o")), cond).select(
        "r.*",
        (F.col(f"o.{_OFFSET}") + F.col(f"r.{_POS}") - F.col(f"o.{_FIRST}") + 1).alias(id_col),
    )
    return numbered.drop(_PART, _POS, _SALT)


def ranked_ranges(df: DataFrame, order_by: Sequence, by: Sequence[str],
                  num_partitions: int) -> DataFrame:
    """Rows range-partitioned and sorted on (by, order_by, salt), with their
    range (``_rid_part``) and position in it (``_rid_pos``), pinned."""
    sort_cols = [F.col(b).asc_nulls_first() for b in by] + [_as_col(c) for c in order_by]
    sort_cols.append(F.col(_SALT))
    salted = df.withColumn(_SALT, F.xxhash64(F.monotonically_increasing_id(), F.spark_partition_id()))
    ranked = (
        salted.repartitionByRange(num_partitions, *sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumn(_PART, F.spark_partition_id())
        .withColumn(
            _POS,
            F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), _POS_BITS),
        )
    )
    return pinned(ranked, "row-ids")
