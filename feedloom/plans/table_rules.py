"""Find the keys and dependencies that a table's rows keep, declared or not.

Sets of columns are searched by size.  A set is worth a look only if none of its columns
follows from the others and no part of it is a key; anything found for other sets would
not be minimal.  Some rows on the driver disprove most rules.  Only sets for which these
rows still show a rule are checked against all rows, many sets in one Spark job.  Each
set that fails there hands two rows that disprove it to the driver, where they
disprove many other sets too, so few sets but the true rules are ever checked in full.
"""

from __future__ import annotations

from itertools import count

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.session import pinned
from feedloom.sources import tables

SAMPLE_ROWS = 2000
FIRST_SETS = 25
SETS_PER_JOB = 400
CONTROL_TABLES = ("configs", "file_logs", "status_lookup", "process_properties")


def exact_values(rows: DataFrame) -> DataFrame:
    """All columns as one array of texts in which a null differs from every value."""
    return rows.select(F.array(*(F.coalesce(F.concat(F.lit("="), F.col(f"`{c}`").cast("string")), F.lit("")) for c in rows.columns)).alias("row"))


def coded_values(rows: DataFrame, width: int) -> DataFrame:
    """The rows of ``exact_values`` with a number for each text, and an ``id``.

    Two texts of a column never get the same number: if any did, all are numbered anew.
    """
    for seed in count():
        codes = F.transform("row", lambda value, i: F.xxhash64(F.lit(seed), i, value))
        cells = rows.select(F.posexplode("row").alias("at", "value")).select("at", "value", F.xxhash64(F.lit(seed), "at", "value").alias("code"))
        shared = cells.distinct().groupBy("at", "code").agg(F.count("*").alias("texts")).where("texts > 1")
        if shared.isEmpty():
            return pinned(rows.select(F.monotonically_increasing_id().alias("id"), codes.alias("row")), "rule-codes")


def implied_by_sample(sample: np.ndarray, columns: int) -> int:
    """The columns (as bits) that have one value wherever the given ones agree; all of them for a key."""
    width = sample.shape[1]
    chosen = [i for i in range(width) if columns >> i & 1]
    _, first, group = np.unique(sample[:, chosen], axis=0, return_index=True, return_inverse=True) if chosen else (None, np.zeros(1, int), np.zeros(len(sample), int))
    same = (sample == sample[first[group.ravel()]]).all(axis=0)
    return sum(1 << i for i in np.flatnonzero(same).tolist())


def implied(rows: DataFrame, sets: dict[int, int], width: int) -> tuple[dict[int, tuple[bool, int]], list[int]]:
    """For each set of columns whether it is a key of all rows, and which of the given other columns it determines.

    Also returns the ids of two rows for each set that agree in the set and, if possible, in
    no more.  Rows are combined by set and values before the shuffle; the driver
    gets one row per set.
    """
    part = F.explode(F.array(*(F.struct(F.lit(columns).cast("long").alias("columns"), F.lit(others).cast("long").alias("others")) for columns, others in sets.items())))
    chosen = F.filter("row", lambda value, i: F.call_function("getbit", "part.columns", i) == 1)
    asked = [F.when(F.col("part.others").bitwiseAND(F.lit(1 << i).cast("long")) != 0, F.col("row")[i]) for i in range(width)]
    groups = rows.select("id", "row", part.alias("part")).groupBy(F.col("part.columns").alias("columns"), chosen.alias("chosen")).agg(
        F.count("*").alias("n"), F.min("id").alias("a"), F.max("id").alias("b"),
        *(F.min(value).alias(f"low{i}") for i, value in enumerate(asked)), *(F.max(value).alias(f"high{i}") for i, value in enumerate(asked)))
    differ = sum((F.when(F.col(f"low{i}") != F.col(f"high{i}"), F.lit(1 << i).cast("long")).otherwise(F.lit(0).cast("long")) for i in range(width)), F.lit(0).cast("long"))
    broken = groups.select("columns", "n", "a", "b", differ.alias("differ"))
    pair = F.when(F.col("n") > 1, F.struct(F.bit_count("differ").alias("broken"), "a", "b"))
    found, disproofs = {}, []
    for r in broken.groupBy("columns").agg(F.max("n").alias("n"), F.bit_or("differ").alias("differ"), F.max(pair).alias("pair")).collect():
        found[r["columns"]] = (r["n"] == 1, sets[r["columns"]] & ~r["differ"])
        if r["pair"]:
            disproofs += [r["pair"]["a"], r["pair"]["b"]]
    return found, disproofs


def discover_rules(table: DataFrame) -> list[tuple[str, str, str | None]]:
    """All minimal keys and dependencies as (kind, determinant, dependent).

    A table has up to 63 columns.  A table of at most one row has the empty set as its key.
    """
    names, width = table.columns, len(table.columns)
    every = (1 << width) - 1
    rows = coded_values(pinned(exact_values(table), "rule-rows"), width)
    sample = np.array([r["row"] for r in rows.limit(SAMPLE_ROWS).collect()], np.int64).reshape(-1, width)

    def listed(columns: int) -> str:
        return ",".join(name for i, name in enumerate(names) if columns >> i & 1)

    rules, known = [], {}
    level = [0]
    while level:
        before = {columns: columns for columns in level}
        for columns in level:
            for i in range(width):
                if columns >> i & 1:
                    before[columns] |= known[columns & ~(1 << i)]
        checked, left, at_once = {}, level, FIRST_SETS
        while left and len(sample):
            guesses = {columns: implied_by_sample(sample, columns) for columns in left}
            # Rows that differ somewhere may still agree in all columns that are known to follow.
            left = [columns for columns in left if guesses[columns] & ~before[columns] or guesses[columns] == every]
            found, disproofs = implied(rows, {columns: guesses[columns] & ~before[columns] for columns in left[:at_once]}, width) if left else ({}, [])
            checked |= found
            if disproofs:
                more = [r["row"] for r in rows.where(F.col("id").isin(sorted(set(disproofs)))).collect()]
                sample = np.unique(np.concatenate([sample, np.array(more, np.int64)]), axis=0)
            left, at_once = left[at_once:], min(2 * at_once, SETS_PER_JOB)
        free = []
        for columns in level:
            is_key, follows = checked.get(columns, (not len(sample), 0))
            if is_key:
                rules.append(("key", listed(columns), None))
                continue
            rules += [("dependency", listed(columns), names[i]) for i in range(width) if follows & (1 << i)]
            known[columns] = before[columns] | follows
            free.append(columns)
        alive = set(free)
        level = sorted({
            a | 1 << i for a in free for i in range(a.bit_length(), width)
            if all((part := (a | 1 << i) & ~(1 << j)) in alive and not known[part] >> j & 1 for j in range(width) if (a | 1 << i) >> j & 1)
        })
    return rules


def key_discovery(spark: SparkSession, root: str) -> DataFrame:
    """The minimal keys and dependencies of the control tables."""
    found = [(name, *rule) for name in CONTROL_TABLES for rule in discover_rules(tables.read_table(spark, root, name))]
    return spark.createDataFrame(found, "table_name string, kind string, determinant string, dependent string")
