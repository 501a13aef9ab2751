"""Find out which field each column of a feed holds after its column order changed.

Feeds whose order is known show what each field's values look like: whole values, their
shape, and how they begin and end.  A changed column is compared with all fields by these
signs, and each feed's columns get the one-to-one assignment with the highest total
likelihood, so two similar columns don't end up as the same field.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.session import pinned

SIGN_SLOTS = 1 << 14
SMOOTHING = 0.01


def column_signs(rows: DataFrame, feed: str, columns: Sequence[str]) -> DataFrame:
    """How often each sign, hashed into a fixed number of slots, occurs in each column of a feed."""
    cells = rows.select(F.col(feed).alias("feed"), F.posexplode(F.array(*columns)).alias("at", "value"))
    values = cells.groupBy("feed", (F.col("at") + 1).alias("column_no"), F.lower(F.trim("value")).alias("value")).agg(F.count("*").alias("n"))
    shape = F.substring(F.regexp_replace(F.regexp_replace("value", r"\p{L}+", "a"), "[0-9]", "9"), 1, 30)
    signs = {"value": F.col("value"), "shape": shape, "start": F.substring("value", 1, 4), "end": F.substring("value", -3, 3)}
    slot = F.array(*(F.pmod(F.xxhash64(F.lit(name), sign), F.lit(SIGN_SLOTS)) for name, sign in signs.items()))
    return values.select("feed", "column_no", "n", F.explode(slot).alias("slot")).groupBy("feed", "column_no", "slot").agg(F.sum("n").alias("n"))


def best_assignment(scores: np.ndarray) -> np.ndarray:
    """For each row of a square matrix its own column, so that the sum of the scores is highest.

    If the rows' best columns all differ, they are the answer.  Otherwise rows are placed one by
    one; each may push others along the cheapest chain of exchanges.
    """
    n = len(scores)
    best = scores.argmax(axis=1)
    if len(set(best.tolist())) == n:
        return best
    cost = -scores
    row_price, column_price = np.zeros(n), np.zeros(n + 1)
    holder = np.full(n + 1, -1)
    for row in range(n):
        holder[n], at = row, n
        least, came_from, done = np.full(n, np.inf), np.full(n, n), np.zeros(n + 1, bool)
        while holder[at] >= 0:
            done[at] = True
            free = ~done[:n]
            reach = cost[holder[at]] - row_price[holder[at]] - column_price[:n]
            better = free & (reach < least)
            least[better], came_from[better] = reach[better], at
            onward = int(np.argmin(np.where(free, least, np.inf)))
            step = least[onward]
            row_price[holder[done]] += step
            column_price[done] -= step
            least[free] -= step
            at = onward
        while at != n:
            holder[at], at = holder[came_from[at]], came_from[at]
    assigned = np.empty(n, int)
    assigned[holder[:n]] = np.arange(n)
    return assigned


def found_fields(known: DataFrame, changed: DataFrame, feed: str, fields: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The field number (``field_no``) of each column (``column_no``) of each feed in ``changed``.

    ``known`` rows have their values in ``fields``; ``changed`` rows have them in ``columns``, in any
    order that is the same throughout a feed.  Without known rows, nothing is found.
    """
    width = len(fields)
    profile = column_signs(known.withColumn(feed, F.lit(0)), feed, fields).select(F.col("column_no").alias("field_no"), "slot", F.col("n").alias("seen"))
    profile = pinned(profile, "field-signs")
    totals = profile.groupBy("field_no").agg(F.sum("seen").alias("total"))
    # Relative to a sign that the field never showed; what that costs depends only on the field's total.
    gain = profile.join(totals, "field_no").select("field_no", "slot", F.log1p(F.col("seen") / SMOOTHING).alias("gain"))
    signs = pinned(column_signs(changed, feed, columns), "column-signs")
    matched = signs.join(gain, "slot").groupBy("feed", "column_no", "field_no").agg(F.sum(F.col("n") * F.col("gain")).alias("score"))
    floor = totals.select("field_no", F.log(F.col("total") + SMOOTHING * SIGN_SLOTS).alias("floor"))
    sizes = signs.groupBy("feed", "column_no").agg(F.sum("n").alias("signs"))
    scores = sizes.crossJoin(F.broadcast(floor)).join(matched, ["feed", "column_no", "field_no"], "left").select(
        "feed", "column_no", "field_no", (F.coalesce("score", F.lit(0.0)) - F.col("signs") * F.col("floor")).alias("score"))

    def assign(feed_scores: pd.DataFrame) -> pd.DataFrame:
        square = np.zeros((width, width))
        square[feed_scores["column_no"] - 1, feed_scores["field_no"] - 1] = feed_scores["score"]
        return pd.DataFrame({"feed": feed_scores["feed"].iloc[0], "column_no": np.arange(1, width + 1), "field_no": best_assignment(square) + 1})

    kind = changed.schema[feed].dataType.simpleString()
    return scores.groupBy("feed").applyInPandas(assign, f"feed {kind}, column_no int, field_no int").withColumnRenamed("feed", feed)


def put_back(changed: DataFrame, found: DataFrame, feed: str, fields: Sequence[str], columns: Sequence[str]) -> DataFrame:
    """The changed rows with every value in the field found for its column."""
    order = found.groupBy(feed).agg(F.sort_array(F.collect_list(F.struct("field_no", "column_no")))["column_no"].alias("_order"))
    others = [c for c in changed.columns if c not in columns]
    # All values are put in order at once; one expression per field would be too much code to compile.
    ordered = changed.select(*others, F.array(*columns).alias("_values")).join(order, feed).select(
        *others, F.transform("_order", lambda column: F.get("_values", column - 1)).alias("_fields"))
    return ordered.select(*others, *(F.get("_fields", F.lit(i)).alias(field) for i, field in enumerate(fields)))
