"""Columns of made-up feeds are bound to the right fields, and rows put back in order."""

from __future__ import annotations

import random
from itertools import permutations

import numpy as np

from feedloom.plans.moved_columns import best_assignment, found_fields, put_back

FIELDS = ["name", "size", "memory", "day", "note"]
COLUMNS = ["c1", "c2", "c3", "c4", "c5"]


def test_assignment_is_the_best_of_all():
    rng = np.random.default_rng(3)
    for n in (1, 2, 5, 6):
        for _ in range(20):
            scores = rng.integers(-9, 9, (n, n)).astype(float)
            best = max(sum(scores[i, p[i]] for i in range(n)) for p in permutations(range(n)))
            got = best_assignment(scores)
            assert sorted(got) == list(range(n)) and scores[np.arange(n), got].sum() == best


def test_moved_columns_are_found_and_put_back(spark):
    """Sizes and memories look alike but have other values; some values are null or dirty."""
    rng = random.Random(8)

    def row():
        values = [f"phone {rng.randrange(500)}", f"{rng.choice([4, 6, 8, 12])} GB", f"{rng.choice([64, 128, 256])} GB",
                  f"20{rng.randrange(18, 26)}-0{rng.randrange(1, 9)}-11", rng.choice(["", "new", None])]
        return [None if rng.random() < 0.05 else v for v in values]

    known = spark.createDataFrame([("k", *row()) for _ in range(300)], f"feed string, {', '.join(f'{f} string' for f in FIELDS)}")
    orders = {f"feed {i}": rng.sample(range(5), 5) for i in range(6)}
    rows = [(feed, *row()) for feed in orders for _ in range(40)]
    moved = [(feed, *(values[i] for i in orders[feed])) for feed, *values in rows]
    changed = spark.createDataFrame(moved, f"feed string, {', '.join(f'{c} string' for c in COLUMNS)}").repartition(3)
    found = found_fields(known, changed, "feed", FIELDS, COLUMNS).checkpoint()
    assert {(r.feed, r.column_no): r.field_no for r in found.collect()} == {(feed, at): i + 1 for feed, order in orders.items() for at, i in enumerate(order, 1)}
    assert sorted(map(str, put_back(changed, found, "feed", FIELDS, COLUMNS).collect())) == sorted(map(str, spark.createDataFrame(rows, known.schema).collect()))
