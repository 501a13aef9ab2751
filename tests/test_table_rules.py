"""Keys and dependencies found in made-up tables equal those of a search over all column sets."""

from __future__ import annotations

import random
from itertools import combinations

import pytest

from feedloom.plans import table_rules


def plain_rules(rows, names):
    """Try every set of columns, smallest first."""
    width, keys, determined, found = len(names), [], {}, set()
    for size in range(width + 1):
        for columns in combinations(range(width), size):
            if any(set(key) <= set(columns) for key in keys):
                continue
            groups = {}
            for row in rows:
                groups.setdefault(tuple(row[i] for i in columns), []).append(row)
            label = ",".join(names[i] for i in columns)
            if all(len(group) == 1 for group in groups.values()):
                keys.append(columns)
                found.add(("key", label, None))
                continue
            for i in set(range(width)) - set(columns):
                if all(len({row[i] for row in group}) == 1 for group in groups.values()):
                    if not any(set(part) <= set(columns) for part in determined.get(i, [])):
                        determined.setdefault(i, []).append(columns)
                        found.add(("dependency", label, names[i]))
    return found


@pytest.mark.parametrize("seed, sample", [(1, 2000), (2, 2000), (3, 5)])
def test_rules_equal_a_full_search(spark, monkeypatch, seed, sample):
    """Planted rules: d follows from a and b, e is constant but for nulls, f from c alone."""
    monkeypatch.setattr(table_rules, "SAMPLE_ROWS", sample)
    rng = random.Random(seed)
    rows = []
    for i in range(60):
        a, b, c = rng.randrange(4), rng.choice(["x", "X", "x ", None, ""]), rng.randrange(9)
        rows.append((a, b, c, f"{a}{b}", "same" if seed < 3 else None, c % 3, i if seed == 2 else i // 2))
    names = ["a", "b", "c", "d", "e", "f", "g"]
    table = spark.createDataFrame(rows, "a int, b string, c int, d string, e string, f int, g int")
    assert set(table_rules.discover_rules(table)) == plain_rules(rows, names)
    assert set(table_rules.discover_rules(table.limit(0))) == {("key", "", None)}


def test_repeated_rows_leave_no_key(spark):
    rows = [(1, "a"), (1, "a"), (2, "b")]
    found = set(table_rules.discover_rules(spark.createDataFrame(rows, "n int, t string")))
    assert found == {("dependency", "n", "t"), ("dependency", "t", "n")}


def test_rows_that_disprove_a_rule_spare_other_checks(spark, monkeypatch):
    """The first rows show every set of columns as a key; later rows differ in one column each."""
    monkeypatch.setattr(table_rules, "SAMPLE_ROWS", 2)
    checked, real = [], table_rules.implied

    def watched(rows, sets, width):
        checked.extend(sets)
        return real(rows, sets, width)

    monkeypatch.setattr(table_rules, "implied", watched)
    monkeypatch.setattr(table_rules, "FIRST_SETS", 2, raising=False)
    rows = [(0,) * 7, (1,) * 7, *(tuple(int(i == at) for i in range(7)) for at in range(7))]
    names = list("abcdefg")
    table = spark.createDataFrame(rows, ", ".join(f"{name} int" for name in names)).coalesce(1)
    assert set(table_rules.discover_rules(table)) == plain_rules(rows, names)
    assert len(checked) < 40
