"""Row ids, graph components and the approximate aggregates."""

from __future__ import annotations

import os
import random

import pytest

from pyspark.sql import functions as F

from feedloom.operators.components import connected_components
from feedloom.operators.row_ids import with_row_id
from feedloom.plans import prices
from tests.brute import components


def test_row_ids_do_not_depend_on_partitioning(spark):
    rnd = random.Random(7)
    # Made-up rows: a hot key, exact repeats, nulls and two groups.
    rows = [("g1" if i % 3 else "g2", rnd.choice(["a", "b", "10", "2", None, "hot", "hot"]),
             rnd.randint(0, 5)) for i in range(600)]
    df = spark.createDataFrame(rows, "grp string, k string, v int")
    order = [F.col("k").asc_nulls_first(), F.col("v").asc_nulls_first()]
    results = []
    for n in (1, 3, 8):
        out = with_row_id(df, order, by=["grp"], id_col="id", num_partitions=n)
        results.append(sorted((r["grp"], r["id"], r["k"], r["v"]) for r in out.collect()))
    assert results[0] == results[1] == results[2]
    per_group = {}
    for g, i, k, v in results[0]:
        per_group.setdefault(g, []).append((i, k, v))
    for g, items in per_group.items():
        assert [i for i, _, _ in items] == list(range(1, len(items) + 1))
        keys = [((k is not None), k or "", v) for _, k, v in items]
        assert keys == sorted(keys)


def test_connected_components_match_union_find(spark):
    rnd = random.Random(3)
    edges = [(rnd.randint(0, 60), rnd.randint(0, 60)) for _ in range(50)]
    edges += [(100 + i, 101 + i) for i in range(12)]  # a long chain
    df = spark.createDataFrame(edges, "src int, dst int")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == components(edges)


def test_product_groups_match_union_find(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    got = {r["product_key"]: (r["group_id"], r["group_size"], r["listings"])
           for r in prices.product_identity_groups(spark, folder).collect()}
    rows = prices.listing_rows(spark.read.parquet(f"{folder}/raw_phones.parquet")).where(
        F.col("product_key").isNotNull()).select("product_key", "retailer", "listing_key").collect()
    edges = [((0, r["product_key"]), (1, r["retailer"], r["listing_key"]))
             for r in rows if r["listing_key"] is not None]
    comp = components(edges)
    products = {r["product_key"] for r in rows}
    want = {}
    for p in products:
        root = comp.get((0, p), (0, p))
        members = [n for n, c in comp.items() if c == root] or [(0, p)]
        want[p] = (root[1], sum(1 for n in members if n[0] == 0), sum(1 for n in members if n[0] == 1))
    assert got == want


def test_approximate_aggregates_within_bounds(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    raw = spark.read.parquet(f"{folder}/raw_phones.parquet")
    rows = prices.listing_rows(raw)
    exact = {(r["retailer"], r["day"]): r["n"] for r in rows.where(
        F.col("product_key").isNotNull() & F.col("day").isNotNull()).groupBy(
        "retailer", "day").agg(F.countDistinct("product_key").alias("n")).collect()}
    approx = {(r["retailer"], r["day"]): r["distinct_products"]
              for r in prices.approx_distinct_products(spark, folder).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)

    priced = rows.where(F.col("brand").isNotNull() & (F.col("brand") != "")
                        & F.col("price").isNotNull()).select("brand", "price").collect()
    by_brand = {}
    for r in priced:
        by_brand.setdefault(r["brand"], []).append(r["price"])
    for r in prices.approx_price_quantiles(spark, folder).collect():
        values = sorted(by_brand[r["brand"]])
        n = len(values)
        assert r["priced_rows"] == n
        for q, v in ((0.25, r["p25"]), (0.5, r["p50"]), (0.9, r["p90"])):
            assert v in values
            lo = values.index(v) + 1
            hi = n - values[::-1].index(v)
            assert lo - 0.01 * n <= q * n + 1 and hi + 0.01 * n >= q * n - 1


def test_row_ids_split_a_hot_repeated_row(spark):
    from feedloom.operators.row_ids import ranked_ranges

    # Made-up rows: one exact row repeated as half of the table.
    rows = [("hot", 1)] * 3000 + [(f"k{i:04d}", i) for i in range(3000)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(6)
    ranged = ranked_ranges(df, [F.col("k"), F.col("v")], [], 6)
    sizes = [r["n"] for r in ranged.groupBy("_rid_part").count().withColumnRenamed("count", "n").collect()]
    assert max(sizes) < 0.4 * len(rows)
    out = with_row_id(df, [F.col("k"), F.col("v")], num_partitions=6)
    ids = sorted(r["id"] for r in out.collect())
    assert ids == list(range(1, len(rows) + 1))
    hot_ids = sorted(r["id"] for r in out.where(F.col("k") == "hot").collect())
    assert hot_ids == list(range(1, 3001))


def test_scratch_tables_end_with_their_block(spark):
    """Nothing of a scratch table stays, also after an error; other tables stay."""
    from feedloom.session import pinned, scratch_table

    kept = pinned(spark.range(9), "kept")
    with pytest.raises(RuntimeError), scratch_table(spark.range(5).repartition(2), "scratch") as table:
        folder = os.path.dirname(table.inputFiles()[0].removeprefix("file:"))
        assert table.count() == 5 and os.path.isdir(folder)
        raise RuntimeError
    assert not os.path.exists(folder) and kept.count() == 9
