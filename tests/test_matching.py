"""The learned product matcher, scored on listings held out from training."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from feedloom.plans import matching, pair_matching
from feedloom.sources import tables


def test_matcher_holdout_quality(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    raw = spark.read.parquet(f"{folder}/raw_phones.parquet")
    names = matching.listing_names(raw).checkpoint(eager=True)
    feats, labelled = matching.training_frame(names)
    labelled = labelled.checkpoint(eager=True)
    model = matching.fit_token_model(labelled)
    assert matching.holdout_accuracy(model, labelled) >= 0.95

    # Every name variant of a held-out listing reduces to one model name.
    canon = matching.canonical_names(model, feats)
    held = labelled.where("holdout").select("retailer", "listing_key", "name").distinct()
    per_listing = held.join(canon, "name").groupBy("retailer", "listing_key").agg(
        F.countDistinct("model_name").alias("k"))
    total = per_listing.count()
    consistent = per_listing.where("k = 1").count()
    assert total > 0 and consistent / total >= 0.95


def test_matcher_output(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.01")
    out = matching.learned_model_keys(spark, folder)
    rows = out.collect()
    keys = {(r["retailer"], r["listing_key"]) for r in rows}
    assert len(keys) == len(rows)
    assert any(r["matched"] for r in rows)
    assert all(r["matched"] == (r["retailers"] >= 2) for r in rows)
    raw = spark.read.parquet(f"{folder}/raw_phones.parquet")
    every = matching.listing_rows(raw).where("listing_key IS NOT NULL").select("retailer", "listing_key").distinct()
    assert keys == {tuple(r) for r in every.collect()}
    # No sales text survives in a model key.
    assert not any("chính hãng" in (r["model_key"] or "") for r in rows)


def test_few_and_odd_names_give_every_listing(spark, data_dir):
    small = matching.learned_model_keys(spark, os.path.join(data_dir, "sf0.001"))
    assert small.where("matched").count() > 0
    # Listings made up for this test: a leading separator, no name, and nothing to learn from.
    fields = ", ".join(f"field_{i} string" for i in range(1, 22))
    rows = [("raw_phone_a", "- iphone 15", "1"), ("raw_phone_b", "iphone 15", "2"), ("raw_phone_b", None, "3")]
    raw = spark.createDataFrame([(t, n, *[None] * 19, k) for t, n, k in rows], f"raw_table string, {fields}")
    assert {r["listing_key"] for r in matching.match_listings(raw).collect()} == {"1", "2", "3"}
    assert matching.match_listings(raw.where("field_1 IS NULL")).count() == 1


def test_products_agree_with_held_out_judgements(spark, data_dir):
    """Listings of all shops, partners included, share a product exactly if people judged them the same."""
    folder = os.path.join(data_dir, "sf0.01")
    raw, partners = tables.raw_phones(spark, folder), tables.read_table(spark, folder, "partner_phones")
    listings = pair_matching.described_listings(raw, partners).checkpoint()
    judged = pair_matching.judged_pairs(listings, tables.read_table(spark, folder, "listing_pairs")).checkpoint()
    out = pair_matching.match_pairs(listings, pair_matching.fit_pairs(judged.where("NOT held_out"))).checkpoint()
    assert out.count() == listings.count() == out.select("retailer", "listing_key").distinct().count()
    product = {(r.retailer, r.listing_key): r.product_id for r in out.collect()}
    partner_pairs = 0
    hits = misses = false = 0
    for r in judged.where("held_out").collect():
        same = product[r.retailer_a, r.listing_a] == product[r.retailer_b, r.listing_b]
        hits, misses, false = hits + (same and r.label), misses + (not same and r.label), false + (same and not r.label)
        partner_pairs += bool({r.retailer_a, r.retailer_b} & {"epsilon", "zeta", "eta"})
    assert hits / (hits + misses) >= 0.95 and hits / (hits + false) >= 0.95 and partner_pairs > 10

    # Plainly worded names (model words, then the storage size) mostly have a product of their own.
    plain = out.where(r"name RLIKE '^[a-z]+ [^–]*[0-9]+(gb|tb)$' AND retailer NOT IN ('epsilon', 'zeta', 'eta')")
    pure = plain.groupBy("product_id").agg(F.countDistinct("name").alias("names"))
    assert pure.where("names = 1").count() >= 0.95 * pure.count()


def test_odd_tables_give_every_listing(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    out = pair_matching.cross_retailer_product_match(spark, folder)
    raw = tables.raw_phones(spark, folder).select("raw_table", "field_21").union(tables.read_table(spark, folder, "partner_phones").select("raw_table", "field_21"))
    want = raw.select(pair_matching.retailer_of("raw_table"), pair_matching.listing_key("field_21").alias("k")).where("k IS NOT NULL").distinct()
    assert out.count() == want.count()
