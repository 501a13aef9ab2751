"""Price and listing analytics over the raw listing rows.

Every job starts from :func:`listing_rows`, which derives the retailer, crawl
day, price, product key and listing key once; Catalyst prunes what a job does
not use.  Jobs aggregate in stages (row -> listing-day -> listing) so that
each shuffle carries pre-combined rows and no single product, however hot,
is gathered into one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.functions import calendar as cal
from feedloom.functions.casts import clean_int, crawl_day
from feedloom.functions.keys import listing_key, product_key, retailer_of
from feedloom.operators.components import connected_components
from feedloom.session import new_work_dir
from feedloom.sources import tables
from feedloom.sources.store import Store

INTERVAL_SCHEMA = ("retailer string, listing_key string, valid_from date, valid_to date, "
                   "price int, current boolean")


def listing_rows(raw: DataFrame, **more: Column) -> DataFrame:
    """Raw rows with their derived keys and typed values, and ``more`` columns."""
    return raw.select(
        retailer_of("raw_table").alias("retailer"),
        "field_1", "field_13", "field_20", "field_21",
        crawl_day("field_20").alias("day"),
        clean_int("field_2").alias("price"),
        product_key("field_1").alias("product_key"),
        listing_key("field_21").alias("listing_key"),
        F.lower(F.trim("field_13")).alias("brand"),
        *[column.alias(name) for name, column in more.items()],
    )


def daily_listing_prices(rows: DataFrame) -> DataFrame:
    """One row per (retailer, listing_key, day): the lowest price that day
    (null when no row that day has a price)."""
    keyed = rows.where(F.col("listing_key").isNotNull() & F.col("day").isNotNull())
    return keyed.groupBy("retailer", "listing_key", "day").agg(F.min("price").alias("price"))


def daily_listing_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per retailer and crawl day: rows, distinct listings and price summary."""
    rows = listing_rows(tables.raw_phones(spark, root)).where(
        F.col("field_1").isNotNull() & F.col("day").isNotNull()
    )
    return rows.groupBy("retailer", "day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("field_21").alias("listings"),
        F.count("price").alias("priced"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
    )


def latest_listings(spark: SparkSession, root: str) -> DataFrame:
    """Per retailer listing: first and last day seen, days seen, last-day price.

    Rows are first collapsed to one per listing and day (that day's lowest
    price), so ``max_by(price, day)`` is the last day's price.  Both buffers
    are fixed-width, which keeps the aggregation hash-based.
    """
    daily = daily_listing_prices(listing_rows(tables.raw_phones(spark, root)))
    return daily.groupBy("retailer", "listing_key").agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.count(F.lit(1)).alias("days_seen"),
        F.max_by("price", "day").alias("last_price"),
    )


def _priced_days(spark: SparkSession, root: str) -> DataFrame:
    daily = daily_listing_prices(listing_rows(tables.raw_phones(spark, root)))
    return daily.where(F.col("price").isNotNull())


def price_changes(spark: SparkSession, root: str) -> DataFrame:
    """Each change of a listing's daily price from its previous priced day."""
    priced = _priced_days(spark, root)
    w = Window.partitionBy("retailer", "listing_key").orderBy("day")
    with_prev = priced.withColumn("old_price", F.lag("price").over(w))
    changed = with_prev.where(
        F.col("old_price").isNotNull() & (F.col("price") != F.col("old_price"))
    )
    return changed.select(
        "retailer", "listing_key", "day", "old_price",
        F.col("price").alias("new_price"),
        F.try_divide((F.col("price").cast("bigint") - F.col("old_price")) * 100, F.col("old_price"))
        .alias("change_pct"),
    )


def price_intervals(priced: DataFrame) -> DataFrame:
    """Validity intervals from daily prices: one per run of equal prices.

    Gaps-and-islands: a run starts where the price differs from the previous
    priced day; the interval ends the day before the next run starts.  The
    window is per listing, after collapsing rows to one per day, so its size
    is bounded by the number of days.
    """
    w = Window.partitionBy("retailer", "listing_key").orderBy("day")
    starts = priced.withColumn("prev", F.lag("price").over(w)).where(
        F.col("prev").isNull() | (F.col("prev") != F.col("price"))
    )
    nxt = F.lead("day").over(w)
    return starts.select(
        "retailer", "listing_key",
        F.col("day").alias("valid_from"),
        F.date_sub(nxt, 1).alias("valid_to"),
        "price",
        nxt.isNull().alias("current"),
    )


def merge_price_history(history: DataFrame, priced: DataFrame) -> DataFrame:
    """Fold new daily prices into a stored interval history.

    Closed intervals (with a ``valid_to``) are kept as they are.  Each
    listing's open interval is re-derived together with the priced days after
    its start, so the result equals a rebuild from all days while closed
    intervals never change.  Days that fall inside a closed interval are
    treated as already seen.
    """
    closed = history.where(F.col("valid_to").isNotNull())
    open_ = history.where(F.col("valid_to").isNull()).select(
        "retailer", "listing_key", F.col("valid_from").alias("open_from"),
        F.col("price").alias("open_price"),
    )
    last_closed = closed.groupBy("retailer", "listing_key").agg(F.max("valid_to").alias("closed_to"))
    fresh = (
        priced.join(last_closed, ["retailer", "listing_key"], "left")
        .where(F.col("closed_to").isNull() | (F.col("day") > F.col("closed_to")))
        .join(open_, ["retailer", "listing_key"], "left")
        .where(F.col("open_from").isNull() | (F.col("day") > F.col("open_from")))
        .select("retailer", "listing_key", "day", "price")
    )
    seeds = open_.select("retailer", "listing_key", F.col("open_from").alias("day"),
                         F.col("open_price").alias("price"))
    reopened = price_intervals(seeds.unionByName(fresh))
    return closed.unionByName(reopened)


def price_history_intervals(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Each listing's price history as validity intervals.

    Merges the days into the history kept in ``store_dir``, the same step a daily
    run takes with each new day; without a folder the history starts empty.
    """
    priced = _priced_days(spark, root)
    store = Store(spark, store_dir or new_work_dir(spark, "price-history"))
    empty = spark.createDataFrame([], INTERVAL_SCHEMA)
    history = store.read_or("fact", "price_history", empty)
    merged = merge_price_history(history, priced)
    return store.overwrite(merged, "fact", "price_history")


def cross_retailer_prices(spark: SparkSession, root: str) -> DataFrame:
    """Same product, same day, at least two retailers: cheapest retailer and spread."""
    rows = listing_rows(tables.raw_phones(spark, root)).where(
        F.col("product_key").isNotNull() & F.col("day").isNotNull() & F.col("price").isNotNull()
    )
    per_retailer = rows.groupBy("product_key", "day", "retailer").agg(F.min("price").alias("price"))
    out = per_retailer.groupBy("product_key", "day").agg(
        F.count(F.lit(1)).cast("int").alias("retailers"),
        F.min(F.struct("price", "retailer")).alias("best"),
        F.max("price").alias("worst_price"),
    ).where(F.col("retailers") >= 2)
    return out.select(
        "product_key", "day", "retailers",
        F.col("best.retailer").alias("best_retailer"),
        F.col("best.price").alias("best_price"),
        "worst_price",
        F.try_subtract("worst_price", F.col("best.price")).alias("spread"),
    )


def brand_price_stats(spark: SparkSession, root: str) -> DataFrame:
    """Exact price statistics per brand and retailer, median included.

    ``median`` keeps a value->count map per group and combines map-side, so
    memory grows with distinct prices, not rows.
    """
    rows = listing_rows(tables.raw_phones(spark, root)).where(
        F.col("brand").isNotNull() & (F.col("brand") != "") & F.col("price").isNotNull()
    )
    return rows.groupBy("brand", "retailer").agg(
        F.count(F.lit(1)).alias("priced_rows"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
        F.median("price").cast("double").alias("median_price"),
    )


def retailer_week_summary(spark: SparkSession, root: str) -> DataFrame:
    """Weekly activity per retailer on Monday weeks inside the calendar."""
    rows = listing_rows(tables.raw_phones(spark, root)).where(
        F.col("field_1").isNotNull() & cal.in_calendar("day")
    )
    return rows.groupBy("retailer", cal.week_monday_start("day").alias("week_start")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct(F.lower(F.trim("field_1"))).alias("products"),
        F.count(F.when(F.dayofweek("day").isin(1, 7), F.lit(1))).alias("weekend_rows"),
        F.avg("price").alias("avg_price"),
    )


def price_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Rows priced below a third or above three times their product's median.

    The per-product medians are one row per product; AQE broadcasts them at
    run time when small, and splits a hot product's partition otherwise.
    """
    rows = listing_rows(tables.raw_phones(spark, root)).where(
        F.col("product_key").isNotNull() & F.col("price").isNotNull()
    )
    medians = rows.groupBy("product_key").agg(F.median("price").cast("double").alias("median_price"))
    joined = rows.join(medians, "product_key")
    flagged = joined.where(
        (F.col("price") < F.col("median_price") / 3) | (F.col("price") > F.col("median_price") * 3)
    )
    return flagged.select(
        "retailer", "product_key", "field_21", "field_20", "price", "median_price",
        F.try_divide("price", "median_price").alias("ratio"),
    )


def new_products(spark: SparkSession, root: str) -> DataFrame:
    """First day and first price of each product at each retailer."""
    rows = listing_rows(tables.raw_phones(spark, root)).where(
        F.col("product_key").isNotNull() & F.col("day").isNotNull()
    )
    daily = rows.groupBy("product_key", "retailer", "day").agg(F.min("price").alias("price"))
    first = daily.groupBy("product_key", "retailer").agg(
        F.min("day").alias("first_day"), F.min_by("price", "day").alias("first_price"))
    w = Window.partitionBy("product_key")
    return first.select(
        "product_key", "retailer", "first_day", "first_price",
        (F.col("first_day") == F.min("first_day").over(w)).alias("first_overall"),
    )


def top_products(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The ``k`` most listed products per retailer.

    The rank filter lets Spark insert a partial per-partition top-k before
    the shuffle (``WindowGroupLimit``), so a retailer's products are not all
    gathered in one task.
    """
    rows = listing_rows(tables.raw_phones(spark, root)).where(F.col("product_key").isNotNull())
    counts = rows.groupBy("retailer", "product_key").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("retailer").orderBy(F.col("rows").desc(), F.col("product_key").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("retailer", F.col("rank").cast("int"), "product_key", "rows")


def date_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Calendar attributes and row count of every crawl day in the raw rows."""
    days = tables.raw_phones(spark, root).select(crawl_day("field_20").alias("d")).where(
        F.col("d").isNotNull()
    )
    counts = days.groupBy("d").agg(F.count(F.lit(1)).alias("rows"))
    d = F.col("d")
    return counts.select(
        d.alias("full_date"), "rows",
        cal.date_key(d).cast("int").alias("date_sk"),
        cal.day_name(d).alias("day_of_week"),
        cal.week_monday_start(d).alias("week_monday_start"),
        cal.week_of_year_monday(d).alias("week_of_year_monday"),
        cal.holiday_name(d).alias("holiday"),
        cal.day_type(d).alias("day_type"),
        cal.in_calendar(d).alias("in_calendar"),
    )


def approx_distinct_products(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct products per retailer and day (HyperLogLog++, 1% rsd)."""
    rows = listing_rows(tables.raw_phones(spark, root)).where(
        F.col("product_key").isNotNull() & F.col("day").isNotNull()
    )
    return rows.groupBy("retailer", "day").agg(
        F.approx_count_distinct("product_key", rsd=0.01).cast("double").alias("distinct_products")
    )


def approx_price_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 25th, 50th and 90th price percentiles per brand."""
    rows = listing_rows(tables.raw_phones(spark, root)).where(
        F.col("brand").isNotNull() & (F.col("brand") != "") & F.col("price").isNotNull()
    )
    q = F.percentile_approx("price", [0.25, 0.5, 0.9], 10000)
    out = rows.groupBy("brand").agg(F.count(F.lit(1)).alias("priced_rows"), q.alias("q"))
    return out.select("brand", "priced_rows", F.col("q")[0].alias("p25"),
                      F.col("q")[1].alias("p50"), F.col("q")[2].alias("p90"))


def listing_churn(spark: SparkSession, root: str) -> DataFrame:
    """Per retailer and day: active listings, first appearances and last sightings.

    Rows collapse to distinct (retailer, listing, day) first; each listing's
    first and last day then come from a window over its own days only.
    """
    rows = listing_rows(tables.raw_phones(spark, root)).where(F.col("day").isNotNull())
    active = rows.where(F.col("listing_key").isNotNull()).select(
        "retailer", "listing_key", "day"
    ).distinct()
    w = Window.partitionBy("retailer", "listing_key")
    flagged = active.select(
        "retailer", "day",
        (F.col("day") == F.min("day").over(w)).alias("is_new"),
        (F.col("day") == F.max("day").over(w)).alias("is_end"),
    )
    per_day = flagged.groupBy("retailer", "day").agg(
        F.count(F.lit(1)).alias("active"),
        F.count(F.when(F.col("is_new"), F.lit(1))).alias("new"),
        F.count(F.when(F.col("is_end"), F.lit(1))).alias("ended"),
    )
    days = rows.select("retailer", "day").distinct()
    out = days.join(per_day, ["retailer", "day"], "left")
    return out.select(
        "retailer", "day",
        F.coalesce("active", F.lit(0)).alias("active"),
        F.coalesce("new", F.lit(0)).alias("new"),
        F.coalesce("ended", F.lit(0)).alias("ended"),
    )


def product_identity_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group product-name variants that share a retailer listing id, transitively.

    Nodes are products and (retailer, listing) pairs, tagged so that every
    product sorts before every listing; the smallest node of a component is
    then its smallest product key.
    """
    rows = listing_rows(tables.raw_phones(spark, root)).where(F.col("product_key").isNotNull())
    product = F.struct(F.lit(0).alias("kind"), F.col("product_key").alias("key"))
    listing = F.struct(F.lit(1).alias("kind"),
                       F.concat_ws("\u0001", "retailer", "listing_key").alias("key"))
    edges = rows.where(F.col("listing_key").isNotNull()).select(
        product.alias("src"), listing.alias("dst")).distinct()
    comp = connected_components(edges)
    members = comp.groupBy("component").agg(
        F.count(F.when(F.col("node.kind") == 0, F.lit(1))).alias("group_size"),
        F.count(F.when(F.col("node.kind") == 1, F.lit(1))).alias("listings"),
    )
    labelled = comp.where(F.col("node.kind") == 0).join(members, "component").select(
        F.col("node.key").alias("product_key"), F.col("component.key").alias("group_id"),
        "group_size", "listings")
    products = rows.select("product_key").distinct()
    out = products.join(labelled, "product_key", "left")
    return out.select(
        "product_key", F.coalesce("group_id", "product_key").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce("listings", F.lit(0)).cast("long").alias("listings"),
    )
