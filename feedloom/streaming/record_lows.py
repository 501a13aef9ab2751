"""Alerts for products that became cheaper than ever before.

Raw rows arrive in any order, so a late row can turn an alert into a false one or make
a later day's alert wrong.  Two append-only tables are kept, with one folder per
batch: each product's lows by day, and every change to its alerts.  The newest change
of a product and day counts; one without a price withdraws the alert.  A batch
reads only what earlier batches wrote, so running it again after a stop writes the same
rows again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedloom.functions.casts import clean_int, crawl_day
from feedloom.functions.keys import product_key, retailer_of
from feedloom.session import new_work_dir, pinned
from feedloom.streaming.jobs import RAW_SCHEMA, input_stream
from feedloom.streaming.upsert import stored

LOWS_SCHEMA = "product_key string, day date, price int, retailer string, batch bigint"
ALERTS_SCHEMA = "product_key string, day date, price int, retailer string, previous_low int, batch bigint"
KEY = ["product_key", "day"]


def daily_lows(raw: DataFrame) -> DataFrame:
    """Each product's lowest price on a day, with the alphabetically first retailer that has it."""
    rows = raw.select(product_key("field_1").alias("product_key"), crawl_day("field_20").alias("day"),
                      F.struct(clean_int("field_2").alias("price"), retailer_of("raw_table").alias("retailer")).alias("low"))
    return rows.where("product_key IS NOT NULL AND day IS NOT NULL AND low.price IS NOT NULL").groupBy(*KEY).agg(F.min("low").alias("low"))


def record_lows(lows: DataFrame) -> DataFrame:
    """The days on which a product's low is below all its earlier ones."""
    earlier = Window.partitionBy("product_key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    lows = lows.withColumn("previous_low", F.min("low.price").over(earlier)).where("low.price < previous_low")
    return lows.select(*KEY, "low.price", "low.retailer", "previous_low")


def current_alerts(changes: DataFrame) -> DataFrame:
    """The alerts that stand after all changes."""
    last = changes.groupBy(*KEY).agg(F.max_by(F.struct("price", "retailer", "previous_low"), "batch").alias("last"))
    return last.where("last.price IS NOT NULL").select(*KEY, "last.*")


def apply_rows(rows: DataFrame, batch: int, store: str) -> None:
    """Take in one batch of raw rows: note new lows and write what changes in the alerts."""
    spark = rows.sparkSession
    before = F.col("batch") < batch
    arrived = pinned(daily_lows(rows), "new-lows")
    known = stored(spark, f"{store}/lows", LOWS_SCHEMA).where(before)
    # Only days of products in this batch are read on; a product has at most one row per day and batch.
    known = known.join(arrived.select("product_key").distinct(), "product_key", "left_semi")
    known = known.select(*KEY, F.struct("price", "retailer").alias("low"), F.lit(True).alias("old"))
    lows = known.unionByName(arrived.withColumn("old", F.lit(False))).groupBy(*KEY).agg(
        F.min("low").alias("low"), F.min(F.when(F.col("old"), F.col("low"))).alias("before"))
    lows = pinned(lows, "lows")
    lower = lows.where("before IS NULL OR low < before")
    lower.select(*KEY, "low.*").write.mode("overwrite").parquet(f"{store}/lows/batch={batch}")

    moved = pinned(lower.select("product_key").distinct(), "moved-products")
    now = record_lows(lows.join(moved, "product_key", "left_semi"))
    changes = stored(spark, f"{store}/alerts", ALERTS_SCHEMA).where(before).join(moved, "product_key", "left_semi")
    alert = F.struct("price", "retailer", "previous_low")
    both = now.select(*KEY, alert.alias("new"), F.lit(None).alias("old")).unionByName(
        current_alerts(changes).select(*KEY, F.lit(None).alias("new"), alert.alias("old")))
    both = both.groupBy(*KEY).agg(F.max("new").alias("new"), F.max("old").alias("old"))
    both.where("NOT new <=> old").select(*KEY, "new.*").write.mode("overwrite").parquet(f"{store}/alerts/batch={batch}")


def start_alerts(raw: DataFrame, store: str, available_now: bool = True) -> StreamingQuery:
    """Keep the alerts below ``store`` up to date as raw rows arrive."""
    writer = (raw.writeStream.option("checkpointLocation", f"{store}/_checkpoint")
              .foreachBatch(lambda rows, batch: apply_rows(rows, batch, store)))
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def record_low_alerts(spark: SparkSession, root: str, store_dir: str | None = None) -> DataFrame:
    """Days on which a product became cheaper than ever before, kept up to date from run to run."""
    store = store_dir or new_work_dir(spark, "record-lows")
    start_alerts(input_stream(spark, root, "raw_phones", RAW_SCHEMA), store).awaitTermination()
    return current_alerts(stored(spark, f"{store}/alerts", ALERTS_SCHEMA))
