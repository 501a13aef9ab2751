"""Model keys of listings, from a learned model of name tokens.

Retailers name the same phone differently: case, padding, and long sales
text appended to the model name.  Instead of scoring listing pairs (which is
quadratic inside a popular model), the matcher learns which tokens of a name
define the model, reduces every listing to a canonical key (brand and model
tokens in order; the name carries the storage, which the separate storage
field sometimes contradicts), and matches listings whose keys are equal.  The
work is linear in listings and every step is a Spark job.

Training labels come from the data itself: rows sharing one retailer listing
id name the same product, so among a listing's name variants, tokens found
in every variant define the model (label 1) and tokens found in only some
are noise (label 0).  The specifications label tokens of every other listing too: a
token that is the phone's brand or storage size defines the model, a separator is
noise.  A logistic regression (Spark ML) learns this from
token features: how many distinct names use the token, digits, length and
position (including whether it follows a dash-like separator).
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.plans.prices import listing_rows
from feedloom.sources import tables

FEATURES = ["log_df", "has_digit", "is_alpha", "token_len", "rel_pos", "early", "after_sep",
            "is_sep"]
SEPARATORS = ["–", "-", "|", ",", "(", ")"]
# A listing id is held out for evaluation when its hash falls in this bucket.
HOLDOUT_BUCKETS = 5


def listing_names(raw: DataFrame) -> DataFrame:
    """Distinct (retailer, listing_key, product name, brand, storage) rows."""
    storage = F.lower(F.regexp_replace("field_17", r"\s+", ""))
    rows = listing_rows(raw, storage=storage).where(F.col("listing_key").isNotNull() & F.col("product_key").isNotNull())
    return rows.select(
        "retailer", "listing_key", F.col("product_key").alias("name"), "brand", "storage").distinct()


def name_tokens(names: DataFrame) -> DataFrame:
    """One row per token of each distinct name, with its position."""
    toks = names.select("name").distinct().select(
        "name", F.posexplode(F.split("name", " ")).alias("pos", "token"))
    n = F.count(F.lit(1)).over(Window.partitionBy("name"))
    sep_pos = F.min(F.when(F.col("token").isin(*SEPARATORS), F.col("pos"))).over(
        Window.partitionBy("name"))
    return toks.withColumn("n_tokens", n).withColumn("first_sep", sep_pos)


def token_features(tokens: DataFrame) -> DataFrame:
    """Features of each (name, token): the token's document frequency over
    distinct names, its shape and its position."""
    df = tokens.groupBy("token").agg(F.countDistinct("name").alias("df"))
    total = tokens.agg(F.countDistinct("name").alias("names"))
    t = tokens.join(df, "token").crossJoin(F.broadcast(total))
    return t.select(
        "name", "pos", "token",
        F.log1p(F.col("df") / F.col("names") * 1000).alias("log_df"),
        F.col("token").rlike("[0-9]").cast("double").alias("has_digit"),
        F.col("token").rlike(r"^\p{L}+$").cast("double").alias("is_alpha"),
        F.least(F.length("token"), F.lit(12)).cast("double").alias("token_len"),
        (F.col("pos") / F.col("n_tokens")).alias("rel_pos"),
        (F.col("pos") < 6).cast("double").alias("early"),
        F.coalesce(F.col("pos") > F.col("first_sep"), F.lit(False)).cast("double").alias("after_sep"),
        F.col("token").isin(*SEPARATORS).cast("double").alias("is_sep"),
    )


def token_labels(names: DataFrame) -> DataFrame:
    """(name, token, label, holdout) for listings with two or more name
    variants: 1 when every variant has the token, else 0."""
    variants = names.groupBy("retailer", "listing_key").agg(
        F.collect_set("name").alias("variants")).where(F.size("variants") >= 2)
    per = variants.select("retailer", "listing_key", F.size("variants").alias("k"),
                          F.explode("variants").alias("name"))
    toks = per.select("retailer", "listing_key", "k", "name",
                      F.explode(F.array_distinct(F.split("name", " "))).alias("token"))
    seen = toks.groupBy("retailer", "listing_key", "token").agg(
        F.count(F.lit(1)).alias("in_variants"), F.first("k").alias("k"))
    labelled = toks.drop("k").join(seen, ["retailer", "listing_key", "token"]).select(
        "retailer", "listing_key", "name", "token",
        (F.col("in_variants") == F.col("k")).cast("double").alias("label"),
        _held_out(),
    )
    return labelled


def _held_out() -> Column:
    return (F.pmod(F.xxhash64("retailer", "listing_key"), F.lit(HOLDOUT_BUCKETS)) == 0).alias("holdout")


def specification_labels(names: DataFrame) -> DataFrame:
    """(name, token, label, holdout): 1 for a token that is the listing's brand or
    storage size, 0 for a separator; other tokens get no label."""
    tokens = names.select("retailer", "listing_key", "name", "brand", "storage",
                          F.explode(F.array_distinct(F.split("name", " "))).alias("token"))
    label = F.when(F.col("token").isin(*SEPARATORS), 0.0).when(
        (F.col("token") == F.col("brand")) | (F.col("token") == F.col("storage")), 1.0)
    return tokens.select("retailer", "listing_key", "name", "token", label.alias("label"), _held_out()).where(
        "label IS NOT NULL").distinct()


def training_frame(names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(features of every distinct name token, labelled token features)."""
    feats = token_features(name_tokens(names))
    by_variants = token_labels(names)
    known = by_variants.select("retailer", "listing_key").distinct()
    labels = by_variants.unionByName(
        specification_labels(names).join(known, ["retailer", "listing_key"], "left_anti"))
    labelled = labels.join(feats.dropDuplicates(["name", "token"]), ["name", "token"])
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="features").transform(labelled)
    return feats, assembled


def fit_token_model(labelled: DataFrame) -> LogisticRegressionModel:
    """Logistic regression on the training (not held-out) labelled tokens."""
    return LogisticRegression(featuresCol="features", labelCol="label", maxIter=50,
                              regParam=0.01).fit(labelled.where(~F.col("holdout")))


def holdout_accuracy(model: LogisticRegressionModel, labelled: DataFrame) -> float:
    test = model.transform(labelled.where(F.col("holdout")))
    row = test.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("acc")).first()
    return float(row["acc"]) if row["acc"] is not None else float("nan")


def canonical_names(model: LogisticRegressionModel, feats: DataFrame) -> DataFrame:
    """Each distinct name reduced to its predicted model tokens, in order.

    A name of which no token is kept stays as it is.
    """
    scored = model.transform(VectorAssembler(inputCols=FEATURES, outputCol="features").transform(feats))
    kept = F.collect_list(F.when(F.col("prediction") == 1.0, F.struct("pos", "token")))
    model_name = F.array_join(F.transform(F.array_sort(kept), lambda x: x["token"]), " ")
    return scored.groupBy("name").agg(model_name.alias("model_name")).withColumn(
        "model_name", F.when(F.col("model_name") != "", F.col("model_name")).otherwise(F.col("name")))


def match_listings(raw: DataFrame) -> DataFrame:
    """Each listing with its canonical model key and the number of retailers
    listing that key.

    A listing that never has a name gets a null key and matches nothing.  If no token
    can be labelled, there is no noise to learn, and names are compared whole.
    """
    names = listing_names(raw).checkpoint(eager=True)
    feats, labelled = training_frame(names)
    labelled = labelled.checkpoint(eager=True)
    if labelled.where(~F.col("holdout")).isEmpty():
        canon = names.select("name", F.col("name").alias("model_name")).distinct()
    else:
        canon = canonical_names(fit_token_model(labelled), feats)
    keyed = names.join(canon, "name").select(
        "retailer", "listing_key",
        F.concat_ws(" | ", F.coalesce("brand", F.lit("")), "model_name").alias("model_key"),
    )
    # A listing's key: the one its name variants give most often.
    per = keyed.groupBy("retailer", "listing_key", "model_key").agg(F.count(F.lit(1)).alias("n"))
    best = per.groupBy("retailer", "listing_key").agg(
        F.max(F.struct("n", "model_key")).alias("b")).select(
        "retailer", "listing_key", F.col("b.model_key").alias("model_key"))
    spread = best.groupBy("model_key").agg(F.countDistinct("retailer").alias("retailers"))
    every = listing_rows(raw).where(F.col("listing_key").isNotNull()).select("retailer", "listing_key").distinct()
    return every.join(best, ["retailer", "listing_key"], "left").join(spread, "model_key", "left").select(
        "retailer", "listing_key", "model_key", F.coalesce("retailers", F.lit(1)).alias("retailers"),
        F.coalesce(F.col("retailers") >= 2, F.lit(False)).alias("matched"))


def learned_model_keys(spark: SparkSession, root: str) -> DataFrame:
    """Listings matched across retailers by their learned canonical model key."""
    return match_listings(tables.raw_phones(spark, root))
