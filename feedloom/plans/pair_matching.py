"""Match listings of the same phone across shops with a model learned from judged pairs.

Shops word the same phone differently: other word order, added words and colours, typing
errors, or neither brand nor storage size in the name.  People have judged some pairs of
listings.  From these a naive Bayes model learns how much it tells for or against a match when
a word stands in one name only, or when numbers, brand, release or screen differ.

Many listings describe a phone in the same way, so not listings but distinct
descriptions are compared.  An index of word pairs with the storage size finds the
candidates: two descriptions are compared only if they share a model number and another
word.  Matching descriptions are joined into groups, and every listing gets its group.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.functions.keys import listing_key, product_key, retailer_of
from feedloom.operators.components import connected_components
from feedloom.plans.products import gigabytes, inches, most_given
from feedloom.session import pinned
from feedloom.sources import tables
from feedloom.sources.tables import RAW_FIELDS

HOLDOUT_PARTS = 5
WORD_SLOTS = 512
DESCRIPTION = ["words", "brand", "storage", "screen", "released"]
SIGNS = ["other_numbers", "other_brand", "same_brand", "same_release", "other_release", "same_screen", "other_screen"]


def described_listings(*sources: DataFrame) -> DataFrame:
    """One row per listing (``retailer``, ``listing_key``) with its description.

    Each value is the one that most of the listing's rows give.  ``words`` are the distinct words of
    the name without brand and storage size; ``storage`` comes from the name, else from its own field.
    """
    raw = sources[0].select("raw_table", *RAW_FIELDS)
    for other in sources[1:]:
        raw = raw.unionByName(other.select("raw_table", *RAW_FIELDS))
    day = F.trim("field_3")
    rows = raw.select(
        F.struct(retailer_of("raw_table").alias("retailer"), listing_key("field_21").alias("listing_key")).alias("listing"),
        product_key("field_1").alias("name"), F.lower(F.trim("field_13")).alias("brand"), gigabytes("field_17").alias("storage_field"),
        inches("field_4").alias("screen"), F.when(day.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"), F.substring(day, 1, 10)).alias("released"),
    ).where("listing.listing_key IS NOT NULL")
    types = {"name": "string", "brand": "string", "storage_field": "int", "screen": "double", "released": "string"}
    listings = most_given(rows, "listing", types)

    size = r"([0-9]+)\s*(gb|tb)\b"
    name = F.coalesce("name", F.lit(""))
    in_name = F.regexp_extract(name, size, 1).try_cast("int") * F.when(F.regexp_extract(name, size, 2) == "tb", 1024).otherwise(1)
    plain = F.regexp_replace(F.replace(name, F.lit("+"), F.lit(" plus ")), size, " ")
    words = F.array_sort(F.array_distinct(F.filter(F.split(plain, r"[^\p{L}\p{N}\p{M}]+"), lambda word: word != "")))
    brand = F.coalesce("brand", F.lit(""))
    # A misspelt brand is no model word either.
    words = F.filter(words, lambda word: (word != brand) & ((F.length(word) < 4) | word.rlike("[0-9]") | (F.levenshtein(word, brand) > 2)))
    return listings.select("listing.*", "name", words.alias("words"), "brand", F.coalesce(in_name, "storage_field").alias("storage"), "screen", "released")


def compared(pairs: DataFrame) -> DataFrame:
    """Add what two descriptions, ``a`` and ``b``, have in common and what sets them apart."""
    def agree(field: str, equal: bool) -> Column:
        same = F.col(f"a.{field}") == F.col(f"b.{field}")
        return F.coalesce((same if equal else ~same).cast("double"), F.lit(0.0))

    only_a, only_b = F.array_except("a.words", "b.words"), F.array_except("b.words", "a.words")
    # All numbers count as one word: that they differ matters, not which they are.
    apart = F.transform(F.array_union(only_a, only_b), lambda word: F.when(word.rlike("[0-9]"), F.lit("0")).otherwise(word))
    other_numbers = F.exists(only_a, lambda word: word.rlike("[0-9]")) & F.exists(only_b, lambda word: word.rlike("[0-9]"))
    brand_distance = F.levenshtein("a.brand", "b.brand")
    return pairs.withColumns({
        "apart": apart, "other_numbers": other_numbers.cast("double"),
        "same_brand": F.coalesce((brand_distance <= 2).cast("double"), F.lit(0.0)), "other_brand": F.coalesce((brand_distance > 2).cast("double"), F.lit(0.0)),
        "same_release": agree("released", True), "other_release": agree("released", False),
        "same_screen": agree("screen", True), "other_screen": agree("screen", False),
    })


def judged_pairs(listings: DataFrame, judged: DataFrame) -> DataFrame:
    """Judged pairs with both descriptions, the ``label`` and whether the pair is held out from training."""
    def side(letter: str) -> DataFrame:
        return listings.select(F.col("retailer").alias(f"retailer_{letter}"), F.col("listing_key").alias(f"listing_{letter}"), F.struct(*DESCRIPTION).alias(letter))

    pairs = judged.where("same_phone IS NOT NULL").select(
        "pair_id", *(column for x in "ab" for column in (retailer_of(f"raw_table_{x}").alias(f"retailer_{x}"), f"listing_{x}")),
        F.col("same_phone").cast("double").alias("label"), (F.pmod(F.xxhash64("pair_id"), F.lit(HOLDOUT_PARTS)) == 0).alias("held_out"))
    return pairs.join(side("a"), ["retailer_a", "listing_a"]).join(side("b"), ["retailer_b", "listing_b"])


def fit_pairs(pairs: DataFrame) -> PipelineModel:
    """Learn from compared pairs how much each sign speaks for or against a match.

    Each sign is weighed by itself, so that one that never occurs between equal phones, like
    another model number, decides even where the judged pairs always show several at once.
    """
    stages = [
        HashingTF(inputCol="apart", outputCol="apart_words", numFeatures=WORD_SLOTS, binary=True),
        VectorAssembler(inputCols=["apart_words", *SIGNS], outputCol="features"),
        NaiveBayes(modelType="bernoulli", smoothing=0.1),
    ]
    return Pipeline(stages=stages).fit(compared(pairs))


def candidates(descriptions: DataFrame) -> DataFrame:
    """Pairs of descriptions (``id``) of one storage size that share a model number and another word or the brand.

    Names without a number are found by any two words.
    """
    others = F.array_union("words", F.array(F.coalesce("brand", F.lit(""))))
    numbers = F.filter("words", lambda word: word.rlike("[0-9]"))
    keyed = descriptions.select("id", "storage", F.struct(*DESCRIPTION).alias("own"), others.alias("others"),
                                F.explode(F.when(F.size(numbers) > 0, numbers).otherwise(others)).alias("number"))
    keyed = keyed.withColumn("other", F.explode("others")).where("number != other")
    keys = keyed.select("id", F.xxhash64("storage", F.least("number", "other"), F.greatest("number", "other")).alias("key")).distinct()
    found = keys.withColumnRenamed("id", "low").join(keys.withColumnRenamed("id", "high"), "key").where("low < high").select("low", "high").distinct()
    own = F.struct(*DESCRIPTION)
    return found.join(descriptions.select(F.col("id").alias("low"), own.alias("a")), "low").join(
        descriptions.select(F.col("id").alias("high"), own.alias("b")), "high").where("a.storage <=> b.storage")


def match_pairs(listings: DataFrame, model: PipelineModel) -> DataFrame:
    """Each listing with its ``product_id``, shared by all listings of the same phone.

    ``retailers`` counts the shops that list the product; listings without a name match nothing.
    """
    described = pinned(listings.withColumn("id", F.when(F.size("words") > 0, F.xxhash64(*DESCRIPTION))), "described-listings")
    descriptions = pinned(described.where("id IS NOT NULL").dropDuplicates(["id"]).select("id", *DESCRIPTION), "descriptions")
    same = model.transform(compared(candidates(descriptions))).where("prediction = 1.0").select("low", "high")
    alone = descriptions.select(F.col("id").alias("low"), F.col("id").alias("high"))
    groups = connected_components(same.unionByName(alone), "low", "high").select(F.col("node").alias("id"), F.col("component").alias("product_id"))
    placed = described.join(groups, "id", "left")
    spread = placed.where("product_id IS NOT NULL").groupBy("product_id").agg(F.countDistinct("retailer").alias("retailers"))
    return placed.join(spread, "product_id", "left").select(
        "retailer", "listing_key", "name", "product_id", F.coalesce("retailers", F.lit(1)).alias("retailers"),
        F.coalesce(F.col("retailers") > 1, F.lit(False)).alias("matched"))


def cross_retailer_product_match(spark: SparkSession, root: str) -> DataFrame:
    """Listings of all shops, partners included, with the product that each one offers."""
    listings = pinned(described_listings(tables.raw_phones(spark, root), tables.read_table(spark, root, "partner_phones")), "listings")
    return match_pairs(listings, fit_pairs(judged_pairs(listings, tables.read_table(spark, root, "listing_pairs"))))
