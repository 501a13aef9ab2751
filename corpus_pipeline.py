"""Turn raw documents into a training corpus, in five stages.

Each stage is a function of (spark, docs, tables_dir) over what the stage before it
kept.  ``run`` stores each stage's result as Parquet in the session's shared working
folder, so a stage never repeats the work of the ones before it.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.benchmark_search import contaminated, search
from feedloom.llm.line_quality import score_documents
from feedloom.llm.repeated_passages import remove_passages
from feedloom.llm.similar_documents import group_similar
from feedloom.llm.source_mixing import balanced_mix
from feedloom.llm.tables import documents
from feedloom.session import pinned
from feedloom.sources.tables import read_table


# What the stages work with; any other column is only carried along.
USED = ("doc_id", "text", "lang", "source", "n_chars")
Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def carrying_columns(stage: Stage) -> Stage:
    """Give all other columns of the documents back unchanged, whatever they are called.

    The stage sees them as one column, so none can be taken for one of its own.
    """
    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
        others = {c: f"c{i}" for i, c in enumerate(docs.columns) if c not in USED}
        if not others:
            return stage(spark, docs, tables_dir)
        carried = F.struct(*(F.col(f"`{c}`").alias(name) for c, name in others.items())).alias("_carried")
        kept = stage(spark, docs.select(*(c for c in docs.columns if c not in others), carried), tables_dir)
        own = [F.col("_carried")[others[c]].alias(c) if c in others else F.col(c) for c in docs.columns]
        return kept.select(*own, *(c for c in kept.columns if c not in USED and c != "_carried"))

    return run


@carrying_columns
def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the line labels or the word counts reject."""
    return score_documents(docs, read_table(spark, tables_dir, "labels")).where("kept").select(docs.columns)


@carrying_columns
def keep_one_of_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one row of each group of near copies: one with the smallest id.

    Ids may be missing, repeated or shared by different texts, so a row goes by its id and
    text together.  Rows that agree in both are one document delivered more than once.
    """
    rows = docs.withColumn("row_key", F.xxhash64("doc_id", "text"))
    groups = group_similar(rows.select(F.col("row_key").alias("doc_id"), "text")).select(
        F.col("doc_id").alias("row_key"), F.col("component_id").alias("group")).distinct()
    named = groups.join(rows.select("row_key", "doc_id").distinct(), "row_key")
    kept = named.groupBy("group").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_key")).alias("least"), F.count("*").alias("n"))
    copies = groups.join(kept.where("n > 1").select("group", F.col("least.row_key").alias("kept_key")), "group").where("row_key != kept_key")
    return rows.join(copies.select("row_key"), "row_key", "left_anti").dropDuplicates(["row_key"]).select(docs.columns)


@carrying_columns
def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut passages of 35 or more words that stand elsewhere too; other texts stay as they are."""
    cut = remove_passages(docs, keep_layout=True).withColumn("text", F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


@carrying_columns
def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more is benchmark text."""
    return search(docs, read_table(spark, tables_dir, "benchmark")).where(~contaminated()).select(docs.columns)


@carrying_columns
def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Choose documents and epochs so that lengths, languages and sources take their target shares.

    Adds ``mix_domain`` (the length class), ``mix_tokens`` (words) and ``mix_epoch`` (from 1).
    """
    return balanced_mix(docs).withColumnsRenamed({"domain": "mix_domain", "n_tokens": "mix_tokens", "epoch": "mix_epoch"})


STAGES = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_similar),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("source mixing", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training corpus built from ``documents``: one row per document and epoch."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = pinned(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
