"""Choose documents so that sources take target shares of a token budget.

Sources form a tree (domain, language, source).  The budget flows from the root
down: children share their parent's budget by weight, but none gets more than its
documents can give in the allowed number of epochs.  What a child cannot take goes
to its siblings; only what a whole subtree cannot take goes to the subtree's own
siblings.  Each leaf then fills its budget epoch by epoch in a seeded order.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from feedloom.llm.spans import Block, words
from feedloom.llm.tables import documents, scan_rows, with_columns
from feedloom.session import pinned

SLICE_BITS = 12
TREE = ("domain", "tree_lang", "tree_source")


def count_words(docs: DataFrame) -> DataFrame:
    """Add ``n_tokens``, the number of white-space separated words (0 for null), to each row."""
    def count(block: Block, batch: pa.RecordBatch) -> pa.RecordBatch:
        return with_columns(batch, n_tokens=words(block).counts().astype(np.int64))

    return scan_rows(docs, "n_tokens bigint", count)


def share_budget(children: DataFrame, parent: list[str]) -> DataFrame:
    """Split each parent's ``budget`` among its children by ``weight`` up to their ``capacity``.

    Children fill up in the order of capacity by weight.  In that order, a child's
    share of what the ones before it leave either exceeds its capacity, so it is
    filled, or sets the rate for itself and all after it.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("capacity") / F.col("weight"), TREE[len(parent)])
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    rate = (F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0))) / F.sum("weight").over(onward)
    filled = F.col("rate") * F.col("weight") >= F.col("capacity")
    level = F.max(F.when(~filled, F.col("rate"))).over(Window.partitionBy(*parent))
    return (
        children.withColumn("rate", rate).withColumn("level", level)
        .withColumn("budget", F.when(filled, F.col("capacity")).otherwise(F.col("level") * F.col("weight")))
        .drop("rate", "level")
    )


def leaf_budgets(leaves: DataFrame, budget: float, weights: tuple[Column, Column, Column]) -> DataFrame:
    """The part of ``budget`` for each leaf (``TREE`` columns and its ``capacity``).

    ``weights`` gives a node's weight among its siblings, level by level; nodes
    whose weight is null or not positive get nothing.
    """
    for weight in weights:
        leaves = leaves.where(weight > 0)
    shared = leaves.groupBy().agg(F.least(F.lit(float(budget)), F.sum("capacity")).alias("budget"))
    for depth, weight in enumerate(weights):
        parent, node = list(TREE[:depth]), list(TREE[:depth + 1])
        level = leaves.groupBy(*node).agg(F.sum("capacity").cast("double").alias("capacity"), F.max(weight).cast("double").alias("weight"))
        level = level.join(shared, parent) if parent else level.crossJoin(F.broadcast(shared))
        shared = share_budget(level, parent).select(*node, "budget")
    return shared


def _order(seed: int, epoch: Column) -> Column:
    return F.xxhash64(F.lit(seed), epoch, F.col("doc_id"))


def epoch_plan(sizes: DataFrame, budgets: DataFrame, seed: int) -> DataFrame:
    """For each leaf its number of ``full`` epochs and the last hash, ``cut``, of the epoch after them.

    The running sum over a leaf is taken in two steps, over slices of the hash range
    and then inside the one slice where the budget ends, so no task orders a whole leaf.
    """
    totals = sizes.groupBy(*TREE).agg(F.sum("n_tokens").alias("tokens")).join(budgets, list(TREE))
    full = F.floor(F.col("budget") / F.col("tokens") + 1e-9)
    plan = pinned(totals.select(*TREE, full.alias("full"), (F.col("budget") - full * F.col("tokens")).alias("rest")), "mix-leaves")
    placed = sizes.join(plan.where("rest >= 1"), list(TREE)).withColumn("at", _order(seed, F.col("full") + 1))
    placed = placed.withColumn("slice", F.shiftright("at", 64 - SLICE_BITS))
    leaf = Window.partitionBy(*TREE)
    slices = placed.groupBy(*TREE, "rest", "slice").agg(F.sum("n_tokens").alias("tokens"))
    slices = slices.withColumn("before", F.sum("tokens").over(leaf.orderBy("slice")) - F.col("tokens"))
    last = pinned(slices.where("before < rest AND before + tokens >= rest").select(*TREE, "slice", "before"), "mix-slices")
    inside = placed.join(last, [*TREE, "slice"])
    running = F.col("before") + F.sum("n_tokens").over(leaf.orderBy("at"))
    cuts = inside.withColumn("running", running).where("running >= rest").groupBy(*TREE).agg(F.min("at").alias("cut"))
    return pinned(plan.join(cuts, list(TREE), "left").select(*TREE, "full", "cut"), "mix-plan")


def mix(docs: DataFrame, domain: Column, weights: tuple[Column, Column, Column], share: float = 0.5,
        epochs: int = 4, seed: int = 17) -> DataFrame:
    """Documents to train on, one row per document and ``epoch`` (from 1).

    ``domain`` names each document's top branch; it may use ``n_tokens``, the
    document's words.  ``weights`` are the target weights of domains, languages and
    sources among their siblings, as expressions over the ``TREE`` columns.  The
    budget is ``share`` of all words, and no document is used more than ``epochs``
    times.  In each epoch a leaf's documents come in the order of a seeded hash of
    ``doc_id``; the last epoch ends with the document that reaches the leaf's budget,
    together with any of equal hash.  A null language or source is a branch of its
    own, and texts without words are never chosen.  All columns of ``docs`` are kept,
    except that columns named like the added ones are replaced.
    """
    own = [c for c in docs.columns if c not in {*TREE, "n_tokens", "epoch"}]
    docs = docs.select(*own).withColumn("text", F.col("text").cast("string"))

    def placed(docs: DataFrame) -> DataFrame:
        branches = {"tree_lang": F.coalesce("lang", F.lit("")), "tree_source": F.coalesce("source", F.lit(""))}
        return count_words(docs).where("n_tokens > 0").withColumns(branches).withColumn("domain", F.coalesce(domain, F.lit("")))

    sizes = pinned(placed(docs.select("doc_id", "text", "lang", "source")).select("doc_id", *TREE, "n_tokens"), "mix-sizes")
    budget = share * (sizes.agg(F.sum("n_tokens")).first()[0] or 0)
    leaves = sizes.groupBy(*TREE).agg((F.sum("n_tokens") * epochs).alias("capacity"))
    plan = epoch_plan(sizes, leaf_budgets(leaves, budget, weights), seed)
    times = F.col("full") + F.when(_order(seed, F.col("full") + 1) <= F.col("cut"), 1).otherwise(0)
    return (
        placed(docs).join(plan, list(TREE)).withColumn("times", times.cast("int")).where("times > 0")
        .select(*own, "domain", "n_tokens", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("epoch"))
    )


def balanced_mix(docs: DataFrame) -> DataFrame:
    """Half the corpus by words: mostly articles, languages evened out, sources equal."""
    length = F.when(F.col("n_tokens") < 200, "note").when(F.col("n_tokens") < 2000, "article").otherwise("long")
    return mix(docs, length, (
        F.when(F.col("domain") == "article", 0.5).otherwise(0.25),
        F.when(F.col("tree_lang") == "en", 0.4).otherwise(0.2),
        F.lit(1.0),
    ))


def document_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training mixture drawn from all documents."""
    return balanced_mix(documents(spark, tables_dir))
