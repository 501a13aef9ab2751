"""All stages over small made-up documents with odd rows and columns of clashing names."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

EXTRA = ("row", "groups", "repeats", "row_key", "n_words", "kept", "epoch", "path", "domain", "a.b")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    rng = random.Random(4)
    good = [f"word{i}" for i in range(900)]
    poor = ["$$$", "click", "|", "here", "###"]

    def text(words, lines):
        return "\n".join(" ".join(rng.choices(words, k=12)) for _ in range(lines))

    item = " ".join(rng.choices(good, k=40))
    passage = " ".join(rng.choices(good, k=60))
    texts = [text(good, 8) for _ in range(60)] + [text(poor, 8) for _ in range(20)]
    texts[3] = f"{texts[3]}\n{item}"
    texts[5], texts[6] = f"{texts[5]}\n{passage}", f"{passage}\n{texts[6]}"
    texts += [texts[0], texts[1].replace("word7 ", "word8 ", 1), None, "", " \n"]
    rows = [(i, t, "en" if i % 4 else None, f"s{i % 3}", *(f"{c} {i}" for c in EXTRA)) for i, t in enumerate(texts)]
    rows += [rows[2], (None, texts[7], None, None, *(None for _ in EXTRA))]
    path = tmp_path_factory.mktemp("tables")
    schema = "doc_id bigint, text string, lang string, source string, " + ", ".join(f"`{c}` string" for c in EXTRA)
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([("item", item), ("none", None)], "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, int(i < 60), 0) for i in range(80) if i % 2]
    spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return str(path)


def test_columns_of_any_name_come_through_every_stage(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, folder)
        assert kept.columns[:len(docs.columns)] == docs.columns, name
        rows = kept.collect()
        assert rows, name
        assert all(r[c] == f"{c} {r.doc_id}" for r in rows for c in EXTRA if r.doc_id is not None), name


def test_the_corpus_loses_what_each_stage_rejects(spark, folder):
    rows = corpus_pipeline.run(spark, folder).collect()
    ids = {r.doc_id for r in rows}
    assert ids and 3 not in ids and not ids & set(range(60, 80)) and not ids & {80, 81, 82, 83, 84}
    assert {r.mix_epoch for r in rows} <= {1, 2, 3, 4}


def test_empty_tables_give_an_empty_corpus(spark, folder, tmp_path):
    for table in ("documents", "benchmark", "labels"):
        spark.read.parquet(f"{folder}/{table}.parquet").limit(0).write.parquet(f"{tmp_path}/{table}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
