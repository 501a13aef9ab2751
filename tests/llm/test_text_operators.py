"""Text operators against plain-Python versions, on small made-up documents.

All texts here are invented for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from corpus_pipeline import cut_repeated_passages, keep_one_of_similar
from feedloom.llm.benchmark_search import contaminated, search
from feedloom.llm.languages import held_out, language_model, predict
from feedloom.llm.license_scan import NAMES, TEMPLATES, scan_licenses, template_matches
from feedloom.llm.line_quality import fit_lines, score_documents, viterbi
from feedloom.llm.repeated_bytes import merge_runs, remove_repeated_bytes
from feedloom.llm.repeated_passages import remove_passages
from feedloom.llm.source_mixing import leaf_budgets, mix
from feedloom.llm.class_model import score_texts

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string"


def lowered(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def made_up_texts() -> list[str | None]:
    """Random texts with exact and near copies, shared passages, odd characters, nulls and one long text."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)] + ["Ünï", "日本", "a b", "x,", "MIT", "é"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([0, 1, 3, 4, 6, 9, 40, 90, 200]))) for _ in range(60)]
    passage = " ".join(rng.choices(vocabulary, k=60))
    for i in range(0, 30, 3):
        at = rng.randrange(len(texts[i]) + 1)
        texts[i] = f"{texts[i][:at]} {passage}\n{texts[i][at:]}"
    for i in range(20, 50, 2):
        words = texts[i].split(" ")
        words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += texts[5:9] + [None, "", " \t\n", "one two", "ONE two", "same " * 300, passage, "\n".join(rng.choices(vocabulary, k=9000))]
    return texts


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, text, "en" if i % 3 else None, f"s{i % 4}") for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def repeated(parts, length: int, whole) -> list[list[bool]]:
    seen = Counter(whole(p[i:i + length]) for p in parts for i in range(len(p) - length + 1))
    marks = []
    for p in parts:
        marks.append([False] * len(p))
        for i in range(len(p) - length + 1):
            if seen[whole(p[i:i + length])] > 1:
                marks[-1][i:i + length] = [True] * length
    return marks


def test_passages_equal_the_plain_search(docs, texts):
    words = [WORD.findall(t or "") for t in texts]
    marks = repeated(words, 35, tuple)
    for row in remove_passages(docs).collect():
        own, removed = words[row.doc_id], marks[row.doc_id]
        assert (row.n_words, row.n_removed) == (len(own), sum(removed))
        assert row.kept_text == " ".join(w for w, r in zip(own, removed) if not r)


def test_texts_keep_their_layout_without_repeated_passages(spark):
    passage = " ".join(f"p{i}" for i in range(40))
    rows = [(1, f"def f():\n    return 1\n{passage}\n\tend  é\n"), (2, f"{passage} x\n y"), (3, " a\n  b")]
    table = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {r.doc_id: r.text for r in cut_repeated_passages(spark, table, "").collect()} == {
        1: "def f():\n    return 1\n\n\tend  é\n", 2: " x\n y", 3: " a\n  b"}


def test_repeated_bytes_equal_the_plain_search(docs, texts):
    data = [(t or "").encode() for t in texts]
    marks = repeated(data, 200, bytes)
    for row in remove_repeated_bytes(docs).collect():
        own, removed = data[row.doc_id], marks[row.doc_id]
        assert bytes(row.kept_bytes) == bytes(b for b, r in zip(own, removed) if not r)
        assert row.n_spans == sum(r and not before for r, before in zip(removed, [False, *removed]))


def test_loser_tree_merges_sorted_runs():
    rng = random.Random(2)
    for count in (1, 2, 3, 7):
        runs = []
        for _ in range(count):
            suffixes = sorted({(rng.randrange(6), rng.randrange(4)) for _ in range(rng.randrange(1, 12))})
            shared = [0, *(int(a[0] == b[0]) for a, b in zip(suffixes, suffixes[1:]))]
            runs.append((shared, suffixes))
        merged = [(runs[run][1][at], shares) for run, at, shares in merge_runs(runs)]
        assert [s for s, _ in merged] == sorted(s for _, run in runs for s in run)
        for (a, _), (b, shares) in zip(merged, merged[1:]):
            assert shares == (2 if a == b else int(a[0] == b[0]))


def test_one_row_of_each_group_of_copies_is_kept(spark):
    """Made-up deliveries: a repeated row, a copy without an id, and two texts under one id."""
    first, second, third = (" ".join(f"{kind}{i}" for i in range(40)) for kind in "abc")
    rows = [(1, first), (1, first), (None, first), (2, second), (2, third), (3, third), (None, "alone " * 9), (4, "")]
    kept = keep_one_of_similar(spark, spark.createDataFrame(rows, "doc_id bigint, text string"), "").collect()
    assert Counter(map(tuple, kept)) == Counter([(1, first), (2, second), (2, third), (None, "alone " * 9), (4, "")])


def test_quality_counts(spark, docs, texts):
    labels = spark.createDataFrame([], "doc_id bigint, quality int")
    for row in score_documents(docs, labels).collect():
        text = texts[row.doc_id] or ""
        words, lines = WORD.findall(text), text.split("\n")
        again = sum(repeated([words], 8, tuple)[0])
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), again)
        assert row.n_dup_lines == sum(bool(WORD.search(line)) and line in lines[:i] for i, line in enumerate(lines))
        assert row.base_failed == (len(words) < 20 or 100 * again > 30 * len(words))
        assert row.kept == (not row.base_failed)


def test_viterbi_and_fit():
    import numpy as np

    moves = np.array([[1.0, 0.0], [0.0, 1.0]])
    assert viterbi([3.0, -0.5, 3.0, -4.0, -4.0], moves) == [1, 1, 1, 0, 0]
    good, poor = np.tile([1, 0, 0, 0, 0.0], (4, 1)), np.tile([1, 0.9, 0, 0, 0.0], (4, 1))
    weights, moves = fit_lines([(1, good)] * 5 + [(0, poor)] * 5)
    assert viterbi((good @ weights).tolist(), moves) == [1] * 4
    assert viterbi((poor @ weights).tolist(), moves) == [0] * 4


def test_benchmark_hits(spark):
    item = "One two, three four five six seven eight nine ten eleven twelve thirteen fourteen"
    tests = spark.createDataFrame([("b", item), ("a", "Short item"), ("c", None), ("d", "...")], "item_id string, text string")
    rows = [(1, f"zero {item.upper()} end"), (2, "a short-item here"), (3, None), (4, "one two three four"), (5, "short " * 9)]
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"], r.bad) for r in
             search(spark.createDataFrame(rows, "doc_id int, text string"), tests).withColumn("bad", contaminated()).collect()}
    assert found == {1: (16, 14, ["b"], True), 2: (4, 2, ["a"], True), 3: (0, 0, [], False), 4: (4, 0, [], False), 5: (9, 0, [], False)}


def test_benchmark_hits_equal_the_plain_search(spark, docs, texts):
    """Made-up items: parts of the texts, near misses, short ones, repeated ones and one without an id."""
    cut = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    words = [cut.findall(lowered(t or "")) for t in texts]
    rng = random.Random(8)
    items = [("i0", "w1"), ("i1", "W2, w3"), ("i2", None), ("i3", "..."), (None, "x a b"), ("i4", "same " * 20)]
    for i in range(5, 40):
        own = rng.choice([w for w in words if len(w) > 30])
        at = rng.randrange(len(own) - 25)
        part = own[at:at + rng.choice([4, 12, 13, 14, 25])]
        if i % 3 == 0:
            part[len(part) // 2] = "other"
        items += [(f"i{i}", " ".join(part).upper())] * (1 + i % 2)
    patterns = {}
    for item, text in items:
        own = cut.findall(lowered(text or ""))
        for i in range(max(len(own) - 12, 1) if own else 0):
            patterns.setdefault(tuple(own[i:i + 13]), set()).add(item or "")
    found = search(docs, spark.createDataFrame(items, "item_id string, text string").repartition(3)).collect()
    assert len(found) == len(texts)
    for row in found:
        own, hit, names = words[row.doc_id], set(), set()
        for length in {len(p) for p in patterns}:
            for i in range(len(own) - length + 1):
                if of := patterns.get(tuple(own[i:i + length])):
                    hit.update(range(i, i + length))
                    names |= of
        assert (row.n_words, row.n_hit, row["items"]) == (len(own), len(hit), sorted(names))


def test_license_phrases(spark):
    rows = [(1, "x GNU General\nPublic license, cc-by mit license"), (2, None), (3, "permit licenses"),
            (4, "Licensed under the terms of the Apache License, Version 2.0."), (5, "😀 😀😀 a MIT license. 😀 mit license")]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert (found[1].n_words, found[1].n_base, found[1].first_word, found[1].last_word, found[1].base_labels) == (9, 3, 1, 7, "cc-by,gpl,mit")
    assert (found[2].n_words, found[2].first_word, found[2].labels, found[2].score) == (0, None, "", 0.0)
    assert (found[5].n_words, found[5].first_word, found[5].last_word) == (8, 3, 6)
    assert found[3].n_base == 0 and found[4].labels == "apache,apache-notice"


def test_template_matches_equal_the_plain_search(spark):
    """Made-up texts of template words: whole, cut, stretched and mixed notices, and one row without an id."""
    rng = random.Random(6)
    notices = [t.split() for t in TEMPLATES.values()]
    vocabulary = sorted({w for t in notices for w in t}) + ["é", "other", "x"]
    texts = []
    for i in range(90):
        own = list(rng.choice(notices))
        for _ in range(rng.randrange(6)):
            own[rng.randrange(len(own))] = rng.choice(vocabulary)
            own.insert(rng.randrange(len(own) + 1), rng.choice(vocabulary))
        own = rng.choices(vocabulary, k=rng.randrange(60)) + own + rng.choices(vocabulary, k=rng.randrange(60))
        texts.append("".join(rng.choice([w, w.upper()] if w.isascii() else [w]) + rng.choice([" ", "\n", ", ", "\n * "]) for w in own))
    expected = {}
    for i, text in enumerate(texts):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        for label, template in TEMPLATES.items():
            parts, length = set(template.split()), 2 * len(template.split())
            runs = (own[at:at + length] for at in range(len(own)))
            best = max((len(parts & set(run)) for run in runs if f" {NAMES.get(label, '')} ".replace("  ", " ") in f" {' '.join(run)} "), default=0)
            if 10 * best >= 8 * len(parts):
                expected[i or None, label] = best / len(parts)
    table = spark.createDataFrame([(i or None, t) for i, t in enumerate(texts)], "doc_id int, text string").repartition(4)
    assert {(r.doc_id, r.label): r.containment for r in template_matches(table).collect()} == pytest.approx(expected)
    assert len({label for _, label in expected}) == len(TEMPLATES)
    unnamed = scan_licenses(table).where("doc_id IS NULL").first().labels.split(",")
    assert {label for i, label in expected if i is None} <= set(unnamed)


def test_wrapped_license_notices(spark):
    bsd = ("Redistribution and use in source and binary forms, with or without\n"
           "modification, are permitted provided that the following conditions are met:")
    mit = ("Permission is hereby granted, free of\n * charge, to any person obtaining\n * a copy of this software and\n"
           " * associated documentation files")
    rows = [(1, f"Copyright\n\n{bsd}"), (2, f"/*\n * {mit}"), (3, "\n".join(f"{w} {'x ' * 9}" for w in bsd.split()))]
    found = {r.doc_id: r for r in scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert [(found[i].labels, found[i].score) for i in (1, 2, 3)] == [("bsd-terms", 1.0), ("mit-grant", 1.0), ("", 0.0)]


def test_notices_of_other_licenses(spark):
    rows = [(1, "Released under the Apache License"), (2, "subject to the terms of the GNU General Public License"),
            (3, "released today under a new name, the driving license"), (4, "Released under the MIT License."),
            (5, "released " + "x " * 50 + "under " + "x " * 50 + "the license")]
    found = {r.doc_id: r.labels for r in scan_licenses(spark.createDataFrame(rows, "doc_id int, text string")).collect()}
    assert found == {1: "apache", 2: "gpl", 3: "", 4: "mit,mit-notice", 5: ""}


def test_budget_goes_to_siblings_first(spark):
    leaves = spark.createDataFrame(
        [("a", "en", "x", 10.0), ("a", "en", "y", 100.0), ("b", "en", "z", 100.0)],
        "domain string, tree_lang string, tree_source string, capacity double")
    one = F.lit(1.0)
    found = {r.tree_source: r.budget for r in leaf_budgets(leaves, 100, (one, one, one)).collect()}
    assert found == pytest.approx({"x": 10, "y": 40, "z": 50})


def test_mixture_reaches_its_budget(docs):
    one = F.lit(1.0)
    chosen = mix(docs, F.lit("all"), (one, one, one), share=0.5).collect()
    total = sum(r.n_tokens for r in mix(docs, F.lit("all"), (one, one, one), share=1.0, epochs=1).collect())
    assert sum(r.n_tokens for r in chosen) >= 0.5 * total
    assert len({(r.doc_id, r.epoch) for r in chosen}) == len(chosen)
    assert max(r.epoch for r in chosen) <= 4 and all(r.n_tokens for r in chosen)


def test_languages_on_held_out_documents(spark, data_dir):
    table = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    langs, model = language_model(table.where(~held_out(5)))
    odd = spark.createDataFrame([(-1, None), (-2, ""), (-3, "12 ... !")], "doc_id bigint, text string")
    assert {(r.lang_pred, r.score) for r in predict(odd, langs, model).collect()} == {("und", 0.0)}
    judged = predict(table.where(held_out(5)), langs, model).join(table.select("doc_id", "lang"), "doc_id").where("lang IS NOT NULL")
    assert judged.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.95


@pytest.mark.parametrize("listed", [{}, {"common": 50, "exchanged": 20}])
def test_class_model_scores(docs, texts, listed):
    found = {r.doc_id: r for r in score_texts(docs, F.col("doc_id") % 4 != 0, **listed).collect()}
    tokens = [[*WORD.findall(lowered(t or "")), None] for t in texts]
    counts = Counter(w for i, own in enumerate(tokens) if i % 4 for w in own)
    total = sum(counts.values())
    for i, own in enumerate(tokens):
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (found[i].n_tokens, found[i].n_known, found[i].train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert found[i].base_score == pytest.approx(base) and found[i].score < 0


@pytest.mark.parametrize("listed", [{}, {"common": 4500}])
def test_class_model_learns_rare_words_from_their_places(spark, listed):
    """Made-up words on odd and even places; the rare ones of both kinds have the same endings."""
    rng = random.Random(3)
    frequent = [[f"{kind}{i:04}" for i in range(2100)] for kind in "ab"]
    rare = [[f"{kind}{i:04}" for i in range(5000, 5400)] for kind in "ab"]
    rows = []
    for _ in range(6):
        odd, even = (rng.sample(f * 4 + r, len(f) * 4 + len(r)) for f, r in zip(frequent, rare))
        line = [w for pair in zip(odd, even) for w in pair]
        rows += [" ".join(line[i:i + 200]) for i in range(0, len(line), 200)]
    right = " ".join(f"{frequent[0][i]} {rare[1][i]}" for i in range(300))
    wrong = " ".join(f"{frequent[0][i]} {rare[0][i]}" for i in range(300))
    table = spark.createDataFrame([*enumerate(rows), (-1, right), (-2, wrong)], "doc_id bigint, text string")
    score = {r.doc_id: r.score for r in score_texts(table, F.col("doc_id") >= 0, **listed).where("held_out").collect()}
    assert score[-1] > score[-2] + 100


def test_token_counts_equal_the_library(spark, docs, texts):
    tokenizers = pytest.importorskip("tokenizers")
    from feedloom.llm.token_counts import count_tokens

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = tokenizers.Tokenizer.from_file(path)
    more = spark.createDataFrame([(1000, "It's <|endoftext|>x 12 don't stop")], "doc_id bigint, text string")
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in
             count_tokens(docs.select("doc_id", "text").union(more), open(path, encoding="utf-8").read(), common=50).collect()}
    for i, text in [*enumerate(texts), (1000, more.first().text)]:
        assert found[i] == (len((text or "").encode()), len(tokenizer.encode(text or "", add_special_tokens=False).ids))
