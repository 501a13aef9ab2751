"""Drawing documents by importance, against a plain version.  All texts are made up for the test."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from feedloom.llm.importance_draw import importance_scores, joined_crc, ranked_draw

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def runs(text: str | None, shortest: int, longest: int) -> list[str]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return [" ".join(words[i:i + n]) for n in range(shortest, longest + 1) for i in range(len(words) - n + 1)]


def plain_weights(texts, target, buckets, shortest, longest):
    def places(text):
        return [crc32(run.encode()) % buckets for run in runs(text, shortest, longest)]

    corpus = Counter(place for text in texts for place in places(text))
    wanted = Counter(place for text in target for place in places(text))
    all_corpus, all_wanted = corpus.total(), wanted.total()
    return [
        (len(places(text)), sum(
            math.floor(1000 * math.log((wanted[p] + 1) * (all_corpus + buckets) / ((corpus[p] + 1) * (all_wanted + buckets))))
            for p in places(text)))
        for text in texts
    ]


def test_joined_crcs_equal_those_of_the_joined_bytes():
    rng = random.Random(3)
    parts = [rng.randbytes(size) for size in (0, 1, 2, 7, 300, 70_000)]
    pairs = [(a, b) for a in parts for b in parts]
    crcs = [np.array([crc32(pair[i]) for pair in pairs], np.uint32) for i in (0, 1)]
    joined = joined_crc(*crcs, np.array([len(b) for _, b in pairs]))
    assert joined.tolist() == [crc32(a + b) for a, b in pairs]


@pytest.mark.parametrize("shortest, longest, common", [(1, 1, 1 << 16), (1, 3, 40), (2, 2, 0)])
def test_weights_equal_the_plain_version(spark, shortest, longest, common):
    rng = random.Random(7)
    vocabulary = [f"w{i}" for i in range(80)] + ["Ünï", "日本", "A", "a", "x-y", "10", "_"]
    texts = ["".join(w + rng.choice([" ", ", ", "\n\n", "\x00"]) for w in rng.choices(vocabulary, k=rng.randrange(60))) for _ in range(80)]
    texts += [None, "", " ,; ", "w1", "one", texts[3], texts[3], "日" * 40_000, "w2 " * 30_000]
    target = [" ".join(rng.choices(vocabulary[:30], k=50)), None, ""]
    # The extra columns have names that the operator uses itself.
    docs = spark.createDataFrame([(i, t, "x", 5) for i, t in enumerate(texts)], "doc_id bigint, text string, buckets string, weight int").repartition(4)
    got = importance_scores(docs, spark.createDataFrame([(t,) for t in target], "text string"), 100, shortest, longest, common=common)
    want = plain_weights(texts, target, 100, shortest, longest)
    assert {r.doc_id: (r.n_features, r.weight) for r in got.collect()} == dict(enumerate(want))


def test_highest_scores_are_drawn_and_ties_go_by_id(spark):
    scored = spark.createDataFrame([(i, 30 if i % 7 else 3, i % 5) for i in range(70)], "doc_id bigint, n_words bigint, score bigint")
    ranks = {r.doc_id: r["rank"] for r in ranked_draw(scored, percent=20).collect()}
    order = sorted((i for i in range(70) if i % 7), key=lambda i: (-(i % 5), i))[:12]
    assert len(ranks) == 70
    assert {i: r for i, r in ranks.items() if r} == {i: at for at, i in enumerate(order, 1)}


def test_odd_rows_and_empty_tables(spark):
    """A null id gets noise like an empty one; repeated rows stay; an empty corpus gives no rows."""
    schema = "doc_id bigint, text string"
    docs = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b")], schema)
    target = spark.createDataFrame([], "text string")
    rows = importance_scores(docs, target).collect()
    share = (int(hashlib.sha256(b"2024:").hexdigest()[:8], 16) + 0.5) / 2 ** 32
    assert len(rows) == 3 and {r.n_words for r in rows} == {2}
    assert [r.score - r.weight for r in rows if r.doc_id is None] == [math.floor(-1000 * math.log(-math.log(share)))]
    assert ranked_draw(importance_scores(docs.limit(0), target)).collect() == []
