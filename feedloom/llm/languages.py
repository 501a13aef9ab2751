"""Estimate which languages each document is written in, and how much of each.

Every word gets a likelihood under each language from that language's letter
trigrams.  Expectation-maximisation then finds the language proportions under
which the document's words are most likely, and languages that do not raise the
likelihood by more than a penalty per language are dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.spans import Block, Spans, blocks, words
from feedloom.llm.tables import documents, scan

GRAMS = 1 << 16
ROUNDS = 8
_BYTE = np.arange(256)
_LOWERED = np.where((_BYTE >= 0x41) & (_BYTE <= 0x5A), _BYTE + 32, _BYTE).astype(np.uint32)
ASCII_LETTER = (_LOWERED >= 0x61) & (_LOWERED <= 0x7A)
NO_LETTER = ~ASCII_LETTER & (_BYTE < 0x80)


def _grams(block: Block, word: Spans) -> np.ndarray:
    """A number below GRAMS for the three bytes that end at each byte; word borders count as one."""
    data = np.where(NO_LETTER[block.data], 0, _LOWERED[block.data]).astype(np.uint32)
    one, two = np.zeros_like(data), np.zeros_like(data)
    one[1:], two[2:] = data[:-1], data[:-2]
    one[word.starts] = 0
    two[word.starts] = 0
    two[np.minimum(word.starts + 1, len(data) - 1)] = 0
    code = data | (one << np.uint32(8)) | (two << np.uint32(16))
    return (code * np.uint32(2654435761)) >> np.uint32(16)


def gram_counts(docs: DataFrame) -> DataFrame:
    """Trigram counts (``lang``, ``gram``, ``n``) over all documents with a text and a language."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for block in blocks(batch.column("text")):
                word = words(block, NO_LETTER)
                grams = _grams(block, word)
                own = langs[block.first:block.first + len(block)]
                for lang in set(own):
                    picked = np.repeat([x == lang for x in own], np.diff(block.borders))
                    picked &= ~NO_LETTER[block.data]
                    totals.setdefault(lang, np.zeros(GRAMS, np.int64))
                    totals[lang] += np.bincount(grams[picked], minlength=GRAMS)
        for lang, counts in totals.items():
            gram = np.flatnonzero(counts)
            yield pa.record_batch({"lang": pa.array([lang] * len(gram), pa.string()), "gram": gram, "n": counts[gram]})

    counted = docs.where("text IS NOT NULL AND lang IS NOT NULL").select("lang", "text")
    return counted.mapInArrow(run, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def language_model(docs: DataFrame) -> tuple[list[str], np.ndarray]:
    """The languages of labelled documents and their log trigram probabilities, add-half smoothed."""
    counts = gram_counts(docs).toArrow().to_pydict()
    langs = sorted(set(counts["lang"]))
    table = np.full((GRAMS, len(langs)), 0.5)
    table[counts["gram"], [langs.index(x) for x in counts["lang"]]] += counts["n"]
    return langs, np.log(table / table.sum(axis=0)).astype(np.float32)


def mixtures(likelihood: np.ndarray, first: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Language proportions of each text, 0 for languages outside its chosen set.

    ``likelihood`` has a row for each word and a column for each language, and
    ``first`` the index of each text's first word (every text has words).  From all
    languages, the least used is dropped as long as that costs a text no more
    log-likelihood than half the log of its word count (the usual penalty for a
    free parameter).
    """
    sizes = np.diff(np.append(first, len(likelihood)))
    owner = np.repeat(np.arange(len(first)), sizes)

    def fitted(shares: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(rounds):
            joint = likelihood * shares[owner]
            joint /= joint.sum(axis=1, keepdims=True)
            shares = np.add.reduceat(joint, first, axis=0) / sizes[:, None]
        fit = np.log(np.maximum((likelihood * shares[owner]).sum(axis=1), 1e-30))
        return shares, np.add.reduceat(fit, first)

    n = likelihood.shape[1]
    shares, fit = fitted(np.full((len(first), n), 1 / n, np.float32), rounds)
    for _ in range(n - 1):
        least = np.argmin(np.where(shares > 0, shares, 2), axis=1)
        fewer = shares.copy()
        fewer[np.arange(len(first)), least] = 0
        left = fewer.sum(axis=1, keepdims=True)
        fewer = np.where(left > 0, fewer / np.maximum(left, 1e-30), shares)
        fewer, new_fit = fitted(fewer, 1)
        better = (fit - new_fit <= 0.5 * np.log(sizes + 1)) & ((fewer > 0).sum(axis=1) > 0)
        if not better.any():
            break
        shares, fit = np.where(better[:, None], fewer, shares), np.where(better, new_fit, fit)
    return shares


def predict(docs: DataFrame, langs: list[str], model: np.ndarray) -> DataFrame:
    """Each document's main language ``lang_pred``, its share ``score``, and all chosen languages.

    A text that is null or has no letter is ``und`` with score 0, as is every text
    when there is no language to choose from; ties go to the first language in
    alphabetical order.
    """
    table = docs.sparkSession.sparkContext.broadcast(model)

    def judge(block: Block, rows: dict) -> pa.Table:
        word = words(block, NO_LETTER)
        counts = word.counts()
        plain = np.add.reduceat(np.append(ASCII_LETTER[block.data], False), block.borders[:-1]) * (np.diff(block.borders) > 0)
        has = [
            n > 0 and bool(langs) and (ascii_letters > 0 or any(map(str.isalpha, block.text(i).decode())))
            for i, (n, ascii_letters) in enumerate(zip(counts, plain))
        ]
        main, score, found = ["und"] * len(block), np.zeros(len(block)), [[] for _ in has]
        if any(has):
            sums = np.zeros((len(block.data) + 1, len(langs)))
            np.cumsum(table.value[_grams(block, word)], axis=0, out=sums[1:], dtype=np.float64)
            fit = sums[word.ends] - sums[word.starts]
            fit = np.exp(np.maximum(fit - fit.max(axis=1, keepdims=True), -30)).astype(np.float32)
            worded = np.flatnonzero(counts)
            shares = mixtures(fit, word.firsts[:-1][worded])
            for i, share in zip(worded, shares):
                if has[i]:
                    best = int(np.argmax(share))
                    main[i], score[i] = langs[best], min(float(share[best]), 1.0)
                    found[i] = [x for x, s in zip(langs, share) if s > 0]
        return pa.table({"doc_id": rows["doc_id"].cast(pa.int64()), "lang_pred": main, "score": score,
                         "langs": pa.array(found, pa.list_(pa.string()))})

    return scan(docs, "doc_id bigint, lang_pred string, score double, langs array<string>", judge)


def held_out(parts: int):
    """Whether a document is kept back from learning: its id's checksum divides by ``parts``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 0, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The languages of every document, learned from four fifths of the labelled ones."""
    docs = documents(spark, tables_dir)
    langs, model = language_model(docs.where(~held_out(5)))
    return predict(docs, langs, model).select("doc_id", held_out(5).alias("held_out"), "lang_pred", "score", "langs")
