"""Keep or reject documents by labelling their lines as content or boilerplate.

A linear-chain conditional random field scores each line from a few shares
(symbols, capitals, repeated text) and from its neighbour's label; Viterbi
decoding gives the best labelling of the whole text, and the share of words in
content lines decides.  The field is fitted on labelled documents: each line of
a document takes the document's label, and neighbouring lines even it out.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.spans import BLANK, Block, covered, lines, mixed, per_document, windows, words
from feedloom.llm.tables import documents, scan, scan_rows, with_columns
from feedloom.sources.tables import read_table

REPEAT_WINDOW = 8
FEATURES = 5
_BYTE = np.arange(256)
SYMBOL = np.isin(_BYTE, np.frombuffer(b"#*$%&|<>", np.uint8))
UPPER = (_BYTE >= 0x41) & (_BYTE <= 0x5A)
LETTER = UPPER | ((_BYTE >= 0x61) & (_BYTE <= 0x7A))

ADDED = {
    "n_words": "bigint", "word_chars": "bigint", "n_symbols": "bigint", "n_dup_lines": "bigint",
    "n_repeat_words": "bigint", "base_failed": "boolean", "kept": "boolean", "content_share": "double",
}


def _sum_over(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    sums = np.concatenate([[0], np.cumsum(flags)])
    return sums[ends] - sums[starts]


def _earlier(owners: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which parts equal an earlier part of the same document."""
    _, first = np.unique(mixed(hashes + owners.astype(np.uint64)), return_index=True)
    repeated = np.ones(len(hashes), bool)
    repeated[first] = False
    return repeated


def _measure(block: Block) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray, np.ndarray]:
    """Counts per document; then per line: first line of each document, words, features."""
    data, word, line = block.data, words(block), lines(block)
    starts, hashes = windows(word, REPEAT_WINDOW)
    keys = mixed(hashes + word.owners()[starts].astype(np.uint64))
    _, place, times = np.unique(keys, return_inverse=True, return_counts=True)
    repeated = covered(len(word), starts[times[place] > 1], REPEAT_WINDOW)

    first, last = np.searchsorted(word.starts, line.starts), np.searchsorted(word.starts, line.ends)
    n_words = last - first
    again = _earlier(line.owners(), line.hashes) & (n_words > 0)
    characters = ~BLANK[data] & ((data & 0xC0) != 0x80)
    symbols = _sum_over(SYMBOL[data], line.starts, line.ends)
    letters = _sum_over(LETTER[data], line.starts, line.ends)
    counts = {
        "n_words": word.counts(),
        "word_chars": _sum_over(characters, block.borders[:-1], block.borders[1:]),
        "n_symbols": _sum_over(SYMBOL[data], block.borders[:-1], block.borders[1:]),
        "n_dup_lines": per_document(line, again),
        "n_repeat_words": per_document(word, repeated),
    }
    features = np.column_stack([
        np.ones(len(line)),
        np.minimum(symbols / np.maximum(n_words, 1), 1),
        _sum_over(UPPER[data], line.starts, line.ends) / np.maximum(letters, 1),
        _sum_over(repeated, first, last) / np.maximum(n_words, 1),
        again,
    ])
    return counts, line.firsts, n_words, features


def viterbi(content: list[float], moves: np.ndarray) -> list[int]:
    """Best labels (1: content) for the lines' content scores; a tie is content.

    ``moves[a][b]`` is the score of label b after label a.
    """
    (stay0, to1), (to0, stay1) = moves.tolist()
    back, low, high = [], 0.0, content[0]
    for score in content[1:]:
        from0, from1 = low + to1 > high + stay1, low + stay0 > high + to0
        back.append((not from1, not from0))
        low, high = (
            low + stay0 if from1 else high + to0,
            (low + to1 if from0 else high + stay1) + score,
        )
    labels = [int(high >= low)]
    for choice in reversed(back):
        labels.append(int(choice[labels[-1]]))
    return labels[::-1]


def fit_lines(texts: list[tuple[int, np.ndarray]], steps: int = 60) -> tuple[np.ndarray, np.ndarray]:
    """Fit line and transition weights to (label, line features) sequences.

    Gradient ascent on the conditional likelihood: label counts seen minus label
    counts expected by the forward-backward recursion, over all texts at once.
    Without both labels the weights stay 0, so every line is content.
    """
    weights, moves = np.zeros(FEATURES), np.zeros((2, 2))
    if len({label for label, _ in texts}) < 2:
        return weights, moves
    texts = sorted(texts, key=lambda t: -len(t[1]))
    labels = np.array([label for label, _ in texts])
    size = np.array([len(f) for _, f in texts])
    x = np.zeros((size[0], len(texts), FEATURES))
    for i, (_, features) in enumerate(texts):
        x[:len(features), i] = features
    alive = [int((size > t).sum()) for t in range(size[0])]
    balance = np.where(labels == 1, 0.5 / labels.mean(), 0.5 / (1 - labels.mean()))
    seen_moves = np.array([
        [((size - 1) * balance)[labels == 0].sum(), 0], [0, ((size - 1) * balance)[labels == 1].sum()],
    ])
    total, speed_w, speed_m = size.sum(), np.zeros(FEATURES), np.zeros((2, 2))
    for _ in range(steps):
        emit = np.stack([np.zeros(x.shape[:2]), x @ weights], axis=2)
        emit = np.exp(emit - emit.max(axis=2, keepdims=True))
        step = np.exp(moves - moves.max())
        ahead, scale = [emit[0] / emit[0].sum(1, keepdims=True)], [None]
        for t in range(1, size[0]):
            now = (ahead[-1][:alive[t]] @ step) * emit[t, :alive[t]]
            scale.append(now.sum(1, keepdims=True))
            ahead.append(now / scale[-1])
        behind, expected = np.ones((alive[-1], 2)), np.zeros((2, 2))
        gradient = np.zeros(FEATURES)
        for t in range(size[0] - 1, -1, -1):
            n = alive[t]
            chance = (ahead[t] * behind)[:, 1] / (ahead[t] * behind).sum(1)
            gradient += (balance[:n] * (labels[:n] - chance)) @ x[t, :n]
            if t:
                later = behind * emit[t, :n] / scale[t]
                expected += ((ahead[t - 1][:n] * balance[:n, None]).T @ later) * step
                behind = np.ones((alive[t - 1], 2))
                behind[:n] = later @ step.T
        speed_w = 0.8 * speed_w + gradient / total - 0.001 * weights
        speed_m = 0.8 * speed_m + (seen_moves - expected) / total - 0.001 * moves
        weights, moves = weights + 2 * speed_w, moves + 2 * speed_m
    return weights, moves


def _labelled(docs: DataFrame, labels: DataFrame, sample: int, longest: int) -> list[tuple[int, np.ndarray]]:
    chosen = (
        labels.where("doc_id IS NOT NULL AND quality IN (0, 1)").select("doc_id", F.col("quality").cast("int"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample)
    )

    def features(block: Block, rows: dict) -> pa.Table:
        _, first, _, values = _measure(block)
        return pa.table({
            "quality": rows["quality"],
            "features": [values[a:b].astype("<f4").tobytes() for a, b in zip(first, first[1:])],
        }, schema=pa.schema([("quality", pa.int32()), ("features", pa.binary())]))

    found = scan(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"),
                 "quality int, features binary", features, ("quality",))
    rows = found.where(F.length("features") <= 4 * FEATURES * longest).toArrow().to_pylist()
    return [(r["quality"], np.frombuffer(r["features"], "<f4").reshape(-1, FEATURES)) for r in rows]


def score_documents(docs: DataFrame, labels: DataFrame, sample: int = 2000, longest: int = 200,
                    content_share: float = 0.5) -> DataFrame:
    """Add line and word counts, and whether the text is ``kept``, to every row of ``docs``.

    ``labels`` holds ``doc_id`` and ``quality`` (1 good, 0 poor).  The field is
    fitted on at most ``sample`` labelled documents of at most ``longest`` lines;
    all documents are then labelled whole.  A null text counts as empty and is
    rejected for having under 20 words.  Columns named like the added ones are replaced.
    """
    weights, moves = fit_lines(_labelled(docs, labels, sample, longest))

    def judge(block: Block, batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, first, n_words, features = _measure(block)
        content = (features @ weights).tolist()
        chosen = np.concatenate([viterbi(content[a:b], moves) for a, b in zip(first, first[1:])])
        share = np.add.reduceat(chosen * n_words, first[:-1]) / np.maximum(counts["n_words"], 1)
        failed = (counts["n_words"] < 20) | (100 * counts["n_repeat_words"] > 30 * counts["n_words"])
        return with_columns(batch, **{name: values.astype(np.int64) for name, values in counts.items()},
                            base_failed=failed, kept=~failed & (share >= content_share), content_share=share)

    texts = docs.drop(*ADDED).withColumn("text", F.col("text").cast("string"))
    return scan_rows(texts, ", ".join(f"{name} {kind}" for name, kind in ADDED.items()), judge)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts and the keep decision for every document."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    return score_documents(docs, read_table(spark, tables_dir, "labels")).drop("text")
