"""Score texts with a class-based bigram model.

Words fall into classes by exchange clustering: a word belongs in the class in which
the classes predict each other best.  The most frequent words move between the classes
one by one until they settle.  Every other word then joins the class that fits the
classes around it, counted at all its places.  A text's probability is the product,
over its words, of the chance of the word's class after the previous word's class
and the chance of the word in its class.

Words are told apart by 64-bit hashes.  Frequent words are looked up in a table where
the text is read; the places of all other words travel to the word and back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.languages import held_out
from feedloom.llm.spans import BLANK, Block, blocks, words
from feedloom.llm.tables import documents, scan
from feedloom.llm.vocabulary import WordTable
from feedloom.session import pinned

# Numbers of the words in the table; then those of all other words and of a text's end.
COMMON_WORDS = (1 << 16) - 1
OTHER, END = COMMON_WORDS, COMMON_WORDS + 1
EXCHANGED_WORDS = 4096
CLASSES = 32
# What stands for a class at a text's end, and where no class is known.
END_CLASS, NO_CLASS = CLASSES, CLASSES + 1
KINDS = CLASSES + 2
ADDED = 0.1


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1e-300))


def exchange_classes(left: np.ndarray, right: np.ndarray, n: np.ndarray, units: int,
                     classes: int = CLASSES, sweeps: int = 4) -> np.ndarray:
    """Class of each unit from counted pairs (``left`` stood before ``right`` ``n`` times).

    Every unit in turn moves to the class that makes the class bigrams most
    likely, with the counts updated after each move.
    """
    place = np.arange(units) % classes
    ahead, behind = np.argsort(left, kind="stable"), np.argsort(right, kind="stable")
    ahead_at, behind_at = np.searchsorted(left[ahead], np.arange(units + 1)), np.searchsorted(right[behind], np.arange(units + 1))
    pairs = np.zeros((classes, classes))
    np.add.at(pairs, (place[left], place[right]), n)
    before, after = pairs.sum(axis=1), pairs.sum(axis=0)
    diagonal = np.arange(classes)
    for _ in range(sweeps):
        moved = 0
        for unit in range(units):
            out, into = ahead[ahead_at[unit]:ahead_at[unit + 1]], behind[behind_at[unit]:behind_at[unit + 1]]
            if not len(out) and not len(into):
                continue
            itself = n[out][right[out] == unit].sum()
            follows = np.bincount(place[right[out]], n[out], classes)
            leads = np.bincount(place[left[into]], n[into], classes)
            old = place[unit]
            follows[old] -= itself
            leads[old] -= itself
            n_out, n_in = follows.sum() + itself, leads.sum() + itself
            pairs[old] -= follows
            pairs[:, old] -= leads
            pairs[old, old] -= itself
            before[old] -= n_out
            after[old] -= n_in
            gain = (_xlogx(pairs + follows) - _xlogx(pairs)).sum(axis=1)
            gain += (_xlogx(pairs + leads[:, None]) - _xlogx(pairs)).sum(axis=0)
            own = pairs[diagonal, diagonal]
            gain += _xlogx(own + follows + leads + itself) + _xlogx(own) - _xlogx(own + follows) - _xlogx(own + leads)
            gain -= _xlogx(before + n_out) - _xlogx(before) + _xlogx(after + n_in) - _xlogx(after)
            new = int(np.argmax(gain))
            moved += new != old
            place[unit] = new
            pairs[new] += follows
            pairs[:, new] += leads
            pairs[new, new] += itself
            before[new] += n_out
            after[new] += n_in
        if not moved:
            break
    return place


def fitting_classes(before: np.ndarray, after: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The class of each word from how often each class stands ``before`` and ``after`` it.

    ``pairs`` counts the class bigrams.  The chosen class raises their likelihood most, to
    first order in the word's counts.  A word without known neighbours gets ``NO_CLASS``.
    """
    pairs = pairs[:NO_CLASS, :NO_CLASS] + ADDED
    follows = np.log(pairs / pairs.sum(axis=1, keepdims=True))[:CLASSES]
    leads = np.log(pairs / pairs.sum(axis=0))[:, :CLASSES]
    before, after = before[:, :NO_CLASS], after[:, :NO_CLASS]
    known = before.sum(axis=1) + after.sum(axis=1) > 0
    return np.where(known, np.argmax(before @ leads + after @ follows.T, axis=1), NO_CLASS)


def _binary(values: np.ndarray, borders: np.ndarray) -> pa.Array:
    """One binary value for the numbers between each two borders."""
    at = pa.py_buffer((borders * values.itemsize).astype(np.int64))
    return pa.Array.from_buffers(pa.large_binary(), len(borders) - 1, [None, at, pa.py_buffer(values)]).cast(pa.binary())


def _numbers(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The numbers in a column made by ``_binary``, and the borders between its rows."""
    column = column.cast(pa.large_binary())
    _, at, raw = column.buffers()
    borders = np.frombuffer(at, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(raw, np.uint8)[borders[0]:borders[-1]] if raw is not None and raw.size else np.zeros(0, np.uint8)
    return data.copy().view(kind), (borders - borders[0]) // np.dtype(kind).itemsize


def _line(values: np.ndarray, borders: np.ndarray, end: int) -> np.ndarray:
    """All rows' values in one line, with ``end`` at the start and after each row."""
    return np.append(end, np.insert(values.astype(np.int64), borders[1:], end))


def _total(rows: DataFrame, size: int, add) -> pa.Table:
    """Sums (``at``, ``n``) of ``size`` counters, to which ``add`` adds what a batch of ``rows`` holds."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(size, np.int32)
        for batch in batches:
            add(counters, batch)
        filled = np.flatnonzero(counters)
        for first in range(0, len(filled), 1 << 16):
            at = filled[first:first + (1 << 16)]
            yield pa.record_batch({"at": at.astype(np.int32), "n": counters[at].astype(np.int64)})

    return rows.mapInArrow(run, "at int, n bigint").groupBy("at").agg(F.sum("n").alias("n")).toArrow()


def _dense(sums: pa.Table, *shape: int) -> np.ndarray:
    counts = np.zeros(int(np.prod(shape)))
    counts[sums["at"].to_numpy()] = sums["n"].to_numpy()
    return counts.reshape(shape)


def _frequent(learned: DataFrame, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and counts of the ``size`` most frequent words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                hashes, n = np.unique(words(block, BLANK, lower=True).hashes, return_counts=True)
                yield pa.record_batch({"word": hashes.view(np.int64), "n": n})

    counted = learned.select("text").mapInArrow(run, "word bigint, n bigint").groupBy("word").agg(F.sum("n").alias("n"))
    top = counted.orderBy(F.desc("n"), "word").limit(size).toArrow()
    return top["word"].to_numpy().view(np.uint64), top["n"].to_numpy()


def _numbered(docs: DataFrame, hashes: np.ndarray) -> DataFrame:
    """Each text as word ``numbers``, with the hashes of its ``others``."""
    table = docs.sparkSession.sparkContext.broadcast(WordTable.of_hashes(hashes))

    def number(block: Block, rows: dict) -> pa.Table:
        word = words(block, BLANK, lower=True)
        found = table.value.find(word.hashes)
        others = np.concatenate([[0], np.cumsum(found < 0)])[word.firsts]
        return pa.table({
            "doc_id": rows["doc_id"].cast(pa.int64()), "training": rows["training"],
            "numbers": _binary(np.where(found < 0, OTHER, found).astype(np.uint16), word.firsts),
            "others": _binary(word.hashes[found < 0], others),
        })

    rows = scan(docs, "doc_id bigint, training boolean, numbers binary, others binary", number, ("doc_id", "training"))
    return pinned(rows.withColumn("row", F.monotonically_increasing_id()), "class-numbers")


def _frequent_classes(learned: DataFrame, listed: int, exchanged: int) -> tuple[np.ndarray, np.ndarray]:
    """The class of each word number, and the class bigrams of the exchanged words."""
    side = exchanged + 1
    unit = np.full(END + 1, -1)
    unit[:exchanged] = np.arange(exchanged)
    unit[END] = exchanged

    def add_pairs(counters: np.ndarray, batch: pa.RecordBatch) -> None:
        line = unit[_line(*_numbers(batch.column("numbers"), np.uint16), END)]
        both = (line[:-1] >= 0) & (line[1:] >= 0)
        np.add.at(counters, line[:-1][both] * side + line[1:][both], 1)

    sums = _total(learned.select("numbers"), side * side, add_pairs)
    (left, right), n = np.divmod(sums["at"].to_numpy(), side), sums["n"].to_numpy().astype(float)
    inner = (left < exchanged) & (right < exchanged)
    place = np.append(exchange_classes(left[inner], right[inner], n[inner], exchanged), END_CLASS)
    pairs = np.bincount(place[left] * KINDS + place[right], n, KINDS * KINDS).reshape(KINDS, KINDS)
    classes = np.full(END + 1, NO_CLASS)
    classes[:exchanged], classes[END] = place[:exchanged], END_CLASS
    if listed <= exchanged:
        return classes, pairs

    def add_neighbours(counters: np.ndarray, batch: pa.RecordBatch) -> None:
        line = _line(*_numbers(batch.column("numbers"), np.uint16), END)
        at = np.flatnonzero((line >= exchanged) & (line < OTHER))
        word = (line[at] - exchanged) * 2
        np.add.at(counters, word * KINDS + classes[line[at - 1]], 1)
        np.add.at(counters, (word + 1) * KINDS + classes[line[at + 1]], 1)

    around = _dense(_total(learned.select("numbers"), (listed - exchanged) * 2 * KINDS, add_neighbours), listed - exchanged, 2, KINDS)
    joined = classes.copy()
    joined[exchanged:listed] = fitting_classes(around[:, 0], around[:, 1], pairs)
    return joined, pairs


def _other_classes(rows: DataFrame, classes: np.ndarray, pairs: np.ndarray) -> DataFrame:
    """The other words of each ``row``: their ``places``, ``log`` counts and how many are ``known``.

    A place holds the position in the text, the word's class, and whether the
    word is counted here as one of the words of its class.
    """
    def occurrences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, borders = _numbers(batch.column("numbers"), np.uint16)
            line = _line(numbers, borders, END)
            at = np.flatnonzero(line == OTHER)
            token = np.flatnonzero(numbers == OTHER)
            owner = np.searchsorted(borders, token, side="right") - 1
            around = classes[line[at - 1]] * KINDS + classes[line[at + 1]]
            training = batch.column("training").to_numpy(zero_copy_only=False).astype(np.int64)[owner]
            yield pa.record_batch({
                "word": _numbers(batch.column("others"), np.int64)[0],
                "row": batch.column("row").to_numpy()[owner],
                "place": ((token - borders[owner]) * KINDS * KINDS + around) * 2 + training,
            })

    def placed(word: np.ndarray, row: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
        new = np.append(True, word[1:] != word[:-1])
        owner, size = np.cumsum(new) - 1, int(new.sum())
        place, training = np.divmod(place, 2)
        position, around = np.divmod(place, KINDS * KINDS)
        n = np.bincount(owner, training, size)
        before, after = (np.bincount(owner * KINDS + side, training, size * KINDS).reshape(size, KINDS) for side in np.divmod(around, KINDS))
        own = fitting_classes(before, after, pairs)
        learned = np.flatnonzero(training)
        counted = np.zeros(len(word), np.int64)
        counted[learned[np.unique(owner[learned], return_index=True)[1]]] = 1
        return pa.record_batch({"row": row, "place": (position * KINDS + own[owner]) * 2 + counted, "n": n[owner].astype(np.int64)})

    def by_word(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for batch in batches:
            held = [np.concatenate([a, b.to_numpy()]) for a, b in zip(held, batch.columns)]
            # The last word's places may go on in the next batch.
            whole = int(np.searchsorted(held[0], held[0][-1])) if len(held[0]) else 0
            if whole:
                yield placed(*(a[:whole] for a in held))
                held = [a[whole:] for a in held]
        if len(held[0]):
            yield placed(*held)

    found = rows.select("row", "training", "numbers", "others").where("length(others) > 0").mapInArrow(
        occurrences, "word bigint, row bigint, place bigint")
    found = found.repartition("word").sortWithinPartitions("word").mapInArrow(by_word, "row bigint, place bigint, n bigint")
    return found.repartition("row").groupBy("row").agg(
        F.collect_list("place").alias("places"), F.sum(F.log10(F.col("n") + ADDED)).alias("log"),
        F.sum((F.col("n") > 0).cast("long")).alias("known"))


def _classed(rows: DataFrame, others: DataFrame, classes: np.ndarray, word_log: np.ndarray) -> DataFrame:
    """Each text as a line of ``classes``, with the classes of the words ``counted`` in it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers, borders = _numbers(batch.column("numbers"), np.uint16)
            own, places = classes[numbers].astype(np.uint8), batch.column("places")
            sizes = np.diff(places.offsets.to_numpy())
            place, counted = np.divmod(places.flatten().to_numpy(), 2)
            position, other = np.divmod(place, KINDS)
            own[position + np.repeat(borders[:-1], sizes)] = other
            logs, common = (np.concatenate([[0], np.cumsum(x)]) for x in (word_log[numbers], numbers != OTHER))
            yield pa.record_batch({
                "doc_id": batch.column("doc_id"), "training": batch.column("training"),
                "classes": _binary(own, borders),
                "counted": _binary(other[counted > 0].astype(np.uint8), np.concatenate([[0], np.cumsum(counted)])[np.concatenate([[0], np.cumsum(sizes)])]),
                "n_tokens": np.diff(borders) + 1,
                "n_known": np.diff(common[borders]) + batch.column("known").to_numpy(),
                "word_log": np.diff(logs[borders]) + batch.column("log").to_numpy(),
            })

    joined = rows.drop("others").join(others, "row", "left").select(
        "doc_id", "training", "numbers", F.coalesce("places", F.array().cast("array<bigint>")).alias("places"),
        F.coalesce("log", F.lit(0.0)).alias("log"), F.coalesce("known", F.lit(0)).cast("long").alias("known"))
    return pinned(joined.mapInArrow(run, "doc_id bigint, training boolean, classes binary, counted binary, n_tokens bigint, "
                                         "n_known bigint, word_log double"), "class-lines")


def score_texts(docs: DataFrame, training, common: int = COMMON_WORDS, exchanged: int = EXCHANGED_WORDS) -> DataFrame:
    """Log10 probability of each text under the class model and under word frequencies.

    ``training`` is the condition on documents to learn from; all of them are counted.
    Words are separated by white space with A-Z lower-cased, and each text ends with
    one end token.  The ``exchanged`` most frequent words are clustered first, and the
    ``common`` most frequent ones are looked up in a table.  Words that are not in the
    training texts, or only beside words outside the table, count to the class
    with most of the words outside the table.  A null text is empty: its only token is
    the end.  Rows that share a ``doc_id`` count as parts of one document.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"),
                       F.coalesce(training, F.lit(False)).alias("training"))
    hashes, word_n = _frequent(docs.where("training"), common)
    rows = _numbered(docs, hashes)
    classes, pairs = _frequent_classes(rows.where("training"), len(hashes), min(exchanged, len(hashes)))
    word_log = np.zeros(END + 1)
    word_log[:len(hashes)] = np.log10(word_n + ADDED)
    lines = _classed(rows, _other_classes(rows, classes, pairs), classes, word_log)

    def add(counters: np.ndarray, batch: pa.RecordBatch) -> None:
        line = _line(*_numbers(batch.column("classes"), np.uint8), END_CLASS)
        np.add.at(counters, line[:-1] * KINDS + line[1:], 1)
        np.add.at(counters, KINDS * KINDS + _numbers(batch.column("counted"), np.uint8)[0].astype(np.int64), 1)

    counts = _dense(_total(lines.where("training").select("classes", "counted"), KINDS * (KINDS + 1), add), KINDS + 1, KINDS)
    moves, members = counts[:KINDS], counts[KINDS]
    n_words, tokens, ends = len(hashes) + int(members.sum()), int(moves.sum()), int(moves[:, END_CLASS].sum())
    open_class = int(np.argmax(members[:CLASSES]))
    members += np.bincount(classes[:len(hashes)], minlength=KINDS)
    for table in (moves, moves.T, members):
        table[open_class] += table[NO_CLASS]
    after = np.log10((moves[:NO_CLASS, :NO_CLASS] + ADDED) / (moves[:NO_CLASS, :NO_CLASS] + ADDED).sum(axis=1, keepdims=True))
    in_class = np.log10(moves[:NO_CLASS, :NO_CLASS].sum(axis=0) + ADDED * (members[:NO_CLASS] + 1))
    in_class[END_CLASS] = 0

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, borders = _numbers(batch.column("classes"), np.uint8)
            line = _line(np.where(own == NO_CLASS, open_class, own), borders, END_CLASS)
            steps = np.concatenate([[0], np.cumsum(after[line[:-1], line[1:]] - in_class[line[1:]])])
            chance = np.diff(steps[borders + np.arange(len(borders))])
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(chance)], names=[*batch.schema.names[1:], "chance"])

    per_text = lines.select("classes", "doc_id", "training", "n_tokens", "n_known", "word_log").mapInArrow(
        measure, "doc_id bigint, training boolean, n_tokens bigint, n_known bigint, word_log double, chance double")
    per_text = per_text.groupBy("doc_id", "training").agg(
        F.count("*").alias("ends"), *[F.sum(c).alias(c) for c in ("n_tokens", "n_known", "word_log", "chance")])
    base_log = float(np.log10(tokens + ADDED * (n_words + (ends > 0) + 1)))
    end_log = float(np.log10(ends + ADDED))
    return per_text.select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens",
        (F.col("n_known") + F.lit(int(ends > 0)) * F.col("ends")).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        (F.col("word_log") + F.col("ends") * end_log - F.col("n_tokens") * base_log).alias("base_score"),
        (F.col("word_log") + F.col("chance")).alias("score"),
    )


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Model scores of every document, learned from nine tenths of them."""
    return score_texts(documents(spark, tables_dir), ~held_out(10))
