"""Find license notices: fixed phrases, and runs of words that contain a license template.

The template search is a set-similarity join between pieces of text and templates, each
taken as a set of words.  Template words are ordered from rare to frequent in the
texts.  A piece that holds enough of a template must hold one of the template's
first few words in that order, so only such pieces are paired with it; length and
position rule out more pairs before the sets are compared.

Notices wrap, so pieces go over line ends.  What counts in the end is a run of at most
twice the template's length, so scattered words do not add up to a notice.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedloom.llm.tables import documents

# Phrases whose words stand one after another, and their labels.
PHRASES = {
    "gnu general public license": "gpl",
    "apache license": "apache",
    "cc by": "cc-by",
    "mit license": "mit",
}
# Sentences of well-known license notices, and their labels.
TEMPLATES = {
    "gpl-notice": "licensed under the gnu general public license version",
    "apache-notice": "licensed under the apache license version 2 0",
    "cc-notice": "licensed under cc by",
    "mit-notice": "released under the mit license",
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "bsd-terms": "redistribution and use in source and binary forms with or without modification are permitted",
    "mpl-notice": "subject to the terms of the mozilla public license",
    "unlicense": "this is free and unencumbered software released into the public domain",
}
# Short notices differ in little but the license's name, so a match must have it word for word.
NAMES = {
    "gpl-notice": "gnu general public license",
    "apache-notice": "apache license",
    "cc-notice": "cc by",
    "mit-notice": "mit license",
    "mpl-notice": "mozilla public license",
}
# Everything but ASCII letters, digits and characters beyond ASCII parts words.
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def _pattern(words: list[str]) -> Column:
    """A pattern for any of the space-separated word sequences, in whole words and any ASCII case."""
    choices = "|".join(w.replace(" ", GAP) for w in words)
    return F.lit(rf"(?i)(?<!{WORD})(?:{choices})(?!{WORD})")


def ordered_words(docs: DataFrame, templates: dict[str, str]) -> list[str]:
    """The templates' words, from the rarest in the texts to the most frequent."""
    vocabulary = sorted({w for text in templates.values() for w in text.split()})
    counts = dict(
        docs.select(F.explode(F.regexp_extract_all("text", _pattern(vocabulary), F.lit(0))).alias("word"))
        .groupBy(F.lower("word").alias("word")).count().collect()
    )
    return sorted(vocabulary, key=lambda w: (counts.get(w, 0), w))


def _prefixes(docs: DataFrame, templates: dict[str, str], names: dict[str, str], ordered: list[str],
              containment: float) -> DataFrame:
    """One row for each template and each of its first words, one of which every match must have."""
    entries = []
    for label, text in templates.items():
        words = [w for w in ordered if w in text.split()]
        least = math.ceil(containment * len(words) - 1e-9)
        for at, word in enumerate(words[:len(words) - least + 1]):
            entries.append(F.struct(
                F.lit(word).alias("word"), F.lit(at).alias("template_at"), F.lit(label).alias("label"),
                F.array(*map(F.lit, words)).alias("template"), F.lit(least).alias("least"),
                F.lit(2 * len(text.split())).alias("length"),
                F.lit(f" {names[label]} " if label in names else "").alias("name")))
    return docs.sparkSession.range(1).select(F.inline(F.array(*entries)))


def _pieces(step: int) -> Column:
    """The text in overlapping pieces: every run of up to ``step`` words lies whole in one of them."""
    parts = F.regexp_extract_all("text", F.lit(f"(?:{WORD}++(?:{GAP})?+){{1,{step}}}+"), F.lit(0))
    return F.zip_with(parts, F.slice(parts, 2, F.size(parts)), lambda part, following: F.concat(part, F.coalesce(following, F.lit(""))))


def template_matches(docs: DataFrame, templates: dict[str, str] = TEMPLATES, names: dict[str, str] = NAMES,
                     containment: float = 0.8) -> DataFrame:
    """Every (``doc_id``, ``label``, ``containment``) where a run of words holds enough of a template.

    ``containment`` is the share of the template's distinct words that the run
    has.  A run is at most twice as long as the template and may go over line
    ends; the best one gives the value.  If ``names`` has the template's label, the
    run must also have that name's words one after another.
    """
    ordered = ordered_words(docs, templates)
    prefixes = _prefixes(docs, templates, names, ordered, containment)
    rare = _pattern(sorted(row.word for row in prefixes.select("word").distinct().collect()))
    longest = 2 * max(len(text.split()) for text in templates.values())
    pieces = (
        docs.where(F.regexp_like("text", rare))
        .select("doc_id", F.explode(_pieces(longest)).alias("piece")).where(F.regexp_like("piece", rare))
        .select("doc_id", F.split(F.lower("piece"), GAP).alias("piece"))
        .select("doc_id", "piece", F.array_intersect(F.array(*map(F.lit, ordered)), "piece").alias("words"))
    )
    # Where the first word that both have stands, all their common words are still to come.
    to_come = F.least(F.size("words") - F.col("piece_at"), F.size("template") - F.col("template_at"))
    runs = F.transform(F.sequence(F.lit(1), F.size("piece")), lambda start: F.slice("piece", start, F.col("length")))
    named = F.filter(runs, lambda run: F.contains(F.concat(F.lit(" "), F.array_join(run, " "), F.lit(" ")), F.col("name")))
    return (
        pieces.select("doc_id", "piece", "words", F.posexplode("words").alias("piece_at", "word")).join(F.broadcast(prefixes), "word")
        .where(F.size("words") >= F.col("least")).where(to_come >= F.col("least"))
        .where(F.size(F.array_intersect("words", "template")) >= F.col("least"))
        .withColumn("overlap", F.array_max(F.transform(named, lambda run: F.size(F.array_intersect(run, "template")))))
        .where(F.col("overlap") >= F.col("least"))
        .groupBy("doc_id", "label").agg(F.max(F.col("overlap") / F.size("template")).alias("containment"))
    )


def scan_licenses(docs: DataFrame) -> DataFrame:
    """License phrases and labels of each document.

    ``n_base`` counts the places where a phrase stands, ``first_word`` and
    ``last_word`` are the first and last such place as word numbers from 0.
    ``labels`` adds the labels of matched templates; ``score`` is 1 with a phrase,
    else the best template containment, else 0.  A null text is empty.  Rows that
    share a ``doc_id``, or have none, each get the template labels of all of them.
    """
    docs = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    phrase = _pattern(list(PHRASES))
    place = rf"(?<!{WORD})(?:{'|'.join(p.replace(' ', GAP) for p in PHRASES)})(?!{WORD})"
    before_first = F.regexp_extract("text", rf"(?is)^(.*?){place}", 1)
    before_last = F.regexp_extract("text", rf"(?is)^(.*){place}", 1)
    word = F.lit(f"{WORD}+")
    labels = F.array_sort(F.array_distinct(F.array_compact(F.array(*[
        F.when((F.col("n_base") > 0) & F.regexp_like("text", _pattern([text])), label) for text, label in PHRASES.items()
    ]))))
    based = docs.select(
        "doc_id", "text", F.regexp_count("text", word).cast("long").alias("n_words"),
        F.regexp_count("text", phrase).cast("long").alias("n_base"),
    ).select(
        "doc_id", "n_words", "n_base",
        F.when(F.col("n_base") > 0, F.regexp_count(before_first, word).cast("long")).alias("first_word"),
        F.when(F.col("n_base") > 0, F.regexp_count(before_last, word).cast("long")).alias("last_word"),
        labels.alias("base"),
    )
    matched = template_matches(docs).groupBy(F.col("doc_id").alias("matched_id")).agg(
        F.collect_set("label").alias("found"), F.max("containment").alias("containment"))
    return based.join(matched, F.col("doc_id").eqNullSafe(F.col("matched_id")), "left").select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join("base", ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union("base", F.coalesce("found", F.array().cast("array<string>")))), ",").alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(F.coalesce("containment", F.lit(0.0))).alias("score"),
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """License phrases and template matches of every document."""
    return scan_licenses(documents(spark, tables_dir))
