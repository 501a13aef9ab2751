"""Rebuild chats from their event logs and format them as training text.

A chat service logs what happens, not what remains: answers arrive in pieces, texts are
edited, and answers are thrown away and written anew.  Folding a conversation's events
in order gives its final messages.  They are rendered with marks around each turn;
marks that occur inside a text are changed in a way that can be undone, so the messages
can be read back exactly.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Marks before a role, before its text and after the text, and other strings to keep out of texts.

    Each one starts with ``<`` or ``[``, which may not stand anywhere else in it.  So no
    mark can arise where a text meets a mark.
    """

    turn: str = "<|turn|>"
    says: str = "<|text|>"
    end: str = "</s>"
    reserved: tuple[str, ...] = ("<s>", "[INST]", "[/INST]")
    trained_role: str = "assistant"

    def __post_init__(self):
        for mark in (self.turn, self.says, self.end, *self.reserved):
            if not re.fullmatch(r"[<\[][^<\[\\][^<\[]*", mark):
                raise ValueError(f"unusable mark {mark!r}")

    @cache
    def _inside(self, backslashes: str) -> re.Pattern:
        marks = (self.turn, self.says, self.end, *self.reserved)
        return re.compile("|".join(f"(?<={re.escape(m[0])}){backslashes}(?={re.escape(m[1:])})" for m in marks))

    def escape(self, text: str) -> str:
        r"""The text with one more backslash inside each mark: ``</s>`` becomes ``<\/s>``, and that ``<\\/s>``."""
        return self._inside(r"\\*").sub(lambda found: found[0] + "\\", text)

    def unescape(self, text: str) -> str:
        return self._inside(r"\\+").sub(lambda found: found[0][1:], text)


def final_messages(events: Iterator[tuple]) -> list[tuple[str, str]]:
    """Role and text of what remains after the events (seq, message, kind, role, text) of one conversation.

    An event whose number was seen just before is a repeated delivery and changes nothing.
    """
    roles: dict[int, str] = {}
    texts: dict[int, list[str]] = {}
    last = None
    for seq, message, kind, role, text in events:
        if seq is not None and seq == last:
            continue
        last = seq
        if kind == "regenerate":
            for later in [m for m in roles if m > message]:
                del roles[later], texts[later]
        if kind in ("message", "edit", "regenerate"):
            texts[message] = []
        roles[message] = role or roles.get(message, "")
        texts.setdefault(message, []).append(text or "")
    return [(roles[m], "".join(texts[m])) for m in sorted(roles)]


def render(messages: list[tuple[str, str]], template: Template) -> tuple[str, list[dict]]:
    """The formatted text, and where in it (in characters) the texts to train on stand."""
    parts, at, spans = [], 0, []
    for role, text in messages:
        head = f"{template.turn}{template.escape(role)}{template.says}"
        body = template.escape(text)
        at += len(head)
        if role == template.trained_role:
            spans.append({"start": at, "end": at + len(body)})
        at += len(body) + len(template.end)
        parts += [head, body, template.end]
    return "".join(parts), spans


def parse(formatted: str, template: Template) -> list[dict]:
    """The turns of a formatted text, with their marks undone."""
    turns = []
    for turn in formatted.split(template.turn)[1:]:
        role, text = turn.removesuffix(template.end).split(template.says)
        turns.append({"role": template.unescape(role), "text": template.unescape(text)})
    return turns


def format_chats(events: DataFrame, template: Template = Template()) -> DataFrame:
    """One row per conversation: ``conv_id``, its ``formatted`` text and the ``loss_spans`` to train on.

    ``events`` has ``conv_id``, ``seq`` (the event's number in its conversation),
    ``message`` (the message's place), ``kind``, ``role`` and ``text``; other columns are
    ignored.  Kinds: ``message`` starts a message, ``delta`` adds to its text, ``edit``
    replaces the text, ``regenerate`` also removes all later messages; any other kind
    counts as ``delta``.  Null texts and roles are empty.  Events without a conversation
    id or a message number belong nowhere and are left out.

    Events are read in order and folded as they come.  A task holds the surviving text of one
    conversation, never its whole log.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for conv_id, log in _by_conversation(batches):
            text, spans = render(final_messages(log), template)
            held.append((conv_id, text, spans))
            size += len(text)
            if size > 1 << 20:
                yield _formatted_batch(held)
                held, size = [], 0
        if held:
            yield _formatted_batch(held)

    ordered = (
        events.where("conv_id IS NOT NULL AND message IS NOT NULL")
        .select(F.col("conv_id").cast("long"), F.col("seq").cast("long"), F.col("message").cast("long"), "kind", "role", "text")
        .repartition("conv_id").sortWithinPartitions("conv_id", "seq")
    )
    return ordered.mapInArrow(run, "conv_id bigint, formatted string, loss_spans array<struct<start: bigint, end: bigint>>")


def _by_conversation(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, Iterator[tuple]]]:
    """Each conversation's id and events, from batches sorted by conversation."""
    rows = (row for batch in batches for row in zip(*(column.to_pylist() for column in batch.columns)))
    for conv_id, log in groupby(rows, key=lambda row: row[0]):
        yield conv_id, (row[1:] for row in log)


_SPANS = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def _formatted_batch(rows: list[tuple]) -> pa.RecordBatch:
    ids, texts, spans = zip(*rows)
    return pa.record_batch({"conv_id": pa.array(ids, pa.int64()), "formatted": pa.array(texts, pa.string()), "loss_spans": pa.array(spans, _SPANS)})


def read_chats(chats: DataFrame, template: Template = Template()) -> DataFrame:
    """Read formatted conversations back: their ``turns`` and the ``loss_texts`` under the loss spans."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, spans = batch.column("formatted").to_pylist(), batch.column("loss_spans").to_pylist()
            yield pa.record_batch({
                "conv_id": batch.column("conv_id"),
                "n_chars": pa.array([len(text) for text in texts], pa.int64()),
                "turns": pa.array([parse(text, template) for text in texts], _TURNS),
                "loss_texts": pa.array([[template.unescape(text[s["start"]:s["end"]]) for s in own] for text, own in zip(texts, spans)],
                                       pa.list_(pa.string())),
            })

    return chats.select("conv_id", "formatted", "loss_spans").mapInArrow(
        run, "conv_id bigint, n_chars bigint, turns array<struct<role: string, text: string>>, loss_texts array<string>")
