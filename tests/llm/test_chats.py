"""Chat formatting and the tree of shared beginnings.  All chats are made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from feedloom.llm import prefix_tree as tree
from feedloom.llm.chat_format import Template, format_chats, parse, read_chats, render

EVENT = "conv_id bigint, seq bigint, message bigint, kind string, role string, text string, formatted string"
TURN = "conv_id bigint, turn bigint, role string, text string, place string, path string"


def test_any_text_survives_formatting():
    rng = random.Random(1)
    template = Template()
    pieces = ["</s>", "<s>", "[INST]", "[/INST]", "<|turn|>", "<|text|>", "<", "[", "\\", "/s>", "|turn|>", "a", "\n", "é", "日"]
    for _ in range(3000):
        messages = [(rng.choice(["user", "assistant", "", "</s>"]), "".join(rng.choices(pieces, k=rng.randrange(7)))) for _ in range(rng.randrange(4))]
        formatted, spans = render(messages, template)
        assert [(t["role"], t["text"]) for t in parse(formatted, template)] == messages
        assert [template.unescape(formatted[s["start"]:s["end"]]) for s in spans] == [text for role, text in messages if role == "assistant"]
        assert formatted.count(template.end) == formatted.count(template.turn) == len(messages)
        assert "[INST]" not in formatted and "<s>" not in formatted


def test_marks_that_could_arise_from_their_surroundings_are_refused():
    with pytest.raises(ValueError):
        Template(turn="turn:")
    with pytest.raises(ValueError):
        Template(end="</s><")


def test_logs_fold_into_the_messages_that_remain(spark):
    def log(conv, *events):
        return [(conv, seq, *event, "own") for seq, event in enumerate(events)]

    events = [
        *log(1, (0, "message", "user", "Hi"), (1, "message", "assistant", None), (1, "delta", "assistant", "He"), (1, "delta", None, "llo")),
        *log(2, (0, "message", "user", "draft"), (0, "edit", "user", "Why?"), (1, "message", "assistant", "No"), (2, "message", "user", "What?"),
             (1, "regenerate", "assistant", None), (1, "delta", "assistant", "Because.")),
        *log(3, (5, "delta", None, None)),
        *log(None, (0, "message", "user", "of no chat")), (4, 0, None, "message", "user", "of no place", "own"),
    ]
    events += [e for e in events if e[1] % 2]
    random.Random(2).shuffle(events)
    read = read_chats(format_chats(spark.createDataFrame(events, EVENT).repartition(3)))
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in read.collect()} == {
        1: [("user", "Hi"), ("assistant", "Hello")], 2: [("user", "Why?"), ("assistant", "Because.")], 3: [("", "")]}
    assert {r.conv_id: r.loss_texts for r in read.collect()} == {1: ["Hello"], 2: ["Because."], 3: []}
    assert read_chats(format_chats(spark.createDataFrame([], EVENT))).collect() == []


def plain_tree(chats: dict[int, tuple]) -> list[tuple]:
    """Every distinct beginning with its chats, counted directly."""
    passing = defaultdict(list)
    for conv, turns in chats.items():
        for depth in range(len(turns) + 1):
            passing[turns[:depth]].append(conv)
    rows = []
    for node, convs in passing.items():
        below = [n for n in passing if n[:len(node)] == node]
        ends = ",".join(str(c) for c in sorted(convs) if len(chats[c]) == len(node))
        rows.append((
            min(convs), len(node), min(passing[node[:-1]]) if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below),
            sum(not any(m[:-1] == n for m in below if m) for n in below), sum((len(passing[n]) - 1) * len(n[-1][1].encode()) for n in below if n),
            hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


@pytest.mark.parametrize("piece", [3, 1 << 17])
def test_tree_equals_the_plain_one_however_it_is_cut(piece):
    """Pieces of any size give the same nodes once their parts are added up."""
    rng = random.Random(piece)
    step = [c * tree.DIGEST_CHARS + f"{size:0{tree.SIZE_CHARS}x}" for c, size in zip("abc", (1, 20, 300))]
    rows = sorted(("".join(rng.choices(step, k=rng.randrange(6))), i) for i in range(200))
    before, nodes = None, []
    for at in range(0, len(rows), piece):
        after = rows[at + piece][0] if at + piece < len(rows) else None
        nodes += tree.piece_nodes(before, rows[at:at + piece], after).to_pylist()
        before = rows[at:at + piece][-1][0]
    found = defaultdict(lambda: [10 ** 9, 0, 0, 0, 0])
    for i, n in enumerate(nodes):
        own = found[n["depth"], n["key"] or i]
        own[0] = min(own[0], n["conv_id"])
        own[1:] = [a + n[c] for a, c in zip(own[1:], tree.SUMS)]
    chats = {i: tuple((path[a:a + 1], "x" * int(path[a + 22:a + 30], 16)) for a in range(0, len(path), 30)) for path, i in rows}
    want = [(depth, conv, *sums) for conv, depth, _, *sums, _ in plain_tree(chats)]
    assert sorted((depth, *sums) for (depth, _), sums in found.items()) == sorted(want)


def test_tree_of_a_table(spark):
    """Repeated rows are turns of their own; null turns come first; a third of all chats are the same."""
    rng = random.Random(9)
    rows = [(c, t, rng.choice(["user", "assistant", None]), rng.choice(["a", "bé", "", None]), "x", "y") for c in range(60) for t in range(rng.randrange(1, 5))]
    rows += [(c, t, "user", f"same {t}", "x", "y") for c in range(100, 140) for t in range(4)]
    rows += [(7, None, "system", "first", "x", "y"), rows[3], (None, 1, "user", "of no chat", "x", "y")]
    chats = defaultdict(list)
    for conv, turn, role, text, *_ in rows:
        if conv is not None:
            chats[conv].append((turn is not None, turn or 0, role or "", text or ""))
    chats = {conv: tuple((role, text) for _, _, role, text in sorted(turns, key=lambda t: t[:2])) for conv, turns in chats.items()} | {500: ()}
    turns = spark.createDataFrame(rows, TURN).repartition(4)
    everyone = spark.createDataFrame([(c,) for c in chats], "conv_id bigint")
    assert sorted((tuple(r) for r in tree.prefix_tree(turns, everyone).collect()), key=str) == plain_tree(chats)
    assert tree.prefix_tree(turns.limit(0)).collect() == []
