"""Formatted chats against walking up from every last message, and the template's round trip."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from permitflow.llm.chat_formatting import ChatTemplate, chat_conversations, read_back

SCHEMA = "tree string, id long, parent long, score double, role string, text string, leaf string, rank string"
# Made-up texts that hold control strings, whole, escaped and cut short.
PIECES = ["<|im_start|>", "<|im_end|>", "</s>", "<s>", "[INST]", "[/INST]", "<", "[", "\\", "\n", "n", "/s>", "|im_end|>", "INST]", "é", "user"]
made_up = st.lists(st.sampled_from(PIECES), max_size=8).map("".join)


@settings(max_examples=500, deadline=None)
@given(st.lists(st.fixed_dictionaries({"role": made_up | st.just("assistant"), "text": made_up}), max_size=4))
def test_round_trip(turns):
    template = ChatTemplate()
    chat = template.format(turns)
    assert template.read(chat["text"]) == turns
    assert template.learnt_texts(chat) == [t["text"] for t in turns if t["role"] == "assistant"]
    assert chat["text"].count(template.end) == chat["text"].count(template.start) == len(turns)
    assert not any(control in template.escaped(t["text"]) for t in turns for control in PIECES[:6])


def test_unsafe_controls_are_refused():
    with pytest.raises(ValueError):
        ChatTemplate(start="<<a>", end="<b>")


def walked(rows) -> dict:
    """(tree, last message) -> texts from the first message on, and the mean score."""
    trees = {}
    for tree, i, parent, score, role, text in sorted(set(rows), key=lambda r: tuple((v is not None, v) for v in r)):
        if tree is not None and i is not None:
            trees.setdefault(tree, {}).setdefault(i, (parent, score, role or "", text or ""))
    found = {}
    for tree, said in trees.items():
        for leaf in set(said) - {m[0] for m in said.values()}:
            path, at = [], leaf
            while at in said and len(path) <= len(said):
                path.append(said[at])
                at = said[at][0]
            if len(path) <= len(said):
                scores = [m[1] for m in path if m[1] is not None]
                found[tree, leaf] = [(m[2], m[3]) for m in reversed(path)], round(sum(scores) / len(scores), 9) if scores else None
    return found


def chats(spark, rows, **options):
    table = spark.createDataFrame([(*r, "x", "y") for r in rows], SCHEMA)
    return read_back(chat_conversations(table, **options)).collect()


def test_every_branch(spark):
    rng = random.Random(3)
    rows = [("wide", i, rng.randrange(i) if i else None, rng.choice([None, 1.0, 2.5]), rng.choice(["user", "assistant"]), f"m{i}") for i in range(60)]
    rows += [("long", i, i - 1 if i else None, 1.0, "user", "x" * i) for i in range(130)]
    rows += [("circle", 1, 2, 1.0, "user", "a"), ("circle", 2, 1, 1.0, "user", "b"), ("circle", 3, 2, 1.0, "user", "c"), ("circle", 4, None, 1.0, None, None)]
    rows += [("odd", 5, 99, None, "user", "parent is gone"), ("odd", 5, 99, None, "user", "parent is gone"), ("odd", 6, 5, None, "a", "two"), ("odd", 6, 5, None, "b", "one")]
    rows += [("one", 1, None, None, None, "x" * 200_000), (None, 1, None, 1.0, "user", "a"), ("odd", None, None, 1.0, "user", "a"), ("self", 1, 1, 1.0, "user", "a")]
    got = chats(spark, rows)
    want = walked(rows)
    assert {(r.tree, r.leaf): ([tuple(t) for t in r.turns], r.score and round(r.score, 9)) for r in got} == want
    assert len(got) == len(want)
    wide = sorted((r.rank, -r.score, r.leaf) for r in got if r.tree == "wide" and r.score is not None)
    assert [w[0] for w in wide] == list(range(1, len(wide) + 1)) and [w[1:] for w in wide] == sorted(w[1:] for w in wide)
    best = chats(spark, rows, best=2)
    assert {(r.tree, r.leaf) for r in best} == {(r.tree, r.leaf) for r in got if r.rank <= 2}


def test_empty_table(spark):
    assert chats(spark, []) == []
