"""Benchmark hits against a brute-force search for every window."""

from __future__ import annotations

import random
import re

from permitflow.llm.decontamination import benchmark_hits, without_spans

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute(docs, items, window):
    windows = {}
    for key, text in items:
        w = words(text)
        for i in range(max(1, len(w) - window + 1) if w else 0):
            windows.setdefault(tuple(w[i : i + window]), set()).add(key)
    out = []
    for doc, text in docs:
        w, hit, found = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if (keys := windows.get(tuple(w[i : i + size]))) is not None:
                    hit.update(range(i, i + size))
                    found |= keys
        out.append((doc, len(w), hit, sorted(k for k in found if k is not None)))
    return sorted(out, key=repr)


def got(rows):
    return sorted(((r.id, r.n_words, {i for a, b in r.spans for i in range(a, b)}, list(r["items"])) for r in rows.collect()), key=repr)


def made_up(seed, n_docs):
    rng = random.Random(seed)
    vocabulary = ["a", "B", "c", "d3", "é", "Ünder"]
    text = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(str(i), text(rng.choice([0, 1, 3, 4, 6, 9, 20]))) for i in range(12)] + [("3", "c c d3 d3"), (None, "a a a a a"), ("x", None)]
    items = [(k, t) for k, t in items if t is None or len(words(t)) != 1]
    docs = [(i, text(rng.choice([0, 2, 5, 30, 200]))) for i in range(n_docs)]
    docs += [(None, "a, a! A-a a"), (0, docs[0][1]), (900, None), (901, ""), (902, items[6][1])]
    return docs, items


def test_hits_equal_brute_force(spark, documents):
    for seed in range(3):
        docs, items = made_up(seed, 40)
        bench = spark.createDataFrame(items, "item_id string, text string")
        for block_bytes in (1_000_000, 60):
            assert got(benchmark_hits(documents(docs), bench, window=5, block_bytes=block_bytes)) == brute(docs, items, 5)


def test_empty_tables(spark, documents):
    bench = spark.createDataFrame([], "item_id long, text string")
    assert got(benchmark_hits(documents([(1, "some words")]), bench)) == [(1, 2, set(), [])]
    assert benchmark_hits(documents([]), bench).collect() == []


def test_spans_are_removed_from_the_text():
    assert without_spans("One two, THREE four. Five", [(1, 3)]) == "One  four. Five"
    assert without_spans("Été à Paris", [(0, 1), (2, 3)]) == " à "
