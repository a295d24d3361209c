"""Spelling variants against comparing all words with all others."""

from __future__ import annotations

import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from permitflow.llm.spelling_variants import Frequent, code_points, near, near_words, spelling_variants, words_of


def one_edit(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(a == b[:i] + b[i + 1 :] for i in range(len(b)))


def expected(texts, which: Frequent) -> list[tuple]:
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    words = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", (t or "").translate(fold)))
    n = {w: k for w, k in words.items() if len(w) >= which.letters and k >= which.times}
    close = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(close[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= which.ratio * n[w] else None

    def root(w):
        return w if form[w] is None else root(form[w])

    return sorted((w, form[w] or "", root(w), n[w], len(close[w]), n.get(form[w], 0)) for w in n)


def found(spark, texts, which=Frequent()) -> list[tuple]:
    table = spark.createDataFrame([(t, 1, "x") for t in texts], "text string, n long, word string")
    return sorted((r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in spelling_variants(words_of(table, which), which).collect())


# Made-up texts with planted slips, ties, accents and long words.
TEXTS = (
    ["Building permits"] * 700 + ["buildin permit's"] * 60 + ["buildng BUILDIN"] * 11 + ["uildng"] * 5 + ["buildi buildx"] * 5
    + ["größer grösser grosser größere"] * 6 + ["Étages étages etages"] * 30
    + ["x" * 5000 + " " + "x" * 4999] * 5 + ["tied-aaaaaa aaaaab aaaaac"] * 25 + ["aaaaaad"] * 5 + [None, "", "short word", "İstanbul ÷×÷"] * 6
)


def test_equals_comparing_all_words(spark):
    want = expected(TEXTS, Frequent())
    assert found(spark, TEXTS) == want
    assert ("uildng", "buildng", "building", 5, 1, 11) not in want  # 11 is not five times as frequent
    assert {w[2] for w in want if w[0] in ("buildng", "buildin")} == {"building"}


def test_forms_lead_to_the_last(spark):
    texts = ["abcdef"] * 5 + ["abcdeg"] * 10 + ["abcdhg"] * 20 + ["abcihg"] * 40 + ["abjihg"] * 80 + ["akjihg"] * 160
    which = Frequent(times=5, ratio=2)
    assert found(spark, texts, which) == expected(texts, which)
    assert {w[2] for w in found(spark, texts, which)} == {"akjihg"}


def test_large_groups_are_cut_into_blocks(spark):
    words = sorted({f"prefix{a}{b}{c}" for a in "abcdefg" for b in "abcdefg" for c in ["", *"abcdefg"]})
    counts = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long")
    got = sorted(tuple(r) for r in near_words(counts, block=16).collect())
    assert got == sorted((a, b, i) for a in words for i, b in enumerate(words) if one_edit(a, b))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.text("abé", min_size=6, max_size=9), min_size=1, max_size=12, unique=True))
def test_any_words(words):
    import pyarrow as pa

    points, pairs = code_points(pa.array(words)), set()
    for length in range(6, 10):
        keep = [i for i, w in enumerate(words) if len(w) in (length, length + 1)]
        for side in ("first", "last"):
            half = (lambda w: w[: length // 2]) if side == "first" else (lambda w: w[-(length // 2) :])
            x, y = near(points[keep], points[keep], length, side) if keep else ([], [])
            new = {(keep[i], keep[j]) for i, j in zip(x, y) if half(words[keep[i]]) == half(words[keep[j]])}
            assert not new & pairs
            pairs |= new
    assert pairs == {(i, j) for i, a in enumerate(words) for j, b in enumerate(words) if i != j and one_edit(a, b)}


@pytest.mark.parametrize("texts", [[], [None, ""], ["onlyone"] * 5])
def test_few_or_no_words(spark, texts):
    assert found(spark, texts) == expected(texts, Frequent())
