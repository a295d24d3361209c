"""Strict spans against Python's patterns; the judge on broken forms. All personal data here is made up for the tests."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from permitflow.llm.personal_data import SpanJudge, described_spans, fit_span_judge, found_personal_data, personal_data, redacted

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    return sum(d if i % 2 == 0 else (2 * d - 9 if d > 4 else 2 * d) for i, d in enumerate(map(int, reversed(digits)))) % 10 == 0


def plain(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            fits = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")), "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}
            if fits[kind]:
                out.append((kind, m.start(), m.end()))
    return out


def test_strict_spans_equal_plain_patterns(documents):
    rng = random.Random(4)
    parts = ["a", "é😀", "@", "x.y", ".", " ", "-", "+1 ", "(017) 555", "-7713", "4111 1111 1111 1111", "4111111111111112", "10.0.0.", "255", "256", "007", "b@c.d", "_", "\n", "9"]
    docs = [(i, "".join(rng.choices(parts, k=rng.choice([1, 5, 12, 40])))) for i in range(400)]
    docs += [(None, None), (3, "9" * 30000), (4, "a" * 60000), (5, "a@b" + ".c" * 20000), (6, "+1" + "(" * 20000)]
    rows = personal_data(documents(docs), SpanJudge()).collect()
    got = sorted(((r.id, [tuple(s) for s in r.base]) for r in rows), key=repr)
    assert got == sorted(((i, plain(t or "")) for i, t in docs), key=repr)
    assert all(r.base == r.spans for r in rows)


@pytest.fixture(scope="module")
def judge(documents):
    rng = random.Random(8)
    n = lambda k: "".join(rng.choices("0123456789", k=k))
    forms = [lambda: f"call +1 ({n(3)}) 555-{n(4)} now", lambda: f"in {n(4)}/{n(4)}/{n(2)} and", lambda: f"write to x.{n(2)}@mail.example.com today", lambda: f"version {n(1)}.{n(9)} of"]
    return fit_span_judge(documents([(i, "word " + rng.choice(forms)() + " word") for i in range(600)]))


def test_judge_adds_broken_forms(documents, judge):
    docs = [(1, "call (017) 555-7713 now"), (2, "write to x.12 @ mail.example.com today"), (3, "in 1234/5678/90 and"), (4, None), (5, "+1 (017) 555-7713")]
    rows = {r.id: (len(r.base), r.text) for r in personal_data(documents(docs), judge).select("id", "base", described_spans("spans").alias("text")).collect()}
    assert rows == {1: (0, "phone:5:19"), 2: (0, "email:9:32"), 3: (0, ""), 4: (0, ""), 5: (1, "phone:0:17")}


def test_a_kind_behind_many_others_gets_its_threshold(documents):
    rows = [(i, f"call +1 (017) 555-{i:04} or in {i:04}/5678/90") for i in range(300)] + [(i, f"write to x{i}@mail.example.com today") for i in range(300, 310)]
    judges = [fit_span_judge(documents(r).coalesce(1), sample=50) for r in (rows, rows[::-1])]
    assert {"email", "phone"} <= set(judges[0].thresholds)
    assert judges[0].thresholds == judges[1].thresholds
    rules = [[(weight, text.split("\n", 1)[1]) for weight, text in j.trees] for j in judges]
    assert rules[0] == rules[1]


def test_spelt_out_forms_in_the_fitted_texts_are_taken(documents):
    strict = [(i, f"write to ann{i}@mail.example.com or call +1 (017) 555-{i:04} now, not {i:04}/5678/90; card 4111 1111 1111 1111, not 4111 1111 1111 1112") for i in range(60)]
    loose = [(i, f"write to bob{i} (at) mail (dot) example (dot) com today, or call (017) 555-{i:04} now; card 4111.1111.1111.1111") for i in range(60, 260)]
    found = found_personal_data(documents(strict + loose)).filter("id >= 60").select(F.transform("spans", lambda s: s["kind"]).alias("kinds")).collect()
    assert [r.kinds for r in found] == [["email", "card", "phone"]] * 200


def test_redaction(documents, judge):
    docs = documents([(1, "é a@b.cd, 10.0.0.1"), (2, "none"), (3, None)])
    found = personal_data(docs, judge).join(docs, F.col("id") == F.col("doc_id"))
    assert {r.id: r.t for r in found.select("id", redacted(F.col("text"), F.col("spans")).alias("t")).collect()} == {1: "é [email], [ip]", 2: "none", 3: None}


def test_empty_table(documents):
    assert fit_span_judge(documents([])) == SpanJudge()
    assert personal_data(documents([]), SpanJudge()).collect() == []
