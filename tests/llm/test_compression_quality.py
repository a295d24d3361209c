"""Text statistics against a plain count, and the compression bands."""

from __future__ import annotations

import argparse
import base64
import decimal
import doctest
import inspect
import pydoc
import random
import re

from permitflow.llm.compression_quality import CHUNK, compression_quality, within_band


def plain(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_statistics_equal_a_plain_count(spark, documents):
    rng = random.Random(5)
    docs = [(i, "".join(rng.choice(["a", "bé", "c*", " ", " ", "\n", "\n", "\t", "\u00a0", "日|"]) for _ in range(rng.choice([0, 3, 9, 80])))) for i in range(120)]
    docs += [(None, None), (7, "a b a b a b a"), (7, "a b a b a b a"), (808, "x " * 9000)]
    got = sorted(((r.id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in compression_quality(documents(docs)).collect()), key=repr)
    want = sorted(((i, *plain(t or "")) for i, t in docs if i != 808), key=repr)
    assert [r for r in got if r[0] != 808] == want
    assert [r[1:] for r in got if r[0] == 808] == [(9000, 9000, 0, 0, 9000)]


def test_repetition_and_noise_fall_out_of_band(documents):
    rng = random.Random(3)
    syllables = [a + b for a in "bcdfglmnprst" for b in ("a", "e", "i", "o", "en", "ur")]
    prose = " ".join("".join(rng.choices(syllables, range(72, 0, -1), k=rng.randint(1, 3))) for _ in range(700))
    noise = base64.b64encode(rng.randbytes(3000)).decode()
    parts = "".join(" ".join(rng.choice(["th", "er", "on"]) + str(k) for _ in range(3)) * 500 for k in range(9))
    rows = {r.id: r.in_band for r in compression_quality(documents([(1, prose), (2, prose[:200] * 20), (3, noise), (4, "short"), (5, None), (6, parts)])).collect()}
    assert rows == {1: True, 2: False, 3: False, 4: True, 5: True, 6: False}
    assert within_band(50, 50, 450) and not within_band(100, 100, 900)


def test_prose_passes_in_any_script(documents):
    """Real prose, as it is and with its letters replaced by ones of two and of three bytes."""
    prose = inspect.cleandoc(argparse.__doc__) + "\n" + pydoc.plain(pydoc.render_doc(decimal.Context)) + inspect.cleandoc(doctest.__doc__)
    scripts = {"latin": 0, "cyrillic": 0x430 - 97, "devanagari": 0x915 - 97}
    for length in (300, 1500, 6000, len(prose)):
        part = " ".join(prose.lower().split())[:length]
        texts = ["".join(chr(ord(c) + shift) if "a" <= c <= "z" else c for c in part) for shift in scripts.values()]
        again = [t[:60] * (length // 60) for t in texts]
        rows = {r.id: r.in_band for r in compression_quality(documents(list(enumerate(texts + again)))).collect()}
        assert [rows[i] for i in range(6)] == [True] * 3 + [False] * 3, length


def test_the_end_of_a_text_is_judged(documents):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefghilmnoprstu", k=rng.randint(2, 9))) for _ in range(900)]
    good = " ".join(rng.choices(words, k=9000))
    rows = {r.id: r.bad_chunk_share for r in compression_quality(documents([(1, good[: CHUNK + 10]), (2, good[:CHUNK] + "x" * (CHUNK - 1)), (3, good[:CHUNK])])).collect()}
    assert rows == {1: 0.0, 2: 0.5, 3: 0.0}


def test_empty_table(documents):
    assert compression_quality(documents([])).collect() == []
