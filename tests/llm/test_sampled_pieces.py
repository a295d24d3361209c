"""Sampled segmentations: exact round trips, distinct draws and the right distribution."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from permitflow.llm.sampled_pieces import PieceScores, Sampler, decoded_pieces, sampled_pieces

TEXTS = ["", "a", "Hern thing, twice\nover  there.", " leading", "日本 \x00 😀é", "x" * 700, "the " * 500, "\n\n", "ab"]


def test_round_trip(documents, model_path):
    docs = [*enumerate(TEXTS), (None, None), (3, "again"), (3, "again")]
    rows = sampled_pieces(documents(docs), model_path, samples=3)
    found = rows.collect()
    assert len(found) == len(docs)
    for r in found:
        assert 1 <= len(r.segmentations) <= 3
        assert len({tuple(s.pieces) for s in r.segmentations}) == len(r.segmentations)
        assert all(s.log_drawn <= 0 and s.restored for s in r.segmentations)
    each = rows.select("id", F.explode("segmentations.pieces").alias("pieces"))
    texts = {(r.id, r.text) for r in decoded_pieces(each, model_path).collect()}
    assert texts == {(i, t or "") for i, t in docs}
    again = [r for r in found if r.id == 3 and len(r.segmentations[0].pieces) < 9]
    assert again[-1] == again[-2]
    assert sampled_pieces(documents([]), model_path).collect() == []


def test_texts_that_do_not_come_back_are_told(documents, model_path):
    """The vocabulary's mark for spaces decodes to a space."""
    rows = sampled_pieces(documents([(1, "one\u2581two"), (2, "one two")]), model_path).collect()
    assert {r.id: {s.restored for s in r.segmentations} for r in rows} == {1: {False}, 2: {True}}


@pytest.mark.parametrize("samples", [2, 3])
def test_draws_follow_sampling_without_replacement(model_path, samples):
    sampler, n = Sampler(PieceScores.load(model_path), samples), 6000
    seen, chance = Counter(), {}
    for at in range(0, n, 500):
        for own in sampler.segment(["hern"] * 500, np.arange(at, at + 500)):
            seen[tuple(tuple(p.tolist()) for p, _, _ in own)] += 1
            chance |= {tuple(p.tolist()): math.exp(log) for p, log, _ in own}
    for drawn, times in seen.most_common(6):
        left, want = 1.0, 1.0
        for s in drawn:
            want *= chance[s] / left
            left -= chance[s]
        assert abs(times / n - want) < 4 * math.sqrt(want * (1 - want) / n) + 1e-3
