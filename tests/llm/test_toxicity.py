"""Ordinal regression on made-up insults: held-out accuracy, grades and odd rows."""

from __future__ import annotations

import random

import numpy as np

from permitflow.llm.toxicity import fit_ordinal, fit_toxicity, toxicity


def test_thresholds_and_weights_come_back():
    rng = np.random.default_rng(2)
    x = rng.normal(size=(6000, 2))
    noise = rng.logistic(size=6000)
    grade = np.searchsorted([0.0, 1.0, 2.5], 2 * x[:, 0] - x[:, 1] + noise)
    weights, cuts = fit_ordinal(x, grade)
    assert np.allclose(weights, [2, -1], atol=0.15) and np.allclose(cuts, [0, 1, 2.5], atol=0.15)


def test_held_out_accuracy(spark, documents):
    rng = random.Random(6)
    plain = [f"{a}{b}" for a in "bdfgklmn" for b in ("ara", "elo", "ivu", "ona")]
    bad = ["grulk", "snorvish", "grulkest"]  # insults made up for the test
    docs, labels = [], []
    for i in range(900):
        toxic = rng.random() < 0.2
        docs.append((i, " ".join(rng.choices(plain, k=40) + (rng.choices(bad, k=rng.choice([1, 3, 8])) if toxic else []))))
        labels.append((i, int(toxic)))
    marks = spark.createDataFrame([x for x in labels if x[0] < 600] + [(700, None), (None, 1)], "doc_id long, toxic int")
    table = documents(docs + [(None, None), (5000, ""), (5001, "snorvish " * 20000)])
    rows = {r.id: r for r in toxicity(table, fit_toxicity(table, marks)).collect()}
    assert np.mean([rows[i].toxic == bool(t) for i, t in labels[600:]]) > 0.97
    assert not rows[None].toxic and not rows[5000].toxic and rows[5001].toxic and rows[5001].severity > 2
    assert all(0 <= r.severity <= 3 for r in rows.values())


def test_without_labels_nothing_is_toxic(spark, documents):
    model = fit_toxicity(documents([(1, "x")]), spark.createDataFrame([], "doc_id long, toxic int"))
    assert [r.toxic for r in toxicity(documents([(1, "x"), (2, None)]), model).collect()] == [False, False]
    assert toxicity(documents([]), model).collect() == []
