"""Components and links against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from permitflow.llm import shingle_join
from permitflow.llm.components import components
from permitflow.llm.shingle_join import Likeness, combinations, long_combinations, shingle_components, verified_links


def brute(docs, like):
    sets = []
    for _, text in docs:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(w[i : i + like.words]) for i in range(max(1, len(w) - like.words + 1))} if w else set())
    links = [[j for j, b in enumerate(sets) if i != j and a and b and like.whole * len(a & b) >= like.part * len(a | b)] for i, a in enumerate(sets)]
    root = list(range(len(docs)))
    for _ in docs:
        root = [min([root[i], *(root[j] for j in near)]) for i, near in enumerate(links)]
    least = {r: min((docs[i][0] for i in range(len(docs)) if root[i] == r and docs[i][0] is not None), default=None) for r in root}
    return sorted(((docs[i][0], len(sets[i]), least[root[i]], len(links[i])) for i in range(len(docs))), key=repr)


def made_up(seed):
    rng = random.Random(seed)
    word = lambda: rng.choice("abcdefghijklmnopqrstuvwxyz") + rng.choice("aeiou")
    bases = [[word() for _ in range(n)] for n in (1, 2, 4, 9, 14, 30, 60, 150)]
    docs = []
    for i in range(130):
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 1, 2, 4])):
            at = rng.randrange(len(words) + 1)
            words[at : at + rng.choice([0, 1])] = [word()] * rng.choice([0, 1])
        docs.append((1000 - i, " ".join(words).title()))
    return docs + [(None, None), (1, ""), (2, " \n"), (3, docs[0][1]), (3, docs[0][1]), (None, docs[1][1]), (None, "quite alone here")]


@pytest.mark.parametrize("like", [Likeness(3, 90), Likeness(2, 80)])
def test_components_equal_all_pairs(documents, monkeypatch, like):
    docs = made_up(like.part)
    for block in (2_000_000, 700):
        monkeypatch.setattr("permitflow.llm.shingle_join.BLOCK_SHINGLES", block)
        rows = shingle_components(documents(docs), like).collect()
        assert sorted(((r.id, r.n_shingles, r.component_id, r.n_links) for r in rows), key=repr) == brute(docs, like)


def test_linked_sets_share_a_combination():
    rng = np.random.default_rng(1)
    for like in (Likeness(3, 90), Likeness(5, 80), Likeness(5, 50)):
        for _ in range(1500):
            n = int(rng.integers(1, 120))
            a = np.unique(rng.integers(0, 2**63, n, dtype=np.uint64))
            k = int(rng.integers(0, max(1, n // 4) + 1))
            b = np.unique(np.concatenate([a[k:], rng.integers(0, 2**63, int(rng.integers(0, k + 1)), dtype=np.uint64)]))
            both = len(np.intersect1d(a, b))
            if len(b) and not np.array_equal(a, b) and like.whole * both >= like.part * (len(a) + len(b) - both):
                assert len(np.intersect1d(combinations(a, like), combinations(b, like)))
                assert len(np.intersect1d(long_combinations(a, like), long_combinations(b, like)))


def test_links_of_a_cluster():
    a = np.arange(20, dtype=np.uint64)
    component, links = verified_links([a, a[1:], a[:10], a[3:]], np.array([1, 2, 4, 8]), Likeness(5, 85))
    assert list(component) == [0, 0, 2, 0] and list(links) == [10, 9, 0, 3]


def test_long_chain_is_one_component(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(1, 40)] + [(77, 77), (90, 91), (91, 90)], "a long, b long")
    assert {tuple(r) for r in components(edges).collect()} == {(i, 1) for i in range(2, 41)} | {(91, 90)}


def test_empty_table(documents):
    assert shingle_components(documents([])).collect() == []


def test_texts_of_common_passages_are_not_verified_together(documents, monkeypatch):
    rng = random.Random(5)
    passages = [" ".join(f"w{rng.randrange(10**6)}" for _ in range(30)) for _ in range(400)]
    docs = [(i, " ".join(rng.sample(passages, 8))) for i in range(300)]
    docs += [(1000 + i, docs[i][1] + " and more") for i in range(0, 300, 10)]
    compared = []

    def seen(texts, clusters, like):
        compared.append(max(r["count"] for r in clusters.groupBy("root").count().collect()))
        return links(texts, clusters, like)

    links = shingle_join._cluster_links
    monkeypatch.setattr(shingle_join, "_cluster_links", seen)
    monkeypatch.setattr(shingle_join, "BLOCK_SHINGLES", 5000)
    like = Likeness(5, 80)
    rows = shingle_components(documents(docs), like).collect()
    assert sorted(((r.id, r.n_shingles, r.component_id, r.n_links) for r in rows), key=repr) == brute(docs, like)
    assert compared[0] < 100
