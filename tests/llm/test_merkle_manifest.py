"""The manifest, its proofs and folded roots against plain Python over the same rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from permitflow.llm.merkle_manifest import folded_roots, hex_text, merkle_manifest, row_digest


def digest(*inputs: str) -> str:
    return sha256("".join(inputs).encode()).hexdigest()


def leaf_of(*values) -> str:
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def climbs(leaves: list[str]) -> tuple[str, list[list[tuple[list[str], list[str]]]]]:
    """The root over `leaves`, and for each leaf the digests before and after it, level by level."""
    paths, at, level = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(level) > 1:
        for path, i in zip(paths, at, strict=True):
            run = level[i // 8 * 8 : i // 8 * 8 + 8]
            path.append((run[: i % 8], run[i % 8 + 1 :]))
        level = [digest(*level[i : i + 8]) for i in range(0, len(level), 8)]
        at = [i // 8 for i in at]
    return level[0], paths


def expected(rows: list[tuple]) -> tuple[str, list[tuple]]:
    """By (id, tree, text, text found later): subroot, proof and folded root."""
    key = lambda row: (row[1] is not None, (row[1] or "").encode())
    trees = {}
    for row in sorted(rows, key=lambda r: (key(r), r[0] is not None, r[0] or 0, leaf_of(r[0], r[2]))):
        trees.setdefault(key(row), []).append(row)
    below = [climbs([leaf_of(r[0], r[2]) for r in tree]) for tree in trees.values()]
    root, tops = climbs([subroot for subroot, _ in below])
    out = []
    for tree, (subroot, paths), top in zip(trees.values(), below, tops, strict=True):
        for row, path in zip(tree, paths, strict=True):
            fold = leaf_of(row[0], row[3])
            for earlier, later in path + top:
                fold = digest(*earlier, fold, *later)
            beside = "".join(d for earlier, later in path + top for d in earlier + later)
            out.append((row[0], leaf_of(row[0], row[2]), subroot, beside, fold))
    return root, out


def manifest_rows(spark, rows):
    table = spark.createDataFrame(rows, "id long, tree string, text string, later string")
    leaves = table.select("id", "tree", row_digest("id", "text").alias("digest"), row_digest("id", "later").alias("found"), F.lit("x").alias("level"))
    manifest = merkle_manifest(leaves, ["id"])
    got = folded_roots(manifest, "found").select("id", *(hex_text(c) for c in ("digest", "subroot", "proof", "folded_root")))
    return manifest.root and manifest.root.hex(), [tuple(r) for r in got.collect()]


def same_text(i: int) -> tuple[str, str]:
    return f"Text {i}", f"text {i}" if i % 3 == 0 else f"Text {i}"


CASES = {
    "trees of many sizes": [(i, tree, *same_text(i)) for tree, n in [("en", 530), ("de", 9), ("fr", 8), ("é", 1), (None, 3), ("", 65)] for i in range(n)],
    "more trees than a run": [(i, f"t{i % 11}", *same_text(i)) for i in range(40)],
    "one tree": [(i, "en", *same_text(i)) for i in range(9)],
    "one leaf": [(7, "en", "A", "a")],
    "nulls and repeated rows": [(None, None, None, "x"), (None, None, None, "x"), (1, "en", "", None), (1, "en", "", None), (1, "en", "other", "other"), (2, "en", "long " * 9999, "")],
}


@pytest.mark.parametrize("case", CASES)
def test_equals_plain_climbs(spark, case):
    root, want = expected(CASES[case])
    got_root, got = manifest_rows(spark, CASES[case])
    assert got_root == root
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_only_unchanged_rows_fold_to_the_root(spark):
    rows = CASES["more trees than a run"]
    root, got = manifest_rows(spark, rows)
    assert {r[0] for r in got if r[4] != root} == {i for i, _, text, later in rows if text != later}


def test_empty_table(spark):
    assert manifest_rows(spark, []) == (None, [])
