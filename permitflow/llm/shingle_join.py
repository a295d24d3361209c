"""Near-duplicate texts: all pairs of texts whose word shingles are alike enough, as components.

The join is exact. First the rarest shingles, those of a single text, are counted:
a text with too many of them can't be linked, whatever the rest is like. This
leaves copies, near copies and texts put together from common passages.
Two sets with a Jaccard similarity of at least t differ in a bounded number of
shingles. The shingles are dealt by hash into more classes than
that, so at least one class holds the same combination in both texts.
Texts are indexed by these combinations, whose length grows with the text's: a
combination is rare even where each of its shingles is frequent, as in licences
and quoted passages, so unrelated texts hardly ever meet. Texts that share a
combination form clusters, in which every pair is verified. A cluster too large
for one task is mostly texts put together from the same passages, which meet by
chance: it is split by longer combinations that may differ in one shingle.

Texts with equal sets are joined first and take part once. Pairs are never
emitted: a cluster is verified in blocks of bounded size, and each text gets its
component and its number of links.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitflow.llm.components import components
from permitflow.llm.storage import Scratch, sized, stored
from permitflow.llm.words import BASE, SPACED_FOLDED, mixed, shingles, text_chunks, words_of

PROBED = np.uint64(3)  # one in so many shingles is looked up in all other texts
BLOCK_SHINGLES = 1_000_000  # in one block of a cluster, about 50 MB while it is verified


@dataclass(frozen=True)
class Likeness:
    """Texts are linked when whole * intersection >= part * union, over shingles of `words` words."""

    words: int = 5
    part: int = 80
    whole: int = 100

    def largest_partner(self, n: int) -> int:
        return n * self.whole // self.part

    def most_differences(self, n: int) -> int:
        """Greatest symmetric difference of two linked sets of at most n shingles."""
        return 2 * n * (self.whole - self.part) // (self.whole + self.part)


def size_bands(least: int, most: int) -> Iterator[int]:
    """Upper bounds of the bands of set sizes that hold any size from `least` to `most`."""
    bound = 1
    while bound < least:
        bound = max(bound + 1, bound * 3 // 2)
    yield bound
    while bound < most:
        bound = max(bound + 1, bound * 3 // 2)
        yield bound


def combinations(items: np.ndarray, like: Likeness) -> np.ndarray:
    """Keys of which two linked but unequal sets share at least one.

    A text is indexed for each band that a linked text of its size or more can
    lie in; a pair meets in the larger one's band. Empty classes agree without
    telling anything. There are spare classes, so that linked texts agree on
    more than a text is likely to leave empty; only a text that leaves more is
    indexed by its empty classes too.
    """
    keys = []
    spread = mixed(items)
    for bound in size_bands(len(items), like.largest_partner(len(items))):
        differences = like.most_differences(bound)
        if not differences:
            continue  # linked sets of this size are equal
        spare = 2 + differences // 5
        classes = differences + 1 + spare
        dealt = (items % np.uint64(classes)).astype(np.int64)
        sums = np.zeros(classes, np.uint64)
        np.add.at(sums, dealt, spread)
        held = np.bincount(dealt, minlength=classes) > 0
        if classes - held.sum() > spare:
            held[:] = True
        salt = np.arange(classes, dtype=np.uint64) * np.uint64(BASE) + np.uint64(bound)
        keys.append(mixed(sums + mixed(salt))[held])
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def long_combinations(items: np.ndarray, like: Likeness) -> np.ndarray:
    """Like `combinations`, of about twice as many shingles each, and many more keys.

    There are so few classes that linked texts must have some that differ in one
    shingle at most. A class is indexed as it is and without each of its
    shingles in turn. Every text leaves out its smallest classes, which tell
    least; there are spare ones for those that either text of a pair leaves out.
    """
    keys = []
    spread = mixed(items)
    for bound in size_bands(len(items), like.largest_partner(len(items))):
        differences = like.most_differences(bound)
        if not differences:
            continue
        spare = 1 + differences // 16
        classes = differences // 2 + 1 + 2 * spare
        dealt = (items % np.uint64(classes)).astype(np.int64)
        sums = np.zeros(classes, np.uint64)
        np.add.at(sums, dealt, spread)
        held = np.ones(classes, bool)
        held[np.argsort(np.bincount(dealt, minlength=classes), kind="stable")[:spare]] = False
        salt = mixed(np.arange(classes, dtype=np.uint64) * np.uint64(BASE) + np.uint64(bound))
        keys += [mixed(sums + salt)[held], mixed(sums[dealt] - spread + salt[dealt])[held[dealt]]]
    return np.concatenate(keys) if keys else np.zeros(0, np.uint64)


def set_key(items: np.ndarray) -> int:
    """One number for a whole set."""
    return int(mixed(np.array([mixed(items).sum(dtype=np.uint64) + np.uint64(len(items))], np.uint64)).view(np.int64)[0])


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum([len(a) for a in arrays])]).astype(np.int32)
    flat = np.concatenate([*arrays, np.zeros(0, np.uint64)]).view(np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat))


def verified_links(sets: list[np.ndarray], weights: np.ndarray, like: Likeness, part: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """For each set, the position that stands for its component here, and the weight of the sets linked to it.

    With `part`, only sets of different parts are compared. Sets of a cluster
    are largely equal, so each is described by how it departs from the
    majority: rare shingles it has and common ones it lacks. Overlaps then
    follow from short lists.
    """
    n = len(sets)
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(n), sizes)
    _, item, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = times > n / 2
    has = np.zeros((n, int(common.sum())), bool)
    place = np.cumsum(common) - 1
    among = common[item]
    has[owner[among], place[item[among]]] = True
    lacking, what = np.nonzero(~has)
    lacks = np.bincount(lacking, minlength=n)
    rare = ~among & (times[item] > 1)
    texts = np.concatenate([owner[rare], lacking])
    marks = np.concatenate([item[rare] + has.shape[1], what])
    by_mark = np.argsort(marks, kind="stable")
    _, mark, ends = np.unique(marks, return_inverse=True, return_counts=True)
    ends = np.cumsum(ends)
    holders = texts[by_mark]
    by_text = np.argsort(texts, kind="stable")
    own = np.split(mark[by_text], np.cumsum(np.bincount(texts, minlength=n))[:-1])
    begins = np.concatenate([[0], ends])
    component, linked = np.arange(n), np.zeros(n, np.int64)
    for i in range(n):
        near = [holders[begins[m] : ends[m]] for m in own[i]]
        both = np.bincount(np.concatenate(near), minlength=n) if near else np.zeros(n, np.int64)
        both = both + has.shape[1] - lacks[i] - lacks
        fits = like.whole * both >= like.part * (sizes[i] + sizes - both)
        fits[i] = False
        if part is not None:
            fits &= part != part[i]
        if fits.any():
            linked[i] = weights[fits].sum()
            groups = np.unique(np.append(component[fits], component[i]))
            if len(groups) > 1:
                component[np.isin(component, groups)] = groups[0]
    return component, linked


def shingle_components(docs: DataFrame, like: Likeness = Likeness(), id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per input row: id, `n_shingles`, `component_id` (least id of the component), `n_links` and `node`.

    Words are runs of anything but ASCII white space, with A-Z as a-z. A text
    of fewer words than a shingle has one, the whole; a null text or one
    without words has none and is linked with nothing. Equal texts are linked.
    `node` is equal for equal sets. A null id never names a component that has
    another.
    """
    kind = docs.schema[id_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("text_key"), F.col(text_col).alias("text"))

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, chunk in text_chunks(batch.column(2)):
                words = words_of(chunk, SPACED_FOLDED)
                sets = [np.unique(shingles(words.of(i), like.words)) for i in range(len(chunk))]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(begin, end - begin),
                        batch.column(1).slice(begin, end - begin),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([set_key(s) if len(s) else None for s in sets], pa.int64()),
                        _lists([s[s % PROBED == 0] for s in sets]),
                    ],
                    names=["id", "text_key", "n_shingles", "node", "probes"],
                )

    whole = Scratch()
    probed = whole.stored(rows.mapInArrow(indexed, f"id {kind}, text_key long, n_shingles long, node long, probes array<long>").withColumn("row", F.monotonically_increasing_id()), "shingle-probes")
    index = stored(probed.drop("probes"), "shingle-index")
    sets = index.filter("node is not null").groupBy("node").agg(F.min("id").alias("least_id"), F.count("*").alias("copies"), F.min("row").alias("row"), F.min("text_key").alias("text_key"), F.min_by("id", "text_key").alias("text_id"), F.min("n_shingles").alias("size"))
    sets = stored(sets, "shingle-sets")
    copied = whole.stored(sets.filter("copies > 1").select("node", F.col("row").alias("first_row")), "copied-sets")
    extra = whole.stored(index.select("node", "row").join(sized(copied), "node").filter("row <> first_row").select("row"), "copies")
    probes = probed.join(sized(extra), "row", "left_anti").select("row", F.explode("probes").alias("shingle"))
    own = probes.groupBy("shingle").agg(F.min("row").alias("row"), F.count("*").alias("sets")).filter("sets = 1").groupBy("row").agg(F.count("*").alias("own"))
    open_sets = sets.join(own, "row", "left").filter((F.col("size") - F.coalesce("own", F.lit(0))) * like.whole >= F.col("size") * like.part)
    open_sets = whole.stored(open_sets.select("node", "copies", "text_key", "text_id"), "open-sets")
    met = Scratch()
    texts = met.stored(_with_combinations(rows, open_sets, like), "open-shingles")
    whole.drop()
    clusters = _split_clusters(texts, _clusters(texts.select("node", F.explode("keys").alias("key")), met), like, met)
    links = stored(_cluster_links(texts, clusters, like), "links")
    met.drop()

    roots = components(links.select(F.col("node").alias("a"), F.col("root").alias("b")))
    counts = links.groupBy("node").agg(F.sum("links").alias("links"))
    joined = counts.join(roots, "node", "left").select("node", "links", F.coalesce("root", "node").alias("root")).join(sets.select("node", "least_id"), "node")
    least = joined.groupBy("root").agg(F.min("least_id").alias("component_id"))
    joined = joined.join(least, "root").select("node", "links", "component_id")
    several = sets.join(joined, "node", "left").filter("copies > 1 or component_id is not null")
    several = stored(several.select("node", F.coalesce("component_id", "least_id").alias("component_id"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "component-sets")
    found = index.select("id", "n_shingles", "node").join(sized(several), "node", "left")
    return found.select("id", "n_shingles", F.coalesce("component_id", "id").alias("component_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), "node")


def _clusters(keys: DataFrame, met: Scratch) -> DataFrame:
    """`node` and `root` of every text that shares a key with another, directly or over others."""
    shared = met.stored(keys.groupBy("key").agg(F.min("node").alias("b"), F.max("node").alias("last")).filter("b < last").select("key", "b"), "shared-keys")
    edges = components(keys.join(sized(shared), "key").select(F.col("node").alias("a"), "b"))
    return edges.union(edges.select(F.col("root").alias("node"), "root").distinct())


def _split_clusters(texts: DataFrame, clusters: DataFrame, like: Likeness, met: Scratch) -> DataFrame:
    """`clusters`, those of more than one block replaced by the clusters that long combinations form in them."""

    def indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 1000):
                part = batch.slice(i, 1000)
                keys = [long_combinations(np.frombuffer(s.as_py(), np.uint64), like) for s in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), _lists(keys)], names=["node", "keys"])

    members = met.stored(clusters.join(texts.select("node", "size"), "node"), "first-clusters")
    large = met.stored(members.groupBy("root").agg(F.sum("size").alias("size")).filter(F.col("size") >= BLOCK_SHINGLES).select("root"), "large-clusters")
    if large.isEmpty():
        return members.select("node", "root")
    inside = met.stored(members.join(sized(large), "root").select("node"), "large-cluster-members")
    keys = texts.select("node", "shingles").join(sized(inside), "node").mapInArrow(indexed, "node long, keys array<long>")
    keys = met.stored(keys, "long-combinations").select("node", F.explode("keys").alias("key"))
    return members.join(sized(large), "root", "left_anti").select("node", "root").union(_clusters(keys, met))


def _with_combinations(rows: DataFrame, open_sets: DataFrame, like: Likeness) -> DataFrame:
    """`node`, `copies`, `size`, `shingles` and `keys` of each open set, from one text that has it."""

    def shingled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin, end, chunk in text_chunks(batch.column(2)):
                words = words_of(chunk, SPACED_FOLDED)
                sets = [np.unique(shingles(words.of(i), like.words)) for i in range(len(chunk))]
                binary = pa.array([s.tobytes() for s in sets], pa.binary())
                size = pa.array([len(s) for s in sets], pa.int64())
                named = [column.slice(begin, end - begin) for column in batch.columns[:2]]
                yield pa.RecordBatch.from_arrays([*named, size, binary, _lists([combinations(s, like) for s in sets])], names=["node", "copies", "size", "shingles", "keys"])

    named = sized(open_sets, 300_000).withColumnRenamed("text_key", "key")
    texts = rows.join(named, (F.col("text_key") == F.col("key")) & F.col("id").eqNullSafe(F.col("text_id"))).select("node", "copies", "text")
    return texts.mapInArrow(shingled, "node long, copies long, size long, shingles binary, keys array<long>")


def _cluster_links(texts: DataFrame, clusters: DataFrame, like: Likeness) -> DataFrame:
    """`node`, `root` and `links` of every text that verification links to another."""
    members = stored(clusters.join(texts.select("node", "size").distinct(), "node"), "cluster-members")
    blocks = members.groupBy("root").agg((1 + F.floor(F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks"))
    members = stored(members.drop("size").join(blocks, "root"), "cluster-blocks")
    dealt = texts.join(sized(members), "node").withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    pairs = dealt.select("root", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "node", "copies", "shingles")

    def verified(table: pa.Table) -> pa.Table:
        table = table.take(np.unique(table.column("node").to_numpy(), return_index=True)[1])  # repeated rows
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in table.column("shingles")]
        nodes, block = table.column("node").to_numpy(), table.column("block").to_numpy()
        part = block if table.column("i")[0].as_py() != table.column("j")[0].as_py() else None
        component, links = verified_links(sets, table.column("copies").to_numpy(), like, part)
        kept = links > 0
        return pa.table({"node": nodes[kept], "root": nodes[component[kept]], "links": links[kept]})

    return pairs.groupBy("root", "i", "j").applyInArrow(verified, "node long, root long, links long")
