"""Merkle manifest of a table: one root digest for all rows, and a proof for each of them.

Every row has a leaf digest. Leaves are grouped into trees (say, by language)
and ordered in each. Every eight consecutive nodes become the digest of their
digests until one is left, the tree's subroot; the subroots, ordered by tree,
likewise become the root. A row that was changed later is found without
reading the others: its new digest, folded with the stored digests beside its
path, no longer gives the root.

Digests are SHA-256 over concatenated inputs; digests go in as lowercase hex text
and are stored as bytes.

Defined results: an empty table gives no rows. A tree with one leaf has that
leaf as its subroot, and a single subroot is the root. Rows that are equal in
tree and order columns are ordered by their digest, so repeated rows are
leaves of their own, side by side. Nulls order first and form a tree of their own.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from permitflow.llm.storage import sized, stored

FAN = 8
DIGEST_BYTES = 32
TOP = ""  # the tree of subroots; other trees' names begin with a sign


def row_digest(*columns: Column | str) -> Column:
    """Digest of a row's values: each is `-` if null, else its UTF-8 length, a colon and its text."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.unhex(F.sha2(F.concat(*parts).cast("binary"), 256))


def hex_text(digests: Column | str) -> Column:
    """Digests as lowercase hex text."""
    return F.lower(F.hex(digests))


def folded(digests: Column) -> Column:
    """The digest of concatenated digests."""
    return F.unhex(F.sha2(hex_text(digests).cast("binary"), 256))


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """Adds `place`, from 0 in each `tree`, and `total`, the tree's rows.

    Rows are dealt out by ranges, so a tree that holds most rows is spread over
    many tasks. A row's place follows from its place in its range and the number
    of the tree's rows in earlier ranges; only those counts meet in one place.
    """
    keys = [F.col(c).asc_nulls_first() for c in ("tree", *order)]
    dealt = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    dealt = stored(dealt, "merkle-order").withColumn("range", F.shiftright("at", 33))
    counts = dealt.groupBy("tree", "range").agg(F.count("*").alias("n"), F.min("at").alias("first"))
    tree = Window.partitionBy("tree")
    earlier = tree.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    starts = counts.select("tree", "range", (F.sum("n").over(earlier) - F.col("n") - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("total"))
    placed = dealt.join(sized(stored(starts, "merkle-ranges")), ["tree", "range"])
    return placed.withColumn("place", F.col("at") + F.col("shift")).drop("at", "range", "shift")


def _runs(nodes: DataFrame, level: int, *kept: Column) -> DataFrame:
    """The nodes above `nodes`: each has the digests of a run of eight, side by side, and their digest.

    `below` is the number of the tree's nodes on the level of `nodes`. A node
    that is alone on its level goes up as it is.
    """
    run = nodes.groupBy("tree", F.floor(F.col("place") / FAN).alias("place")).agg(
        F.first("total").alias("below"), F.array_sort(F.collect_list(F.struct("place", "digest", *kept))).alias("items")
    )
    children = F.aggregate("items", F.lit(b""), lambda joined, item: F.concat(joined, item["digest"]))
    run = run.withColumn("children", children).withColumns(
        {
            "level": F.lit(level),
            "total": F.ceil(F.col("below") / FAN),
            "digest": F.when(F.col("below") == 1, F.col("children")).otherwise(folded(F.col("children"))),
        }
    )
    return run if kept else run.drop("items")


def _levels_above(nodes: DataFrame) -> list[DataFrame]:
    """Every level above `nodes`, up to one node per tree."""
    levels, level = [], nodes
    most = nodes.agg(F.max("total")).first()[0] or 0
    while most > 1:
        most = -(-most // FAN)
        level = stored(_runs(level.filter("total > 1"), len(levels) + 2), "merkle-level")
        levels.append(level)
    return levels


def _linked(nodes: DataFrame, tops: DataFrame) -> DataFrame:
    """Adds each node's name, its parent's name and its slot there; the root has no parent."""
    up = F.concat_ws("/", F.col("level") + 1, F.floor(F.col("place") / FAN), "tree")
    ended = F.col("total") == 1
    return nodes.join(tops, "tree", "left").withColumns(
        {
            "node": F.concat_ws("/", "level", "place", "tree"),
            "parent": F.when(ended, F.col("top")).otherwise(up),
            "slot": F.when(ended, F.coalesce("top_slot", F.lit(0))).otherwise(F.col("place") % FAN).cast("int"),
        }
    )


@dataclass(frozen=True)
class Manifest:
    """Node rows, each with its `parent`'s name and its `slot` among the parent's `children`.

    `runs` are the nodes right above the leaves, whose rows they hold in `items`.
    `nodes` are those above. `root` is the table's digest, None if it is empty.
    """

    runs: DataFrame
    nodes: DataFrame
    subroots: DataFrame
    root: bytes | None


def merkle_manifest(leaves: DataFrame, order: Sequence[str]) -> Manifest:
    """Build and store the manifest of `leaves`, rows of `tree`, `digest` and other columns.

    `order` names the columns that order a tree's leaves. All other columns stay with their leaf.
    """
    kept = [F.col(c) for c in leaves.columns if c not in ("tree", "digest")]
    # "-" sorts before "=", so leaves without a tree value come first.
    named = leaves.withColumn("tree", F.coalesce(F.concat(F.lit("="), F.col("tree").cast("string")), F.lit("-")))
    runs = stored(_runs(numbered(named, [*order, "digest"]), 1, *kept), "merkle-runs")
    nodes = [runs.drop("items"), *_levels_above(runs.drop("items"))]

    ends = reduce(DataFrame.unionByName, nodes).filter("total = 1")
    subroots = stored(ends.select("tree", "digest"), "merkle-subroots")
    order_of_trees = numbered(subroots.select(F.lit(TOP).alias("tree"), "digest", F.col("tree").alias("of")), ["of"])
    first = stored(_runs(order_of_trees, 1), "merkle-level")
    top_nodes = [first, *_levels_above(first)]
    root = reduce(DataFrame.unionByName, top_nodes).filter("total = 1").first()

    parent = F.concat_ws("/", F.lit(1), F.floor(F.col("place") / FAN), F.lit(TOP))
    tops = sized(stored(order_of_trees.select(F.col("of").alias("tree"), parent.alias("top"), (F.col("place") % FAN).alias("top_slot")), "merkle-tops"))
    above = _linked(reduce(DataFrame.unionByName, nodes[1:] + top_nodes), tops)
    return Manifest(
        runs=_linked(runs, tops),
        nodes=stored(above.select("node", "parent", "slot", "below", "children"), "merkle-nodes"),
        subroots=subroots,
        root=root and bytes(root["digest"]),
    )


CLIMB_SQL = """
WITH RECURSIVE climb (run, up, slot, folds, beside) AS (
    SELECT node, parent, slot, folds, CAST('' AS BINARY) FROM {starts}
    UNION ALL
    SELECT run, parent, next_slot,
        if(below = 1, folds, transform(folds, f -> unhex(sha2(CAST(lower(hex(concat(earlier, f, later))) AS BINARY), 256)))),
        concat(beside, earlier, later)
    FROM (
        SELECT c.run, c.folds, c.beside, n.parent, n.slot AS next_slot, n.below,
            substring(n.children, 1, c.slot * 32) AS earlier,
            substring(n.children, c.slot * 32 + 33) AS later
        FROM climb c JOIN {nodes} n ON c.up = n.node)
)
SELECT run, folds, beside FROM climb WHERE up IS NULL LIMIT ALL
"""


def folded_roots(manifest: Manifest, found: str) -> DataFrame:
    """Climb from every leaf to the root, with the digest in column `found` in the leaf's place.

    Returns the leaves' rows with `subroot`, `proof` (the digests beside the leaf's path,
    from its own run up to the root, side by side) and `folded_root`, which is
    the root if and only if `found` is the leaf's digest.

    A recursive query takes one step per level for all leaves together. The
    leaves of a run share every node above it, so they climb in one row, in
    which each folds its own digest.
    """
    children = F.col("children")

    def beside(item: Column) -> tuple[Column, Column]:
        slot = (item["place"] % FAN).cast("int")
        return F.substring(children, F.lit(1), slot * DIGEST_BYTES), F.substring(children, (slot + 1) * DIGEST_BYTES + 1, F.lit(FAN * DIGEST_BYTES))

    def fold(item: Column) -> Column:
        earlier, later = beside(item)
        return F.when(F.col("below") == 1, item[found]).otherwise(folded(F.concat(earlier, item[found], later)))

    starts = stored(manifest.runs.select("node", "parent", "slot", F.transform("items", fold).alias("folds")), "merkle-starts")
    climbed = starts.sparkSession.sql(CLIMB_SQL, starts=starts, nodes=manifest.nodes).withColumnRenamed("run", "node")
    subroots = sized(manifest.subroots.select("tree", F.col("digest").alias("subroot")))
    rows = manifest.runs.select("node", "tree", "children", "items").join(climbed, "node").join(subroots, "tree")
    rows = rows.select("children", "beside", "folds", "subroot", F.posexplode("items").alias("at", "item"))
    proof = F.concat(*beside(F.col("item")), "beside")
    return rows.select("item.*", "subroot", proof.alias("proof"), F.col("folds")[F.col("at")].alias("folded_root")).drop("place")
