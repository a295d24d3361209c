"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from permitflow.llm.storage import Scratch


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    return row[0], row[1]


def components(edges: DataFrame) -> DataFrame:
    """`node` and `root`, the component's least node, for every node of `edges` (a, b) but the roots.

    Alternates two steps until nothing changes: every node ties its larger
    neighbours, and then its smaller ones, to the least of them. The number of
    rounds grows with the logarithm of the size, and edges never multiply. A
    hot node's edges are reduced per task before the shuffle, and Spark splits
    its partition in the join. Each round is written to shared storage.
    """
    rounds = Scratch()
    edges = rounds.stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    before = _state(edges)
    while before[0]:
        last, rounds = rounds, Scratch()
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        large = both.join(least, "a").filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        large = last.stored(large, "edges")
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).union(least)
        edges = rounds.stored(small.filter("a <> b").distinct(), "edges")
        last.drop()
        after = _state(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
