"""Connected components of a graph that is held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


#: Parts that a node's neighbours are dealt into, so that no task has to hold all those of a hub.
PARTS = 256


def with_least(pairs: DataFrame) -> DataFrame:
    """Add `root` to the pairs (a, b): the least of a and all its b.

    Each part of a node's neighbours finds its least, and only these meet.
    """
    dealt = pairs.withColumn("part", F.pmod(F.xxhash64("b"), F.lit(PARTS)))
    parts = dealt.groupBy("a", "part").agg(F.min("b").alias("low"))
    least = F.least("a", F.min("low").over(Window.partitionBy("a")))
    return dealt.join(parts.select("a", "part", least.alias("root")), ["a", "part"]).select("a", "b", "root")


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `root`, the smallest node it is connected to, for every node of the edges (a, b).

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours. Each round is
    written to the checkpoint folder. Nodes are numbers; edges may repeat.
    """

    def mark(rows: DataFrame) -> tuple:
        return tuple(rows.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    # a is always the larger node
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct().checkpoint()
    before = mark(edges)
    while before[0]:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        handed = with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("root").alias("b")).distinct()
        # b is smaller than a in all of them; the least one stays with a, the others go to it
        linked = with_least(handed)
        edges = linked.select(F.when(F.col("b") > F.col("root"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("root").alias("b"))
        edges = edges.distinct().checkpoint()
        after = mark(edges)
        if after == before:
            break
        before = after
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)
