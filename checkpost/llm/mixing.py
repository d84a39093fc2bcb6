"""Choosing documents so that their tokens follow target weights.

Groups form a tree: domains, their languages, the languages' sources. The token
budget flows down it by weight. A group that has too little for its share gives
the rest to its siblings, by weight; only what they can't take either goes to
the groups above. Then each source is read in a seeded order, epoch after epoch,
until its share is full. No text moves: one value per source marks where its last
epoch stops.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Parts that a source is cut into to find where its last epoch stops.
PIECES = 1024
#: Up to so many sources are sent to every executor; more are joined by a shuffle.
SMALL_SOURCES = 100_000


def share_out(groups: DataFrame, parent: list[str]) -> DataFrame:
    """Add `goal`: each group's part of its parent's `budget`, by `weight` and never above its `room`.

    The groups of a parent fill up in the order of room to weight. One is full
    if the budget would still reach it with all later ones at the same level.
    """
    order = Window.partitionBy(*parent).orderBy(F.col("room") / F.col("weight"), "name")
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    later = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    used = F.coalesce(F.sum("room").over(earlier), F.lit(0.0))
    weights = F.sum("weight").over(later)
    level = F.col("room") / F.col("weight")
    measured = groups.withColumns({"full": used + level * weights <= F.col("budget"), "used": used, "weights": weights})
    # the first group that isn't full sets the level for all after it
    open_level = F.first(
        F.when(~F.col("full"), (F.col("budget") - F.col("used")) / F.col("weights")), ignorenulls=True
    ).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    goal = F.when(F.col("full"), F.col("room")).otherwise(F.least("room", open_level * F.col("weight")))
    return measured.withColumn("goal", goal).drop("full", "used", "weights")


def plan_sources(sources: DataFrame, levels: list[str], weights: Mapping[str, Mapping[str, float]], budget: float, epochs: int) -> DataFrame:
    """The `goal` in tokens of each source, from rows of the levels and `tokens`."""

    def weight_of(name: str) -> Column:
        known = [F.lit(x) for item in weights.get(name, {}).items() for x in item]
        return F.coalesce(F.create_map(*known)[F.col(name)], F.lit(1.0)) if known else F.lit(1.0)

    goals = sources.groupBy().agg(F.lit(float(budget)).alias("goal"))
    # what a group of weight 0 holds is no room of the groups above it
    for name in levels:
        sources = sources.where(weight_of(name) > 0)
    for depth, name in enumerate(levels):
        parent, path = levels[:depth], levels[: depth + 1]
        groups = sources.groupBy(*path).agg((F.sum("tokens") * epochs).cast("double").alias("room")).where("room > 0")
        groups = groups.withColumns({"weight": weight_of(name).cast("double"), "name": F.col(name)})
        above = goals.withColumnRenamed("goal", "budget")
        groups = groups.join(above, parent) if parent else groups.crossJoin(F.broadcast(above))  # one row
        goals = share_out(groups, parent).select(*path, "goal")
    return goals


def mix(
    rows: DataFrame,
    levels: list[str],
    weights: Mapping[str, Mapping[str, float]],
    tokens: Column,
    key: list[str],
    budget_share: float = 1.0,
    epochs: int = 2,
    seed: int = 1,
) -> DataFrame:
    """Rows chosen to follow the weights, each as often as it is read, with `epoch` (from 1).

    levels: columns of the tree, the largest groups first; null is a group of
    its own, named `unknown`. weights: for each level, its values' weights
    among siblings, 1 where none is given; groups of weight 0 are left out.
    tokens: a row's length. Rows without tokens are never chosen. key: columns
    that tell rows apart; rows equal in them stay together. budget_share: the
    budget as a part of all tokens. epochs: how often a row is read at most.
    A source's last epoch stops before the row that would exceed its goal.
    A column of the input named `epoch` is replaced; all others are kept. An empty table stays empty.
    """
    names = [f"_level{i}" for i in range(len(levels))]
    paths = {n: F.coalesce(F.col(c).cast("string"), F.lit("unknown")) for n, c in zip(names, levels, strict=True)}
    place = F.xxhash64(F.lit(seed), *[F.col(c) for c in key])
    sized = rows.select(*[c.alias(n) for n, c in paths.items()], place.alias("place"), tokens.cast("long").alias("tokens"))
    sized = sized.where("tokens > 0").withColumn("piece", F.pmod("place", F.lit(PIECES))).checkpoint()
    pieces = sized.groupBy(*names, "piece").agg(F.sum("tokens").alias("tokens"))
    sources = pieces.groupBy(*names).agg(F.sum("tokens").alias("tokens"))
    total = sources.agg(F.sum("tokens")).first()[0] or 0

    by_level = {n: weights.get(c, {}) for n, c in zip(names, levels, strict=True)}
    goals = plan_sources(sources, names, by_level, total * budget_share, epochs).join(sources, names)
    goals = goals.select(
        *names,
        F.floor(F.col("goal") / F.col("tokens")).alias("whole"),
        (F.col("goal") - F.floor(F.col("goal") / F.col("tokens")) * F.col("tokens")).alias("rest"),
    )
    so_far = Window.partitionBy(*names).orderBy("piece")
    stops = (
        pieces.withColumn("end", F.sum("tokens").over(so_far))
        .join(goals, names)
        .where("end > rest")
        .groupBy(*names)
        .agg(F.min(F.struct("piece", (F.col("end") - F.col("tokens")).alias("begin"), "rest", "whole")).alias("stop"))
        .select(*names, "stop.*")
    )
    last = (
        sized.join(stops, [*names, "piece"])
        .withColumn("end", F.col("begin") + F.sum("tokens").over(Window.partitionBy(*names).orderBy("place")))
        .where("end <= rest")
        .groupBy(*names)
        .agg(F.max("place").alias("last_place"))
    )
    stops = stops.join(last, names, "left").select(*names, "whole", F.col("piece").alias("last_piece"), "last_place")
    if stops.count() <= SMALL_SOURCES:
        stops = F.broadcast(stops)

    piece = F.pmod("place", F.lit(PIECES))
    partly = (piece < F.col("last_piece")) | (piece == F.col("last_piece")) & (F.col("place") <= F.col("last_place"))
    times = F.col("whole") + F.when(partly, 1).otherwise(0)
    # the input's columns travel as one, so their names can't clash with the ones used here
    return (
        rows.where(tokens > 0)
        .select(F.struct(*[F.col(f"`{c}`") for c in rows.columns if c != "epoch"]).alias("row"), *[c.alias(n) for n, c in paths.items()], place.alias("place"))
        .join(stops, names)
        .select("row.*", F.explode(F.when(times > 0, F.sequence(F.lit(1), times.cast("int")))).alias("epoch"))
    )
