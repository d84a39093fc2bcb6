"""Dealing rows to tasks, so that more rows make more tasks instead of larger ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rows that one task gets, about.
ROWS_PER_TASK = 1_000_000
#: Rows of a table that is sent to all tasks, at most.
SMALL_ROWS = 200_000
#: The same for rows that hold only an id and a hash, or less.
SMALL_KEYS = 1_000_000


def tasks_for(df: DataFrame, rows: int, each: int = ROWS_PER_TASK) -> int:
    """How many tasks to deal `rows` rows to, about `each` to one: as many as there are cores at least."""
    return max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // each))


def deal_by(df: DataFrame, keys: list[str], rows: int) -> DataFrame:
    """The rows dealt to tasks by `keys`, so that a grouping by them needs no further shuffle."""
    return df.repartition(tasks_for(df, rows), *keys)


def deal_evenly(df: DataFrame, rows: int, each: int = ROWS_PER_TASK) -> DataFrame:
    """The rows dealt to tasks in equal shares; so few that one task can take them all stay where they are."""
    return df.repartition(tasks_for(df, rows, each)) if rows > each else df


def send_if_few(df: DataFrame, limit: int = SMALL_ROWS) -> DataFrame:
    """The rows, worked out once and sent to all tasks of a join if they are few, so that the other side isn't shuffled."""
    stored = df.checkpoint()
    return F.broadcast(stored) if stored.count() <= limit else stored


def deal_groups(df: DataFrame, keys: list[str], fields: list[str], each: int = ROWS_PER_TASK // 2) -> DataFrame:
    """The rows dealt to tasks by group, so that groups can be stored apart without a further shuffle.

    As storing them takes memory too, a task gets fewer rows than usual. A group
    of more than `each` rows is split by `fields`: rows equal in these have the same `piece`, a new column.
    """
    sizes = send_if_few(df.groupBy(*keys).agg(F.count("*").alias("group_rows")))
    rows = sizes.agg(F.coalesce(F.sum("group_rows"), F.lit(0))).first()[0]
    pieces = F.coalesce(F.ceil(F.col("group_rows") / each), F.lit(1).cast("long"))
    split = df.join(sizes, keys, "left").withColumn("piece", F.pmod(F.xxhash64(*fields), pieces)).drop("group_rows")
    return split.repartition(tasks_for(df, rows, each), *keys, "piece")
