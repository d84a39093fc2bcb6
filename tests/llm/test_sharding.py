"""Shards have exact sizes and gapless slots, and every arrangement is equally likely."""

from __future__ import annotations

from collections import Counter, defaultdict

from pyspark.sql import functions as F

from checkpost.llm.sharding import draw_cells, shuffle_into_shards, spread_hot_blocks


def test_sizes_and_slots(spark):
    rows = spark.range(1003).select(
        F.when(F.col("id") > 5, F.col("id")).alias("id"), F.lit("x").alias("shard"), F.lit(None).cast("string").alias("none")
    )
    got = shuffle_into_shards(rows, 7, block_rows=20).collect()
    slots = defaultdict(list)
    for r in got:
        slots[r.shard].append(r.slot)
    assert sorted(len(s) for s in slots.values()) == [143] * 5 + [144] * 2
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert Counter(r.id for r in got) == Counter([None] * 6 + list(range(6, 1003)))


def test_same_places_again(spark):
    rows = spark.range(500)
    places = [{tuple(r) for r in shuffle_into_shards(x, 3).collect()} for x in (rows, rows.repartition(5))]
    assert places[0] == places[1]
    assert places[0] != {tuple(r) for r in shuffle_into_shards(rows, 3, seed=2).collect()}


def test_few_or_no_rows(spark):
    assert shuffle_into_shards(spark.range(0), 4).count() == 0
    assert sorted(r.shard for r in shuffle_into_shards(spark.range(3), 5).collect()) == [0, 1, 2]


def test_columns_of_any_name(spark):
    names = ["id", "block", "ends", "starts", "row", "order", "rank", "place", "n", "piece", "a.b"]
    rows = spark.range(100).toDF("id").select("id", *[(F.col("id") * i).alias(n) for i, n in enumerate(names[1:], 2)])
    got = shuffle_into_shards(rows, 3, key=["id"], block_rows=10)
    assert got.columns == [*names, "shard", "slot"]
    assert sorted(r[:11] for r in got.collect()) == [(i, *[i * k for k in range(2, 12)]) for i in range(100)]


def test_equal_rows_fill_many_blocks(spark):
    rows = spark.range(3000).select(F.when(F.col("id") % 3 > 0, F.col("id")).alias("id")).repartition(4)
    own = rows.withColumn("block", F.when(F.col("id").isNull(), 7).otherwise(F.col("id") % 60).cast("long"))
    sizes = own.groupBy("block").agg(F.count("*").alias("n"))
    spread = spread_hot_blocks(own, sizes, 60, 50, 1)
    assert max(r["count"] for r in spread.groupBy("block").count().collect()) < 120
    slots = shuffle_into_shards(rows, 4, block_rows=50).groupBy("shard").agg(F.count_distinct("slot"), F.max("slot"))
    assert sorted(tuple(r)[1:] for r in slots.collect()) == [(750, 749)] * 4


def test_drawn_counts_follow_the_hypergeometric_law(spark):
    draws = 4000
    cells = (
        spark.range(draws)
        .withColumn("counts", F.expr("array(6L, 4L)"))
        .withColumn("room", F.expr("array(5L, 3L, 2L)"))
        .select(draw_cells("counts", "room", "id", 9).alias("cells"))
        .collect()
    )
    for r in cells:
        assert [sum(row) for row in r.cells] == [6, 4]
        assert [sum(col) for col in zip(*r.cells)] == [5, 3, 2]
    first = Counter(r.cells[0][0] for r in cells)
    # choose(5, k) * choose(5, 6 - k) / choose(10, 6)
    for k, ways in {1: 5, 2: 50, 3: 100, 4: 50, 5: 5}.items():
        expected = draws * ways / 210
        assert abs(first[k] - expected) < 5 * expected**0.5
