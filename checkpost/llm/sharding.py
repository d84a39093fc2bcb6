"""A uniform shuffle of a table into shards of exact size.

Rows fall into blocks by a hash. How many rows of each block go to each shard
is drawn beforehand, as one matrix of counts with the block sizes as row sums
and the shard sizes as column sums (a multivariate hypergeometric draw, which is
what a random deal of all rows would give). Then each block is put in random
order and dealt out by its counts, and each shard is put in random order again
in pieces of bounded size. No step sees more than one block or piece.

All random numbers are hashes of the rows, the seed and the cell, so a task that
runs again after a lost executor gives the same rows the same places.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task orders at a time, about.
BLOCK_ROWS = 500_000


def draw_cells(counts: str, capacities: str, salt: str, seed: int) -> Column:
    """Counts of rows from each block to each shard, as an array of arrays.

    counts, capacities, salt: SQL for the rows of each block, the room in each
    shard (the sums are equal) and a value that sets this draw apart. Cells are
    drawn one after another, each from the hypergeometric distribution that the
    cells before it leave, by inverting its distribution function. Only values
    within nine standard deviations are visited; the rest weigh less than a
    double can hold.
    """
    uniform = f"(shiftrightunsigned(xxhash64({seed}L, {salt}, b.at, s), 11) / 9007199254740992D)"
    grow = "(1D * (d.room - {k}) * (d.rows - {k}) / ((1D + {k}) * (d.pool - d.room - d.rows + 1D + {k})))"
    cell = f"""
      aggregate(
        sequence(d.least, d.most),
        named_struct('weight', 1D, 'below', 0D, 'x', d.least),
        (a, k) -> named_struct(
          'weight', IF(k < d.most, a.weight * {grow.format(k="k")}, 0D),
          'below', a.below + a.weight,
          'x', IF(a.below + a.weight <= d.mark AND k < d.most, k + 1L, a.x)),
        a -> a.x)"""
    total = f"""
      aggregate(
        sequence(d.least, d.most),
        named_struct('weight', 1D, 'below', 0D),
        (a, k) -> named_struct(
          'weight', IF(k < d.most, a.weight * {grow.format(k="k")}, 0D),
          'below', a.below + a.weight),
        a -> a.below)"""

    def let(value: str, name: str, body: str) -> str:
        return f"element_at(transform(array({value}), {name} -> {body}), 1)"

    spread = "(9D * sqrt(c.mean * (1D - c.room / greatest(c.pool, 1L)) + 1D) + 9D)"
    bounds = f"""named_struct('room', c.room, 'rows', c.rows, 'pool', c.pool,
        'least', greatest(0L, c.rows - (c.pool - c.room), CAST(floor(c.mean - {spread}) AS BIGINT)),
        'most', least(c.rows, c.room, CAST(ceil(c.mean + {spread}) AS BIGINT)))"""
    known = """named_struct('room', r.caps[s], 'rows', r.rows, 'pool', r.pool,
        'mean', 1D * r.caps[s] * r.rows / greatest(r.pool, 1L))"""
    marked = f"""named_struct('room', d.room, 'rows', d.rows, 'pool', d.pool, 'least', d.least,
        'most', d.most, 'mark', {total} * {uniform})"""
    drawn = let(known, "c", let(bounds, "d", let(marked, "d", cell)))
    row = f"""
      aggregate(
        sequence(0, size(b.caps) - 1),
        named_struct('caps', b.caps, 'rows', n, 'pool', aggregate(b.caps, 0L, (t, c) -> t + c),
                     'row', CAST(array() AS ARRAY<BIGINT>)),
        (r, s) -> {let(drawn, "x", "named_struct('caps', r.caps, 'rows', r.rows - x, 'pool', r.pool - r.caps[s], 'row', array_append(r.row, x))")},
        r -> r.row)"""
    next_block = "named_struct('caps', zip_with(b.caps, row, (c, x) -> c - x), 'cells', array_append(b.cells, row), 'at', b.at + 1L)"
    return F.expr(f"""
      aggregate(
        {counts},
        named_struct('caps', {capacities}, 'cells', CAST(array() AS ARRAY<ARRAY<BIGINT>>), 'at', 0L),
        (b, n) -> {let(row, "row", next_block)},
        b -> b.cells)""")


def deal_matrix(sizes: DataFrame, blocks: int, shards: int, seed: int) -> DataFrame:
    """One row per block: `block`, `ends` (running sums of its counts per shard) and
    `starts` (rows that the blocks before it give each shard).

    sizes: rows of (block, n), for blocks below `blocks`. The draw is made in
    two steps, first for groups of blocks, then for each group's blocks in parallel.
    """
    width = max(1, round(blocks**0.5))
    zero = f"array_repeat(0L, {shards})"
    grouped = (
        sizes.sparkSession.range(blocks)
        .join(sizes, F.col("id") == F.col("block"), "left")
        .groupBy(F.floor(F.col("id") / width).alias("part"))
        .agg(F.sort_array(F.collect_list(F.struct("id", F.coalesce("n", F.lit(0)).cast("long").alias("n")))).alias("own"))
        .withColumn("counts", F.col("own.n"))
        .withColumn("total", F.expr("aggregate(counts, 0L, (t, n) -> t + n)"))
    )
    whole = grouped.groupBy().agg(F.sort_array(F.collect_list(F.struct("part", "total", "counts"))).alias("parts"))
    room = f"""transform(sequence(0L, {shards - 1}L), s ->
        aggregate(parts.total, 0L, (t, n) -> t + n) DIV {shards}L
        + IF(s < aggregate(parts.total, 0L, (t, n) -> t + n) % {shards}L, 1L, 0L))"""
    running = f"""transform(sequence(1, size(cells)), i -> aggregate(slice(cells, 1, i - 1), {{zero}},
        (t, c) -> zip_with(t, c, (x, y) -> x + y)))"""
    by_part = (
        whole.withColumn("room", F.expr(room))
        .withColumn("cells", draw_cells("parts.total", "room", "-1L", seed))
        .withColumn("before", F.expr(running.format(zero=zero)))
        .select(F.explode(F.arrays_zip("parts", "cells", "before")).alias("p"))
        .select("p.parts.part", "p.parts.counts", F.col("p.cells").alias("caps"), F.col("p.before").alias("given"))
        .repartition(width, "part")
    )
    return (
        by_part.withColumn("cells", draw_cells("counts", "caps", "part", seed))
        .withColumn("starts", F.expr(running.format(zero="given")))
        .select("part", F.posexplode(F.arrays_zip("cells", "starts")).alias("at", "c"))
        .select(
            (F.col("part") * width + F.col("at")).cast("long").alias("block"),
            F.expr("transform(sequence(1, size(c.cells)), i -> aggregate(slice(c.cells, 1, i), 0L, (t, n) -> t + n))").alias("ends"),
            F.col("c.starts").alias("starts"),
        )
    )


def spread_hot_blocks(own: DataFrame, sizes: DataFrame, blocks: int, block_rows: int, seed: int) -> DataFrame:
    """Deal out again, by their place in the input, the rows of blocks that equal keys have filled far beyond `block_rows`.

    A place in the input may change when it is read again, so the new blocks are written to the checkpoint folder.
    """
    hot = [r.block for r in sizes.where(F.col("n") > 4 * block_rows).collect()]  # a quarter of all blocks at most
    if not hot:
        return own
    is_hot = F.col("block").isin(hot)
    place = F.xxhash64(F.lit(seed), F.monotonically_increasing_id())
    spread = own.where(is_hot).withColumn("block", F.pmod(place, F.lit(blocks)).cast("long"))
    return own.where(~is_hot).unionByName(spread.checkpoint())


def shuffle_into_shards(
    rows: DataFrame, shards: int, key: list[str] | None = None, seed: int = 1, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Add `shard` (int) and `slot` (long, gapless from 0 in each shard) to every row.

    Shard sizes differ by one row at most and every arrangement is equally
    likely. key: columns that tell rows apart (all columns by default); rows
    equal in them may swap places, which no reader can see if they are all
    columns. Nulls are values like any other. An empty table stays empty.
    Columns of the input named `shard` or `slot` are replaced; all others are kept.
    """
    rows = rows.drop("shard", "slot")
    values = [F.col("row").getField(c) for c in key or rows.columns]
    blocks = max(16, -(-rows.count() // block_rows))

    def mixed(step: int) -> Column:
        return F.xxhash64(F.lit(seed), F.lit(step), *values, *[F.isnull(v) for v in values])

    # the input's columns travel as one, so their names can't clash with the ones used here
    own = rows.select(F.struct("*").alias("row")).withColumn("block", F.pmod(mixed(1), F.lit(blocks)).cast("long"))
    sizes = own.groupBy("block").agg(F.count("*").alias("n")).checkpoint()
    spread = spread_hot_blocks(own, sizes, blocks, block_rows, seed)
    if spread is not own:
        own, sizes = spread, spread.groupBy("block").agg(F.count("*").alias("n"))
    matrix = deal_matrix(sizes, blocks, shards, seed)

    in_block = Window.partitionBy("block").orderBy("order", *values)
    dealt = (
        own.withColumn("order", mixed(2))
        .withColumn("rank", F.row_number().over(in_block) - 1)
        # one small row per block
        .join(F.broadcast(matrix), "block")
        .withColumn("shard", F.size(F.filter("ends", lambda end: end <= F.col("rank"))))
        .withColumn("place", F.expr("starts[shard] + rank - IF(shard = 0, 0L, ends[shard - 1])"))
        .select("row", "shard", F.floor(F.col("place") / block_rows).alias("piece"), mixed(3).alias("order"))
    )
    in_piece = Window.partitionBy("shard", "piece").orderBy("order", *values)
    slot = F.col("piece") * block_rows + F.row_number().over(in_piece) - 1
    return dealt.select("row.*", "shard", slot.cast("long").alias("slot"))
