"""Line groups and the bit-parallel distance against plain edit distances of all pairs."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from checkpost.llm.line_duplicates import MANY, line_groups, pairs_of_one_edit, within_edits


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def made_lines():
    """Lines made up for the test, with edited copies."""
    draw = random.Random(3)
    lines = ["a", "b", "ab", "", "é", "x" * 500]
    for _ in range(12):
        base = "".join(draw.choices("abcé ", k=draw.choice([3, 8, 25])))
        for _ in range(5):
            line = list(base)
            for _ in range(draw.randint(0, 3)):
                at = draw.randrange(len(line) + 1)
                line[at : at + draw.randint(0, 1)] = draw.choice(["", "z", "a"])
            lines.append("".join(line))
    return lines


@pytest.mark.parametrize("edits", [1, 2])
def test_same_as_all_pairs(spark, edits):
    lines = made_lines()
    docs = [(i, "\n".join(lines[i : i + 4])) for i in range(0, len(lines), 4)] + [(900, None), (901, "")]
    got = line_groups(spark.createDataFrame(docs, "doc_id long, text string"), edits=edits).collect()
    distinct = sorted({x for x in lines if x})
    ids = {r.line: r.id for r in spark.createDataFrame([(x,) for x in distinct], "line string").select("line", F.xxhash64("line").alias("id")).collect()}
    label = dict(ids)
    for a in distinct:
        for b in distinct:
            if a < b and distance(a, b) <= edits:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    assert {(r.line_id, r.group_id) for r in got} == {(ids[x], label[x]) for x in distinct}
    assert {r.line_id: r.copies for r in got} == {ids[x]: lines.count(x) for x in distinct}


def test_distance(spark):
    lines = [x for x in made_lines() if x]
    pairs = [(a, b) for a in lines[::3] for b in lines[::4]]
    df = spark.createDataFrame(pairs, "a string, b string")
    got = df.select("a", "b", *[within_edits(F.col("a"), F.col("b"), e).alias(f"e{e}") for e in (1, 2, 3)]).collect()
    for r in got:
        d = distance(r.a, r.b)
        assert (r.e1, r.e2, r.e3) == (d <= 1, d <= 2, d <= 3), (r, d)


def test_many_lines_share_a_segment(spark):
    """Made-up lines that differ in a word at any place; some are one edit apart."""
    draw = random.Random(5)
    base = "the same words stand in each of these lines but for one"
    lines = {base, base[1:], base + "s"}
    while len(lines) < 150:
        at = draw.randrange(len(base) - 3)
        lines.add(base[:at] + "".join(draw.choices("xyz", k=3)) + base[at + draw.choice([2, 3]) :])
    lines = sorted(lines)
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    ids = {r.id: r.line for r in df.select("line", F.xxhash64("line").alias("id")).collect()}
    got = {frozenset((ids[r.line_id], ids[r.other])) for r in pairs_of_one_edit(df).collect()}
    near = {frozenset((a, b)) for a in lines for b in lines if a < b and distance(a, b) <= 1}
    assert near and near <= got
    assert len(got) < len(lines) * MANY
