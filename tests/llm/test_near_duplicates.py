"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pandas as pd
import pytest
from pyspark.sql import functions as F

from checkpost.llm import near_duplicates
from checkpost.llm.near_duplicates import near_duplicate_groups
from corpus_pipeline import keep_one_of_each_group


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def plain_groups(rows):
    sets = {i: shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) and sets[b]:
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {(i, len(sets[i]), label[i]) for i in sets}


def made_texts():
    """Texts made up for the test: copies with few and many edits, around and across the limit."""
    draw = random.Random(5)
    vocabulary = [f"W{i}é" for i in range(400)]
    common = draw.choices(vocabulary, k=40)
    texts = [None, "", " \n\t", "one", "ONE", "one two three four", "x " * 3000, "a b c d e", "a  b c d e"]
    for _ in range(12):
        base = draw.choices(vocabulary, k=draw.choice([6, 30, 120, 200]))
        for _ in range(draw.choice([1, 2, 9, 40])):
            edited = list(base)
            for _ in range(draw.randint(0, max(1, len(base) // 40))):
                edited[draw.randrange(len(edited))] = draw.choice(vocabulary)
            texts.append(draw.choice([" ", "\n", "  "]).join(edited + common * draw.randint(0, 1)))
    draw.shuffle(texts)
    return list(enumerate(texts, 100))


@pytest.mark.parametrize("many, block", [(32, 200_000), (3, 400)])
def test_same_as_all_pairs(spark, monkeypatch, many, block):
    monkeypatch.setattr(near_duplicates, "MANY", many)
    monkeypatch.setattr(near_duplicates, "BLOCK", block)
    rows = made_texts()
    docs = spark.createDataFrame([(i, t, i) for i, t in rows], "doc_id long, text string, node long").repartition(3)
    got = {tuple(r) for r in near_duplicate_groups(docs).collect()}
    assert got == plain_groups(rows)


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_batches_make_no_difference():
    draw = random.Random(2)
    rows = pd.DataFrame(sorted((draw.choice([1, 2, 2, 3, 4]), draw.randint(1, 300), 10, 1) for _ in range(400)), columns=["shingle", "node", "n", "need"])

    def groups(size):
        label = {n: n for n in rows["node"]}
        for part in near_duplicates.match_prefixes(iter([rows.iloc[k : k + size] for k in range(0, len(rows), size)]), 0.8):
            for a, b in zip(part["a"], part["b"]):
                low, high = sorted((label[a], label[b]))
                label = {k: low if v == high else v for k, v in label.items()}
        return label

    assert groups(400) == groups(90) == groups(7)


def test_rows_that_share_an_id(spark):
    """Made-up texts: two of them have the same id, each with a near copy elsewhere."""
    one, two, alone = (" ".join(f"{c}{i}" for i in range(100)) for c in "abc")
    rows = [(5, one), (5, two), (7, one + " more"), (3, two + " more"), (7, alone)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates.groups_by_text(docs).join(docs.select("text", F.xxhash64("text").alias("text_hash")), "text_hash").collect()
    assert {r.text: r.component_id for r in got} == {one: 5, one + " more": 5, two: 3, two + " more": 3, alone: 7}
    kept = keep_one_of_each_group(spark, docs, "").collect()
    assert sorted(tuple(r) for r in kept) == sorted([(5, one), (3, two + " more"), (7, alone)])


def test_most_frequent_within_the_limit(spark):
    counted = spark.range(1, 1001).select(F.col("id").alias("shingle"), (F.lit(1000) / F.col("id")).cast("long").alias("times"))
    for limit in (0, 5, 100, 1000):
        got = near_duplicates.most_frequent(counted, limit)
        assert sorted(got["shingle"]) == list(range(1, len(got) + 1))
        assert 0.8 * limit - 2 < len(got) <= limit


def test_a_long_chain_is_compared_link_by_link(spark, monkeypatch):
    """Sets that only a chain of candidates connects aren't all compared with each other; small components are."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 100)
    chain = [(k + 1, k) for k in range(300)]
    placed = [(k, 0, 10, k, k) for k in range(301)] + [(k, 500, 10, k, k) for k in (500, 501, 502)]
    candidates = spark.createDataFrame([*chain, (501, 500), (502, 501)], "a long, b long")
    parts: dict[int, set[int]] = {}
    for row in near_duplicates.compared_sets(spark.createDataFrame(placed, "node long, root long, n long, id long, text_hash long"), candidates).collect():
        parts.setdefault(row.part, set()).add(row.node)
    assert parts == {b: {a, b} for a, b in chain} | {500: {500, 501, 502}}


def test_only_compared_texts_are_shuffled(spark, monkeypatch):
    """Also where those to compare are too many to be sent around with all their columns. The texts are made up."""
    monkeypatch.setattr(near_duplicates, "SMALL_ROWS", 10)
    own = spark.range(1000).select("id", F.concat(F.lit("text "), "id").alias("text")).withColumn("text_hash", F.xxhash64("text")).checkpoint()
    wanted = own.where("id % 10 = 0").select("id", "text_hash", F.explode(F.array(F.lit(1), F.lit(2))).alias("part")).checkpoint()
    texts = near_duplicates.texts_of(own, wanted)
    assert sorted((r.part, r.text) for r in texts.collect()) == sorted((k, f"text {i}") for i in range(0, 1000, 10) for k in (1, 2))
    plan = texts._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin [text_hash" in plan and "LeftSemi" in plan
