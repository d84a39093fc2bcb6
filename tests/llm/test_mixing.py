"""Mixed documents against budgets that are shared out step by step."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from checkpost.llm.mixing import mix

WEIGHTS = {"domain": {"web": 0.7, "books": 0.3}, "lang": {"en": 0.6, "de": 0.4, "xx": 0.0}}


def share(budget, rooms, weights):
    """Give by weight, fill up what is full, and give the rest again."""
    goals = dict.fromkeys(rooms, 0.0)
    waiting = {k for k in rooms if rooms[k] > 0 and weights[k] > 0}
    while waiting and budget > 1e-9:
        level = min(min((rooms[k] - goals[k]) / weights[k] for k in waiting), budget / sum(weights[k] for k in waiting))
        for k in waiting:
            goals[k] += level * weights[k]
            budget -= level * weights[k]
        waiting = {k for k in waiting if rooms[k] - goals[k] > 1e-9}
    return goals


def made_rows():
    """Rows made up for the test; one source holds a third of them."""
    rng = random.Random(3)
    rows = []
    for i in range(900):
        domain, lang = rng.choice(["web", "web", "books"]), rng.choice(["en", "de", None])
        source = "big" if i % 3 == 0 else rng.choice(["s1", "s2", None])
        rows.append((i, domain, lang, source, rng.choice([0, 1, 5, 20])))
    return [*rows, (900, "web", "xx", "s1", 7), (901, None, None, None, None)]


def test_sources_get_their_share(spark):
    rows = made_rows()
    df = spark.createDataFrame(rows, "doc_id long, domain string, lang string, source string, size long").repartition(4)
    got = mix(df, ["domain", "lang", "source"], WEIGHTS, F.col("size"), key=["doc_id"]).collect()

    tokens = Counter()
    for _, *path, size in rows:
        tokens[tuple(p or "unknown" for p in path)] += size or 0
    goals = {(): float(sum(tokens.values()))}
    # groups of weight 0 are no room for the ones above them
    tokens = {path: size for path, size in tokens.items() if all(WEIGHTS.get(c, {}).get(v, 1) > 0 for c, v in zip(("domain", "lang", "source"), path))}
    for depth, level in enumerate(["domain", "lang", "source"]):
        rooms = defaultdict(lambda: defaultdict(float))
        for path, size in tokens.items():
            rooms[path[:depth]][path[: depth + 1]] += 2 * size
        weight = {k: WEIGHTS.get(level, {}).get(k[-1], 1.0) for group in rooms.values() for k in group}
        goals = {k: g for parent in rooms for k, g in share(goals.get(parent, 0), rooms[parent], weight).items()}

    taken, read = Counter(), defaultdict(set)
    for r in got:
        path = tuple(p or "unknown" for p in (r.domain, r.lang, r.source))
        taken[path] += r.size
        assert r.doc_id not in read[path, r.epoch]
        read[path, r.epoch].add(r.doc_id)
    for path, goal in goals.items():
        assert goal - 20 < taken[path] <= goal + 1e-6, path
        assert read[path, 2] <= read[path, 1]
    assert {r.epoch for r in got} <= {1, 2}


def test_what_is_left_out_goes_to_the_siblings(spark):
    rows = [(i, "a", "no", 10) for i in range(90)] + [(100 + i, "a", "yes", 10) for i in range(5)] + [(200 + i, "b", "yes", 10) for i in range(95)]
    df = spark.createDataFrame(rows, "doc_id long, domain string, lang string, size long")
    got = mix(df, ["domain", "lang"], {"lang": {"no": 0.0}}, F.col("size"), key=["doc_id"])
    assert {r[0]: r[1] for r in got.groupBy("domain").agg(F.sum("size")).collect()} == {"a": 100, "b": 1800}


def test_empty_table(spark):
    df = spark.createDataFrame([], "doc_id long, source string, size long")
    assert mix(df, ["source"], {}, F.col("size"), key=["doc_id"]).count() == 0


def test_columns_of_any_name(spark):
    names = ["doc_id", "source", "whole", "last_piece", "last_place", "place", "row", "stop", "tokens"]
    df = spark.createDataFrame([(i, "s", *[7] * 7) for i in range(5)], "doc_id long, source string, " + ", ".join(f"{n} long" for n in names[2:]))
    got = mix(df, ["source"], {}, F.col("tokens"), key=["doc_id"], budget_share=2.0)
    assert got.columns == [*names, "epoch"]
    assert sorted(tuple(r) for r in got.collect()) == [(i, "s", *[7] * 7, k) for i in range(5) for k in (1, 2)]
