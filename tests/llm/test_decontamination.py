"""Benchmark passages against a plain search for every window."""

from __future__ import annotations

import random
import re

from checkpost.llm.decontamination import find_passages

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain(docs, items):
    rows = set()
    for number, text in docs:
        own, hit, found = words(text), set(), set()
        for item, item_text in items:
            wanted = words(item_text)
            length = min(13, len(wanted))
            windows = {tuple(wanted[k : k + length]) for k in range(len(wanted) - length + 1)} if wanted else ()
            for k in range(len(own)):
                if tuple(own[k : k + length]) in windows:
                    hit |= set(range(k, k + length))
                    found.add(str(item))
        rows.add((number, len(own), len(hit), tuple(sorted(found)), bool(hit) and 20 * len(hit) >= len(own)))
    return rows


def made_tables():
    """Texts made up for the test: random words with passages of the items put in."""
    rng = random.Random(5)
    say = lambda n: [rng.choice("ab Ab é ß x1 über the of and".split()) + rng.choice(["", "", "z"]) for _ in range(n)]
    items = [(i, " ".join(say(n))) for i, n in enumerate([40, 13, 14, 5, 1, 30])]
    items += [(6, None), (7, ""), (8, "--- !"), (9, items[0][1]), (10, "only-here, twice ONLY here twice")]
    docs = []
    for i in range(60):
        text = say(rng.choice([0, 3, 20, 300]))
        source = (items[rng.choice([0, 1, 2, 5])][1] or "").split()
        at, begin = rng.randint(0, len(text)), rng.randint(0, 12)
        docs.append((i, ", ".join(text[:at] + source[begin : begin + rng.randint(0, 25)] + text[at:]).upper()))
    docs += [(60, None), (61, ""), (62, "..."), (63, "Only here twice only here twice only HERE twice")]
    return docs, items


def test_equals_plain_search(spark):
    docs, items = made_tables()
    df = spark.createDataFrame(docs + docs[:2], "doc_id long, text string").repartition(3)
    found = find_passages(df, spark.createDataFrame(items, "item_id long, text string"))
    got = [(r.doc_id, r.n_words, r.n_hit, tuple(r["items"]), r.contaminated) for r in found.collect()]
    assert len(got) == len(docs) and set(got) == plain(docs, items)


def test_no_items_leave_all_clean(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, None)], "doc_id long, text string")
    found = find_passages(docs, spark.createDataFrame([], "item_id long, text string"))
    assert {(r.doc_id, r.n_words, r.n_hit, r.contaminated) for r in found.collect()} == {(1, 2, 0, False), (2, 0, 0, False)}
