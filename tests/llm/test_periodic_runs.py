"""Runs of repeated words equal those that trying every start and period finds."""

from __future__ import annotations

import random

from checkpost.llm import periodic_runs


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start + period
            while end < len(words) and words[end] == words[end - period]:
                end += 1
            if end - start >= max(6, 4 * period):
                # multiples of a shorter period find the same stretch again
                found.setdefault((start, end - start), period)
            start = max(start + 1, end - period)
    return sorted((start, length, period) for (start, length), period in found.items())


def plain_collapse(text: str | None) -> tuple[int, list[tuple[int, int, int]], str]:
    words = (text or "").split()
    runs = plain_runs(words)
    dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
    return len(words), runs, " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_runs_match_plain_search(spark):
    choose = random.Random(3)
    texts = [None, "", "   ", "a", "a a a a a", "a a a a a a", "x y z " * 5000, "one\ttwo\n" * 9 + "end"]
    for _ in range(400):
        # made-up words, of which a part goes round in circles
        words = [choose.choice("abc") for _ in range(choose.randint(1, 50))]
        start, period = choose.randrange(len(words)), choose.randint(1, 6)
        words = [w if i < start + period else words[start + (i - start) % period] for i, w in enumerate(words)]
        texts.append(" ".join(words))
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    for row in periodic_runs.collapse(docs).collect():
        got = row["periodic"]
        assert (got["n_words"], [tuple(r) for r in got["runs"]], got["collapsed"]) == plain_collapse(row["text"]), row["text"]


def test_keeps_other_columns_and_empty_tables(spark):
    docs = spark.createDataFrame([(1, "go go go go go go", 5), (1, "go go go go go go", 5), (None, None, None)], "runs int, text string, n_words int")
    rows = periodic_runs.collapse(docs).collect()
    assert [r["runs"] for r in rows] == [1, 1, None] and [r["n_words"] for r in rows] == [5, 5, None]
    assert [r["periodic"]["collapsed"] for r in rows] == ["go", "go", ""]
    assert periodic_runs.collapse(docs.limit(0)).collect() == []
