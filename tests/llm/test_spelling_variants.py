"""Spelling groups equal those from comparing every word with every other."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from checkpost.llm import spelling_variants


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def plain_groups(texts: list[str | None]) -> set[tuple]:
    """For texts of lower-case Latin words."""
    counts = {w: n for w, n in Counter(w for t in texts for w in (t or "").split()).items() if len(w) >= 7 and n >= 2}
    near = {w: [x for x in counts if one_apart(w, x)] for w in counts}
    best = {w: min(found, key=lambda x: (-counts[x], x)) for w, found in near.items() if found}
    form = {w: x for w, x in best.items() if counts[x] >= 10 * counts[w]}

    def root(word: str) -> str:
        return root(form[word]) if word in form else word

    return {(w, form.get(w), root(w), n, len(near[w]), counts.get(form.get(w))) for w, n in counts.items()}


def made_up_texts() -> list[str | None]:
    """Made-up words over few letters, each with misspelt copies that are ten or a hundred times as rare."""
    choose = random.Random(7)
    texts: list[str | None] = [None, "", "separate " * 200 + "seperate " * 20 + "seperat " * 2, "ééééééé éééééé " * 3, "a" * 300 + " " + "a" * 301 + " " + "a" * 300 + " " + "a" * 301]
    for _ in range(60):
        word = "".join(choose.choice("abé") for _ in range(choose.randint(7, 9)))
        at = choose.randrange(len(word))
        texts.append(" ".join([word] * choose.choice([2, 20, 200]) + [word[:at] + word[at + 1 :] + "b"] * 2 + [word[:at] + "e" + word[at:]] * 2))
    return texts


@pytest.mark.parametrize("branch_words", [20_000, 40, 4])
def test_matches_comparing_all_words(spark, monkeypatch, branch_words):
    monkeypatch.setattr(spelling_variants, "BRANCH_WORDS", branch_words)
    texts = made_up_texts()
    docs = spark.createDataFrame([(t, 1) for t in texts], "text string, word int")
    rows = [tuple(r) for r in spelling_variants.group_spellings(docs).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_groups(texts)


def test_takes_capitals_as_small_letters_and_splits_at_other_signs(spark):
    docs = spark.createDataFrame([("Letters, LETTERS; ÉTERNEL-éternel 1letters2 ЖЖЖЖЖЖЖЖ ЖЖЖЖЖЖЖЖ",)], "text string")
    counts = {r["word"]: r["n"] for r in spelling_variants.count_words(docs).collect()}
    assert counts == {"letters": 3}


def test_empty_table(spark):
    assert spelling_variants.group_spellings(spark.createDataFrame([], "text string")).collect() == []
