"""Language models: probabilities add up, held-out texts are told apart, odd texts get a defined answer."""

from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from checkpost.llm.language_id import Models, identify, letter_groups, train

#: Syllables of three languages made up for the test.
SYLLABLES = {"aa": "ba ko ri tu na", "bb": "bal kor rint tuz nal", "cc": "ый ко ри éa ça"}


def text(language: str, seed: int, words: int) -> str:
    draw = random.Random(seed)
    own = SYLLABLES[language].split()
    return " ".join("".join(draw.choices(own, k=draw.randint(1, 4))) for _ in range(words)).capitalize()


def test_groups_stay_within_words_and_texts():
    alone = [letter_groups([t])[0].tolist() for t in ("Ab, c", "", "...", "dé")]
    together, starts = letter_groups(["Ab, c", "", "...", "dé"])
    assert together.tolist() == sum(alone, [])
    assert [len(x) for x in alone] == [5, 0, 0, 3]
    assert starts.tolist() == [0, 5, 5, 5]


def test_probabilities_add_up_to_one():
    counts = {k: np.unique(letter_groups([text(k, 1, 500)])[0], return_counts=True) for k in SYLLABLES}
    models = Models({k: (g, n.astype(float)) for k, (g, n) in counts.items()})
    letters = np.unique(np.concatenate([g & np.uint64(0xFFFF) for g, _ in counts.values()]))
    for context in (0, 2, 3 << 16 | 2, int(counts["aa"][0][-1]) >> 16):
        costs = models.costs(np.uint64(context << 16) | letters)
        unseen = 2.0 ** -models.costs(np.array([context << 16 | 65535], np.uint64))
        assert np.allclose((2.0**-costs).sum(axis=0) + unseen[0], 1, atol=1e-4)


def test_held_out_accuracy_and_odd_rows(spark):
    known = [(text(k, i, 40), k) for k in SYLLABLES for i in range(60)] + [(None, "aa"), ("", "bb"), ("kako", None)]
    models = train(spark.createDataFrame(known, "text string, lang string"), "text", "lang")
    new = [(text(k, 1000 + i, 12), k) for k in SYLLABLES for i in range(50)]
    odd = [(None, "und"), ("", "und"), ("12 -- !\n", "und"), ("wqx" * 9000, None)]
    df = spark.createDataFrame(new + odd, "text string, language string").withColumn("found", identify(F.col("text"), models))
    got = df.collect()
    right = [r.found.language == r.language for r in got[:150]]
    assert sum(right) >= 147
    assert not any(r.found.rejected for r in got[:150])
    assert [r.found.language for r in got[150:153]] == ["und"] * 3
    assert all(r.found.rejected for r in got[150:])
    assert all(0 <= r.found.score <= 1 for r in got)


def test_nothing_to_learn_from(spark):
    models = train(spark.createDataFrame([], "text string, lang string"), "text", "lang")
    df = spark.createDataFrame([("abc",)], "text string")
    assert df.select(identify(F.col("text"), models).alias("f")).first().f.language == "und"


def test_every_language_is_learned(spark):
    """Made-up languages of one text each, with letters of their own."""
    known = [(chr(0x4E00 + k) * 30, f"l{k}") for k in range(12)]
    models = train(spark.createDataFrame([*known, ("123", "l3"), ("45", "l4")], "text string, lang string"), "text", "lang")
    assert models.languages == sorted(k for _, k in known)
    df = spark.createDataFrame(known, "text string, lang string").withColumn("found", identify(F.col("text"), models))
    assert all(r.found.language == r.lang and not r.found.rejected for r in df.collect())


def test_copied_and_long_texts_leave_room_for_others(spark):
    """Made-up texts with a letter of their own each, beside one with many copies and one that is very long."""
    others = [(chr(0x4E00 + k) * 30, "aa") for k in range(200)]
    rows = [*others, *[("kako " * 20, "aa")] * 3000, ("riba " * 100_000, "aa")]
    models = train(spark.createDataFrame(rows, "text string, lang string"), "text", "lang", sample_chars=20_000)
    assert (models.groups[0] >= 0x4E00).sum() >= 70
