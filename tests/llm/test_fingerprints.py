"""Chunks cover a text exactly, move with it, and measure how much of it is elsewhere."""

from __future__ import annotations

import random

import numpy as np

from checkpost.llm.fingerprints import GEAR, LEAST, MOST, cuts, fingerprint, fingerprint_of, gear_hashes, likeness, likeness_of

WORDS = [f"w{i}" for i in range(5000)]


def text(seed: int, words: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=words))


def test_gear_hash_is_the_rolling_one():
    data = np.frombuffer(text(1, 50).encode(), np.uint8)
    h = 0
    for byte, got in zip(data, gear_hashes(data)):
        h = ((h << 1) + int(GEAR[byte])) % 2**32
        assert h == got


def test_chunks_cover_the_text():
    for n in (1, 5, 300, 3000):
        data = np.frombuffer(text(n, n).encode(), np.uint8)
        ends = cuts(data)
        sizes = np.diff([0, *ends])
        assert ends[-1] == len(data)
        assert sizes.max() <= MOST
        assert (sizes[:-1] >= LEAST).all()


def test_likeness():
    a, b = text(2, 600), text(3, 600)
    half = a[: len(a) // 2] + b[: len(a) - len(a) // 2]
    assert likeness_of(fingerprint_of(a), fingerprint_of(a)) == 1
    assert 0.35 < likeness_of(fingerprint_of(a), fingerprint_of(half)) < 0.65
    assert likeness_of(fingerprint_of(a), fingerprint_of("one more line " + a)) > 0.9
    assert likeness_of(fingerprint_of(a), fingerprint_of(b)) < 0.05


def test_columns(spark):
    rows = [(None,), ("",), ("é" * 90_000,), ("a",), ("a",)]
    df = spark.createDataFrame(rows, "text string").withColumn("f", fingerprint("text"))
    got = df.withColumn("same", likeness("f", "f")).collect()
    assert [r.f == "" for r in got] == [True, True, False, False, False]
    assert got[3].f == got[4].f
    assert {r.same for r in got} == {1.0}
    assert df.limit(0).select(likeness("f", "f")).count() == 0
