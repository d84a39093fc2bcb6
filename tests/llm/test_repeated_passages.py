"""Repeated passages against a plain search for every 50 bytes."""

from __future__ import annotations

import random
from hashlib import sha256

import pandas as pd

from checkpost.llm.repeated_passages import LENGTH, anchors, find_earlier, remove_repeated


def plain(docs):
    seen, result = set(), set()
    for i, text in sorted(docs, key=lambda d: d[0]):
        raw = (text or "").encode()
        passages = [raw[k : k + LENGTH] for k in range(len(raw) - LENGTH + 1)]
        gone = bytearray(len(raw))
        for k, p in enumerate(passages):
            if p in seen:
                gone[k : k + LENGTH] = b"\1" * LENGTH
        seen |= set(passages)
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        result.add((i, len(raw), sum(gone), spans, sha256(kept).hexdigest()))
    return result


def made_texts():
    """Texts made up for the test: shared passages around the least length, copies and runs of one character."""
    draw = random.Random(8)
    letters = "abcdefgh é"
    shared = ["".join(draw.choices(letters, k=k)) for k in (44, 49, 50, 51, 70, 400)]
    texts = [None, "", "x" * 49, "x" * 50, "x" * 51, "x" * 5000, "ab" * 60]
    for _ in range(80):
        parts = ["".join(draw.choices(letters, k=draw.randint(0, 90))), draw.choice(shared)]
        texts.append("".join(draw.choices(parts, k=draw.randint(1, 4))))
    texts += texts[10:14]
    draw.shuffle(texts)
    return [(3 * i, t) for i, t in enumerate(texts)]


def test_same_as_plain_search(spark):
    docs = made_texts()
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    got = {tuple(r)[:5] for r in remove_repeated(df).collect()}
    assert got == plain(docs)


def test_batches_make_no_difference():
    runs = []
    for i, text in made_texts():
        raw = (text or "").encode()
        runs += [(g, i, a, a + n + LENGTH - 1, raw[a : a + n + LENGTH - 1]) for g, a, n in zip(*(x.tolist() for x in anchors(raw)))]
    rows = pd.DataFrame(sorted(runs), columns=["group", "id", "begin", "end", "bytes"])

    def bytes_of(size):
        parts = [rows.iloc[k : k + size].reset_index(drop=True) for k in range(0, len(rows), size)]
        return {(r.id, k) for found in find_earlier(iter(parts)) for r in found.itertuples() for k in range(r.begin, r.end)}

    assert bytes_of(len(rows)) == bytes_of(3) == bytes_of(1)


def test_empty_table(spark):
    assert remove_repeated(spark.createDataFrame([], "doc_id long, text string")).count() == 0
