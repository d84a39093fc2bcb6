"""Scores are probabilities, exact for the plain model, and better with context."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from checkpost.llm import lm_scoring
from checkpost.llm.lm_scoring import score_texts


def tokens(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), None]


def made_texts():
    """Texts made up for the test: two vocabularies that never mix."""
    draw = random.Random(4)
    kinds = [[f"{c}{i}" for i in range(60)] for c in "aB"]
    texts = [" ".join(draw.choices(draw.choice(kinds), k=draw.randint(1, 80))) for _ in range(400)]
    return [*texts, None, "", " \n", "new words only", "é " * 20_000, texts[0]]


def test_same_as_plain_counts_and_better(spark, monkeypatch):
    monkeypatch.setattr(lm_scoring, "FREQUENT", 40)
    rows = [(i if i else None, t, i % 5 != 1) for i, t in enumerate(made_texts())]
    rows.append(rows[7])
    got = score_texts(spark.createDataFrame(rows, "doc_id long, text string, learn boolean"), learn="learn").collect()
    assert len(got) == len(rows)
    counts = Counter(w for _, t, learn in rows if learn for w in tokens(t))
    total, kinds = sum(counts.values()), len(counts)
    by_id = {i: tokens(t) for i, t, _ in rows}
    held = [0.0, 0.0]
    for r in got:
        own = by_id[r.doc_id]
        plain = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (kinds + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, plain, rel_tol=1e-9)
        if not r.learn:
            held = [held[0] + r.base_score, held[1] + r.score]
    assert held[1] > held[0] * 0.95


def made_weights(draw, contexts: np.ndarray) -> lm_scoring.Weights:
    """Random weights for a random part of each context's row, few or many."""
    known = draw.random((len(contexts), lm_scoring.WIDTH)) < draw.choice([0.02, 0.5], len(contexts))[:, None]
    columns = np.nonzero(known)[1].astype(np.uint8)
    return lm_scoring.Weights(contexts, known.sum(axis=1), columns, draw.normal(size=len(columns)).astype(np.float32))


def test_odds_and_gradient_equal_plain_sums():
    draw = np.random.default_rng(1)
    found, shared, starts = lm_scoring.tokens_of([b"a b c a b", b"", b"d a"])
    assert starts.tolist() == [0, 6, 7]
    contexts = lm_scoring.contexts_in([found])
    weights = made_weights(draw, contexts)
    places = lm_scoring.places_of(contexts, found, shared, starts)
    bias = draw.normal(size=lm_scoring.CLASSES).astype(np.float32)
    odds, singles = lm_scoring.class_odds(places, weights, bias)

    full = np.zeros((len(contexts), 2, lm_scoring.CLASSES))
    full.reshape(len(contexts), -1)[weights.owner, weights.columns] = weights.values
    none = lm_scoring.CLASSES
    expected = np.zeros_like(full)
    for i, text in enumerate(np.repeat([0, 1, 2], [6, 1, 3])):
        word, *_ = before = [i - k if i - k >= starts[text] else None for k in (1, 2, 3)]
        one, two, three = (none if k is None else shared[k] for k in before)
        used = (np.uint64(0) if word is None else found[word] & lm_scoring.CONTEXT, 0), (lm_scoring.PAIRS[one * (none + 1) + two], 0)
        used += ((lm_scoring.PAIRS[two * (none + 1) + three], 1),)
        rows = [(np.flatnonzero(contexts == c)[0], half) for c, half in used]
        plain = np.exp(bias + sum(full[r] for r in rows))
        assert np.allclose(odds[i], plain / plain.sum(), atol=1e-5)
        for r in rows:
            expected[r] += odds[i]
    sums = lm_scoring.Expected(weights)
    sums.add(places, odds, singles)
    assert np.allclose(sums.total(), expected.reshape(len(contexts), -1)[weights.owner, weights.columns], atol=1e-5)


def test_rare_contexts_count_in_a_large_corpus(spark, monkeypatch):
    """Made-up pairs of words: each first word always has the same second one, among thousands of others."""
    monkeypatch.setattr(lm_scoring, "CHUNK", 100_000)
    draw = random.Random(8)
    ends = [f"end{c}" for c in "abcdefghijklmnop"]
    pairs = [f"w{i} {draw.choice(ends)}" for i in range(20_000)]
    rows = [(i, p, True) for i, p in enumerate(pairs * 4)] + [(-1 - i, p, False) for i, p in enumerate(pairs[:500])]
    rows += [(-1001 - i, f"{p.split()[0]} {ends[(ends.index(p.split()[1]) + 5) % 16]}", False) for i, p in enumerate(pairs[:500])]
    df = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    got = {r.doc_id: r.score - r.base_score for r in score_texts(df, learn="learn").where("NOT learn").collect()}
    gain = sum(got[-1 - i] - got[-1001 - i] for i in range(500)) / 500
    assert gain > 0.3


def test_empty_table(spark):
    assert score_texts(spark.createDataFrame([], "doc_id long, text string, learn boolean"), learn="learn").count() == 0
