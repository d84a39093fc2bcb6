"""Toxicity of texts by a factorization machine over hashed terms.

Besides a weight for each term, the machine learns a short vector for each, and
adds the products of the vectors of every two terms that a text has. So an insult
together with a mention of a group can count for more than both do alone, which a
sum of weights can't express. The work for all pairs grows with the number of
terms, not of pairs.

Terms are the first letters of words. Endings then matter little, and languages
that join or inflect words share what is learned about their stems.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Letters of a word that make up its term.
STEM = 4
#: Numbers that terms are hashed to.
BUCKETS = 1 << 17
#: Labelled texts that a machine is fitted on at most.
SAMPLE = 20_000
#: Size of a term's vector, passes over the sample, texts in a step.
FACTORS, PASSES, STEP = 4, 10, 256
#: How far a step moves weights and vectors, and how strongly it draws those of little use to zero.
RATE, VECTOR_RATE, PENALTY = 0.5, 0.025, 3e-4
#: Toxic texts count this often, as they are rare.
TOXIC_WEIGHT = 3


def terms(text: Column) -> Column:
    """The distinct hashed terms of a text; none for null."""
    words = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"(\p{L}+)"), F.lit(1))
    return F.array_distinct(F.transform(words, lambda w: F.pmod(F.xxhash64(F.substring(w, 1, STEM)), F.lit(BUCKETS)).cast("int")))


def joined(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """The terms of all texts in a row, and the number of the text that each belongs to."""
    sizes = [len(r) for r in rows]
    return np.concatenate([np.zeros(0, np.int64), *rows]).astype(np.int64), np.repeat(np.arange(len(rows)), sizes)


@dataclass
class Machine:
    """A weight for all texts, one for each term, and the terms' vectors, one row for each of their numbers."""

    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def log_odds(self, found: np.ndarray, owner: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Each text's log odds of being toxic, and the sum of its terms' vectors."""
        own = self.vectors[:, found]
        sums = np.stack([np.bincount(owner, row, texts) for row in own])
        pairs = (sums**2).sum(axis=0) - np.bincount(owner, (own**2).sum(axis=0), texts)
        return self.bias + np.bincount(owner, self.weights[found], texts) + pairs / 2, sums


def probability(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))


def fit(rows: list[np.ndarray], toxic: np.ndarray) -> Machine:
    """Fit a machine by gradient steps that get smaller for terms seen more often; both labels must occur."""
    random = np.random.default_rng(1)
    share = toxic.mean()
    values = np.vstack([np.zeros((1, BUCKETS)), random.normal(0, 0.001, (FACTORS, BUCKETS))])
    machine = Machine(np.log(share / (1 - share)), values[0], values[1:])
    squares = np.full(values.shape, 1e-8)
    rates = np.array([RATE] + [VECTOR_RATE] * FACTORS)
    for _ in range(PASSES):
        order = random.permutation(len(rows))
        for begin in range(0, len(order), STEP):
            batch = order[begin : begin + STEP]
            found, owner = joined([rows[i] for i in batch])
            odds, sums = machine.log_odds(found, owner, len(batch))
            error = (probability(odds) - toxic[batch]) * np.where(toxic[batch], TOXIC_WEIGHT, 1) / len(batch)
            machine.bias -= RATE * error.sum()
            slopes = [error[owner], *(error[owner] * (sums[:, owner] - machine.vectors[:, found]))]
            for value, square, slope, rate in zip(values, squares, slopes, rates):
                total = np.bincount(found, slope, BUCKETS)
                square += total**2
                step = rate / np.sqrt(square)
                value -= step * total
                value[:] = np.sign(value) * np.maximum(np.abs(value) - step * PENALTY, 0)
    return machine


def train(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", sample: int = SAMPLE) -> Machine:
    """Learn from the texts of `docs` that `labels` marks with 1 (toxic) or 0, joined on `key`.

    At most `sample` labels are used, chosen by a hash of their key; texts with
    the same terms and label count once. Null keys and labels teach nothing.
    Where one of the two labels is missing, every text gets the same score: 0
    without toxic texts, 1 without others, 0.5 without any.
    """
    chosen = labels.select(F.col(key).alias("key"), F.col(label).cast("int").alias("label")).dropna()
    chosen = chosen.orderBy(F.xxhash64("key"), "key", "label").limit(sample)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).join(F.broadcast(chosen), "key")
    known = texts.select(terms(F.col("text")).alias("terms"), "label").dropDuplicates().withColumn("order", F.xxhash64("terms", "label"))

    def fit_all(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("order")
        machine = fit(rows["terms"].tolist(), rows["label"].to_numpy() == 1)
        values = np.vstack([machine.weights[None], machine.vectors]).astype(np.float32)
        return pd.DataFrame({"bias": [machine.bias], "weights": [values.tobytes()]})

    known = known.checkpoint()
    kinds = {r["label"] for r in known.select("label").distinct().collect()}
    if len(kinds) < 2:
        bias = 500.0 * (2 * max(kinds) - 1) if kinds else 0.0
        return Machine(bias, np.zeros(BUCKETS, np.float32), np.zeros((FACTORS, BUCKETS), np.float32))
    fitted = known.groupBy().applyInPandas(fit_all, "bias double, weights binary").first()
    values = np.frombuffer(fitted["weights"], np.float32).reshape(FACTORS + 1, BUCKETS)
    return Machine(fitted["bias"], values[0], values[1:])


def score(text: Column, machine: Machine) -> Column:
    """How likely a text is toxic, from 0 to 1; a text without letters, or null, has what all texts have in common."""

    @F.pandas_udf("double")
    def rate(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            found, owner = joined(batch.tolist())
            yield pd.Series(probability(machine.log_odds(found, owner, len(batch))[0]))

    return rate(terms(text))
