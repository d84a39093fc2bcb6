"""Language identification with one character model per language.

Each language has an interpolated Kneser-Ney model of the letters in its words:
a letter's probability given the three before it, smoothed with shorter
contexts that count in how many places a letter occurs, not how often. The
models of all languages lie side by side in sorted arrays of letter groups, so
one binary search gives a letter's cost in every language.

The language with the lowest mean cost per letter is the answer. A text is
rejected if it costs clearly more than labelled texts of that language do.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Letters a group has at most: one and its context.
ORDER = 4
UNKNOWN = "und"
#: Characters that one step works on, for speed.
STEP = 200_000

RESULT = "language string, score double, cost double, letters long, rejected boolean"


@lru_cache
def letter_table() -> np.ndarray:
    """For each code point, the code of its lower-case letter; 0 if it isn't a letter."""
    table = np.zeros(0x110000, np.uint16)
    for point in range(0x110000):
        letter = chr(point)
        if letter.isalpha():
            table[point] = ord(letter.lower()[0]) % 65535 + 1
    return table


def letter_groups(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """A group for every letter and every end of a word, and where each text's groups begin.

    A group holds four codes of 16 bits, the last letter in the lowest. Other
    characters end a word; contexts don't reach over it.
    """
    points = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    codes = letter_table()[points]
    kept = np.flatnonzero((codes != 0) | np.r_[False, codes[:-1] != 0])
    groups = codes[kept].astype(np.uint64)
    context = groups
    inside = np.ones(len(groups), bool)
    result = groups.copy()
    for back in range(1, ORDER):
        context = np.r_[np.uint64(0), context[:-1]] if len(context) else context
        inside &= context != 0
        result |= np.where(inside, context, np.uint64(0)) << np.uint64(16 * back)
    return result, np.searchsorted(kept, np.cumsum(lengths) - lengths)


def tail(groups: np.ndarray, letters: int) -> np.ndarray:
    return groups & np.uint64((1 << 16 * letters) - 1)


@dataclass
class Counts:
    """One language's groups of one length: sorted, with their shares of their contexts, and the weight left over for shorter contexts."""

    groups: np.ndarray
    share: np.ndarray
    contexts: np.ndarray
    left: np.ndarray


def look_up(keys: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where `wanted` stand in sorted `keys`, and which are there."""
    at = np.minimum(np.searchsorted(keys, wanted), max(len(keys) - 1, 0))
    return at, (keys[at] == wanted) if len(keys) else np.zeros(len(wanted), bool)


def discounted(groups: np.ndarray, counts: np.ndarray) -> Counts:
    once, twice = (counts == 1).sum(), (counts == 2).sum()
    discount = once / (once + 2 * twice) if once and twice else 0.5
    contexts, at = np.unique(groups >> np.uint64(16), return_inverse=True)
    total, kinds = np.bincount(at, counts), np.bincount(at)
    return Counts(groups, (counts - discount) / total[at], contexts, discount * kinds / total)


def fit_language(groups: np.ndarray, counts: np.ndarray) -> list[Counts]:
    """Models for contexts of no letter up to three, from the counts of sorted whole groups."""
    models = [discounted(groups, counts)]
    for letters in range(ORDER - 1, 0, -1):
        shorter, at = np.unique(tail(groups, letters), return_inverse=True)
        places, times = np.bincount(at), np.bincount(at, counts)
        # nothing stands before the start of a word, so there the counts themselves are kept
        starts = shorter >> np.uint64(16 * (letters - 1)) == 0
        groups, counts = shorter, np.where(starts, times, places).astype(np.float64)
        models.insert(0, discounted(groups, counts))
    return models


class Models:
    """The costs, in bits, of letter groups in every language."""

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        """counts: for each language, its sorted groups and how often each occurs."""
        self.languages = sorted(counts)
        fitted = [fit_language(*counts[name]) for name in self.languages]
        self.alphabet = len(np.unique(np.concatenate([m[0].groups for m in fitted]))) + 1 if fitted else 1
        self.limits = np.full(len(fitted), np.inf)
        self.spread = np.zeros(len(fitted))
        self.groups, self.bits, self.contexts, self.left = [], [], [], []
        for n in range(ORDER):
            groups = np.unique(np.concatenate([m[n].groups for m in fitted])) if fitted else np.zeros(0, np.uint64)
            contexts = np.unique(np.concatenate([m[n].contexts for m in fitted])) if fitted else groups
            bits = np.zeros((len(groups), len(fitted)))
            left = np.zeros((len(contexts), len(fitted)))
            shorter = self.costs(tail(groups, n), n)
            for k, m in enumerate(fitted):
                at, known = look_up(m[n].contexts, contexts)
                left[:, k] = np.where(known, -np.log2(m[n].left[at]), 0)
                at, known = look_up(m[n].groups, groups)
                own = np.where(known, m[n].share[at], 0)
                rest = left[np.searchsorted(contexts, groups >> np.uint64(16)), k]
                bits[:, k] = -np.log2(own + 2.0 ** -(rest + shorter[:, k]))
            self.groups.append(groups)
            self.contexts.append(contexts)
            self.bits.append(bits.astype(np.float32))
            self.left.append(left.astype(np.float32))

    def costs(self, groups: np.ndarray, letters: int = ORDER) -> np.ndarray:
        """A row for each group, a column for each language."""
        if not letters:
            return np.full((len(groups), len(self.languages)), np.log2(self.alphabet), np.float32)
        at, known = look_up(self.groups[letters - 1], groups)
        if known.all():
            return self.bits[letters - 1][at]
        found = np.empty((len(groups), len(self.languages)), np.float32)
        found[known] = self.bits[letters - 1][at[known]]
        rare = groups[~known]
        at, seen = look_up(self.contexts[letters - 1], rare >> np.uint64(16))
        left = np.where(seen[:, None], self.left[letters - 1][at], np.float32(0)) if len(self.contexts[letters - 1]) else 0
        found[~known] = left + self.costs(tail(rare, letters - 1), letters - 1)
        return found

    def judge(self, texts: list[str]) -> pd.DataFrame:
        """A row for each text: see `identify`."""
        parts = []
        begin = size = 0
        for end, text in enumerate([*texts, None]):
            if text is None or size + len(text) > STEP and end > begin:
                parts.append(self._judge(texts[begin:end]))
                begin, size = end, 0
            size += len(text or "")
        return pd.concat(parts, ignore_index=True)

    def _judge(self, texts: list[str]) -> pd.DataFrame:
        groups, starts = letter_groups(texts)
        letters = np.diff(np.r_[starts, len(groups)])
        known = (letters > 0) & bool(self.languages)
        mean = np.zeros((len(texts), max(1, len(self.languages))))
        if known.any():
            mean[known] = np.add.reduceat(self.costs(groups), starts[known], axis=0, dtype=np.float64) / letters[known, None]
        best = mean.argmin(axis=1)
        cost = mean.min(axis=1)
        limit = np.r_[self.limits, np.inf][best] + np.r_[self.spread, 0][best] / np.sqrt(np.maximum(letters, 1))
        return pd.DataFrame(
            {
                "language": np.where(known, np.array([*self.languages, UNKNOWN], object)[best], UNKNOWN),
                "score": np.where(known, 1 / np.exp2(cost[:, None] - mean).sum(axis=1), 0.0),
                "cost": cost,
                "letters": letters,
                "rejected": ~known | (cost > limit),
            }
        )


def count_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for language, texts in batch.groupby("language")["text"]:
            groups, times = np.unique(letter_groups(texts.tolist())[0], return_counts=True)
            yield pd.DataFrame({"language": language, "letters": groups.view(np.int64), "times": times})


def sample_ends(texts: DataFrame, sample_chars: int) -> dict[str, tuple[int, int]]:
    """For each language, the last slot of texts to learn from and the last one of those that set the limit.

    texts: `language`, `slot` and `chars` of each distinct text.
    """
    # a very long text counts as a hundredth of the sample, so it can't stand in for all others
    weight = F.least("chars", F.lit(max(1, sample_chars // 100)))
    slots = texts.groupBy("language", "slot").agg(F.sum(weight).alias("chars")).toPandas().sort_values("slot")
    ends = {}
    for name, own in slots.groupby("language"):
        before = own["chars"].cumsum() - own["chars"]
        bound = min(sample_chars, own["chars"].sum() / 2)
        ends[name] = tuple(int(own["slot"][before < k * bound].max()) for k in (1, 2))
    return ends


def train(labelled: DataFrame, text: str, language: str, sample_chars: int = 1_000_000) -> Models:
    """Fit the models to rows with a language and a text.

    sample_chars: of each language, distinct texts of about so many characters are
    learned from, in the order of a hash of the text; as many more set the limit
    of its costs. So the model's size doesn't follow the table's. A language with
    few texts learns from half of them, and from one at least.
    """
    rows = labelled.select(F.col(text).alias("text"), F.col(language).alias("language")).dropna().where(F.col("text").rlike(r"\p{L}"))
    place = F.xxhash64("text") / 2.0**64 + 0.5
    # slots widen with the place: each is a hundredth of all before it, however small the sample's share is
    rows = rows.withColumn("slot", F.floor(F.log2(F.greatest(place, F.lit(2.0**-50))) * 64))
    distinct = rows.select("language", "slot", F.xxhash64("text").alias("hash"), F.length("text").alias("chars")).distinct()
    ends = sample_ends(distinct, sample_chars)
    if not ends:
        return Models({})
    learned, judged = (F.create_map(*[F.lit(x) for k, v in ends.items() for x in (k, v[n])])[F.col("language")] for n in (0, 1))
    rows = rows.where(F.col("slot") <= judged).withColumn("part", F.when(F.col("slot") <= learned, 0).otherwise(1)).distinct()
    counted = (
        rows.where("part = 0")
        .select("language", "text")
        .mapInPandas(count_groups, "language string, letters long, times long")
        .groupBy("language", "letters")
        .agg(F.sum("times").alias("times"))
        .toPandas()
    )
    counts = {}
    for name, own in counted.groupby("language"):
        groups = own["letters"].to_numpy().view(np.uint64)
        order = np.argsort(groups)
        counts[name] = groups[order], own["times"].to_numpy(np.float64)[order]
    models = Models(counts)
    judged = rows.where("part = 1").withColumn("found", identify(F.col("text"), models)).where("found.language = language")
    costs = judged.groupBy("language").agg(
        F.percentile_approx("found.cost", 0.999).alias("high"), F.stddev_pop(F.expr("found.cost * sqrt(found.letters)")).alias("spread")
    )
    for r in costs.collect():
        k = models.languages.index(r.language)
        # a tenth above nearly all labelled texts, and four deviations more for what chance does in short texts
        models.limits[k], models.spread[k] = r.high * 1.1, 4 * (r.spread or 0)
    return models


def identify(text: Column, models: Models) -> Column:
    """A struct for each text: `language` (`und` if it is null or has no letter), `score` (0 to 1, the
    language's share among all when each is weighed by its mean probability of a letter), `cost` (bits a letter),
    `letters` (with one end for each word) and `rejected`."""

    @pandas_udf(RESULT)
    def judge(texts: pd.Series) -> pd.DataFrame:
        return models.judge(texts.fillna("").tolist())

    return judge(text)
