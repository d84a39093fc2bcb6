"""Passages that repeat themselves over and over, such as looping machine output.

A run is a stretch of words whose words a period apart are the same, that can't be
made longer, and that holds its period at least four times.

The search keeps a dictionary of basic factors: for each power of two, a number
for the passage of that many words at every place, the same for equal passages.
A passage of twice the length is a pair of two numbers. Where a passage next
occurs again within its own length, the distance may be a period; places in a row
with the same distance make up one run. Passages that stand in a text only once
are left out of all longer ones, so ordinary text costs only the first few rounds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkpost.llm.words import steps

#: A run has this many words at least, and this many times its period.
LEAST, TIMES = 6, 4
RESULT = "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string"


def next_same(names: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each of the rising `places`, how far on its name comes next; 0 where it doesn't."""
    order = np.argsort(names, kind="stable")
    same = names[order[1:]] == names[order[:-1]]
    found = np.zeros(len(places), np.int64)
    found[order[:-1][same]] = (places[order[1:]] - places[order[:-1]])[same]
    return found


def find_runs(words: np.ndarray, texts: np.ndarray) -> np.ndarray:
    """Start, length and period of every run, by start and period; `words` and `texts` number each word and its text."""
    total, runs = len(words), [np.zeros((0, 3), np.int64)]
    # every place has a name of its own until its passage is known to occur twice
    alone = -1 - np.arange(total)
    names = np.unique(texts * (words.max(initial=0) + 1) + words, return_inverse=True)[1]
    places, size = np.arange(total), 1
    while len(places):
        distance = next_same(names, places)
        # places in a row with the same distance, where that is a period that shorter passages didn't show
        fits = (distance > size // 2) & (distance <= size)
        at, period = places[fits], distance[fits]
        first = np.r_[True, (np.diff(at) != 1) | (np.diff(period) != 0)][: len(at)]
        begin = np.flatnonzero(first)
        start, period = at[begin], period[begin]
        length = np.diff(np.r_[begin, len(at)]) - 1 + size + period
        whole = length >= np.maximum(LEAST, TIMES * period)
        runs.append(np.stack([start, length, period], axis=1)[whole])
        # keep the passages that occur again or before, and pair each with the one right after it
        repeated = distance > 0
        repeated[np.isin(names, names[repeated])] = True
        named = alone.copy()
        named[places[repeated]] = names[repeated]
        places = places[repeated]
        places = places[places + size < total]
        places = places[named[places + size] >= 0]
        names = np.unique(named[places] * total + named[places + size], return_inverse=True)[1]
        size *= 2
    found = np.concatenate(runs)
    return found[np.lexsort((found[:, 2], found[:, 0]))]


def collapse_texts(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, str]]:
    """Each text's number of words, its runs, and its words without the repeats."""
    for _, run in steps(texts):
        split = [raw.split() for raw in run]
        sizes = np.array([len(words) for words in split])
        starts = np.cumsum(sizes) - sizes
        flat = np.empty(sizes.sum(), object)
        flat[:] = [word for words in split for word in words]
        runs = find_runs(pd.factorize(flat)[0].astype(np.int64), np.repeat(np.arange(len(split)), sizes))
        change = np.zeros(len(flat) + 1, np.int64)
        np.add.at(change, runs[:, 0] + runs[:, 2], 1)
        np.add.at(change, runs[:, 0] + runs[:, 1], -1)
        kept = np.cumsum(change[:-1]) == 0
        bounds = np.searchsorted(runs[:, 0], np.r_[starts, len(flat)])
        for i, words in enumerate(split):
            own = runs[bounds[i] : bounds[i + 1]] - [starts[i], 0, 0]
            if len(own):
                words = flat[starts[i] : starts[i] + sizes[i]][kept[starts[i] : starts[i] + sizes[i]]]
            yield int(sizes[i]), own, b" ".join(words).decode("utf-8", "replace")


def collapse(docs: DataFrame, text: str = "text", result: str = "periodic") -> DataFrame:
    """Add `result`: `n_words`, all `runs` by start and period, and `collapsed`, the words without the repeats.

    Words are what spaces and control characters from tab to return separate, and
    count from 0; only words that are the same byte for byte are equal. Of each
    run, `collapsed` keeps the first period; one space joins the words. Null and
    empty texts have no words, no runs and an empty `collapsed`. A text is worked
    on whole, however long it is. A column called `result` is replaced, all others
    stay as they are.
    """

    @F.pandas_udf(RESULT)
    def collapsed(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [
                (n, [dict(zip(("start", "length", "period"), run)) for run in runs.tolist()], rest)
                for n, runs, rest in collapse_texts(batch.tolist())
            ]
            yield pd.DataFrame(rows, columns=["n_words", "runs", "collapsed"])

    return docs.withColumn(result, collapsed(F.col(text)))
