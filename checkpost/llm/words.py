"""Words of many texts at once, as arrays of hashes."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

#: Bytes of text that one step works on, so that its arrays stay in the processor's cache.
STEP = 1 << 19
#: A random odd value for each byte, the same for A-Z and a-z; 0 for spaces and control characters between words.
VALUES = np.random.default_rng(11).integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
VALUES[65:91] = VALUES[97:123]
SPACES = [0x20, *range(0x09, 0x0E)]
VALUES[SPACES] = 0
BASE = 0x9E3779B97F4A7C15


@lru_cache(maxsize=2)
def powers(size: int, base: int) -> np.ndarray:
    steps = np.full(size, base, np.uint64)
    steps[0] = 1
    return np.cumprod(steps)


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of the hashes over all others."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def steps(texts: list[str | None]) -> Iterator[tuple[int, list[bytes]]]:
    """The texts as UTF-8 in runs of about STEP bytes, each with the number of its first text."""
    begin, size, run = 0, 0, []
    for i, text in enumerate(texts):
        raw = (text or "").encode("utf-8", "surrogatepass")
        if run and size + len(raw) > STEP:
            yield begin, run
            begin, size, run = i, 0, []
        run.append(raw)
        size += len(raw) + 1
    if run:
        yield begin, run


def word_hashes(run: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash for each word, A-Z taken as a-z, and for each text where its words begin, with the end after the last."""
    data = np.frombuffer(b"\n".join([*run, b""]), np.uint8)
    values = VALUES[data]
    inside = values != 0
    begins = np.flatnonzero(inside & ~np.r_[False, inside[:-1]])
    size = 1 << max(20, int(len(data)).bit_length())
    sums = np.add.reduceat(values * powers(size, BASE)[: len(data)], begins) if len(begins) else np.zeros(0, np.uint64)
    hashes = mixed(sums * powers(size, pow(BASE, -1, 2**64))[begins])
    ends = np.cumsum([len(raw) + 1 for raw in run])
    return hashes, np.r_[0, np.searchsorted(begins, ends)]


def shingle_sets(texts: list[str | None], width: int = 5) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of `width` words; a shorter text is one run, one without words none."""
    weights = [np.uint64(pow(BASE, k + 1, 2**64) | 1) for k in range(width)]
    for _, run in steps(texts):
        words, bounds = word_hashes(run)
        rows = max(0, len(words) - width + 1)
        shingles = np.zeros(rows, np.uint64)
        for k, weight in enumerate(weights):
            shingles += words[k : k + rows] * weight
        shingles = mixed(shingles)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= width:
                own = np.sort(shingles[a : b - width + 1])
                yield own[np.r_[True, own[1:] != own[:-1]]]
            else:
                whole = sum((int(w) * int(weights[k]) for k, w in enumerate(words[a:b])), b - a) % 2**64
                yield mixed(np.array([whole] * (b > a), np.uint64))
