"""Document fingerprints from content-defined chunks.

A gear hash rolls over the UTF-8 bytes of a text. Where its bits fall into a
pattern, a chunk ends; so the cuts depend on the nearby bytes only, and an edit
moves the cuts around it and no others. Cutting is normalised: before a chunk
has its normal length the pattern is harder to meet, after it easier.

A fingerprint is the set of the chunks' digests with their lengths, as text.
The likeness of two fingerprints is the length of the chunks they share by the
length of the smaller one, so a text that is part of another is like it.
"""

from __future__ import annotations

from base64 import b64decode, b64encode
from bisect import bisect_left

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql.functions import arrow_udf, pandas_udf
from pyspark.sql.types import DoubleType, StringType

#: Chunk lengths in bytes: least, normal and most.
LEAST, NORMAL, MOST = 16, 48, 256
#: Bits of the gear hash that must be zero to cut before and after the normal length.
HARD, EASY = np.uint32(0x7E000000), np.uint32(0x70000000)
GEAR = np.random.default_rng(20).integers(0, 2**32, 256, dtype=np.uint32)
#: An entry has a digest of 48 bits and a length of 16.
LENGTH = np.uint64(0xFFFF)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """The gear hash at every byte: of the last 32 bytes, each shifted left by its distance."""
    h = GEAR[data]
    for reach in (1, 2, 4, 8, 16):
        h[reach:] += h[:-reach] << np.uint32(reach)
    return h


def cuts(data: np.ndarray) -> list[int]:
    """Where the chunks end, in order; the last cut is the end of the data."""
    h = gear_hashes(data)
    easy = np.flatnonzero(h & EASY == 0) + 1
    hard = easy[h[easy - 1] & HARD == 0].tolist()
    easy = easy.tolist()
    found, start, end = [], 0, len(data)
    while end - start > LEAST:
        i = bisect_left(hard, start + LEAST)
        if i == len(hard) or (cut := hard[i]) >= start + NORMAL:
            i = bisect_left(easy, start + NORMAL)
            cut = min(easy[i] if i < len(easy) else end, start + MOST, end)
        found.append(cut)
        start = cut
    if start < end:
        found.append(end)
    return found


def fingerprint_of(text: str | None) -> str:
    """The fingerprint of one text; of a null or empty text, the empty string."""
    if not text:
        return ""
    raw = text.encode("utf-8", "surrogatepass")
    ends = cuts(np.frombuffer(raw, np.uint8))
    digest = xxhash.xxh3_64_intdigest
    entries = {digest(raw[a:b]) >> 16 << 16 | b - a for a, b in zip([0, *ends], ends)}
    return b64encode(np.array(sorted(entries), ">u8").tobytes()).decode()


def likeness_of(a: str, b: str) -> float:
    """0 to 1; two empty fingerprints are alike, an empty one is like no other."""
    if a == b:
        return 1.0
    x, y = (np.frombuffer(b64decode(s), ">u8").astype(np.uint64) for s in (a, b))
    if not len(x) or not len(y):
        return 0.0
    shared = np.intersect1d(x, y, assume_unique=True)
    return float((shared & LENGTH).sum() / min((x & LENGTH).sum(), (y & LENGTH).sum()))


@arrow_udf(StringType())
def fingerprint(text: pa.Array) -> pa.Array:
    """Column of fingerprints of whole texts; they are taken from the batch one at a time, as it may be large."""
    return pa.array([fingerprint_of(t.as_py()) for t in text], pa.string())


@pandas_udf(DoubleType())
def likeness(a: pd.Series, b: pd.Series) -> pd.Series:
    """Column of likenesses of two fingerprint columns; null counts as empty."""
    return pd.Series([likeness_of(x or "", y or "") for x, y in zip(a, b)], dtype="float64")
