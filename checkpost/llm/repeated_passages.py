"""Removing passages that an earlier document already has.

A passage is repeated if its bytes also start in a document with a smaller id.
Sorting text positions by what follows them (suffix order) brings equal passages
together; the longest earlier match of a position is then with the previous
smaller position beside it. Only matches of LENGTH bytes or more count, so positions
are compared on so many bytes, and positions equal in them are in the order of ids.

To sort the text in parts, every passage of LENGTH bytes is filed under one of
its own byte groups, the one with the smallest hash. Equal passages have the same
one. Groups that occur in one document only need no sorting at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import BinaryType, LongType, StringType, StructType

from checkpost.llm.words import mixed

#: Bytes of the shortest passage that counts.
LENGTH = 50
#: Bytes of a group: three times eight. Fewer bytes would stand in many documents by chance.
GROUP = 24
#: Bits of the table of groups that several documents have. A wrong hit costs time only.
BITS = 27
#: The table is made in blocks of so many bits, from codes of groups that are longer than a place in the table.
BLOCK_BITS, MORE_BITS = 15, 9
#: Codes that are added to a block before it drops those it has twice.
HELD = 1 << 22
BYTES = np.random.default_rng(31).integers(0, 2**63, 256, dtype=np.uint64)


def anchors(raw: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The passages of a text in runs filed under the same group: hash of the group, first passage, passages."""
    data = np.frombuffer(raw, np.uint8)
    count = len(data) - LENGTH + 1
    if count < 1:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    h = BYTES[data]
    for reach in (1, 2, 4):  # a hash of the eight bytes from each position on
        h = h[: len(h) - reach] * np.uint64(2 * reach + 1) + mixed(h[reach:])
    size = len(data) - GROUP + 1
    h = mixed(mixed(mixed(h[:size]) + h[8 : 8 + size]) + h[GROUP - 8 : GROUP - 8 + size])
    # the smallest hash of all groups in each passage
    reach, span, least = 1, LENGTH - GROUP + 1, h
    while 2 * reach <= span:
        least = np.minimum(least[: len(least) - reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:count], least[span - reach : span - reach + count])
    starts = np.flatnonzero(np.r_[True, least[1:] != least[:-1]])
    return least[starts].view(np.int64), starts, np.diff(np.r_[starts, count])


def encode(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "surrogatepass")


def at_most_twice(codes: np.ndarray) -> np.ndarray:
    codes = np.sort(codes)
    return codes[np.r_[True, True, codes[2:] != codes[:-2]][: len(codes)]]


def list_groups(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The codes of each batch's groups by block, three bytes each; one that several documents have is there twice."""
    width = BLOCK_BITS + MORE_BITS
    edges = np.arange((1 << BITS - BLOCK_BITS) + 1, dtype=np.int64) << width
    for batch in batches:
        own = [np.unique(anchors(encode(t))[0] & ((1 << BITS + MORE_BITS) - 1)) for t in batch["text"]]
        codes = at_most_twice(np.concatenate([np.zeros(0, np.int64), *own]))
        bounds = np.searchsorted(codes, edges)
        low, high = codes.astype(np.uint16), (codes >> 16).astype(np.uint8)
        used = np.flatnonzero(np.diff(bounds))
        places = [low[a:b].tobytes() + high[a:b].tobytes() for a, b in zip(bounds[used].tolist(), bounds[used + 1].tolist())]
        yield pd.DataFrame({"block": used, "places": places})


def bits_of_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The table's bits, from rows sorted by block."""

    def bits(block: int, held: list[np.ndarray]) -> pd.DataFrame:
        codes = np.sort(np.concatenate(held))
        table = np.zeros(1 << BLOCK_BITS, bool)
        table[codes[1:][codes[1:] == codes[:-1]] >> MORE_BITS] = True
        return pd.DataFrame({"block": [block], "bits": [np.packbits(table).tobytes()]})

    open_block, held, added = None, [], 0
    for batch in batches:
        for block, places in zip(batch["block"].tolist(), batch["places"]):
            if block != open_block:
                if held:
                    yield bits(open_block, held)
                open_block, held, added = block, [], 0
            count = len(places) // 3
            high = np.frombuffer(places, np.uint8, count, 2 * count).astype(np.uint32)
            held.append(np.frombuffer(places, np.uint16, count) | high << np.uint32(16))
            added += count
            if added > HELD:
                held, added = [at_most_twice(np.concatenate(held))], 0
    if held:
        yield bits(open_block, held)


def suffix_order(parts: np.ndarray) -> np.ndarray:
    """Sort passages, given as rows of eight-byte numbers; equal ones stay in the order they have.

    Most that are equal in the first two numbers are equal in all, so only the others are compared further.
    """
    order = np.lexsort((parts[:, 1], parts[:, 0]))
    ordered = parts[order]
    same = ordered[1:] == ordered[:-1]
    tied = same[:, :2].all(axis=1)
    run = np.cumsum(np.r_[True, ~tied]) - 1
    unlike = np.zeros(len(order), bool)
    unlike[run[1:][tied & ~same.all(axis=1)]] = True
    place = np.flatnonzero(unlike[run])
    order[place] = order[place][np.lexsort(ordered[place].T[::-1])]
    return order


def find_earlier(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Spans of repeated passages, from runs of passages sorted by group and id. Rows without bytes are spans already.

    A run that an earlier document has as a whole is one span and needs no sorting. Of a group that
    goes on in the next batch, each different passage is kept once, with its first document.
    """
    open_group, old_ids, old_keys = None, np.zeros(0, np.int64), np.zeros((0, LENGTH + 6), np.uint8)
    for batch in batches:
        spans = batch["bytes"].isna()
        yield batch.loc[spans, ["id", "begin", "end"]]
        batch = batch[~spans]
        if not len(batch):
            continue
        groups = batch["group"].to_numpy()
        if groups[0] != open_group:
            old_ids, old_keys = old_ids[:0], old_keys[:0]
        # ids rise within a group, so the first of equal runs has the smallest
        same = pd.factorize(batch["bytes"])[0]
        numbers = batch["id"].to_numpy()
        whole = numbers > numbers[np.unique(same, return_index=True)[1]][same]
        yield batch.loc[whole, ["id", "begin", "end"]]
        batch = batch[~whole]
        groups = batch["group"].to_numpy()
        data = np.frombuffer(b"".join(batch["bytes"]), np.uint8)
        sizes = batch["bytes"].map(len).to_numpy()
        counts = sizes - LENGTH + 1
        row = np.repeat(np.arange(len(batch)), counts)
        inner = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        begin = np.repeat(np.cumsum(sizes) - sizes, counts) + inner
        keys = np.zeros((len(old_ids) + len(row), LENGTH + 6), np.uint8)
        keys[: len(old_ids)] = old_keys
        keys[len(old_ids) :, :LENGTH] = np.lib.stride_tricks.sliding_window_view(data, LENGTH)[begin]
        ids = np.r_[old_ids, batch["id"].to_numpy()[row]]
        parts = keys.view(">u8").astype(np.uint64)
        order = suffix_order(parts)
        first = np.r_[True, (parts[order[1:]] != parts[order[:-1]]).any(axis=1)]
        earlier = np.empty(len(order), np.int64)
        earlier[order] = ids[order][first][np.cumsum(first) - 1]
        repeated = (ids > earlier)[len(old_ids) :]

        # neighbours in one run join to one span
        place = np.flatnonzero(repeated)
        if len(place):
            cut = np.flatnonzero(np.r_[True, (np.diff(place) > 1) | (np.diff(row[place]) > 0)])
            a, b = place[cut], place[np.r_[cut[1:], len(place)] - 1]
            offset = batch["begin"].to_numpy()
            yield pd.DataFrame({"id": ids[len(old_ids) :][a], "begin": offset[row[a]] + inner[a], "end": offset[row[b]] + inner[b] + LENGTH})

        open_group = groups[-1]
        last = np.r_[np.full(len(old_ids), groups[0] == open_group), groups[row] == open_group]
        kept = order[first]
        kept = kept[last[kept]]
        old_ids, old_keys = ids[kept], keys[kept]


CUT = (
    StructType()
    .add("n_bytes", LongType())
    .add("n_removed", LongType())
    .add("n_spans", LongType())
    .add("kept_sha256", StringType())
    .add("kept", BinaryType())
)


@pandas_udf(CUT)
def cut_spans(text: pd.Series, begins: pd.Series, ends: pd.Series) -> pd.DataFrame:
    """What is left of each text without its spans, which may overlap."""
    rows = []
    for t, begin, end in zip(text, begins, ends):
        raw = encode(t)
        kept, at, removed, spans = [], 0, 0, 0
        reached = -1
        for a, b in sorted(zip(begin, end)) if begin is not None else ():
            if a > reached:
                spans += 1
                kept.append(raw[at:a])
            removed += max(0, b - max(a, at))
            at = reached = max(at, b)
        kept = b"".join([*kept, raw[at:]])
        rows.append((len(raw), removed, spans, sha256(kept).hexdigest(), kept))
    return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"])


def remove_repeated(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For every row: id, `n_bytes`, `n_removed`, `n_spans`, `kept_sha256` and `kept`, the UTF-8 bytes that stay.

    Every byte in a passage of LENGTH bytes that also starts in a document with
    a smaller id is removed; passages are those of the input, and never reach from
    one text into another. Null texts are empty. Rows that share an id count as one
    document. Rows with a null id lose nothing and take nothing from others.
    """
    own = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"))
    known = own.where("id IS NOT NULL AND text IS NOT NULL")
    shared = (
        known.mapInPandas(list_groups, "block int, places binary")
        .repartition("block")
        .sortWithinPartitions("block")
        .mapInPandas(bits_of_blocks, "block int, bits binary")
        .toPandas()  # 16 MB at most
    )
    table = np.zeros((1 << BITS - BLOCK_BITS, 1 << BLOCK_BITS - 3), np.uint8)
    for block, bits in zip(shared["block"], shared["bits"]):
        table[block] = np.frombuffer(bits, np.uint8)
    table = table.reshape(-1)

    columns = ["group", "id", "begin", "end"]

    def list_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Runs filed under shared groups. One that a smaller id of the batch has too is only a span, without bytes."""
        for batch in batches:
            batch = batch.sort_values("id")
            first: dict[bytes, int] = {}
            parts, runs = [], []
            for i, t in zip(batch["id"].tolist(), batch["text"]):
                raw = encode(t)
                groups, starts, counts = anchors(raw)
                bit = groups >> MORE_BITS & ((1 << BITS) - 1)
                hits = np.flatnonzero(table[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1)
                if not len(hits):
                    continue
                groups, begins, ends = groups[hits], starts[hits], starts[hits] + counts[hits] + LENGTH - 1
                own = [raw[a:b] for a, b in zip(begins.tolist(), ends.tolist())]
                new = np.array([first.setdefault(run, i) == i for run in own])
                parts.append((groups[new], np.full(new.sum(), i), begins[new], ends[new]))
                runs += compress(own, new)
                begins, ends = begins[~new], ends[~new]
                if len(begins):  # runs that overlap are one span
                    cut = np.flatnonzero(np.r_[True, begins[1:] > ends[:-1]])
                    begins, ends = begins[cut], ends[np.r_[cut[1:], len(ends)] - 1]
                    parts.append((np.full(len(cut), i), np.full(len(cut), i), begins, ends))
                    runs += [None] * len(cut)
                if len(runs) > 50_000:
                    yield pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*parts)))) | {"bytes": runs})
                    parts, runs = [], []
            if runs:
                yield pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*parts)))) | {"bytes": runs})

    spans = (
        known.mapInPandas(list_runs, "group long, id long, begin long, end long, bytes binary")
        .repartition("group")
        .sortWithinPartitions("group", "id")
        .mapInPandas(find_earlier, "id long, begin long, end long")
        .groupBy("id")
        .agg(F.collect_list(F.struct("begin", "end")).alias("spans"))
    )
    found = own.join(spans, "id", "left").withColumn("found", cut_spans("text", F.col("spans.begin"), F.col("spans.end")))
    return found.select(F.col("id").alias(doc_id), "found.*")
