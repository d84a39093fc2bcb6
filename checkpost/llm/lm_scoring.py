"""Scoring texts with a maximum-entropy language model.

A word's probability has two factors: that of its class after the words before
it, and that of the word within its class. The class comes from a softmax over the
weights of its contexts: the word before, the classes of the two words before, and
those of the two words that a skip over the last one leaves. Every word seen in
training has weights of its own, one for each class that followed it. Within a class, and for
the plain model to compare with, words have their smoothed counts over all
training texts.

Weights lie in rows by the hash of their context. The rows are dealt out in ranges
of hashes, the texts in chunks. A chunk is sent the rows of its own contexts only,
and returns what its texts add to their gradient, so no task holds all of them.

Frequent words are known to every task. Counts of all others are joined to the
texts that have them, so the model has no limit on its vocabulary.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkpost.llm.words import VALUES, mixed, steps, word_hashes

#: Words whose counts every task holds.
FREQUENT = 100_000
#: Classes: the most frequent words have one each, others share one by their last byte.
OWN, SHARED = 8, 40
CLASSES = OWN + SHARED
#: A context's row has a weight for each class right after it, then one for each class after a skipped word.
WIDTH = 2 * CLASSES
#: Contexts that this many weights are known of are held with all of them, others with those alone.
FULL = 12
#: Gradient steps, each over all training texts, and their size.
ROUNDS, RATE = 1, 1.0
#: Bytes of text in a chunk, and chunks for each range of weights.
CHUNK, RANGE = 12_000_000, 3
#: Words that are scored at once, so that their odds stay in the processor's cache.
BLOCK = 8_192
END = np.uint64(0x1D8AF0E63C5B9247)
#: The bits of a context's hash that are kept: 48, so that differences between sorted ones pack into four bytes.
CONTEXT = np.uint64(0xFFFFFFFFFFFF0000)
#: The contexts made of two words' classes, where CLASSES stands for what is before a text.
PAIRS = mixed(np.arange((CLASSES + 1) ** 2, dtype=np.uint64) + np.uint64(1)) & CONTEXT


def tokens_of(run: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts' words, each text with one end: hashes, the shared class by last byte, and where each text begins."""
    words, bounds = word_hashes(run)
    data = np.frombuffer(b"\n".join([*run, b""]), np.uint8)
    inside = VALUES[data] != 0
    last = data[np.flatnonzero(inside & ~np.r_[inside[1:], False])]
    last = np.where((last >= 65) & (last < 91), last + 32, last)
    at = bounds[1:]
    return np.insert(words, at, END), OWN + np.insert(last.astype(np.int64) % SHARED, at, 0), bounds[:-1] + np.arange(len(run))


def find(rising: np.ndarray, values: np.ndarray) -> np.ndarray:
    """`np.searchsorted` for values that repeat a lot: each is looked up once."""
    codes, own = pd.factorize(values)
    return np.searchsorted(rising, own)[codes]


def contexts_in(runs: list[np.ndarray]) -> np.ndarray:
    """All contexts that texts with these tokens can have."""
    return np.sort(pd.unique(np.concatenate([PAIRS, np.zeros(1, np.uint64), *(pd.unique(tokens & CONTEXT) for tokens in runs)])))


def places_of(contexts: np.ndarray, tokens: np.ndarray, classes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Where in `contexts` each token has the word before it, the last two classes, and the two before a skipped word."""
    place = np.arange(len(tokens)) - np.repeat(starts, np.diff(np.r_[starts, len(tokens)]))

    def back(values: np.ndarray, steps: int, none: int) -> np.ndarray:
        moved = np.full_like(values, none)
        moved[steps:] = values[:-steps]
        moved[place < steps] = none
        return moved

    known = find(contexts, tokens & CONTEXT)
    one, two, three = (back(classes, k, CLASSES) for k in (1, 2, 3))
    pairs = np.searchsorted(contexts, PAIRS)
    return np.stack([back(known, 1, 0), pairs[one * (CLASSES + 1) + two], pairs[two * (CLASSES + 1) + three]])


class Vocabulary:
    """Counts and classes of the frequent words."""

    def __init__(self, words: np.ndarray, counts: np.ndarray):
        """Both by falling count."""
        order = np.argsort(words)
        self.words, self.counts = words[order], counts[order]
        self.classes = np.where(order < OWN, order, -1)

    def look_up(self, tokens: np.ndarray, shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Count of each token (-1 if it isn't frequent) and its class."""
        if not len(self.words):
            return np.full(len(tokens), -1), shared
        at = np.minimum(find(self.words, tokens), len(self.words) - 1)
        known = self.words[at] == tokens
        classes = np.where(known, self.classes[at], -1)
        return np.where(known, self.counts[at], -1), np.where(classes >= 0, classes, shared)


#: The half of its row that each of the three contexts uses.
HALVES = (0, 0, 1)


@dataclass
class Weights:
    """Of sorted contexts, the known columns of each one's row and their weights, one context after the other."""

    contexts: np.ndarray
    sizes: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __post_init__(self):
        self.begins = np.cumsum(self.sizes, dtype=np.int64) - self.sizes
        full = self.sizes >= FULL
        # contexts without a full row share the last one, which stays zero
        # numbers of two bytes, where they are enough, sort several times faster
        self.row = np.where(full, np.cumsum(full) - 1, full.sum()).astype(np.min_scalar_type(full.sum()))
        self.few = ~full & (self.sizes > 0)
        self.owner = np.repeat(np.arange(len(self.sizes)), self.sizes)
        self.in_full = full[self.owner]
        self.rows = np.zeros((full.sum() + 1, 2, CLASSES), np.float32)
        self.rows.reshape(-1, WIDTH)[self.row[self.owner[self.in_full]], self.columns[self.in_full]] = self.values[self.in_full]

    def single(self, at: np.ndarray, half: int) -> tuple[np.ndarray, np.ndarray]:
        """Weights outside of full rows that tokens with these contexts use: the token's number and the weight's."""
        token = np.flatnonzero(self.few[at])
        sizes = self.sizes[at[token]].astype(np.int64)
        shift = self.begins[at[token]] - (np.cumsum(sizes) - sizes)
        entry = np.repeat(shift, sizes) + np.arange(sizes.sum())
        used = self.columns[entry] // CLASSES == half
        return np.repeat(token, sizes)[used], entry[used]


def class_odds(places: np.ndarray, weights: Weights, bias: np.ndarray) -> tuple[np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Each class's probability at each token, and the weights outside of full rows that were used (see `Weights.single`)."""
    odds = np.tile(bias, (places.shape[1], 1))
    singles = [weights.single(at, half) for at, half in zip(places, HALVES)]
    for at, half, (token, entry) in zip(places, HALVES, singles):
        odds += weights.rows[weights.row[at], half]
        odds[token, weights.columns[entry] % CLASSES] += weights.values[entry]
    np.exp(odds, out=odds)
    odds /= odds.sum(axis=1, keepdims=True)
    return odds, singles


def blocks(places: np.ndarray) -> Iterator[np.ndarray]:
    for begin in range(0, places.shape[1], BLOCK):
        yield places[:, begin : begin + BLOCK]


class Expected:
    """Adds up how often the model expects each class after each context."""

    def __init__(self, weights: Weights):
        self.weights = weights
        self.rows = np.zeros(weights.rows.shape)
        self.singles = np.zeros(len(weights.values))

    def add(self, places: np.ndarray, odds: np.ndarray, singles: list[tuple[np.ndarray, np.ndarray]]) -> None:
        for at, half, (token, entry) in zip(places, HALVES, singles):
            row = self.weights.row[at]
            order = np.argsort(row, kind="stable")
            row = row[order]
            begins = np.flatnonzero(np.r_[True, row[1:] != row[:-1]])
            self.rows[row[begins], half] += np.add.reduceat(odds[order], begins, axis=0)
            # adding is several times faster where both sides have the same type
            np.add.at(self.singles, entry, odds[token, self.weights.columns[entry] % CLASSES].astype(float))

    def total(self) -> np.ndarray:
        own = self.weights
        full = self.rows.reshape(-1, WIDTH)[own.row[own.owner], own.columns]
        return np.where(own.in_full, full, self.singles)


def small_runs(texts: list[str | None]) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    for first, run in steps(texts):
        yield first, *tokens_of(run)


def pack(values: np.ndarray) -> bytes:
    """Compressed, with the first bytes of all values before their second ones."""
    return zlib.compress(values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1)


def unpack(packed: bytes, kind: type) -> np.ndarray:
    data = np.frombuffer(zlib.decompress(packed), np.uint8)
    return np.ascontiguousarray(data.reshape(np.dtype(kind).itemsize, -1).T).reshape(-1).view(kind)


def pack_sorted(values: np.ndarray) -> bytes:
    return pack(np.diff(values, prepend=values.dtype.type(0)))


def unpack_sorted(packed: bytes, kind: type) -> np.ndarray:
    return np.cumsum(unpack(packed, kind), dtype=kind)


def in_steps(weights: np.ndarray) -> np.ndarray:
    """Weights as bytes, in steps of a sixteenth."""
    return np.clip(np.rint(weights * 16), -127, 127).astype(np.int8)


def pack_log(sums: np.ndarray) -> bytes:
    """Sums of one byte each, right to about a twentieth; those under a hundredth are 0."""
    return pack(np.clip(np.rint(np.log(np.maximum(sums, 1e-9) * 100) * 10), 0, 255).astype(np.uint8))


def unpack_log(packed: bytes) -> np.ndarray:
    steps = unpack(packed, np.uint8)
    return np.where(steps > 0, np.exp(steps / 10) / 100, 0)


def shard_bounds(contexts: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard's range of hashes begins in sorted contexts, and the end."""
    edges = np.array([(k << 64) // shards for k in range(shards)], np.uint64)
    return np.r_[np.searchsorted(contexts, edges), len(contexts)]


def received(texts: pd.DataFrame, replies: pd.DataFrame) -> Weights:
    """The weights that all shards sent for the contexts of a chunk's texts."""
    replies = replies.sort_values("shard")
    sizes, columns, steps = (np.concatenate([unpack(x, t) for x in replies[c]]) for c, t in (("sizes", np.uint8), ("columns", np.uint8), ("weights", np.int8)))
    return Weights(contexts_in([tokens for _, tokens, _, _ in small_runs(texts["text"].tolist())]), sizes, columns, steps / np.float32(16))


def train(texts: DataFrame, shards: int, vocabulary: Vocabulary, bias: np.ndarray) -> DataFrame:
    """The weights for each chunk's contexts, from rows with `chunk`, `learn` and `text`: see `received`.

    Weights start from how often a class followed a context, against how often it
    does overall. Every round then sums the gradient over all training texts, which
    is how much more often a class followed a context than the model expects, and
    moves each weight along it, the less the more often its context occurs.
    """
    share = np.tile(np.exp(bias) / np.exp(bias).sum(), 2)

    def count(chunk: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        """For each shard, the chunk's contexts and how often which class follows them where the model learns."""
        contexts = contexts_in([tokens for _, tokens, _, _ in small_runs(rows["text"].tolist())])
        keys = [np.zeros(0, np.int64)]
        for _, tokens, shared, starts in small_runs(rows["text"][rows["learn"]].tolist()):
            classes = vocabulary.look_up(tokens, shared)[1]
            keys += [at * WIDTH + half * CLASSES + classes for at, half in zip(places_of(contexts, tokens, classes, starts), HALVES)]
        keys, times = np.unique(np.concatenate(keys), return_counts=True)
        bounds = shard_bounds(contexts, shards)
        cuts = np.searchsorted(keys, bounds * WIDTH)
        parts = [(slice(*bounds[k : k + 2]), slice(*cuts[k : k + 2]), bounds[k]) for k in range(shards)]
        return pd.DataFrame(
            {
                "chunk": chunk[0],
                "shard": range(shards),
                "contexts": [pack_sorted(contexts[c]) for c, _, _ in parts],
                "keys": [pack_sorted(keys[e] - b * WIDTH) for _, e, b in parts],
                "times": [pack(times[e].astype(np.uint32)) for _, e, _ in parts],
            }
        )

    def weigh(rows: pd.DataFrame, sums: pd.DataFrame | None = None) -> pd.DataFrame:
        """A shard's first weights, moved along the gradient that `sums` gives, for each chunk those of its contexts."""
        asked = [unpack_sorted(x, np.uint64) for x in rows["contexts"]]
        contexts = np.unique(np.concatenate(asked))
        at = [np.searchsorted(contexts, x) for x in asked]
        keys = [unpack_sorted(k, np.int64) for k in rows["keys"]]
        keys = np.concatenate([a[k // WIDTH] * WIDTH + k % WIDTH for a, k in zip(at, keys)])
        keys, where = np.unique(keys, return_inverse=True)
        times = np.bincount(where, np.concatenate([unpack(x, np.uint32) for x in rows["times"]]), len(keys))
        owner, columns = keys // WIDTH, (keys % WIDTH).astype(np.uint8)
        sizes = np.bincount(owner, minlength=len(contexts))
        expected = np.bincount(keys // CLASSES, times, 2 * len(contexts))[keys // CLASSES] * share[columns]
        values = np.log((times + 1) / (expected + 1)) / len(HALVES)
        begins = np.cumsum(sizes) - sizes

        def weights_of(contexts: np.ndarray) -> np.ndarray:
            """Where these contexts' weights are. All chunks' places together would take much memory."""
            own = sizes[contexts]
            return np.repeat(begins[contexts] - (np.cumsum(own) - own), own) + np.arange(own.sum())

        of_chunk = dict(zip(rows["chunk"], at))
        for _, turn in [] if sums is None else sums.groupby("turn"):
            expected = np.zeros(len(keys))
            for chunk, own in zip(turn["chunk"], turn["sums"]):
                expected[weights_of(of_chunk[chunk])] += unpack_log(own)
            values += RATE * (times - expected) / (np.maximum(times, expected) + 1)
        values = in_steps(values)
        packed = [[pack(sizes[a].astype(np.uint8)), *(pack(v[weights_of(a)]) for v in (columns, values))] for a in at]
        replies = pd.DataFrame(packed, columns=["sizes", "columns", "weights"])
        return replies.assign(chunk=rows["chunk"].to_numpy(), shard=rows["shard"].to_numpy())[["chunk", "shard", "sizes", "columns", "weights"]]

    def expect(chunk: tuple, rows: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        """For each shard, how often the model expects each class after the chunk's contexts."""
        weights = received(rows, replies)
        expected = Expected(weights)
        for _, tokens, shared, starts in small_runs(rows["text"][rows["learn"]].tolist()):
            classes = vocabulary.look_up(tokens, shared)[1]
            for places in blocks(places_of(weights.contexts, tokens, classes, starts)):
                expected.add(places, *class_odds(places, weights, bias))
        total = expected.total()
        ends = np.r_[weights.begins, len(total)][shard_bounds(weights.contexts, shards)]
        sums = [pack_log(total[a:b]) for a, b in zip(ends[:-1], ends[1:])]
        return pd.DataFrame({"chunk": chunk[0], "shard": range(shards), "sums": sums})

    def expect_in(turn: int) -> Callable[[tuple, pd.DataFrame, pd.DataFrame], pd.DataFrame]:
        return lambda chunk, rows, replies: expect(chunk, rows, replies).assign(turn=turn)

    # each round reads the same shuffled texts and counts, so Spark writes them once
    counted = texts.groupBy("chunk").applyInPandas(count, "chunk long, shard long, contexts binary, keys binary, times binary")
    reply = "chunk long, shard long, sizes binary, columns binary, weights binary"
    replies, sums = counted.groupBy("shard").applyInPandas(lambda rows: weigh(rows), reply), None
    for turn in range(ROUNDS):
        new = texts.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInPandas(expect_in(turn), "chunk long, shard long, sums binary, turn int")
        sums = new if sums is None else sums.unionByName(new)
        replies = counted.groupBy("shard").cogroup(sums.groupBy("shard")).applyInPandas(lambda rows, sums: weigh(rows, sums), reply)
    return replies


def score_texts(docs: DataFrame, learn: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """A row for every row of `docs`: id, `learn`, `n_tokens`, `n_known`, `train_tokens`, `base_score`, `score`.

    learn: a boolean column; the model learns from rows where it is true.
    Tokens are what spaces and control characters from tab to return separate,
    A-Z taken as a-z, and one end for each text. Null texts count as empty.
    n_known counts tokens that occur in training. base_score is the log10
    probability under smoothed counts alone, score that of the model. Rows that
    are equal in id and text are scored once and returned as often.
    """
    own = docs.select(F.col(doc_id).alias("id"), F.col(learn).alias("learn"), F.coalesce(text, F.lit("")).alias("text"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = [(tokens, shared) for _, tokens, shared, _ in small_runs(batch["text"].tolist())]
            if parts:
                tokens, shared = (np.concatenate(x) for x in zip(*parts))
                words, first, times = np.unique(tokens, return_index=True, return_counts=True)
                yield pd.DataFrame({"word": words.view(np.int64), "shared": shared[first], "times": times})

    counts = (
        own.where("learn")
        .select("text")
        .mapInPandas(count, "word long, shared int, times long")
        .groupBy("word", "shared")
        .agg(F.sum("times").alias("times"))
        .checkpoint()
    )
    # the checkpoint lets a task merge the partitions, not the driver
    top = counts.orderBy(F.desc("times"), "word").limit(FREQUENT).checkpoint().toPandas().sort_values(["times", "word"], ascending=[False, True])
    vocabulary = Vocabulary(top["word"].to_numpy(np.int64).view(np.uint64), top["times"].to_numpy(np.int64))
    by_class = counts.groupBy("shared").agg(F.sum("times").alias("times"), F.count("*").alias("words")).toPandas()
    total, kinds = int(by_class["times"].sum()), int(by_class["words"].sum())
    plain = np.log10(total + 0.5 * (kinds + 1))

    # the mass of each class: its words' smoothed counts, and as much as one unseen word has
    mass = np.full(CLASSES, 0.5)
    mass[by_class["shared"].to_numpy(int)] += by_class["times"].to_numpy() + 0.5 * by_class["words"].to_numpy()
    for rank, (shared, times) in enumerate(zip(top["shared"][:OWN], top["times"][:OWN])):
        mass[shared] -= times + 0.5
        mass[rank] = times + 0.5
    mass[min(len(top), OWN) : OWN] = 1e-9
    bias = np.log(mass / mass.sum()).astype(np.float32)
    size = own.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 0
    chunks = size // CHUNK + 1
    shards = chunks // RANGE + 1
    once = own.select("id", F.xxhash64("text").alias("hash"), "text", "learn")
    texts = once.withColumns({"chunk": F.pmod(F.xxhash64("id", "hash"), F.lit(chunks)), "learn": F.coalesce("learn", F.lit(False))})
    replies = train(texts, shards, vocabulary, bias)

    def score(batch: pd.DataFrame, replies: pd.DataFrame) -> pd.DataFrame:
        """A row for each text, and one for each of its words that isn't frequent."""
        weights = received(batch, replies)

        def parts() -> Iterator[pd.DataFrame]:
            ids, hashes = batch["id"].to_numpy(), batch["hash"].to_numpy()
            for first, tokens, shared, starts in small_runs(batch["text"].tolist()):
                times, classes = vocabulary.look_up(tokens, shared)
                own, begin = np.empty(len(tokens)), 0
                for places in blocks(places_of(weights.contexts, tokens, classes, starts)):
                    end = begin + places.shape[1]
                    own[begin:end] = class_odds(places, weights, bias)[0][np.arange(end - begin), classes[begin:end]]
                    begin = end
                frequent = times >= 0
                words = np.where(frequent, np.log10(np.maximum(times, 0) + 0.5), 0)
                sizes = np.diff(np.r_[starts, len(tokens)])
                rows = slice(first, first + len(starts))
                yield pd.DataFrame(
                    {
                        "id": ids[rows],
                        "hash": hashes[rows],
                        "word": None,
                        "times": sizes,
                        "known": np.add.reduceat(frequent.astype(np.int64), starts),
                        "words": np.add.reduceat(words, starts),
                        "classes": np.add.reduceat(np.log10(own) - np.log10(mass[classes]), starts),
                    }
                )
                text_of = np.repeat(np.arange(first, first + len(starts)), sizes)[~frequent]
                rare = pd.DataFrame({"text": text_of, "word": tokens[~frequent].view(np.int64)}).value_counts(sort=False).reset_index(name="times")
                at = rare["text"].to_numpy(int)
                yield pd.DataFrame({"id": ids[at], "hash": hashes[at], "word": rare["word"], "times": rare["times"], "known": 0, "words": 0.0, "classes": 0.0})

        return pd.concat(parts(), ignore_index=True)

    id_type = own.schema["id"].dataType.simpleString()
    parts = texts.groupBy("chunk").cogroup(replies.groupBy("chunk")).applyInPandas(
        score, f"id {id_type}, hash long, word long, times long, known long, words double, classes double"
    )
    seen = counts.select("word", F.col("times").alias("count"))
    sums = (
        parts.join(seen, "word", "left")
        .groupBy("id", "hash")
        .agg(
            F.count(F.when(F.col("word").isNull(), 1)).alias("copies"),
            F.sum(F.when(F.col("word").isNull(), F.col("times"))).alias("n_tokens"),
            F.sum(F.col("known") + F.when(F.col("count").isNotNull(), F.col("times")).otherwise(0)).alias("n_known"),
            F.sum(
                F.col("words") + F.when(F.col("word").isNotNull(), F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + 0.5)).otherwise(0)
            ).alias("words"),
            F.sum("classes").alias("classes"),
        )
    )
    per_copy = {c: F.col(c) / F.col("copies") for c in ("words", "classes")} | {c: (F.col(c) / F.col("copies")).cast("long") for c in ("n_tokens", "n_known")}
    sums = sums.withColumns(per_copy).withColumnsRenamed({"id": "_id", "hash": "_hash"})
    return (
        once.select("id", "hash", "learn")
        .join(sums, F.col("id").eqNullSafe(F.col("_id")) & (F.col("hash") == F.col("_hash")))
        .select(
            F.col("id").alias(doc_id),
            F.col("learn").alias(learn),
            "n_tokens",
            "n_known",
            F.lit(total).cast("long").alias("train_tokens"),
            (F.col("words") - F.col("n_tokens") * float(plain)).alias("base_score"),
            (F.col("words") + F.col("classes")).alias("score"),
        )
    )
