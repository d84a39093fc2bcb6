"""Groups of near-duplicate texts, by a Jaccard join of their shingle sets.

Two sets that are alike enough share at least as many of their first shingles,
in one order for all sets, as a prefix is longer than the shortest one
that must hold a shared shingle. So a longer prefix asks for more shared
shingles and lets fewer pairs through. Each text takes the prefix that its
shingles' frequency makes cheapest; a pair must meet the lower of its two needs.

1. Equal sets are one node. Frequent shingles are counted over all texts.
2. Shingles of the prefixes are brought together. Those of few nodes give pairs,
   counted over all shingles; those of many tie their nodes to one of them.
3. Nodes that these candidates connect are compared with each other exactly. Where
   they connect very many, each node is compared with its own candidates, and those
   with each other. Comparisons are made in blocks of bounded size.
4. The links found give the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkpost.llm.components import connected_components
from checkpost.llm.words import mixed, shingle_sets
from checkpost.operators.dealing import SMALL_KEYS, send_if_few

#: A shingle of more nodes than this ties them together instead of giving all pairs.
MANY = 64
#: Shingles in a block, about; a longer text is a block of its own size.
BLOCK = 200_000
#: A shingle is counted as frequent where a batch of texts has it so often.
FREQUENT = 2
#: Frequent shingles that the common order knows; the rest count as rare, which costs time only.
KNOWN = 200_000
#: Document ids up to this number are sent to every executor; more are joined by a shuffle.
SMALL_ROWS = 200_000


def node_of(own: np.ndarray) -> int:
    """The number of a set: equal for equal sets."""
    return int(mixed(np.array([np.bitwise_xor.reduce(mixed(own ^ np.uint64(0x5BD1E995))) + np.uint64(len(own))]))[0].astype(np.int64)) if len(own) else 0


def count_sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = list(shingle_sets(batch["text"].tolist()))
        yield pd.DataFrame({"id": batch["id"], "text_hash": batch["text_hash"], "n": [len(s) for s in sets], "node": [node_of(s) for s in sets]})


def count_frequent(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        shingles = np.sort(np.concatenate([np.zeros(0, np.uint64), *shingle_sets(batch["text"].tolist())]))
        starts = np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1]]) if len(shingles) else np.zeros(0, int)
        times = np.diff(np.r_[starts, len(shingles)])
        often = times >= FREQUENT
        yield pd.DataFrame({"shingle": shingles[starts[often]].view(np.int64), "times": times[often]})


def prefix_of(own: np.ndarray, known: np.ndarray, times: np.ndarray, similarity: float) -> tuple[np.ndarray, int]:
    """The first shingles of a set, rare ones before frequent ones, and how many of them a partner must share."""
    n = len(own)
    often = np.zeros(n, np.int64)
    if len(known):
        at = np.minimum(np.searchsorted(known, own), len(known) - 1)
        often = np.where(known[at] == own, times[at], 0)
    order = np.lexsort((own, often))
    least = int(np.ceil(n * similarity - 1e-9))  # shared with any partner that is alike enough
    sums = np.r_[0, np.cumsum(often[order])]
    needs = np.unique(np.minimum(np.maximum(1, n * np.array([5, 10, 20, 40]) // 100), least))
    lengths = n - least + needs
    need = int(np.argmin(lengths + sums[lengths] / needs))
    return own[order[: lengths[need]]], int(needs[need])


def match_prefixes(batches: Iterator[pd.DataFrame], similarity: float) -> Iterator[pd.DataFrame]:
    """Candidate edges from rows sorted by shingle: pairs with `need`, ties to the first node with need 0."""
    columns = ["shingle", "node", "n", "need"]
    open_run = {c: np.zeros(0, np.int64) for c in columns}
    first = None  # of a long run that goes on
    for batch in batches:
        rows = {c: np.r_[open_run[c], batch[c].to_numpy(np.int64)] for c in columns}
        shingle, node = rows["shingle"], rows["node"]
        if not len(shingle):
            continue
        starts = np.flatnonzero(np.r_[True, shingle[1:] != shingle[:-1]])
        # the last run may go on in the next batch; of a long one, its first node is enough
        last = starts[-1]
        yield edges_of(rows, starts, last, similarity, first)
        first = first if len(starts) == 1 else None
        if len(shingle) - last > MANY:
            first = node[last] if first is None else first
            yield ties(node[last:], first)
            last = len(shingle) - 1
        open_run = {c: rows[c][last:] for c in columns}
    if len(open_run["shingle"]):
        yield edges_of(open_run, np.array([0]), len(open_run["shingle"]), similarity, first)


def ties(nodes: np.ndarray, first: int) -> pd.DataFrame:
    others = np.unique(nodes[nodes != first])
    return pd.DataFrame({"a": others, "b": np.full(len(others), first), "need": np.zeros(len(others), np.int64)})


def edges_of(rows: dict, starts: np.ndarray, stop: int, similarity: float, first: int | None) -> pd.DataFrame:
    """Edges of the runs that end before `stop`; `first` is the node that the first run's others are tied to, if it is a long one."""
    node, n, need = rows["node"], rows["n"], rows["need"]
    ends = np.r_[starts[1:], len(node)]
    starts, ends = starts[starts < stop], ends[starts < stop]
    parts = [pd.DataFrame({"a": [], "b": [], "need": []}, dtype=np.int64)]
    if first is not None and len(starts):
        parts.append(ties(node[starts[0] : ends[0]], first))
        starts, ends = starts[1:], ends[1:]
    size = ends - starts
    for s, e in zip(starts[size > MANY], ends[size > MANY]):
        parts.append(ties(node[s:e], node[s]))
    starts, size = starts[(size > 1) & (size <= MANY)], size[(size > 1) & (size <= MANY)]
    for gap in range(1, size.max(initial=1)):  # all pairs, by their distance in the run
        open_runs = size > gap
        begin, count = starts[open_runs], size[open_runs] - gap
        i = np.repeat(begin - np.r_[0, np.cumsum(count)[:-1]], count) + np.arange(count.sum())
        j = i + gap
        near = (np.minimum(n[i], n[j]) >= similarity * np.maximum(n[i], n[j])) & (node[i] != node[j])
        i, j = i[near], j[near]
        parts.append(pd.DataFrame({"a": np.maximum(node[i], node[j]), "b": np.minimum(node[i], node[j]), "need": np.minimum(need[i], need[j])}))
    return pd.concat(parts, ignore_index=True)


def link_block(rows: pd.DataFrame, percent: int) -> pd.DataFrame:
    """The links among the texts of one comparison that are needed to connect what belongs together."""
    sets = list(shingle_sets(rows["text"].tolist()))
    nodes, sides = rows["node"].to_numpy(), rows["side"].to_numpy()
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    shingles = np.concatenate(sets)
    order = np.argsort(shingles, kind="stable")
    shingles, owner = shingles[order], owner[order]
    starts = np.flatnonzero(np.r_[True, shingles[1:] != shingles[:-1]])
    ends = np.r_[starts[1:], len(shingles)]
    place = np.empty(len(order), np.int64)  # of each set's shingles, the run of equal ones
    place[order] = np.repeat(np.arange(len(starts)), ends - starts)
    bounds = np.r_[0, np.cumsum(sizes)]
    group = np.arange(len(sets))
    links = []
    both = len(set(sides)) > 1
    for i in range(len(sets)):
        runs = place[bounds[i] : bounds[i + 1]]
        runs = runs[ends[runs] - starts[runs] > 1]
        if not len(runs):
            continue
        length = ends[runs] - starts[runs]
        at = np.repeat(starts[runs] - np.r_[0, np.cumsum(length)[:-1]], length) + np.arange(length.sum())
        shared = np.bincount(owner[at], minlength=len(sets))
        alike = 100 * shared >= percent * (sizes[i] + sizes - shared)
        alike[: i + 1] = False
        if both:
            alike &= sides != sides[i]
        for j in np.flatnonzero(alike):
            if group[i] != group[j]:
                group[group == group[j]] = group[i]
                links.append((nodes[i], nodes[j]))
    return pd.DataFrame(links, columns=["a", "b"], dtype=np.int64)


def most_frequent(counted: DataFrame, limit: int) -> pd.DataFrame:
    """The shingles counted most often, `limit` at most: all those above the lowest step of counts that still fits.

    Steps are an eighth of a power of two, so only some hundred sums and the result reach Spark's driver.
    """
    counted = counted.withColumn("step", F.floor(F.log2("times") * 8)).checkpoint()
    sums = counted.groupBy("step").count().toPandas().sort_values("step", ascending=False)
    fitting = sums["step"][sums["count"].cumsum() <= limit]
    least = int(fitting.min()) if len(fitting) else 1 << 30
    return counted.where(F.col("step") >= least).select("shingle", "times").toPandas()


def compared_sets(placed: DataFrame, candidates: DataFrame) -> DataFrame:
    """The sets (node, n, id, text_hash) of every `part` that is compared within itself.

    A small component of the candidates is a part. In a large one most sets are
    connected by chance, through many others; there each node and the candidates
    that are tied to it are a part, so a set is copied for its own candidates only.
    """
    large = placed.groupBy("root").agg(F.sum("n").alias("shingles")).where(F.col("shingles") > BLOCK).select("root").checkpoint()
    whole = placed.join(large, "root", "left_anti").withColumnRenamed("root", "part")
    near = candidates.select(F.col("a").alias("node"), F.col("b").alias("part"))
    near = near.unionByName(candidates.select(F.col("b").alias("node"), F.col("b").alias("part")).distinct())
    return whole.unionByName(placed.join(large, "root", "left_semi").drop("root").join(near, "node"))


def texts_of(own: DataFrame, wanted: DataFrame) -> DataFrame:
    """The wanted rows with their texts; the texts that none of them wants stay out of the shuffle."""
    if wanted.count() <= SMALL_ROWS:
        return own.join(F.broadcast(wanted), ["id", "text_hash"])
    listed = send_if_few(wanted.select("text_hash").distinct(), SMALL_KEYS)
    return own.join(listed, "text_hash", "left_semi").join(wanted, ["id", "text_hash"])


def groups_by_text(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """`doc_id`, `text_hash`, `n_shingles` and `component_id` for every row; rows may share an id.

    A text's set are its distinct runs of five words, A-Z taken as a-z; a
    shorter text is one run. Texts link if they share `percent` of both sets' union or more.
    component_id is the smallest id that links lead to. Null texts and texts
    without words have an empty set and no links: their component is their own id.
    Ids are whole numbers; rows with a null id take part, and a group of them only has none.
    """
    own = docs.select(F.col(doc_id).cast("long").alias("id"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    similarity = percent / 100
    sized = own.mapInPandas(count_sets, "id long, text_hash long, n long, node long").checkpoint()
    counted = own.mapInPandas(count_frequent, "shingle long, times long").groupBy("shingle").agg(F.sum("times").alias("times"))
    often = most_frequent(counted, KNOWN)
    known = often["shingle"].to_numpy(np.int64).view(np.uint64)
    order = np.argsort(known)
    known, times = known[order], often["times"].to_numpy(np.int64)[order]

    def take_prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen, parts = set(), []
            for s in shingle_sets(batch["text"].tolist()):
                node = node_of(s)
                if len(s) and node not in seen:
                    seen.add(node)
                    first, need = prefix_of(s, known, times, similarity)
                    parts.append((first.view(np.int64), node, len(s), need))
            if parts:
                lengths = [len(p[0]) for p in parts]
                columns = {"shingle": np.concatenate([p[0] for p in parts])}
                columns |= {c: np.repeat([p[k] for p in parts], lengths) for k, c in enumerate(["node", "n", "need"], 1)}
                yield pd.DataFrame(columns)

    prefixes = own.mapInPandas(take_prefixes, "shingle long, node long, n int, need int")
    candidates = (
        prefixes.repartition("shingle")
        .sortWithinPartitions("shingle", "node")
        .mapInPandas(lambda batches: match_prefixes(batches, similarity), "a long, b long, need long")
        .groupBy("a", "b")
        .agg(F.count("*").alias("shared"), F.min("need").alias("need"))
        .where("shared >= need")
        .select("a", "b")
        .checkpoint()
    )
    parts = connected_components(candidates)

    # rows may share an id, so a text is fetched by its hash as well
    smallest_id = F.min(F.when(F.col("id").isNotNull(), F.struct("id", "text_hash")))
    first = sized.where("n > 0").groupBy("node").agg(smallest_id.alias("first"), F.first("n").alias("n")).select("node", "n", "first.*")
    placed = compared_sets(parts.join(first, "node").checkpoint(), candidates).checkpoint()
    large = placed.groupBy("part").agg(F.ceil(F.sum("n") / BLOCK).alias("blocks")).where("blocks > 1").checkpoint()
    large = F.broadcast(large) if large.count() <= SMALL_ROWS else large
    blocks = F.coalesce("blocks", F.lit(1).cast("long"))
    shingles = placed.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    # small parts share a comparison
    bundles = max(1, shingles // BLOCK)
    wanted = (
        placed.join(large, "part", "left")
        .withColumns({"blocks": blocks, "side": F.pmod(F.xxhash64("node"), blocks)})
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .select(
            "id",
            "text_hash",
            "node",
            "side",
            F.when(F.col("blocks") > 1, F.col("part")).otherwise(F.pmod("part", F.lit(bundles))).alias("part"),
            F.when(F.col("blocks") > 1, F.least("side", "other")).otherwise(-1).alias("low"),
            F.greatest("side", "other").alias("high"),
        )
        .distinct()
        .checkpoint()
    )
    compared = texts_of(own, wanted).select("node", "text", "side", "part", "low", "high")
    links = compared.groupBy("part", "low", "high").applyInPandas(lambda rows: link_block(rows, percent), "a long, b long")
    groups = connected_components(links)

    nodes = first.select("node", "id").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = nodes.groupBy("root").agg(F.min("id").alias("component"))
    nodes = nodes.join(smallest, "root").select("node", "component")
    return sized.join(nodes, "node", "left").select(
        F.col("id").alias(doc_id),
        "text_hash",
        F.col("n").alias("n_shingles"),
        F.when(F.col("n") > 0, F.col("component")).otherwise(F.col("id")).alias("component_id"),
    )


def near_duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", percent: int = 80) -> DataFrame:
    """`doc_id`, `n_shingles` and `component_id` for every row: see `groups_by_text`."""
    return groups_by_text(docs, doc_id, text, percent).drop("text_hash")
