"""Lines that are the same but for a few edits, by a segment-partition edit join.

A line is cut into one segment more than the edits allowed. Whatever the edits,
one segment of the shorter line of a pair then stands unchanged in the longer
one, at a place that differs by a few characters at most. So each line is filed
under its segments and looks for the segments that lines of its own length or
a little less would have. Lines that meet are verified with a banded
bit-parallel edit distance, all in Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from checkpost.llm.components import connected_components

#: Line ids up to this number are sent to every executor; more are joined by a shuffle.
SMALL_ROWS = 200_000
#: With one edit, a segment that more lines than this share is told apart by more of the line.
MANY = 32


def segment_keys(line: Column, edits: int) -> tuple[Column, Column]:
    """Hashes of a line's own segments, and of the places where a shorter or equal line's segments may stand.

    A hash covers the length of the line that is filed, the segment's number and its text.
    Places outside the line are null.
    """
    filed, sought = [], []
    parts = edits + 1
    for shorter in range(edits + 1):
        length = F.char_length(line) - shorter
        for i in range(parts):
            begin = F.floor(length * i / parts).cast("int")
            size = F.floor(length * (i + 1) / parts).cast("int") - begin
            # before segment i there are i edits at most, after it edits - i
            for shift in range(max(-i, shorter - (edits - i)), min(i, shorter + edits - i) + 1):
                key = F.xxhash64(length, F.lit(i), F.substring(line, begin + shift + 1, size))
                sought.append(F.when((begin + shift >= 0) & (length > 0), key))
                if not shorter and not shift:
                    filed.append(key)
    return F.array(*filed), F.array(*sought)


def using(value: Column, then: Callable[[Column], Column]) -> Column:
    """An expression of a value that is worked out once, however often the expression names it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def shared_start(left: Column, right: Column) -> Column:
    """How many characters two strings have in common at their start, by steps of halving length."""
    shorter = F.least(F.char_length(left), F.char_length(right))

    def further(found: Column, step: Column) -> Column:
        same = F.substring(left, found + 1, step) == F.substring(right, found + 1, step)
        return F.when((found + step <= shorter) & same, found + step).otherwise(found)

    return F.aggregate(F.array(*[F.lit(1 << k) for k in range(29, -1, -1)]), F.lit(0), further)


def cut_and_turned(pair: Column) -> Column:
    """Both strings without their shared start, read backwards."""
    left, right = pair["left"], pair["right"]

    def rest(text: Column, start: Column) -> Column:
        return F.reverse(F.substring(text, start + 1, F.char_length(text)))

    return using(shared_start(left, right), lambda n: F.struct(rest(left, n).alias("left"), rest(right, n).alias("right")))


def within_edits(left: Column, right: Column, edits: int) -> Column:
    """Whether two lines are at most so many inserted, removed or replaced characters apart.

    What both have in common at their start and end is cut off first. Then one bit
    stands for each diagonal of the band around the main one. For every number of
    edits up to the limit, the bits say which diagonals can be reached; one
    character of `right` moves them all at once.
    """
    pair = F.struct(left.alias("left"), right.alias("right"))

    def letters(text: Column) -> Column:
        return F.split(F.concat(text, F.lit(" ")), "")  # the same letter at both ends: no array is empty

    def compare(rest: Column) -> Column:
        both = F.struct(letters(rest["left"]).alias("a"), letters(rest["right"]).alias("b"))
        return using(both, lambda arrays: band_reaches_end(arrays["a"], arrays["b"], edits))

    near = F.abs(F.char_length(left) - F.char_length(right)) <= edits
    return F.when(near, using(pair, lambda p: using(cut_and_turned(p), lambda q: using(cut_and_turned(q), compare)))).otherwise(False)


def band_reaches_end(a: Column, b: Column, edits: int) -> Column:
    """Whether so many edits lead from one array of characters to the other; their sizes differ by no more."""
    band = range(-edits, edits + 1)

    def reachable(masks: list[Column]) -> Column:
        return F.struct(*[m.cast("long").alias(f"d{d}") for d, m in enumerate(masks)])

    def step(state: Column, at: Column) -> Column:
        def bit(letter: Column, k: int) -> Column:
            return F.when(F.get(a, F.greatest(at + k, F.lit(-1))) == letter, F.lit(1 << (k + edits))).otherwise(F.lit(0))

        same = using(F.get(b, at), lambda letter: sum((bit(letter, k) for k in band), F.lit(0)).cast("long"))
        return using(same, lambda m: moved(state, m))

    def moved(state: Column, same: Column) -> Column:
        new = [state["d0"].bitwiseAND(same)]
        for d in range(1, edits + 1):
            fewer = state[f"d{d - 1}"]
            mask = state[f"d{d}"].bitwiseAND(same).bitwiseOR(fewer).bitwiseOR(F.shiftright(fewer, 1))
            new.append(mask.bitwiseOR(F.shiftleft(new[-1], 1)))
        return reachable(new)

    start = reachable([F.lit(sum(1 << (k + edits) for k in range(d + 1))) for d in range(edits + 1)])
    end = F.aggregate(F.sequence(F.lit(0), F.size(b) - 1), start, step)
    return F.getbit(end[f"d{edits}"], (F.size(a) - F.size(b) + edits).cast("int")) == 1


def texts_of(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """`line_id` and `line`, once for each of the distinct ids."""
    ids = F.broadcast(ids) if ids.count() <= SMALL_ROWS else ids
    return lines.select(F.xxhash64("line").alias("line_id"), "line").join(ids, "line_id").groupBy("line_id").agg(F.first("line").alias("line"))


def halve(rows: DataFrame) -> DataFrame:
    """File each line under both halves of its open part, the characters that its key doesn't cover yet.

    One edit leaves one half unchanged; the other one stays open. begin and end
    count in the shorter line of a pair; `longer` is 1 for lines that look for one
    character less, whose text after the edit stands one place further on.
    """
    middle = F.floor((F.col("begin") + F.col("end")) / 2).cast("int")
    before = F.substring("line", F.col("begin") + 1, middle - F.col("begin"))
    after = F.substring("line", middle + F.col("longer") + 1, F.col("end") - middle)
    halves = F.array(
        F.struct(F.xxhash64("key", F.lit(0), before).alias("key"), middle.alias("begin"), F.col("end").alias("end")),
        F.struct(F.xxhash64("key", F.lit(1), after).alias("key"), F.col("begin").alias("begin"), middle.alias("end")),
    )
    return rows.select("line_id", "longer", F.inline(halves)).distinct()


def pairs_of_one_edit(lines: DataFrame) -> DataFrame:
    """Pairs of line ids that may be one edit apart; a segment of many lines is extended until few share it."""
    both = lines.select(F.xxhash64("line").alias("line_id"), "line", F.explode(F.array(F.lit(0), F.lit(1))).alias("longer"))
    length = F.char_length("line") - F.col("longer")
    rows = halve(both.withColumns({"key": F.xxhash64(length), "begin": F.lit(0), "end": length}).where("end > 0")).checkpoint()
    pairs, texts = None, None
    while True:
        many = rows.where("end - begin > 1").groupBy("key").count().where(F.col("count") > MANY).select("key").checkpoint()
        found = many.count()
        many = F.broadcast(many) if found <= SMALL_ROWS else many
        few = rows.join(many, "key", "left_anti") if found else rows
        other = few.select("key", F.col("line_id").alias("other"), F.col("longer").alias("more"))
        met = few.where("longer = 0").select("key", "line_id").join(other, "key").where("line_id < other OR (more = 1 AND line_id <> other)")
        met = met.select("line_id", "other")
        pairs = met if pairs is None else pairs.unionByName(met)
        if not found:
            return pairs
        rows = rows.join(many, "key", "left_semi")
        if texts is None:  # later rounds have no other lines
            texts = texts_of(lines, rows.select("line_id").distinct()).checkpoint()
        rows = halve(rows.join(texts, "line_id")).checkpoint()


def pairs_of_edits(lines: DataFrame, edits: int) -> DataFrame:
    """Pairs of line ids that share a segment where so many edits may leave it."""
    filed, sought = segment_keys(F.col("line"), edits)
    keys = lines.select(F.xxhash64("line").alias("line_id"), filed.alias("filed"), sought.alias("sought"))
    index = keys.select("line_id", F.explode("filed").alias("key")).distinct()
    probes = keys.select(F.col("line_id").alias("other"), F.explode("sought").alias("key")).where("key IS NOT NULL").distinct()
    return index.join(probes, "key").where("line_id <> other").select("line_id", "other")


def line_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", edits: int = 1) -> DataFrame:
    """One row for each distinct line: `line_id`, `n_chars`, `copies`, `first_doc` and `group_id`.

    Lines are what newlines separate; empty ones and null texts have none. Two
    lines link if they are at most `edits` edits apart; `group_id` is the smallest
    line_id that links lead to. first_doc is the smallest id with the line;
    a cleaned text keeps a group's line there and drops it elsewhere.
    line_id is a hash of the line.
    """
    lines = docs.select(F.col(doc_id).alias("doc"), F.explode(F.split(text, "\n")).alias("line")).where("line <> ''")
    known = (
        lines.select("doc", F.xxhash64("line").alias("line_id"), F.char_length("line").alias("n_chars"))
        .groupBy("line_id", "n_chars")
        .agg(F.count("*").alias("copies"), F.min("doc").alias("first_doc"))
    )
    pairs = pairs_of_one_edit(lines) if edits == 1 else pairs_of_edits(lines, edits)
    pairs = pairs.select(F.least("line_id", "other").alias("a"), F.greatest("line_id", "other").alias("b")).distinct().checkpoint()
    texts = texts_of(lines, pairs.select(F.explode(F.array("a", "b")).alias("line_id")).distinct())
    links = (
        pairs.join(texts.select(F.col("line_id").alias("a"), F.col("line").alias("left")), "a")
        .join(texts.select(F.col("line_id").alias("b"), F.col("line").alias("right")), "b")
        .where(within_edits(F.col("left"), F.col("right"), edits))
        .select("a", "b")
    )
    groups = connected_components(links).select(F.col("node").alias("line_id"), "root")
    return known.join(groups, "line_id", "left").select(
        "line_id", "n_chars", "copies", "first_doc", F.coalesce("root", "line_id").alias("group_id")
    )
