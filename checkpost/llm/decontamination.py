"""Finding benchmark passages in documents, as a prefix-filtered set join.

A benchmark item is in a document if a window of its words is, word by word.
Then the window's rarest word must be there too, so only occurrences of these
words are candidates. Rarity is the words' count over all documents. Candidates
whose window would stick out of the document are dropped by position and
length; the others are compared word by word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from checkpost.llm.columns import lower_ascii

#: What stands between words: ASCII other than letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Tables of up to so many rows are sent to every executor; larger ones are joined by a shuffle.
SMALL_ROWS = 200_000


def words(text: Column) -> Column:
    """The words of a text, A-Z in lower case; none for null."""
    return F.array_remove(F.split(F.coalesce(lower_ascii(text), F.lit("")), BETWEEN_WORDS), "")


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    return F.broadcast(rows) if rows.count() <= SMALL_ROWS else rows


def windows_of(items: DataFrame, item_id: str, text: str, length: int) -> DataFrame:
    """Each distinct window (an array of words) with the ids, as text, of the items that have it."""
    own = items.select(F.col(item_id).cast("string").alias("item"), words(F.col(text)).alias("own")).where("size(own) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.size("own") - length + 1, F.lit(1)))
    return (
        own.select("item", F.explode(F.transform(starts, lambda i: F.slice("own", i, length))).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item").alias("items"))
    )


def find_passages(
    docs: DataFrame,
    items: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
    length: int = 13,
    least_share: float = 0.05,
) -> DataFrame:
    """One row for each distinct pair of id and text in `docs`: id, `text_hash`, `n_words`, `n_hit`, `items`, `contaminated`.

    n_hit counts the words inside any occurrence of a window of `length`
    consecutive item words; an item with fewer words is one window. items: the
    ids of the items found, as sorted text. A document is contaminated if its
    words hit are at least `least_share` of all. Null and empty texts have no
    words and are clean. An item without an id counts as a hit but isn't named.
    """
    own = docs.select(F.col(doc_id).alias("id"), F.xxhash64(text).alias("text_hash"), words(F.col(text)).alias("own"))
    windows = windows_of(items, item_id, item_text, length)
    vocabulary = windows.select(F.explode("window").alias("word")).distinct()
    counts = own.select(F.explode("own").alias("word")).join(broadcast_if_small(vocabulary), "word").groupBy("word").count()
    rarest = (
        windows.select("window", "items", F.posexplode("window").alias("offset", "word"))
        .join(counts, "word")
        .groupBy("window")
        .agg(
            F.first("items").alias("items"),
            F.count("*").alias("present"),
            F.min(F.struct("count", "word", "offset")).alias("rarest"),
        )
        .where(F.col("present") == F.size("window"))
        .select("window", "items", "rarest.word", "rarest.offset")
    )
    # an empty word ends each document's list, so that all documents come through the join
    ends = docs.sparkSession.range(1).select(
        F.lit(None).cast("array<string>").alias("window"), F.lit(None).cast("array<string>").alias("items"), F.lit("").alias("word"), F.lit(0).alias("offset")
    )
    probes = broadcast_if_small(rarest.unionByName(ends).checkpoint())
    begin = F.col("at") - F.col("offset")
    fits = (begin >= 0) & (begin + F.size("window") <= F.size("own"))
    found = (
        own.select("id", "text_hash", "own", F.posexplode(F.array_append("own", "")).alias("at", "word"))
        .join(probes, "word")
        .where(F.col("window").isNull() | fits & (F.slice("own", F.greatest(begin, F.lit(0)) + 1, F.size("window")) == F.col("window")))
        .select("id", "text_hash", begin.alias("begin"), (begin + F.coalesce(F.size("window"), F.lit(0))).alias("end"), "items")
    )
    before = Window.partitionBy("id", "text_hash").orderBy("begin", "end").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("end").over(before), F.lit(0))
    return (
        found.withColumn("fresh", F.greatest(F.col("end") - F.greatest("begin", reached), F.lit(0)))
        .groupBy("id", "text_hash")
        .agg(
            F.max(F.when(F.col("items").isNull(), F.col("begin"))).cast("long").alias("n_words"),
            F.sum("fresh").cast("long").alias("n_hit"),
            F.sort_array(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"),
        )
        .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") >= F.lit(least_share) * F.col("n_words")))
        .withColumnRenamed("id", doc_id)
    )
