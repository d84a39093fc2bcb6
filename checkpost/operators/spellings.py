"""One spelling for each label of the ledger, so that reports no longer split it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = r"\p{IsWhite_Space}"
#: Unicode order at primary strength: letter case and accents don't count.
SAME_LETTERS = "UNICODE_CI_AI"


def without_outer_space(text: Column) -> Column:
    return F.regexp_replace(text, rf"^{SPACE}+|{SPACE}+\z", "")


def label_key(text: Column) -> Column:
    """What two spellings of a label have in common; null where nothing but space and punctuation is there."""
    letters = F.regexp_replace(text, rf"[{SPACE}\p{{P}}]", "")
    return F.when(letters != "", F.collate(letters, SAME_LETTERS))


def respellings(ledger: DataFrame, columns: list[str]) -> DataFrame:
    """`column`, `spelling` and `label` for every spelling that isn't the commonest of its label.

    Rows are counted per distinct value first, so the labels are found among
    values, not rows. Of equally common spellings the first in code-point order
    stands for the label.
    """
    cells = F.inline(F.array(*[F.struct(F.lit(c).alias("column"), without_outer_space(F.col(c)).alias("spelling")) for c in columns]))
    counts = ledger.select(cells).dropna().groupBy("column", "spelling").agg(F.count("*").alias("n")).withColumn("key", label_key(F.col("spelling")))
    best = F.min(F.struct((-F.col("n")).alias("rarer"), "spelling")).getField("spelling")
    labels = counts.dropna().groupBy("column", "key").agg(best.alias("label"), F.count("*").alias("spellings")).where("spellings > 1")
    return counts.join(labels, ["column", "key"]).where("spelling <> label").select("column", "spelling", "label")


def unify_spellings(ledger: DataFrame, changes: DataFrame, columns: list[str]) -> DataFrame:
    """The ledger's rows with the outer space of `columns` removed and the `changes` made that `respellings` lists."""
    for name in columns:
        own = changes.where(F.col("column") == name).select(F.col("spelling").alias("_spelling"), F.col("label").alias("_label"))
        trimmed = ledger.withColumn(name, without_outer_space(F.col(name)))
        joined = trimmed.join(own, F.col(name) == F.col("_spelling"), "left")
        ledger = joined.withColumn(name, F.coalesce("_label", name)).drop("_spelling", "_label")
    return ledger


def text_columns(ledger: DataFrame, but: tuple[str, ...] = ("stop_time",)) -> list[str]:
    return [f.name for f in ledger.schema.fields if isinstance(f.dataType, T.StringType) and f.name not in but]
