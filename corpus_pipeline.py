"""From raw documents to training shards.

Each stage takes the documents that the one before it kept, and is written as
Parquet before the next one reads it, so a lost executor costs one stage at most.
Further columns of the documents are kept as they are, whatever their names. An
empty table stays empty.

`run(spark, folder)` takes the folder that holds documents.parquet and benchmark.parquet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checkpost.llm import decontamination, language_id, near_duplicates, sharding
from checkpost.llm.columns import read_table
from checkpost.llm.queries import SHARDS, mix_documents
from checkpost.operators.dealing import SMALL_KEYS, send_if_few
from checkpost.session import run_dir


def keep_identified(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents whose text is in one of the labelled languages; texts without letters, null or unlike all of them go."""
    models = language_id.train(docs, "text", "lang")
    return docs.where(~language_id.identify(F.col("text"), models)["rejected"])


def without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """Documents but for those found, by `doc_id` and `text_hash`; rows may share an id.

    What was found is sent to the documents, whose texts would take much disk in a shuffle.
    """
    found = send_if_few(found, SMALL_KEYS)
    same_id = F.col("docs.doc_id").eqNullSafe(F.col("found.doc_id"))
    return docs.alias("docs").join(found.alias("found"), same_id & (F.xxhash64("docs.text") == F.col("found.text_hash")), "left_anti")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Of documents that are near duplicates, the one with the smallest id; rows that share id and text stay together.

    Null texts and texts without words have no duplicates and stay.
    """
    groups = near_duplicates.groups_by_text(docs)
    return without(docs, groups.where("component_id < doc_id").select("doc_id", "text_hash").distinct())


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without benchmark passages, or with so few that they are less than a twentieth of the text.

    Null texts and texts without words stay.
    """
    found = decontamination.find_passages(docs, read_table(spark, base, "benchmark"))
    return without(docs, found.where("contaminated").select("doc_id", "text_hash"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents by the target weights of domains, languages and sources; one that is read twice has two rows.

    Null texts and texts without words have nothing to read and go.
    """
    # whole rows travel as one column, so that none of theirs is taken for one that mixing adds
    return mix_documents(docs.select("doc_id", "text", "lang", "source", F.struct("*").alias("document"))).select("document.*")


def deal_into_shards(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """All documents with their `shard` and `slot`, which replace columns of these names."""
    return sharding.shuffle_into_shards(docs, SHARDS, key=["doc_id"])


STAGES = [
    ("identify languages", keep_identified),
    ("join near duplicates", keep_one_of_each_group),
    ("remove benchmark passages", drop_contaminated),
    ("mix sources", mix_to_weights),
    ("deal into shards", deal_into_shards),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = read_table(spark, base, "documents")
    folder = run_dir(spark, "corpus-pipeline")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, base).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
