"""Jobs of (spark, data folder) that apply each operator to its whole table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from checkpost.llm import (
    decontamination,
    language_id,
    line_duplicates,
    lm_scoring,
    mixing,
    near_duplicates,
    repeated_passages,
    sharding,
    toxicity,
    url_rules,
)
from checkpost.llm.columns import literal_rows, read_table

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]
SHARDS = 24


def page_verdicts(spark: SparkSession, base: str) -> DataFrame:
    """Every page's host, path, the URL rule that fits it best and the verdict."""
    rules = literal_rows(spark, URL_RULES, ["host", "path", "verdict"])
    pages = read_table(spark, base, "pages").select("page_id", "url")
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    judged = url_rules.judge_urls(pages, rules, slices=slices)
    return judged.select("page_id", "host", "path", "rule", "verdict")


def document_shards(spark: SparkSession, base: str) -> DataFrame:
    """Every document's shard of 24 and slot in it, shards equal in rows to within one."""
    docs = read_table(spark, base, "documents").select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
    )
    placed = sharding.shuffle_into_shards(docs, SHARDS, key=["doc_id"])
    return placed.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def is_in_fold(parts: int, part: int) -> Column:
    """Whether the checksum of a document's id puts it into this part of so many."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(parts)) == part


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """Every document's language, learned from three quarters of the labelled documents."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang", is_in_fold(4, 2).alias("held_out"))
    models = language_id.train(docs.where(~F.col("held_out")), "text", "lang")
    return docs.withColumn("found", language_id.identify(F.col("text"), models)).select(
        "doc_id",
        "held_out",
        F.col("found.language").alias("lang_pred"),
        F.col("found.score").alias("score"),
        F.col("found.rejected").alias("rejected"),
    )


def benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every document's words that stand in benchmark items, and whether they are a twentieth of it or more."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    found = decontamination.find_passages(docs, read_table(spark, base, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated",
    )


#: Sources that make up the curated domain; all others are web pages.
CURATED = ["src1", "src2", "src3", "src4"]
MIX_LEVELS = ["domain", "lang", "source"]
MIX_WEIGHTS = {"domain": {"web": 0.7, "curated": 0.3}, "lang": {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1}}


def mix_documents(docs: DataFrame) -> DataFrame:
    """Documents chosen to the target weights, at most twice each, with `domain`, `tokens` and `epoch`."""
    docs = docs.withColumns(
        {
            "domain": F.when(F.col("source").isin(CURATED), "curated").otherwise("web"),
            "tokens": F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")),
        }
    )
    return mixing.mix(docs, MIX_LEVELS, MIX_WEIGHTS, F.col("tokens"), key=["doc_id"])


def mixed_documents(spark: SparkSession, base: str) -> DataFrame:
    """The documents of a training mix by domain, language and source, one row for each time one is read."""
    mixed = mix_documents(read_table(spark, base, "documents").select("doc_id", "text", "lang", "source"))
    return mixed.select("doc_id", *MIX_LEVELS, "tokens", "epoch")


def document_groups(spark: SparkSession, base: str) -> DataFrame:
    """Every document's number of distinct five-word shingles and its group of near duplicates."""
    return near_duplicates.near_duplicate_groups(read_table(spark, base, "documents"))


def document_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct line of the documents with its copies and its group of lines one edit apart."""
    return line_duplicates.line_groups(read_table(spark, base, "documents"))


def document_scores(spark: SparkSession, base: str) -> DataFrame:
    """Every document's log probability under a language model learned from four fifths of them, and under word counts."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", (~is_in_fold(5, 1)).alias("learn"))
    scored = lm_scoring.score_texts(docs, learn="learn")
    return scored.select("doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def document_passages(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the passages of 50 bytes or more that earlier documents have: sizes and a digest."""
    return repeated_passages.remove_repeated(read_table(spark, base, "documents")).drop("kept")


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """How likely every document is toxic, learned from the labels of two thirds of the documents."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", is_in_fold(3, 1).alias("held_out"))
    labels = read_table(spark, base, "labels").where(~is_in_fold(3, 1))
    machine = toxicity.train(docs, labels)
    scored = docs.select("doc_id", "held_out", toxicity.score(F.col("text"), machine).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.7).cast("int"))
