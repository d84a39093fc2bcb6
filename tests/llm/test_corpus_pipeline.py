"""Every stage keeps clean documents and acts on the others."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline

#: Syllables of two languages made up for the test.
SYLLABLES = {"aa": ["ba", "ko", "ri", "tu", "na"], "bb": ["lim", "sed", "pog", "wex", "yut"]}


def text(language, seed, words=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices(SYLLABLES[language], k=4)) for _ in range(words))


#: Further columns, named like some that the stages work with.
FURTHER = ["_id", "_found", "text_hash", "component_id", "tokens", "domain", "epoch", "block", "ends", "row", "whole", "docs", "found", "place"]


def test_whole_run(spark, tmp_path):
    docs = [(i, text(k, 10 * i + len(k)), k, f"src{i % 3}", 0) for i in range(60) for k in ["aa" if i % 2 else "bb"]]
    docs += [(100, docs[3][1] + " end", "bb", "src1", 0), (101, "... 12 ...", None, None, None), (102, None, None, None, None)]
    item = text("aa", 77, 20)
    docs.append((103, text("aa", 78) + " " + item, "aa", "src1", 0))
    docs.append((104, text("aa", 79, 60_000), "aa", "src1", 0))
    spark.createDataFrame(docs, "doc_id long, text string, lang string, source string, n_chars long").withColumns(
        {name: F.col("doc_id") * k for k, name in enumerate(FURTHER, 2)}
    ).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = spark.read.parquet(f"{tmp_path}/documents.parquet")
    columns = kept.columns
    gone = []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before = {r.doc_id for r in kept.select("doc_id").collect()}
        stage(spark, kept, str(tmp_path)).write.parquet(f"{tmp_path}/out{i}")
        kept = spark.read.parquet(f"{tmp_path}/out{i}")
        assert kept.columns == columns if i < 4 else kept.columns == [*columns, "shard", "slot"]
        assert all(r[5 : 5 + len(FURTHER)] == tuple(r.doc_id * k for k in range(2, 2 + len(FURTHER))) for r in kept.collect())
        gone.append(before - {r.doc_id for r in kept.select("doc_id").collect()})
    assert gone[:3] == [{101, 102}, {100}, {103}]
    assert gone[4] == set()


def test_texts_are_not_shuffled_to_leave_out_what_was_found(spark, monkeypatch):
    """Also where Spark takes the found ones for too many to be sent around."""
    docs = spark.range(100).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), "id").alias("text"))
    found = docs.where("doc_id < 30").select("doc_id", F.xxhash64("text").alias("text_hash"))
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        for known in [corpus_pipeline.SMALL_KEYS, 0]:
            monkeypatch.setattr(corpus_pipeline, "SMALL_KEYS", known)
            kept = corpus_pipeline.without(docs, found)
            assert ("Exchange hashpartitioning" in kept._jdf.queryExecution().executedPlan().toString()) == (known == 0)
            assert {r.doc_id for r in kept.collect()} == set(range(30, 100))
    finally:
        spark.conf.set(limit, before)


def test_empty_tables(spark, tmp_path):
    docs = spark.createDataFrame([], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = corpus_pipeline.run(spark, str(tmp_path))
    assert got.columns == [*docs.columns, "shard", "slot"]
    assert got.count() == 0
