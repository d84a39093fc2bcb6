"""The toxicity score on labels that only a pair of words explains, and on odd input."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from checkpost.llm import queries, toxicity

ODD = [(900_001, None), (900_002, ""), (900_003, "123 ?!"), (None, "plain"), (900_004, "word " * 200_000)]


def made_up_texts(size: int, seed: int) -> list[tuple[int, str, int]]:
    """Made-up texts that are toxic only where an insult and a group stand together."""
    choose = random.Random(seed)
    rows = []
    for i in range(size):
        insult, group = choose.random() < 0.5, choose.random() < 0.5
        words = [f"{choose.choice('bcdfg')}{choose.choice('aeiou')}{choose.choice('klmnp')}{choose.choice('aeiou')}" for _ in range(8)]
        words += ["rotten"] * insult + ["neighbours"] * group
        choose.shuffle(words)
        rows.append((seed * 100_000 + i, " ".join(words), int(insult and group)))
    return rows


def test_learns_pairs(spark):
    seen, unseen = made_up_texts(4000, 1), made_up_texts(1000, 2)
    docs = spark.createDataFrame([r[:2] for r in seen] + ODD, "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in seen] + [(None, 1), (5, None)], "doc_id long, toxic int")
    machine = toxicity.train(docs, labels)
    held_out = spark.createDataFrame(unseen, "doc_id long, text string, toxic int")
    rows = held_out.select("toxic", toxicity.score(F.col("text"), machine).alias("score")).collect()
    assert sum((r["score"] >= 0.5) == (r["toxic"] == 1) for r in rows) >= 0.95 * len(rows)
    odd = spark.createDataFrame(ODD, "doc_id long, text string").select(toxicity.score(F.col("text"), machine).alias("score")).collect()
    assert all(0 <= r["score"] <= 1 for r in odd) and odd[0] == odd[1] == odd[2]


@pytest.mark.parametrize(("marks", "expected"), [([], 0.5), ([0, 0], 0.0), ([1], 1.0)])
def test_one_label_or_none(spark, marks, expected):
    docs = spark.createDataFrame([(i, "some text") for i in range(3)], "doc_id long, text string")
    labels = spark.createDataFrame(list(enumerate(marks)), "doc_id long, toxic int")
    scores = docs.select(toxicity.score(F.col("text"), toxicity.train(docs, labels)).alias("score")).collect()
    assert [r["score"] for r in scores] == pytest.approx([expected] * 3)


def test_held_out_documents(spark, sf001):
    found = queries.document_toxicity(spark, sf001)
    assert found.columns == ["doc_id", "held_out", "score", "predicted"]
    toxic = spark.read.parquet(f"{sf001}/labels.parquet").select("doc_id", "toxic")
    sums = found.join(toxic, "doc_id").where("held_out").groupBy("toxic").agg(F.mean("score").alias("mean"), F.mean("predicted").alias("share")).collect()
    by_label = {r["toxic"]: r for r in sums}
    # the folder has 33 toxic texts to learn from
    assert by_label[1]["mean"] > 2 * by_label[0]["mean"] and by_label[0]["share"] <= 0.02
    assert found.count() == spark.read.parquet(f"{sf001}/documents.parquet").count()
