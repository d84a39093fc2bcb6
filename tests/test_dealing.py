"""Groupings of delivered logs and pairs of requests and stops get more tasks as they grow. All rows are made up."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from checkpost.operators import  dealing, models, profiling
from checkpost.schema import LEDGER_SCHEMA, RAW_SCHEMA


@pytest.fixture
def raw(spark):
    line = ["2024-01-01", "10:00:00", "India", "M", "30", "A", "c", "DUI", "True", None, "Arrest", "True", "0-15 Min", "False"]
    rows = [(*line, f"V{i // 2}", "f", i, None) for i in range(400)]
    return spark.createDataFrame(rows, RAW_SCHEMA)


@pytest.mark.parametrize(
    ("group", "found"), [(profiling.duplicate_report, 200)]
)
def test_more_rows_make_more_tasks(raw, monkeypatch, group, found):
    monkeypatch.setattr(dealing.tasks_for, "__defaults__", (10,))
    grouped = group(raw)
    assert ", 40), REPARTITION_BY_NUM" in grouped._jdf.queryExecution().executedPlan().toString()
    assert grouped.count() == found


def test_only_many_rows_are_dealt_evenly(spark):
    rows = spark.range(0, 1000, 1, 1)
    sizes = dealing.deal_evenly(rows, 1000, each=50).rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect()
    assert sum(sizes) == 1000 and len(sizes) == 20 and max(sizes) <= 60
    assert dealing.deal_evenly(rows, 1000) is rows


def test_a_task_of_the_forest_gets_a_quarter_of_a_million_rows_at_most(spark, monkeypatch):
    """The forest is replaced by a list of what it would be trained on."""

    class Trained(Exception):
        pass

    class Forest:
        def fit(self, rows):
            raise Trained(rows.rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect())

    monkeypatch.setattr(models, "classifier_pipeline", Forest)
    stop = {f.name: F.lit(None).cast(f.dataType) for f in LEDGER_SCHEMA.fields} | {"stop_outcome": F.lit("Arrest")}
    ledger = spark.range(0, 900_000, 1, 1).select(*[value.alias(name) for name, value in stop.items()])
    with pytest.raises(Trained) as trained:
        models.train_and_evaluate(ledger, "stop_outcome")
    sizes = trained.value.args[0]
    assert sum(sizes) > 700_000 and max(sizes) <= 260_000
