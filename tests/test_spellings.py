"""Labels take their commonest spelling."""

from __future__ import annotations

from collections import Counter

from checkpost.operators.spellings import respellings, unify_spellings
from checkpost.plans import loading, tables


def unified(spark, values: list[str | None]) -> list[str | None]:
    rows = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "id int, label string")
    done = unify_spellings(rows, respellings(rows, ["label"]), ["label"])
    return [r["label"] for r in done.orderBy("id").collect()]


def test_commonest_spelling_wins(spark):
    assert unified(spark, ["USA", " USA", "usa", "U.S.A.", "u s a", None]) == ["USA"] * 5 + [None]
    assert unified(spark, ["bär", "Bar", "STRASSE", "Straße", "Straße"]) == ["Bar", "Bar"] + ["Straße"] * 3


def test_what_stays_apart(spark):
    apart = ["-", "--", "", "VX000000123", "123", "30+ Min", "30 Min"]
    assert unified(spark, apart) == apart
    assert unified(spark, ["　-\t", " "]) == ["-", ""]


def test_a_second_run_changes_nothing(spark, sf0001, tmp_path):
    before = tables.ledger(spark, sf0001)
    once = loading.unify_ledger_spellings(spark, sf0001)
    assert once.count() == before.count() and once.schema == before.schema
    assert once.select("country_name").distinct().count() < before.select("country_name").distinct().count()
    once.write.parquet(f"{tmp_path}/police_logs.parquet")
    twice = loading.unify_ledger_spellings(spark, str(tmp_path))
    assert Counter(map(tuple, once.collect())) == Counter(map(tuple, twice.collect()))
