"""Tables stored as folders of part files, and inputs that lack a column."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import AnalysisException, PySparkException

from checkpost.plans import loading
from checkpost.sources.ledger import retype_columns


def test_missing_column_raises(spark, sf0001, tmp_path):
    raw = spark.read.parquet(os.path.join(sf0001, "raw_stops.parquet"))
    raw.drop("is_arrested").write.parquet(f"{tmp_path}/raw_stops.parquet")
    with pytest.raises(AnalysisException):
        loading.clean_stops(spark, str(tmp_path))


def test_each_folder_has_its_own_ledger_table(spark, sf0001, sf001):
    sizes = [loading.create_ledger_table(spark, base).count() for base in (sf0001, sf001, sf0001)]
    assert sizes[0] == sizes[2] < sizes[1]


def test_ledger_table_holds_rows_added_later(spark, sf0001, tmp_path):
    rows = spark.read.parquet(os.path.join(sf0001, "police_logs.parquet"))
    rows.limit(5).write.parquet(f"{tmp_path}/police_logs.parquet")
    assert loading.create_ledger_table(spark, str(tmp_path)).count() == 5
    rows.limit(3).write.mode("append").parquet(f"{tmp_path}/police_logs.parquet")
    assert loading.create_ledger_table(spark, str(tmp_path)).count() == 8


def test_lost_values_fail_retyping_without_ansi(spark):
    spark.conf.set("spark.sql.ansi.enabled", "false")
    try:
        with pytest.raises(PySparkException):
            retype_columns(spark.createDataFrame([("12",), ("AB 12",)], "plate string"), {"plate": "int"}).collect()
    finally:
        spark.conf.unset("spark.sql.ansi.enabled")
