"""Ledger storage: headers, catalog table creation, appends and retyping."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F
from checkpost.plans import tables
from checkpost.sources import ledger as store


def _base() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def test_create_table_twice_keeps_rows(spark):
    spark.sql("DROP DATABASE IF EXISTS ledger_once CASCADE")
    where = tempfile.mkdtemp(prefix="ledger-table-") + "/police_logs"
    first = store.create_ledger_table(spark, "ledger_once", "police_logs", where)
    assert first.count() == 0
    assert [f.name for f in first.schema.fields] == [f.name for f in store.LEDGER_SCHEMA.fields]
    store.append_ledger(tables.ledger(spark, _base()), "ledger_once.police_logs")
    n = spark.table("ledger_once.police_logs").count()
    again = store.create_ledger_table(spark, "ledger_once", "police_logs", where)
    assert again.count() == n > 0


def test_append_twice_doubles(spark):
    path = tempfile.mkdtemp(prefix="ledger-append-") + "/ledger"
    rows = tables.ledger(spark, _base())
    store.append_ledger_path(rows, path)
    store.append_ledger_path(rows, path)
    assert store.read_ledger(spark, path).count() == 2 * rows.count()


def test_retype_keeps_values_and_fails_on_bad_cast(spark):
    ledger = tables.ledger(spark, _base())
    same = store.retype_columns(ledger, {"stop_duration": "string", "vehicle_number": "string"})
    assert same.subtract(ledger).count() == 0 and same.count() == ledger.count()
    with pytest.raises(Exception):
        store.retype_columns(ledger.where(F.col("vehicle_number").rlike("[A-Z]")), {"vehicle_number": "int"}).collect()
    with pytest.raises(ValueError):
        store.retype_columns(ledger, {"no_such_column": "int"})
