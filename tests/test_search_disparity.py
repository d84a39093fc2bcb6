"""Expected searches against their DuckDB statement, up to the last digits of the sums."""

from __future__ import annotations

import pytest

from checkpost.operators.sql import load
from checkpost.plans import reports
from compare import duckdb_rows


def test_disparity(spark, sf001):
    names, expected = duckdb_rows(sf001, load("race_search_disparity"))
    found = reports.race_search_disparity(spark, sf001)
    assert found.columns == names
    rows = {r["driver_race"]: tuple(r)[1:] for r in found.collect()}
    assert rows == {r[0]: pytest.approx(r[1:]) for r in expected}
    assert sum(r[2] for r in rows.values()) == pytest.approx(sum(r[1] for r in rows.values()))
