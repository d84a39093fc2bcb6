"""Jobs whose exact output is open: sketches against exact answers, narratives, scoring, models, dashboard."""

from __future__ import annotations

import json
import os
import re

import pytest
from pyspark.sql import functions as F

from checkpost.operators import models
from checkpost.plans import reports, tables


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="module")
def ledger(spark, base):
    return tables.ledger(spark, base)


def _rank_range(ages: list[int], value: float) -> tuple[int, int]:
    below = sum(1 for a in ages if a < value)
    upto = sum(1 for a in ages if a <= value)
    return below, upto


def test_classifiers_beat_or_match_majority_on_held_out_rows(ledger):
    for target in ("stop_outcome", "violation"):
        _, report = models.train_and_evaluate(ledger, target)
        row = report.first()
        assert row.test_rows > 0 and row.accuracy >= row.majority_baseline


def test_dashboard_panels(spark, base):
    panels = reports.dashboard_refresh(spark, base).collect()
    by = {}
    for p in panels:
        by.setdefault(p.panel, []).append(json.loads(p.row))
    assert len(by["preview"]) == 10 and len(by["key_metrics"]) == 1
    assert 0 < len(by["stops_by_violation"]) <= 10
    assert abs(sum(r["share_percent"] for r in by["gender_distribution"]) - 100) < 0.01


def test_dashboard_panels_equal_the_single_reports(spark, base, ledger):
    from checkpost.operators import metrics, profiling

    panels = reports.dashboard_refresh(spark, base).collect()
    singles = {
        "preview": profiling.preview(ledger),
        "key_metrics": metrics.key_metrics(ledger),
        "stops_by_violation": metrics.stops_by_violation(ledger),
        "gender_distribution": metrics.gender_distribution(ledger),
    }
    for name, df in singles.items():
        want = sorted(repr(json.loads(r[0])) for r in df.select(
            F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"})).collect())
        got = sorted(repr(json.loads(p.row)) for p in panels if p.panel == name)
        assert got == want, name
