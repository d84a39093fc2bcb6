"""Physical plans: filters reach the scan, columns are pruned, no Python runs, the ledger is read once."""

from __future__ import annotations

import contextlib
import io
import os

import pytest

from checkpost.operators import catalogue, metrics, questions
from checkpost.plans import tables


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def base():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def scans_of(plan: str, table: str) -> int:
    return sum(1 for line in plan.splitlines() if line.startswith("Location:") and f"{table}.parquet" in line)


def test_filter_and_columns_reach_the_scan(spark, base):
    plan = plan_of(questions.top_drug_vehicles(tables.ledger(spark, base)))
    assert "PushedFilters: [IsNotNull(drug_related_stop), EqualTo(drug_related_stop,true)]" in plan
    assert "ReadSchema: struct<drug_related_stop:boolean,vehicle_number:string>" in plan
    assert "TakeOrderedAndProject" in plan


@pytest.mark.parametrize("name", sorted(questions.QUESTIONS))
def test_reports_stay_in_the_jvm_and_scan_once(spark, base, name):
    plan = plan_of(questions.QUESTIONS[name](tables.ledger(spark, base)))
    assert "EvalPython" not in plan
    assert scans_of(plan, "police_logs") == 1


def test_headline_figures_scan_once(spark, base):
    plan = plan_of(metrics.key_metrics(tables.ledger(spark, base)))
    assert scans_of(plan, "police_logs") == 1 and "Expand" in plan


def test_catalogue_summary_scans_once(spark, base):
    plan = plan_of(catalogue.ledger_summary(tables.ledger(spark, base)))
    assert scans_of(plan, "police_logs") == 1
