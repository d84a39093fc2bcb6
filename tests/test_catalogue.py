"""Reports derived from the one-pass ledger summary equal the reports run on the ledger itself."""

from __future__ import annotations

import os

import pytest

from checkpost.operators import catalogue, questions
from checkpost.plans import tables
from compare import norm


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def ledger_and_derived(request, spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    ledger = tables.ledger(spark, base)
    summary = catalogue.ledger_summary(ledger).cache()
    return ledger, catalogue.reports_from_summary(summary)


@pytest.mark.parametrize("name", sorted(questions.QUESTIONS))
def test_derived_report_matches(ledger_and_derived, name):
    ledger, derived = ledger_and_derived
    direct = questions.QUESTIONS[name](ledger)
    got = derived[name]
    assert got.columns == direct.columns
    assert _rows(got) == _rows(direct)


def _rows(df):
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=repr)
