"""Streaming jobs over prediction requests and recorded outcomes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkpost.operators.outcomes import OUTCOME_FIELDS

ACCURACY_HORIZON = "30 days"


def unique_requests(stream: DataFrame) -> DataFrame:
    """Each request_id once: copies of a submission are identical, the first is kept."""
    return stream.dropDuplicates(["request_id"])


def latest_outcome_state(stream: DataFrame) -> DataFrame:
    """The current outcome per request: the record with the latest recorded_at.

    Records may arrive in any order and twice; max over (recorded_at, fields)
    is order-independent, so an older record arriving later never wins.
    """
    newest = F.max(F.struct("recorded_at", *OUTCOME_FIELDS)).alias("r")
    return stream.groupBy("request_id").agg(newest).select(
        "request_id", "r.recorded_at", *[F.col(f"r.{c}").alias(c) for c in OUTCOME_FIELDS]
    )


def outcomes_within_horizon(requests: DataFrame, outcomes: DataFrame,
                            request_delay: str = "1 day", outcome_delay: str = ACCURACY_HORIZON) -> DataFrame:
    """Stream-to-stream join of requests with outcomes recorded at most 30 days after submission.

    Both sides carry a watermark, and the time bound lets Spark drop a
    request's join state once no outcome within its horizon can still
    arrive, so the state holds about 30 days of requests, not all of them.
    """
    r = (
        unique_requests(requests.select("request_id", "submitted_at"))
        .withWatermark("submitted_at", request_delay)
        .withColumnRenamed("request_id", "req_id")
    )
    o = outcomes.select("request_id", "recorded_at", "stop_outcome", "violation").withWatermark(
        "recorded_at", outcome_delay
    )
    cond = (
        (r["req_id"] == o["request_id"])
        & (o["recorded_at"] >= r["submitted_at"])
        & (o["recorded_at"] <= r["submitted_at"] + F.expr(f"INTERVAL {ACCURACY_HORIZON}"))
    )
    return r.join(o, cond, "inner").select(
        o["request_id"], r["submitted_at"], o["recorded_at"], o["stop_outcome"], o["violation"]
    )
