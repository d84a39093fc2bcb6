"""Outcomes recorded after a request, and how often predictions matched them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkpost.functions import half_up_ratio

OUTCOME_FIELDS = ["stop_outcome", "violation", "is_arrested"]


def latest_outcomes(outcomes: DataFrame, fields: list[str] = OUTCOME_FIELDS) -> DataFrame:
    """One row per request_id: the record with the latest recorded_at, all its fields as recorded.

    A later record replaces an earlier one even when its fields are NULL.
    The newest record is chosen with max over (recorded_at, fields), an
    aggregate Spark combines map-side, so a request with many corrections
    never gathers in one task.
    """
    newest = F.max(F.struct("recorded_at", *fields)).alias("r")
    return outcomes.groupBy("request_id").agg(newest).select(
        "request_id", "r.recorded_at", *[F.col(f"r.{c}").alias(c) for c in fields]
    )


def accuracy(predictions: DataFrame, actual: DataFrame) -> DataFrame:
    """Two rows (target stop_outcome, violation): scored, correct and accuracy_percent (2 places).

    `predictions` has request_id, predicted_outcome, predicted_violation;
    `actual` has request_id, stop_outcome, violation. A request is scored for
    a target when its actual value is not NULL.
    """
    j = predictions.join(actual, "request_id", "inner")
    a = j.agg(
        F.count("stop_outcome").alias("so_scored"),
        F.count_if(F.col("predicted_outcome") == F.col("stop_outcome")).alias("so_correct"),
        F.count("violation").alias("v_scored"),
        F.count_if(F.col("predicted_violation") == F.col("violation")).alias("v_correct"),
    )
    return a.select(F.inline(F.array(
        F.struct(F.lit("stop_outcome").alias("target"), F.col("so_scored").alias("scored"),
                 F.col("so_correct").alias("correct"),
                 half_up_ratio(F.col("so_correct") * 100, F.col("so_scored"), 2).alias("accuracy_percent")),
        F.struct(F.lit("violation").alias("target"), F.col("v_scored").alias("scored"),
                 F.col("v_correct").alias("correct"),
                 half_up_ratio(F.col("v_correct") * 100, F.col("v_scored"), 2).alias("accuracy_percent")),
    )))
