"""Turning prediction requests whose real outcome is known into ledger stops."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkpost.operators.outcomes import latest_outcomes
from checkpost.operators.prediction import WILDCARD, validate_requests
from checkpost.schema import LEDGER_SCHEMA


def requested_stops(requests: DataFrame, outcomes: DataFrame) -> DataFrame:
    """A ledger row, with its `request_id`, for every valid request that has a recorded outcome.

    The latest record counts, as it is: a violation that it leaves open is 'Other',
    an open arrest flag false. What the form left open is unknown in the ledger,
    and flags are true only where the form says so. Copies of a request count once.
    """
    valid = validate_requests(requests).where("is_valid").select("request_id")
    entries = requests.dropDuplicates(["request_id"]).join(valid, "request_id", "left_semi")
    known = latest_outcomes(outcomes).select("request_id", "stop_outcome", "violation", "is_arrested")
    gender = F.col("driver_gender")
    values = {
        "driver_gender": F.when(gender == "male", "M").when(gender == "female", "F").otherwise("Unknown"),
        "violation": F.coalesce("violation", F.lit("Other")),
        "search_conducted": F.coalesce(F.col("search_conducted") == "1", F.lit(False)),
        "search_type": F.when(F.col("search_type") == "", "No_search").otherwise(F.col("search_type")),
        "is_arrested": F.coalesce("is_arrested", F.lit(False)),
        "stop_duration": F.when(F.col("stop_duration") != WILDCARD, F.col("stop_duration")),
        "drug_related_stop": F.coalesce(F.col("drugs_related_stop") == "1", F.lit(False)),
        "driver_race": F.lit("Unknown"),
    }
    columns = [values.get(f.name, F.col(f.name)).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields]
    return entries.join(known, "request_id").select("request_id", *columns)
