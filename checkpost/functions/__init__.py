"""Shared column expressions: parsing, rounding, grouping labels and rates."""

from checkpost.functions.expressions import (
    age_group,
    age_number,
    day_period,
    duration_minutes,
    flag_is_readable,
    flag_is_true,
    half_up_ratio,
    is_marker_or_null,
    marker_to_null,
    mean,
    normal_name,
    parse_stop_date,
    parse_stop_time,
    rate,
    round_half_up_int,
    stop_hour,
    top_k,
)

__all__ = [
    "age_group", "age_number", "day_period", "duration_minutes", "flag_is_readable",
    "flag_is_true", "half_up_ratio", "is_marker_or_null", "marker_to_null", "mean", "normal_name",
    "parse_stop_date", "parse_stop_time", "rate", "round_half_up_int", "stop_hour", "top_k",
]
