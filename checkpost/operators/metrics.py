"""Headline figures and chart tables of the dashboard page."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from checkpost.functions import duration_minutes, half_up_ratio, mean, rate, stop_hour, top_k
from checkpost.functions.expressions import fixed_decimals
from checkpost.operators.questions import count_true


def avg_stop_duration(ledger: DataFrame) -> DataFrame:
    """Mean stop duration in minutes (leading number of the label), 2 places."""
    return ledger.agg(mean(duration_minutes("stop_duration"), 2).alias("average_stop_duration"))


def avg_driver_age(ledger: DataFrame) -> DataFrame:
    """Mean driver age, 1 place."""
    return ledger.agg(mean("driver_age", 1).alias("avg_driver_age"))


def overall_arrest_rate(ledger: DataFrame) -> DataFrame:
    """Share of all stops that ended in arrest, 2 places; NULL for an empty ledger."""
    return ledger.agg(rate("is_arrested", 2).alias("arrest_rate"))


def peak_stop_hour(ledger: DataFrame) -> DataFrame:
    """The busiest hour of day (possibly the unknown hour) and its count."""
    counts = ledger.groupBy(stop_hour("stop_time").alias("peak_hour")).agg(F.count(F.lit(1)).alias("cnt"))
    return top_k(counts, 1, [F.col("cnt").desc()], ["peak_hour"])


def top_violation(ledger: DataFrame) -> DataFrame:
    """The most common violation and its count."""
    counts = ledger.groupBy("violation").agg(F.count(F.lit(1)).alias("cnt"))
    return top_k(counts, 1, [F.col("cnt").desc()], ["violation"])


def stops_by_violation(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The k most common violations with their stop counts (the bar chart)."""
    counts = ledger.groupBy("violation").agg(F.count(F.lit(1)).alias("total_stops"))
    return top_k(counts, k, [F.col("total_stops").desc()], ["violation"])


def gender_distribution(ledger: DataFrame) -> DataFrame:
    """Stops per driver gender and the gender's share of all stops (the donut chart).

    The total is summed over the handful of aggregated gender rows, not over
    the ledger, so the window holds one row per gender value.
    """
    counts = ledger.groupBy("driver_gender").agg(F.count(F.lit(1)).alias("total"))
    all_rows = F.sum("total").over(Window.partitionBy())
    return counts.select("driver_gender", "total", half_up_ratio(F.col("total") * 100, all_rows, 4).alias("share_percent"))


# Grouping ids of the page summary over (hour, violation, driver_gender): a 1 bit per column left out.
WHOLE, BY_HOUR, BY_VIOLATION, BY_GENDER = 7, 3, 5, 6


def page_summary(ledger: DataFrame) -> DataFrame:
    """Everything the dashboard's figures and charts need, from one scan of the ledger.

    One grouping-sets aggregation gives the whole-ledger sums (for the three
    averages) and the row counts per hour, per violation and per gender,
    tagged with the grouping id `gid`; the result has a few hundred rows.
    """
    rows = ledger.select(
        duration_minutes("stop_duration").alias("minutes"),
        F.col("driver_age"),
        F.coalesce(F.col("is_arrested"), F.lit(False)).alias("arrested"),
        stop_hour("stop_time").alias("hour"),
        F.col("violation"),
        F.col("driver_gender"),
    )
    return rows.groupingSets([[], ["hour"], ["violation"], ["driver_gender"]], "hour", "violation", "driver_gender").agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        F.sum("minutes").alias("sum_minutes"),
        F.count("minutes").alias("n_minutes"),
        F.sum(F.col("driver_age").cast("decimal(38,0)")).alias("sum_age"),
        F.count("driver_age").alias("n_age"),
        F.count_if("arrested").alias("n_arrested"),
    )


def headline_from_summary(parts: DataFrame) -> DataFrame:
    """The five headline figures as values, one row always, from a page summary."""
    def smallest_first(key: str, gid: int):
        return F.min(F.when(F.col("gid") == gid,
                            F.struct((-F.col("n")).alias("o"), F.col(key).isNotNull().alias("p"),
                                     F.col(key).alias("v"), F.col("n").alias("n"))))

    whole = F.col("gid") == WHOLE
    return parts.agg(
        F.max(F.when(whole, half_up_ratio(F.col("sum_minutes"), F.col("n_minutes"), 2))).alias("average_stop_duration"),
        F.max(F.when(whole, half_up_ratio(F.col("sum_age"), F.col("n_age"), 1))).alias("avg_driver_age"),
        F.max(F.when(whole, half_up_ratio(F.col("n_arrested") * 100, F.col("n"), 2))).alias("arrest_rate"),
        smallest_first("hour", BY_HOUR).alias("peak"),
        smallest_first("violation", BY_VIOLATION).alias("top"),
    ).select(
        "average_stop_duration", "avg_driver_age", "arrest_rate",
        F.col("peak.v").alias("peak_hour"), F.col("peak.n").alias("peak_hour_stops"),
        F.col("top.v").alias("top_violation"), F.col("top.n").alias("top_violation_stops"),
    )


def headline_figures(ledger: DataFrame) -> DataFrame:
    """The five headline figures as values, one row always, from one scan of the ledger.

    Columns: average_stop_duration, avg_driver_age, arrest_rate, peak_hour,
    peak_hour_stops, top_violation, top_violation_stops.
    """
    return headline_from_summary(page_summary(ledger))


def labels_of(h: DataFrame) -> DataFrame:
    """Headline figures as display labels, 'N/A' for a missing value."""
    na = F.lit("N/A")
    return h.select(
        F.coalesce(F.concat(fixed_decimals("average_stop_duration", 2), F.lit(" min")), na).alias("average_stop_duration"),
        F.coalesce(F.concat(fixed_decimals("avg_driver_age", 1), F.lit(" yrs")), na).alias("avg_driver_age"),
        F.coalesce(F.concat(fixed_decimals("arrest_rate", 2), F.lit("%")), na).alias("arrest_rate"),
        F.coalesce(F.concat(F.col("peak_hour").cast("string"), F.lit(":00")), na).alias("peak_stop_hour"),
        F.coalesce(F.col("top_violation"), na).alias("top_violation"),
    )


def key_metrics(ledger: DataFrame) -> DataFrame:
    """The five headline figures as display labels, 'N/A' for a missing value."""
    return labels_of(headline_figures(ledger))


def stops_by_violation_from_summary(parts: DataFrame, k: int = 10) -> DataFrame:
    """The bar chart (the k most common violations) from a page summary."""
    counts = parts.where(F.col("gid") == BY_VIOLATION).select("violation", F.col("n").alias("total_stops"))
    return top_k(counts, k, [F.col("total_stops").desc()], ["violation"])


def gender_distribution_from_summary(parts: DataFrame) -> DataFrame:
    """The donut chart (stops and share per gender) from a page summary."""
    counts = parts.where(F.col("gid") == BY_GENDER).select("driver_gender", F.col("n").alias("total"))
    all_rows = F.sum("total").over(Window.partitionBy())
    return counts.select("driver_gender", "total", half_up_ratio(F.col("total") * 100, all_rows, 4).alias("share_percent"))


__all__ = [
    "avg_stop_duration", "avg_driver_age", "overall_arrest_rate", "peak_stop_hour", "top_violation",
    "stops_by_violation", "gender_distribution", "headline_figures", "key_metrics", "count_true",
    "page_summary", "headline_from_summary", "labels_of", "stops_by_violation_from_summary",
    "gender_distribution_from_summary",
]
