"""All question reports from one pass over the ledger.

Running the 21 reports one by one scans the ledger 21 times. Here one
grouping-sets aggregation computes, for each of the eleven groupings the
reports need, the counts and sums they are made of: rows, flagged rows,
duration and age sums. Spark expands each ledger row once per grouping in
memory, combines map-side and shuffles once. The result is small next to
the ledger (its largest part has one row per plate) and is stored once;
every report is then a cheap query over it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkpost.functions import age_group, day_period, duration_minutes, half_up_ratio, stop_hour, top_k

KEY_COLUMNS = ["vehicle_number", "age_group", "country_name", "driver_gender", "driver_race", "hour", "violation",
               "year", "month"]

GROUPINGS = {
    "vehicle": ["vehicle_number"],
    "age_group": ["age_group"],
    "country_gender": ["country_name", "driver_gender"],
    "gender_race": ["driver_gender", "driver_race"],
    "hour": ["hour"],
    "violation": ["violation"],
    "country": ["country_name"],
    "country_violation": ["country_name", "violation"],
    "country_year": ["country_name", "year"],
    "age_gender_violation": ["age_group", "driver_gender", "violation"],
    "year_month_hour": ["year", "month", "hour"],
}


def grouping_id_of(keys: list[str]) -> int:
    """Spark's grouping id of a grouping over KEY_COLUMNS: a 1 bit for each column left out."""
    n = len(KEY_COLUMNS)
    return sum(1 << (n - 1 - i) for i, c in enumerate(KEY_COLUMNS) if c not in keys)


def _flag(c: str):
    return F.coalesce(F.col(c), F.lit(False))


def ledger_summary(ledger: DataFrame) -> DataFrame:
    """Counts and sums per grouping, tagged with the grouping id `gid`."""
    rows = ledger.select(
        "vehicle_number",
        age_group("driver_age").alias("age_group"),
        "country_name", "driver_gender", "driver_race",
        stop_hour("stop_time").alias("hour"),
        "violation",
        F.year("stop_date").cast("bigint").alias("year"),
        F.month("stop_date").cast("bigint").alias("month"),
        _flag("search_conducted").alias("searched"),
        _flag("is_arrested").alias("arrested"),
        _flag("drug_related_stop").alias("drugs"),
        duration_minutes("stop_duration").alias("minutes"),
        F.col("driver_age").alias("age"),
        (F.col("driver_age").isNotNull() & F.col("driver_gender").isNotNull()).alias("known"),
    )
    return rows.groupingSets(list(GROUPINGS.values()), *KEY_COLUMNS).agg(
        F.grouping_id().alias("gid"),
        F.count(F.lit(1)).alias("n"),
        F.count_if("searched").alias("n_search"),
        F.count_if("arrested").alias("n_arrest"),
        F.count_if("drugs").alias("n_drug"),
        F.sum("minutes").alias("sum_minutes"),
        F.count("minutes").alias("n_minutes"),
        F.sum(F.col("age").cast("decimal(38,0)")).alias("sum_age"),
        F.count("age").alias("n_age"),
        F.count_if(F.col("age") < 25).alias("n_young"),
        F.count_if("known").alias("n_known"),
    )


def part(summary: DataFrame, grouping: str) -> DataFrame:
    """The rows of one grouping, with its key columns and the measures."""
    keys = GROUPINGS[grouping]
    measures = [c for c in summary.columns if c not in KEY_COLUMNS and c != "gid"]
    return summary.where(F.col("gid") == grouping_id_of(keys)).select(*keys, *measures)


def _rate(n: str, d: str, places: int = 4):
    return half_up_ratio(F.col(n) * 100, F.col(d), places)


def reports_from_summary(s: DataFrame) -> dict[str, DataFrame]:
    """Every question report, derived from a stored ledger summary."""
    veh, viol, ctry = part(s, "vehicle"), part(s, "violation"), part(s, "country")
    by_hour = part(s, "hour")
    out = {}
    out["top_drug_vehicles"] = top_k(
        veh.where(F.col("n_drug") > 0).select("vehicle_number", F.col("n_drug").alias("total_drug_stops")),
        10, [F.col("total_drug_stops").desc()], ["vehicle_number"])
    out["top_searched_vehicles"] = top_k(
        veh.where(F.col("n_search") > 0).select("vehicle_number", F.col("n_search").alias("total_searches")),
        10, [F.col("total_searches").desc()], ["vehicle_number"])
    out["arrest_rate_by_age_group"] = part(s, "age_group").select(
        "age_group", _rate("n_arrest", "n").alias("arrest_rate")).orderBy(F.col("arrest_rate").desc(), "age_group")
    out["gender_by_country"] = part(s, "country_gender").select(
        "country_name", "driver_gender", F.col("n").alias("total_stops"))
    out["search_rate_by_race_gender"] = top_k(
        part(s, "gender_race").select("driver_gender", "driver_race", _rate("n_search", "n").alias("search_rate")),
        5, [F.col("search_rate").desc()], ["driver_gender", "driver_race"])
    out["stops_by_hour"] = by_hour.select(F.col("hour").alias("hour_of_day"), F.col("n").alias("total_stops"))
    out["avg_duration_by_violation"] = viol.select(
        "violation", half_up_ratio(F.col("sum_minutes"), F.col("n_minutes"), 4).alias("avg_duration"))
    out["night_day_arrest_rate"] = (
        by_hour.groupBy(day_period("hour").alias("period"))
        .agg(F.sum("n_arrest").alias("a"), F.sum("n").alias("n"))
        .select("period", _rate("a", "n").alias("arrest_rate"))
    )
    out["violation_search_arrest_rates"] = top_k(
        viol.select("violation", _rate("n_search", "n").alias("search_rate"), _rate("n_arrest", "n").alias("arrest_rate")),
        10, [F.col("search_rate").desc(), F.col("arrest_rate").desc()], ["violation"])
    out["young_driver_violations"] = viol.where(F.col("n_young") > 0).select(
        "violation", F.col("n_young").alias("total_stops"))
    out["rarely_escalated_violations"] = top_k(
        viol, 5, [((F.col("n_search") + F.col("n_arrest")).cast("double") / F.col("n")).asc()], ["violation"]
    ).select("violation", _rate("n_search", "n").alias("search_rate"), _rate("n_arrest", "n").alias("arrest_rate"))
    out["most_searched_country"] = top_k(
        ctry.select("country_name", F.col("n").alias("total_stops"), F.col("n_search").alias("total_searches")),
        1, [F.col("total_searches").desc()], ["country_name"])
    out["drug_rate_by_country"] = ctry.select(
        "country_name", F.col("n").alias("total_stops"), F.col("n_drug").alias("drug_stops"),
        _rate("n_drug", "n").alias("drug_rate"))
    out["arrest_rate_by_country_violation"] = part(s, "country_violation").select(
        "country_name", "violation", _rate("n_arrest", "n").alias("arrest_rate"))
    out["searches_by_country"] = top_k(
        ctry.where(F.col("n_search") > 0).select("country_name", F.col("n_search").alias("total_searches")),
        10, [F.col("total_searches").desc()], ["country_name"])
    out["yearly_stops_by_country"] = part(s, "country_year").select(
        "country_name", "year", F.col("n").alias("total_stops"), F.col("n_arrest").alias("total_arrests"))
    out["violations_by_age_gender"] = part(s, "age_gender_violation").where(F.col("n_known") > 0).select(
        "age_group", "driver_gender", "violation", F.col("n_known").alias("total_violations"))
    out["stops_by_year_month_hour"] = part(s, "year_month_hour").select(
        "year", "month", "hour", F.col("n").alias("total_stops"))
    stats = viol.select(
        "violation", F.col("n").alias("total_stops"), F.col("n_search").alias("total_searches"),
        F.col("n_arrest").alias("total_arrests"),
        _rate("n_search", "n", 2).alias("search_rate_percent"), _rate("n_arrest", "n", 2).alias("arrest_rate_percent"))
    from checkpost.operators.questions import rank_desc

    ranked = rank_desc(rank_desc(stats, "search_rate_percent", "search_rank"), "arrest_rate_percent", "arrest_rank")
    out["violation_rankings"] = top_k(
        ranked, 10, [F.col("search_rate_percent").desc(), F.col("arrest_rate_percent").desc()], ["violation"])
    out["demographics_by_country"] = part(s, "country_gender").select(
        "country_name", "driver_gender", half_up_ratio(F.col("sum_age"), F.col("n_age"), 4).alias("avg_age"),
        F.col("n").alias("total_stops"))
    out["top_arrest_violations"] = top_k(
        viol.select("violation", _rate("n_arrest", "n").alias("arrest_rate"), F.col("n").alias("total_stops")),
        5, [F.col("arrest_rate").desc()], ["violation"])
    return out
