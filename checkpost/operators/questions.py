"""The question reports over the stop ledger.

Each report is a function from the ledger DataFrame to a result DataFrame.
Conventions shared by all of them:

* rows are counted as stored, repeated rows included;
* text keys are compared exactly and a NULL key is a group of its own;
* a rate is 100 x rows with the flag true / all rows of the group, a NULL
  flag counting as not true, rounded half up (4 places unless stated);
* a top-k report breaks ties by its grouping keys ascending, NULL first.

Every report is a single aggregation: a map-side partial aggregate, one
shuffle on the grouping keys and a final aggregate. Top-k reports finish
with Spark's per-partition top-k, so no report sorts the whole ledger.
Hot keys (a placeholder plate holding a tenth of all rows, say) are folded
by the partial aggregate before the shuffle, so they never weigh on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from checkpost.functions import (
    age_group,
    day_period,
    duration_minutes,
    half_up_ratio,
    mean,
    rate,
    stop_hour,
    top_k,
)


def count_true(flag: str):
    """Aggregate: rows whose flag is true (a NULL flag is not true)."""
    return F.count_if(F.coalesce(F.col(flag), F.lit(False)))


def rank_desc(df: DataFrame, value: str, name: str) -> DataFrame:
    """Add the descending RANK of `value` over all rows of `df`; equal values share a rank, the next skips.

    Meant for aggregated tables with one row per category (one per violation
    label, say): the window runs in a single partition over those rows, after
    the ledger has been reduced by a distributed aggregation, so the ledger is
    scanned once and only the per-category table meets in one task.
    """
    return df.withColumn(name, F.rank().over(Window.orderBy(F.col(value).desc())).cast("bigint"))


# ---- simple questions ------------------------------------------------------

def top_drug_vehicles(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The k vehicles with the most drug-related stops."""
    counts = (
        ledger.where(F.col("drug_related_stop"))
        .groupBy("vehicle_number")
        .agg(F.count(F.lit(1)).alias("total_drug_stops"))
    )
    return top_k(counts, k, [F.col("total_drug_stops").desc()], ["vehicle_number"])


def top_searched_vehicles(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The k vehicles searched most often."""
    counts = (
        ledger.where(F.col("search_conducted"))
        .groupBy("vehicle_number")
        .agg(F.count(F.lit(1)).alias("total_searches"))
    )
    return top_k(counts, k, [F.col("total_searches").desc()], ["vehicle_number"])


def arrest_rate_by_age_group(ledger: DataFrame) -> DataFrame:
    """Arrest rate per driver age group (Under 25, 25-40, 41-60, 60+)."""
    return (
        ledger.groupBy(age_group("driver_age").alias("age_group"))
        .agg(rate("is_arrested", 4).alias("arrest_rate"))
        .orderBy(F.col("arrest_rate").desc(), "age_group")
    )


def gender_by_country(ledger: DataFrame) -> DataFrame:
    """Stop counts per country and driver gender."""
    return (
        ledger.groupBy("country_name", "driver_gender")
        .agg(F.count(F.lit(1)).alias("total_stops"))
        .orderBy(F.col("country_name").asc_nulls_first(), F.col("driver_gender").asc_nulls_first())
    )


def search_rate_by_race_gender(ledger: DataFrame, k: int = 5) -> DataFrame:
    """The k gender and race combinations with the highest search rate."""
    rates = ledger.groupBy("driver_gender", "driver_race").agg(rate("search_conducted", 4).alias("search_rate"))
    return top_k(rates, k, [F.col("search_rate").desc()], ["driver_gender", "driver_race"])


def stops_by_hour(ledger: DataFrame) -> DataFrame:
    """Stop counts for every hour of day present, the unknown hour included."""
    return (
        ledger.groupBy(stop_hour("stop_time").alias("hour_of_day"))
        .agg(F.count(F.lit(1)).alias("total_stops"))
        .orderBy(F.col("total_stops").desc(), F.col("hour_of_day").asc_nulls_first())
    )


def avg_duration_by_violation(ledger: DataFrame) -> DataFrame:
    """Average stop duration in minutes per violation."""
    return (
        ledger.groupBy("violation")
        .agg(mean(duration_minutes("stop_duration"), 4).alias("avg_duration"))
        .orderBy(F.col("avg_duration").desc_nulls_last(), F.col("violation").asc_nulls_first())
    )


def night_day_arrest_rate(ledger: DataFrame) -> DataFrame:
    """Arrest rate of night stops (20:00-04:59) against day stops; an unknown time is day."""
    return ledger.groupBy(day_period(stop_hour("stop_time")).alias("period")).agg(
        rate("is_arrested", 4).alias("arrest_rate")
    )


def violation_search_arrest_rates(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The k violations with the highest search rate, with their arrest rates."""
    rates = ledger.groupBy("violation").agg(
        rate("search_conducted", 4).alias("search_rate"),
        rate("is_arrested", 4).alias("arrest_rate"),
    )
    return top_k(rates, k, [F.col("search_rate").desc(), F.col("arrest_rate").desc()], ["violation"])


def young_driver_violations(ledger: DataFrame, below: int = 25) -> DataFrame:
    """Violation counts among drivers younger than `below`; unknown ages are left out."""
    return (
        ledger.where(F.col("driver_age") < below)
        .groupBy("violation")
        .agg(F.count(F.lit(1)).alias("total_stops"))
        .orderBy(F.col("total_stops").desc(), F.col("violation").asc_nulls_first())
    )


def rarely_escalated_violations(ledger: DataFrame, k: int = 5) -> DataFrame:
    """The k violations with the smallest sum of search and arrest fractions.

    The order uses the unrounded sum; the returned rates are rounded.
    """
    stats = ledger.groupBy("violation").agg(
        F.count(F.lit(1)).alias("n"),
        count_true("search_conducted").alias("s"),
        count_true("is_arrested").alias("a"),
    )
    ordered = top_k(stats, k, [((F.col("s") + F.col("a")).cast("double") / F.col("n")).asc()], ["violation"])
    return ordered.select(
        "violation",
        half_up_ratio(F.col("s") * 100, F.col("n"), 4).alias("search_rate"),
        half_up_ratio(F.col("a") * 100, F.col("n"), 4).alias("arrest_rate"),
    )


def most_searched_country(ledger: DataFrame) -> DataFrame:
    """The one country with the most searches, with its stop and search counts."""
    stats = ledger.groupBy("country_name").agg(
        F.count(F.lit(1)).alias("total_stops"),
        count_true("search_conducted").alias("total_searches"),
    )
    return top_k(stats, 1, [F.col("total_searches").desc()], ["country_name"])


def drug_rate_by_country(ledger: DataFrame) -> DataFrame:
    """Drug-related stop rate per country, highest first."""
    return (
        ledger.groupBy("country_name")
        .agg(
            F.count(F.lit(1)).alias("total_stops"),
            count_true("drug_related_stop").alias("drug_stops"),
            rate("drug_related_stop", 4).alias("drug_rate"),
        )
        .orderBy(F.col("drug_rate").desc(), F.col("country_name").asc_nulls_first())
    )


def arrest_rate_by_country_violation(ledger: DataFrame) -> DataFrame:
    """Arrest rate for every country and violation pair present."""
    return (
        ledger.groupBy("country_name", "violation")
        .agg(rate("is_arrested", 4).alias("arrest_rate"))
        .orderBy(F.col("arrest_rate").desc(), F.col("country_name").asc_nulls_first(),
                 F.col("violation").asc_nulls_first())
    )


def searches_by_country(ledger: DataFrame, k: int = 10) -> DataFrame:
    """The k countries with the most searches; countries with none are absent."""
    counts = (
        ledger.where(F.col("search_conducted"))
        .groupBy("country_name")
        .agg(F.count(F.lit(1)).alias("total_searches"))
    )
    return top_k(counts, k, [F.col("total_searches").desc()], ["country_name"])


# ---- advanced questions ----------------------------------------------------

def yearly_stops_by_country(ledger: DataFrame) -> DataFrame:
    """Stops and arrests per country and calendar year."""
    return (
        ledger.groupBy("country_name", F.year("stop_date").cast("bigint").alias("year"))
        .agg(F.count(F.lit(1)).alias("total_stops"), count_true("is_arrested").alias("total_arrests"))
        .orderBy(F.col("country_name").asc_nulls_first(), F.col("year").asc_nulls_first())
    )


def violations_by_age_gender(ledger: DataFrame) -> DataFrame:
    """Violation counts per age group and gender, over rows with known age and gender."""
    return (
        ledger.where(F.col("driver_age").isNotNull() & F.col("driver_gender").isNotNull())
        .groupBy(age_group("driver_age").alias("age_group"), "driver_gender", "violation")
        .agg(F.count(F.lit(1)).alias("total_violations"))
        .orderBy("age_group", "driver_gender", F.col("total_violations").desc(),
                 F.col("violation").asc_nulls_first())
    )


def stops_by_year_month_hour(ledger: DataFrame) -> DataFrame:
    """Stop counts per year, month and hour of day; no subtotals, no empty periods."""
    return (
        ledger.groupBy(
            F.year("stop_date").cast("bigint").alias("year"),
            F.month("stop_date").cast("bigint").alias("month"),
            stop_hour("stop_time").alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("total_stops"))
        .orderBy(F.col("year").asc_nulls_first(), F.col("month").asc_nulls_first(), F.col("hour").asc_nulls_first())
    )


def violation_rankings(ledger: DataFrame, k: int = 10) -> DataFrame:
    """Violations with search and arrest counts, rates (2 places) and ranks; the top k by search rate.

    Ranks are taken over all violations before the limit, on the rounded
    rates; equal rates share a rank and the next rank skips.
    """
    stats = ledger.groupBy("violation").agg(
        F.count(F.lit(1)).alias("total_stops"),
        count_true("search_conducted").alias("total_searches"),
        count_true("is_arrested").alias("total_arrests"),
    ).withColumns({
        "search_rate_percent": half_up_ratio(F.col("total_searches") * 100, F.col("total_stops"), 2),
        "arrest_rate_percent": half_up_ratio(F.col("total_arrests") * 100, F.col("total_stops"), 2),
    })
    ranked = rank_desc(rank_desc(stats, "search_rate_percent", "search_rank"), "arrest_rate_percent", "arrest_rank")
    top = top_k(ranked, k, [F.col("search_rate_percent").desc(), F.col("arrest_rate_percent").desc()],
                ["violation"])
    return top.select(
        "violation", "total_stops", "total_searches", "total_arrests",
        "search_rate_percent", "arrest_rate_percent", "search_rank", "arrest_rank",
    )


def demographics_by_country(ledger: DataFrame) -> DataFrame:
    """Average driver age and stop count per country and gender."""
    return (
        ledger.groupBy("country_name", "driver_gender")
        .agg(mean("driver_age", 4).alias("avg_age"), F.count(F.lit(1)).alias("total_stops"))
        .orderBy(F.col("country_name").asc_nulls_first(), F.col("total_stops").desc(),
                 F.col("driver_gender").asc_nulls_first())
    )


def top_arrest_violations(ledger: DataFrame, k: int = 5) -> DataFrame:
    """The k violations with the highest arrest rate, with no minimum group size."""
    stats = ledger.groupBy("violation").agg(
        rate("is_arrested", 4).alias("arrest_rate"), F.count(F.lit(1)).alias("total_stops")
    )
    return top_k(stats, k, [F.col("arrest_rate").desc()], ["violation"])


# ---- further ledger reports ------------------------------------------------

def vehicle_stop_summary(ledger: DataFrame) -> DataFrame:
    """Per vehicle: stops, searches, drug-related stops, arrests, first and last stop date."""
    return ledger.groupBy("vehicle_number").agg(
        F.count(F.lit(1)).alias("stops"),
        count_true("search_conducted").alias("searches"),
        count_true("drug_related_stop").alias("drug_stops"),
        count_true("is_arrested").alias("arrests"),
        F.min("stop_date").alias("first_stop_date"),
        F.max("stop_date").alias("last_stop_date"),
    )


def monthly_country_arrest_trend(ledger: DataFrame) -> DataFrame:
    """Stops, arrests and arrest rate (2 places) per country and calendar month."""
    return (
        ledger.groupBy(
            "country_name",
            F.year("stop_date").cast("bigint").alias("year"),
            F.month("stop_date").cast("bigint").alias("month"),
        )
        .agg(
            F.count(F.lit(1)).alias("stops"),
            count_true("is_arrested").alias("arrests"),
            rate("is_arrested", 2).alias("arrest_rate"),
        )
        .orderBy(F.col("country_name").asc_nulls_first(), F.col("year").asc_nulls_first(),
                 F.col("month").asc_nulls_first())
    )


def gender_share_by_country(ledger: DataFrame) -> DataFrame:
    """Each gender's share of the stops within its country (4 places)."""
    counts = ledger.groupBy("country_name", "driver_gender").agg(F.count(F.lit(1)).alias("stops"))
    country_total = F.sum("stops").over(Window.partitionBy("country_name"))
    return counts.select(
        "country_name", "driver_gender", "stops",
        half_up_ratio(F.col("stops") * 100, country_total, 4).alias("share_percent"),
    )


# Reports a user picks by name, in the order the dashboard lists them.
SIMPLE_QUESTIONS = {
    "top_drug_vehicles": top_drug_vehicles,
    "top_searched_vehicles": top_searched_vehicles,
    "arrest_rate_by_age_group": arrest_rate_by_age_group,
    "gender_by_country": gender_by_country,
    "search_rate_by_race_gender": search_rate_by_race_gender,
    "stops_by_hour": stops_by_hour,
    "avg_duration_by_violation": avg_duration_by_violation,
    "night_day_arrest_rate": night_day_arrest_rate,
    "violation_search_arrest_rates": violation_search_arrest_rates,
    "young_driver_violations": young_driver_violations,
    "rarely_escalated_violations": rarely_escalated_violations,
    "most_searched_country": most_searched_country,
    "drug_rate_by_country": drug_rate_by_country,
    "arrest_rate_by_country_violation": arrest_rate_by_country_violation,
    "searches_by_country": searches_by_country,
}

ADVANCED_QUESTIONS = {
    "yearly_stops_by_country": yearly_stops_by_country,
    "violations_by_age_gender": violations_by_age_gender,
    "stops_by_year_month_hour": stops_by_year_month_hour,
    "violation_rankings": violation_rankings,
    "demographics_by_country": demographics_by_country,
    "top_arrest_violations": top_arrest_violations,
}

QUESTIONS = {**SIMPLE_QUESTIONS, **ADVANCED_QUESTIONS}


def run_question(ledger: DataFrame, name: str) -> DataFrame:
    """Run the question report called `name` over the ledger."""
    try:
        report = QUESTIONS[name]
    except KeyError:
        raise KeyError(f"no question named {name!r}; choose one of {sorted(QUESTIONS)}") from None
    return ledger.transform(report)


def search_type_breakdown(ledger: DataFrame) -> DataFrame:
    """Per kind of search: stops that list it, arrests, drug-related stops and the arrest rate.

    A search type may list several kinds separated by commas; each kind,
    without outer spaces, counts for the stop. Stops with no search
    ('No_search') or no type are left out. Exploding multiplies a stop by
    the few kinds it lists, before a map-side combined aggregation.
    """
    kinds = (
        ledger.where(F.col("search_type").isNotNull() & (F.col("search_type") != "No_search"))
        .select(F.explode(F.array_distinct(F.transform(F.split("search_type", ","), F.trim))).alias("search_kind"), "is_arrested", "drug_related_stop")
        .where(F.col("search_kind") != "")
    )
    return kinds.groupBy("search_kind").agg(
        F.count(F.lit(1)).alias("stops"),
        count_true("is_arrested").alias("arrests"),
        count_true("drug_related_stop").alias("drug_stops"),
        rate("is_arrested", 4).alias("arrest_rate"),
    )


# Accented and typographic letters and the plain letters they fold to, position by position.
ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿ’‘"
PLAIN = "aaaaaaceeeeiiiinooooouuuuyy''"


def country_key(c):
    """A country text folded for grouping variants: accents and case folded, dots dropped, spaces collapsed."""
    folded = F.translate(F.lower(F.col(c) if isinstance(c, str) else c), ACCENTED, PLAIN)
    return F.trim(F.regexp_replace(F.regexp_replace(folded, r"\.", ""), r"\s+", " "))


def country_name_variants(ledger: DataFrame) -> DataFrame:
    """Country texts that fold to the same key, with the rows of each variant.

    One row per (country_key, country_name) for keys spelled more than one
    way: rows of the variant, rows of the key, and how many variants the key
    has. Counting is one aggregation per variant; the per-key totals are a
    window over those few aggregated rows.
    """
    from pyspark.sql import Window as W

    per_variant = (
        ledger.where(F.col("country_name").isNotNull())
        .groupBy("country_name")
        .agg(F.count(F.lit(1)).alias("rows"))
        .withColumn("country_key", country_key("country_name"))
    )
    by_key = W.partitionBy("country_key")
    return (
        per_variant.withColumns({
            "key_rows": F.sum("rows").over(by_key),
            "variants": F.count(F.lit(1)).over(by_key),
        })
        .where(F.col("variants") > 1)
        .select("country_key", "country_name", "rows", "key_rows", "variants")
    )
