"""Report jobs: each reads the stored ledger from a data folder and runs one report.

Every job takes (spark, base) where `base` is the folder holding the tables,
and returns the lazy result DataFrame; nothing runs until an action.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checkpost.operators import catalogue, comparisons, metrics, profiling, questions, sketches
from checkpost.plans import tables
from checkpost.session import run_dir


def _on_ledger(report, **params):
    def job(spark: SparkSession, base: str) -> DataFrame:
        return report(tables.ledger(spark, base), **params)

    job.__name__ = report.__name__
    job.__qualname__ = report.__name__
    job.__doc__ = f"Read the ledger under `base` and run: {report.__doc__.splitlines()[0]}"
    return job


# Headline figures and chart tables.
avg_stop_duration = _on_ledger(metrics.avg_stop_duration)
avg_driver_age = _on_ledger(metrics.avg_driver_age)
overall_arrest_rate = _on_ledger(metrics.overall_arrest_rate)
peak_stop_hour = _on_ledger(metrics.peak_stop_hour)
top_violation = _on_ledger(metrics.top_violation)
key_metrics = _on_ledger(metrics.key_metrics)
stops_by_violation = _on_ledger(metrics.stops_by_violation)
gender_distribution = _on_ledger(metrics.gender_distribution)

# Simple questions.
top_drug_vehicles = _on_ledger(questions.top_drug_vehicles)
top_searched_vehicles = _on_ledger(questions.top_searched_vehicles)
arrest_rate_by_age_group = _on_ledger(questions.arrest_rate_by_age_group)
gender_by_country = _on_ledger(questions.gender_by_country)
search_rate_by_race_gender = _on_ledger(questions.search_rate_by_race_gender)
stops_by_hour = _on_ledger(questions.stops_by_hour)
avg_duration_by_violation = _on_ledger(questions.avg_duration_by_violation)
night_day_arrest_rate = _on_ledger(questions.night_day_arrest_rate)
violation_search_arrest_rates = _on_ledger(questions.violation_search_arrest_rates)
young_driver_violations = _on_ledger(questions.young_driver_violations)
rarely_escalated_violations = _on_ledger(questions.rarely_escalated_violations)
most_searched_country = _on_ledger(questions.most_searched_country)
drug_rate_by_country = _on_ledger(questions.drug_rate_by_country)
arrest_rate_by_country_violation = _on_ledger(questions.arrest_rate_by_country_violation)
searches_by_country = _on_ledger(questions.searches_by_country)

# Advanced questions.
yearly_stops_by_country = _on_ledger(questions.yearly_stops_by_country)
violations_by_age_gender = _on_ledger(questions.violations_by_age_gender)
stops_by_year_month_hour = _on_ledger(questions.stops_by_year_month_hour)
violation_rankings = _on_ledger(questions.violation_rankings)
demographics_by_country = _on_ledger(questions.demographics_by_country)
top_arrest_violations = _on_ledger(questions.top_arrest_violations)

# Further ledger reports.
vehicle_stop_summary = _on_ledger(questions.vehicle_stop_summary)
monthly_country_arrest_trend = _on_ledger(questions.monthly_country_arrest_trend)
gender_share_by_country = _on_ledger(questions.gender_share_by_country)
search_type_breakdown = _on_ledger(questions.search_type_breakdown)
country_name_variants = _on_ledger(questions.country_name_variants)

# Ledger profiles.
preview_ledger = _on_ledger(profiling.preview)
ledger_column_profile = _on_ledger(profiling.column_profile)
describe_ledger_numeric = _on_ledger(profiling.describe_numeric)
distinct_stop_durations = _on_ledger(profiling.distinct_stop_durations)

# Sketches.
approx_median_driver_age = _on_ledger(sketches.approx_median_age)
approx_age_quartiles = _on_ledger(sketches.approx_age_quartiles)
approx_distinct_vehicles_by_country = _on_ledger(sketches.approx_distinct_vehicles_by_country)
approx_top_searched_vehicles = _on_ledger(sketches.approx_top_searched_vehicles)


def _as_json_rows(label: str, df: DataFrame) -> DataFrame:
    """One output row per result row: the panel label and the row as JSON."""
    return df.select(F.lit(label).alias("panel"), F.to_json(F.struct(*df.columns), {"ignoreNullFields": "false"}).alias("row"))


def dashboard_refresh(spark: SparkSession, base: str) -> DataFrame:
    """One dashboard page run: the ledger preview, the headline labels and both chart tables.

    The ledger is read twice: once for the preview (a per-partition top-10)
    and once for a stored page summary from which the figures and both
    charts are taken. The result is a long table (panel, row) with each
    panel's rows as JSON text, so a page can render every panel from one
    result.
    """
    ledger = tables.ledger(spark, base)
    path = f"{run_dir(spark, 'dashboard_refresh')}/summary"
    metrics.page_summary(ledger).write.parquet(path)
    summary = spark.read.parquet(path)
    panels = [
        ("preview", profiling.preview(ledger)),
        ("key_metrics", metrics.labels_of(metrics.headline_from_summary(summary))),
        ("stops_by_violation", metrics.stops_by_violation_from_summary(summary)),
        ("gender_distribution", metrics.gender_distribution_from_summary(summary)),
    ]
    out = None
    for label, df in panels:
        part = _as_json_rows(label, df)
        out = part if out is None else out.unionByName(part)
    return out


def question_catalogue_run(spark: SparkSession, base: str) -> DataFrame:
    """Every simple and advanced question over the ledger, as (question, row) JSON rows.

    The ledger is read once: a grouping-sets summary of it is stored under
    the shared folder and every report is derived from that summary.
    """
    path = f"{run_dir(spark, 'question_catalogue_run')}/summary"
    catalogue.ledger_summary(tables.ledger(spark, base)).write.parquet(path)
    derived = catalogue.reports_from_summary(spark.read.parquet(path))
    out = None
    for name in questions.QUESTIONS:
        part = _as_json_rows(name, derived[name]).withColumnRenamed("panel", "question")
        out = part if out is None else out.unionByName(part)
    return out


def run_named_question(spark: SparkSession, base: str, name: str = "violation_rankings") -> DataFrame:
    """Run the one question report a user selects by name."""
    return questions.run_question(tables.ledger(spark, base), name)


# An example of a caller-written query: stops and searches per stop outcome.
EXAMPLE_LEDGER_SQL = """
SELECT stop_outcome, count(*) AS stops, count_if(search_conducted) AS searches
FROM police_logs
GROUP BY stop_outcome
"""


def query_ledger(ledger: DataFrame, sql: str, view: str = "police_logs") -> DataFrame:
    """Run caller-written Spark SQL against the ledger, visible under `view`.

    Errors in the SQL raise; an empty result keeps its schema.
    """
    ledger.createOrReplaceTempView(view)
    return ledger.sparkSession.sql(sql)


def run_sql_on_ledger(spark: SparkSession, base: str, sql: str = EXAMPLE_LEDGER_SQL) -> DataFrame:
    """Run a caller-written SQL query against the ledger table."""
    return query_ledger(tables.ledger(spark, base), sql)


def describe_catalogue() -> str:
    """Names of the reports a user can pick, as JSON text."""
    return json.dumps({"simple": list(questions.SIMPLE_QUESTIONS), "advanced": list(questions.ADVANCED_QUESTIONS)})


# ---- comparisons ------------------------------------------------------------

def race_search_disparity(spark: SparkSession, base: str) -> DataFrame:
    """Searches per race against those of comparable stops, and how often they find drugs."""
    return comparisons.race_search_disparity(tables.ledger(spark, base))


def repeat_stops_by_outcome(spark: SparkSession, base: str) -> DataFrame:
    """Per outcome, the stops whose vehicle was stopped again within a year."""
    return comparisons.repeat_stops_by_outcome(tables.ledger(spark, base))


def backtest_cohort_predictions(spark: SparkSession, base: str) -> DataFrame:
    """Accuracy of the cohort predictions on every past year, knowing only earlier ones."""
    return comparisons.backtest_cohort_predictions(tables.ledger(spark, base))
