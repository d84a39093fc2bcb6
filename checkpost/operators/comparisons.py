"""Reports that compare stops with similar ones, or with what happened later."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from checkpost.functions import age_group, day_period, half_up_ratio, stop_hour
from checkpost.operators.prediction import cohort_modes_from_counts, fold_ledger, wildcard_mask
from checkpost.schema import COHORT_KEYS, FALLBACK_OUTCOME, FALLBACK_VIOLATION, UNREGISTERED_PLATE

YEAR = 365


def race_search_disparity(ledger: DataFrame) -> DataFrame:
    """Searches of each race against what is usual for its stops, and how often they find drugs.

    Stops are comparable if they share country, violation, age group and time of
    day. Each stop is expected to be searched as often as comparable ones of any
    race are, so all expected searches add up to the real ones. The ledger is
    counted once; shares are taken from the counts.
    """
    searched = F.coalesce("search_conducted", F.lit(False))
    alike = {
        "country": F.col("country_name"),
        "charge": F.col("violation"),
        "ages": age_group("driver_age"),
        "period": day_period(stop_hour("stop_time")),
    }
    counts = ledger.groupBy("driver_race", *[c.alias(n) for n, c in alike.items()]).agg(
        F.count("*").alias("stops"),
        F.count_if(searched).alias("searches"),
        F.count_if(searched & F.coalesce("drug_related_stop", F.lit(False))).alias("drug_searches"),
    )
    group = Window.partitionBy(*alike)
    usual = F.sum("searches").over(group) / F.sum("stops").over(group)
    races = counts.withColumn("expected", F.col("stops") * usual).groupBy("driver_race")
    races = races.agg(*[F.sum(c).alias(c) for c in ("stops", "searches", "drug_searches")], F.sum("expected").alias("expected_searches"))
    return races.select(
        "driver_race",
        "stops",
        "searches",
        "expected_searches",
        F.when(F.col("expected_searches") > 0, F.try_divide("searches", "expected_searches")).alias("search_ratio"),
        "drug_searches",
        F.try_divide(F.lit(100) * F.col("drug_searches"), F.col("searches")).alias("hit_rate_percent"),
    )


def repeat_stops_by_outcome(ledger: DataFrame) -> DataFrame:
    """Per outcome, how many stops were followed by another of the same vehicle 1 to 365 days later.

    Stops without a date or a plate don't count, nor does the plate that stands for
    unregistered vehicles. Stops of the ledger's last 365 days only count as later
    ones. Stops are counted by vehicle, day and outcome first, so the look ahead
    goes over a vehicle's days, of which there are few, not over its stops.
    """
    latest = ledger.agg(F.max("stop_date")).scalar()
    named = ledger.where((F.col("vehicle_number") != UNREGISTERED_PLATE) & F.col("stop_date").isNotNull())
    days = named.groupBy("vehicle_number", "stop_date", "stop_outcome").agg(F.count("*").alias("n"))
    ahead = Window.partitionBy("vehicle_number").orderBy(F.unix_date("stop_date")).rangeBetween(1, YEAR)
    days = days.withColumn("again", F.count("*").over(ahead) > 0).where(F.date_diff(latest, F.col("stop_date")) >= YEAR)
    return days.groupBy("stop_outcome").agg(
        F.sum("n").alias("stops"),
        F.sum(F.when(F.col("again"), F.col("n")).otherwise(0)).alias("repeated_stops"),
    ).withColumn("repeat_percent", half_up_ratio(F.col("repeated_stops") * 100, F.col("stops"), 2))


def backtest_cohort_predictions(ledger: DataFrame) -> DataFrame:
    """How well each year's stops could be predicted from earlier years, against always guessing the commonest value.

    Predictions are those of `prediction.predict_stops`: the commonest values among
    earlier stops equal on the cohort keys, a key that is NULL matching anything.
    The ledger is counted once by year, keys and values; each year's cohorts add up
    the counts of the years before. The guess without any keys is the cohort in
    which all of them are open.
    """
    every = (1 << len(COHORT_KEYS)) - 1
    dated = ledger.where("stop_date IS NOT NULL").withColumn("year", F.year("stop_date").cast("bigint"))
    counts = fold_ledger(dated, ["year"]).withColumn("mask", wildcard_mask())
    years = sorted(r["year"] for r in dated.select("year").distinct().collect())
    later = F.filter(F.array(*[F.lit(y).cast("bigint") for y in years]), lambda y: y > F.col("past"))
    earlier = counts.drop("mask").withColumnRenamed("year", "past").withColumn("year", F.explode(later)).drop("past")
    masks = counts.select("mask").unionByName(ledger.sparkSession.range(1).select(F.lit(every).alias("mask")))
    cohorts = cohort_modes_from_counts(earlier, masks, ["year"])
    usual = cohorts.where(F.col("mask") == every).select("year", F.col("top_outcome").alias("usual_outcome"), F.col("top_violation").alias("usual_violation"))
    same = reduce(lambda a, b: a & b, [counts[k].eqNullSafe(cohorts[k]) for k in ("year", "mask", *COHORT_KEYS)])
    known = counts.join(cohorts, same, "left").select(counts["year"], "n", counts["stop_outcome"], counts["violation"], "top_outcome", "top_violation")

    def results(target: str, name: str, fallback: str) -> Column:
        guess = [F.coalesce(f"{kind}_{name}", F.lit(fallback)) for kind in ("top", "usual")]
        right = [F.sum(F.when(F.col(target) == g, F.col("n")).otherwise(0)) for g in guess]
        scored = F.sum(F.when(F.col(target).isNotNull(), F.col("n")).otherwise(0))
        return F.struct(F.lit(target).alias("target"), scored.alias("scored"), right[0].alias("correct"), right[1].alias("baseline_correct"))

    both = F.array(results("stop_outcome", "outcome", FALLBACK_OUTCOME), results("violation", "violation", FALLBACK_VIOLATION))
    rows = known.join(usual, "year", "left").groupBy("year").agg(both.alias("both")).select("year", F.inline("both"))
    percent = {f"{name}_percent": half_up_ratio(F.col(c) * 100, F.col("scored"), 2) for name, c in (("accuracy", "correct"), ("baseline", "baseline_correct"))}
    return rows.withColumns(percent)
