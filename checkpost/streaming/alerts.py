"""Alerts for vehicles that are searched often within thirty days of stop time.

Searches arrive in any order, months late at times, and count for the days of
their stops. So the known searches are kept in a table, and each new one may complete a
window anywhere in the past.

The fullest window starts at a search. A vehicle's searches are therefore looked at
in periods of thirty days, each for the windows that start in it; a search goes to
its own period and the one before. Only periods with new searches are looked at. A
plate that stands for many vehicles is thus spread over many groups, and no group
holds more than the seconds of sixty days.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from checkpost.functions import flag_is_true, parse_stop_date, parse_stop_time
from checkpost.operators.dealing import deal_by
from checkpost.sources.raw import markers_to_null

WINDOW = 30 * 24 * 3600
SEARCHES = StructType().add("vehicle_number", "string").add("stopped", "long").add("received", "long")
PERIOD = ["vehicle_number", "period"]
CHANGES = StructType().add("vehicle_number", "string").add("flagged_at", "timestamp").add("peak_searches", "long")

# Ship this module's functions to the Python workers by value, so executors
# need no copy of the package installed to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def searches(stream: DataFrame) -> DataFrame:
    """`vehicle_number`, `stopped` (seconds) and `received` (microseconds) of rows with a search, a plate and a valid time."""
    rows = markers_to_null(stream)
    clock = F.split(parse_stop_time("stop_time"), ":")
    seconds = sum((F.get(clock, i).cast("bigint") * size for i, size in enumerate((3600, 60, 1))), F.unix_date(parse_stop_date("stop_date")) * F.lit(86400).cast("bigint"))
    found = rows.where(flag_is_true("search_conducted")).select("vehicle_number", seconds.alias("stopped"), F.unix_micros("received_at").alias("received"))
    return found.dropna()


def most_in_window(stopped: np.ndarray, before: int) -> int:
    """The most of the sorted times in any window that starts at one of them earlier than `before`."""
    starts = stopped[: np.searchsorted(stopped, before)]
    return int((np.searchsorted(stopped, starts + WINDOW) - np.arange(len(starts))).max(initial=0))


def first_passed(stopped: np.ndarray, received: np.ndarray, before: int, threshold: int) -> int:
    """When enough searches were known for a window to pass the threshold; all of them together must do so."""
    moments = np.unique(received)
    low, high = 0, len(moments) - 1
    while low < high:
        middle = (low + high) // 2
        if most_in_window(stopped[received <= moments[middle]], before) > threshold:
            high = middle
        else:
            low = middle + 1
    return int(moments[low])


def by_period(searches: DataFrame) -> DataFrame:
    """Every search in its own period and in the one before."""
    period = F.floor(F.col("stopped") / WINDOW)
    return searches.withColumn("period", F.explode(F.array(period, period - 1)))


def vehicle_alerts(new: DataFrame, earlier: DataFrame, threshold: int = 2) -> DataFrame:
    """A row for every period of a vehicle that has new searches and, with the earlier ones, more than the threshold within thirty days.

    A vehicle's earliest `flagged_at` and highest `peak_searches` so far are the
    current ones, as later searches only move the first back and the second up.
    """

    def look(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for vehicle, period, stopped, received in zip(*(batch[c] for c in [*PERIOD, "stopped", "received"])):
                before = (period + 1) * WINDOW
                most = most_in_window(stopped, before)
                if most > threshold:
                    found.append((vehicle, first_passed(stopped, received, before, threshold), most))
            yield pd.DataFrame(found, columns=["vehicle_number", "flagged", "peak_searches"])

    changed = by_period(new)
    known = changed.unionByName(by_period(earlier).join(changed.select(*PERIOD), PERIOD, "left_semi"))
    # one shuffle serves both groupings; few periods have enough searches to be looked at
    single = deal_by(known, PERIOD, 2 * (new.count() + earlier.count())).groupBy(*PERIOD, "stopped").agg(F.min("received").alias("received"))
    periods = single.groupBy(*PERIOD).agg(F.sort_array(F.collect_list(F.struct("stopped", "received"))).alias("known")).where(F.size("known") > threshold)
    found = periods.select(*PERIOD, "known.stopped", "known.received").mapInPandas(look, "vehicle_number string, flagged long, peak_searches long")
    return found.select("vehicle_number", F.timestamp_micros("flagged").alias("flagged_at"), "peak_searches")


def current_alerts(changes: DataFrame) -> DataFrame:
    """One row per vehicle from all rows that `vehicle_alerts` gave."""
    return changes.groupBy("vehicle_number").agg(F.min("flagged_at").alias("flagged_at"), F.max("peak_searches").alias("peak_searches"))
