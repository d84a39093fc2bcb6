"""Vehicle alerts equal a replay of the logs in the order they were received, also over restarts."""

from __future__ import annotations

import datetime as dt
import random
from checkpost.schema import RAW_FIELDS
from checkpost.streaming import alerts

START = dt.datetime(2024, 1, 1)


def made_up_stops(seed: int) -> list[dict]:
    """Made-up searches of a few plates over half a year, received in any order, some twice."""
    choose = random.Random(seed)
    rows = []
    for line in range(150):
        stop = START + dt.timedelta(days=choose.randrange(180), hours=choose.choice([0, 12]))
        row = dict.fromkeys(RAW_FIELDS) | {
            "stop_date": f"{stop:%Y-%m-%d}",
            "stop_time": choose.choice([f"{stop:%H:%M:%S}", f"{stop.hour}:0:0"]),
            "search_conducted": choose.choice(["True", "TRUE", "False", None]),
            "vehicle_number": choose.choice(["A", "B", "B ", "C", "D", "E", "NA", None]),
        }
        for _ in range(choose.choice([1, 1, 2])):
            received = START + dt.timedelta(days=200, minutes=choose.randrange(5000))
            rows.append(row | {"batch_file": "f", "batch_line": line, "received_at": received})
    rows.append(rows[0] | {"stop_date": "2024-02-30", "search_conducted": "true", "vehicle_number": "A"})
    return rows


def replay(rows: list[dict], threshold: int = 2) -> dict[str, tuple[dt.datetime, int]]:
    known, found = {}, {}
    for row in sorted(rows, key=lambda r: r["received_at"]):
        plate = row["vehicle_number"]
        if (row["search_conducted"] or "").lower() != "true" or plate in (None, "NA") or row["stop_date"] == "2024-02-30":
            continue
        stop = dt.datetime.fromisoformat(row["stop_date"]) + dt.timedelta(hours=int(row["stop_time"].split(":")[0]))
        times = known.setdefault(plate, set())
        times.add(stop)
        most = max(sum(t <= u < t + dt.timedelta(days=30) for u in times) for t in times)
        if most > threshold:
            found[plate] = (found.get(plate, (row["received_at"],))[0], most)
    return found


def test_vehicles_are_looked_at_together(spark):
    """Python gets only periods with enough searches, many at a time, and none without new ones."""
    day = 24 * 3600
    few = [(f"V{i}", i * day, 1) for i in range(200)]
    earlier = spark.createDataFrame([*few, ("A", 31 * day, 5), ("A", 32 * day, 9), *(("B", i * day, 1) for i in range(4))], alerts.SEARCHES)
    new = spark.createDataFrame([("A", 40 * day, 7), ("V3", 50 * day, 7)], alerts.SEARCHES)
    found = alerts.vehicle_alerts(new, earlier)
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "MapInPandas" in plan and "FlatMapGroupsInPandas" not in plan
    assert {(r[0], r[1].microsecond, r[2]) for r in found.collect()} == {("A", 9, 3)}
