"""Shared expressions against plain-Python versions of the same rules, on many generated values."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from checkpost.functions import (
    age_number,
    duration_minutes,
    flag_is_true,
    half_up_ratio,
    parse_stop_date,
    parse_stop_time,
)

RNG = random.Random(7)


def _time_py(s):
    if s is None:
        return None
    m = re.fullmatch(r"([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})", s)
    if not m:
        return None
    h, mi, se = (int(x) for x in m.groups())
    if h > 23 or mi > 59 or se > 59:
        return None
    return f"{h:02d}:{mi:02d}:{se:02d}"


def _date_py(s):
    if s is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", s):
        return None
    try:
        d = dt.date(int(s[:4]), int(s[5:7]), int(s[8:10]))
    except ValueError:
        return None
    return d if d.year >= 1 else None


def _age_py(s):
    if s is None:
        return None
    t = s.strip(" ")
    if not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return None
    return float(t)


def _minutes_py(s):
    if s is None:
        return None
    m = re.match(r"([0-9]+(\.[0-9]+)?)", s.lstrip(" "))
    return Decimal(m.group(1)) if m else Decimal(0)


def _times():
    pieces = ["0", "7", "07", "12", "23", "24", "59", "60", "99", "123", "", " ", "a", "5 "]
    out = [None, "noon", "7:05", "25:61:00", "00:00:00", "23:59:59"]
    for _ in range(1500):
        out.append(":".join(RNG.choice(pieces) for _ in range(RNG.choice([2, 3, 3, 3, 4]))))
    return out


def _dates():
    out = [None, "2024-02-30", "2024-02-29", "2023-02-29", "03/15/2024", "2024-2-5", "junk", "2024-13-01"]
    for _ in range(1500):
        out.append(f"{RNG.randint(1990, 2030):04d}-{RNG.randint(0, 13):02d}-{RNG.randint(0, 32):02d}")
    return out


def _ages():
    out = [None, "", " 34 ", "34.0", "1e2", "abc", "-5", ".5", "5.", "+7", "3 4", "0x10", "NaN", "inf", "1d"]
    for _ in range(500):
        out.append(RNG.choice(["", " ", "  "]) + str(RNG.randint(-5, 130)) + RNG.choice(["", ".0", ".5", " "]))
    return out


def test_stop_time_parsing(spark):
    values = _times()
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.t for r in df.select("i", parse_stop_time("v").alias("t")).collect()}
    assert all(got[i] == _time_py(v) for i, v in enumerate(values))


def test_stop_date_parsing(spark):
    values = _dates()
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.d for r in df.select("i", parse_stop_date("v").alias("d")).collect()}
    assert all(got[i] == _date_py(v) for i, v in enumerate(values))


def test_age_reading(spark):
    values = _ages()
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.a for r in df.select("i", age_number("v").alias("a")).collect()}
    assert all(got[i] == _age_py(v) for i, v in enumerate(values))


def test_duration_minutes(spark):
    values = [None, "0-15 Min", " 16-30 Min", "30+ Min", "unknown", "45 min", "2", "1.5h", ".5", "7.", ""]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.m for r in df.select("i", duration_minutes("v").alias("m")).collect()}
    assert all((got[i] is None and _minutes_py(v) is None) or got[i] == _minutes_py(v) for i, v in enumerate(values))


def test_flags(spark):
    values = [None, "True", "true", "TRUE", " True", "False ", "1", "0", "maybe", "yes"]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.f for r in df.select("i", flag_is_true("v").alias("f")).collect()}
    assert all(got[i] == (v is not None and v.lower() == "true") for i, v in enumerate(values))


def test_half_up_ratio_matches_decimal_rounding(spark):
    cases = [(n, d, k) for n, d, k in [(201, 200, 2), (1, 8, 2), (5, 8, 2), (-5, 8, 2), (0, 3, 4), (2, 3, 4)]]
    for _ in range(2000):
        d = RNG.randint(1, 10**7)
        cases.append((RNG.randint(-(10**9), 10**9), d, RNG.choice([1, 2, 4])))
    df = spark.createDataFrame(cases, "n long, d long, k int")
    got = {}
    for k in (1, 2, 4):
        part = df.where(F.col("k") == k).select("n", "d", half_up_ratio(F.col("n"), F.col("d"), k).alias("r"))
        got.update({(r.n, r.d, k): r.r for r in part.collect()})
    for n, d, k in cases:
        want = float((Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-k), rounding=ROUND_HALF_UP))
        assert got[(n, d, k)] == want, (n, d, k)
