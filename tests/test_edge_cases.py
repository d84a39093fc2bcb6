"""Hand-written stop logs exercising cleaning order, bounds, ties and fallbacks.

All rows are made up for the tests.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from checkpost.operators import questions

CSV = """stop_date,stop_time,country_name,driver_gender,driver_age,driver_race,violation_raw,violation,search_conducted,search_type,stop_outcome,is_arrested,stop_duration,drugs_related_stop,vehicle_number
2020-01-01,04:59:59,India,M,24,Group 0,c1,Speeding,False,,Ticket,False,0-15 Min,False,V1
2020-01-01,04:59:59,India,M,24,Group 0,c1,Speeding,False,,Ticket,False,0-15 Min,False,V1
2020-01-01,04:59:59,India,M,24,Group 0,c2,Speeding,False,,Ticket,False,0-15 Min,False,V1
2020-02-29,05:00:00,India,F,25,Group 1,c4,Seatbelt,True,Frisk,Arrest,True,30+ Min,True,V2
2020-06-15,19:59:59,USA,F,25,Group 1,c3,DUI,True,Vehicle Search,Warning,False,30+ Min,True,V2
2021-03-10,20:00:00,USA,M,40,Group 2,c3,DUI,True,Frisk,Arrest,True,16-30 Min,False,V3
2021-02-30,23:59:59,Canada,,41,,c5,,False,NA,Warning,maybe,,True,V4
2021-12-31,25:61:00,Canada,M,60,Group 0,c1,Speeding,,,Ticket,False,unknown,False,V5
2021-07-04,7:05:00,USA,F,61,Group 2,c4,Seatbelt,False,,Warning,False,16-30 Min,False,V6
2021-07-04,00:00:00,India,M,,Group 1,c1,Speeding,False,,Ticket,False,0-15 Min,False,V7
2021-08-09,12:00:00,USA,F,70,Group 0,c1,Speeding,False,,Ticket,False,0-15 Min,False,V8
"""


def test_country_variants_fold_case_accents_dots_and_spaces(spark):
    # made-up country spellings
    rows = [("India",), ("india ",), (" INDIA",), ("Côte d’Ivoire",), ("Cote d'Ivoire",), ("U.S.A.",), ("USA",),
            ("USA",), ("Canada",), (None,)]
    ledger = spark.createDataFrame(rows, "country_name string")
    got = {(r.country_key, r.country_name): (r.rows, r.key_rows, r.variants)
           for r in questions.country_name_variants(ledger).collect()}
    assert got[("india", "India")] == (1, 3, 3)
    assert got[("india", " INDIA")] == (1, 3, 3)
    assert got[("cote d'ivoire", "Côte d’Ivoire")] == (1, 2, 2)
    assert got[("usa", "USA")] == (2, 3, 2)
    assert not any(k == "canada" for k, _ in got)
