"""Delivered CSV files: columns by header name, fields as typed. All rows are made up."""

from __future__ import annotations

import csv

import pytest

from checkpost.plans import loading
from checkpost.schema import RAW_FIELDS
from checkpost.sources.raw import read_stops_csv


def write(path, header: list[str], rows: list[dict], mark: str = "", end: str = "\n") -> None:
    with open(path, "w", newline="", encoding="utf-8") as file:
        file.write(mark)
        writer = csv.writer(file, quoting=csv.QUOTE_ALL if rows else csv.QUOTE_MINIMAL, lineterminator=end)
        writer.writerow(header)
        writer.writerows([row.get(name.strip().lower(), "") for name in header] for row in rows)


def test_fields_follow_their_header(spark, tmp_path):
    odd = {"violation_raw": 'said "no", then\r\nleft\\', "country_name": " Côte d'Ivoire ", "driver_age": "34", "vehicle_number": "a,b\n\nc"}
    write(tmp_path / "a 1.csv", RAW_FIELDS, [odd, {"driver_age": "NA"}])
    write(tmp_path / "b.csv", [f" {name.upper()} " for name in reversed(RAW_FIELDS)], [odd], mark="\ufeff")
    write(tmp_path / "c.csv", ["note", *RAW_FIELDS[3:], "note", *RAW_FIELDS[:3]], [odd | {"note": "x"}])
    write(tmp_path / "d.csv", RAW_FIELDS, [odd | {"violation_raw": "left\nearly"}], end="\r\n")
    write(tmp_path / "only_a_header.csv", RAW_FIELDS, [])
    (tmp_path / "empty.csv").touch()
    rows = [row.asDict() for row in read_stops_csv(spark, str(tmp_path)).collect()]
    filled = {name: odd.get(name) for name in RAW_FIELDS}
    expected = [filled] * 3 + [filled | {"violation_raw": "left\nearly"}, dict.fromkeys(RAW_FIELDS)]
    assert sorted(rows, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("header", [RAW_FIELDS[1:], [*RAW_FIELDS, " Stop_Date"]])
def test_missing_or_repeated_columns_fail(spark, tmp_path, header):
    write(tmp_path / "good.csv", RAW_FIELDS, [{"driver_age": "30"}])
    write(tmp_path / "bad.csv", header, [{"driver_age": "30"}])
    with pytest.raises(ValueError, match="bad.csv.*stop_date"):
        read_stops_csv(spark, str(tmp_path))


def test_headers_alone_make_no_ledger(spark, tmp_path):
    write(tmp_path / "a.csv", RAW_FIELDS, [])
    with pytest.raises(ValueError, match="no stop rows"):
        loading.load_stops_csv(spark, str(tmp_path))
