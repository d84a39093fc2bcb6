"""Where the jobs find their input tables.

A data folder holds one Parquet table per name: `raw_stops` (delivered logs),
`police_logs` (the ledger), `stop_requests` and `request_outcomes`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from checkpost.sources.ledger import read_ledger
from checkpost.sources.raw import read_raw_stops


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def ledger(spark: SparkSession, base: str) -> DataFrame:
    """The stored ledger (police_logs) with its fixed schema."""
    return read_ledger(spark, table_path(base, "police_logs"))


def raw_stops(spark: SparkSession, base: str) -> DataFrame:
    """Delivered stop logs, null markers already turned into NULL."""
    return read_raw_stops(spark, table_path(base, "raw_stops"))


def raw_stops_as_delivered(spark: SparkSession, base: str) -> DataFrame:
    """Delivered stop logs exactly as stored, markers still text."""
    from checkpost.sources.raw import conform_raw

    return conform_raw(spark.read.parquet(table_path(base, "raw_stops")))


def stop_requests(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(table_path(base, "stop_requests"))


def request_outcomes(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(table_path(base, "request_outcomes"))
