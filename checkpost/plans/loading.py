"""Loading jobs: read delivered logs, clean them into the ledger, profile and audit them.

Jobs that store a table write it under a fresh folder inside the cluster's
shared checkpoint folder and return the table read back, so the returned
DataFrame's lineage starts at the stored files.
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from checkpost.operators import audit, cleaning, profiling, questions, spellings
from checkpost.plans import tables
from checkpost.schema import RAW_FIELDS
from checkpost.session import run_dir
from checkpost.sources import ledger as ledger_store
from checkpost.sources.raw import read_stops_csv


def read_raw_stops(spark: SparkSession, base: str) -> DataFrame:
    """Delivered logs with the fixed all-text schema, null markers as NULL."""
    return tables.raw_stops(spark, base)


def write_ledger(df: DataFrame, path: str) -> DataFrame:
    """Store ledger rows as Parquet at `path` and return the stored table."""
    ledger_store.conform_to_ledger(df).write.mode("errorifexists").parquet(path)
    return ledger_store.read_ledger(df.sparkSession, path)


def clean_stops(spark: SparkSession, base: str) -> DataFrame:
    """Clean the delivered logs into a new ledger table and return it.

    Unreadable input fails the job; so does input that cleans to no rows,
    rather than storing an empty ledger.
    """
    cleaned = cleaning.clean_stops(tables.raw_stops(spark, base))
    return store_new_ledger(cleaned, "clean_stops", base)


def store_new_ledger(cleaned: DataFrame, job: str, source: str) -> DataFrame:
    """Store cleaned rows as a ledger of its own; none at all fail the job."""
    stored = write_ledger(cleaned, f"{run_dir(cleaned.sparkSession, job)}/ledger")
    if not stored.take(1):
        raise ValueError(f"no stop rows to clean under {source}")
    return stored


def load_stops_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Clean a folder of delivered CSV files into a new ledger table and return it.

    Columns are found by header name (see `sources.raw.read_stops_csv`).
    """
    return store_new_ledger(cleaning.clean_stops(read_stops_csv(spark, folder)), "load_stops_csv", folder)


def raw_to_violation_rankings(spark: SparkSession, base: str) -> DataFrame:
    """Clean the delivered logs into a stored ledger, then rank violations on it."""
    return questions.violation_rankings(clean_stops(spark, base))


def append_raw_to_ledger(spark: SparkSession, base: str) -> DataFrame:
    """Copy the ledger, append the cleaned delivered logs in one write, return the result.

    Appending is a plain bulk insert: loading the same batch twice stores it twice.
    """
    target = f"{run_dir(spark, 'append_raw_to_ledger')}/ledger"
    ledger_store.append_ledger_path(tables.ledger(spark, base), target)
    ledger_store.append_ledger_path(cleaning.clean_stops(tables.raw_stops(spark, base)), target)
    return ledger_store.read_ledger(spark, target)


def create_ledger_table(spark: SparkSession, base: str, database: str = "stops",
                        table: str | None = None) -> DataFrame:
    """Create the ledger database and table when absent; a new table is the stored ledger itself, not a copy.

    So rows that are added to the stored ledger later are in the table as well. A
    table that already exists is left as it is. Unless one is named, the table's
    name is made from the data folder's path, so each folder has its own.
    """
    if not base.startswith("/") and ":" not in base:
        base = os.path.abspath(base)  # the catalog would take it as a folder of the warehouse
    table = table or f"police_logs_{sha256(base.rstrip('/').encode()).hexdigest()[:12]}"
    stored = ledger_store.create_ledger_table(spark, database, table, tables.table_path(base, "police_logs"))
    spark.catalog.refreshTable(f"{database}.{table}")  # for files that are new since the session last read it
    return ledger_store.conform_to_ledger(stored)


def retype_ledger_columns(spark: SparkSession, base: str,
                          types: dict[str, str] | None = None) -> DataFrame:
    """Rewrite the ledger as a new table whose mapped columns take new types.

    The default map turns duration and plate into text, as the ledger's
    history did; values that cannot be cast fail the job.
    """
    mapping = types or {"stop_duration": "string", "vehicle_number": "string"}
    target = f"{run_dir(spark, 'retype_ledger_columns')}/ledger"
    ledger_store.retype_columns(tables.ledger(spark, base), mapping).write.parquet(target)
    return spark.read.parquet(target)


def unify_ledger_spellings(spark: SparkSession, base: str) -> DataFrame:
    """Write a new ledger in which every label has the spelling that most rows give it.

    The changes are stored first, so that each column's few can be sent to all tasks.
    """
    ledger = tables.ledger(spark, base)
    columns = spellings.text_columns(ledger)
    folder = run_dir(spark, "unify_ledger_spellings")
    spellings.respellings(ledger, columns).write.partitionBy("column").parquet(f"{folder}/changes")
    changes = spark.read.schema("spelling string, label string, column string").parquet(f"{folder}/changes")
    return write_ledger(spellings.unify_spellings(ledger, changes, columns), f"{folder}/ledger")


# ---- profiles of the delivered logs -----------------------------------------

def raw_null_counts(spark: SparkSession, base: str) -> DataFrame:
    """Missing values per column of the delivered logs, markers counted as missing."""
    return profiling.null_counts(tables.raw_stops_as_delivered(spark, base), markers_in=RAW_FIELDS)


def raw_table_shape(spark: SparkSession, base: str) -> DataFrame:
    """Rows and columns of the delivered logs, every row counted."""
    return profiling.table_shape(tables.raw_stops_as_delivered(spark, base))


def distinct_search_types(spark: SparkSession, base: str) -> DataFrame:
    """Distinct search types of the delivered logs, NULL (all markers) included."""
    return profiling.distinct_values(tables.raw_stops(spark, base), "search_type")


def describe_raw_categorical(spark: SparkSession, base: str) -> DataFrame:
    """Per CSV field: non-missing count, distinct count, most frequent value and its count."""
    return profiling.describe_categorical(tables.raw_stops(spark, base), RAW_FIELDS)


def raw_schema_report(spark: SparkSession, base: str) -> DataFrame:
    """Position, name, type and non-missing count of each column of the delivered logs."""
    return profiling.schema_report(tables.raw_stops_as_delivered(spark, base), markers_in=RAW_FIELDS)


def raw_duplicate_report(spark: SparkSession, base: str) -> DataFrame:
    """Records entered more than once (exact text over the fifteen fields), with their copy counts."""
    return profiling.duplicate_report(tables.raw_stops_as_delivered(spark, base))


def median_driver_age(spark: SparkSession, base: str) -> DataFrame:
    """Exact median age of the delivered logs, the value that fills missing ages."""
    return profiling.median_driver_age(tables.raw_stops_as_delivered(spark, base))


# ---- audits of the delivered logs -------------------------------------------

def quarantine_malformed_stops(spark: SparkSession, base: str) -> DataFrame:
    """Write delivered rows with unreadable fields to their own table and return it."""
    bad = audit.malformed_stops(tables.raw_stops(spark, base))
    target = f"{run_dir(spark, 'quarantine_malformed_stops')}/quarantine"
    bad.write.parquet(target)
    return spark.read.parquet(target)


def raw_batch_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per delivery: rows, repeated rows, malformed rows and the stop-date span."""
    return audit.batch_audit(tables.raw_stops_as_delivered(spark, base))


def delivery_lag_by_country(spark: SparkSession, base: str) -> DataFrame:
    """How late delivered log lines arrive after their stop, per country."""
    return audit.delivery_lag_by_country(tables.raw_stops(spark, base))
