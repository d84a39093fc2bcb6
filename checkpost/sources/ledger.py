"""The stop ledger as a stored table.

The ledger is a Parquet table with the fourteen typed columns of
`checkpost.schema.LEDGER_SCHEMA`. It can live in the session catalog (a
database plus a table) or at a plain path.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from checkpost.schema import LEDGER_SCHEMA

_IDENT = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*$")


def _ident(name: str) -> str:
    if not _IDENT.match(name):
        raise ValueError(f"not a plain identifier: {name!r}")
    return f"`{name}`"


def conform_to_ledger(df: DataFrame) -> DataFrame:
    """Select the ledger columns by name, in ledger order, with ledger types.

    A cast that cannot be made raises instead of silently writing NULL.
    """
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in LEDGER_SCHEMA.fields])


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored ledger with its fixed schema. A missing column raises."""
    return conform_to_ledger(spark.read.parquet(path))


def ledger_ddl() -> str:
    return ", ".join(f"{_ident(f.name)} {f.dataType.simpleString().upper()}" for f in LEDGER_SCHEMA.fields)


def create_ledger_table(spark: SparkSession, database: str, table: str, location: str | None = None) -> DataFrame:
    """Create the database and the typed ledger table when they do not exist.

    Running it again changes nothing: existing rows stay. Returns the table.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_ident(database)}")
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {_ident(database)}.{_ident(table)} ({ledger_ddl()}) USING parquet{where}"
    )
    return spark.table(f"{_ident(database)}.{_ident(table)}")


def append_ledger(df: DataFrame, table: str) -> None:
    """Bulk-append ledger rows to a catalog table in one write job.

    The rows become visible together when Spark commits the job; loading the
    same rows twice stores them twice, as a plain append does.
    """
    conform_to_ledger(df).write.mode("append").insertInto(table)


def append_ledger_path(df: DataFrame, path: str) -> None:
    """Bulk-append ledger rows to a Parquet folder in one write job."""
    conform_to_ledger(df).write.mode("append").parquet(path)


def retype_columns(df: DataFrame, types: dict[str, str | T.DataType]) -> DataFrame:
    """Cast the mapped columns to new types, leaving the rest unchanged.

    A value that cannot be converted fails the job, whatever the session's ANSI
    setting, rather than turning into NULL.
    """
    unknown = set(types) - set(df.columns)
    if unknown:
        raise ValueError(f"unknown columns: {sorted(unknown)}")

    def retyped(name: str) -> Column:
        new = F.col(name).try_cast(types[name])
        lost = F.raise_error(F.concat(F.lit(f"{name} cannot take its new type: "), F.col(name).cast("string")))
        return F.when(new.isNull() & F.col(name).isNotNull(), lost).otherwise(new).alias(name)

    return df.select(*[retyped(c) if c in types else F.col(c) for c in df.columns])


def retype_ledger_table(spark: SparkSession, source: str, target: str, types: dict[str, str]) -> DataFrame:
    """Write a new ledger table whose mapped columns take new types.

    Parquet tables cannot change a column's type in place, so the ledger is
    rewritten as `target`; the caller then points readers at it.
    """
    out = retype_columns(spark.table(source), types)
    out.write.mode("errorifexists").format("parquet").saveAsTable(target)
    return spark.table(target)

