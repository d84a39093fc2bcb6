"""Reading delivered stop logs.

Stop logs arrive as CSV files typed by hand at a check post. They are read
with a fixed all-text schema (nothing is inferred from the values, so a
column never changes type between files) and the post's null markers are
turned into real NULLs.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from checkpost.functions import marker_to_null, normal_name
from checkpost.schema import CSV_SCHEMA, RAW_FIELDS, RAW_SCHEMA


def markers_to_null(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Replace the null markers ('', 'NA', 'N/A', 'NaN', 'NULL', 'None') with NULL.

    Only the CSV fields are touched; delivery metadata passes unchanged.
    """
    cols = set(columns if columns is not None else RAW_FIELDS)
    return raw.select(*[marker_to_null(c).alias(c) if c in cols else F.col(c) for c in raw.columns])


def conform_raw(raw: DataFrame) -> DataFrame:
    """Select the raw columns in file order with the fixed types."""
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SCHEMA.fields])


def read_raw_stops(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet copy of delivered stop logs, markers turned into NULL. A missing column raises."""
    return markers_to_null(conform_raw(spark.read.parquet(path)))


def csv_headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The CSV files under `path` by their header: normalised column names, and the files that have them in this order.

    The first line of every file is looked up in a scan of the files as plain
    lines; only the headers that differ and the file names reach the caller.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("file"),
        F.struct(F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("line"), "value").alias("first"),
    )
    headers = lines.groupBy("file").agg(F.min("first").getField("value").alias("header")).groupBy("header").agg(F.collect_list("file").alias("files"))
    found: dict[tuple[str, ...], list[str]] = {}
    for row in headers.collect():
        names = next(csv.reader([row["header"].removeprefix("\ufeff")]), [])
        found.setdefault(tuple(normal_name(name) for name in names), []).extend(unquote(file) for file in row["files"])
    return found


def read_stops_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered CSV files with a header, every field as text, null markers as NULL.

    A field is found by its header name, whatever its place, letter case and outer
    spaces; columns other than the fifteen fields are left out. Files with the same
    column order are read together. A file that lacks one of the fields, or has one
    twice, fails the read. Fields may hold quoted commas, quotes and line breaks, so
    a file isn't split between tasks. Where a file's lines end in CR and LF, breaks
    inside of fields become LF. Files without any line, or with a header
    only, add nothing.
    """
    tables = [spark.createDataFrame([], CSV_SCHEMA)]
    for names, files in csv_headers(spark, path).items():
        wrong = [field for field in RAW_FIELDS if names.count(field) != 1]
        if wrong:
            raise ValueError(f"{min(files)}: missing or repeated columns {wrong}")
        # other columns may share a name, so they are called by their place
        columns = [name if name in RAW_FIELDS else f"other_{i}" for i, name in enumerate(names)]
        reader = spark.read.options(header=True, multiLine=True, escape='"').schema(", ".join(f"`{c}` string" for c in columns))
        tables.append(reader.csv(files).select(*RAW_FIELDS))
    return markers_to_null(reduce(DataFrame.unionByName, tables))
