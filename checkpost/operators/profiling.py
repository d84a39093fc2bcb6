"""Profiles of delivered logs and of the ledger: shapes, NULLs, distinct values, summaries.

Per-column profiles unpivot the table into (column, value) pairs and count
each pair with one distributed aggregation, so a column with millions of
distinct values (vehicle plates) is handled like any other: the counts are
combined map-side, shuffled by (column, value), and the most frequent value
per column is chosen with an algebraic min over (-count, value).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from checkpost.functions import is_marker_or_null, marker_to_null
from checkpost.operators.dealing import deal_by
from checkpost.schema import RAW_FIELDS


def preview(df: DataFrame, n: int = 10) -> DataFrame:
    """The first n rows when sorted by every column in table order, NULLs first.

    Spark plans this as a per-partition top-n and a merge of those n-row lists.
    """
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in df.columns]).limit(n)


def table_shape(df: DataFrame) -> DataFrame:
    """(row_count, column_count)."""
    return df.agg(F.count(F.lit(1)).alias("row_count"), F.lit(len(df.columns)).cast("bigint").alias("column_count"))


def null_counts(df: DataFrame, columns: list[str] | None = None, markers_in: list[str] | None = None) -> DataFrame:
    """(column_name, null_count) for every column, in table order.

    Columns listed in `markers_in` also count the null-marker texts as NULL.
    """
    cols = columns or df.columns
    marked = set(markers_in or [])
    counts = df.agg(*[
        F.count_if(is_marker_or_null(c) if c in marked else F.col(c).isNull()).alias(f"c{i}")
        for i, c in enumerate(cols)
    ])
    return counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"c{i}").alias("null_count")) for i, c in enumerate(cols)
    ])))


def _as_text(df: DataFrame, c: str):
    dtype = df.schema[c].dataType.simpleString()
    if dtype == "date":
        return F.date_format(F.col(c), "yyyy-MM-dd")
    return F.col(c).cast("string")


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """(column_name, value, n): how often each value (as text, NULL included) occurs per column."""
    pairs = df.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), _as_text(df, c).alias("value")) for c in columns
    ])))
    return pairs.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))


def _column_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    vc = value_counts(df, columns)
    top = F.min(F.when(F.col("value").isNotNull(), F.struct((-F.col("n")).alias("o"), F.col("value").alias("v"))))
    summary = vc.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_count"),
        F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("non_null_count"),
        F.count("value").alias("distinct_count"),
        top.alias("top"),
    )
    order = F.array_position(F.array(*[F.lit(c) for c in columns]), F.col("column_name"))
    return summary.orderBy(order)


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: null_count, distinct_count, top_value (as text, ties to the smallest) and top_count."""
    s = _column_summary(df, df.columns)
    return s.select(
        "column_name", "null_count", "distinct_count",
        F.col("top.v").alias("top_value"),
        F.coalesce(-F.col("top.o"), F.lit(0)).cast("bigint").alias("top_count"),
    )


def describe_categorical(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per column: non_null_count, distinct_count, top_value (ties to the smallest) and top_count."""
    cols = columns or df.columns
    s = _column_summary(df, cols)
    return s.select(
        "column_name", "non_null_count", "distinct_count",
        F.col("top.v").alias("top_value"), (-F.col("top.o")).cast("bigint").alias("top_count"),
    )


def describe_numeric(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Per numeric column: count, mean, sample stddev, min, interpolated quartiles, max.

    The standard deviation comes from exact integer sums (n, sum x, sum x^2)
    so that the result does not depend on how rows are split into partitions.
    Quartiles use the exact percentile, which keeps one counter per distinct
    value.
    """
    numeric = ("tinyint", "smallint", "int", "bigint")
    cols = columns or [f.name for f in df.schema.fields if f.dataType.simpleString() in numeric]
    parts = []
    for c in cols:
        x = F.col(c).cast("decimal(38,0)")
        parts.append(
            df.agg(
                F.count(c).alias("count"),
                F.sum(x).alias("s1"),
                F.sum(x * x).alias("s2"),
                F.min(c).cast("double").alias("min"),
                F.percentile(F.col(c), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias("q"),
                F.max(c).cast("double").alias("max"),
            ).select(
                F.lit(c).alias("column_name"),
                "count",
                (F.col("s1").cast("double") / F.col("count")).alias("mean"),
                F.when(
                    F.col("count") > 1,
                    F.sqrt(
                        (F.col("count") * F.col("s2") - F.col("s1") * F.col("s1")).cast("double")
                        / (F.col("count") * (F.col("count") - 1)).cast("double")
                    ),
                ).alias("stddev"),
                "min",
                F.col("q")[0].alias("q25"), F.col("q")[1].alias("q50"), F.col("q")[2].alias("q75"),
                "max",
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def schema_report(df: DataFrame, markers_in: list[str] | None = None) -> DataFrame:
    """(position, column_name, data_type, non_null_count) for every column."""
    marked = set(markers_in or [])
    counts = df.agg(*[
        F.count_if(~is_marker_or_null(c) if c in marked else F.col(c).isNotNull()).alias(f"c{i}")
        for i, c in enumerate(df.columns)
    ])
    return counts.select(F.inline(F.array(*[
        F.struct(
            F.lit(i + 1).cast("bigint").alias("position"),
            F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"c{i}").alias("non_null_count"),
        )
        for i, f in enumerate(df.schema.fields)
    ])))


def distinct_values(df: DataFrame, column: str, drop_null: bool = False) -> DataFrame:
    """The distinct values of one column, optionally without NULL."""
    out = df.select(column).distinct()
    return out.dropna() if drop_null else out


def distinct_stop_durations(ledger: DataFrame) -> DataFrame:
    """Distinct non-NULL duration labels of the ledger, the choices a request may use."""
    return distinct_values(ledger, "stop_duration", drop_null=True)


def duplicate_report(raw: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Field combinations entered more than once, with how many rows carry each."""
    keys = fields or RAW_FIELDS
    return deal_by(raw.select(*keys), keys, raw.count()).groupBy(*keys).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") >= 2)


def median_driver_age(raw: DataFrame) -> DataFrame:
    """Exact median of the numeric age texts, its half-up integer and how many ages counted."""
    from checkpost.operators.cleaning import median_age_of
    from checkpost.functions import round_half_up_int

    med = median_age_of(raw.select(marker_to_null("driver_age").alias("driver_age")))
    return med.select(
        "median_age",
        round_half_up_int("median_age").alias("fill_age"),
        F.col("numeric_ages").cast("bigint").alias("numeric_ages"),
    )


__all__ = [
    "preview", "table_shape", "null_counts", "value_counts", "column_profile", "describe_categorical",
    "describe_numeric", "schema_report", "distinct_values", "distinct_stop_durations", "duplicate_report",
    "median_driver_age",
]
