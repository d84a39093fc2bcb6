"""The ledger in an external relational database, through Spark's JDBC source.

Credentials are passed in by the caller for each call and are not stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from checkpost.sources.ledger import conform_to_ledger


def write_jdbc(df: DataFrame, url: str, table: str, user: str | None = None, password: str | None = None,
               batch_size: int = 10_000, num_partitions: int | None = None, **options: str) -> None:
    """Append rows to a database table with batched inserts, one connection per partition.

    `num_partitions` caps the number of concurrent connections; loading the
    same rows twice stores them twice.
    """
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).option("batchsize", batch_size)
    if num_partitions:
        writer = writer.option("numPartitions", num_partitions)
    if user is not None:
        writer = writer.option("user", user)
    if password is not None:
        writer = writer.option("password", password)
    for k, v in options.items():
        writer = writer.option(k, v)
    writer.mode("append").save()


def read_jdbc(spark: SparkSession, url: str, table: str, partition_column: str, lower_bound, upper_bound,
              num_partitions: int, user: str | None = None, password: str | None = None, **options: str) -> DataFrame:
    """Read a database table in `num_partitions` parallel range slices of `partition_column`.

    Spark turns the bounds into stride predicates whose first and last
    slices are open-ended, so every row is read exactly once whatever the
    bounds; the bounds only decide how evenly the rows spread. Rows whose
    partition column is NULL go to the first slice.
    """
    reader = (
        spark.read.format("jdbc").option("url", url).option("dbtable", table)
        .option("partitionColumn", partition_column).option("lowerBound", str(lower_bound))
        .option("upperBound", str(upper_bound)).option("numPartitions", num_partitions)
    )
    if user is not None:
        reader = reader.option("user", user)
    if password is not None:
        reader = reader.option("password", password)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def export_ledger(ledger: DataFrame, url: str, table: str, **kwargs) -> None:
    """Append the ledger, in ledger column order and types, to a database table."""
    write_jdbc(conform_to_ledger(ledger), url, table, **kwargs)


def read_ledger_slices(spark: SparkSession, url: str, table: str, partition_column: str, lower_bound, upper_bound,
                       num_partitions: int, **kwargs) -> DataFrame:
    """Scan a ledger table held in a database in parallel slices, with ledger types."""
    return conform_to_ledger(
        read_jdbc(spark, url, table, partition_column, lower_bound, upper_bound, num_partitions, **kwargs)
    )
