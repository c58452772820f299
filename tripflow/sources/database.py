"""Writing trips to a relational database table and reading them back in slices.

Credentials and the connection URL come from the caller. The read is split
into parallel slices on a numeric column; Spark adds the rows whose slicing
column is null to the first slice, so no row is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str],
                batch_size: int = 10_000) -> None:
    """Replaces the database table with ``df`` using batched inserts from every task."""
    (df.write.mode("overwrite").option("batchsize", batch_size)
     .jdbc(url=url, table=table, properties=properties))


def read_sliced(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                slices: int, properties: dict[str, str]) -> DataFrame:
    """Reads the table as ``slices`` parallel range queries over ``column``.

    The bounds only set the slice width; rows outside them land in the first
    or last slice, and null values in the first.
    """
    return spark.read.jdbc(url=url, table=table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=slices, properties=properties)


def round_trip(df: DataFrame, url: str, table: str, column: str, lower: int, upper: int, slices: int,
               properties: dict[str, str]) -> DataFrame:
    """Writes ``df`` to the database table, replacing it, and reads it back in slices."""
    write_table(df, url, table, properties)
    return read_sliced(df.sparkSession, url, table, column, lower, upper, slices, properties)
