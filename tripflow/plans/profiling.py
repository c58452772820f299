"""Profiling queries over trip tables: counts, distinct values and range lookups."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def row_count(df: DataFrame, name: str = "total_records") -> DataFrame:
    """One row with the number of rows, repeats and nulls included."""
    return df.agg(F.count(F.lit(1)).alias(name))


def zero_fare_count(df: DataFrame) -> DataFrame:
    """One row: trips whose fare is exactly zero (negative zero included)."""
    return df.where(F.col("fare_amount") == 0).agg(F.count(F.lit(1)).alias("zero_fare_trips"))


def distinct_count(df: DataFrame, column: str, name: str) -> DataFrame:
    """Exact number of distinct non-null values of ``column``."""
    return df.agg(F.count_distinct(F.col(column)).alias(name))


def distinct_pickup_count(df: DataFrame) -> DataFrame:
    return distinct_count(df, "PULocationID", "distinct_pulocations")


def _bound(value: str | dt.date | dt.datetime) -> F.Column:
    """A range bound; a bare date means that day's midnight."""
    return F.to_timestamp(F.lit(str(value)))


def between(df: DataFrame, ts: str, lo, hi, date_col: str | None = None) -> DataFrame:
    """Rows whose ``ts`` lies in [lo, hi], both inclusive.

    When the table is partitioned by ``date_col`` (the date of ``ts``), the
    same range is put on it as well, so the scan reads only the partitions
    that can match: Spark does not derive partition filters from a filter on
    the timestamp itself.
    """
    out = df.where(F.col(ts).between(_bound(lo), _bound(hi)))
    if date_col is not None:
        out = out.where(F.col(date_col).between(F.to_date(_bound(lo)), F.to_date(_bound(hi))))
    return out


def vendors_in_range(df: DataFrame, lo="2024-03-01", hi="2024-03-15",
                     ts: str = "tpep_dropoff_datetime", date_col: str | None = None) -> DataFrame:
    """Distinct vendors (null being one) with a dropoff in [lo, hi]."""
    return between(df, ts, lo, hi, date_col).select("VendorID").distinct()


def loaded_row_count(df: DataFrame, pattern: str, exact: bool = False) -> DataFrame:
    """Rows loaded from files whose name matches a LIKE pattern (or equals it with
    ``exact``), counted by file name rather than by trip date."""
    cond = F.col("filename") == pattern if exact else F.col("filename").like(pattern)
    return df.where(cond).agg(F.count(F.lit(1)).alias("total_rows"))


def profile_copies(copies: dict[str, tuple[DataFrame, str | None]], lo="2024-03-01", hi="2024-03-15") -> DataFrame:
    """The profiling answers for several copies of one trip table, one row per copy.

    ``copies`` maps a copy's name to its DataFrame and, for a copy partitioned
    by dropoff date, that date column (so the range lookup prunes partitions).
    Columns: copy_name, total_records, zero_fare_trips, distinct_pulocations and
    vendors_in_range (the sorted distinct vendors, null included). Copies of
    the same rows must give equal answers whatever their layout.
    """
    out = None
    for name, (df, date_col) in copies.items():
        counts = df.agg(
            F.count(F.lit(1)).alias("total_records"),
            F.count(F.when(F.col("fare_amount") == 0, 1)).alias("zero_fare_trips"),
            F.count_distinct("PULocationID").alias("distinct_pulocations"),
        ).withColumn("copy_name", F.lit(name))
        vendors = (vendors_in_range(df, lo, hi, date_col=date_col)
                   .agg(F.sort_array(F.collect_list(F.struct("VendorID"))).alias("__v"))
                   .select(F.lit(name).alias("copy_name"),
                           F.transform("__v", lambda s: s["VendorID"]).alias("vendors_in_range")))
        row = counts.join(vendors, "copy_name").select(
            "copy_name", "total_records", "zero_fare_trips", "distinct_pulocations", "vendors_in_range")
        out = row if out is None else out.unionByName(row)
    return out
