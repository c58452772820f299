"""Every version of a trip that was resent with other amounts, and the load months in which it held.

The stored table only grows: each load month adds what it saw and which earlier versions it
closed. A version's row is the sum of its entries. Only trips with several versions can have
one closed. They are found once for all months to apply, so a month costs what it brings plus
a look at these few trips.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.functions import to_decimal
from tripflow.plans.loads import file_month
from tripflow.schemas import DROPOFF, PICKUP
from tripflow.session import configure, fresh_path, stored
from tripflow.sources.runs import RunLog

TRIP = ["service_type", "vendorid", "pickup_datetime", "dropoff_datetime", "pickup_locationid", "dropoff_locationid"]
VERSION = [*TRIP, "fare_amount", "total_amount"]
ENTRIES_SCHEMA = (
    "service_type string, vendorid string, pickup_datetime timestamp, dropoff_datetime timestamp, pickup_locationid string, "
    "dropoff_locationid string, fare_amount decimal(38,9), total_amount decimal(38,9), pickup_month string, "
    "valid_from string, valid_to string, copies long")


def _mark(month: str) -> int:
    return int(month.replace("-", ""))


def _same(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    """Equal in all ``columns``; null equals null."""
    return reduce(Column.__and__, (left[c].eqNullSafe(right[f"__{c}"]) for c in columns))


def _versions(entries: DataFrame) -> DataFrame:
    """One row per version: its first month, the month that closed it and its landed rows."""
    return entries.groupBy(*VERSION).agg(
        F.min("valid_from").alias("valid_from"), F.min("valid_to").alias("valid_to"), F.sum("copies").alias("copies"))


def _with_several_versions(entries: DataFrame) -> DataFrame:
    """The entries of the trips that have more than one fare or total; null is one of its own."""
    trip = Window.partitionBy(*TRIP)
    rows = F.count(F.lit(1)).over(trip)
    differs = reduce(Column.__or__, (
        F.coalesce(F.min(c).over(trip) != F.max(c).over(trip), F.lit(False)) | F.count(c).over(trip).between(1, rows - 1)
        for c in ("fare_amount", "total_amount")))
    return entries.withColumn("differs", differs).where("differs").drop("differs")


class TripHistory:
    """The history of green and yellow trips, stored in the folder ``path``.

    A trip is known by its service, vendor, times and zones, a version by its fare and total
    (NaN counts as null). A version ends with the first later month that brings another new
    one; it isn't reopened when it is seen again. Versions of one month stand side by side.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.log = RunLog(configure(spark), path)

    def apply(self, trips: Mapping[str, DataFrame]) -> list[str]:
        """Applies the load months (the ``yyyy-MM`` in ``filename``) of the landed trips that are not in
        the history yet, one at a time in calendar order, and returns them.

        A month is applied whole and once; applying it again changes nothing. A month that is
        older than the last applied one raises ``ValueError``, as later versions are closed already.
        """
        rows = [raw.select(
            F.lit(service.capitalize()).alias("service_type"), F.col("VendorID").alias("vendorid"),
            F.col(PICKUP[service]).alias("pickup_datetime"), F.col(DROPOFF[service]).alias("dropoff_datetime"),
            F.col("PULocationID").alias("pickup_locationid"), F.col("DOLocationID").alias("dropoff_locationid"),
            to_decimal("fare_amount").alias("fare_amount"), to_decimal("total_amount").alias("total_amount"),
            F.date_format(PICKUP[service], "yyyy-MM").alias("pickup_month"), file_month(F.col("filename")).alias("valid_from"))
            for service, raw in trips.items()]
        counted = (reduce(DataFrame.unionByName, rows).groupBy(*VERSION, "pickup_month", "valid_from")
                   .agg(F.count(F.lit(1)).alias("copies")).withColumn("load_month", F.col("valid_from")))
        path = fresh_path(self.log.spark, "trip-versions")
        counted.hint("rebalance", "load_month").write.partitionBy("load_month").parquet(path)
        counted = self.log.spark.read.schema(f"{ENTRIES_SCHEMA}, load_month string").parquet(path)
        pickup_months: dict[str, list[str | None]] = {}
        for r in counted.select("load_month", "pickup_month").distinct().collect():  # calendar months only
            pickup_months.setdefault(r.load_month, []).append(r.pickup_month)
        done = {e.mark for e in self.log.entries()}
        fresh = [month for month in sorted(pickup_months) if _mark(month) not in done]
        if fresh and _mark(fresh[0]) < max(done, default=0):
            raise ValueError(f"load month {fresh[0]} is older than the last one in the history")
        if fresh:
            resent = self._resent(counted.where(F.col("load_month").isin(fresh)).drop("load_month"), {m for f in fresh for m in pickup_months[f]})
        for month in fresh:
            self._apply_month(month, counted.where(F.col("load_month") == month).drop("load_month"), resent)
        return fresh

    def _resent(self, seen: DataFrame, pickup_months: set[str | None]) -> DataFrame:
        """What the history and the months to apply have of trips with several versions."""
        # Stored entries are sorted by pickup month, so this filter can skip row groups.
        same_months = F.col("pickup_month").isin([m for m in pickup_months if m is not None])
        known = self._entries().where(same_months | F.col("pickup_month").isNull() if None in pickup_months else same_months)
        return stored(_with_several_versions(known.unionByName(seen)), "resent-trips")

    def _apply_month(self, month: str, seen: DataFrame, resent: DataFrame) -> None:
        # Closing entries lie in files of their own, so this filter skips all others.
        closings = self._entries().where(F.col("valid_to").isNotNull())
        versions = _versions(resent.where(F.col("valid_from") <= month).unionByName(closings))
        changed = versions.where(F.col("valid_from") == month).select(*(F.col(c).alias(f"__{c}") for c in TRIP)).distinct()
        open_before = versions.where((F.col("valid_from") < month) & F.col("valid_to").isNull())
        closed = open_before.join(changed, _same(open_before, changed, TRIP), "left_semi").select(
            *VERSION, F.date_format("pickup_datetime", "yyyy-MM").alias("pickup_month"),
            F.lit(None).cast("string").alias("valid_from"), F.lit(month).alias("valid_to"), F.lit(0).cast("long").alias("copies"))
        self.log.add(_mark(month), versions=seen.unionByName(closed).sortWithinPartitions("pickup_month"))

    def _entries(self) -> DataFrame:
        return self.log.read("versions", ENTRIES_SCHEMA)

    def table(self) -> DataFrame:
        """Every version with the months from which and until which it held, and its landed rows."""
        return _versions(self._entries())
