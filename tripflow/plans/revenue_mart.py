"""The monthly zone revenue mart, kept up to date by differences.

A refresh looks only at trips whose key the mart does not have yet. What they add to each
group is stored as a change; the mart is the sum of all changes. Groups without new
trips are not touched, and a month that is applied again changes nothing.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tripflow.operators.lookup import known_zones, with_zones
from tripflow.plans.loads import file_month
from tripflow.plans.marts import MONEY_SUMS
from tripflow.plans.models import stage_trips
from tripflow.session import configure
from tripflow.sources.runs import RunLog

GROUP = ["revenue_zone", "revenue_month", "service_type"]
# What the means are made of: the sum and the number of known values.
MEANS = [("passenger_count", "avg_monthly_passenger_count"), ("trip_distance", "avg_monthly_trip_distance")]
CHANGES_SCHEMA = ", ".join([
    "load_month string, revenue_zone string, revenue_month timestamp, service_type string, trips long",
    *(f"{name} decimal(38,9)" for _, name in MONEY_SUMS),
    *(f"{c} decimal(38,9), {c}_known long" for c, _ in MEANS)])


class RevenueMart:
    """The mart's trip keys and changes, stored in the folder ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self.log = RunLog(configure(spark), path)

    def refresh(self, trips: Mapping[str, DataFrame], zones: DataFrame) -> None:
        """Applies the landed trips of each service ('green', 'yellow') that are new.

        Load months (the ``yyyy-MM`` in ``filename``) count as if applied in calendar order:
        of several trips with one key, one of the first month stays. A trip that
        comes with a later month may belong to an earlier revenue month.
        """
        staged = None
        for service, raw in trips.items():
            rest = ["load_month", *(c for c in raw.columns if c != "load_month")]
            dated = raw.withColumn("load_month", file_month(F.col("filename")))
            rows = (stage_trips(dated, service, keep=["load_month"], order_by=rest)
                    .withColumn("service_type", F.lit(service.capitalize())))
            staged = rows if staged is None else staged.unionByName(rows)
        known = self.log.read("trips", "service_type string, tripid string")
        folder = self.log.start()
        path = self.log.part(folder, "trips")
        staged.join(known, ["service_type", "tripid"], "left_anti").write.parquet(path)
        fresh = with_zones(self.log.spark.read.parquet(path), known_zones(zones), "inner")
        changes = fresh.groupBy(
            "load_month", F.col("pickup_zone").alias("revenue_zone"),
            F.date_trunc("month", "pickup_datetime").alias("revenue_month"), "service_type").agg(
            F.count("tripid").alias("trips"), *(F.sum(c).cast("decimal(38,9)").alias(name) for c, name in MONEY_SUMS),
            *(x for c, _ in MEANS for x in (F.sum(c).cast("decimal(38,9)").alias(c), F.count(c).alias(f"{c}_known"))))
        changes.write.parquet(self.log.part(folder, "changes"))
        self.log.finish(folder)

    def _changes(self) -> DataFrame:
        return self.log.read("changes", CHANGES_SCHEMA)

    def table(self) -> DataFrame:
        """The mart, with the columns of ``monthly_zone_revenue``."""
        sums = self._changes().groupBy(*GROUP).agg(
            *(F.sum(name).cast("decimal(38,9)").alias(name) for _, name in MONEY_SUMS), F.sum("trips").alias("total_monthly_trips"),
            *(x for c, _ in MEANS for x in (F.sum(c).alias(c), F.sum(f"{c}_known").alias(f"{c}_known"))))
        means = [F.try_divide(F.col(c).cast("double"), F.col(f"{c}_known")).alias(name) for c, name in MEANS]
        return sums.select(*GROUP, *(name for _, name in MONEY_SUMS), "total_monthly_trips", *means)

    def history(self) -> DataFrame:
        """What every load month added to each group that it changed, and the group's values after it."""
        each = self._changes().groupBy("load_month", *GROUP).agg(
            F.sum("trips").alias("trips_added"), F.sum("revenue_monthly_total_amount").cast("decimal(38,9)").alias("amount_added"))
        so_far = Window.partitionBy(*GROUP).orderBy("load_month").rowsBetween(Window.unboundedPreceding, 0)
        return each.select(
            "load_month", *GROUP, "trips_added", "amount_added", F.sum("trips_added").over(so_far).alias("total_monthly_trips"),
            F.sum("amount_added").over(so_far).cast("decimal(38,9)").alias("revenue_monthly_total_amount"))
