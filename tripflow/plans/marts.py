"""Marts over the trip fact and the for-hire dimension."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tripflow.functions import duration_seconds
from tripflow.operators.percentiles import exact_percentiles

MONEY_SUMS = [
    ("fare_amount", "revenue_monthly_fare"),
    ("extra", "revenue_monthly_extra"),
    ("mta_tax", "revenue_monthly_mta_tax"),
    ("tip_amount", "revenue_monthly_tip_amount"),
    ("tolls_amount", "revenue_monthly_tolls_amount"),
    ("ehail_fee", "revenue_monthly_ehail_fee"),
    ("improvement_surcharge", "revenue_monthly_improvement_surcharge"),
    ("total_amount", "revenue_monthly_total_amount"),
]

# Percentiles of the published fare mart, highest first.
FARE_PERCENTILES = [("p97_fare", 0.97), ("p95_fare", 0.95), ("p90_fare", 0.90)]

# Payment descriptions that count as a real paid fare.
PAID = ["Cash", "Credit card"]


def monthly_zone_revenue(fact: DataFrame) -> DataFrame:
    """Per pickup zone name, pickup month and service: eight exact money sums,
    the trip count and mean passengers and distance.

    Zones sharing a name merge. One hash aggregation with map-side partial
    sums: only one partial row per group and task crosses the shuffle, so a
    zone holding a large share of trips does not overload one reducer.
    """
    return (fact.groupBy(
                F.col("pickup_zone").alias("revenue_zone"),
                F.date_trunc("month", F.col("pickup_datetime")).alias("revenue_month"),
                "service_type")
            .agg(*[F.sum(src).cast("decimal(38,9)").alias(dst) for src, dst in MONEY_SUMS],
                 F.count("tripid").alias("total_monthly_trips"),
                 F.avg("passenger_count").cast("double").alias("avg_monthly_passenger_count"),
                 F.avg("trip_distance").cast("double").alias("avg_monthly_trip_distance")))


def quarterly_revenue(fact: DataFrame) -> DataFrame:
    """Exact sum of total_amount per year bucket, quarter label and service."""
    return (fact.groupBy("pickup_year", "pickup_quarter", "service_type")
            .agg(F.sum("total_amount").cast("decimal(38,9)").alias("quarterly_total_amount")))


def valid_fares(fact: DataFrame) -> DataFrame:
    """Trips with a positive fare and distance, paid in cash or by credit card."""
    return fact.where((F.col("fare_amount") > 0) & (F.col("trip_distance") > 0)
                      & F.col("payment_type_description").isin(*PAID))


def monthly_fare_percentiles(fact: DataFrame, year: int | None = None,
                             month: int | None = None) -> DataFrame:
    """Exact interpolated p97, p95 and p90 of valid fares per service, year and month.

    ``year`` and ``month`` restrict the result to one period; a year is a time range, which reaches the scan.
    """
    valid = valid_fares(fact)
    y = F.year("pickup_datetime").cast("long")
    m = F.month("pickup_datetime").cast("long")
    if year is not None:
        last = (year, month + 1) if month not in (None, 12) else (year + 1, 1)
        start, end = (F.lit(datetime(*part, 1, tzinfo=timezone.utc)) for part in ((year, month or 1), last))
        valid = valid.where((F.col("pickup_datetime") >= start) & (F.col("pickup_datetime") < end))
    elif month is not None:
        valid = valid.where(m == month)
    fares = valid.select("service_type", y.alias("revenue_year"), m.alias("revenue_month"), "fare_amount")
    return exact_percentiles(fares, ["service_type", "revenue_year", "revenue_month"], F.col("fare_amount"), dict(FARE_PERCENTILES), width=1)


def route_travel_time_p90(fhv_dim: DataFrame, p: float = 0.9) -> DataFrame:
    """Exact interpolated percentile ``p`` of trip seconds per pickup year, month,
    pickup id and dropoff id. Null ids form groups; negative durations stay;
    null durations are ignored."""
    return exact_percentiles(fhv_dim, ["pickup_year", "pickup_month", "pickup_locationid", "dropoff_locationid"],
                             duration_seconds("pickup_datetime", "dropoff_datetime"), {"p90_trip_duration": p}, width=600)


def quarterly_yoy_growth(quarterly: DataFrame, years: tuple[str, ...] = ("2019", "2020")) -> DataFrame:
    """Quarterly revenue against the same quarter one year earlier.

    Only real year buckets take part. The previous year's revenue comes from a
    range frame of exactly one year back, so a missing year gives null rather
    than an older one. The input is the small quarterly mart, so the window's
    shuffle is tiny.
    """
    q = (quarterly.where(F.col("pickup_year").isin(*years))
         .select(F.col("service_type").alias("taxi_type"),
                 F.col("pickup_year").cast("long").alias("year"),
                 F.substring("pickup_quarter", 2, 1).cast("int").alias("quarter"),
                 F.concat_ws("/", "pickup_year", "pickup_quarter").alias("year_quarter"),
                 F.col("quarterly_total_amount").alias("revenue")))
    w = Window.partitionBy("taxi_type", "quarter").orderBy("year").rangeBetween(-1, -1)
    q = q.withColumn("prev_year_revenue", F.max("revenue").over(w))
    growth = F.when(F.col("prev_year_revenue") != 0,
                    F.lit(100.0) * (F.col("revenue").cast("double") - F.col("prev_year_revenue").cast("double"))
                    / F.col("prev_year_revenue").cast("double"))
    return q.select("taxi_type", "year", "quarter", "year_quarter", "revenue",
                    "prev_year_revenue", growth.alias("yoy_growth"))
