"""Staged trips, the zone dimension, the trip fact and the for-hire dimension."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripflow.functions import (
    digits_to_long,
    payment_code,
    payment_description,
    quarter_label,
    relabel_service_zone,
    surrogate_key,
    to_decimal,
    year_bucket,
)
from tripflow.operators.dedup import dedup_by_key
from tripflow.operators.lookup import known_zones, with_zones
from tripflow.schemas import PICKUP, DROPOFF

STAGED_COLUMNS = [
    "tripid", "vendorid", "ratecodeid", "pickup_locationid", "dropoff_locationid",
    "pickup_datetime", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount",
    "tolls_amount", "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
    "payment_type_description",
]

FACT_COLUMNS = [
    "tripid", "vendorid", "service_type", "ratecodeid", "pickup_locationid", "pickup_borough",
    "pickup_zone", "dropoff_locationid", "dropoff_borough", "dropoff_zone", "pickup_datetime",
    "pickup_year", "pickup_quarter", "dropoff_datetime", "store_and_fwd_flag", "passenger_count",
    "trip_distance", "trip_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "ehail_fee", "improvement_surcharge", "total_amount", "payment_type",
    "payment_type_description",
]

FHV_DIM_COLUMNS = [
    "tripid", "dispatching_base_num", "pickup_datetime", "pickup_year", "pickup_quarter",
    "pickup_month", "dropoff_datetime", "pickup_locationid", "pickup_borough", "pickup_zone",
    "dropoff_locationid", "dropoff_borough", "dropoff_zone", "SR_Flag", "Affiliated_base_number",
]


def stage_trips(raw: DataFrame, service: str, keep: Sequence[str] = (), order_by: Sequence[str] | None = None) -> DataFrame:
    """Staged yellow or green trips (21 columns).

    Drops null vendors, keeps one row per (VendorID, pickup time) and casts to
    the staged columns: ids and codes as bigint (null unless the text is an
    integer), money and distance as decimal(38,9), a payment code that
    defaults to 0 and its description. ``tripid`` hashes vendor and pickup.
    Yellow trips get trip type 1 and an e-hail fee of 0. Of the rows with one key, the
    first by ``order_by`` stays (default: by all other columns); ``keep`` names further columns to
    pass on.
    """
    pickup, dropoff = PICKUP[service], DROPOFF[service]
    kept = dedup_by_key(raw.where(F.col("VendorID").isNotNull()), ["VendorID", pickup], order_by)
    if service == "yellow":
        trip_type = F.lit(1).cast("long")
        ehail = F.lit(0).cast("decimal(38,9)")
    else:
        trip_type = F.col("trip_type").cast("long")
        ehail = to_decimal("ehail_fee")
    code = payment_code("payment_type")
    return kept.select(
        surrogate_key(("VendorID", False), (pickup, True)).alias("tripid"),
        digits_to_long("VendorID").alias("vendorid"),
        digits_to_long("RatecodeID").alias("ratecodeid"),
        digits_to_long("PULocationID").alias("pickup_locationid"),
        digits_to_long("DOLocationID").alias("dropoff_locationid"),
        F.col(pickup).alias("pickup_datetime"),
        F.col(dropoff).alias("dropoff_datetime"),
        F.col("store_and_fwd_flag"),
        F.col("passenger_count").cast("long").alias("passenger_count"),
        to_decimal("trip_distance").alias("trip_distance"),
        trip_type.alias("trip_type"),
        to_decimal("fare_amount").alias("fare_amount"),
        to_decimal("extra").alias("extra"),
        to_decimal("mta_tax").alias("mta_tax"),
        to_decimal("tip_amount").alias("tip_amount"),
        to_decimal("tolls_amount").alias("tolls_amount"),
        ehail.alias("ehail_fee"),
        to_decimal("improvement_surcharge").alias("improvement_surcharge"),
        to_decimal("total_amount").alias("total_amount"),
        code.alias("payment_type"),
        payment_description(code).alias("payment_type_description"),
        *keep,
    )


def stage_green(raw: DataFrame) -> DataFrame:
    return stage_trips(raw, "green")


def stage_yellow(raw: DataFrame) -> DataFrame:
    return stage_trips(raw, "yellow")


def stage_fhv(raw: DataFrame) -> DataFrame:
    """Staged for-hire trips (8 columns): one row per (base, pickup time), null bases
    dropped, location ids as bigint and a ``tripid`` hashing base and pickup."""
    kept = dedup_by_key(raw.where(F.col("dispatching_base_num").isNotNull()),
                        ["dispatching_base_num", "pickup_datetime"])
    return kept.select(
        surrogate_key(("dispatching_base_num", False), ("pickup_datetime", True)).alias("tripid"),
        "dispatching_base_num",
        "pickup_datetime",
        F.col("dropOff_datetime").alias("dropoff_datetime"),
        digits_to_long("PUlocationID").alias("pickup_locationid"),
        digits_to_long("DOlocationID").alias("dropoff_locationid"),
        "SR_Flag",
        "Affiliated_base_number",
    )


def zone_dimension(zones: DataFrame) -> DataFrame:
    """Every zone, unknown ones included, with 'Boro' service zones relabelled 'Green'."""
    return zones.select(
        F.col("locationid").cast("long").alias("locationid"), "borough", "zone",
        relabel_service_zone("service_zone").alias("service_zone"))


def trip_fact(green: DataFrame, yellow: DataFrame, zones: DataFrame) -> DataFrame:
    """Staged green and yellow trips between known zones, with zone names,
    a year bucket and a quarter label (28 columns).

    The union keeps repeats across services; the fact's key is
    (service_type, tripid). Both zone lookups are broadcast hash joins, so the
    trips are scanned once and never shuffled here.
    """
    trips = (green.withColumn("service_type", F.lit("Green"))
             .unionByName(yellow.withColumn("service_type", F.lit("Yellow"))))
    joined = with_zones(trips, known_zones(zones), "inner")
    return joined.select(*[
        year_bucket("pickup_datetime").alias(c) if c == "pickup_year"
        else quarter_label("pickup_datetime").alias(c) if c == "pickup_quarter"
        else F.col(c)
        for c in FACT_COLUMNS])


def fhv_trip_dim(fhv: DataFrame, zones: DataFrame) -> DataFrame:
    """Every staged for-hire trip once, with zone names where the id is a known zone
    (left joins) and numeric pickup year, quarter and month."""
    joined = with_zones(fhv, known_zones(zones), "left")
    parts = {
        "pickup_year": F.year("pickup_datetime").cast("long"),
        "pickup_quarter": F.quarter("pickup_datetime").cast("long"),
        "pickup_month": F.month("pickup_datetime").cast("long"),
    }
    return joined.select(*[parts[c].alias(c) if c in parts else F.col(c) for c in FHV_DIM_COLUMNS])
